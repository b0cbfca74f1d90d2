"""Asset identity: asset ids that share serial numbers.

Across all register and flag-export periods, every row holding both an asset
id and a serial number links them. Ids in one connected component of that
graph are probably one physical asset that was re-keyed or mistyped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critgrid.operators.components import min_label_components
from critgrid.sources import tables


def identity_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (equip, serial_num) pairs from the register and the flag exports, all periods."""
    register = tables.read_table(spark, source_dir, tables.REGISTER).select("equip", "serial_num")
    flags = tables.read_table(spark, source_dir, tables.LOAD_SERVING).select("equip", "serial_num")
    return register.unionByName(flags).distinct()


def asset_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each asset id with the smallest id of its component and the component's id and serial counts."""
    equips, serials = min_label_components(identity_edges(spark, source_dir), "equip", "serial_num")
    equip_counts = equips.groupBy("label").agg(F.count(F.lit(1)).alias("equips"))
    serial_counts = serials.where(F.col("label").isNotNull()).groupBy("label").agg(F.count(F.lit(1)).alias("serials"))
    out = equips.join(equip_counts, "label").join(serial_counts, "label", "left")
    return out.select(
        "equip",
        F.col("label").alias("cluster_id"),
        "equips",
        F.coalesce("serials", F.lit(0)).cast("bigint").alias("serials"),
    )


# ---------------------------------------------------------------------------
# The same result as a DuckDB statement: transitive closure over ids sharing a serial.

ASSET_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE
e AS (SELECT DISTINCT equip, serial_num FROM (
        SELECT equip, serial_num FROM dim_characteristics_l1
        UNION ALL SELECT equip, serial_num FROM load_serving_regulatory_compliance)
      WHERE equip IS NOT NULL AND serial_num IS NOT NULL),
nodes AS (SELECT DISTINCT equip FROM (
        SELECT equip FROM dim_characteristics_l1 UNION ALL SELECT equip FROM load_serving_regulatory_compliance)
      WHERE equip IS NOT NULL),
ee AS (SELECT DISTINCT a.equip AS x, b.equip AS y FROM e a JOIN e b ON a.serial_num = b.serial_num),
reach(x, y) AS (
  SELECT equip, equip FROM nodes
  UNION
  SELECT r.x, ee.y FROM reach r JOIN ee ON r.y = ee.x),
lab AS (SELECT x AS equip, min(y) AS cluster_id FROM reach GROUP BY x),
sc AS (SELECT l.cluster_id, count(DISTINCT e.serial_num) AS serials FROM lab l JOIN e ON e.equip = l.equip GROUP BY 1),
ec AS (SELECT cluster_id, count(*) AS equips FROM lab GROUP BY 1)
SELECT l.equip, l.cluster_id, ec.equips, COALESCE(sc.serials, 0) AS serials
FROM lab l JOIN ec USING (cluster_id) LEFT JOIN sc USING (cluster_id)
"""
