"""Cheap estimates and samples over the customer counts and the register.

- distinct assets per substation with HyperLogLog++ (``approx_count_distinct``),
- customer-count quantiles per substation with Greenwald-Khanna sketches
  (``percentile_approx``),
- substations holding a large share of rows (exact shares: one grouped count
  with map-side combining, over a bounded number of substations),
- a seeded, stratified audit sample of a fixed fraction of each substation.

All are single aggregations with partial (map-side) aggregation, so a
substation holding a large share of rows never lands whole in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from critgrid.functions.values import read_whole
from critgrid.operators.snapshots import latest_snapshot
from critgrid.sources import tables


def approx_distinct_assets_per_substation(
    spark: SparkSession, source_dir: str, relative_error: float = 0.01
) -> DataFrame:
    """Approximate number of distinct assets ever counted under each substation."""
    raw = tables.read_table(spark, source_dir, tables.CUSTOMER_COUNT)
    return raw.groupBy("substation").agg(
        F.approx_count_distinct("equip", rsd=relative_error).cast("bigint").alias("assets_estimate")
    )


def approx_customer_quantiles(
    spark: SparkSession, source_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of customers per asset, newest snapshot, per substation."""
    rows, _ = latest_snapshot(tables.read_table(spark, source_dir, tables.CUSTOMER_COUNT), tables.CUSTOMER_COUNT)
    counts = rows.select("substation", read_whole("sum_of_customers", "bigint").alias("customers")).where(
        F.col("customers").isNotNull()
    )
    agg = counts.groupBy("substation").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("customers", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "substation",
        "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
    )


def heavy_groups(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of the rows, with their share."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return (
        counts.withColumn("share_estimate", F.col("rows") / F.lit(df.count()))
        .where(F.col("share_estimate") >= F.lit(min_share))
        .select(column, "share_estimate")
    )


def approx_heavy_substations(spark: SparkSession, source_dir: str, min_share: float = 0.05) -> DataFrame:
    """Substations holding at least ``min_share`` of all customer-count rows."""
    return heavy_groups(tables.read_table(spark, source_dir, tables.CUSTOMER_COUNT), "substation", min_share)


#: Equal ranges that the random numbers of a sample fall into.
SAMPLE_RANGES = 1 << 14


def stratified_sample(
    population: DataFrame, stratum: str, key: str, fraction: float, seed: int
) -> DataFrame:
    """Exactly ``ceil(fraction * k)`` distinct keys from each stratum of ``k`` keys.

    Each key gets a seeded pseudo-random number from a hash; a stratum keeps
    its smallest numbers, which is a uniform sample without replacement. The
    numbers fall into equal ranges, and counts per range tell how many keys each
    range gives, so only keys of one range are ever ranked together, however
    large the stratum is.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    # A NULL stratum is a stratum of its own: join on a key that is never NULL.
    skey = F.concat(F.when(F.col(stratum).isNull(), F.lit("0")).otherwise(F.lit("1")), F.coalesce(F.col(stratum), F.lit("")))
    keyed = population.select(F.col(stratum).alias("_stratum"), F.col(key).alias("_key"), u.alias("_u"), skey.alias("_s"))
    keyed = keyed.withColumn("_range", F.floor(F.col("_u") * SAMPLE_RANGES).cast("int"))
    counts = keyed.groupBy("_s", "_range").agg(F.count(F.lit(1)).alias("_count"))
    whole = Window.partitionBy("_s")
    before = F.sum("_count").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    wanted = F.ceil(F.lit(Decimal(str(fraction))) * F.sum("_count").over(whole)).cast("long")
    quotas = counts.select("_s", "_range", (wanted - F.coalesce(before, F.lit(0))).alias("_quota")).where("_quota > 0")
    ranked = keyed.join(quotas, ["_s", "_range"]).withColumn("_r", F.row_number().over(Window.partitionBy("_s", "_range").orderBy("_u", "_key")))
    return ranked.where(F.col("_r") <= F.col("_quota")).select(F.col("_stratum").alias(stratum), F.col("_key").alias(key))


def sample_assets_for_audit(
    spark: SparkSession, source_dir: str, fraction: float = 0.05, seed: int = 42
) -> DataFrame:
    """A seeded random audit sample of a fixed fraction of each substation's registered assets."""
    rows, _ = latest_snapshot(tables.read_table(spark, source_dir, tables.REGISTER), tables.REGISTER)
    population = rows.select("substation", "equip").distinct()
    return stratified_sample(population, "substation", "equip", fraction, seed)


# ---------------------------------------------------------------------------
# The same result as a DuckDB statement: exact shares at the same threshold.

APPROX_HEAVY_SUBSTATIONS_SQL = """
SELECT substation, share_estimate FROM (
  SELECT substation, count(*) / sum(count(*)) OVER () AS share_estimate FROM customer_count GROUP BY substation)
WHERE share_estimate >= 0.05
"""
