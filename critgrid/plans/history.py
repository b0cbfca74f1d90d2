"""History reports over every stored period, not only the newest.

Scores and bands are recomputed for all periods with the same rules as the
scoring run, and then compared between neighbouring periods, aggregated per
substation and month, or smoothed over time. Each report reduces raw rows to
one row per ``(key, period)`` before any per-key window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from critgrid.functions.scoring import first_match_tier, impact_band, tier_flags
from critgrid.functions.values import read_whole
from critgrid.operators.changes import consecutive_pairs, period_index, previous_value
from critgrid.operators.snapshots import newest_period
from critgrid.sources import tables

PERIOD = ["file_year", "file_month"]


def _customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_table(spark, source_dir, tables.CUSTOMER_COUNT)


def _load_serving(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_table(spark, source_dir, tables.LOAD_SERVING)


def impact_history(raw_counts: DataFrame) -> DataFrame:
    """Band of every customer-count row of every period."""
    count = read_whole("sum_of_customers", "bigint")
    return raw_counts.select(
        "equip",
        "file_year",
        "file_month",
        count.alias("sum_of_customers"),
        impact_band(count).alias("customer_impact"),
    )


def customer_impact_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer-impact band of every asset in every stored customer-count period."""
    return impact_history(_customer_count(spark, source_dir))


def tier_history(raw_flags: DataFrame) -> DataFrame:
    """Both tier scores of every flag row of every period."""
    def tier(group: str):
        return first_match_tier([(read_whole(c, "int"), t) for c, t in tier_flags(group)])

    return raw_flags.select(
        "equip",
        "file_year",
        "file_month",
        "source_file",
        tier("load_serving").alias("load_serving_capability_score"),
        tier("regulatory_compliance").alias("regulatory_compliance_score"),
    )


def load_serving_tier_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load-serving and regulatory scores of every asset in every stored flag period."""
    return tier_history(_load_serving(spark, source_dir))


def band_per_period(raw_counts: DataFrame) -> DataFrame:
    """One band per (equip, period): the greatest non-NULL band; pairs without one are dropped."""
    bands = impact_history(raw_counts).where(F.col("equip").isNotNull())
    return (
        bands.groupBy("equip", *PERIOD)
        .agg(F.max("customer_impact").alias("impact"))
        .where(F.col("impact").isNotNull())
    )


def band_transitions(raw_counts: DataFrame) -> DataFrame:
    """Every pair of neighbouring counted periods per equip with its two bands."""
    return consecutive_pairs(band_per_period(raw_counts), "equip", ["impact"])


def impact_band_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each change of an asset's customer-impact band between neighbouring counted periods."""
    pairs = band_transitions(_customer_count(spark, source_dir))
    return pairs.where(F.col("from_impact") != F.col("to_impact")).select(
        "equip", "from_year", "from_month", "from_impact", "to_year", "to_month", "to_impact"
    )


def impact_band_transition_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often assets move between customer-impact bands from one counted period to the next."""
    pairs = band_transitions(_customer_count(spark, source_dir))
    return pairs.groupBy("from_impact", "to_impact").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.countDistinct("equip").alias("assets"),
    )


def tier_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each change of an asset's load-serving or regulatory score between neighbouring flag periods."""
    scores = tier_history(_load_serving(spark, source_dir)).where(F.col("equip").isNotNull())
    per_period = scores.groupBy("equip", *PERIOD).agg(
        F.max("load_serving_capability_score").alias("load"),
        F.max("regulatory_compliance_score").alias("regulatory"),
    )
    pairs = consecutive_pairs(per_period, "equip", ["load", "regulatory"])
    changed = (F.col("from_load") != F.col("to_load")) | (F.col("from_regulatory") != F.col("to_regulatory"))
    return pairs.where(changed).select(
        "equip",
        "from_year",
        "from_month",
        "to_year",
        "to_month",
        "from_load",
        "to_load",
        "from_regulatory",
        "to_regulatory",
    )


def asset_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last customer-count period of each counted asset, and whether it is still present."""
    raw = _customer_count(spark, source_dir)
    newest = newest_period(raw)
    present = raw.where(F.col("equip").isNotNull()).select("equip", *PERIOD).distinct()
    period = F.struct(F.col("file_year").alias("y"), F.col("file_month").alias("m"))
    agg = present.groupBy("equip").agg(
        F.min(period).alias("first"),
        F.max(period).alias("last"),
        F.count(F.lit(1)).alias("periods"),
    )
    active = (F.col("last.y") == F.lit(newest[0])) & (F.col("last.m") == F.lit(newest[1])) if newest else F.lit(False)
    return agg.select(
        "equip",
        F.col("first.y").alias("first_year"),
        F.col("first.m").alias("first_month"),
        F.col("last.y").alias("last_year"),
        F.col("last.m").alias("last_month"),
        "periods",
        active.alias("active"),
    )


def customer_totals(raw_counts: DataFrame) -> DataFrame:
    """Rows, distinct assets and customers per period and substation (as stored)."""
    return raw_counts.groupBy(*PERIOD, "substation").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("equip").alias("assets"),
        F.sum(read_whole("sum_of_customers", "bigint")).alias("customers"),
    )


def monthly_customer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers served, rows and assets per substation and month over all periods."""
    return customer_totals(_customer_count(spark, source_dir)).select(
        "file_year", "file_month", "substation", "row_count", "assets", "customers"
    )


def customer_count_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year change in customers served per substation and month."""
    raw = _customer_count(spark, source_dir).where(F.col("substation").isNotNull())
    totals = (
        raw.groupBy("substation", *PERIOD)
        .agg(F.sum(read_whole("sum_of_customers", "bigint")).alias("customers"))
        .where(F.col("customers").isNotNull())
    )
    prev = totals.select(
        "substation",
        (F.col("file_year") + 1).alias("file_year"),
        "file_month",
        F.col("customers").alias("customers_prev_year"),
    )
    joined = totals.join(prev, ["substation", "file_year", "file_month"], "inner")
    return joined.select(
        "substation",
        "file_year",
        "file_month",
        "customers",
        "customers_prev_year",
        (F.col("customers") - F.col("customers_prev_year")).alias("change"),
    )


def rolling_customer_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three-month trailing average of customers served per asset."""
    raw = _customer_count(spark, source_dir).where(F.col("equip").isNotNull())
    per_period = (
        raw.groupBy("equip", *PERIOD)
        .agg(F.avg(read_whole("sum_of_customers", "bigint")).alias("customers"))
        .where(F.col("customers").isNotNull())
        .withColumn("month_index", period_index())
    )
    trailing = Window.partitionBy("equip").orderBy("month_index").rangeBetween(-2, 0)
    return per_period.select(
        "equip",
        "file_year",
        "file_month",
        "customers",
        F.avg("customers").over(trailing).alias("rolling_avg_3m"),
    )


def rows_per_period(df: DataFrame, table_name: str) -> DataFrame:
    """Rows and distinct non-NULL equips per period of one table."""
    return df.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("equip").alias("assets"),
    ).withColumn("table_name", F.lit(table_name))


SNAPSHOT_TABLES = (tables.CUSTOMER_COUNT, tables.LOAD_SERVING, tables.REGISTER, tables.RATINGS)


def snapshot_row_count_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and assets per period of each input table, with the change from its previous period."""
    parts = [rows_per_period(tables.read_table(spark, source_dir, t), t) for t in SNAPSHOT_TABLES]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    prev = previous_value(counts, ["table_name"], "row_count")
    return counts.select(
        "table_name",
        "file_year",
        "file_month",
        "row_count",
        "assets",
        (F.col("row_count") - prev).alias("change_rows"),
    )


def snapshot_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar months with no rows strictly between a monthly raw table's first and newest period."""
    parts = []
    for name in (tables.CUSTOMER_COUNT, tables.LOAD_SERVING):
        present = tables.read_table(spark, source_dir, name).select(period_index().alias("i")).distinct()
        bounds = present.agg(F.min("i").alias("lo"), F.max("i").alias("hi"))
        every = bounds.select(F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("i"))
        missing = every.join(present, "i", "left_anti")
        parts.append(
            missing.select(
                F.lit(name).alias("table_name"),
                F.floor(F.col("i") / 12).cast("int").alias("file_year"),
                (F.col("i") % 12 + 1).cast("int").alias("file_month"),
            )
        )
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------
# The same results as DuckDB statements.

_WHOLE_COUNT = (
    "CASE WHEN regexp_matches(trim(sum_of_customers, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\\.0*)?$') "
    "THEN TRY_CAST(regexp_extract(trim(sum_of_customers, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([+-]?[0-9]+)', 1) AS BIGINT) END"
)


def _whole_flag(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({c}, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\\.0*)?$') "
        f"THEN TRY_CAST(regexp_extract(trim({c}, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([+-]?[0-9]+)', 1) AS INTEGER) END"
    )


CUSTOMER_IMPACT_HISTORY_SQL = f"""
WITH c AS (SELECT equip, file_year, file_month, {_WHOLE_COUNT} AS sum_of_customers FROM customer_count)
SELECT equip, file_year, file_month, sum_of_customers,
       CASE WHEN sum_of_customers = 0 THEN 1 WHEN sum_of_customers <= 499 THEN 2
            WHEN sum_of_customers <= 5000 THEN 3 WHEN sum_of_customers > 5000 THEN 4 END AS customer_impact
FROM c
"""

LOAD_SERVING_TIER_HISTORY_SQL = f"""
SELECT equip, file_year, file_month, source_file,
  CASE WHEN {_whole_flag('low_load_serving')} = 1 THEN 1 WHEN {_whole_flag('medium_load_serving')} = 2 THEN 2
       WHEN {_whole_flag('high_load_serving')} = 3 THEN 3 WHEN {_whole_flag('very_high_load_serving')} = 4 THEN 4
       ELSE 1 END AS load_serving_capability_score,
  CASE WHEN {_whole_flag('low_regulatory_compliance')} = 1 THEN 1 WHEN {_whole_flag('medium_regulatory_compliance')} = 2 THEN 2
       WHEN {_whole_flag('high_regulatory_compliance')} = 3 THEN 3 WHEN {_whole_flag('very_high_regulatory_compliance')} = 4 THEN 4
       ELSE 1 END AS regulatory_compliance_score
FROM load_serving_regulatory_compliance
"""

_BAND_PAIRS = f"""
bands AS ({CUSTOMER_IMPACT_HISTORY_SQL}),
per AS (SELECT equip, file_year, file_month, max(customer_impact) AS impact FROM bands
        WHERE equip IS NOT NULL GROUP BY ALL HAVING max(customer_impact) IS NOT NULL),
pairs AS (
  SELECT equip,
         lag(file_year) OVER w AS from_year, lag(file_month) OVER w AS from_month, lag(impact) OVER w AS from_impact,
         file_year AS to_year, file_month AS to_month, impact AS to_impact
  FROM per WINDOW w AS (PARTITION BY equip ORDER BY file_year, file_month))
"""

IMPACT_BAND_CHANGES_SQL = f"""
WITH {_BAND_PAIRS}
SELECT equip, from_year, from_month, from_impact, to_year, to_month, to_impact
FROM pairs WHERE from_year IS NOT NULL AND from_impact <> to_impact
"""

IMPACT_BAND_TRANSITION_MATRIX_SQL = f"""
WITH {_BAND_PAIRS}
SELECT from_impact, to_impact, count(*) AS transitions, count(DISTINCT equip) AS assets
FROM pairs WHERE from_year IS NOT NULL GROUP BY ALL
"""

TIER_CHANGES_SQL = f"""
WITH t AS ({LOAD_SERVING_TIER_HISTORY_SQL}),
per AS (SELECT equip, file_year, file_month, max(load_serving_capability_score) AS l,
               max(regulatory_compliance_score) AS r
        FROM t WHERE equip IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT equip, lag(file_year) OVER w AS from_year, lag(file_month) OVER w AS from_month,
         file_year AS to_year, file_month AS to_month,
         lag(l) OVER w AS from_load, l AS to_load, lag(r) OVER w AS from_regulatory, r AS to_regulatory
  FROM per WINDOW w AS (PARTITION BY equip ORDER BY file_year, file_month))
SELECT * FROM pairs
WHERE from_year IS NOT NULL AND (from_load <> to_load OR from_regulatory <> to_regulatory)
"""

ASSET_LIFECYCLE_SQL = """
WITH p AS (SELECT DISTINCT equip, file_year * 100 + file_month AS p FROM customer_count WHERE equip IS NOT NULL),
newest AS (SELECT max(file_year * 100 + file_month) AS p FROM customer_count)
SELECT equip, CAST(min(p) // 100 AS INTEGER) AS first_year, CAST(min(p) % 100 AS INTEGER) AS first_month,
       CAST(max(p) // 100 AS INTEGER) AS last_year, CAST(max(p) % 100 AS INTEGER) AS last_month,
       count(*) AS periods, max(p) = (SELECT p FROM newest) AS active
FROM p GROUP BY equip
"""

MONTHLY_CUSTOMER_TOTALS_SQL = f"""
SELECT file_year, file_month, substation, count(*) AS row_count, count(DISTINCT equip) AS assets,
       sum({_WHOLE_COUNT}) AS customers
FROM customer_count GROUP BY ALL
"""

CUSTOMER_COUNT_YOY_SQL = f"""
WITH t AS (SELECT substation, file_year, file_month, sum({_WHOLE_COUNT}) AS customers
           FROM customer_count WHERE substation IS NOT NULL GROUP BY ALL)
SELECT a.substation, a.file_year, a.file_month, a.customers, b.customers AS customers_prev_year,
       a.customers - b.customers AS change
FROM t a JOIN t b ON a.substation = b.substation AND b.file_year = a.file_year - 1 AND b.file_month = a.file_month
WHERE a.customers IS NOT NULL AND b.customers IS NOT NULL
"""

ROLLING_CUSTOMER_AVERAGE_SQL = f"""
WITH per AS (SELECT equip, file_year, file_month, avg({_WHOLE_COUNT}) AS customers
             FROM customer_count WHERE equip IS NOT NULL GROUP BY ALL HAVING avg({_WHOLE_COUNT}) IS NOT NULL)
SELECT equip, file_year, file_month, customers,
       avg(customers) OVER (PARTITION BY equip ORDER BY file_year * 12 + file_month - 1
                            RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_avg_3m
FROM per
"""

SNAPSHOT_ROW_COUNT_TREND_SQL = """
WITH c AS (
  SELECT 'customer_count' AS table_name, file_year, file_month, count(*) AS row_count, count(DISTINCT equip) AS assets
  FROM customer_count GROUP BY ALL
  UNION ALL
  SELECT 'load_serving_regulatory_compliance', file_year, file_month, count(*), count(DISTINCT equip)
  FROM load_serving_regulatory_compliance GROUP BY ALL
  UNION ALL
  SELECT 'dim_characteristics_l1', file_year, file_month, count(*), count(DISTINCT equip)
  FROM dim_characteristics_l1 GROUP BY ALL
  UNION ALL
  SELECT 'fact_characteristics_l2', file_year, file_month, count(*), count(DISTINCT equip)
  FROM fact_characteristics_l2 GROUP BY ALL)
SELECT table_name, file_year, file_month, row_count, assets,
       row_count - lag(row_count) OVER (PARTITION BY table_name ORDER BY file_year, file_month) AS change_rows
FROM c
"""

SNAPSHOT_GAP_REPORT_SQL = """
WITH p AS (
  SELECT DISTINCT 'customer_count' AS table_name, file_year * 12 + file_month - 1 AS i FROM customer_count
  UNION
  SELECT DISTINCT 'load_serving_regulatory_compliance', file_year * 12 + file_month - 1
  FROM load_serving_regulatory_compliance),
b AS (SELECT table_name, min(i) AS lo, max(i) AS hi FROM p GROUP BY table_name),
every AS (SELECT table_name, unnest(range(lo, hi + 1)) AS i FROM b)
SELECT e.table_name, CAST(e.i // 12 AS INTEGER) AS file_year, CAST(e.i % 12 + 1 AS INTEGER) AS file_month
FROM every e ANTI JOIN p ON p.table_name = e.table_name AND p.i = e.i
"""
