"""Run-day reports on the scores: per substation, per band, per score value.

They compose the scoring stages in memory for the run day (the same rows the
stored run writes) and aggregate them. Each asset gets the substation of its
row in the newest asset register.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critgrid.operators.copies import COPIES
from critgrid.operators.topk import top_k_per_group
from critgrid.plans import scoring_run as sr
from critgrid.sources import tables
from critgrid.plans.scores import SCORING_LAYERS_SQL, scoring_as_of_sql
from critgrid.operators.snapshots import rows_of_period


def _layers(spark: SparkSession, source_dir: str, run_date, distinct: bool = False) -> tuple[dict[str, DataFrame], DataFrame]:
    inputs = sr.RawInputs.read(spark, source_dir)
    snap = sr.choose_snapshots(inputs)
    layers = sr.score_in_memory(inputs, run_date, snapshots=snap, distinct=distinct)
    substations = rows_of_period(inputs.register, snap.register).select("equip", "substation").distinct()
    return layers, substations


def _summary(scores: DataFrame, by: str, threshold: float) -> DataFrame:
    """Rows, assets, scored rows, mean and greatest score, and rows from ``threshold`` on, of distinct rows with their number of copies."""
    score, copies = F.col("criticality_score"), F.col(COPIES)
    scored = F.sum(F.when(score.isNotNull(), copies).otherwise(0))
    return scores.groupBy(by).agg(
        F.sum(copies).alias("row_count"),
        F.countDistinct("equip").alias("assets"),
        scored.alias("scored"),
        (F.sum(score * copies) / F.nullif(scored, F.lit(0))).alias("avg_score"),
        F.max(score).alias("max_score"),
        F.sum(F.when(score >= F.lit(threshold), copies).otherwise(0)).alias("high"),
    )


def substation_criticality_summary(
    spark: SparkSession, source_dir: str, run_date: dt.date | str | None = None
) -> DataFrame:
    """Summary of the run day's criticality scores per substation of the register."""
    layers, substations = _layers(spark, source_dir, run_date, distinct=True)
    return _summary(layers[sr.FACT_CRITICALITY].join(substations, "equip", "left"), "substation", 3.0)


def criticality_by_asset_class(
    spark: SparkSession, source_dir: str, run_date: dt.date | str | None = None, threshold: float = 3.0
) -> DataFrame:
    """Run-day criticality scores per asset class of the newest register.

    Shows which kinds of equipment (pole, pad-mount, subsurface, ...) carry the
    risk: rows, distinct assets, scored rows, mean and highest score, and rows
    at or above ``threshold``. Assets missing from the register form the NULL
    class.
    """
    inputs = sr.RawInputs.read(spark, source_dir)
    snap = sr.choose_snapshots(inputs)
    layers = sr.score_in_memory(inputs, run_date, snapshots=snap, distinct=True)
    classes = rows_of_period(inputs.register, snap.register).select("equip", "asset_class").distinct()
    return _summary(layers[sr.FACT_CRITICALITY].join(classes, "equip", "left"), "asset_class", threshold)


def substation_criticality_trend(spark: SparkSession, source_dir: str, threshold: float = 3.0) -> DataFrame:
    """Per substation and ratings release: score rows, assets, mean score and high scores.

    Each release is scored as a backfill on its own day, and each asset takes
    its substation from the register snapshot that backfill used, so a
    substation's risk can be followed over time. One plan scores all releases.
    """
    inputs = sr.RawInputs.read(spark, source_dir)
    days = sr.read_calendar(inputs).snapshots_of_ratings_days()
    if not days:
        return spark.createDataFrame(
            [], "as_of date, substation string, row_count bigint, assets bigint, scored bigint, avg_score double, high bigint"
        )
    register = sr.rows_on_days(inputs.register, {day: snap.register for day, snap in days.items()})
    substations = register.select("as_of", "equip", "substation").distinct()
    score, copies = F.col("criticality_score"), F.col(COPIES)
    scored = F.sum(F.when(score.isNotNull(), copies).otherwise(0))
    return (
        sr.score_days(inputs, days)
        .join(substations, ["as_of", "equip"], "left")
        .groupBy("as_of", "substation")
        .agg(
            F.sum(copies).alias("row_count"),
            F.countDistinct("equip").alias("assets"),
            scored.alias("scored"),
            (F.sum(score * copies) / F.nullif(scored, F.lit(0))).alias("avg_score"),
            F.sum(F.when(score >= F.lit(threshold), copies).otherwise(0)).alias("high"),
        )
    )


# The five scores of quality of supply, in the order the worst-of rule lists them.
QUALITY_COMPONENTS = (
    "customer_impact",
    "load_serving_capability_score",
    "system_restoration",
    "regulatory_compliance_score",
    "reputation",
)


def quality_of_supply_drivers(
    spark: SparkSession, source_dir: str, run_date: dt.date | str | None = None
) -> DataFrame:
    """Which score set each rated asset's quality of supply on the run day.

    ``driver`` is the first of the five scores, in the order the worst-of rule
    lists them, that equals the quality-of-supply score; NULL when all five
    are NULL. It tells maintenance planners why an asset ranks high.
    """
    layers, _ = _layers(spark, source_dir, run_date)
    quality = layers[sr.FACT_QUALITY_OF_SUPPLY]
    driver = None
    for name in QUALITY_COMPONENTS:
        cond = F.col(name) == F.col("quality_of_supply_score")
        driver = F.when(cond, F.lit(name)) if driver is None else driver.when(cond, F.lit(name))
    return quality.select("equip", "serial_num", "quality_of_supply_score", driver.alias("driver"))


def asset_risk_register(
    spark: SparkSession, source_dir: str, run_date: dt.date | str | None = None
) -> DataFrame:
    """One row per asset of the newest register with its run-day risk picture.

    Greatest criticality and quality-of-supply scores, customer-impact band
    and tier scores among the asset's rows of the run day, and the first and
    last customer-count periods it was counted in (all periods). Each input is
    reduced to one row per asset by a partial aggregate before it is joined
    to the register, so every join has unique keys on one side.
    """
    layers, substations = _layers(spark, source_dir, run_date, distinct=True)

    def best(df: DataFrame, cols: list[str]) -> DataFrame:
        return df.where(F.col("equip").isNotNull()).groupBy("equip").agg(*[F.max(c).alias(c) for c in cols])

    counted = tables.read_table(spark, source_dir, tables.CUSTOMER_COUNT).where(F.col("equip").isNotNull())
    period = F.struct(F.col("file_year").alias("y"), F.col("file_month").alias("m"))
    seen = counted.groupBy("equip").agg(F.min(period).alias("first"), F.max(period).alias("last"))
    out = (
        substations.join(best(layers[sr.FACT_CRITICALITY], ["criticality_score"]), "equip", "left")
        .join(best(layers[sr.FACT_QUALITY_OF_SUPPLY], ["quality_of_supply_score"]), "equip", "left")
        .join(best(layers[sr.FACT_CUSTOMER_COUNT], ["customer_impact"]), "equip", "left")
        .join(
            best(layers[sr.FACT_LOAD_SERVING], ["load_serving_capability_score", "regulatory_compliance_score"]),
            "equip",
            "left",
        )
        .join(seen, "equip", "left")
    )
    return out.select(
        "equip",
        "substation",
        "criticality_score",
        "quality_of_supply_score",
        "customer_impact",
        "load_serving_capability_score",
        "regulatory_compliance_score",
        F.col("first.y").alias("first_year"),
        F.col("first.m").alias("first_month"),
        F.col("last.y").alias("last_year"),
        F.col("last.m").alias("last_month"),
    )


def _best_scores(layers: dict[str, DataFrame]) -> DataFrame:
    return (
        layers[sr.FACT_CRITICALITY]
        .where(F.col("criticality_score").isNotNull())
        .groupBy("equip")
        .agg(F.max("criticality_score").alias("criticality_score"))
    )


def top_critical_assets_per_substation(
    spark: SparkSession, source_dir: str, run_date: dt.date | str | None = None, k: int = 5
) -> DataFrame:
    """The ``k`` most critical assets in each substation on the run day."""
    layers, substations = _layers(spark, source_dir, run_date, distinct=True)
    best = _best_scores(layers).join(substations, "equip", "inner").where(F.col("substation").isNotNull())
    ranked = top_k_per_group(
        best,
        ["substation"],
        [F.desc("criticality_score"), F.asc("equip")],
        k,
        salt_from="equip",
        rank_name="score_rank",
    )
    return ranked.select("substation", "score_rank", "equip", "criticality_score")


def customers_by_impact_band(
    spark: SparkSession, source_dir: str, run_date: dt.date | str | None = None
) -> DataFrame:
    """Registered assets and customers in each customer-impact band on the run day."""
    layers, _ = _layers(spark, source_dir, run_date)
    fact = layers[sr.FACT_CUSTOMER_COUNT]
    return fact.groupBy("customer_impact").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("equip").alias("assets"),
        F.sum("sum_of_customers").alias("customers"),
    )


def criticality_distribution(
    spark: SparkSession, source_dir: str, run_date: dt.date | str | None = None
) -> DataFrame:
    """Score rows and assets at each criticality score value on the run day."""
    layers, _ = _layers(spark, source_dir, run_date, distinct=True)
    return layers[sr.FACT_CRITICALITY].groupBy("criticality_score").agg(
        F.sum(COPIES).alias("row_count"),
        F.countDistinct("equip").alias("assets"),
    )


def customers_at_risk_by_substation(
    spark: SparkSession,
    source_dir: str,
    run_date: dt.date | str | None = None,
    threshold: float = 3.0,
) -> DataFrame:
    """Customers served by assets scoring at least ``threshold``, per substation."""
    layers, substations = _layers(spark, source_dir, run_date, distinct=True)
    at_risk = _best_scores(layers).where(F.col("criticality_score") >= F.lit(threshold)).select("equip")
    customers = layers[sr.DIM_CUSTOMER_COUNT].groupBy("equip").agg(F.max("sum_of_customers").alias("customers"))
    # Only registered assets have a count in the scoring layers.
    registered = substations.join(customers, "equip", "left")
    rows = at_risk.join(registered, "equip", "left")
    return rows.groupBy("substation").agg(
        F.count(F.lit(1)).alias("at_risk_assets"),
        F.sum(F.coalesce("customers", F.lit(0))).cast("bigint").alias("at_risk_customers"),
    )


# ---------------------------------------------------------------------------
# The same results as DuckDB statements, run day = current_date.

_SUBSTATIONS = """,
subs AS (SELECT DISTINCT equip, substation FROM dim_characteristics_l1
         WHERE file_year * 100 + file_month = (SELECT p FROM reg_p)),
best AS (SELECT equip, max(criticality_score) AS s FROM score WHERE criticality_score IS NOT NULL GROUP BY equip)
"""

SUBSTATION_CRITICALITY_SUMMARY_SQL = SCORING_LAYERS_SQL + _SUBSTATIONS + """
SELECT b.substation, count(*) AS row_count, count(DISTINCT a.equip) AS assets, count(a.criticality_score) AS scored,
       avg(a.criticality_score) AS avg_score, max(a.criticality_score) AS max_score,
       count(*) FILTER (WHERE a.criticality_score >= 3.0) AS high
FROM score a LEFT JOIN subs b ON a.equip = b.equip GROUP BY b.substation
"""

TOP_CRITICAL_ASSETS_PER_SUBSTATION_SQL = SCORING_LAYERS_SQL + _SUBSTATIONS + """
SELECT substation, score_rank, equip, criticality_score FROM (
  SELECT s.substation, b.equip, b.s AS criticality_score,
         CAST(row_number() OVER (PARTITION BY s.substation ORDER BY b.s DESC, b.equip ASC) AS INTEGER) AS score_rank
  FROM best b JOIN subs s ON b.equip = s.equip WHERE s.substation IS NOT NULL)
WHERE score_rank <= 5
"""

CUSTOMERS_BY_IMPACT_BAND_SQL = SCORING_LAYERS_SQL + """
SELECT customer_impact, count(*) AS row_count, count(DISTINCT equip) AS assets, sum(sum_of_customers) AS customers
FROM fact_cc GROUP BY customer_impact
"""

CRITICALITY_DISTRIBUTION_SQL = SCORING_LAYERS_SQL + """
SELECT criticality_score, count(*) AS row_count, count(DISTINCT equip) AS assets FROM score GROUP BY criticality_score
"""

CUSTOMERS_AT_RISK_BY_SUBSTATION_SQL = SCORING_LAYERS_SQL + _SUBSTATIONS + """,
cust AS (SELECT equip, max(sum_of_customers) AS c FROM fact_cc GROUP BY equip)
SELECT s.substation, count(*) AS at_risk_assets, CAST(sum(COALESCE(c.c, 0)) AS BIGINT) AS at_risk_customers
FROM best b LEFT JOIN cust c ON b.equip = c.equip LEFT JOIN subs s ON b.equip = s.equip
WHERE b.s >= 3.0 GROUP BY s.substation
"""

CRITICALITY_BY_ASSET_CLASS_SQL = SCORING_LAYERS_SQL + """,
classes AS (SELECT DISTINCT equip, asset_class FROM dim_characteristics_l1
            WHERE file_year * 100 + file_month = (SELECT p FROM reg_p))
SELECT c.asset_class, count(*) AS row_count, count(DISTINCT a.equip) AS assets, count(a.criticality_score) AS scored,
       avg(a.criticality_score) AS avg_score, max(a.criticality_score) AS max_score,
       count(*) FILTER (WHERE a.criticality_score >= 3.0) AS high
FROM score a LEFT JOIN classes c ON a.equip = c.equip GROUP BY c.asset_class
"""

SUBSTATION_CRITICALITY_TREND_SQL = scoring_as_of_sql(
    "SELECT DISTINCT execution_date AS d FROM fact_characteristics_l2 WHERE execution_date IS NOT NULL"
) + """,
subs AS (SELECT DISTINCT ok.d, r.equip, r.substation FROM ok
         JOIN dim_characteristics_l1 r ON r.file_year * 100 + r.file_month = ok.rg)
SELECT s.d AS as_of, b.substation, count(*) AS row_count, count(DISTINCT s.equip) AS assets,
       count(s.criticality_score) AS scored, avg(s.criticality_score) AS avg_score,
       count(*) FILTER (WHERE s.criticality_score >= 3.0) AS high
FROM score s LEFT JOIN subs b ON b.d = s.d AND b.equip = s.equip
GROUP BY s.d, b.substation
"""

QUALITY_OF_SUPPLY_DRIVERS_SQL = SCORING_LAYERS_SQL + """
SELECT equip, serial_num, quality_of_supply_score,
       CASE WHEN customer_impact = quality_of_supply_score THEN 'customer_impact'
            WHEN load_serving_capability_score = quality_of_supply_score THEN 'load_serving_capability_score'
            WHEN system_restoration = quality_of_supply_score THEN 'system_restoration'
            WHEN regulatory_compliance_score = quality_of_supply_score THEN 'regulatory_compliance_score'
            WHEN reputation = quality_of_supply_score THEN 'reputation' END AS driver
FROM quality
"""

ASSET_RISK_REGISTER_SQL = SCORING_LAYERS_SQL + """,
subs AS (SELECT DISTINCT equip, substation FROM dim_characteristics_l1
         WHERE file_year * 100 + file_month = (SELECT p FROM reg_p)),
s4 AS (SELECT equip, max(criticality_score) AS criticality_score FROM score GROUP BY equip),
s3 AS (SELECT equip, max(quality_of_supply_score) AS quality_of_supply_score FROM quality GROUP BY equip),
s2c AS (SELECT equip, max(customer_impact) AS customer_impact FROM fact_cc GROUP BY equip),
s2l AS (SELECT equip, max(load_serving_capability_score) AS load_serving_capability_score,
               max(regulatory_compliance_score) AS regulatory_compliance_score FROM fact_ls GROUP BY equip),
seen AS (SELECT equip, min(file_year * 100 + file_month) AS f, max(file_year * 100 + file_month) AS l
         FROM customer_count WHERE equip IS NOT NULL GROUP BY equip)
SELECT r.equip, r.substation, s4.criticality_score, s3.quality_of_supply_score, s2c.customer_impact,
       s2l.load_serving_capability_score, s2l.regulatory_compliance_score,
       CAST(seen.f // 100 AS INTEGER) AS first_year, CAST(seen.f % 100 AS INTEGER) AS first_month,
       CAST(seen.l // 100 AS INTEGER) AS last_year, CAST(seen.l % 100 AS INTEGER) AS last_month
FROM subs r LEFT JOIN s4 USING (equip) LEFT JOIN s3 USING (equip) LEFT JOIN s2c USING (equip)
LEFT JOIN s2l USING (equip) LEFT JOIN seen USING (equip)
"""
