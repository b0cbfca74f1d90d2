"""Clean tables about assets: a monthly mart, completed ratings, and the load on each transformer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critgrid.functions.scoring import first_match_tier, impact_band, tier_flags
from critgrid.functions.values import read_decimal, read_whole, trimmed
from critgrid.operators.snapshots import newest_date, newest_of, rows_of_period
from critgrid.plans import stages
from critgrid.plans.backlog import periods_of
from critgrid.plans.scoring_run import RawInputs, Snapshot, Stage, choose_snapshots, run_stages, stored_layer
from critgrid.sources import tables
from critgrid.sources.storage import PERIOD_COLUMNS, Warehouse, overwrite_periods

ASSET_MONTHS = "asset_month_mart"
ASSET_LOADING = "fact_asset_loading_l2"

RATINGS = ("system_restoration", "reputation", "safety", "environmental", "financial")


def asset_name(equip: Column | str) -> Column:
    """The asset id without surrounding white space and in upper case; NULL if nothing is left."""
    return F.nullif(F.upper(trimmed(equip)), F.lit(""))


def _latest(rows: DataFrame, **values: Column) -> DataFrame:
    """One row for each asset and month: of the rows landed last, the greatest of each value.

    A structure is greatest by its landing time first, so corrections replace
    earlier exports in the same aggregation.
    """
    named = rows.select(*PERIOD_COLUMNS, asset_name("equip").alias("asset"), *(F.struct("landed_at", value.alias("value")).alias(name) for name, value in values.items()))
    found = named.where("asset is not null").groupBy(*PERIOD_COLUMNS, "asset").agg(*(F.max(name).alias(name) for name in values))
    return found.select(*PERIOD_COLUMNS, "asset", *(F.col(f"{name}.value").alias(name) for name in values))


def asset_months(counts: DataFrame, flags: DataFrame) -> DataFrame:
    """Customers, impact band and tier scores of every asset and month that either export has; NULL where the asset is missing from one."""
    customers = _latest(counts, customers=read_whole("sum_of_customers", "bigint"))
    typed = stages.conform_load_serving(flags, *PERIOD_COLUMNS, "landed_at")
    tiers = _latest(
        typed,
        load_serving_capability_score=first_match_tier(tier_flags("load_serving")),
        regulatory_compliance_score=first_match_tier(tier_flags("regulatory_compliance")),
    )
    both = customers.join(tiers, [*PERIOD_COLUMNS, "asset"], "full")
    return both.select(*PERIOD_COLUMNS, "asset", "customers", impact_band("customers").alias("customer_impact"), "load_serving_capability_score", "regulatory_compliance_score")


def asset_month_mart(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """:func:`asset_months` of both raw tables, stored by period."""
    wh = warehouse or Warehouse.fresh(spark)
    counts, flags = (tables.read_table(spark, source_dir, name) for name in (tables.CUSTOMER_COUNT, tables.LOAD_SERVING))
    mart = asset_months(counts, flags)
    overwrite_periods(mart, wh.table(ASSET_MONTHS), periods_of(counts) | periods_of(flags), wh.path(ASSET_MONTHS))
    return spark.table(wh.table(ASSET_MONTHS)).select(*mart.columns)


def complete_ratings(ratings: DataFrame) -> DataFrame:
    """The newest ratings, each missing or invalid one taken from the asset's last day with a valid value (1 to 4).

    One row for each asset rated on the newest day; ``filled`` names the ratings
    taken from earlier days. Each rating is carried forward on its own, all in one
    aggregation. Among several valid values of one day the greatest counts.
    """
    newest = newest_date(ratings, "execution_date")
    last = [F.max(F.when(F.col(name).between(1, 4), F.struct("execution_date", F.col(name).alias("value")))).alias(name) for name in RATINGS]
    found = ratings.groupBy("equip").agg(F.max("execution_date").alias("rated"), *last).where(F.col("rated") == F.lit(newest))
    older = F.array_compact(F.array(*(F.when(F.col(f"{name}.execution_date") < F.lit(newest), name) for name in RATINGS)))
    return found.select("equip", *(F.col(f"{name}.value").alias(name) for name in RATINGS), older.alias("filled"), F.col("rated").alias("execution_date"))


def ratings_completed(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`complete_ratings` of the ratings table."""
    return complete_ratings(tables.read_table(spark, source_dir, tables.RATINGS))


def _asset_loading(run_day: dt.date, counts: Snapshot, flags: Snapshot, register: Snapshot) -> tuple[DataFrame, dict]:
    """Customers for each kVA of nameplate capacity, for every registered asset."""
    customers = counts.rows.groupBy("equip").agg(F.max(read_whole("sum_of_customers", "bigint")).alias("customers"))
    capacity = flags.rows.groupBy("equip").agg(F.max(read_decimal("base_nameplate_kva")).alias("nameplate_kva"))
    loaded = register.rows.select("equip").distinct().join(customers, "equip", "left").join(capacity, "equip", "left")
    year, month = newest_of([counts.period, flags.period, register.period])
    share = F.col("customers") / F.nullif(F.col("nameplate_kva"), F.lit(0.0))
    return loaded.withColumn("customers_per_kva", share), {"file_year": year, "file_month": month}


LOADING_STAGE = Stage(ASSET_LOADING, (tables.CUSTOMER_COUNT, tables.LOAD_SERVING, tables.REGISTER), _asset_loading)


def asset_loading_stage(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Run :data:`LOADING_STAGE` over the newest snapshots of its inputs and return the stored period."""
    wh = warehouse or Warehouse.fresh(spark)
    inputs = RawInputs(*(tables.read_table(spark, source_dir, name) for name in LOADING_STAGE.reads), ratings=None)
    chosen = choose_snapshots(inputs)
    periods = dict(zip(LOADING_STAGE.reads, (chosen.customer_count, chosen.load_serving, chosen.register)))
    rows = dict(zip(LOADING_STAGE.reads, (inputs.customer_count, inputs.load_serving, inputs.register)))
    sources = {name: Snapshot(rows_of_period(rows[name], period), period) for name, period in periods.items()}
    written = run_stages(spark, [LOADING_STAGE], sources, wh)
    return stored_layer(spark, wh, ASSET_LOADING, written[ASSET_LOADING])


# ---------------------------------------------------------------------------
# The same results as DuckDB statements.

_BLANKS = r"e' \t\n\x0b\x0c\r'"


def _whole(column: str) -> str:
    text = f"trim({column}, {_BLANKS})"
    return f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+([.]0*)?|[.]0+)') THEN TRY_CAST(TRY_CAST({text} AS DECIMAL(38, 9)) AS BIGINT) END"


def _tier(group: str) -> str:
    columns = [column for column, _ in tier_flags(group)]
    return "CASE " + " ".join(f"WHEN {_whole(column)} = {tier} THEN {tier}" for tier, column in enumerate(columns, 1)) + " ELSE 1 END"


ASSET_MONTH_MART_SQL = f"""
WITH c AS (SELECT file_year, file_month, nullif(upper(trim(equip, {_BLANKS})), '') AS asset, landed_at, {_whole('sum_of_customers')} AS n FROM customer_count),
c1 AS (SELECT * FROM c WHERE asset IS NOT NULL QUALIFY rank() OVER (PARTITION BY file_year, file_month, asset ORDER BY landed_at DESC) = 1),
c2 AS (SELECT file_year, file_month, asset, max(n) AS customers FROM c1 GROUP BY ALL),
l AS (SELECT file_year, file_month, nullif(upper(trim(equip, {_BLANKS})), '') AS asset, landed_at, {_tier('load_serving')} AS a, {_tier('regulatory_compliance')} AS b
      FROM load_serving_regulatory_compliance),
l1 AS (SELECT * FROM l WHERE asset IS NOT NULL QUALIFY rank() OVER (PARTITION BY file_year, file_month, asset ORDER BY landed_at DESC) = 1),
l2 AS (SELECT file_year, file_month, asset, max(a) AS load_serving_capability_score, max(b) AS regulatory_compliance_score FROM l1 GROUP BY ALL)
SELECT file_year, file_month, asset, customers,
       CASE WHEN customers = 0 THEN 1 WHEN customers <= 499 THEN 2 WHEN customers <= 5000 THEN 3 WHEN customers > 5000 THEN 4 END AS customer_impact,
       load_serving_capability_score, regulatory_compliance_score
FROM c2 FULL JOIN l2 USING (file_year, file_month, asset)
"""

_LAST_RATINGS = ", ".join(f"max(CASE WHEN {name} BETWEEN 1 AND 4 THEN execution_date END) AS {name}_day" for name in RATINGS)
_FILLED_RATINGS = ", ".join(f"CASE WHEN {name}_day < (SELECT d FROM newest) THEN '{name}' END" for name in RATINGS)

RATINGS_COMPLETED_SQL = f"""
WITH newest AS (SELECT max(execution_date) AS d FROM fact_characteristics_l2),
days AS (SELECT equip, {_LAST_RATINGS} FROM fact_characteristics_l2 GROUP BY equip HAVING max(execution_date) = (SELECT d FROM newest))
SELECT days.equip, {', '.join(f"max(CASE WHEN f.execution_date = {name}_day AND {name} BETWEEN 1 AND 4 THEN {name} END) AS {name}" for name in RATINGS)},
       any_value(list_filter([{_FILLED_RATINGS}], lambda x: x IS NOT NULL)) AS filled, (SELECT d FROM newest) AS execution_date
FROM days JOIN fact_characteristics_l2 f ON f.equip = days.equip
GROUP BY days.equip
"""

ASSET_LOADING_STAGE_SQL = f"""
WITH p AS (SELECT (SELECT max(file_year * 100 + file_month) FROM customer_count) AS c,
                  (SELECT max(file_year * 100 + file_month) FROM load_serving_regulatory_compliance) AS l,
                  (SELECT max(file_year * 100 + file_month) FROM dim_characteristics_l1) AS r),
c AS (SELECT equip, max({_whole('sum_of_customers')}) AS customers FROM customer_count, p WHERE file_year * 100 + file_month = p.c GROUP BY equip),
l AS (SELECT equip, max(CASE WHEN regexp_full_match(trim(base_nameplate_kva, {_BLANKS}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                             THEN TRY_CAST(trim(base_nameplate_kva, {_BLANKS}) AS DOUBLE) END) AS nameplate_kva
      FROM load_serving_regulatory_compliance, p WHERE file_year * 100 + file_month = p.l GROUP BY equip),
r AS (SELECT DISTINCT equip FROM dim_characteristics_l1, p WHERE file_year * 100 + file_month = p.r)
SELECT r.equip, customers, nameplate_kva, CASE WHEN nameplate_kva <> 0 THEN customers / nameplate_kva END AS customers_per_kva,
       CAST(greatest(p.c, p.l, p.r) // 100 AS INTEGER) AS file_year, CAST(greatest(p.c, p.l, p.r) % 100 AS INTEGER) AS file_month
FROM r CROSS JOIN p LEFT JOIN c USING (equip) LEFT JOIN l USING (equip)
"""
