"""Scoring jobs over a folder of input tables.

Each job takes ``(spark, source_dir)`` plus optional parameters and returns a
``DataFrame``. Jobs whose business step stores a layer run the stored
scoring run into a warehouse (a fresh one under the session's shared
checkpoint folder unless given) and return the partition they wrote, read
back from storage. ``run_date`` defaults to today's UTC date, resolved once.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the input tables, with ``current_date`` as the run day; tests compare
each job with its statement.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critgrid.operators.copies import repeat_copies
from critgrid.operators.snapshots import Period, period_at_or_before, rows_of_period
from critgrid.plans import scoring_run as sr
from critgrid.sources import tables
from critgrid.sources.storage import Warehouse, list_partitions


def dim_customer_count_l1(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Conform the newest customer-count snapshot to six typed columns and store it under its period."""
    return sr.run_and_read(spark, source_dir, sr.DIM_CUSTOMER_COUNT, warehouse=warehouse)


def dim_load_serving_l1(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Conform the newest flag snapshot to fifteen typed columns and store it under its period."""
    return sr.run_and_read(spark, source_dir, sr.DIM_LOAD_SERVING, warehouse=warehouse)


def fact_load_serving_l2(
    spark: SparkSession, source_dir: str, run_date: dt.date | str | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Tier scores of every registered asset, defaulting to 1, stored under the later input period."""
    return sr.run_and_read(spark, source_dir, sr.FACT_LOAD_SERVING, run_date, warehouse=warehouse)


def fact_customer_count_l2(
    spark: SparkSession, source_dir: str, run_date: dt.date | str | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Customer-impact band of every registered asset, stored under the later input period."""
    return sr.run_and_read(spark, source_dir, sr.FACT_CUSTOMER_COUNT, run_date, warehouse=warehouse)


def quality_of_supply_l3(
    spark: SparkSession, source_dir: str, run_date: dt.date | str | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Worst of five scores per rated asset with the feeding periods, stored under the run day."""
    return sr.run_and_read(spark, source_dir, sr.FACT_QUALITY_OF_SUPPLY, run_date, warehouse=warehouse)


def criticality_score_l4(
    spark: SparkSession, source_dir: str, run_date: dt.date | str | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rounded weighted criticality score per rated asset, stored under the run day."""
    return sr.run_and_read(spark, source_dir, sr.FACT_CRITICALITY, run_date, warehouse=warehouse)


def criticality_scoring_run(
    spark: SparkSession, source_dir: str, run_date: dt.date | str | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run all six stages in order, storing every layer; return the stored scores of the run day."""
    return sr.run_and_read(spark, source_dir, sr.FACT_CRITICALITY, run_date, warehouse=warehouse)


def scoring_run_audit(
    spark: SparkSession, source_dir: str, run_date: dt.date | str | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the stored scoring run and report, per layer, the partition it wrote and its rows.

    ``partitions`` is the number of partitions the layer's table lists after
    the run, from catalog metadata, so a run that touched more than its own
    partition shows up. Row counts read only the written partition.
    """
    wh = warehouse or Warehouse.fresh(spark)
    written = sr.run_stored(spark, sr.RawInputs.read(spark, source_dir), wh, run_date)
    parts = []
    for stage in sr.STAGE_ORDER:
        spec = written[stage]
        listed = list_partitions(spark, wh.table(stage)).count()
        text = "/".join(f"{k}={v.isoformat() if isinstance(v, dt.date) else v}" for k, v in spec.items())
        rows = sr.stored_layer(spark, wh, stage, spec).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            rows.select(
                F.lit(stage).alias("layer"),
                F.lit(text).alias("partition"),
                "rows",
                F.lit(listed).cast("bigint").alias("partitions"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def criticality_score_latest(
    spark: SparkSession, source_dir: str, run_date: dt.date | str | None = None
) -> DataFrame:
    """Each rated asset's criticality score given the newest data, composed in memory, nothing stored."""
    layers = sr.score_in_memory(sr.RawInputs.read(spark, source_dir), run_date)
    return layers[sr.FACT_CRITICALITY]


def criticality_score_exact(
    spark: SparkSession, source_dir: str, run_date: dt.date | str | None = None
) -> DataFrame:
    """Criticality scores with exact decimal sums, so ties such as 2.35 round up to 2.4."""
    layers = sr.score_in_memory(sr.RawInputs.read(spark, source_dir), run_date, exact=True)
    return layers[sr.FACT_CRITICALITY]


def default_backfill_day(spark: SparkSession, source_dir: str) -> dt.date:
    """The ratings release before the newest one: the usual day to recompute."""
    day = sr.previous_ratings_day(tables.read_table(spark, source_dir, tables.RATINGS))
    if day is None:
        raise LookupError("fact_characteristics_l2 has no execution_date")
    return day


def criticality_scoring_backfill(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date | str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Recompute and store the scores as they were on ``as_of``, reading only snapshots available then.

    ``as_of`` is also the run day; by default it is the previous ratings release.
    """
    day = sr.resolve_run_date(as_of) if as_of is not None else default_backfill_day(spark, source_dir)
    return sr.run_and_read(spark, source_dir, sr.FACT_CRITICALITY, run_date=day, as_of=day, warehouse=warehouse)


def scores_as_of(inputs: sr.RawInputs, as_of: dt.date) -> DataFrame | None:
    """In-memory backfill of the final scores on ``as_of``; None when an input has no snapshot then."""
    try:
        snap = sr.choose_snapshots(inputs, as_of)
    except LookupError:
        return None
    return sr.score_in_memory(inputs, as_of, as_of=as_of, snapshots=snap)[sr.FACT_CRITICALITY]


HISTORY_SCHEMA = (
    "as_of date, equip string, safety int, environmental int, quality_of_supply_score int, "
    "financial int, criticality_score double, execution_date_quality_of_supply date, "
    "execution_date_sap_characteristics date, execution_date date"
)


def criticality_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Criticality scores as of every ratings release, one history per asset.

    Ratings releases are few (one per ratings period): their snapshots are
    chosen from the inputs' calendar, and one plan scores all of them.
    """
    inputs = sr.RawInputs.read(spark, source_dir)
    days = sr.read_calendar(inputs).snapshots_of_ratings_days()
    return repeat_copies(sr.score_days(inputs, days)) if days else spark.createDataFrame([], HISTORY_SCHEMA)


def score_drift_between_runs(
    spark: SparkSession,
    source_dir: str,
    old_date: dt.date | str | None = None,
    new_date: dt.date | str | None = None,
) -> DataFrame:
    """Assets whose criticality score differs between two run days, with old and new scores.

    Defaults compare the previous ratings release with the newest one.
    """
    inputs = sr.RawInputs.read(spark, source_dir)
    calendar = sr.read_calendar(inputs)
    if not calendar.ratings_days:
        raise LookupError("fact_characteristics_l2 has no execution_date")
    new_day = sr.resolve_run_date(new_date) if new_date is not None else calendar.ratings_days[-1]
    if old_date is not None:
        old_day = sr.resolve_run_date(old_date)
    else:
        earlier = [d for d in calendar.ratings_days if d < new_day]
        old_day = earlier[-1] if earlier else new_day

    scored = sr.score_days(inputs, {day: calendar.snapshots(day) for day in (old_day, new_day)})

    def best(day: dt.date, name: str) -> Column:
        return F.max(F.when(F.col("as_of") == F.lit(day), F.col("criticality_score"))).alias(name)

    # A NULL asset on one day is not the NULL asset of the other.
    unknown = F.when(F.col("equip").isNull(), F.col("as_of")).alias("unknown_on")
    joined = scored.groupBy("equip", unknown).agg(best(old_day, "old_score"), best(new_day, "new_score"))
    differs = (
        (F.col("old_score") != F.col("new_score"))
        | (F.col("old_score").isNull() & F.col("new_score").isNotNull())
        | (F.col("old_score").isNotNull() & F.col("new_score").isNull())
    )
    return joined.where(differs).select(
        "equip",
        "old_score",
        "new_score",
        (F.col("new_score") - F.col("old_score")).alias("change"),
    )


def score_change_reasons(
    spark: SparkSession,
    source_dir: str,
    old_date: dt.date | str | None = None,
    new_date: dt.date | str | None = None,
) -> DataFrame:
    """For assets whose score changed between two run days, which inputs changed.

    Each side is the backfill on its day, reduced to one row per asset (the
    greatest of each value, as the drift report does). ``reasons`` lists, in
    this order, ``ratings`` (safety, environmental or financial),
    ``quality_of_supply``, ``customer_impact``, ``load_serving``,
    ``regulatory_compliance`` and ``registration`` when that value differs
    between the sides, a missing side counting as NULL. Defaults compare the
    previous ratings release with the newest.
    """
    inputs = sr.RawInputs.read(spark, source_dir)
    calendar = sr.read_calendar(inputs)
    if not calendar.ratings_days:
        raise LookupError("fact_characteristics_l2 has no execution_date")
    new_day = sr.resolve_run_date(new_date) if new_date is not None else calendar.ratings_days[-1]
    if old_date is not None:
        old_day = sr.resolve_run_date(old_date)
    else:
        earlier = [d for d in calendar.ratings_days if d < new_day]
        old_day = earlier[-1] if earlier else new_day

    values = ["score", "safety", "environmental", "financial", "quality", "impact", "load", "regulatory", "registered"]

    def side(day: dt.date, tag: str) -> DataFrame:
        snap = calendar.snapshots(day)
        layers = sr.score_in_memory(inputs, day, as_of=day, snapshots=snap, distinct=True)
        scored = layers[sr.FACT_CRITICALITY].where(F.col("equip").isNotNull()).groupBy("equip").agg(
            F.max("criticality_score").alias("score"),
            F.max("safety").alias("safety"),
            F.max("environmental").alias("environmental"),
            F.max("financial").alias("financial"),
            F.max("quality_of_supply_score").alias("quality"),
        )
        impact = layers[sr.FACT_CUSTOMER_COUNT].groupBy("equip").agg(F.max("customer_impact").alias("impact"))
        tiers = layers[sr.FACT_LOAD_SERVING].groupBy("equip").agg(
            F.max("load_serving_capability_score").alias("load"),
            F.max("regulatory_compliance_score").alias("regulatory"),
        )
        registered = rows_of_period(inputs.register, snap.register).select("equip").distinct().withColumn("registered", F.lit(True))
        one = scored.join(impact, "equip", "left").join(tiers, "equip", "left").join(registered, "equip", "left")
        one = one.withColumn("registered", F.coalesce("registered", F.lit(False)))
        return one.select("equip", *[F.col(v).alias(f"{tag}_{v}") for v in values])

    joined = side(old_day, "old").join(side(new_day, "new"), "equip", "full")

    def differs(*names: str):
        cond = F.lit(False)
        for n in names:
            cond = cond | ~F.col(f"old_{n}").eqNullSafe(F.col(f"new_{n}"))
        return cond

    old_s, new_s = F.col("old_score"), F.col("new_score")
    changed = (old_s.isNotNull() | new_s.isNotNull()) & ~old_s.eqNullSafe(new_s)
    reasons = F.array_compact(
        F.array(
            F.when(differs("safety", "environmental", "financial"), F.lit("ratings")),
            F.when(differs("quality"), F.lit("quality_of_supply")),
            F.when(differs("impact"), F.lit("customer_impact")),
            F.when(differs("load"), F.lit("load_serving")),
            F.when(differs("regulatory"), F.lit("regulatory_compliance")),
            F.when(differs("registered"), F.lit("registration")),
        )
    )
    return joined.where(changed).select(
        "equip", F.col("old_score").alias("old_score"), F.col("new_score").alias("new_score"), reasons.alias("reasons")
    )


def customer_count_as_of(
    spark: SparkSession, source_dir: str, year: int | None = None, month: int | None = None
) -> DataFrame:
    """The customer-count snapshot in force at a period: the newest stored period not after it.

    By default the period is one year before the newest one.
    """
    raw = tables.read_table(spark, source_dir, tables.CUSTOMER_COUNT)
    if year is None or month is None:
        newest = period_at_or_before(raw, (9999, 12))
        if newest is None:
            return raw.limit(0)
        year, month = newest[0] - 1, newest[1]
    period: Period | None = period_at_or_before(raw, (int(year), int(month)))
    if period is None:
        return raw.where(F.lit(False))
    return rows_of_period(raw, period)


# ---------------------------------------------------------------------------
# The same results as DuckDB statements, run day = current_date.

# Reading numbers from text: whole numbers and decimal numbers after trimming spaces.
_WHOLE = "CASE WHEN regexp_matches(trim({c}, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\\.0*)?$') THEN TRY_CAST(regexp_extract(trim({c}, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([+-]?[0-9]+)', 1) AS {t}) END"
_DECIMAL = "CASE WHEN regexp_matches(trim({c}, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN TRY_CAST(trim({c}, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END"


def _whole(c: str, t: str = "BIGINT") -> str:
    return _WHOLE.format(c=c, t=t)


def _decimal(c: str) -> str:
    return _DECIMAL.format(c=c)


_FLAGS = [
    "low_load_serving",
    "medium_load_serving",
    "high_load_serving",
    "very_high_load_serving",
    "low_regulatory_compliance",
    "medium_regulatory_compliance",
    "high_regulatory_compliance",
    "very_high_regulatory_compliance",
]

SCORING_LAYERS_SQL = f"""
WITH
run AS (SELECT current_date AS run_date),
cc_p AS (SELECT max(file_year * 100 + file_month) AS p FROM customer_count),
ls_p AS (SELECT max(file_year * 100 + file_month) AS p FROM load_serving_regulatory_compliance),
reg_p AS (SELECT max(file_year * 100 + file_month) AS p FROM dim_characteristics_l1),
rat_p AS (SELECT max(file_year * 100 + file_month) AS p FROM fact_characteristics_l2),
rat_d AS (SELECT max(execution_date) AS d FROM fact_characteristics_l2),
dim_cc AS (
  SELECT substation, equip, asset_dx,
         {_decimal('primary_voltage')} AS primary_voltage,
         {_decimal('secondary_voltage')} AS secondary_voltage,
         {_whole('sum_of_customers')} AS sum_of_customers,
         file_year, file_month
  FROM customer_count WHERE file_year * 100 + file_month = (SELECT p FROM cc_p)),
dim_ls AS (
  SELECT equip, serial_num, subst, bank_dx,
         {_decimal('high_side_voltage')} AS high_side_voltage,
         {_decimal('base_nameplate_kva')} AS base_nameplate_kva,
         {_whole('const_yr', 'INTEGER')} AS const_yr,
         {', '.join(_whole(f, 'INTEGER') + ' AS ' + f for f in _FLAGS)},
         file_year, file_month
  FROM load_serving_regulatory_compliance WHERE file_year * 100 + file_month = (SELECT p FROM ls_p)),
reg AS (SELECT equip FROM dim_characteristics_l1 WHERE file_year * 100 + file_month = (SELECT p FROM reg_p)),
fact_ls AS (
  SELECT r.equip, d.serial_num, d.subst, d.bank_dx, d.high_side_voltage, d.base_nameplate_kva, d.const_yr,
         {', '.join('d.' + f for f in _FLAGS)},
         CASE WHEN d.low_load_serving = 1 THEN 1 WHEN d.medium_load_serving = 2 THEN 2
              WHEN d.high_load_serving = 3 THEN 3 WHEN d.very_high_load_serving = 4 THEN 4 ELSE 1 END
           AS load_serving_capability_score,
         CASE WHEN d.low_regulatory_compliance = 1 THEN 1 WHEN d.medium_regulatory_compliance = 2 THEN 2
              WHEN d.high_regulatory_compliance = 3 THEN 3 WHEN d.very_high_regulatory_compliance = 4 THEN 4 ELSE 1 END
           AS regulatory_compliance_score,
         (SELECT run_date FROM run) AS execution_date,
         CAST(greatest((SELECT p FROM ls_p), (SELECT p FROM reg_p)) // 100 AS INTEGER) AS file_year,
         CAST(greatest((SELECT p FROM ls_p), (SELECT p FROM reg_p)) % 100 AS INTEGER) AS file_month
  FROM reg r LEFT JOIN dim_ls d ON r.equip = d.equip),
fact_cc AS (
  SELECT r.equip, d.substation, d.asset_dx, d.primary_voltage, d.secondary_voltage, d.sum_of_customers,
         CASE WHEN d.sum_of_customers = 0 THEN 1 WHEN d.sum_of_customers <= 499 THEN 2
              WHEN d.sum_of_customers <= 5000 THEN 3 WHEN d.sum_of_customers > 5000 THEN 4 END AS customer_impact,
         (SELECT run_date FROM run) AS execution_date,
         CAST(greatest((SELECT p FROM cc_p), (SELECT p FROM reg_p)) // 100 AS INTEGER) AS file_year,
         CAST(greatest((SELECT p FROM cc_p), (SELECT p FROM reg_p)) % 100 AS INTEGER) AS file_month
  FROM reg r LEFT JOIN dim_cc d ON r.equip = d.equip),
quality AS (
  SELECT a.equip, a.serial_num, a.system_restoration, a.reputation, c.customer_impact,
         l.load_serving_capability_score, l.regulatory_compliance_score,
         greatest(c.customer_impact, l.load_serving_capability_score, a.system_restoration,
                  l.regulatory_compliance_score, a.reputation) AS quality_of_supply_score,
         a.file_year AS file_year_characteristics, a.file_month AS file_month_characteristics,
         c.file_year AS file_year_customer, c.file_month AS file_month_customer,
         l.file_year AS file_year_load_serving_regulatory, l.file_month AS file_month_load_serving_regulatory,
         (SELECT run_date FROM run) AS execution_date
  FROM (SELECT * FROM fact_characteristics_l2 WHERE file_year * 100 + file_month = (SELECT p FROM rat_p)) a
  LEFT JOIN fact_cc c ON a.equip = c.equip
  LEFT JOIN fact_ls l ON a.equip = l.equip),
weighted AS (
  SELECT a.equip, a.safety, a.environmental, q.quality_of_supply_score, a.financial,
         COALESCE(a.safety, 0) * CAST(0.25 AS DOUBLE) + COALESCE(a.environmental, 0) * CAST(0.15 AS DOUBLE)
           + COALESCE(q.quality_of_supply_score, 0) * CAST(0.3 AS DOUBLE) + a.financial * CAST(0.3 AS DOUBLE) AS raw_score,
         COALESCE(a.safety, 0) * 0.25 + COALESCE(a.environmental, 0) * 0.15
           + COALESCE(q.quality_of_supply_score, 0) * 0.3 + a.financial * 0.3 AS exact_score,
         q.execution_date AS execution_date_quality_of_supply,
         a.execution_date AS execution_date_sap_characteristics,
         (SELECT run_date FROM run) AS execution_date
  FROM (SELECT * FROM fact_characteristics_l2 WHERE execution_date = (SELECT d FROM rat_d)) a
  LEFT JOIN quality q ON a.equip = q.equip),
score AS (
  SELECT equip, safety, environmental, quality_of_supply_score, financial,
         CAST(round(CAST(CAST(raw_score AS VARCHAR) AS DECIMAL(38, 20)), 1) AS DOUBLE) AS criticality_score,
         execution_date_quality_of_supply, execution_date_sap_characteristics, execution_date
  FROM weighted),
score_exact AS (
  SELECT equip, safety, environmental, quality_of_supply_score, financial,
         CAST(round(CAST(exact_score AS DECIMAL(18, 4)), 1) AS DOUBLE) AS criticality_score,
         execution_date_quality_of_supply, execution_date_sap_characteristics, execution_date
  FROM weighted)
"""

DIM_CUSTOMER_COUNT_L1_SQL = SCORING_LAYERS_SQL + "SELECT * FROM dim_cc"
DIM_LOAD_SERVING_L1_SQL = SCORING_LAYERS_SQL + "SELECT * FROM dim_ls"
FACT_LOAD_SERVING_L2_SQL = SCORING_LAYERS_SQL + "SELECT * FROM fact_ls"
FACT_CUSTOMER_COUNT_L2_SQL = SCORING_LAYERS_SQL + "SELECT * FROM fact_cc"
QUALITY_OF_SUPPLY_L3_SQL = SCORING_LAYERS_SQL + "SELECT * FROM quality"
CRITICALITY_SCORE_SQL = SCORING_LAYERS_SQL + "SELECT * FROM score"
CRITICALITY_SCORE_EXACT_SQL = SCORING_LAYERS_SQL + "SELECT * FROM score_exact"

# Snapshot in force one year before the newest customer-count period.
CUSTOMER_COUNT_AS_OF_SQL = """
WITH newest AS (SELECT max(file_year * 100 + file_month) AS p FROM customer_count),
chosen AS (SELECT max(file_year * 100 + file_month) AS p FROM customer_count
           WHERE file_year * 100 + file_month <= (SELECT p - 100 FROM newest))
SELECT * FROM customer_count WHERE file_year * 100 + file_month = (SELECT p FROM chosen)
"""


def scoring_as_of_sql(days: str) -> str:
    """CTEs scoring every day ``d`` of ``days`` as a backfill with run day and as-of ``d``.

    A day whose inputs lack a snapshot by then is left out (``ok``). The final
    CTE ``score`` carries the day in column ``d``.
    """

    def period(table: str) -> str:
        return (
            f"SELECT d, max(file_year * 100 + file_month) AS p FROM days JOIN {table} "
            f"ON file_year * 100 + file_month <= year(d) * 100 + month(d) GROUP BY d"
        )

    return f"""
WITH
days AS ({days}),
cc_p AS ({period('customer_count')}),
ls_p AS ({period('load_serving_regulatory_compliance')}),
reg_p AS ({period('dim_characteristics_l1')}),
rat_p AS ({period('fact_characteristics_l2')}),
rat_d AS (SELECT d, max(execution_date) AS x FROM days JOIN fact_characteristics_l2 ON execution_date <= d GROUP BY d),
ok AS (SELECT d, cc_p.p AS cc, ls_p.p AS ls, reg_p.p AS rg, rat_p.p AS rt, rat_d.x AS rx
       FROM days JOIN cc_p USING (d) JOIN ls_p USING (d) JOIN reg_p USING (d) JOIN rat_p USING (d) JOIN rat_d USING (d)),
dim_cc AS (
  SELECT ok.d, c.equip, {_whole('c.sum_of_customers')} AS sum_of_customers, ok.cc AS p
  FROM ok JOIN customer_count c ON c.file_year * 100 + c.file_month = ok.cc),
dim_ls AS (
  SELECT ok.d, l.equip, ok.ls AS p,
         {', '.join(_whole('l.' + f, 'INTEGER') + ' AS ' + f for f in _FLAGS)}
  FROM ok JOIN load_serving_regulatory_compliance l ON l.file_year * 100 + l.file_month = ok.ls),
reg AS (SELECT ok.d, r.equip FROM ok JOIN dim_characteristics_l1 r ON r.file_year * 100 + r.file_month = ok.rg),
fact_ls AS (
  SELECT r.d, r.equip,
         CASE WHEN x.low_load_serving = 1 THEN 1 WHEN x.medium_load_serving = 2 THEN 2
              WHEN x.high_load_serving = 3 THEN 3 WHEN x.very_high_load_serving = 4 THEN 4 ELSE 1 END AS ls_score,
         CASE WHEN x.low_regulatory_compliance = 1 THEN 1 WHEN x.medium_regulatory_compliance = 2 THEN 2
              WHEN x.high_regulatory_compliance = 3 THEN 3 WHEN x.very_high_regulatory_compliance = 4 THEN 4 ELSE 1 END AS rc_score
  FROM reg r LEFT JOIN dim_ls x ON x.d = r.d AND x.equip = r.equip),
fact_cc AS (
  SELECT r.d, r.equip,
         CASE WHEN x.sum_of_customers = 0 THEN 1 WHEN x.sum_of_customers <= 499 THEN 2
              WHEN x.sum_of_customers <= 5000 THEN 3 WHEN x.sum_of_customers > 5000 THEN 4 END AS customer_impact
  FROM reg r LEFT JOIN dim_cc x ON x.d = r.d AND x.equip = r.equip),
quality AS (
  SELECT a.d, a.equip,
         greatest(c.customer_impact, l.ls_score, a.system_restoration, l.rc_score, a.reputation) AS quality_of_supply_score
  FROM (SELECT ok.d, f.* FROM ok JOIN fact_characteristics_l2 f ON f.file_year * 100 + f.file_month = ok.rt) a
  LEFT JOIN fact_cc c ON c.d = a.d AND c.equip = a.equip
  LEFT JOIN fact_ls l ON l.d = a.d AND l.equip = a.equip),
score AS (
  SELECT a.d, a.equip, a.safety, a.environmental, q.quality_of_supply_score, a.financial,
         CAST(round(CAST(CAST(
           COALESCE(a.safety, 0) * CAST(0.25 AS DOUBLE) + COALESCE(a.environmental, 0) * CAST(0.15 AS DOUBLE)
           + COALESCE(q.quality_of_supply_score, 0) * CAST(0.3 AS DOUBLE) + a.financial * CAST(0.3 AS DOUBLE)
           AS VARCHAR) AS DECIMAL(38, 20)), 1) AS DOUBLE) AS criticality_score,
         CASE WHEN q.equip IS NOT NULL THEN a.d END AS execution_date_quality_of_supply,
         a.execution_date AS execution_date_sap_characteristics,
         a.d AS execution_date
  FROM (SELECT ok.d, f.* FROM ok JOIN fact_characteristics_l2 f ON f.execution_date = ok.rx) a
  LEFT JOIN quality q ON q.d = a.d AND q.equip = a.equip)
"""


_PREVIOUS_RATINGS_DAY = """SELECT COALESCE(
  max(execution_date) FILTER (WHERE execution_date < (SELECT max(execution_date) FROM fact_characteristics_l2)),
  max(execution_date)) AS d FROM fact_characteristics_l2"""

_SCORE_COLUMNS = (
    "equip, safety, environmental, quality_of_supply_score, financial, criticality_score, "
    "execution_date_quality_of_supply, execution_date_sap_characteristics, execution_date"
)

CRITICALITY_SCORING_BACKFILL_SQL = scoring_as_of_sql(_PREVIOUS_RATINGS_DAY) + f"SELECT {_SCORE_COLUMNS} FROM score"

CRITICALITY_HISTORY_SQL = (
    scoring_as_of_sql("SELECT DISTINCT execution_date AS d FROM fact_characteristics_l2 WHERE execution_date IS NOT NULL")
    + f"SELECT d AS as_of, {_SCORE_COLUMNS} FROM score"
)

SCORE_DRIFT_BETWEEN_RUNS_SQL = scoring_as_of_sql(
    f"SELECT d FROM ({_PREVIOUS_RATINGS_DAY}) UNION SELECT max(execution_date) FROM fact_characteristics_l2"
) + f""",
best AS (SELECT d, equip, max(criticality_score) AS s FROM score WHERE criticality_score IS NOT NULL GROUP BY d, equip),
old AS (SELECT equip, s FROM best WHERE d = ({_PREVIOUS_RATINGS_DAY})),
new AS (SELECT equip, s FROM best WHERE d = (SELECT max(execution_date) FROM fact_characteristics_l2))
SELECT COALESCE(o.equip, n.equip) AS equip, o.s AS old_score, n.s AS new_score, n.s - o.s AS change
FROM old o FULL JOIN new n ON o.equip = n.equip
WHERE o.s IS DISTINCT FROM n.s
"""

SCORING_RUN_AUDIT_SQL = SCORING_LAYERS_SQL + """,
periods AS (
  SELECT 'dim_customer_count_l1' AS layer, (SELECT p FROM cc_p) AS p, (SELECT count(*) FROM dim_cc) AS rows
  UNION ALL SELECT 'dim_load_serving_regulatory_compliance_l1', (SELECT p FROM ls_p), (SELECT count(*) FROM dim_ls)
  UNION ALL SELECT 'fact_load_serving_regulatory_compliance_l2', greatest((SELECT p FROM ls_p), (SELECT p FROM reg_p)),
                   (SELECT count(*) FROM fact_ls)
  UNION ALL SELECT 'fact_customer_count_l2', greatest((SELECT p FROM cc_p), (SELECT p FROM reg_p)),
                   (SELECT count(*) FROM fact_cc)),
days AS (
  SELECT 'fact_quality_of_supply_l3' AS layer, (SELECT count(*) FROM quality) AS rows
  UNION ALL SELECT 'fact_criticalityscore_l4', (SELECT count(*) FROM score))
SELECT layer, 'file_year=' || CAST(p // 100 AS VARCHAR) || '/file_month=' || CAST(p % 100 AS VARCHAR) AS partition,
       rows, CAST(1 AS BIGINT) AS partitions
FROM periods
UNION ALL
SELECT layer, 'execution_date=' || strftime(current_date, '%Y-%m-%d'), rows, CAST(1 AS BIGINT) FROM days
"""

SCORE_CHANGE_REASONS_SQL = scoring_as_of_sql(
    f"SELECT d FROM ({_PREVIOUS_RATINGS_DAY}) UNION SELECT max(execution_date) FROM fact_characteristics_l2"
) + f""",
per AS (
  SELECT s.d, s.equip, max(s.criticality_score) AS score, max(s.safety) AS safety, max(s.environmental) AS environmental,
         max(s.financial) AS financial, max(s.quality_of_supply_score) AS quality
  FROM score s WHERE s.equip IS NOT NULL GROUP BY s.d, s.equip),
cc AS (SELECT d, equip, max(customer_impact) AS impact FROM fact_cc GROUP BY d, equip),
ls AS (SELECT d, equip, max(ls_score) AS load, max(rc_score) AS regulatory FROM fact_ls GROUP BY d, equip),
rg AS (SELECT DISTINCT d, equip FROM reg),
side AS (
  SELECT p.*, cc.impact, ls.load, ls.regulatory, rg.equip IS NOT NULL AS registered
  FROM per p LEFT JOIN cc USING (d, equip) LEFT JOIN ls USING (d, equip) LEFT JOIN rg USING (d, equip)),
o AS (SELECT * FROM side WHERE d = ({_PREVIOUS_RATINGS_DAY})),
n AS (SELECT * FROM side WHERE d = (SELECT max(execution_date) FROM fact_characteristics_l2))
SELECT COALESCE(o.equip, n.equip) AS equip, o.score AS old_score, n.score AS new_score,
  list_filter([
    CASE WHEN o.safety IS DISTINCT FROM n.safety OR o.environmental IS DISTINCT FROM n.environmental
              OR o.financial IS DISTINCT FROM n.financial THEN 'ratings' END,
    CASE WHEN o.quality IS DISTINCT FROM n.quality THEN 'quality_of_supply' END,
    CASE WHEN o.impact IS DISTINCT FROM n.impact THEN 'customer_impact' END,
    CASE WHEN o.load IS DISTINCT FROM n.load THEN 'load_serving' END,
    CASE WHEN o.regulatory IS DISTINCT FROM n.regulatory THEN 'regulatory_compliance' END,
    CASE WHEN o.registered IS DISTINCT FROM n.registered THEN 'registration' END], lambda x: x IS NOT NULL) AS reasons
FROM o FULL JOIN n ON o.equip = n.equip
WHERE (o.score IS NOT NULL OR n.score IS NOT NULL) AND o.score IS DISTINCT FROM n.score
"""
