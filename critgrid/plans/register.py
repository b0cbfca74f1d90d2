"""Asset register history: additions and removals, versions, and current state.

The register arrives as quarterly snapshots. Three views of it:

- :func:`register_changes` lists assets added or removed between neighbouring snapshots.
- :func:`asset_register_scd2` keeps a slowly changing history: one version per
  unbroken run of identical attributes.
- :func:`merge_current_asset_state` keeps one row per asset with its latest attributes.

The last two are maintained incrementally: each snapshot is merged into a
stored table, one period at a time, the way new register snapshots arrive.
Merges rewrite only the parts of the table whose assets changed and take effect at
once (:mod:`critgrid.sources.versions`); merging an already applied period changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from critgrid.sources import tables
from critgrid.sources.storage import Warehouse
from critgrid.sources.versions import add_version, newest_version, read_version

ATTRIBUTES = ["serial_num", "substation", "asset_class", "in_service_date"]

SCD2_SCHEMA = (
    "equip string, serial_num string, substation string, asset_class string, in_service_date date, "
    "valid_from date, valid_to date, is_current boolean"
)
CURRENT_STATE_SCHEMA = (
    "equip string, serial_num string, substation string, asset_class string, in_service_date date, "
    "last_year int, last_month int, active boolean"
)


def _register(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_table(spark, source_dir, tables.REGISTER)


def register_periods(register: DataFrame) -> list[tuple[int, int]]:
    """Distinct register periods, oldest first (a few per year, so brought to the driver)."""
    rows = register.select("file_year", "file_month").distinct().collect()
    return sorted((r["file_year"], r["file_month"]) for r in rows)


def _period_sequence(register: DataFrame) -> DataFrame:
    """Distinct periods with their position and the next period (one row per period)."""
    periods = register.select("file_year", "file_month").distinct()
    order = Window.orderBy("file_year", "file_month")
    return periods.select(
        "file_year",
        "file_month",
        F.row_number().over(order).alias("idx"),
        F.lead("file_year").over(order).alias("next_year"),
        F.lead("file_month").over(order).alias("next_month"),
    )


def register_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assets added to or removed from the register between neighbouring snapshots."""
    reg = _register(spark, source_dir)
    present = reg.select("equip", "file_year", "file_month").distinct()
    seq = _period_sequence(reg)
    nxt = seq.where(F.col("next_year").isNotNull())
    # Each period's assets, carried to the next period, against that period's assets.
    carried = present.join(nxt, ["file_year", "file_month"]).select(
        "equip", F.col("next_year").alias("file_year"), F.col("next_month").alias("file_month")
    )
    removed = carried.join(present, ["equip", "file_year", "file_month"], "left_anti").withColumn("change", F.lit("removed"))
    later = present.join(seq.where(F.col("idx") > 1).select("file_year", "file_month"), ["file_year", "file_month"], "left_semi")
    added = later.join(carried, ["equip", "file_year", "file_month"], "left_anti").withColumn("change", F.lit("added"))
    return added.unionByName(removed).select("file_year", "file_month", "equip", "change")


def register_attribute_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per register snapshot and attribute: assets whose attribute differs from the previous snapshot.

    Only assets present in both neighbouring snapshots count; NULL equals
    NULL. A snapshot sharing no asset with the previous one has no rows. Rows are reduced to one per asset and period, then each snapshot is
    joined to the previous one on (asset, position), which no key can skew.
    """
    reg = _register(spark, source_dir)
    seq = _period_sequence(reg).select("file_year", "file_month", "idx")
    rows = (
        reg.select("equip", *ATTRIBUTES, "file_year", "file_month")
        .dropDuplicates(["equip", "file_year", "file_month"])
        .join(seq, ["file_year", "file_month"])
    )
    prev = rows.select("equip", (F.col("idx") + 1).alias("idx"), *[F.col(a).alias(f"prev_{a}") for a in ATTRIBUTES])
    pairs = rows.join(prev, ["equip", "idx"], "inner")
    changed = F.array(
        *[F.struct(F.lit(a).alias("attribute"), (~F.col(a).eqNullSafe(F.col(f"prev_{a}"))).alias("changed")) for a in ATTRIBUTES]
    )
    cells = pairs.select("file_year", "file_month", F.explode(changed).alias("c"))
    counts = cells.groupBy("file_year", "file_month", F.col("c.attribute").alias("attribute")).agg(
        F.count_if("c.changed").alias("changed_assets"),
        F.count(F.lit(1)).alias("compared_assets"),
    )
    return counts.select("file_year", "file_month", "attribute", "changed_assets", "compared_assets")


def _first_day(year: Column, month: Column) -> Column:
    return F.make_date(year, month, F.lit(1))


def _sequence(spark: SparkSession, periods: list[tuple[int, int]]) -> DataFrame:
    """Pending periods with their position (from 1) and the period after each."""
    rows = [
        (y, m, i + 1, *(periods[i + 1] if i + 1 < len(periods) else (None, None)))
        for i, (y, m) in enumerate(periods)
    ]
    return spark.createDataFrame(rows, "file_year int, file_month int, idx int, next_year int, next_month int")


def merge_scd2(history: DataFrame, register: DataFrame, periods: list[tuple[int, int]]) -> DataFrame:
    """Merge register snapshots of ``periods`` (ascending, all newer than ``history``) into a version history.

    Open versions take part as rows of the last applied period (position 0),
    so a run that continues keeps its ``valid_from``. A run ends where the
    asset is absent or its attributes change (NULL equals NULL); its
    ``valid_to`` is the first day of the next period, NULL when it reaches the
    newest one. Closed versions are kept as they are. Rows are reduced to one
    per asset and period first, so the per-asset window holds one row per period.
    """
    spark = register.sparkSession
    seq = _sequence(spark, periods)
    first_y, first_m = periods[0]
    open_rows = history.where(F.col("valid_to").isNull()).select(
        "equip",
        *ATTRIBUTES,
        F.lit(0).alias("idx"),
        F.lit(first_y).alias("next_year"),
        F.lit(first_m).alias("next_month"),
        F.lit(None).cast("int").alias("file_year"),
        F.lit(None).cast("int").alias("file_month"),
        F.col("valid_from").alias("kept_from"),
    )
    new_rows = (
        register.select("equip", *ATTRIBUTES, "file_year", "file_month")
        .dropDuplicates(["equip", "file_year", "file_month"])
        .join(seq, ["file_year", "file_month"])
        .select(
            "equip", *ATTRIBUTES, "idx", "next_year", "next_month", "file_year", "file_month",
            F.lit(None).cast("date").alias("kept_from"),
        )
    )
    rows = open_rows.unionByName(new_rows)
    w = Window.partitionBy("equip").orderBy("idx")
    same_as_prev = F.lag("idx").over(w) == F.col("idx") - 1
    for a in ATTRIBUTES:
        same_as_prev = same_as_prev & F.lag(a).over(w).eqNullSafe(F.col(a))
    starts = rows.withColumn("starts", F.when(F.coalesce(same_as_prev, F.lit(False)), 0).otherwise(1))
    runs = starts.withColumn("run", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per_run = runs.groupBy("equip", "run").agg(
        F.min(F.struct("idx", "file_year", "file_month", "kept_from", *ATTRIBUTES)).alias("start"),
        F.max(F.struct("idx", "next_year", "next_month")).alias("end"),
    )
    valid_from = F.coalesce(F.col("start.kept_from"), _first_day(F.col("start.file_year"), F.col("start.file_month")))
    valid_to = F.when(F.col("end.next_year").isNotNull(), _first_day(F.col("end.next_year"), F.col("end.next_month")))
    merged = per_run.select(
        "equip",
        *[F.col(f"start.{a}").alias(a) for a in ATTRIBUTES],
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
    return history.where(F.col("valid_to").isNotNull()).unionByName(merged)


def scd2_versions(register: DataFrame) -> DataFrame:
    """Versions of every asset over all register periods at once."""
    empty = register.sparkSession.createDataFrame([], SCD2_SCHEMA)
    return merge_scd2(empty, register, register_periods(register))


def merge_current_state(state: DataFrame, register: DataFrame, periods: list[tuple[int, int]]) -> DataFrame:
    """Upsert register snapshots of ``periods`` (ascending, newer than ``state``) into a one-row-per-asset state.

    Each asset seen in ``periods`` takes its attributes from its newest one;
    assets absent from the newest period become inactive and stay.
    """
    newest = periods[-1]
    wanted = F.struct("file_year", "file_month").isin([F.struct(F.lit(y), F.lit(m)) for y, m in periods])
    latest = (
        register.where(wanted)
        .groupBy("equip")
        .agg(F.max(F.struct("file_year", "file_month", *ATTRIBUTES)).alias("r"))
    )
    fresh = latest.select(
        "equip",
        *[F.col(f"r.{a}").alias(a) for a in ATTRIBUTES],
        F.col("r.file_year").alias("last_year"),
        F.col("r.file_month").alias("last_month"),
        ((F.col("r.file_year") == newest[0]) & (F.col("r.file_month") == newest[1])).alias("active"),
    )
    gone = state.join(fresh.select("equip"), "equip", "left_anti").withColumn("active", F.lit(False))
    return gone.unionByName(fresh)


@dataclass(frozen=True)
class Merged:
    """A table kept by merging register snapshots: its columns, and how snapshots are merged into its rows.

    ``pack`` turns rows into the form they are stored in, ``unpack`` turns them back given the newest merged period.
    """

    schema: str
    merge: Callable[[DataFrame, DataFrame, list[tuple[int, int]]], DataFrame]
    pack: Callable[[DataFrame], DataFrame] = lambda rows: rows
    unpack: Callable[[DataFrame, int], DataFrame] = lambda rows, newest: rows


def _without_newest(state: DataFrame) -> DataFrame:
    """Assets in the newest snapshot are stored without its period, so that a snapshot changes only assets that changed."""
    return state.withColumns({c: F.when(~F.col("active"), F.col(c)) for c in ("last_year", "last_month")})


def _with_newest(state: DataFrame, newest: int) -> DataFrame:
    year, month = divmod(newest, 100)
    return state.withColumns({"last_year": F.coalesce("last_year", F.lit(year)), "last_month": F.coalesce("last_month", F.lit(month))})


REGISTER_HISTORY = Merged(SCD2_SCHEMA, merge_scd2)
CURRENT_STATE = Merged(CURRENT_STATE_SCHEMA, merge_current_state, _without_newest, _with_newest)


def merge_periods(
    spark: SparkSession, register: DataFrame, location: str, kept: Merged, one_at_a_time: bool = False
) -> DataFrame:
    """Merge every register period that the table at ``location`` lacks and return the table's rows.

    Pending periods are merged in one step, or one after another with
    ``one_at_a_time=True``; both give the same table. Applied periods are
    skipped. A period that arrives after a newer one was merged changes what
    came after it, so the table is then merged again from all periods. A merge
    that was stopped is started again; until it ends, readers find the version before.
    """
    version = newest_version(spark, location)
    applied = version.applied if version else frozenset()
    periods = register_periods(register)
    pending = [(year, month) for year, month in periods if year * 100 + month not in applied]
    start_again = any(year * 100 + month < max(applied, default=0) for year, month in pending)
    if start_again:
        pending, applied = periods, frozenset()

    def stored() -> DataFrame:
        return kept.unpack(read_version(spark, location, version, kept.schema), max(version.applied, default=0) if version else 0)

    for batch in ([p] for p in pending) if one_at_a_time else [pending] if pending else []:
        current = stored() if applied else spark.createDataFrame([], kept.schema)
        applied |= {year * 100 + month for year, month in batch}
        version = add_version(kept.pack(kept.merge(current, register, batch)), "equip", location, version, applied)
    return stored()


def asset_register_scd2(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Slowly changing history of register attributes, merged period by period into a stored table."""
    wh = warehouse or Warehouse.fresh(spark)
    return merge_periods(spark, _register(spark, source_dir), wh.path("asset_register_history"), REGISTER_HISTORY)


def merge_current_asset_state(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Current register state, one row per asset, upserted period by period into a stored table."""
    wh = warehouse or Warehouse.fresh(spark)
    return merge_periods(spark, _register(spark, source_dir), wh.path("asset_current_state"), CURRENT_STATE)


# ---------------------------------------------------------------------------
# The same results as DuckDB statements.

REGISTER_CHANGES_SQL = """
WITH p AS (SELECT DISTINCT equip, file_year, file_month FROM dim_characteristics_l1),
s AS (SELECT file_year, file_month, row_number() OVER (ORDER BY file_year, file_month) AS idx
      FROM (SELECT DISTINCT file_year, file_month FROM dim_characteristics_l1)),
ps AS (SELECT p.equip, s.idx, s.file_year, s.file_month FROM p JOIN s USING (file_year, file_month))
SELECT cur.file_year, cur.file_month, cur.equip, 'added' AS change
FROM ps cur WHERE cur.idx > 1
  AND NOT EXISTS (SELECT 1 FROM ps prev WHERE prev.equip = cur.equip AND prev.idx = cur.idx - 1)
UNION ALL
SELECT s.file_year, s.file_month, prev.equip, 'removed'
FROM ps prev JOIN s ON s.idx = prev.idx + 1
WHERE NOT EXISTS (SELECT 1 FROM ps cur WHERE cur.equip = prev.equip AND cur.idx = prev.idx + 1)
"""

ASSET_REGISTER_SCD2_SQL = """
WITH s AS (SELECT file_year, file_month, row_number() OVER (ORDER BY file_year, file_month) AS idx
           FROM (SELECT DISTINCT file_year, file_month FROM dim_characteristics_l1)),
r AS (SELECT DISTINCT d.equip, d.serial_num, d.substation, d.asset_class, d.in_service_date, s.idx
      FROM dim_characteristics_l1 d JOIN s USING (file_year, file_month)),
m AS (SELECT *, CASE WHEN lag(idx) OVER w = idx - 1
                       AND lag(serial_num) OVER w IS NOT DISTINCT FROM serial_num
                       AND lag(substation) OVER w IS NOT DISTINCT FROM substation
                       AND lag(asset_class) OVER w IS NOT DISTINCT FROM asset_class
                       AND lag(in_service_date) OVER w IS NOT DISTINCT FROM in_service_date
                  THEN 0 ELSE 1 END AS starts
      FROM r WINDOW w AS (PARTITION BY equip ORDER BY idx)),
g AS (SELECT *, sum(starts) OVER (PARTITION BY equip ORDER BY idx ROWS UNBOUNDED PRECEDING) AS run FROM m),
v AS (SELECT equip, run, any_value(serial_num) AS serial_num, any_value(substation) AS substation,
             any_value(asset_class) AS asset_class, any_value(in_service_date) AS in_service_date,
             min(idx) AS lo, max(idx) AS hi
      FROM g GROUP BY equip, run)
SELECT v.equip, v.serial_num, v.substation, v.asset_class, v.in_service_date,
       make_date(a.file_year, a.file_month, 1) AS valid_from,
       CASE WHEN b.file_year IS NOT NULL THEN make_date(b.file_year, b.file_month, 1) END AS valid_to,
       b.file_year IS NULL AS is_current
FROM v JOIN s a ON a.idx = v.lo LEFT JOIN s b ON b.idx = v.hi + 1
"""

MERGE_CURRENT_ASSET_STATE_SQL = """
WITH r AS (SELECT DISTINCT equip, serial_num, substation, asset_class, in_service_date, file_year, file_month
           FROM dim_characteristics_l1),
l AS (SELECT *, row_number() OVER (PARTITION BY equip ORDER BY file_year DESC, file_month DESC) AS rn FROM r),
newest AS (SELECT max(file_year * 100 + file_month) AS p FROM dim_characteristics_l1)
SELECT equip, serial_num, substation, asset_class, in_service_date, file_year AS last_year, file_month AS last_month,
       file_year * 100 + file_month = (SELECT p FROM newest) AS active
FROM l WHERE rn = 1
"""

REGISTER_ATTRIBUTE_CHANGES_SQL = """
WITH s AS (SELECT file_year, file_month, row_number() OVER (ORDER BY file_year, file_month) AS idx
           FROM (SELECT DISTINCT file_year, file_month FROM dim_characteristics_l1)),
r AS (SELECT DISTINCT ON (equip, file_year, file_month) d.equip, d.serial_num, d.substation, d.asset_class,
             d.in_service_date, s.file_year, s.file_month, s.idx
      FROM dim_characteristics_l1 d JOIN s USING (file_year, file_month)),
p AS (SELECT c.file_year, c.file_month,
             c.serial_num IS DISTINCT FROM o.serial_num AS serial_num,
             c.substation IS DISTINCT FROM o.substation AS substation,
             c.asset_class IS DISTINCT FROM o.asset_class AS asset_class,
             c.in_service_date IS DISTINCT FROM o.in_service_date AS in_service_date
      FROM r c JOIN r o ON c.equip = o.equip AND c.idx = o.idx + 1)
SELECT file_year, file_month, attribute, count(*) FILTER (WHERE changed) AS changed_assets, count(*) AS compared_assets
FROM p UNPIVOT (changed FOR attribute IN (serial_num, substation, asset_class, in_service_date))
GROUP BY ALL
"""
