"""The criticality scoring run: six stages from raw snapshots to one score per asset.

Two ways to run the same stages:

- :func:`score_in_memory` composes all stages as one lazy plan and stores
  nothing; Catalyst plans the five joins together.
- :func:`run_stored` stores every layer as a partitioned Parquet table, each
  stage reading the stored output of the stages before it, as a production
  run does. Period layers are replaced one period at a time, run-day layers
  one day at a time, so a rerun or a restart after a failed stage reproduces
  the same tables and never touches other partitions.

Snapshot choice (per input, resolved once per run): the newest period, or
with ``as_of`` the newest period whose first day is on or before it; the
final score reads the ratings of their greatest ``execution_date`` (on or
before ``as_of``). A layer-2 fact is stored under the later of its two inputs'
periods.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critgrid.operators.copies import repeat_copies
from critgrid.operators.snapshots import (
    Period,
    newest_catalog_date,
    newest_catalog_period,
    newest_date,
    newest_of,
    newest_periods,
    period_filter,
    rows_of_period,
)
from critgrid.plans import stages
from critgrid.sources import tables
from critgrid.sources.storage import PERIOD_COLUMNS, Warehouse, overwrite_partition, read_partition

DIM_CUSTOMER_COUNT = "dim_customer_count_l1"
DIM_LOAD_SERVING = "dim_load_serving_regulatory_compliance_l1"
FACT_LOAD_SERVING = "fact_load_serving_regulatory_compliance_l2"
FACT_CUSTOMER_COUNT = "fact_customer_count_l2"
FACT_QUALITY_OF_SUPPLY = "fact_quality_of_supply_l3"
FACT_CRITICALITY = "fact_criticalityscore_l4"



@dataclass(frozen=True)
class Snapshot:
    """The part of one table that a stage reads: its rows, and its period if it is stored by period."""

    rows: DataFrame
    period: Period | None = None


@dataclass(frozen=True)
class Stage:
    """One stored layer.

    ``reads`` names the tables it reads: raw inputs or other stages' outputs.
    ``build`` gets the run day and their snapshots in that order, and returns
    the layer's rows and the partition they replace.
    """

    output: str
    reads: tuple[str, ...]
    build: Callable[..., tuple[DataFrame, dict]]


def _period_spec(*periods: Period | None) -> dict:
    """The partition of the latest of ``periods``."""
    year, month = newest_of(list(periods))
    return {"file_year": year, "file_month": month}


def _dim_customer_count(run_day: dt.date, counts: Snapshot) -> tuple[DataFrame, dict]:
    return stages.conform_customer_count(counts.rows), _period_spec(counts.period)


def _dim_load_serving(run_day: dt.date, flags: Snapshot) -> tuple[DataFrame, dict]:
    return stages.conform_load_serving(flags.rows), _period_spec(flags.period)


def _fact_load_serving(run_day: dt.date, dim: Snapshot, register: Snapshot) -> tuple[DataFrame, dict]:
    return stages.score_load_serving(dim.rows, register.rows, run_day), _period_spec(dim.period, register.period)


def _fact_customer_count(run_day: dt.date, dim: Snapshot, register: Snapshot) -> tuple[DataFrame, dict]:
    return stages.band_customer_count(dim.rows, register.rows, run_day), _period_spec(dim.period, register.period)


def _quality_of_supply(run_day: dt.date, ratings: Snapshot, customers: Snapshot, tiers: Snapshot) -> tuple[DataFrame, dict]:
    facts = [fact.rows.where(F.col("execution_date") == F.lit(run_day)) for fact in (customers, tiers)]
    return repeat_copies(stages.quality_of_supply(ratings.rows, *facts, run_day)), {"execution_date": run_day}


def _criticality(run_day: dt.date, ratings: Snapshot, quality: Snapshot) -> tuple[DataFrame, dict]:
    return repeat_copies(stages.criticality_score(ratings.rows, quality.rows, run_day)), {"execution_date": run_day}


#: The ratings of their newest day, which the final score reads; layer 3 reads those of the newest period.
RATINGS_DAY = "ratings_day"

SCORING_STAGES = (
    Stage(DIM_CUSTOMER_COUNT, (tables.CUSTOMER_COUNT,), _dim_customer_count),
    Stage(DIM_LOAD_SERVING, (tables.LOAD_SERVING,), _dim_load_serving),
    Stage(FACT_LOAD_SERVING, (DIM_LOAD_SERVING, tables.REGISTER), _fact_load_serving),
    Stage(FACT_CUSTOMER_COUNT, (DIM_CUSTOMER_COUNT, tables.REGISTER), _fact_customer_count),
    Stage(FACT_QUALITY_OF_SUPPLY, (tables.RATINGS, FACT_CUSTOMER_COUNT, FACT_LOAD_SERVING), _quality_of_supply),
    Stage(FACT_CRITICALITY, (RATINGS_DAY, FACT_QUALITY_OF_SUPPLY), _criticality),
)

STAGE_ORDER = tuple(stage.output for stage in SCORING_STAGES)


def needed_stages(until: str) -> list[Stage]:
    """The scoring stages that the layer ``until`` depends on, itself included, in order."""
    wanted = {until}
    for stage in reversed(SCORING_STAGES):
        if stage.output in wanted:
            wanted.update(stage.reads)
    return [stage for stage in SCORING_STAGES if stage.output in wanted]


def resolve_run_date(run_date: dt.date | str | None) -> dt.date:
    """The run day, resolved once per run: today's UTC date unless given."""
    if run_date is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(run_date, dt.datetime):
        return run_date.date()
    if isinstance(run_date, dt.date):
        return run_date
    return dt.date.fromisoformat(str(run_date))


@dataclass(frozen=True)
class RawInputs:
    """The four inputs of the scoring run, each holding all of its periods; None where the stages to run read none."""

    customer_count: DataFrame | None
    load_serving: DataFrame | None
    register: DataFrame | None
    ratings: DataFrame | None
    # Inputs that are catalog tables partitioned by period: input name -> table.
    catalog: tuple[tuple[str, str], ...] = ()

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str, until: str | None = None) -> RawInputs:
        """The inputs as Parquet tables ``<source_dir>/<name>.parquet``: all, or those that the stages up to ``until`` read."""
        names = (tables.CUSTOMER_COUNT, tables.LOAD_SERVING, tables.REGISTER, tables.RATINGS)
        wanted = names if until is None else raw_inputs_of(until)
        return cls(*(tables.read_table(spark, source_dir, name) if name in wanted else None for name in names))

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, customer_count: str, load_serving: str, register: str, ratings: str
    ) -> RawInputs:
        """The inputs as catalog tables (``database.table``) partitioned by ``file_year, file_month``.

        Their newest periods then come from partition metadata, without
        reading data.
        """
        names = {
            tables.CUSTOMER_COUNT: customer_count,
            tables.LOAD_SERVING: load_serving,
            tables.REGISTER: register,
            tables.RATINGS: ratings,
        }
        return cls(
            customer_count=spark.table(customer_count),
            load_serving=spark.table(load_serving),
            register=spark.table(register),
            ratings=spark.table(ratings),
            catalog=tuple(names.items()),
        )


@dataclass(frozen=True)
class Snapshots:
    """The snapshot chosen for each input of one run."""

    customer_count: Period | None
    load_serving: Period | None
    register: Period | None
    ratings: Period | None
    ratings_day: dt.date | None

    @property
    def customer_fact(self) -> Period:
        return newest_of([self.customer_count, self.register])

    @property
    def load_serving_fact(self) -> Period:
        return newest_of([self.load_serving, self.register])


def choose_snapshots(inputs: RawInputs, as_of: dt.date | None = None) -> Snapshots:
    """Resolve every input's snapshot once; fail naming the input that has none.

    Catalog inputs take their newest period from partition metadata; the
    others share one grouped max over their pruned period columns.
    """
    frames = {
        "customer_count": inputs.customer_count,
        "load_serving_regulatory_compliance": inputs.load_serving,
        "dim_characteristics_l1": inputs.register,
        "fact_characteristics_l2": inputs.ratings,
    }
    frames = {name: df for name, df in frames.items() if df is not None}
    catalog = {name: table for name, table in inputs.catalog if name in frames}
    scanned = {name: df for name, df in frames.items() if name not in catalog}
    day_from = "fact_characteristics_l2" if "fact_characteristics_l2" in scanned else "ratings_day"
    if inputs.ratings is not None:
        scanned.setdefault(day_from, inputs.ratings)
    days = {day_from: "execution_date"} if inputs.ratings is not None else {}
    chosen = newest_periods(scanned, as_of, day_column=days) if scanned else {}
    found = {name: chosen[name][0] for name in frames if name not in catalog}
    for name, table in catalog.items():
        try:
            found[name] = newest_catalog_period(frames[name].sparkSession, table, as_of)
        except LookupError:
            found[name] = None
    day = chosen[day_from][1] if days else None
    missing = [name for name, p in found.items() if p is None]
    if days and day is None:
        missing.append("fact_characteristics_l2.execution_date")
    if missing:
        bound = f" on or before {as_of}" if as_of else ""
        raise LookupError(f"no snapshot{bound} in: {', '.join(missing)}")
    return Snapshots(
        customer_count=found.get("customer_count"),
        load_serving=found.get("load_serving_regulatory_compliance"),
        register=found.get("dim_characteristics_l1"),
        ratings=found.get("fact_characteristics_l2"),
        ratings_day=day,
    )


@dataclass(frozen=True)
class Calendar:
    """Every stored period of the four inputs and every ratings day.

    These are a few dozen values, not rows, so they are brought to the driver
    once and every as-of day's snapshots are chosen from them without
    another job.
    """

    periods: dict[str, tuple[Period, ...]]
    ratings_days: tuple[dt.date, ...]

    def snapshots(self, as_of: dt.date | None = None) -> Snapshots:
        """The snapshots a run on ``as_of`` reads; ``LookupError`` if an input has none."""
        bound = (as_of.year, as_of.month) if as_of else None
        chosen = {}
        for name, periods in self.periods.items():
            fit = [p for p in periods if bound is None or p <= bound]
            chosen[name] = max(fit) if fit else None
        days = [d for d in self.ratings_days if as_of is None or d <= as_of]
        missing = [name for name, p in chosen.items() if p is None]
        if not days:
            missing.append("fact_characteristics_l2.execution_date")
        if missing:
            when = f" on or before {as_of}" if as_of else ""
            raise LookupError(f"no snapshot{when} in: {', '.join(missing)}")
        return Snapshots(
            customer_count=chosen["customer_count"],
            load_serving=chosen["load_serving_regulatory_compliance"],
            register=chosen["dim_characteristics_l1"],
            ratings=chosen["fact_characteristics_l2"],
            ratings_day=max(days),
        )


    def snapshots_of_ratings_days(self) -> dict[dt.date, Snapshots]:
        """The snapshots of a run on each ratings day; days on which an input had none are left out."""
        found = {}
        for day in self.ratings_days:
            try:
                found[day] = self.snapshots(day)
            except LookupError:
                continue
        return found


def read_calendar(inputs: RawInputs) -> Calendar:
    """Distinct periods of each input and distinct ratings days, in one job."""
    frames = {
        "customer_count": inputs.customer_count,
        "load_serving_regulatory_compliance": inputs.load_serving,
        "dim_characteristics_l1": inputs.register,
        "fact_characteristics_l2": inputs.ratings,
    }
    parts = [
        df.select(F.lit(name).alias("t"), "file_year", "file_month", F.lit(None).cast("date").alias("d"))
        for name, df in frames.items()
    ]
    parts.append(
        inputs.ratings.select(
            F.lit("ratings_day").alias("t"),
            F.lit(None).cast("int").alias("file_year"),
            F.lit(None).cast("int").alias("file_month"),
            F.col("execution_date").alias("d"),
        )
    )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    found = rows.distinct().collect()
    periods = {
        name: tuple(
            sorted(
                (r["file_year"], r["file_month"])
                for r in found
                if r["t"] == name and r["file_year"] is not None and r["file_month"] is not None
            )
        )
        for name in frames
    }
    days = tuple(sorted(r["d"] for r in found if r["t"] == "ratings_day" and r["d"] is not None))
    return Calendar(periods, days)


def _with_period(df: DataFrame, period: Period) -> DataFrame:
    return df.withColumns({"file_year": F.lit(period[0]), "file_month": F.lit(period[1])})


def score_in_memory(
    inputs: RawInputs,
    run_date: dt.date | str | None = None,
    as_of: dt.date | None = None,
    exact: bool = False,
    snapshots: Snapshots | None = None,
    distinct: bool = False,
) -> dict[str, DataFrame]:
    """All six layers as lazy frames, keyed by their table names; nothing is stored.

    With ``distinct``, layers 2 to 4 are distinct rows with their number of
    ``copies``, and layer 2 has only keys, scores and periods: enough for
    reports that don't list repeated rows.
    """
    run_day = resolve_run_date(run_date)
    snap = snapshots or choose_snapshots(inputs, as_of)
    register = rows_of_period(inputs.register, snap.register)
    dim_cc = _with_period(
        stages.conform_customer_count(rows_of_period(inputs.customer_count, snap.customer_count)),
        snap.customer_count,
    )
    dim_ls = _with_period(
        stages.conform_load_serving(rows_of_period(inputs.load_serving, snap.load_serving)),
        snap.load_serving,
    )
    fact_ls = _with_period(stages.score_load_serving(dim_ls, register, run_day), snap.load_serving_fact)
    fact_cc = _with_period(stages.band_customer_count(dim_cc, register, run_day), snap.customer_fact)
    # Layers 3 and 4 join the facts' scores only, not the facts with all their columns.
    impacts = _with_period(stages.customer_impacts(dim_cc, register), snap.customer_fact)
    tiers = _with_period(stages.tier_scores(dim_ls, register), snap.load_serving_fact)
    quality = stages.quality_of_supply(rows_of_period(inputs.ratings, snap.ratings), impacts, tiers, run_day)
    ratings_day = inputs.ratings.where(F.col("execution_date") == F.lit(snap.ratings_day))
    score = stages.criticality_score(ratings_day, quality, run_day, exact=exact)
    if distinct:
        facts = {FACT_LOAD_SERVING: tiers, FACT_CUSTOMER_COUNT: impacts, FACT_QUALITY_OF_SUPPLY: quality, FACT_CRITICALITY: score}
        return {DIM_CUSTOMER_COUNT: dim_cc, DIM_LOAD_SERVING: dim_ls} | facts
    return {
        DIM_CUSTOMER_COUNT: dim_cc,
        DIM_LOAD_SERVING: dim_ls,
        FACT_LOAD_SERVING: fact_ls,
        FACT_CUSTOMER_COUNT: fact_cc,
        FACT_QUALITY_OF_SUPPLY: repeat_copies(quality),
        FACT_CRITICALITY: repeat_copies(score),
    }


def rows_on_days(df: DataFrame, chosen: dict[dt.date, Period | dt.date]) -> DataFrame:
    """Rows of the period (or ratings day) chosen for each day, with that day as ``as_of``.

    A snapshot that serves several days gives rows to each of them.
    """
    if isinstance(next(iter(chosen.values())), dt.date):
        columns, table = ["execution_date"], [(day, value) for day, value in chosen.items()]
        kinds, fits = "execution_date date", F.col("execution_date").isin(list(chosen.values()))
    else:
        columns, table = list(PERIOD_COLUMNS), [(day, *value) for day, value in chosen.items()]
        kinds = "file_year int, file_month int"
        fits = reduce(Column.__or__, (period_filter(period) for period in sorted(set(chosen.values()))))
    # One row for each day asked for, so it is always small.
    days = df.sparkSession.createDataFrame(table, f"as_of date, {kinds}")
    return df.where(fits).join(F.broadcast(days), columns)


def score_days(inputs: RawInputs, days: dict[dt.date, Snapshots]) -> DataFrame:
    """The criticality scores of a backfill on each of ``days`` (at least one), with its day as ``as_of``.

    All days are scored by one plan keyed by (day, asset), whose size does not
    depend on their number. The result is distinct rows with ``copies``.
    """
    by = ["as_of"]
    register = rows_on_days(inputs.register, {day: snap.register for day, snap in days.items()})
    customers = rows_on_days(inputs.customer_count, {day: snap.customer_count for day, snap in days.items()})
    flags = rows_on_days(inputs.load_serving, {day: snap.load_serving for day, snap in days.items()})
    rated = rows_on_days(inputs.ratings, {day: snap.ratings for day, snap in days.items()})
    quality = stages.worst_scores(
        rated.select("as_of", "equip", "system_restoration", "reputation"),
        stages.customer_impacts(stages.conform_customer_count(customers, *by), register, by),
        stages.tier_scores(stages.conform_load_serving(flags, *by), register, by),
        by,
    )
    ratings = rows_on_days(inputs.ratings, {day: snap.ratings_day for day, snap in days.items()})
    return stages.criticality_score(ratings, quality.withColumn("execution_date", F.col("as_of")), F.col("as_of"), by=by)


def raw_inputs_of(until: str) -> set[str]:
    """Names of the raw inputs that the stages needed for ``until`` read."""
    reads = {name for stage in needed_stages(until) for name in stage.reads}
    return {tables.RATINGS if name == RATINGS_DAY else name for name in reads} - set(STAGE_ORDER)


def newest_stored(spark: SparkSession, table: str, as_of: dt.date | None = None) -> Snapshot:
    """The newest partition (on or before ``as_of``) of a catalog table stored by period or by run day, found by its metadata."""
    if "file_year" in spark.table(table).columns and "execution_date" not in _partition_columns(spark, table):
        period = newest_catalog_period(spark, table, as_of)
        return Snapshot(read_partition(spark, table, _period_spec(period)), period)
    return Snapshot(read_partition(spark, table, {"execution_date": newest_catalog_date(spark, table, as_of)}))


def _partition_columns(spark: SparkSession, table: str) -> set[str]:
    return {column.name for column in spark.catalog.listColumns(table.replace("`", "")) if column.isPartition}


def run_stages(
    spark: SparkSession,
    todo: Sequence[Stage],
    sources: Mapping[str, Snapshot],
    warehouse: Warehouse,
    run_date: dt.date | str | None = None,
    as_of: dt.date | None = None,
) -> dict[str, dict]:
    """Build and store the layers of ``todo`` in order; return the partition written for each.

    A stage reads a name from ``sources`` if it is there, else what an earlier
    stage of this run wrote under that name, else the newest partition of the
    warehouse's table. Each layer replaces only its own partition.
    """
    run_day = resolve_run_date(run_date)
    written: dict[str, dict] = {}

    def snapshot(name: str) -> Snapshot:
        if name in sources:
            return sources[name]
        if name not in written:
            return newest_stored(spark, warehouse.table(name), as_of)
        spec = written[name]
        period = (spec["file_year"], spec["file_month"]) if "file_year" in spec else None
        return Snapshot(read_partition(spark, warehouse.table(name), spec), period)

    for stage in todo:
        rows, spec = stage.build(run_day, *map(snapshot, stage.reads))
        overwrite_partition(rows, warehouse.table(stage.output), spec, warehouse.path(stage.output))
        written[stage.output] = spec
    return written


def run_stored(
    spark: SparkSession,
    inputs: RawInputs,
    warehouse: Warehouse,
    run_date: dt.date | str | None = None,
    as_of: dt.date | None = None,
    until: str = FACT_CRITICALITY,
) -> dict[str, dict]:
    """Run the scoring stages needed for ``until`` in order, storing each layer.

    Returns the partition spec written for each stage. Every input snapshot is
    resolved before anything is written, so a run with a missing input stores
    nothing.
    """
    snap = choose_snapshots(inputs, as_of)
    given = {
        tables.CUSTOMER_COUNT: (inputs.customer_count, snap.customer_count),
        tables.LOAD_SERVING: (inputs.load_serving, snap.load_serving),
        tables.REGISTER: (inputs.register, snap.register),
        tables.RATINGS: (inputs.ratings, snap.ratings),
    }
    sources = {name: Snapshot(rows_of_period(df, period), period) for name, (df, period) in given.items() if df is not None}
    if inputs.ratings is not None:
        sources[RATINGS_DAY] = Snapshot(inputs.ratings.where(F.col("execution_date") == F.lit(snap.ratings_day)))
    return run_stages(spark, needed_stages(until), sources, warehouse, run_date, as_of)


def run(
    spark: SparkSession,
    raw_database: str,
    work_database: str,
    work_location: str,
    run_date: dt.date | str | None = None,
    as_of: dt.date | None = None,
) -> dict[str, dict]:
    """The production scoring run over catalog tables.

    Raw exports are read from ``raw_database`` (``customer_count``,
    ``load_serving_regulatory_compliance``), the asset register and ratings
    from ``work_database`` (``dim_characteristics_l1``,
    ``fact_characteristics_l2``), all partitioned by period; the six layers
    are stored in ``work_database`` under ``work_location``. Returns the
    partition written for each layer.
    """
    def name(database: str, table: str) -> str:
        return f"`{database}`.`{table}`"

    inputs = RawInputs.from_catalog(
        spark,
        customer_count=name(raw_database, tables.CUSTOMER_COUNT),
        load_serving=name(raw_database, tables.LOAD_SERVING),
        register=name(work_database, tables.REGISTER),
        ratings=name(work_database, tables.RATINGS),
    )
    return run_stored(spark, inputs, Warehouse(work_database, work_location), run_date, as_of)


def stored_layer(spark: SparkSession, warehouse: Warehouse, stage: str, spec: dict) -> DataFrame:
    """Read back one stored partition of a layer."""
    return read_partition(spark, warehouse.table(stage), spec)


def run_and_read(
    spark: SparkSession,
    source_dir: str,
    until: str,
    run_date: dt.date | str | None = None,
    as_of: dt.date | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Store the layers up to ``until`` and return that layer's written partition."""
    wh = warehouse or Warehouse.fresh(spark)
    written = run_stored(spark, RawInputs.read(spark, source_dir, until), wh, run_date, as_of, until)
    return stored_layer(spark, wh, until, written[until])


def previous_ratings_day(ratings: DataFrame) -> dt.date | None:
    """The ratings day before the newest one (the newest if there is only one)."""
    newest = newest_date(ratings, "execution_date")
    if newest is None:
        return None
    earlier = newest_date(ratings.where(F.col("execution_date") < F.lit(newest)), "execution_date")
    return earlier or newest


def ratings_days(ratings: DataFrame) -> list[dt.date]:
    """Distinct ratings days, oldest first (one per ratings release, so few)."""
    rows = ratings.select("execution_date").where(F.col("execution_date").isNotNull()).distinct().collect()
    return sorted(r["execution_date"] for r in rows)
