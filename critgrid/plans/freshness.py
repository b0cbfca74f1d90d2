"""Freshness checks: has new data arrived, and should the scoring run start?

Three checks, each returning a report with one row per item, and a gate
that reduces them to one decision:

- files: does a landing entry's name carry the run day (``yyyy-MM-dd``)?
- tables: how many days does each monitored table's newest date lag the run day?
- partitions: does a raw table list more partitions than its refined table?

The partition check and the snapshot helpers below work from partition
metadata (a listing of specs such as ``FILE_YEAR=2024/FILE_MONTH=9``), never
from the data. :func:`file_manifest` lists real folders for the file check.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critgrid.functions.values import utc_date
from critgrid.operators.snapshots import parse_partition_spec
from critgrid.plans.scoring_run import resolve_run_date
from critgrid.sources import tables
from critgrid.sources.folders import ENTRY_SCHEMA, list_entries

# Monitored tables and the column whose newest value tells their age.
MONITORED_COLUMNS = (
    ("customer_count", "landed_at"),
    ("load_serving_regulatory_compliance", "landed_at"),
    ("fact_characteristics_l2", "execution_date"),
)

# Raw tables and the refined tables built from them, as db_name.table_name.
BACKLOG_PAIRS = (
    ("raw.customer_count", "work.dim_customer_count_l1"),
    ("raw.load_serving_regulatory_compliance", "work.dim_load_serving_regulatory_compliance_l1"),
)

# Period-partitioned scoring stages and the tables they read.
STAGE_INPUT_TABLES = (
    ("dim_customer_count_l1", "raw.customer_count"),
    ("dim_load_serving_regulatory_compliance_l1", "raw.load_serving_regulatory_compliance"),
    ("fact_load_serving_regulatory_compliance_l2", "work.dim_load_serving_regulatory_compliance_l1"),
    ("fact_load_serving_regulatory_compliance_l2", "work.dim_characteristics_l1"),
    ("fact_customer_count_l2", "work.dim_customer_count_l1"),
    ("fact_customer_count_l2", "work.dim_characteristics_l1"),
)


def any_true(report: DataFrame, flag: str) -> Column:
    """Aggregate: true when some row's flag is true, false for none or no rows."""
    return F.coalesce(F.bool_or(F.col(flag)), F.lit(False))


def run_day_text(run_date: dt.date) -> Column:
    return F.date_format(F.lit(run_date), "yyyy-MM-dd")


# --- files -------------------------------------------------------------------


def file_manifest(spark: SparkSession, folders: list[str], recursive: bool = False) -> DataFrame:
    """Every entry of the folders as ``path, folder, name, size_bytes, modified_at, is_dir``.

    Files, empty files, hidden files and folders all count. With
    ``recursive``, the entries of sub-folders are listed too. Folders are looked up
    where Spark finds its inputs, which need not be this machine. Listing is
    metadata work for the driver, one request for each folder, as it is when Spark
    plans a read. A folder that doesn't exist is an error.
    """
    return spark.createDataFrame(list_entries(spark, folders, recursive), ENTRY_SCHEMA)


def fresh_files(
    listing: DataFrame, run_date: dt.date, folders: list[str] | None = None, below: str | None = None
) -> DataFrame:
    """One row per listed entry: is the run day, as ``yyyy-MM-dd``, in its name?

    With ``below`` (the root of a recursive listing), the path under that
    root is searched instead of the name, so dated sub-folders count too.
    """
    rows = listing if folders is None else listing.where(F.col("folder").isin(list(folders)))
    if below is None:
        target = F.col("name")
    else:
        root = below.rstrip("/") + "/"
        target = F.when(F.col("path").startswith(root), F.substring(F.col("path"), len(root) + 1, 1 << 30)).otherwise(F.col("path"))
    return rows.select(
        "folder",
        "path",
        "name",
        target.contains(run_day_text(run_date)).alias("fresh"),
    )


def fresh_files_check(
    spark: SparkSession,
    source_dir: str,
    run_date: dt.date | str | None = None,
    folders: list[str] | None = None,
) -> DataFrame:
    """Report, for each landing entry, whether its name carries the run day."""
    listing = tables.read_table(spark, source_dir, tables.LANDING_FILES)
    return fresh_files(listing, resolve_run_date(run_date), folders)


# --- tables ------------------------------------------------------------------


def table_lag(df: DataFrame, table_name: str, column: str, run_date: dt.date, max_lag_days: int) -> DataFrame:
    """One row: the UTC date of the column's greatest value and its lag to the run day."""
    dtype = dict(df.dtypes)[column]
    newest = F.max(F.col(column))
    newest_day = utc_date(newest, dtype) if dtype.startswith("timestamp") else newest.cast("date")
    one = df.agg(newest_day.alias("newest_date"))
    lag = F.datediff(F.lit(run_date), F.col("newest_date"))
    return one.select(
        F.lit(table_name).alias("table_name"),
        "newest_date",
        lag.alias("lag_days"),
        F.coalesce(lag <= F.lit(max_lag_days), F.lit(False)).alias("fresh"),
    )


def fresh_catalog_tables(
    spark: SparkSession,
    database: str,
    date_column: str,
    table_names: list[str],
    run_date: dt.date | str | None = None,
    max_lag_days: int = 0,
) -> DataFrame:
    """Lag report for catalog tables of one database that share a date column."""
    run_day = resolve_run_date(run_date)
    parts = [
        table_lag(spark.table(f"`{database}`.`{name}`"), name, date_column, run_day, max_lag_days)
        for name in table_names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fresh_tables_check(
    spark: SparkSession,
    source_dir: str,
    run_date: dt.date | str | None = None,
    max_lag_days: int = 0,
) -> DataFrame:
    """Days each monitored table's newest date lags the run day, and whether it is fresh."""
    run_day = resolve_run_date(run_date)
    parts = [
        table_lag(tables.read_table(spark, source_dir, name), name, column, run_day, max_lag_days)
        for name, column in MONITORED_COLUMNS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- partitions ---------------------------------------------------------------


def _qualified_name() -> Column:
    return F.concat_ws(".", "db_name", "table_name")


def partition_counts(listing: DataFrame) -> DataFrame:
    """Listed partitions per ``db_name.table_name``, every spec counted as listed."""
    return listing.groupBy(_qualified_name().alias("table")).agg(F.count(F.lit(1)).alias("partitions"))


def partition_backlog(listing: DataFrame, pairs=BACKLOG_PAIRS) -> DataFrame:
    """For each (raw, refined) pair: partition counts and whether raw has strictly more."""
    spark = listing.sparkSession
    pair_df = spark.createDataFrame(list(pairs), "raw_table string, refined_table string")
    counts = partition_counts(listing)
    raw = counts.select(F.col("table").alias("raw_table"), F.col("partitions").alias("raw_partitions"))
    refined = counts.select(F.col("table").alias("refined_table"), F.col("partitions").alias("refined_partitions"))
    joined = pair_df.join(raw, "raw_table", "left").join(refined, "refined_table", "left")
    raw_n = F.coalesce("raw_partitions", F.lit(0)).cast("bigint")
    refined_n = F.coalesce("refined_partitions", F.lit(0)).cast("bigint")
    return joined.select(
        "raw_table",
        "refined_table",
        raw_n.alias("raw_partitions"),
        refined_n.alias("refined_partitions"),
        (raw_n > refined_n).alias("backlog"),
    )


def partition_backlog_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Does a raw table list more partitions than its refined table?"""
    return partition_backlog(tables.read_table(spark, source_dir, tables.PARTITION_LISTING))


def catalog_partition_listing(spark: SparkSession, qualified_tables: list[str]) -> DataFrame:
    """Partition listing (``db_name, table_name, partition_spec``) of catalog tables.

    Reads metadata only (``SHOW PARTITIONS``); the table list is small.
    """
    parts = []
    for name in qualified_tables:
        db, table = name.split(".", 1)
        listed = spark.sql(f"SHOW PARTITIONS `{db}`.`{table}`")
        parts.append(
            listed.select(F.lit(db).alias("db_name"), F.lit(table).alias("table_name"), F.col("partition").alias("partition_spec"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- gate --------------------------------------------------------------------


def run_gate(
    spark: SparkSession,
    source_dir: str,
    run_date: dt.date | str | None = None,
    max_lag_days: int = 0,
) -> DataFrame:
    """One row deciding whether the scoring run should start on the run day."""
    run_day = resolve_run_date(run_date)
    return decide_run(
        fresh_files_check(spark, source_dir, run_day),
        fresh_tables_check(spark, source_dir, run_day, max_lag_days),
        partition_backlog_check(spark, source_dir),
        run_day,
    )


def decide_run(files: DataFrame, monitored: DataFrame, backlog: DataFrame, run_day: dt.date) -> DataFrame:
    """One row from the reports on files, tables and partitions: any sign of new data starts the run."""
    reports = {"any_fresh_file": (files, "fresh"), "any_fresh_table": (monitored, "fresh"), "any_backlog": (backlog, "backlog")}
    flags = None
    for name, (report, flag) in reports.items():
        part = report.select(F.lit(name).alias("check"), F.col(flag).alias("flag"))
        flags = part if flags is None else flags.unionByName(part)
    found = {name: F.coalesce(F.bool_or(F.when(F.col("check") == name, F.col("flag"))), F.lit(False)).alias(name) for name in reports}
    should_run = F.col("any_fresh_file") | F.col("any_fresh_table") | F.col("any_backlog")
    return flags.agg(*found.values()).select(F.lit(run_day).alias("run_date"), *found, should_run.alias("should_run"))


def live_run_gate(
    spark: SparkSession,
    folders: list[str],
    monitored: list[tuple[str, str]],
    pairs: list[tuple[str, str]],
    run_date: dt.date | str | None = None,
    max_lag_days: int = 0,
) -> DataFrame:
    """:func:`run_gate` over landing folders and catalog tables as they are now.

    ``folders`` are listed with their sub-folders, and any entry named after
    the run day counts, be it a file, an empty file or a folder. ``monitored`` names tables
    (``database.table``) with the column that tells their age, ``pairs`` raw
    tables with the refined tables built from them.
    """
    run_day = resolve_run_date(run_date)
    lags = [table_lag(spark.table(name), name, column, run_day, max_lag_days) for name, column in monitored]
    listing = catalog_partition_listing(spark, sorted({name for pair in pairs for name in pair}))
    files = fresh_files(file_manifest(spark, folders, recursive=True), run_day)
    return decide_run(files, reduce(DataFrame.unionByName, lags), partition_backlog(listing, pairs), run_day)


# --- partition metadata -------------------------------------------------------


def partition_spec_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listed spec parsed into year, month or execution date."""
    listing = tables.read_table(spark, source_dir, tables.PARTITION_LISTING)
    parsed = parse_partition_spec("partition_spec")
    return listing.select(
        "db_name",
        "table_name",
        "partition_spec",
        parsed["file_year"].alias("file_year"),
        parsed["file_month"].alias("file_month"),
        parsed["execution_date"].alias("execution_date"),
    )


def latest_periods(parsed: DataFrame) -> DataFrame:
    """Newest period and run day per table from parsed partition specs."""
    period = F.when(F.col("file_year").isNotNull(), F.struct(F.col("file_year").alias("y"), F.col("file_month").alias("m")))
    unparsed = F.col("file_year").isNull() & F.col("execution_date").isNull()
    agg = parsed.groupBy("db_name", "table_name").agg(
        F.max(period).alias("p"),
        F.max("execution_date").alias("latest_execution_date"),
        F.count(F.lit(1)).alias("partitions"),
        F.count_if(unparsed).alias("unparsed"),
    )
    return agg.select(
        "db_name",
        "table_name",
        F.col("p.y").alias("latest_year"),
        F.col("p.m").alias("latest_month"),
        "latest_execution_date",
        "partitions",
        "unparsed",
    )


def latest_period_per_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each table's newest snapshot from partition metadata alone."""
    return latest_periods(partition_spec_parse(spark, source_dir))


def stage_output_periods(spark: SparkSession, source_dir: str, stage_inputs=STAGE_INPUT_TABLES) -> DataFrame:
    """The period each period-partitioned stage writes: the newest of its inputs' newest periods."""
    latest = latest_period_per_table(spark, source_dir).select(
        _qualified_name().alias("input_table"), "latest_year", "latest_month"
    )
    mapping = spark.createDataFrame(list(stage_inputs), "stage string, input_table string")
    joined = mapping.join(latest, "input_table", "left")
    period = F.when(F.col("latest_year").isNotNull(), F.struct(F.col("latest_year").alias("y"), F.col("latest_month").alias("m")))
    per_stage = joined.groupBy("stage").agg(F.max(period).alias("p"))
    return per_stage.select("stage", F.col("p.y").alias("file_year"), F.col("p.m").alias("file_month"))


# ---------------------------------------------------------------------------
# The same results as DuckDB statements, run day = current_date.

FRESH_FILES_CHECK_SQL = """
SELECT folder, path, name, contains(name, strftime(current_date, '%Y-%m-%d')) AS fresh
FROM landing_files
"""

FRESH_TABLES_CHECK_SQL = """
WITH newest AS (
  SELECT 'customer_count' AS table_name, CAST(max(landed_at) AS DATE) AS newest_date FROM customer_count
  UNION ALL
  SELECT 'load_serving_regulatory_compliance', CAST(max(landed_at) AS DATE) FROM load_serving_regulatory_compliance
  UNION ALL
  SELECT 'fact_characteristics_l2', max(execution_date) FROM fact_characteristics_l2)
SELECT table_name, newest_date, CAST(current_date - newest_date AS INTEGER) AS lag_days,
       COALESCE(current_date - newest_date <= 0, false) AS fresh
FROM newest
"""

PARTITION_BACKLOG_CHECK_SQL = """
WITH pairs(raw_table, refined_table) AS (VALUES
  ('raw.customer_count', 'work.dim_customer_count_l1'),
  ('raw.load_serving_regulatory_compliance', 'work.dim_load_serving_regulatory_compliance_l1')),
counts AS (SELECT db_name || '.' || table_name AS t, count(*) AS n FROM partition_listing GROUP BY 1)
SELECT p.raw_table, p.refined_table, COALESCE(r.n, 0) AS raw_partitions, COALESCE(f.n, 0) AS refined_partitions,
       COALESCE(r.n, 0) > COALESCE(f.n, 0) AS backlog
FROM pairs p LEFT JOIN counts r ON r.t = p.raw_table LEFT JOIN counts f ON f.t = p.refined_table
"""

RUN_GATE_SQL = f"""
WITH files AS ({FRESH_FILES_CHECK_SQL}), tabs AS ({FRESH_TABLES_CHECK_SQL}), backlog AS ({PARTITION_BACKLOG_CHECK_SQL}),
flags AS (
  SELECT COALESCE((SELECT bool_or(fresh) FROM files), false) AS any_fresh_file,
         COALESCE((SELECT bool_or(fresh) FROM tabs), false) AS any_fresh_table,
         COALESCE((SELECT bool_or(backlog) FROM backlog), false) AS any_backlog)
SELECT current_date AS run_date, any_fresh_file, any_fresh_table, any_backlog,
       any_fresh_file OR any_fresh_table OR any_backlog AS should_run
FROM flags
"""

PARTITION_SPEC_PARSE_SQL = """
WITH kv AS (
  SELECT db_name, table_name, partition_spec,
         regexp_extract(partition_spec, '(?i)(^|/)FILE_YEAR=([^/]*)', 2) AS y,
         regexp_extract(partition_spec, '(?i)(^|/)FILE_MONTH=([^/]*)', 2) AS m,
         regexp_extract(partition_spec, '(?i)(^|/)EXECUTION_DATE=([^/]*)', 2) AS d
  FROM partition_listing),
typed AS (
  SELECT *, regexp_matches(y, '^[0-9]+$') AND regexp_matches(m, '^[0-9]+$')
            AND TRY_CAST(y AS INTEGER) IS NOT NULL AND TRY_CAST(m AS INTEGER) BETWEEN 1 AND 12 AS ok
  FROM kv)
SELECT db_name, table_name, partition_spec,
       CASE WHEN ok THEN CAST(y AS INTEGER) END AS file_year,
       CASE WHEN ok THEN CAST(m AS INTEGER) END AS file_month,
       CASE WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(d AS DATE) END AS execution_date
FROM typed
"""

LATEST_PERIOD_PER_TABLE_SQL = f"""
WITH parsed AS ({PARTITION_SPEC_PARSE_SQL}),
agg AS (
  SELECT db_name, table_name,
         max(file_year * 100 + file_month) AS p,
         max(execution_date) AS latest_execution_date,
         count(*) AS partitions,
         count(*) FILTER (WHERE file_year IS NULL AND execution_date IS NULL) AS unparsed
  FROM parsed GROUP BY db_name, table_name)
SELECT db_name, table_name, CAST(p // 100 AS INTEGER) AS latest_year, CAST(p % 100 AS INTEGER) AS latest_month,
       latest_execution_date, partitions, unparsed
FROM agg
"""

STAGE_OUTPUT_PERIODS_SQL = f"""
WITH latest AS ({LATEST_PERIOD_PER_TABLE_SQL}),
mapping(stage, input_table) AS (VALUES
  ('dim_customer_count_l1', 'raw.customer_count'),
  ('dim_load_serving_regulatory_compliance_l1', 'raw.load_serving_regulatory_compliance'),
  ('fact_load_serving_regulatory_compliance_l2', 'work.dim_load_serving_regulatory_compliance_l1'),
  ('fact_load_serving_regulatory_compliance_l2', 'work.dim_characteristics_l1'),
  ('fact_customer_count_l2', 'work.dim_customer_count_l1'),
  ('fact_customer_count_l2', 'work.dim_characteristics_l1')),
per_stage AS (
  SELECT m.stage, max(l.latest_year * 100 + l.latest_month) AS p
  FROM mapping m LEFT JOIN latest l ON l.db_name || '.' || l.table_name = m.input_table
  GROUP BY m.stage)
SELECT stage, CAST(p // 100 AS INTEGER) AS file_year, CAST(p % 100 AS INTEGER) AS file_month FROM per_stage
"""
