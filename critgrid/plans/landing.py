"""Reports on the landing folders that feed the raw tables.

They read a listing of landing entries (``path, folder, name, size_bytes,
modified_at, is_dir``), such as :func:`critgrid.plans.freshness.file_manifest`
produces, and watch export volumes, late or re-sent files and silent feeders.
All are grouped aggregates with map-side partial aggregation; none sorts a
whole folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critgrid.functions.values import utc_date
from critgrid.plans.scoring_run import resolve_run_date
from critgrid.sources import tables

# The first date-like run of digits in a file name: four, two and two digits.
NAME_DATE_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"


def _listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_table(spark, source_dir, tables.LANDING_FILES)


def _modified_day(df: DataFrame) -> Column:
    return utc_date("modified_at", dict(df.dtypes)["modified_at"])


def volume_by_folder_day(listing: DataFrame) -> DataFrame:
    """Files, empty files and bytes per folder and UTC day of modification."""
    files = listing.where(~F.col("is_dir"))
    return files.groupBy("folder", _modified_day(files).alias("file_day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
        F.sum("size_bytes").alias("bytes"),
    )


def landing_volume_by_source_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files and bytes landed per landing folder and day."""
    return volume_by_folder_day(_listing(spark, source_dir))


def feeder_of(name: Column | str) -> Column:
    """``'F'`` plus the three digits after the first ``'_F'`` in a name, when ``'_'`` follows them."""
    n = F.col(name) if isinstance(name, str) else name
    at = F.locate("_F", n)
    digits = F.substring(n, at + 2, 3)
    after = F.substring(n, at + 5, 1)
    ok = (at > 0) & digits.rlike("^[0-9]{3}$") & (after == F.lit("_"))
    return F.when(ok, F.concat(F.lit("F"), digits))


def stale_feeders(
    spark: SparkSession,
    source_dir: str,
    run_date: dt.date | str | None = None,
    max_age_days: int = 2,
) -> DataFrame:
    """Feeders whose newest landed file is older than ``max_age_days`` on the run day."""
    run_day = resolve_run_date(run_date)
    listing = _listing(spark, source_dir)
    files = listing.where(~F.col("is_dir")).withColumn("feeder", feeder_of("name")).where(F.col("feeder").isNotNull())
    newest = files.groupBy("folder", "feeder").agg(F.max("modified_at").alias("last_modified"))
    age = F.datediff(F.lit(run_day), utc_date("last_modified", dict(listing.dtypes)["modified_at"]))
    return newest.select(
        "folder",
        "feeder",
        "last_modified",
        age.alias("age_days"),
        (age > F.lit(max_age_days)).alias("stale"),
    )


def file_name_date_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files modified on a different UTC day than the date in their name."""
    listing = _listing(spark, source_dir)
    files = listing.where(~F.col("is_dir"))
    text = F.regexp_extract("name", NAME_DATE_PATTERN, 1)
    dated = files.select(
        "path",
        F.when(text != "", F.try_to_date(text, "yyyy-MM-dd")).alias("name_date"),
        _modified_day(files).alias("modified_date"),
    ).where(F.col("name_date").isNotNull())
    return dated.where(F.col("name_date") != F.col("modified_date")).select(
        "path",
        "name_date",
        "modified_date",
        F.datediff("modified_date", "name_date").alias("days_late"),
    )


def newest_file_per_folder(listing: DataFrame) -> DataFrame:
    """Per folder, the non-empty file of greatest ``modified_at``, ties to the smallest path.

    Two partial aggregates instead of a window, so a folder holding most of
    the files is never sorted in one task.
    """
    files = listing.where(~F.col("is_dir") & (F.col("size_bytes") > 0)).select("folder", "path", "modified_at", "size_bytes")
    newest = files.groupBy("folder").agg(F.max("modified_at").alias("modified_at"))
    at_newest = files.join(newest, ["folder", "modified_at"], "left_semi")
    best = at_newest.groupBy("folder", "modified_at").agg(F.min(F.struct("path", "size_bytes")).alias("f"))
    return best.select("folder", F.col("f.path").alias("path"), "modified_at", F.col("f.size_bytes").alias("size_bytes"))


def newest_file_per_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recently modified non-empty file in each landing folder."""
    return newest_file_per_folder(_listing(spark, source_dir))


# ---------------------------------------------------------------------------
# The same results as DuckDB statements, run day = current_date.

LANDING_VOLUME_BY_SOURCE_DAY_SQL = """
SELECT folder, CAST(modified_at AS DATE) AS file_day, count(*) AS files,
       count(*) FILTER (WHERE size_bytes = 0) AS empty_files, sum(size_bytes) AS bytes
FROM landing_files WHERE NOT is_dir GROUP BY 1, 2
"""

STALE_FEEDERS_SQL = """
WITH f AS (
  SELECT folder, modified_at, strpos(name, '_F') AS pos, name FROM landing_files WHERE NOT is_dir),
g AS (
  SELECT folder, 'F' || substr(name, pos + 2, 3) AS feeder, modified_at FROM f
  WHERE pos > 0 AND regexp_matches(substr(name, pos + 2, 3), '^[0-9]{3}$') AND substr(name, pos + 5, 1) = '_')
SELECT folder, feeder, max(modified_at) AS last_modified,
       CAST(current_date - CAST(max(modified_at) AS DATE) AS INTEGER) AS age_days,
       current_date - CAST(max(modified_at) AS DATE) > 2 AS stale
FROM g GROUP BY folder, feeder
"""

FILE_NAME_DATE_MISMATCH_SQL = """
WITH d AS (
  SELECT path, TRY_CAST(regexp_extract(name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS name_date,
         CAST(modified_at AS DATE) AS modified_date
  FROM landing_files WHERE NOT is_dir)
SELECT path, name_date, modified_date, CAST(modified_date - name_date AS INTEGER) AS days_late
FROM d WHERE name_date IS NOT NULL AND name_date <> modified_date
"""

NEWEST_FILE_PER_SOURCE_SQL = """
SELECT folder, path, modified_at, size_bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, path ASC) AS rn
  FROM landing_files WHERE NOT is_dir AND size_bytes > 0)
WHERE rn = 1
"""
