"""Tables that are merged into again and again: each merge adds a version and rewrites only what it changed.

Rows are stored in buckets by key. A merge compares each bucket's new rows
with its stored ones and writes the changed buckets into a folder of its own. Then
one row in the table's list of versions says where every bucket's rows are
now. That row appears at once or not at all, so readers always find a whole version,
and a merge that was stopped leaves the one before in force. Nothing is
overwritten: a reader of an older version keeps its files.

One merge at a time may write to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from critgrid.sources.folders import list_entries
from critgrid.sources.storage import folder_exists

#: Buckets of a new table. A table keeps the number it began with.
BUCKETS = 32

_LIST_SCHEMA = "number int, applied array<int>, bucket_count int, folders map<int, string>"


@dataclass(frozen=True)
class Version:
    """One version: the periods merged into it (``yyyymm``) and each bucket's folder."""

    number: int
    applied: frozenset[int]
    bucket_count: int
    folders: dict[int, str]


def newest_version(spark: SparkSession, location: str) -> Version | None:
    """The version in force, None before the first."""
    if not folder_exists(spark, f"{location}/versions"):
        return None
    row = spark.read.schema(_LIST_SCHEMA).parquet(f"{location}/versions").orderBy(F.desc("number")).first()
    return row and Version(row["number"], frozenset(row["applied"]), row["bucket_count"], row["folders"])


def read_version(spark: SparkSession, location: str, version: Version | None, schema: StructType | str) -> DataFrame:
    """All rows of a version."""
    if version is None or not version.folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{location}/rows/{folder}/bucket={bucket}" for bucket, folder in version.folders.items()))


def _marks(rows: DataFrame) -> dict[int, tuple]:
    """Number of rows and sum of their hashes in each bucket. There are few buckets."""
    # Hashes skip NULLs, so each column also says whether it is one.
    values = [part for c in rows.columns for part in (F.col(c), F.col(c).isNull())]
    marks = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.sum(F.xxhash64(*values).cast("decimal(38,0)")).alias("hashes"))
    return {r["bucket"]: (r["n"], r["hashes"]) for r in marks.collect()}


def add_version(rows: DataFrame, key: str, location: str, before: Version | None, applied: Iterable[int]) -> Version:
    """Make ``rows`` the table's content. ``before`` is the version in force, which ``rows`` may read."""
    spark = rows.sparkSession
    count = before.bucket_count if before else BUCKETS
    bucket = F.pmod(F.xxhash64(key), F.lit(count)).cast("int").alias("bucket")
    dealt, folder = rows.select("*", bucket), f"version-{uuid.uuid4().hex}"

    def write(changed: DataFrame) -> None:
        # Large buckets are split over several files, small ones written together.
        changed.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{location}/rows/{folder}")

    if before is None:
        write(dealt)
        names = [name for _, _, name, *_ in list_entries(spark, [f"{location}/rows/{folder}"])]
        folders = {int(name.removeprefix("bucket=")): folder for name in names if name.startswith("bucket=")}
    else:
        old = _marks(read_version(spark, location, before, rows.schema).select("*", bucket))
        new = _marks(dealt)
        changed = [number for number, mark in new.items() if old.get(number) != mark]
        if changed:
            write(dealt.where(F.col("bucket").isin(changed)))
        folders = {number: folder if number in changed else before.folders[number] for number in new}
    version = Version(before.number + 1 if before else 1, frozenset(applied), count, folders)
    entry = spark.createDataFrame([(version.number, sorted(version.applied), count, folders)], _LIST_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{location}/versions")
    return version
