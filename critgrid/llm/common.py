"""Helpers shared by the text-corpus jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critgrid.sources.storage import shared_scratch_dir

DOCUMENTS = "documents"
PAGES = "pages"
BENCHMARK = "benchmark"
LABELS = "labels"

#: Positions a row's hash can take when rows are drawn by hash.
_HASH_RANGE = 1 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the cluster's shared scratch folder and read it back.

    Cuts the lineage: work above it never runs twice, and a lost executor
    costs its running tasks only.
    """
    spark = df.sparkSession
    path = f"{shared_scratch_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(key: Column | str, folds: int) -> Column:
    """crc32 of the key's text modulo ``folds``; NULL for a NULL key."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string").cast("binary")) % F.lit(folds)


def bounded_sample(df: DataFrame, rows: int, key: str, by: str) -> DataFrame:
    """About ``rows`` rows of ``df`` with an equal share for each value of ``by``.

    Rows are drawn by a hash of ``key``, so the same table always gives the
    same sample. Values of ``by`` with fewer rows than their share keep all
    of them. ``by`` must have few distinct values (classes, languages).
    """
    counts = {r[by]: r["count"] for r in df.groupBy(by).count().collect()}
    share = rows / max(1, len(counts))
    limit = F.lit(0)
    for value, count in counts.items():
        limit = F.when(F.col(by).eqNullSafe(F.lit(value)), F.lit(int(_HASH_RANGE * min(1.0, share / count)))).otherwise(limit)
    return df.where(F.pmod(F.xxhash64(F.col(key)), F.lit(_HASH_RANGE)) < limit)


def read_columns(spark: SparkSession, source_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of ``<source_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet").select(*columns)
