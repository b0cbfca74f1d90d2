"""Joins in which repeated rows travel as one row and a count.

When one key holds very many rows on both sides of a join, their product lands
in one task. Where most of those rows are equal in the columns that matter,
it is enough to join the distinct rows and multiply their numbers: partial
aggregation removes the repeats before any shuffle, so no key stays hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The column that says how often a row occurs.
COPIES = "copies"

#: Copies written in one go; more are dealt over several tasks.
RUN = 10_000


def count_copies(df: DataFrame) -> DataFrame:
    """The distinct rows of ``df`` and how often each occurs. Rows that have ``copies`` already count that often."""
    each = F.sum(COPIES) if COPIES in df.columns else F.count(F.lit(1))
    return df.groupBy(*[c for c in df.columns if c != COPIES]).agg(each.alias(COPIES))


def join_copies(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``left`` LEFT OUTER JOIN ``right`` USING (``keys``) of two frames with ``copies``; each result row says how often it occurs."""
    joined = left.join(right.withColumnRenamed(COPIES, "_matches"), list(keys), "left")
    return joined.withColumn(COPIES, F.col(COPIES) * F.coalesce("_matches", F.lit(1))).drop("_matches")


def repeat_copies(df: DataFrame) -> DataFrame:
    """Every row of ``df`` as often as its ``copies`` say, without that column.

    Rows are rebalanced before they are repeated, so the copies of one row
    are written by several tasks.
    """
    runs = F.sequence(F.lit(0).cast("long"), F.floor((F.col(COPIES) - 1) / RUN))
    dealt = df.withColumn("_run", F.explode(runs)).hint("rebalance")
    length = F.least(F.lit(RUN), F.col(COPIES) - F.col("_run") * RUN).cast("int")
    return dealt.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), length))).drop(COPIES, "_run", "_copy")
