"""Left outer equi-joins that stay balanced when keys are hot.

Adaptive execution splits a hot key of a join into several tasks, but for a
left outer join only on the left side. When the right side holds a key with
a large share of the rows (repeated attribute rows multiply in the result),
one task would receive all of them. :func:`left_join` therefore builds the
left outer join from parts that can each be split:

- matched rows: an inner join, where hot keys on either side are split;
- unmatched rows: an anti join against the right side's distinct keys,
  which partial aggregation reduces to one row per key before any shuffle;
- rows with a NULL key, which match nothing: passed through without a shuffle.

Spark splits a hot key only where that needs no further shuffle on the same
key. Joins that feed another join on it stay whole unless
``spark.sql.adaptive.forceOptimizeSkewedJoin`` is on.

The result equals ``left.join(right, key, "left")``: each left row appears
once per matching right row, or once with NULL right columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` LEFT OUTER JOIN ``right`` USING (``key``), balanced for hot keys on both sides."""
    right_cols = [c for c in right.columns if c != key]
    right_types = dict(right.dtypes)
    keyed = left.where(F.col(key).isNotNull())
    matched = keyed.join(right.where(F.col(key).isNotNull()), key, "inner")
    keys = right.where(F.col(key).isNotNull()).select(key).distinct()
    unmatched = keyed.join(keys, key, "left_anti")
    nulls = left.where(F.col(key).isNull())
    empty_right = [F.lit(None).cast(right_types[c]).alias(c) for c in right_cols]
    order = [key, *[c for c in left.columns if c != key], *right_cols]
    return (
        matched.select(*order)
        .unionByName(unmatched.select(*order[: len(left.columns)], *empty_right))
        .unionByName(nulls.select(*order[: len(left.columns)], *empty_right))
    )
