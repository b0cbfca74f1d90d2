"""Top-k rows per group without sorting a hot group in one task.

A plain ``row_number()`` window over ``partitionBy(group)`` sends every row
of a group to one task; a group holding a third of the data would then sort a
third of the data alone. Instead rows are first ranked within
``(group, salt)`` buckets, where the salt is a hash of a tie-breaking column,
and only the best ``k`` of each bucket take part in the final ranking. The
result is exact: a row in the group's top ``k`` is in its bucket's top ``k``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    salt_from: str,
    rank_name: str = "rank",
    buckets: int = 64,
) -> DataFrame:
    """Rows ranked 1 to ``k`` within each group by ``order`` (which must be a total order)."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_from)), F.lit(buckets)))
    local = Window.partitionBy(*group, "_salt").orderBy(*order)
    candidates = salted.withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    ranked = candidates.withColumn(rank_name, F.row_number().over(final)).where(F.col(rank_name) <= k)
    return ranked.drop("_salt", "_local")
