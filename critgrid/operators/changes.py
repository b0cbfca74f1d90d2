"""Consecutive-period comparisons per key.

Change reports compare each key's value in one period with its value in the
key's previous present period. Rows are first reduced to one per
``(key, period)`` with a partial aggregate, so the per-key window that pairs
neighbours holds at most one row per period, whatever the raw row count of a
hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def period_index(year: Column | str = "file_year", month: Column | str = "file_month") -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + (m - 1)


def consecutive_pairs(
    per_period: DataFrame,
    key: str,
    values: list[str],
    year: str = "file_year",
    month: str = "file_month",
) -> DataFrame:
    """Pair each ``(key, period)`` row with the key's previous present period.

    ``per_period`` holds one row per key and period. The result has
    ``from_year, from_month, to_year, to_month`` and ``from_<v>, to_<v>`` for
    each value column, one row per pair of neighbouring periods.
    """
    w = Window.partitionBy(key).orderBy(year, month)
    prev = {f"from_{v}": F.lag(v).over(w) for v in values}
    prev["from_year"] = F.lag(year).over(w)
    prev["from_month"] = F.lag(month).over(w)
    paired = per_period.withColumns(prev).where(F.col("from_year").isNotNull())
    return paired.select(
        key,
        "from_year",
        "from_month",
        F.col(year).alias("to_year"),
        F.col(month).alias("to_month"),
        *[F.col(f"from_{v}") for v in values],
        *[F.col(v).alias(f"to_{v}") for v in values],
    )


def previous_value(
    per_period: DataFrame, group: list[str], value: str, year: str = "file_year", month: str = "file_month"
) -> Column:
    """The value of the group's previous present period (lag over the period order)."""
    return F.lag(value).over(Window.partitionBy(*group).orderBy(year, month))
