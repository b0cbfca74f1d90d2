"""Choosing snapshots.

A snapshot table holds many periods ``(file_year, file_month)`` (or run days
``execution_date``); a job reads only the newest one, optionally bounded by an
as-of date for backfills. The newest period is a control value: it is found
either from catalog partition metadata (no data scan) or with one global
aggregate over the two period columns, and brought to the driver as a single
row. Rows are then selected with literal equality filters, which Spark pushes
to the scan as partition filters or Parquet row-group filters.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critgrid.sources.storage import list_partitions

Period = tuple[int, int]

_DIGITS = r"^[0-9]+$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A key=value pair of a partition spec, keys matched ignoring case.
_KEY_VALUE = r"(?i)(^|/){key}=([^/]*)"


def period_bound(as_of: dt.date | None) -> Period | None:
    """The newest period whose first day is on or before ``as_of``."""
    return None if as_of is None else (as_of.year, as_of.month)


def period_first_day(period: Period) -> dt.date:
    return dt.date(period[0], period[1], 1)


def parse_partition_spec(spec: Column | str) -> dict[str, Column]:
    """Parse a partition spec such as ``FILE_YEAR=2024/FILE_MONTH=09``.

    Keys ignore case. ``file_year`` and ``file_month`` are integers when both
    are present, digits only, and the month is 1 to 12; otherwise both are
    NULL (default-partition and malformed specs). ``execution_date`` is the
    ``EXECUTION_DATE`` value when it is a valid ``yyyy-MM-dd`` date.
    """
    s = F.col(spec) if isinstance(spec, str) else spec
    year_text = F.regexp_extract(s, _KEY_VALUE.format(key="FILE_YEAR"), 2)
    month_text = F.regexp_extract(s, _KEY_VALUE.format(key="FILE_MONTH"), 2)
    date_text = F.regexp_extract(s, _KEY_VALUE.format(key="EXECUTION_DATE"), 2)
    year = year_text.try_cast("int")
    month = month_text.try_cast("int")
    ok = (
        year_text.rlike(_DIGITS)
        & month_text.rlike(_DIGITS)
        & year.isNotNull()
        & month.between(1, 12)
    )
    execution_date = F.when(date_text.rlike(_DATE), F.try_to_date(date_text, "yyyy-MM-dd"))
    return {
        "file_year": F.when(ok, year),
        "file_month": F.when(ok, month),
        "execution_date": execution_date,
    }


def parse_partitions(listing: DataFrame, spec_column: str = "partition") -> DataFrame:
    """Add ``file_year``, ``file_month`` and ``execution_date`` parsed from specs."""
    return listing.withColumns(parse_partition_spec(spec_column))


def _max_period_row(df: DataFrame, year: str, month: str, bound: Period | None) -> Period | None:
    rows = df.select(year, month).where(F.col(year).isNotNull() & F.col(month).isNotNull())
    if bound is not None:
        rows = rows.where(
            (F.col(year) < bound[0]) | ((F.col(year) == bound[0]) & (F.col(month) <= bound[1]))
        )
    top = rows.agg(F.max(F.struct(F.col(year).alias("y"), F.col(month).alias("m"))).alias("p")).first()
    if top is None or top["p"] is None:
        return None
    return (int(top["p"]["y"]), int(top["p"]["m"]))


def newest_period(
    df: DataFrame, as_of: dt.date | None = None, year: str = "file_year", month: str = "file_month"
) -> Period | None:
    """Greatest ``(year, month)`` present in ``df``, compared as a pair of integers.

    With ``as_of``, only periods whose first day is on or before it count.
    Computed with one partial-then-final aggregate over two pruned columns.
    """
    return _max_period_row(df, year, month, period_bound(as_of))


def period_at_or_before(df: DataFrame, period: Period, year: str = "file_year", month: str = "file_month") -> Period | None:
    """Greatest stored period not after ``period``."""
    return _max_period_row(df, year, month, period)


def newest_date(df: DataFrame, column: str, as_of: dt.date | None = None) -> dt.date | None:
    """Greatest non-NULL date in ``column``, optionally on or before ``as_of``."""
    rows = df.select(column)
    if as_of is not None:
        rows = rows.where(F.col(column) <= F.lit(as_of))
    top = rows.agg(F.max(column).alias("d")).first()
    return None if top is None else top["d"]


def period_filter(period: Period, year: str = "file_year", month: str = "file_month") -> Column:
    return (F.col(year) == F.lit(period[0])) & (F.col(month) == F.lit(period[1]))


def rows_of_period(df: DataFrame, period: Period, year: str = "file_year", month: str = "file_month") -> DataFrame:
    """Rows of one period, selected by literal equality filters."""
    return df.where(period_filter(period, year, month))


def latest_snapshot(
    df: DataFrame, name: str, as_of: dt.date | None = None
) -> tuple[DataFrame, Period]:
    """Rows of the newest period (on or before ``as_of``) and that period.

    Raises ``LookupError`` naming the table when no period qualifies.
    """
    period = newest_period(df, as_of)
    if period is None:
        raise LookupError(f"{name} has no snapshot period" + (f" on or before {as_of}" if as_of else ""))
    return rows_of_period(df, period), period


def latest_date_snapshot(
    df: DataFrame, name: str, column: str = "execution_date", as_of: dt.date | None = None
) -> tuple[DataFrame, dt.date]:
    """Rows whose ``column`` equals its greatest value (on or before ``as_of``)."""
    day = newest_date(df, column, as_of)
    if day is None:
        raise LookupError(f"{name} has no {column}" + (f" on or before {as_of}" if as_of else ""))
    return df.where(F.col(column) == F.lit(day)), day


def newest_periods(
    frames: dict[str, DataFrame],
    as_of: dt.date | None = None,
    day_column: dict[str, str] | None = None,
) -> dict[str, tuple[Period | None, dt.date | None]]:
    """Newest period (and newest day of ``day_column[name]``) of several tables in one job.

    Each table contributes only its period (and day) columns, tagged with its
    name, to one union that is reduced by a grouped partial-then-final max.
    """
    bound = period_bound(as_of)
    day_column = day_column or {}
    parts = []
    for name, df in frames.items():
        day = F.col(day_column[name]) if name in day_column else F.lit(None).cast("date")
        part = df.select(F.lit(name).alias("t"), F.col("file_year").alias("y"), F.col("file_month").alias("m"), day.alias("d"))
        parts.append(part)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    in_bound = F.col("y").isNotNull() & F.col("m").isNotNull()
    if bound is not None:
        in_bound = in_bound & ((F.col("y") < bound[0]) | ((F.col("y") == bound[0]) & (F.col("m") <= bound[1])))
    day_ok = F.col("d").isNotNull() if as_of is None else F.col("d") <= F.lit(as_of)
    agg = rows.groupBy("t").agg(
        F.max(F.when(in_bound, F.struct("y", "m"))).alias("p"),
        F.max(F.when(day_ok, F.col("d"))).alias("d"),
    )
    found = {r["t"]: r for r in agg.collect()}
    out = {}
    for name in frames:
        r = found.get(name)
        period = None if r is None or r["p"] is None else (int(r["p"]["y"]), int(r["p"]["m"]))
        out[name] = (period, None if r is None else r["d"])
    return out


def newest_of(periods: Iterable[Period | None]) -> Period | None:
    """True ``(year, month)`` maximum, ignoring inputs without a period."""
    known = [p for p in periods if p is not None]
    return max(known) if known else None


def parse_spec_text(spec: str | None) -> tuple[int | None, int | None, dt.date | None]:
    """:func:`parse_partition_spec` for one spec string on the driver.

    Used for the handful of specs a catalog lists for one table, which come
    back from ``SHOW PARTITIONS`` without running a Spark job.
    """
    if spec is None:
        return None, None, None

    def value(key: str) -> str:
        m = re.search(_KEY_VALUE.format(key=key), spec)
        return m.group(2) if m else ""

    year_text, month_text, date_text = value("FILE_YEAR"), value("FILE_MONTH"), value("EXECUTION_DATE")
    year = month = None
    if re.fullmatch("[0-9]+", year_text) and re.fullmatch("[0-9]+", month_text):
        y, m = int(year_text), int(month_text)
        if y <= 2**31 - 1 and 1 <= m <= 12:
            year, month = y, m
    day = None
    if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", date_text):
        try:
            day = dt.date.fromisoformat(date_text)
        except ValueError:
            day = None
    return year, month, day


def _listed_specs(spark: SparkSession, table: str) -> list[tuple[int | None, int | None, dt.date | None]]:
    return [parse_spec_text(r[0]) for r in list_partitions(spark, table).collect()]


def catalog_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Parsed partition list of a catalog table, from metadata only."""
    return parse_partitions(list_partitions(spark, table))


def catalog_periods(spark: SparkSession, table: str) -> set[Period]:
    """All periods of a period-partitioned catalog table, from metadata."""
    return {(y, m) for y, m, _ in _listed_specs(spark, table) if y is not None}


def newest_catalog_period(spark: SparkSession, table: str, as_of: dt.date | None = None) -> Period:
    """Newest period of a period-partitioned catalog table, from metadata."""
    bound = period_bound(as_of)
    fit = [p for p in catalog_periods(spark, table) if bound is None or p <= bound]
    if not fit:
        raise LookupError(f"{table} has no snapshot period" + (f" on or before {as_of}" if as_of else ""))
    return max(fit)


def newest_catalog_date(spark: SparkSession, table: str, as_of: dt.date | None = None) -> dt.date:
    """Newest run day of a date-partitioned catalog table, from metadata."""
    days = [d for _, _, d in _listed_specs(spark, table) if d is not None and (as_of is None or d <= as_of)]
    if not days:
        raise LookupError(f"{table} has no execution_date partition" + (f" on or before {as_of}" if as_of else ""))
    return max(days)
