"""Landing CSV exports into the raw tables.

An export is a CSV file with a header line. Landing reads every column as
text exactly as written (no trimming, no type inference; an empty field is
NULL) and replaces the export's ``(file_year, file_month)`` partition of the
raw table, leaving every other period untouched. Landing the same file again gives
the same table.

Exports change over the years: columns move, come and go, or change case. Each
file is read by its own header, and its columns go to the table's columns of
the same name. A column new to the table is added to it and is NULL in earlier
periods; a column that a file lacks is NULL in its period. So the order in which
files land doesn't matter.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from critgrid.sources.storage import PERIOD_COLUMNS, overwrite_periods, quote, read_partition

#: Headers read at a time; each takes one small job.
_HEADERS_AT_ONCE = 8


def _reader(spark: SparkSession, multiline: bool):
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multiline)
        .option("escape", '"')
    )


def _empty_as_null(df: DataFrame) -> DataFrame:
    return df.select(*[F.nullif(F.col(quote(c)), F.lit("")).alias(c) for c in df.columns])


def read_csv_text(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a CSV export, a file or a folder of files with one header; every column is text, an empty field is NULL.

    Quotes are doubled inside quoted values, which may span lines.
    ``multiline=False`` lets several tasks read one file, for exports known
    to have no such value. A file of the folder with another header stops the read.
    """
    header = _reader(spark, multiline).csv(path).columns
    if not header:
        return spark.createDataFrame([], StructType())
    schema = StructType([StructField(name, StringType()) for name in header])
    return _empty_as_null(_reader(spark, multiline).schema(schema).option("enforceSchema", False).csv(path))


def _conformed(export: DataFrame) -> DataFrame:
    """The export with lower-case column names; period columns of its own are left out, as the period is given."""
    names = {name: name.strip("\ufeff \t").lower() for name in export.columns}
    twice = sorted({name for name in names.values() if list(names.values()).count(name) > 1})
    if twice:
        raise ValueError(f"columns with the same name in one export: {', '.join(twice)}")
    return export.select(*[F.col(quote(old)).alias(new) for old, new in names.items() if new not in PERIOD_COLUMNS])


def land_csv_files(
    spark: SparkSession,
    files: Sequence[tuple[str, tuple[int, int]]],
    table: str,
    location: str,
    multiline: bool = True,
) -> None:
    """Land several exports, each ``(path, (year, month))``, replacing exactly their periods.

    A path is a file or a folder of files. Files of the same period land
    together. One job writes all periods; the period of a file without rows becomes empty.
    """
    periods = {}
    for path, (year, month) in files:
        if periods.setdefault(path, (int(year), int(month))) != (year, month):
            raise ValueError(f"{path} is given two periods")
    if not periods:
        return

    def read(path: str) -> DataFrame:
        year, month = periods[path]
        export = _conformed(read_csv_text(spark, path, multiline))
        return export.withColumns({"file_year": F.lit(year), "file_month": F.lit(month)})

    with ThreadPoolExecutor(_HEADERS_AT_ONCE) as pool:
        exports = list(pool.map(read, periods))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), exports)
    overwrite_periods(rows, table, periods.values(), location)


def land_csv(
    spark: SparkSession,
    path: str,
    table: str,
    period: tuple[int, int],
    location: str,
    multiline: bool = True,
) -> DataFrame:
    """Replace period ``period`` of the raw ``table`` with the rows of the CSV at ``path``.

    Returns the landed partition read back from the table.
    """
    land_csv_files(spark, [(path, period)], table, location, multiline)
    return read_partition(spark, table, {"file_year": int(period[0]), "file_month": int(period[1])})
