"""Clearing a partition backlog: refining every raw period that a refined table lacks.

The scoring run refines only the newest period of each raw table. When exports
landed while no run took place, their periods are missing from the first refined
layer. These jobs compare the two tables' periods and refine all missing
ones in one job for each table. Periods refined before stay as they are, so a run
that was stopped is simply started again, and a run without backlog writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession

from critgrid.operators.snapshots import Period, catalog_periods, period_filter
from critgrid.plans import stages
from critgrid.plans.scoring_run import DIM_CUSTOMER_COUNT, DIM_LOAD_SERVING
from critgrid.sources import tables
from critgrid.sources.storage import PERIOD_COLUMNS, Warehouse, overwrite_periods


@dataclass(frozen=True)
class Refinement:
    """A raw table, the refined table made from it, and how a row is refined.

    ``refine`` gets raw rows and the names of columns to keep as they are.
    """

    raw: str
    refined: str
    refine: Callable[..., DataFrame]


REFINEMENTS = (
    Refinement(tables.CUSTOMER_COUNT, DIM_CUSTOMER_COUNT, stages.conform_customer_count),
    Refinement(tables.LOAD_SERVING, DIM_LOAD_SERVING, stages.conform_load_serving),
)


def periods_of(rows: DataFrame) -> set[Period]:
    """The distinct periods of a table's rows: a few for each year."""
    known = rows.select(*PERIOD_COLUMNS).dropna().distinct()
    return {(r["file_year"], r["file_month"]) for r in known.collect()}


def refine_missing(
    raw: DataFrame, raw_periods: Iterable[Period], refinement: Refinement, warehouse: Warehouse
) -> list[Period]:
    """Refine the raw periods that the stored refined table lacks; return them.

    Only the missing periods are read. A raw period without rows becomes an
    empty refined period, so both tables list the same ones.
    """
    spark, table = raw.sparkSession, warehouse.table(refinement.refined)
    stored = catalog_periods(spark, table) if spark.catalog.tableExists(table.replace("`", "")) else set()
    missing = sorted(set(raw_periods) - stored)
    if missing:
        wanted = reduce(Column.__or__, map(period_filter, missing))
        rows = refinement.refine(raw.where(wanted), *PERIOD_COLUMNS)
        overwrite_periods(rows, table, missing, warehouse.path(refinement.refined))
    return missing


def clear_catalog_backlog(
    spark: SparkSession, raw_database: str, warehouse: Warehouse, refinements: Iterable[Refinement] = REFINEMENTS
) -> dict[str, list[Period]]:
    """Refine every missing period of catalog tables; return the periods written to each refined table.

    Both tables' periods come from partition metadata, without reading data.
    """
    written = {}
    for refinement in refinements:
        name = f"`{raw_database}`.`{refinement.raw}`"
        written[refinement.refined] = refine_missing(spark.table(name), catalog_periods(spark, name), refinement, warehouse)
    return written


def refine_backlog(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """All rows of the refined customer counts after every missing period of both raw tables was refined."""
    wh = warehouse or Warehouse.fresh(spark)
    for refinement in REFINEMENTS:
        raw = tables.read_table(spark, source_dir, refinement.raw)
        refine_missing(raw, periods_of(raw), refinement, wh)
    return spark.table(wh.table(DIM_CUSTOMER_COUNT)).select(*stages.DIM_CUSTOMER_COUNT_COLUMNS, *PERIOD_COLUMNS)


# ---------------------------------------------------------------------------
# The same result as a DuckDB statement.

REFINE_BACKLOG_SQL = r"""
WITH t AS (
  SELECT substation, equip, asset_dx, file_year, file_month,
         trim(primary_voltage, e' \t\n\x0b\x0c\r') AS pv, trim(secondary_voltage, e' \t\n\x0b\x0c\r') AS sv,
         trim(sum_of_customers, e' \t\n\x0b\x0c\r') AS n
  FROM customer_count)
SELECT substation, equip, asset_dx,
       CASE WHEN regexp_full_match(pv, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(pv AS DOUBLE) END AS primary_voltage,
       CASE WHEN regexp_full_match(sv, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(sv AS DOUBLE) END AS secondary_voltage,
       CASE WHEN regexp_full_match(n, '[+-]?([0-9]+([.]0*)?|[.]0+)') THEN TRY_CAST(TRY_CAST(n AS DECIMAL(38, 9)) AS BIGINT) END AS sum_of_customers,
       file_year, file_month
FROM t
"""
