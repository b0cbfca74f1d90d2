"""Refining every raw period that the refined tables lack."""

from __future__ import annotations

import pytest

from critgrid.operators.snapshots import catalog_periods
from critgrid.plans import backlog, scores
from critgrid.plans.scoring_run import DIM_CUSTOMER_COUNT, DIM_LOAD_SERVING
from critgrid.plans.stages import LOAD_SERVING_FLAGS
from critgrid.sources import tables
from critgrid.sources.storage import Warehouse, overwrite_partition
from tests.compare import sorted_rows
from tests.conftest import data_dir

COUNTS = backlog.REFINEMENTS[0]
RAW_SCHEMA = "substation string, equip string, asset_dx string, primary_voltage string, secondary_voltage string, sum_of_customers string, landed_at string, file_year int, file_month int"


def raw_counts(spark, *rows):
    """Made-up export rows: (equip, count, year, month)."""
    return spark.createDataFrame([("s", equip, None, " 13.2 ", "N/A", count, "x", year, month) for equip, count, year, month in rows], RAW_SCHEMA)


def refined(spark, wh):
    return sorted_rows(spark.table(wh.table(COUNTS.refined)).select("equip", "primary_voltage", "secondary_voltage", "sum_of_customers", "file_year", "file_month").collect())


def test_only_missing_periods_are_refined(spark):
    wh = Warehouse.fresh(spark)
    first = raw_counts(spark, ("a", " 42.0", 2024, 1), ("a", " 42.0", 2024, 1), (None, "4.5", 2024, 2))
    assert backlog.refine_missing(first, backlog.periods_of(first), COUNTS, wh) == [(2024, 1), (2024, 2)]
    want = [("a", 13.2, None, 42, 2024, 1), ("a", 13.2, None, 42, 2024, 1), (None, 13.2, None, None, 2024, 2)]
    assert refined(spark, wh) == sorted_rows(want)

    # The period between them and an older one arrive later; what is refined stays although its raw rows changed.
    later = raw_counts(spark, ("changed", "1", 2024, 1), ("b", "-17", 2023, 12), ("c", "1,204", 2024, 3), (None, "4.5", 2024, 2))
    periods = backlog.periods_of(later) | {(2024, 4)}
    assert backlog.refine_missing(later, periods, COUNTS, wh) == [(2023, 12), (2024, 3), (2024, 4)]
    assert refined(spark, wh) == sorted_rows([*want, ("b", 13.2, None, -17, 2023, 12), ("c", 13.2, None, None, 2024, 3)])
    assert catalog_periods(spark, wh.table(COUNTS.refined)) == periods
    assert backlog.refine_missing(later, periods, COUNTS, wh) == []


def test_a_stopped_run_ends_with_the_same_tables(spark, monkeypatch):
    source, stopped = data_dir("sf0.001"), Warehouse.fresh(spark)
    write = backlog.overwrite_periods

    def stop_at_second_table(rows, table, periods, location):
        if DIM_LOAD_SERVING in table:
            raise RuntimeError("stopped")
        write(rows, table, periods, location)

    monkeypatch.setattr(backlog, "overwrite_periods", stop_at_second_table)
    with pytest.raises(RuntimeError, match="stopped"):
        backlog.refine_backlog(spark, source, stopped)
    monkeypatch.undo()
    got, whole = backlog.refine_backlog(spark, source, stopped), Warehouse.fresh(spark)
    assert sorted_rows(got.toPandas()) == sorted_rows(backlog.refine_backlog(spark, source, whole).toPandas())
    for refinement in backlog.REFINEMENTS:
        table = spark.table(stopped.table(refinement.refined))
        raw = tables.read_table(spark, source, refinement.raw)
        assert table.count() == raw.count() and catalog_periods(spark, stopped.table(refinement.refined)) == backlog.periods_of(raw)
        assert sorted_rows(table.collect()) == sorted_rows(spark.table(whole.table(refinement.refined)).collect())

    newest = got.where("file_year = 2025 and file_month = 1").select(*scores.dim_customer_count_l1(spark, source).columns)
    assert sorted_rows(newest.collect()) == sorted_rows(scores.dim_customer_count_l1(spark, source).collect())


def test_catalog_tables_by_their_metadata(spark):
    raw, work = Warehouse.fresh(spark, "raw"), Warehouse.fresh(spark, "work")
    for month in (1, 2):
        counts = raw_counts(spark, ("a", "1", 2024, month)).drop("file_year", "file_month")
        flags = counts.selectExpr("equip", "'s1' serial_num", "substation subst", "'b' bank_dx", "'1' high_side_voltage", "'2' base_nameplate_kva", "'1990' const_yr", *[f"'1' {flag}" for flag in LOAD_SERVING_FLAGS])
        for name, rows in ((tables.CUSTOMER_COUNT, counts), (tables.LOAD_SERVING, flags)):
            overwrite_partition(rows, raw.table(name), {"file_year": 2024, "file_month": month}, raw.path(name))
        assert backlog.clear_catalog_backlog(spark, raw.database, work) == {DIM_CUSTOMER_COUNT: [(2024, month)], DIM_LOAD_SERVING: [(2024, month)]}
    assert backlog.clear_catalog_backlog(spark, raw.database, work) == {DIM_CUSTOMER_COUNT: [], DIM_LOAD_SERVING: []}
