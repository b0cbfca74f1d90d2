"""Reports on a few made-up rows, with the expected result worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from critgrid.plans import history, quality
from critgrid.sources import tables
from tests.compare import sorted_rows
from tests.conftest import data_dir

CUSTOMERS = [
    # period, file, day it landed, asset, customers, substation
    (1, "a.csv", dt.datetime(2024, 2, 1), "A", "10", "S1"),
    (1, "a.csv", dt.datetime(2024, 2, 1), "A", "10", "S1"),
    (1, "a.csv", dt.datetime(2024, 2, 1), "B", " 7.0 ", "S2"),
    (1, "b.csv", dt.datetime(2024, 5, 1), "A", "12", "S1"),
    (1, "b.csv", dt.datetime(2024, 5, 1), "B", "N/A", "S2"),
    (1, "b.csv", dt.datetime(2024, 5, 2), "C", "1", "S3"),
    (1, "b.csv", dt.datetime(2024, 5, 1), None, "1", "S3"),
    (2, "c.csv", dt.datetime(2024, 3, 1), "A", "99", "S1"),
]

FLAGS = [
    # period, asset, medium flag, high flag, substation
    (1, "A", "2", None, "S1"),
    (1, "B", None, None, "S2"),
    (3, "A", " 2 ", None, "S1"),
    (3, "A", None, "3.0", "S1"),
    (4, "A", None, "3", "s1"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("worked"))

    def write(name, rows):
        schema = tables.read_table(spark, data_dir("sf0.001"), name).schema
        full = [tuple(row.get(field.name) for field in schema) for row in rows]
        spark.createDataFrame(full, schema).write.parquet(tables.table_path(target, name))

    columns = ("file_month", "source_file", "landed_at", "equip", "sum_of_customers", "substation")
    write(tables.CUSTOMER_COUNT, [{"file_year": 2024} | dict(zip(columns, row)) for row in CUSTOMERS])
    columns = ("file_month", "equip", "medium_load_serving", "high_load_serving", "subst")
    landed = [{"file_year": 2024, "source_file": f"f{row[0]}.csv", "landed_at": dt.datetime(2024, row[0] + 1, 1)} for row in FLAGS]
    write(tables.LOAD_SERVING, [where | dict(zip(columns, row)) for where, row in zip(landed, FLAGS)])
    write(tables.REGISTER, [{"file_year": 2024, "file_month": 3, "equip": asset, "substation": f"S{i}"} for i, asset in enumerate("ABC", 1)])
    return target


def test_corrections_pair_with_every_original_row(spark, folder):
    got = sorted_rows(quality.correction_file_impact(spark, folder).collect())
    pair = (2024, 1, "A", "b.csv", 10, 12)
    assert got == sorted_rows([pair, pair, (2024, 1, "B", "b.csv", 7, None)])


def test_a_file_that_landed_after_a_newer_period_is_late(spark, folder):
    got = [tuple(row) for row in quality.late_landed_rows(spark, folder).collect()]
    assert got == [("customer_count", 2024, 1, "b.csv", dt.datetime(2024, 5, 1), 4)]


def test_tier_changes_compare_the_greatest_scores_of_neighbouring_periods(spark, folder):
    got = [tuple(row) for row in history.tier_changes(spark, folder).collect()]
    assert got == [("A", 2024, 1, 2024, 3, 2, 3, 1, 1)]


def test_labels_conflict_by_exact_text_in_the_newest_periods(spark, folder):
    got = [tuple(row) for row in quality.substation_label_conflicts(spark, folder).collect()]
    assert got == [("A", "S1", "S1", "s1")]
