"""Partition writes, CSV landing, partition metadata and snapshot choice."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from critgrid.operators.snapshots import (
    catalog_partitions,
    latest_snapshot,
    newest_catalog_date,
    newest_catalog_period,
    newest_of,
    newest_period,
    parse_partition_spec,
    period_at_or_before,
)
from critgrid.sources.landing import land_csv, read_csv_text
from critgrid.sources.storage import Warehouse, list_partitions, overwrite_partition, read_partition


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_overwrite_replaces_one_period_only(spark):
    wh = Warehouse.fresh(spark, prefix="t")
    table, path = wh.table("t"), wh.path("t")
    x = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    y = spark.createDataFrame([("c", 3)], "k string, v int")
    overwrite_partition(x, table, {"file_year": 2024, "file_month": 9}, path)
    overwrite_partition(x, table, {"file_year": 2024, "file_month": 10}, path)
    overwrite_partition(y, table, {"file_year": 2024, "file_month": 10}, path)
    assert _rows(read_partition(spark, table, {"file_year": 2024, "file_month": 9})) == [("a", 1, 2024, 9), ("b", 2, 2024, 9)]
    assert _rows(read_partition(spark, table, {"file_year": 2024, "file_month": 10})) == [("c", 3, 2024, 10)]


def test_empty_overwrite_keeps_partition_listed(spark):
    wh = Warehouse.fresh(spark, prefix="t")
    table, path = wh.table("t"), wh.path("t")
    x = spark.createDataFrame([("a", 1)], "k string, v int")
    overwrite_partition(x, table, {"file_year": 2024, "file_month": 9}, path)
    overwrite_partition(x.limit(0), table, {"file_year": 2024, "file_month": 9}, path)
    assert read_partition(spark, table, {"file_year": 2024, "file_month": 9}).count() == 0
    assert newest_catalog_period(spark, table) == (2024, 9)


def test_columns_land_by_name(spark):
    wh = Warehouse.fresh(spark, prefix="t")
    table, path = wh.table("t"), wh.path("t")
    overwrite_partition(spark.createDataFrame([("a", 1)], "k string, v int"), table, {"execution_date": dt.date(2024, 1, 5)}, path)
    overwrite_partition(spark.createDataFrame([(2, "b")], "v int, k string"), table, {"execution_date": dt.date(2024, 1, 6)}, path)
    got = _rows(spark.table(table))
    assert got == [("a", 1, dt.date(2024, 1, 5)), ("b", 2, dt.date(2024, 1, 6))]
    assert newest_catalog_date(spark, table) == dt.date(2024, 1, 6)
    assert newest_catalog_date(spark, table, dt.date(2024, 1, 5)) == dt.date(2024, 1, 5)


def test_stored_period_read_prunes_partitions(spark):
    wh = Warehouse.fresh(spark, prefix="t")
    table, path = wh.table("t"), wh.path("t")
    x = spark.createDataFrame([("a", 1)], "k string, v int")
    overwrite_partition(x, table, {"file_year": 2024, "file_month": 9}, path)
    plan = read_partition(spark, table, {"file_year": 2024, "file_month": 9})._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(file_year" in plan and "(file_month" in plan


def test_table_without_partitions_names_itself(spark):
    wh = Warehouse.fresh(spark, prefix="t")
    table, path = wh.table("empty_t"), wh.path("empty_t")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{wh.database}`")
    spark.sql(f"CREATE TABLE {table} (k STRING, file_year INT, file_month INT) USING parquet PARTITIONED BY (file_year, file_month) LOCATION '{path}'")
    with pytest.raises(LookupError, match="empty_t"):
        newest_catalog_period(spark, table)
    with pytest.raises(LookupError, match="customer_count"):
        latest_snapshot(spark.createDataFrame([], "file_year int, file_month int"), "customer_count")


def test_partition_specs_parse_ignoring_case_and_padding(spark):
    specs = [
        "file_year=2022/file_month=9",
        "FILE_YEAR=2022/FILE_MONTH=09",
        "file_year=2021/file_month=12",
        "FILE_YEAR=__HIVE_DEFAULT_PARTITION__/FILE_MONTH=__HIVE_DEFAULT_PARTITION__",
        "FILE_YEAR=2O24/FILE_MONTH=1",
        "FILE_YEAR=2024/FILE_MONTH=13",
        "EXECUTION_DATE=2025-01-05",
        "execution_date=2025-02-30",
    ]
    df = spark.createDataFrame([(s,) for s in specs], "partition string")
    parsed = df.select(*[c.alias(n) for n, c in parse_partition_spec("partition").items()]).collect()
    got = [(r.file_year, r.file_month, r.execution_date) for r in parsed]
    assert got == [
        (2022, 9, None),
        (2022, 9, None),
        (2021, 12, None),
        (None, None, None),
        (None, None, None),
        (None, None, None),
        (None, None, dt.date(2025, 1, 5)),
        (None, None, None),
    ]
    listing = df.withColumns(parse_partition_spec("partition"))
    assert newest_period(listing) == (2022, 9)


def test_periods_compare_as_integer_pairs(spark):
    df = spark.createDataFrame([(2024, 9), (2024, 10), (2023, 12)], "file_year int, file_month int")
    assert newest_period(df) == (2024, 10)
    assert newest_period(df, dt.date(2024, 9, 30)) == (2024, 9)
    assert newest_period(df, dt.date(2023, 11, 30)) is None
    assert period_at_or_before(df, (2025, 1)) == (2024, 10)
    for a, b in [((2023, 1), (2022, 12)), ((2022, 10), (2022, 9))]:
        assert newest_of([a, b]) == newest_of([b, a]) == a
    assert newest_of([None, (2022, 1)]) == (2022, 1)


def test_land_csv_reads_text_and_replaces_only_its_period(spark, scratch_dir):
    # Made-up export rows, including padded and empty values.
    rows = [["SUB1", " TX1 ", "x", "13.2", "", "42"], ["SUB2", "TX2", "y", "N/A", "1", ""]]
    path = os.path.join(scratch_dir, "export.csv")
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(["substation", "equip", "asset_dx", "primary_voltage", "secondary_voltage", "sum_of_customers"])
        w.writerows(rows)
    text = read_csv_text(spark, path)
    assert dict(text.dtypes) == {c: "string" for c in text.columns}
    wh = Warehouse.fresh(spark, prefix="land")
    table, loc = wh.table("customer_count"), wh.path("customer_count")
    land_csv(spark, path, table, (2024, 9), loc)
    land_csv(spark, path, table, (2024, 10), loc)
    land_csv(spark, path, table, (2024, 10), loc)
    got = _rows(spark.table(table).where(F.col("file_month") == 10))
    assert got == [
        ("SUB1", " TX1 ", "x", "13.2", None, "42", 2024, 10),
        ("SUB2", "TX2", "y", "N/A", "1", None, 2024, 10),
    ]
    assert spark.table(table).count() == 4
    assert [r.partition for r in list_partitions(spark, table).orderBy("partition").collect()] == [
        "file_year=2024/file_month=10",
        "file_year=2024/file_month=9",
    ]
    assert catalog_partitions(spark, table).where(F.col("file_month") == 9).count() == 1


def test_land_many_files_and_an_empty_one(spark, scratch_dir):
    header = ["substation", "equip", "asset_dx", "primary_voltage", "secondary_voltage", "sum_of_customers"]
    contents = {
        "a.csv": [["S1", "E1", "d", "1", "2", "3"]],
        "b.csv": [["S2", "E2", "d", "1", "2", "4"], ["S2", "E2", "d", "1", "2", "4"]],
        "empty.csv": [],
    }
    paths = {}
    for name, rows in contents.items():
        paths[name] = os.path.join(scratch_dir, name)
        with open(paths[name], "w", newline="") as fh:
            w = csv.writer(fh)
            w.writerow(header)
            w.writerows(rows)
    wh = Warehouse.fresh(spark, prefix="land")
    table, loc = wh.table("cc"), wh.path("cc")
    land_csv(spark, paths["b.csv"], table, (2024, 3), loc)
    land_csv(spark, paths["b.csv"], table, (2024, 1), loc)
    from critgrid.sources.landing import land_csv_files

    land_csv_files(spark, [(paths["a.csv"], (2024, 1)), (paths["b.csv"], (2024, 2)), (paths["empty.csv"], (2024, 3))], table, loc)
    counts = {(r.file_year, r.file_month): r["count"] for r in spark.table(table).groupBy("file_year", "file_month").count().collect()}
    assert counts == {(2024, 1): 1, (2024, 2): 2}
    assert newest_catalog_period(spark, table) == (2024, 3)


def test_driver_side_spec_parsing_agrees_with_the_column_parser(spark):
    from critgrid.operators.snapshots import parse_spec_text
    from tests.conftest import data_dir

    listing = spark.read.parquet(os.path.join(data_dir("odd"), "partition_listing.parquet")).select(
        F.col("partition_spec").alias("partition")
    )
    extra = spark.createDataFrame(
        [(s,) for s in ["FILE_YEAR=99999999999/FILE_MONTH=1", "file_month=7/file_year=2020", "EXECUTION_DATE=2024-13-01", "", "x=1"]],
        "partition string",
    )
    specs = listing.unionByName(extra)
    parsed = specs.select("partition", *[c.alias(n) for n, c in parse_partition_spec("partition").items()]).collect()
    for r in parsed:
        assert parse_spec_text(r.partition) == (r.file_year, r.file_month, r.execution_date), r.partition
