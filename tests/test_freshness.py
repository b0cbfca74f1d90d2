"""Freshness checks over made-up listings, tables and real files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from critgrid.plans.freshness import (
    file_manifest,
    fresh_files,
    partition_backlog,
    table_lag,
)
from critgrid.plans.landing import feeder_of, newest_file_per_folder


def test_file_manifest_and_name_dates(spark, scratch_dir):
    for name in ("a_2024-01-29.csv", "b_2024-01-30.csv"):
        with open(os.path.join(scratch_dir, name), "w") as fh:
            fh.write("x\n")
    listing = file_manifest(spark, [scratch_dir])
    assert listing.count() == 2

    def any_fresh(day):
        return fresh_files(listing, day).agg(F.coalesce(F.bool_or("fresh"), F.lit(False))).first()[0]

    assert any_fresh(dt.date(2024, 1, 30)) is True
    assert any_fresh(dt.date(2024, 1, 31)) is False
    assert fresh_files(listing.limit(0), dt.date(2024, 1, 30)).agg(F.coalesce(F.bool_or("fresh"), F.lit(False))).first()[0] is False


def test_table_lag_and_empty_table(spark):
    events = spark.createDataFrame(
        [(dt.datetime(2024, 1, 30, 23, 59),), (dt.datetime(2024, 1, 2, 1, 0),)], "ts timestamp_ntz"
    )
    on_day = table_lag(events, "events", "ts", dt.date(2024, 1, 30), 0).first()
    assert (on_day.newest_date, on_day.lag_days, on_day.fresh) == (dt.date(2024, 1, 30), 0, True)
    next_day = table_lag(events, "events", "ts", dt.date(2024, 1, 31), 0).first()
    assert (next_day.lag_days, next_day.fresh) == (1, False)
    empty = table_lag(events.limit(0), "events", "ts", dt.date(2024, 1, 31), 0).first()
    assert (empty.newest_date, empty.lag_days, empty.fresh) == (None, None, False)


def test_partition_backlog_counts_and_strictness(spark):
    rows = [("raw", "customer_count", f"FILE_YEAR=2024/FILE_MONTH={m}") for m in range(1, 6)]
    rows += [("work", "dim_customer_count_l1", f"FILE_YEAR=2024/FILE_MONTH={m}") for m in range(1, 5)]
    rows += [("raw", "other", "FILE_YEAR=2024/FILE_MONTH=1")]
    listing = spark.createDataFrame(rows, "db_name string, table_name string, partition_spec string")
    pairs = [("raw.customer_count", "work.dim_customer_count_l1"), ("work.dim_customer_count_l1", "raw.customer_count"), ("raw.absent", "raw.other")]
    got = {(r.raw_table, r.refined_table): (r.raw_partitions, r.refined_partitions, r.backlog) for r in partition_backlog(listing, pairs).collect()}
    assert got[pairs[0]] == (5, 4, True)
    assert got[pairs[1]] == (4, 5, False)
    assert got[pairs[2]] == (0, 1, False)


def test_feeder_comes_from_the_first_marker(spark):
    names = ["meter_reads_F012_2024-11-28.csv", "x_F12_2024.csv", "a_Fxyz_F123_b.csv", "F001_2024.csv", "_F999_"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    assert [r[0] for r in df.select(feeder_of("name")).collect()] == ["F012", None, None, None, "F999"]


def test_newest_file_ties_go_to_smallest_path(spark):
    t = dt.datetime(2024, 5, 1, 3, 0)
    listing = spark.createDataFrame(
        [
            ("/l/a/z.csv", "/l/a", "z.csv", 10, t, False),
            ("/l/a/b.csv", "/l/a", "b.csv", 20, t, False),
            ("/l/a/c.csv", "/l/a", "c.csv", 0, t + dt.timedelta(days=1), False),
            ("/l/a/sub/", "/l/a", "sub", 0, t + dt.timedelta(days=2), True),
            ("/l/b/e.csv", "/l/b", "e.csv", 0, t, False),
        ],
        "path string, folder string, name string, size_bytes bigint, modified_at timestamp_ntz, is_dir boolean",
    )
    got = [tuple(r) for r in newest_file_per_folder(listing).collect()]
    assert got == [("/l/a", "/l/a/b.csv", t, 20)]


def test_dated_folders_count_below_the_root(spark, scratch_dir):
    day_dir = os.path.join(scratch_dir, "2024-01-30")
    os.makedirs(day_dir)
    with open(os.path.join(day_dir, "export.csv"), "w") as fh:
        fh.write("x\n")
    listing = file_manifest(spark, [scratch_dir], recursive=True).where("name = 'export.csv' or is_dir")
    assert [r.name for r in fresh_files(listing, dt.date(2024, 1, 30)).where("fresh").collect()] == ["2024-01-30"]
    root = listing.where("is_dir").first().folder
    assert fresh_files(listing, dt.date(2024, 1, 30), below=root).where("fresh").count() == 2


def test_catalog_tables_lag_and_backlog(spark):
    from critgrid.plans.freshness import catalog_partition_listing, fresh_catalog_tables
    from critgrid.sources.storage import Warehouse, overwrite_partition

    wh = Warehouse.fresh(spark, prefix="fresh")
    rows = spark.createDataFrame([(dt.date(2024, 1, 29),)], "execution_date_copy date")
    for month in (1, 2, 3):
        overwrite_partition(rows, wh.table("raw_t"), {"file_year": 2024, "file_month": month}, wh.path("raw_t"))
    for month in (1, 2):
        overwrite_partition(rows, wh.table("work_t"), {"file_year": 2024, "file_month": month}, wh.path("work_t"))
    lag = fresh_catalog_tables(spark, wh.database, "execution_date_copy", ["raw_t", "work_t"], dt.date(2024, 1, 30), 1)
    assert {(r.table_name, r.lag_days, r.fresh) for r in lag.collect()} == {("raw_t", 1, True), ("work_t", 1, True)}
    listing = catalog_partition_listing(spark, [f"{wh.database}.raw_t", f"{wh.database}.work_t"])
    got = partition_backlog(listing, [(f"{wh.database}.raw_t", f"{wh.database}.work_t")]).first()
    assert (got.raw_partitions, got.refined_partitions, got.backlog) == (3, 2, True)


def test_every_kind_of_entry_is_listed(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "2024-01-31"))
    for name in ("a_2024-01-30.csv", "_SUCCESS_2024-02-01", ".b_2024-02-02.csv.tmp"):
        open(os.path.join(scratch_dir, name), "w").close()
    listing = file_manifest(spark, [scratch_dir])
    assert sorted((r.name, r.size_bytes, r.is_dir) for r in listing.collect()) == [
        (".b_2024-02-02.csv.tmp", 0, False),
        ("2024-01-31", 0, True),
        ("_SUCCESS_2024-02-01", 0, False),
        ("a_2024-01-30.csv", 0, False),
    ]
    for day in (dt.date(2024, 1, 30), dt.date(2024, 1, 31), dt.date(2024, 2, 1)):
        assert fresh_files(listing, day).where("fresh").count() == 1
    assert file_manifest(spark, [os.path.join(scratch_dir, "2024-01-31")]).count() == 0
