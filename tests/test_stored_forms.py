"""Inputs as they come in production: tables stored as folders, late register snapshots, quoted CSV text, missing tables."""

from __future__ import annotations

import csv
import os
import shutil

import pytest
from pyspark.sql import functions as F

from critgrid.functions.values import read_whole
from critgrid.plans import estimates, quality, register, scores
from critgrid.sources import tables
from critgrid.sources.landing import land_csv
from critgrid.sources.storage import Warehouse
from critgrid.streaming import landing as stream_landing
from critgrid.streaming import totals as stream_totals
from tests.compare import sorted_rows
from tests.conftest import data_dir

SOURCE = data_dir("sf0.001")


@pytest.mark.parametrize("job", [stream_landing.stream_land_customer_count, stream_totals.stream_customer_totals, stream_totals.stream_file_arrivals])
def test_streams_read_folders_of_part_files(spark, scratch_dir, job):
    for name in (tables.CUSTOMER_COUNT, tables.LANDING_FILES):
        tables.read_table(spark, SOURCE, name).repartition(3).write.parquet(tables.table_path(scratch_dir, name))
    assert sorted_rows(job(spark, scratch_dir).toPandas()) == sorted_rows(job(spark, SOURCE).toPandas())


@pytest.mark.parametrize("kept", [register.REGISTER_HISTORY, register.CURRENT_STATE])
def test_late_register_snapshots_are_merged(spark, kept):
    whole = tables.read_table(spark, SOURCE, tables.REGISTER)
    late = (F.col("file_year") == 2023) & (F.col("file_month") == 6)
    stored = Warehouse.fresh(spark).location
    register.merge_periods(spark, whole.where(~late), stored, kept)
    got = register.merge_periods(spark, whole, stored, kept).toPandas()
    want = register.merge_periods(spark, whole, Warehouse.fresh(spark).location, kept).toPandas()
    assert sorted_rows(got) == sorted_rows(want)


def test_standard_csv_lands_unchanged(spark, scratch_dir):
    # Made-up values with everything that needs quoting.
    rows = [["e1", '6" pole, "old"'], ["e2", "ends in \\"], ["e3", "two\nlines"], ["e4", "plain"]]
    folder = os.path.join(scratch_dir, "march export +1")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", newline="") as file:
        csv.writer(file).writerows([["equip", "asset_dx"], *rows])
    wh = Warehouse.fresh(spark)
    landed = land_csv(spark, os.path.join(folder, "a.csv"), wh.table("raw"), (2024, 3), wh.path("raw"))
    assert sorted([r.equip, r.asset_dx] for r in landed.collect()) == rows


def test_layer_one_needs_only_its_own_table(spark, scratch_dir):
    shutil.copy(tables.table_path(SOURCE, tables.CUSTOMER_COUNT), scratch_dir)
    assert scores.dim_customer_count_l1(spark, scratch_dir).count() == scores.dim_customer_count_l1(spark, SOURCE).count()


def test_validation_of_clean_and_of_huge_values(spark, scratch_dir):
    raw = tables.read_table(spark, SOURCE, tables.CUSTOMER_COUNT)
    clean = quality.check_customer_count(raw).where(F.size("reasons") == 0).drop("reasons")
    clean.write.parquet(tables.table_path(scratch_dir, tables.CUSTOMER_COUNT))
    assert quality.validate_customer_count(spark, scratch_dir).count() == 0
    huge = quality.check_customer_count(clean.limit(1).withColumn("sum_of_customers", F.lit("-99999999999999999999")))
    assert huge.first()["reasons"] == ["negative_count"]
    numbers = spark.createDataFrame([(".0",), ("-.00",), ("7.",), (".",), (".5",)], "t string").select(read_whole("t").alias("n"))
    assert [r.n for r in numbers.collect()] == [0, 0, 7, None, None]


def test_sample_sizes_are_exact_in_decimals(spark):
    population = spark.range(100).select(F.lit("s").alias("s"), F.col("id").cast("string").alias("k"))
    assert estimates.stratified_sample(population, "s", "k", 0.07, 1).count() == 7
