"""Incremental register merges and restartable streams."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from critgrid.plans import register
from critgrid.sources import tables
from critgrid.sources.storage import Warehouse
from critgrid.streaming import landing as stream_landing
from critgrid.streaming import totals as stream_totals
from tests.compare import sorted_rows
from tests.conftest import data_dir

SOURCE = data_dir("sf0.001")


def _rows(df, cols):
    return sorted_rows(df.select(*cols).collect())


def test_scd2_one_period_at_a_time_equals_all_at_once(spark):
    reg = tables.read_table(spark, SOURCE, tables.REGISTER)
    batch = register.scd2_versions(reg)
    periods = register.register_periods(reg)
    cut = periods[len(periods) // 2]
    half = reg.where(F.col("file_year") * 100 + F.col("file_month") <= cut[0] * 100 + cut[1])
    cols = batch.columns

    stepwise = Warehouse.fresh(spark, prefix="scd2").location
    register.merge_periods(spark, half, stepwise, register.REGISTER_HISTORY, one_at_a_time=True)
    stored = register.merge_periods(spark, reg, stepwise, register.REGISTER_HISTORY, one_at_a_time=True)
    again = register.merge_periods(spark, reg, stepwise, register.REGISTER_HISTORY)

    chunked = Warehouse.fresh(spark, prefix="scd2").location
    register.merge_periods(spark, half, chunked, register.REGISTER_HISTORY)
    in_two = register.merge_periods(spark, reg, chunked, register.REGISTER_HISTORY)

    assert _rows(stored, cols) == _rows(batch, cols) == _rows(again, cols) == _rows(in_two, cols)
    assert stored.groupBy("equip", "valid_from").count().where("count > 1").count() == 0


def test_current_state_one_period_at_a_time_equals_all_at_once(spark):
    reg = tables.read_table(spark, SOURCE, tables.REGISTER)
    stepwise = register.merge_periods(spark, reg, Warehouse.fresh(spark, prefix="state").location, register.CURRENT_STATE, one_at_a_time=True)
    at_once = register.merge_current_asset_state(spark, SOURCE)
    assert _rows(stepwise, at_once.columns) == _rows(at_once, at_once.columns)


def test_current_state_keeps_leavers_inactive(spark):
    reg = tables.read_table(spark, SOURCE, tables.REGISTER)
    state = register.merge_current_asset_state(spark, SOURCE)
    assert state.count() == reg.select("equip").distinct().count()
    newest = max(register.register_periods(reg))
    active = {r.equip for r in state.where("active").collect()}
    in_newest = {r.equip for r in reg.where((F.col("file_year") == newest[0]) & (F.col("file_month") == newest[1])).select("equip").collect()}
    assert active == in_newest


def test_stream_landing_survives_a_restart(spark, scratch_dir):
    raw = tables.read_table(spark, SOURCE, tables.CUSTOMER_COUNT)
    arrivals = os.path.join(scratch_dir, "arrivals")
    parts = raw.randomSplit([0.5, 0.3, 0.2], seed=7)
    wh = Warehouse.fresh(spark, prefix="stream")
    out, ckpt = wh.path("landed"), wh.path("ckpt")
    schema = stream_landing.CUSTOMER_COUNT_SCHEMA
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(arrivals, f"batch{i}"))
        stream = stream_landing.arriving_rows(spark, os.path.join(arrivals, "*"), schema, "*.parquet", files_per_batch=1)
        stream_landing.land_stream(stream, out, ckpt)
        # Running again with nothing new must not write anything twice.
        stream_landing.land_stream(stream_landing.arriving_rows(spark, os.path.join(arrivals, "*"), schema), out, ckpt)
    landed = spark.read.schema(schema).parquet(out)
    cols = [f.name for f in schema.fields]
    assert _rows(landed, cols) == _rows(raw, cols)


def test_stream_totals_survive_a_restart(spark, scratch_dir):
    raw = tables.read_table(spark, SOURCE, tables.CUSTOMER_COUNT)
    arrivals = os.path.join(scratch_dir, "arrivals")
    wh = Warehouse.fresh(spark, prefix="totals")
    for i, part in enumerate(raw.randomSplit([0.6, 0.4], seed=3)):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(arrivals, f"batch{i}"))
        rows = stream_landing.arriving_rows(spark, os.path.join(arrivals, "*"), stream_landing.CUSTOMER_COUNT_SCHEMA)
        got = stream_totals.keep_totals(stream_totals.customer_totals_stream(rows), wh, "totals")
    from critgrid.plans.history import customer_totals

    want = customer_totals(raw).drop("assets")
    cols = ["file_year", "file_month", "substation", "row_count", "customers"]
    assert _rows(got, cols) == _rows(want, cols)
