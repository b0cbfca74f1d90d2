"""Merges into stored tables: what they rewrite, and what a stopped one leaves."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from critgrid.plans import register
from critgrid.sources.storage import Warehouse
from critgrid.sources.versions import newest_version, read_version
from tests.compare import sorted_rows

REGISTER_SCHEMA = "equip string, serial_num string, substation string, asset_class string, in_service_date date, file_year int, file_month int"


def snapshot(spark, month, **changed):
    """A made-up register of 300 assets; ``changed`` gives some of them another substation, None removes them."""
    assets = {f"e{i}": "s1" for i in range(300)} | changed
    rows = [(equip, "n1", substation, "POLE", None, 2024, month) for equip, substation in assets.items() if substation]
    return spark.createDataFrame(rows, REGISTER_SCHEMA)


@pytest.mark.parametrize("kept", [register.REGISTER_HISTORY, register.CURRENT_STATE])
def test_one_changed_asset_rewrites_one_bucket(spark, kept):
    location = Warehouse.fresh(spark).location
    first = snapshot(spark, 3)
    register.merge_periods(spark, first, location, kept)
    before = newest_version(spark, location)
    both = first.unionByName(snapshot(spark, 6, e7="s2"))
    got = register.merge_periods(spark, both, location, kept)
    after = newest_version(spark, location)
    assert len(before.folders) > 20
    assert sum(after.folders[bucket] != folder for bucket, folder in before.folders.items()) == 1
    whole = register.merge_periods(spark, both, Warehouse.fresh(spark).location, kept)
    assert sorted_rows(got.collect()) == sorted_rows(whole.collect())
    assert read_version(spark, location, before, kept.schema).count() == 300  # older versions stay readable

    register.merge_periods(spark, both, location, kept)
    assert newest_version(spark, location) == after  # nothing new, nothing written


@pytest.mark.parametrize("kept", [register.REGISTER_HISTORY, register.CURRENT_STATE])
@pytest.mark.parametrize("writes", [1, 2])
def test_a_merge_stopped_at_any_write_changes_nothing_and_can_be_repeated(spark, monkeypatch, kept, writes):
    location = Warehouse.fresh(spark).location
    first = snapshot(spark, 3)
    want_before = sorted_rows(register.merge_periods(spark, first, location, kept).collect())
    whole = first.unionByName(snapshot(spark, 6, e7="s2", e8=None, new="s1"))

    write, calls = DataFrameWriter.parquet, []

    def stop(self, *args, **kwargs):
        calls.append(args)
        if len(calls) == writes:
            raise RuntimeError("stopped")
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        register.merge_periods(spark, whole, location, kept)
    monkeypatch.undo()
    assert sorted_rows(register.merge_periods(spark, first, location, kept).collect()) == want_before
    got = register.merge_periods(spark, whole, location, kept)
    want = register.merge_periods(spark, whole, Warehouse.fresh(spark).location, kept)
    assert sorted_rows(got.collect()) == sorted_rows(want.collect())
