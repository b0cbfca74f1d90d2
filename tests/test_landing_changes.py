"""Exports whose header changes land by column name, in any order."""

from __future__ import annotations

import csv
import os

import pytest

from critgrid.sources.landing import land_csv, land_csv_files
from critgrid.sources.storage import Warehouse, list_partitions
from tests.compare import sorted_rows

# Made-up exports: columns in another order and case, a missing one, a new one, and one without rows.
EXPORTS = {
    (2023, 1): [["equip", "asset_dx"], ["e1", "pole, 6\" \\"], ["e2", ""]],
    (2023, 2): [["ASSET_DX", "Equip"], ["pad", "e1"], ["pad", "e1"]],
    (2023, 3): [["﻿equip"], ["e3"]],
    (2024, 1): [["asset_dx", "equip", "source_file"], ["two\nlines", "e1", "x.csv"]],
    (2024, 2): [["equip", "asset_dx"]],
}
WANT = [
    ("e1", 'pole, 6" \\', None, 2023, 1),
    ("e2", None, None, 2023, 1),
    ("e1", "pad", None, 2023, 2),
    ("e1", "pad", None, 2023, 2),
    ("e3", None, None, 2023, 3),
    ("e1", "two\nlines", "x.csv", 2024, 1),
]
COLUMNS = ["equip", "asset_dx", "source_file", "file_year", "file_month"]


@pytest.fixture()
def files(scratch_dir):
    found = []
    for period, rows in EXPORTS.items():
        path = os.path.join(scratch_dir, f"{period[0]}-{period[1]}.csv")
        with open(path, "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(rows)
        found.append((path, period))
    return found


def test_all_at_once_and_one_by_one_in_any_order(spark, files):
    orders = [[files], [[f] for f in files], [[f] for f in reversed(files)], [[files[2]], files]]
    for batches in orders:
        wh = Warehouse.fresh(spark, prefix="land")
        for batch in batches:
            land_csv_files(spark, batch, wh.table("raw"), wh.path("raw"))
        assert sorted_rows(spark.table(wh.table("raw")).select(*COLUMNS).collect()) == sorted_rows(WANT)
        assert list_partitions(spark, wh.table("raw")).count() == len(EXPORTS)


def test_only_the_landed_period_is_replaced(spark, files):
    wh = Warehouse.fresh(spark, prefix="land")
    land_csv_files(spark, files, wh.table("raw"), wh.path("raw"))
    landed = land_csv(spark, files[3][0], wh.table("raw"), (2023, 2), wh.path("raw"))
    assert [tuple(r) for r in landed.select(*COLUMNS).collect()] == [("e1", "two\nlines", "x.csv", 2023, 2)]
    kept = [row for row in WANT if row[3:] != (2023, 2)] + [("e1", "two\nlines", "x.csv", 2023, 2)]
    assert sorted_rows(spark.table(wh.table("raw")).select(*COLUMNS).collect()) == sorted_rows(kept)


def test_headers_that_cannot_be_matched_replace_nothing(spark, scratch_dir):
    wh = Warehouse.fresh(spark, prefix="land")
    good, bad = os.path.join(scratch_dir, "good.csv"), os.path.join(scratch_dir, "bad.csv")
    for path, text in ((good, "equip,n\ne1,1\n"), (bad, "equip, Equip\ne2,2\n")):
        with open(path, "w") as file:
            file.write(text)
    land_csv(spark, good, wh.table("raw"), (2024, 1), wh.path("raw"))
    with pytest.raises(ValueError, match="same name"):
        land_csv(spark, bad, wh.table("raw"), (2024, 1), wh.path("raw"))
    assert [r.equip for r in spark.table(wh.table("raw")).collect()] == ["e1"]
