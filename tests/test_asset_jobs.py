"""The asset mart, completed ratings, declared stages and the growth forecast on made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from critgrid.plans import assets
from critgrid.plans.forecast import forecast_growth
from critgrid.plans.stages import LOAD_SERVING_FLAGS
from tests.compare import sorted_rows


def counts(spark, *rows):
    """(substation, equip, count, day landed, year, month)"""
    data = [(s, e, n, dt.datetime(2025, 1, day), y, m) for s, e, n, day, y, m in rows]
    return spark.createDataFrame(data, "substation string, equip string, sum_of_customers string, landed_at timestamp_ntz, file_year int, file_month int")


def flags(spark, *rows):
    """(equip, column that is set, its text, day landed, year, month)"""
    data = [("x", e, *(text if flag == column else None for flag in LOAD_SERVING_FLAGS), dt.datetime(2025, 1, day), y, m) for e, column, text, day, y, m in rows]
    others = "serial_num string, equip string, " + ", ".join(f"{flag} string" for flag in LOAD_SERVING_FLAGS)
    found = spark.createDataFrame(data, f"{others}, landed_at timestamp_ntz, file_year int, file_month int")
    return found.selectExpr("*", "'s' subst", "'b' bank_dx", "'1' high_side_voltage", "'2' base_nameplate_kva", "'1990' const_yr")


def test_corrections_replace_originals_in_the_mart(spark):
    c = counts(
        spark,
        ("s", "a", "6000", 1, 2024, 5), ("s", " A\t", "0", 9, 2024, 5),  # corrected to 0
        ("s", "b", "70", 1, 2024, 5), ("s", "b", "90", 1, 2024, 5), ("s", "b", "90", 1, 2024, 5),
        ("s", "c", "70", 1, 2024, 5), ("s", "c", "N/A", 2, 2024, 5),  # corrected to nothing readable
        ("s", None, "1", 1, 2024, 5), ("s", " ", "1", 1, 2024, 5),
        ("s", "a", "5001", 1, 2024, 6),
    )
    f = flags(spark, ("A", "high_load_serving", "3", 1, 2024, 5), ("a ", "medium_load_serving", " 2.0 ", 2, 2024, 5), ("d", "high_regulatory_compliance", "1", 1, 2024, 5), ("d", "low_load_serving", "1", 1, 2024, 5))
    assert sorted_rows(assets.asset_months(c, f).collect()) == sorted_rows([
        (2024, 5, "A", 0, 1, 2, 1),
        (2024, 5, "B", 90, 2, None, None),
        (2024, 5, "C", None, None, None, None),
        (2024, 5, "D", None, None, 1, 1),
        (2024, 6, "A", 5001, 4, None, None),
    ])
    assert assets.asset_months(c.limit(0), f.limit(0)).collect() == []


def test_each_rating_takes_its_own_last_valid_value(spark):
    old, older, new = dt.date(2024, 6, 1), dt.date(2023, 12, 1), dt.date(2024, 12, 1)
    rows = [
        ("a", 1, None, 5, 0, 2, new), ("a", 4, 3, 2, None, 4, old), ("a", 4, 4, 4, 4, 4, older),
        ("b", None, 2, 2, 2, 2, new), ("b", 3, 3, 3, 3, 3, new), ("b", 3, 3, 3, 3, 3, new),
        ("gone", 1, 1, 1, 1, 1, old), ("never", None, 1, 1, 1, 9, new),
    ]
    ratings = spark.createDataFrame(rows, "equip string, system_restoration int, reputation int, safety int, environmental int, financial int, execution_date date")
    got = {r.equip: tuple(r)[1:] for r in assets.complete_ratings(ratings).collect()}
    assert got == {
        "a": (1, 3, 2, 4, 2, ["reputation", "safety", "environmental"], new),
        "b": (3, 3, 3, 3, 3, [], new),
        "never": (None, 1, 1, 1, None, [], new),
    }
    assert assets.complete_ratings(ratings.limit(0)).collect() == []


def test_trends_of_substations(spark):
    c = counts(
        spark,
        ("up", "a", "10", 1, 2024, 9), ("UP ", "a", "20", 1, 2024, 10), ("up", "A", "20.0", 1, 2024, 10), ("up", "b", "40", 1, 2024, 12),  # 10, 20, no count, 40
        ("flat", "a", "7", 1, 2023, 1), ("flat", "a", "7", 1, 2024, 11), ("flat", "a", "N/A", 1, 2024, 12),
        ("down", "a", "9", 1, 2024, 11), ("down", "a", "3", 1, 2024, 12), ("once", "a", "3", 1, 2024, 12), (None, "a", "3", 1, 2024, 12),
    )
    got = {(r.substation, r.file_year, r.file_month): r.customers for r in forecast_growth(c, months=13).collect()}
    assert len(got) == 3 * 13 and min(got)[1:] == (2025, 1) and max(got)[1:] == (2026, 1)
    assert got["UP", 2025, 1] == pytest.approx(50) and got["UP", 2025, 12] == pytest.approx(160) and got["UP", 2026, 1] == pytest.approx(170)
    assert {value for (substation, *_), value in got.items() if substation == "FLAT"} == {7.0}
    assert {value for (substation, *_), value in got.items() if substation == "DOWN"} == {0.0}
    assert forecast_growth(c.limit(0)).collect() == []
