"""Scoring rules and text parsing, checked against plain-Python versions."""

from __future__ import annotations

import itertools
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from critgrid.functions import (
    first_match_tier,
    impact_band,
    is_unreadable,
    read_decimal,
    read_whole,
    tier_flags,
    weighted_score,
    round_half_up,
)

RATINGS = [None, 1, 2, 3, 4]


def python_score(s, e, q, f, exact: bool):
    """Brute-force criticality score: the same terms in the same order."""
    if f is None:
        return None
    if exact:
        total = Decimal(s or 0) * Decimal("0.25") + Decimal(e or 0) * Decimal("0.15")
        total += Decimal(q or 0) * Decimal("0.3") + Decimal(f) * Decimal("0.3")
    else:
        total = Decimal(repr((s or 0) * 0.25 + (e or 0) * 0.15 + (q or 0) * 0.3 + f * 0.3))
    return float(total.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def test_weighted_score_grid(spark):
    rows = list(itertools.product(RATINGS, repeat=4))
    df = spark.createDataFrame(rows, "safety int, environmental int, quality_of_supply_score int, financial int")
    out = df.select(
        "*",
        round_half_up(weighted_score(), 1).alias("double_score"),
        round_half_up(weighted_score(exact=True), 1).cast("double").alias("exact_score"),
    ).collect()
    assert len(out) == 625
    for r in out:
        args = (r.safety, r.environmental, r.quality_of_supply_score, r.financial)
        assert r.double_score == python_score(*args, exact=False), args
        assert r.exact_score == python_score(*args, exact=True), args


def test_double_tie_falls_under_and_exact_rounds_up(spark):
    df = spark.createDataFrame([(1, 2, 2, 4), (2, 1, 1, 1)], "safety int, environmental int, quality_of_supply_score int, financial int")
    got = df.select(
        round_half_up(weighted_score(), 1).alias("d"), round_half_up(weighted_score(exact=True), 1).cast("double").alias("x")
    ).collect()
    assert (got[0].d, got[0].x) == (2.3, 2.4)
    assert (got[1].d, got[1].x) == (1.3, 1.3)


def test_first_match_tier_lowest_set_flag_wins(spark):
    cases = [
        ((1, None, None, 4), 1),
        ((None, 2, None, None), 2),
        ((None, 1, None, None), 1),  # medium holding 1 is not set; default 1
        ((None, None, 3, 4), 3),
        ((None, None, None, 4), 4),
        ((2, 3, 4, 1), 1),  # every flag holds a wrong number
        ((None, None, None, None), 1),
    ]
    df = spark.createDataFrame([c for c, _ in cases], ", ".join(f"{c} int" for c, _ in tier_flags("load_serving")))
    got = [r[0] for r in df.select(first_match_tier(tier_flags("load_serving"))).collect()]
    assert got == [want for _, want in cases]


def test_impact_band_edges(spark):
    counts = [0, 1, 499, 500, 5000, 5001, -5, None]
    want = [1, 2, 2, 3, 3, 4, 2, None]
    df = spark.createDataFrame([(c,) for c in counts], "c bigint")
    assert [r[0] for r in df.select(impact_band("c")).collect()] == want


def test_reading_numbers_from_text(spark):
    texts = ["2", " 2 ", "2.0", "N/A", "", "1,204", "4.5", "-17", "+3", "007", "5.", ".5", None, "1e5", "NaN", "19XX"]
    whole = [2, 2, 2, None, None, None, None, -17, 3, 7, 5, None, None, None, None, None]
    decimal = [2.0, 2.0, 2.0, None, None, None, 4.5, -17.0, 3.0, 7.0, 5.0, 0.5, None, None, None, None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        read_whole("t").alias("w"),
        read_decimal("t").alias("d"),
        is_unreadable("t", whole=True).alias("bad_whole"),
    ).collect()
    assert [r.w for r in rows] == whole
    assert [r.d for r in rows] == decimal
    assert [r.bad_whole for r in rows] == [t is not None and w is None for t, w in zip(texts, whole)]


def test_all_surrounding_white_space_is_removed(spark):
    df = spark.createDataFrame([("\t42\r\n",), ("\x0b 7.0 \x0c",), (" 4 2 ",)], "t string")
    assert [r[0] for r in df.select(read_whole("t")).collect()] == [42, 7, None]


def test_whole_number_overflow_is_null(spark):
    df = spark.createDataFrame([("99999999999",), ("42",)], "t string")
    assert [r[0] for r in df.select(read_whole("t", "int")).collect()] == [None, 42]


def test_rules_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("2", 1)], "t string, c int")
    plan = df.select(read_whole("t"), impact_band("c")).select(F.col("*"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
