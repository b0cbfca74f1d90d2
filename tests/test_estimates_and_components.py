"""Estimates within their stated error, exact samples, and components by brute force."""

from __future__ import annotations

import math

import pytest

from pyspark.sql import functions as F

from critgrid.functions.values import read_whole
from critgrid.operators.components import min_label_components
from critgrid.operators.topk import top_k_per_group
from critgrid.plans import estimates
from critgrid.sources import tables
from tests.compare import sorted_rows
from tests.conftest import data_dir

SOURCES = [data_dir(f) for f in ("sf0.01", "odd")]


@pytest.mark.parametrize("source", SOURCES)
def test_distinct_estimates_within_error(spark, source):
    raw = tables.read_table(spark, source, tables.CUSTOMER_COUNT)
    exact = {r.substation: r.n for r in raw.groupBy("substation").agg(F.countDistinct("equip").alias("n")).collect()}
    est = {r.substation: r.assets_estimate for r in estimates.approx_distinct_assets_per_substation(spark, source).collect()}
    assert est.keys() == exact.keys()
    for s, n in exact.items():
        assert abs(est[s] - n) <= (1 if n < 20 else 0.05 * n), (s, n, est[s])


@pytest.mark.parametrize("source", SOURCES)
def test_quantiles_within_rank_error(spark, source):
    raw = tables.read_table(spark, source, tables.CUSTOMER_COUNT)
    newest = raw.agg(F.max(F.struct("file_year", "file_month")).alias("p")).first()["p"]
    rows = raw.where((F.col("file_year") == newest[0]) & (F.col("file_month") == newest[1]))
    values = {}
    for r in rows.select("substation", read_whole("sum_of_customers").alias("c")).where("c IS NOT NULL").collect():
        values.setdefault(r.substation, []).append(r.c)
    got = {r.substation: r for r in estimates.approx_customer_quantiles(spark, source).collect()}
    assert got.keys() == values.keys()
    for s, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[s].n == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, got[s].p50), (0.9, got[s].p90)):
            target = math.ceil(q * n)
            ok = vals[max(0, target - 1 - slack): target + slack]
            assert v in ok, (s, q, v)


@pytest.mark.parametrize("source", SOURCES)
def test_heavy_substations_thresholds(spark, source):
    raw = tables.read_table(spark, source, tables.CUSTOMER_COUNT)
    total = raw.count()
    shares = {r.substation: r["count"] / total for r in raw.groupBy("substation").count().collect()}
    got = {r.substation: r.share_estimate for r in estimates.approx_heavy_substations(spark, source).collect()}
    assert {s for s, v in shares.items() if v >= 0.05} <= got.keys()
    assert all(shares[s] >= 0.04 and abs(got[s] - shares[s]) <= 0.005 for s in got)


@pytest.mark.parametrize("source", SOURCES)
def test_audit_sample_is_exact_per_substation_and_repeatable(spark, source):
    reg = tables.read_table(spark, source, tables.REGISTER)
    newest = reg.agg(F.max(F.struct("file_year", "file_month")).alias("p")).first()["p"]
    pop = reg.where((F.col("file_year") == newest[0]) & (F.col("file_month") == newest[1])).select("substation", "equip").distinct()
    sizes = {r.substation: r["count"] for r in pop.groupBy("substation").count().collect()}
    members = {(r.substation, r.equip) for r in pop.collect()}
    first = estimates.sample_assets_for_audit(spark, source, fraction=0.05, seed=11).collect()
    again = estimates.sample_assets_for_audit(spark, source, fraction=0.05, seed=11).collect()
    other = estimates.sample_assets_for_audit(spark, source, fraction=0.05, seed=12).collect()
    assert sorted_rows(first) == sorted_rows(again)
    assert sorted_rows(first) != sorted_rows(other)
    got = {}
    for r in first:
        assert (r.substation, r.equip) in members
        got[r.substation] = got.get(r.substation, 0) + 1
    assert got == {s: math.ceil(0.05 * k) for s, k in sizes.items()}
    assert len({r.equip for r in first}) == len(first)


def test_sample_with_tiny_and_null_strata(spark):
    pop = spark.createDataFrame(
        [("A", f"e{i}") for i in range(100)] + [(None, "n1"), (None, "n2"), ("B", "b1")], "s string, k string"
    )
    got = estimates.stratified_sample(pop, "s", "k", 0.5, seed=1).collect()
    counts = {}
    for r in got:
        counts[r.s] = counts.get(r.s, 0) + 1
    assert counts == {"A": 50, None: 1, "B": 1}


def test_components_match_union_find(spark):
    # Made-up ids and serials forming chains, a star, an isolated id and NULLs.
    edges = [("e5", "s1"), ("e3", "s1"), ("e3", "s2"), ("e9", "s2"), ("e1", "s3"), ("e2", "s3"), ("e4", None), (None, "s9"), ("e7", "s4"), ("e8", "s4"), ("e6", "s5"), ("e7", "s5")]
    df = spark.createDataFrame(edges, "equip string, serial_num string")
    equips, serials = min_label_components(df, "equip", "serial_num")
    got = {r.equip: r.label for r in equips.collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for e, s in edges:
        if e is not None:
            find(("e", e))
        if e is not None and s is not None:
            a, b = find(("e", e)), find(("s", s))
            if a != b:
                parent[a] = b
    groups = {}
    for node in list(parent):
        if node[0] == "e":
            groups.setdefault(find(node), []).append(node[1])
    want = {e: min(members) for members in groups.values() for e in members}
    assert got == want
    assert {r.serial_num: r.label for r in serials.collect()}["s9"] is None


def test_top_k_matches_full_ranking(spark):
    rows = [("hot", f"e{i:03d}", float(i % 17)) for i in range(300)] + [("cold", "x1", 1.0), ("cold", "x2", 1.0)]
    df = spark.createDataFrame(rows, "g string, k string, v double")
    got = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("k")], 5, salt_from="k", rank_name="r", buckets=8)
    want = {}
    for g in ("hot", "cold"):
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:5]
        for i, r in enumerate(ranked, 1):
            want[(g, i)] = r[1]
    assert {(r.g, r.r): r.k for r in got.collect()} == want


def test_balanced_left_join_equals_plain_left_join(spark):
    from critgrid.operators.joins import left_join
    from tests.compare import sorted_rows

    left = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), ("lonely", 4), (None, 5), (None, 6)], "equip string, l int"
    )
    right = spark.createDataFrame(
        [("hot", f"r{i}") for i in range(50)] + [("a", "x"), ("a", "x"), ("b", "y"), (None, "z")], "equip string, r string"
    )
    got = left_join(left, right, "equip")
    want = left.join(right, "equip", "left")
    assert got.columns == want.columns
    assert sorted_rows(got.collect()) == sorted_rows(want.collect())
    assert got.count() == 2 * 50 + 2 + 1 + 2
