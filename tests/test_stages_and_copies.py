"""Stages of a caller's own, joins of rows with counts, plans that don't grow, and the gate over live tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from critgrid.operators.copies import RUN as COPIES_AT_ONCE
from critgrid.operators.copies import count_copies, join_copies, repeat_copies
from critgrid.plans import freshness, scores
from critgrid.plans import scoring_run as sr
from critgrid.sources.storage import Warehouse
from tests.compare import sorted_rows
from tests.conftest import data_dir

SOURCE = data_dir("sf0.001")
RUN = dt.date(2025, 1, 20)


def test_a_stage_of_the_callers_own_reads_stored_layers(spark):
    wh = Warehouse.fresh(spark)
    sr.run_stored(spark, sr.RawInputs.read(spark, SOURCE), wh, RUN)

    def high_scores(run_day, scored):
        return scored.rows.where("criticality_score >= 3").select("equip", "criticality_score"), {"execution_date": run_day}

    mine = sr.Stage("high_scores", (sr.FACT_CRITICALITY,), high_scores)
    written = sr.run_stages(spark, [mine], {}, wh, RUN)
    assert written == {"high_scores": {"execution_date": RUN}}
    want = scores.criticality_score_latest(spark, SOURCE, RUN).where("criticality_score >= 3").select("equip", "criticality_score")
    assert sorted_rows(spark.table(wh.table("high_scores")).drop("execution_date").collect()) == sorted_rows(want.collect())


def test_copies_join_like_the_rows_themselves(spark):
    left = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 1), (None, 1), (None, 1)], "k string, x int")
    right = spark.createDataFrame([("a", 5), ("a", 5), ("a", 6), ("c", 5), (None, 5)], "k string, y int")
    got = repeat_copies(join_copies(count_copies(left), count_copies(right), ["k"]))
    assert sorted_rows(got.collect()) == sorted_rows(left.join(right, "k", "left").collect())


def test_many_copies_of_one_row_are_all_written(spark):
    row = spark.createDataFrame([("a", 2 * COPIES_AT_ONCE + 1), ("b", COPIES_AT_ONCE)], "k string, copies long")
    counts = {r["k"]: r["count"] for r in repeat_copies(row).groupBy("k").count().collect()}
    assert counts == {"a": 2 * COPIES_AT_ONCE + 1, "b": COPIES_AT_ONCE}


def test_plan_of_many_days_is_no_larger_than_that_of_one(spark, capsys):
    inputs = sr.RawInputs.read(spark, SOURCE)
    days = sr.read_calendar(inputs).snapshots_of_ratings_days()
    assert len(days) > 1

    def size(chosen):
        capsys.readouterr()
        sr.score_days(inputs, chosen).explain()
        text = capsys.readouterr().out
        return text.count("FileScan"), text.count("Join")

    newest = max(days)
    assert size(days) == size({newest: days[newest]})


def test_gate_over_live_tables_and_folders(spark, scratch_dir):
    db = Warehouse.fresh(spark).database
    spark.sql(f"CREATE DATABASE {db}")
    loads = spark.createDataFrame([(dt.date(2025, 1, 18), 1), (dt.date(2025, 1, 19), 2)], "loaded date, part int")
    for name, rows in (("raw", loads), ("refined", loads.where("part = 1"))):
        rows.write.partitionBy("part").option("path", os.path.join(scratch_dir, name)).saveAsTable(f"{db}.{name}")
    landing = os.path.join(scratch_dir, "landing", "zone1")
    os.makedirs(landing)
    with open(os.path.join(landing, "reads_2025-01-19.csv"), "w") as file:
        file.write("x\n")

    def gate(day, *pair):
        pairs = [tuple(f"{db}.{name}" for name in pair)]
        return tuple(freshness.live_run_gate(spark, [os.path.dirname(landing)], [(f"{db}.raw", "loaded")], pairs, day).first())

    first, later = dt.date(2025, 1, 19), dt.date(2025, 1, 20)
    assert gate(first, "raw", "refined") == (first, True, True, True, True)
    assert gate(later, "raw", "refined") == (later, False, False, True, True)
    assert gate(later, "refined", "raw") == (later, False, False, False, False)
