"""Properties of the stored scoring run: reruns, restarts, backfills, history."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from critgrid.plans import scores
from critgrid.plans import scoring_run as sr
from critgrid.sources.storage import Warehouse
from tests.compare import sorted_rows
from tests.conftest import data_dir

SOURCE = data_dir("sf0.001")
RUN = dt.date(2025, 1, 20)


def _all_layers(spark, wh):
    out = {}
    for stage in sr.STAGE_ORDER:
        df = spark.table(wh.table(stage))
        out[stage] = sorted_rows(df.collect())
    return out


@pytest.fixture(scope="module")
def inputs(spark):
    return sr.RawInputs.read(spark, SOURCE)


def test_rerun_and_restart_reproduce_the_layers(spark, inputs):
    once = Warehouse.fresh(spark, prefix="once")
    sr.run_stored(spark, inputs, once, RUN)
    expected = _all_layers(spark, once)

    sr.run_stored(spark, inputs, once, RUN)
    assert _all_layers(spark, once) == expected

    stopped = Warehouse.fresh(spark, prefix="stopped")
    sr.run_stored(spark, inputs, stopped, RUN, until=sr.FACT_LOAD_SERVING)
    sr.run_stored(spark, inputs, stopped, RUN)
    assert _all_layers(spark, stopped) == expected


def test_other_run_days_are_kept(spark, inputs):
    wh = Warehouse.fresh(spark, prefix="days")
    sr.run_stored(spark, inputs, wh, dt.date(2025, 1, 20))
    sr.run_stored(spark, inputs, wh, dt.date(2025, 1, 21))
    days = {r[0] for r in spark.table(wh.table(sr.FACT_CRITICALITY)).select("execution_date").distinct().collect()}
    assert days == {dt.date(2025, 1, 20), dt.date(2025, 1, 21)}


def test_stored_run_equals_in_memory(spark, inputs):
    stored = scores.criticality_scoring_run(spark, SOURCE, RUN)
    memory = scores.criticality_score_latest(spark, SOURCE, RUN)
    assert sorted_rows(stored.collect()) == sorted_rows(memory.collect())
    l3 = scores.quality_of_supply_l3(spark, SOURCE, RUN).count()
    register_rows = inputs.ratings.where(
        (F.col("file_year") == 2024) & (F.col("file_month") == 12)
    ).count()
    assert l3 >= register_rows


def test_backfill_reads_only_what_existed(spark, inputs):
    day = dt.date(2024, 6, 30)
    wh = Warehouse.fresh(spark, prefix="backfill")
    stored = scores.criticality_scoring_backfill(spark, SOURCE, day, warehouse=wh)
    memory = scores.scores_as_of(inputs, day)
    assert sorted_rows(stored.collect()) == sorted_rows(memory.collect())
    periods = {tuple(r) for r in spark.table(wh.table(sr.DIM_CUSTOMER_COUNT)).select("file_year", "file_month").distinct().collect()}
    assert all(p <= (2024, 6) for p in periods)
    assert {r.execution_date_sap_characteristics for r in stored.collect()} == {dt.date(2024, 6, 12)}


def test_backfill_without_snapshots_fails_and_stores_nothing(spark):
    wh = Warehouse.fresh(spark, prefix="nothing")
    with pytest.raises(LookupError):
        scores.criticality_scoring_backfill(spark, SOURCE, dt.date(2020, 1, 1), warehouse=wh)
    assert not spark.catalog.databaseExists(wh.database) or not spark.catalog.listTables(wh.database)


def test_history_rows_are_backfills_of_each_ratings_day(spark, inputs):
    hist = scores.criticality_history(spark, SOURCE)
    days = sorted(r[0] for r in hist.select("as_of").distinct().collect())
    assert days == sr.ratings_days(inputs.ratings)
    for day in days[-2:]:
        rows = hist.where(F.col("as_of") == day).drop("as_of")
        want = scores.scores_as_of(inputs, day)
        assert sorted_rows(rows.collect()) == sorted_rows(want.collect())


def test_backfill_after_every_snapshot_equals_latest(spark, inputs):
    day = dt.date(2025, 12, 31)
    assert sorted_rows(scores.scores_as_of(inputs, day).collect()) == sorted_rows(
        scores.criticality_score_latest(spark, SOURCE, day).collect()
    )


def test_score_drift_matches_two_backfills(spark, inputs):
    old, new = dt.date(2024, 6, 12), dt.date(2024, 12, 11)
    drift = {r.equip: (r.old_score, r.new_score, r.change) for r in scores.score_drift_between_runs(spark, SOURCE, old, new).collect()}

    def best(day):
        out = {}
        for r in scores.scores_as_of(inputs, day).collect():
            if r.criticality_score is not None:
                out[r.equip] = max(out.get(r.equip, r.criticality_score), r.criticality_score)
        return out

    a, b = best(old), best(new)
    want = {}
    for e in set(a) | set(b):
        x, y = a.get(e), b.get(e)
        if x != y:
            want[e] = (x, y, None if x is None or y is None else y - x)
    assert drift.keys() == want.keys()
    for e, (x, y, c) in want.items():
        assert drift[e][:2] == (x, y)
        assert (drift[e][2] is None) == (c is None)
        if c is not None:
            assert abs(drift[e][2] - c) < 1e-9


def test_exact_scores_differ_only_on_ties(spark):
    double = {r.equip: r.criticality_score for r in scores.criticality_score_latest(spark, SOURCE, RUN).collect()}
    exact = {r.equip: r.criticality_score for r in scores.criticality_score_exact(spark, SOURCE, RUN).collect()}
    assert double.keys() == exact.keys()
    for e in double:
        if double[e] is None:
            assert exact[e] is None
        else:
            assert abs(exact[e] - double[e]) <= 0.1 + 1e-9


def test_calendar_chooses_the_same_snapshots(spark, inputs):
    calendar = sr.read_calendar(inputs)
    for day in [*calendar.ratings_days, dt.date(2024, 2, 29), dt.date(2030, 1, 1), None]:
        assert calendar.snapshots(day) == sr.choose_snapshots(inputs, day)
    for early in (dt.date(2020, 1, 1), dt.date(2023, 6, 1)):
        with pytest.raises(LookupError):
            sr.choose_snapshots(inputs, early)
        with pytest.raises(LookupError):
            calendar.snapshots(early)


def _catalog_copy(spark, inputs, wh):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{wh.database}`")
    for name, df in (
        ("customer_count", inputs.customer_count),
        ("load_serving_regulatory_compliance", inputs.load_serving),
        ("dim_characteristics_l1", inputs.register),
        ("fact_characteristics_l2", inputs.ratings),
    ):
        df.write.partitionBy("file_year", "file_month").mode("overwrite").option("path", wh.path(name)).saveAsTable(
            f"`{wh.database}`.`{name}`"
        )


def test_production_run_over_one_database(spark, inputs):
    wh = Warehouse.fresh(spark, prefix="prod")
    _catalog_copy(spark, inputs, wh)
    written = sr.run(spark, wh.database, wh.database, wh.location, RUN)
    stored = sr.stored_layer(spark, wh, sr.FACT_CRITICALITY, written[sr.FACT_CRITICALITY])
    memory = sr.score_in_memory(inputs, RUN)[sr.FACT_CRITICALITY]
    assert sorted_rows(stored.select(memory.columns).collect()) == sorted_rows(memory.collect())


def test_catalog_inputs_use_partition_metadata_and_score_the_same(spark, inputs):
    wh = Warehouse.fresh(spark, prefix="rawdb")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{wh.database}`")
    names = {}
    for name, df in (
        ("customer_count", inputs.customer_count),
        ("load_serving_regulatory_compliance", inputs.load_serving),
        ("dim_characteristics_l1", inputs.register),
        ("fact_characteristics_l2", inputs.ratings),
    ):
        df.write.partitionBy("file_year", "file_month").mode("overwrite").option("path", wh.path(name)).saveAsTable(
            f"`{wh.database}`.`{name}`"
        )
        names[name] = f"`{wh.database}`.`{name}`"
    catalog_inputs = sr.RawInputs.from_catalog(
        spark,
        customer_count=names["customer_count"],
        load_serving=names["load_serving_regulatory_compliance"],
        register=names["dim_characteristics_l1"],
        ratings=names["fact_characteristics_l2"],
    )
    for day in (None, dt.date(2024, 6, 30)):
        assert sr.choose_snapshots(catalog_inputs, day) == sr.choose_snapshots(inputs, day)
    work = Warehouse.fresh(spark, prefix="workdb")
    written = sr.run_stored(spark, catalog_inputs, work, RUN)
    stored = sr.stored_layer(spark, work, sr.FACT_CRITICALITY, written[sr.FACT_CRITICALITY])
    memory = sr.score_in_memory(inputs, RUN)[sr.FACT_CRITICALITY]
    assert sorted_rows(stored.select(memory.columns).collect()) == sorted_rows(memory.collect())
