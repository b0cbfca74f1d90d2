"""A hand-worked case small enough to check by eye.

The register (2022-12) holds A to G. H is rated but not registered. Z has a
customer count but is not registered and must not reach layer 2. Counts are
period 2023-01 with a stale 2022-12 row for A that must be ignored; flags are
period 2022-09. All values are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from critgrid.plans import scoring_run as sr
from critgrid.sources.storage import Warehouse

RUN = dt.date(2023, 2, 15)

COUNTS = [("A", "0"), ("B", "499"), ("C", "500"), ("D", "5000"), ("E", "5001"), ("F", None), ("Z", "42")]
FLAGS = {
    "A": (("1", None, None, "4"), (None, None, None, None)),
    "B": ((None, "2", None, None), (None, "1", None, None)),
    "C": ((None, None, "3", None), (None, None, None, "4")),
    "D": ((None, None, None, None), (None, "2", "3", None)),
    "E": ((None, None, None, "4"), (None, None, "3", None)),
}
# equip: safety, environmental, financial, system_restoration, reputation
RATINGS = {
    "A": (1, 1, 1, 1, 1),
    "B": (1, 2, 4, 1, 1),
    "C": (4, 4, 4, 1, 1),
    "D": (None, 2, 3, None, 2),
    "E": (3, None, None, 1, 1),
    "F": (2, 2, 2, 4, 1),
    "G": (2, 1, 1, None, None),
    "H": (2, 2, 2, None, None),
}
# equip: customer_impact, load, regulatory, quality, score, exact score
EXPECTED = {
    "A": (1, 1, 1, 1, 1.0, 1.0),
    "B": (2, 2, 1, 2, 2.3, 2.4),
    "C": (3, 3, 4, 4, 4.0, 4.0),
    "D": (3, 1, 2, 3, 2.1, 2.1),
    "E": (4, 4, 3, 4, None, None),
    "F": (None, 1, 1, 4, 2.6, 2.6),
    "G": (None, 1, 1, 1, 1.3, 1.3),
    "H": (None, None, None, None, 1.4, 1.4),
}


def golden_inputs(spark) -> sr.RawInputs:
    landed = dt.datetime(2023, 2, 1, 5, 0)
    counts = [("SUB1", e, "desc", "13.2", "0.24", c, 2023, 1, "cc_2023-02-01.csv", landed) for e, c in COUNTS]
    counts.append(("SUB1", "A", "desc", "13.2", "0.24", "9999", 2022, 12, "cc_2023-01-01.csv", landed))
    customer_count = spark.createDataFrame(
        counts,
        "substation string, equip string, asset_dx string, primary_voltage string, secondary_voltage string, "
        "sum_of_customers string, file_year int, file_month int, source_file string, landed_at timestamp_ntz",
    )
    flag_cols = ", ".join(
        f"{t}_{g} string"
        for g in ("load_serving", "regulatory_compliance")
        for t in ("low", "medium", "high", "very_high")
    )
    flags = [(e, f"SN{e}", "SUB1", "BK1", "69", "500", "1990", *load, *reg, 2022, 9, "ls.csv", landed) for e, (load, reg) in FLAGS.items()]
    load_serving = spark.createDataFrame(
        flags,
        "equip string, serial_num string, subst string, bank_dx string, high_side_voltage string, "
        f"base_nameplate_kva string, const_yr string, {flag_cols}, file_year int, file_month int, "
        "source_file string, landed_at timestamp_ntz",
    )
    register = spark.createDataFrame(
        [(e, f"SN{e}", "SUB1", "POLE", None, 2022, 12) for e in "ABCDEFG"],
        "equip string, serial_num string, substation string, asset_class string, in_service_date date, "
        "file_year int, file_month int",
    )
    ratings = spark.createDataFrame(
        [(e, f"SN{e}", sr_, rep, s, env, fin, dt.date(2022, 12, 14), 2022, 12) for e, (s, env, fin, sr_, rep) in RATINGS.items()],
        "equip string, serial_num string, system_restoration int, reputation int, safety int, environmental int, "
        "financial int, execution_date date, file_year int, file_month int",
    )
    return sr.RawInputs(customer_count, load_serving, register, ratings)


def _by_equip(df):
    return {r.equip: r for r in df.collect()}


@pytest.fixture(scope="module")
def layers(spark):
    return sr.score_in_memory(golden_inputs(spark), RUN)


def test_golden_scores(layers, spark):
    quality = _by_equip(layers[sr.FACT_QUALITY_OF_SUPPLY])
    scores = _by_equip(layers[sr.FACT_CRITICALITY])
    exact = _by_equip(sr.score_in_memory(golden_inputs(spark), RUN, exact=True)[sr.FACT_CRITICALITY])
    assert set(scores) == set(EXPECTED)
    for equip, (impact, load, reg, q, score, exact_score) in EXPECTED.items():
        row = quality[equip]
        assert (row.customer_impact, row.load_serving_capability_score, row.regulatory_compliance_score) == (impact, load, reg), equip
        assert row.quality_of_supply_score == q, equip
        assert scores[equip].criticality_score == score, equip
        assert exact[equip].criticality_score == exact_score, equip
        assert scores[equip].execution_date == RUN


def test_golden_periods_and_register_alignment(layers):
    cc = layers[sr.FACT_CUSTOMER_COUNT].collect()
    ls = layers[sr.FACT_LOAD_SERVING].collect()
    assert {(r.file_year, r.file_month) for r in cc} == {(2023, 1)}
    assert {(r.file_year, r.file_month) for r in ls} == {(2022, 12)}
    assert sorted(r.equip for r in cc) == list("ABCDEFG")  # Z is dropped, A's stale count ignored
    assert {r.equip: r.sum_of_customers for r in cc}["A"] == 0
    lineage = _by_equip(layers[sr.FACT_QUALITY_OF_SUPPLY])
    assert (lineage["A"].file_year_customer, lineage["A"].file_month_customer) == (2023, 1)
    assert lineage["H"].file_year_customer is None


def test_stored_run_equals_in_memory(spark, layers):
    inputs = golden_inputs(spark)
    wh = Warehouse.fresh(spark, prefix="golden")
    written = sr.run_stored(spark, inputs, wh, RUN)
    stored = sr.stored_layer(spark, wh, sr.FACT_CRITICALITY, written[sr.FACT_CRITICALITY])
    cols = layers[sr.FACT_CRITICALITY].columns
    assert sorted(stored.select(cols).collect()) == sorted(layers[sr.FACT_CRITICALITY].collect())
    assert written[sr.FACT_CUSTOMER_COUNT] == {"file_year": 2023, "file_month": 1}
    assert written[sr.FACT_LOAD_SERVING] == {"file_year": 2022, "file_month": 12}


def test_repeated_and_null_keys_multiply_or_match_nothing(spark):
    inputs = golden_inputs(spark)
    extra = spark.createDataFrame(
        [("SUB1", "A", "desc", "1", "1", "7", 2023, 1, "x.csv", dt.datetime(2023, 2, 1)),
         ("SUB1", None, "desc", "1", "1", "7", 2023, 1, "x.csv", dt.datetime(2023, 2, 1))],
        inputs.customer_count.schema,
    )
    doubled = sr.RawInputs(inputs.customer_count.unionByName(extra), inputs.load_serving, inputs.register, inputs.ratings)
    fact = sr.score_in_memory(doubled, RUN)[sr.FACT_CUSTOMER_COUNT].collect()
    assert sum(1 for r in fact if r.equip == "A") == 2
    assert all(r.equip is not None for r in fact)


def test_hot_key_multiplies_the_same_way_in_memory_and_stored(spark):
    inputs = golden_inputs(spark)
    hot = spark.createDataFrame(
        [("SUB1", "B", "desc", "1", "1", str(i), 2023, 1, "x.csv", dt.datetime(2023, 2, 1)) for i in range(200)],
        inputs.customer_count.schema,
    )
    skewed = sr.RawInputs(inputs.customer_count.unionByName(hot), inputs.load_serving, inputs.register, inputs.ratings)
    memory = sr.score_in_memory(skewed, RUN)[sr.FACT_CRITICALITY]
    wh = Warehouse.fresh(spark, prefix="hot")
    written = sr.run_stored(spark, skewed, wh, RUN)
    stored = sr.stored_layer(spark, wh, sr.FACT_CRITICALITY, written[sr.FACT_CRITICALITY]).select(memory.columns)
    from tests.compare import sorted_rows

    assert sorted_rows(memory.collect()) == sorted_rows(stored.collect())
    assert memory.where("equip = 'B'").count() == 201
    assert memory.count() == len(EXPECTED) + 200
