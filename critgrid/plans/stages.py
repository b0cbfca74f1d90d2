"""The six scoring stages as pure ``DataFrame`` functions.

::

    customer_count ─conform─> dim_customer_count_l1 ─┬─band──> fact_customer_count_l2 ──┐
                              dim_characteristics_l1 ─┤                                  ├─worst─> l3 ─weigh─> l4
    load_serving ──conform──> dim_load_serving_l1 ────┴─tier──> fact_load_serving_l2 ────┘

Stages never emit their own partition columns except where a later stage
reads them: the caller adds the period of each stored layer. All joins are
left outer equi-joins on ``equip`` with Spark choosing the algorithm; a NULL
``equip`` matches nothing and repeated keys multiply rows.

An asset may hold very many rows. The layer-2 facts keep every column, so they
are joined by :func:`critgrid.operators.joins.left_join`, whose parts adaptive
execution can split. Layers 3 and 4 need a few small scores of each fact: they
join distinct rows with their number of copies
(:mod:`critgrid.operators.copies`), and the caller repeats the rows at the end.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from critgrid.functions.scoring import (
    CRITICALITY_WEIGHTS,
    first_match_tier,
    impact_band,
    round_half_up,
    tier_flags,
    weighted_score,
    worst_of,
)
from critgrid.functions.values import read_decimal, read_whole
from critgrid.operators.copies import COPIES, count_copies, join_copies
from critgrid.operators.joins import left_join

KEY = "equip"

LOAD_SERVING_FLAGS = [c for c, _ in tier_flags("load_serving")] + [
    c for c, _ in tier_flags("regulatory_compliance")
]

DIM_CUSTOMER_COUNT_COLUMNS = [
    "substation",
    "equip",
    "asset_dx",
    "primary_voltage",
    "secondary_voltage",
    "sum_of_customers",
]

DIM_LOAD_SERVING_COLUMNS = [
    "equip",
    "serial_num",
    "subst",
    "bank_dx",
    "high_side_voltage",
    "base_nameplate_kva",
    "const_yr",
    *LOAD_SERVING_FLAGS,
]


def conform_customer_count(raw: DataFrame, *keep: str) -> DataFrame:
    """Layer 1: six typed columns from raw customer-count text, after those to ``keep`` as they are.

    Labels stay as stored; voltages are read as decimal numbers and the
    customer count as a whole number, anything else becoming NULL.
    """
    return raw.select(
        *keep,
        "substation",
        "equip",
        "asset_dx",
        read_decimal("primary_voltage").alias("primary_voltage"),
        read_decimal("secondary_voltage").alias("secondary_voltage"),
        read_whole("sum_of_customers", "bigint").alias("sum_of_customers"),
    )


def conform_load_serving(raw: DataFrame, *keep: str) -> DataFrame:
    """Layer 1: fifteen typed columns from raw load-serving and regulatory text, after those to ``keep`` as they are."""
    return raw.select(
        *keep,
        "equip",
        "serial_num",
        "subst",
        "bank_dx",
        read_decimal("high_side_voltage").alias("high_side_voltage"),
        read_decimal("base_nameplate_kva").alias("base_nameplate_kva"),
        read_whole("const_yr", "int").alias("const_yr"),
        *[read_whole(c, "int").alias(c) for c in LOAD_SERVING_FLAGS],
    )


def _register_keys(register: DataFrame) -> DataFrame:
    return register.select(KEY)


def score_load_serving(dim_load_serving: DataFrame, register: DataFrame, run_date: dt.date) -> DataFrame:
    """Layer 2: tier scores of every registered asset, stamped with the run day.

    Each register row keeps every flag row with the same ``equip``, or one row
    of NULLs; unregistered flag rows are dropped. Scores of unmatched assets
    default to 1. The period columns are added by the caller.
    """
    scored = dim_load_serving.where(F.col(KEY).isNotNull()).withColumns(
        {
            "load_serving_capability_score": first_match_tier(tier_flags("load_serving")),
            "regulatory_compliance_score": first_match_tier(tier_flags("regulatory_compliance")),
        }
    )
    joined = left_join(_register_keys(register), scored, KEY)
    return joined.select(
        KEY,
        *DIM_LOAD_SERVING_COLUMNS[1:],
        F.coalesce("load_serving_capability_score", F.lit(1)).alias("load_serving_capability_score"),
        F.coalesce("regulatory_compliance_score", F.lit(1)).alias("regulatory_compliance_score"),
        F.lit(run_date).alias("execution_date"),
    )


def band_customer_count(dim_customer_count: DataFrame, register: DataFrame, run_date: dt.date) -> DataFrame:
    """Layer 2: customer-impact band of every registered asset, stamped with the run day.

    Unmatched assets keep a NULL band; it is never defaulted.
    """
    banded = dim_customer_count.where(F.col(KEY).isNotNull()).withColumn(
        "customer_impact", impact_band("sum_of_customers")
    )
    joined = left_join(_register_keys(register), banded, KEY)
    return joined.select(
        KEY,
        "substation",
        "asset_dx",
        "primary_voltage",
        "secondary_voltage",
        "sum_of_customers",
        "customer_impact",
        F.lit(run_date).alias("execution_date"),
    )


def customer_impacts(dim_customer_count: DataFrame, register: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The keys and bands of :func:`band_customer_count`, as distinct rows with their number of copies."""
    keys = [*by, KEY]
    banded = dim_customer_count.where(F.col(KEY).isNotNull()).select(*keys, impact_band("sum_of_customers").alias("customer_impact"))
    return join_copies(count_copies(register.select(keys)), count_copies(banded), keys)


def tier_scores(dim_load_serving: DataFrame, register: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The keys and scores of :func:`score_load_serving`, as distinct rows with their number of copies."""
    keys = [*by, KEY]
    scored = dim_load_serving.where(F.col(KEY).isNotNull()).select(
        *keys,
        first_match_tier(tier_flags("load_serving")).alias("load_serving_capability_score"),
        first_match_tier(tier_flags("regulatory_compliance")).alias("regulatory_compliance_score"),
    )
    joined = join_copies(count_copies(register.select(keys)), count_copies(scored), keys)
    return joined.fillna(1, ["load_serving_capability_score", "regulatory_compliance_score"])


def _copies_of(df: DataFrame) -> list[str]:
    return [COPIES] if COPIES in df.columns else []


def worst_scores(ratings: DataFrame, customers: DataFrame, tiers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Ratings with their customer and tier scores and the worst of the five, as distinct rows with their number of copies."""
    keys = [*by, KEY]
    facts = [count_copies(fact.where(F.col(KEY).isNotNull())) for fact in (customers, tiers)]
    joined = join_copies(join_copies(count_copies(ratings), facts[0], keys), facts[1], keys)
    return joined.withColumn(
        "quality_of_supply_score",
        worst_of(
            "customer_impact",
            "load_serving_capability_score",
            "system_restoration",
            "regulatory_compliance_score",
            "reputation",
        ),
    )


def quality_of_supply(
    ratings: DataFrame, customer_fact: DataFrame, load_serving_fact: DataFrame, run_date: dt.date
) -> DataFrame:
    """Layer 3: worst of five scores per rated asset, with the periods that fed it.

    ``ratings`` are the ratings of one period and both facts the layer-2 rows
    of the run, stored or as distinct rows with ``copies``; all three carry
    ``file_year`` and ``file_month``. Rated but unregistered assets keep NULL
    customer and tier scores. The result is distinct rows with ``copies``.
    """
    rated = ratings.select(
        KEY,
        "serial_num",
        "system_restoration",
        "reputation",
        F.col("file_year").alias("file_year_characteristics"),
        F.col("file_month").alias("file_month_characteristics"),
    )
    customers = customer_fact.select(
        KEY,
        "customer_impact",
        F.col("file_year").alias("file_year_customer"),
        F.col("file_month").alias("file_month_customer"),
        *_copies_of(customer_fact),
    )
    tiers = load_serving_fact.select(
        KEY,
        "load_serving_capability_score",
        "regulatory_compliance_score",
        F.col("file_year").alias("file_year_load_serving_regulatory"),
        F.col("file_month").alias("file_month_load_serving_regulatory"),
        *_copies_of(load_serving_fact),
    )
    return worst_scores(rated, customers, tiers).select(
        KEY,
        "serial_num",
        "system_restoration",
        "reputation",
        "customer_impact",
        "load_serving_capability_score",
        "regulatory_compliance_score",
        "quality_of_supply_score",
        "file_year_characteristics",
        "file_month_characteristics",
        "file_year_customer",
        "file_month_customer",
        "file_year_load_serving_regulatory",
        "file_month_load_serving_regulatory",
        F.lit(run_date).alias("execution_date"),
        COPIES,
    )


def criticality_score(
    ratings: DataFrame,
    quality: DataFrame,
    run_date: dt.date | Column,
    exact: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Layer 4: rounded weighted criticality score per rated asset, as distinct rows with ``copies``.

    ``ratings`` are the rows of the newest ratings day and ``quality`` the
    layer-3 rows of the run (with their ``execution_date``), stored or with
    ``copies``. The score adds 0.25 safety, 0.15 environmental, 0.3 quality of
    supply and 0.3 financial in that order, missing terms counting 0 except
    financial, which voids the score; it is rounded half up to one decimal.
    ``exact=True`` adds in decimals so that ties such as 2.35 round up.
    ``by`` names further key columns of both inputs, such as the day of each
    of several backfills.
    """
    keys = [*by, KEY]
    rated = ratings.select(
        *keys,
        "safety",
        "environmental",
        "financial",
        F.col("execution_date").alias("execution_date_sap_characteristics"),
    )
    scores = quality.where(F.col(KEY).isNotNull()).select(
        *keys,
        "quality_of_supply_score",
        F.col("execution_date").alias("execution_date_quality_of_supply"),
        *_copies_of(quality),
    )
    joined = join_copies(count_copies(rated), count_copies(scores), keys)
    rounded = round_half_up(weighted_score(CRITICALITY_WEIGHTS, exact=exact), 1)
    return joined.select(
        *keys,
        "safety",
        "environmental",
        "quality_of_supply_score",
        "financial",
        rounded.cast("double").alias("criticality_score"),
        "execution_date_quality_of_supply",
        "execution_date_sap_characteristics",
        F.lit(run_date).alias("execution_date"),
        COPIES,
    )
