"""Scoring rules as ``Column`` expressions.

Each rule is a general function; the criticality job passes its tiers,
bounds and weights as arguments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Load-serving and regulatory tiers: flag column suffix and the number that sets it.
TIERS = (("low", 1), ("medium", 2), ("high", 3), ("very_high", 4))

# Customer-impact bands: 0 customers is band 1, up to 499 band 2,
# up to 5000 band 3, above 5000 band 4.
IMPACT_BOUNDS = (0, 499, 5000)

# Criticality weights, in the order the terms are added. A missing value
# counts as 0 for the first three; a missing financial rating voids the score.
CRITICALITY_WEIGHTS = (
    ("safety", 0.25, True),
    ("environmental", 0.15, True),
    ("quality_of_supply_score", 0.3, True),
    ("financial", 0.3, False),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_match_tier(flags: Sequence[tuple[Column | str, int]], default: int = 1) -> Column:
    """The tier of the first flag that holds its own tier number, else ``default``.

    Flags are tested in the order given, so the lowest set tier wins, and a
    flag holding another number counts as unset.
    """
    expr = None
    for flag, tier in flags:
        cond = _col(flag) == F.lit(tier)
        expr = F.when(cond, F.lit(tier)) if expr is None else expr.when(cond, F.lit(tier))
    return expr.otherwise(F.lit(default))


def tier_flags(group: str) -> list[tuple[str, int]]:
    """Flag columns of a tier group (``load_serving`` or ``regulatory_compliance``)."""
    return [(f"{name}_{group}", tier) for name, tier in TIERS]


def valid_flag_count(flags: Sequence[tuple[Column | str, int]]) -> Column:
    """How many flags hold their own tier number (NULL counts as not set)."""
    total = F.lit(0)
    for flag, tier in flags:
        total = total + F.coalesce((_col(flag) == F.lit(tier)).cast("int"), F.lit(0))
    return total


def impact_band(count: Column | str, bounds: Sequence[int] = IMPACT_BOUNDS) -> Column:
    """Customer-impact band of a customer count.

    Exactly ``bounds[0]`` gives 1; otherwise up to ``bounds[1]`` gives 2 (so
    negative counts land there too); up to ``bounds[2]`` gives 3; above gives 4.
    NULL stays NULL.
    """
    c = _col(count)
    zero, low, high = bounds
    return (
        F.when(c == zero, F.lit(1))
        .when(c <= low, F.lit(2))
        .when(c <= high, F.lit(3))
        .when(c > high, F.lit(4))
    )


def worst_of(*cols: Column | str) -> Column:
    """Row-wise maximum that skips NULLs; NULL only when all inputs are NULL."""
    return F.greatest(*[_col(c) for c in cols])


def weighted_score(
    terms: Sequence[tuple[Column | str, float, bool]] = CRITICALITY_WEIGHTS,
    exact: bool = False,
) -> Column:
    """Weighted sum of ``(column, weight, null_as_zero)`` terms, added in order.

    With ``exact=False`` the sum is in doubles, as the scoring job always did,
    so ties can land just under ``x.x5``. With ``exact=True`` it is computed in
    decimals and returned as ``decimal(12, 4)``.
    """
    total = None
    for col, weight, null_as_zero in terms:
        c = _col(col)
        if exact:
            c = c.cast("decimal(10, 0)")
            w = F.lit(weight).cast("decimal(4, 2)")
            zero = F.lit(0).cast("decimal(10, 0)")
        else:
            w = F.lit(float(weight))
            zero = F.lit(0)
        if null_as_zero:
            c = F.coalesce(c, zero)
        term = c * w
        total = term if total is None else total + term
    return total.cast("decimal(12, 4)") if exact else total


def round_half_up(c: Column | str, scale: int = 1) -> Column:
    """Round half up. Doubles are rounded from their shortest decimal form."""
    return F.round(_col(c), scale)
