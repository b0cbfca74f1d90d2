"""Column builders: value parsing and scoring rules."""

from critgrid.functions.scoring import (
    CRITICALITY_WEIGHTS,
    IMPACT_BOUNDS,
    TIERS,
    first_match_tier,
    impact_band,
    round_half_up,
    tier_flags,
    valid_flag_count,
    weighted_score,
    worst_of,
)
from critgrid.functions.values import (
    is_decimal_text,
    is_unreadable,
    is_whole_text,
    read_decimal,
    read_whole,
    trimmed,
    utc_date,
)

__all__ = [
    "CRITICALITY_WEIGHTS",
    "IMPACT_BOUNDS",
    "TIERS",
    "first_match_tier",
    "impact_band",
    "is_decimal_text",
    "is_unreadable",
    "is_whole_text",
    "read_decimal",
    "read_whole",
    "round_half_up",
    "tier_flags",
    "trimmed",
    "utc_date",
    "valid_flag_count",
    "weighted_score",
    "worst_of",
]
