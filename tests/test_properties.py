"""Property tests: reading numbers from text agrees with a plain-Python statement of the rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from critgrid.functions.values import WHITESPACE, is_unreadable, read_decimal, read_whole

# Made-up export values: digits, signs, points, padding and the usual placeholders.
PIECES = st.sampled_from(["0", "1", "2", "7", "9", "00", "42", ".", ".0", "+", "-", " ", "\t", ",", "e", "N/A", "Y", "19XX"])
TEXTS = st.one_of(st.none(), st.lists(PIECES, max_size=6).map("".join))


def python_whole(text):
    if text is None:
        return None
    s = text.strip(WHITESPACE)
    if not re.fullmatch(r"[+-]?([0-9]+(\.0*)?|\.0+)", s):
        return None
    value = int(s.split(".")[0].strip("+-") or 0) * (-1 if s.startswith("-") else 1)
    return value if -(2**63) <= value < 2**63 else None


def python_decimal(text):
    if text is None:
        return None
    s = text.strip(WHITESPACE)
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        return None
    return float(s)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(TEXTS, min_size=1, max_size=60))
def test_reading_text_matches_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        read_whole("t").alias("w"),
        read_decimal("t").alias("d"),
        is_unreadable("t", whole=True).alias("bad"),
    ).collect()
    for text, row in zip(texts, rows):
        assert row.w == python_whole(text), text
        assert row.d == python_decimal(text), text
        assert row.bad == (text is not None and python_whole(text) is None), text


SPEC_PIECES = st.sampled_from(
    ["FILE_YEAR=", "file_year=", "FILE_MONTH=", "File_Month=", "EXECUTION_DATE=", "2024", "2O24", "09", "9", "13", "0",
     "/", "2025-01-05", "2024-02-30", "__HIVE_DEFAULT_PARTITION__", "99999999999", " "]
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(specs=st.lists(st.lists(SPEC_PIECES, max_size=7).map("".join), min_size=1, max_size=60))
def test_spec_parsers_agree(spark, specs):
    from critgrid.operators.snapshots import parse_partition_spec, parse_spec_text

    df = spark.createDataFrame([(s,) for s in specs], "partition string")
    rows = df.select("partition", *[c.alias(n) for n, c in parse_partition_spec("partition").items()]).collect()
    for row in rows:
        assert parse_spec_text(row.partition) == (row.file_year, row.file_month, row.execution_date), row.partition
