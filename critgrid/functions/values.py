"""Reading numbers out of exported text.

Raw exports hold every value as text, with padding, spreadsheet artefacts and
placeholders next to clean numbers. These helpers turn such text into typed
values with built-in expressions only, so they stay inside whole-stage codegen.

Rules:

- Surrounding white space is removed first.
- A *decimal number* is an optional sign and digits with an optional fraction
  (``'13.2'``, ``'-17'``, ``'5.'``, ``'.5'``). Thousands separators, words and
  empty text are not numbers.
- A *whole number* is a decimal number whose fraction is absent or all zeros
  (``'42'``, ``' 42 '``, ``'42.0'``, ``'-17'``); ``'4.5'`` is not whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms accepted as a decimal number and as a whole number, after trimming.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WHOLE_PATTERN = r"^[+-]?([0-9]+(\.0*)?|\.0+)$"
_INTEGER_PART = r"^([+-]?[0-9]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters removed around exported text: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"


def trimmed(c: Column | str) -> Column:
    """The text without surrounding white space."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_decimal_text(c: Column | str) -> Column:
    """True when the trimmed text is a decimal number; NULL for NULL."""
    return trimmed(c).rlike(DECIMAL_PATTERN)


def is_whole_text(c: Column | str) -> Column:
    """True when the trimmed text is a decimal number with a whole value."""
    return trimmed(c).rlike(WHOLE_PATTERN)


def read_decimal(c: Column | str) -> Column:
    """The decimal number in the text as a double, else NULL."""
    return F.when(is_decimal_text(c), trimmed(c).try_cast("double"))


def read_whole(c: Column | str, dtype: str = "bigint") -> Column:
    """The whole number in the text as ``dtype``, else NULL (also on overflow)."""
    t = trimmed(c)
    digits = F.regexp_extract(t, _INTEGER_PART, 1)
    return F.when(t.rlike(WHOLE_PATTERN), F.when(digits == "", F.lit("0")).otherwise(digits).try_cast(dtype))


def is_unreadable(c: Column | str, whole: bool) -> Column:
    """True when a value is present (non-NULL) but not the number it should hold.

    Empty text is present and unreadable.
    """
    ok = is_whole_text(c) if whole else is_decimal_text(c)
    return _col(c).isNotNull() & ~ok


def utc_date(c: Column | str, dtype: str) -> Column:
    """Calendar date in UTC of a timestamp column of Spark type ``dtype``.

    ``timestamp_ntz`` values already hold UTC wall-clock time; ``timestamp``
    values are instants shown in the session time zone and are shifted first.
    """
    col = _col(c)
    if dtype == "timestamp":
        return F.to_date(F.to_utc_timestamp(col, F.current_timezone()))
    return F.to_date(col)
