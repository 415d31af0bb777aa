"""Column expressions for numbers that arrive as text, and the log scale.

Measures are stored and sent as text ("1234.5", "  77.07 ", "1.2e+07", "--",
"nan").  ``lenient_number`` reads the decimal or exponent forms and gives NULL
for anything else, so that one ``fillna(0)`` later treats every unreadable
value the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number in decimal or exponent form, optionally signed, with white space
# around it.  Text such as "nan", "inf", "--" or "0x10" does not match.
DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# A JSON number token as the grammar defines it (no sign "+", no leading zeros).
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def finite_or_null(c: Column) -> Column:
    """NULL for NaN and the infinities, else the value."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def lenient_number(text: Column) -> Column:
    """Read trimmed decimal or exponent text as a finite double, else NULL.

    One regular expression both trims and validates; text that does not
    match gives '' and the cast gives NULL.  Only an overflow such as
    "1e999" can make the value infinite, and that is NULL as well.
    """
    value = F.regexp_extract(text, DECIMAL_TEXT, 1).try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def number_or_zero(text: Column) -> Column:
    """``lenient_number`` with NULL read as 0, the fill the analyses use."""
    return F.coalesce(lenient_number(text), F.lit(0.0))


def log_scale(c: Column) -> Column:
    """log10(x + 1); NULL when x <= -1, where the logarithm is undefined."""
    shifted = c + F.lit(1.0)
    return F.when(shifted > 0, F.log10(shifted))


def round_half_up(c: Column, digits: int = 3) -> Column:
    """Round to ``digits`` decimals with halves away from zero."""
    return F.round(c, digits)


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))
