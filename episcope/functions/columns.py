"""Scalar column expressions: text clean-up, lenient number parsing, rounding and dates.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field text that means "no value", compared after trimming and lower-casing.
MISSING_TOKENS = ("", "na", "n/a", "null", "nan", "none")

# An ASCII decimal number with optional sign, fraction and exponent ("12", "-3.5", ".5", "1e3").
# Thousands separators, unit suffixes, NaN, Infinity and non-ASCII digits do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# White space that is trimmed: spaces, tabs and line breaks.
_EDGE_WS = " \t\n\x0b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks); inner spaces stay.

    Spark's ``trim`` removes only spaces unless it is told what to trim. A regular expression would do
    the same, but takes most of the time that reading reports takes.
    """
    return F.btrim(_col(c), F.lit(_EDGE_WS))


def is_missing_token(c: Column | str) -> Column:
    """True when the text is NULL, blank, or a token such as NA, N/A, NULL, NaN or None."""
    c = _col(c)
    return c.isNull() | F.lower(strip_ws(c)).isin(*MISSING_TOKENS)


def clean_text(c: Column | str) -> Column:
    """Keep the exact text, but turn blank values and missing-value tokens into NULL."""
    c = _col(c)
    return F.when(~is_missing_token(c), c)


def parse_number(c: Column | str) -> Column:
    """Parse field text as a double; anything that is not a plain decimal number becomes NULL.

    The regular expression guards the cast: Spark's own cast would accept "12d" and "NaN".
    """
    t = strip_ws(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def rnd(c: Column | str, digits: int) -> Column:
    """Round half to even at ``digits`` decimals by scaling and ``rint``, as NumPy does.

    Spark's ``round`` rounds half up and ``bround`` rounds the decimal text, so 1.015 would give
    1.02 from both, while scaling gives 1.01. Adding 0.0 clears a negative zero.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def calendar_date(year: Column | str, mon: Column | str, day: Column | str) -> Column:
    """The date of year, month and day; NULL if a part is NULL or no such date exists."""
    y, m, d = _col(year), _col(mon), _col(day)
    in_range = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    month_length = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    # Nested CASE keeps make_date away from invalid parts, which would raise under ANSI mode.
    return F.when(in_range, F.when(d <= month_length, F.make_date(y, m, d)))


def normalise_key(c: Column | str) -> Column:
    """Join key for district names: white space trimmed from both ends, then lower-cased."""
    return F.lower(strip_ws(_col(c)))


def utc_day(c: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))
