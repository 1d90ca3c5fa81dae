"""Column expressions shared by the operators."""

from episcope.functions.columns import (
    MISSING_TOKENS,
    NUMBER_PATTERN,
    calendar_date,
    clean_text,
    is_missing_token,
    normalise_key,
    parse_number,
    rnd,
    strip_ws,
    utc_day,
)

__all__ = [
    "MISSING_TOKENS",
    "NUMBER_PATTERN",
    "calendar_date",
    "clean_text",
    "is_missing_token",
    "normalise_key",
    "parse_number",
    "rnd",
    "strip_ws",
    "utc_day",
]
