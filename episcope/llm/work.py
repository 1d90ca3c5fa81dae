"""Names for helper columns."""

from __future__ import annotations

from collections.abc import Iterable


def fresh_name(wanted: str, taken: Iterable[str]) -> str:
    """``wanted``, with underscores added until no column of ``taken`` has that name."""
    names = {t.lower() for t in taken}
    while wanted.lower() in names:
        wanted += "_"
    return wanted
