"""Text helpers for the written findings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_words(c: Column | str) -> Column:
    """Title-case each run of letters: ``paid_search`` becomes ``Paid_Search``.

    Every letter that follows a non-letter (or starts the text) is upper-cased and
    the rest of the run lower-cased, as Python's ``str.title`` does.
    """
    col = F.col(c) if isinstance(c, str) else c
    pieces = F.split(col, r"(?<=\P{L})(?=\p{L})")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def percent(value: Column, decimals: int = 1) -> Column:
    """``0.1234`` as ``12.3%``."""
    return F.concat(F.format_number(value * 100, decimals), F.lit("%"))
