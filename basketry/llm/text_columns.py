"""Column expressions that the operators on document texts share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space; null texts have none."""
    body = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, "[\\x20\\x09-\\x0D]+"))


def chars_without(text: Column, left_out: str) -> Column:
    """How many code points of ``text`` are not among ``left_out``."""
    return F.length(F.translate(text, left_out, ""))
