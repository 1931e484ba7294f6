"""Parsing raw export text into typed values, entirely with JVM-side expressions.

Raw exports hold text. These helpers turn that text into timestamps, decimals and
normalised labels without Python UDFs, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Cell texts that mean "no value" in the raw exports (pandas' CSV defaults plus a few spellings).
MISSING_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A",
)

# Unicode whitespace as Python's str.strip() removes it: the White_Space
# characters (tab to carriage return, space, U+0085, U+00A0, U+1680,
# U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000) plus the ASCII
# information separators U+001C..U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# YYYY-MM-DD, optionally followed by a space or 'T' and HH:MM:SS with an optional fraction.
_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?$"

# Optional sign, digits, optional point and digits, optional exponent.
NUMBER_PATTERN = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def blank_missing(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Null for cells that are null or exactly one of ``tokens``; the text otherwise.

    For a column name the expression is built as one SQL snippet, which keeps
    plan construction cheap when every text column of a wide export is mapped.
    """
    tokens = list(tokens)
    if not tokens:
        return _col(c)
    if isinstance(c, str):
        name = "`" + c.replace("`", "``") + "`"
        listed = ", ".join(_sql_string(t) for t in tokens)
        return F.expr(f"CASE WHEN {name} IN ({listed}) THEN NULL ELSE {name} END")
    return F.when(~c.isin(tokens), c)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; inner whitespace stays.

    A character-set trim rather than a regular expression: it is several times
    cheaper per cell and is evaluated on every text cell of every export.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def parse_timestamp(c: Column | str, stripped: bool = False) -> Column:
    """Parse ISO day or day-and-time text into ``timestamp_ntz``; anything else is null.

    Impossible calendar values (``2024-02-30``, ``25:00:00``) give null, other
    layouts (``31/12/2023``) give null, and the session time zone plays no part.
    ``stripped=True`` skips the whitespace strip for text already stripped.
    """
    s = _col(c) if stripped else strip_ws(c)
    return F.when(s.rlike(_TIMESTAMP_PATTERN), s.try_cast("timestamp_ntz"))


def parse_date(c: Column | str, stripped: bool = False) -> Column:
    """``parse_timestamp`` cut to the day."""
    return F.to_date(parse_timestamp(c, stripped))


def stripped_texts(df, columns) -> DataFrame:
    """Replace text ``columns`` by their stripped values in one projection.

    Parsing refers to each stripped value several times (pattern test, cast,
    overflow check); stripping once in its own projection keeps the optimizer
    from repeating the trim inside every branch.
    """
    wanted = set(columns)
    return df.select(*[strip_ws(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def _checked_decimal(s: Column, precision: int, scale: int, label: str) -> Column:
    """Text already known to be numeric, as ``decimal(precision, scale)``, failing on overflow."""
    message = F.concat(
        F.lit(f"value does not fit decimal({precision},{scale}) in {label}: "), s
    )
    # Converted once: the conversion rounds to the scale and gives null for what does not fit.
    return F.coalesce(s.try_cast(DecimalType(precision, scale)), F.raise_error(message))


def parse_decimal(
    c: Column | str, precision: int, scale: int, label: str = "column", stripped: bool = False
) -> Column:
    """Parse number text, rounding half up to ``scale``; missing or bad text gives 0.

    A finite number that does not fit ``decimal(precision, scale)`` raises an
    error rather than becoming 0. ``stripped=True`` skips the whitespace strip.
    """
    s = _col(c) if stripped else strip_ws(c)
    numeric = s.rlike(NUMBER_PATTERN)
    return F.when(s.isNull() | ~numeric, F.lit(0).cast(DecimalType(precision, scale))).otherwise(
        _checked_decimal(s, precision, scale, label)
    )


def normalize_label(c: Column | str, default: str, case: str | None = "lower") -> Column:
    """Fill a missing label with ``default``, fold case, then strip surrounding whitespace.

    The order matters: a cell of only spaces is present, so it becomes ``''``.
    ``case`` is ``"lower"``, ``"upper"`` or ``None`` (keep case).
    """
    filled = F.coalesce(_col(c), F.lit(default))
    if case == "lower":
        filled = F.lower(filled)
    elif case == "upper":
        filled = F.upper(filled)
    elif case is not None:
        raise ValueError(f"case must be 'lower', 'upper' or None, not {case!r}")
    return strip_ws(filled)
