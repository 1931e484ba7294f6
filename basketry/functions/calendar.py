"""Calendar labels used as grouping keys in the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDATED = "NaT"


def month_label(ts: Column | str, undated: str | None = UNDATED) -> Column:
    """``YYYY-MM`` of a timestamp; ``undated`` (default ``'NaT'``) when it is null."""
    col = F.col(ts) if isinstance(ts, str) else ts
    label = F.date_format(col, "yyyy-MM")
    return label if undated is None else F.coalesce(label, F.lit(undated))


def week_label(ts: Column | str, undated: str | None = UNDATED) -> Column:
    """``YYYY-MM-DD/YYYY-MM-DD``: the Monday and Sunday of the timestamp's week."""
    col = F.col(ts) if isinstance(ts, str) else ts
    monday = F.trunc(F.to_date(col), "week")
    label = F.concat(
        F.date_format(monday, "yyyy-MM-dd"), F.lit("/"), F.date_format(F.date_add(monday, 6), "yyyy-MM-dd")
    )
    return label if undated is None else F.coalesce(label, F.lit(undated))


def month_index(ts: Column | str) -> Column:
    """Months since year 0: ``year * 12 + month``; differences count calendar months."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.year(col) * 12 + F.month(col)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed time from ``start`` to ``end`` in days, as a double."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / F.lit(86_400_000_000.0)


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Floor of the elapsed days from ``start`` to ``end`` (not a midnight count)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.floor(F.timestamp_diff("MICROSECOND", s, e) / F.lit(86_400_000_000)).cast("bigint")
