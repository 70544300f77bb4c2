"""Date and revision labels for uploads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _utc(ts: Column) -> Column:
    # Render in UTC whatever the session time zone is.
    return F.to_utc_timestamp(ts, F.current_timezone())


def long_stamp(ts: Column | str) -> Column:
    """``'April 09, 2026 at 14:05 UTC'`` for a timestamp, in UTC."""
    return F.date_format(_utc(col_of(ts)), "MMMM dd, yyyy 'at' HH:mm 'UTC'")


def day_stamp(ts: Column | str) -> Column:
    """The UTC calendar day as ``YYYY-MM-DD``."""
    return F.date_format(_utc(col_of(ts)), "yyyy-MM-dd")


def short_revision(rev: Column | str) -> Column:
    """The first seven characters of a revision hash."""
    return F.substring(col_of(rev), 1, 7)
