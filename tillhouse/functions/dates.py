"""Date arithmetic in the shop's local time, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def year_month(date_col: Column | str) -> Column:
    """Return a date's month as a sortable yyyyMM integer, such as 202305."""
    return F.year(date_col) * 100 + F.month(date_col)


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to wall-clock microseconds since 1970-01-01."""
    elapsed = F.col(timestamp_col) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(18,6)") * 1_000_000).cast("bigint")
