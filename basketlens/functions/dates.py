"""Calendar fields and elapsed time, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    floor,
    lit,
    to_date,
    weekday,
    when,
)

# Default value for null timestamps.
EPOCH = "1970-01-01 00:00:00"

_SATURDAY = 5
_SECONDS_PER_DAY = 86_400


def coalesce_to_epoch(time: Column | str) -> Column:
    """Replace null timestamps with 1970-01-01."""
    return coalesce(time, lit(EPOCH).cast("timestamp_ntz"))


def year_month(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return date_format(to_date(time), "yyyy-MM")


def is_weekend(time: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days or null."""
    return when(weekday(time) >= _SATURDAY, 1).otherwise(0)


def elapsed_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods from ``start`` to ``end``, unlike ``datediff``, which counts date boundaries."""
    return floor((end - start).cast("long") / _SECONDS_PER_DAY)
