"""Date and time arithmetic independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhawk.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600


def timestamp_literal(value: date | datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def seconds_since(start_time: ColumnOrName, now: datetime) -> Column:
    """Return the exact elapsed seconds from ``start_time`` to ``now`` as a decimal."""
    return (timestamp_literal(now) - as_column(start_time)).cast("decimal(20,6)")


def whole_seconds_since(start_time: ColumnOrName, now: datetime) -> Column:
    """Return the elapsed seconds from ``start_time`` to ``now``, with both truncated to the second."""
    return F.ceil(seconds_since(start_time, now.replace(microsecond=0))).cast("bigint")


def shift_months(base_date: date, months: int) -> date:
    """Shift ``base_date`` by ``months`` and return the first day of the resulting month."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return date(year, month + 1, 1)
