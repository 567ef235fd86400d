"""Arithmetic on wall-clock timestamps, where every day has 24 hours regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import explode, expr, floor, sequence, trunc

from blotter.functions import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole seconds since 1970-01-01 00:00:00."""
    return (as_column(timestamp) - expr(_EPOCH)).cast("long")


def from_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ. This is the inverse of `to_epoch_seconds`."""
    return expr(_EPOCH) + as_column(seconds) * expr("INTERVAL 1 SECOND")


def time_bucket(seconds: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains an epoch time.

    Times in the same bucket are less than `bucket_seconds` apart, and times at most `bucket_seconds` apart fall in
    the same or adjacent buckets. This turns a time range join into an equi-join.
    """
    return floor(as_column(seconds) / max(bucket_seconds, 1))


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(as_column(timestamp).cast("date"), "month")


def explode_months(start_month: ColumnOrName, end_month: ColumnOrName) -> Column:
    """Generate one row per month start date from `start_month` to `end_month`, inclusive."""
    return explode(sequence(start_month, end_month, expr("INTERVAL 1 MONTH")))
