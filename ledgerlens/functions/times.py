"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, trunc

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def timestamp_sql(timestamp: datetime | None) -> str:
    """Build SQL for a ``TIMESTAMP_NTZ``; ``None`` means the local time when the query runs."""
    if timestamp is None:
        return "localtimestamp()"
    return f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(sep=' ')}'"


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Return ``timestamp_sql`` as a column. ``F.lit`` would give a time-zone-aware timestamp."""
    return expr(timestamp_sql(timestamp))


def interval(duration: timedelta) -> Column:
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def time_bucket(timestamp: Column, duration: timedelta) -> Column:
    """Return the timestamp's fixed-width bucket index. ``duration`` must be in whole seconds."""
    seconds = seconds_between(timestamp_literal(datetime.min), timestamp)
    return floor(seconds / int(duration.total_seconds()))


def day_of(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date")


def month_of(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(day_of(timestamp_col), "month")
