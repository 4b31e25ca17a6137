"""Running aggregates, lag and row numbers that avoid sorting a whole group in one task.

A window partitioned by a key sends all of that key's rows to one task. These operators split the
ordered rows into chunks, process each chunk separately, and carry one row per chunk forward. A
``chunk`` is any non-null expression that is non-decreasing in the sort order, such as an hourly
time bucket.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lag,
    last,
    percentile_approx,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from ledgerlens.functions.times import interval, time_bucket


def running_total(
    rows: DataFrame,
    name: str,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
) -> DataFrame:
    """Add column ``name`` with the cumulative sum of ``value`` per key, including the current row.

    Keys must not be null, and ``order`` must be unique within each group.
    """

    def add_offset(offset: Column, chunk_sum: Column) -> Column:
        return zeroifnull(offset) + chunk_sum

    return _running_aggregate(
        rows.withColumn("_chunk", chunk), name, value, F.sum, add_offset, keys, order, 0
    )


def running_max(
    rows: DataFrame,
    name: str,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    before_only: bool = False,
) -> DataFrame:
    """Like ``running_total``, but for the maximum. ``before_only`` excludes the current row."""
    chunked = rows.withColumn("_chunk", chunk)
    frame_end = -1 if before_only else 0
    return _running_aggregate(
        chunked, name, value, F.max, greatest, keys, order, frame_end
    )


def _running_aggregate(
    chunked: DataFrame,
    name: str,
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    keys: Sequence[str],
    order: Sequence[str],
    frame_end: int,
) -> DataFrame:
    chunk_keys = [*keys, "_chunk"]
    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        chunked.groupBy(chunk_keys)
        .agg(aggregate(value).alias("_total"))
        .select(
            *chunk_keys,
            aggregate(col("_total")).over(preceding_chunks).alias("_carried"),
        )
    )
    running_window = (
        Window.partitionBy(chunk_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return (
        chunked.join(prefix_aggregates, chunk_keys)
        .withColumn(
            name, combine(col("_carried"), aggregate(value).over(running_window))
        )
        .drop("_chunk", "_carried")
    )


def with_previous(
    rows: DataFrame,
    name: str,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
) -> DataFrame:
    """Add column ``name`` with the previous row's ``value`` per key, or null for the first row.

    ``order`` must be unique within each group.
    """
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    full_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged = rows.withColumn("_chunk", chunk).withColumns(
        {
            "_opens_chunk": row_number().over(chunk_window) == 1,
            "_before": lag(value).over(chunk_window),
            "_chunk_end": last(value).over(full_window),
        }
    )
    # The first rows of a key's chunks share one window partition; the rest partition by chunk.
    is_first = col("_opens_chunk")
    boundary_window = Window.partitionBy(*keys, when(~is_first, col("_chunk"))).orderBy(
        *order
    )
    previous = when(is_first, lag("_chunk_end").over(boundary_window)).otherwise(
        col("_before")
    )
    return lagged.withColumn(name, previous).drop(
        "_chunk", "_opens_chunk", "_before", "_chunk_end"
    )


def assign_overlapping_slots(
    rows: DataFrame, time_col: str, length: timedelta, lookback: timedelta
) -> DataFrame:
    """Assign rows to time slots that overlap by ``lookback``, which must not exceed ``length``.

    Adds ``slot`` and ``is_own``, which is false for rows replicated into the next slot. Any
    computation that looks back at most ``lookback`` can then run independently per slot.
    """
    bucketed = rows.withColumns(
        {
            "_own": time_bucket(col(time_col), length),
            "_reached": time_bucket(col(time_col) + interval(lookback), length),
        }
    )
    return (
        bucketed.withColumn("slot", explode(sequence("_own", "_reached")))
        .withColumn("is_own", col("slot") == col("_own"))
        .drop("_own", "_reached")
    )


def compute_range_boundaries(rows: DataFrame, column: str, num_ranges: int) -> list:
    """Return up to ``num_ranges - 1`` distinct values that split a column into balanced ranges."""
    if num_ranges < 2:
        return []
    quantiles = expr(
        f"array({', '.join(f'{i / num_ranges}D' for i in range(1, num_ranges))})"
    )
    bounds = rows.agg(
        percentile_approx(column, quantiles, max(1000, 10 * num_ranges))
    ).first()[0]
    return sorted(set(bounds or ()))


def with_row_number(rows: DataFrame, name: str, order_by: str) -> DataFrame:
    """Add column ``name`` with row numbers 1 to N, ordered by a unique, non-null numeric column.

    The column is split at its quantiles into one range per shuffle partition, regardless of its
    distribution. Only the boundaries and one count per range are collected to the driver.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(
        set(map(float, compute_range_boundaries(rows, order_by, num_partitions)))
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[float("-inf"), *bounds, float("inf")],
        inputCol=order_by,
        outputCol="_range",
    )
    bucketed = bucketizer.transform(rows).withColumn(
        "_range", col("_range").cast("int")
    )
    range_counts = dict(bucketed.groupBy("_range").count().collect())
    offsets = accumulate(
        (range_counts.get(index, 0) for index in range(len(bounds))), initial=0
    )
    range_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    local_row_number = row_number().over(Window.partitionBy("_range").orderBy(order_by))
    return bucketed.withColumn(name, range_offset + local_row_number).drop("_range")
