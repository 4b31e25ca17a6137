"""Detect transfer cycles in which money passes through two other cards back to its sender."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from ledgerlens.functions.times import DAY, HOUR, interval, time_bucket
from ledgerlens.operators.accounts import filter_completed_transfers
from ledgerlens.operators.joins import skew_aware_join
from ledgerlens.operators.ordered import running_total, with_previous
from ledgerlens.runtime.scratch import Scratch

_CYCLE_COLUMNS = ["first_card", "second_card", "third_card"]
_FIRST_LEG, _SECOND_LEG, _THIRD_LEG = zip(
    _CYCLE_COLUMNS, _CYCLE_COLUMNS[1:] + _CYCLE_COLUMNS[:1], strict=True
)
_ENDPOINT_COLUMNS = ["sender", "receiver"]
_EDGE_KEYS = [*_ENDPOINT_COLUMNS, "period"]
_TIME_RESOLUTION = timedelta(microseconds=1)


def circular_transfers(
    transactions: DataFrame, max_duration: timedelta = DAY
) -> DataFrame:
    """Find ordered card triples where three transfers at strictly increasing times form a cycle.

    The last transfer is at most ``max_duration`` after the first. ``trip_starts`` counts the
    distinct timestamps at which a round trip starts.

    A round trip fits in a period of two ``max_duration`` buckets, so cycles are found among each
    period's distinct edges. Their transfer timestamps are ranked once. Each cycle then costs a few
    lookups per transfer on the leg with the fewest transfers, however many the other two have.
    """
    scratch = Scratch(transactions.sparkSession, "circles")
    transfers = (
        filter_completed_transfers(transactions)
        .filter("created_at IS NOT NULL")
        .drop("amount")
    )
    bucket = time_bucket(col("created_at"), max_duration)
    period_edges = transfers.select(
        *_ENDPOINT_COLUMNS, explode(array(bucket - 1, bucket)).alias("period")
    )
    edges = scratch.keep(_orient_edges_by_degree(period_edges.distinct()))
    unpivot_legs_sql = """stack(3, 1, first_card, second_card,
                           2, second_card, third_card,
                           3, third_card, first_card) AS (leg, sender, receiver)"""
    legs = scratch.keep(
        _find_cycles(edges)
        .select(_CYCLE_COLUMNS)
        .distinct()
        .selectExpr("*", unpivot_legs_sql)
    )
    cycle_transfers = skew_aware_join(
        transfers,
        legs.select(_ENDPOINT_COLUMNS).distinct(),
        _ENDPOINT_COLUMNS,
        "left_semi",
    ).distinct()
    ranked_times = scratch.keep(
        _add_running_count(cycle_transfers.withColumn("is_time", lit(1)))
    )
    middle_hops = scratch.keep(_find_middle_hop_candidates(legs, ranked_times))
    after_middle_hop = col("middle_at") + interval(_TIME_RESOLUTION)
    return_hops = _with_rank(middle_hops, _THIRD_LEG, after_middle_hop, ranked_times)
    return_hops = scratch.keep(
        _lookup_time_by_rank(return_hops, col("rank") + 1, ranked_times, "back_at")
    )
    scratch.release(edges, legs, middle_hops)

    # Each middle hop covers starts since the previous one that are within max_duration of back_at.
    window_args = {"order": ["middle_at"], "chunk": time_bucket(col("middle_at"), HOUR)}
    lagged_hops = with_previous(
        return_hops, "previous_at", col("middle_at"), keys=_CYCLE_COLUMNS, **window_args
    )
    start_bounds = scratch.keep(
        lagged_hops.withColumn(
            "since", greatest("previous_at", col("back_at") - interval(max_duration))
        )
        .filter("since < middle_at")
        .select(
            *_CYCLE_COLUMNS,
            "middle_at",
            explode(array("since", "middle_at")).alias("bound"),
        )
    )
    start_counts = (
        _with_rank(start_bounds, _FIRST_LEG, col("bound"), ranked_times)
        .groupBy(*_CYCLE_COLUMNS, *_ENDPOINT_COLUMNS, "middle_at")
        .agg(F.min("rank").alias("before"), expr("max(rank) - min(rank) AS starts"))
        .filter("starts > 0")
        .groupBy(*_CYCLE_COLUMNS, *_ENDPOINT_COLUMNS)
        .agg(F.sum("starts").alias("trip_starts"), F.min("before").alias("before"))
    )
    return _lookup_time_by_rank(
        start_counts, col("before") + 1, ranked_times, "first_started_at"
    ).drop("before")


def _find_middle_hop_candidates(legs: DataFrame, ranked_times: DataFrame) -> DataFrame:
    """Return enough second-leg timestamps (``middle_at``) per cycle to cover every round trip.

    Each transfer on the leg with the fewest transfers selects one second-leg transfer: the next
    one (from leg 1), itself (leg 2), or the preceding one (from leg 3).
    """
    transfer_counts = ranked_times.groupBy(_ENDPOINT_COLUMNS).agg(
        count("*").alias("transfers")
    )
    smallest_legs = (
        skew_aware_join(legs, transfer_counts, _ENDPOINT_COLUMNS)
        .groupBy(_CYCLE_COLUMNS)
        .agg(F.min(struct("transfers", "leg", *_ENDPOINT_COLUMNS)).alias("quietest"))
        .select(*_CYCLE_COLUMNS, "quietest.*")
    )
    anchor_transfers = skew_aware_join(
        smallest_legs,
        ranked_times.select(*_ENDPOINT_COLUMNS, "created_at"),
        _ENDPOINT_COLUMNS,
    )
    created_at = col("created_at")
    probe_time = when(
        col("leg") < 3, created_at + interval(_TIME_RESOLUTION)
    ).otherwise(created_at)
    ranked_anchors = _with_rank(anchor_transfers, _SECOND_LEG, probe_time, ranked_times)
    candidates = _lookup_time_by_rank(
        ranked_anchors, expr("rank + int(leg = 1)"), ranked_times, "middle_at"
    )
    return candidates.select(*_CYCLE_COLUMNS, "middle_at").distinct()


def _add_running_count(df: DataFrame) -> DataFrame:
    """Add ``rank``, a running count of transfer times per edge. Probe rows sort first on ties."""
    window_args = {
        "order": ["created_at", "is_time"],
        "chunk": time_bucket(col("created_at"), HOUR),
    }
    return running_total(
        df, "rank", col("is_time"), keys=_ENDPOINT_COLUMNS, **window_args
    )


def _with_rank(
    df: DataFrame, leg: tuple[str, str], probe_time: Column, ranked_times: DataFrame
) -> DataFrame:
    """Add a leg's ``sender``, ``receiver`` and ``rank`` (transfer count before ``probe_time``)."""
    endpoints = dict(zip(_ENDPOINT_COLUMNS, map(col, leg), strict=True))
    probes = df.withColumns(endpoints | {"created_at": probe_time, "is_time": lit(0)})
    combined = probes.unionByName(ranked_times.drop("rank"), allowMissingColumns=True)
    return (
        _add_running_count(combined).filter("is_time = 0").drop("created_at", "is_time")
    )


def _lookup_time_by_rank(
    df: DataFrame, rank: Column, ranked_times: DataFrame, output_col: str
) -> DataFrame:
    """Add the timestamp at ``rank`` on each row's edge as ``output_col``. Drop unmatched rows."""
    lookup = ranked_times.select(
        "rank", *_ENDPOINT_COLUMNS, col("created_at").alias(output_col)
    )
    return skew_aware_join(
        df.withColumn("rank", rank), lookup, ["rank", *_ENDPOINT_COLUMNS]
    ).drop("rank", *_ENDPOINT_COLUMNS)


def _orient_edges_by_degree(edges: DataFrame) -> DataFrame:
    """Keep edges between cards that both send and receive, and flag their orientation.

    ``uphill`` is true if the receiver has the higher degree, with ties broken by card ID.
    """
    degrees = (
        edges.selectExpr(
            "period", "stack(2, sender, true, receiver, false) AS (card, sends)"
        )
        .groupBy("card", "period")
        .agg(count("*").alias("routes"), count_if("sends").alias("outgoing"))
        .filter("outgoing BETWEEN 1 AND routes - 1")
    )
    for endpoint in ("sender", "receiver"):
        endpoint_degrees = degrees.selectExpr(
            f"card AS {endpoint}", "period", f"routes AS {endpoint}_routes"
        )
        edges = skew_aware_join(edges, endpoint_degrees, [endpoint, "period"])
    orientation_sql = (
        "array(sender_routes, sender) < array(receiver_routes, receiver) AS uphill"
    )
    return edges.selectExpr(*_EDGE_KEYS, orientation_sql)


def _find_cycles(edges: DataFrame) -> DataFrame:
    """Return each directed 3-cycle in a period, once per starting card.

    Each cycle is enumerated only from its lowest-degree card, so a hub never joins its senders to
    its receivers. This bounds the work at O(m^1.5) for m edges (Schank and Wagner, "Finding,
    counting and listing all triangles in large graphs", 2005).
    """
    in_edges = edges.filter("NOT uphill").selectExpr(
        "receiver AS quiet", "sender AS a", "period"
    )
    out_edges = edges.filter("uphill").selectExpr(
        "sender AS quiet", "receiver AS b", "period"
    )
    closing_edges = edges.selectExpr("sender AS b", "receiver AS a", "period")
    paths = skew_aware_join(in_edges, out_edges, ["quiet", "period"])
    return skew_aware_join(
        paths, closing_edges, ["a", "b", "period"], "left_semi"
    ).selectExpr(
        "period",
        f"stack(3, a, quiet, b, quiet, b, a, b, a, quiet) AS ({', '.join(_CYCLE_COLUMNS)})",
    )
