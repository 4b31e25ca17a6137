"""Rank cards by money flow using weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from ledgerlens.operators.accounts import filter_completed_transfers
from ledgerlens.operators.joins import skew_aware_join
from ledgerlens.runtime.scratch import Scratch

_SLICE_KEYS = ["card_id", "slice"]


def card_flow_rank(
    transactions: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    slice_size: int = 10_000,
) -> DataFrame:
    """Compute weighted PageRank over completed transfers.

    Returns ``card_id`` and a ``flow_rank`` that sums to 1. Rank lost to damping or to dangling
    nodes (cards that send nothing) is redistributed evenly across all cards.

    The edges are partitioned once and cached, so each iteration shuffles only ranks. A hub's edges
    are salted into slices of about ``slice_size``, and its rank is replicated to each slice.
    """
    spark = transactions.sparkSession
    scratch = Scratch(spark, "flow-rank")
    transitions, metrics = scratch.measure(
        _compute_transition_weights(transactions, slice_size),
        cards=count("slices"),
        routes=count("*"),
    )
    num_cards = metrics["cards"]
    ranks = transitions.filter("slices IS NOT NULL").select(
        "card_id", "slices", lit(1 / max(num_cards, 1)).alias("flow_rank")
    )
    if not num_cards or not iterations:
        return ranks.drop("slices")

    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(max_partitions, -(-metrics["routes"] // slice_size))
    edges = (
        transitions.repartition(num_partitions, *_SLICE_KEYS)
        .sortWithinPartitions(_SLICE_KEYS)
        .persist()
    )
    aggs = [
        expr(f"{damping}D * sum(flow_rank * share) AS inflow"),
        expr("max(slices) AS n"),
    ]
    inflows = None
    try:
        for _ in range(iterations):
            salted_ranks = ranks.selectExpr(
                "card_id", "flow_rank", "explode(sequence(1, slices)) slice"
            )
            contributions = (
                edges.join(salted_ranks, _SLICE_KEYS).groupBy("receiver").agg(*aggs)
            )
            previous_inflows = inflows
            inflows, metrics = scratch.measure(contributions, flowed=F.sum("inflow"))
            scratch.release(previous_inflows)
            rank_sql = f"inflow + {(1 - metrics['flowed']) / num_cards}D AS flow_rank"
            ranks = inflows.selectExpr("receiver AS card_id", "n AS slices", rank_sql)
    finally:
        edges.unpersist()
    scratch.release(transitions)
    return ranks.drop("slices")


def _compute_transition_weights(transactions: DataFrame, slice_size: int) -> DataFrame:
    """Compute each ``receiver``'s ``share`` of the amount a ``card_id`` sent, salted by ``slice``.

    Every card also gets a self-loop with a share of 0. That row keeps the card in each iteration's
    result, and is the only one that holds the card's number of ``slices``.
    """
    edges = (
        filter_completed_transfers(transactions)
        .groupBy("sender", "receiver")
        .agg(F.sum("amount").alias("amount"))
    )
    card_totals = (
        edges.selectExpr(
            "stack(2, sender, amount, receiver, NULL) AS (card_id, amount)"
        )
        .groupBy("card_id")
        .agg(
            expr("sum(amount) AS sent"),
            expr(f"count(amount) div {slice_size} + 1 AS slices"),
        )
    )
    shares = skew_aware_join(
        edges.withColumnRenamed("sender", "card_id"), card_totals, "card_id"
    ).selectExpr(
        "card_id",
        "pmod(xxhash64(receiver), slices) + 1 AS slice",
        "receiver",
        "double(amount) / double(sent) AS share",
    )
    self_loops = card_totals.selectExpr(
        "card_id", "1L AS slice", "card_id AS receiver", "0D AS share", "slices"
    )
    return shares.unionByName(self_loops, allowMissingColumns=True)
