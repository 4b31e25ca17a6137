"""Trace funds from over-limit transactions forward in time."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from ledgerlens.functions.columns import union_all
from ledgerlens.operators.accounts import filter_completed_transfers, get_sender_limits
from ledgerlens.operators.joins import skew_aware_join
from ledgerlens.runtime.scratch import Scratch

HOPS_PER_STEP = 3
# Number of update tables merged into one at each level of tiered compaction.
_MERGE_FAN_IN = 4


def flagged_funds_trace(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Find every card reachable from a flagged transfer along a strictly time-ordered path.

    Returns ``card_id``, ``first_reached_at`` and ``fewest_hops``.

    An earlier arrival can reach everything that a later one can, so only cards whose arrival time
    just improved are expanded, and paths are never enumerated. Each step advances a few hops and
    writes only the improved arrivals. The search runs until nothing improves, with no iteration
    limit.
    """
    scratch = Scratch(transactions.sparkSession, "funds-trace")
    edges = filter_completed_transfers(transactions).filter("created_at IS NOT NULL")
    limits = get_sender_limits(cards).withColumnRenamed("from_card_id", "sender")
    over_limit = skew_aware_join(edges, limits, "sender").filter(
        "amount > limit_amount"
    )
    frontier = scratch.keep(_get_earliest_arrivals(over_limit, 1))
    edges = edges.drop("amount").distinct()
    updates = [frontier]

    for step in count(1):
        if step.bit_count() == 1:
            # Prune before steps 1, 2, 4, 8, ...: most edges soon cannot improve any arrival.
            pruned = _filter_earlier_arrivals(
                edges, "receiver", "created_at", union_all(updates)
            )
            unpruned, edges = edges, scratch.keep(pruned)
            scratch.release(unpruned)
        arrivals, max_depth = [], 1 + step * HOPS_PER_STEP
        for depth in range(max_depth + 1 - HOPS_PER_STEP, max_depth + 1):
            outgoing = skew_aware_join(
                edges, frontier.withColumnRenamed("card_id", "sender"), "sender"
            )
            frontier = _get_earliest_arrivals(
                outgoing.filter("created_at > first_reached_at"), depth
            )
            arrivals.append(frontier)
        # A card's earliest arrival has already been expanded, unless it came from the last hop.
        needs_expansion = expr(
            f"min(struct(first_reached_at, fewest_hops)).fewest_hops = {max_depth}"
        )
        earliest = _merge_arrivals(arrivals, needs_expansion.alias("unfollowed"))
        improved, metrics = scratch.measure(
            _filter_earlier_arrivals(
                earliest, "card_id", "first_reached_at", union_all(updates)
            ),
            unfollowed=count_if("unfollowed"),
        )
        frontier = improved.filter("unfollowed")
        updates.append(improved.drop("unfollowed"))
        if not metrics["unfollowed"]:
            break
        while step % _MERGE_FAN_IN == 0:
            updates[-_MERGE_FAN_IN:] = [
                scratch.keep(_merge_arrivals(updates[-_MERGE_FAN_IN:]))
            ]
            step //= _MERGE_FAN_IN
    scratch.release(edges)
    return _merge_arrivals(updates)


def _get_earliest_arrivals(edges: DataFrame, depth: int) -> DataFrame:
    """Return the earliest arrival per card, given the last edges of paths of ``depth`` hops."""
    return edges.groupBy(col("receiver").alias("card_id")).agg(
        F.min("created_at").alias("first_reached_at"), lit(depth).alias("fewest_hops")
    )


def _merge_arrivals(arrivals: list[DataFrame], *extra_aggs: Column) -> DataFrame:
    min_aggs = (F.min(name).alias(name) for name in ("first_reached_at", "fewest_hops"))
    return union_all(arrivals).groupBy("card_id").agg(*min_aggs, *extra_aggs)


def _filter_earlier_arrivals(
    df: DataFrame, card_col: str, time_col: str, known: DataFrame
) -> DataFrame:
    """Keep rows whose ``time_col`` precedes every known arrival at the card in ``card_col``."""
    known = known.selectExpr("card_id AS known_card", "first_reached_at AS known_at")
    # Invert the join key bitwise so that a hot key can be split; see ``skew_aware_join`` for why.
    return df.join(
        known,
        expr(f"~{card_col} = ~known_card AND known_at <= {time_col}"),
        "left_anti",
    )
