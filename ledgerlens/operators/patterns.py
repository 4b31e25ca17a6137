"""Detect fraud patterns that span multiple transactions on the same card."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    shiftright,
    struct,
    xxhash64,
)

from ledgerlens.functions.columns import without_nulls
from ledgerlens.functions.signals import has_status
from ledgerlens.functions.times import day_of, interval, time_bucket
from ledgerlens.operators.accounts import get_sender_limits
from ledgerlens.operators.joins import skew_aware_join
from ledgerlens.operators.ordered import assign_overlapping_slots, with_previous

# Slot length as a multiple of the lookback. A sixth of each slot's rows is replicated to the next.
_SLOT_FACTOR = 6


def velocity_alerts(
    transactions: DataFrame,
    within: timedelta = timedelta(minutes=10),
    min_attempts: int = 5,
) -> DataFrame:
    """Return attempts whose card made at least ``min_attempts`` in the trailing ``within`` period.

    A sliding window would recount its whole frame for every row. Instead, each timestamp emits an
    increment when it occurs and a decrement when it expires, and a running sum gives the count.
    """
    card_time_keys = ["from_card_id", "created_at"]
    partition_keys = ["from_card_id", "slot"]
    valid_df = transactions.selectExpr(
        "id AS transaction_id", *card_time_keys
    ).transform(without_nulls)
    slotted = assign_overlapping_slots(
        valid_df, "created_at", _SLOT_FACTOR * within, within
    )
    attempts = _prune_small_groups(slotted, partition_keys, min_attempts).distinct()
    events = (
        attempts.groupBy(*card_time_keys, "slot", "is_own")
        .agg(count("*").alias("attempts"))
        .withColumn("leaves_at", col("created_at") + interval(within))
        .selectExpr("*", "stack(2, created_at, false, leaves_at, true) AS (at, leaves)")
    )

    slot_window = Window.partitionBy(partition_keys)
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    asc_window = slot_window.orderBy("at", "leaves").rowsBetween(*running_frame)
    desc_window = slot_window.orderBy(desc("at"), desc("leaves")).rowsBetween(
        *running_frame
    )
    counts = events.select(
        *card_time_keys,
        "slot",
        F.sum(expr("if(leaves, -attempts, attempts)"))
        .over(asc_window)
        .alias("recent_attempts"),
        # The oldest attempt still in the window is the next one to expire.
        F.min(expr("if(leaves, created_at, NULL)"))
        .over(desc_window)
        .alias("first_attempt_at"),
        expr("is_own AND NOT leaves AS reported"),
    )
    alerts = counts.filter(f"reported AND recent_attempts >= {min_attempts}").drop(
        "reported"
    )
    return skew_aware_join(attempts, alerts, [*card_time_keys, "slot"]).drop(
        "slot", "is_own"
    )


def detect_split_limit_evasion(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Find days when a card's successful payments, each within its limit, exceeded it in total."""
    successes = (
        transactions.filter(has_status("success"))
        .select("id", "from_card_id", "amount", "created_at")
        .filter("amount > 0")
        .transform(without_nulls)
    )
    return (
        skew_aware_join(successes, get_sender_limits(cards), "from_card_id")
        .filter("amount <= limit_amount")
        .distinct()
        .groupBy(
            col("from_card_id").alias("card_id"),
            day_of("created_at").alias("transaction_date"),
            "limit_amount",
        )
        .agg(
            count("*").alias("payment_count"),
            F.sum("amount").alias("total_amount"),
            F.max("amount").alias("largest_amount"),
        )
        .filter("total_amount > limit_amount")
    )


def detect_double_charges(
    transactions: DataFrame, within: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Find successful charges repeated ``within`` a period: same cards and amount, different id."""
    charge_keys = ["from_card_id", "to_card_id", "amount"]
    successes = (
        transactions.filter(has_status("success"))
        .select("id", *charge_keys, "created_at")
        .filter("amount > 0")
        .transform(without_nulls)
    )
    charges = (
        _prune_small_groups(successes, charge_keys, 2)
        .groupBy("id", *charge_keys)
        .agg(F.min("created_at").alias("created_at"))
    )
    # Also chunk by id range, to split retry storms in which every row has the same timestamp.
    lagged = with_previous(
        assign_overlapping_slots(charges, "created_at", _SLOT_FACTOR * within, within),
        "previous",
        struct("id", "created_at"),
        keys=[*charge_keys, "slot"],
        order=["created_at", "id"],
        chunk=struct("created_at", shiftright("id", 16)),
    )
    is_within_window = col("created_at") <= col("previous.created_at") + interval(
        within
    )
    return lagged.filter(col("is_own") & is_within_window).selectExpr(
        "id AS transaction_id",
        *charge_keys,
        "created_at",
        "previous.id AS previous_id",
        "previous.created_at AS previous_at",
    )


def merge_bursts(bursts: DataFrame, gap: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Sessionize each card's attempts or existing bursts, merging those at most ``gap`` apart.

    The input and output columns are ``card_id``, ``started_at``, ``ended_at``, ``attempts`` and
    ``failed_attempts``. Rows that start in the same slot of length ``gap`` always belong to the
    same burst and are pre-aggregated. This bounds the rows per card by the number of time slots,
    regardless of transaction volume.
    """
    aggregations = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("attempts").alias("attempts"),
        F.sum("failed_attempts").alias("failed_attempts"),
    ]
    card_window = Window.partitionBy("card_id").orderBy("slot")
    previous_end = F.max("ended_at").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.groupBy("card_id", time_bucket(col("started_at"), gap).alias("slot"))
        .agg(*aggregations)
        .withColumn("after_gap", col("started_at") > previous_end + interval(gap))
        .withColumn("burst", count_if("after_gap").over(card_window))
        .groupBy("card_id", "burst")
        .agg(*aggregations)
        .drop("burst")
    )


def _prune_small_groups(df: DataFrame, keys: list[str], min_size: int) -> DataFrame:
    """Filter out groups with fewer than ``min_size`` rows, since they cannot match a pattern.

    This removes most rows, and counting hashes is much cheaper than the sorts it avoids. Hash
    collisions only cause a few false positives, which the exact downstream steps discard.
    """
    hashed = df.withColumn("_hash", xxhash64(*keys))
    frequent_hashes = hashed.groupBy("_hash").count().filter(f"count >= {min_size}")
    return skew_aware_join(hashed, frequent_hashes, "_hash", "left_semi").drop("_hash")
