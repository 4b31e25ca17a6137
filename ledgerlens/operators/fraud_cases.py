"""Fraud investigation outputs: daily summaries, cases, rule metrics and review samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from ledgerlens.functions.signals import highest_priority_reason, reason_rank
from ledgerlens.functions.times import HOUR, day_of, time_bucket
from ledgerlens.operators.accounts import flagged_transactions, with_fraud_reason
from ledgerlens.operators.joins import skew_aware_join
from ledgerlens.operators.ordered import running_total, with_previous
from ledgerlens.policy import DEFAULT_POLICY, FRAUD_REASONS, Policy
from ledgerlens.runtime.scratch import Scratch


def daily_fraud_summary(
    transactions: DataFrame, cards: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return daily counts by fraud reason, with the flagged amount and share of transactions."""
    reason_counts = [
        count_if(col("fraud_reason") == reason).alias(reason.lower().replace(" ", "_"))
        for reason in FRAUD_REASONS
    ]
    return (
        with_fraud_reason(transactions, cards, policy)
        .groupBy(day_of("created_at").alias("transaction_date"))
        .agg(
            count("*").alias("all_transactions"),
            *reason_counts,
            expr("zeroifnull(sum(nvl2(fraud_reason, amount, NULL))) AS flagged_amount"),
            expr("count(fraud_reason) / count(*) AS flagged_share"),
        )
    )


def build_fraud_cases(
    transactions: DataFrame, cards: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the earliest row with the highest-priority reason per flagged ``transaction_id``."""
    priority_window = Window.partitionBy("id").orderBy(
        reason_rank(), asc_nulls_last("created_at"), "from_card_id"
    )
    return (
        flagged_transactions(transactions.filter("id IS NOT NULL"), cards, policy)
        .withColumn("place", row_number().over(priority_window))
        .filter("place = 1")
        .selectExpr(
            "id AS transaction_id", "fraud_reason", "from_card_id", "created_at"
        )
    )


def enrich_fraud_cases(
    transactions: DataFrame,
    cards: DataFrame,
    logs: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Enrich each case with its card's previous send time, its log count and its latest log.

    There are few cases, so they are computed first and used as a filter. Only their logs are
    deduplicated, and only the history of their cards is sorted.
    """
    cases = Scratch(logs.sparkSession, "cases").keep(
        build_fraud_cases(transactions, cards, policy)
    )
    card_time_keys = ["from_card_id", "created_at"]
    last_cases = cases.groupBy("from_card_id").agg(
        F.max("created_at").alias("last_case_at")
    )
    send_times = skew_aware_join(
        transactions.select(card_time_keys), last_cases, "from_card_id"
    )
    card_history = with_previous(
        send_times.filter("created_at <= last_case_at")
        .select(card_time_keys)
        .distinct(),
        "previous_sent_at",
        col("created_at"),
        keys=["from_card_id"],
        order=["created_at"],
        chunk=time_bucket(col("created_at"), HOUR),
    )
    log_summaries = (
        skew_aware_join(
            logs, cases.select("transaction_id"), "transaction_id", "left_semi"
        )
        .distinct()
        .groupBy("transaction_id")
        .agg(
            count("*").alias("logs"),
            expr("max(struct(created_at, id, message)) AS last"),
        )
    )
    return (
        skew_aware_join(cases, card_history, card_time_keys, "left")
        .join(log_summaries, "transaction_id", "left")
        .selectExpr(
            "transaction_id",
            "fraud_reason",
            *card_time_keys,
            "previous_sent_at",
            "zeroifnull(logs) AS log_count",
            "last.created_at AS last_log_at",
            "last.message AS last_message",
        )
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_fraud`` per ``transaction_id``. Ties resolve to fraud."""
    return (
        reviews.filter("is_fraud IS NOT NULL")
        .groupBy("transaction_id")
        .agg(expr("max(struct(reviewed_at, is_fraud)).is_fraud AS is_fraud"))
    )


def fraud_rule_precision(
    transactions: DataFrame,
    cards: DataFrame,
    reviews: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Evaluate each fraud rule against analyst verdicts. A null reason means no rule matched.

    ``precision`` is the share of fraud among a reason's transactions that have a verdict, and
    ``recall`` is the reason's share of all confirmed fraud. Each transaction is counted once,
    under its highest-priority reason.
    """
    transaction_reasons = (
        with_fraud_reason(transactions.filter("id IS NOT NULL"), cards, policy)
        .groupBy(col("id").alias("transaction_id"))
        .agg(highest_priority_reason())
    )
    counts = (
        transaction_reasons.join(get_latest_verdicts(reviews), "transaction_id", "left")
        .groupBy("fraud_reason")
        .agg(
            count("*").alias("transactions"),
            count("is_fraud").alias("decided"),
            count_if("is_fraud").alias("confirmed"),
        )
    )
    # There is at most one row per rule, so it is safe to collect them alongside the grand total.
    collected = counts.selectExpr(
        "collect_list(struct(*)) AS reasons", "sum(confirmed) AS frauds"
    )
    return collected.selectExpr("inline(reasons)", "frauds").selectExpr(
        *counts.columns,
        "try_divide(confirmed, decided) AS precision",
        "try_divide(confirmed, frauds) AS recall",
    )


def sample_cases_for_review(
    transactions: DataFrame,
    cards: DataFrame,
    one_in: int = 20,
    seed: int = 0,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return a stratified sample of exactly ``ceil(count / one_in)`` cases per fraud reason.

    Cases are ranked by a seeded hash of the id and the top ones are selected, so the sample is
    deterministic regardless of row order or partitioning.
    """
    cases = (
        flagged_transactions(transactions.filter("id IS NOT NULL"), cards, policy)
        .groupBy(col("id").alias("transaction_id"))
        .agg(highest_priority_reason())
        .withColumn("lot", xxhash64(lit(seed), "transaction_id"))
    )
    ranked = running_total(
        cases,
        "place",
        lit(1),
        keys=["fraud_reason"],
        order=["lot", "transaction_id"],
        chunk=shiftright("lot", 50),
    )
    # One row per fraud rule, so this is small enough to broadcast.
    case_counts = cases.groupBy("fraud_reason").agg(count("*").alias("reason_cases"))
    return (
        ranked.join(broadcast(case_counts), "fraud_reason")
        .filter(f"(place - 1) * {one_in} < reason_cases")
        .select("transaction_id", "fraud_reason", "reason_cases")
    )
