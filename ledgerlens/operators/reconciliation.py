"""Reconcile reported figures and scheduled payments against transaction and card data."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, zeroifnull

from ledgerlens.functions.times import HOUR, day_of, time_bucket, timestamp_sql
from ledgerlens.operators.accounts import get_sender_limits
from ledgerlens.operators.joins import skew_aware_join
from ledgerlens.operators.ordered import running_total
from ledgerlens.policy import DEFAULT_POLICY, Policy


def reconcile_reports(
    reports: DataFrame, transactions: DataFrame, cards: DataFrame
) -> DataFrame:
    """Compare reported daily counts and amounts with those recomputed from transactions."""
    reported = (
        reports.filter("report_date IS NOT NULL")
        .groupBy(day_of("report_date").alias("report_day"))
        .agg(
            count("*").alias("report_count"),
            F.sum("total_transactions").alias("reported_transactions"),
            F.sum("flagged_transactions").alias("reported_flagged"),
            F.sum("total_amount").alias("reported_amount"),
        )
    )
    actual = (
        skew_aware_join(transactions, get_sender_limits(cards), "from_card_id", "left")
        .filter("created_at IS NOT NULL")
        .groupBy(day_of("created_at").alias("report_day"))
        .agg(
            count("*").alias("actual_transactions"),
            expr("count_if(amount > limit_amount) AS actual_flagged"),
            F.sum("amount").alias("actual_amount"),
        )
    )
    joined = reported.join(actual, "report_day", "full")
    verdict_expr = """
        CASE WHEN report_count = 0 THEN 'no_report'
             WHEN actual_transactions = 0 THEN 'no_transactions'
             WHEN reported_transactions = actual_transactions AND reported_flagged = actual_flagged
                  AND reported_amount = actual_amount THEN 'match'
             ELSE 'mismatch' END AS verdict"""
    metric_cols = joined.drop("report_day").columns
    return joined.withColumns(
        {name: zeroifnull(name) for name in metric_cols}
    ).selectExpr("*", "reported_amount - actual_amount AS amount_gap", verdict_expr)


def reconcile_balances(
    users: DataFrame, cards: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return users whose balance differs from their cards' total, flagging VIP status changes."""
    card_totals = (
        cards.filter("id IS NOT NULL")
        .groupBy("user_id", "id")
        .agg(F.min("balance").alias("balance"))
        .groupBy("user_id")
        .agg(count("*").alias("card_count"), F.sum("balance").alias("card_balance"))
    )
    user_balances = (
        users.filter("id IS NOT NULL")
        .selectExpr("id AS user_id", "zeroifnull(total_balance) AS total_balance")
        .distinct()
    )
    vip_threshold = policy.high_balance
    return (
        skew_aware_join(user_balances, card_totals, "user_id", "left")
        .withColumns(
            {name: zeroifnull(name) for name in ("card_count", "card_balance")}
        )
        .filter("total_balance <> card_balance")
        .selectExpr(
            "*",
            "total_balance - card_balance AS gap",
            f"(total_balance > {vip_threshold}) <> (card_balance > {vip_threshold}) AS changes_vip",
        )
    )


def scheduled_payment_risk(
    payments: DataFrame, cards: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Check upcoming payments for unknown or blocked cards, exceeded limits or insufficient funds.

    ``due_so_far`` is the cumulative amount due on the card up to and including the payment's time.
    """
    due_keys = ["card_id", "payment_date"]
    upcoming = (
        payments.filter(f"amount > 0 AND payment_date >= {timestamp_sql(as_of)}")
        .selectExpr("id AS payment_id", *due_keys, "amount")
        .distinct()
    )
    cumulative_due = running_total(
        upcoming.filter("card_id IS NOT NULL")
        .groupBy(due_keys)
        .agg(F.sum("amount").alias("due_then")),
        "due_so_far",
        col("due_then"),
        keys=["card_id"],
        order=["payment_date"],
        chunk=time_bucket(col("payment_date"), HOUR),
    )
    card_status = cards.groupBy(col("id").alias("card_id")).agg(
        expr("any(is_blocked IS TRUE) AS blocked"),
        F.min("limit_amount").alias("limit_amount"),
        F.min("balance").alias("balance"),
    )
    verdict_expr = """
        CASE WHEN blocked IS NULL THEN 'unknown_card'
             WHEN blocked THEN 'blocked'
             WHEN amount > limit_amount THEN 'over_limit'
             WHEN due_so_far > balance THEN 'insufficient_funds' ELSE 'ok' END AS verdict"""
    return skew_aware_join(
        skew_aware_join(upcoming, cumulative_due, due_keys, "left"),
        card_status,
        "card_id",
        "left",
    ).selectExpr(*upcoming.columns, "due_so_far", verdict_expr)
