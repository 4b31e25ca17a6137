"""User-level reports that consolidate the separate VIP and blocking rules."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnotnull,
    lag,
    row_number,
    zeroifnull,
)

from ledgerlens.functions.columns import without_nulls
from ledgerlens.functions.signals import has_status, vip_reason_sql
from ledgerlens.functions.times import (
    DAY,
    interval,
    month_of,
    seconds_between,
    time_bucket,
    timestamp_sql,
)
from ledgerlens.operators.accounts import (
    card_owners,
    distinct_user_ids,
    with_fraud_reason,
    with_sender_user_id,
)
from ledgerlens.operators.joins import skew_aware_join
from ledgerlens.policy import DEFAULT_POLICY, Policy


def blocked_user_register(
    users: DataFrame,
    cards: DataFrame,
    transactions: DataFrame,
    as_of: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return users who match any of the four blocking rules, with one flag per rule.

    Consistent with the three blocking views and the overdrawn cards, but scans each table once.
    """
    per_card = transactions.groupBy(col("from_card_id").alias("id")).agg(
        F.max("created_at").alias("last_sent_at"),
        count_if(has_status("failed", policy) & isnotnull("id")).alias("failures"),
    )
    per_user = (
        skew_aware_join(cards, per_card, "id", "left")
        .groupBy("user_id")
        .agg(
            F.max("last_sent_at").alias("last_sent_at"),
            F.sum("failures").alias("failures"),
            expr("every((limit_amount <= 0) IS TRUE) AS no_limit"),
            F.min("balance").alias("lowest_balance"),
        )
    )
    # The failure view counts a user's failures once per row that has the same id and name.
    user_row_counts = (
        users.filter("id IS NOT NULL")
        .groupBy("id", "name")
        .count()
        .groupBy(col("id").alias("user_id"))
        .agg(F.max("count").alias("copies"))
    )
    rules = {
        "inactive": f"(last_sent_at >= {timestamp_sql(as_of)} - INTERVAL '{policy.inactive_days}' DAY)"
        " IS NOT TRUE",
        "repeated_failures": f"(copies * failures >= {policy.min_failures}) IS TRUE",
        "zero_limit": "no_limit IS TRUE",
        "overdrawn": "(lowest_balance < 0) IS TRUE",
    }
    return (
        user_row_counts.join(per_user, "user_id", "left")
        .selectExpr(
            "user_id", *(f"{condition} AS {name}" for name, condition in rules.items())
        )
        .withColumn("rules_met", expr(" + ".join(f"int({name})" for name in rules)))
        .filter("rules_met > 0")
    )


def blocked_cards(
    users: DataFrame,
    cards: DataFrame,
    transactions: DataFrame,
    as_of: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return cards that are overdrawn (``card_blocked``) or have an owner in a blocking view."""
    blocked_users = blocked_user_register(
        users, cards, transactions, as_of, policy
    ).selectExpr("user_id", "inactive OR repeated_failures OR zero_limit AS is_listed")
    return (
        skew_aware_join(
            cards.filter("id IS NOT NULL"), blocked_users, "user_id", "left"
        )
        .groupBy(col("id").alias("card_id"))
        .agg(
            expr("bool_or(balance < 0) IS TRUE AS card_blocked"),
            expr("bool_or(is_listed) IS TRUE AS owner_blocked"),
        )
        .filter("card_blocked OR owner_blocked")
    )


def vip_rule_agreement(
    users: DataFrame,
    cards: DataFrame,
    transactions: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Reconcile VIP status across the staff-assigned flag, the VIP table and the VIP view."""
    per_card = transactions.groupBy(col("from_card_id").alias("id")).agg(
        F.sum("amount").alias("sent")
    )
    per_user = (
        skew_aware_join(cards, per_card, "id")
        .groupBy("user_id")
        .agg(F.sum("sent").alias("sent"))
    )
    user_row_counts = (
        users.filter("id IS NOT NULL")
        .groupBy(col("id").alias("user_id"), "name", "total_balance", "is_vip")
        .agg(count("*").alias("copies"))
    )
    view_reason_sql = vip_reason_sql("total_balance", "copies * sent", policy)
    verdict_sql = """
        CASE WHEN NOT by_flag THEN 'flag_missing'
             WHEN by_table AND by_view THEN 'agreed'
             WHEN by_table OR by_view THEN 'rules_differ' ELSE 'flag_only' END"""
    return (
        skew_aware_join(user_row_counts, per_user, "user_id", "left")
        .groupBy("user_id")
        .agg(
            expr("any(is_vip IS TRUE) AS by_flag"),
            expr(f"any((total_balance > {policy.high_balance}) IS TRUE) AS by_table"),
            expr(f"any({view_reason_sql} IS NOT NULL) AS by_view"),
        )
        .filter("by_flag OR by_table OR by_view")
        .withColumn("verdict", expr(verdict_sql))
    )


def user_risk_profile(
    users: DataFrame,
    cards: DataFrame,
    transactions: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Summarize each user's cards, money sent and received, failures, fraud flags and counterparties."""
    sent = (
        with_fraud_reason(transactions, cards, policy)
        .groupBy(col("from_card_id").alias("card_id"))
        .agg(
            count("*").alias("sent_count"),
            F.sum("amount").alias("sent_amount"),
            count_if(has_status("failed", policy)).alias("failed_count"),
            count("fraud_reason").alias("flagged_count"),
            F.max("created_at").alias("last_sent_at"),
        )
    )
    received = transactions.groupBy(col("to_card_id").alias("card_id")).agg(
        count("*").alias("received_count"), F.sum("amount").alias("received_amount")
    )
    sum_columns = ["sent_count", "sent_amount", "received_count", "received_amount"]
    sum_columns += ["failed_count", "flagged_count"]
    per_card = sent.join(received, "card_id", "full")
    per_user = (
        skew_aware_join(card_owners(cards, "card_id"), per_card, "card_id", "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("card_count"),
            *(F.sum(name).alias(name) for name in sum_columns),
            F.max("last_sent_at").alias("last_sent_at"),
        )
    )
    metrics = [
        zeroifnull(name).alias(name)
        for name in ["card_count", *sum_columns, "counterparties"]
    ]
    return (
        distinct_user_ids(users)
        .join(per_user, "user_id", "left")
        .join(_count_counterparties(cards, transactions), "user_id", "left")
        .select("user_id", *metrics, "last_sent_at")
    )


def _count_counterparties(cards: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the exact number of distinct cards that each user has sent to.

    Takes the receiver count of the user's top card (the one with the most receivers), then uses an
    anti join to add receivers reached only by their other cards. This avoids join fan-out when a
    high-degree card has many owners.
    """
    edges = (
        transactions.select("from_card_id", "to_card_id")
        .transform(without_nulls)
        .distinct()
    )
    degrees = with_sender_user_id(
        edges.groupBy("from_card_id").agg(count("*").alias("receivers")), cards
    )
    top_cards = (
        degrees.groupBy("user_id")
        .agg(expr("max(struct(receivers, from_card_id AS busiest_card)) AS top"))
        .select("user_id", "top.*")
    )
    other_cards = skew_aware_join(
        degrees.drop("receivers"), top_cards.drop("receivers"), "user_id"
    ).filter("from_card_id <> busiest_card")
    other_receivers = skew_aware_join(other_cards, edges, "from_card_id").selectExpr(
        "user_id", "busiest_card AS from_card_id", "to_card_id"
    )
    additional_counts = (
        skew_aware_join(
            other_receivers, edges, ["from_card_id", "to_card_id"], "left_anti"
        )
        .groupBy("user_id")
        .agg(count_distinct("to_card_id").alias("further"))
    )
    return top_cards.join(additional_counts, "user_id", "left").selectExpr(
        "user_id", "receivers + zeroifnull(further) AS counterparties"
    )


def top_senders_monthly(
    users: DataFrame, cards: DataFrame, transactions: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's ``top_n`` users by outgoing volume, with their share of the monthly total."""
    per_card = (
        transactions.filter("amount > 0 AND created_at IS NOT NULL")
        .groupBy("from_card_id", month_of("created_at").alias("month_start"))
        .agg(F.sum("amount").alias("sent_amount"))
    )
    owners = skew_aware_join(
        card_owners(cards), distinct_user_ids(users), "user_id", "left_semi"
    )
    per_user = (
        skew_aware_join(per_card, owners, "from_card_id")
        .groupBy("month_start", "user_id")
        .agg(F.sum("sent_amount").alias("sent_amount"))
    )
    # Spark applies the top-N limit within each task before shuffling by month.
    window = Window.partitionBy("month_start").orderBy(desc("sent_amount"), "user_id")
    top_senders = per_user.withColumn("place", row_number().over(window)).filter(
        f"place <= {top_n}"
    )
    monthly_totals = per_user.groupBy("month_start").agg(
        F.sum("sent_amount").alias("month_amount")
    )
    return top_senders.join(monthly_totals, "month_start").selectExpr(
        "month_start",
        "place",
        "user_id",
        "sent_amount",
        "double(sent_amount) / double(month_amount) AS volume_share",
    )


def dormant_reactivations(
    users: DataFrame,
    cards: DataFrame,
    transactions: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find each time a user sent money again after a gap longer than the inactivity threshold.

    Time buckets are as wide as the threshold, so such a gap always crosses a bucket boundary. Only
    each bucket's first and last activity are needed, leaving about four rows per user per year.
    """
    threshold = timedelta(days=policy.inactive_days)
    # The minimum of this struct is the earliest transaction, with ties broken by largest amount.
    sort_key_sql = (
        "struct(created_at AS at, amount IS NULL AS unknown, -amount AS minus_amount)"
    )
    per_card = (
        transactions.filter("created_at IS NOT NULL")
        .groupBy(
            "from_card_id", time_bucket(col("created_at"), threshold).alias("period")
        )
        .agg(
            expr(f"min({sort_key_sql}) AS opening"),
            F.max("created_at").alias("closed_at"),
        )
    )
    user_buckets = (
        with_sender_user_id(per_card, cards)
        .groupBy("user_id", "period")
        .agg(F.min("opening").alias("opening"), F.max("closed_at").alias("closed_at"))
    )
    returned_at = col("opening.at")
    last_active_at = col("last_active_at")
    gap_days = seconds_between(last_active_at, returned_at) / DAY.total_seconds()
    window = Window.partitionBy("user_id").orderBy("period")
    return (
        user_buckets.withColumn("last_active_at", lag("closed_at").over(window))
        .filter(returned_at > last_active_at + interval(threshold))
        .join(distinct_user_ids(users), "user_id")
        .select(
            "user_id",
            returned_at.alias("returned_at"),
            last_active_at,
            gap_days.cast("int").alias("silent_days"),
            expr("-opening.minus_amount AS largest_amount"),
        )
    )


def inactivity_backfill(
    users: DataFrame,
    cards: DataFrame,
    transactions: DataFrame,
    first_month: date,
    last_month: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Evaluate the inactivity rule at each month start, counting inactive and reactivated users."""
    first_check_sql = f"DATE '{first_month.replace(day=1)}'"
    last_index = (
        (last_month.year - first_month.year) * 12 + last_month.month - first_month.month
    )
    if last_index < 0:
        raise ValueError("last_month lies before first_month")

    def month_index_sql(time_sql: str) -> str:
        """Build SQL for the index of the last monthly check at or before a timestamp."""
        return (
            f"int(months_between(trunc(date({time_sql}), 'month'), {first_check_sql}))"
        )

    # A month's last transaction keeps its card active from the next check until the inactivity cutoff.
    expiry_sql = f"max(created_at) + INTERVAL '{policy.inactive_days}' DAY"
    card_active_ranges = (
        transactions.groupBy(
            "from_card_id", expr(f"{month_index_sql('created_at')} + 1 AS next_no")
        )
        .agg(expr(f"least({month_index_sql(expiry_sql)}, {last_index}) AS until_no"))
        .filter("next_no <= until_no AND until_no >= 0")
    )
    active_months = (
        with_sender_user_id(card_active_ranges, cards)
        .selectExpr(
            "user_id", "explode(sequence(greatest(next_no, 0), until_no)) AS no"
        )
        .groupBy("user_id")
        .agg(collect_set("no").alias("active_at"))
    )
    existing_users = (
        users.filter("id IS NOT NULL")
        .groupBy(col("id").alias("user_id"))
        .agg(expr(f"min(greatest({month_index_sql('created_at')} + 1, 0)) AS since_no"))
        .filter(f"since_no <= {last_index}")
    )
    monthly_status = (
        existing_users.join(active_months, "user_id", "left")
        .selectExpr("*", f"explode(sequence(since_no, {last_index})) AS no")
        .selectExpr(
            "no",
            "array_contains(active_at, no) IS TRUE AS active",
            "if(no > since_no, array_contains(active_at, no - 1) IS TRUE, NULL) AS was_active",
        )
    )
    month_spine = users.sparkSession.range(0, last_index + 1, 1, 1).selectExpr(
        "int(id) AS no"
    )
    return (
        monthly_status.unionByName(month_spine, allowMissingColumns=True)
        .groupBy(expr(f"add_months({first_check_sql}, no) AS check_date"))
        .agg(
            count("active").alias("existing_users"),
            expr("count_if(NOT active) AS inactive_users"),
            expr("count_if(was_active AND NOT active) AS newly_inactive"),
            expr("count_if(active AND NOT was_active) AS reactivated"),
        )
    )
