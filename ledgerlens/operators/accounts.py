"""Card ownership and spending limit lookups that tolerate duplicate and null ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ledgerlens.functions.signals import fraud_reason, has_status
from ledgerlens.operators.joins import skew_aware_join
from ledgerlens.policy import DEFAULT_POLICY, Policy


def distinct_user_ids(users: DataFrame) -> DataFrame:
    """Return the distinct non-null ids of ``users`` as ``user_id``."""
    return (
        users.select(col("id").alias("user_id"))
        .filter("user_id IS NOT NULL")
        .distinct()
    )


def card_owners(cards: DataFrame, card_column: str = "from_card_id") -> DataFrame:
    """Return distinct (card id, ``user_id``) pairs. A card can have multiple owners."""
    valid_cards = cards.filter("id IS NOT NULL AND user_id IS NOT NULL")
    return valid_cards.select(col("id").alias(card_column), "user_id").distinct()


def with_sender_user_id(per_card: DataFrame, cards: DataFrame) -> DataFrame:
    """Join on ``from_card_id`` to add ``user_id``, repeating each row once per card owner.

    Aggregate transactions per card first, so a high-volume card adds only a few rows to the join.
    """
    return skew_aware_join(per_card, card_owners(cards), "from_card_id")


def get_sender_limits(cards: DataFrame) -> DataFrame:
    """Return one row per known ``from_card_id`` with its lowest ``limit_amount``, if any."""
    return (
        cards.filter("id IS NOT NULL")
        .groupBy(col("id").alias("from_card_id"))
        .agg(F.min("limit_amount").alias("limit_amount"))
    )


def with_fraud_reason(
    transactions: DataFrame, cards: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add the sender's lowest ``limit_amount`` and the ``fraud_reason`` to every transaction.

    No rows are dropped or duplicated. Both columns are null for transactions from unknown cards.
    """
    limits = get_sender_limits(cards).withColumn("_known", lit(True))
    return (
        skew_aware_join(transactions, limits, "from_card_id", "left")
        .withColumn("fraud_reason", when(col("_known"), fraud_reason(policy)))
        .drop("_known")
    )


def flagged_transactions(
    transactions: DataFrame, cards: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the ``with_fraud_reason`` rows with a non-null reason. Supports streaming input."""
    return (
        skew_aware_join(transactions, get_sender_limits(cards), "from_card_id")
        .withColumn("fraud_reason", fraud_reason(policy))
        .filter("fraud_reason IS NOT NULL")
    )


def filter_completed_transfers(transactions: DataFrame) -> DataFrame:
    """Return successful, positive-amount transfers whose ``sender`` and ``receiver`` cards differ."""
    successful = transactions.filter(has_status("success"))
    return successful.filter("amount > 0 AND from_card_id <> to_card_id").selectExpr(
        "from_card_id AS sender", "to_card_id AS receiver", "amount", "created_at"
    )
