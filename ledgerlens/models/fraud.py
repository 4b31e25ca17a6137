"""Score transactions for fraud with a model trained on analyst verdicts."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, when

from ledgerlens.functions.signals import has_status, label
from ledgerlens.functions.times import timestamp_sql
from ledgerlens.models.linear import LinearModel, fit_classifier, predict_probability
from ledgerlens.operators.accounts import get_sender_limits
from ledgerlens.operators.fraud_cases import get_latest_verdicts
from ledgerlens.operators.joins import skew_aware_join
from ledgerlens.runtime.scratch import Scratch

_TYPES = ("transfer", "payment", "withdrawal", "deposit")
FEATURES = (
    "ln(greatest(amount, 1e4) / 1e6)",
    "amount > limit_amount",
    "limit_amount <= 0",
    "hour(created_at) < 6",
    "failed",
    *_TYPES,
    # Analyst verdicts on other transactions to the same receiving card.
    "log1p(receiver_frauds)",
    "log1p(receiver_cleared)",
    "receiver_frauds / (receiver_frauds + receiver_cleared + 5)",
)


@dataclass(frozen=True)
class FraudModel:
    """A fraud classifier and the per-receiver verdict counts it uses as features."""

    classifier: LinearModel
    receivers: DataFrame

    @classmethod
    def train(
        cls,
        transactions: DataFrame,
        cards: DataFrame,
        reviews: DataFrame,
        cutoff: datetime,
    ) -> "FraudModel":
        """Train using only transactions created and verdicts recorded before ``cutoff``."""
        labels = get_latest_verdicts(
            reviews.filter(f"reviewed_at < {timestamp_sql(cutoff)}")
        ).selectExpr("transaction_id", "int(is_fraud) AS fraud")
        reviewed = skew_aware_join(
            transactions, labels.selectExpr("transaction_id AS id"), "id"
        )
        scratch = Scratch(transactions.sparkSession, "fraud-examples")
        features_df = _build_features(
            reviewed, cards, f"created_at < {timestamp_sql(cutoff)}", scratch
        )
        examples = scratch.keep(features_df.join(labels, "transaction_id"))
        receivers = examples.groupBy("to_card_id").agg(
            expr("sum(fraud) AS receiver_frauds"),
            expr("sum(1 - fraud) AS receiver_cleared"),
        )
        # Exclude each example's own label from its receiver's counts to avoid target leakage.
        training_df = skew_aware_join(
            examples, receivers, "to_card_id", "left"
        ).withColumns(
            {
                "receiver_frauds": expr("receiver_frauds - fraud"),
                "receiver_cleared": expr("receiver_cleared - (1 - fraud)"),
            }
        )
        return cls(fit_classifier(training_df, FEATURES, "fraud"), receivers)

    def score(
        self, transactions: DataFrame, cards: DataFrame, since: datetime
    ) -> DataFrame:
        """Return a ``fraud_score`` probability per transaction first seen at or after ``since``."""
        scratch = Scratch(transactions.sparkSession, "fraud-scores")
        recent = _build_features(
            transactions, cards, f"created_at >= {timestamp_sql(since)}", scratch
        )
        features_df = skew_aware_join(recent, self.receivers, "to_card_id", "left")
        score = predict_probability(self.classifier, FEATURES)
        return features_df.select("transaction_id", score.alias("fraud_score"))

    def save(self, folder: str) -> None:
        """Write the model to ``folder``, which must not already contain one."""
        self.receivers.write.parquet(f"{folder}/receivers")
        self.classifier.save(f"{folder}/classifier")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FraudModel":
        classifier = LinearModel.load(f"{folder}/classifier")
        return cls(classifier, spark.read.parquet(f"{folder}/receivers"))


def _build_features(
    transactions: DataFrame, cards: DataFrame, period_filter: str, scratch: Scratch
) -> DataFrame:
    """Build one row per transaction first seen in the period, with its senders' lowest limit.

    Transactions are aggregated and filtered before the join with cards. Otherwise the task that
    joins a high-volume card would also hold a group for every transaction that card has sent.
    """
    summaries = scratch.keep(
        _aggregate_by_transaction(transactions).filter(period_filter)
    )
    limits = get_sender_limits(cards).withColumn(
        "limit_amount", col("limit_amount").cast("double")
    )
    single_sender = skew_aware_join(
        summaries.filter("NOT senders_differ"), limits, "from_card_id", "left"
    )

    multi_sender = scratch.keep(summaries.filter("senders_differ"))
    senders = transactions.selectExpr("id AS transaction_id", "from_card_id")
    senders = skew_aware_join(
        senders, multi_sender.select("transaction_id"), "transaction_id", "left_semi"
    )
    min_limits = (
        skew_aware_join(senders, limits, "from_card_id")
        .groupBy("transaction_id")
        .agg(F.min("limit_amount").alias("limit_amount"))
    )
    return single_sender.unionByName(
        multi_sender.join(min_limits, "transaction_id", "left")
    )


def _aggregate_by_transaction(transactions: DataFrame) -> DataFrame:
    """Aggregate duplicates and versions into one row per ``transaction_id``.

    Nearly every row is its own group, so flags are packed into a bitmask to reduce per-group state.
    """
    flags = {"failed": has_status("failed")}
    flags |= {kind: col("kind") == kind for kind in _TYPES}
    bits = {name: 1 << position for position, name in enumerate(flags)}
    bitmask = sum(when(flags[name], bit).otherwise(0) for name, bit in bits.items())
    return (
        transactions.filter("id IS NOT NULL")
        .withColumn("kind", label("transaction_type"))
        .groupBy(col("id").alias("transaction_id"))
        .agg(
            F.min("created_at").alias("created_at"),
            expr("max(double(amount)) AS amount"),
            F.min("from_card_id").alias("from_card_id"),
            expr(
                "min(from_card_id) IS DISTINCT FROM max(from_card_id) AS senders_differ"
            ),
            F.max("to_card_id").alias("to_card_id"),
            bit_or(bitmask).alias("flags"),
        )
        .withColumns(
            {name: col("flags").bitwiseAND(bit) != 0 for name, bit in bits.items()}
        )
        .drop("flags")
    )
