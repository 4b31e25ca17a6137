"""Predict which active users the inactivity rule will block next."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgerlens.functions.times import DAY, timestamp_sql
from ledgerlens.models.linear import fit_classifier, predict_probability
from ledgerlens.operators.accounts import distinct_user_ids, with_sender_user_id
from ledgerlens.policy import DEFAULT_POLICY, Policy
from ledgerlens.runtime.scratch import Scratch

# Daily transaction rate while active, and the count expected at that rate since the last activity.
_ACTIVITY_RATE = "(recent + older) / (known_days - silent_days + 30)"
_EXPECTED_MISSED_ACTIVITY = f"{_ACTIVITY_RATE} * silent_days"
# Users have more history at scoring time than at training time, so use a rate instead of a total.
_PRIOR_QUARTERLY_RATE = "older / greatest(known_days / 90 - 1, 1)"
FEATURES = (
    "silent_days",
    "sqrt(silent_days)",
    "log1p(latest)",
    "ln(recent)",
    f"log1p({_PRIOR_QUARTERLY_RATE})",
    f"1 / (recent + {_PRIOR_QUARTERLY_RATE})",
    f"ln({_ACTIVITY_RATE})",
    f"log1p({_EXPECTED_MISSED_ACTIVITY})",
    f"least({_EXPECTED_MISSED_ACTIVITY}, 10)",
)


def inactivity_prediction(
    users: DataFrame,
    cards: DataFrame,
    transactions: DataFrame,
    cutoff: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Predict the probability that each user active at ``cutoff`` is inactive for the next period.

    The model is trained on a snapshot from one period (``policy.inactive_days``) earlier, whose
    labels are known by the cutoff. Features cover all history before their snapshot, and no
    transactions at or after the cutoff are used.
    """
    days = policy.inactive_days
    age = f"double(cast({timestamp_sql(cutoff)} - created_at AS decimal(18,6))) / {DAY.total_seconds()}D"
    # Emit each transaction twice, with its age in days at the scoring and training snapshots.
    transaction_ages = (
        transactions.filter(f"created_at < {timestamp_sql(cutoff)}")
        .selectExpr("from_card_id", f"{age} AS before_cutoff")
        .selectExpr(
            "from_card_id",
            f"stack(2, false, before_cutoff, true, before_cutoff - {days}) AS (training, age)",
        )
    )
    age_filters = {
        "following": "age <= 0",
        "latest": f"age > 0 AND age <= {days / 3}",
        "recent": f"age > 0 AND age <= {days}",
        "older": f"age > {days}",
    }
    per_card = transaction_ages.groupBy("from_card_id", "training").agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in age_filters.items()
        ),
        expr("min(age) FILTER (WHERE age > 0) AS silent_days"),
        F.max("age").alias("known_days"),
    )
    active_users = Scratch(users.sparkSession, "inactivity").keep(
        with_sender_user_id(per_card, cards)
        .groupBy("user_id", "training")
        .agg(
            *(F.sum(name).alias(name) for name in age_filters),
            F.min("silent_days").alias("silent_days"),
            F.max("known_days").alias("known_days"),
        )
        .filter("recent > 0")
        .join(distinct_user_ids(users), "user_id")
    )
    model = fit_classifier(active_users.filter("training"), FEATURES, "following = 0")
    score = predict_probability(model, FEATURES)
    return active_users.filter("NOT training").select(
        "user_id", score.alias("inactive_score")
    )
