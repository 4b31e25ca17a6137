"""Unsupervised anomaly scoring of transactions against the sending card's history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from ledgerlens.operators.accounts import with_fraud_reason
from ledgerlens.operators.joins import skew_aware_join
from ledgerlens.policy import DEFAULT_POLICY, Policy
from ledgerlens.runtime.scratch import Scratch

# Weight of the global prior, as a pseudo-count of transactions per card.
_PRIOR = 5
_MIN_VARIANCE = 0.01
# Count expressions for each three-hour bucket of the day.
_DAY_PARTS = {f"in_part_{part}": f"count_if(day_part = {part})" for part in range(8)}
_ROUTE_KEYS = ["from_card_id", "route"]


def transaction_anomaly_scores(
    transactions: DataFrame, cards: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per ``transaction_id`` with three surprisal scores and their sum.

    The scores measure, in nats, how unlikely the amount, time of day and receiver are given the
    card's other transactions. Leave-one-out statistics prevent an outlier from skewing its own
    baseline. Cards with little history are smoothed towards the global statistics.
    ``rule_flagged`` indicates whether the fixed fraud rules flag the transaction.
    """
    day_part_shares = {
        name: F.expr(f"({count_sql} + 1) / (count(day_part) + {len(_DAY_PARTS)})")
        for name, count_sql in _DAY_PARTS.items()
    }
    features_df, global_stats = Scratch(transactions.sparkSession, "anomalies").measure(
        _build_features(transactions, cards, policy),
        size=F.expr("zeroifnull(avg(size))"),
        square=F.expr("zeroifnull(avg(size * size))"),
        **day_part_shares,
    )
    smoothed_count = f"(sized - 1 + {_PRIOR})"
    mean_size = (
        f"(size_sum - size + {_PRIOR * global_stats['size']}D) / {smoothed_count}"
    )
    mean_square = f"(square_sum - size * size + {_PRIOR * global_stats['square']}D) / {smoothed_count}"
    variance = f"greatest({mean_square} - pow({mean_size}, 2), {_MIN_VARIANCE})"
    day_part_counts = ", ".join(
        f"{name} - 1 + {_PRIOR * global_stats[name]}D" for name in _DAY_PARTS
    )
    surprisals = {
        "amount_surprise": f"pow(size - {mean_size}, 2) / {variance} / 2",
        "hour_surprise": f"ln((timed - 1 + {_PRIOR}) / get(array({day_part_counts}), day_part))",
        # A one-time receiver scores higher the less often this card sends to one-time receivers.
        "receiver_surprise": "if(on_route = 1, ln(addressed / one_offs), 0)",
    }
    return skew_aware_join(
        features_df, _build_card_profiles(features_df), _ROUTE_KEYS, "left"
    ).selectExpr(
        "transaction_id",
        "from_card_id",
        *(
            f"zeroifnull({surprisal}) AS {name}"
            for name, surprisal in surprisals.items()
        ),
        f"{' + '.join(surprisals)} AS anomaly_score",
        "rule_flagged",
    )


def _build_features(
    transactions: DataFrame, cards: DataFrame, policy: Policy
) -> DataFrame:
    """Build one feature row per transaction id, so duplicates cannot lower its anomaly score."""
    return (
        with_fraud_reason(transactions.filter("id IS NOT NULL"), cards, policy)
        .groupBy(col("id").alias("transaction_id"))
        .agg(
            F.min("from_card_id").alias("from_card_id"),
            F.min("to_card_id").alias("to_card_id"),
            # The receiver id can be null but its hash cannot, making it a null-safe join key.
            xxhash64(F.min("to_card_id")).alias("route"),
            F.expr("ln(max(abs(double(amount)))) AS size"),
            F.expr("int(hour(min(created_at)) div 3) AS day_part"),
            F.expr("count(fraud_reason) > 0 AS rule_flagged"),
        )
    )


def _build_card_profiles(features_df: DataFrame) -> DataFrame:
    """Count transactions per card and receiver (``on_route``) and join the card-level totals."""
    agg_exprs = _DAY_PARTS | {
        "timed": "count(day_part)",
        "sized": "count(size)",
        "size_sum": "sum(size)",
        "square_sum": "sum(size * size)",
        "addressed": "count(to_card_id)",
    }
    per_card = features_df.groupBy("from_card_id").agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )
    routes = features_df.groupBy(_ROUTE_KEYS).agg(count("to_card_id").alias("on_route"))
    one_off_counts = routes.groupBy("from_card_id").agg(
        F.expr("count_if(on_route = 1) AS one_offs")
    )
    return skew_aware_join(
        routes, per_card.join(one_off_counts, "from_card_id"), "from_card_id"
    )
