"""Estimate card limits to impute values lost during ingestion."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    exp,
    expr,
    isnotnull,
    when,
    xxhash64,
)

from ledgerlens.functions.signals import label
from ledgerlens.functions.times import timestamp_sql
from ledgerlens.models.linear import fit_regression, linear_predictor
from ledgerlens.operators.joins import skew_aware_join
from ledgerlens.runtime.scratch import Scratch

FEATURES = (
    "type_level",
    "ln(balance / 1e7)",
    "balance > 0",
    "ln(owner_balance / owner_cards / 1e7)",
    "owner_balance > 0",
    "ln(owner_cards)",
    "owner_is_vip",
)


def card_limit_estimates(
    cards: DataFrame, users: DataFrame, holdout_start: datetime
) -> DataFrame:
    """Return each card's ``known_limit``, if positive, and its ``estimated_limit``.

    The estimate is based on the card's type, balance and owner. Cards issued at or after
    ``holdout_start`` are held out of training for evaluation. The model is fitted on a log scale
    because limits vary multiplicatively.
    """
    is_training = "known_limit IS NOT NULL AND NOT held_out"
    features_df, metrics = Scratch(cards.sparkSession, "card-limits").measure(
        _build_features(cards, users).selectExpr(
            "*",
            "if(lowest_limit > 0, lowest_limit, NULL) AS known_limit",
            f"(issued_at >= {timestamp_sql(holdout_start)}) IS TRUE AS held_out",
        ),
        level=expr(f"zeroifnull(avg(if({is_training}, ln(known_limit), NULL)))"),
    )
    # Target-encode card type relative to the global mean, so unseen types default to the average.
    type_encodings = (
        features_df.filter(is_training)
        .groupBy("type_key")
        .agg(expr(f"avg(ln(known_limit)) - {metrics['level']}D AS type_level"))
    )
    encoded_df = skew_aware_join(features_df, type_encodings, "type_key", "left")
    model = fit_regression(encoded_df.filter(is_training), FEATURES, "ln(known_limit)")
    estimate = exp(linear_predictor(model, FEATURES))
    return encoded_df.select(
        "card_id", "known_limit", "held_out", estimate.alias("estimated_limit")
    )


def _build_features(cards: DataFrame, users: DataFrame) -> DataFrame:
    type_key = when(isnotnull("card_type"), xxhash64(label("card_type")))
    per_card = (
        cards.filter("id IS NOT NULL")
        .groupBy(col("id").alias("card_id"))
        .agg(
            F.min("limit_amount").alias("lowest_limit"),
            F.min("created_at").alias("issued_at"),
            F.min(type_key).alias("type_key"),
            F.max("balance").alias("balance"),
            F.min("user_id").alias("user_id"),
        )
        .fillna({"type_key": 0})
    )
    owners = users.groupBy(col("id").alias("user_id")).agg(
        F.max("total_balance").alias("owner_balance"),
        bool_or("is_vip").alias("owner_is_vip"),
    )
    card_counts = per_card.groupBy("user_id").agg(count("*").alias("owner_cards"))
    return skew_aware_join(
        per_card, card_counts.join(owners, "user_id"), "user_id", "left"
    )
