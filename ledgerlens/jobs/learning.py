"""Machine learning jobs for scoring, segmentation and forecasting on the bank's tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.columns import cast_decimals_to_double
from ledgerlens.models import anomalies, forecast, inactivity, limits, segments
from ledgerlens.models.fraud import FraudModel
from ledgerlens.runtime.scratch import new_scratch_path
from ledgerlens.sources.dataset import Dataset


def fraud_model_scores(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: datetime = datetime(2025, 4, 1),
) -> DataFrame:
    """Train on verdicts before the cutoff, save the model and score subsequent transactions.

    Use ``FraudModel.load`` to reload the model from ``model_dir`` and score new transactions.
    """
    dataset = Dataset(spark, data_dir)
    model = FraudModel.train(
        dataset.transactions, dataset.cards, dataset.read("fraud_reviews"), cutoff
    )
    model.save(model_dir or new_scratch_path(spark, "fraud-model"))
    return model.score(dataset.transactions, dataset.cards, cutoff)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transaction's amount, hour and receiver are for its card."""
    dataset = Dataset(spark, data_dir)
    return anomalies.transaction_anomaly_scores(dataset.transactions, dataset.cards)


def inactivity_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 4, 1, 12)
) -> DataFrame:
    """Predict which users active at the cutoff will send no transactions in the next 90 days."""
    dataset = Dataset(spark, data_dir)
    return inactivity.inactivity_prediction(
        dataset.users, dataset.cards, dataset.transactions, cutoff
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments, as an alternative to fixed VIP thresholds."""
    dataset = Dataset(spark, data_dir)
    return segments.user_segments(dataset.users, dataset.cards, dataset.transactions)


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, last_day: date = date(2025, 6, 1)
) -> DataFrame:
    """Forecast the daily number of transactions for the four weeks after ``last_day``."""
    return forecast.daily_volume_forecast(
        Dataset(spark, data_dir).transactions, last_day
    )


def card_limit_estimates(
    spark: SparkSession, data_dir: str, held_out_from: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Estimate each card's expected limit, to impute missing limits that were stored as 0."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        limits.card_limit_estimates(dataset.cards, dataset.users, held_out_from)
    )
