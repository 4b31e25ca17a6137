"""Jobs that investigate fraud signals and detect patterns that the row-level rules miss."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.columns import cast_decimals_to_double
from ledgerlens.operators import fraud_cases, patterns
from ledgerlens.sources.dataset import Dataset


def daily_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fraud signals by day and reason, with the amount and share affected."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        fraud_cases.daily_fraud_summary(dataset.transactions, dataset.cards)
    )


def fraud_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one case per flagged transaction, enriched with its logs and prior card activity."""
    dataset = Dataset(spark, data_dir)
    return fraud_cases.enrich_fraud_cases(
        dataset.transactions, dataset.cards, dataset.read("logs")
    )


def fraud_rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each static fraud rule against analyst verdicts, and report fraud they all miss."""
    dataset = Dataset(spark, data_dir)
    reviews = dataset.read("fraud_reviews")
    return fraud_cases.fraud_rule_precision(
        dataset.transactions, dataset.cards, reviews
    )


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible 5% sample of cases for analyst review, stratified by fraud reason."""
    dataset = Dataset(spark, data_dir)
    return fraud_cases.sample_cases_for_review(
        dataset.transactions, dataset.cards, seed=seed
    )


def velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions that are at least the fifth from one card within ten minutes."""
    return patterns.velocity_alerts(Dataset(spark, data_dir).transactions)


def split_limit_evasion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards that exceeded their limit in one day through payments each within the limit."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        patterns.detect_split_limit_evasion(dataset.transactions, dataset.cards)
    )


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges: the same amount and cards under a different id within a minute."""
    return cast_decimals_to_double(
        patterns.detect_double_charges(Dataset(spark, data_dir).transactions)
    )
