"""Summaries, reconciliations and estimates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.columns import cast_decimals_to_double
from ledgerlens.jobs.defaults import AS_OF
from ledgerlens.operators import estimates, reconciliation, summaries
from ledgerlens.sources.dataset import Dataset


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions by month, type and status, with subtotals and a grand total."""
    return cast_decimals_to_double(
        summaries.summary_rollup(Dataset(spark, data_dir).transactions)
    )


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, trailing-week and month-to-date metrics for every calendar day."""
    return cast_decimals_to_double(
        summaries.daily_trend(Dataset(spark, data_dir).transactions)
    )


def daily_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's late data, which missed the summary cutoff at 06:00 the next morning."""
    return cast_decimals_to_double(
        summaries.daily_restatements(Dataset(spark, data_dir).transactions)
    )


def card_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly statements per card: outflow, inflow and running net flow."""
    return cast_decimals_to_double(
        summaries.card_statements(Dataset(spark, data_dir).transactions)
    )


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's reported metrics with those recomputed from the transactions."""
    dataset = Dataset(spark, data_dir)
    reconciled = reconciliation.reconcile_reports(
        dataset.read("reports"), dataset.transactions, dataset.cards
    )
    return cast_decimals_to_double(reconciled)


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose total balance differs from the sum of their card balances."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        reconciliation.reconcile_balances(dataset.users, dataset.cards)
    )


def scheduled_payment_risk(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Flag upcoming scheduled payments that will fail, with the failure reason."""
    dataset = Dataset(spark, data_dir)
    payments = dataset.read("scheduled_payments")
    return cast_decimals_to_double(
        reconciliation.scheduled_payment_risk(payments, dataset.cards, as_of)
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users who sent money, per day and over a trailing 90-day window."""
    dataset = Dataset(spark, data_dir)
    return estimates.approx_active_users(dataset.cards, dataset.transactions)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per type, for comparison with the fixed fraud threshold."""
    return cast_decimals_to_double(
        estimates.approx_amount_quantiles(Dataset(spark, data_dir).transactions)
    )


def approx_heavy_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cards that send or receive more than 0.5% of all transactions."""
    return estimates.approx_heavy_cards(Dataset(spark, data_dir).transactions)


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and nulls, and estimate distinct values, for every column of the bank's tables."""
    return estimates.approx_table_profile(Dataset(spark, data_dir).bank_tables())
