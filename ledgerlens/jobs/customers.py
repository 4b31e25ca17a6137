"""User reporting jobs."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.columns import cast_decimals_to_double
from ledgerlens.jobs.defaults import AS_OF
from ledgerlens.operators import customers
from ledgerlens.sources.dataset import Dataset


def blocked_user_register(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Combine the results of the four blocking rules into one row per user."""
    dataset = Dataset(spark, data_dir)
    return customers.blocked_user_register(
        dataset.users, dataset.cards, dataset.transactions, as_of
    )


def vip_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the staff-assigned VIP flag with the VIP table and the VIP view."""
    dataset = Dataset(spark, data_dir)
    return customers.vip_rule_agreement(
        dataset.users, dataset.cards, dataset.transactions
    )


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cards, amounts sent and received, failures and fraud signals per user."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        customers.user_risk_profile(dataset.users, dataset.cards, dataset.transactions)
    )


def top_senders_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten users by outgoing volume for each month."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        customers.top_senders_monthly(
            dataset.users, dataset.cards, dataset.transactions
        )
    )


def dormant_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each time a user sent money again after more than 90 days of inactivity."""
    dataset = Dataset(spark, data_dir)
    reactivations = customers.dormant_reactivations(
        dataset.users, dataset.cards, dataset.transactions
    )
    return cast_decimals_to_double(reactivations)


def inactivity_backfill(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 10, 1),
    last_month: date = date(2025, 7, 1),
) -> DataFrame:
    """Backfill the inactivity rule at month starts, counting churned and reactivated users."""
    dataset = Dataset(spark, data_dir)
    return customers.inactivity_backfill(
        dataset.users, dataset.cards, dataset.transactions, first_month, last_month
    )
