"""The bank's three rule tables and six analytical views."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.columns import cast_decimals_to_double, sql_name, union_all
from ledgerlens.jobs.defaults import AS_OF, get_warehouse
from ledgerlens.operators import rules, views
from ledgerlens.plans.analysis import open_views
from ledgerlens.runtime.threads import map_concurrently
from ledgerlens.sources.dataset import Dataset


def over_limit_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the ``fraud_detection`` table: transactions above the sending card's limit."""
    dataset = Dataset(spark, data_dir)
    flagged_transactions = rules.over_limit_transactions(
        dataset.transactions, dataset.cards
    )
    return get_warehouse(spark, output).publish("fraud_detection", flagged_transactions)


def high_balance_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the ``vip_users`` table: users with a balance above 500 million."""
    vip_users = rules.high_balance_users(Dataset(spark, data_dir).users, as_of)
    return get_warehouse(spark, output).publish("vip_users", vip_users)


def negative_balance_cards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the ``blocked_users`` table: overdrawn cards."""
    overdrawn_cards = rules.negative_balance_cards(
        Dataset(spark, data_dir).cards, as_of
    )
    return get_warehouse(spark, output).publish("blocked_users", overdrawn_cards)


def fraud_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label transactions that are over the limit, large and failed, or of unknown status."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        views.fraud_signals(dataset.transactions, dataset.cards)
    )


def vip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users with a balance above 800 million or with more than 100 million sent."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        views.vip_segments(dataset.users, dataset.cards, dataset.transactions)
    )


def inactive_users(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List users to block because they have had no outgoing transactions for 90 days."""
    dataset = Dataset(spark, data_dir)
    return views.inactive_users(
        dataset.users, dataset.cards, dataset.transactions, as_of
    )


def repeated_failure_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users to block because at least five of their outgoing transactions failed."""
    dataset = Dataset(spark, data_dir)
    return views.repeated_failure_users(
        dataset.users, dataset.cards, dataset.transactions
    )


def zero_limit_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users to block because none of their cards has a limit that allows payments."""
    dataset = Dataset(spark, data_dir)
    return views.zero_limit_users(dataset.users, dataset.cards)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum each day's transactions, failures and completions."""
    return cast_decimals_to_double(
        views.daily_summary(Dataset(spark, data_dir).transactions)
    )


def register_views(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Register the six views over the current files in ``data_dir`` and return their row counts."""
    dataset = Dataset(spark, data_dir)
    if all(map(dataset.is_stored, views.VIEW_INPUTS)):
        view_names = open_views(dataset.store, as_of)
    else:
        tables = {
            table: f"parquet.{sql_name(dataset.path(table))}"
            for table in views.VIEW_INPUTS
        }
        view_names = views.register_views(spark, tables, as_of)

    def describe_view(name: str) -> DataFrame:
        view = spark.table(name)
        return view.selectExpr(
            f"'{name}' AS view_name",
            f"'{','.join(view.columns)}' AS column_names",
            "count(*) AS row_count",
            f"count(DISTINCT {view.columns[0]}) AS distinct_keys",
        )

    return union_all(map_concurrently(spark, describe_view, view_names))
