"""Streaming jobs that process the available files in a data folder and return the output table.

Rerunning a job with the same ``output`` resumes the stream and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.columns import cast_decimals_to_double
from ledgerlens.jobs.defaults import get_warehouse
from ledgerlens.sources.dataset import Dataset
from ledgerlens.sources.delivery import TableDelivery
from ledgerlens.streaming import alerts, failures, totals, transactions


def stream_load_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean raw transaction records as they arrive and append each exactly once."""
    delivery = TableDelivery.at(spark, data_dir)
    warehouse = get_warehouse(spark, output)
    warehouse.create(transactions.LOADED_TABLE, transactions.LOADED_SCHEMA)
    for source in delivery.delivered("transactions"):
        records = Dataset(spark, data_dir).stream("source_records")
        header = delivery.header(source)
        transactions.stream_load_transactions(
            records, source, header, warehouse
        ).awaitTermination()
    return cast_decimals_to_double(warehouse.read(transactions.LOADED_TABLE))


def stream_latest_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest version of each transaction, even when rows arrive out of order."""
    dataset = Dataset(spark, data_dir)
    warehouse = get_warehouse(spark, output)
    transactions.stream_latest_transactions(
        dataset.stream("transactions"), warehouse
    ).awaitTermination()
    return cast_decimals_to_double(warehouse.read(transactions.LATEST_TABLE))


def stream_fraud_signals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit fraud alerts as transactions arrive, deduplicating redelivered rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = get_warehouse(spark, output)
    alerts.stream_fraud_signals(
        dataset.stream("transactions"), dataset.cards, warehouse
    ).awaitTermination()
    return cast_decimals_to_double(warehouse.read(alerts.ALERTS_TABLE))


def stream_card_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect bursts of five or more closely spaced attempts per card, a sign of card testing."""
    dataset = Dataset(spark, data_dir)
    warehouse = get_warehouse(spark, output)
    alerts.stream_card_bursts(
        dataset.stream("transactions"), warehouse
    ).awaitTermination()
    return warehouse.read(alerts.BURSTS_TABLE)


def stream_daily_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the daily summary, updating past days when late rows arrive."""
    dataset = Dataset(spark, data_dir)
    warehouse = get_warehouse(spark, output)
    totals.stream_daily_summary(
        dataset.stream("transactions"), warehouse
    ).awaitTermination()
    return cast_decimals_to_double(warehouse.read(totals.DAILY_TABLE))


def stream_user_standing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each user's VIP and inactivity status, including users with no new transactions."""
    dataset = Dataset(spark, data_dir)
    warehouse = get_warehouse(spark, output)
    totals.stream_user_totals(
        dataset.cards, dataset.stream("transactions"), warehouse
    ).awaitTermination()
    return cast_decimals_to_double(totals.get_user_status(dataset.users, warehouse))


def stream_failure_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Block a user when a fifth failed transaction arrives, recording that failure's event time."""
    dataset = Dataset(spark, data_dir)
    warehouse = get_warehouse(spark, output)
    transaction_stream = dataset.stream("transactions")
    failures.stream_failure_blocks(
        dataset.users, dataset.cards, transaction_stream, warehouse
    ).awaitTermination()
    return warehouse.read(failures.BLOCKS_TABLE)


def stream_unlogged_failures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join transactions to logs and return failures with no matching log entry within an hour."""
    dataset = Dataset(spark, data_dir)
    warehouse = get_warehouse(spark, output)
    transaction_stream = dataset.stream("transactions")
    log_stream = dataset.stream("logs")
    failures.stream_unlogged_failures(
        transaction_stream, log_stream, warehouse
    ).awaitTermination()
    return warehouse.read(failures.UNLOGGED_TABLE)
