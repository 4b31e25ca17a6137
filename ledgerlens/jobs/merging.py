"""Merge the delivery into warehouse tables, initialised from the bank's tables on the first run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.columns import cast_decimals_to_double
from ledgerlens.jobs.defaults import AS_OF, RUN_AT, get_warehouse
from ledgerlens.plans import merges
from ledgerlens.sources.dataset import Dataset
from ledgerlens.sources.delivery import open_delivery


def upsert_transactions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Insert new transactions, apply newer versions and ignore stale ones."""
    warehouse = get_warehouse(spark, output)
    merges.init_transactions(warehouse, Dataset(spark, data_dir).transactions)
    merged = merges.upsert_transactions(
        open_delivery(spark, data_dir), warehouse, run_at
    )
    return cast_decimals_to_double(merged)


def card_change_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Keep SCD Type 2 history of card owners, limits and block flags, which a reload would lose."""
    warehouse = get_warehouse(spark, output)
    merges.init_card_history(warehouse, Dataset(spark, data_dir).cards, as_of)
    history = merges.merge_card_history(
        open_delivery(spark, data_dir), warehouse, run_at
    )
    return cast_decimals_to_double(history)


def merge_vip_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Grant and revoke VIP status, preserving the time at which each user first became a VIP."""
    warehouse = get_warehouse(spark, output)
    merges.init_vip_register(warehouse, Dataset(spark, data_dir).users, as_of)
    return merges.merge_vip_users(open_delivery(spark, data_dir), warehouse, run_at)
