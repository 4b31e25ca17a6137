"""Load source files into a table store and register the six analytics views over its tables."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerlens.functions.columns import conform_to_schema, union_all
from ledgerlens.operators.views import VIEW_INPUTS, register_views
from ledgerlens.plans.refresh import refresh_from_folder
from ledgerlens.policy import DEFAULT_POLICY, Policy
from ledgerlens.schemas import BANK_TABLES
from ledgerlens.sources.store import TableStore

_VIEW_ROW_SCHEMA = """
    view_name string, subject_id bigint, event_at timestamp_ntz, item_count bigint, amount double,
    reason string"""
# Maps each column of the common schema to its source columns in the views.
_VIEW_SOURCE_COLUMNS = {
    "subject_id": ("transaction_id", "user_id"),
    "event_at": ("created_at", "last_transaction_date", "transaction_date"),
    "item_count": ("total_transactions", "failed_txns", "total_cards"),
    "amount": ("total_amount",),
    "reason": ("fraud_reason", "vip_reason", "block_reason"),
}


def refresh_and_register_views(
    spark: SparkSession,
    manifest_path: str,
    source_folder: str,
    output: str,
    run_at: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> list[str]:
    """Refresh the store in ``output``, register its views as of ``run_at``, and return their names."""
    result = refresh_from_folder(
        spark, manifest_path, source_folder, output, run_at, policy=policy
    )
    return open_views(result.warehouse, run_at, policy)


def open_views(
    store: TableStore, as_of: datetime | None = None, policy: Policy = DEFAULT_POLICY
) -> list[str]:
    """Register the six views over the current tables in the store's session and return their names.

    Only the store is required, so this works in any session. Call it again after each new load.
    """
    temp_views = {table: f"stored_{table}" for table in VIEW_INPUTS}
    for table, view_name in temp_views.items():
        conform_to_schema(
            store.read(table), BANK_TABLES[table]
        ).createOrReplaceTempView(view_name)
    return register_views(store.spark, temp_views, as_of, policy)


def union_views(spark: SparkSession, views: Iterable[str]) -> DataFrame:
    """Union the given analytics views under a common schema, labelled by ``view_name``."""
    renames = {
        source: name
        for name, sources in _VIEW_SOURCE_COLUMNS.items()
        for source in sources
    }

    def normalize_view(view: str) -> DataFrame:
        df = spark.table(view).withColumnsRenamed(renames)
        return conform_to_schema(
            df.withColumn("view_name", lit(view)), _VIEW_ROW_SCHEMA
        )

    return union_all(map(normalize_view, views))
