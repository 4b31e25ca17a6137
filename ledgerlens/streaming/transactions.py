"""Ingest raw transaction records and maintain the latest version of each transaction."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ledgerlens import schemas
from ledgerlens.functions.columns import conform_to_schema, is_true
from ledgerlens.functions.records import cell_count
from ledgerlens.functions.signals import has_status
from ledgerlens.operators import cleaning
from ledgerlens.operators.changes import top_row_per_key
from ledgerlens.plans.audit import AUDIT_TABLE, LoadResult, append_audit
from ledgerlens.sources.manifest import Source
from ledgerlens.sources.store import TableStore, id_range_bucket_sql
from ledgerlens.streaming.runner import MicroBatchWriter, start_stream

LOADED_TABLE = "transactions"
LOADED_SCHEMA = f"record_no bigint, {schemas.TRANSACTIONS}"
OVERLONG_TABLE = "overlong_records"
LATEST_TABLE = "latest_transactions"
WITHOUT_ID_TABLE = "rows_without_id"


def stream_load_transactions(
    records: DataFrame,
    source: Source,
    header: list[str],
    store: TableStore,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Clean the source's raw records as they arrive and append them to ``LOADED_TABLE``.

    Records with too many fields are quarantined in ``OVERLONG_TABLE`` without failing the stream.
    Each batch writes an audit row with the number of rows read and loaded.
    """
    store.create(LOADED_TABLE, LOADED_SCHEMA)
    has_extra_fields = cell_count(col("record_text")) > len(header)

    def load_batch(batch_df: DataFrame, writer: MicroBatchWriter) -> None:
        parsed_df = cleaning.normalize_column_names(
            cleaning.parse_records(batch_df.filter(~has_extra_fields), header), source
        )
        typed_df = cleaning.coerce_values(cleaning.coerce_keys(parsed_df), source)
        cleaned_df = typed_df.withColumn("record_no", col(cleaning.RECORD_NO))
        writer.append(LOADED_TABLE, conform_to_schema(cleaned_df, LOADED_SCHEMA))
        writer.append(OVERLONG_TABLE, batch_df.filter(has_extra_fields))
        if writer.is_new_to(AUDIT_TABLE):
            loaded_count = store.last_written(LOADED_TABLE).count()
            quarantined_count = store.last_written(OVERLONG_TABLE).count()
            result = LoadResult(source, loaded_count + quarantined_count, loaded_count)
            append_audit(store, [result], datetime.now(), writer.progress)

    source_df = records.filter(col("file_name") == source.file)
    return start_stream(
        "load_transactions", source_df, store, load_batch, trigger_interval
    )


def current_versions(transactions: DataFrame) -> DataFrame:
    """Return the last received row per ID. Ties prefer non-pending rows, then larger values."""
    tiebreaker_columns = transactions.drop("id", "received_at").columns
    order_by = ["received_at", ~is_true(has_status("pending")), *tiebreaker_columns]
    return top_row_per_key(transactions, "id", order_by)


def stream_latest_transactions(
    transactions: DataFrame,
    store: TableStore,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Upsert the latest row per ID into ``LATEST_TABLE``; route null IDs to ``WITHOUT_ID_TABLE``."""
    store.create(LATEST_TABLE, transactions.schema, id_range_bucket_sql("id"))

    def upsert_batch(batch_df: DataFrame, writer: MicroBatchWriter) -> None:
        writer.append(WITHOUT_ID_TABLE, batch_df.filter("id IS NULL"))
        writer.fold(
            LATEST_TABLE, batch_df.filter("id IS NOT NULL"), "id", current_versions
        )

    return start_stream(
        "latest_transactions", transactions, store, upsert_batch, trigger_interval
    )
