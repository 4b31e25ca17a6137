"""Load auditing: a history table with one row per source and run, and a CSV log of the latest run."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import conform_to_schema, create_small_dataframe
from ledgerlens.functions.times import timestamp_sql
from ledgerlens.schemas import AUDIT_TABLE, LOAD_AUDIT
from ledgerlens.sources.csv_export import read_csv_export, write_csv
from ledgerlens.sources.manifest import Source
from ledgerlens.sources.store import TableStore

AUDIT_SCHEMA = f"{LOAD_AUDIT}, entry_key string"
MAX_NOTE_LENGTH = 1000

RUN_LOG = "run_log"


@dataclass(frozen=True)
class LoadResult:
    """Result of loading a source: counts of rows read and stored, or an error message."""

    source: Source
    total_rows: int = 0
    processed_rows: int = 0
    error: str | None = None


def import_history(store: TableStore, history: DataFrame) -> None:
    """Initialize the audit table from a legacy system's history, unless the table already exists."""
    if not store.exists(AUDIT_TABLE):
        store.replace(AUDIT_TABLE, conform_to_schema(history, AUDIT_SCHEMA))


def append_audit(
    store: TableStore,
    results: Sequence[LoadResult],
    run_at: datetime,
    progress: dict | None = None,
) -> None:
    """Append one row per result, continuing ``retrieve_id`` from its maximum without gaps."""
    last_id = store.progress(AUDIT_TABLE).get("last_id")
    if last_id is None:
        store.create(AUDIT_TABLE, AUDIT_SCHEMA)
        last_id = store.read(AUDIT_TABLE).agg(F.max("retrieve_id")).first()[0] or 0
    rows = [
        (
            retrieve_id,
            result.source.file,
            run_at,
            result.total_rows,
            result.processed_rows,
            int(result.error is not None),
            "loaded" if result.error is None else result.error[:MAX_NOTE_LENGTH],
            result.source.key,
        )
        for retrieve_id, result in enumerate(results, start=last_id + 1)
    ]
    store.append(
        AUDIT_TABLE,
        create_small_dataframe(store.spark, rows, AUDIT_SCHEMA).coalesce(1),
        progress={"last_id": last_id + len(rows)} | (progress or {}),
    )


def read_run_audit(store: TableStore, run_at: datetime) -> DataFrame:
    """Return the audit rows written so far by the run at ``run_at``."""
    store.create(AUDIT_TABLE, AUDIT_SCHEMA)
    run_filter = f"retrieved_at = {timestamp_sql(run_at)} AND entry_key IS NOT NULL"
    return store.read(AUDIT_TABLE).filter(run_filter)


def export_run_log(run_audit: DataFrame, location: str) -> DataFrame:
    """Overwrite the CSV log under ``location`` with one run's audit rows, then read it back.

    The log is meant to be human-readable: a single file in load order, with timestamps truncated
    to seconds and the same generic note for every failure.
    """
    log_df = (
        run_audit.coalesce(1)
        .sortWithinPartitions("retrieve_id")
        .selectExpr(
            "source_file",
            "left(cast(retrieved_at AS string), 19) AS retrieved_at",
            "total_rows",
            "processed_rows",
            "errors",
            "if(errors = 0, 'loaded', 'error download') AS notes",
        )
    )
    write_csv(log_df, location, RUN_LOG)
    return read_csv_export(log_df.sparkSession, location, RUN_LOG, log_df.schema)
