"""Ingest the sources of a delivery into cleaned tables and audit each load."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from itertools import takewhile

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, isnull, when

from ledgerlens.errors import ChangedDeliveryError, SourceError
from ledgerlens.functions.columns import conform_to_schema
from ledgerlens.functions.records import cell_count
from ledgerlens.operators.cleaning import (
    CELL_COUNT,
    PROVENANCE_COLUMNS,
    RECORD_NO,
    RECORD_TEXT,
    clean_source,
    clean_table,
    parse_records,
)
from ledgerlens.operators.delivery_shape import malformed_records
from ledgerlens.plans.audit import (
    AUDIT_TABLE,
    RUN_LOG,
    LoadResult,
    append_audit,
    read_run_audit,
)
from ledgerlens.runtime.scratch import Scratch
from ledgerlens.runtime.threads import MAX_CONCURRENT_JOBS, in_session
from ledgerlens.schemas import BANK_TABLES
from ledgerlens.sources.delivery import Delivery
from ledgerlens.sources.manifest import Source
from ledgerlens.sources.warehouse import Warehouse

MALFORMED_TABLE = "malformed_records"

Loader = Callable[[Delivery, Source, Warehouse], LoadResult]


def load_source(delivery: Delivery, source: Source, warehouse: Warehouse) -> LoadResult:
    """Clean a source and overwrite its target table.

    A missing file or a record with too many fields fails the load and leaves the existing table
    unchanged. Records are validated and counted during the write, so they are parsed only once.
    """
    observation = Observation()

    def validate_field_counts() -> None:
        if observation.get["too_long"]:
            raise SourceError(
                f"too many cells in {observation.get['too_long']} record(s)"
            )

    try:
        header = delivery.header(source)
        cleaned_df = clean_source(delivery, source).observe(
            observation,
            count("*").alias("rows"),
            count_if(col(CELL_COUNT) > len(header)).alias("too_long"),
        )
        warehouse.publish(
            source.table, cleaned_df.drop(*PROVENANCE_COLUMNS), validate_field_counts
        )
    except SourceError as error:
        return LoadResult(source, error=str(error))
    return LoadResult(source, observation.get["rows"], observation.get["rows"])


def stage_table(delivery: Delivery, table: str, scratch: Scratch) -> DataFrame | None:
    """Clean a delivered bank table and stage it in scratch storage for a merge.

    All rows retain ``RECORD_NO``; only rows without a valid id retain ``RECORD_TEXT``. Returns
    ``None`` if ``load_source`` would fail, so a failure is never mistaken for an empty snapshot.
    """
    for source in delivery.delivered(table):
        text_if_null_id = when(isnull("id"), col(RECORD_TEXT))
        staged_df, metrics = scratch.measure(
            clean_source(delivery, source).withColumn(RECORD_TEXT, text_if_null_id),
            too_long=count_if(col(CELL_COUNT) > len(delivery.header(source))),
        )
        if not metrics["too_long"]:
            return conform_to_schema(
                staged_df,
                f"{BANK_TABLES[table]}, {RECORD_NO} long, {RECORD_TEXT} string",
            )
    return None


def ingest_manifest(
    delivery: Delivery,
    warehouse: Warehouse,
    run_at: datetime,
    load: Loader = load_source,
) -> DataFrame:
    """Load every source in the manifest and return the run's audit rows.

    Sources load concurrently and are audited in manifest order. A source error is recorded in the
    audit and does not block other sources, but a write failure aborts the run. ``run_at``
    identifies the run: rerunning with the same timestamp loads only sources with no audit row yet.
    If the files have changed in the meantime, the rerun raises ``ChangedDeliveryError`` instead.
    """
    reserved_tables = {AUDIT_TABLE, RUN_LOG, MALFORMED_TABLE} & {
        s.table for s in delivery.sources
    }
    if reserved_tables:
        raise ValueError(
            f"The manifest would replace the load's own {', '.join(sorted(reserved_tables))}"
        )
    audited_keys, progress = _get_resume_state(delivery, warehouse, run_at)

    def load_after(dependency: Future | None, source: Source) -> LoadResult:
        if dependency:
            dependency.result()
        return load(delivery, source, warehouse)

    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        futures: list[Future] = []
        last_future_by_table: dict[str, Future] = {}
        for source in delivery.sources:
            if source.key not in audited_keys:
                task = in_session(delivery.spark, load_after)
                futures.append(
                    pool.submit(task, last_future_by_table.get(source.table), source)
                )
                last_future_by_table[source.table] = futures[-1]
        _audit_in_order(futures, warehouse, run_at, progress)
    finally:
        pool.shutdown(cancel_futures=True)
    return read_run_audit(warehouse, run_at)


def get_loaded_tables(delivery: Delivery, audit_df: DataFrame) -> set[str]:
    """Return the tables whose last manifest source loaded successfully in a run."""
    loaded_keys = {row.entry_key for row in audit_df.filter("errors = 0").collect()}
    last_key_by_table = {source.table: source.key for source in delivery.sources}
    return {table for table, key in last_key_by_table.items() if key in loaded_keys}


def _get_resume_state(
    delivery: Delivery, warehouse: Warehouse, run_at: datetime
) -> tuple[set[str], dict]:
    """Return the source keys this run has audited and the progress metadata for new audit rows."""
    audited_keys = {
        row.entry_key for row in read_run_audit(warehouse, run_at).collect()
    }
    fingerprint = delivery.stamp()
    if (
        audited_keys
        and warehouse.progress(AUDIT_TABLE).get("delivery", fingerprint) != fingerprint
    ):
        raise ChangedDeliveryError(
            f"There has been a run at {run_at}, and these are not the files last loaded. "
            "Load them with a new run time."
        )
    return audited_keys, {"delivery": fingerprint}


def _audit_in_order(
    futures: list[Future], warehouse: Warehouse, run_at: datetime, progress: dict
) -> None:
    """Append audit rows in submission order as loads complete, batching them where possible."""
    while futures:
        futures[0].result()
        completed = list(
            takewhile(lambda future: future.done() and not future.exception(), futures)
        )
        append_audit(
            warehouse, [future.result() for future in completed], run_at, progress
        )
        futures = futures[len(completed) :]


def ingest_leniently(
    delivery: Delivery, warehouse: Warehouse, run_at: datetime
) -> DataFrame:
    """Like ``ingest_manifest``, but quarantine records that have too few or too many cells.

    They go to ``MALFORMED_TABLE``, and the audit counts them as read but not stored.
    """
    audited_keys, _ = _get_resume_state(delivery, warehouse, run_at)
    if not audited_keys or not warehouse.exists(MALFORMED_TABLE):
        warehouse.replace(MALFORMED_TABLE, malformed_records(delivery))
    quarantine_counts = dict(
        warehouse.read(MALFORMED_TABLE).groupBy("entry_key").count().collect()
    )

    def load_valid_records(
        delivery: Delivery, source: Source, warehouse: Warehouse
    ) -> LoadResult:
        try:
            header = delivery.header(source)
        except SourceError as error:
            return LoadResult(source, error=str(error))
        valid_df = delivery.records(source).filter(
            cell_count(col("record_text")) == len(header)
        )
        cleaned_df = clean_table(parse_records(valid_df, header), source).drop(
            *PROVENANCE_COLUMNS
        )
        observation = Observation()
        warehouse.publish(
            source.table, cleaned_df.observe(observation, count("*").alias("rows"))
        )
        stored_count = observation.get["rows"]
        return LoadResult(
            source, stored_count + quarantine_counts.get(source.key, 0), stored_count
        )

    return ingest_manifest(delivery, warehouse, run_at, load_valid_records)
