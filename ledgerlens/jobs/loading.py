"""Ingestion jobs for the raw delivery: single tables, the whole manifest, and the full refresh."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas
from ledgerlens.functions.columns import (
    conform_to_schema,
    cast_decimals_to_double,
    create_small_dataframe,
)
from ledgerlens.jobs.defaults import resolve_run_time, get_warehouse
from ledgerlens.plans import audit, ingest
from ledgerlens.plans.refresh import refresh, union_rule_tables
from ledgerlens.sources.dataset import Dataset
from ledgerlens.sources.delivery import open_delivery
from ledgerlens.sources.warehouse import Warehouse


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Load and audit every source, rebuild the three rule tables and return their union.

    ``plans.refresh.refresh_from_folder`` does the same for a JSON manifest and a folder of files.
    """
    warehouse = get_warehouse(spark, output)
    _import_history(Dataset(spark, data_dir), warehouse)
    refresh(open_delivery(spark, data_dir), warehouse, resolve_run_time(output, run_at))
    return union_rule_tables(warehouse)


def ingest_manifest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Load every source in the manifest, continuing on failure, and return the run's audit rows."""
    delivery = open_delivery(spark, data_dir)
    audit_rows = ingest.ingest_manifest(
        delivery, get_warehouse(spark, output), resolve_run_time(output, run_at)
    )
    return audit_rows.selectExpr("entry_key", "* EXCEPT (entry_key, retrieve_id)")


def append_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_times: Sequence[datetime] = (),
) -> DataFrame:
    """Load the delivery once per run time, and return the updated audit history.

    Without ``run_times``, a persistent ``output`` gets one run at the current time, and a temporary
    warehouse gets two runs a day apart.
    """
    delivery = open_delivery(spark, data_dir)
    warehouse = get_warehouse(spark, output)
    _import_history(Dataset(spark, data_dir), warehouse)
    first_run_at = resolve_run_time(output, None)
    for run_at in run_times or (
        [first_run_at] if output else [first_run_at, first_run_at + timedelta(days=1)]
    ):
        ingest.ingest_manifest(delivery, warehouse, run_at)
    return warehouse.read(audit.AUDIT_TABLE).drop("entry_key")


def quarantine_malformed_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Load every source leniently, and return the records quarantined for a wrong field count."""
    warehouse = get_warehouse(spark, output)
    ingest.ingest_leniently(
        open_delivery(spark, data_dir), warehouse, resolve_run_time(output, run_at)
    )
    return warehouse.read(ingest.MALFORMED_TABLE)


def load_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the users file. Names and phone numbers are kept as strings, exactly as delivered."""
    return _load_table(spark, data_dir, output, "users")


def load_cards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    undecoded: str = "12-99",
) -> DataFrame:
    """Load the cards file, including the ``undecoded`` column that the manifest does not map."""
    return _load_table(spark, data_dir, output, "cards", "undecoded string", undecoded)


def load_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the transactions file. Invalid amounts become 0; invalid keys and timestamps, null."""
    return _load_table(spark, data_dir, output, "transactions")


def load_logs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    undecoded: str = "14-03",
) -> DataFrame:
    """Load the logs file, assigning row numbers and including the ``undecoded`` column."""
    return _load_table(spark, data_dir, output, "logs", "undecoded string", undecoded)


def load_scheduled_payments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the scheduled payments file. ``updated_by`` is inferred as a timestamp from its name."""
    return _load_table(
        spark, data_dir, output, "scheduled_payments", "updated_by timestamp_ntz"
    )


def load_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the reports file. Unparseable counts and totals become 0."""
    return _load_table(spark, data_dir, output, "reports")


def _import_history(dataset: Dataset, warehouse: Warehouse) -> None:
    if dataset.has_file("load_audit"):
        audit.import_history(warehouse, dataset.read("load_audit"))


def _load_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    table: str,
    extra_column: str | None = None,
    undecoded: str | None = None,
) -> DataFrame:
    """Overwrite one table and its export, and return the loaded rows (none if the source fails)."""
    schema = ", ".join(filter(None, [schemas.BANK_TABLES[table], extra_column]))
    delivery = open_delivery(spark, data_dir)
    warehouse = get_warehouse(spark, output)
    source = delivery.source_of(table)
    if source is None or ingest.load_source(delivery, source, warehouse).error:
        return cast_decimals_to_double(create_small_dataframe(spark, [], schema))
    df = warehouse.read(table)
    if undecoded:
        df = df.withColumnRenamed(undecoded, "undecoded")
    return cast_decimals_to_double(conform_to_schema(df, schema))
