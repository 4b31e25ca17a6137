"""End-to-end batch pipeline: load and audit every source, then rebuild the rule tables."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerlens.errors import MissingTableError
from ledgerlens.functions.columns import conform_to_schema, union_all
from ledgerlens.operators.rules import RULE_INPUTS, rule_tables
from ledgerlens.operators.views import VIEW_INPUTS, register_views
from ledgerlens.plans.audit import AUDIT_TABLE, export_run_log
from ledgerlens.plans.ingest import ingest_leniently, ingest_manifest, get_loaded_tables
from ledgerlens.policy import DEFAULT_POLICY, Policy
from ledgerlens.runtime.threads import map_concurrently
from ledgerlens.sources.database import Database
from ledgerlens.sources.delivery import Delivery, FolderDelivery
from ledgerlens.sources.warehouse import Warehouse

_RULE_ROW_SCHEMA = """
    table_name string, transaction_id bigint, card_id bigint, user_id bigint, reason string,
    event_at timestamp_ntz"""
_RULE_COLUMN_RENAMES = {
    "from_card_id": "card_id",
    "created_at": "event_at",
    "assigned_at": "event_at",
    "blocked_at": "event_at",
}


@dataclass(frozen=True)
class RefreshResult:
    """The result of a refresh run.

    Attributes:
        warehouse: the warehouse containing the output tables.
        audit: the run's audit rows.
        stale: the tables that the run could not load, and the rule tables derived from them.
    """

    warehouse: Warehouse
    audit: DataFrame
    stale: frozenset[str]


def refresh_from_folder(
    spark: SparkSession,
    manifest_path: str,
    source_folder: str,
    output: str,
    run_at: datetime,
    *,
    policy: Policy = DEFAULT_POLICY,
    lenient: bool = False,
    database: Database | None = None,
    namespace: str | None = None,
) -> RefreshResult:
    """Run ``refresh`` on a JSON manifest and a folder of CSV files, writing under ``output``."""
    delivery = FolderDelivery(spark, manifest_path, source_folder)
    return refresh(
        delivery, Warehouse(spark, output, database, namespace), run_at, policy, lenient
    )


def refresh(
    delivery: Delivery,
    warehouse: Warehouse,
    run_at: datetime,
    policy: Policy = DEFAULT_POLICY,
    lenient: bool = False,
) -> RefreshResult:
    """Load the delivery, overwrite the run log and rebuild the three rule tables.

    The rules read the stored tables, so a failed source falls back to its last successful load.
    Raises ``MissingTableError`` if a required table has never been loaded. The audit history is
    also published to the warehouse's database and catalog namespace, if configured, and the six
    views are registered in the namespace.
    """
    spark = delivery.spark
    audit_df = (ingest_leniently if lenient else ingest_manifest)(
        delivery, warehouse, run_at
    )
    export_run_log(audit_df, warehouse.exports)
    if warehouse.database or warehouse.namespace:
        audit_history_df = warehouse.read(AUDIT_TABLE)
        warehouse.publish(
            AUDIT_TABLE, audit_history_df, progress=warehouse.progress(AUDIT_TABLE)
        )

    missing_tables = [table for table in VIEW_INPUTS if not warehouse.exists(table)]
    if missing_tables:
        raise MissingTableError(
            f"The rule tables need {', '.join(missing_tables)}, which no run has loaded into "
            f"{warehouse.root}. The audit table says why."
        )
    input_dfs = {table: warehouse.read(table) for table in VIEW_INPUTS}
    rule_dfs = rule_tables(**input_dfs, as_of=run_at, policy=policy)
    map_concurrently(
        spark, lambda name: warehouse.publish(name, rule_dfs[name]), rule_dfs
    )
    if warehouse.namespace:
        register_views(spark, policy=policy, namespace=warehouse.namespace)
    return RefreshResult(warehouse, audit_df, _find_stale_tables(delivery, audit_df))


def union_rule_tables(warehouse: Warehouse) -> DataFrame:
    """Union the three stored rule tables, tagging each row with its ``table_name``."""

    def read_rule_table(table: str) -> DataFrame:
        df = warehouse.read(table).withColumnsRenamed(_RULE_COLUMN_RENAMES)
        return conform_to_schema(
            df.withColumn("table_name", lit(table)), _RULE_ROW_SCHEMA
        )

    return union_all(map(read_rule_table, RULE_INPUTS))


def _find_stale_tables(delivery: Delivery, audit_df: DataFrame) -> frozenset[str]:
    expected = {*VIEW_INPUTS, *(source.table for source in delivery.sources)}
    stale = expected - get_loaded_tables(delivery, audit_df)
    return frozenset(
        stale | {rule for rule, inputs in RULE_INPUTS.items() if stale & set(inputs)}
    )
