"""Status reports for loads and refreshes, with counts computed from the stored tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgerlens.constraints import BANK_CONSTRAINTS
from ledgerlens.functions.columns import create_small_dataframe, sql_text, union_all
from ledgerlens.operators.rules import RULE_INPUTS
from ledgerlens.operators.views import VIEW_INPUTS
from ledgerlens.plans.audit import read_run_audit
from ledgerlens.plans.refresh import RefreshResult
from ledgerlens.sources.manifest import Source
from ledgerlens.sources.store import TableStore

_TABLE_COUNTS_SCHEMA = "table_name string, row_count bigint, distinct_keys bigint"


def get_load_status(
    sources: Sequence[Source], store: TableStore, run_at: datetime
) -> DataFrame:
    """Return each source's ``audit_rows`` and ``errors`` for a run, plus its table's counts.

    A source with no audit row is still pending. The row and distinct id counts are null if the
    table does not exist.
    """
    sources_df = create_small_dataframe(
        store.spark,
        [(s.key, s.table) for s in sources],
        "entry_key string, table_name string",
    )
    audit_summary_df = (
        read_run_audit(store, run_at)
        .groupBy("entry_key")
        .agg(count("*").alias("audit_rows"), F.max("errors").alias("errors"))
    )
    counts_df = _count_rows_and_keys(
        store, {source.table: "id" for source in sources if store.exists(source.table)}
    )
    return (
        sources_df.join(audit_summary_df, "entry_key", "left")
        .join(counts_df, "table_name", "left")
        .selectExpr(
            *sources_df.columns,
            "zeroifnull(audit_rows) AS audit_rows",
            "errors",
            "row_count AS stored_rows",
            "distinct_keys AS distinct_ids",
        )
    )


def get_refresh_status(result: RefreshResult) -> DataFrame:
    """Return the ``stale`` flag, row count and distinct key count of each rule table and input."""
    key_by_table = {
        table: BANK_CONSTRAINTS.primary_keys[table]
        for table in (*VIEW_INPUTS, *RULE_INPUTS)
    }
    is_stale = col("table_name").isin(sorted(result.stale)).alias("stale")
    return _count_rows_and_keys(result.warehouse, key_by_table).select(
        "table_name", is_stale, "row_count", "distinct_keys"
    )


def _count_rows_and_keys(store: TableStore, key_by_table: dict[str, str]) -> DataFrame:
    count_dfs = [
        store.read(table).selectExpr(
            f"{sql_text(table)} AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {key}) AS distinct_keys",
        )
        for table, key in key_by_table.items()
    ]
    return union_all(
        [create_small_dataframe(store.spark, [], _TABLE_COUNTS_SCHEMA), *count_dfs]
    )
