"""Incremental merges that update stored tables without a full reload.

Each merge is idempotent and commits atomically, so an interrupted merge leaves the previous table
version readable. A failed source changes nothing.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from ledgerlens import schemas
from ledgerlens.functions.columns import conform_to_schema
from ledgerlens.functions.times import timestamp_sql
from ledgerlens.operators import changes
from ledgerlens.operators.cleaning import RECORD_NO, RECORD_TEXT
from ledgerlens.operators.views import daily_summary
from ledgerlens.plans.ingest import stage_table
from ledgerlens.policy import DEFAULT_POLICY, Policy
from ledgerlens.runtime.scratch import Scratch
from ledgerlens.sources.delivery import Delivery
from ledgerlens.sources.store import TableStore, id_range_bucket_sql

TRANSACTIONS_TABLE = "transactions"
UNIDENTIFIED_TABLE = "transactions_without_id"
CARD_HISTORY_TABLE = "card_history"
VIP_REGISTER_TABLE = "vip_register"
DAILY_SUMMARY_TABLE = "daily_summary"


def init_transactions(store: TableStore, transactions: DataFrame) -> None:
    """Create the table if missing, bucketed by id range so a merge rewrites only a few buckets."""
    if not store.exists(TRANSACTIONS_TABLE):
        store.replace(
            TRANSACTIONS_TABLE, transactions, bucket_by=id_range_bucket_sql("id")
        )


def upsert_transactions(
    delivery: Delivery, store: TableStore, run_at: datetime
) -> DataFrame:
    """Upsert delivered transactions: insert new ids, apply newer versions and ignore stale ones.

    Records without a valid id go to ``UNIDENTIFIED_TABLE``. Changed rows are tagged with
    ``change`` and ``changed_at``. Returns the table with each row's ``outcome`` in this run.
    """
    run_at_sql = timestamp_sql(run_at)
    with Scratch(store.spark, "upsert") as scratch:
        staged_df = stage_table(delivery, TRANSACTIONS_TABLE, scratch)
        if staged_df is not None:
            null_id_df = staged_df.filter("id IS NULL").selectExpr(
                f"{RECORD_NO} AS record_no", f"{RECORD_TEXT} AS record_text"
            )
            _append_idempotent(store, UNIDENTIFIED_TABLE, null_id_df, run_at)
            target_df = store.read(TRANSACTIONS_TABLE, near=staged_df)
            changes_df = changes.detect_transaction_changes(
                target_df, staged_df.drop(RECORD_TEXT), RECORD_NO
            )
            upserts_df, metrics = scratch.measure(
                changes_df.selectExpr("*", f"{run_at_sql} AS changed_at"),
                rows=count("*"),
            )
            if metrics["rows"]:
                store.upsert(TRANSACTIONS_TABLE, upserts_df, ["id"])

    change_columns_ddl = "change string, changed_at timestamp_ntz"
    result_df = conform_to_schema(
        store.read(TRANSACTIONS_TABLE), f"{schemas.TRANSACTIONS}, {change_columns_ddl}"
    )
    outcome = expr(f"if(changed_at = {run_at_sql}, change, 'kept')")
    return result_df.withColumn("outcome", outcome).drop("change", "changed_at")


def _append_idempotent(
    store: TableStore, table: str, df: DataFrame, run_at: datetime
) -> None:
    applied_runs = store.progress(table).get("runs", [])
    if run_at.isoformat() not in applied_runs:
        timestamped_df = df.selectExpr("*", f"{timestamp_sql(run_at)} AS run_at")
        store.append(
            table,
            timestamped_df,
            progress={"runs": [*applied_runs, run_at.isoformat()]},
        )


def init_card_history(store: TableStore, cards: DataFrame, as_of: datetime) -> None:
    """Create the SCD Type 2 card history, if missing, from each card's state at ``as_of``."""
    if not store.exists(CARD_HISTORY_TABLE):
        history_df = changes.init_scd2_history(
            changes.get_card_states(cards), "card_id", as_of
        )
        store.replace(CARD_HISTORY_TABLE, history_df)


def merge_card_history(
    delivery: Delivery, store: TableStore, run_at: datetime
) -> DataFrame:
    """Merge owner, limit and block flag changes from the cards snapshot into the SCD2 history."""
    with Scratch(store.spark, "card-history") as scratch:
        cards = stage_table(delivery, "cards", scratch)
        if cards is not None:
            history_df = store.read(CARD_HISTORY_TABLE)
            snapshot_df = changes.get_card_states(cards, [RECORD_NO])
            merged_df = changes.merge_scd2_snapshot(
                history_df, snapshot_df, "card_id", run_at
            )
            store.replace(CARD_HISTORY_TABLE, merged_df)
    return store.read(CARD_HISTORY_TABLE)


def init_vip_register(
    store: TableStore,
    users: DataFrame,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Create the VIP register, if missing, from the users who qualify at ``as_of``."""
    if not store.exists(VIP_REGISTER_TABLE):
        store.replace(
            VIP_REGISTER_TABLE,
            changes.build_initial_vip_register(
                changes.get_vip_user_ids(users, policy), as_of
            ),
        )


def merge_vip_users(
    delivery: Delivery,
    store: TableStore,
    run_at: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Grant and revoke VIP status based on the delivered users snapshot."""
    with Scratch(store.spark, "vip-register") as scratch:
        users = stage_table(delivery, "users", scratch)
        if users is not None:
            register_df = store.read(VIP_REGISTER_TABLE)
            qualified_df = changes.get_vip_user_ids(users, policy)
            store.replace(
                VIP_REGISTER_TABLE,
                changes.merge_vips(register_df, qualified_df, run_at),
            )
    return store.read(VIP_REGISTER_TABLE)


def add_to_daily_summary(
    store: TableStore,
    batch_no: int,
    transactions: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Merge a batch into the stored daily summary, skipping batch numbers already applied.

    All metrics are additive, so late-arriving rows update past days without rereading earlier
    batches. The batch number is committed atomically with the metrics.
    """
    applied_batches = store.progress(DAILY_SUMMARY_TABLE).get("batches", [])
    if batch_no not in applied_batches:
        batch_summary_df = daily_summary(transactions, policy).withColumn(
            "last_batch", lit(batch_no)
        )
        store.create(DAILY_SUMMARY_TABLE, batch_summary_df.schema)
        metric_cols = batch_summary_df.drop("transaction_date", "last_batch").columns
        merged_df = (
            store.read(DAILY_SUMMARY_TABLE)
            .unionByName(batch_summary_df)
            .groupBy("transaction_date")
            .agg(
                *(F.sum(c).alias(c) for c in metric_cols),
                F.max("last_batch").alias("last_batch"),
            )
        )
        store.replace(
            DAILY_SUMMARY_TABLE,
            merged_df,
            progress={"batches": [*applied_batches, batch_no]},
        )
    return store.read(DAILY_SUMMARY_TABLE)
