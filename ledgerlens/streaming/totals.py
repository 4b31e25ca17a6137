"""Maintain running totals per day and per user, and derive user status from them."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.columns import without_nulls
from ledgerlens.functions.signals import vip_reason_sql
from ledgerlens.functions.times import timestamp_sql
from ledgerlens.operators.joins import skew_aware_join
from ledgerlens.operators.views import daily_summary
from ledgerlens.policy import DEFAULT_POLICY, Policy
from ledgerlens.sources.store import TableStore, id_range_bucket_sql
from ledgerlens.streaming.runner import MicroBatchWriter, start_stream

DAILY_TABLE = "live_daily_summary"
USER_TOTALS_TABLE = "user_totals"
_USER_TOTALS_SCHEMA = "user_id bigint, sent_count bigint, sent_amount decimal(38,2), last_sent_at timestamp_ntz"


def stream_daily_summary(
    transactions: DataFrame,
    store: TableStore,
    trigger_interval: timedelta | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Maintain the daily summary in ``DAILY_TABLE``. The state store holds one row per day."""
    summary_df = daily_summary(transactions, policy)
    store.create(DAILY_TABLE, summary_df.schema)

    def upsert_batch(batch_df: DataFrame, writer: MicroBatchWriter) -> None:
        # Always evaluate the batch, and only once: evaluation commits it to Spark's state store.
        writer.upsert(DAILY_TABLE, writer.scratch.keep(batch_df), ["transaction_date"])

    return start_stream(
        "daily_summary",
        summary_df,
        store,
        upsert_batch,
        trigger_interval,
        output_mode="update",
    )


def stream_user_totals(
    cards: DataFrame,
    transactions: DataFrame,
    store: TableStore,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Maintain each user's outgoing totals in ``USER_TOTALS_TABLE`` for ``get_user_status``.

    Each batch writes only the totals that changed. The maximum event time seen so far serves as
    the current time and is committed with them.
    """
    store.create(USER_TOTALS_TABLE, _USER_TOTALS_SCHEMA, id_range_bucket_sql("user_id"))
    card_owners_df = without_nulls(cards.selectExpr("id AS from_card_id", "user_id"))
    agg_exprs = [
        F.sum("sent_count").alias("sent_count"),
        F.sum("sent_amount").alias("sent_amount"),
        F.max("last_sent_at").alias("last_sent_at"),
    ]

    def update_totals(batch_df: DataFrame, writer: MicroBatchWriter) -> None:
        if not writer.is_new_to(USER_TOTALS_TABLE):
            return
        card_totals_df, metrics = writer.scratch.measure(
            batch_df.groupBy("from_card_id").agg(*agg_exprs),
            clock=F.max("last_sent_at").cast("string"),
        )
        max_event_time = max(
            _parse_timestamp(metrics["clock"]), _get_max_event_time(store)
        )
        replace(writer, notes={"clock": max_event_time.isoformat()}).fold(
            USER_TOTALS_TABLE,
            skew_aware_join(card_totals_df, card_owners_df, "from_card_id")
            .distinct()
            .drop("from_card_id"),
            "user_id",
            lambda df: df.groupBy("user_id").agg(*agg_exprs),
        )

    sent_df = transactions.selectExpr(
        "from_card_id",
        "1 AS sent_count",
        "amount AS sent_amount",
        "created_at AS last_sent_at",
    )
    return start_stream("user_totals", sent_df, store, update_totals, trigger_interval)


def get_user_status(
    users: DataFrame, store: TableStore, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each user's stored totals with the derived VIP reason and inactivity flag.

    Users become inactive as event time advances, without their rows being rewritten.
    """
    balances_df = (
        users.filter("id IS NOT NULL")
        .groupBy(col("id").alias("user_id"))
        .agg(F.max("total_balance").alias("balance"))
    )
    is_active_sql = f"last_sent_at >= {timestamp_sql(_get_max_event_time(store))} - INTERVAL '{policy.inactive_days}' DAY"
    return balances_df.join(
        store.read(USER_TOTALS_TABLE), "user_id", "left"
    ).selectExpr(
        "user_id",
        "zeroifnull(sent_count) AS sent_count",
        "sent_amount",
        "last_sent_at",
        f"{vip_reason_sql('balance', 'sent_amount', policy)} AS vip_reason",
        f"({is_active_sql}) IS NOT TRUE AS inactive",
    )


def _get_max_event_time(store: TableStore) -> datetime:
    return _parse_timestamp(store.progress(USER_TOTALS_TABLE).get("clock"))


def _parse_timestamp(text: str | None) -> datetime:
    return datetime.fromisoformat(text) if text else datetime.min
