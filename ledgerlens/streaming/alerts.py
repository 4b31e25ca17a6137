"""Streaming alerts for fraud signals and for transaction bursts that suggest card testing."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, sequence, when
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.signals import has_status
from ledgerlens.functions.times import interval, time_bucket
from ledgerlens.operators.accounts import flagged_transactions
from ledgerlens.operators.joins import skew_aware_join
from ledgerlens.operators.patterns import merge_bursts
from ledgerlens.policy import DEFAULT_POLICY, Policy
from ledgerlens.sources.store import TableStore, id_range_bucket_sql
from ledgerlens.streaming.runner import MicroBatchWriter, start_stream

ALERTS_TABLE = "fraud_alerts"
ATTEMPTS_TABLE = "card_attempts"
BURSTS_TABLE = "card_bursts"


def stream_fraud_signals(
    transactions: DataFrame,
    cards: DataFrame,
    store: TableStore,
    trigger_interval: timedelta | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Append fraud signals to ``ALERTS_TABLE``, dropping duplicates however late they arrive."""

    def build_alerts(df: DataFrame) -> DataFrame:
        return flagged_transactions(df, cards, policy).select(
            "transaction_id", "from_card_id", "amount", "created_at", "fraud_reason"
        )

    def process_batch(batch_df: DataFrame, writer: MicroBatchWriter) -> None:
        writer.append_unseen(ALERTS_TABLE, build_alerts(batch_df))

    valid_df = transactions.filter("id IS NOT NULL").selectExpr(
        "id AS transaction_id", "from_card_id", "amount", "created_at", "status"
    )
    store.create(
        ALERTS_TABLE,
        build_alerts(valid_df).schema,
        id_range_bucket_sql("transaction_id"),
    )
    return start_stream(
        "fraud_signals", valid_df, store, process_batch, trigger_interval
    )


def stream_card_bursts(
    transactions: DataFrame,
    store: TableStore,
    trigger_interval: timedelta | None = None,
    gap: timedelta = timedelta(minutes=5),
    min_attempts: int = 5,
) -> StreamingQuery:
    """Maintain ``BURSTS_TABLE``: per-card sessions of ``min_attempts`` or more, split by ``gap``.

    ``ATTEMPTS_TABLE`` stores one event per attempt and a second if it failed. A new event can only
    merge with stored bursts, or with attempts in sessions too short to be stored. Both are close in
    time, so a micro-batch reads only the attempts near its timestamps, never a card's full history.
    """
    events = (
        transactions.dropna(subset=["id", "from_card_id", "created_at"])
        .withColumn("failed", when(has_status("failed"), 1).otherwise(0))
        .selectExpr(
            "id",
            "from_card_id AS card_id",
            "created_at",
            "explode(sequence(0, failed)) AS failure",
        )
    )
    store.create(ATTEMPTS_TABLE, events.schema, "unix_date(date(created_at))")
    store.create(
        BURSTS_TABLE, _attempts_to_bursts(events).schema, id_range_bucket_sql("card_id")
    )

    def process_batch(batch_df: DataFrame, writer: MicroBatchWriter) -> None:
        new_events = writer.append_unseen(ATTEMPTS_TABLE, batch_df)
        if not writer.is_new_to(BURSTS_TABLE):
            return
        # Materialize the new events, as repeatedly scanning a backlog's daily partitions is slow.
        new_events, search_radius = writer.scratch.keep(new_events), min_attempts * gap
        bursts = _find_nearby_bursts(new_events, store, 2 * search_radius + gap)

        def recompute_bursts(old_bursts: DataFrame) -> DataFrame:
            candidates = new_events.unionByName(
                _find_nearby_unassigned_attempts(
                    new_events, old_bursts, store, gap, search_radius
                )
            )
            merged_bursts = merge_bursts(
                old_bursts.unionByName(_attempts_to_bursts(candidates)), gap
            )
            return merged_bursts.filter(f"attempts >= {min_attempts}")

        writer.revise(BURSTS_TABLE, bursts, recompute_bursts)

    return start_stream("card_bursts", events, store, process_batch, trigger_interval)


def _attempts_to_bursts(events: DataFrame) -> DataFrame:
    return events.selectExpr(
        "card_id",
        "created_at AS started_at",
        "created_at AS ended_at",
        "bigint(1 - failure) AS attempts",
        "bigint(failure) AS failed_attempts",
    )


def _find_nearby_bursts(
    new_events: DataFrame, store: TableStore, margin: timedelta
) -> DataFrame:
    """Return the stored bursts within ``margin`` of the time range of their card's new events."""
    time_ranges = new_events.groupBy("card_id").agg(
        (F.min("created_at") - interval(margin)).alias("since"),
        (F.max("created_at") + interval(margin)).alias("until"),
    )
    card_bursts = skew_aware_join(
        store.read(BURSTS_TABLE, near=new_events), new_events, "card_id", "left_semi"
    )
    nearby_bursts = skew_aware_join(card_bursts, time_ranges, "card_id").filter(
        "ended_at >= since AND started_at <= until"
    )
    return nearby_bursts.drop("since", "until")


def _find_nearby_unassigned_attempts(
    new_events: DataFrame,
    bursts: DataFrame,
    store: TableStore,
    gap: timedelta,
    search_radius: timedelta,
) -> DataFrame:
    """Return previously stored events near ``new_events`` that are not part of any of ``bursts``.

    The result covers at least all such events within ``search_radius`` of a new event.

    Time buckets turn both range conditions into equi-joins. The second is exact, because all of a
    card's attempts in a bucket of width ``gap`` belong to the same burst.
    """
    join_keys = ["card_id", "slot"]

    def with_time_bucket(events: DataFrame, width: timedelta) -> DataFrame:
        return events.withColumn("slot", time_bucket(col("created_at"), width))

    event_time = col("created_at")
    probe_times = array(
        event_time - interval(search_radius),
        event_time,
        event_time + interval(search_radius),
    )
    probes = new_events.select("card_id", explode(probe_times).alias("created_at"))
    existing_events = store.read(ATTEMPTS_TABLE, near=probes, before_last_write=True)
    affected_buckets = (
        with_time_bucket(probes, search_radius).select(join_keys).distinct()
    )
    nearby_events = skew_aware_join(
        with_time_bucket(existing_events, search_radius),
        affected_buckets,
        join_keys,
        "left_semi",
    )

    first_bucket, last_bucket = (
        time_bucket(col(column), gap) for column in ("started_at", "ended_at")
    )
    burst_buckets = bursts.select(
        "card_id", explode(sequence(first_bucket, last_bucket)).alias("slot")
    )
    return skew_aware_join(
        with_time_bucket(nearby_events, gap), burst_buckets, join_keys, "left_anti"
    ).drop("slot")
