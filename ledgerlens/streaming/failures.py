"""Monitor failed transactions: block users with too many, and detect those with no matching log."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, isnotnull, row_number
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.signals import has_status
from ledgerlens.functions.times import HOUR, interval, time_bucket
from ledgerlens.operators.joins import skew_aware_join
from ledgerlens.policy import DEFAULT_POLICY, EXCESSIVE_FAILURES, Policy
from ledgerlens.sources.store import TableStore, id_range_bucket_sql
from ledgerlens.streaming.runner import MicroBatchWriter, start_stream

SEEN_FAILURES_TABLE = "user_failures"
FAILURE_COUNTS_TABLE = "failure_tallies"
BLOCKS_TABLE = "failure_blocks"
LOG_TIMES_TABLE = "log_times"
UNLOGGED_TABLE = "unlogged_failures"

_FAILURE_COUNTS_SCHEMA = "user_id bigint, failed_txns bigint, earliest array<struct<at timestamp_ntz, id bigint>>"
_BLOCKS_SCHEMA = (
    "user_id bigint, failed_txns bigint, blocked_at timestamp_ntz, block_reason string"
)
_LOG_TIMES_SCHEMA = "transaction_id bigint, slot bigint, first_log timestamp_ntz, last_log timestamp_ntz"
_UNLOGGED_SCHEMA = (
    "transaction_id bigint, created_at timestamp_ntz, due_at timestamp_ntz"
)


def stream_failure_blocks(
    users: DataFrame,
    cards: DataFrame,
    transactions: DataFrame,
    store: TableStore,
    trigger_interval: timedelta | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Maintain ``BLOCKS_TABLE``: users with too many distinct failed transactions.

    ``blocked_at`` is the time of the failure that reached the threshold; late data can move it
    earlier. Each user's aggregate holds a count and the first few failures, so its size is bounded.
    """
    store.create(
        SEEN_FAILURES_TABLE,
        "user_id bigint, id bigint, at timestamp_ntz",
        id_range_bucket_sql("id"),
    )
    store.create(
        FAILURE_COUNTS_TABLE, _FAILURE_COUNTS_SCHEMA, id_range_bucket_sql("user_id")
    )
    store.create(BLOCKS_TABLE, _BLOCKS_SCHEMA, id_range_bucket_sql("user_id"))
    card_owners = cards.selectExpr("id AS from_card_id", "user_id")
    user_ids = users.selectExpr("id AS user_id")
    threshold = policy.min_failures

    def process_batch(batch_df: DataFrame, writer: MicroBatchWriter) -> None:
        batch_df = writer.scratch.keep(batch_df)
        batch_cards = skew_aware_join(
            card_owners, batch_df, "from_card_id", "left_semi"
        ).distinct()
        senders = skew_aware_join(user_ids, batch_cards, "user_id").distinct()
        # Each failure gets one null-timestamp event for counting, plus one per distinct timestamp.
        events = skew_aware_join(batch_df, senders, "from_card_id").selectExpr(
            "user_id", "id", "explode(array(NULL, created_at)) AS at"
        )
        changes = writer.append_unseen(SEEN_FAILURES_TABLE, events).selectExpr(
            "user_id",
            "bigint(at IS NULL) AS failed_txns",
            "array(struct(at, id)) AS earliest",
        )
        writer.fold(
            FAILURE_COUNTS_TABLE,
            changes,
            "user_id",
            lambda df: _merge_failure_counts(df, threshold),
        )
        blocked_users = store.last_written(FAILURE_COUNTS_TABLE).filter(
            f"failed_txns >= {threshold}"
        )
        new_blocks = blocked_users.selectExpr(
            "user_id",
            "failed_txns",
            f"try_element_at(earliest, {threshold}).at AS blocked_at",
            f"'{EXCESSIVE_FAILURES}' AS block_reason",
        )
        old_blocks = writer.stored(BLOCKS_TABLE, new_blocks.select("user_id"))
        writer.revise(BLOCKS_TABLE, old_blocks, lambda _: new_blocks)

    failures = transactions.filter(has_status("failed", policy) & isnotnull("id"))
    failures = failures.select("id", "from_card_id", "created_at")
    return start_stream(
        "failure_blocks", failures, store, process_batch, trigger_interval
    )


def _merge_failure_counts(partial_counts: DataFrame, limit: int) -> DataFrame:
    """Return each user's total failure count and earliest ``limit`` distinct failures."""
    earliest_failures = (
        partial_counts.select("user_id", inline("earliest"))
        .filter("at IS NOT NULL")
        .groupBy("user_id", "id")
        .agg(F.min("at").alias("at"))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("user_id").orderBy("at", "id")),
        )
        .filter(f"place <= {limit}")
        .groupBy("user_id")
        .agg(expr("sort_array(collect_list(struct(at, id))) AS earliest"))
    )
    counts = partial_counts.groupBy("user_id").agg(
        F.sum("failed_txns").alias("failed_txns")
    )
    return counts.join(earliest_failures, "user_id", "left")


def stream_unlogged_failures(
    transactions: DataFrame,
    logs: DataFrame,
    store: TableStore,
    trigger_interval: timedelta | None = None,
    max_log_delay: timedelta = HOUR,
) -> StreamingQuery:
    """Maintain ``UNLOGGED_TABLE``: failures with no log dated up to ``max_log_delay`` after them.

    A failure is added on arrival and removed when a matching log arrives, however late. Log
    timestamps are persisted, since a log may also arrive before its transaction. Each micro-batch
    re-evaluates only its own transaction ids.
    """
    store.create(
        LOG_TIMES_TABLE, _LOG_TIMES_SCHEMA, id_range_bucket_sql("transaction_id")
    )
    store.create(
        UNLOGGED_TABLE, _UNLOGGED_SCHEMA, id_range_bucket_sql("transaction_id")
    )

    def process_batch(batch_df: DataFrame, writer: MicroBatchWriter) -> None:
        batch_df = writer.scratch.keep(batch_df)
        ids = batch_df.select("transaction_id")
        writer.append(
            LOG_TIMES_TABLE,
            _aggregate_log_times(batch_df.filter("due_at IS NULL"), max_log_delay),
        )

        def recompute_unlogged(old_failures: DataFrame) -> DataFrame:
            failures = old_failures.unionByName(
                batch_df.filter("due_at IS NOT NULL")
            ).distinct()
            return _find_unlogged_failures(
                failures, writer.stored(LOG_TIMES_TABLE, ids), max_log_delay
            )

        writer.revise(
            UNLOGGED_TABLE, writer.stored(UNLOGGED_TABLE, ids), recompute_unlogged
        )

    failure_events = transactions.filter(has_status("failed")).select(
        col("id").alias("transaction_id"),
        "created_at",
        (col("created_at") + interval(max_log_delay)).alias("due_at"),
    )
    log_events = logs.select("transaction_id", "created_at")
    events = failure_events.unionByName(log_events, allowMissingColumns=True).dropna(
        subset=log_events.columns
    )
    return start_stream(
        "unlogged_failures", events, store, process_batch, trigger_interval
    )


def _aggregate_log_times(logs: DataFrame, bucket_width: timedelta) -> DataFrame:
    """Return the first and last log timestamps per transaction and time bucket."""
    return logs.groupBy(
        "transaction_id", time_bucket(col("created_at"), bucket_width).alias("slot")
    ).agg(F.min("created_at").alias("first_log"), F.max("created_at").alias("last_log"))


def _find_unlogged_failures(
    failures: DataFrame, log_times: DataFrame, max_log_delay: timedelta
) -> DataFrame:
    """Return the failures with no log between ``created_at`` and ``due_at``.

    That range covers the end of one time bucket and the start of the next, so only each bucket's
    first and last log need checking. This avoids a many-to-many join across a transaction's retries.
    """
    join_keys = ["transaction_id", "slot"]
    log_buckets = log_times.groupBy(join_keys).agg(
        F.min("first_log").alias("first_log"), F.max("last_log").alias("last_log")
    )
    match_conditions = {
        "created_at": "last_log >= created_at",
        "due_at": "first_log <= due_at",
    }
    for column, condition in match_conditions.items():
        failures = (
            skew_aware_join(
                failures.withColumn("slot", time_bucket(col(column), max_log_delay)),
                log_buckets,
                join_keys,
                "left",
            )
            .filter(f"({condition}) IS NOT TRUE")
            .drop("slot", "first_log", "last_log")
        )
    return failures
