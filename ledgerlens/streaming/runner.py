"""Run streaming queries with exactly-once micro-batch writes to stored tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.joins import skew_aware_join
from ledgerlens.runtime.scratch import Scratch
from ledgerlens.sources.store import TableStore


@dataclass(frozen=True)
class MicroBatchWriter:
    """Idempotent table writer for a single micro-batch.

    Spark replays the last batch after a restart. Each table commits the batch ID with its rows,
    so every write is applied exactly once, even if the query stopped between writes to two tables.
    Any metadata in ``notes`` is included in the same commit.
    """

    stream: str
    number: int
    store: TableStore
    scratch: Scratch
    notes: dict = field(default_factory=dict)

    @property
    def progress(self) -> dict:
        return {self.stream: self.number} | self.notes

    def is_new_to(self, table: str) -> bool:
        return self.store.progress(table).get(self.stream, -1) < self.number

    def append(self, table: str, df: DataFrame) -> None:
        if self.is_new_to(table):
            self.store.append(table, df, progress=self.progress)

    def upsert(self, table: str, df: DataFrame, key_columns: Sequence[str]) -> None:
        if self.is_new_to(table):
            self.store.upsert(table, df, key_columns, progress=self.progress)

    def revise(
        self,
        table: str,
        existing_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace ``existing_df`` with ``transform(existing_df)``, writing only the changes."""
        if self.is_new_to(table):
            existing_df = self._settled(existing_df, table)
            self.store.revise(
                table, existing_df, transform(existing_df), progress=self.progress
            )

    def stored(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows matching ``keys_df``, which must have a single integer column."""
        stored_df = self.store.read(table, near=keys_df)
        return skew_aware_join(stored_df, keys_df, keys_df.columns, "left_semi")

    def append_unseen(self, table: str, df: DataFrame) -> DataFrame:
        """Append and return the distinct rows not yet in the table, using null-safe equality."""
        if self.is_new_to(table):
            df = self._settled(df.distinct(), table)
            join_conditions = [
                expr(f"fresh.{name} <=> seen.{name}") for name in df.columns
            ]
            existing_df = self.store.read(table, near=df)
            self.append(
                table,
                df.alias("fresh").join(
                    existing_df.alias("seen"), join_conditions, "left_anti"
                ),
            )
        return self.store.last_written(table)

    def fold(
        self,
        table: str,
        changes_df: DataFrame,
        key_column: str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert ``changes_df`` by applying ``merge`` to its union with the matching stored rows."""
        if self.is_new_to(table):
            changes_df = self._settled(changes_df, table)
            matched_df = self.stored(table, changes_df.select(key_column))
            self.revise(
                table,
                matched_df,
                lambda existing_df: merge(existing_df.unionByName(changes_df)),
            )

    def _settled(self, df: DataFrame, table: str) -> DataFrame:
        """Materialize ``df`` to avoid recomputation if there are stored rows to compare it with."""
        return self.scratch.keep(df) if self.store.paths(table) else df


def start_stream(
    name: str,
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame, MicroBatchWriter], None],
    trigger_interval: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch, resuming from the checkpoint in the store.

    With ``trigger_interval``, poll for new input at that interval until stopped. Otherwise,
    process all available input and terminate, which suits scheduled jobs.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(store.spark, name) as scratch:
            process_batch(batch_df, MicroBatchWriter(name, batch_id, store, scratch))

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(run_batch)
    if trigger_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger_interval.total_seconds():.3f} seconds"
        )
    return writer.option(
        "checkpointLocation", f"{store.root}/checkpoints/{name}"
    ).start()
