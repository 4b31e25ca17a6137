"""Load reliability metrics per source, computed from the audit history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, shiftright

from ledgerlens.operators.ordered import running_total, with_previous


def load_health(audit: DataFrame) -> DataFrame:
    """Return run counts, failure streaks, last successful load and volume drops per source file.

    A volume drop is a successful load with fewer than half the rows of the previous successful one.
    """
    runs = audit.filter("source_file IS NOT NULL").withColumn(
        "ok", expr("errors <=> 0")
    )
    # Gaps and islands: each ``spell`` groups a success with the failures that follow it.
    # Spell 0 holds any failures before the first success.
    runs_with_streak_id = running_total(
        runs,
        "spell",
        col("ok").cast("int"),
        keys=["source_file"],
        order=["retrieve_id"],
        chunk=shiftright("retrieve_id", 18),
    )
    streaks = runs_with_streak_id.groupBy("source_file", "spell").agg(
        count("*").alias("runs"),
        expr("count_if(NOT ok) AS failures"),
        expr("max(retrieved_at) FILTER (WHERE ok) AS loaded_at"),
        expr("max(total_rows) FILTER (WHERE ok) AS loaded_rows"),
    )
    lagged = with_previous(
        streaks,
        "rows_before",
        col("loaded_rows"),
        keys=["source_file"],
        order=["spell"],
        chunk=shiftright("spell", 18),
    )
    return lagged.groupBy("source_file").agg(
        F.sum("runs").alias("runs"),
        F.sum("failures").alias("failed_runs"),
        F.max("failures").alias("longest_failures"),
        max_by("failures", "spell").alias("current_failures"),
        max_by("loaded_at", "spell").alias("last_loaded_at"),
        max_by("loaded_rows", "spell").alias("last_rows"),
        expr("count_if(loaded_rows < rows_before * 0.5) AS volume_drops"),
    )
