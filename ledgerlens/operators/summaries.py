"""Transaction summaries: monthly rollups, daily trends, restatements and card statements."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    when,
    zeroifnull,
)

from ledgerlens.functions.signals import has_status, label
from ledgerlens.functions.times import DAY, day_of, interval, month_of


def summary_rollup(transactions: DataFrame) -> DataFrame:
    """Roll up transaction totals by month, type and status, including subtotals.

    ``detail_level`` is the number of dimensions a row is grouped by. It distinguishes subtotal
    nulls from nulls in the data.
    """
    dimensions = {
        "month_start": month_of("created_at"),
        "transaction_type": label("transaction_type"),
        "status": label("status"),
    }
    detail_level = expr(f"{len(dimensions)} - bit_count(grouping_id()) AS detail_level")
    rolled_up = (
        transactions.withColumns(dimensions)
        .rollup(*dimensions)
        .agg(
            count("*").alias("transaction_count"),
            F.sum("amount").alias("total_amount"),
            count_distinct("from_card_id").alias("sending_cards"),
            detail_level,
        )
    )
    return rolled_up.selectExpr("detail_level", "* EXCEPT (detail_level)")


def daily_trend(transactions: DataFrame) -> DataFrame:
    """Return daily, trailing 7-day and month-to-date metrics, filling gaps in the date range."""
    daily_totals = (
        transactions.filter("created_at IS NOT NULL")
        .groupBy(day_of("created_at").alias("day"))
        .agg(
            count("*").alias("rows"),
            F.sum("amount").alias("amount"),
            count_if(has_status("failed")).alias("failures"),
        )
    )
    # Each day contributes to its own trailing window and those of the next six dates.
    rolling_totals = (
        daily_totals.selectExpr(
            "*", "posexplode(sequence(day, day + 6)) AS (age, transaction_date)"
        )
        .groupBy("transaction_date")
        .agg(
            expr("sum(rows) FILTER (WHERE age = 0) AS transaction_count"),
            expr("sum(amount) FILTER (WHERE age = 0) AS total_amount"),
            F.sum("rows").alias("week_count"),
            F.sum("amount").alias("week_amount"),
            expr("sum(failures) / sum(rows) AS week_failure_rate"),
        )
    )
    date_spine = daily_totals.selectExpr(
        "explode(sequence(min(day), max(day))) AS transaction_date"
    )
    month_to_date = Window.partitionBy(month_of("transaction_date")).orderBy(
        "transaction_date"
    )
    metric_cols = ["transaction_count", "total_amount", "week_count", "week_amount"]
    return date_spine.join(rolling_totals, "transaction_date", "left").select(
        "transaction_date",
        *(zeroifnull(name).alias(name) for name in metric_cols),
        zeroifnull(F.sum("total_amount").over(month_to_date)).alias("month_amount"),
        "week_failure_rate",
    )


def daily_restatements(
    transactions: DataFrame, publish_delay: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Summarize the late-arriving transactions that changed each day's published figures.

    A summary is assumed to be published ``publish_delay`` after its day ends. ``settled_at`` is
    the latest arrival time seen for that day.
    """
    day = day_of("created_at")
    is_late = col("received_at") > day.cast("timestamp_ntz") + interval(
        DAY + publish_delay
    )
    return (
        transactions.filter("created_at IS NOT NULL")
        .groupBy(day.alias("transaction_date"))
        .agg(
            count("*").alias("all_rows"),
            count_if(is_late).alias("late_rows"),
            zeroifnull(F.sum(when(is_late, col("amount")))).alias("late_amount"),
            F.max("received_at").alias("settled_at"),
        )
    )


def card_statements(transactions: DataFrame) -> DataFrame:
    """Return monthly outflow, inflow and running net per card, from successful transactions."""
    successes = (
        transactions.filter(has_status("success"))
        .filter("amount IS NOT NULL AND created_at IS NOT NULL")
        .select("id", "from_card_id", "to_card_id", "amount", "created_at")
        .distinct()
    )
    postings = successes.select(
        expr("stack(2, from_card_id, true, to_card_id, false) AS (card_id, outgoing)"),
        month_of("created_at").alias("month_start"),
        "amount",
    )
    monthly_totals = (
        postings.filter("card_id IS NOT NULL")
        .groupBy("card_id", "month_start")
        .agg(
            expr("count_if(outgoing) AS out_count"),
            expr("zeroifnull(sum(amount) FILTER (WHERE outgoing)) AS money_out"),
            expr("count_if(NOT outgoing) AS in_count"),
            expr("zeroifnull(sum(amount) FILTER (WHERE NOT outgoing)) AS money_in"),
        )
    )
    card_window = Window.partitionBy("card_id").orderBy("month_start")
    return monthly_totals.withColumn(
        "running_net", F.sum(expr("money_in - money_out")).over(card_window)
    )
