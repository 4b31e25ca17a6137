"""Forecast the daily number of transactions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

BASELINE_DAYS = 28


def daily_volume_forecast(
    transactions: DataFrame,
    last_day: date,
    horizon_days: int = 28,
    half_life_days: float = 56,
) -> DataFrame:
    """Forecast the ``horizon_days`` after ``last_day``, using only data through ``last_day``.

    The model has one level per weekday and a shared linear trend. It is fitted by weighted least
    squares, with weights that decay exponentially with a half-life of ``half_life_days``.
    ``baseline_count``, the daily mean of the last four weeks, is included for comparison.
    """
    last_day_sql = f"DATE '{last_day}'"
    history = transactions.filter(
        f"created_at < cast({last_day_sql} + 1 AS timestamp_ntz)"
    )
    daily_counts = history.groupBy(
        expr(f"datediff({last_day_sql}, date(created_at)) AS age")
    ).count()
    date_spine = daily_counts.agg(F.max("age").alias("oldest")).selectExpr(
        "explode(sequence(0, greatest(oldest, 6))) AS age", "0L AS count"
    )
    weekday_stats = (
        daily_counts.union(date_spine)
        .groupBy("age")
        .agg(F.sum("count").alias("count"))
        .withColumn("weight", expr(f"pow(0.5, age / {half_life_days})"))
        .groupBy(expr("age % 7 AS weekday"))
        .agg(
            expr("sum(weight * count) / sum(weight) AS level"),
            expr("sum(weight * age) / sum(weight) AS mean_age"),
            expr(
                "sum(weight * age * count) - mean_age * sum(weight * count) AS covariance"
            ),
            expr("sum(weight * age * age) - mean_age * sum(weight * age) AS variance"),
            expr(f"sum(if(age < {BASELINE_DAYS}, count, 0)) AS recent"),
        )
    )
    model_params = weekday_stats.selectExpr(
        "map_from_entries(collect_list(struct(weekday, struct(level, mean_age)))) AS weekdays",
        "zeroifnull(try_divide(sum(covariance), sum(level * variance))) AS slope",
        f"sum(recent) / {BASELINE_DAYS} AS baseline_count",
    )
    prediction_sql = "usual.level * (1 - slope * (ahead + usual.mean_age))"
    return (
        model_params.withColumn("ahead", expr(f"explode(sequence(1, {horizon_days}))"))
        .withColumn("usual", expr("weekdays[pmod(-ahead, 7)]"))
        .selectExpr(
            f"{last_day_sql} + ahead AS forecast_date",
            f"round(greatest({prediction_sql}, 0D), 6) AS predicted_count",
            "baseline_count",
        )
    )
