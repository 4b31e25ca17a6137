"""Approximate aggregations that merge fixed-size sketches instead of shuffling rows."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    percentile_approx,
)

from ledgerlens.functions.columns import sql_name, sql_text, union_all
from ledgerlens.functions.signals import label
from ledgerlens.functions.times import day_of
from ledgerlens.operators.accounts import with_sender_user_id
from ledgerlens.policy import DEFAULT_POLICY, Policy

# 2^14 HyperLogLog registers: 16 KB per sketch, and a standard error of 0.8%.
_HLL_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}


def approx_active_users(
    cards: DataFrame, transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate distinct sending users per day and over the trailing ``policy.inactive_days``."""
    card_days = transactions.filter("created_at IS NOT NULL").select(
        "from_card_id", day_of("created_at").alias("day")
    )
    daily_sketches = (
        with_sender_user_id(card_days.distinct(), cards)
        .groupBy("day")
        .agg(hll_sketch_agg("user_id", _HLL_BITS).alias("users"))
    )
    # Merge each daily sketch into every date whose trailing window includes that day.
    dates_expr = f"posexplode(sequence(day, day + {policy.inactive_days - 1})) AS (age, activity_date)"
    return (
        daily_sketches.selectExpr("users", dates_expr)
        .groupBy("activity_date")
        .agg(
            expr("max(if(age = 0, hll_sketch_estimate(users), NULL)) AS daily_users"),
            expr("hll_sketch_estimate(hll_union_agg(users)) AS trailing_users"),
        )
        .filter("daily_users IS NOT NULL")
    )


def approx_amount_quantiles(
    transactions: DataFrame, accuracy: int = 10_000, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return amount percentiles and the count above the fraud threshold per transaction type.

    Percentiles are approximate, with a relative rank error of at most ``1 / accuracy``.
    """
    stats_by_type = (
        transactions.filter("amount IS NOT NULL")
        .groupBy(label("transaction_type").alias("transaction_type"))
        .agg(
            count("*").alias("amount_count"),
            count_if(col("amount") > policy.failed_amount).alias("above_threshold"),
            percentile_approx("amount", list(_QUANTILES.values()), accuracy).alias(
                "found"
            ),
        )
    )
    percentiles = (f"found[{index}] AS {name}" for index, name in enumerate(_QUANTILES))
    return stats_by_type.selectExpr("* EXCEPT (found)", *percentiles)


def approx_heavy_cards(
    transactions: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find heavy hitters: cards that send or receive more than ``share`` of all transactions.

    The count error is less than ``tolerance`` times the row count of the side (sender or
    receiver). Cards within ``tolerance`` below ``share`` may also be returned.
    """
    # The frequent-items sketch error is at most 3.5 * rows / size, here under half the tolerance.
    # All cards above that error are reported, so lowering the threshold by half the tolerance
    # avoids false negatives.
    threshold = share - tolerance / 2
    top_k = math.ceil(1 / (share - tolerance))
    max_items_tracked = math.ceil(7 / tolerance)
    cards_by_side = transactions.selectExpr(
        "stack(2, 'sender', from_card_id, 'receiver', to_card_id) AS (side, card)"
    )
    return (
        cards_by_side.filter("card IS NOT NULL")
        .groupBy("side")
        .agg(
            count("*").alias("side_rows"),
            expr(f"approx_top_k(card, {top_k}, {max_items_tracked}) AS top"),
        )
        .selectExpr("side", "inline(top) AS (card_id, estimated_rows)", "side_rows")
        .filter(f"estimated_rows >= {threshold}D * side_rows")
    )


def approx_table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and approximate distinct counts per column, in one pass per table."""

    def build_profile_expr(column: str) -> str:
        quoted = sql_name(column)
        # Hash first so the sketch accepts any type and counts empty strings, which it would skip.
        sketch = (
            f"hll_sketch_agg(nvl2({quoted}, xxhash64({quoted}), NULL), {_HLL_BITS})"
        )
        return f"""struct(
            {sql_text(column)} AS column_name, count(*) AS row_count,
            count_if({quoted} IS NULL) AS null_rows,
            hll_sketch_estimate({sketch}) AS distinct_values)"""

    return union_all(
        df.selectExpr(
            f"array({', '.join(map(build_profile_expr, df.columns))}) AS profiles"
        ).selectExpr(f"{sql_text(name)} AS table_name", "inline(profiles)")
        for name, df in tables.items()
    )
