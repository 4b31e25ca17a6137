"""Tests that skew-aware operators return correct results and distribute hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, shiftright, when

from ledgerlens import schemas
from ledgerlens.functions.columns import create_small_dataframe
from ledgerlens.operators import fraud_cases
from ledgerlens.operators.joins import skew_aware_join
from ledgerlens.operators.ordered import with_row_number, running_total, with_previous
from tests.banks import NOW, make_df
from tests.comparison import (
    get_physical_plan,
    collect_sorted_rows,
    get_shuffle_write_bytes,
)


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(3)
    sort_keys = rng.sample(range(-2000, 2000), 600)
    rows = [
        (rng.choice([1, 1, 1, 2, 3]), sort_key, rng.randrange(-9, 9))
        for sort_key in sort_keys
    ]
    return create_small_dataframe(spark, rows, "key int, place bigint, value bigint")


@pytest.mark.parametrize("bits", [0, 5, 20])
def test_chunked_operators_match_native_window_functions(series, bits):
    value = col("value")
    window_spec = Window.partitionBy("key").orderBy("place")
    window_kwargs = {
        "keys": ["key"],
        "order": ["place"],
        "chunk": shiftright("place", bits),
    }
    expected_total_df = series.withColumn("found", F.sum(value).over(window_spec))
    assert collect_sorted_rows(
        running_total(series, "found", value, **window_kwargs)
    ) == collect_sorted_rows(expected_total_df)
    nullable_value = when(value > 0, value)
    expected_lag_df = series.withColumn("found", lag(nullable_value).over(window_spec))
    assert collect_sorted_rows(
        with_previous(series, "found", nullable_value, **window_kwargs)
    ) == collect_sorted_rows(expected_lag_df)


def test_row_numbers_are_contiguous_for_skewed_sort_keys(spark):
    sort_keys = [*range(300), *range(2**62, 2**62 + 300), -(2**63), 10**9]
    df = create_small_dataframe(
        spark, [(sort_key,) for sort_key in sort_keys], "place bigint"
    ).repartition(5)
    expected = [
        (sort_key, row_number)
        for row_number, sort_key in enumerate(sorted(sort_keys), start=1)
    ]
    assert collect_sorted_rows(with_row_number(df, "number", "place")) == expected


@pytest.fixture
def hot_card(spark, settings):
    """Lower the skew join thresholds and return data where one card sends a third of transactions."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    transactions = spark.range(0, 60_000, 1, 8).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id % 1000) AS from_card_id",
        "id % 77 AS to_card_id",
        "cast(id AS decimal(20,2)) AS amount",
        "'success' AS status",
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' + make_dt_interval(0, 0, 0, id) AS created_at",
        "'transfer' AS transaction_type",
    )
    cards = spark.range(1000).selectExpr(
        "id", "id AS user_id", "id * 2 AS limit_amount"
    )
    return transactions, cards


def test_fraud_case_enrichment_shuffles_only_matching_logs(spark):
    transaction = {"id": 7, "from_card_id": 1, "amount": 9, "created_at": NOW}
    transactions = make_df(spark, schemas.TRANSACTIONS, transaction)
    cards = make_df(spark, schemas.CARDS, {"id": 1, "limit_amount": 5})
    logs = spark.range(100_000).selectExpr(
        "id",
        "id div 2 AS transaction_id",
        "sha(string(id)) AS message",
        "id AS created_at",
    )
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    assert collect_sorted_rows(
        fraud_cases.enrich_fraud_cases(transactions, cards, logs), "log_count"
    ) == [(2,)]
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 10_000


def total_over_limit(transactions, cards):
    limits_df = cards.groupBy(col("id").alias("from_card_id")).agg(
        F.min("id").alias("most")
    )
    joined_df = skew_aware_join(transactions, limits_df, "from_card_id", "left")
    return joined_df.groupBy("from_card_id").agg(expr("sum(amount - most)"))


@pytest.mark.parametrize(
    "operator",
    [
        total_over_limit,
        fraud_cases.daily_fraud_summary,
    ],
)
def test_joins_split_skewed_key_across_tasks(hot_card, operator):
    result_df = operator(*hot_card)
    result_df.collect()
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Join(skew=true)") == final_plan.count("Join") > 0
