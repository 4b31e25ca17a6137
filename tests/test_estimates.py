"""Tests that estimates and samples stay within their documented error bounds."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from ledgerlens.jobs import reports
from ledgerlens.operators.estimates import approx_heavy_cards
from ledgerlens.operators.fraud_cases import sample_cases_for_review
from tests.comparison import collect_sorted_rows, run_sql


@pytest.fixture(params=["medium_bank", "crowded_bank"])
def bank(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(query, bank) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in run_sql(query, bank).columns)))


def is_within_tolerance(estimate, exact) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate > 0) == (
        exact > 0
    )


def test_approx_active_users_is_within_tolerance(spark, bank):
    active_users_query = """
        SELECT t.created_at::DATE, list(DISTINCT user_id)
        FROM bank_transactions t JOIN bank_cards c ON c.id = from_card_id
        WHERE user_id IS NOT NULL AND t.created_at IS NOT NULL GROUP BY ALL"""
    users_by_day = dict(query_exact_rows(active_users_query, bank))
    estimates = collect_sorted_rows(reports.approx_active_users(spark, bank))
    assert [day for day, _, _ in estimates] == sorted(users_by_day)
    for day, daily_estimate, trailing_estimate in estimates:
        trailing_users = {
            user
            for active_day in users_by_day
            if 0 <= (day - active_day).days < 90
            for user in users_by_day[active_day]
        }
        assert is_within_tolerance(
            daily_estimate, len(users_by_day[day])
        ) and is_within_tolerance(trailing_estimate, len(trailing_users))


def test_approx_amount_quantiles_is_within_rank_tolerance(spark, bank):
    amounts_query = """
        SELECT lower(rtrim(transaction_type, ' ')), list(amount::DOUBLE ORDER BY amount)
        FROM bank_transactions WHERE amount IS NOT NULL GROUP BY ALL"""
    amounts_by_type = dict(query_exact_rows(amounts_query, bank))
    estimates = collect_sorted_rows(reports.approx_amount_quantiles(spark, bank))
    assert {row[0] for row in estimates} == set(amounts_by_type)
    for transaction_type, count, above_threshold_count, *percentiles in estimates:
        amounts = amounts_by_type[transaction_type]
        assert (count, above_threshold_count) == (
            len(amounts),
            sum(amount > 14e6 for amount in amounts),
        )
        for quantile, value in zip((0.5, 0.9, 0.99, 0.999), percentiles, strict=True):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.0005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    sender_expr = """
        CASE WHEN id % 3 = 0 THEN -1 WHEN id % 1000 < 8 THEN -2 WHEN id % 1000 < 13 THEN -3
             WHEN id % 1000 = 13 THEN NULL ELSE id END AS from_card_id"""
    transactions = spark.range(200_000).selectExpr(
        sender_expr, "id % 150 AS to_card_id"
    )
    heavy_hitters = {
        (side, card_id): metrics
        for side, card_id, *metrics in approx_heavy_cards(transactions).collect()
    }
    for side, column in zip(
        ("sender", "receiver"), transactions.toArrow().columns, strict=True
    ):
        counts = Counter(column.drop_null().to_pylist())
        total = counts.total()
        for card_id, count in counts.items():
            if (side, card_id) in heavy_hitters:
                assert heavy_hitters[side, card_id] == [
                    pytest.approx(count, abs=0.001 * total),
                    total,
                ]
                assert count >= 0.004 * total
            else:
                assert count <= 0.005 * total


def test_approx_table_profile_is_within_tolerance(spark, bank):
    profile = collect_sorted_rows(reports.approx_table_profile(spark, bank))
    assert len(profile) == 35
    for table, column, row_count, null_count, approx_distinct in profile:
        counts_query = f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM bank_{table}"
        ((exact_row_count, non_null_count, exact_distinct),) = query_exact_rows(
            counts_query, bank
        )
        assert (row_count, null_count) == (
            exact_row_count,
            exact_row_count - non_null_count,
        ) and is_within_tolerance(approx_distinct, exact_distinct)
