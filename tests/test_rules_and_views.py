"""Tests for rules, views and key checks using synthetic boundary values for every threshold."""

from datetime import datetime
from decimal import Decimal

import pytest

from ledgerlens import schemas
from ledgerlens.jobs.rules import register_views
from ledgerlens.operators import integrity
from tests.banks import NOW, make_df, write_part, write_tables
from tests.comparison import collect_sorted_rows

BALANCES = {
    1: 900_000_000,
    2: 800_000_000,
    3: 500_000_000,
    4: 0,
    5: 850_000_000,
    6: 10,
    7: 10,
}
CARDS = [
    (10, 1, 0, 20_000_000),
    (20, 2, Decimal("-0.01"), 200_000_000),
    (21, 2, 5, 0),
    (30, 3, 5, 200_000_000),
    (40, 4, -5, 0),
    (41, 4, 5, -1),
    (60, 6, 5, 100),
    (70, 7, 5, None),
]
SATURDAY = datetime(2025, 6, 28, 9)
SUNDAY = datetime(2025, 6, 29, 10)
TRANSACTIONS = [
    (1, 10, 100_000_001, "failed", SUNDAY),
    (2, 10, 20_000_000, "success", datetime(2025, 6, 29, 23, 59, 59)),
    (3, 20, Decimal("100000000.01"), "pending", datetime(2025, 6, 30)),
    (4, 30, 14_000_000, "failed", SATURDAY),
    (5, 30, 14_000_001, "failed", SATURDAY),
    (6, 30, 1, "FAILED", SATURDAY),
    (7, 30, 1, "failed ", SATURDAY),
    (8, 30, 1, "failed", SATURDAY),
    (9, 30, 71_999_996, "success", SATURDAY),
    (10, 40, 1, None, datetime(2025, 4, 1, 12)),
    (11, 60, 5, "reversed", datetime(2025, 4, 1, 11, 59, 59)),
    (12, 60, 5, None, None),
    *[(txn_id, 10, 1, "failed", SUNDAY) for txn_id in (13, 14, 15)],
]


@pytest.fixture(scope="module")
def bank(spark):
    users = [
        {"id": user_id, "total_balance": balance}
        for user_id, balance in BALANCES.items()
    ]
    cards = [
        dict(zip(["id", "user_id", "balance", "limit_amount"], card)) for card in CARDS
    ]
    columns = ["id", "from_card_id", "amount", "status", "created_at"]
    transactions = [dict(zip(columns, row), to_card_id=70) for row in TRANSACTIONS]
    return {
        "users": make_df(spark, schemas.USERS, *users),
        "cards": make_df(spark, schemas.CARDS, *cards),
        "transactions": make_df(spark, schemas.TRANSACTIONS, *transactions),
    }


def test_views_include_files_added_after_registration(spark, tmp_path):
    register_views(spark, write_tables(tmp_path, {}))
    write_part(tmp_path, "bank_users", [{"id": 1, "total_balance": 10**9}])
    assert collect_sorted_rows(spark.table("vw_vip_users"), "user_id") == [(1,)]


def test_null_counts_include_zeros(bank):
    null_counts = integrity.check_not_null(bank["cards"], ["id", "limit_amount"])
    assert collect_sorted_rows(null_counts) == [("id", 0), ("limit_amount", 1)]


def test_duplicate_keys_are_counted(bank):
    assert collect_sorted_rows(
        integrity.check_primary_key(bank["cards"], "user_id")
    ) == [(2, 2), (4, 2)]


def test_downcast_keys_preserves_all_rows(spark):
    df = make_df(spark, "id bigint", {"id": -(2**31)}, {"id": 2**31}, {})
    downcast_df, violations = integrity.downcast_keys(df, ["id"])
    assert downcast_df.dtypes == [("id", "int")]
    assert collect_sorted_rows(downcast_df) == [(None,), (None,), (-(2**31),)]
    assert collect_sorted_rows(violations) == [
        ("id", None, "missing"),
        ("id", "2147483648", "out_of_range"),
    ]
