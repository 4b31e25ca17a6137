"""Tests for column pruning and predicate pushdown on transaction scans."""

import re

import pytest

from ledgerlens.cli import get_job_functions
from tests.comparison import get_physical_plan

SCAN_PATTERN = r"FileScan parquet .*bank_transactions.*PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>"


@pytest.mark.parametrize(
    ("job", "columns", "pushed"),
    [
        ("inactive_users", "from_card_id created_at", "IsNotNull(from_card_id)"),
        ("vip_segments", "id from_card_id amount", "IsNotNull(from_card_id)"),
        ("repeated_failure_users", "id from_card_id status", "IsNotNull(from_card_id)"),
        ("top_senders_monthly", "from_card_id amount created_at", "GreaterThan(amount"),
        ("velocity_alerts", "id from_card_id created_at", "IsNotNull(id)"),
        ("daily_volume_forecast", "created_at", "LessThan(created_at"),
    ],
)
def test_columns_are_pruned_and_filters_pushed_down(
    spark, small_bank, settings, job, columns, pushed
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    scans = re.findall(
        SCAN_PATTERN, get_physical_plan(get_job_functions()[job](spark, small_bank))
    )
    assert scans
    for filters, schema in scans:
        assert pushed in filters
        assert re.findall(r"(\w+):", schema) == columns.split()
