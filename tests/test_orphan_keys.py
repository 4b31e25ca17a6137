"""Tests that foreign key checks return exact results and keep Spark tasks small."""

import re

from ledgerlens.constraints import BANK_CONSTRAINTS
from ledgerlens.functions.columns import create_small_dataframe
from ledgerlens.operators.integrity import check_foreign_key, find_orphan_keys
from ledgerlens.sources.dataset import Dataset
from tests.comparison import get_physical_plan, collect_sorted_rows


def test_finds_orphans_with_duplicate_and_null_keys(spark):
    child_rows = [(1, 7), (2, 8), (2, 8), (None, 8), (None, 9), (3, None)]
    children = create_small_dataframe(spark, child_rows, "id long, card_id int")
    parents = create_small_dataframe(spark, [(7,), (7,), (None,), (2**40,)], "id long")
    orphans = check_foreign_key(children, "card_id", parents)
    assert collect_sorted_rows(orphans) == [(8, 3, 2), (9, 1, None)]
    assert orphans.dtypes[0] == ("missing_id", "int")
    assert collect_sorted_rows(orphans.filter("missing_id = 9")) == [(9, 1, None)]


def test_plan_rebalances_once_per_foreign_key_without_joins_or_sorts(
    spark, crowded_bank, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables = Dataset(spark, crowded_bank).bank_tables()
    plan = get_physical_plan(find_orphan_keys(tables))
    assert not re.search("Join|Sort", plan)
    assert plan.count("REBALANCE") == len(BANK_CONSTRAINTS.among(tables).foreign_keys)
