"""Tests for tables persisted by the merge and key validation jobs, including on restart or rerun."""

from datetime import timedelta

import pytest

from ledgerlens.constraints import BANK_CONSTRAINTS
from ledgerlens.functions.columns import create_small_dataframe
from ledgerlens.jobs import merging, quality
from ledgerlens.operators import changes
from ledgerlens.sources.dataset import Dataset
from tests.banks import NOW
from tests.comparison import collect_sorted_rows

LATER = NOW + timedelta(days=1)
LATEST = NOW + timedelta(days=2)


@pytest.mark.parametrize("job", [merging.card_change_history, merging.merge_vip_users])
def test_snapshot_merge_is_idempotent(spark, crowded_bank, warehouse, job):
    first_run_rows = collect_sorted_rows(job(spark, crowded_bank, warehouse.root))
    assert (
        collect_sorted_rows(job(spark, crowded_bank, warehouse.root)) == first_run_rows
    )


def test_scd2_history_tracks_deleted_and_reinserted_key(spark):
    def make_snapshot(*rows):
        return create_small_dataframe(spark, rows, "key bigint, state string")

    history = changes.init_scd2_history(
        make_snapshot((1, "a"), (2, None), (3, "c")), "key", NOW
    )
    history = changes.merge_scd2_snapshot(
        history, make_snapshot((2, None), (3, "d")), "key", LATER
    )
    restored_snapshot = make_snapshot((1, "a"), (2, None), (3, "d"))
    history = changes.merge_scd2_snapshot(history, restored_snapshot, "key", LATEST)
    assert collect_sorted_rows(history) == [
        (1, NOW, LATER, "a"),
        (1, LATEST, None, "a"),
        (2, NOW, None, None),
        (3, NOW, LATER, "c"),
        (3, LATER, None, "d"),
    ]


def test_reinstated_vip_keeps_original_assignment_time(spark):
    def make_users(*user_ids):
        return create_small_dataframe(
            spark, [(user_id,) for user_id in user_ids], "user_id bigint"
        )

    register = changes.merge_vips(
        changes.build_initial_vip_register(make_users(1, 2), NOW), make_users(3), LATER
    )
    register = changes.merge_vips(register, make_users(1, 3), LATEST)
    assert collect_sorted_rows(register.drop("reason")) == [
        (1, NOW, None, "kept"),
        (2, NOW, LATER, "revoked"),
        (3, LATER, None, "kept"),
    ]


def test_accepted_and_rejected_rows_reconcile_with_deduplicated_source(
    spark, small_bank, warehouse
):
    quality.quarantine_key_violations(spark, small_bank, warehouse.root)
    for name, source_df in Dataset(spark, small_bank).bank_tables().items():
        accepted, rejected = warehouse.read(name), warehouse.read(f"rejected_{name}")
        assert {
            dict(accepted.dtypes)[key] for key in BANK_CONSTRAINTS.key_columns(name)
        } == {"int"}
        assert collect_sorted_rows(
            rejected.drop("rejected_as").union(accepted)
        ) == collect_sorted_rows(source_df.distinct())
