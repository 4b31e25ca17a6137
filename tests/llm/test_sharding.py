"""Tests for weighted shard assignment, minimal data movement on rebalancing and contiguous slots."""

from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from ledgerlens.llm.sharding import (
    Node,
    assign_shards,
    build_balanced_tree,
    place,
    write_shards,
)
from tests.comparison import assert_scalable_plan, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows

NUM_KEYS = 48_000


def count_key_moves(spark, old_tree, new_tree) -> Counter:
    """Count keys per (old placement, new placement) pair, including keys that do not move."""
    placements_df = spark.range(NUM_KEYS).select(
        place(col("id"), old_tree), place(col("id"), new_tree)
    )
    counts_df = placements_df.toDF("old", "new").groupBy("old", "new").count()
    return Counter({(old, new): count for old, new, count in counts_df.collect()})


def test_balanced_tree_distributes_keys_evenly(spark):
    counts = count_key_moves(spark, build_balanced_tree(24), build_balanced_tree(24))
    assert sorted(old.shard for old, _ in counts) == list(range(24))
    assert list(counts.values()) == pytest.approx([NUM_KEYS / 24] * 24, rel=0.08)


@pytest.mark.parametrize("shards", [1, 2, 5, 6, 24])
def test_adding_shard_moves_rows_only_to_new_shard(spark, shards):
    counts = count_key_moves(
        spark, build_balanced_tree(shards), build_balanced_tree(shards + 1)
    )
    assert {new.shard for old, new in counts if old != new} == {shards}


def test_increasing_rack_weight_moves_rows_only_within_its_region(spark):
    first_region, second_region = old_tree = build_balanced_tree(24)
    racks = [replace(first_region.children[0], weight=2), *first_region.children[1:]]
    counts = count_key_moves(
        spark, old_tree, [replace(first_region, children=racks), second_region]
    )
    assert {(old.region, new.rack) for old, new in counts if old != new} == {
        ("region-0", "rack-0")
    }
    rack_key_count = sum(
        count for (_, new), count in counts.items() if new.rack == "rack-0"
    )
    assert rack_key_count == pytest.approx(NUM_KEYS / 4, rel=0.04)


def test_draining_region_moves_only_its_rows(spark):
    first_region, *other_regions = old_tree = build_balanced_tree(18, regions=3)
    counts = count_key_moves(
        spark, old_tree, [replace(first_region, weight=0), *other_regions]
    )
    assert all((old != new) == (old.region == "region-0") for old, new in counts)


def test_rejects_shard_assigned_to_multiple_racks():
    racks = [Node(name, children=[Node(0)]) for name in "ab"]
    with pytest.raises(ValueError, match="two racks"):
        place(col("id"), [Node("region", children=racks)])


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    hot_key_rows = [(7, f"copy {n % 50}") for n in range(300)]
    df = documents(
        spark,
        [
            *enumerate(["text"] * 600),
            (-1, "x" * 10**5),
            *hot_key_rows,
            *make_edge_case_rows(),
        ],
    )
    sharded_df = assign_shards(
        df.withColumn("Slot", lit("old")), build_balanced_tree(6)
    )
    assert_scalable_plan(sharded_df)
    assert sharded_df.columns == [*df.columns, "region", "rack", "shard", "slot"]
    assert collect_sorted_rows(sharded_df, *df.columns) == collect_sorted_rows(df)
    slots = collect_sorted_rows(sharded_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in slots)
    assert slots == [
        (shard, slot) for shard in range(6) for slot in range(shard_sizes[shard])
    ]
    assert collect_sorted_rows(
        assign_shards(df.repartition(5), build_balanced_tree(6))
    ) == collect_sorted_rows(sharded_df)


def test_sharding_by_text_colocates_duplicates(spark):
    df = documents(spark, [(n, f"text {n % 9}") for n in range(90)])
    sharded_df = assign_shards(df, build_balanced_tree(24), key="text")
    assert sharded_df.select("text", "shard").distinct().count() == 9


def test_shards_are_written_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(spark.range(500).toDF("doc_id"), build_balanced_tree(4))
    write_shards(sharded_df, str(tmp_path / "shards"))
    slots_by_shard = [
        [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"]
        ]
        for shard_dir in tmp_path.glob("shards/region=*/rack=*/shard=*")
    ]
    assert len(slots_by_shard) == 4 and sum(map(len, slots_by_shard)) == 500
    assert all(
        [slot.as_py() for slot in slots] == list(range(len(slots)))
        for slots in slots_by_shard
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            assign_shards(documents(spark, []), build_balanced_tree(24))
        )
        == []
    )
