"""Tests for the table store, scratch space and database sink."""

import uuid
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from ledgerlens import schemas
from ledgerlens.errors import MissingTableError
from ledgerlens.runtime.scratch import Scratch, get_scratch_root
from ledgerlens.sources import store as store_module
from ledgerlens.sources.database import Database
from ledgerlens.sources.store import TableStore
from tests.banks import make_df
from tests.comparison import collect_sorted_rows


def test_replace_overwrites_schema_and_rows(spark, warehouse):
    with pytest.raises(MissingTableError):
        warehouse.read("t")
    warehouse.replace("t", spark.range(5), progress={"step": 1})
    warehouse.replace("t", spark.range(1).selectExpr("'a' AS letter"))
    assert collect_sorted_rows(TableStore(spark, warehouse.root).read("t")) == [("a",)]
    assert warehouse.progress("t") == {}


def test_failed_write_preserves_table_and_leaves_no_files(spark, warehouse, tmp_path):
    warehouse.replace("t", spark.range(2))
    failing_df = spark.range(100).selectExpr("if(id = 99, raise_error('no'), id) AS id")
    with pytest.raises(PySparkException):
        warehouse.replace("t", failing_df)
    assert collect_sorted_rows(warehouse.read("t")) == [(0,), (1,)]
    assert len(list(tmp_path.glob("store/tables/t/data/*/_SUCCESS"))) == 1


def test_append_commits_progress_with_rows(spark, warehouse):
    for row_id in range(6):
        warehouse.append(
            "t", spark.range(row_id, row_id + 1), progress={"last": row_id}
        )
        assert warehouse.progress("t") == {"last": row_id}
    assert warehouse.read("t").count() == 6
    assert collect_sorted_rows(warehouse.last_written("t")) == [(5,)]


def test_upsert_rewrites_only_affected_buckets(spark, warehouse):
    warehouse.replace(
        "t", spark.range(40).selectExpr("id", "'old' AS v"), bucket_by="id div 10"
    )
    paths_before = set(warehouse.paths("t"))
    changes = spark.range(39, 41).selectExpr("id", "'new' AS v")
    assert warehouse.read("t", near=changes).count() == 10
    warehouse.upsert("t", changes, ["id"])
    assert len(paths_before & set(warehouse.paths("t"))) == 3
    assert collect_sorted_rows(warehouse.read("t")) == [
        (n, "new" if n >= 39 else "old") for n in range(41)
    ]


def test_compaction_rewrites_only_fragmented_buckets(spark, warehouse, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_TIER", 2)
    warehouse.create("t", "id bigint", bucket_by="id div 10")
    for row_id in (1, 2, 3, 11):
        warehouse.append(
            "t", spark.range(row_id, row_id + 1), progress={"last": row_id}
        )
    assert (len(warehouse.paths("t")), warehouse.progress("t")) == (2, {"last": 11})
    assert collect_sorted_rows(warehouse.read("t")) == [(1,), (2,), (3,), (11,)]


def test_small_appends_are_compacted_without_rewriting_large_folder(spark, warehouse):
    warehouse.replace("t", spark.range(200_000).selectExpr("xxhash64(id) AS id"))
    (large_folder,) = warehouse.paths("t")
    for row_id in range(100):
        warehouse.append("t", spark.range(row_id, row_id + 1, 1, 1))
        assert len(warehouse.paths("t")) <= store_module.MAX_FOLDERS_PER_TIER + 2
    assert (
        large_folder in warehouse.paths("t") and warehouse.read("t").count() == 200_100
    )


def test_revisions_write_only_deltas_and_survive_compaction(
    spark, warehouse, monkeypatch, rows_written
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_TIER", 2)
    warehouse.replace("t", spark.range(50).union(spark.range(49, 50)))
    for row_id in range(4):
        old_df = warehouse.read("t").filter("id < 10")
        warehouse.revise(
            "t", old_df, old_df.selectExpr(f"if(id = {row_id}, id + 100, id) AS id")
        )
        assert (rows_written[-1], collect_sorted_rows(warehouse.last_written("t"))) == (
            2,
            [(100 + row_id,)],
        )
    assert collect_sorted_rows(warehouse.read("t")) == [
        (n,) for n in [*range(4, 50), 49, *range(100, 104)]
    ]


def test_distant_ids_map_to_different_range_buckets(spark, warehouse):
    warehouse.replace(
        "t",
        spark.range(0, 2**36, 2**34),
        bucket_by=store_module.id_range_bucket_sql("id"),
    )
    assert collect_sorted_rows(warehouse.read("t", near=spark.range(1))) == [(0,)]


def test_reopened_store_lists_superseded_folders(spark, warehouse):
    folders = []
    for _ in range(4):
        warehouse.replace("t", spark.range(1))
        folders += warehouse.paths("t")
    warehouse.append("t", spark.range(1))
    reopened_store = TableStore(spark, warehouse.root)
    assert [
        reopened_store.superseded("t", retained_versions)
        for retained_versions in (0, 2, 4)
    ] == [folders[:3], folders[:2], []]


def test_writer_deletes_only_its_own_superseded_folders(spark, warehouse, monkeypatch):
    monkeypatch.setattr(store_module, "RETAINED_VERSIONS", 1)
    folders = []
    for writer in (TableStore(spark, warehouse.root), warehouse, warehouse, warehouse):
        writer.replace("t", spark.range(1))
        folders.append(Path(writer.paths("t")[0].removeprefix("file:")))
    assert [folder.exists() for folder in folders] == [True, False, True, True]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with Scratch(spark, "test") as scratch:
        file_path = scratch.keep(spark.range(3)).inputFiles()[0].removeprefix("file://")
        assert file_path.startswith(spark.conf.get("spark.checkpoint.dir"))
        assert Path(file_path).exists()
    assert not Path(file_path).exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture
def database():
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


def test_replace_table_round_trips_schema_and_rows(spark, database):
    card = {
        "id": 2**40,
        "balance": Decimal("-0.01"),
        "is_blocked": True,
        "card_type": " gold,é ",
    }
    card["created_at"] = datetime(2025, 3, 9, 2, 30, 0, 1)
    cards = make_df(spark, schemas.CARDS, card, card, {"id": 5}, {"id": 7}, {})
    database.replace_table(spark.range(3), "cards")
    database.replace_table(cards, "cards")
    actual = database.read_table(spark, "cards", "id", [5, 100])
    assert actual.rdd.getNumPartitions() == 3
    assert (actual.dtypes, collect_sorted_rows(actual)) == (
        cards.dtypes,
        collect_sorted_rows(cards),
    )


def test_writing_timestamps_from_non_utc_jvm_warns(spark, database):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("Asia/Tokyo"))
    try:
        with pytest.warns(UserWarning, match="Asia/Tokyo"):
            database.replace_table(make_df(spark, schemas.CARDS, {}), "cards")
    finally:
        timezone_cls.setDefault(original_timezone)


def test_rejects_sql_injection_in_table_name(spark, database):
    with pytest.raises(ValueError, match="plain table name"):
        database.replace_table(spark.range(1), "cards, users")


def test_write_is_retried_when_rows_are_duplicated(spark, database, monkeypatch):
    original_count, counts = Database.count, []

    def count_after_task_retry(self, spark, table):
        if not counts:
            spark.range(1).write.jdbc(self.url, table, "append")
        counts.append(original_count(self, spark, table))
        return counts[-1]

    monkeypatch.setattr(Database, "count", count_after_task_retry)
    database.replace_table(spark.range(3), "numbers")
    assert counts == [4, 3]
