"""Batch refresh tests using a manifest and synthetic CSV files, including failures and restarts."""

import json
import uuid
from datetime import datetime, timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, udf

from ledgerlens import cli
from ledgerlens.constraints import BANK_CONSTRAINTS
from ledgerlens.errors import ChangedDeliveryError, MissingTableError
from ledgerlens.jobs import loading
from ledgerlens.plans import analysis, ingest
from ledgerlens.plans.audit import AUDIT_TABLE, RUN_LOG, read_run_audit, export_run_log
from ledgerlens.plans.refresh import refresh_from_folder
from ledgerlens.plans.status import get_load_status, get_refresh_status
from ledgerlens.sources.database import Database
from ledgerlens.sources.dataset import Dataset
from ledgerlens.sources.delivery import FolderDelivery, TableDelivery
from ledgerlens.sources.warehouse import Warehouse
from tests.banks import make_delivery_tables, write_tables
from tests.comparison import collect_sorted_rows

FRIDAY = datetime(2025, 8, 1, 6, 0, 0, 750_000)
SATURDAY = FRIDAY + timedelta(days=1)
LOG_HEADER = "source_file,retrieved_at,total_rows,processed_rows,errors,notes"


def make_manifest_entry(table, *columns):
    column_mapping = {str(index): name for index, name in enumerate(columns)}
    return {"table": table, "file": f"{table}.csv", "columns": column_mapping}


MANIFEST = {
    "01": make_manifest_entry(
        "users", "name", "total_balance", "email", "phone_number", "is_vip"
    ),
    "02": make_manifest_entry("cards", "id", "user_id", "balance", "limit_amount"),
    "03": make_manifest_entry(
        "transactions",
        *"id from_card_id to_card_id amount status created_at transaction_type".split(),
    ),
    "07": {"table": "vip_users"},
    "notes": make_manifest_entry("ignored"),
}
FILES = {
    "users.csv": '01-0,01-1,01-2,01-3,01-4\n"Ana\nMaria",6e8,,+0015,0\nBek,5,,,1\n',
    "cards.csv": "02-0,02-1,02-3,02-2\r\n10,1,100,-1\r\n20,2,oops,5\r\n",
    "transactions.csv": ",".join(f"03-{code}" for code in range(7))
    + "\n1,10,20,100,success,2025-07-01,transfer\n2,20,10,1\n",
}


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    for name, text in (FILES | {"manifest.json": json.dumps(MANIFEST)}).items():
        (inbox_dir / name).write_bytes(text.encode())
    return inbox_dir


@pytest.fixture
def refresh(spark, inbox, warehouse):
    def run_refresh(run_at, **options):
        manifest_path = str(inbox / "manifest.json")
        return refresh_from_folder(
            spark, manifest_path, str(inbox), warehouse.root, run_at, **options
        )

    return run_refresh


def run_log(tmp_path) -> list[str]:
    (log_file,) = tmp_path.glob(f"store/csv/{RUN_LOG}/*.csv")
    return log_file.read_text().splitlines()


def test_failed_source_keeps_previous_table_while_others_refresh(
    refresh, warehouse, inbox, tmp_path
):
    assert refresh(FRIDAY).stale == set()
    users = collect_sorted_rows(warehouse.read("users"), "id", "name", "phone_number")
    assert users == [(1, "Ana\nMaria", "+0015"), (2, "Bek", None)]
    assert collect_sorted_rows(warehouse.read_export("vip_users")) == [
        (1, FRIDAY, "High balance")
    ]
    cards = collect_sorted_rows(warehouse.read("cards"))

    (inbox / "cards.csv").write_text(FILES["cards.csv"] + "30,1,1,1,\n")
    (inbox / "transactions.csv").write_text(FILES["transactions.csv"] + "3,10,20,101\n")
    stale = collect_sorted_rows(
        get_refresh_status(refresh(SATURDAY)).filter("stale"), "table_name", "row_count"
    )
    assert stale == [("blocked_users", 1), ("cards", 2), ("fraud_detection", 2)]
    assert (
        collect_sorted_rows(warehouse.read("cards"))
        == collect_sorted_rows(warehouse.read_export("cards"))
        == cards
    )
    assert collect_sorted_rows(warehouse.read("fraud_detection"), "transaction_id") == [
        (2,),
        (3,),
    ]
    history = collect_sorted_rows(
        warehouse.read(AUDIT_TABLE), "retrieve_id", "total_rows", "errors"
    )
    assert history == [(1, 2, 0), (2, 2, 0), (3, 2, 0), (4, 2, 0), (5, 0, 1), (6, 3, 0)]
    assert run_log(tmp_path) == [
        LOG_HEADER,
        "users.csv,2025-08-02 06:00:00,2,2,0,loaded",
        "cards.csv,2025-08-02 06:00:00,0,0,1,error download",
        "transactions.csv,2025-08-02 06:00:00,3,3,0,loaded",
    ]


def test_rules_fail_if_input_table_was_never_loaded(refresh, warehouse, inbox):
    missing_file_manifest = MANIFEST | {
        "02": MANIFEST["02"] | {"file": "not_delivered.csv"}
    }
    (inbox / "manifest.json").write_text(json.dumps(missing_file_manifest))
    with pytest.raises(MissingTableError, match="need cards"):
        refresh(FRIDAY)
    audit = collect_sorted_rows(
        warehouse.read(AUDIT_TABLE), "entry_key", "errors", "notes"
    )
    assert [errors for _, errors, _ in audit] == [0, 1, 0]
    assert "file not found" in audit[1][2]


def test_refresh_updates_catalog_views_and_database(spark, refresh, inbox):
    spark.sql("CREATE DATABASE bank")
    database = Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    refresh(FRIDAY, namespace="bank", database=database)
    (inbox / "cards.csv").write_text("02-0,02-1,02-3,02-2\n10,1,99,0\n20,2,50,0\n")
    refresh(SATURDAY, namespace="bank", database=database)
    new_session = spark.newSession()
    assert collect_sorted_rows(
        new_session.table("bank.vw_fraud_detection"), "transaction_id"
    ) == [(1,)]
    assert collect_sorted_rows(
        database.read_table(spark, "fraud_detection"), "transaction_id"
    ) == [(1,)]
    assert (
        database.count(spark, AUDIT_TABLE)
        == new_session.table(f"bank.{AUDIT_TABLE}").count()
        == 6
    )


def test_lenient_load_counts_and_quarantines_malformed_records(
    refresh, warehouse, inbox
):
    (inbox / "cards.csv").write_text(FILES["cards.csv"] + "30,1,1,1,\n")
    audit = refresh(FRIDAY, lenient=True).audit
    counts = collect_sorted_rows(audit, "entry_key", "total_rows", "processed_rows")
    assert counts == [("01", 2, 2), ("02", 3, 2), ("03", 2, 1)]
    quarantined = collect_sorted_rows(
        warehouse.read(ingest.MALFORMED_TABLE), "problem", "record_text"
    )
    assert quarantined == [("too_few", "2,20,10,1"), ("too_many", "30,1,1,1,")]


def test_interrupted_run_resumes_without_reloading_or_duplicating(
    spark, warehouse, inbox
):
    delivery = FolderDelivery(spark, str(inbox / "manifest.json"), str(inbox))
    loaded_tables = []

    def flaky_load(delivery, source, warehouse):
        loaded_tables.append(source.table)
        result = ingest.load_source(delivery, source, warehouse)
        if source.table == "cards" and loaded_tables.count("cards") == 1:
            raise OSError("disk full")
        return result

    with pytest.raises(OSError, match="disk full"):
        ingest.ingest_manifest(delivery, warehouse, FRIDAY, flaky_load)
    partial_status = collect_sorted_rows(
        get_load_status(delivery.sources[:2], warehouse, FRIDAY)
    )
    assert partial_status == [
        ("01", "users", 1, 0, 2, 2),
        ("02", "cards", 0, None, 2, 2),
    ]
    for _ in range(2):
        audit = ingest.ingest_manifest(
            delivery, Warehouse(spark, warehouse.root), FRIDAY, flaky_load
        )
        assert collect_sorted_rows(audit, "retrieve_id", "entry_key") == [
            (1, "01"),
            (2, "02"),
            (3, "03"),
        ]
    assert (loaded_tables.count("users"), loaded_tables.count("cards")) == (1, 2)
    assert warehouse.read("cards").count() == 2


@pytest.mark.parametrize("column", ["id", "user_id"])
def test_task_retry_does_not_duplicate_rows_or_inflate_counts(
    spark, warehouse, tmp_path, column
):
    @udf("string")
    def flaky_record_udf(index):
        if index % 500 == 499 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return str(index + 1)

    data = Dataset(
        spark, write_tables(tmp_path, make_delivery_tables({"notes": ([column], [])}))
    )
    records = spark.range(0, 1000, 1, 2).select(
        col("id").alias("record_no"),
        lit("11.csv").alias("file_name"),
        flaky_record_udf("id").alias("record_text"),
    )
    delivery = TableDelivery(
        data.read("source_manifest"), data.read("source_files"), records
    )
    audit = ingest.ingest_manifest(delivery, warehouse, FRIDAY)
    assert collect_sorted_rows(audit, "total_rows", "processed_rows") == [(1000, 1000)]
    assert collect_sorted_rows(warehouse.read("notes"), "id", column) == [
        (n, n) for n in range(1, 1001)
    ]


def test_last_source_overwrites_shared_target_table(spark, warehouse, inbox):
    manifest = {"01": MANIFEST["01"], "02": MANIFEST["02"] | {"table": "users"}}
    (inbox / "manifest.json").write_text(json.dumps(manifest))
    delivery = FolderDelivery(spark, str(inbox / "manifest.json"), str(inbox))
    ingest.ingest_manifest(delivery, warehouse, FRIDAY)
    assert collect_sorted_rows(warehouse.read_export("users"), "id") == [(10,), (20,)]


def test_run_without_sources_writes_log_header(warehouse, tmp_path):
    assert (
        export_run_log(read_run_audit(warehouse, FRIDAY), warehouse.exports).count()
        == 0
    )
    assert run_log(tmp_path) == [LOG_HEADER]


def test_cli_refresh_and_check_commands(spark, inbox, warehouse, capsys):
    def run_cli(*args):
        return cli.main([str(arg) for arg in args], spark)

    path_args = [
        "--manifest",
        inbox / "manifest.json",
        "--sources",
        inbox,
        "--output",
        warehouse.root,
    ]
    assert run_cli("check", "--store", warehouse.root) == cli.FAILED
    assert run_cli("refresh", *path_args, "--run-at", FRIDAY) == 0
    assert run_cli("check", "--store", warehouse.root) == 0

    (inbox / "users.csv").write_text("")
    (inbox / "cards.csv").write_text(FILES["cards.csv"] + "30,9,1,1\n")
    assert run_cli("refresh", *path_args, "--run-at", SATURDAY) == cli.STALE
    assert run_cli("check", "--store", warehouse.root) == cli.FAILED
    stderr = capsys.readouterr().err
    assert "Stale tables: users, vip_users" in stderr
    assert "fk_cards_users (1)" in stderr


def test_jobs_run_on_refreshed_warehouse_and_next_delivery(
    spark, refresh, inbox, warehouse, tmp_path
):
    def run_job(job, data_dir, *options):
        args = ["run", job, *options, "--data", data_dir, "--save", tmp_path / job]
        assert cli.main([str(arg) for arg in args], spark) == 0
        return spark.read.parquet(str(tmp_path / job))

    refresh(FRIDAY)
    signals = run_job("fraud_signals", warehouse.root)
    assert collect_sorted_rows(signals, "transaction_id", "fraud_reason") == [
        (2, "Over limit")
    ]
    assert run_job("register_views", warehouse.root).count() == 6
    assert run_job("load_health", warehouse.root).count() == 3
    (inbox / "cards.csv").write_text(FILES["cards.csv"] + "30,1,1,K7\n")
    changes = run_job("delivery_changes", warehouse.root, f"inbox={inbox}")
    assert collect_sorted_rows(changes, "table_name", "id", "change") == [
        ("cards", 30, "added")
    ]
    assert collect_sorted_rows(
        run_job("coerce_numeric_null", inbox).filter("balance IS NULL"), "id"
    ) == [(30,)]


def test_changed_delivery_is_loaded_or_rejected_but_never_skipped(
    spark, refresh, inbox, warehouse
):
    refresh(FRIDAY)
    for extra_rows in (1, 2):
        (inbox / "cards.csv").write_text(FILES["cards.csv"] + "30,1,1,1\n" * extra_rows)
        with pytest.raises(ChangedDeliveryError, match="new run time"):
            refresh(FRIDAY)
        loading.ingest_manifest(spark, str(inbox), warehouse.root)
        assert warehouse.read("cards").count() == 2 + extra_rows


def test_new_session_restores_views_from_store(spark, inbox, warehouse, capsys):
    paths = str(inbox / "manifest.json"), str(inbox), warehouse.root
    analysis.refresh_and_register_views(spark, *paths, FRIDAY)
    previous_card_paths = warehouse.paths("cards")
    (inbox / "cards.csv").write_bytes(b"02-0,02-1,02-3,02-2\r10,1,99,0\r20,2,50,0\r")
    views = analysis.refresh_and_register_views(spark, *paths, SATURDAY)
    assert collect_sorted_rows(spark.table("vw_fraud_detection"), "transaction_id") == [
        (1,)
    ]
    new_session = spark.newSession()
    assert (
        analysis.open_views(Warehouse(new_session, warehouse.root), SATURDAY) == views
    )
    assert collect_sorted_rows(
        analysis.union_views(new_session, views)
    ) == collect_sorted_rows(analysis.union_views(spark, views))
    cli.main(["superseded", "cards", "--store", warehouse.root, "--keep", "0"], spark)
    assert capsys.readouterr().out.split() == previous_card_paths


def test_published_database_enforces_constraints_and_can_be_republished(
    spark, inbox, warehouse
):
    extra_sources = {
        "04": (
            make_manifest_entry("scheduled_payments", "id", "card_id"),
            "1,10\n2,99",
        ),
        "05": (
            make_manifest_entry("logs", "transaction_id", "message"),
            '1,"a\nb"\n2,5" disk',
        ),
        "06": (
            make_manifest_entry("reports", "id", "total_amount"),
            f"1,0.01\n{2**31},5",
        ),
    }
    manifest = MANIFEST | {key: source for key, (source, _) in extra_sources.items()}
    (inbox / "manifest.json").write_text(json.dumps(manifest))
    for key, (source, records) in extra_sources.items():
        (inbox / source["file"]).write_text(f"{key}-0,{key}-1\n{records}")
    database = Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def publish(run_at):
        args = ["publish", "--manifest", inbox / "manifest.json", "--sources", inbox]
        args += [
            "--output",
            warehouse.root,
            "--jdbc-url",
            database.url,
            "--run-at",
            run_at,
        ]
        return cli.main([str(arg) for arg in args], spark)

    assert (publish(FRIDAY), publish(SATURDAY)) == (0, 0)
    (inbox / "users.csv").write_text("")
    assert publish(SATURDAY + timedelta(days=1)) == cli.STALE
    row_counts = [
        database.count(spark, table) for table in BANK_CONSTRAINTS.primary_keys
    ]
    assert row_counts == [2, 2, 2, 1, 2, 1, 1, 1, 1]
    rejected = Warehouse(spark, f"{warehouse.root}/constrained").read(
        "rejected_scheduled_payments"
    )
    assert collect_sorted_rows(rejected) == [(2, 99, "orphan")]
    invalid_inserts = {
        "1, 10": "duplicate key",
        "5, 99": "FK_SCHED_PAYMENTS_CARD",
        "5, NULL": "NULL value",
    }
    for values, expected_error in (
        invalid_inserts | {f"{2**31}, 10": "outside the range"}
    ).items():
        with pytest.raises(Py4JJavaError, match=expected_error):
            database.execute(spark, f"INSERT INTO scheduled_payments VALUES ({values})")


def test_cli_runs_job_with_options(spark, small_bank, tmp_path, capsys):
    args = ["run", "high_balance_users", "as_of=2030-01-02", "--data", small_bank]
    assert cli.main([*args, "--save", str(tmp_path / "vips")], spark) == 0
    saved = spark.read.parquet(str(tmp_path / "vips"))
    assert set(collect_sorted_rows(saved, "assigned_at")) == {(datetime(2030, 1, 2),)}
    with pytest.raises(SystemExit):
        cli.main(
            ["run", "high_balance_users", "colour=red", "--data", small_bank], spark
        )
    assert cli.main(["list"]) == 0
    assert "fraud_signals: Label transactions" in capsys.readouterr().out
