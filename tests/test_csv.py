"""Tests for reading CSV files and writing exports. All malformed files are synthetic."""

import gzip
import random
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest

from ledgerlens.errors import SourceError
from ledgerlens.functions.columns import create_small_dataframe
from ledgerlens.sources.csv_export import read_csv_export, write_csv
from ledgerlens.sources.csv_file import read_csv_file
from ledgerlens.sources.scan import scan_csv
from tests.banks import to_csv_record
from tests.comparison import collect_sorted_rows


def write_temp_file(tmp_path, content: str | bytes, name: str = "file.csv") -> str:
    (tmp_path / name).write_bytes(
        content.encode() if isinstance(content, str) else content
    )
    return str(tmp_path / name)


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
@pytest.mark.parametrize("letters", ['ab,"', 'ab,"\n\n\r'])
def test_preserves_record_text_and_order_across_partitions(
    spark, tmp_path, settings, line_end, letters
):
    settings({"spark.sql.files.maxPartitionBytes": "700"})
    rng = random.Random(1)
    records = [
        to_csv_record([n, "".join(rng.choices(letters, k=n % 40))]) for n in range(300)
    ]
    csv_file = read_csv_file(
        spark, write_temp_file(tmp_path, line_end.join(["\ufeffn,text", *records]))
    )
    assert csv_file.header == ["n", "text"]
    assert csv_file.records.rdd.getNumPartitions() > 1
    assert [text for _, text in collect_sorted_rows(csv_file.records)] == records


def test_part_files_are_read_in_name_order_and_require_matching_headers(
    spark, tmp_path
):
    part_files = {"a 1%20+.csv": "n\n1\nn\n", "b.csv": ""}
    part_files |= {"c.csv": '\n"n"\n' + "2\n" * 50, "d.csv": "n\n3"}
    for name, content in part_files.items():
        write_temp_file(tmp_path, content, name)
    records_df = read_csv_file(spark, str(tmp_path)).records
    assert [text for _, text in collect_sorted_rows(records_df)] == [
        "1",
        "n",
        *["2"] * 50,
        "3",
    ]
    write_temp_file(tmp_path, "other\n4", "e.csv")
    with pytest.raises(SourceError, match="headers differ"):
        read_csv_file(spark, str(tmp_path))


def test_explicit_schema_overrides_inference(spark, tmp_path):
    df = scan_csv(
        spark, write_temp_file(tmp_path, "code,n\n007,1"), "n double, code string"
    )
    assert collect_sorted_rows(df) == [(1.0, "007")]


def test_values_invalid_for_declared_type_become_null(spark, tmp_path):
    content = (
        f"n,x,money,day,flag\n7.0,12d,1.005,2025,\nK7,1e2,inf,2025-05-06,0\n{2**63 - 1}"
    )
    schema = (
        "n bigint, x double, money decimal(5,2), day date, flag boolean, absent int"
    )
    assert collect_sorted_rows(
        scan_csv(spark, write_temp_file(tmp_path, content), schema)
    ) == [
        (None, 100, None, date(2025, 5, 6), False, None),
        (7, None, Decimal("1.01"), None, None, None),
        (2**63 - 1, *[None] * 5),
    ]


@pytest.mark.parametrize(
    "cells", [["x", '5" disk'], ['5" disk', 'a"b"', '"\n"', '"a\r,""\r\n,"']]
)
def test_preserves_records_with_literal_quotes_and_mixed_line_endings(
    spark, tmp_path, settings, cells
):
    settings({"spark.sql.files.maxPartitionBytes": "900"})
    rng = random.Random(2)
    records = [",".join(rng.choices(cells, k=rng.randint(1, 3))) for _ in range(300)]
    content = "".join(
        line + rng.choice(["\n", "\r", "\r\n"]) for line in ["a,b,c", *records]
    )
    csv_file = read_csv_file(spark, write_temp_file(tmp_path, content))
    assert [text for _, text in collect_sorted_rows(csv_file.records)] == records


def test_file_names_are_not_treated_as_glob_patterns(spark, tmp_path):
    names = ["a[1].csv", "a1.csv", "a*.csv", "{a1}.csv"]
    paths = [write_temp_file(tmp_path, f"n\n{n}", name) for n, name in enumerate(names)]
    assert [collect_sorted_rows(scan_csv(spark, path, "n int")) for path in paths] == [
        [(n,)] for n in range(4)
    ]


def test_simple_part_files_are_read_without_intermediate_writes(
    spark, tmp_path, rows_written
):
    for part_no in range(3):
        write_temp_file(tmp_path, f"id\n{part_no}\n", f"{part_no}.csv")
    records_df = read_csv_file(spark, str(tmp_path)).records
    assert ([text for _, text in collect_sorted_rows(records_df)], rows_written) == (
        ["0", "1", "2"],
        [],
    )


def test_types_are_inferred_from_all_values(spark, tmp_path):
    content = "\nn,x,flag,mixed,phone_number,nothing\n"
    content += '1,2,true,3,+155,\n\n -2 ,2.5,FALSE ,5" disk\nNA'
    df = scan_csv(
        spark, write_temp_file(tmp_path, gzip.compress(content.encode()), "file.csv.gz")
    )
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        *["string"] * 3,
    ]
    assert collect_sorted_rows(df) == [
        (None,) * 6,
        (-2, 2.5, False, '5" disk', None, None),
        (1, 2.0, True, "3", "+155", None),
    ]


def test_header_only_file_returns_empty_dataframe(spark, tmp_path):
    df = scan_csv(spark, write_temp_file(tmp_path, '"a","b\nc"\n'))
    assert (df.columns, df.count()) == (["a", "b\nc"], 0)


@pytest.mark.parametrize(
    ("content", "name", "problem"),
    [
        ("a,b\n1,2,\n", "file.csv", "too many cells"),
        ('a,b\n1,"never closed\n2,3\n', "file.csv", "unbalanced quotes"),
        ("\n  \n", "file.csv", "no header"),
        ("this is not gzip", "file.csv.gz", "unreadable"),
    ],
)
def test_malformed_files_raise_source_error(spark, tmp_path, content, name, problem):
    with pytest.raises(SourceError, match=problem):
        scan_csv(spark, write_temp_file(tmp_path, content, name))


def test_export_round_trips_all_values(spark, tmp_path):
    texts = [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in product(' a,"\\\n\r\t#😀', repeat=n)
    ]
    texts += ["x" * 300_000, "\ufeffa", "a\0b", None]
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 1)
    amount = Decimal("-123456789012345678.90")
    rows = [
        (text, row_id, amount, timestamp, False) for row_id, text in enumerate(texts)
    ]
    schema = (
        "text string, id bigint, money decimal(20,2), time timestamp_ntz, flag boolean"
    )
    df = create_small_dataframe(spark, [*rows, (None,) * 5], schema)
    write_csv(df, str(tmp_path), "things")
    assert collect_sorted_rows(
        read_csv_export(spark, str(tmp_path), "things", schema)
    ) == collect_sorted_rows(df)


def test_export_overwrites_previous_output_and_null_tokens_read_as_null(
    spark, tmp_path
):
    schema = "id int, text string"
    write_csv(spark.range(50), str(tmp_path), "things")
    write_csv(
        create_small_dataframe(spark, enumerate(["", "NA", "NA "]), schema),
        str(tmp_path),
        "things",
    )
    exported_df = read_csv_export(spark, str(tmp_path), "things", schema)
    assert collect_sorted_rows(exported_df) == [(0, None), (1, None), (2, "NA ")]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "things").mkdir()
    unrelated_file = tmp_path / "things" / "letter.txt"
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path), "things")
    assert unrelated_file.read_text() == "keep me"


def test_table_names_cannot_cause_path_traversal(spark, tmp_path):
    table_names = ["", "..", "../other", "a/b", "*", "_hidden"]
    export_dir = str(tmp_path / "exports")
    for name in table_names:
        write_csv(spark.range(0, 1, 1, 1), export_dir, name)
        assert collect_sorted_rows(
            read_csv_export(spark, export_dir, name, "id bigint")
        ) == [(0,)]
    assert [path.name for path in tmp_path.iterdir()] == ["exports"]
    assert len(list(tmp_path.glob("exports/*/_SUCCESS"))) == len(table_names)
