"""Tests for cleaning raw records into typed tables. All malformed values are synthetic."""

from datetime import datetime
from decimal import Decimal

from ledgerlens.functions.columns import create_small_dataframe
from ledgerlens.jobs.quality import decode_headers
from ledgerlens.operators import cleaning
from ledgerlens.sources.delivery import TableDelivery
from ledgerlens.sources.manifest import Source, parse_sources
from tests.comparison import collect_sorted_rows

MINIMAL_SOURCE = Source("01", "t", "f", {})


def make_raw_table(spark, header, *records):
    records_df = create_small_dataframe(
        spark, enumerate(records), "record_no bigint, record_text string"
    )
    return cleaning.parse_records(records_df, header)


def make_cleaned_table(spark, columns, header, *records, **options):
    (source,) = parse_sources(
        {"01": {"table": "t", "file": "f", "columns": columns, **options}}
    )
    df = cleaning.clean_table(make_raw_table(spark, header, *records), source)
    return df.drop(*cleaning.PROVENANCE_COLUMNS)


def test_parse_sources_keeps_only_numbered_entries_with_columns():
    entry = {"table": "t", "file": "f", "columns": {}}
    manifest = {"02": entry, "notes": entry, "٣": entry, "01": entry}
    manifest |= {"7": {"table": "t"}, "8": "text"}
    assert [source.key for source in parse_sources(manifest)] == ["02", "01"]


def test_headers_are_decoded_once_and_then_trimmed(spark):
    columns = {"00": "id", "01": "01-02", "02": " b ", "03": "padded"}
    df = make_cleaned_table(
        spark, columns, ["01-00", "01-01", "01-02", " 01-03", "1-00", "01-99"]
    )
    assert df.columns == ["id", "01-02", "b", "01-03", "1-00", "01-99"]


def test_special_character_and_duplicate_column_names_can_be_published(
    spark, warehouse
):
    df = make_cleaned_table(
        spark, {}, ["ID", "a.b`c_at", "x", "X ", ""], "9,2025-01-02,c,d,e"
    )
    published_df = warehouse.publish("awkward", df)
    assert published_df.columns == ["id", "ID_2", "a.b`c_at", "x", "X_2", "unnamed"]
    assert collect_sorted_rows(warehouse.read_export("awkward")) == [
        (1, "9", datetime(2025, 1, 2), *"cde")
    ]


def test_rows_are_numbered_in_file_order_and_blank_records_skipped(spark):
    df = make_cleaned_table(
        spark, {}, ["note", "amount"], "z,1.005", "", "  ", "z,1.005", "NA", ",x"
    )
    rounded_amount = Decimal("1.01")
    assert collect_sorted_rows(df) == [
        (1, "z", rounded_amount),
        (2, "z", rounded_amount),
        (3, None, 0),
        (4, None, 0),
    ]


def test_timestamp_columns_are_detected_by_name(spark):
    column_names = ["created_at", "due_date", "updated_by", "Date", "timestamp"]
    raw_df = make_raw_table(spark, column_names, ",".join(["2025-05-06"] * 5))

    def get_timestamp_columns(df):
        return [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]

    assert get_timestamp_columns(cleaning.coerce_timestamps(raw_df)) == column_names[:3]
    assert (
        get_timestamp_columns(
            cleaning.coerce_timestamps(raw_df, exclude=["updated_by"])
        )
        == column_names[:2]
    )


def test_manifest_options_override_cleaning_defaults(spark):
    header_and_record = (
        ["id", "due_date", "updated_by", "priority"],
        "1,5/6/2025,desk,3",
    )
    assert collect_sorted_rows(make_cleaned_table(spark, {}, *header_and_record)) == [
        (1, None, None, "3")
    ]
    options = {"local_times": True, "not_times": ["updated_by"], "infer_types": True}
    assert collect_sorted_rows(
        make_cleaned_table(spark, {}, *header_and_record, **options)
    ) == [(1, datetime(2025, 5, 6), "desk", 3)]


def test_missing_and_invalid_values_can_be_coerced_to_null(spark):
    raw_df = make_raw_table(spark, ["is_vip", "balance"], ",oops")
    nullable_df = cleaning.coerce_numeric_null(
        cleaning.coerce_flags(raw_df, missing_as=None)
    )
    assert collect_sorted_rows(nullable_df, "is_vip", "balance") == [(None, None)]
    assert collect_sorted_rows(
        cleaning.coerce_values(raw_df, MINIMAL_SOURCE), "is_vip", "balance"
    ) == [(True, 0)]


def test_cleaning_is_idempotent(spark):
    header = ["id", "is_vip", "amount", "total_transactions", "created_at"]
    df = make_cleaned_table(
        spark, {}, header, "7.0,0,1e-2,7.5,2025-03-09T02:30:00.25", "x,no,,,"
    )
    assert collect_sorted_rows(
        cleaning.coerce_values(cleaning.coerce_keys(df), MINIMAL_SOURCE)
    ) == collect_sorted_rows(df)


def test_header_report_matches_column_names_and_coercions_used_on_load(
    spark, small_bank
):
    delivery = TableDelivery.at(spark, small_bank)
    expected = [
        (source.key, column_no, name, cleaning.get_coercion_kind(name))
        for source in delivery.delivered()
        for column_no, name in enumerate(
            source.column_names(delivery.header(source)), start=1
        )
    ]
    report_df = decode_headers(spark, small_bank).filter("column_no IS NOT NULL")
    assert collect_sorted_rows(
        report_df, "entry_key", "column_no", "column_name", "cleaning"
    ) == sorted(expected)
