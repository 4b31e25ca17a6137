"""Tests for cell parsing and CSV record splitting. All malformed values are synthetic."""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ledgerlens.functions import cells
from ledgerlens.functions.columns import create_small_dataframe
from ledgerlens.functions.records import cell_count, split_cells
from tests.banks import to_csv_record

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def read(spark, parser, texts) -> dict:
    df = create_small_dataframe(spark, [(text,) for text in texts], "cell string")
    return dict(df.select("cell", parser(col("cell"))).collect())


def test_to_money_rounds_half_away_from_zero(spark):
    expected = {
        "12.5": "12.50",
        "1e3": "1000",
        "1.005": "1.01",
        "-1.005": "-1.01",
        " +.5 ": "0.5",
    }
    expected |= {"5.": "5", "2.5e+06": "2500000", "1e-400": "0", "0e99": "0"}
    assert read(spark, cells.to_money, expected) == {
        text: Decimal(expected[text]) for text in expected
    }


def test_invalid_numbers_parse_to_null(spark):
    invalid_values = [
        "1,000",
        "abc",
        "inf",
        "12d",
        "1e18",
        "1e999999999",
        ".",
        "-",
        "1 2",
        "\t1",
        "1\n",
        "٣",
    ]
    for parser in (cells.to_money, cells.to_count, cells.to_whole_number):
        assert read(spark, parser, [*invalid_values, None]) == dict.fromkeys(
            [*invalid_values, None]
        )


def test_parses_exponents_of_any_length(spark):
    seven_values = ["7" + "0" * 1500 + "e-1500", "0." + "0" * 1499 + "7e+01500"]
    zero_values = ["0e1000", "-0.0e" + "9" * 400]
    near_zero_values = ["1e-1000", "-5e-" + "9" * 400]
    common_expected = (
        dict.fromkeys(seven_values, 7)
        | dict.fromkeys(zero_values, 0)
        | {"1e1000": None}
    )
    for parser in (cells.to_money, cells.to_count, cells.to_whole_number):
        expected = common_expected | dict.fromkeys(
            near_zero_values, None if parser is cells.to_whole_number else 0
        )
        assert read(spark, parser, expected) == expected
    expected_flags = dict.fromkeys(zero_values, False) | dict.fromkeys(
        near_zero_values, True
    )
    assert read(spark, cells.to_flag, expected_flags) == expected_flags


def test_to_whole_number_rejects_fractions_and_to_count_truncates(spark):
    expected_integers = {
        "007": 7,
        "7.0": 7,
        " -7 ": -7,
        "0.7e1": 7,
        "9" * 18: 10**18 - 1,
        "7.5": None,
    }
    expected_integers |= {
        "7." + "0" * 30 + "1": None,
        "1e-30": None,
        "0.0": 0,
        "700e-2": 7,
    }
    assert read(spark, cells.to_whole_number, expected_integers) == expected_integers
    expected_counts = {"7.0": 7, "7.5": 7, "-7.9": -7, "1.25e1": 12, "7." + "9" * 30: 7}
    assert read(spark, cells.to_count, expected_counts) == expected_counts


def test_codegen_for_three_key_columns_stays_below_jit_limit(spark, capsys):
    df = spark.range(1).selectExpr(*(f"string(id + {n}) AS key{n}" for n in range(3)))
    df.select([cells.to_whole_number(df[name]) for name in df.columns]).explain(
        "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@few_examples
@given(st.lists(st.decimals(-(10**17), 10**17, places=5), min_size=30, max_size=60))
def test_to_money_matches_decimal_rounding(spark, numbers):
    expected = {f"{n:E}": n.quantize(Decimal("0.01"), ROUND_HALF_UP) for n in numbers}
    assert read(spark, cells.to_money, expected) == expected


def test_to_flag_returns_false_only_for_zero_and_false(spark):
    expected = dict.fromkeys(["False", " fAlSe ", "0", "0.0", "-0e5"], False)
    expected |= dict.fromkeys(["True", "1", "2", "no", "1e-30", "false.", None], True)
    assert read(spark, cells.to_flag, expected) == expected


def test_iso_timestamps_preserve_wall_clock_time(spark):
    expected = {
        "2025-05-06": datetime(2025, 5, 6),
        " 2025-05-06T07:08 ": datetime(2025, 5, 6, 7, 8),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-05-06 07:08:09.000001Z": datetime(2025, 5, 6, 7, 8, 9, 1),
        "2025-05-06 07:08:09+05:00": datetime(2025, 5, 6, 7, 8, 9),
    }
    expected |= dict.fromkeys(
        ["2025-02-30", "2025", "today", "2025-5-6", "5/6/2025", "0000-01-01"]
    )
    expected |= dict.fromkeys(
        ["2025-05-06 24:00", "2025-05-06 07:08Z", "2025-05-06 07:08:60"]
    )
    expected |= dict.fromkeys(["2025-05-06 07:08:09.1234567", "2025-05-06T"])
    assert read(spark, cells.to_time, expected) == expected


def test_local_timestamp_formats_are_parsed_strictly(spark):
    expected = {
        "5/6/2025": datetime(2025, 5, 6),
        " 09.03.2025 02:30": datetime(2025, 3, 9, 2, 30),
    }
    expected |= dict.fromkeys(
        ["2/30/2025", "13/1/2025", "5/6/25", "6.5.2025 10:00", "06.05.2025"]
    )
    assert (
        read(
            spark,
            lambda cell: cells.to_time(cell, cells.LOCAL_TIMESTAMP_FORMATS),
            expected,
        )
        == expected
    )


@few_examples
@given(
    st.lists(st.lists(st.text('a ,"\\\n\r#é😀'), min_size=1, max_size=6), min_size=30)
)
def test_split_cells_round_trips_csv_records(spark, rows):
    expected = {to_csv_record(row): row for row in rows}
    assert read(spark, split_cells, expected) == expected
    assert read(spark, cell_count, expected) == {
        text: len(row) for text, row in expected.items()
    }


def test_split_cells_does_not_truncate_long_values(spark):
    row = ["1", 'say "hi",\n' * 100_000, ""]
    assert read(spark, split_cells, [to_csv_record(row)]) == {to_csv_record(row): row}
