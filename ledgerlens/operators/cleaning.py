"""Convert raw records to typed tables. Coercion rules are selected by column name alone.

Every step preserves all rows and skips columns that are not in the table.
"""

import re
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, zeroifnull

from ledgerlens.functions import cells
from ledgerlens.functions.columns import quoted_col, sql_name
from ledgerlens.functions.records import is_blank, split_cells
from ledgerlens.operators.inference import with_inferred_types
from ledgerlens.operators.ordered import with_row_number
from ledgerlens.sources.delivery import Delivery
from ledgerlens.sources.manifest import Source

# Columns that are typed by name, regardless of which table they appear in.
KEY_COLUMNS = (
    "id",
    "user_id",
    "from_card_id",
    "to_card_id",
    "card_id",
    "transaction_id",
)
FLAG_COLUMNS = ("is_vip", "is_blocked")
MONEY_COLUMNS = ("amount", "total_balance", "balance", "limit_amount", "total_amount")
COUNT_COLUMNS = ("total_transactions", "flagged_transactions")
NUMBER_COLUMNS = MONEY_COLUMNS + COUNT_COLUMNS
# Also matches non-timestamp columns such as ``updated_by``, whose text is then coerced to null.
TIME_COLUMN_PATTERN = "_at$|date"

# Metadata about each row's source record. Cleaning leaves these columns unchanged.
PROVENANCE_COLUMNS = RECORD_NO, RECORD_TEXT, CELL_COUNT = (
    "_record_no",
    "_record_text",
    "_cell_count",
)


def get_coercion_kind(name: str, non_time_columns: Collection[str] = ()) -> str:
    """Return the lossy coercion applied to a column: ``flag``, ``number``, ``time`` or ``none``."""
    if name in FLAG_COLUMNS:
        return "flag"
    if name in NUMBER_COLUMNS:
        return "number"
    return (
        "time"
        if re.search(TIME_COLUMN_PATTERN, name) and name not in non_time_columns
        else "none"
    )


def parse_records(records: DataFrame, header: Sequence[str]) -> DataFrame:
    """Parse non-blank records into one string column per header cell, plus ``PROVENANCE_COLUMNS``.

    Missing-value tokens become null, and short records are padded with nulls.
    """
    record_text = col("record_text")
    tokenized = records.filter(~is_blank(record_text)).withColumn(
        "cells", split_cells(record_text)
    )
    value_exprs = [
        cells.null_if_missing_sql(f"get(cells, {index})")
        for index in range(len(header))
    ]
    parsed = tokenized.selectExpr(
        *value_exprs, "record_no", "record_text", "size(cells)"
    )
    return parsed.toDF(*header, *PROVENANCE_COLUMNS)


def decode_columns(df: DataFrame, source: Source) -> DataFrame:
    """Rename coded columns to their manifest names in one pass. Other columns are unchanged."""
    return df.toDF(*map(source.decode, df.columns))


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip whitespace around column names and add a numeric suffix to any resulting duplicates."""
    return df.toDF(*deduplicate_names(name.strip() for name in df.columns))


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Make names case-insensitively unique for Spark: ``a, A, a`` becomes ``a, A_2, a_3``."""
    unique_names: dict[str, str] = {}
    for name in names:
        candidate, suffix = name or "unnamed", 1
        while candidate.lower() in unique_names:
            suffix += 1
            candidate = f"{name or 'unnamed'}_{suffix}"
        unique_names[candidate.lower()] = candidate
    return list(unique_names.values())


def ensure_id(df: DataFrame, order_by: str = RECORD_NO) -> DataFrame:
    """Prepend an ``id`` column numbered 1 to N in ``order_by`` order, unless one already exists."""
    if "id" in df.columns:
        return df
    names = deduplicate_names(["id", *df.columns])
    numbered = with_row_number(df.toDF(*names[1:]), "id", order_by)
    return numbered.selectExpr(*map(sql_name, names))


def coerce_keys(df: DataFrame, columns: Collection[str] = KEY_COLUMNS) -> DataFrame:
    """Coerce keys to 64-bit integers. Invalid values become null."""
    return _convert_columns(df, columns, cells.to_whole_number)


def coerce_flags(
    df: DataFrame,
    columns: Collection[str] = FLAG_COLUMNS,
    missing_as: bool | None = True,
) -> DataFrame:
    """Coerce flags to booleans by truthiness. Note that missing values become true by default."""
    return _convert_columns(df, columns, lambda cell: cells.to_flag(cell, missing_as))


def coerce_numeric_null(
    df: DataFrame, columns: Collection[str] = NUMBER_COLUMNS
) -> DataFrame:
    """Coerce money to two decimal places and truncate counts. Invalid values become null."""
    count_columns = set(columns) & set(COUNT_COLUMNS)
    with_money = _convert_columns(df, set(columns) - count_columns, cells.to_money)
    return _convert_columns(with_money, count_columns, cells.to_count)


def coerce_numeric_zero(
    df: DataFrame, columns: Collection[str] = NUMBER_COLUMNS
) -> DataFrame:
    """Like ``coerce_numeric_null``, but missing and invalid values become 0."""
    numeric_columns = [name for name in df.columns if name in columns]
    if not numeric_columns:
        return df
    parsed = coerce_numeric_null(df, numeric_columns)
    return parsed.withColumns(
        {name: zeroifnull(quoted_col(name)) for name in numeric_columns}
    )


def coerce_timestamps(
    df: DataFrame,
    formats: Sequence[cells.TimestampFormat] = (cells.ISO,),
    exclude: Collection[str] = (),
) -> DataFrame:
    """Parse columns with timestamp-like names, except ``exclude``. Invalid values become null."""
    columns = [
        name for name in df.columns if get_coercion_kind(name, exclude) == "time"
    ]
    return _convert_columns(df, columns, lambda cell: cells.to_time(cell, formats))


def normalize_column_names(df: DataFrame, source: Source) -> DataFrame:
    """Decode column names, then trim them. A whitespace-padded code is trimmed but not decoded."""
    return trim_headers(decode_columns(df, source))


def coerce_values(df: DataFrame, source: Source) -> DataFrame:
    """Coerce the flag, numeric and timestamp columns of a source."""
    formats = cells.LOCAL_TIMESTAMP_FORMATS if source.local_times else (cells.ISO,)
    return coerce_timestamps(
        coerce_numeric_zero(coerce_flags(df)), formats, source.not_times
    )


def clean_table(df: DataFrame, source: Source) -> DataFrame:
    """Normalize the column names and types of ``parse_records`` output, adding ``id`` if missing."""
    typed = coerce_values(coerce_keys(normalize_column_names(df, source)), source)
    if source.infer_types:
        typed = with_inferred_types(typed, exclude=PROVENANCE_COLUMNS)
    return ensure_id(typed)


def clean_source(delivery: Delivery, source: Source) -> DataFrame:
    """Parse and clean all non-blank records of a delivered source."""
    return clean_table(
        parse_records(delivery.records(source), delivery.header(source)), source
    )


def _convert_columns(
    df: DataFrame, columns: Collection[str], convert: Callable[[Column], Column]
) -> DataFrame:
    present_columns = [name for name in df.columns if name in columns]
    if not present_columns:
        return df
    return df.withColumns(
        {name: convert(quoted_col(name).cast("string")) for name in present_columns}
    )
