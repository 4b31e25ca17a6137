"""Helpers for SQL quoting and common DataFrame transformations."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType


def sql_name(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col(sql_name(name))


def sql_text(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_true(condition: Column | str) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def without_nulls(rows: DataFrame) -> DataFrame:
    """Like ``dropna``, but uses ``IS NOT NULL`` to allow predicate pushdown and shuffle reuse."""
    return rows.where(
        " AND ".join(f"{sql_name(name)} IS NOT NULL" for name in rows.columns)
    )


def cast_decimals_to_double(rows: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Apply last, after all sums and comparisons."""
    decimal_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    return rows.withColumns(
        {name: quoted_col(name).cast("double") for name in decimal_cols}
    )


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match a DDL schema, filling missing columns with null."""
    existing_cols = set(rows.columns)
    return rows.select(
        [
            (quoted_col(field.name) if field.name in existing_cols else lit(None))
            .cast(field.dataType.simpleString())
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        ]
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of config or audit rows that can be read without a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)
