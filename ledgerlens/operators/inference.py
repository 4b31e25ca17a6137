"""Infer the data types of string columns from all of their values."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, when

from ledgerlens.functions import cells
from ledgerlens.functions.columns import quoted_col

# Columns that must remain strings even if their values look numeric, such as phone numbers.
TEXT_COLUMNS = ("name", "email", "phone_number", "status", "transaction_type")

# One bit flag per value type, so aggregating a column's types is order-independent.
_INTEGER, _FRACTION, _TRUTH, _TEXT = 1, 2, 4, 8


def inferred_type(value: Column, column_name: Column) -> Column:
    """Aggregate a column's values to the narrowest common type, or ``empty`` if all are null."""
    type_mask = bit_or(
        when(value.isNull(), 0)
        .when(column_name.isin(*TEXT_COLUMNS), _TEXT)
        .when(cells.is_integer_text(value), _INTEGER)
        .when(cells.to_number(value).isNotNull(), _FRACTION)
        .when(cells.is_boolean_text(value), _TRUTH)
        .otherwise(_TEXT)
    )
    return (
        when(type_mask == 0, "empty")
        .when(type_mask == _INTEGER, "bigint")
        .when(type_mask <= _INTEGER + _FRACTION, "double")
        .when(type_mask == _TRUTH, "boolean")
        .otherwise("string")
    )


def with_inferred_types(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Cast each string column to its inferred type. Inference triggers one scan of ``df``."""
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in exclude
    ]
    if not string_cols:
        return df
    values = df.unpivot(
        [], [quoted_col(name) for name in string_cols], "column_name", "cell"
    )
    dtypes = values.groupBy("column_name").agg(
        inferred_type(col("cell"), col("column_name"))
    )
    return df.withColumns(
        {
            name: quoted_col(name).cast(dtype)
            for name, dtype in dtypes.collect()
            if dtype != "empty"
        }
    )
