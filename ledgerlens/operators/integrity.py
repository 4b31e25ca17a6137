"""Detect key constraint violations, since Parquet does not enforce constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, expr, isnotnull, lit

from ledgerlens.constraints import BANK_CONSTRAINTS, INT_RANGE, Constraints
from ledgerlens.functions.cells import to_whole_number
from ledgerlens.functions.columns import sql_name, sql_text, union_all
from ledgerlens.operators.integrity_report import violating_values
from ledgerlens.operators.joins import skew_aware_join
from ledgerlens.runtime.scratch import Scratch


def downcast_keys(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Downcast string or numeric key columns to 32-bit integers.

    Returns the full DataFrame with invalid keys set to null, and a DataFrame of violations
    containing the ``id_columns``, ``column_name``, ``raw_value`` and ``problem``.
    """
    raw_df = df.withColumns({name: col(name).cast("string") for name in columns})
    cast_df = raw_df.withColumns(
        {c: to_whole_number(col(c)).try_cast("int") for c in columns}
    )
    problem_expr = f"""
        CASE WHEN raw_value IS NULL THEN 'missing'
             WHEN _number IS NULL THEN 'not_integer'
             WHEN _number NOT {INT_RANGE} THEN 'out_of_range' END"""
    violations = (
        raw_df.unpivot(list(id_columns), list(columns), "column_name", "raw_value")
        .filter(r"raw_value IS NULL OR raw_value NOT RLIKE r'\A\d{1,9}\z'")
        .withColumn("_number", to_whole_number(col("raw_value")))
        .withColumn("problem", expr(problem_expr))
        .filter("problem IS NOT NULL")
        .drop("_number")
    )
    return cast_df, violations


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``null_rows`` count per ``column_name``, including columns with no nulls."""
    counts = df.selectExpr(*(f"count_if({name} IS NULL) AS {name}" for name in columns))
    return counts.unpivot([], list(columns), "column_name", "null_rows")


def check_primary_key(df: DataFrame, key: str = "id") -> DataFrame:
    """Return duplicate non-null keys with their ``occurrences``."""
    counts = df.filter(isnotnull(key)).groupBy(key).agg(count("*").alias("occurrences"))
    return counts.filter("occurrences > 1")


def check_foreign_key(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    key: str = "id",
    child_key: str = "id",
) -> DataFrame:
    """Return values of ``column`` missing from ``parent``, with child count and lowest child id.

    Child and parent rows are counted per value in a single aggregation, avoiding a sort or join.
    """
    references = child.select(
        col(column).alias("value"),
        col(child_key).alias("child"),
        lit(True).alias("refers"),
    )
    parent_keys = parent.select(col(key).alias("value"), lit(False).alias("refers"))
    missing_id = (
        col("value").try_cast(references.schema["value"].dataType).alias("missing_id")
    )
    return (
        references.unionByName(parent_keys, allowMissingColumns=True)
        .filter("value IS NOT NULL")
        .groupBy("value")
        .agg(
            bool_and("refers").alias("is_missing"),
            count("*").alias("child_rows"),
            F.min("child").alias("first_child_id"),
        )
        .filter("is_missing")
        .select(missing_id, "child_rows", "first_child_id")
    )


def duplicate_keys(
    tables: Mapping[str, DataFrame], constraints: Constraints = BANK_CONSTRAINTS
) -> DataFrame:
    """Return duplicate primary keys per table, with ``occurrences`` and distinct row ``versions``.

    Only the keys are shuffled to find duplicates. Full rows are compared only for those keys.
    """
    primary_keys = constraints.among(tables).primary_keys
    violations = violating_values(tables, Constraints(primary_keys))
    violations = Scratch(violations.sparkSession, "duplicate-keys").keep(violations)

    def count_rows_per_version(table: str, key: str) -> DataFrame:
        duplicates = violations.filter(col("table_name") == table).select(
            col("value").alias(key)
        )
        return (
            skew_aware_join(tables[table], duplicates, key, "left_semi")
            .groupBy(*map(sql_name, tables[table].columns))
            .agg(count("*").alias("_copies"))
            .selectExpr(f"{sql_text(table)} AS table_name", f"{key} AS id", "_copies")
        )

    return (
        union_all(
            count_rows_per_version(table, key) for table, key in primary_keys.items()
        )
        .groupBy("table_name", "id")
        .agg(F.sum("_copies").alias("occurrences"), count("*").alias("versions"))
    )


def find_orphan_keys(
    tables: Mapping[str, DataFrame], constraints: Constraints = BANK_CONSTRAINTS
) -> DataFrame:
    """Run ``check_foreign_key`` for every foreign key, labelling results by ``constraint_name``.

    Spark runs a union of co-partitioned inputs in shared tasks. Rebalancing each check's output
    makes the checks run in separate tasks.
    """
    primary_keys = constraints.primary_keys
    return union_all(
        check_foreign_key(
            tables[fk.table],
            fk.column,
            tables[fk.parent],
            primary_keys[fk.parent],
            primary_keys[fk.table],
        )
        .hint("rebalance")
        .selectExpr(f"{sql_text(fk.name)} AS constraint_name", "*")
        for fk in constraints.among(tables).foreign_keys
    )
