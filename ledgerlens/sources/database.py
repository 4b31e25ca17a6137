"""Publish tables to a relational database over JDBC."""

import re
import warnings
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from graphlib import TopologicalSorter
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, raise_error

from ledgerlens.constraints import Constraints

WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC connection.

    Attributes:
        url: the JDBC URL, which must be reachable from every executor.
        options: additional options for Spark's JDBC source, such as ``user`` and ``password``.
        connections: the maximum number of concurrent connections per write.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def replace_table(self, df: DataFrame, table: str) -> None:
        """Drop and recreate ``table`` with the schema and rows of ``df``.

        Each task commits independently, so a task that is lost after committing writes duplicates
        when retried. To catch this, the row count is validated and the write retried on a mismatch.
        """
        if not re.fullmatch(r"\w+(\.\w+)*", table):
            raise ValueError(f"{table!r} is not a plain table name")
        _warn_unless_utc(df)
        expected_count = df.count()
        options = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.options,
        }
        for _ in range(WRITE_ATTEMPTS):
            df.write.jdbc(self.url, table, "overwrite", options | {"truncate": "false"})
            actual_count = self.count(df.sparkSession, table)
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"Database table {table} holds {actual_count} rows, not {expected_count}"
        )

    def replace_with_constraints(
        self, tables: Mapping[str, DataFrame], constraints: Constraints
    ) -> None:
        """Replace tables that already satisfy ``constraints``, then add primary and foreign keys.

        Child tables are replaced first, which also drops the foreign keys from the previous run.
        Keys are added after all rows are loaded, so that each index is built in a single pass.
        """
        constraints = constraints.among(tables)
        parents_first = list(TopologicalSorter(constraints.parents()).static_order())
        for table in reversed(parents_first):
            key_columns = constraints.key_columns(table)
            self.replace_table(
                tables[table].withColumns(
                    {k: _non_nullable_key(k) for k in key_columns}
                ),
                table,
            )

        for table in parents_first:
            spark = tables[table].sparkSession
            quote = self._dialect(spark).quoteIdentifier
            ddl_prefix, pk = (
                f"ALTER TABLE {table} ADD CONSTRAINT",
                constraints.primary_keys[table],
            )
            statements = [f"{ddl_prefix} pk_{table} PRIMARY KEY ({quote(pk)})"]
            statements += [
                f"{ddl_prefix} {fk.name} FOREIGN KEY ({quote(fk.column)}) "
                f"REFERENCES {fk.parent} ({quote(constraints.primary_keys[fk.parent])})"
                for fk in constraints.foreign_keys_of(table)
            ]
            self.execute(spark, *statements)

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute SQL statements on the database, each in its own transaction."""
        jvm = spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self.options, "url": self.url, "dbtable": "none"}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        with closing(
            self._dialect(spark).createConnectionFactory(options).apply(-1)
        ) as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    def count(self, spark: SparkSession, table: str) -> int:
        """Return the table's row count, pushing the aggregation down to the database."""
        return self.read_table(
            spark, f"(SELECT COUNT(*) AS n FROM {table}) counted"
        ).first()[0]

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        partition_column: str = "id",
        bounds: Sequence[int] = (),
    ) -> DataFrame:
        """Read a table, range-partitioned on ``partition_column`` at the ascending ``bounds``."""
        predicates = None
        if bounds:
            key = self._dialect(spark).quoteIdentifier(partition_column)
            predicates = [
                f"{key} IS NULL OR {key} < {bounds[0]}",
                *(
                    f"{key} >= {low} AND {key} < {high}"
                    for low, high in pairwise(bounds)
                ),
                f"{key} >= {bounds[-1]}",
            ]
        options = {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.options}
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def _dialect(self, spark: SparkSession):
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)


def _non_nullable_key(key: str) -> Column:
    """Cast a key to a non-nullable 32-bit integer, so that Spark declares it ``NOT NULL``."""
    return coalesce(col(key).cast("int"), raise_error(f"{key} is null"), lit(0))


def _warn_unless_utc(df: DataFrame) -> None:
    """Warn if ``df`` has ``timestamp_ntz`` columns and the JVM time zone is not UTC.

    Spark's generic JDBC dialect converts these values using the JVM's default time zone.
    """
    zone = df.sparkSession._jvm.java.util.TimeZone.getDefault()
    is_utc = zone.getRawOffset() == 0 and not zone.useDaylightTime()
    if not is_utc and "timestamp_ntz" in dict(df.dtypes).values():
        warnings.warn(
            f"Spark's JVM runs in {zone.getID()}, so times may be shifted in the database. "
            "Start all of its JVMs with -Duser.timezone=UTC.",
            stacklevel=3,
        )
