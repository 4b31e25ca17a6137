"""A table store that also exports its published tables for downstream consumers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.columns import sql_name
from ledgerlens.sources.csv_export import read_csv_export, write_csv
from ledgerlens.sources.database import Database
from ledgerlens.sources.store import TableStore


class Warehouse(TableStore):
    """Publishes tables to the store, to ``<root>/csv/<table>`` and to two optional targets.

    Args:
        database: a relational database that receives a copy of each table.
        namespace: a catalog database in which to create a view of each table. Views are replaced
            atomically, so SQL users in any session always see a complete table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: Database | None = None,
        namespace: str | None = None,
    ):
        super().__init__(spark, root)
        self.exports = f"{self.root}/csv"
        self.database = database
        self.namespace = namespace

    def publish(
        self,
        name: str,
        df: DataFrame,
        check: Callable[[], None] | None = None,
        progress: dict | None = None,
    ) -> DataFrame:
        """Overwrite the table in every target and return its stored rows.

        Exports are built from the stored table, so no target is modified unless ``check`` passes.
        """
        self.replace(name, df, check=check, progress=progress)
        stored_df = self.read(name)
        write_csv(stored_df, self.exports, name)
        if self.database:
            self.database.replace_table(stored_df, name)
        if self.namespace:
            (path,) = self.paths(name)
            view = f"{self.namespace}.{sql_name(name)}"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS TABLE parquet.{sql_name(path)}"
            )
        return stored_df

    def read_export(self, name: str) -> DataFrame:
        """Read the table back from its CSV export."""
        return read_csv_export(self.spark, self.exports, name, self.read(name).schema)
