"""Read bank tables and a raw delivery from a data folder, one Parquet file or folder per table."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas
from ledgerlens.errors import MissingTableError
from ledgerlens.functions.columns import conform_to_schema
from ledgerlens.runtime.filesystem import HadoopFolder
from ledgerlens.sources.store import TableStore

_SCHEMAS = schemas.BANK_TABLES | {
    "load_audit": schemas.LOAD_AUDIT,
    "fraud_reviews": schemas.FRAUD_REVIEWS,
    "source_manifest": schemas.SOURCE_MANIFEST,
    "source_files": schemas.SOURCE_FILES,
    "source_records": schemas.SOURCE_RECORDS,
}
STREAM_BATCH_BYTES = 256 * 2**30


class Dataset:
    """Reads the tables of a data folder with their declared schemas.

    Bank tables are stored as ``bank_<name>.parquet``, all others as ``<name>.parquet``.
    The folder may also be a table store, such as the output of a refresh. In that case, tables
    without a standalone file are read from the store.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{_file_name(table)}"

    def has_file(self, table: str) -> bool:
        return self._files.exists(_file_name(table))

    def is_stored(self, table: str) -> bool:
        """Return whether the table should be read from the folder's table store."""
        return self._files.exists("tables") and not self.has_file(table)

    def read(self, table: str) -> DataFrame:
        if self.is_stored(table):
            name = schemas.AUDIT_TABLE if table == "load_audit" else table
            return conform_to_schema(self.store.read(name), _SCHEMAS[table])
        return self.spark.read.schema(_SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str, batch_bytes: int = STREAM_BATCH_BYTES) -> DataFrame:
        """Stream the table's files, with a soft limit of ``batch_bytes`` per micro-batch."""
        if self.is_stored(table):
            raise MissingTableError(
                f"A stream needs arriving files, in {self.path(table)}"
            )
        # The file source rejects a single file path, but accepts a glob pattern that matches it.
        pattern = f"{self.folder}/{{{_file_name(table)}}}"
        reader = self.spark.readStream.schema(_SCHEMAS[table])
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(pattern)

    def bank_tables(self) -> dict[str, DataFrame]:
        return {table: self.read(table) for table in schemas.BANK_TABLES}

    @cached_property
    def store(self) -> TableStore:
        return TableStore(self.spark, self.folder)

    @cached_property
    def _files(self) -> HadoopFolder:
        return HadoopFolder(self.spark, self.folder)

    @cached_property
    def users(self) -> DataFrame:
        return self.read("users")

    @cached_property
    def cards(self) -> DataFrame:
        return self.read("cards")

    @cached_property
    def transactions(self) -> DataFrame:
        return self.read("transactions")


def _file_name(table: str) -> str:
    return (
        f"bank_{table}.parquet" if table in schemas.BANK_TABLES else f"{table}.parquet"
    )
