"""Read a delivery, which consists of a manifest and its raw CSV files."""

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object, lit

from ledgerlens import schemas
from ledgerlens.errors import SourceError
from ledgerlens.functions.columns import create_small_dataframe, union_all
from ledgerlens.runtime.filesystem import HadoopFolder
from ledgerlens.sources.csv_file import CsvFile, parse_header, read_csv_file
from ledgerlens.sources.dataset import Dataset
from ledgerlens.sources.manifest import Source, parse_sources

MANIFEST_FILE = "manifest.json"


class Delivery(ABC):
    """Storage-independent interface that load jobs use to read a delivery."""

    def __init__(self, spark: SparkSession, sources: list[Source]):
        self.spark = spark
        self.sources = sources

    @abstractmethod
    def header(self, source: Source) -> list[str]:
        """Return the source file's unquoted header cells. Raises ``SourceError`` if missing."""

    @abstractmethod
    def records(self, *sources: Source) -> DataFrame:
        """Return ``file_name``, ``record_no`` and ``record_text`` for each non-header record.

        ``record_no`` is unique within a file and preserves record order.
        """

    def stamp(self) -> str | None:
        """Return a fingerprint of the files for change detection, or ``None`` if unavailable."""
        return None

    def source_of(self, table: str) -> Source | None:
        """Return the last source that targets ``table``, since it overwrites any earlier ones."""
        return next(
            (source for source in reversed(self.sources) if source.table == table), None
        )

    def delivered(self, *tables: str) -> list[Source]:
        """Return the sources whose file exists, optionally limited to the given tables."""
        sources = filter(None, map(self.source_of, tables)) if tables else self.sources
        return [source for source in sources if self._has_file(source)]

    def _has_file(self, source: Source) -> bool:
        try:
            self.header(source)
        except SourceError:
            return False
        return True


class FolderDelivery(Delivery):
    """A JSON manifest and a folder of CSV files, on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, manifest_path: str, source_folder: str):
        parent, slash, name = str(manifest_path).rpartition("/")
        manifest = json.loads(
            HadoopFolder(spark, parent + slash or ".").read_text(name)
        )
        super().__init__(spark, parse_sources(manifest))
        self._folder = str(source_folder).rstrip("/")
        self._opened: dict[Source, CsvFile] = {}

    def header(self, source: Source) -> list[str]:
        return self._open(source).header

    def records(self, *sources: Source) -> DataFrame:
        if not sources:
            return create_small_dataframe(self.spark, [], schemas.SOURCE_RECORDS)
        file_dfs = {source.file: self._open(source).records for source in sources}
        return union_all(
            df.withColumn("file_name", lit(name)) for name, df in file_dfs.items()
        )

    def stamp(self) -> str:
        folder = HadoopFolder(self.spark, self._folder)
        return "; ".join(folder.stamp(str(source.file)) for source in self.sources)

    def _open(self, source: Source) -> CsvFile:
        if source not in self._opened:
            file = read_csv_file(self.spark, f"{self._folder}/{source.file}")
            # Generating row ids takes several passes, so record numbers must be stable across them.
            has_id = "id" in source.column_names(file.header)
            self._opened[source] = file if has_id else file.landed()
        return self._opened[source]


class TableDelivery(Delivery):
    """A delivery stored in three landing tables: manifest entries, file headers and records.

    The manifest and its file headers are configuration, so they are collected to the driver.
    Records are never collected.
    """

    def __init__(
        self,
        manifest: DataFrame,
        files: DataFrame,
        records: DataFrame,
        fingerprint: str | None = None,
    ):
        file_name = get_json_object("entry_json", "$.file")
        entries = manifest.withColumn("file_name", file_name).join(
            files, "file_name", "left"
        )
        entries = sorted(entries.collect(), key=lambda entry: entry.entry_no)
        parsed_manifest = {
            entry.entry_key: json.loads(entry.entry_json) for entry in entries
        }
        super().__init__(records.sparkSession, parse_sources(parsed_manifest))
        self._header_texts = {entry.entry_key: entry.header_text for entry in entries}
        self._records, self._stamp = records, fingerprint

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> "TableDelivery":
        """Load a delivery from the ``source_`` tables of a data folder."""
        dataset = Dataset(spark, data_dir)
        tables = map(
            dataset.read, ("source_manifest", "source_files", "source_records")
        )
        return cls(
            *tables, HadoopFolder(spark, data_dir).stamp("source_records.parquet")
        )

    def stamp(self) -> str | None:
        return self._stamp

    def header(self, source: Source) -> list[str]:
        header_text = self._header_texts[source.key]
        if header_text is None:
            raise SourceError(f"file not found: {source.file}")
        return parse_header(header_text)

    def records(self, *sources: Source) -> DataFrame:
        return self._records.filter(
            col("file_name").isin([source.file for source in sources])
        )


def open_delivery(spark: SparkSession, folder: str) -> Delivery:
    """The CSV files of a folder that has a ``manifest.json``, or else its ``source_`` tables."""
    files = HadoopFolder(spark, folder)
    if files.exists(MANIFEST_FILE):
        return FolderDelivery(spark, files.path(MANIFEST_FILE), folder)
    return TableDelivery.at(spark, folder)
