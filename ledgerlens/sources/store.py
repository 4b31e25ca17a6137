"""Versioned Parquet table store with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist. To avoid this, every
write goes to a new folder and is committed by a small version file that references it::

    <root>/tables/<name>/versions/0000000002.json
    <root>/tables/<name>/data/rows-<id>/[table_bucket=<n>/]part-*.parquet

Commits move no data, so they also work on object stores. Each table supports one writer at a time.
"""

import dataclasses
import json
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, explode, expr, lit
from pyspark.sql.types import StructType

from ledgerlens.errors import MissingTableError
from ledgerlens.functions.columns import create_small_dataframe
from ledgerlens.runtime.filesystem import SubfolderManager

# Bucket numbers are clamped to plus or minus this value.
MAX_ABS_BUCKET = 2**18
# A bucket's size tier is compacted when it has more folders than this. Folders share a tier
# if their sizes are below one megabyte, or within the same power of eight.
MAX_FOLDERS_PER_TIER = 8
# Number of versions a reader can lag behind before its files may be deleted.
RETAINED_VERSIONS = 20
_BUCKET_COLUMN = "table_bucket"
# Number of copies of a row that a folder adds. Negative for retractions; defaults to 1 if absent.
_MULTIPLICITY_COLUMN = "table_copies"


def id_range_bucket_sql(column: str) -> str:
    """Return SQL that buckets ids in ranges of about 17 million, so recent ids span few buckets."""
    return f"shiftright({column}, 24)"


def folder_name(table: str) -> str:
    """Escape a table name as a single folder name, so names from manifests cannot act as paths."""
    return (
        re.sub(r"[^\w-]|\A_", lambda match: f"~{match[0].encode().hex()}", table) or "~"
    )


@dataclasses.dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    folders: Sequence[str] = ()
    bucket_by: str | None = None
    progress: dict = dataclasses.field(default_factory=dict)
    written: Sequence[str] = ()
    is_revised: bool = False

    def without(self, folders: Sequence[str]) -> "_Version":
        return dataclasses.replace(
            self, folders=sorted(set(self.folders) - set(folders))
        )


class TableStore:
    """A store of named tables with atomic writes.

    Writes accept ``progress``, a small JSON object that is committed together with the rows. Jobs
    use it to record which input they have processed, which makes reruns idempotent.

    A table may have ``bucket_by``, an integer SQL expression over its key. Updates then read
    only the affected buckets.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = SubfolderManager(spark, root)
        self.root = self._folder.location
        self._last_used: dict[str, dict[str, int]] = defaultdict(dict)

    def exists(self, name: str) -> bool:
        return self._folder.exists(self._version_file(name, 1))

    def progress(self, name: str) -> dict:
        """Return the progress metadata committed since the table was last replaced."""
        return self._latest(name).progress

    def paths(self, name: str) -> list[str]:
        """Return the current version's data paths. The table's other data folders are obsolete."""
        return [self._folder.path(folder) for folder in self._existing(name).folders]

    def superseded(
        self, name: str, retained_versions: int = RETAINED_VERSIONS
    ) -> list[str]:
        """Return the folders referenced only by versions older than the current and retained ones.

        Readers of current or retained versions do not need them, and in-progress writes are never
        included. Deleting them is left to the tools that manage the storage.
        """
        latest = self._existing(name).number
        last_used = {
            _get_write_root(folder): number
            for number in range(1, latest + 1)
            for folder in self._load(name, number).folders
        }
        expired = (
            f
            for f, number in last_used.items()
            if latest - number > max(retained_versions, 0)
        )
        return [
            self._folder.path(folder)
            for folder in expired
            if self._folder.exists(folder)
        ]

    def read(
        self, name: str, near: DataFrame | None = None, before_last_write: bool = False
    ) -> DataFrame:
        """Read the table's latest version, or the previous one if ``before_last_write`` is set.

        If ``near`` is given, buckets that none of its rows map to may be pruned.
        """
        version = self._existing(name)
        if before_last_write:
            version = self._load(name, version.number - 1)
        return self._rows(
            version,
            version.folders if near is None else _find_affected_folders(version, near),
        )

    def last_written(self, name: str) -> DataFrame:
        """Return the rows written by the table's latest commit."""
        version = self._existing(name)
        return self._rows(version, version.written)

    def create(
        self, name: str, schema: StructType | str, bucket_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(name):
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self._commit(name, _Version(1, schema.jsonValue(), (), bucket_by))

    def replace(
        self,
        name: str,
        rows: DataFrame,
        *,
        bucket_by: str | None = None,
        progress: dict | None = None,
        check: Callable[[], None] | None = None,
    ) -> None:
        """Overwrite the table's schema and rows.

        ``check`` runs after the write and can raise to abort the commit.
        """
        empty_version = _Version(self._latest(name).number, bucket_by=bucket_by)
        self._extend(name, empty_version, rows, progress, check)

    def append(
        self, name: str, rows: DataFrame, *, progress: dict | None = None
    ) -> None:
        """Append rows, creating the table if needed. New columns are null in existing rows."""
        self._extend(name, self._compacted(name), rows, progress)

    def revise(
        self,
        name: str,
        old_df: DataFrame,
        new_df: DataFrame,
        *,
        progress: dict | None = None,
    ) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the delta.

        Inserts and retractions are merged on read. Best for frequent small changes.
        """
        version = self._compacted(name)
        if version.folders:
            changes_df = new_df.withColumn(_MULTIPLICITY_COLUMN, lit(1)).unionByName(
                old_df.withColumn(_MULTIPLICITY_COLUMN, lit(-1))
            )
            version = dataclasses.replace(version, is_revised=True)
            new_df = _sum_multiplicities(changes_df)
        self._extend(name, version, new_df, progress)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        *,
        progress: dict | None = None,
    ) -> None:
        """Insert ``rows``, replacing stored rows with the same key. Key comparison is null-safe.

        Affected buckets are rewritten (copy-on-write), so there is no read overhead. Best for bulk
        changes.
        """
        version = self._existing(name)
        affected_folders = _find_affected_folders(version, rows)
        join_condition = [expr(f"stored.{column} <=> fresh.{column}") for column in key]
        existing_df = self._rows(version, affected_folders).alias("stored")
        unmatched_df = existing_df.join(
            rows.alias("fresh"), join_condition, "left_anti"
        )
        merged_df = unmatched_df.unionByName(rows, allowMissingColumns=True)
        self._extend(name, version.without(affected_folders), merged_df, progress)

    def _compacted(self, name: str) -> _Version:
        """Compact any size tier the last write pushed over the limit and return the latest version.

        Each row is rewritten once per tier, and each bucket keeps only a few folders per tier.
        """
        version = self._latest(name)
        buckets = defaultdict(list)
        tiers = defaultdict(list)
        for folder in version.folders:
            buckets[_parse_bucket(folder)].append(folder)
        for bucket in set(map(_parse_bucket, version.written)):
            if len(buckets[bucket]) > MAX_FOLDERS_PER_TIER:
                for folder in buckets[bucket]:
                    size_mb = self._folder.size(folder) >> 20
                    tiers[bucket, (size_mb.bit_length() + 2) // 3].append(folder)
        to_compact = [
            f
            for tier in tiers.values()
            if len(tier) > MAX_FOLDERS_PER_TIER
            for f in tier
        ]
        if not to_compact:
            return version
        rows = self._scan(version, to_compact)
        rows = rows if version.bucket_by else rows.hint("rebalance")
        self._extend(name, version.without(to_compact), rows, None)
        return self._latest(name)

    def _extend(
        self,
        name: str,
        base_version: _Version,
        rows: DataFrame,
        progress: dict | None,
        check: Callable[[], None] | None = None,
    ) -> None:
        """Write ``rows`` and commit a version that adds them to the folders of ``base_version``."""
        folder = self._folder.fresh(f"tables/{folder_name(name)}/data/rows")
        try:
            written_folders = self._write(rows, folder, base_version.bucket_by)
            if check:
                check()
        except Exception:
            self._folder.discard(folder)
            raise
        version = _Version(
            base_version.number + 1,
            rows.drop(_MULTIPLICITY_COLUMN).schema.jsonValue(),
            [*base_version.folders, *written_folders],
            base_version.bucket_by,
            base_version.progress | (progress or {}),
            written_folders,
            base_version.is_revised,
        )
        self._commit(name, version)
        self._drop_superseded(name, version, folder)

    def _drop_superseded(self, name: str, version: _Version, write_root: str) -> None:
        """Delete expired folders so that a long-running writer does not fill the disk.

        Only folders created by this writer are deleted.
        """
        last_used = self._last_used[name]
        in_use = {write_root, *map(_get_write_root, version.folders)}
        last_used.update(dict.fromkeys(in_use, version.number))
        for folder, number in list(last_used.items()):
            if version.number - number > RETAINED_VERSIONS:
                self._folder.discard(folder)
                del last_used[folder]

    def _write(self, rows: DataFrame, folder: str, bucket_by: str | None) -> list[str]:
        if bucket_by is None:
            rows.write.parquet(self._folder.path(folder))
            return [folder]
        # Rebalancing coalesces a small bucket into one file and splits a large one across several.
        bucketed_df = rows.withColumn(_BUCKET_COLUMN, expr(_bucket_sql(bucket_by)))
        writer = bucketed_df.hint("rebalance", _BUCKET_COLUMN).write.partitionBy(
            _BUCKET_COLUMN
        )
        writer.parquet(self._folder.path(folder))
        return [
            f"{folder}/{part}"
            for part in self._folder.names(folder)
            if _BUCKET_COLUMN in part
        ]

    def _rows(self, version: _Version, folders: Sequence[str]) -> DataFrame:
        rows = self._scan(version, folders)
        if not version.is_revised:
            return rows
        exploded_copies = explode(array_repeat(lit(0), col(_MULTIPLICITY_COLUMN)))
        return rows.withColumn(_MULTIPLICITY_COLUMN, exploded_copies).drop(
            _MULTIPLICITY_COLUMN
        )

    def _scan(self, version: _Version, folders: Sequence[str]) -> DataFrame:
        """Read the folders. For a revised table, return distinct rows with net multiplicities."""
        schema = StructType.fromJson(version.schema).toNullable()
        if version.is_revised:
            schema.add(_MULTIPLICITY_COLUMN, "integer")
        if not folders:
            return create_small_dataframe(self.spark, [], schema)
        rows = self.spark.read.schema(schema).parquet(*map(self._folder.path, folders))
        return _sum_multiplicities(rows) if version.is_revised else rows

    def _commit(self, name: str, version: _Version) -> None:
        version_json = json.dumps(dataclasses.asdict(version))
        self._folder.create_text(self._version_file(name, version.number), version_json)

    def _existing(self, name: str) -> _Version:
        version = self._latest(name)
        if version.number == 0:
            raise MissingTableError(
                f"Table {name} has never been loaded into {self.root}"
            )
        return version

    def _latest(self, name: str) -> _Version:
        """Find the latest version by exponential search, avoiding a full directory listing.

        This relies on versions being numbered consecutively from 1.
        """

        def is_missing(number: int) -> bool:
            return not self._folder.exists(self._version_file(name, number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return self._load(name, latest) if latest else _Version()

    def _load(self, name: str, number: int) -> _Version:
        return _Version(
            **json.loads(self._folder.read_text(self._version_file(name, number)))
        )

    @staticmethod
    def _version_file(name: str, number: int) -> str:
        return f"tables/{folder_name(name)}/versions/{number:010d}.json"


def _sum_multiplicities(rows: DataFrame) -> DataFrame:
    total = expr(
        f"int(sum(coalesce({_MULTIPLICITY_COLUMN}, 1))) AS {_MULTIPLICITY_COLUMN}"
    )
    return (
        rows.groupBy(rows.drop(_MULTIPLICITY_COLUMN).columns)
        .agg(total)
        .filter(f"{_MULTIPLICITY_COLUMN} <> 0")
    )


def _bucket_sql(bucket_by: str) -> str:
    return f"least(greatest(coalesce({bucket_by}, 0), -{MAX_ABS_BUCKET}), {MAX_ABS_BUCKET})"


def _parse_bucket(folder: str) -> str:
    return folder.partition(f"/{_BUCKET_COLUMN}=")[2]


def _get_write_root(folder: str) -> str:
    """Return a write's root folder, which contains all of its bucket partitions."""
    return folder.partition(f"/{_BUCKET_COLUMN}=")[0]


def _find_affected_folders(version: _Version, rows: DataFrame) -> Sequence[str]:
    """Return the folders of the buckets that ``rows`` map to. Only bucket numbers are collected."""
    if len(set(map(_parse_bucket, version.folders))) <= 1:
        return version.folders
    buckets = rows.selectExpr(_bucket_sql(version.bucket_by)).distinct().collect()
    affected_buckets = {str(bucket) for (bucket,) in buckets}
    return [
        folder
        for folder in version.folders
        if _parse_bucket(folder) in affected_buckets
    ]
