"""Materialize intermediate results in shared storage so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ledgerlens.runtime.filesystem import SubfolderManager


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return (
        f"{get_scratch_root(spark).rstrip('/')}/ledgerlens/{prefix}-{uuid.uuid4().hex}"
    )


class Scratch:
    """Truncates lineage by materializing DataFrames as Parquet in shared storage.

    Unlike a checkpoint, a Parquet table has accurate size statistics, so Spark picks the next join
    strategy without relying on estimates whose errors compound over iterations. When used as a
    context manager, it deletes all of its tables on exit.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = SubfolderManager(spark, new_scratch_path(spark, prefix))
        self._names: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._names)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and return a DataFrame backed by the written files."""
        name = self._folder.fresh("table")
        rows.write.parquet(self._folder.path(name))
        materialized_df = self._spark.read.schema(rows.schema).parquet(
            self._folder.path(name)
        )
        self._names[materialized_df] = name
        return materialized_df

    def measure(
        self, rows: DataFrame, /, *columns: str, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like ``keep``, but also return aggregate metrics observed during the write.

        If ``columns`` are given, only those are stored. Metrics can still reference any column.
        """
        observation = Observation()
        metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
        observed_df = rows.observe(observation, *metric_exprs)
        return (
            self.keep(observed_df.select(*columns) if columns else observed_df),
            observation.get,
        )

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files backing materialized DataFrames, which must not be read again."""
        for df in dfs:
            if df in self._names:
                self._folder.discard(self._names.pop(df))
