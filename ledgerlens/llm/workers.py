"""Run NumPy and Arrow code over size-limited slices of text inside Spark tasks."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import DataType

import ledgerlens
from ledgerlens.runtime.filesystem import SubfolderManager
from ledgerlens.runtime.scratch import new_scratch_path

# Bounds task memory, since intermediate arrays are tens of times larger than their input text.
SLICE_BYTES = 2**21
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and set a small Arrow batch size unless one is configured.

    Spark's default lets a batch grow to 64 MB, and the JVM and Python worker hold several copies.
    """
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES * 3 // 4)


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on all executors, including those added later."""
    context = spark.sparkContext
    if context in _prepared_contexts:
        return
    package_dir = Path(ledgerlens.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = SubfolderManager(spark, new_scratch_path(spark, "library"))
    name = f"{folder.fresh('ledgerlens')}.zip"
    folder.create_file(name, archive.getvalue())
    context.addPyFile(folder.path(name))
    _prepared_contexts.add(context)


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def map_texts(
    spark: SparkSession,
    compute: Callable[[pa.Array], pa.Array],
    result_type: str | DataType,
) -> Column:
    """Return a column that applies ``compute`` to each row's full ``text`` in an Arrow UDF.

    Only the text is serialized to Python; other columns stay in the JVM. Unnest array results with
    an outer generator such as ``explode_outer``, or Spark adds a filter that re-evaluates the UDF.
    """
    prepare_workers(spark)

    @arrow_udf(result_type)
    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    return compute_batch(sanitized_text())


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices with up to ``SLICE_BYTES`` of text, or one oversized text."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < len(texts):
        limit = ends[start] - sizes[start] + SLICE_BYTES
        stop = max(int(np.searchsorted(ends, limit, "right")), start + 1)
        yield slice(start, stop)
        start = stop
    # Python workers are reused across tasks, so release memory that the next task may not need.
    pa.default_memory_pool().release_unused()
