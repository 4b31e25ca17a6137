"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from ledgerlens.runtime.scratch import Scratch
from ledgerlens.runtime.session import build_session
from ledgerlens.sources.store import TableStore
from ledgerlens.sources.warehouse import Warehouse
from tests import banks


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Retry a failed task once to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving to expose unintended time zone conversions.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        },
    )
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_bank(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_bank(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def crowded_bank(tmp_path_factory):
    return banks.write_tables(
        tmp_path_factory.mktemp("crowded"), banks.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory):
    return banks.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "store"))


@pytest.fixture
def on_write(monkeypatch):
    """Register a callback for every DataFrame written to scratch space or a table store."""

    def register_callback(callback) -> None:
        for cls, method_name in ((Scratch, "keep"), (TableStore, "_write")):

            def write_with_callback(
                self, df, *args, original_write=getattr(cls, method_name)
            ):
                callback(df)
                return original_write(self, df, *args)

            monkeypatch.setattr(cls, method_name, write_with_callback)

    return register_callback


@pytest.fixture
def rows_written(monkeypatch):
    """Record the row count of each Parquet table that Spark subsequently writes, in order."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(self, path):
        original_write(self, path)
        files = Path(path.removeprefix("file:")).rglob("*.parquet")
        row_counts.append(sum(pq.read_metadata(file).num_rows for file in files))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return row_counts


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
