"""Read a corpus folder's Parquet tables: documents, labels, benchmark, embeddings and pages."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the file or folder ``<table>.parquet`` from any file system that Spark supports."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)
