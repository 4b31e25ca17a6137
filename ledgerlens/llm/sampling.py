"""Size-limited stratified sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    octet_length,
    xxhash64,
)

from ledgerlens.functions.columns import create_small_dataframe, without_nulls
from ledgerlens.llm.workers import sanitized_text
from ledgerlens.runtime.scratch import Scratch


@dataclass(frozen=True)
class SampleLimit:
    """Maximum sample size: ``rows`` texts and ``text_bytes`` bytes of UTF-8 in total."""

    rows: int
    text_bytes: int


def stratified_sample(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit
) -> pa.Table:
    """Sample roughly the same number of full texts per label, where enough are available.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. The result has
    ``text``, ``label`` and the label's ``population``. Selection and order are based on a hash of
    the id, so they are independent of partitioning. Duplicate rows are sampled at most once.
    """
    labels = without_nulls(labels.select("doc_id", "label"))
    label_counts = labels.groupBy("label").agg(count("*").alias("population"))
    # A sample cannot contain more labels than rows, which bounds the size of this broadcast.
    label_counts = label_counts.orderBy(desc("population"), "label").limit(limit.rows)
    sampled_ids = (
        labels.join(broadcast(label_counts), "label")
        .withColumn("turn", expr("population * (xxhash64(doc_id) / pow(2, 64) + 0.5)"))
        .filter(col("turn") <= limit.rows)
        .distinct()
        .orderBy("turn", "label")
        .limit(limit.rows)
    )
    texts = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_ids), "doc_id")
        .withColumn("text", sanitized_text())
        .distinct()
        .withColumn("key", xxhash64("doc_id", "label", "text"))
    )
    with Scratch(documents.sparkSession, "sample") as scratch:
        texts = scratch.keep(texts)
        sizes = texts.select("turn", "key", octet_length("text")).orderBy("turn", "key")
        remaining_bytes, keys = limit.text_bytes, []
        for _, key, size in sizes.take(limit.rows):
            if size <= remaining_bytes:
                remaining_bytes -= size
                keys.append(key)
        selected_keys = create_small_dataframe(
            documents.sparkSession, zip(keys), "key long"
        )
        sample = texts.join(broadcast(selected_keys), "key", "left_semi").toArrow()
    sorted_sample = sample.sort_by([("turn", "ascending"), ("key", "ascending")])
    return sorted_sample.select(["text", "label", "population"])
