"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory with the benchmark. All but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from ledgerlens.llm.bpe import encode_documents
from ledgerlens.llm.corpus import read_table, tokenizer_path
from ledgerlens.llm.decontamination import drop_contaminated
from ledgerlens.llm.jobs import WORD_TOKENIZER
from ledgerlens.llm.language import fit_language_model, filter_by_language
from ledgerlens.llm.near_duplicates import Resemblance, drop_near_duplicates
from ledgerlens.llm.secrets import redact_secrets
from ledgerlens.runtime.scratch import Scratch


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    The model is trained on the input. If no row has a ``lang``, all texts with a letter are kept.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, plus all rows with no words or no ID."""
    return drop_near_duplicates(docs, Resemblance(threshold=0.8, shingle_words=5))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` on the affected rows. No rows are dropped."""
    return redact_secrets(docs, length_column="n_chars")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, token count and decoded text. Null text is treated as empty."""
    encoded = encode_documents(docs, tokenizer_path(WORD_TOKENIZER), with_decoded=True)
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        "decoded",
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and read back, so
    losing an executor only requires recomputing the current stage.
    """
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_input = docs
        docs = scratch.keep(stage(spark, docs, sf_dir))
        scratch.release(stage_input)
    return docs
