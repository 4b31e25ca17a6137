"""Test the corpus jobs and pipeline on sample and synthetic corpora."""

import hashlib
import random
import re
import zlib

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

import corpus_pipeline
from ledgerlens.functions.columns import create_small_dataframe
from ledgerlens.llm.__main__ import main
from tests.comparison import collect_sorted_rows, run_sql
from tests.llm.corpora import make_edge_case_rows, generate_words, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def texts(corpus) -> list[tuple[int, str]]:
    return query_rows("SELECT doc_id, text FROM documents ORDER BY doc_id", corpus)


def query_rows(query: str, data_dir) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_cli_saves_job_output(spark, corpus, texts, tmp_path):
    main(
        ["secret_findings", "--data", corpus, "--save", str(tmp_path / "found")], spark
    )
    assert spark.read.parquet(str(tmp_path / "found")).count() == len(texts)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write 20 clean documents plus one to trigger each cleaning stage. The credential is fake."""
    rng = random.Random(14)
    data_dir = tmp_path_factory.mktemp("planted")
    languages = ["north", "south"] * 10
    clean_texts = [
        " ".join(generate_words(rng, 80, language)) for language in languages
    ]
    question = " ".join(generate_words(rng, 15))
    dirty_texts = [
        "404 ...",
        f"{clean_texts[1]} la",
        f"mi do {question} do",
        "la que token = abc123xyz",
    ]
    rows = zip(
        clean_texts + dirty_texts, languages + ["south"] * len(dirty_texts), strict=True
    )
    tables = {
        "documents": (
            [(n, *row, "web", len(row[0])) for n, row in enumerate(rows)],
            DOCUMENTS_SCHEMA,
        ),
        "benchmark": ([(0, question)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        create_small_dataframe(spark, rows, schema).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("name", "dropped"),
    list(zip(dict(corpus_pipeline.STAGES), [4, 2, 0, 0, 0], strict=True)),
)
def test_stage_handles_edge_cases_task_retries_and_empty_input(
    spark, planted, name, dropped
):
    @udf("string")
    def fail_first_attempt(text):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return text

    rows = [
        (*row, None, None, None)
        for row in [*make_edge_case_rows(), (1, "la que " * 50_000)]
    ]
    df = with_clashing_columns(
        create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    ).coalesce(1)
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, df.withColumn("text", fail_first_attempt("text")), planted)
    assert len(result_df.collect()) == len(rows) - dropped
    assert stage is corpus_pipeline.encode or result_df.dtypes == df.dtypes
    assert collect_sorted_rows(stage(spark, df.limit(0), planted)) == []
