"""Compute exact token counts, splitting large documents into overlapping chunks.

Chunks are encoded with offsets in parallel tasks. Tokenization near a chunk's edges can differ from
that of the full document, so adjacent chunks are merged at an anchor: a token boundary away from
both split points, followed by a run of identical tokens, offsets and word starts in both chunks.

Anchors are safe merge points. The pre-tokenizer regex is stateless, so two scans that agree at a
boundary also agree after it. Within a word, two BPE encodings that share a token can be spliced at
that token (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). If an overlap has no
anchor, for example in long repetitive text, the document is retried with larger overlaps.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, lead, octet_length
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Encoding

from ledgerlens.llm.arrays import mix64
from ledgerlens.llm.vocabulary import Vocabulary, find_safe_split, split_by_length
from ledgerlens.llm.words import hash_ngrams
from ledgerlens.llm.workers import map_texts, text_slices
from ledgerlens.runtime.scratch import Scratch

_OVERLAP_GROWTH_FACTOR = 8
# Positions are character offsets in the document. The leading overlap ends at head_end and the
# trailing overlap begins at tail_start.
_CHUNK_SCHEMA = pa.schema(
    dict.fromkeys(
        ["row", "doc_id", "n_bytes", "chunk", "start", "head_end", "tail_start"],
        "int64",
    )
    | {"text": "string"}
)
_CHUNK_COUNT_SCHEMA = pa.schema(
    dict.fromkeys(["row", "doc_id", "n_bytes", "chunk", "n_tokens"], "int64")
    | dict.fromkeys(["head", "tail"], pa.map_(pa.int64(), pa.int64()))
)


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str | Path,
    *,
    chunk_chars: int = 2**15,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row's full ``text``.

    No special tokens are added, and null text is treated as empty. Duplicate rows and null ids are
    counted like other rows. The result is independent of ``chunk_chars`` and ``overlap_chars``.
    Texts that fit in a single chunk are not shuffled.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("Chunks and overlaps need at least one character")
    spark = documents.sparkSession
    vocabulary = Vocabulary.load(spark, tokenizer_file)
    scratch = Scratch(spark, "token-counts")
    short_docs, pending, n_partitions = split_by_length(documents, chunk_chars, scratch)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pc.list_value_length(vocabulary.encoder().encode(texts)).cast(pa.int64())

    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    counts = [
        short_docs.select(
            "doc_id", n_bytes, map_texts(spark, count_batch, "long").alias("n_tokens")
        )
    ]
    while True:
        # A chunk's head and tail overlaps are disjoint, so its anchors stay in order. The loop
        # terminates because the text eventually fits in one chunk, leaving nothing to align.
        chunker = partial(
            _split_into_chunks,
            stride=max(chunk_chars, 2 * overlap_chars),
            overlap=overlap_chars,
        )
        chunks = (
            pending.mapInArrow(chunker, from_arrow_schema(_CHUNK_SCHEMA))
            .repartition(n_partitions, "row", "chunk")
            .mapInArrow(
                partial(_count_chunk_tokens, vocabulary=vocabulary),
                from_arrow_schema(_CHUNK_COUNT_SCHEMA),
            )
        )
        merged, metrics = scratch.measure(
            _merge_chunk_counts(chunks), failed=count_if(~col("aligned"))
        )
        counts.append(merged.where("aligned").select("doc_id", "n_bytes", "n_tokens"))
        if not metrics["failed"]:
            scratch.release(pending)
            return reduce(DataFrame.unionByName, counts)
        unaligned = scratch.keep(
            pending.join(merged.where("NOT aligned"), "row", "left_semi")
        )
        scratch.release(pending)
        pending = unaligned
        overlap_chars = overlap_chars * _OVERLAP_GROWTH_FACTOR


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum chunk token counts per document without double-counting the overlaps."""
    next_head = lead("head").over(Window.partitionBy("row").orderBy("chunk"))
    net_tokens_sql = "if(next_head IS NULL, n_tokens, tail[anchor] - next_head[anchor])"
    return (
        chunks.withColumn("next_head", next_head)
        .selectExpr(
            "*",
            "get(array_intersect(map_keys(tail), map_keys(next_head)), 0) AS anchor",
        )
        .groupBy("row", "doc_id", "n_bytes")
        .agg(
            expr(f"sum({net_tokens_sql}) AS n_tokens"),
            expr("every(next_head IS NULL OR anchor IS NOT NULL) AS aligned"),
        )
    )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], stride: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    for documents in _iter_row_slices(batches):
        chunks = []
        for document in documents:
            text = document["text"]
            document["n_bytes"] = len(text.encode())
            for index, offset in enumerate(
                range(0, max(len(text) - overlap, 1), stride)
            ):
                deltas = 0, overlap, stride, stride + overlap
                start, head_end, tail_start, end = (
                    find_safe_split(text, offset + d) for d in deltas
                )
                bounds = {
                    "start": start,
                    "head_end": head_end,
                    "tail_start": tail_start,
                }
                chunks.append(
                    document | bounds | {"chunk": index, "text": text[start:end]}
                )
        yield pa.RecordBatch.from_pylist(chunks, _CHUNK_SCHEMA)


def _count_chunk_tokens(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    for chunks in _iter_row_slices(batches):
        encoder = vocabulary.encoder()
        for chunk in chunks:
            encoding = encoder.tokenizer.encode(chunk["text"], add_special_tokens=False)
            start = chunk["start"]
            end = chunk["start"] + len(chunk["text"])
            chunk["n_tokens"] = len(encoding)
            chunk["head"] = _find_anchors(
                encoding, start, start, chunk["head_end"], encoder.reach
            )
            chunk["tail"] = _find_anchors(
                encoding, start, chunk["tail_start"], end, encoder.reach
            )
        yield pa.RecordBatch.from_pylist(chunks, _CHUNK_COUNT_SCHEMA)


def _iter_row_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    return (
        batch[rows].to_pylist()
        for batch in batches
        for rows in text_slices(batch["text"])
    )


def _find_anchors(
    encoding: Encoding, offset: int, start: int, end: int, ngram_size: int
) -> dict[int, int]:
    """Map the hash of each token n-gram in an overlap's interior to its first token's index.

    ``offset`` is the character offset of the encoded chunk within its document.
    """
    indices = range(len(encoding))
    first, last = (
        bisect_left(
            indices,
            position - offset,
            key=lambda index: encoding.token_to_chars(index)[0],
        )
        for position in (start + ngram_size, end - ngram_size)
    )
    interior = indices[max(first, 1) : max(last - 1, 0)]
    if len(interior) < ngram_size:
        return {}
    ids = np.array(encoding.ids[interior.start : interior.stop], np.uint64)
    positions = np.array(
        [offset + encoding.token_to_chars(i)[0] for i in interior], np.uint64
    )
    word_starts = [
        encoding.token_to_word(i) != encoding.token_to_word(i - 1) for i in interior
    ]
    hashes = hash_ngrams(
        mix64(mix64(positions) + 2 * ids + np.array(word_starts, np.uint64)), ngram_size
    )
    return dict(zip(hashes.view(np.int64).tolist(), interior))
