"""Divide-and-conquer BPE encoding, and decoding.

A text is recursively split in half, ignoring word boundaries, until its leaves are short. The
leaves are encoded in parallel tasks. Adjacent encodings are then merged bottom-up: a window around
each boundary is re-encoded, and doubled until its tokens match both sides exactly.

Matching is sufficient because a token sequence is the BPE encoding of its text if and only if each
adjacent pair is (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Splicing two
encodings at shared tokens creates no new pair.
"""

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from ledgerlens.llm.arrays import to_list_array
from ledgerlens.llm.vocabulary import (
    Encoder,
    Vocabulary,
    find_safe_split,
    split_by_length,
)
from ledgerlens.llm.workers import text_slices
from ledgerlens.runtime.scratch import Scratch

_FIRST_WINDOW_CHARS = 128
_LEAF_SCHEMA = "row long, doc_id long, leaf int, text string"


class EncodedSpan(NamedTuple):
    """A span of text and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def encode_documents(
    documents: DataFrame,
    tokenizer_file: str | Path,
    *,
    leaf_chars: int = 2**15,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode each row's full ``text``, adding no tokens, and return ``doc_id`` and ``token_ids``.

    Null text is treated as empty. Duplicate rows and null ids are encoded like any other row. The
    result does not depend on ``leaf_chars``; a text that fits in a single leaf is not shuffled.

    Args:
        with_decoded: also return ``decoded``, the text that the ids decode to. This avoids the
            second round trip to Python that ``decode_documents`` would need.
    """
    spark = documents.sparkSession
    vocabulary = Vocabulary.load(spark, tokenizer_file)
    short_docs, long_docs, num_partitions = split_by_length(
        documents, leaf_chars, Scratch(spark, "encoding")
    )
    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )

    def build_batch(doc_ids: pa.Array, ids: pa.ListArray) -> pa.RecordBatch:
        decoded = {"decoded": vocabulary.encoder().decode(ids)} if with_decoded else {}
        return pa.record_batch({"doc_id": doc_ids, "token_ids": ids} | decoded)

    def encode_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                ids = vocabulary.encoder().encode(batch["text"][row_slice])
                yield batch[row_slice].append_column("token_ids", ids)

    def encode_short_docs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            build_batch(batch["doc_id"], batch["token_ids"])
            for batch in encode_leaves(batches)
        )

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("leaf")
        parts = zip(
            leaves["text"].to_pylist(), leaves["token_ids"].to_numpy(), strict=True
        )
        ids = merge_encodings(
            vocabulary.encoder(), [EncodedSpan(*part) for part in parts]
        ).ids
        doc_id = leaves["doc_id"].combine_chunks()[:1]
        return pa.Table.from_batches(
            [build_batch(doc_id, to_list_array(ids, np.array([0, len(ids)])))]
        )

    encoded_long_docs = (
        long_docs.mapInArrow(
            lambda batches: _explode_leaves(batches, leaf_chars), _LEAF_SCHEMA
        )
        .repartition(num_partitions, "row", "leaf")
        .mapInArrow(encode_leaves, f"{_LEAF_SCHEMA}, token_ids array<int>")
        .groupBy("row")
        .applyInArrow(merge_leaves, schema)
    )
    return short_docs.mapInArrow(encode_short_docs, schema).unionByName(
        encoded_long_docs
    )


def decode_documents(encoded: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` column, keeping special tokens.

    A null list is treated as empty. Null and out-of-vocabulary ids are skipped.
    """
    vocabulary = Vocabulary.load(encoded.sparkSession, tokenizer_file)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.encoder().decode(ids)

    ids = expr("array_compact(coalesce(CAST(token_ids AS array<int>), array()))")
    return encoded.withColumn("decoded", decode(ids))


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively halve a text into leaves. Only runs of combining marks are never split."""
    middle = find_safe_split(text, len(text) // 2)
    if len(text) <= leaf_chars or middle in (0, len(text)):
        return [text]
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def merge_encodings(encoder: Encoder, leaves: list[EncodedSpan]) -> EncodedSpan:
    """Merge leaf encodings into the encoding of their concatenated text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left = merge_encodings(encoder, leaves[:middle])
    right = merge_encodings(encoder, leaves[middle:])
    width = _FIRST_WINDOW_CHARS
    while True:
        tail = left.text[-width:]
        head = right.text[:width]
        window_ids = np.array(encoder.ids(tail + head), np.int32)
        left_splice = _find_splice_point(
            left.ids, encoder.ids(tail), window_ids, encoder.reach
        )
        right_splice = _find_splice_point(
            right.ids[::-1], encoder.ids(head)[::-1], window_ids[::-1], encoder.reach
        )
        # If the window covers an entire side, its tokens replace that side's encoding.
        left_splice = (0, 0) if width >= len(left.text) else left_splice
        right_splice = (0, 0) if width >= len(right.text) else right_splice
        if left_splice and right_splice:
            (left_kept, left_skipped), (right_kept, right_skipped) = (
                left_splice,
                right_splice,
            )
            parts = [
                left.ids[:left_kept],
                window_ids[left_skipped : len(window_ids) - right_skipped],
                right.ids[len(right.ids) - right_kept :],
            ]
            return EncodedSpan(left.text + right.text, np.concatenate(parts))
        width *= 2


def _find_splice_point(
    side_ids: np.ndarray,
    overlap_ids: list[int],
    window_ids: np.ndarray,
    min_matches: int,
) -> tuple[int, int] | None:
    """Return how many tokens to keep from ``side_ids`` and to skip from ``window_ids``.

    Return None if fewer than ``min_matches`` tokens match.

    ``overlap_ids`` encodes the text that the two share. It ends where the side ends and starts where
    the window starts, so it aligns them without offsets, which normalisation makes unreliable.
    """
    overlap_ids = np.array(overlap_ids, np.int32)
    suffix_length = _common_prefix_length(side_ids[::-1], overlap_ids[::-1])
    num_skipped = len(overlap_ids) - suffix_length
    is_match = (
        _common_prefix_length(overlap_ids, window_ids) >= num_skipped + min_matches
    )
    return (len(side_ids) - suffix_length, num_skipped) if is_match else None


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


def _explode_leaves(
    batches: Iterator[pa.RecordBatch], leaf_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, text in enumerate(batch["text"]):
            leaves = split_into_leaves(text.as_py(), leaf_chars)
            yield (
                batch.select(["row", "doc_id"])
                .take([index] * len(leaves))
                .append_column("leaf", pa.array(range(len(leaves)), pa.int32()))
                .append_column("text", pa.array(leaves, pa.string()))
            )
