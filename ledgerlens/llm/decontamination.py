"""Detect benchmark contamination in training documents by winnowing.

All word k-grams are hashed, and the minimum hash in each sliding window becomes a fingerprint
(Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting", 2003).
The choice depends only on the window, so two texts that share a window share a fingerprint in it.
Documents and benchmark items are joined on fingerprint, and each match is extended using the
context words stored with it. This finds every shared window without shuffling any text.

Each match is expanded to the few windows that contain it, which are semi-joined to the benchmark
windows. This avoids a many-to-many join on phrases common to many documents and many items.

A fixed-size Bloom filter over the benchmark fingerprints drops nearly all document fingerprints
before the join. It has no false negatives; a huge benchmark only raises the false positive rate.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, expr, size, sort_array

from ledgerlens.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    concat_ranges,
)
from ledgerlens.llm.prefilter import text_key, anti_join_documents
from ledgerlens.llm.words import NOT_ALPHANUMERIC, Hashes, hash_ngrams, hash_words
from ledgerlens.llm.workers import map_texts
from ledgerlens.operators.joins import skew_aware_join
from ledgerlens.runtime.scratch import Scratch

# The Bloom filter has 2^20 64-bit words (8 MB). Each fingerprint sets three bits in one word.
_BLOOM_FILTER_WORDS = 2**20
_BLOOM_FILTER_SHIFTS = (20, 26, 32)

# Key columns that identify a document's text and a window's words, respectively.
_TEXT = ["doc_id", "key"]
_PASSAGE = ["extension", "fingerprint"]
_FINGERPRINT_SCHEMA = """n_words long, fingerprints array<struct<
    fingerprint long, window int, gram int, position long, before array<long>, after array<long>
>>"""
# Collapse sorted word positions into maximal contiguous spans.
_HIT_SPANS_SQL = """zip_with(
    filter(hit, (word, index) -> NOT get(hit, index - 1) <=> word - 1),
    filter(hit, (word, index) -> NOT get(hit, index + 1) <=> word + 1),
    (first, last) -> named_struct('start', first, 'end', last + 1))"""


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, sorted matching ``item_ids`` and ``spans`` per row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    window is ``window_words`` consecutive words of a benchmark item, or all words of a shorter one.
    A document word is a hit if it falls within an occurrence of a window. ``spans`` holds the
    maximal runs of hits as zero-based, end-exclusive ranges.

    Null texts have no words. Duplicate rows and null ids are evaluated like any other row, each on
    its own text. An item with a null id produces hits but is not listed. Items may share an id.
    """
    scratch = Scratch(documents.sparkSession, "decontamination")
    docs, matches, item_windows = _find_matching_windows(
        documents, benchmark, window_words, scratch
    )
    hit_words = matches.selectExpr(
        *_TEXT, "explode(sequence(first, first + window - 1)) AS word"
    )
    hit_items = skew_aware_join(
        matches.select(*_TEXT, *_PASSAGE).distinct(), item_windows, _PASSAGE
    )
    hits = scratch.keep(
        hit_words.unionByName(hit_items, allowMissingColumns=True)
        .groupBy(_TEXT)
        .agg(
            sort_array(collect_set("word")).alias("hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    scratch.release(matches, item_windows)
    join_condition = (docs["key"] == hits["key"]) & docs["doc_id"].eqNullSafe(
        hits["doc_id"]
    )
    return (
        docs.join(hits, join_condition, "left")
        .select(
            docs["doc_id"],
            "n_words",
            expr("coalesce(hit, array()) AS hit"),
            expr("coalesce(item_ids, array()) AS item_ids"),
        )
        .withColumns({"n_hit": size("hit").cast("long"), "spans": expr(_HIT_SPANS_SQL)})
        .select("doc_id", "n_words", "n_hit", "item_ids", "spans")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a hit, leaving the rest unchanged."""
    scratch = Scratch(documents.sparkSession, "decontamination")
    docs, matches, item_windows = _find_matching_windows(
        documents, benchmark, window_words, scratch
    )
    contaminated, metrics = scratch.measure(
        matches.select(_TEXT).distinct(), rows=count("*")
    )
    scratch.release(docs, matches, item_windows)
    return anti_join_documents(documents, contaminated, metrics["rows"])


def winnow(
    words: Hashes, window: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rightmost minimum n-gram hash in every ``window`` words, and its position."""
    hashes = hash_ngrams(words.values, ngram_size)
    window_counts = np.maximum(words.counts - window + 1, 0)
    starts = concat_ranges(words.offsets[:-1], window_counts)
    num_windows = max(len(words.values) - window + 1, 0)
    min_hashes = hashes[:num_windows].copy()
    min_offsets = np.zeros(num_windows, np.int16)
    for step in range(1, window - ngram_size + 1):
        candidates = hashes[step : step + num_windows]
        np.maximum(
            min_offsets, (candidates <= min_hashes) * np.int16(step), out=min_offsets
        )
        np.minimum(min_hashes, candidates, out=min_hashes)
    positions = starts + min_offsets[starts]
    positions = positions[np.diff(positions, prepend=-1) != 0]
    return hashes[positions], positions


def _find_matching_windows(
    documents: DataFrame, benchmark: DataFrame, window_words: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all documents with ``n_words``, their matching windows, and all benchmark windows."""
    spark = documents.sparkSession
    winnowed_item = map_texts(
        spark, partial(_winnow_items, window_words=window_words), _FINGERPRINT_SCHEMA
    )
    item_windows, metrics = scratch.measure(
        benchmark.select("item_id", winnowed_item.alias("winnowed"))
        .selectExpr("item_id", "inline_outer(winnowed.fingerprints)")
        .transform(_expand_to_windows)
        .select("item_id", "window", *_PASSAGE)
        .distinct(),
        windows=collect_set("window"),
    )
    bloom_filter = spark.sparkContext.broadcast(_build_bloom_filter(item_windows))
    winnowed_doc = map_texts(
        spark,
        partial(_winnow_documents, windows=metrics["windows"], wanted=bloom_filter),
        _FINGERPRINT_SCHEMA,
    )
    docs = scratch.keep(
        documents.select(
            "doc_id", text_key(documents).alias("key"), winnowed_doc.alias("winnowed")
        ).select(*_TEXT, "winnowed.*")
    )
    bloom_filter.destroy()
    doc_fingerprints = docs.selectExpr(*_TEXT, "inline(fingerprints)")
    hits = skew_aware_join(doc_fingerprints, item_windows, "fingerprint", "left_semi")
    doc_windows = _expand_to_windows(hits).selectExpr(
        *_TEXT, *_PASSAGE, "window", "position - lead AS first"
    )
    return (
        docs,
        scratch.keep(skew_aware_join(doc_windows, item_windows, _PASSAGE, "left_semi")),
        item_windows,
    )


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode fingerprints to one row per enclosing window, hashing its words as ``extension``.

    The window starts ``lead`` words before the fingerprint.
    """
    context_sql = "slice(before, 1, lead), slice(after, 1, window - gram - lead)"
    return fingerprints.selectExpr(
        "*",
        "explode(sequence(window - gram - array_size(after), array_size(before))) AS lead",
    ).selectExpr(
        "*", f"xxhash64(fingerprint, window, lead, {context_sql}) AS extension"
    )


def _build_bloom_filter(item_windows: DataFrame) -> np.ndarray:
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int((fingerprint >> {s}) & 63))" for s in _BLOOM_FILTER_SHIFTS
    )
    slots = (
        item_windows.groupBy(expr(f"fingerprint & {_BLOOM_FILTER_WORDS - 1} AS slot"))
        .agg(expr(f"bit_or({bitmask_sql}) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    bloom_filter[slots["slot"].to_numpy()] = slots["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _might_contain(fingerprints: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    slot_bits = bloom_filter[fingerprints & (_BLOOM_FILTER_WORDS - 1)]
    all_bits_set = np.uint64(1)
    for shift in _BLOOM_FILTER_SHIFTS:
        all_bits_set = all_bits_set & (slot_bits >> ((fingerprints >> shift) & 63))
    return all_bits_set.astype(bool)


def _winnow_items(texts: pa.Array, window_words: int) -> pa.StructArray:
    """Winnow each benchmark item, capping the window size at the item's word count."""
    words = hash_words(texts, NOT_ALPHANUMERIC)
    results = []
    windows = np.minimum(words.counts, window_words)
    for window in np.unique(windows[windows > 0]).tolist():
        fingerprints, positions = winnow(words, window, _ngram_size(window))
        uses_window = windows[_get_text_indices(words, positions)] == window
        results.append(
            _with_context(
                words, window, fingerprints[uses_window], positions[uses_window]
            )
        )
    return _group_by_text(words, results)


def _winnow_documents(
    texts: pa.Array, windows: list[int], wanted: Broadcast
) -> pa.StructArray:
    """Winnow documents at every benchmark window size and apply the Bloom filter ``wanted``."""
    words = hash_words(texts, NOT_ALPHANUMERIC)
    results = []
    for window in windows:
        fingerprints, positions = winnow(words, window, _ngram_size(window))
        is_candidate = _might_contain(fingerprints, wanted.value)
        results.append(
            _with_context(
                words, window, fingerprints[is_candidate], positions[is_candidate]
            )
        )
    return _group_by_text(words, results)


def _ngram_size(window: int) -> int:
    """Choose an n-gram size that rarely matches common phrases but keeps fingerprints sparse."""
    return min(window, max(window * 3 // 5, 4))


def _get_text_indices(words: Hashes, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.offsets, positions, "right") - 1


def _with_context(
    words: Hashes, window: int, fingerprints: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, pa.StructArray]:
    """Return each fingerprint's text index, and the fingerprint with its windows' context words."""
    ngram_size = _ngram_size(window)
    text_indices = _get_text_indices(words, positions)

    def get_context(
        starts: np.ndarray, num_available: np.ndarray, direction: int
    ) -> pa.ListArray:
        counts = np.minimum(num_available, window - ngram_size)
        indices = np.repeat(starts, counts) + direction * concat_ranges(0, counts)
        return to_list_array(
            words.values[indices].view(np.int64), counts_to_offsets(counts)
        )

    relative_positions = positions - words.offsets[text_indices]
    return text_indices, to_struct_array(
        fingerprint=fingerprints.view(np.int64),
        window=np.full(len(text_indices), window, np.int32),
        gram=np.full(len(text_indices), ngram_size, np.int32),
        position=relative_positions,
        before=get_context(positions - 1, relative_positions, -1),
        after=get_context(
            positions + ngram_size,
            words.offsets[text_indices + 1] - positions - ngram_size,
            1,
        ),
    )


def _group_by_text(
    words: Hashes, results: list[tuple[np.ndarray, pa.StructArray]]
) -> pa.StructArray:
    empty_result = _with_context(
        words, 1, np.empty(0, np.uint64), np.empty(0, np.int64)
    )
    text_indices, fingerprints = zip(empty_result, *results, strict=True)
    text_indices = np.concatenate(text_indices)
    sorted_fingerprints = pa.concat_arrays(fingerprints).take(
        np.argsort(text_indices, kind="stable")
    )
    offsets = counts_to_offsets(np.bincount(text_indices, minlength=len(words.counts)))
    return to_struct_array(
        n_words=words.counts, fingerprints=to_list_array(sorted_fingerprints, offsets)
    )
