"""Vectorized 64-bit hashing of words and word n-grams."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ledgerlens.llm.arrays import (
    mix64,
    counts_to_offsets,
    concat_ranges,
    get_utf8_buffers,
)

# Sets of bytes that separate words.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Batch size that bounds the intermediate arrays for a single very large text.
HASHES_AT_ONCE = 2**19
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Hashes:
    """One sequence of hashes per text: text ``i`` has ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def per_text(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]


def hash_words(texts: pa.Array, separators: bytes) -> Hashes:
    """Split each text on ``separators`` and hash the ASCII-lowercased words."""
    data, offsets = get_utf8_buffers(texts)
    lowered = data.tobytes().lower()
    in_word = np.frombuffer(
        lowered.translate(bytes(c not in separators for c in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    byte_windows = np.ndarray(len(data), "<u8", lowered + bytes(8), strides=(1,))
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), HASHES_AT_ONCE):
        batch = slice(batch_start, batch_start + HASHES_AT_ONCE)
        hashes[batch] = _hash_spans(byte_windows, starts[batch], lengths[batch])
    return Hashes(hashes, np.searchsorted(starts, offsets))


def _hash_spans(
    byte_windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans in 8-byte blocks, mixing each block with the span's remaining length."""
    block_counts = (lengths + 7) // 8
    block_offsets = 8 * concat_ranges(0, block_counts)
    remaining = np.repeat(lengths, block_counts) - block_offsets
    blocks = (
        byte_windows[np.repeat(starts, block_counts) + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    block_hashes = mix64(mix64(blocks) + remaining.astype(np.uint64) * GOLDEN_RATIO)
    return np.add.reduceat(block_hashes, counts_to_offsets(block_counts)[:-1])


def hash_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of each word n-gram, indexed by its start position."""
    count = max(len(words) - n + 1, 0)
    hashes = np.full(count, n, np.uint64)
    for offset in range(n):
        hashes *= GOLDEN_RATIO
        hashes += words[offset : offset + count]
    return mix64(hashes)


def shingle_sets(words: Hashes, n: int) -> Hashes:
    """Return the sorted, deduplicated hashes of each text's ``n``-word shingles.

    A text with fewer than ``n`` words yields one shingle, or none if it has no words.
    """
    word_counts = words.counts
    starts = counts_to_offsets(word_counts + n)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = words.values
    shingle_counts = np.maximum(word_counts - n + 1, word_counts > 0)
    shingles = Hashes(
        hash_ngrams(padded, n)[concat_ranges(starts[:-1], shingle_counts)],
        counts_to_offsets(shingle_counts),
    )
    for text_shingles in shingles.per_text():
        text_shingles.sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return Hashes(
        shingles.values[unique_indices],
        np.searchsorted(unique_indices, shingles.offsets),
    )
