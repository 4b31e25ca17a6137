"""Load and broadcast tokenizer files, and build encoders from them on the executors.

Supports ``tokenizers`` BPE files that pre-tokenize text into words with a pattern that has no
lookbehind, such as byte-level and end-of-word vocabularies.
"""

import hashlib
import os
import unicodedata
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    length,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)
from tokenizers import Tokenizer

from ledgerlens.llm.arrays import to_list_array, get_utf8_buffers
from ledgerlens.llm.workers import SLICE_BYTES, prepare_workers, sanitized_text
from ledgerlens.runtime.scratch import Scratch

MAX_FILE_BYTES = 2**27
_MEMORY_BYTES, _PIECES_AT_ONCE = 2**24, 256
# Covers every kind of boundary at which texts are split into pieces.
_PROBE_TEXT = "It's so,  isn't it.\n\n Café 12 345 (x) ...a.b\n"


class Encoder:
    """Encodes and decodes exactly as ``tokenizers`` does, but caches frequent words."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        #: Maximum number of characters or tokens a split can affect, excluding cascading merges.
        self.reach = 4 + max(
            (len(token.content.encode()) for token in added_tokens), default=0
        )
        self._memory = _PieceCache(self.tokenizer)
        probe = _PROBE_TEXT + "".join(
            f"a {token.content} b{token.content}\n" for token in added_tokens
        )
        self._works_by_piece = self._by_piece(pa.array([probe]))[0].as_py() == self.ids(
            probe
        )

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._works_by_piece:
            return self._by_piece(texts)
        return pa.array(map(self.ids, texts.to_pylist()), pa.list_(pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, keeping special tokens and skipping unknown ids."""
        flat_ids = ids.flatten()
        min_id, max_id = (bound.as_py() or 0 for bound in pc.min_max(flat_ids).values())
        if (
            self.tokenizer.decoder is None
            and 0 <= min_id
            and max_id < len(self._spellings)
        ):
            offsets = ids.offsets.to_numpy()
            return pc.binary_join(
                to_list_array(self._spellings.take(flat_ids), offsets - offsets[0]), " "
            )
        rows = (row.values.to_numpy() for row in ids)
        texts = (self.tokenizer.decode(row[row >= 0].tolist(), False) for row in rows)
        return pa.array(texts, pa.string())

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(
            map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        )

    def _by_piece(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts split at word boundaries, calling the tokenizer only on cache misses."""
        data, offsets = get_utf8_buffers(texts)
        boundaries = _find_word_boundaries(data, offsets)
        pieces = pa.StringArray.from_buffers(
            len(boundaries) - 1,
            pa.py_buffer(boundaries.astype(np.int32)),
            pa.py_buffer(data),
        ).dictionary_encode()
        ids_per_piece = self._memory.ids_of(pieces.dictionary).take(pieces.indices)
        text_starts = ids_per_piece.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ]
        return to_list_array(ids_per_piece.values, text_starts)


class _PieceCache:
    """LRU cache of token ids per text piece, limited to about ``_MEMORY_BYTES``."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._idle_calls = np.empty(0, np.int32)

    def ids_of(self, unique_pieces: pa.Array) -> pa.ListArray:
        input_indices = (
            pc.index_in(self._pieces, unique_pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._idle_calls += 1
        self._idle_calls[hits] = 0
        self._learn(unique_pieces.take(misses))
        ids = self._ids.take(cache_indices)
        while self._pieces.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            most_recent = np.argsort(self._idle_calls, kind="stable")[
                : len(self._pieces) * 3 // 4
            ]
            self._pieces, self._ids = self._pieces.take(most_recent), self._ids.take(
                most_recent
            )
            self._idle_calls = self._idle_calls[most_recent]
        return ids

    def _learn(self, pieces: pa.Array) -> None:
        ids = [self._ids]
        for start in range(0, len(pieces), _PIECES_AT_ONCE):
            batch = (
                pieces[start : start + _PIECES_AT_ONCE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, pieces]
        ), pa.concat_arrays(ids)
        self._idle_calls = np.append(self._idle_calls, np.zeros(len(pieces), np.int32))


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition, so executors need no local copy of the file."""

    digest: str
    definition: Broadcast = field(compare=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str | Path) -> "Vocabulary":
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer file")
        prepare_workers(spark)
        content = Path(path).read_bytes()
        definition = spark.sparkContext.broadcast(content.decode())
        return cls(hashlib.sha256(content).hexdigest(), definition)

    def encoder(self) -> Encoder:
        """Return this process's encoder, whose cache is reused across tasks."""
        return _get_encoder(self)


def split_by_length(
    documents: DataFrame, max_chars: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame, int]:
    """Split ``doc_id`` and ``text`` into short rows (up to ``max_chars`` characters) and long rows.

    Long rows get a unique ``row`` id and are materialized to keep it stable across retries.
    Also returns the number of tasks needed for their chunks, because encoding costs far more per
    byte than Spark assumes when it sizes partitions.
    """
    is_long = (octet_length("text") > max_chars) & (length("text") > max_chars)
    columns = col("doc_id").cast("long"), sanitized_text().alias("text")
    long_docs, metrics = scratch.measure(
        documents.filter(is_long).select(
            monotonically_increasing_id().alias("row"), *columns
        ),
        size=zeroifnull(F.sum(octet_length("text"))),
    )
    short_docs = documents.filter(~is_long | isnull("text")).select(*columns)
    max_tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return short_docs, long_docs, min(metrics["size"] // SLICE_BYTES + 1, max_tasks)


def find_safe_split(text: str, position: int) -> int:
    """Return the first index from ``position`` on that splits no combining mark from its base."""
    position = min(max(position, 0), len(text))
    while 0 < position < len(text) and unicodedata.category(text[position]).startswith(
        "M"
    ):
        position += 1
    return position


@lru_cache(maxsize=2)
def _get_encoder(vocabulary: Vocabulary) -> Encoder:
    return Encoder(vocabulary.definition.value)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token spans, regardless of context.

    Boundaries fall at the start and end of each text, before a space or newline that follows a
    visible character, and before a comma or full stop that follows a lowercase letter.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    # Two-byte characters from U+00C0 onwards are never whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_lower = (data >= ord("a")) & (data <= ord("z"))
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punct = (data == ord(",")) | (data == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & is_space[1:]) | (
        is_lower[:-1] & is_punct[1:]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
