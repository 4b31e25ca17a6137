"""Tests for vectorised word and shingle hashing against a string-based reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import workers
from ledgerlens.llm.words import WHITE_SPACE, hash_words, shingle_sets

texts_strategy = st.lists(st.text("aA b\n\x00é\u00a0", max_size=40), max_size=8)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts_strategy)
def test_hashes_and_words_correspond_one_to_one(texts):
    words_by_text = [re.findall(rb"\S+", text.encode().lower()) for text in texts]
    word_hashes = hash_words(pa.array(["skipped", *texts])[1:], WHITE_SPACE)
    assert list(word_hashes.counts) == [len(words) for words in words_by_text]
    pairs = set(zip(sum(words_by_text, []), word_hashes.values.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(word_hashes.values))

    def get_shingles(words):
        return {
            tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
        }

    shingle_hashes = shingle_sets(word_hashes, 3)
    assert list(shingle_hashes.counts) == [
        len(get_shingles(words)) for words in words_by_text
    ]
    assert len(set(shingle_hashes.values)) == len(
        set().union(*map(get_shingles, words_by_text))
    )


def test_slices_cover_all_rows_and_isolate_oversized_text(monkeypatch):
    monkeypatch.setattr(workers, "SLICE_BYTES", 4)
    texts = pa.array(["ab", "", "cd", "e", "much too long", "f"])
    batches = [texts[row_slice].to_pylist() for row_slice in workers.text_slices(texts)]
    assert batches == [["ab", "", "cd"], ["e"], ["much too long"], ["f"]]
