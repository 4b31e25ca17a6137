"""Test winnowing-based decontamination against brute-force n-gram matching."""

import random
import re
import time

import pytest

from ledgerlens.functions.columns import create_small_dataframe
from ledgerlens.llm.decontamination import drop_contaminated, find_contamination
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    with_clashing_columns,
)


def benchmark(spark, items):
    return with_clashing_columns(
        create_small_dataframe(spark, items, "item_id long, text string")
    )


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(doc_id, text, items, width: int) -> tuple:
    tokens = tokenize(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ):
        ngram_size = min(width, len(item_tokens))
        ngrams = {
            tuple(item_tokens[i : i + ngram_size])
            for i in range(len(item_tokens) - ngram_size + 1)
        }
        for start in range(len(tokens) - ngram_size + 1):
            if tuple(tokens[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    starts = sorted(pos for pos in hit_positions if pos - 1 not in hit_positions)
    ends = sorted(pos + 1 for pos in hit_positions if pos + 1 not in hit_positions)
    return (
        doc_id,
        len(tokens),
        len(hit_positions),
        sorted(matched_item_ids - {None}),
        list(zip(starts, ends)),
    )


@pytest.mark.parametrize("width", [10, 13])
def test_contamination_matches_brute_force(spark, width):
    rng = random.Random(4)
    passages = [generate_words(rng, 30, "north") for _ in range(8)]
    passages += [generate_words(rng, size, "east") for size in range(2, 10)]
    passages += [rng.choices("ab", k=25) for _ in range(4)] + [["la"] * 14, ["Same"]]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(passages)]
    items += [items[0], (0, items[1][1]), (None, "no id"), (90, None), (91, " ... ")]

    def make_text_with_excerpt() -> str:
        passage = rng.choice(passages)
        start = rng.choice([0, 0, 3, 20])
        excerpt = passage[start : start + rng.choice([width - 1, width, width + 1, 30])]
        words = (
            generate_words(rng, rng.randrange(4))
            + excerpt
            + generate_words(rng, rng.randrange(4))
        )
        return rng.choice([" ", ", ", "_\n"]).join(words)

    texts = [
        " ".join(make_text_with_excerpt() for _ in range(rng.randint(1, 3)))
        for _ in range(200)
    ]
    texts += [" ".join(rng.choices("AB", k=80)) for _ in range(20)]
    texts += [" ".join(generate_words(rng, 50_000) + passages[2])]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), width
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        brute_force_contamination(*row, items, width) for row in rows
    )


def test_common_phrase_does_not_cause_join_explosion(spark):
    phrase = "which of the following is the best answer to"
    texts = [f"d{n} {phrase} d{n}" for n in range(40_000)] + [f"{phrase} i7"]
    items = [(n, f"i{n} {phrase} i{n}") for n in range(40_000)]
    start_time = time.perf_counter()
    result_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, items)
    )
    assert collect_sorted_rows(result_df.filter("n_hit > 0")) == [
        (40_000, 10, 10, [7], [(0, 10)])
    ]
    # Over a billion pairs share a fingerprint; comparing them all would take many minutes.
    assert time.perf_counter() - start_time < 90


def test_drop_contaminated_evaluates_rows_with_same_id_independently(spark):
    clean_rows = [
        (None, "fine"),
        (1, "the question"),
        (2, None),
        (3, "fine"),
        (3, "fine"),
    ]
    df = documents(spark, [*clean_rows, (1, "so: The Answer!"), (None, "the answer")])
    filtered_df = drop_contaminated(df, benchmark(spark, [(1, "the answer")]))
    assert (filtered_df.dtypes, collect_sorted_rows(filtered_df, "doc_id", "text")) == (
        df.dtypes,
        clean_rows,
    )


def test_handles_empty_documents_or_benchmark(spark):
    rows, empty_rows = [(1, "two words")], []
    assert (
        collect_sorted_rows(
            find_contamination(documents(spark, empty_rows), benchmark(spark, rows))
        )
        == []
    )
    result_df = find_contamination(documents(spark, rows), benchmark(spark, empty_rows))
    assert collect_sorted_rows(result_df) == [(1, 2, 0, [], [])]
