"""SetSketch keeps its promises, and the groups equal those of comparing all pairs."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from ledgerlens.llm import near_duplicates, setsketch
from ledgerlens.llm.arrays import counts_to_offsets
from ledgerlens.llm.near_duplicates import (
    Resemblance,
    drop_near_duplicates,
    near_duplicate_groups,
)
from ledgerlens.llm.words import Hashes
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    connected_components,
)

ELEMENTS = np.random.default_rng(0).integers(0, 2**64, 40_000, dtype=np.uint64)
SKETCH = setsketch.SetSketch(bands=200, band_size=5)


def compute_registers(*sets):
    return SKETCH.registers(
        Hashes(np.concatenate(sets), counts_to_offsets([len(one) for one in sets]))
    )


def brute_force_near_duplicates(rows, threshold: str) -> list[tuple]:
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    linkable = [(doc_id, one) for doc_id, one in sets if one and doc_id is not None]
    smallest = connected_components(
        (a, b)
        for (a, one), (b, other) in combinations(linkable, 2)
        if len(one & other) >= Fraction(threshold) * len(one | other)
    )
    return sort_rows(
        (i, len(one), smallest.get(i, i), smallest.get(i, i) == i) for i, one in sets
    )


def apply_random_edits(rng: random.Random, words: list[str], edits: int) -> str:
    changed = dict.fromkeys(
        rng.sample(range(len(words)), edits), f"typo{rng.randrange(3)}"
    )
    return " ".join(changed.get(place, word) for place, word in enumerate(words))


@pytest.mark.parametrize("size", [1, 7, 20_000])
def test_merged_registers_are_those_of_the_union(monkeypatch, size):
    one, other, union, empty = compute_registers(
        ELEMENTS[:size],
        ELEMENTS[size // 2 : 2 * size],
        ELEMENTS[: 2 * size],
        ELEMENTS[:0],
    )
    assert (setsketch.merge_registers(one, other) == union).all()
    assert one.all() and not empty.any()
    monkeypatch.setattr(setsketch, "HASHES_AT_ONCE", size // 3 + 1)
    assert (
        compute_registers(ELEMENTS[:size], ELEMENTS[: 2 * size]) == [one, union]
    ).all()


@pytest.mark.parametrize(
    ("shared", "left", "right"), [(8, 1, 1), (300, 0, 700), (5000, 2500, 2500)]
)
def test_registers_collide_and_estimate_at_the_similarity(shared, left, right):
    total = shared + left + right
    one, other = compute_registers(ELEMENTS[: left + shared], ELEMENTS[left:total])
    joint = setsketch.JointLikelihood(
        one, other[None], left + shared, np.array([shared + right])
    )
    assert (one == other).mean() == pytest.approx(shared / total, abs=0.05)
    assert joint.estimate() == pytest.approx(shared / total, abs=0.05)
    assert joint.may_reach(shared / total, 1e-6)
    assert not joint.may_reach(shared / total + 0.15, 1e-6)


@pytest.mark.parametrize(("threshold", "tile_texts"), [("0.8", 512), ("0.85", 6)])
def test_groups_equal_brute_force(spark, threshold, tile_texts):
    rng = random.Random(1)
    base = generate_words(rng, 110)
    boilerplate = generate_words(rng, 60)
    river = generate_words(rng, 400)
    long = generate_words(rng, 60_000)
    counted = [f"w{number}" for number in range(30)]
    texts = [apply_random_edits(rng, base, rng.randint(0, 3)) for _ in range(90)]
    texts += [
        " ".join(boilerplate + generate_words(rng, rng.randint(3, 12)))
        for _ in range(40)
    ]
    texts += [" ".join(river[start : start + 104]) for start in range(0, 200, 7)]
    texts += [" ".join(counted[:words]) for words in (24, 21, 17)]
    texts += [
        apply_random_edits(rng, long, 20),
        apply_random_edits(rng, long, 20),
        "One  TWO",
        "one\ttwo",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts, start=-50), *make_edge_case_rows()]
    resemblance = Resemblance(float(threshold), tile_texts=tile_texts)
    found = near_duplicate_groups(documents(spark, rows), resemblance)
    assert collect_sorted_rows(found) == brute_force_near_duplicates(rows, threshold)


@pytest.mark.parametrize(("own_words", "groups"), [(1, 1), (60, 1500)])
def test_copies_and_boilerplate_need_few_tiles_per_text(
    spark, monkeypatch, own_words, groups
):
    shared = " ".join(generate_words(random.Random(2), 150))
    tiled = {}
    for name in ("_dealt_tiles", "_tiles_across_blocks"):

        def counting(*arguments, make_tiles=getattr(near_duplicates, name)):
            tiles = make_tiles(*arguments)
            tiled[make_tiles.__name__] = [
                n for _, n in tiles.groupBy("tile").count().collect()
            ]
            return tiles

        monkeypatch.setattr(near_duplicates, name, counting)
    own = [
        " ".join(f"w{n // 2}-{word}" for word in range(own_words)) for n in range(3000)
    ]
    rows = [(n, f"{shared} {words} v{n % 2}") for n, words in enumerate(own)]
    found = near_duplicate_groups(documents(spark, rows), Resemblance(tile_texts=50))
    assert (
        collect_sorted_rows(found.groupBy("component_id").count(), "count")
        == [(3000 // groups,)] * groups
    )
    assert (
        max(tiled["_dealt_tiles"]) < 150
        and sum(tiled.get("_tiles_across_blocks", [])) < 150
    )
    assert sum(tiled["_dealt_tiles"]) < (4 if groups == 1 else 16) * len(rows)


def test_dropping_keeps_one_row_of_each_group_with_all_its_columns(spark):
    rows = [(5, "a b"), (5, "a b"), (7, "A B"), (8, None), (9, ""), (9, "")]
    rows += [(None, "a b"), (3, "c")]
    table = documents(spark, rows)
    kept = drop_near_duplicates(table)
    assert kept.dtypes == table.dtypes
    assert collect_sorted_rows(kept, "doc_id", "text") == sort_rows(
        [rows[0], *rows[3:]]
    )


def test_an_empty_table_has_no_groups(spark):
    assert collect_sorted_rows(near_duplicate_groups(documents(spark, []))) == []
