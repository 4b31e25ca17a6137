"""Test that quantised filtering has no false negatives and duplicate groups match brute force."""

import numpy as np
import pytest

from ledgerlens.functions.columns import create_small_dataframe
from ledgerlens.llm.embedding_duplicates import Quantised, embedding_duplicate_groups
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import connected_components, with_clashing_columns


def make_embeddings_df(spark, rows, element_type="float"):
    return with_clashing_columns(
        create_small_dataframe(
            spark, rows, f"vec_id long, embedding array<{element_type}>"
        )
    )


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return unit_vectors @ unit_vectors.T


def make_clustered_vectors(count: int, dimensions: int) -> np.ndarray:
    """Generate clustered vectors. A third share one centroid, with cosine similarities near 0.9."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.standard_t(2, (count // 4, dimensions))
    cluster_ids = np.where(
        np.arange(count) % 3, rng.integers(len(centroids), size=count), 0
    )
    unit_centroids = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    return unit_centroids[cluster_ids] + rng.normal(
        0, 0.33 / np.sqrt(dimensions), (count, dimensions)
    )


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_similarity_bounds_are_correct_and_tight(dimensions):
    vectors = make_clustered_vectors(600, dimensions)
    quantised = Quantised.of(vectors)
    similarities = cosine_similarity_matrix(vectors)
    candidate_mask, confirmed_mask = np.zeros((2, *similarities.shape), bool)
    for strip in quantised.strips(quantised, 0.9):
        candidate_mask[strip.rows], confirmed_mask[strip.rows] = (
            strip.possible,
            strip.certain,
        )
    assert quantised.codes.dtype == np.int8
    assert (
        candidate_mask[similarities >= 0.9].all()
        and not confirmed_mask[similarities < 0.9].any()
    )
    assert confirmed_mask[similarities > 0.9 + 4.2 * quantised.errors.max()].all()
    assert not candidate_mask[similarities < 0.9 - 4.2 * quantised.errors.max()].any()


@pytest.mark.parametrize("block_bytes", [300, 2**22])
def test_duplicate_groups_match_brute_force(spark, block_bytes):
    vectors = make_clustered_vectors(300, 16).astype(np.float32)
    vectors = np.concatenate(
        [vectors, vectors[:20], vectors[:1].repeat(30, 0), 2 * vectors[40:45]]
    )
    ids = np.random.default_rng(1).permutation(len(vectors)) - 100
    adjacency = (cosine_similarity_matrix(vectors) >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = connected_components(ids[np.argwhere(adjacency)].tolist())
    expected = [
        (
            vec_id,
            degree,
            component_ids.get(vec_id, vec_id),
            component_ids.get(vec_id, vec_id) == vec_id,
        )
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]
    df = make_embeddings_df(spark, zip(ids.tolist(), vectors.tolist()))
    assert collect_sorted_rows(
        embedding_duplicate_groups(df, block_bytes=block_bytes)
    ) == sorted(expected)


def test_handles_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, -inf]] * 2
    rows = [
        *enumerate(invalid_vectors, start=100),
        (None, [3.0, 4.0]),
        (7, [3.0, 4.0, 0.0]),
    ]
    rows += [
        (1, [3e300, 4e300]),
        (2, [3e-300, 4e-300]),
        (3, [0.0, 1.0]),
        (3, [-0.0, 1.0]),
    ]
    assert collect_sorted_rows(
        embedding_duplicate_groups(make_embeddings_df(spark, rows, "double"), 0.75)
    ) == [
        (None, 0, None, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        *[(3, 3, 1, False)] * 2,
        *((vec_id, 0, vec_id, True) for vec_id in (7, *range(100, 112))),
    ]


def test_similarity_threshold_is_inclusive(spark):
    df = make_embeddings_df(
        spark, [(1, [9.0, 3.0, 3.0, 1.0]), (2, [1.0, 0.0, 0.0, 0.0])]
    )
    assert collect_sorted_rows(embedding_duplicate_groups(df)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_rows(embedding_duplicate_groups(make_embeddings_df(spark, [])))
        == []
    )
