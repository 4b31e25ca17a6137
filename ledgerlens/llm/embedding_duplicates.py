"""Exact cosine-similarity deduplication of embeddings, using int8 quantisation to prune pairs.

1. Deduplicate identical vectors, then hash-partition the distinct ones into blocks and quantise.
2. Compare every pair of blocks (a tile). The quantised dot product, plus a bound on each vector's
   quantisation error, prunes nearly all pairs. Each tile returns its remaining candidate vectors.
3. Shuffle only the candidates in full precision, and recompute only the ambiguous pairs. The same
   bound confirms links between very similar vectors, so they cost little more than pruning does.
   Each tile returns one count and one edge per vector rather than every matching pair.

There are no false negatives. The trade-off is that the number of tiles is quadratic in the number
of distinct vectors, while the tile size stays constant.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from ledgerlens.graph.components import connected_components
from ledgerlens.llm.arrays import union_groups
from ledgerlens.llm.workers import prepare_workers
from ledgerlens.operators.joins import skew_aware_join
from ledgerlens.runtime.scratch import Scratch

_IS_VALID_EMBEDDING = """vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
             AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
_BLOCK_SCHEMA = (
    "dims int, block long, points binary, codes binary, scales binary, errors binary"
)
_VERIFIED_SCHEMA = "point long, links long, a long, b long"
# Well above the float32 rounding error of a bound near 1.
_ROUNDING_TOLERANCE = 1e-5
_DOT_PRODUCTS_PER_BATCH = 2**20
_TILES_PER_CORE = 4


class TileSlice(NamedTuple):
    """Masks of possible and certain matches between some ``rows`` of a tile and all its columns."""

    rows: np.ndarray
    possible: np.ndarray
    certain: np.ndarray


class Quantised(NamedTuple):
    """Unit vectors approximated as ``scales * codes``, with L2 quantisation ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
        codes = np.rint(unit_vectors / scales[:, None])
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        return cls(codes.astype(np.int8), scales, errors.astype(np.float32))

    def strips(self, other: "Quantised", threshold: float) -> Iterator[TileSlice]:
        """Yield match masks against ``other`` in row batches, skipping rows that cannot match.

        For unit vectors with errors e and f, the dot product's error is at most e + f + ef.
        """
        # Dot products of codes are integers, which float32 represents exactly below 2^24.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        other_codes_t = np.ascontiguousarray(other.codes.T, dtype)
        batch_size = max(_DOT_PRODUCTS_PER_BATCH // len(other.codes), 1)
        for start in range(0, len(self.codes), batch_size):
            codes, scales, errors = (
                field[start : start + batch_size] for field in self
            )
            products = codes.astype(dtype) @ other_codes_t
            products *= other.scales
            row_margins = errors + _ROUNDING_TOLERANCE
            # Prune most rows with an upper bound: their largest product plus the worst-case error.
            upper = (
                products.max(axis=1) * scales
                + row_margins
                + (1 + errors) * other.errors.max()
            )
            rows = np.flatnonzero(upper >= threshold)
            excess = products[rows] * scales[rows, None] - threshold
            margins = row_margins[rows, None] + np.outer(1 + errors[rows], other.errors)
            if len(rows):
                yield TileSlice(start + rows, excess >= -margins, excess >= margins)


def embedding_duplicate_groups(
    embeddings: DataFrame, threshold: float = 0.9, block_bytes: int = 2**22
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` is at
    least ``threshold``. ``n_links`` counts the other directly linked rows. Groups are connected
    components: ``component_id`` is the smallest id in the group, and ``kept`` marks that id.

    Vectors that are null, empty, zero or contain a null or non-finite element are never linked,
    nor are vectors of different dimensions. Rows with a null id are never linked and always kept.
    Rows that share an id count separately in ``n_links`` and belong to the same group.

    Args:
        block_bytes: approximate maximum size of a block's codes, which bounds task memory. Each
            block is paired with all others, so the block count is only as high as this limit or
            the number of cores requires.
    """
    if threshold > 1:
        raise ValueError("No cosine is above 1")
    prepare_workers(embeddings.sparkSession)
    scratch = Scratch(embeddings.sparkSession, "embedding-duplicates")
    hashed = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"if({_IS_VALID_EMBEDDING}, embedding, NULL) AS vector",
    ).withColumn("digest", xxhash64("vector"))
    points, metrics = scratch.measure(
        hashed.filter("vector IS NOT NULL")
        .groupBy("digest", "vector")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("point", monotonically_increasing_id()),
        codes=zeroifnull(F.sum(size("vector"))),
    )
    n_cores = embeddings.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        metrics["codes"] // block_bytes + 1, math.isqrt(2 * _TILES_PER_CORE * n_cores)
    )
    blocked = points.selectExpr(
        "*", "size(vector) AS dims", f"pmod(digest, {n_blocks}) AS block"
    )

    tile_keys = ["dims", "low", "high"]
    candidates = (
        blocked.select("dims", "block", "point", "vector")
        .groupBy("dims", "block")
        .applyInArrow(_pack_block, _BLOCK_SCHEMA)
        .withColumn("partner", explode(sequence(lit(0), lit(n_blocks - 1))))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy(tile_keys)
        .applyInArrow(
            lambda tile: _find_candidates(tile, threshold),
            "low long, high long, point long",
        )
    )
    verified = scratch.keep(
        skew_aware_join(candidates, blocked.drop("digest"), "point")
        .groupBy(tile_keys)
        .applyInArrow(
            lambda tile: _verify_candidates(tile, threshold), _VERIFIED_SCHEMA
        )
    )

    id_mapping = skew_aware_join(hashed, points, ["digest", "vector"], "left").drop(
        "digest", "vector"
    )
    id_mapping = scratch.keep(id_mapping)
    scratch.release(points)
    exact_duplicate_edges = id_mapping.select("vec_id", "first_id")
    components = connected_components(
        verified.select("a", "b").union(exact_duplicate_edges)
    )
    link_counts = verified.groupBy("point").agg(F.sum("links").alias("links"))
    with_counts = skew_aware_join(id_mapping, link_counts, "point", "left")
    return (
        skew_aware_join(
            with_counts,
            components.selectExpr("node AS vec_id", "component"),
            "vec_id",
            "left",
        )
        .selectExpr(
            "vec_id",
            "zeroifnull(copies - 1) + zeroifnull(links) AS n_links",
            "coalesce(component, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _to_scaled_vectors(table: pa.Table) -> np.ndarray:
    """Return float64 vectors, scaled by powers of two to avoid overflow or underflow in norms."""
    vectors = (
        pc.list_flatten(table["vector"])
        .to_numpy()
        .astype(float)
        .reshape(table.num_rows, -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _pack_block(block: pa.Table) -> pa.Table:
    """Quantise a block and serialise it into one row, which is cheap to replicate to its tiles."""
    arrays = {"points": block["point"].to_numpy()} | Quantised.of(
        _to_scaled_vectors(block)
    )._asdict()
    packed = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.table({"dims": block["dims"][:1], "block": block["block"][:1]} | packed)


def _unpack_block(block: dict) -> tuple[np.ndarray, Quantised]:
    codes = np.frombuffer(block["codes"], np.int8).reshape(-1, block["dims"])
    scales, errors = (
        np.frombuffer(block[name], np.float32) for name in ("scales", "errors")
    )
    return np.frombuffer(block["points"], np.int64), Quantised(codes, scales, errors)


def _find_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the points that may have a match within a tile of one or two packed blocks."""
    blocks = tile.to_pylist()
    (points, codes), (other_points, other_codes) = _unpack_block(
        blocks[0]
    ), _unpack_block(blocks[-1])
    mask = np.zeros(len(points), bool)
    other_mask = np.zeros(len(other_points), bool)
    for rows, possible, _ in codes.strips(other_codes, threshold):
        possible &= points[rows, None] != other_points
        mask[rows] = possible.any(axis=1)
        other_mask |= possible.any(axis=0)
    candidates = np.union1d(points[mask], other_points[other_mask])
    key_columns = {
        name: np.full_like(candidates, blocks[0][name]) for name in ("low", "high")
    }
    return pa.table(key_columns | {"point": candidates})


def _verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched point's count of linked rows and an edge to its root within the tile."""
    tile = tile.sort_by("first_id")
    vectors = _to_scaled_vectors(tile)
    copies = tile["copies"].to_numpy()
    low, high = (
        np.flatnonzero(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    is_diagonal = tile["low"][0] == tile["high"][0]
    link_counts = np.zeros(tile.num_rows, np.int64)
    roots = np.arange(tile.num_rows)
    tile_slices = Quantised.of(vectors[low]).strips(
        Quantised.of(vectors[high]), threshold
    )
    for rows, possible, certain in tile_slices:
        if is_diagonal:
            possible &= low[rows, None] < high
        linked = possible & certain
        left, right = np.nonzero(possible & ~certain)
        linked[left, right] = (
            _cosine_similarities(vectors, low[rows[left]], high[right]) >= threshold
        )
        link_counts[low[rows]] += linked @ copies[high]
        link_counts[high] += copies[low[rows]] @ linked
        left, right = np.nonzero(linked & (roots[low[rows], None] != roots[high]))
        union_groups(roots, low[rows[left]], high[right])
    ids = tile["first_id"].to_numpy()
    result = pa.table(
        {"point": tile["point"], "links": link_counts, "a": ids, "b": ids[roots]}
    )
    return result.filter(link_counts > 0)


def _cosine_similarities(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the double-precision cosine similarity for each pair of vector indices."""
    cosines = np.empty(len(left))
    batch_size = max(_DOT_PRODUCTS_PER_BATCH // vectors.shape[1], 1)
    row_dot = partial(np.einsum, "ij,ij->i")
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        u, v = vectors[left[batch]], vectors[right[batch]]
        cosines[batch] = row_dot(u, v) / np.sqrt(row_dot(u, u) * row_dot(v, v))
    return cosines
