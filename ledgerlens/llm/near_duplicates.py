"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a SetSketch for each text, and keep one representative per distinct shingle set.
2. Bucket texts by LSH band. The buckets of a duplicate cluster mostly share the same smallest key
   (the pivot), so they are merged into one candidate group per pivot. Each text is then shuffled
   only a few times rather than once per band or per pair.
3. Process tiles of a few hundred texts each. For pairs that share a bucket and are not yet
   connected, estimate the similarity by likelihood and verify it on the full sets. Each tile
   returns at most one edge per text rather than every matching pair.
4. Hash-partition candidate groups that exceed a tile twice, with independent hashes. This
   connects any large duplicate cluster within them in linear time.
5. To cover the remaining pairs, compare texts outside such a group's largest component with all
   of its blocks. Most are pruned first, as they share too few shingles with all other components
   combined to match any of them.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    zeroifnull,
)

from ledgerlens.graph.components import connected_components
from ledgerlens.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    concat_ranges,
    union_groups,
)
from ledgerlens.llm.prefilter import semi_join_documents, text_key, anti_join_documents
from ledgerlens.llm.setsketch import JointLikelihood, SetSketch
from ledgerlens.llm.words import WHITE_SPACE, Hashes, hash_words, shingle_sets
from ledgerlens.llm.workers import map_texts, sanitized_text
from ledgerlens.operators.joins import skew_aware_join
from ledgerlens.runtime.scratch import Scratch

_SKETCH_SCHEMA = (
    "n_shingles long, digest_high long, digest_low long, buckets array<long>"
)
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
# For tile sizing, a text has weight 1, plus 1 for each multiple of this many shingles.
_SHINGLES_PER_WEIGHT = 1024


@dataclass(frozen=True)
class Resemblance:
    """Similarity threshold and search settings for near-duplicate detection.

    Texts are split on ASCII whitespace, with only A to Z lowercased. A shingle set holds the 64-bit
    hashes of a text's distinct ``shingle_words``-word n-grams. A shorter text is a single shingle.

    Attributes:
        threshold: the minimum Jaccard similarity. Pairs below it are never linked directly.
        miss_chance: the false negative rate of banding, or of the estimate, at the threshold.
        tile_texts: the approximate number of typical-length texts a task compares at once.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 1e-6
    tile_texts: int = 512

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    @cached_property
    def layout(self) -> SetSketch:
        return SetSketch.for_threshold(self.threshold, self.miss_chance)

    def sets(self, texts: pa.Array) -> Hashes:
        return shingle_sets(hash_words(texts, WHITE_SPACE), self.shingle_words)

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        sets = self.sets(texts)
        return to_list_array(sets.values.view(np.int64), sets.offsets)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, 128-bit shingle set digest and LSH bucket per band."""
        sets = self.sets(texts)
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, sets.per_text())), np.int64
        )
        keys = self.layout.band_keys(self.layout.registers(sets))
        buckets = to_list_array(
            keys.ravel(), self.layout.bands * np.arange(len(texts) + 1)
        )
        high, low = digests[::2], digests[1::2]
        return to_struct_array(
            n_shingles=sets.counts, digest_high=high, digest_low=low, buckets=buckets
        )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return edges ``a``, ``b`` spanning the labels connected by a tile's near duplicates.

        Each row has a ``text``, its current component ``label``, the ``bands`` that assigned it to
        this tile, and its ``block``. If there are two blocks, only cross-block pairs are compared.
        """
        sets = self.sets(tile["text"].combine_chunks())
        sizes = sets.counts
        registers = self.layout.registers(sets)
        candidates = _band_match_mask(self.layout.band_keys(registers), tile["bands"])
        blocks = tile["block"].to_numpy()
        if blocks.min() != blocks.max():
            candidates &= blocks[:, None] != blocks

        labels, label_idx = np.unique(tile["label"].to_numpy(), return_inverse=True)
        roots = np.arange(len(labels))
        unique_shingles, shingle_ids = np.unique(sets.values, return_inverse=True)
        last_seen_row = np.full(len(unique_shingles), -1, np.int32)
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        for row in np.flatnonzero(candidates.any(axis=1)):
            others = np.flatnonzero(
                candidates[row] & (roots[label_idx] != roots[label_idx[row]])
            )
            if not len(others):
                continue
            likelihood = JointLikelihood(
                registers[row], registers[others], sizes[row], sizes[others]
            )
            others = others[likelihood.may_reach(self.threshold, self.miss_chance)]
            last_seen_row[shingle_ids[sets.offsets[row] : sets.offsets[row + 1]]] = row
            is_shared = (
                last_seen_row[
                    shingle_ids[concat_ranges(sets.offsets[others], sizes[others])]
                ]
                == row
            )
            intersection = np.add.reduceat(
                is_shared, counts_to_offsets(sizes[others])[:-1], dtype=np.int64
            )
            union = sizes[row] + sizes[others] - intersection
            matches = label_idx[
                others[
                    threshold.denominator * intersection >= threshold.numerator * union
                ]
            ]
            union_groups(roots, matches, np.full_like(matches, label_idx[row]))
        merged = np.flatnonzero(labels[roots] != labels)
        return pa.table({"a": labels[merged], "b": labels[roots[merged]]})


def near_duplicate_groups(
    documents: DataFrame, config: Resemblance = Resemblance()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Groups are connected components: ``component_id`` is the smallest id in the group, and ``kept``
    marks that id. Texts that are null or have no words are never linked. Rows with a null id are
    never linked and always kept. Rows that share an id are treated as one document: each gets an
    output row, and matches on any of their texts count.
    """
    groups = _build_duplicate_groups(documents, config)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame, config: Resemblance = Resemblance()
) -> DataFrame:
    """Return the original rows of the documents that ``near_duplicate_groups`` marks as kept.

    Rows with the same non-null id and text are also deduplicated, unless the text has no words.
    """
    text_counts = (
        _build_duplicate_groups(documents, config)
        .filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("doc_id", "key", "kept")
        .count()
    )
    scratch = Scratch(documents.sparkSession, "duplicates")
    duplicates, metrics = scratch.measure(
        text_counts.filter("NOT kept OR count > 1"),
        rows=count("*"),
        repeated=count_if("kept"),
    )
    unique_docs = anti_join_documents(documents, duplicates, metrics["rows"])
    if not metrics["repeated"]:
        return unique_docs
    join_condition = [
        documents["doc_id"] == duplicates["doc_id"],
        text_key(documents) == duplicates["key"],
    ]
    repeated_docs = documents.join(
        duplicates, [*join_condition, duplicates["kept"]], "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _build_duplicate_groups(documents: DataFrame, config: Resemblance) -> DataFrame:
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    sketch = map_texts(documents.sparkSession, config.sketch, _SKETCH_SCHEMA)
    with_sketch = _with_text_key(documents).withColumn("sketch", sketch)
    sketches = scratch.keep(with_sketch.select("doc_id", "key", "sketch.*"))

    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    members, metrics = scratch.measure(
        _build_candidate_groups(valid_sketches),
        rows=count("*"),
        weight=zeroifnull(F.sum("weight")),
    )
    candidates = semi_join_documents(
        documents.select("doc_id", "text"), members, metrics["rows"]
    )
    texts = scratch.keep(
        _with_text_key(candidates).withColumn("text", sanitized_text()).distinct()
    )

    def find_edges(tiles: DataFrame, labelled_texts: DataFrame) -> DataFrame:
        grouped = (
            skew_aware_join(tiles, labelled_texts, "key").drop("key").groupBy("tile")
        )
        return grouped.applyInArrow(
            lambda tile: config.link_tile(tile), "a long, b long"
        )

    def compute_components(edges: DataFrame) -> DataFrame:
        return scratch.keep(connected_components(edges).select("node", "component"))

    capacity = config.tile_texts
    oversized = scratch.keep(_find_oversized_groups(members, capacity))
    tiles = _dealt_tiles(members, oversized, metrics["weight"], capacity)
    edges = find_edges(tiles, texts.withColumnRenamed("doc_id", "label"))
    component_maps = [compute_components(edges.union(_copies(valid_sketches)))]

    labelled = _with_component(texts, component_maps).selectExpr(
        "key", "component_id AS label", "text"
    )
    split_members = skew_aware_join(
        members, oversized.filter(f"total > {capacity}"), "pivot", "left_semi"
    )
    unresolved, metrics = scratch.measure(
        _get_unresolved_members(split_members, labelled.drop("text")), rows=count("*")
    )
    if metrics["rows"]:
        labelled = scratch.keep(
            skew_aware_join(labelled, unresolved, "key", "left_semi")
        )
        unmatchable = _find_unmatchable_keys(
            labelled, unresolved.filter("outside"), config
        )
        remaining, metrics = scratch.measure(
            unresolved.join(unmatchable, "key", "left_anti"),
            outsiders=count_if("outside"),
        )
        if metrics["outsiders"]:
            edges = find_edges(_tiles_across_blocks(remaining, capacity), labelled)
            component_maps.append(compute_components(edges))
        scratch.release(labelled, remaining)
    scratch.release(members, oversized, texts, unresolved)
    return _with_component(sketches, component_maps).selectExpr(
        "*", "doc_id <=> component_id AS kept"
    )


def _with_text_key(documents: DataFrame) -> DataFrame:
    """Select the id, join ``key`` and text. A key collision only adds an extra text to a tile."""
    return documents.select(
        col("doc_id").cast("long"), text_key(documents).alias("key"), "text"
    )


def _with_component(rows: DataFrame, component_maps: list[DataFrame]) -> DataFrame:
    """Add ``component_id`` by applying the mappings in order, each merging earlier components."""
    rows = rows.withColumn("component_id", col("doc_id"))
    for mapping in component_maps:
        rows = (
            skew_aware_join(
                rows,
                mapping.withColumnRenamed("node", "component_id"),
                "component_id",
                "left",
            )
            .withColumn("component_id", coalesce("component", "component_id"))
            .drop("component")
        )
    return rows


def _copies(sketches: DataFrame) -> DataFrame:
    """Return edges from documents with identical shingle sets to the smallest id among them."""
    canonical_ids = (
        sketches.groupBy(_DIGEST_COLUMNS)
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter("first < last")
    )
    return skew_aware_join(sketches, canonical_ids, _DIGEST_COLUMNS).selectExpr(
        "doc_id AS a", "first AS b"
    )


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return one ``key`` per ``pivot`` and shingle set, with the ``bands`` that bucketed them."""
    weight_expr = f"1 + n_shingles div {_SHINGLES_PER_WEIGHT} AS weight"
    entries = sketches.selectExpr(
        *_DIGEST_COLUMNS, "key", weight_expr, "posexplode(buckets) AS (band, bucket)"
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(
            F.min("key").alias("pivot"),
            expr("min(digest_high) < max(digest_high) AS mixed"),
        )
        .filter("mixed")
    )
    return (
        skew_aware_join(entries, shared_buckets, "bucket")
        .groupBy("pivot", *_DIGEST_COLUMNS)
        .agg(
            F.min("key").alias("key"),
            F.max("weight").alias("weight"),
            collect_set("band").alias("bands"),
        )
        .drop(*_DIGEST_COLUMNS)
    )


def _find_oversized_groups(members: DataFrame, capacity: int) -> DataFrame:
    """Return the ``pivot`` and ``total`` weight of candidate groups too large to share a tile."""
    totals = members.groupBy("pivot").agg(F.sum("weight").alias("total"))
    return totals.filter(f"8 * total > {capacity}")


def _dealt_tiles(
    members: DataFrame, oversized: DataFrame, total_weight: int, capacity: int
) -> DataFrame:
    """Assign the members of each candidate group to tiles.

    Small groups share a tile and larger ones get their own. Groups above ``capacity`` are
    hash-partitioned across tiles twice, with independent hashes.
    """
    dedicated_tile = f"xxhash64(pivot, deal, pmod(xxhash64(pivot, deal, key), ceil(total / {capacity})))"
    shared_tile = f"pmod(pivot, {total_weight // capacity + 1})"
    return (
        skew_aware_join(members, oversized, "pivot", "left")
        .withColumn("deal", expr(f"explode(sequence(0, if(total > {capacity}, 1, 0)))"))
        .withColumn("tile", expr(f"if(total IS NULL, {shared_tile}, {dedicated_tile})"))
        .selectExpr("tile", "0L AS block", "key", "bands")
    )


def _get_unresolved_members(split_members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of split candidate groups that still span multiple components.

    ``outside`` flags members that are not in their group's largest component.
    """
    labelled = skew_aware_join(split_members, labels, "key")
    unresolved_groups = (
        labelled.groupBy("pivot", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("pivot")
        .agg(
            expr("max(struct(weight, label)).label AS main"), count("*").alias("groups")
        )
        .filter("groups > 1")
    )
    unresolved = skew_aware_join(labelled, unresolved_groups, "pivot")
    return unresolved.selectExpr(*split_members.columns, "label <> main AS outside")


def _find_unmatchable_keys(
    texts: DataFrame, outsiders: DataFrame, config: Resemblance
) -> DataFrame:
    """Return the keys of ``outsiders`` that share too few shingles with other labels to match.

    This prunes texts that only share boilerplate, no matter how many there are.
    """
    shingles = map_texts(texts.sparkSession, config.shingles, "array<long>")
    shingle = explode_outer(shingles).alias("shingle")
    shared_shingles = (
        texts.select("label", shingle)
        .groupBy("shingle")
        .agg(expr("min(label) < max(label) AS shared"))
        .filter("shared")
    )
    outsider_shingles = texts.join(outsiders, "key", "left_semi").select("key", shingle)
    return (
        skew_aware_join(outsider_shingles, shared_shingles, "shingle", "left")
        .groupBy("key")
        .agg(expr("count(shared) / count(*) AS share"))
        .filter(col("share") < config.threshold)
    )


def _tiles_across_blocks(members: DataFrame, capacity: int) -> DataFrame:
    """Pair each block of ``outside`` texts with every block in the same candidate group.

    Blocks of ``outside`` texts are numbered from 0, followed by those of the largest component.
    """
    block_counts = members.groupBy("pivot").agg(
        expr(f"ceil(sum(if(outside, weight, 0)) / {capacity}) AS outer_blocks"),
        expr(f"ceil(sum(if(outside, 0, weight)) / {capacity}) AS inner_blocks"),
    )
    block_expr = """if(outside, pmod(xxhash64(key), outer_blocks),
                           outer_blocks + pmod(xxhash64(key), inner_blocks))"""
    partners_expr = "sequence(0L, outer_blocks + if(outside, inner_blocks, 0) - 1)"
    tile_expr = "xxhash64(pivot, least(block, partner), greatest(block, partner))"
    return (
        skew_aware_join(members, block_counts.filter("outer_blocks > 0"), "pivot")
        .withColumn("block", expr(block_expr))
        .withColumn("partner", explode(expr(partners_expr)))
        .selectExpr(f"{tile_expr} AS tile", "block", "key", "bands")
    )


def _band_match_mask(keys: np.ndarray, bands: pa.ChunkedArray) -> np.ndarray:
    """Return an upper-triangular mask of row pairs with equal keys in a band listed for both."""
    rows = pc.list_parent_indices(bands).to_numpy()
    band_ids = pc.list_flatten(bands).to_numpy()
    mask = np.zeros((len(keys), len(keys)), bool)
    for band in np.unique(band_ids):
        band_rows = rows[band_ids == band]
        mask[np.ix_(band_rows, band_rows)] |= (
            keys[band_rows, band, None] == keys[band_rows, band]
        )
    return np.triu(mask, 1)
