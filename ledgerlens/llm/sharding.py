"""Place rows in shards by descending a weighted tree of regions, racks and shards.

At each level every child draws an exponential number from a hash of the row's key and its own
name, divided by its weight, and the smallest draw wins (Weil et al., "CRUSH: controlled, scalable,
decentralized placement of replicated data", 2006, with straw draws). A child so wins in proportion
to its weight, and its siblings' draws do not depend on it. When a weight changes, rows move only
into or out of that subtree. Only built-in functions are used.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from ledgerlens.functions.columns import quoted_col
from ledgerlens.operators.ordered import running_total

_PLACEMENT_COLUMNS = ["region", "rack", "shard"]


@dataclass(frozen=True)
class Node:
    """A region or rack with its ``children``, or a shard, whose ``name`` is its number."""

    name: str | int
    weight: float = 1.0
    children: Sequence["Node"] = ()


def build_balanced_tree(
    shards: int, regions: int = 2, racks_per_region: int = 3
) -> list[Node]:
    """Deal shards 0 to ``shards - 1`` in turn over racks, and racks over regions, all of weight 1.

    The weights of regions and racks do not depend on what they hold. One more shard therefore takes
    rows only into itself, and only from its own rack unless it opens a new one. Shares are equal
    when every rack has equally many shards.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    racks = regions * racks_per_region
    in_use = [
        Node(
            f"rack-{rack}",
            children=[Node(shard) for shard in range(rack, shards, racks)],
        )
        for rack in range(min(racks, shards))
    ]
    return [
        Node(f"region-{region}", children=in_use[region::regions])
        for region in range(min(regions, shards))
    ]


def place(key: Column, tree: Sequence[Node]) -> Column:
    """The ``region``, ``rack`` and ``shard`` of a key, as a struct. Null is a key like any other.

    Only the draws along the winning path are computed. A node of weight 0 gets no rows.
    """
    seed = xxhash64(key)

    def descend(children: Column, path: list[Column]) -> Column:
        if len(path) == len(_PLACEMENT_COLUMNS):
            return struct(
                *(
                    name.alias(level)
                    for name, level in zip(path, _PLACEMENT_COLUMNS, strict=True)
                )
            )
        draws = transform(
            children,
            lambda child, index: struct(
                (
                    _exponential_variate(seed, len(path), child["name"])
                    / child["weight"]
                ).alias("draw"),
                index.alias("index"),
            ),
        )
        # A lambda over one element binds the winner, so that its draws are not made again.
        winner = F.slice(children, array_min(draws)["index"] + 1, 1)
        below = len(path) + 1 < len(_PLACEMENT_COLUMNS)
        return transform(
            winner,
            lambda won: descend(
                won["children"] if below else won, [*path, won["name"]]
            ),
        )[0]

    return descend(_tree_to_literal(tree), [])


def assign_shards(
    rows: DataFrame, tree: Sequence[Node], key: str = "doc_id"
) -> DataFrame:
    """Set each row's ``region``, ``rack`` and ``shard``, and its ``slot`` in it, gapless from 0.

    Only ``key`` and the tree decide the shard, so rows with equal or null keys stay together; with
    ``text`` as the key, copies do. Slots follow a hash of the whole row, which shuffles each shard
    the same way on any cluster. Repeated rows get neighbouring slots. Columns that already have
    one of the four names are replaced, and all others are kept.
    """
    content = [
        quoted_col(name)
        for name in rows.columns
        if name.lower() not in (*_PLACEMENT_COLUMNS, "slot")
    ]
    placed = rows.select(
        struct(*content).alias("row"), place(rows[key], tree).alias("place")
    )
    placed = placed.select(
        "row", "place.*", xxhash64(col("row").cast("string")).alias("turn")
    )
    # A shard is numbered in 4,096 ranges of the hash, so that no task has to sort all of it.
    numbered = running_total(
        placed,
        "slot",
        lit(1),
        keys=["shard"],
        order=["turn"],
        chunk=shiftright("turn", 52),
    )
    return numbered.select(
        "row.*", *_PLACEMENT_COLUMNS, (col("slot") - 1).alias("slot")
    )


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write the result of ``assign_shards`` to a new folder, as Parquet files in slot order.

    Each shard gets a subfolder. Tasks take equal ranges of slots, so a shard may have many files.
    """
    in_order = [*_PLACEMENT_COLUMNS, "slot"]
    ranged = assigned.repartitionByRange(*in_order).sortWithinPartitions(in_order)
    ranged.write.partitionBy(_PLACEMENT_COLUMNS).parquet(folder)


def _exponential_variate(seed: Column, level: int, name: Column) -> Column:
    bits = shiftrightunsigned(xxhash64(seed, lit(level), name), 12)
    return -log((bits + 0.5) / 2**52)


def _tree_to_literal(tree: Sequence[Node]) -> Column:
    """The nodes that can win, as one constant of nested arrays."""
    shards = []

    def described(nodes: Sequence[Node], depth: int) -> list[dict]:
        names = [node.name for node in nodes]
        if len(set(names)) < len(names) or not any(node.weight > 0 for node in nodes):
            raise ValueError(
                f"Each {_PLACEMENT_COLUMNS[depth]} needs its own name, and one of them a weight"
            )
        if depth == len(_PLACEMENT_COLUMNS) - 1:
            shards.extend(names)
            return [
                {"name": int(n.name), "weight": n.weight} for n in nodes if n.weight > 0
            ]
        return [
            {
                "name": str(n.name),
                "weight": n.weight,
                "children": described(n.children, depth + 1),
            }
            for n in nodes
            if n.weight > 0
        ]

    description = json.dumps(described(tree, 0))
    if len(set(shards)) < len(shards):
        raise ValueError("A shard number occurs in two racks")
    shape = "array<struct<name: int, weight: double>>"
    for _ in _PLACEMENT_COLUMNS[1:]:
        shape = f"array<struct<name: string, weight: double, children: {shape}>>"
    return from_json(lit(description), shape)
