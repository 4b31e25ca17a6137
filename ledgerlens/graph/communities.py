"""Detect communities of cards that mostly transfer among themselves.

Implements the Louvain method (Blondel et al., "Fast unfolding of communities in large networks",
2008) with synchronous moves in each iteration. It maximises modularity: the edge weight within
communities in excess of the weight expected from their sizes alone.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count_if, expr, zeroifnull

from ledgerlens.functions.signals import label
from ledgerlens.operators.accounts import filter_completed_transfers
from ledgerlens.operators.joins import skew_aware_join
from ledgerlens.runtime.scratch import Scratch

# A node with more edges than this is a hub: its edges are salted across several tasks.
_TIES_PER_PART = 2**15
_EDGES_PER_TASK = 2**19
_MEMBER_COLUMNS = ("node", "strength", "parts", "community")


def transfer_communities(
    transactions: DataFrame, resolution: float = 1.0, min_gain: float = 0.005
) -> DataFrame:
    """Assign a community to each card with a completed transfer to or from another card.

    ``community_id`` is the smallest card id in the community, and ``internal_share`` is the
    fraction of the card's transfers that stay within it. Only transactions of type ``transfer``
    are used, because merchant payments say little about relationships between cardholders.

    Cards are clustered level by level until no merge improves modularity. Every card ends up with
    at least one transfer within its community.

    Args:
        resolution: values above 1 give smaller communities, values below 1 larger ones.
        min_gain: modularity gain per iteration below which the algorithm moves to the next level.
    """
    scratch = Scratch(transactions.sparkSession, "communities")
    edges, total_weight = _build_weighted_edges(transactions, scratch)
    chance = resolution / total_weight

    with _Graph(edges, scratch) as card_graph:
        members = _run_louvain(card_graph, chance, min_gain * total_weight, scratch)
        shares, isolated_count = _compute_internal_shares(card_graph, members, scratch)
        if isolated_count:
            members = _reassign_isolated_nodes(card_graph, members, chance, scratch)
            shares, _ = _compute_internal_shares(card_graph, members, scratch)
    sizes = members.groupBy("community").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    return skew_aware_join(shares, sizes, "community").select(
        "card_id", "community_id", "community_size", "internal_share"
    )


def _build_weighted_edges(
    transactions: DataFrame, scratch: Scratch
) -> tuple[DataFrame, float]:
    """Return edges (``node``, ``neighbour``, ``count``, ``weight``) and their total weight.

    An edge's weight is its transfer count divided by the total transfer count of the busier card.
    This down-weights edges to hubs, which say little about a card and would otherwise pull all
    low-degree cards into the hub's community. Edges are undirected, so each is weighted and
    stored once.
    """
    pair_counts = scratch.keep(
        filter_completed_transfers(
            transactions.filter(label("transaction_type") == "transfer")
        )
        .selectExpr("least(sender, receiver) AS a", "greatest(sender, receiver) AS b")
        .groupBy("a", "b")
        .count()
    )
    endpoints = pair_counts.selectExpr("stack(2, a, b) AS node", "count")
    node_totals = scratch.keep(
        endpoints.groupBy("node").agg(F.sum("count").alias("count"))
    )
    weighted = pair_counts
    for endpoint in ("a", "b"):
        weighted = skew_aware_join(
            weighted, node_totals.toDF(endpoint, f"of_{endpoint}"), endpoint
        )
    weighted, metrics = scratch.measure(
        weighted.selectExpr(
            "a", "b", "count", "count / greatest(of_a, of_b) AS weight"
        ),
        weight=2 * F.sum("weight"),
    )
    scratch.release(pair_counts, node_totals)
    edges = weighted.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)", "count", "weight"
    )
    return edges, metrics["weight"] or 1


class _Graph:
    """One Louvain level's edges, partitioned by neighbour and cached while the context is open.

    Each iteration then shuffles the community assignments for the join, instead of the edges.

    Attributes:
        nodes: each ``node``, its ``strength`` (weighted degree) and its number of salt buckets,
            ``parts``.
        ties: the edges, partitioned by ``neighbour`` and ``part``. ``is_hub`` marks edges whose
            node is a hub, and ``to_hub`` marks edges whose neighbour is a hub.
    """

    def __init__(self, ties: DataFrame, scratch: Scratch):
        nodes = ties.groupBy("node").agg(
            F.sum("weight").alias("strength"), F.count("*").alias("degree")
        )
        self.nodes, metrics = scratch.measure(
            nodes.withColumn("parts", ceil(col("degree") / _TIES_PER_PART)),
            ties=zeroifnull(F.sum("degree")),
            max_strength=zeroifnull(F.max("strength")),
            hubs=count_if(col("parts") > 1),
        )
        self.max_strength = metrics["max_strength"]
        self.has_hubs = metrics["hubs"] > 0
        cores = ties.sparkSession.sparkContext.defaultParallelism
        num_edges = metrics["ties"]
        self.tasks = max(
            num_edges // _EDGES_PER_TASK + 1, min(cores, num_edges // _TIES_PER_PART)
        )

        hubs = broadcast(self.nodes.filter("parts > 1").select("node", "parts"))
        salt_sql = "pmod(xxhash64(node), ifnull(other_parts, 1)) AS part"
        hub_flags_sql = (
            "parts IS NOT NULL AS is_hub",
            "other_parts IS NOT NULL AS to_hub",
        )
        self.ties = (
            ties.join(hubs, "node", "left")
            .join(hubs.toDF("neighbour", "other_parts"), "neighbour", "left")
            .selectExpr(*ties.columns, *hub_flags_sql, salt_sql)
            .repartition(self.tasks, "neighbour", "part")
            # This sort order improves shuffle compression in each iteration.
            .sortWithinPartitions("weight", "node")
        )

    def __enter__(self) -> "_Graph":
        # Spark only uses a cached DataFrame's partitioning once the cache is materialised.
        self.ties.persist().count()
        return self

    def __exit__(self, *_) -> None:
        self.ties.unpersist()

    def with_other(self, members: DataFrame) -> DataFrame:
        """Return the edges with the neighbour's community added as ``other``."""
        explode_salts_sql = "explode(sequence(0, parts - 1)) AS part"
        neighbour_communities = (
            # Spark infers this filter for only some consumers, which would prevent shuffle reuse.
            members.filter("community IS NOT NULL")
            .selectExpr("node AS neighbour", "community AS other", explode_salts_sql)
            .repartition(self.tasks, "neighbour", "part")
        )
        return self.ties.join(
            neighbour_communities.hint("shuffle_hash"), ["neighbour", "part"]
        )

    def with_communities(self, members: DataFrame) -> DataFrame:
        """Return the edges with the node's ``community`` and the neighbour's as ``other``."""
        return skew_aware_join(
            self.with_other(members), members.select("node", "community"), "node"
        )


def _run_louvain(
    card_graph: _Graph, chance: float, min_gain: float, scratch: Scratch
) -> DataFrame:
    """Repeatedly cluster and coarsen the graph, and return each card's top-level community."""
    levels = []

    def cluster_and_coarsen(graph: _Graph) -> DataFrame | None:
        level_members, has_merged = _optimise_modularity(
            graph, chance, min_gain, scratch
        )
        levels.append(level_members)
        if not has_merged:
            return None
        # Join one direction of each edge, then mirror it. Halve self-loops so they count once.
        return scratch.keep(
            graph.with_communities(level_members)
            .filter("node <= neighbour")
            .selectExpr(
                "stack(2, community, other, other, community) AS (a, b)",
                "if(node = neighbour, weight / 2, weight) AS weight",
            )
            .groupBy(col("a").alias("node"), col("b").alias("neighbour"))
            .agg(F.sum("weight").alias("weight"))
        )

    edges = cluster_and_coarsen(card_graph)
    while edges is not None:
        with _Graph(edges, scratch) as graph:
            edges = cluster_and_coarsen(graph)
    members = levels.pop()
    for level_members in reversed(levels):
        parent_communities = members.selectExpr(
            "node AS community", "community AS wider"
        )
        members = skew_aware_join(level_members, parent_communities, "community")
        members = members.selectExpr("node", "strength", "parts", "wider AS community")
    return scratch.keep(members)


def _optimise_modularity(
    graph: _Graph, chance: float, min_gain: float, scratch: Scratch
) -> tuple[DataFrame, bool]:
    """Start from singleton communities and move nodes until the actual or potential gain is small.

    Returns the community assignments and whether any nodes merged. The loop always terminates,
    because modularity is bounded and must increase by ``min_gain`` in each iteration.
    """
    members = graph.nodes.withColumn("community", col("node"))
    previous_fit, has_merged = float("-inf"), False
    for seed in count():
        # The first iteration disallows swaps, which guarantees that the best pair merges.
        move_sql = f"{_is_descending_move_sql(seed)} OR ({seed} > 0 AND xxhash64(node, {seed}) > 0)"
        previous_members = members
        with _evaluate_moves(
            graph, members, chance, scratch, all_alone=seed == 0
        ) as best_moves:
            members, metrics = scratch.measure(
                _apply_moves(best_moves.drop("best_tied", "stranded"), move_sql),
                *_MEMBER_COLUMNS,
                fit=zeroifnull(F.sum("fit")),
                best_fit=zeroifnull(F.sum("best_fit")),
                moved=count_if(expr("community <> home")),
            )
        scratch.release(previous_members)
        has_merged |= metrics["moved"] > 0
        if (
            min(metrics["fit"] - previous_fit, metrics["best_fit"] - metrics["fit"])
            <= min_gain
        ):
            break
        previous_fit = metrics["fit"]
    return members, has_merged


def _compute_internal_shares(
    graph: _Graph, members: DataFrame, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Return each card's ``internal_share`` and the number of cards with no internal transfers."""
    shares, metrics = scratch.measure(
        graph.with_communities(members)
        .groupBy(col("node").alias("card_id"), "community")
        .agg(
            expr("sum(if(other = community, count, 0)) / sum(count) AS internal_share")
        ),
        stranded=count_if(col("internal_share") == 0),
    )
    return shares, metrics["stranded"]


def _reassign_isolated_nodes(
    graph: _Graph, members: DataFrame, chance: float, scratch: Scratch
) -> DataFrame:
    """Reassign nodes that have no neighbour in their own community, until none remain.

    Such a node has no edges within its community, so moving it cannot isolate another member.
    """
    for seed in count():
        previous_members = members
        move_sql = f"stranded AND ({seed} % 2 = 0 OR {_is_descending_move_sql(seed)})"
        with _evaluate_moves(graph, members, chance, scratch) as best_moves:
            members, metrics = scratch.measure(
                _apply_moves(best_moves.withColumn("best", col("best_tied")), move_sql),
                *_MEMBER_COLUMNS,
                stranded=count_if("stranded"),
            )
        scratch.release(previous_members)
        if not metrics["stranded"]:
            return members


def _is_descending_move_sql(seed: int) -> str:
    """Return a SQL predicate for moves to a lower-hash community, so neighbours cannot swap."""
    return f"xxhash64({seed}, best) < xxhash64({seed}, home)"


def _apply_moves(best_moves: DataFrame, condition_sql: str) -> DataFrame:
    return best_moves.withColumn("community", expr(f"if({condition_sql}, best, home)"))


@contextmanager
def _evaluate_moves(
    graph: _Graph,
    members: DataFrame,
    chance: float,
    scratch: Scratch,
    all_alone: bool = False,
) -> Iterator[DataFrame]:
    """Yield the ``_select_best_community`` result per node, valid only within the context."""
    if all_alone:
        volumes = members.selectExpr("community", "strength AS volume")
        max_volume = graph.max_strength
    else:
        volumes, metrics = scratch.measure(
            members.groupBy("community").agg(F.sum("strength").alias("volume")),
            max_volume=zeroifnull(F.max("volume")),
        )
        max_volume = metrics["max_volume"]
    # Upper bound on the volume penalty plus tie-break: a candidate trailing by more cannot win.
    slack = graph.max_strength * (abs(chance) * max_volume + 1e-7)
    non_hub_candidates, hub_candidates = (
        _singleton_candidates if all_alone else _candidate_communities
    )(graph, members, slack)

    def select_best(candidates: DataFrame, current_members: DataFrame) -> DataFrame:
        return _select_best_community(
            skew_aware_join(candidates, volumes, "community").join(
                current_members, "node"
            ),
            chance,
        )

    current_members = members.withColumnRenamed("community", "home")
    best_moves = select_best(non_hub_candidates, current_members)
    if graph.has_hubs:
        best_moves = best_moves.union(
            select_best(hub_candidates, broadcast(current_members.filter("parts > 1")))
        )
    yield best_moves
    scratch.release(volumes)


def _candidate_communities(
    graph: _Graph, members: DataFrame, slack: float
) -> tuple[DataFrame, DataFrame]:
    """Sum edge ``weight`` per ``node`` and candidate ``community``, for non-hubs and for hubs.

    A non-hub's candidates are aggregated in one task, which prunes those more than ``slack`` below
    the maximum weight, except the current community. A hub's are aggregated across many tasks.
    """
    candidates = (
        graph.with_other(members)
        .filter("node <> neighbour")
        .selectExpr("node", "other AS community", "weight", "is_hub")
        .union(_current_community_candidates(members))
    )

    def sum_weights(df: DataFrame) -> DataFrame:
        return df.groupBy("node", "community").agg(
            F.sum("weight").alias("weight"), (F.min("weight") == 0).alias("is_home")
        )

    non_hub_candidates = (
        sum_weights(candidates.filter("NOT is_hub").repartition(graph.tasks, "node"))
        .withColumn("heaviest", F.max("weight").over(Window.partitionBy("node")))
        .filter(f"is_home OR weight >= heaviest - {slack}D")
    )
    return non_hub_candidates, sum_weights(candidates.filter("is_hub"))


def _singleton_candidates(
    graph: _Graph, members: DataFrame, slack: float
) -> tuple[DataFrame, DataFrame]:
    """Fast path of ``_candidate_communities`` for when every community is a singleton.

    Each edge is one candidate, read in reverse to reuse the existing partitioning.
    """
    candidates = (
        graph.ties.filter("node <> neighbour")
        .withColumn(
            "heaviest", F.max("weight").over(Window.partitionBy("neighbour", "part"))
        )
        .filter(f"weight >= heaviest - {slack}D")
        .selectExpr(
            "neighbour AS node", "node AS community", "weight", "to_hub AS is_hub"
        )
        .union(_current_community_candidates(members))
    )
    return candidates.filter("NOT is_hub"), candidates.filter("is_hub")


def _current_community_candidates(members: DataFrame) -> DataFrame:
    """Return each node's current community as a candidate. Only these have zero weight."""
    return members.selectExpr(
        "node", "community", "0D AS weight", "parts > 1 AS is_hub"
    )


def _select_best_community(candidates: DataFrame, chance: float) -> DataFrame:
    """Return each node's current (``home``, ``fit``) and best (``best``, ``best_fit``) community.

    Fit is the weight of a node's edges to a community minus the weight expected from their sizes,
    with ``chance`` as the null-model coefficient. ``stranded`` marks a node with no edge in its
    current community, and ``best_tied`` is the best community that it has an edge to.
    """
    fit = (
        f"weight - {chance}D * strength * (volume - if(community = home, strength, 0))"
    )
    # Break ties deterministically: the same way for all nodes, regardless of row order.
    tie_break = "strength * if(community = home, 1e-8, xxhash64(community) * 1e-27)"
    return candidates.groupBy("node", "strength", "parts", "home").agg(
        expr(f"max_by(community, {fit} + {tie_break}) AS best"),
        expr(
            f"max_by(community, if(weight > 0, {fit} + {tie_break}, NULL)) AS best_tied"
        ),
        expr(f"max({fit}) AS best_fit"),
        expr(f"max({fit}) FILTER (WHERE community = home) AS fit"),
        expr("bool_or(community = home AND weight = 0) AS stranded"),
    )
