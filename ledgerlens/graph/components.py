"""Connected components, used to detect fraud rings and duplicate users."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgerlens.operators.accounts import flagged_transactions
from ledgerlens.operators.joins import skew_aware_join
from ledgerlens.policy import DEFAULT_POLICY, Policy
from ledgerlens.runtime.scratch import Scratch

_SYMMETRIC_EDGES_SQL = "stack(2, a, b, b, a) AS (node, neighbour)"
# Edges often form stars around their smallest id. Ranking by id, not hash, contracts those at once.
_PASSES_BY_ID = 2


def fraud_rings(
    transactions: DataFrame, cards: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Group cards connected by flagged transactions, directly or transitively."""
    flagged = flagged_transactions(transactions, cards, policy)
    rings = connected_components(
        flagged.selectExpr("from_card_id AS a", "to_card_id AS b")
    )
    return rings.toDF("card_id", "ring_id", "ring_size", "linked_cards")


def duplicate_user_clusters(users: DataFrame) -> DataFrame:
    """Cluster user ids that share an email or a phone number, directly or transitively.

    Each id is linked to the smallest id with the same contact. This gives the same components as
    linking all pairs, but keeps the edge count linear when thousands share a placeholder value.
    """
    contacts = users.selectExpr(
        "id AS a",
        """stack(2, 0, lower(trim(email)), 1, regexp_replace(phone_number, '[^0-9]', ''))
           AS (kind, contact)""",
    ).filter("a IS NOT NULL AND contact <> ''")
    min_ids = contacts.groupBy("kind", "contact").agg(F.min("a").alias("b"))
    clusters = connected_components(
        skew_aware_join(contacts, min_ids, ["kind", "contact"])
    )
    return clusters.drop("degree").toDF("user_id", "cluster_id", "cluster_size")


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected edges between ids ``a`` and ``b``.

    Returns ``node``, ``component``, ``size`` and ``degree``. Each component is labelled with its
    smallest id. Self-loops and edges with a null endpoint are ignored.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). In each pass every node merges into its lowest-hash neighbour, which removes
    a constant fraction of the nodes. Even a long path therefore takes only logarithmically many
    passes, each over fewer edges, and no step collects a node's neighbours or a whole component.
    Contraction continues until no edges remain.
    """
    scratch = Scratch(edges.sparkSession, "components")
    edges = scratch.keep(_normalize_edges(edges))
    leader_maps = []
    for seed in count():
        leader_maps.append(scratch.keep(_assign_leaders(edges, seed)))
        contracted, metrics = scratch.measure(
            _contract_edges(edges, leader_maps[-1]), links=F.count("*")
        )
        scratch.release(edges)
        edges = contracted
        if not metrics["links"]:
            break

    # A leader always belongs to its component, so its id is a valid component label at any pass.
    members = leader_maps[-1]
    for leader_map in reversed(leader_maps[:-1]):
        roots = members.selectExpr("node AS leader", "leader AS root")
        members = skew_aware_join(leader_map, roots, "leader", "left").selectExpr(
            "node", "coalesce(root, leader) AS leader", "degree"
        )
    members = scratch.keep(members)
    scratch.release(edges, *leader_maps)
    sizes = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_aware_join(members, sizes, "leader").select(
        "node", "component", "size", "degree"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a ``leader`` by following parent pointers twice.

    A node's parent is the lowest-ranked node among itself and its neighbours.
    """
    rank_template = "{}" if seed < _PASSES_BY_ID else f"xxhash64({seed}, {{}})"
    parents = (
        edges.selectExpr(_SYMMETRIC_EDGES_SQL)
        .groupBy("node")
        .agg(
            expr(f"min_by(neighbour, {rank_template.format('neighbour')}) AS best"),
            F.count("*").alias("degree"),
        )
        .selectExpr(
            "node",
            f"if({rank_template.format('best')} < {rank_template.format('node')}, best, node) AS next",
            "degree",
        )
    )
    grandparents = parents.selectExpr("node AS next", "next AS leader")
    return skew_aware_join(parents, grandparents, "next").select(
        "node", "leader", "degree"
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = skew_aware_join(
            edges, leaders.selectExpr(f"node AS {endpoint}", "leader"), endpoint
        )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return _normalize_edges(edges)
