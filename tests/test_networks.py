"""Graph tests on topologies the sample data lacks: long chains, hubs, cycles and communities."""

import random
from datetime import timedelta
from itertools import pairwise

import pytest

from ledgerlens import schemas
from ledgerlens.functions.columns import create_small_dataframe
from ledgerlens.graph.circles import circular_transfers
from ledgerlens.graph.communities import transfer_communities
from ledgerlens.graph.components import connected_components
from ledgerlens.graph.funds_trace import flagged_funds_trace
from ledgerlens.sources.dataset import Dataset
from tests.banks import NOW, TICK, make_df
from tests.comparison import (
    assert_scalable_plan,
    collect_sorted_rows,
    run_sql,
    get_shuffle_write_bytes,
)


def transfers(spark, *edges):
    """Build a DataFrame of successful transfers from (sender, receiver, timestamp) tuples."""
    defaults = {"amount": 5, "status": "success", "transaction_type": "transfer"}
    rows = [
        dict(zip(["from_card_id", "to_card_id", "created_at"], edge), **defaults)
        for edge in edges
    ]
    return make_df(spark, schemas.TRANSACTIONS, *rows)


def at_hour(offset: int):
    return NOW + timedelta(hours=offset)


def test_long_chain_and_hub_each_form_one_component(spark):
    chain = random.Random(2).sample(range(-1000, 1000), 2000)
    edges = [
        *pairwise(chain),
        *((9000, leaf) for leaf in range(5000, 6000)),
        (1, 1),
        (None, 7000),
    ]
    components = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    )
    sizes = components.groupBy("component", "size").count()
    assert collect_sorted_rows(sizes) == [(-1000, 2000, 2000), (5000, 1001, 1001)]


def test_earliest_arrival_path_can_differ_from_shortest_path(spark):
    late_shortcut = (1, 9, at_hour(50))
    too_early = (9, 20, at_hour(3))
    same_time = (9, 21, at_hour(8))
    chain = [(card, card + 1, at_hour(card)) for card in range(10)]
    cards = make_df(spark, schemas.CARDS, {"id": 0, "limit_amount": 1})
    transactions = transfers(spark, *chain, late_shortcut, too_early, same_time)
    reached = flagged_funds_trace(transactions, cards)
    assert collect_sorted_rows(reached) == [
        (n, at_hour(n - 1), 2 if n == 9 else n) for n in range(1, 11)
    ]


def test_cycle_must_complete_within_24_hours(spark):
    within_window = [
        (1, 2, at_hour(0)),
        (1, 2, at_hour(1)),
        (2, 3, at_hour(2)),
        (3, 1, at_hour(24)),
    ]
    outside_window = [
        (4, 5, at_hour(0)),
        (5, 6, at_hour(2)),
        (6, 4, at_hour(24) + TICK),
    ]
    simultaneous = [(7, 8, at_hour(0)), (8, 9, at_hour(1)), (9, 7, at_hour(1))]
    cycles = circular_transfers(
        transfers(spark, *within_window, *outside_window, *simultaneous)
    )
    assert collect_sorted_rows(cycles) == [(1, 2, 3, 2, at_hour(0))]


def test_shuffle_scales_linearly_when_cycles_share_hot_edge(spark):
    def measure_shuffle_bytes(size: int) -> int:
        edges = spark.range(size).selectExpr(
            """stack(3, -1L, -2L, 3 * id, -2L, id, 3 * id + 1, id, -1L, 3 * id + 2)
               AS (from_card_id, to_card_id, second)"""
        )
        created_at_sql = (
            f"TIMESTAMP_NTZ '{NOW}' + make_dt_interval(0, 0, 0, second) AS created_at"
        )
        bytes_before = get_shuffle_write_bytes(spark)
        cycles = circular_transfers(
            edges.selectExpr("*", created_at_sql, "5 AS amount", "'success' AS status")
        )
        assert collect_sorted_rows(cycles) == [
            *(
                (-2, n, -1, 1, NOW + timedelta(seconds=3 * n + 1))
                for n in range(size - 1)
            ),
            *((-1, -2, n, n + 1, NOW) for n in range(size)),
        ]
        return get_shuffle_write_bytes(spark) - bytes_before

    assert measure_shuffle_bytes(20_000) < 5 * measure_shuffle_bytes(5_000)


def test_funds_trace_writes_only_improved_arrivals(spark, rows_written):
    fan_out = [(0, card, at_hour(0)) for card in range(1, 301)]
    chain = [(card, card + 1, at_hour(card)) for card in range(300, 314)]
    cards = make_df(spark, schemas.CARDS, {"id": 0, "limit_amount": 1})
    reached = flagged_funds_trace(transfers(spark, *fan_out, *chain), cards)
    expected = [(card, max(card - 299, 1)) for card in range(1, 315)]
    assert collect_sorted_rows(reached, "card_id", "fewest_hops") == expected
    assert rows_written[0] == len(fan_out) and max(rows_written[1:]) <= len(chain)


def test_isolated_pairs_are_one_community_each(spark):
    communities = transfer_communities(
        transfers(spark, *((n, n + 1) for n in range(0, 2000, 2)))
    )
    assert collect_sorted_rows(communities) == [
        (n, n - n % 2, 2, 1) for n in range(2000)
    ]


def test_detects_planted_communities_despite_hub(spark):
    rng = random.Random(4)
    clusters = [range(start, start + 10) for start in range(0, 120, 10)]
    internal_edges = [rng.sample(cluster, 2) for cluster in clusters for _ in range(90)]
    noise_edges = [rng.sample(range(120), 2) for _ in range(60)]
    hub_edges = [(card, 999) for card in range(120)]
    communities = transfer_communities(
        transfers(spark, *internal_edges, *noise_edges, *hub_edges)
    )
    assert_scalable_plan(communities)
    members = collect_sorted_rows(
        communities.where("card_id < 999"), "card_id", "community_id"
    )
    assert members == [(card, cluster[0]) for cluster in clusters for card in cluster]
    assert communities.selectExpr("avg(internal_share)").first()[0] > 0.8


def make_cliques_with_hub(spark, num_cards: int):
    """Build transfers forming 20-card cliques, with every card also paying hub card -1."""
    return spark.range(0, num_cards * 20, 1, 2).selectExpr(
        "id div 20 AS from_card_id",
        "if(id % 20 = id div 20 % 20, -1, id div 400 * 20 + id % 20) AS to_card_id",
        "5 AS amount",
        "'success' AS status",
        "'transfer' AS transaction_type",
        "NULL AS created_at",
    )


def test_community_detection_shuffle_is_bounded_with_split_hub(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("ledgerlens.graph.communities._TIES_PER_PART", 64)
    bytes_before = get_shuffle_write_bytes(spark)
    communities = transfer_communities(make_cliques_with_hub(spark, 2000))
    members = collect_sorted_rows(
        communities.where("card_id >= 0"), "card_id", "community_id"
    )
    shuffle_bytes = get_shuffle_write_bytes(spark) - bytes_before
    assert [card for card, _ in members] == list(range(2000))
    assert len({(card // 20, community) for card, community in members}) == 100
    assert len({community for _, community in members}) == 100
    assert shuffle_bytes < 4_000_000


@pytest.mark.parametrize(
    ("bank", "least_inside"), [("crowded_bank", 0), ("medium_bank", 0.55)]
)
def test_community_metrics_match_reference(spark, request, bank, least_inside):
    data_dir = request.getfixturevalue(bank)
    communities = transfer_communities(Dataset(spark, data_dir).transactions)
    cards = (
        communities.toArrow().to_pandas().set_index("card_id", drop=False).sort_index()
    )
    symmetric_edges_sql = """
        SELECT unnest([from_card_id, to_card_id]) AS a, unnest([to_card_id, from_card_id]) AS b
        FROM bank_transactions
        WHERE lower(rtrim(status, ' ')) = 'success' AND amount > 0 AND from_card_id <> to_card_id
          AND lower(rtrim(transaction_type, ' ')) = 'transfer'"""
    edges = run_sql(symmetric_edges_sql, data_dir).to_pandas()
    is_internal = edges.a.map(cards.community_id) == edges.b.map(cards.community_id)
    assert (
        cards.internal_share.to_dict() == is_internal.groupby(edges.a).mean().to_dict()
    )
    members = cards.groupby("community_id").card_id
    assert cards.community_id.equals(members.transform("min"))
    assert cards.community_size.equals(members.transform("size"))
    assert is_internal.mean() >= least_inside
    assert cards.internal_share.min() > 0
