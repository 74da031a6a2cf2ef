"""Tests for community detection on a graph partitioned into multiple blocks."""

import random
from collections import Counter

import pytest

from lineloom.graph import communities
from lineloom.graph.links import build_links
from lineloom.graph.sweeps import optimize_block
from tests.support import (
    make_arrow_table,
    collect_multiset,
    collect_dicts,
    make_df,
    values,
    spy_on,
)

SCALE = 2 * communities.DOMAIN_LINKS * communities.LINK_WEIGHT


@pytest.fixture(scope="module")
def links(spark):
    """Build a graph of ten sparse communities with some links between them."""
    rng = random.Random(5)
    pairs = [(node, node // 40 * 40 + rng.randrange(40)) for node in [*range(400)] * 3]
    pairs += [rng.sample(range(400), 2) for _ in range(60)]
    return build_links(make_df(spark, pairs, "a long, b long"), "a", "b")


def brute_force_max_gain(nodes, assignments):
    """Compute by brute force the largest modularity gain from moving a single node."""
    nodes = collect_dicts(nodes)
    community_by_node = dict(list(collect_multiset(assignments.rows, "node", "group")))
    community_degrees, gains = Counter(), []
    for row in nodes:
        community_degrees[community_by_node[row["node"]]] += row["degree"]
    for row in nodes:
        current_community, degree = community_by_node[row["node"]], row["degree"]
        scores = Counter({current_community: degree**2})
        for edge in row["ties"]:
            scores[community_by_node[edge["dst"]]] += edge["weight"] * SCALE
        scores.subtract(
            {candidate: degree * community_degrees[candidate] for candidate in scores}
        )
        gains.append(max(scores.values()) - scores[current_community])
    return max(gains)


def test_graph_is_scanned_once_per_level_not_per_sweep(links, monkeypatch):
    passes = spy_on(monkeypatch, communities, "keep_with_measures", lambda *_: None)
    levels = spy_on(monkeypatch, communities, "_settle", lambda *_: None)
    assert communities.detect_communities(links).count() == 400
    assert len(passes) == len(levels)


def test_each_level_converges_to_local_optimum_across_blocks(links, monkeypatch):
    monkeypatch.setattr(communities, "BLOCK_ROWS", 1000)
    monkeypatch.setattr(communities, "REGION_PASSES", 2)
    cross_block_move_counts = spy_on(
        monkeypatch, communities, "_compatible", lambda moves, _: moves.count()
    )
    gains = spy_on(
        monkeypatch,
        communities,
        "_settle",
        lambda result, nodes, *_: brute_force_max_gain(nodes, result[0]),
    )
    assert values(communities.detect_communities(links), "object_name") == [*range(400)]
    assert cross_block_move_counts[0] > 0
    assert set(gains) == {0}


def test_conflicting_moves_are_deferred(spark):
    swap_moves = [(1, 10, 1, 2, 500, 0), (2, 10, 2, 1, 400, 0)]
    same_target_moves = [
        (3, 10, 3, 9, 500, 0),
        (4, 10, 4, 9, 300, 0),
        (5, 10, 5, 9, 200, 0),
    ]
    schema = (
        "node long, degree long, group long, choice long, gain long, choice_region long"
    )
    assert values(
        communities._compatible(make_df(spark, swap_moves + same_target_moves, schema)),
        "node",
    ) == [1, 3, 4]


def test_hub_edges_are_not_collected_into_one_row(spark):
    edges = [edge for leaf in range(1, 21) for edge in ((0, leaf, 1), (leaf, 0, 1))]
    nodes, _ = communities._build_adjacency_lists(
        make_df(spark, edges, "src int, dst int, weight int"), 20
    )
    assert collect_multiset(nodes, "degree", "rows") == {(20, 1): 1, (1, 1): 20}


def test_scores_beyond_64_bits_stay_exact():
    rows = [
        (node, 3 * 2**30, node, 0, node, [{"dst": 1 - node, "weight": 1}])
        for node in (0, 1)
    ]
    schema = "node long, degree long, seed long, region long, group long, "
    block = make_arrow_table(
        rows, schema + "ties array<struct<dst: long, weight: long>>"
    )
    assert optimize_block(block, 2**40)["group"].to_pylist() == [0, 1]
