import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from lineloom.graph import impact, scores, traversal
from lineloom.graph.communities import propose_domains
from lineloom.graph.components import components
from lineloom.graph.cycles import cycle_groups
from lineloom.graph.links import build_links
from lineloom.graph.shortcuts import shortcuts
from lineloom.graph.traversal import closure
from lineloom.graph.waves import assign_rebuild_waves
from lineloom.scaling import joins
from tests.support import (
    make_access_record,
    timestamp_at,
    collect_multiset,
    collect_dicts,
    make_entity,
    make_df,
    spy_on,
)


def make_links(spark, pairs):
    return build_links(make_df(spark, pairs, "a string, b string"), "a", "b")


def compute_distances(pairs, start):
    distances, frontier = {start: 0}, [start]
    for node in frontier:
        for source, target in pairs:
            if source == node and target not in distances:
                distances[target] = distances[node] + 1
                frontier.append(target)
    return distances


def make_chain_edges(length, prefix="n"):
    return list(pairwise(f"{prefix}{index:04d}" for index in range(length)))


@pytest.fixture(scope="module")
def tangle():
    """Build an edge list with small linked cycles, dangling paths and disconnected components."""
    rng = random.Random(11)
    sources = rng.choices(range(60), k=95)
    pairs = [(node, node + rng.choice([-2, -1, 1, 1, 2, 3])) for node in sources]
    return sorted({(f"n{a}", f"n{b}") for a, b in pairs})


@pytest.fixture(scope="module")
def reach(tangle):
    return {node: compute_distances(tangle, node) for pair in tangle for node in pair}


def test_late_propagation_iterations_rewrite_only_active_nodes(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2000)
    pairs = make_chain_edges(6) + [(f"a{n}", f"b{n}") for n in range(100)]
    links = make_links(spark, pairs)
    nodes = {node for pair in pairs for node in pair}
    rewritten_counts = spy_on(
        monkeypatch,
        traversal,
        "_merge_offers",
        lambda result, *_: result[0].rows.count(),
    )
    min_labels = traversal.propagate_until_stable(
        make_df(spark, zip(nodes, nodes), "node string, value string"),
        lambda changed, _: traversal.send_messages(links, changed),
        F.min,
    )
    roots = Counter(
        (node, "n0000" if node[0] == "n" else f"a{node[1:]}") for node in nodes
    )
    assert collect_multiset(min_labels) == roots
    assert rewritten_counts == [206, 206, 3, 3, 3, 3]


@pytest.mark.usefixtures("without_broadcasts")
class TestAgainstBruteForce:
    def test_closure(self, spark, tangle, reach):
        expected = Counter(
            (a, b, hops) for a in reach for b, hops in reach[a].items() if a != b
        )
        assert collect_multiset(closure(make_links(spark, tangle))) == expected

    def test_cycle_groups(self, spark, tangle, reach):
        groups = {a: [b for b in reach[a] if a in reach[b]] for a in reach}
        expected = Counter(
            (a, min(group), len(group)) for a, group in groups.items() if group[1:]
        )
        assert (
            collect_multiset(cycle_groups(make_links(spark, tangle))) == expected != {}
        )

    def test_components(self, spark, tangle, reach):
        undirected = tangle + [pair[::-1] for pair in tangle]
        component_by_node = {
            node: compute_distances(undirected, node) for node in reach
        }
        expected = Counter(
            (node, min(component), len(component))
            for node, component in component_by_node.items()
        )
        assert collect_multiset(components(make_links(spark, tangle))) == expected

    def test_shortcuts(self, spark, tangle):
        detours = {
            (a, b): compute_distances(set(tangle) - {(a, b)}, a).get(b)
            for a, b in tangle
        }
        expected = Counter((*link, hops) for link, hops in detours.items() if hops)
        assert collect_multiset(shortcuts(make_links(spark, tangle))) == expected != {}

    def test_small_reach_counts_are_exact(self, spark, tangle, reach):
        out_degrees = Counter(source for source, _ in tangle)
        expected = Counter(
            (node, out_degrees[node], len(reach[node]) - 1) for node in reach
        )
        assert (
            collect_multiset(scores.downstream_reach(make_links(spark, tangle)))
            == expected
        )


def test_closure_is_complete_when_visited_pairs_are_pruned(
    spark, tangle, reach, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 3000)
    expected = Counter(
        (a, b, hops) for a in reach for b, hops in reach[a].items() if a != b
    )
    assert collect_multiset(closure(make_links(spark, tangle))) == expected


def test_downstream_traversal_has_no_depth_limit(spark):
    downstream = impact.find_downstream(
        make_links(spark, make_chain_edges(40)), "n0000"
    )
    assert collect_multiset(downstream) == Counter(
        (b, hops, a) for hops, (a, b) in enumerate(make_chain_edges(40), start=1)
    )


def test_long_cycle_converges_in_few_iterations(spark):
    cycle = make_links(spark, [*make_chain_edges(2000), ("n1999", "n0000")])
    assert collect_multiset(cycle_groups(cycle), "group_name", "group_size") == {
        ("n0000", 2000): 2000
    }
    assert collect_multiset(components(cycle), "component_size") == {(2000,): 2000}


def test_shortcuts_do_not_enumerate_all_paths_through_a_hub(spark):
    direct_links = [(f"in{index}", f"out{index}") for index in range(20_000)]
    hub_links = [
        link
        for source, target in direct_links
        for link in ((source, "hub"), ("hub", target))
    ]
    assert collect_multiset(
        shortcuts(make_links(spark, direct_links + hub_links)), "detour_hops"
    ) == {(2,): len(direct_links)}


def test_dead_ends_downstream_of_denied_hub_are_not_traversed_per_source(spark):
    sources = [f"IN{index}" for index in range(20_000)]
    pairs = [
        link
        for name in sources
        for link in ((name, "TEMP_0"), ("TEMP_0", f"TEMP_{name}"))
    ]
    bridged = impact.find_bridged_flows(
        make_links(spark, [*pairs, ("TEMP_IN7", "OUT")])
    )
    assert collect_multiset(bridged) == Counter(
        (name, "OUT", 2, False) for name in sources
    )


def test_wide_process_inputs_and_outputs_are_not_cross_joined(spark):
    def make_endpoints(type_name, count=20_000):
        return [
            {"type_name": type_name, "qualified_name": f"{type_name}/{index}"}
            for index in range(count)
        ]

    processes = [
        make_entity(
            "load",
            "Process",
            "p1",
            inputs=make_endpoints("sql_table"),
            outputs=make_endpoints("copy"),
        ),
        make_entity(
            "render",
            "Process",
            "p2",
            inputs=make_endpoints("copy", 1),
            outputs=make_endpoints("bi_report", 1),
        ),
    ]
    origins = impact.find_report_origins(make_df(spark, processes, "catalog_entities"))
    assert collect_multiset(origins, "report_qualified_name", "hops") == {
        ("bi_report/0", 2): 20_000
    }


def test_reach_beyond_sketch_size_converges_on_cycle_within_tolerance(spark):
    pairs = [("a", "b"), ("b", "a"), ("b", "c")]
    pairs += [(hub, f"{hub}{index}") for hub in "abc" for index in range(5000)]
    rows = collect_dicts(scores.downstream_reach(make_links(spark, pairs)))
    estimates = {row["object_name"]: row["reach"] for row in rows}
    assert [estimates[hub] for hub in "abc"] == pytest.approx(
        [15_002, 15_002, 5000], rel=0.1
    )
    assert estimates["a0"] == 0


def test_rebuild_waves_follow_longest_path_and_stop_at_cycles(spark):
    pairs = [(1, 2), (2, 3), (1, 3), (3, 4), (4, 5), (5, 4), (5, 6), (7, 7), (None, 8)]
    dependencies = make_df(
        spark, pairs, "referenced_object_id long, referencing_object_id long"
    )
    waves = {
        row["object_id"]: row["wave"]
        for row in collect_dicts(assign_rebuild_waves(dependencies))
    }
    assert waves == {1: 0, 2: 1, 3: 2, 4: None, 5: None, 6: None, 7: 0, 8: 0}


def test_incident_propagates_along_earliest_time_ordered_path(spark):
    accesses = [
        ("bad", "x", 9),
        ("bad", "via", 1),
        ("via", "x", 2),
        ("x", "y", 3),
        ("via", "no", 1),
    ]
    history = make_df(
        spark,
        [make_access_record(a, b, hours=hour) for a, b, hour in accesses],
        "access_history",
    )
    arrival_hours = {"bad": 0, "via": 1, "x": 2, "y": 3}
    expected = {
        (name, timestamp_at(hours=hour)) for name, hour in arrival_hours.items()
    }
    assert (
        set(
            collect_multiset(
                impact.trace_incident_spread(history, "bad", timestamp_at())
            )
        )
        == expected
    )


def test_planted_communities_are_detected_despite_shared_hub(spark):
    teams = [[f"DB.TEAM{team}.T{index}" for index in range(8)] for team in range(6)]
    pairs = [pair for tables in teams for pair in combinations(tables, 2)]
    pairs += [(left[0], right[1]) for left, right in pairwise(teams)]
    pairs += [("DB.SHARED.HUB", table) for tables in teams for table in tables]
    members = defaultdict(set)
    proposals = propose_domains(make_links(spark, pairs))
    for row in collect_dicts(proposals.filter("object_name != 'DB.SHARED.HUB'")):
        members[row["community_name"], row["proposed_domain"]].add(row["object_name"])
    actual = sorted((domain, tables) for (_, domain), tables in members.items())
    assert actual == [(f"TEAM{team}", set(tables)) for team, tables in enumerate(teams)]


def test_planted_communities_are_not_merged_in_large_graph(spark):
    teams = [[f"DB.TEAM{team}.T{index}" for index in range(8)] for team in range(1000)]
    pairs = [pair for tables in teams for pair in combinations(tables, 2)]
    pairs += [(left[0], right[1]) for left, right in pairwise(teams)]
    proposals = propose_domains(make_links(spark, pairs))
    assert collect_multiset(proposals, "community_size", "domain_share") == {
        (8, 1.0): 8000
    }


def test_larger_scale_merges_adjacent_communities(spark):
    pairs = [("a", "x"), *combinations("abc", 2), *combinations("xyz", 2)]
    for domain_links, size in [(7, 3), (500, 6)]:
        proposals = propose_domains(make_links(spark, pairs), domain_links)
        assert collect_multiset(proposals, "community_size") == {(size,): 6}


@pytest.mark.parametrize(
    "analysis",
    [
        closure,
        components,
        cycle_groups,
        propose_domains,
        shortcuts,
        scores.downstream_reach,
    ],
)
def test_graph_without_links_returns_no_rows(spark, analysis):
    assert analysis(make_links(spark, [("loop", "loop"), (None, "x")])).isEmpty()
