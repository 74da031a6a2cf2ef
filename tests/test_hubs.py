"""Skew tests: when a few rows fan out to millions of pairs, no task may produce more than half."""

import pytest

from lineloom.graph import impact
from lineloom.graph.links import build_links
from lineloom.graph.traversal import Leg
from lineloom.operators import declared
from tests.small_warehouse import dependency, stage
from tests.support import make_df, count_rows_per_task, spy_on

pytestmark = pytest.mark.usefixtures("with_and_without_broadcasts")

NODES_PER_SIDE = 1500


def assert_load_distributed(counts):
    assert sum(counts) == NODES_PER_SIDE**2
    assert max(counts) <= NODES_PER_SIDE**2 / 2


def make_star_graph(spark, hub):
    pairs = [
        link
        for index in range(NODES_PER_SIDE)
        for link in ((f"i{index}", hub), (hub, f"o{index}"))
    ]
    return build_links(make_df(spark, pairs, "a string, b string"), "a", "b")


@pytest.fixture
def namesakes(spark):
    dependencies = [
        dependency("A.B.C", "TABLE", f"PRD_RAW.T{n}.SAME", "VIEW")
        for n in range(NODES_PER_SIDE)
    ]
    stages = [
        stage(n, f"PRD_RAW.S{n}.SAME", f"blob://{n}") for n in range(NODES_PER_SIDE)
    ]
    return make_df(spark, dependencies, "object_dependencies"), make_df(
        spark, stages, "storage_stages"
    )


def test_upstream_roots_through_hub_avoid_skew(spark, monkeypatch):
    rows_per_task = spy_on(
        monkeypatch, Leg, "follow", lambda df, *_: count_rows_per_task(df)
    )
    assert (
        impact.find_upstream_roots(make_star_graph(spark, "hub")).count()
        == NODES_PER_SIDE**2 + NODES_PER_SIDE
    )
    assert_load_distributed(rows_per_task[0])


def test_bridged_flows_through_one_denied_object_avoid_skew(spark, monkeypatch):
    rows_per_task = spy_on(
        monkeypatch, impact, "tiled_join", lambda df, *_: count_rows_per_task(df)
    )
    assert (
        impact.find_bridged_flows(make_star_graph(spark, "TEMP_1")).count()
        == NODES_PER_SIDE**2
    )
    assert_load_distributed(rows_per_task[0])


def test_declared_edges_with_duplicate_stage_names_avoid_skew(namesakes, monkeypatch):
    rows_per_task = spy_on(
        monkeypatch, declared, "resolve_stages", lambda df, *_: count_rows_per_task(df)
    )
    assert declared.declared_edges(*namesakes).count() == NODES_PER_SIDE**2
    assert_load_distributed(rows_per_task[0])


def test_stage_name_collision_detection_avoids_skew(namesakes):
    assert_load_distributed(
        count_rows_per_task(declared.find_stage_name_collisions(*namesakes))
    )
