"""Tests for upstream root traversal and the intermediate data passed between hops."""

import pytest

from lineloom.graph import impact, traversal
from lineloom.graph.links import build_links
from tests.support import collect_multiset, make_df, spy_on

ROOTS = {
    ("a", "r", 1): 1,
    ("b", "r", 1): 1,
    ("c", "r", 2): 1,
    ("c", "s", 1): 1,
    ("a", "s", 2): 1,
    ("b", "s", 3): 1,
}


@pytest.fixture
def links(spark):
    """Build a graph with two roots upstream of a cycle, plus a cycle unreachable from any root."""
    edges = ["ra", "rb", "sc", "ab", "bc", "ca", "xy", "yx"]
    return build_links(make_df(spark, edges, "a string, b string"), "a", "b")


def test_traversal_shuffles_numeric_ids_instead_of_names(links, monkeypatch):
    dtypes_per_hop = spy_on(
        monkeypatch, traversal, "_unvisited", lambda pairs_df, *_: pairs_df.dtypes
    )
    assert collect_multiset(impact.find_upstream_roots(links)) == ROOTS
    assert {dtype for dtypes in dtypes_per_hop for _, dtype in dtypes} == {"bigint"}


@pytest.mark.usefixtures("without_broadcasts")
def test_large_hops_are_read_from_materialized_tables(links, monkeypatch):
    files_per_hop = spy_on(
        monkeypatch, traversal, "_unvisited", lambda pairs_df, *_: pairs_df.inputFiles()
    )
    assert collect_multiset(impact.find_upstream_roots(links)) == ROOTS
    assert files_per_hop[-1]
