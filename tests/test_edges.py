import re
from collections import Counter
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from lineloom.jobs.sync import derive_edges
from lineloom.operators.declared import (
    DEPENDENCY_COLUMNS,
    STAGE_COLUMNS,
    declared_edges,
)
from lineloom.operators.observed import build_observed_edges
from lineloom.operators.view import filter_by_object_name
from lineloom.plans import edges, steps, sync
from lineloom.rules import LineageRules
from lineloom.scaling import joins
from lineloom.schemas import (
    EDGE_COLUMNS,
    FLOW_COLUMNS,
    LINK_COLUMNS,
    SOURCE_NAME_COLUMNS,
    string_fields_ddl,
)
from tests import small_warehouse
from tests.small_warehouse import end
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    collect_multiset,
    make_df,
    values,
    write_tables,
)

STAGE_VALUES = (
    ["PRD_RAW", " PRD_INT", "DEV"],
    ["S", None],
    ["A", "B", None],
    ["u", None],
)
LOGGED_NAMES = ["PRD_A.S.T", "PRD_A.S.T.U", "PRDB", "DEV.S.T", "PRD_TEMPS", None]

fast_hypothesis_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)


def rows_of(*columns, max_size):
    return st.lists(
        st.tuples(*map(st.sampled_from, columns)), min_size=1, max_size=max_size
    )


def test_small_warehouse_matches_hand_computed_edges_and_outcomes(spark, warehouse):
    expected = Counter(
        (*end(*edge[:2]), *end(*edge[2:4]), edge[4], "BY_NAME", edge[5])
        for edge in small_warehouse.EDGES
    )
    assert (
        collect_multiset(
            sync.reconcile_edges(spark, warehouse), *EDGE_COLUMNS, "outcome"
        )
        == expected
    )


@fast_hypothesis_settings
@given(rows_of(*STAGE_VALUES, max_size=4))
def test_declared_edges_match_cross_join_of_dependencies_and_stages(spark, stages):
    sources = list(product(["D", None], ["S", None], ["N", "X_SI_STO", None]))
    dependencies = [
        (*source, "INTEGRATION", "PRD_RAW", "S", target, "STAGE", "BY_ID")
        for source, target in product(sources, "AB")
    ]
    expected = set()
    for (database, schema, name), target, stage in product(sources, "AB", stages):
        name, url = stage[2:] if stage[2] == target else (name, None)
        if stage[0] != "DEV" and name not in (None, "X_SI_STO"):
            source = database or stage[0], schema or stage[1], name, "STAGE"
            expected.add((*source, "PRD_RAW", "S", target, "TABLE", url, "BY_ID"))
    result = declared_edges(
        make_df(spark, dependencies, string_fields_ddl(DEPENDENCY_COLUMNS)),
        make_df(spark, stages, string_fields_ddl(STAGE_COLUMNS)),
    )
    assert collect_multiset(result) == Counter(expected)


@fast_hypothesis_settings
@given(rows_of(LOGGED_NAMES, LOGGED_NAMES, max_size=30))
def test_observed_edges_match_self_join_of_access_log(spark, records):
    def split_name(name):
        return (name.split(".") + ["", ""])[:3]

    expected = {
        (*split_name(source), *split_name(target))
        for (source, _), (right_source, target) in product(records, records)
        if source and target and source == right_source != target
        if source.startswith("PRD") and not re.search("TEMP.", source + "\n" + target)
    }
    result = build_observed_edges(
        make_df(spark, records, string_fields_ddl(FLOW_COLUMNS))
    )
    assert collect_multiset(result, *LINK_COLUMNS) == Counter(expected)


def test_edges_are_unchanged_when_locations_exceed_broadcast_threshold(
    spark, odd, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_matches_sql(edges.declared_edges(spark, odd), odd, "declared_edges")


def test_only_observed_edges_remain_when_no_stage_is_in_scope(spark, tmp_path):
    dev_stages = small_warehouse.TABLES["storage_stages"][2:]
    tables = write_tables(
        tmp_path, **small_warehouse.TABLES | {"storage_stages": dev_stages}
    )
    assert values(edges.lineage_view(spark, tables), "stage_url") == ["NULL"] * 4


def test_derive_edges_applies_custom_rules(spark, warehouse):
    rules = LineageRules(
        databases=("DEV_RAW",), source_pattern="DEV%", deny_patterns=()
    )
    derived = derive_edges(spark, warehouse, rules)
    assert values(derived, "referencing_object_name") == ["ORDERS", "V"]


def test_object_name_filter_keeps_one_hop_in_both_directions(spark, warehouse):
    filtered = filter_by_object_name(derive_edges(spark, warehouse), "ORD_RS")
    assert set(
        collect_multiset(filtered, "referenced_object_name", "referencing_object_name")
    ) == {
        ("SALES", "ORDERS"),
        ("WEB_EVENTS", "ORDERS"),
        ("ORDERS", "V_KPI"),
        ("ORDERS", "COPY"),
    }


def test_publishing_the_view_replaces_its_definition(spark, odd, warehouse):
    edges.lineage_view(spark, odd, "edges_under_test")
    edges.lineage_view(spark, warehouse, "edges_under_test")
    assert spark.sql("SELECT * FROM edges_under_test").count() == len(
        small_warehouse.EDGES
    )


def test_export_is_globally_sorted_in_filename_order(
    spark, sample, store, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    edges.sorted_access_edges(spark, sample, store)
    files = sorted(Path(store).glob("*.parquet"))
    sources = [
        tuple(row.values())
        for file in files
        for row in pq.read_table(file, columns=SOURCE_NAME_COLUMNS).to_pylist()
    ]
    assert len(files) > 1
    assert sources == sorted(sources)


def test_sorted_edges_use_code_point_order(spark, odd):
    sources = [row[:3] for row in steps.sorted_edges(spark, odd).collect()]
    assert sources == sorted(sources)


def test_flatten_overwrites_only_day_partitions_present_in_input(
    spark, tmp_path, store
):
    def make_statement(query_id, day):
        return (
            query_id,
            timestamp_at(days=day, hours=23),
            None,
            [("A", "Table", None)],
            None,
        )

    first_batch = write_tables(
        tmp_path / "1",
        access_statements=[make_statement("a", 0), make_statement("b", 1)],
    )
    second_batch = write_tables(
        tmp_path / "2", access_statements=[make_statement("c", 1)]
    )
    edges.flatten_statements(spark, first_batch, store)
    edges.flatten_statements(spark, second_batch, store)
    assert values(edges.flatten_statements(spark, second_batch, store), "query_id") == [
        "a",
        "c",
    ]
    partitions = {path.name for path in Path(store).glob("*/access_day=*")}
    assert partitions == {"access_day=2025-01-06", "access_day=2025-01-07"}
