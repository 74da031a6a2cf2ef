"""Tests for the physical plan properties required to scale to large tables."""

import re

import pytest

from lineloom.jobs import sync as sync_job
from lineloom.operators import endpoints
from lineloom.operators.reconcile import new_processes
from lineloom.plans import catalog, edges, exports, sync, usage
from lineloom.sources.tables import read_table
from tests.support import get_physical_plan, values, spy_on

UNSCALABLE_OPERATOR_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|SinglePartition"
)


def test_access_history_is_scanned_once_with_column_pruning_and_predicate_pushdown(
    spark, sample
):
    catalog_df = read_table(spark, sample, "catalog_entities")
    plan = get_physical_plan(
        new_processes(sync.hosted_edges(spark, sample), catalog_df)
    )
    assert len(re.findall(r"Location: .*access_history", plan)) == 1
    assert (
        "ReadSchema: struct<source_object_name:string,modified_object_name:string>"
        in plan
    )
    assert "StringStartsWith(source_object_name,PRD)" in plan
    assert not re.search(f"{UNSCALABLE_OPERATOR_PATTERN}|rangepartitioning", plan)


@pytest.mark.usefixtures("with_and_without_broadcasts")
def test_all_three_lookups_reuse_one_catalog_scan(spark, sample):
    result_df = sync.new_processes(spark, sample)
    assert result_df.collect()
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


def test_focus_object_sync_looks_up_only_related_keys(spark, sample, monkeypatch):
    key_counts = spy_on(
        monkeypatch,
        sync_job,
        "new_processes",
        lambda _, edges_df, catalog_df: catalog_df.count(),
    )
    sync.sync_focus_object(spark, sample)
    assert 0 < key_counts[0] < read_table(spark, sample, "catalog_entities").count() / 2


def test_rename_candidate_search_is_limited_to_warehouse_objects(
    spark, warehouse, monkeypatch
):
    calls_per_step = [
        spy_on(
            monkeypatch,
            endpoints,
            step,
            lambda _, probes_df, entities_df, *args: entities_df,
        )
        for step in ("mark_known", "close_texts")
    ]
    sync.rename_candidates(spark, warehouse)
    object_types = {"snowflake_stage", "snowflake_table", "snowflake_view"}
    assert [
        set(values(entities_df, "type_name")) for (entities_df,) in calls_per_step
    ] == [object_types] * 2


def test_deny_patterns_are_applied_after_aggregating_history_to_flows(spark, sample):
    plan = get_physical_plan(edges.access_edges(spark, sample))
    assert plan.index("hashpartitioning(source_object_name") < plan.index("TEMP")


def test_top_sources_applies_partial_limit_before_shuffle(spark, sample):
    assert "row_number(), 10, Partial" in get_physical_plan(
        usage.top_sources(spark, sample)
    )


@pytest.mark.parametrize(
    "plan",
    [
        edges.edge_provenance,
        edges.column_lineage,
        exports.catalog_lookup,
        exports.extract_diff,
        sync.reconcile_report,
        sync.near_miss_endpoints,
        catalog.lineage_coverage,
        usage.database_flow_matrix,
        usage.unused_tables,
        usage.read_provenance,
    ],
)
def test_plan_has_no_cross_joins_python_udfs_or_single_partition_stages(
    spark, sample, plan
):
    assert not re.search(
        UNSCALABLE_OPERATOR_PATTERN, get_physical_plan(plan(spark, sample))
    )
