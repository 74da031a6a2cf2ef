import pytest

from lineloom.jobs import flow_statistics
from lineloom.jobs.flow_statistics import FlowStatistics
from lineloom.jobs.maintenance import apply_changes, remove_duplicates
from lineloom.operators.exports import build_edge_versions, get_edges_as_of
from lineloom.sinks.catalog import CatalogReplica
from lineloom.sources.tables import read_table
from tests.support import (
    Stop,
    make_access_record,
    timestamp_at,
    collect_multiset,
    collect_dicts,
    make_entity,
    make_df,
    values,
    spy_on,
    write_tables,
)


def collect_entities_by_guid(catalog):
    return {row["guid"]: row for row in collect_dicts(catalog.entities.read())}


def test_change_feed_merge_preserves_array_columns_and_is_idempotent(spark, odd, store):
    catalog = CatalogReplica(spark, odd, store)
    changes_df = read_table(spark, odd, "catalog_changes")
    before = collect_entities_by_guid(catalog)
    updated_guids = values(
        apply_changes(catalog, changes_df).filter("merge_result = 'updated'"), "guid"
    )
    merged = collect_entities_by_guid(catalog)
    assert updated_guids
    for column in ("inputs", "outputs", "classifications"):
        assert all(
            merged[guid][column] == before[guid][column] for guid in updated_guids
        )

    apply_changes(catalog, changes_df)
    assert collect_entities_by_guid(catalog) == merged


def test_deduplication_remaps_process_references_to_retained_entity(
    spark, tmp_path, store
):
    input_refs = [
        {"guid": "old"},
        None,
        {"guid": None},
        {"guid": "twin"},
        {"guid": "old"},
        {"guid": "x"},
    ]
    entities = [
        make_entity("old", "t", "same"),
        make_entity("new", "t", "same", updated_at=timestamp_at(days=1)),
        make_entity("twin", "t", "same", updated_at=timestamp_at(days=1)),
        make_entity("process", "Process", "p", inputs=input_refs),
    ]
    catalog = CatalogReplica(
        spark, write_tables(tmp_path, catalog_entities=entities), store
    )
    removed_df = remove_duplicates(catalog)
    assert set(collect_multiset(removed_df, "guid", "kept_guid")) == {
        ("old", "new"),
        ("twin", "new"),
    }
    after = collect_entities_by_guid(catalog)
    assert set(after) == {"new", "process"}
    input_guids = [ref and [ref["guid"]] for ref in after["process"]["inputs"]]
    assert input_guids == [["new"], None, [None], ["new"], ["new"], ["x"]]
    assert after["process"]["outputs"] is None


def test_redelivered_statements_are_deduplicated_and_batch_replay_is_idempotent(
    spark, store
):
    first_batch = [
        make_access_record("A", "B", "q1", days=2),
        make_access_record("A", "C", "q2", days=2),
    ]
    second_batch = [
        first_batch[0],
        make_access_record("A", "B", "late", days=1),
        make_access_record("A", "D", "q3", days=3),
    ]
    for batch_id, records in [(1, first_batch), (2, second_batch), (2, second_batch)]:
        FlowStatistics(spark, store).apply(
            make_df(spark, records, "access_history"), batch_id
        )
    assert collect_multiset(FlowStatistics(spark, store).effect_of(2)) == {
        ("A", "B", timestamp_at(days=1), timestamp_at(days=2), 2, "updated"): 1,
        ("A", "C", timestamp_at(days=2), timestamp_at(days=2), 1, "kept"): 1,
        ("A", "D", timestamp_at(days=3), timestamp_at(days=3), 1, "inserted"): 1,
    }


def test_small_batch_reaggregates_only_affected_flows(spark, store, monkeypatch):
    history = [
        make_access_record("A", f"T{index % 50}", f"q{index}") for index in range(1000)
    ]
    statistics = FlowStatistics(spark, store)
    statistics.apply(make_df(spark, history, "access_history"), 1)
    merge_input_counts = spy_on(
        monkeypatch, flow_statistics, "_merged", lambda _, a, b: a.count() + b.count()
    )
    statistics.apply(
        make_df(
            spark, [history[0], make_access_record("A", "T0", "z")], "access_history"
        ),
        2,
    )
    assert max(merge_input_counts) == 3
    assert collect_multiset(statistics.effect_of(2), "statements") == {
        (20,): 49,
        (21,): 1,
    }


def test_crash_between_ledger_write_and_statistics_upsert_preserves_counts(
    spark, store, monkeypatch
):
    def simulate_crash(_):
        raise Stop

    first_df, second_df = (
        make_df(spark, [make_access_record("A", "B", query_id)], "access_history")
        for query_id in "xy"
    )
    failing_job = FlowStatistics(spark, store)
    monkeypatch.setattr(failing_job.table, "upsert", simulate_crash)
    with pytest.raises(Stop):
        failing_job.apply(first_df, 1)
    restarted_job = FlowStatistics(spark, store)
    restarted_job.apply(second_df, 2)
    restarted_job.apply(first_df, 1)
    assert collect_multiset(
        restarted_job.effect_of(2), "statements", "merge_result"
    ) == {(2, "updated"): 1}


def test_as_of_query_excludes_edge_between_removal_and_reinsertion(spark):
    def make_extract_row(week, name):
        return (
            week,
            timestamp_at(weeks=week),
            "h",
            None,
            None,
            name,
            "T",
            "D",
            "S",
            "N",
            "T",
            None,
            "BY_ID",
        )

    weekly_snapshots = [["shy", "steady"], ["steady"], ["shy", "steady"]]
    rows = [
        make_extract_row(week, name)
        for week, names in enumerate(weekly_snapshots)
        for name in names
    ]
    versions_df = build_edge_versions(make_df(spark, rows, "edge_extracts"))
    for week, names in zip([0, 1, 9], weekly_snapshots):
        assert (
            values(
                get_edges_as_of(versions_df, timestamp_at(weeks=week)),
                "referenced_object_name",
            )
            == names
        )
