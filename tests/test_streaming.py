"""Streaming tests with edge-case rows, out-of-order arrival across files, and restarts."""

import pytest

from lineloom.plans import streams
from lineloom.sinks.ledger import Ledger
from lineloom.sinks.tables import KeyedTable
from lineloom.sources.tables import stream_table
from lineloom.streaming import publishing
from lineloom.streaming.live_tables import LiveEdges
from lineloom.streaming.write_gaps import WriteGaps
from tests.small_warehouse import BASE, make_process_name
from tests.support import (
    make_access_record,
    append_table_file,
    assert_matches_sql,
    timestamp_at,
    collect_multiset,
    make_entity,
    values,
    spy_on,
    write_tables,
)

PLANS = [
    streams.stream_sync_lineage,
    streams.stream_pending_edges,
    streams.stream_access_edges,
    streams.stream_catalog_state,
    streams.stream_hourly_activity,
    streams.stream_load_sessions,
    streams.stream_write_gaps,
]


def test_late_write_merges_two_sessions(spark, tmp_path, store):
    writes = [
        make_access_record(None, "T", "q1", minutes=10),
        make_access_record(None, "U", "q3", minutes=70),
    ]
    tables = write_tables(tmp_path, access_history=writes)
    assert streams.stream_load_sessions(spark, tables, store).count() == 2
    write_after_gap = make_access_record(None, "T", "q4", minutes=100, microseconds=1)
    append_table_file(
        tables,
        "access_history",
        [make_access_record(None, "T", "q2", minutes=40), write_after_gap],
    )
    assert collect_multiset(streams.stream_load_sessions(spark, tables, store)) == {
        ("ann", timestamp_at(minutes=10), timestamp_at(minutes=70), 3, 2): 1,
        (
            "ann",
            timestamp_at(minutes=100, microseconds=1),
            timestamp_at(minutes=100, microseconds=1),
            1,
            1,
        ): 1,
    }


def test_write_gap_alert_is_opened_closed_and_retracted(spark, tmp_path, store):
    tables = write_tables(
        tmp_path, access_history=[make_access_record(None, "T", days=0)]
    )

    def ingest_and_get_alerts(record):
        append_table_file(tables, "access_history", [record])
        return set(collect_multiset(streams.stream_write_gaps(spark, tables, store)))

    assert ingest_and_get_alerts(make_access_record("read only", None, days=9)) == {
        ("T", timestamp_at(), None)
    }
    assert ingest_and_get_alerts(make_access_record(None, "T", days=10)) == {
        ("T", timestamp_at(), timestamp_at(days=10))
    }
    assert ingest_and_get_alerts(make_access_record(None, "T", days=8)) == set()


def test_running_stream_processes_new_files(spark, tmp_path, store):
    tables = write_tables(
        tmp_path, access_history=[make_access_record("PRD_A.S.T", "B.S.T", days=5)]
    )
    job = LiveEdges(spark, store)
    query = job.start(
        stream_table(spark, tables, "access_history"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_table_file(
            tables, "access_history", [make_access_record("PRD_A.S.T", "B.S.T", days=1)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_multiset(job.read(), "first_seen", "last_seen") == {
        (timestamp_at(days=1), timestamp_at(days=5)): 1
    }


@pytest.mark.parametrize(
    "plan", [streams.stream_hourly_activity, streams.stream_load_sessions]
)
def test_late_records_recompute_only_affected_days(
    spark, tmp_path, store, monkeypatch, plan
):
    history = [
        make_access_record("D.S.T", "U", f"q{hour}", hours=hour)
        for hour in range(0, 24 * 20, 6)
    ]
    tables = write_tables(tmp_path, access_history=history)
    plan(spark, tables, store)
    append_table_file(
        tables,
        "access_history",
        [make_access_record("D.S.T", "V", "late", days=day) for day in (0, 19)],
    )
    read_counts = spy_on(monkeypatch, Ledger, "read_beside", lambda df, *_: df.count())
    upsert_counts = spy_on(
        monkeypatch, KeyedTable, "upsert", lambda _, table, df: df.count()
    )
    assert_matches_sql(plan(spark, tables, store), tables, plan.__name__)
    assert (read_counts, upsert_counts) == ([2 * 5], [2])


def test_gaps_are_recomputed_only_for_written_and_newly_overdue_objects(
    spark, tmp_path, store, monkeypatch
):
    history = [
        make_access_record(None, f"T{day}", days=day, hours=12) for day in range(40)
    ]
    tables = write_tables(tmp_path, access_history=history)
    streams.stream_write_gaps(spark, tables, store)
    append_table_file(
        tables, "access_history", [make_access_record(None, "T3", days=40, hours=18)]
    )
    captured_spans = spy_on(
        monkeypatch,
        WriteGaps,
        "_gaps",
        lambda _, job, spans, event_time: collect_multiset(spans),
    )
    assert_matches_sql(
        streams.stream_write_gaps(spark, tables, store), tables, "stream_write_gaps"
    )
    assert {span[0] for span in captured_spans[0]} == {"T3", "T31", "T32"}


def table_url(name):
    return f"{BASE}/PRD_A/schemas/S/tables/{name}"


def test_catalog_change_reprocesses_only_affected_pending_edges(
    spark, tmp_path, store, monkeypatch
):
    history = [
        make_access_record("PRD_A.S.KNOWN", f"PRD_A.S.T{index}") for index in range(640)
    ]
    entities = [make_entity("g", "snowflake_table", table_url("KNOWN"))]
    tables = write_tables(tmp_path, access_history=history, catalog_entities=entities)
    assert streams.stream_pending_edges(spark, tables, store).isEmpty()
    create_event = 1, "n", "CREATE", timestamp_at(), "snowflake_table", table_url("T7")
    append_table_file(tables, "catalog_changes", [create_event])
    read_counts = spy_on(monkeypatch, Ledger, "read_beside", lambda df, *_: df.count())
    published_names = values(
        streams.stream_pending_edges(spark, tables, store), "qualified_name"
    )
    assert published_names == [make_process_name(table_url("KNOWN"), table_url("T7"))]
    assert 0 < sum(read_counts) < len(history) / 20


def test_micro_batch_looks_up_only_its_own_keys(spark, tmp_path, store, monkeypatch):
    entities = [
        make_entity(f"g{index}", "snowflake_table", table_url(index))
        for index in range(500)
    ]
    history = [make_access_record("PRD_A.S.1", "PRD_A.S.2")]
    tables = write_tables(tmp_path, access_history=history, catalog_entities=entities)
    lookup_counts = spy_on(
        monkeypatch, publishing, "new_processes", lambda _, edges, keys: keys.count()
    )
    assert streams.stream_sync_lineage(spark, tables, store).count() == 1
    assert lookup_counts == [2]
