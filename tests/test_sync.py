import logging
from datetime import datetime

import pytest

from lineloom.errors import SettingsError, ValidationError
from lineloom.jobs.exports import rejected_exports, sync_exports
from lineloom.jobs.scheduled_sync import ScheduledSync
from lineloom.jobs.sync import SyncSettings, run_mirror, run_sync
from lineloom.sinks.batches import read_batches
from lineloom.sinks.catalog import CatalogReplica
from lineloom.sources.tables import read_table
from tests import small_warehouse
from tests.small_warehouse import (
    BASE,
    HOST,
    NEW_PROCESSES,
    SALES,
    SALES_STAGE,
    dependency,
)
from tests.support import (
    make_access_record,
    append_table_file,
    timestamp_at,
    collect_multiset,
    collect_dicts,
    make_entity,
    values,
    write_tables,
)


@pytest.fixture
def settings(warehouse, store):
    return SyncSettings(HOST, warehouse, store)


@pytest.fixture
def catalog(spark, warehouse, store):
    return CatalogReplica(spark, warehouse, store)


def test_sync_publishes_new_processes_idempotently(spark, settings, catalog, caplog):
    before = collect_dicts(catalog.entities.read())
    with caplog.at_level(logging.INFO, "lineloom"):
        published = run_sync(spark, settings)
    assert values(published.rows, "qualified_name") == NEW_PROCESSES
    assert published.count == 2
    assert "published 2 new processes" in caplog.text

    commits = catalog.entities.storage.log.commits()
    assert run_sync(spark, settings).count == 0
    assert catalog.entities.storage.log.commits() == commits
    after = collect_dicts(catalog.entities.read())
    assert len(after) == len(before) + 2
    assert all(row in after for row in before)


def test_stage_load_is_stored_with_endpoints_and_type(spark, settings, catalog):
    run_sync(spark, settings)
    [process] = collect_dicts(
        catalog.entities.read().filter("type_name = 'SnowflakeStageLoadProcess'")
    )
    [source], [target] = process["inputs"], process["outputs"]
    expected_name = (
        "Snowflake custom ingestion from prd_raw.land.sales to prd_raw.land.sales"
    )
    assert process["name"] == expected_name
    assert process["guid"].startswith("-")
    assert list(source.values())[:4] == [None, "snowflake_stage", SALES_STAGE, "SALES"]
    assert list(target.values())[:4] == [None, "snowflake_table", SALES, "SALES"]
    assert datetime.fromisoformat(source["create_time"] + "Z") == process["updated_at"]
    assert sorted(map(tuple, catalog.types.read().collect())) == [
        ("Process", ["Asset"]),
        ("SnowflakeStageLoadProcess", ["DataSet", "Process"]),
    ]


def test_invalid_edge_aborts_sync_before_publishing(spark, tmp_path, store):
    tables = write_tables(tmp_path, **small_warehouse.TABLES)
    append_table_file(
        tables,
        "object_dependencies",
        [dependency("A.B.C", "TABLE", "PRD_RAW.-.V", "VIEW")],
    )
    with pytest.raises(ValidationError, match="referencing_schema"):
        run_sync(spark, SyncSettings(HOST, tables, store))
    assert CatalogReplica(spark, tables, store).entities.storage.log.commits() == []


def test_respell_option_resolves_materialized_view_cataloged_as_view(
    spark, warehouse, store
):
    published = run_sync(spark, SyncSettings(HOST, warehouse, store, respell=True))
    view_qualified_name = f"{BASE}/PRD_INT/schemas/CORE/views/MV_SALES"
    resolved_process_name = small_warehouse.make_process_name(
        SALES, view_qualified_name
    )
    assert values(published.rows, "qualified_name") == [
        *NEW_PROCESSES,
        resolved_process_name,
    ]


def test_error_lists_all_missing_settings():
    with pytest.raises(SettingsError, match="host, store"):
        SyncSettings(" ", "tables", None)


def test_next_sync_retries_processes_after_send_failure(spark, settings):
    def raise_connection_error(_):
        raise ConnectionError("service unavailable")

    with pytest.raises(Exception, match="service unavailable"):
        run_sync(spark, settings, raise_connection_error)
    assert run_sync(spark, settings).count == 2


def test_mirror_inserts_and_deletes_in_one_commit_and_is_idempotent(
    spark, settings, catalog
):
    before = set(values(catalog.entities.read(), "guid"))
    actions = run_mirror(spark, settings)
    assert values(actions, "merge_action") == ["delete", "insert", "insert", "keep"]
    after = set(values(catalog.entities.read(), "guid"))
    assert before - after == {"outdated"}
    assert len(after - before) == 2
    assert values(catalog.deletions.read(), "guid") == ["outdated"]

    assert values(run_mirror(spark, settings), "merge_action") == ["keep"] * 3
    assert len(catalog.entities.storage.log.commits()) == 1


def test_mirror_propagates_inserts_and_deletes_to_live_catalog(
    spark, settings, tmp_path
):
    batch_dir = str(tmp_path / "batches")
    run_mirror(
        spark, settings, batch_dir, lambda guid: (tmp_path / f"{guid}.deleted").touch()
    )
    assert values(read_batches(spark, [batch_dir]), "qualified_name") == NEW_PROCESSES
    assert [marker.stem for marker in tmp_path.glob("*.deleted")] == ["outdated"]


def test_mirror_rejects_focus_setting(spark, warehouse, store):
    with pytest.raises(SettingsError, match="focus"):
        run_mirror(spark, SyncSettings(HOST, warehouse, store, focus="ORDERS"))


def test_scheduled_sync_resumes_after_restart_without_duplicates(
    spark, tmp_path, store
):
    def make_flow_record(target, day):
        return make_access_record("PRD_RAW.S.A", f"PRD_RAW.S.{target}", days=day)

    table_prefix = f"{BASE}/PRD_RAW/schemas/S/tables"
    entities = [
        make_entity(name, "snowflake_table", f"{table_prefix}/{name}")
        for name in "ABCDE"
    ]
    history = [
        make_flow_record("B", 0),
        make_flow_record("C", 1),
        make_flow_record("B", 1),
        make_flow_record("D", 2),
    ]
    tables = write_tables(tmp_path, catalog_entities=entities, access_history=history)
    catalog = CatalogReplica(spark, tables, store)

    ScheduledSync(catalog, HOST).run(timestamp_at(days=1))
    ScheduledSync(catalog, HOST).publish_uncovered(timestamp_at(days=2))
    restarted_job = ScheduledSync(catalog, HOST)
    assert restarted_job.progress().run_number == 1
    append_table_file(tables, "access_history", [make_flow_record("E", 0)])
    restarted_job.run(timestamp_at(days=2))
    watermark_micros = restarted_job.run().covered_micros
    assert restarted_job.run().covered_micros == watermark_micros

    published_df = restarted_job.published().selectExpr("outputs[0].name", "run_number")
    assert collect_multiset(published_df) == {("B", 1): 1, ("C", 2): 1, ("D", 3): 1}


def test_export_counts_match_inserts_and_rejects_are_quarantined_once(
    spark, odd, store
):
    catalog = CatalogReplica(spark, odd, store)
    exports_df = read_table(spark, odd, "edge_extracts")
    initial_count = catalog.entities.read().count()
    report = collect_dicts(sync_exports(catalog, exports_df))
    inserted_count = catalog.entities.read().count() - initial_count
    assert sum(row["published"] for row in report) == inserted_count > 0

    assert set(values(sync_exports(catalog, exports_df), "published")) == {0}
    quarantined_df = rejected_exports(catalog).read()
    rejected_counts = {
        (row["extract_id"],): row["edge_rows"] for row in report if row["invalid_rows"]
    }
    assert collect_multiset(quarantined_df, "extract_id") == rejected_counts != {}
    assert all(values(quarantined_df, "reason"))
