"""Catalog replica lifecycle: new exports, GUID resolution, renames and column mappings."""

import pytest

from lineloom.jobs import column_mappings
from lineloom.jobs.column_mappings import publish_mappings
from lineloom.jobs.maintenance import (
    apply_changes,
    apply_changes_and_renames,
    remove_duplicates,
    resolve_placeholder_guids,
)
from lineloom.jobs.purge import CatalogPurger
from lineloom.jobs.sync import SyncSettings, sync_into
from lineloom.operators import statements as statements_module
from lineloom.sinks import catalog as catalog_module
from lineloom.sinks.catalog import CatalogReplica
from tests import small_warehouse
from tests.small_warehouse import (
    HOST,
    KPI,
    NEW_PROCESSES,
    ORDERS,
    SALES,
    make_process_name,
)
from tests.support import (
    append_table_file,
    timestamp_at,
    collect_multiset,
    collect_dicts,
    make_entity,
    make_df,
    values,
    spy_on,
    write_tables,
)

STAGE_LOAD, TABLE_LOAD = NEW_PROCESSES


@pytest.fixture
def catalog(spark, tmp_path, store):
    return CatalogReplica(
        spark, write_tables(tmp_path, **small_warehouse.TABLES), store
    )


def run_sync(catalog):
    return sync_into(catalog, SyncSettings(HOST, catalog.tables, catalog.store))


def collect_entities_by_guid(catalog):
    return {row["guid"]: row for row in collect_dicts(catalog.current().rows)}


def make_create_event(guid, qualified_name, day):
    return (
        hash(guid),
        guid,
        "CREATE",
        timestamp_at(days=day),
        "Process",
        qualified_name,
        "n",
    )


def test_replica_tracks_export_across_compactions_and_purges(
    spark, catalog, monkeypatch
):
    monkeypatch.setattr(catalog_module, "MAX_DELTAS", 2)
    expected = set(collect_entities_by_guid(catalog))
    for step in range(5):
        guid = f"-{step:032x}"
        catalog.entities.append(
            make_df(spark, [make_entity(guid, "Process", guid)], "catalog_entities")
        )
        if step == 4:
            CatalogPurger(catalog, dry_run=False).host(guid)
        else:
            expected.add(guid)
        if step in (0, 3, 4):
            append_table_file(
                catalog.tables,
                "catalog_entities",
                [make_entity(f"new{step}", "t", "x")],
            )
            expected.add(f"new{step}")
        assert set(values(catalog.current(dry_run=True).rows, "guid")) == expected
        assert set(collect_entities_by_guid(catalog)) == expected
    assert "fold" in {commit.kind for commit in catalog.entities.storage.log.commits()}


def test_rebase_keeps_only_published_processes_missing_from_export(spark, catalog):
    run_sync(catalog)
    new_export = [
        make_entity("real", "Process", TABLE_LOAD),
        make_entity("twice", "Process", TABLE_LOAD),
    ]
    for _ in range(2):
        catalog.rebase(make_df(spark, new_export, "catalog_entities"))
        assert run_sync(catalog).count == 0
        placeholder_guid, *exported_guids = sorted(collect_entities_by_guid(catalog))
        assert exported_guids == ["real", "twice"]
    retained = collect_entities_by_guid(catalog)[placeholder_guid]
    assert (retained["qualified_name"], retained["outputs"][0]["qualified_name"]) == (
        STAGE_LOAD,
        SALES,
    )


def test_published_process_is_deduplicated_with_resolved_guid_and_endpoints(
    spark, catalog, tmp_path
):
    run_sync(catalog)
    changes = make_df(
        spark, [make_create_event("real", TABLE_LOAD, 1)], "catalog_changes"
    )
    resolve_placeholder_guids(catalog, changes)
    apply_changes(catalog, changes)
    remove_duplicates(catalog)
    (process,) = [
        row
        for row in collect_entities_by_guid(catalog).values()
        if row["qualified_name"] == TABLE_LOAD
    ]
    endpoints = [process[side][0]["qualified_name"] for side in ("inputs", "outputs")]
    assert (process["guid"], endpoints) == ("real", [SALES, ORDERS])
    assert run_sync(catalog).count == 0

    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()
    purger = CatalogPurger(
        catalog, dry_run=False, delete=lambda guid: (calls_dir / guid).touch()
    )
    assert purger.mentioning("snowflake_query_from_").count() == 4
    assert {call.name for call in calls_dir.iterdir()} == {
        "real",
        "earlier",
        "outdated",
    }


@pytest.mark.parametrize(
    "deliveries", [["abcxy"], ["c", "ax", "by", "a"], ["by", "cx"]]
)
def test_guid_resolves_to_latest_create_event_regardless_of_delivery_order(
    spark, catalog, deliveries
):
    changes = {
        "a": make_create_event("a", TABLE_LOAD, 1),
        "b": make_create_event("b", TABLE_LOAD, 2),
        "c": make_create_event("c", TABLE_LOAD, 2),
        "x": make_create_event("x", "elsewhere", 1),
        "y": make_create_event("y", "elsewhere", 2),
    }
    run_sync(catalog)
    for batch in deliveries:
        change_feed = make_df(
            spark, [changes[guid] for guid in batch * 2], "catalog_changes"
        )
        states = resolve_placeholder_guids(catalog, change_feed)
    assert set(
        collect_multiset(states, "qualified_name", "guid_state", "catalog_guid")
    ) > {
        (TABLE_LOAD, "confirmed", "b"),
        (STAGE_LOAD, "pending", None),
        ("elsewhere", "unmatched", "y"),
    }
    assert states.count() == 5


def test_endpoints_update_on_rename_but_not_on_split_deletion_or_name_reuse(
    spark, tmp_path, store
):
    def make_endpoints(*names):
        return [name and ("stale", "t", name, None, None) for name in names]

    original_names = {
        "a": "old",
        "b": "split",
        "c": "split",
        "d": "gone",
        "e": "reused",
    }
    entities = [
        make_entity(guid, "t", name) for guid, name in original_names.items()
    ] + [
        make_entity(
            "p",
            "Process",
            make_process_name("old", "x"),
            inputs=make_endpoints("old"),
            outputs=make_endpoints("x"),
        ),
        make_entity(
            "q",
            "Process",
            "job",
            outputs=make_endpoints(None, "old", "split", "gone", "reused", "old"),
        ),
    ]
    renames = {
        "a": "new",
        "b": "one",
        "c": "two",
        "d": None,
        "e": "moved",
        "f": "reused",
    }
    changes = [
        (
            index,
            guid,
            "UPDATE" if name else "DELETE",
            timestamp_at(days=1),
            "t",
            name,
            None,
        )
        for index, (guid, name) in enumerate(renames.items())
    ]
    catalog = CatalogReplica(
        spark, write_tables(tmp_path, catalog_entities=entities), store
    )
    change_feed = make_df(spark, changes, "catalog_changes")
    assert set(
        collect_multiset(apply_changes_and_renames(catalog, change_feed).ends)
    ) == {
        ("p", "input", 1, "old", "t", "new", make_process_name("new", "x")),
        ("q", "output", 2, "old", "t", "new", "job"),
        ("q", "output", 6, "old", "t", "new", "job"),
    }
    repaired = collect_entities_by_guid(catalog)
    assert [endpoint and endpoint["guid"] for endpoint in repaired["q"]["outputs"]] == [
        None,
        *["stale"] * 5,
    ]
    assert apply_changes_and_renames(catalog, change_feed).ends.isEmpty()
    assert collect_entities_by_guid(catalog) == repaired


def test_column_mappings_are_upserted_and_preserved_by_other_jobs(spark, catalog):
    def make_statement(source, target, domain, *columns):
        written_columns = [
            (column.upper(), [(source, column), None]) for column in columns
        ]
        return (
            "q",
            timestamp_at(),
            "ann",
            [(source, None, None), None],
            [(target, domain, written_columns), None],
        )

    statements = [
        make_statement("PRD_INT.CORE.ORDERS", "PRD_PDT.MART.V_KPI", "VIEW", "a"),
        make_statement("PRD_RAW.LAND.SALES", "PRD_INT.CORE.ORDERS", None, "b", "b"),
        make_statement("PRD_RAW.LAND.SALES.MORE", "PRD_INT.CORE.ORDERS", "Table", "c"),
        make_statement("PRD_INT.CORE.ORDERS", "PRD_RAW.LAND.SALES", "TABLE"),
        make_statement("PRD_RAW.LAND.SALES", "PRD_INT.CORE.UNCATALOGUED", "TABLE", "d"),
    ]
    access_log = make_df(spark, statements * 2, "access_statements")
    before = collect_entities_by_guid(catalog)
    assert collect_multiset(
        publish_mappings(catalog, access_log, HOST).drop("type_name")
    ) == {
        (make_process_name(ORDERS, KPI), "a", "A", "updated"): 1,
        (TABLE_LOAD, "b", "B", "inserted"): 1,
        (TABLE_LOAD, "c", "C", "inserted"): 1,
    }
    after = collect_entities_by_guid(catalog)
    (inserted_guid,) = set(after) - set(before)
    assert inserted_guid.startswith("-") and len(after[inserted_guid]["inputs"]) == 1
    assert after["earlier"] | {"column_mapping": None} == before["earlier"]

    publish_mappings(catalog, access_log, HOST)
    CatalogPurger(catalog, dry_run=False).host("https://bi.example")
    assert collect_entities_by_guid(catalog) == {
        guid: row for guid, row in after.items() if guid != "report"
    }


def make_copy_statement(source, *targets):
    """Build a statement that copies one column into each (name, domain) target."""
    written_objects = [(*target, [("A", [(source, "a")])]) for target in targets]
    return "q", timestamp_at(), "ann", [(source, None, None)], written_objects


def test_processes_are_filtered_by_host_before_joining_mappings(
    spark, catalog, monkeypatch
):
    other_host_process = make_entity(
        "foreign", "Process", TABLE_LOAD.replace(HOST, f"{HOST}.org")
    )
    append_table_file(catalog.tables, "catalog_entities", [other_host_process])
    join_results = spy_on(
        monkeypatch, column_mappings, "lookup_join", lambda df, *_: df
    )
    statements = [
        make_copy_statement("PRD_RAW.LAND.SALES", ("PRD_INT.CORE.ORDERS", None))
    ]
    assert (
        publish_mappings(
            catalog, make_df(spark, statements, "access_statements"), HOST
        ).count()
        == 1
    )
    processes = [
        make_process_name(ORDERS, KPI),
        make_process_name(KPI, SALES),
        TABLE_LOAD,
    ]
    assert [values(df, "qualified_name") for df in join_results] == [sorted(processes)]


def test_mappings_update_all_duplicates_and_skip_entities_with_null_keys(
    spark, catalog
):
    existing_name = make_process_name(ORDERS, KPI)
    null_key_entities = [
        make_entity("untyped", None, existing_name),
        make_entity("unnamed", "Process", None),
    ]
    append_table_file(
        catalog.tables,
        "catalog_entities",
        [make_entity("twin", "Process", existing_name), *null_key_entities],
    )
    statement = make_copy_statement(
        "PRD_INT.CORE.ORDERS",
        ("PRD_PDT.MART.V_KPI", "VIEW"),
        ("PRD_RAW.LAND.SALES", None),
    )
    access_log = make_df(spark, [statement] * 2, "access_statements")
    before = collect_entities_by_guid(catalog)
    assert collect_multiset(
        publish_mappings(catalog, access_log, HOST).drop("type_name")
    ) == {
        (existing_name, "a", "A", "updated"): 1,
        (make_process_name(ORDERS, SALES), "a", "A", "inserted"): 1,
    }
    for guid in ("earlier", "twin"):
        before[guid]["column_mapping"] = [{"source_column": "a", "target_column": "A"}]
    assert {
        guid: row
        for guid, row in collect_entities_by_guid(catalog).items()
        if guid in before
    } == before
    assert catalog.current().rows.count() == len(before) + 1


def test_only_multi_target_reads_are_repartitioned_before_pairing(spark, monkeypatch):
    repartitioned_counts = spy_on(
        monkeypatch, statements_module, "scatter", lambda df, *_: df.count()
    )
    statements = [
        make_copy_statement("A", ("B", None)),
        make_copy_statement("A", ("B", "TABLE"), ("C", "VIEW")),
        make_copy_statement("D", ("B", None)),
        make_copy_statement("E"),
        ("q", timestamp_at(), "ann", [("F", None, None)], None),
        ("q", timestamp_at(), "ann", None, [("G", None, None)]),
    ]
    assert collect_multiset(
        statements_module.explode_read_write_pairs(
            make_df(spark, statements * 2, "access_statements")
        )
    ) == {
        ("A", "TABLE", "B", "TABLE"): 1,
        ("A", "TABLE", "C", "VIEW"): 1,
        ("D", "TABLE", "B", "TABLE"): 1,
    }
    assert repartitioned_counts == [1]
