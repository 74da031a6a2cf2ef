import json
from pathlib import Path

import pytest

from lineloom.errors import SettingsError
from lineloom.jobs.purge import CatalogPurger
from lineloom.sinks.catalog import CatalogReplica
from lineloom.sinks.tables import SnapshotTable
from tests.odd_tables import JSON_INJECTION_PAGE, PAGES_WITH_DUPLICATE_KEYS
from tests.support import (
    START,
    Stop,
    collect_multiset,
    collect_dicts,
    make_entity,
    make_df,
    values,
    write_tables,
)

HOST = "https://bi.example"
ENTITIES = [
    make_entity("service", "bi_service", HOST),
    make_entity("report", "bi_report", f"{HOST}/r/1"),
    make_entity(
        "lookalike", "bi_report", f"{HOST}.org/r/2", classifications=["PERSONAL", None]
    ),
    make_entity("other-port", "bi_report", f"{HOST}:8443/r/3"),
    make_entity("other-case", "bi_report", "https://BI.example/r/4"),
    make_entity(
        "copier",
        "Process",
        "job://1",
        inputs=[None, {"qualified_name": f"{HOST}/gone"}],
    ),
    make_entity("bystander", "Process", "job://2", inputs=[None], outputs=[]),
]
GUIDS = {row["guid"] for row in ENTITIES}


@pytest.fixture
def catalog(spark, tmp_path, store):
    return CatalogReplica(
        spark, write_tables(tmp_path, catalog_entities=ENTITIES), store
    )


def get_deleted_guids(catalog):
    return GUIDS - set(values(catalog.entities.read(), "guid"))


def test_purge_deletes_host_entities_and_leaves_others_unchanged(catalog, caplog):
    before = collect_dicts(catalog.entities.read())
    deleted_guids = values(CatalogPurger(catalog, dry_run=False).host(HOST), "guid")
    assert (
        deleted_guids
        == values(catalog.deletions.read(), "guid")
        == ["report", "service"]
    )
    assert collect_dicts(catalog.entities.read()) == [
        row for row in before if row["guid"] not in deleted_guids
    ]
    assert "no entity matches" not in caplog.text

    assert CatalogPurger(catalog, dry_run=False).host(HOST).isEmpty()
    assert f"no entity matches {HOST}" in caplog.text


def test_cascade_also_deletes_processes_referencing_host(catalog):
    CatalogPurger(catalog, dry_run=False).host(HOST, cascade=True)
    assert get_deleted_guids(catalog) == {"service", "report", "copier"}


def test_purge_by_mention_also_matches_similar_hosts(catalog):
    CatalogPurger(catalog, dry_run=False).mentioning(HOST)
    assert get_deleted_guids(catalog) == GUIDS - {"copier", "bystander"}


@pytest.mark.parametrize("host", ["", "  ", None])
def test_rejects_blank_host(catalog, host):
    with pytest.raises(SettingsError):
        CatalogPurger(catalog, dry_run=False).host(host)
    with pytest.raises(SettingsError):
        CatalogPurger(catalog, dry_run=False).mentioning(host)


def test_purge_defaults_to_dry_run(catalog, store):
    assert CatalogPurger(catalog).host(HOST).count() == 2
    assert not Path(store).exists()


def test_delete_callback_is_called_for_each_guid(catalog, tmp_path):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()
    CatalogPurger(
        catalog, dry_run=False, delete=lambda guid: (calls_dir / guid).touch()
    ).host(HOST)
    assert {path.name for path in calls_dir.iterdir()} == {"report", "service"}


def test_rerun_completes_interrupted_purge_without_duplicate_deletion_records(
    catalog, monkeypatch
):
    def simulate_crash(*_):
        raise Stop

    with monkeypatch.context() as patched, pytest.raises(Stop):
        patched.setattr(SnapshotTable, "replace", simulate_crash)
        CatalogPurger(catalog, dry_run=False).host(HOST)
    assert get_deleted_guids(catalog) == set()
    CatalogPurger(catalog, dry_run=False).host(HOST)
    assert get_deleted_guids(catalog) == {"report", "service"}
    assert values(catalog.deletions.read(), "guid") == ["report", "service"]


def test_entity_matching_two_retired_hosts_is_counted_twice_but_recorded_once(
    spark, catalog, caplog
):
    hosts = [(HOST, "bi", START), (f"{HOST}/r", "bi", START), ("x://idle", "bi", START)]
    hosts.append((f"{HOST}.org", "bi", None))
    report_df = CatalogPurger(catalog, dry_run=False).retired_hosts(
        make_df(spark, hosts, "source_hosts")
    )
    assert set(collect_multiset(report_df)) == {
        (HOST, 2, 2),
        (f"{HOST}/r", 1, 1),
        ("x://idle", 0, 0),
    }
    assert get_deleted_guids(catalog) == {"report", "service"}
    assert values(catalog.deletions.read(), "guid") == ["report", "service"]
    assert "no entity matches x://idle" in caplog.text


def test_search_hits_are_deleted_regardless_of_host(spark, catalog, caplog):
    body = json.dumps(
        {"value": [{"id": "bystander"}, {"id": "bystander"}, {"id": "unknown"}]}
    )
    pages_df = make_df(spark, [(1, HOST, START, body)], "search_pages")
    report_df = CatalogPurger(catalog, dry_run=False).search_hits(pages_df, HOST)
    expected = {("bystander", "deleted", 1), ("unknown", "not_found", 1)}
    assert set(collect_multiset(report_df, "guid", "outcome", "page_count")) == expected
    assert get_deleted_guids(catalog) == {"bystander"}

    assert (
        CatalogPurger(catalog, dry_run=False)
        .search_hits(pages_df, "x://other")
        .isEmpty()
    )
    assert "x://other has no hits" in caplog.text


def test_purge_deletes_hits_with_duplicate_keys_and_ignores_json_injection(
    spark, tmp_path, store
):
    entities = [
        make_entity(guid, "t", guid) for guid in ("a1", "a2", "b1", "e_malformed")
    ]
    catalog = CatalogReplica(
        spark, write_tables(tmp_path, catalog_entities=entities), store
    )
    bodies = enumerate([*PAGES_WITH_DUPLICATE_KEYS, JSON_INJECTION_PAGE])
    pages_df = make_df(
        spark, [(index, HOST, START, body) for index, body in bodies], "search_pages"
    )
    report_df = CatalogPurger(catalog, dry_run=False).search_hits(pages_df, HOST)
    assert values(report_df.filter("outcome = 'deleted'"), "guid") == ["a1", "a2", "b1"]
    assert values(catalog.entities.read(), "guid") == ["e_malformed"]
