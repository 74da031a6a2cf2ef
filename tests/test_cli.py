from pathlib import Path

import pytest

from lineloom import cli
from lineloom.sinks.catalog import CatalogReplica
from lineloom.sources.edge_files import write_edge_files
from lineloom.sources.tables import read_table
from tests.small_warehouse import EDGES, HOST, NEW_PROCESSES
from tests.support import values


@pytest.fixture
def catalog(spark, warehouse, store, monkeypatch):
    """Configure the CLI through environment variables and return the catalog replica it uses."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    for name, value in {"TABLES": warehouse, "STORE": store, "HOST": HOST}.items():
        monkeypatch.setenv(f"LINELOOM_{name}", value)
    return CatalogReplica(spark, warehouse, store)


def test_sync_publishes_and_writes_batches(catalog, tmp_path):
    assert cli.main(["sync", "--batches", str(tmp_path / "out")]) == 0
    assert values(catalog.entities.appended(), "qualified_name") == NEW_PROCESSES
    assert list((tmp_path / "out").glob("part-*"))


@pytest.mark.parametrize("command", ["sync-new", "follow"])
def test_incremental_commands_publish_observed_lineage(catalog, command):
    assert cli.main([command]) == 0
    assert values(catalog.entities.appended(), "qualified_name") == NEW_PROCESSES[1:]


def test_rules_are_loaded_from_file(catalog, tmp_path):
    rules_path = tmp_path / "rules.toml"
    rules_path.write_text(
        'databases = ["PRD_RAW"]\n[deny_patterns]\norders = "%ORDERS"\n'
    )
    assert cli.main(["sync", "--rules", str(rules_path)]) == 0
    assert values(catalog.entities.appended(), "qualified_name") == NEW_PROCESSES[:1]


def test_rule_with_wrong_type_fails_the_run(catalog, tmp_path, caplog):
    rules_path = tmp_path / "rules.toml"
    rules_path.write_text('databases = "PRD_RAW"\n')
    assert cli.main(["mirror", "--rules", str(rules_path)]) == 1
    assert "databases" in caplog.text


def test_missing_setting_aborts_the_run(catalog, monkeypatch, capsys):
    monkeypatch.delenv("LINELOOM_HOST")
    with pytest.raises(SystemExit):
        cli.main(["sync"])
    assert "--host" in capsys.readouterr().err
    assert not Path(catalog.store).exists()


def test_purge_deletes_only_with_apply_flag(catalog):
    assert cli.main(["purge", "https://bi.example"]) == 0
    assert cli.main(["purge", "", "--apply"]) == 1
    assert catalog.deletions.read().isEmpty()
    assert cli.main(["purge", "https://bi.example", "--apply"]) == 0
    assert values(catalog.deletions.read(), "guid") == ["report"]


def test_ingest_reports_row_destinations(spark, odd, catalog, tmp_path, capsys):
    write_edge_files(read_table(spark, odd, "edge_extracts"), str(tmp_path / "in"))
    assert cli.main(["ingest", str(tmp_path / "in")]) == 0
    assert "quarantine" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "word"), [("sync-exports", "rejected"), ("refresh", "kept")]
)
def test_maintenance_commands_report_outcomes(odd, catalog, capsys, command, word):
    assert cli.main([command, "--tables", odd]) == 0
    assert word in capsys.readouterr().out


def test_mirror_deletes_stale_processes(catalog):
    assert cli.main(["mirror"]) == 0
    assert values(catalog.deletions.read(), "guid") == ["outdated"]


def test_plan_runs_by_name(spark, catalog, tmp_path):
    assert (
        cli.main(["plan", "edges.lineage_view", "--output", str(tmp_path / "view")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "view")).count() == len(EDGES)
