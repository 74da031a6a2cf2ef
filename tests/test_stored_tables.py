from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from lineloom import scratch
from lineloom.errors import ConcurrentWriteError, SettingsError
from lineloom.sinks.commits import DELTA, Commit
from lineloom.sinks.ledger import Ledger
from lineloom.sinks.tables import DailyTable, KeyedTable, SnapshotTable
from tests.support import collect_multiset, make_df, values

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, pairs, SCHEMA)


def test_unwritten_tables_are_empty(spark, store):
    assert SnapshotTable(spark, store, SCHEMA).read().collect() == []
    assert KeyedTable(spark, store, SCHEMA, ["key"]).read().columns == ["key", "value"]
    assert DailyTable(spark, store, SCHEMA).read().collect() == []


def test_seeded_table_supports_append_replace_and_overwrite(spark, store, rows):
    table = SnapshotTable(spark, store, SCHEMA, seed=rows(("seed", 0)))
    assert table.append(rows(("a", 1))).count == 1
    snapshot_df, version = table.snapshot()
    table.replace(snapshot_df.filter("key = 'a'"), version)
    table.append(rows(("b", 2)))
    assert values(table.read(), "key") == ["a", "b"]
    assert values(snapshot_df, "key") == ["a", "seed"]
    table.overwrite(rows())
    assert table.read().isEmpty()


def test_compaction_preserves_seed_and_append_history(spark, store, rows):
    table = SnapshotTable(spark, store, SCHEMA, seed=rows(("seed", 0)), max_deltas=2)
    for key in "abcd":
        table.append(rows((key, 1)))
    assert [commit.kind for commit in table.storage.log.live_commits()] == [
        "fold",
        "delta",
    ]
    assert values(table.read(), "key") == [*"abcd", "seed"]
    assert values(table.appended(), "key") == [*"abcd"]


def test_empty_append_leaves_no_files(spark, store, rows):
    assert SnapshotTable(spark, store, SCHEMA).append(rows()).count == 0
    assert list(Path(store).iterdir()) == []


def test_failed_write_preserves_previous_snapshot(spark, store, rows):
    table = SnapshotTable(spark, store, SCHEMA)
    table.overwrite(rows(("old", 1)))
    failing_df = spark.range(8).select(
        when(col("id") == 7, raise_error("lost")).otherwise("new").alias("key")
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df)
    assert values(table.read(), "key") == ["old"]


def test_read_ignores_files_without_commit_marker(spark, store, rows):
    table = SnapshotTable(spark, store, SCHEMA)
    rows(("unmarked", 1)).write.parquet(f"{store}/commit=0000000001-full-abc")
    table.append(rows(("marked", 1)))
    assert values(table.read(), "key") == ["marked"]


def test_replace_fails_after_concurrent_append(spark, store, rows):
    table = SnapshotTable(spark, store, SCHEMA, seed=rows(("seed", 0)))
    snapshot_df, version = table.snapshot()
    SnapshotTable(spark, store, SCHEMA).append(rows(("meanwhile", 1)))
    with pytest.raises(ConcurrentWriteError):
        table.replace(snapshot_df, version)
    assert values(table.read(), "key") == ["meanwhile", "seed"]


def test_at_most_one_concurrent_commit_succeeds_per_version(spark, store):
    log = SnapshotTable(spark, store, SCHEMA).storage.log
    commits = [Commit(1, DELTA, f"writer{index}") for index in range(8)]
    with ThreadPoolExecutor(len(commits)) as pool:
        errors = {commit: pool.submit(log.add, commit).exception for commit in commits}
    successful_commits = [commit for commit in commits if not errors[commit]()]
    assert log.commits() == successful_commits == successful_commits[:1]


def test_partitioned_table_reads_and_compacts_only_affected_partitions(
    spark, store, rows
):
    table = Ledger(spark, store, SCHEMA, col("value"), max_deltas=2)
    table.append(rows(("a", 1), ("idle", -2)))
    untouched_files = table.read_beside(rows(("", -2))).inputFiles()
    for key in "ab":
        table.append(rows((key, 1)))
    compacted_df = table.read_beside(rows(("", 1), ("", 3)))
    assert (values(compacted_df, "key"), len(compacted_df.inputFiles())) == (
        ["a", "b"],
        1,
    )
    assert table.read_beside(rows(("", -2))).inputFiles() == untouched_files != []


def test_upsert_updates_deletes_and_reinserts_keys_across_compaction(
    spark, store, rows
):
    table = KeyedTable(spark, store, SCHEMA, ["key"], max_deltas=2)
    table.upsert(rows(("a", 1), ("b", 1), (None, 1)))
    table.upsert(rows(("a", 2)), replacing=rows(("a", 1), ("b", 1)))
    assert collect_multiset(table.read()) == {("a", 2): 1, (None, 1): 1}
    table.upsert(rows((None, 3)))
    table.upsert(rows(("b", 4)))
    assert collect_multiset(table.read()) == {("a", 2): 1, (None, 3): 1, ("b", 4): 1}
    assert [commit.kind for commit in table.storage.log.live_commits()] == [
        "full",
        "delta",
    ]


def make_fake_session(master, settings):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch.new_scratch_path(session, "x").startswith(
        "hdfs:///shared/lineloom/x-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_dir(make_fake_session(master, {}))
