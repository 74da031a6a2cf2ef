"""Versioned tables that support appends, upserts or daily partition overwrites.

Writes are atomic, and their cost scales with the size of the change rather than the table.
A DataFrame returned by ``read`` is pinned to the version it was read from, so a job can derive
a table's next version from its current one.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from lineloom.scaling.joins import lookup_join
from lineloom.sinks.commits import (
    DELTA,
    COMPACTION,
    FULL,
    Commit,
    CommitStore,
    WriteResult,
)

MAX_DELTAS = 32


class Snapshot(NamedTuple):
    """A table's rows and the version they were read at."""

    rows: DataFrame
    version: int


class SnapshotTable:
    """A table that can be appended to or replaced with a new snapshot.

    If ``seed`` is given, the table is a copy-on-write clone of it: the seed acts as the initial
    snapshot, but is read in place and never modified.

    If ``max_deltas`` is set, appended rows are compacted into one folder after that many appends.
    The underlying seed or snapshot is not rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        seed: DataFrame | None = None,
        max_deltas: int | None = None,
    ):
        self.storage = CommitStore(spark, location)
        self.schema = schema
        self.seed = seed
        self.max_deltas = max_deltas

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.snapshot().rows

    def snapshot(self) -> Snapshot:
        """Return the current rows and their version, which ``replace`` requires."""
        commits = self.storage.log.live_commits()
        df = self._rows_of(commits, self.schema)
        if self.seed is not None and all(commit.kind != FULL for commit in commits):
            df = self.seed.unionByName(df) if commits else self.seed
        return Snapshot(df, commits[-1].version if commits else 0)

    def version(self) -> int:
        """Return the latest commit version, or 0 if there are no commits."""
        return self.storage.log.version()

    def appended(self, extra_fields: str | None = None, after: int = 0) -> DataFrame:
        """Return rows appended since version ``after``, including any stored ``extra_fields``."""
        commits = self.storage.log.commits()
        deltas = [
            commit
            for commit in commits
            if commit.kind == DELTA and commit.version > after
        ]
        schema = f"{self.schema}, {extra_fields}" if extra_fields else self.schema
        return self._rows_of(deltas, schema)

    def append(self, df: DataFrame) -> WriteResult:
        """Append ``df`` to the table. An empty DataFrame creates no commit."""
        result = self.storage.write(df, DELTA)
        if result.count and self.max_deltas:
            appends = [
                commit
                for commit in self.storage.log.live_commits()
                if commit.kind != FULL
            ]
            if len(appends) > self.max_deltas:
                self.storage.write(
                    self._rows_of(appends, self.schema), COMPACTION, appends[-1].version
                )
        return result

    def replace(self, df: DataFrame, read_version: int) -> WriteResult:
        """Replace the table's contents with ``df``, which was derived from ``read_version``.

        Raises:
            ConcurrentWriteError: if the table has changed since then, to prevent a lost update.
        """
        return self.storage.write(df, FULL, read_version)

    def overwrite(self, df: DataFrame) -> WriteResult:
        """Overwrite the table with ``df``, regardless of its current contents."""
        return self.storage.write(df, FULL)

    def _rows_of(self, commits: list[Commit], schema: str) -> DataFrame:
        return self.storage.read(list(map(self.storage.folder, commits)), schema).drop(
            "commit"
        )


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    Upserts write only the changed rows, and reads select the latest row per key. Deltas are
    compacted into a snapshot after ``max_deltas`` upserts, which bounds the versions per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: list[str],
        max_deltas: int = MAX_DELTAS,
    ):
        self.storage = CommitStore(spark, location)
        self.schema = schema
        self.keys = keys
        self.max_deltas = max_deltas

    def read(self) -> DataFrame:
        """Return the latest row per key. Filters on any column push down to the snapshot scan."""
        folders = [
            self.storage.folder(commit) for commit in self.storage.log.live_commits()
        ]
        schema = f"{self.schema}, withdrawn boolean"
        df = self.storage.read(folders[:1], schema)
        if folders[1:]:
            changes = self.storage.read(folders[1:], schema)
            row_num = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc("commit"))
            )
            latest = (
                changes.withColumn("_age", row_num)
                .filter(col("_age") == 1)
                .drop("_age")
            )
            unchanged = lookup_join(
                df, changes.select(*self.keys), self.keys, "left_anti"
            )
            df = unchanged.unionByName(latest)
        return df.filter(~col("withdrawn")).drop("withdrawn", "commit")

    def upsert(self, df: DataFrame, replacing: DataFrame | None = None) -> None:
        """Insert or update the rows in ``df``, which must have unique keys.

        Keys present in ``replacing`` but not in ``df`` are deleted in the same commit.
        """
        changes = df.withColumn("withdrawn", lit(False))
        if replacing is not None:
            deleted_keys = replacing.select(*self.keys).subtract(df.select(*self.keys))
            changes = changes.unionByName(
                deleted_keys.withColumn("withdrawn", lit(True)),
                allowMissingColumns=True,
            )
        self.storage.write(changes, DELTA)
        commits = self.storage.log.live_commits()
        if len(commits) > self.max_deltas:
            snapshot_df = self.read().withColumn("withdrawn", lit(False))
            self.storage.write(snapshot_df, FULL, commits[-1].version)


class DailyTable:
    """A table partitioned by ``access_day``, where a write overwrites only the days it contains."""

    DAY_COLUMN = "access_day"

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self.storage = CommitStore(spark, location)
        self.schema = f"{schema}, {self.DAY_COLUMN} date"

    def read(self) -> DataFrame:
        """Return the latest version of each day. Filters on the day column prune partitions."""
        latest_folder_by_day = {
            day: f"{self.storage.folder(commit)}/{day}"
            for commit in self.storage.log.commits()
            for day in self.storage.partitions(commit)
        }
        return self.storage.read(list(latest_folder_by_day.values()), self.schema).drop(
            "commit"
        )

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite whole day partitions. Rebalancing merges small files and splits large days."""
        rebalanced_df = df.hint("rebalance", self.DAY_COLUMN)
        self.storage.write(rebalanced_df, DELTA, partition_by=self.DAY_COLUMN)
