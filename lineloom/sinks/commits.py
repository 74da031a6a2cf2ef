"""Atomic writes to plain Parquet.

Each write goes to its own folder and is committed by creating an empty marker file with the same
name under ``_commits``. An interrupted write has no marker, so readers never see it. Nothing is
renamed or overwritten, which suits object stores and keeps earlier versions readable.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lineloom.errors import ConcurrentWriteError
from lineloom.files import FileSystem
from lineloom.sources.literals import create_empty_df

FULL = "full"
DELTA = "delta"
COMPACTION = "fold"


@dataclass(frozen=True, order=True)
class Commit:
    """A completed write.

    ``kind`` is ``full`` for a snapshot, ``delta`` for changes on top of earlier commits, or
    ``fold`` for a compaction that supersedes all deltas since the last snapshot.
    """

    version: int
    kind: str
    token: str

    @property
    def name(self) -> str:
        return f"{self.version:010d}-{self.kind}-{self.token}"

    @classmethod
    def parse(cls, name: str) -> "Commit":
        version, kind, token = name.split("-")
        return cls(int(version), kind, token)


@dataclass(frozen=True)
class WriteResult:
    """The written rows, read back from storage, and their count."""

    rows: DataFrame
    count: int


class CommitLog:
    """A commit log stored as a folder with one marker file per commit."""

    def __init__(self, fs: FileSystem, folder: str):
        self._files = fs
        self._folder = folder

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return sorted(map(Commit.parse, self._files.names(self._folder)))

    def live_commits(self) -> list[Commit]:
        """Return the commits not superseded by a later snapshot or compaction."""
        live = []
        for commit in self.commits():
            if commit.kind != DELTA:
                live = [
                    base
                    for base in live
                    if base.kind == FULL and commit.kind == COMPACTION
                ]
            live.append(commit)
        return live

    def version(self) -> int:
        """Return the latest commit version, or 0 if there are no commits."""
        return max((commit.version for commit in self.commits()), default=0)

    def add(self, commit: Commit) -> None:
        """Record a commit, failing if another writer has already claimed its version.

        Two writers may both see a version as available. Each rechecks the log after creating its
        marker, so at least one detects the conflict and rolls back.
        """
        marker_path = f"{self._folder}/{commit.name}"
        if self.version() < commit.version:
            self._files.create_empty(marker_path)
            if [
                entry for entry in self.commits() if entry.version == commit.version
            ] == [commit]:
                return
            self._files.discard(marker_path)
        raise ConcurrentWriteError(
            f"another run has committed to {self._folder}; run this again"
        )


class CommitStore:
    """The commit log and data files at one storage location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._files = FileSystem(spark, self.location)
        self.log = CommitLog(self._files, f"{self.location}/_commits")

    def folder(self, commit: Commit) -> str:
        return f"{self.location}/commit={commit.name}"

    def partitions(self, commit: Commit) -> list[str]:
        """Return the names of a commit's ``column=value`` partition folders."""
        return [name for name in self._files.names(self.folder(commit)) if "=" in name]

    def read(self, folders: list[str], schema: str) -> DataFrame:
        """Read the given folders, adding a ``commit`` column that sorts in version order."""
        schema = f"{schema}, commit string"
        if not folders:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.location)
            .parquet(*folders)
        )

    def write(
        self,
        df: DataFrame,
        kind: str,
        read_version: int | None = None,
        partition_by: str | None = None,
    ) -> WriteResult:
        """Commit ``df`` as the version after ``read_version``, which defaults to the latest.

        An empty delta is discarded without being committed.

        Raises:
            ConcurrentWriteError: if another write has been committed since that version.
        """
        base_version = self.log.version() if read_version is None else read_version
        commit = Commit(base_version + 1, kind, uuid.uuid4().hex)
        commit_folder = self.folder(commit)
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.parquet(commit_folder, partitionBy=partition_by)
        row_count = observation.get["rows"]
        if kind == DELTA and row_count == 0:
            self._files.discard(commit_folder)
            return WriteResult(df.limit(0), 0)
        self.log.add(commit)
        return WriteResult(
            self.spark.read.schema(df.schema).parquet(commit_folder), row_count
        )
