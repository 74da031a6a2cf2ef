"""Append-only storage for rows retained indefinitely, where each batch reads a small subset."""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from lineloom.files import FileSystem
from lineloom.sinks.commits import DELTA, FULL, Commit, CommitLog
from lineloom.sinks.tables import MAX_DELTAS
from lineloom.sources.literals import create_empty_df


class Ledger:
    """An append-only table partitioned by an expression such as a day or a hash bucket.

    ``part`` computes each row's integer partition ID. Each partition has its own commit log, so
    reads and appends only touch the partitions involved. A partition is compacted after
    ``max_deltas`` appends.

    Appends are not atomic across partitions. An interrupted append is retried in full, so readers
    must tolerate duplicate rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        part: Column,
        max_deltas: int = MAX_DELTAS,
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.part = part
        self.max_deltas = max_deltas
        self._files = FileSystem(spark, location)

    def append(self, df: DataFrame) -> None:
        partitions_to_compact = {}
        token, partitions = self._store(df)
        for partition in partitions:
            live_commits = self._log(partition).live_commits()
            commit = Commit(
                live_commits[-1].version + 1 if live_commits else 1, DELTA, token
            )
            self._log(partition).add(commit)
            if len(live_commits) >= self.max_deltas:
                partitions_to_compact[partition] = commit.version
        if partitions_to_compact:
            token, _ = self._store(self._read(partitions_to_compact).distinct())
            for partition, version in partitions_to_compact.items():
                self._log(partition).add(Commit(version + 1, FULL, token))

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read all stored rows from the partitions that the rows of ``df`` map to."""
        return self._read(
            partition for (partition,) in df.select(self.part).distinct().collect()
        )

    def _read(self, partitions: Iterable[int]) -> DataFrame:
        folders = [
            f"{self.location}/{commit.token}/part={partition}"
            for partition in partitions
            for commit in self._log(partition).live_commits()
        ]
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _store(self, df: DataFrame) -> tuple[str, list[int]]:
        """Write ``df`` to a new folder and return the folder name and the partition IDs written."""
        token = uuid.uuid4().hex
        partitioned_df = df.withColumn("part", self.part).hint("rebalance", "part")
        partitioned_df.write.parquet(f"{self.location}/{token}", partitionBy="part")
        names = self._files.names(f"{self.location}/{token}")
        return token, [int(name.removeprefix("part=")) for name in names if "=" in name]

    def _log(self, partition: int) -> CommitLog:
        return CommitLog(self._files, f"{self.location}/_commits/{partition}")
