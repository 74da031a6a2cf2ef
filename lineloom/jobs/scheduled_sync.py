"""Sync the access log incrementally, processing the records that arrived since the last run."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, timestamp_micros, unix_micros

from lineloom.errors import require_settings
from lineloom.functions.times import epoch_micros
from lineloom.jobs.sync import publish
from lineloom.operators.observed import build_observed_edges
from lineloom.operators.reconcile import prune_catalog, new_processes
from lineloom.operators.validation import validated
from lineloom.operators.view import attach_host
from lineloom.rules import DEFAULT_RULES, LineageRules
from lineloom.sinks.batches import Sender
from lineloom.sinks.catalog import CatalogReplica
from lineloom.sinks.tables import SnapshotTable
from lineloom.sources.literals import create_single_row_df
from lineloom.sources.tables import read_table


@dataclass(frozen=True)
class SyncCheckpoint:
    """The last completed run's number and its exclusive high watermark on ``loaded_at``."""

    run_number: int = 0
    covered_micros: int | None = None


class ScheduledSync:
    """An incremental sync that keeps all of its state in the catalog replica's store.

    A run publishes before it commits its checkpoint. If it fails in between, the next run
    reprocesses the same records under the same run number and skips the existing processes.

    Checkpointed records are not reprocessed. If an endpoint is added to the catalog later, the
    edge is published when its flow runs again, or by a full sync.
    """

    def __init__(
        self,
        catalog: CatalogReplica,
        host: str,
        rules: LineageRules = DEFAULT_RULES,
        destination: str | Sender | None = None,
    ):
        require_settings(host=host)
        self.catalog = catalog
        self.host = host
        self.rules = rules
        self.destination = destination
        self._runs = SnapshotTable(
            catalog.spark,
            f"{catalog.store}/sync_progress",
            "run_number int, covered_micros bigint",
        )

    def run(self, until: datetime | None = None) -> SyncCheckpoint:
        """Sync unprocessed records, limited to those that arrived before ``until`` if given."""
        checkpoint = self.publish_uncovered(until)
        self.record(checkpoint)
        return checkpoint

    def progress(self) -> SyncCheckpoint:
        """Return the last committed checkpoint, or an initial one if there is none."""
        row = self._runs.read().first()
        return SyncCheckpoint(*row) if row else SyncCheckpoint()

    def publish_uncovered(self, until: datetime | None = None) -> SyncCheckpoint:
        """Publish lineage from unprocessed records, and return the checkpoint to commit."""
        previous = self.progress()
        records = read_table(self.catalog.spark, self.catalog.tables, "access_history")
        loaded_at = col("loaded_at")
        if previous.covered_micros is not None:
            records = records.filter(
                loaded_at >= timestamp_micros(lit(previous.covered_micros))
            )
        if until is None:
            end_micros = records.agg(unix_micros(F.max(loaded_at)) + 1).first()[0]
        else:
            end_micros = epoch_micros(until)
            records = records.filter(loaded_at < until)
        edges = validated(
            attach_host(build_observed_edges(records, self.rules), self.host)
        )
        run_number = previous.run_number + 1
        processes = new_processes(
            edges, prune_catalog(edges, self.catalog.current().rows)
        )
        run_processes = processes.withColumn("run_number", lit(run_number))
        publish(self.catalog, run_processes, self.destination)
        watermarks = [
            micros
            for micros in (previous.covered_micros, end_micros)
            if micros is not None
        ]
        return SyncCheckpoint(run_number, max(watermarks, default=None))

    def record(self, checkpoint: SyncCheckpoint) -> None:
        """Commit the checkpoint to complete a run."""
        watermark = lit(checkpoint.covered_micros).cast("long")
        self._runs.overwrite(
            create_single_row_df(
                self.catalog.spark,
                run_number=checkpoint.run_number,
                covered_micros=watermark,
            )
        )

    def published(self) -> DataFrame:
        """Return every process published by scheduled runs, with its ``run_number``."""
        return self.catalog.entities.appended("run_number int").filter(
            isnotnull("run_number")
        )
