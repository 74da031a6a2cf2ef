"""Ingest edge exports from other warehouse accounts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, isnull, lit, zeroifnull

from lineloom.jobs.sync import publish
from lineloom.operators.exports import validate_exports
from lineloom.operators.reconcile import new_processes
from lineloom.operators.validation import check_columns, null_columns
from lineloom.scaling.joins import Sized, lookup_join
from lineloom.schemas import EDGE_EXTRACTS_SCHEMA, EXPORT_COLUMNS, NULLABLE_EDGE_COLUMNS
from lineloom.scratch import materialize
from lineloom.sinks.batches import Sender
from lineloom.sinks.catalog import CatalogReplica
from lineloom.sinks.tables import MAX_DELTAS, SnapshotTable
from lineloom.sources.edge_files import FILE_ROW_SCHEMA, list_files, read_edge_files

logger = logging.getLogger(__name__)

LOADED_FILES_SCHEMA = "source_file string, edges_version int, quarantine_version int"


class EdgeFileLoader:
    """Loads folders of CSV exports into an edge table and a quarantine table under ``store``.

    A file is marked as loaded once both tables have its rows, and is never read again. After an
    interruption, each table skips the files already appended to it since the last completed load.
    Reloading a folder is therefore idempotent, while duplicates within a file are preserved.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.edges = SnapshotTable(
            spark, f"{store}/edges", f"{EDGE_EXTRACTS_SCHEMA}, source_file string"
        )
        self.quarantine = SnapshotTable(
            spark, f"{store}/edge_quarantine", f"{FILE_ROW_SCHEMA}, null_columns string"
        )
        self._loaded = SnapshotTable(
            spark,
            f"{store}/loaded_edge_files",
            LOADED_FILES_SCHEMA,
            max_deltas=MAX_DELTAS,
        )

    def load(self, folder: str) -> None:
        """Load the folder's new files. An invalid header aborts the load before any write."""
        loaded_files = self._loaded.read()
        new_files = materialize(
            list_files(self.spark, folder).join(
                loaded_files, "source_file", "left_anti"
            )
        )
        required_columns = [
            name for name in EXPORT_COLUMNS if name not in NULLABLE_EDGE_COLUMNS
        ]
        parsed = read_edge_files(new_files)
        rows = materialize(
            parsed.withColumn("null_columns", null_columns(required_columns))
        )
        is_valid = isnull("null_columns") & isnull("malformed_record")
        routes = {
            "edges": (
                self.edges,
                rows.filter(is_valid).drop("null_columns", "malformed_record"),
            ),
            "quarantine": (self.quarantine, rows.filter(~is_valid)),
        }
        committed_versions = loaded_files.agg(
            *[zeroifnull(F.max(f"{name}_version")) for name in routes]
        ).first()
        for (name, (table, table_rows)), version in zip(
            routes.items(), committed_versions, strict=True
        ):
            written = table.append(
                _unseen(table_rows, table.appended(after=version), "source_file")
            )
            new_files = new_files.withColumn(f"{name}_version", lit(table.version()))
            logger.info("added %d rows to the %s", written.count, name)
        self._loaded.append(new_files)

    def outcome(self) -> DataFrame:
        """Return every row ingested so far, with its ``destination`` and ``null_columns``."""
        edges = self.edges.read().withColumn("destination", lit("edges"))
        quarantine = self.quarantine.read().withColumn("destination", lit("quarantine"))
        all_rows = edges.unionByName(quarantine, allowMissingColumns=True)
        return all_rows.select(*EXPORT_COLUMNS, "destination", "null_columns")


def rejected_exports(catalog: CatalogReplica) -> SnapshotTable:
    """Return the table of rows from rejected exports. ``reason`` lists the columns with nulls."""
    location = f"{catalog.store}/rejected_exports"
    return SnapshotTable(
        catalog.spark, location, f"{EDGE_EXTRACTS_SCHEMA}, reason string"
    )


def sync_exports(
    catalog: CatalogReplica, exports: DataFrame, destination: str | Sender | None = None
) -> DataFrame:
    """Publish the lineage of all valid exports at once, and reject invalid exports in full.

    Returns one row per export. A new process is attributed to the earliest export containing it.
    """
    exports = check_columns(exports).select(*EXPORT_COLUMNS)
    validation_results = Sized.of(validate_exports(exports))
    rejection_reasons = validation_results.for_join().select("extract_id", "reason")
    checked_rows = lookup_join(exports, rejection_reasons, ["extract_id"])
    rejected = rejected_exports(catalog)
    rejected.append(
        _unseen(checked_rows.filter(isnotnull("reason")), rejected.read(), "extract_id")
    )

    processes = new_processes(
        checked_rows.filter(isnull("reason")),
        catalog.current().rows,
        first_by=["extracted_at", "extract_id"],
    )
    published = publish(catalog, processes, destination)
    published_counts = published.rows.groupBy("extract_id").agg(
        count("*").alias("published")
    )
    return (
        validation_results.rows.drop("reason")
        .join(published_counts, "extract_id", "left")
        .fillna({"published": 0})
    )


def _unseen(df: DataFrame, existing_df: DataFrame, join_key: str) -> DataFrame:
    """Return the rows whose ``join_key`` (a file or export ID) is not yet in ``existing_df``."""
    return lookup_join(
        df, existing_df.select(join_key).distinct(), [join_key], "left_anti"
    )
