"""The catalog replica that jobs read and update."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lineloom import schemas
from lineloom.errors import require_settings
from lineloom.files import FileSystem
from lineloom.functions.identity import is_placeholder
from lineloom.sinks.batches import Sender, send_messages
from lineloom.sinks.commits import WriteResult
from lineloom.sinks.tables import MAX_DELTAS, KeyedTable, Snapshot, SnapshotTable
from lineloom.sources.tables import read_table

DELETION_COLUMNS = ["guid", "type_name", "qualified_name", "name", "reason"]


@dataclass(frozen=True)
class CatalogReplica:
    """A replica of the catalog export in the ``tables`` folder, stored under ``store``.

    The export is never modified. Pass ``export`` to seed the replica from a DataFrame instead.
    Multiple runs can share a replica; a run that would overwrite another's change fails.
    """

    spark: SparkSession
    tables: str
    store: str
    export: DataFrame | None = None

    def __post_init__(self) -> None:
        require_settings(tables=self.tables, store=self.store)

    def current(self, dry_run: bool = False) -> Snapshot:
        """Return the current snapshot of the catalog entities.

        If the export files have changed since the last job, the replica is rebased on them first,
        so it tracks the export consistently regardless of earlier appends and purges. A dry run
        returns the same entities without writing anything.
        """
        export_path = f"{self.tables}/catalog_entities.parquet"
        marker_path = f"{self.store}/exports/{FileSystem(self.spark, export_path).fingerprint(export_path)}"
        fs = FileSystem(self.spark, self.store)
        snapshot = self.entities.snapshot()
        if fs.exists(marker_path):
            return snapshot
        if dry_run:
            return snapshot._replace(
                rows=_rebase_on_export(snapshot.rows, self._exported())
            )
        if snapshot.version:
            self.rebase(self._exported())
            snapshot = self.entities.snapshot()
        fs.create_empty(marker_path)
        return snapshot

    def rebase(self, export: DataFrame) -> WriteResult:
        """Replace the replica with a newer export, keeping published processes not yet exported."""
        entities, version = self.entities.snapshot()
        return self.entities.replace(_rebase_on_export(entities, export), version)

    @property
    def entities(self) -> SnapshotTable:
        """The table of catalog objects and processes."""
        location = f"{self.store}/catalog_entities"
        seed = _to_replica_schema(self._exported())
        return SnapshotTable(
            self.spark, location, schemas.CATALOG_REPLICA, seed, MAX_DELTAS
        )

    @property
    def types(self) -> SnapshotTable:
        """The table of entity type definitions."""
        seed = read_table(self.spark, self.tables, "entity_types")
        return SnapshotTable(
            self.spark, f"{self.store}/entity_types", schemas.ENTITY_TYPES, seed
        )

    @property
    def deletions(self) -> KeyedTable:
        """The audit table with one row per entity deleted by a job, including the reason."""
        schema = schemas.string_fields_ddl(DELETION_COLUMNS)
        return KeyedTable(
            self.spark, f"{self.store}/deleted_entities", schema, ["guid"]
        )

    def record_deletions(
        self, entities: DataFrame, delete: Sender | None = None
    ) -> None:
        """Record entities about to be deleted from the replica, each with its ``reason``.

        If given, ``delete`` is then called with each GUID to remove it from the live catalog.
        Placeholder GUIDs are skipped because the live catalog does not recognise them.
        """
        self.deletions.upsert(entities.select(*DELETION_COLUMNS))
        if delete is not None:
            send_messages(
                entities.select("guid").filter(~is_placeholder(col("guid"))), delete
            )

    def _exported(self) -> DataFrame:
        if self.export is not None:
            return self.export
        return read_table(self.spark, self.tables, "catalog_entities")


def _rebase_on_export(entities: DataFrame, export: DataFrame) -> DataFrame:
    exported_keys = export.select(*schemas.ENTITY_KEY).distinct()
    published = entities.filter(is_placeholder(col("guid")))
    pending_export = published.join(exported_keys, schemas.ENTITY_KEY, "left_anti")
    return _to_replica_schema(export).unionByName(pending_export)


def _to_replica_schema(export: DataFrame) -> DataFrame:
    return export.to(StructType.fromDDL(schemas.CATALOG_REPLICA))
