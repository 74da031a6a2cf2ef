"""Plans that process edge exports from multiple warehouse accounts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lineloom.jobs.exports import sync_exports
from lineloom.operators import exports, processes, reconcile
from lineloom.operators.validation import build_violation_report
from lineloom.plans.defaults import create_catalog_copy
from lineloom.schemas import ENTITY_KEY
from lineloom.scratch import new_scratch_path, materialize_as_parquet
from lineloom.sinks.batches import deliver_processes, read_batches
from lineloom.sources.tables import read_with_inferred_schema, read_table


def valid_exported_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Return the exported rows with no nulls in required columns."""
    return exports.filter_valid_rows(read_table(spark, tables, "edge_extracts"))


def validate_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Count nulls per required column and export, raising on a missing or non-string column."""
    return build_violation_report(
        read_with_inferred_schema(spark, tables, "edge_extracts")
    )


def object_identities(spark: SparkSession, tables: str) -> DataFrame:
    """Return each exported object with its catalog type, qualified name and display name."""
    return processes.build_object_identities(valid_exported_edges(spark, tables))


def build_processes(spark: SparkSession, tables: str) -> DataFrame:
    """Build the process for each exported edge, whether or not its endpoints are in the catalog."""
    return processes.flatten_processes(
        processes.build_processes(valid_exported_edges(spark, tables))
    )


def catalog_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Look up the exported objects and processes in the catalog and count the matches for each."""
    catalog = read_table(spark, tables, "catalog_entities")
    return reconcile.look_up_entities(valid_exported_edges(spark, tables), catalog)


def sync_extracts(spark: SparkSession, tables: str) -> DataFrame:
    """Publish valid exports, reject invalid ones entirely, and return one row per export."""
    raw_exports = read_with_inferred_schema(spark, tables, "edge_extracts")
    return sync_exports(create_catalog_copy(spark, tables), raw_exports)


def publish_process_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Write the exports' new processes as JSON upload batches, then read them back."""
    catalog = read_table(spark, tables, "catalog_entities")
    new_processes = reconcile.new_processes(
        valid_exported_edges(spark, tables), catalog
    )
    folder = new_scratch_path(spark, "batches")
    sent = deliver_processes(new_processes, folder)
    delivered_processes = read_batches(spark, [folder] if sent else [])
    endpoint_columns = processes.endpoint_columns("qualified_name", "name")
    return delivered_processes.select(
        *ENTITY_KEY, "name", *endpoint_columns, "batch_id"
    )


def extract_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Return the edges added or removed between each account's two latest valid exports."""
    return exports.diff_latest_snapshots(read_table(spark, tables, "edge_extracts"))


def edge_history(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Store and return each edge's validity intervals for point-in-time lookups."""
    return materialize_as_parquet(
        exports.build_edge_versions(read_table(spark, tables, "edge_extracts")), folder
    )


def lineage_as_of(
    spark: SparkSession,
    tables: str,
    moment: datetime = datetime(2025, 2, 10, tzinfo=UTC),
) -> DataFrame:
    """Return each account's edges as of ``moment``, with their validity intervals."""
    versions = exports.build_edge_versions(read_table(spark, tables, "edge_extracts"))
    return exports.get_edges_as_of(versions, moment)
