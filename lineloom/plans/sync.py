"""Plans that reconcile a warehouse's edges with the catalog and publish missing lineage."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lineloom.jobs.column_mappings import publish_mappings
from lineloom.jobs.scheduled_sync import ScheduledSync
from lineloom.jobs.sync import SyncSettings, derive_edges, run_mirror, run_sync
from lineloom.operators import endpoints, reconcile
from lineloom.operators.processes import catalog_key, flatten_processes
from lineloom.operators.validation import validated
from lineloom.operators.view import attach_host
from lineloom.plans.defaults import FOCUS_OBJECT_NAME, HOST, create_catalog_copy
from lineloom.schemas import ENTITY_KEY
from lineloom.scratch import new_scratch_path
from lineloom.sources.tables import read_table


def hosted_edges(spark: SparkSession, tables: str, host: str = HOST) -> DataFrame:
    """Return the sync input: the lineage view with the warehouse host attached."""
    return attach_host(derive_edges(spark, tables), host)


def new_processes(spark: SparkSession, tables: str, host: str = HOST) -> DataFrame:
    """Return the processes that a sync would publish, without writing them."""
    edges = validated(hosted_edges(spark, tables, host))
    catalog = read_table(spark, tables, "catalog_entities")
    return flatten_processes(reconcile.new_processes(edges, catalog))


def sync_lineage(spark: SparkSession, tables: str, host: str = HOST) -> DataFrame:
    """Sync the whole warehouse, and return the processes added to the catalog copy."""
    settings = SyncSettings(host, tables, new_scratch_path(spark, "catalog"))
    return flatten_processes(run_sync(spark, settings).rows)


def sync_focus_object(
    spark: SparkSession, tables: str, host: str = HOST, focus: str = FOCUS_OBJECT_NAME
) -> DataFrame:
    """Sync one hop upstream and downstream of one object name, and return the added processes."""
    settings = SyncSettings(host, tables, new_scratch_path(spark, "catalog"), focus)
    return flatten_processes(run_sync(spark, settings).rows)


def sync_with_restart(
    spark: SparkSession,
    tables: str,
    host: str = HOST,
    first_until: datetime = datetime(2025, 1, 20, tzinfo=UTC),
    second_until: datetime = datetime(2025, 2, 10, tzinfo=UTC),
) -> DataFrame:
    """Simulate failure recovery across three scheduled syncs.

    The second sync is interrupted after its write and then rerun.

    Returns every published process with the number of the run that added it.
    """
    catalog = create_catalog_copy(spark, tables)
    interrupted_sync = ScheduledSync(catalog, host)
    interrupted_sync.run(first_until)
    interrupted_sync.publish_uncovered(second_until)
    restarted_sync = ScheduledSync(catalog, host)
    restarted_sync.run(second_until)
    restarted_sync.run()
    return restarted_sync.published().select(*ENTITY_KEY, "name", "run_number")


def mirror_lineage(spark: SparkSession, tables: str, host: str = HOST) -> DataFrame:
    """Insert missing processes, delete obsolete ones, and return the action per process."""
    return run_mirror(
        spark, SyncSettings(host, tables, new_scratch_path(spark, "catalog"))
    )


def publish_column_mappings(
    spark: SparkSession, tables: str, host: str = HOST
) -> DataFrame:
    """Publish and return the source-to-target column mappings of each process."""
    statements = read_table(spark, tables, "access_statements")
    return publish_mappings(create_catalog_copy(spark, tables), statements, host)


def reconcile_edges(spark: SparkSession, tables: str, host: str = HOST) -> DataFrame:
    """Dry-run the sync, reporting whether each edge would be published and, if not, why."""
    catalog = read_table(spark, tables, "catalog_entities")
    return reconcile.classify_edge_outcomes(hosted_edges(spark, tables, host), catalog)


def reconcile_report(spark: SparkSession, tables: str, host: str = HOST) -> DataFrame:
    """Summarise the dry run by link type and outcome."""
    return reconcile.summarize_outcomes(reconcile_edges(spark, tables, host))


def missing_endpoints(spark: SparkSession, tables: str, host: str = HOST) -> DataFrame:
    """Find objects that the catalog has not scanned yet, and how much lineage each one blocks."""
    catalog = read_table(spark, tables, "catalog_entities")
    return endpoints.find_missing_endpoints(hosted_edges(spark, tables, host), catalog)


def near_miss_endpoints(
    spark: SparkSession, tables: str, host: str = HOST
) -> DataFrame:
    """Find missing objects that exist in the catalog with a different type, folder or case."""
    catalog = read_table(spark, tables, "catalog_entities")
    return endpoints.find_near_matches(missing_endpoints(spark, tables, host), catalog)


def recoverable_processes(
    spark: SparkSession, tables: str, host: str = HOST
) -> DataFrame:
    """Return the extra processes a sync would publish using the catalog's endpoint names."""
    edges = validated(hosted_edges(spark, tables, host))
    catalog = read_table(spark, tables, "catalog_entities")
    canonicalized = reconcile.new_processes(
        endpoints.canonicalize_endpoints(edges, catalog), catalog
    )
    original_keys = edges.select(*catalog_key("process").values()).toDF(*ENTITY_KEY)
    return flatten_processes(canonicalized.join(original_keys, ENTITY_KEY, "left_anti"))


def rename_candidates(spark: SparkSession, tables: str, host: str = HOST) -> DataFrame:
    """Find the catalog entity that each missing object was probably renamed from."""
    catalog = read_table(spark, tables, "catalog_entities")
    objects = reconcile.filter_warehouse_objects(catalog)
    return endpoints.find_rename_candidates(
        missing_endpoints(spark, tables, host), objects
    )
