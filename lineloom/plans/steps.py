"""Plans for debugging the sync, each returning the intermediate result of one step.

They answer questions such as "at which step did this edge disappear?" or "under which name was
this object looked up?", and run the same functions as the sync itself.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from lineloom.functions import identity
from lineloom.jobs.sync import derive_edges, publish
from lineloom.operators import declared, observed, processes, reconcile, view
from lineloom.operators.validation import validated
from lineloom.plans.defaults import FOCUS_OBJECT_NAME, HOST, create_catalog_copy
from lineloom.plans.edges import access_edges
from lineloom.plans.sync import hosted_edges
from lineloom.schemas import EDGE_COLUMNS, ENTITY_KEY, FLOW_COLUMNS, HOST_COLUMN
from lineloom.sources.tables import read_table

RUN_TIME = datetime(2025, 3, 3, tzinfo=UTC)


def scan_dependencies(spark: SparkSession, tables: str) -> DataFrame:
    """Read the declared dependency columns used to build edges."""
    return read_table(spark, tables, "object_dependencies").select(
        *declared.DEPENDENCY_COLUMNS
    )


def scan_stages(spark: SparkSession, tables: str) -> DataFrame:
    """Read the location, name and URL of each stage."""
    return read_table(spark, tables, "storage_stages").select(*declared.STAGE_COLUMNS)


def scan_access_history(spark: SparkSession, tables: str) -> DataFrame:
    """Read the source and target object names of each access record."""
    return read_table(spark, tables, "access_history").select(*FLOW_COLUMNS)


def scope_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Keep dependencies whose target is in a production database."""
    return declared.filter_production_dependencies(scan_dependencies(spark, tables))


def remap_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Remap integrations to stages and stage targets to tables in the in-scope dependencies."""
    return declared.remap_domains(scope_filter(spark, tables))


def resolve_stage(spark: SparkSession, tables: str) -> DataFrame:
    """Return edges whose source is a stage with the same name as the target, with the stage URL."""
    stages = declared.get_sized_stages(scan_stages(spark, tables))
    return declared.resolve_stages(remap_domains(spark, tables), stages).distinct()


def backfill_location(spark: SparkSession, tables: str) -> DataFrame:
    """Return edges that keep their declared source, backfilling missing locations from stages."""
    stages = declared.get_sized_stages(scan_stages(spark, tables))
    return declared.backfill_locations(remap_domains(spark, tables), stages).distinct()


def drop_storage_integrations(spark: SparkSession, tables: str) -> DataFrame:
    """Drop backfilled edges whose source is a storage integration or has no name."""
    return declared.drop_storage_integrations(backfill_location(spark, tables))


def source_prefix_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Keep access records that read a production object."""
    return observed.filter_allowed_sources(scan_access_history(spark, tables))


def deny_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Keep access records where both names are present and neither matches a deny pattern."""
    return observed.drop_denied_records(scan_access_history(spark, tables))


def split_object_name(spark: SparkSession, tables: str) -> DataFrame:
    """Split each distinct pair of names in the log into database, schema and object name."""
    return observed.split_names(scan_access_history(spark, tables).distinct())


def tag_access_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Return one edge per access record that qualifies as lineage, before deduplication."""
    return observed.tag_observed(
        observed.extract_lineage_records(scan_access_history(spark, tables))
    )


def distinct_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the observed edges and count the access records for each."""
    return (
        tag_access_edges(spark, tables)
        .groupBy(*EDGE_COLUMNS)
        .agg(count("*").alias("records"))
    )


def union_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Union the declared and observed edges without publishing a view."""
    return derive_edges(spark, tables)


def sorted_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Sort the observed edges by source, keeping all columns."""
    return view.sort_by_source(access_edges(spark, tables))


def focus_object(
    spark: SparkSession, tables: str, focus: str = FOCUS_OBJECT_NAME
) -> DataFrame:
    """Return the edges one hop upstream and downstream of objects matching ``focus``."""
    return view.filter_by_object_name(derive_edges(spark, tables), focus)


def qualified_name(spark: SparkSession, tables: str, host: str = HOST) -> DataFrame:
    """Return each object in the lineage view with the qualified name used for catalog lookups."""
    objects = processes.build_object_identities(hosted_edges(spark, tables, host))
    return objects.select(*processes.OBJECT_COLUMNS, "qualified_name")


def entity_type_name(spark: SparkSession, tables: str, host: str = HOST) -> DataFrame:
    """Return each object in the lineage view with the entity type used for catalog lookups."""
    objects = processes.build_object_identities(hosted_edges(spark, tables, host))
    return objects.select(*processes.OBJECT_COLUMNS, "type_name")


def display_name(spark: SparkSession, tables: str, host: str = HOST) -> DataFrame:
    """Return each object in the lineage view with the display name used in process names."""
    objects = processes.build_object_identities(hosted_edges(spark, tables, host))
    return objects.select(*processes.OBJECT_COLUMNS, "display_name")


def process_ends(
    spark: SparkSession, tables: str, host: str = HOST, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each object in the lineage view as a process endpoint (input or output)."""
    endpoint = identity.process_endpoint(
        identity.ObjectColumns.named(*processes.OBJECT_COLUMNS), run_time
    )
    objects = processes.get_distinct_endpoints(hosted_edges(spark, tables, host))
    return objects.select(endpoint.alias("end")).select("end.*")


def process_identity(spark: SparkSession, tables: str, host: str = HOST) -> DataFrame:
    """Return each edge with the name and qualified name of its process."""
    endpoints = identity.source_object(), identity.target_object()
    return hosted_edges(spark, tables, host).select(
        *EDGE_COLUMNS,
        identity.process_name(*endpoints).alias("process_name"),
        identity.process_qualified_name(*endpoints).alias("process_qualified_name"),
    )


def process_type(spark: SparkSession, tables: str, host: str = HOST) -> DataFrame:
    """Return each edge with its process type."""
    type_name = identity.process_type(
        identity.source_object(), identity.target_object()
    )
    return (
        hosted_edges(spark, tables, host)
        .withColumn("process_type_name", type_name)
        .drop(HOST_COLUMN)
    )


def build_process(spark: SparkSession, tables: str, host: str = HOST) -> DataFrame:
    """Build the process for each edge in the lineage view, before any catalog lookup."""
    return processes.flatten_processes(
        processes.build_processes(hosted_edges(spark, tables, host))
    )


def placeholder_guid(spark: SparkSession, tables: str, host: str = HOST) -> DataFrame:
    """Return each process's placeholder GUID, used to match catalog responses to requests."""
    return build_process(spark, tables, host).select(*ENTITY_KEY, "guid")


def source_in_catalog(spark: SparkSession, tables: str, host: str = HOST) -> DataFrame:
    """Keep edges whose source exists in the catalog."""
    catalog = read_table(spark, tables, "catalog_entities")
    return reconcile.filter_endpoint_known(
        validated(hosted_edges(spark, tables, host)), catalog, "source"
    )


def target_in_catalog(spark: SparkSession, tables: str, host: str = HOST) -> DataFrame:
    """Keep edges whose target exists in the catalog."""
    catalog = read_table(spark, tables, "catalog_entities")
    return reconcile.filter_endpoint_known(
        validated(hosted_edges(spark, tables, host)), catalog, "target"
    )


def process_not_in_catalog(
    spark: SparkSession, tables: str, host: str = HOST
) -> DataFrame:
    """Return processes missing from the catalog, whether or not their endpoints are catalogued."""
    catalog = read_table(spark, tables, "catalog_entities")
    return reconcile.filter_new_processes(build_process(spark, tables, host), catalog)


def publish_processes(spark: SparkSession, tables: str, host: str = HOST) -> DataFrame:
    """Append the new processes to a catalog copy and return all of its entities."""
    catalog = create_catalog_copy(spark, tables)
    edges = validated(hosted_edges(spark, tables, host))
    publish(catalog, reconcile.new_processes(edges, catalog.entities.read()))
    return catalog.entities.read().select("guid", *ENTITY_KEY, "name")
