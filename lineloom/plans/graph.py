"""Plans for multi-hop analysis of the lineage graph."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lineloom.graph import impact, scores
from lineloom.graph.communities import propose_domains
from lineloom.graph.components import components
from lineloom.graph.cycles import cycle_groups
from lineloom.graph.links import dependency_links, flow_links, view_links
from lineloom.graph.shortcuts import shortcuts
from lineloom.graph.traversal import closure
from lineloom.graph.waves import assign_rebuild_waves
from lineloom.jobs.sync import derive_edges
from lineloom.operators.classified import summarize_classified_reads, get_object_tags
from lineloom.operators.statements import extract_column_lineage
from lineloom.plans.defaults import HOST, KEY_TABLE
from lineloom.scratch import materialize_as_parquet
from lineloom.sources.tables import read_table


def downstream_impact(
    spark: SparkSession, tables: str, start: str = KEY_TABLE
) -> DataFrame:
    """Find all objects that depend on ``start``, directly or transitively."""
    return impact.find_downstream(view_links(derive_edges(spark, tables)), start)


def upstream_roots(spark: SparkSession, tables: str) -> DataFrame:
    """Trace each object upstream to its root sources."""
    return impact.find_upstream_roots(view_links(derive_edges(spark, tables)))


def column_origins(spark: SparkSession, tables: str) -> DataFrame:
    """Trace each written column upstream to its root source columns."""
    return impact.find_column_origins(
        extract_column_lineage(read_table(spark, tables, "access_statements"))
    )


def lineage_components(spark: SparkSession, tables: str) -> DataFrame:
    """Find the graph's connected components, which can be migrated or retired independently."""
    return components(view_links(derive_edges(spark, tables)))


def lineage_communities(spark: SparkSession, tables: str) -> DataFrame:
    """Detect communities of densely linked objects and propose a business domain for each."""
    return propose_domains(view_links(derive_edges(spark, tables)))


def dependency_closure(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Store and return the transitive closure of the declared dependencies."""
    pairs = closure(dependency_links(read_table(spark, tables, "object_dependencies")))
    return materialize_as_parquet(
        pairs.toDF("ancestor_id", "descendant_id", "hops"), folder
    )


def rebuild_order(spark: SparkSession, tables: str) -> DataFrame:
    """Assign objects to rebuild waves in topological order, with dependencies first."""
    return assign_rebuild_waves(read_table(spark, tables, "object_dependencies"))


def incident_spread(
    spark: SparkSession,
    tables: str,
    corrupted: str = KEY_TABLE,
    since: datetime = datetime(2025, 2, 17, tzinfo=UTC),
) -> DataFrame:
    """Trace which objects actually received data from a corrupted table, and when."""
    return impact.trace_incident_spread(
        read_table(spark, tables, "access_history"), corrupted, since
    )


def bridged_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Restore lineage removed by the deny rules by bridging chains of denied objects."""
    return impact.find_bridged_flows(
        flow_links(read_table(spark, tables, "access_history"))
    )


def shortcut_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Find direct flows that are transitively redundant and can be hidden in diagrams."""
    return shortcuts(flow_links(read_table(spark, tables, "access_history")))


def lineage_cycles(spark: SparkSession, tables: str) -> DataFrame:
    """Find groups of tables whose data flows form a cycle."""
    return cycle_groups(flow_links(read_table(spark, tables, "access_history")))


def object_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Score how much of the warehouse depends on each object, using reverse PageRank."""
    return scores.compute_reverse_pagerank(
        flow_links(read_table(spark, tables, "access_history"))
    )


def approx_downstream_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate how many downstream objects a change to each object could affect."""
    return scores.downstream_reach(
        flow_links(read_table(spark, tables, "access_history"))
    )


def propagate_classifications(spark: SparkSession, tables: str) -> DataFrame:
    """Propagate classification tags such as PERSONAL downstream through the catalog's lineage."""
    return impact.propagate_tags(read_table(spark, tables, "catalog_entities"))


def classified_data_readers(
    spark: SparkSession, tables: str, host: str = HOST
) -> DataFrame:
    """Report who read classified data, including objects that only inherit a tag via lineage."""
    tags = get_object_tags(propagate_classifications(spark, tables), host)
    return summarize_classified_reads(read_table(spark, tables, "access_history"), tags)


def report_origins(spark: SparkSession, tables: str) -> DataFrame:
    """Trace each report upstream to its stages and source tables."""
    return impact.find_report_origins(read_table(spark, tables, "catalog_entities"))
