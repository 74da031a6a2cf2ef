"""Upstream lineage and downstream impact analysis."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, struct, when

from lineloom.functions.names import is_denied
from lineloom.graph.links import NumberedGraph, catalog_bipartite_links, build_links
from lineloom.graph.traversal import (
    send_messages,
    breadth_first_search,
    prune_dead_ends,
    find_reachable,
    propagate_until_stable,
)
from lineloom.operators.flows import filter_flow_records
from lineloom.rules import DEFAULT_RULES, LineageRules
from lineloom.scaling.joins import lookup_join, tiled_join
from lineloom.schemas import ENTITY_KEY, FLOW_COLUMNS
from lineloom.scratch import materialize
from lineloom.sources.literals import create_single_row_df


def find_downstream(links: DataFrame, start: str) -> DataFrame:
    """Return every object downstream of ``start``, with its hop count and predecessor."""
    reachable = find_reachable(
        create_single_row_df(links.sparkSession, node=start), links
    )
    reachable_links = lookup_join(links, reachable.toDF("src", "source_hops"), ["src"])
    return (
        lookup_join(reachable_links, reachable.toDF("dst", "hops"), ["dst"])
        .filter(col("hops") == col("source_hops") + 1)
        .groupBy(col("dst").alias("object_name"), "hops")
        .agg(F.min("src").alias("via_object"))
    )


def find_upstream_roots(links: DataFrame) -> DataFrame:
    """Pair each object with all of its upstream roots. A root is an object without sources.

    The search shuffles its pairs once per hop, so it uses numeric IDs and restores names at the
    end. Links out of roots can only be the first hop, so they are excluded from later hops.
    """
    graph = NumberedGraph.of(links)
    non_roots = graph.links.select(
        col("dst").alias("src"), lit(True).alias("is_fed")
    ).distinct()
    flagged_links = materialize(lookup_join(graph.links, non_roots, ["src"], "left"))
    seeds = (
        flagged_links.filter(isnull("is_fed"))
        .select("src", "dst")
        .toDF("origin", "node")
    )
    pairs = breadth_first_search(
        seeds, flagged_links.filter("is_fed").select("src", "dst")
    )
    id_pairs = pairs.select("node", "origin", col("hops") + 1).toDF(
        "src", "dst", "hops"
    )
    return graph.named_links(id_pairs).toDF("object_name", "root_name", "hops")


def find_column_origins(column_links: DataFrame) -> DataFrame:
    """Trace each target column back to the root columns it is derived from, at any depth."""
    source, target = (
        struct(
            col(f"{side}_object").alias("object"), col(f"{side}_column").alias("column")
        )
        for side in ("source", "target")
    )
    roots = find_upstream_roots(build_links(column_links, source, target))
    return roots.select("object_name.*", "root_name.*", "hops").toDF(
        "target_object", "target_column", "origin_object", "origin_column", "hops"
    )


def find_bridged_flows(
    links: DataFrame, rules: LineageRules = DEFAULT_RULES
) -> DataFrame:
    """Return pairs of allowed objects connected by a path through denied objects only."""
    src_denied = is_denied(col("src"), rules)
    dst_denied = is_denied(col("dst"), rules)
    entry_links = links.filter(~src_denied & dst_denied).toDF("origin", "node")
    exit_links = links.filter(src_denied & ~dst_denied).toDF("node", "dst")
    denied_legs = prune_dead_ends(exit_links, links.filter(src_denied & dst_denied))
    bridges = (
        tiled_join(
            breadth_first_search(entry_links, *denied_legs), exit_links, ["node"]
        )
        .filter(col("origin") != col("dst"))
        .groupBy(col("origin").alias("src"), "dst")
        .agg((F.min("hops") + 1).alias("hidden_objects"))
    )
    direct_links = links.withColumn("also_direct", lit(True))
    flagged = bridges.join(direct_links, ["src", "dst"], "left").fillna(
        {"also_direct": False}
    )
    return flagged.toDF(*FLOW_COLUMNS, "hidden_objects", "also_direct")


def trace_incident_spread(
    history: DataFrame, corrupted_object: str, since: datetime
) -> DataFrame:
    """Return the earliest time each object received data from an already tainted object.

    A longer path can arrive earlier than a shorter one, so an object propagates the taint again
    whenever its own timestamp decreases.
    """
    runs = materialize(
        filter_flow_records(history)
        .filter(col("query_start_time") > since)
        .select(*FLOW_COLUMNS, "query_start_time")
        .toDF("src", "dst", "ran_at")
        .distinct()
    )

    def send_taint_messages(changed: DataFrame, _: DataFrame) -> DataFrame:
        later_runs = send_messages(runs, changed).filter(col("ran_at") > col("value"))
        return later_runs.select("node", col("ran_at").alias("value"))

    seed = create_single_row_df(
        history.sparkSession, node=corrupted_object, value=since
    )
    return propagate_until_stable(seed, send_taint_messages, F.min).toDF(
        "object_name", "tainted_at"
    )


def propagate_tags(catalog: DataFrame) -> DataFrame:
    """Return each key's own and inherited classifications, with hops from the nearest source."""
    seeds = (
        catalog.select(*ENTITY_KEY, explode("classifications").alias("origin"))
        .dropna()
        .withColumn("node", struct(*ENTITY_KEY))
    )
    tagged = breadth_first_search(seeds, *catalog_bipartite_links(catalog))
    return tagged.select("node.*", col("origin").alias("classification"), "hops")


def find_report_origins(
    catalog: DataFrame,
    report_type: str = "bi_report",
    origin_types: Sequence[str] = ("snowflake_stage", "sql_table"),
) -> DataFrame:
    """Pair each report with every upstream stage and source table in the catalog's lineage."""
    input_links, output_links = catalog_bipartite_links(catalog)
    reports = (
        output_links.filter(col("dst.type_name") == report_type)
        .select("dst")
        .toDF("node")
    )
    input_links, output_links = prune_dead_ends(reports, input_links, output_links)
    origins = input_links.filter(col("src.type_name").isin(*origin_types)).select(
        "src", "src"
    )
    return (
        breadth_first_search(origins.toDF("origin", "node"), input_links, output_links)
        .filter(col("node.type_name") == report_type)
        .select(
            col("node.qualified_name").alias("report_qualified_name"),
            *[col("origin")[name].alias(f"origin_{name}") for name in ENTITY_KEY],
            "hops",
        )
    )


def count_entities_by_supertype(types: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count entities under their own type and under every type that it inherits from."""
    parents = types.select("type_name", explode("super_types").alias("parent"))
    direct_counts = materialize(
        catalog.groupBy(col("type_name").alias("origin")).count()
    )
    ancestors = breadth_first_search(
        direct_counts.withColumn("node", col("origin")),
        build_links(parents, "type_name", "parent"),
    )
    type_names = (
        types.select("type_name").union(parents.select("parent")).toDF("node").dropna()
    )
    return (
        ancestors.join(direct_counts, "origin")
        .unionByName(type_names, allowMissingColumns=True)
        .groupBy(col("node").alias("type_name"))
        .agg(
            F.sum(when(col("hops") == 0, col("count"))).alias("direct_entities"),
            F.sum("count").alias("all_entities"),
        )
        .fillna(0)
    )
