"""Reconcile edges with the catalog. Every lookup is a join on type name and qualified name."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from lineloom.functions.identity import OBJECT_TYPE_PREFIX, PROCESS_TYPES
from lineloom.operators.processes import build_processes, catalog_key
from lineloom.scaling.joins import Sized, lookup_join
from lineloom.schemas import EDGE_COLUMNS, ENTITY_KEY

PROCESS_KEY = ["process_type_name", "process_qualified_name"]


def new_processes(
    edges: DataFrame,
    catalog: DataFrame,
    run_time: datetime | None = None,
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Build the processes that are missing from the catalog but have both endpoints in it."""
    key = catalog_key("process")
    candidates = filter_both_endpoints_known(edges, catalog).withColumns(key)
    missing = lookup_join(
        candidates, get_lookup_keys(catalog).toDF(*key), list(key), "left_anti"
    )
    return build_processes(missing, run_time, first_by)


def prune_catalog(edges: DataFrame, catalog: DataFrame) -> DataFrame:
    """Prune the catalog to the edges' endpoint and process keys, if those can be broadcast.

    The semi join does not shuffle the catalog and reduces the input to subsequent lookups.
    """
    keys = [
        struct(*catalog_key(role).values()) for role in ("source", "target", "process")
    ]
    referenced_keys = Sized.of(edges.select(inline(array(*keys))).toDF(*ENTITY_KEY))
    if not referenced_keys.is_small:
        return catalog
    return catalog.select(*ENTITY_KEY).join(
        referenced_keys.for_join(), ENTITY_KEY, "left_semi"
    )


def filter_both_endpoints_known(edges: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep edges whose source and target are both in the catalog."""
    return filter_endpoint_known(
        filter_endpoint_known(edges, catalog, "source"), catalog, "target"
    )


def filter_endpoint_known(edges: DataFrame, catalog: DataFrame, side: str) -> DataFrame:
    """Keep edges whose endpoint on ``side`` (``source`` or ``target``) is in the catalog."""
    key = catalog_key(side)
    known_keys = get_lookup_keys(catalog).toDF(*key)
    return lookup_join(edges.withColumns(key), known_keys, list(key), "left_semi").drop(
        *key
    )


def filter_new_processes(processes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep processes whose key is not in the catalog."""
    missing = processes.join(get_lookup_keys(catalog), ENTITY_KEY, "left_anti")
    return missing.select(*processes.columns)


def get_lookup_keys(catalog: DataFrame) -> DataFrame:
    """Return the distinct keys of the catalog's warehouse objects and uploaded processes.

    All lookups share this table, so Spark scans and shuffles it only once per query plan.
    """
    type_name = col("type_name")
    lookup_entities = catalog.filter(
        type_name.startswith(OBJECT_TYPE_PREFIX) | type_name.isin(PROCESS_TYPES)
    )
    return lookup_entities.select(*ENTITY_KEY).distinct()


def filter_warehouse_objects(catalog: DataFrame) -> DataFrame:
    """Keep warehouse objects, the entities that can be edge endpoints."""
    return catalog.filter(col("type_name").startswith(OBJECT_TYPE_PREFIX))


def get_object_keys(catalog: DataFrame) -> DataFrame:
    """Return the distinct keys of the catalog's warehouse objects."""
    return filter_warehouse_objects(catalog).select(*ENTITY_KEY).distinct()


def mark_known(edges: DataFrame, catalog: DataFrame, *roles: str) -> DataFrame:
    """Add key columns and a ``*_known`` flag per role (``source``, ``target`` or ``process``)."""
    for role in roles:
        key, flag = catalog_key(role), f"{role}_known"
        known_keys = get_lookup_keys(catalog).toDF(*key).withColumn(flag, lit(True))
        edges = lookup_join(edges.withColumns(key), known_keys, list(key), "left")
        edges = edges.withColumn(flag, isnotnull(flag))
    return edges


def classify_edge_outcomes(edges: DataFrame, catalog: DataFrame) -> DataFrame:
    """Label each edge with the first reason a sync would skip it, or ``new`` if there is none."""
    outcome = (
        when(~col("source_known"), "missing_source")
        .when(~col("target_known"), "missing_target")
        .when(col("process_known"), "already_exists")
        .otherwise("new")
    )
    flagged_edges = mark_known(edges, catalog, "source", "target", "process")
    return flagged_edges.select(*EDGE_COLUMNS, *PROCESS_KEY, outcome.alias("outcome"))


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count edges and distinct processes by source domain, target domain and outcome."""
    return outcomes.groupBy(
        "referenced_object_domain", "referencing_object_domain", "outcome"
    ).agg(count("*").alias("edges"), count_distinct(*PROCESS_KEY).alias("processes"))


def look_up_entities(edges: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the catalog matches for each object and process referenced by the edges."""
    kind_by_role = {"source": "object", "target": "object", "process": "process"}
    entities = [
        struct(*catalog_key(role).values(), lit(kind))
        for role, kind in kind_by_role.items()
    ]
    referenced_keys = (
        edges.select(inline(array(*entities)))
        .toDF(*ENTITY_KEY, "entity_kind")
        .distinct()
    )
    match_counts = catalog.groupBy(*ENTITY_KEY).agg(
        count("*").alias("match_count"), F.min("guid").alias("guid")
    )
    return referenced_keys.join(match_counts, ENTITY_KEY, "left").select(
        *ENTITY_KEY,
        "entity_kind",
        isnotnull("match_count").alias("in_catalog"),
        zeroifnull("match_count").alias("match_count"),
        "guid",
    )
