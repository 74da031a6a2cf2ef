"""Find edge endpoints that are missing from the catalog, and their likely matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    lit,
    lower,
    struct,
    when,
)

from lineloom.functions import identity
from lineloom.functions.urls import url_parent, url_basename, normalize_qualified_name
from lineloom.operators.reconcile import (
    mark_known,
    get_object_keys,
    filter_warehouse_objects,
)
from lineloom.scaling.edit_distance import close_texts
from lineloom.scaling.joins import Sized, lookup_join, broadcast_or_tiled_join
from lineloom.schemas import ENTITY_KEY, SOURCE_COLUMNS, TARGET_COLUMNS
from lineloom.scratch import materialize


def find_missing_endpoints(edges: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each object missing from the catalog, with counts of the edges it blocks.

    ``sole_blocker`` counts the edges for which it is the only missing endpoint.
    """
    endpoints = [
        struct(
            *[col(f"{side}_{name}").alias(name) for name in ENTITY_KEY],
            col(f"{side}_known").alias("known"),
            col(f"{other_side}_known").alias("other_known"),
            lit(side == "source").alias("is_source"),
        )
        for side, other_side in (("source", "target"), ("target", "source"))
    ]
    return (
        mark_known(edges, filter_warehouse_objects(catalog), "source", "target")
        .select(inline(array(*endpoints)))
        .filter(~col("known"))
        .groupBy(*ENTITY_KEY)
        .agg(
            count_if("is_source").alias("as_source"),
            count_if(~col("is_source")).alias("as_target"),
            count_if("other_known").alias("sole_blocker"),
        )
    )


def find_near_matches(missing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find catalog entities that differ from a missing object only in type, folder kind or case."""
    catalog_keys = catalog.select(
        *[col(name).alias(f"catalog_{name}") for name in ["guid", *ENTITY_KEY]]
    )
    cause = (
        when(col("type_name") != col("catalog_type_name"), "type")
        .when(lower("qualified_name") == lower("catalog_qualified_name"), "case")
        .otherwise("folder")
    )
    missing_keys = missing.select(
        *ENTITY_KEY, normalize_qualified_name(col("qualified_name")).alias("loose")
    )
    candidates = catalog_keys.withColumn(
        "loose", normalize_qualified_name(col("catalog_qualified_name"))
    )
    near_matches = broadcast_or_tiled_join(
        candidates, Sized.of(missing_keys), ["loose"]
    )
    return near_matches.select(*ENTITY_KEY, *catalog_keys.columns, cause.alias("cause"))


def canonicalize_endpoints(edges: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rewrite each endpoint to use the catalog's domain and case, if the match is unambiguous.

    The access log reports every object as a table, and the catalog stores materialized views as
    views. Without this step, edges with such endpoints are never published.
    """
    canonical_names = materialize(_get_unambiguous_names(catalog))
    for endpoint, columns in (
        (identity.source_object(), SOURCE_COLUMNS),
        (identity.target_object(), TARGET_COLUMNS),
    ):
        keyed_edges = edges.withColumn(
            "loose", normalize_qualified_name(identity.qualified_name(endpoint))
        )
        canonical_columns = {
            name: coalesce(get("spelling", index), name)
            for index, name in enumerate(columns)
        }
        edges = lookup_join(
            keyed_edges, canonical_names, ["loose"], "left"
        ).withColumns(canonical_columns)
        edges = edges.drop("loose", "spelling")
    return edges


def find_rename_candidates(missing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find each missing object's closest name at edit distance 1-2 in the same type and folder."""
    name = col("qualified_name")
    missing_names, catalog_names = (
        keys.select(
            "type_name",
            url_parent(name).alias("folder"),
            url_basename(name).alias(name_column),
        )
        for keys, name_column in ((missing, "probe"), (catalog, "entry"))
    )
    return (
        close_texts(missing_names, catalog_names, ["type_name", "folder"])
        .filter(col("distance") > 0)
        .groupBy("probe", "type_name", "folder")
        .agg(F.min(struct("distance", "entry")).alias("nearest"))
        .select(
            "type_name",
            concat("folder", "probe").alias("qualified_name"),
            concat("folder", "nearest.entry").alias("candidate_qualified_name"),
            "nearest.distance",
        )
    )


def _get_unambiguous_names(catalog: DataFrame) -> DataFrame:
    """Return the database, schema, name and domain of objects with a unique normalized name."""
    obj = identity.parse_qualified_name(col("qualified_name"))
    key_round_trips = (identity.type_name(obj) == col("type_name")) & (
        identity.qualified_name(obj) == col("qualified_name")
    )
    return (
        get_object_keys(catalog)
        .groupBy(normalize_qualified_name(col("qualified_name")).alias("loose"))
        .agg(
            *[F.min(name).alias(name) for name in ENTITY_KEY],
            count("*").alias("objects"),
        )
        .filter((col("objects") == 1) & key_round_trips)
        .select(
            "loose",
            array(obj.database, obj.schema, obj.name, obj.domain).alias("spelling"),
        )
    )
