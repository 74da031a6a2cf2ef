"""Data quality checks and repairs that depend only on the catalog."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    map_from_entries,
    posexplode,
    regexp_extract,
    some,
    struct,
    transform,
    try_element_at,
)

from lineloom.functions.identity import SCHEMA_URL
from lineloom.functions.times import descending_time_key
from lineloom.scaling.joins import lookup_join
from lineloom.schemas import ENTITY_KEY

SCHEMA_URL_PATTERN = "^" + re.sub(r"\{\w+\}", "([^/]+)", SCHEMA_URL)
ENDPOINT_POSITION_COLUMNS = ["process_guid", "side", "list_position"]


def explode_process_endpoints(catalog: DataFrame, *extra_columns: Column) -> DataFrame:
    """Explode each entity's inputs and outputs into one row per endpoint, in column ``end``."""
    sides = array(
        *[
            struct(lit(side).alias("side"), col(f"{side}s").alias("ends"))
            for side in ("input", "output")
        ]
    )
    return (
        catalog.select(col("guid").alias("process_guid"), *extra_columns, inline(sides))
        .select("*", posexplode("ends").alias("list_position", "end"))
        .withColumn("list_position", col("list_position") + 1)
        .drop("ends")
    )


def find_dangling_endpoints(catalog: DataFrame) -> DataFrame:
    """Return inputs and outputs whose key does not match any entity."""
    endpoints = (
        explode_process_endpoints(catalog)
        .select("*", "end.type_name", "end.qualified_name")
        .drop("end")
    )
    entity_keys = catalog.select(*ENTITY_KEY).dropna().distinct()
    return lookup_join(endpoints, entity_keys, ENTITY_KEY, "left_anti")


def compute_coverage_by_schema(catalog: DataFrame) -> DataFrame:
    """Count catalog objects with upstream or downstream lineage in each warehouse schema.

    Objects and their references are merged in a single aggregation, so a hot key shuffles only one
    row per task.
    """
    references = explode_process_endpoints(catalog).select(
        "end.type_name", "end.qualified_name", "side"
    )
    entities = catalog.select(*ENTITY_KEY, lit("entity").alias("side"))
    schema_keys = [
        regexp_extract("qualified_name", SCHEMA_URL_PATTERN, group).alias(name)
        for group, name in enumerate(
            ["host_name", "database_name", "schema_name"], start=1
        )
    ]
    return (
        entities.unionByName(references)
        .groupBy(*ENTITY_KEY)
        .agg(
            *[
                some(col("side") == side).alias(side)
                for side in ("entity", "input", "output")
            ]
        )
        .filter(col("entity") & col("qualified_name").rlike(SCHEMA_URL_PATTERN))
        .groupBy(*schema_keys)
        .agg(
            count("*").alias("object_count"),
            count_if("output").alias("with_upstream"),
            count_if("input").alias("with_downstream"),
            (count_if(col("input") | col("output")) / count("*")).alias("coverage"),
        )
    )


def find_duplicate_entities(catalog: DataFrame) -> DataFrame:
    """Return duplicate entities, with the most recently updated entity per key as ``kept_guid``."""
    canonical_guid = F.min(struct(descending_time_key("updated_at"), "guid"))["guid"]
    canonical_entities = (
        catalog.groupBy(*ENTITY_KEY)
        .agg(canonical_guid.alias("kept_guid"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    duplicates = lookup_join(
        catalog.select("guid", *ENTITY_KEY, "name"), canonical_entities, ENTITY_KEY
    )
    return duplicates.filter(col("guid") != col("kept_guid"))


def remap_endpoint_guids(catalog: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remap inputs and outputs that reference a duplicate entity to the canonical guid.

    Each process gets its own replacement map, bounded in size by its number of inputs and outputs.
    """
    references = (
        explode_process_endpoints(catalog).select("process_guid", "end.guid").dropna()
    )
    replacements = (
        lookup_join(references, duplicates.select("guid", "kept_guid"), ["guid"])
        .groupBy("process_guid")
        .agg(map_from_entries(collect_set(struct("guid", "kept_guid"))).alias("moved"))
        .withColumnRenamed("process_guid", "guid")
    )

    def remap_endpoint(endpoint: Column) -> Column:
        canonical_guid = try_element_at("moved", endpoint["guid"])
        return endpoint.withField("guid", coalesce(canonical_guid, endpoint["guid"]))

    return (
        catalog.join(replacements, "guid", "left")
        .withColumns(
            {side: transform(side, remap_endpoint) for side in ("inputs", "outputs")}
        )
        .drop("moved")
    )
