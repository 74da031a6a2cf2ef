"""Propagate object renames from the change feed to process endpoints to keep lineage connected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    get,
    isnotnull,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    when,
)

from lineloom.functions.identity import PROCESS_QUALIFIED_NAME
from lineloom.functions.text import format_template
from lineloom.operators.catalog_health import (
    ENDPOINT_POSITION_COLUMNS,
    explode_process_endpoints,
)
from lineloom.scaling.joins import Sized, lookup_join
from lineloom.schemas import ENTITY_KEY

ENDPOINT_ARRAY_COLUMNS = ["inputs", "outputs"]


def find_renamed_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """Map each ``old_key`` that is no longer in use to its ``new_key``.

    A key is included only if all its remaining entities share one new key with no null fields.
    """
    key = struct(*ENTITY_KEY)
    old_keys = before.dropna(subset=ENTITY_KEY).select("guid", key.alias("old_key"))
    current_keys = after.select(key.alias("old_key")).distinct()
    is_complete = isnotnull("new_key.type_name") & isnotnull("new_key.qualified_name")
    return (
        old_keys.join(after.select("guid", key.alias("key")), "guid")
        .groupBy("old_key")
        .agg(F.min("key").alias("new_key"), F.max("key").alias("last"))
        .filter(
            is_complete
            & (col("new_key") == col("last"))
            & (col("last") != col("old_key"))
        )
        .join(current_keys, "old_key", "left_anti")
        .drop("last")
    )


def find_renamed_endpoints(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the position, ``old_key`` and ``new_key`` of each renamed process input and output."""
    key = struct("end.type_name", "end.qualified_name").alias("old_key")
    renamed_keys = Sized.of(find_renamed_keys(before, after))
    return lookup_join(
        explode_process_endpoints(after).select(*ENDPOINT_POSITION_COLUMNS, key),
        renamed_keys.for_join(),
        ["old_key"],
    )


def apply_renames(catalog: DataFrame, renamed_endpoints: DataFrame) -> DataFrame:
    """Update renamed endpoint keys and regenerate the process qualified names derived from them.

    Each process gets a map of only its own renames, bounded by the size of its endpoint arrays.
    """
    rename_maps = renamed_endpoints.groupBy(col("process_guid").alias("guid")).agg(
        map_from_entries(collect_set(struct("old_key", "new_key"))).alias("moves")
    )

    def update_endpoint_key(endpoint: Column) -> Column:
        old_key = struct(*[endpoint[name].alias(name) for name in ENTITY_KEY])
        new_key = try_element_at("moves", old_key)
        for name in ENTITY_KEY:
            endpoint = endpoint.withField(name, coalesce(new_key[name], endpoint[name]))
        return endpoint

    source, target = (get(side, 0)["qualified_name"] for side in ENDPOINT_ARRAY_COLUMNS)
    derived_name = format_template(PROCESS_QUALIFIED_NAME, source=source, target=target)
    is_one_to_one = (array_size("inputs") == 1) & (array_size("outputs") == 1)
    updated_name = when(col("named_by_ends"), derived_name).otherwise(
        col("qualified_name")
    )
    return (
        catalog.join(rename_maps, "guid", "left")
        .withColumn(
            "named_by_ends", is_one_to_one & (col("qualified_name") == derived_name)
        )
        .withColumns(
            {
                side: transform(side, update_endpoint_key)
                for side in ENDPOINT_ARRAY_COLUMNS
            }
        )
        .withColumn("qualified_name", updated_name)
        .drop("moves", "named_by_ends")
    )
