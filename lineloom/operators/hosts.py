"""Search, match and count catalog entities by source host."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    struct,
    when,
)

from lineloom.errors import require_settings
from lineloom.functions.text import ascii_lower
from lineloom.functions.urls import (
    is_under_url,
    host_url,
    contains_ignore_case,
    strip_trailing_slashes,
)
from lineloom.scaling.joins import prefix_join
from lineloom.schemas import ENTITY_KEY


def search_entities(catalog: DataFrame, term: str) -> DataFrame:
    """Find entities whose qualified name contains a host URL, and classify each match.

    ``match_kind`` is ``host`` for the host's own entities, ``lookalike`` for other prefix matches,
    and ``embedded`` for matches later in the name.
    """
    require_settings(term=term)
    name = col("qualified_name")
    match_kind = (
        when(is_under_url(name, term), "host")
        .when(ascii_lower(name).startswith(ascii_lower(lit(term))), "lookalike")
        .otherwise("embedded")
    )
    return catalog.filter(contains_ignore_case(name, term)).select(
        "guid", *ENTITY_KEY, match_kind.alias("match_kind")
    )


def match_entities_to_hosts(catalog: DataFrame, hosts: DataFrame) -> DataFrame:
    """Join entities to ``hosts`` by URL prefix, returning one row per entity and ``host_url``."""
    entities = catalog.select("guid", *ENTITY_KEY, "name")
    return prefix_join(
        entities, col("qualified_name"), hosts.select("host_url"), "host_url"
    )


def count_entities_by_host(catalog: DataFrame, hosts: DataFrame) -> DataFrame:
    """Count entities by host and type. ``source_kind`` is null for unregistered hosts."""
    counts = catalog.groupBy(
        host_url(col("qualified_name")).alias("host_url"), "type_name"
    ).agg(
        count("*").alias("entities"),
        count_distinct("qualified_name").alias("distinct_names"),
        F.max("updated_at").alias("last_updated"),
    )
    return counts.join(hosts, "host_url", "left").select(
        "host_url",
        "type_name",
        "source_kind",
        "entities",
        "distinct_names",
        "last_updated",
    )


def match_stages_to_storage(stages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each active external stage to a catalog storage path by longest URL prefix."""
    external_stages = stages.filter(isnotnull("stage_url") & isnull("deleted"))
    external_stages = external_stages.select("stage_id", "stage_url")
    paths = (
        catalog.filter(col("type_name") == "storage_path")
        .groupBy(strip_trailing_slashes(col("qualified_name")).alias("path"))
        .agg(F.min(struct("guid", "qualified_name")).alias("entity"))
    )
    longest_matches = (
        prefix_join(
            external_stages, strip_trailing_slashes(col("stage_url")), paths, "path"
        )
        .groupBy("stage_id")
        .agg(max_by("entity", length("path")).alias("entity"))
    )
    return external_stages.join(longest_matches, "stage_id", "left").select(
        "stage_id",
        "stage_url",
        col("entity.guid").alias("path_guid"),
        col("entity.qualified_name").alias("path_qualified_name"),
    )
