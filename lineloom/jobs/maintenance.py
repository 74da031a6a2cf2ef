"""Maintenance jobs that keep the catalog replica accurate for lookups."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lineloom.operators.catalog_health import (
    ENDPOINT_POSITION_COLUMNS,
    explode_process_endpoints,
    remap_endpoint_guids,
    find_duplicate_entities,
)
from lineloom.operators.change_feed import merge_changes
from lineloom.operators.placeholders import adopt_guids, get_guid_states
from lineloom.operators.renames import apply_renames, find_renamed_endpoints
from lineloom.scratch import materialize, materialize_and_count, materialize_as_parquet
from lineloom.sinks.catalog import CatalogReplica
from lineloom.sinks.tables import SnapshotTable
from lineloom.sources.search_pages import (
    get_latest_hits,
    parse_page_items,
    select_rejects,
)

logger = logging.getLogger(__name__)

SEARCH_ENTITIES_SCHEMA = """
    guid string, type_name string, qualified_name string, name string,
    last_seen timestamp, sightings bigint
"""
SEARCH_REJECTS_SCHEMA = "page_id bigint, position int, problem string, raw string"


def apply_changes(catalog: CatalogReplica, changes: DataFrame) -> DataFrame:
    """Merge a change feed into a new snapshot, and return it with each row's ``merge_result``."""
    entities, version = catalog.current()
    merged = catalog.entities.replace(merge_changes(entities, changes), version)
    logger.info("the merged catalog has %d entities", merged.count)
    return merged.rows


def resolve_placeholder_guids(catalog: CatalogReplica, changes: DataFrame) -> DataFrame:
    """Replace placeholder process GUIDs with those from the change feed, in a new snapshot.

    Returns the GUID state of every process. Run this before ``apply_changes`` so the feed does
    not insert a duplicate entity, without inputs or outputs, for each placeholder.
    """
    entities, version = catalog.current()
    return get_guid_states(
        catalog.entities.replace(adopt_guids(entities, changes), version).rows
    )


class RepairResult(NamedTuple):
    """The stored ``entities`` with their ``merge_result``, and the updated endpoints (``ends``)."""

    entities: DataFrame
    ends: DataFrame


def apply_changes_and_renames(
    catalog: CatalogReplica, changes: DataFrame
) -> RepairResult:
    """Merge a change feed and propagate its renames to process endpoints, in one snapshot."""
    entities, version = catalog.current()
    merged = materialize_as_parquet(merge_changes(entities, changes))
    renames = materialize(find_renamed_endpoints(entities, merged))
    stored = catalog.entities.replace(apply_renames(merged, renames), version).rows
    affected_processes = stored.join(
        renames.select(col("process_guid").alias("guid")), "guid", "left_semi"
    )
    old_endpoints = renames.select(
        *ENDPOINT_POSITION_COLUMNS,
        col("old_key.qualified_name").alias("old_qualified_name"),
    )
    new_endpoints = explode_process_endpoints(
        affected_processes, col("qualified_name").alias("process_qualified_name")
    )
    endpoint_changes = old_endpoints.join(
        new_endpoints, ENDPOINT_POSITION_COLUMNS
    ).select(
        *old_endpoints.columns,
        "end.type_name",
        "end.qualified_name",
        "process_qualified_name",
    )
    return RepairResult(stored, endpoint_changes)


def remove_duplicates(catalog: CatalogReplica) -> DataFrame:
    """Deduplicate entities by key, and return each removed entity with the one retained."""
    entities, version = catalog.current()
    duplicates, count = materialize_and_count(find_duplicate_entities(entities))
    if count:
        catalog.record_deletions(duplicates.withColumn("reason", lit("duplicate")))
        deduplicated = remap_endpoint_guids(entities, duplicates).join(
            duplicates.select("guid"), "guid", "left_anti"
        )
        catalog.entities.replace(deduplicated, version)
    logger.info("removed %d duplicate entities", count)
    return duplicates.drop("name")


class SearchPageLoader:
    """Loads raw search responses into an entity table and a quarantine table."""

    def __init__(self, spark: SparkSession, store: str):
        self.entities = SnapshotTable(
            spark, f"{store}/searched_entities", SEARCH_ENTITIES_SCHEMA
        )
        self.quarantine = SnapshotTable(
            spark, f"{store}/search_quarantine", SEARCH_REJECTS_SCHEMA
        )

    def rebuild(self, pages: DataFrame) -> None:
        """Overwrite both tables from ``pages``, parsing each page once."""
        items = materialize(parse_page_items(pages))
        quarantined = self.quarantine.overwrite(select_rejects(items))
        loaded = self.entities.overwrite(get_latest_hits(items))
        logger.info(
            "found %d entities and quarantined %d items",
            loaded.count,
            quarantined.count,
        )
