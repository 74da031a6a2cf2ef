"""Delete entities from the catalog.

Every purge first records its deletions, then optionally sends them to the live catalog, and only
then writes the remaining entities as a new snapshot. An interrupted purge is thus safe to rerun.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, exists, isnotnull, lit, when

from lineloom.errors import require_settings
from lineloom.functions.urls import is_under_url, contains_ignore_case
from lineloom.operators.hosts import match_entities_to_hosts
from lineloom.schemas import ENTITY_KEY
from lineloom.scratch import materialize, materialize_and_count
from lineloom.sinks.batches import Sender
from lineloom.sinks.catalog import DELETION_COLUMNS, CatalogReplica
from lineloom.sinks.tables import Snapshot
from lineloom.sources.search_pages import select_hits, parse_page_items

logger = logging.getLogger(__name__)


class CatalogPurger:
    """Deletes entities from a catalog replica.

    Args:
        catalog: the replica to delete from.
        dry_run: only report what would be deleted. Nothing is deleted unless this is false.
        delete: called on executors with each deleted GUID, to delete it in the live catalog.
    """

    def __init__(
        self,
        catalog: CatalogReplica,
        dry_run: bool = True,
        delete: Sender | None = None,
    ):
        self.catalog = catalog
        self.dry_run = dry_run
        self.delete = delete

    def host(self, host_url: str, cascade: bool = False) -> DataFrame:
        """Delete and return a host's entities, excluding hosts whose URL only partially matches.

        With ``cascade``, also delete processes on other hosts that read from or write to it.
        """
        require_settings(host_url=host_url)

        def references_host(column: str) -> Column:
            return exists(
                column,
                lambda endpoint: is_under_url(endpoint["qualified_name"], host_url),
            )

        reason = when(is_under_url(col("qualified_name"), host_url), "host")
        if cascade:
            reason = reason.when(
                references_host("inputs") | references_host("outputs"), "reference"
            )
        return self._purge_where(reason, host_url)

    def mentioning(self, term: str) -> DataFrame:
        """Delete and return all entities whose qualified name contains ``term``, ignoring case."""
        require_settings(term=term)
        return self._purge_where(
            when(contains_ignore_case(col("qualified_name"), term), "mention"), term
        )

    def retired_hosts(self, hosts: DataFrame) -> DataFrame:
        """Delete the entities of all retired hosts, and return deletion counts per host."""
        retired = hosts.filter(isnotnull("retired_at")).select("host_url")
        snapshot = self.catalog.current(self.dry_run)
        host_entities = materialize(match_entities_to_hosts(snapshot.rows, retired))
        self._purge_listed(
            snapshot, host_entities.drop("host_url").distinct(), "retired_host"
        )
        counts = host_entities.groupBy("host_url").agg(
            F.count("*").alias("deleted_entities"),
            count_distinct("type_name").alias("deleted_types"),
        )
        report = materialize(retired.join(counts, "host_url", "left").fillna(0))
        for unmatched_host in report.filter(
            col("deleted_entities") == 0
        ).toLocalIterator():
            logger.warning("no entity matches %s", unmatched_host.host_url)
        return report

    def search_hits(self, pages: DataFrame, keywords: str) -> DataFrame:
        """Delete the entities in the search results for ``keywords``; return each hit's outcome."""
        require_settings(keywords=keywords)
        hits = (
            select_hits(parse_page_items(pages.filter(col("keywords") == keywords)))
            .groupBy("guid")
            .agg(count_distinct("page_id").alias("page_count"))
        )
        snapshot = self.catalog.current(self.dry_run)
        existing = snapshot.rows.select(
            "guid", *ENTITY_KEY, "name", lit("deleted").alias("outcome")
        )
        report, count = materialize_and_count(
            hits.join(existing, "guid", "left").fillna({"outcome": "not_found"})
        )
        if count == 0:
            logger.warning("the search for %s has no hits", keywords)
        self._purge_listed(
            snapshot, report.filter(col("outcome") == "deleted"), "search_hit"
        )
        return report.select("guid", "outcome", *ENTITY_KEY, "page_count")

    def _purge_where(self, reason: Column, search_term: str) -> DataFrame:
        """Delete the entities for which ``reason`` is not null. This needs no shuffle."""
        entities, version = self.catalog.current(self.dry_run)
        to_delete = entities.withColumn("reason", reason).filter(isnotnull("reason"))
        deleted, count = self._apply(
            to_delete, entities.filter(reason.isNull()), version
        )
        if count == 0:
            logger.warning("no entity matches %s", search_term)
        return deleted

    def _purge_listed(
        self, snapshot: Snapshot, to_delete: DataFrame, reason: str
    ) -> None:
        remaining = snapshot.rows.join(to_delete.select("guid"), "guid", "left_anti")
        self._apply(
            to_delete.withColumn("reason", lit(reason)), remaining, snapshot.version
        )

    def _apply(
        self, to_delete: DataFrame, remaining: DataFrame, read_version: int
    ) -> tuple[DataFrame, int]:
        deleted, count = materialize_and_count(to_delete.select(*DELETION_COLUMNS))
        if count and not self.dry_run:
            self.catalog.record_deletions(deleted, self.delete)
            self.catalog.entities.replace(remaining, read_version)
        logger.info(
            "%s %d entities", "would delete" if self.dry_run else "deleted", count
        )
        return deleted, count
