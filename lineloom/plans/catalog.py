"""Plans that inspect, repair and purge the catalog."""

from pyspark.sql import DataFrame, SparkSession

from lineloom.graph import impact
from lineloom.jobs import maintenance
from lineloom.jobs.purge import CatalogPurger
from lineloom.jobs.sync import register_stage_load_type
from lineloom.operators import catalog_health, hosts
from lineloom.plans.defaults import REPORTING_HOST, create_catalog_copy
from lineloom.schemas import ENTITY_KEY
from lineloom.scratch import new_scratch_path
from lineloom.sources.tables import read_table


def catalog_search(
    spark: SparkSession, tables: str, term: str = REPORTING_HOST
) -> DataFrame:
    """Preview a purge: list entities that mention a host URL, flagging those on that host."""
    return hosts.search_entities(read_table(spark, tables, "catalog_entities"), term)


def purge_host(
    spark: SparkSession, tables: str, host_url: str = REPORTING_HOST
) -> DataFrame:
    """Delete and return the entities of one source host."""
    return _create_purge(spark, tables).host(host_url).drop("reason")


def purge_mentions(
    spark: SparkSession, tables: str, term: str = REPORTING_HOST
) -> DataFrame:
    """Delete and return all entities that match a host URL search, including false positives."""
    return _create_purge(spark, tables).mentioning(term).drop("reason")


def purge_host_cascade(
    spark: SparkSession, tables: str, host_url: str = "sql://ledger.example"
) -> DataFrame:
    """Delete and return a host's entities and the processes on other hosts that reference them."""
    return _create_purge(spark, tables).host(host_url, cascade=True).drop("name")


def purge_retired_hosts(spark: SparkSession, tables: str) -> DataFrame:
    """Delete the entities of all retired hosts and return the count per host."""
    registered_hosts = read_table(spark, tables, "source_hosts")
    return _create_purge(spark, tables).retired_hosts(registered_hosts)


def purge_search_hits(
    spark: SparkSession, tables: str, keywords: str = "https://charts.example"
) -> DataFrame:
    """Delete the entities the search service returned for a host and report each hit's outcome."""
    pages = read_table(spark, tables, "search_pages")
    return _create_purge(spark, tables).search_hits(pages, keywords)


def parse_search_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Store and return the entities parsed from raw search responses, quarantining bad records."""
    loader = maintenance.SearchPageLoader(spark, new_scratch_path(spark, "search"))
    loader.rebuild(read_table(spark, tables, "search_pages"))
    return loader.entities.read()


def apply_catalog_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the change feed into a new snapshot and return each entity's merge result."""
    changes = read_table(spark, tables, "catalog_changes")
    merged = maintenance.apply_changes(create_catalog_copy(spark, tables), changes)
    return merged.select("guid", *ENTITY_KEY, "name", "updated_at", "merge_result")


def repair_renamed_ends(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the change feed, then update and return the process endpoints affected by renames."""
    changes = read_table(spark, tables, "catalog_changes")
    return maintenance.apply_changes_and_renames(
        create_catalog_copy(spark, tables), changes
    ).ends


def dedupe_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Remove and return duplicate entities per key, repointing processes to the retained entity."""
    return maintenance.remove_duplicates(create_catalog_copy(spark, tables))


def dangling_processes(spark: SparkSession, tables: str) -> DataFrame:
    """Return process inputs and outputs that reference entities missing from the catalog."""
    return catalog_health.find_dangling_endpoints(
        read_table(spark, tables, "catalog_entities")
    )


def catalog_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Count entities by source host and type, which also reveals unregistered hosts."""
    catalog = read_table(spark, tables, "catalog_entities")
    return hosts.count_entities_by_host(
        catalog, read_table(spark, tables, "source_hosts")
    )


def lineage_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the fraction of catalogued objects with any lineage, per warehouse schema."""
    return catalog_health.compute_coverage_by_schema(
        read_table(spark, tables, "catalog_entities")
    )


def entities_by_supertype(spark: SparkSession, tables: str) -> DataFrame:
    """Register the stage-load type, then count entities under every type they inherit from."""
    catalog = create_catalog_copy(spark, tables)
    register_stage_load_type(catalog)
    return impact.count_entities_by_supertype(
        catalog.types.read(), catalog.entities.read()
    )


def stage_storage_links(spark: SparkSession, tables: str) -> DataFrame:
    """Match each stage to the catalogued storage path that contains its files."""
    stages = read_table(spark, tables, "storage_stages")
    return hosts.match_stages_to_storage(
        stages, read_table(spark, tables, "catalog_entities")
    )


def _create_purge(spark: SparkSession, tables: str) -> CatalogPurger:
    return CatalogPurger(create_catalog_copy(spark, tables), dry_run=False)
