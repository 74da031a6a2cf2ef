"""Publish a warehouse's lineage to the catalog."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from lineloom.errors import SettingsError, require_settings
from lineloom.functions import identity
from lineloom.operators.endpoints import canonicalize_endpoints
from lineloom.operators.processes import build_processes
from lineloom.operators.reconcile import (
    filter_both_endpoints_known,
    prune_catalog,
    new_processes,
)
from lineloom.operators.validation import validated
from lineloom.operators.view import (
    attach_host,
    filter_by_object_name,
    build_lineage_edges,
)
from lineloom.rules import DEFAULT_RULES, LineageRules
from lineloom.scaling.joins import lookup_join
from lineloom.schemas import ENTITY_KEY
from lineloom.scratch import materialize, materialize_measured
from lineloom.sinks.batches import Sender, deliver_processes
from lineloom.sinks.catalog import CatalogReplica
from lineloom.sinks.commits import WriteResult
from lineloom.sources.database import DatabaseView, extract_edges
from lineloom.sources.literals import create_single_row_df
from lineloom.sources.tables import read_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncSettings:
    """Configuration for a lineage sync.

    Attributes:
        host: the warehouse's host, as it appears in the catalog's qualified names.
        tables: the directory of input tables.
        store: the directory that stores the catalog replica.
        focus: a pattern for one unqualified object name; only edges to or from it are synced.
        database_view: read the edges from this view instead of deriving them from the tables.
        rules: what counts as lineage when the edges are derived.
        respell: also accept an endpoint with a unique catalog match that differs in type or case.
    """

    host: str
    tables: str
    store: str
    focus: str | None = None
    database_view: DatabaseView | None = None
    rules: LineageRules = DEFAULT_RULES
    respell: bool = False

    def __post_init__(self) -> None:
        require_settings(host=self.host, tables=self.tables, store=self.store)


def run_sync(
    spark: SparkSession, settings: SyncSettings, destination: str | Sender | None = None
) -> WriteResult:
    """Insert the processes missing from the catalog, and return them as stored.

    The job is insert-only. Any invalid edge fails it before anything is published.
    """
    return sync_into(
        CatalogReplica(spark, settings.tables, settings.store), settings, destination
    )


def sync_into(
    catalog: CatalogReplica,
    settings: SyncSettings,
    destination: str | Sender | None = None,
) -> WriteResult:
    """Run the same sync as ``run_sync`` against an already open catalog replica."""
    register_stage_load_type(catalog)
    entities = catalog.current().rows
    edges = _load_edges(catalog.spark, settings, entities)
    if settings.focus is not None:
        entities = prune_catalog(edges, entities)
    return publish(catalog, new_processes(edges, entities), destination)


def run_mirror(
    spark: SparkSession,
    settings: SyncSettings,
    destination: str | Sender | None = None,
    delete: Sender | None = None,
) -> DataFrame:
    """Insert missing processes and delete this host's stale ones, in one new snapshot.

    Inserts are first sent to ``destination`` and deleted GUIDs to ``delete``, if given.
    Returns the ``merge_action`` and the number of ``existing_entities`` for each process key.
    """
    if settings.focus is not None:
        raise SettingsError(
            "a mirror needs all edges; with a focus it would delete the others"
        )
    catalog = CatalogReplica(spark, settings.tables, settings.store)
    entities, version = catalog.current()
    desired = build_processes(
        filter_both_endpoints_known(_load_edges(spark, settings, entities), entities)
    )
    managed = entities.filter(
        col("type_name").isin(identity.PROCESS_TYPES)
        & col("qualified_name").startswith(
            identity.uploaded_process_prefix(settings.host)
        )
    )
    action = col("merge_action")
    merge_plan, counts = materialize_measured(
        _plan_merge_actions(desired, managed),
        inserts=count_if(action == "insert"),
        deletes=count_if(action == "delete"),
    )
    if counts["inserts"] or counts["deletes"]:
        inserts = merge_plan.filter(action == "insert").select(*desired.columns)
        stale_keys = merge_plan.filter(action == "delete").select(*ENTITY_KEY)
        stale = lookup_join(managed, stale_keys, ENTITY_KEY, "left_semi")
        catalog.record_deletions(stale.withColumn("reason", lit("unsupported")), delete)
        if destination is not None:
            deliver_processes(inserts, destination)
        remaining = lookup_join(entities, stale_keys, ENTITY_KEY, "left_anti")
        catalog.entities.replace(
            remaining.unionByName(inserts, allowMissingColumns=True), version
        )
    logger.info(
        "mirror inserted %(inserts)d and deleted %(deletes)d process keys", counts
    )
    return merge_plan.select(*ENTITY_KEY, "merge_action", "existing_entities").fillna(0)


def derive_edges(
    spark: SparkSession, tables: str, rules: LineageRules = DEFAULT_RULES
) -> DataFrame:
    """Build lineage edges from the dependency, stage and access log tables under ``tables``."""
    table_names = ["object_dependencies", "storage_stages", "access_history"]
    return build_lineage_edges(
        *[read_table(spark, tables, name) for name in table_names], rules
    )


def register_stage_load_type(catalog: CatalogReplica) -> None:
    """Upsert the definition of the process type that links a stage to a table."""
    definition = create_single_row_df(
        catalog.spark,
        type_name=identity.STAGE_LOAD_PROCESS,
        super_types=identity.STAGE_LOAD_SUPERTYPES,
    )
    types, version = catalog.types.snapshot()
    other_types = types.filter(col("type_name") != identity.STAGE_LOAD_PROCESS)
    catalog.types.replace(other_types.unionByName(definition), version)


def publish(
    catalog: CatalogReplica,
    processes: DataFrame,
    destination: str | Sender | None = None,
) -> WriteResult:
    """Deliver processes to ``destination``, if given, then append them to the catalog replica.

    This order keeps a failed delivery out of the replica, so the next run retries it.
    """
    if destination is not None:
        processes = materialize(processes)
        deliver_processes(processes, destination)
    published = catalog.entities.append(processes)
    logger.info("published %d new processes", published.count)
    return published


def _load_edges(
    spark: SparkSession, settings: SyncSettings, entities: DataFrame
) -> DataFrame:
    """Load validated edges from the configured source, with their host attached."""
    if settings.database_view:
        edges = extract_edges(
            spark, settings.database_view, settings.host, settings.focus
        )
    else:
        derived = filter_by_object_name(
            derive_edges(spark, settings.tables, settings.rules), settings.focus
        )
        edges = validated(attach_host(derived, settings.host))
    return canonicalize_endpoints(edges, entities) if settings.respell else edges


def _plan_merge_actions(desired: DataFrame, managed: DataFrame) -> DataFrame:
    """Return the ``merge_action`` for each key in either input, with its desired process if any."""
    existing_counts = managed.groupBy(*ENTITY_KEY).agg(
        count("*").alias("existing_entities")
    )
    action = (
        when(isnull("existing_entities"), "insert")
        .when(isnull("guid"), "delete")
        .otherwise("keep")
    )
    return desired.join(existing_counts, ENTITY_KEY, "full").withColumn(
        "merge_action", action
    )
