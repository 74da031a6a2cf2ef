"""Streaming jobs that convert access records into catalog processes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    every,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from lineloom.errors import require_settings
from lineloom.jobs.sync import publish
from lineloom.operators.flows import filter_flow_records
from lineloom.operators.observed import build_raw_observed_edges
from lineloom.operators.reconcile import (
    PROCESS_KEY,
    mark_known,
    prune_catalog,
    new_processes,
)
from lineloom.operators.view import attach_host
from lineloom.rules import DEFAULT_RULES, LineageRules
from lineloom.scaling.joins import Sized, lookup_join
from lineloom.schemas import ENTITY_KEY, FLOW_COLUMNS, string_fields_ddl
from lineloom.scratch import materialize
from lineloom.sinks.batches import Sender
from lineloom.sinks.catalog import CatalogReplica
from lineloom.sinks.ledger import Ledger
from lineloom.sinks.tables import KeyedTable
from lineloom.streaming.job import StreamJob

# A pending process has one row per missing endpoint, and each row lists them all in ``awaited``.
PENDING_SCHEMA = f"""
    {string_fields_ddl([*PROCESS_KEY, *ENTITY_KEY])}, awaited array<struct<{string_fields_ddl(ENTITY_KEY)}>>
"""
KEY_BUCKETS = 64


class ContinuousSync(StreamJob):
    """Publishes each process once, as soon as it appears in an access record.

    The catalog replica is the only state. Each micro-batch is reconciled against it, including
    rows appended by earlier batches, so replayed batches and recurring flows add no duplicates.
    """

    name = "continuous_sync"

    def __init__(
        self,
        catalog: CatalogReplica,
        host: str,
        rules: LineageRules = DEFAULT_RULES,
        destination: str | Sender | None = None,
    ):
        super().__init__(catalog.spark, catalog.store)
        require_settings(host=host)
        self.catalog = catalog
        self.host = host
        self.rules = rules
        self.destination = destination

    def transform(self, history: DataFrame) -> DataFrame:
        return filter_flow_records(history).select(*FLOW_COLUMNS)

    def apply(self, batch: DataFrame) -> None:
        edges = materialize(
            attach_host(build_raw_observed_edges(batch, self.rules), self.host)
        )
        processes = new_processes(
            edges, prune_catalog(edges, self.catalog.current().rows)
        )
        publish(
            self.catalog, processes.withColumn("job", lit(self.name)), self.destination
        )

    def read(self) -> DataFrame:
        """Return the processes published by this job that are still in the replica."""
        entities = self.catalog.entities
        published = entities.appended("job string").filter(col("job") == self.name)
        return lookup_join(
            entities.read(), published.select(*ENTITY_KEY), ENTITY_KEY, "left_semi"
        )


class PendingEdges(StreamJob):
    """Defers processes until the change feed has a CREATE event for each missing endpoint.

    Two append-only tables retain pending processes and CREATE event times indefinitely, both
    hash-partitioned by endpoint key. Each micro-batch re-evaluates only the processes that it adds
    or that depend on one of its CREATE events, and reads only the buckets of their endpoints.
    Pending rows are kept after release, as a late event can move ``ready_at`` to an earlier time.

    Set ``key_buckets`` well above the number of keys per micro-batch, and do not change it for an
    existing store.
    """

    name = "pending_edges"

    def __init__(
        self,
        catalog: CatalogReplica,
        host: str,
        rules: LineageRules = DEFAULT_RULES,
        key_buckets: int = KEY_BUCKETS,
    ):
        super().__init__(catalog.spark, catalog.store)
        require_settings(host=host)
        self.catalog = catalog
        self.host = host
        self.rules = rules
        key_ddl = string_fields_ddl(ENTITY_KEY)
        bucket = pmod(xxhash64(*ENTITY_KEY), key_buckets)
        self.waits = Ledger(
            self.spark, f"{self.location}/waits", PENDING_SCHEMA, bucket
        )
        self.announcements = Ledger(
            self.spark,
            f"{self.location}/announcements",
            f"{key_ddl}, announced_at timestamp",
            bucket,
        )
        self.released = KeyedTable(
            self.spark,
            f"{self.location}/released",
            f"{key_ddl}, ready_at timestamp",
            ENTITY_KEY,
        )

    def transform(self, history: DataFrame, changes: DataFrame) -> DataFrame:
        flows = filter_flow_records(history).select(*FLOW_COLUMNS)
        created = changes.filter(col("change_type") == "CREATE").select(
            *ENTITY_KEY, "changed_at"
        )
        return flows.unionByName(created.dropna(), allowMissingColumns=True)

    def apply(self, batch: DataFrame) -> None:
        batch_records = materialize(
            batch.groupBy(*FLOW_COLUMNS, *ENTITY_KEY).agg(
                F.min("changed_at").alias("announced_at")
            )
        )
        create_events = batch_records.select(*ENTITY_KEY, "announced_at").dropna()
        pending = materialize(
            self._waits_of(batch_records.filter(isnull("announced_at")))
        )
        self.announcements.append(create_events)
        self.waits.append(pending)
        affected = _lookup_by_keys(self.waits, create_events).unionByName(pending)
        endpoints = materialize(
            affected.select(*PROCESS_KEY, inline("awaited")).distinct()
        )
        self.released.upsert(self._ready(endpoints))

    def read(self) -> DataFrame:
        return self.released.read()

    def _waits_of(self, flows: DataFrame) -> DataFrame:
        """Return one row per missing endpoint of each process that is not in the catalog."""
        edges = materialize(
            attach_host(build_raw_observed_edges(flows, self.rules), self.host)
        )
        known_entities = prune_catalog(edges, self.catalog.current().rows)

        def get_key_if_missing(endpoint: str) -> Column:
            key = struct(
                *[col(f"{endpoint}_{name}").alias(name) for name in ENTITY_KEY]
            )
            return when(~col(f"{endpoint}_known"), key)

        missing_keys = array_compact(
            array(get_key_if_missing("source"), get_key_if_missing("target"))
        )
        return (
            mark_known(edges, known_entities, "source", "target", "process")
            .filter(~col("process_known"))
            .select(*PROCESS_KEY, missing_keys.alias("awaited"))
            .select(*PROCESS_KEY, inline("awaited"), "awaited")
        )

    def _ready(self, endpoints: DataFrame) -> DataFrame:
        """Return processes whose missing endpoints were all created, and the last creation time."""
        create_events = _lookup_by_keys(self.announcements, endpoints)
        first_created = create_events.groupBy(*ENTITY_KEY).agg(
            F.min("announced_at").alias("at")
        )
        return (
            lookup_join(endpoints, first_created, ENTITY_KEY, "left")
            .groupBy(*PROCESS_KEY)
            .agg(when(every(isnotnull("at")), F.max("at")))
            .toDF(*ENTITY_KEY, "ready_at")
            .filter(isnotnull("ready_at"))
        )


def _lookup_by_keys(table: Ledger, rows: DataFrame) -> DataFrame:
    """Return the records in ``table`` whose entity key appears in ``rows``."""
    keys = Sized.of(rows.select(*ENTITY_KEY).distinct())
    return lookup_join(
        table.read_beside(keys.rows), keys.for_join(), ENTITY_KEY, "left_semi"
    )
