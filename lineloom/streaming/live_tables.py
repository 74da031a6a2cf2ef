"""Aggregate tables maintained incrementally by upserting the rows each micro-batch changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, timestamp_seconds

from lineloom.functions.names import extract_database
from lineloom.functions.times import DAY, HOUR, SECOND, time_bucket
from lineloom.operators.change_feed import CHANGE_VALUE_COLUMNS, get_latest_changes
from lineloom.operators.observed import extract_lineage_records
from lineloom.rules import DEFAULT_RULES, LineageRules
from lineloom.scaling.joins import Sized, lookup_join
from lineloom.schemas import FLOW_COLUMNS, LINK_COLUMNS, string_fields_ddl
from lineloom.scratch import materialize
from lineloom.sinks.ledger import Ledger
from lineloom.sinks.tables import KeyedTable
from lineloom.streaming.job import StreamJob

READS_SCHEMA = f"""
    hour_start timestamp, source_database string, query_id string, query_start_time timestamp,
    {string_fields_ddl(FLOW_COLUMNS)}
"""


class LiveTable(StreamJob):
    """A streaming job that upserts the updated rows of an aggregation."""

    output_mode = "update"
    schema: str
    keys: list[str]

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.table = KeyedTable(spark, f"{self.location}/table", self.schema, self.keys)

    def apply(self, batch: DataFrame) -> None:
        self.table.upsert(batch)

    def read(self) -> DataFrame:
        return self.table.read()


class LiveEdges(LiveTable):
    """Observed edges with first-seen and last-seen timestamps. State is one row per edge."""

    name = "live_edges"
    schema = (
        f"{string_fields_ddl(LINK_COLUMNS)}, first_seen timestamp, last_seen timestamp"
    )
    keys = LINK_COLUMNS

    def __init__(
        self, spark: SparkSession, store: str, rules: LineageRules = DEFAULT_RULES
    ):
        super().__init__(spark, store)
        self.rules = rules

    def transform(self, history: DataFrame) -> DataFrame:
        return (
            extract_lineage_records(history, self.rules)
            .groupBy(*LINK_COLUMNS)
            .agg(
                F.min("query_start_time").alias("first_seen"),
                F.max("query_start_time").alias("last_seen"),
            )
        )


class CatalogState(LiveTable):
    """The latest change per entity. Tombstones are kept so older changes cannot undo a delete."""

    name = "catalog_state"
    schema = f"""
        guid string, change_id bigint, changed_at timestamp, is_deleted boolean,
        {string_fields_ddl(CHANGE_VALUE_COLUMNS)}
    """
    keys = ["guid"]

    def transform(self, changes: DataFrame) -> DataFrame:
        return get_latest_changes(changes)


class HourlyActivity(LiveTable):
    """Deduplicated counts of reads and downstream writes per source database and UTC hour.

    To handle arbitrarily late data, all records are kept in a day-partitioned table rather than
    in streaming state. Each micro-batch reads only the affected day partitions and recomputes
    counts only for the hours and databases it contains.
    """

    name = "hourly_activity"
    output_mode = "append"
    schema = "hour_start timestamp, source_database string, records bigint, write_records bigint"
    keys = ["hour_start", "source_database"]

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.ledger = Ledger(
            spark,
            f"{self.location}/reads",
            READS_SCHEMA,
            time_bucket("hour_start", DAY),
        )

    def transform(self, history: DataFrame) -> DataFrame:
        hour_start = timestamp_seconds(
            time_bucket("query_start_time", HOUR) * (HOUR // SECOND)
        )
        return history.filter(isnotnull("source_object_name")).select(
            hour_start.alias("hour_start"),
            extract_database(col("source_object_name")).alias("source_database"),
            "query_id",
            "query_start_time",
            *FLOW_COLUMNS,
        )

    def apply(self, batch: DataFrame) -> None:
        batch_records = materialize(batch.distinct())
        self.ledger.append(batch_records)
        affected_keys = Sized.of(batch_records.select(*self.keys).distinct())
        stored_records = self.ledger.read_beside(affected_keys.rows)
        self.table.upsert(
            lookup_join(
                stored_records, affected_keys.for_join(), self.keys, "left_semi"
            )
            .distinct()
            .groupBy(*self.keys)
            .agg(
                count("*").alias("records"),
                count("modified_object_name").alias("write_records"),
            )
        )
