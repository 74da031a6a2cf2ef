"""Maintain a table of run counts and first and last run times for each flow."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from lineloom.operators.flows import filter_flow_records
from lineloom.scaling.joins import Sized
from lineloom.schemas import FLOW_COLUMNS, string_fields_ddl
from lineloom.sinks.tables import KeyedTable, SnapshotTable

RUN_KEY = [*FLOW_COLUMNS, "query_id"]
SEEN_RANGE_FIELDS = (
    "first_seen timestamp, last_seen timestamp, first_delivery int, last_delivery int"
)
RUNS_SCHEMA = f"{string_fields_ddl(RUN_KEY)}, {SEEN_RANGE_FIELDS}"
STATISTICS_SCHEMA = f"{string_fields_ddl(FLOW_COLUMNS)}, {SEEN_RANGE_FIELDS}, statements bigint, ledger_version int"


class FlowStatistics:
    """Per-flow statistics, upserted incrementally from numbered deliveries of the access log.

    A statement may reappear in any later delivery, so a ledger table deduplicates statements per
    flow. Only new ledger rows are added to the counts, and the same upsert records the last
    ledger version counted. All other values are minima and maxima. Applying a delivery is
    therefore idempotent, even after an interrupted run.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.table = KeyedTable(
            spark, f"{store}/flow_statistics", STATISTICS_SCHEMA, FLOW_COLUMNS
        )
        self._ledger = SnapshotTable(spark, f"{store}/flow_statements", RUNS_SCHEMA)

    def apply(self, records: DataFrame, delivery: int) -> None:
        """Upsert the flows in one delivery without rewriting the rows of other flows."""
        runs = Sized.of(
            filter_flow_records(records)
            .groupBy(*RUN_KEY)
            .agg(
                F.min("query_start_time").alias("first_seen"),
                F.max("query_start_time").alias("last_seen"),
            )
            .withColumns(
                dict.fromkeys(["first_delivery", "last_delivery"], lit(delivery))
            )
        )
        self._remember(runs)
        stored_stats = self.table.read()
        counted_version = stored_stats.agg(F.max("ledger_version")).first()[0] or 0
        new_runs = self._ledger.appended(after=counted_version).withColumn(
            "statements", lit(1)
        )
        changes = Sized.of(_merged(runs.rows, new_runs))
        existing = stored_stats.join(changes.for_join(), FLOW_COLUMNS, "left_semi")
        version = lit(self._ledger.version())
        self.table.upsert(
            _merged(changes.rows, existing).withColumn("ledger_version", version)
        )

    def effect_of(self, delivery: int) -> DataFrame:
        """Return the statistics with each flow's ``merge_result`` for the latest delivery."""
        merge_result = (
            when(col("first_delivery") == delivery, "inserted")
            .when(col("last_delivery") == delivery, "updated")
            .otherwise("kept")
        )
        return self.table.read().select(
            *FLOW_COLUMNS,
            "first_seen",
            "last_seen",
            "statements",
            merge_result.alias("merge_result"),
        )

    def _remember(self, runs: Sized) -> None:
        """Append the runs that are not already in the ledger.

        Only the delivery's range of query IDs is read. IDs usually increase over time, so most of
        a large ledger is skipped, and for a small delivery none of it is shuffled.
        """
        min_id, max_id = runs.rows.agg(F.min("query_id"), F.max("query_id")).first()
        in_range = self._ledger.read().filter(col("query_id").between(min_id, max_id))
        existing_runs = in_range.join(runs.for_join(), RUN_KEY, "left_semi")
        self._ledger.append(runs.rows.join(existing_runs, RUN_KEY, "left_anti"))


def _merged(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge both inputs per flow, summing statements and combining time and delivery ranges."""
    combined = left.unionByName(right, allowMissingColumns=True)
    return combined.groupBy(*FLOW_COLUMNS).agg(
        *[F.min(name).alias(name) for name in ("first_seen", "first_delivery")],
        *[F.max(name).alias(name) for name in ("last_seen", "last_delivery")],
        zeroifnull(F.sum("statements")).alias("statements"),
    )
