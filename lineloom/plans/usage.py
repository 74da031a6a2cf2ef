"""Plans that report on the access log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lineloom.jobs.flow_statistics import FlowStatistics
from lineloom.operators import flows, sketches, usage
from lineloom.plans.defaults import HOST
from lineloom.scratch import new_scratch_path
from lineloom.sinks.tables import DailyTable
from lineloom.sources.tables import read_table


def upsert_flow_statistics(
    spark: SparkSession,
    tables: str,
    second_from: datetime = datetime(2025, 2, 17, tzinfo=UTC),
) -> DataFrame:
    """Store flow statistics for records loaded before ``second_from``, then upsert the rest."""
    history = read_table(spark, tables, "access_history")
    statistics = FlowStatistics(spark, new_scratch_path(spark, "flow_statistics"))
    statistics.apply(history.filter(col("loaded_at") < second_from), delivery=1)
    statistics.apply(history.filter(col("loaded_at") >= second_from), delivery=2)
    return statistics.effect_of(delivery=2)


def database_flow_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise flows between databases, with source and target subtotals and a grand total."""
    return flows.build_flow_matrix(read_table(spark, tables, "access_history"))


def production_outflows(spark: SparkSession, tables: str) -> DataFrame:
    """Find flows that copy data out of production, and the users who ran them."""
    return flows.find_production_outflows(read_table(spark, tables, "access_history"))


def top_sources(spark: SparkSession, tables: str, per_database: int = 10) -> DataFrame:
    """Return the objects in each database with the most direct downstream targets."""
    return flows.get_top_sources(
        read_table(spark, tables, "access_history"), per_database
    )


def stale_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Find targets that lag an updated source by more than a week."""
    return flows.find_stale_targets(read_table(spark, tables, "access_history"))


def unused_tables(
    spark: SparkSession,
    tables: str,
    host: str = HOST,
    since: datetime = datetime(2025, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Find catalogued tables with no recent reads and no declared dependents."""
    names = ["catalog_entities", "access_history", "object_dependencies"]
    return usage.find_unused_tables(
        *[read_table(spark, tables, name) for name in names], host, since
    )


def read_provenance(spark: SparkSession, tables: str) -> DataFrame:
    """For each input of a write statement, find the preceding statement that last wrote it."""
    return usage.find_last_writers(read_table(spark, tables, "access_history"))


def co_read_pairs(
    spark: SparkSession, tables: str, min_statements: int = 5
) -> DataFrame:
    """Find pairs of objects that are frequently read by the same statement."""
    return usage.find_co_read_pairs(
        read_table(spark, tables, "access_history"), min_statements
    )


def similar_targets(
    spark: SparkSession, tables: str, min_similarity: float = 0.7
) -> DataFrame:
    """Find tables built from nearly the same sources, which are likely redundant copies."""
    return usage.find_similar_targets(
        read_table(spark, tables, "access_history"), min_similarity
    )


def approx_object_audience(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Store daily sketches per object and merge them to estimate statement and user counts."""
    daily_table = DailyTable(
        spark,
        store or new_scratch_path(spark, "audience"),
        sketches.AUDIENCE_SKETCH_SCHEMA,
    )
    daily_table.replace_days(
        sketches.build_daily_audience_sketches(
            read_table(spark, tables, "access_history")
        )
    )
    return sketches.merge_audience_sketches(daily_table.read())


def approx_heavy_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Find each day's heavy-hitter sources, which are candidates for a deny rule."""
    return sketches.find_heavy_hitters(read_table(spark, tables, "access_history"))


def approx_arrival_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate daily arrival lag, to help choose how long a sync should wait for late data."""
    return sketches.compute_arrival_lag(read_table(spark, tables, "access_history"))
