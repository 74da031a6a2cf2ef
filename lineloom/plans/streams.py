"""Plans that stream a table until all available data is processed, then return the result.

Given the ``store`` of an earlier run, a plan resumes where that run finished or was interrupted.
"""

from pyspark.sql import DataFrame, SparkSession

from lineloom.operators.processes import flatten_processes
from lineloom.plans.defaults import HOST
from lineloom.scratch import new_scratch_path
from lineloom.sinks.catalog import CatalogReplica
from lineloom.sources.tables import stream_table
from lineloom.streaming.live_tables import CatalogState, HourlyActivity, LiveEdges
from lineloom.streaming.publishing import ContinuousSync, PendingEdges
from lineloom.streaming.sessions import LoadSessions
from lineloom.streaming.write_gaps import WriteGaps


def stream_sync_lineage(
    spark: SparkSession, tables: str, store: str | None = None, host: str = HOST
) -> DataFrame:
    """Publish each lineage process exactly once as access records arrive."""
    job = ContinuousSync(
        CatalogReplica(spark, tables, store or new_scratch_path(spark, "stream")), host
    )
    return flatten_processes(
        job.catch_up(stream_table(spark, tables, "access_history"))
    )


def stream_pending_edges(
    spark: SparkSession, tables: str, store: str | None = None, host: str = HOST
) -> DataFrame:
    """Buffer edges with uncatalogued endpoints until those endpoints arrive in the change feed."""
    job = PendingEdges(
        CatalogReplica(spark, tables, store or new_scratch_path(spark, "stream")), host
    )
    history = stream_table(spark, tables, "access_history")
    return job.catch_up(history, stream_table(spark, tables, "catalog_changes"))


def stream_access_edges(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Track observed edges with their first-seen and last-seen timestamps."""
    job = LiveEdges(spark, store or new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, tables, "access_history"))


def stream_catalog_state(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Maintain each entity's current state from the change feed."""
    job = CatalogState(spark, store or new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, tables, "catalog_changes"))


def stream_hourly_activity(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Count hourly reads and downstream writes per source database, deduplicating redeliveries."""
    job = HourlyActivity(spark, store or new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, tables, "access_history"))


def stream_load_sessions(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Sessionize each user's write statements with a 30-minute inactivity gap."""
    job = LoadSessions(spark, store or new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, tables, "access_history"))


def stream_write_gaps(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Detect objects with no writes for more than eight days and report when writes resumed."""
    job = WriteGaps(spark, store or new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, tables, "access_history"))
