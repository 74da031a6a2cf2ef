"""Group each user's write statements into load sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from lineloom.functions.times import DAY, exceeds_gap, time_bucket
from lineloom.scaling.joins import Sized, lookup_join
from lineloom.scratch import materialize, materialize_and_count, materialize_measured
from lineloom.sinks.ledger import Ledger
from lineloom.sinks.tables import KeyedTable
from lineloom.streaming.job import StreamJob

WRITES_SCHEMA = "user_name string, query_start_time timestamp, query_id string, target string, slot bigint"
SESSIONS_SCHEMA = """
    user_name string, session_start timestamp, session_end timestamp,
    statements bigint, targets bigint
"""
SESSION_KEY = ["user_name", "session_start", "session_end"]
USER_SLOT_KEY = ["user_name", "slot"]


class LoadSessions(StreamJob):
    """Sessionize writes per user, ending a session after more than ``gap`` of inactivity.

    A late-arriving record may merge two sessions.

    Spark's built-in session windows require a watermark and do not support distinct counts, so
    writes are stored in an append-only table partitioned by day. Time is bucketed into slots of
    length ``gap``, so all of a user's writes in one slot belong to the same session. Sessions are
    derived from one row per slot, and their counts are recomputed by joining on user and slot.
    Neither step sends all of a high-volume user's records to one task, which avoids skew.
    """

    name = "load_sessions"

    def __init__(
        self, spark: SparkSession, store: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, store)
        self.gap = gap
        day_partition = floor(col("slot") / max(DAY // gap, 1))
        self.ledger = Ledger(
            spark, f"{self.location}/writes", WRITES_SCHEMA, day_partition
        )
        self.table = KeyedTable(
            spark,
            f"{self.location}/table",
            SESSIONS_SCHEMA,
            ["user_name", "session_start"],
        )

    def transform(self, history_df: DataFrame) -> DataFrame:
        return history_df.dropna(subset=["user_name", "modified_object_name"]).select(
            "user_name",
            "query_start_time",
            "query_id",
            col("modified_object_name").alias("target"),
            time_bucket("query_start_time", self.gap).alias("slot"),
        )

    def apply(self, batch_df: DataFrame) -> None:
        # A replayed batch is appended again, but the duplicates do not affect the distinct counts.
        writes_df, row_count = materialize_and_count(batch_df.distinct())
        if row_count == 0:
            return
        self.ledger.append(writes_df)
        new_spans_df, stored_sessions_df = self._fresh_and_nearby(writes_df)
        affected_sessions_df = self._touched_sessions(
            new_spans_df, stored_sessions_df.select(*SESSION_KEY)
        )
        slot_range = sequence(
            *[time_bucket(bound, self.gap) for bound in SESSION_KEY[1:]]
        )
        session_slots = Sized.of(
            affected_sessions_df.withColumn("slot", explode(slot_range))
        )
        superseded_df = stored_sessions_df.withColumn(
            "slot", time_bucket("session_start", self.gap)
        ).join(
            session_slots.for_join().select(*USER_SLOT_KEY), USER_SLOT_KEY, "left_semi"
        )
        self.table.upsert(
            materialize(self._recount(session_slots)), replacing=superseded_df
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _fresh_and_nearby(self, writes_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the span of writes per user and slot, and the stored sessions they may merge with."""
        spans_df, metrics = materialize_measured(
            writes_df.groupBy(*USER_SLOT_KEY).agg(
                F.min("query_start_time").alias("session_start"),
                F.max("query_start_time").alias("session_end"),
            ),
            earliest=F.min(unix_micros("session_start")),
            latest=F.max(unix_micros("session_end")),
        )
        min_time, max_time = (
            timestamp_micros(lit(metrics[bound])) for bound in ("earliest", "latest")
        )
        candidates_df = self.table.read().filter(
            (col("session_end") >= min_time - self.gap)
            & (col("session_start") <= max_time + self.gap)
        )
        users_df = spans_df.select("user_name").distinct()
        return spans_df, materialize(
            lookup_join(candidates_df, users_df, ["user_name"], "left_semi")
        )

    def _touched_sessions(
        self, new_spans_df: DataFrame, stored_sessions_df: DataFrame
    ) -> DataFrame:
        """Merge new spans with stored sessions and return the bounds of sessions with new writes."""
        user_window = Window.partitionBy("user_name").orderBy(
            "session_start", "session_end"
        )
        max_previous_end = F.max("session_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            new_spans_df.unionByName(stored_sessions_df, allowMissingColumns=True)
            .withColumn(
                "after_gap", exceeds_gap(max_previous_end, "session_start", self.gap)
            )
            .withColumn("session", count_if("after_gap").over(user_window))
            .groupBy("user_name", "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                count("slot").alias("fresh_slots"),
            )
            .filter(col("fresh_slots") > 0)
            .select(*SESSION_KEY)
        )

    def _recount(self, session_slots: Sized) -> DataFrame:
        """Count distinct statements and targets per session, reading only the relevant day partitions."""
        return (
            lookup_join(
                self.ledger.read_beside(session_slots.rows),
                session_slots.for_join(),
                USER_SLOT_KEY,
            )
            .groupBy(*SESSION_KEY)
            .agg(
                count_distinct("query_id").alias("statements"),
                count_distinct("target").alias("targets"),
            )
        )
