"""Freshness alerts for objects that have stopped receiving writes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lead,
    lit,
    timestamp_micros,
    unix_micros,
)

from lineloom.functions.times import exceeds_gap, time_bucket
from lineloom.scaling.joins import Sized
from lineloom.scratch import materialize, materialize_measured
from lineloom.sinks.tables import KeyedTable, SnapshotTable
from lineloom.sources.literals import create_single_row_df
from lineloom.streaming.job import StreamJob

OBJECT_COLUMN = "modified_object_name"
SPANS_SCHEMA = (
    f"{OBJECT_COLUMN} string, slot bigint, first_write timestamp, last_write timestamp"
)
ALERTS_SCHEMA = f"{OBJECT_COLUMN} string, silent_since timestamp, resumed_at timestamp"


class WriteGaps(StreamJob):
    """Emit one alert for each write followed by more than ``silence`` of inactivity on its object.

    Such a gap cannot fit inside a time slot of that length, so the state holds only the first and
    last write per object and slot, regardless of write frequency. Records that modify no object
    are kept under a null key because they also advance the event-time clock, which is used to
    measure open gaps.

    Each batch recomputes alerts for the objects it contains and for those that have just exceeded
    the inactivity threshold. A late-arriving write can therefore shorten, split or retract an
    alert. The clock is persisted last, so a replayed batch reprocesses the same objects.
    """

    name = "write_gaps"
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, store: str, silence: timedelta = timedelta(days=8)
    ):
        super().__init__(spark, store)
        self.silence = silence
        self.spans = KeyedTable(
            spark, f"{self.location}/spans", SPANS_SCHEMA, [OBJECT_COLUMN, "slot"]
        )
        self.alerts = KeyedTable(
            spark,
            f"{self.location}/alerts",
            ALERTS_SCHEMA,
            [OBJECT_COLUMN, "silent_since"],
        )
        self._clock = SnapshotTable(spark, f"{self.location}/clock", "micros bigint")

    def transform(self, history_df: DataFrame) -> DataFrame:
        slot = time_bucket("query_start_time", self.silence).alias("slot")
        return history_df.groupBy(OBJECT_COLUMN, slot).agg(
            F.min("query_start_time").alias("first_write"),
            F.max("query_start_time").alias("last_write"),
        )

    def apply(self, batch_df: DataFrame) -> None:
        updates_df, metrics = materialize_measured(
            batch_df, latest=F.max(unix_micros("last_write"))
        )
        if metrics["latest"] is None:
            return
        self.spans.upsert(updates_df)
        previous_clock = self._clock.read().first()
        max_event_micros = max([metrics["latest"], *(previous_clock or [])])
        max_event_time = timestamp_micros(lit(max_event_micros))
        spans_df = self.spans.read()
        affected_df = updates_df.select(OBJECT_COLUMN)
        if previous_clock:
            previous_cutoff = (
                timestamp_micros(lit(previous_clock.micros)) - self.silence
            )
            overdue_df = spans_df.filter(
                col("last_write").between(
                    previous_cutoff, max_event_time - self.silence
                )
            )
            affected_df = affected_df.union(overdue_df.select(OBJECT_COLUMN))
        objects_df = Sized.of(affected_df.distinct()).for_join()
        alerts_df = materialize(
            self._gaps(
                spans_df.join(objects_df, OBJECT_COLUMN, "left_semi"), max_event_time
            )
        )
        stored_alerts_df = materialize(
            self.alerts.read().join(objects_df, OBJECT_COLUMN, "left_semi")
        )
        self.alerts.upsert(
            alerts_df.subtract(stored_alerts_df),
            replacing=stored_alerts_df.subtract(alerts_df),
        )
        self._clock.overwrite(
            create_single_row_df(self.spark, micros=lit(max_event_micros).cast("long"))
        )

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _gaps(self, spans_df: DataFrame, max_event_time: Column) -> DataFrame:
        next_write = lead("first_write").over(
            Window.partitionBy(OBJECT_COLUMN).orderBy("slot")
        )
        return (
            spans_df.select(OBJECT_COLUMN, "last_write", next_write)
            .toDF(OBJECT_COLUMN, "silent_since", "resumed_at")
            .filter(
                exceeds_gap(
                    "silent_since", coalesce("resumed_at", max_event_time), self.silence
                )
            )
        )
