"""Base class and state store defaults for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lineloom.errors import require_settings

# Use RocksDB so state can exceed the heap, and changelog checkpointing to upload only changes.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that maintains a table under ``store``.

    Offsets and state are checkpointed alongside the table. On restart, Spark replays the
    interrupted micro-batch, so ``apply`` must be idempotent.
    """

    name: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, store: str):
        require_settings(store=store)
        self.spark = spark
        self.location = f"{store}/{self.name}"

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the job's streaming DataFrame from the input streams."""

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Update the stored tables with one micro-batch of ``transform``'s output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval like ``"1 minute"``, or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _use_state_store_defaults(self.spark):
            return (
                self.transform(*streams)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.location}/checkpoint")
                .foreachBatch(lambda batch, _: self.apply(batch))
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the output table."""
        self.start(*streams).awaitTermination()
        return self.read()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings while a query starts."""
    unset_keys = [
        key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
