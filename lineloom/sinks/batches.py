"""Send processes and deletions to the catalog service directly from the executors."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    floor,
    inline,
    md5,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from lineloom.errors import SettingsError
from lineloom.schemas import ENTITY_KEY, PROCESS_ENDPOINT_SCHEMA
from lineloom.scratch import materialize_and_count
from lineloom.sources.literals import create_empty_df

logger = logging.getLogger(__name__)

Sender = Callable[[str], None]
"""Callback run on executors with one JSON batch or one GUID. Task retries repeat the calls."""

BATCH_SIZE = 500
BATCHES_PER_BUCKET = 20

# Field names used by the bulk API, in the same order as the stored process columns.
ENDPOINT_PAYLOAD_SCHEMA = """struct<
    guid: string, typeName: string, qualifiedName: string, name: string, createTime: string>
"""
PROCESS_PAYLOAD_SCHEMA = f"""struct<
    guid: string, typeName: string, qualifiedName: string, name: string,
    inputs: array<{ENDPOINT_PAYLOAD_SCHEMA}>, outputs: array<{ENDPOINT_PAYLOAD_SCHEMA}>>
"""
BATCH_PAYLOAD_SCHEMA = f"batchId string, entities array<{PROCESS_PAYLOAD_SCHEMA}>"


def deliver_processes(
    processes: DataFrame, destination: str | Sender, batch_size: int = BATCH_SIZE
) -> int:
    """Deliver processes as JSON batches and return the number of processes sent.

    ``destination`` is either a folder, written with one batch per line, or a sender callback,
    whose errors fail the job. Nothing is written or sent if ``processes`` is empty.
    """
    if batch_size < 1:
        raise SettingsError("batch_size must be at least 1")
    processes, process_count = materialize_and_count(processes)
    if process_count == 0:
        logger.info("no processes to send")
        return 0
    batches = _build_json_batches(processes, process_count, batch_size)
    if callable(destination):
        send_messages(batches, destination)
    else:
        batches.write.mode("append").text(destination)
    logger.info("sent %d processes", process_count)
    return process_count


def send_messages(messages: DataFrame, sender: Sender) -> None:
    """Call ``sender`` on each value of a single-column DataFrame, in parallel across partitions."""
    messages.foreach(lambda row: sender(row[0]))


def read_batches(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read delivered batches from ``folders`` as one row per process, with its ``batch_id``."""
    reader = spark.read.schema(BATCH_PAYLOAD_SCHEMA).option("mode", "FAILFAST")
    batches = (
        reader.json(folders)
        if folders
        else create_empty_df(spark, BATCH_PAYLOAD_SCHEMA)
    )
    return batches.select("batchId", inline("entities")).select(
        "guid",
        col("typeName").alias("type_name"),
        col("qualifiedName").alias("qualified_name"),
        "name",
        col("inputs").cast(f"array<{PROCESS_ENDPOINT_SCHEMA}>"),
        col("outputs").cast(f"array<{PROCESS_ENDPOINT_SCHEMA}>"),
        col("batchId").alias("batch_id"),
    )


def _build_json_batches(
    processes: DataFrame, process_count: int, batch_size: int
) -> DataFrame:
    """Group processes into batches and return one JSON document per batch.

    Processes are hashed by unique key into buckets of a few batches each, then numbered within
    each bucket. This avoids a global sort and makes the batches deterministic.
    """
    bucket = pmod(
        xxhash64(*ENTITY_KEY), process_count // (batch_size * BATCHES_PER_BUCKET) + 1
    )
    position = row_number().over(Window.partitionBy("lane").orderBy("entity.guid")) - 1
    entity = struct("guid", *ENTITY_KEY, "name", "inputs", "outputs").cast(
        PROCESS_PAYLOAD_SCHEMA
    )
    return (
        processes.select(bucket.alias("lane"), entity.alias("entity"))
        .withColumn("batch", floor(position / batch_size))
        .groupBy("lane", "batch")
        .agg(sort_array(collect_list("entity")).alias("entities"))
        .select(_serialize_batch(col("entities")).alias("body"))
    )


def _serialize_batch(entities: Column) -> Column:
    """Serialize a batch to JSON. Its ID is a hash of its GUIDs, so receivers can deduplicate."""
    batch_id = md5(array_join(entities["guid"], ","))
    payload = struct(batch_id.alias("batchId"), entities.alias("entities"))
    return to_json(payload, {"ignoreNullFields": "false"})
