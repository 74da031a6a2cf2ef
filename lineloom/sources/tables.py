"""Read input tables, each stored as a ``NAME.parquet`` file or folder under a common root."""

from pyspark.sql import DataFrame, SparkSession

from lineloom.schemas import TABLES

BATCH_BYTES = 64 * 1024**3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder}/{name}.parquet")


def read_with_inferred_schema(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its files.

    Validation needs this because a declared schema fills missing columns with nulls.
    """
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a file stream, processing about ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The braces make the path a glob, because a file stream only accepts a single file as a glob.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")
