"""Build small DataFrames from literals, for empty tables and job parameters."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create one row from literals or column expressions, without starting a Python worker."""
    columns = [lit(value).alias(name) for name, value in values.items()]
    return spark.range(1, numPartitions=1).select(*columns)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimiser can eliminate from joins and unions."""
    return create_single_row_df(spark).limit(0).to(StructType.fromDDL(schema))


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from JSON-serializable rows, without starting a Python worker."""
    parsed = from_json("json", f"array<struct<{schema}>>", {"mode": "FAILFAST"})
    return create_single_row_df(spark, json=json.dumps(rows)).select(inline(parsed))
