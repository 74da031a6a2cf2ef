"""Audit of read access to classified data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, regexp_extract, when

from lineloom.functions.identity import dotted_name
from lineloom.functions.names import strip_quotes
from lineloom.operators.catalog_health import SCHEMA_URL_PATTERN
from lineloom.scaling.joins import Sized, balanced_join

OBJECT_URL_PATTERN = f"(?s){SCHEMA_URL_PATTERN}[^/]+/(.+)"


def get_object_tags(tagged_keys: DataFrame, host: str) -> DataFrame:
    """Return one row per dotted ``object_name`` and ``classification`` for a warehouse host.

    Entities with the same dotted name are grouped regardless of type or folder. A tag is
    ``inherited`` if none of them is tagged directly.
    """
    entity_host, *name_parts = (
        regexp_extract("qualified_name", OBJECT_URL_PATTERN, group)
        for group in range(1, 5)
    )
    return (
        tagged_keys.filter(entity_host == host)
        .groupBy(dotted_name(*name_parts).alias("object_name"), "classification")
        .agg((F.min("hops") > 0).alias("inherited"))
    )


def summarize_classified_reads(history: DataFrame, tags: DataFrame) -> DataFrame:
    """Return object counts, statement counts and the last read time per user and classification.

    All reads are included, whether or not the statement also writes. Null user names form a
    single group.
    """
    source = strip_quotes(col("source_object_name")).alias("object_name")
    reads = history.select("user_name", source, "query_id", "query_start_time")
    inherited_object = when(col("inherited"), col("object_name"))
    return (
        balanced_join(reads, Sized.of(tags), ["object_name"])
        .groupBy("user_name", "classification")
        .agg(
            count_distinct("object_name").alias("object_count"),
            count_distinct(inherited_object).alias("inherited_objects"),
            count_distinct("query_id").alias("statements"),
            F.max("query_start_time").alias("last_read"),
        )
    )
