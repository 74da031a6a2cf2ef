"""Transformations of the nested statement log, which has one row per statement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count_distinct,
    explode,
    explode_outer,
    inline,
    lit,
    size,
    struct,
    transform,
)

from lineloom.scaling.joins import scatter

FLAT_RECORD_SCHEMA = """
    query_id string, query_start_time timestamp, user_name string,
    source_object_name string, modified_object_name string
"""
COLUMN_LINK_KEY = ["source_object", "source_column", "target_object", "target_column"]


def flatten(statements: DataFrame) -> DataFrame:
    """Return one access record per (statement, source, target), with null for a missing side.

    Rows are deduplicated between the two explodes. That shuffle also distributes the sources of a
    very wide statement across tasks before each source is paired with the targets.
    """
    statement_columns = ["query_id", "query_start_time", "user_name"]
    return (
        statements.withColumn("targets", _object_names("objects_modified"))
        .withColumn("source_object_name", explode_outer(_object_names("objects_read")))
        .select(*statement_columns, "source_object_name", "targets")
        .distinct()
        .withColumn("modified_object_name", explode_outer("targets"))
        .drop("targets")
        .dropna("all", subset=["source_object_name", "modified_object_name"])
    )


def explode_read_write_pairs(statements: DataFrame) -> DataFrame:
    """Explode statements into distinct (source, target) pairs with their object domains.

    Reads fan out only for multi-target statements, so only those are repartitioned first.
    """

    def distinct_objects(column_name: str) -> Column:
        def to_object_struct(obj: Column) -> Column:
            return struct(
                obj["object_name"], coalesce(obj["object_domain"], lit("TABLE"))
            )

        return array_distinct(transform(column_name, to_object_struct))

    source_columns = ["source_object_name", "referenced_object_domain"]
    target_columns = ["modified_object_name", "referencing_object_domain"]
    single_target_reads, multi_target_reads = (
        statements.filter(condition)
        .select(
            inline(distinct_objects("objects_read")),
            distinct_objects("objects_modified"),
        )
        .toDF(*source_columns, "targets")
        for condition in (size("objects_modified") == 1, size("objects_modified") > 1)
    )
    reads = single_target_reads.union(scatter(multi_target_reads.distinct()))
    return reads.select(
        *source_columns, inline("targets").alias(*target_columns)
    ).distinct()


def extract_column_lineage(statements: DataFrame) -> DataFrame:
    """Return column-level lineage edges with their statement count and last-seen timestamp."""
    statement_columns = ["query_id", "query_start_time"]
    return (
        statements.select(
            *statement_columns, explode("objects_modified").alias("target")
        )
        .withColumn("target_object", col("target.object_name"))
        .withColumn("written", explode("target.written_columns"))
        .withColumn("target_column", col("written.column_name"))
        .select("*", inline("written.sources").alias("source_object", "source_column"))
        .dropna(subset=COLUMN_LINK_KEY)
        .groupBy(*COLUMN_LINK_KEY)
        .agg(
            count_distinct("query_id").alias("statements"),
            F.max("query_start_time").alias("last_seen"),
        )
    )


def _object_names(column_name: str) -> Column:
    return array_distinct(array_compact(col(column_name)["object_name"]))
