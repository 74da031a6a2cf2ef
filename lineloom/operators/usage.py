"""Object usage analysis based on the access log."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    some,
    split,
    struct,
    when,
)

from lineloom.functions import identity
from lineloom.functions.names import split_name, strip_quotes
from lineloom.operators.flows import get_distinct_flows
from lineloom.scaling.joins import lookup_join
from lineloom.scaling.ordered import running_max
from lineloom.scaling.set_overlap import find_frequent_pairs, find_similar_sets
from lineloom.schemas import FLOW_COLUMNS, SOURCE_NAME_COLUMNS


def explode_object_accesses(history: DataFrame) -> DataFrame:
    """Return a row per object in each record, with ``is_write`` and the other as ``partner``."""
    source_column, target_column = FLOW_COLUMNS
    access_structs = [
        struct(
            col(object_col).alias("object_name"),
            col(partner_col).alias("partner"),
            lit(object_col == target_column).alias("is_write"),
        )
        for object_col, partner_col in (
            (source_column, target_column),
            (target_column, source_column),
        )
    ]
    accesses = history.select("*", inline(array(*access_structs))).drop(*FLOW_COLUMNS)
    return accesses.filter(isnotnull("object_name"))


def find_unused_tables(
    catalog: DataFrame,
    history: DataFrame,
    dependencies: DataFrame,
    host: str,
    since: datetime,
) -> DataFrame:
    """Return a host's catalogued tables with no reads from ``since`` on or declared dependants."""
    unquoted_name = strip_quotes(col("object_name"))
    observed_usage = (
        explode_object_accesses(
            history.groupBy(*FLOW_COLUMNS).agg(F.max("query_start_time").alias("at"))
        )
        .filter(size(split(unquoted_name, r"\.")) == 3)
        .select(
            _table_qualified_name(host, *split_name(unquoted_name)), "is_write", "at"
        )
    )
    declared_usage = dependencies.dropna(subset=SOURCE_NAME_COLUMNS).select(
        _table_qualified_name(host, *map(col, SOURCE_NAME_COLUMNS)),
        lit(True).alias("depended_on"),
    )
    usage = (
        observed_usage.unionByName(declared_usage, allowMissingColumns=True)
        .groupBy("qualified_name")
        .agg(
            F.max(when(~col("is_write"), col("at"))).alias("last_read"),
            F.max(when(col("is_write"), col("at"))).alias("last_written"),
            some("depended_on").alias("depended_on"),
        )
    )
    tables = catalog.filter(
        (col("type_name") == f"{identity.OBJECT_TYPE_PREFIX}table")
        & col("qualified_name").startswith(
            f"{identity.WAREHOUSE_URL.format(host=host)}/"
        )
    )
    return (
        lookup_join(
            tables.select("guid", "qualified_name"), usage, ["qualified_name"], "left"
        )
        .filter(
            isnull("depended_on") & (isnull("last_read") | (col("last_read") < since))
        )
        .drop("depended_on")
    )


def find_last_writers(history: DataFrame) -> DataFrame:
    """For each input of a write statement, find the latest earlier statement that wrote it.

    Reads and writes are merged into one timeline per object, and the latest write is
    forward-filled. Reads sort first on timestamp ties, so only strictly earlier writes count.
    """
    timeline = (
        explode_object_accesses(history.filter(isnotnull("modified_object_name")))
        .select("object_name", "query_start_time", "is_write", "query_id")
        .distinct()
    )
    write_event = when(col("is_write"), struct("query_start_time", "query_id"))
    order_columns = ["query_start_time", "is_write", "query_id"]
    return (
        running_max(timeline, ["object_name"], order_columns, write_event, "writer")
        .filter(~col("is_write"))
        .select(
            "query_id",
            "query_start_time",
            col("object_name").alias("source_object_name"),
            col("writer.query_id").alias("writer_query_id"),
            col("writer.query_start_time").alias("written_at"),
        )
    )


def find_co_read_pairs(history: DataFrame, min_statements: int = 5) -> DataFrame:
    """Return pairs of objects read together by at least ``min_statements`` statements."""
    reads = history.select("query_id", "source_object_name").dropna()
    return find_frequent_pairs(reads.toDF("owner", "member"), min_statements).select(
        col("member_a").alias("object_a"),
        col("member_b").alias("object_b"),
        col("owners").alias("statements"),
        (col("owners") / col("owners_a")).alias("share_of_a"),
        (col("owners") / col("owners_b")).alias("share_of_b"),
    )


def find_similar_targets(
    history: DataFrame, min_similarity: float = 0.7, min_sources: int = 4
) -> DataFrame:
    """Return all pairs of targets whose source sets meet a Jaccard similarity threshold."""
    sources = get_distinct_flows(history).toDF("member", "owner")
    pairs = find_similar_sets(sources, Fraction(str(min_similarity)), min_sources)
    return pairs.toDF("target_a", "target_b", "shared_sources", "similarity")


def _table_qualified_name(
    host: str, database: Column, schema: Column, name: Column
) -> Column:
    table = identity.ObjectColumns(lit(host), database, schema, name, lit("TABLE"))
    return identity.qualified_name(table).alias("qualified_name")
