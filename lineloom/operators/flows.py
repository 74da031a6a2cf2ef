"""Data flow reports. A flow is a distinct pair of different objects, one read and one written."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    get,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    zeroifnull,
)

from lineloom.functions.names import extract_database, in_production
from lineloom.functions.times import HOUR, elapsed, exceeds_gap, descending_time_key
from lineloom.rules import DEFAULT_RULES, LineageRules
from lineloom.scaling.joins import lookup_join
from lineloom.schemas import FLOW_COLUMNS
from lineloom.scratch import materialize
from lineloom.sources.literals import create_single_row_df

# The levels of the flow matrix, indexed by the grouping id of a cube over source and target.
MATRIX_LEVELS = ["pair", "source", "target", "total"]


def filter_flow_records(history: DataFrame) -> DataFrame:
    """Keep access records whose source and target names are non-null and different."""
    return history.filter(col("source_object_name") != col("modified_object_name"))


def get_distinct_flows(history: DataFrame) -> DataFrame:
    """Return the distinct flows in the access log."""
    return filter_flow_records(history).select(*FLOW_COLUMNS).distinct()


def build_flow_matrix(history: DataFrame) -> DataFrame:
    """Count flows and statements per database pair, source database, target database and overall.

    Flow counts are additive across levels, so flows are deduplicated up front. Statement counts
    are non-additive and need a distinct count at each level.
    """
    flow_counts = _aggregate_by_level(
        get_distinct_flows(history), count("*").alias("flows")
    )
    statement_counts = _aggregate_by_level(
        filter_flow_records(history), count_distinct("query_id").alias("statements")
    )
    empty_total = create_single_row_df(history.sparkSession, grouping_level="total")
    return (
        flow_counts.unionByName(statement_counts, allowMissingColumns=True)
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy("grouping_level", "source_database", "target_database")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in ("flows", "statements")])
    )


def find_production_outflows(
    history: DataFrame, rules: LineageRules = DEFAULT_RULES
) -> DataFrame:
    """Find flows from production to other databases, with usage counts and the latest user."""
    source, target = map(col, FLOW_COLUMNS)
    is_outflow = in_production(source, rules) & ~in_production(target, rules)
    recency_key = struct(
        descending_time_key("query_start_time"), isnull("user_name"), "user_name"
    )
    return (
        filter_flow_records(history)
        .filter(is_outflow)
        .groupBy(*FLOW_COLUMNS)
        .agg(
            count_distinct("query_id").alias("statements"),
            count_distinct("user_name").alias("user_count"),
            F.max("query_start_time").alias("last_seen"),
            F.min(recency_key)["user_name"].alias("last_user"),
        )
    )


def get_top_sources(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` source objects in each database by number of direct targets.

    Spark applies the rank limit before the shuffle, so no single task receives all the rows of a
    large database.
    """
    rank_window = Window.partitionBy("source_database").orderBy(
        desc("targets"), "source_object_name"
    )
    return (
        get_distinct_flows(history)
        .groupBy("source_object_name")
        .agg(count("*").alias("targets"))
        .withColumn("source_database", extract_database(col("source_object_name")))
        .withColumn("source_rank", row_number().over(rank_window))
        .filter(col("source_rank") <= top_n)
        .select("source_database", "source_rank", "source_object_name", "targets")
    )


def find_stale_targets(
    history: DataFrame, tolerance: timedelta = timedelta(days=7)
) -> DataFrame:
    """Find flows whose source was last written more than ``tolerance`` after their target."""
    writes = materialize(
        history.filter(isnotnull("modified_object_name"))
        .groupBy(*FLOW_COLUMNS)
        .agg(F.max("query_start_time").alias("written_at"))
    )
    last_writes = writes.groupBy("modified_object_name").agg(F.max("written_at"))
    time_columns = ["source_written_at", "target_written_at"]
    flows = filter_flow_records(writes).select(*FLOW_COLUMNS)
    for name_column, time_column in zip(FLOW_COLUMNS, time_columns, strict=True):
        flows = lookup_join(
            flows, last_writes.toDF(name_column, time_column), [name_column]
        )
    stale = flows.filter(
        exceeds_gap("target_written_at", "source_written_at", tolerance)
    )
    return stale.withColumn(
        "hours_behind", elapsed("target_written_at", "source_written_at", HOUR)
    )


def _aggregate_by_level(records: DataFrame, measure: Column) -> DataFrame:
    source, target = map(col, FLOW_COLUMNS)
    databases = {
        "source_database": extract_database(source),
        "target_database": extract_database(target),
    }
    level = get(lit(MATRIX_LEVELS), grouping_id().cast("int")).alias("grouping_level")
    return records.withColumns(databases).cube(*databases).agg(level, measure)
