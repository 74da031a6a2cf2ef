"""Validate, diff and version periodic full lineage exports from multiple warehouse accounts."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    desc,
    every,
    isnotnull,
    isnull,
    lead,
    lit,
    nullif,
    row_number,
    some,
    when,
)

from lineloom.operators.validation import is_valid
from lineloom.scaling.joins import Sized, lookup_join
from lineloom.schemas import EDGE_COLUMNS, HOST_COLUMN, REQUIRED_EDGE_COLUMNS

SNAPSHOT_KEY = [HOST_COLUMN, "extracted_at"]


def filter_valid_rows(exports: DataFrame) -> DataFrame:
    """Keep rows that have all required values, even if their export contains invalid rows."""
    return exports.filter(is_valid())


def validate_exports(exports: DataFrame) -> DataFrame:
    """Accept or reject each export as a whole. ``reason`` lists the required columns with nulls."""
    null_columns = [when(some(isnull(name)), name) for name in REQUIRED_EDGE_COLUMNS]
    return exports.groupBy("extract_id").agg(
        when(every(is_valid()), "accepted").otherwise("rejected").alias("status"),
        count("*").alias("edge_rows"),
        count_if(~is_valid()).alias("invalid_rows"),
        nullif(concat_ws(",", *null_columns), lit("")).alias("reason"),
    )


def filter_valid_exports(exports: DataFrame) -> DataFrame:
    """Keep the rows of exports that contain no invalid rows."""
    rejected_ids = Sized.of(exports.filter(~is_valid()).select("extract_id").distinct())
    return lookup_join(exports, rejected_ids.for_join(), ["extract_id"], "left_anti")


def diff_latest_snapshots(exports: DataFrame) -> DataFrame:
    """Return the edges added or removed between each host's two latest valid snapshots."""
    valid_exports = filter_valid_exports(exports)
    host_window = Window.partitionBy(HOST_COLUMN)
    latest_snapshots = Sized.of(
        valid_exports.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumn("age", row_number().over(host_window.orderBy(desc("extracted_at"))))
        .filter(col("age") <= 2)
        .withColumn("previous_at", F.min("extracted_at").over(host_window))
        .withColumn("current_at", F.max("extracted_at").over(host_window))
        .filter(col("previous_at") < col("current_at"))
    )
    change_type = when(F.max("age") == 1, "added").when(F.min("age") == 2, "removed")
    return (
        lookup_join(valid_exports, latest_snapshots.for_join(), SNAPSHOT_KEY)
        .groupBy(HOST_COLUMN, *EDGE_COLUMNS, "previous_at", "current_at")
        .agg(change_type.alias("edge_change"))
        .filter(isnotnull("edge_change"))
        .select(HOST_COLUMN, *EDGE_COLUMNS, "edge_change", "previous_at", "current_at")
    )


def build_edge_versions(exports: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per edge and run of consecutive valid snapshots with it.

    Partitions of both windows have at most one row per snapshot, regardless of the host's size.
    """
    valid_exports = filter_valid_exports(exports)
    host_window = Window.partitionBy(HOST_COLUMN).orderBy("extracted_at")
    snapshots = Sized.of(
        valid_exports.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumn("snapshot", row_number().over(host_window))
        .withColumn("next_at", lead("extracted_at").over(host_window))
    )
    edge_window = Window.partitionBy(HOST_COLUMN, *EDGE_COLUMNS).orderBy("snapshot")
    snapshot_edges = valid_exports.select(*SNAPSHOT_KEY, *EDGE_COLUMNS).distinct()
    return (
        lookup_join(snapshot_edges, snapshots.for_join(), SNAPSHOT_KEY)
        .withColumn("run", col("snapshot") - row_number().over(edge_window))
        .groupBy(HOST_COLUMN, *EDGE_COLUMNS, "run")
        .agg(
            F.min("extracted_at").alias("valid_from"),
            when(every(isnotnull("next_at")), F.max("next_at")).alias("valid_to"),
            count("*").alias("snapshots"),
        )
        .drop("run")
    )


def get_edges_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the edges valid at ``as_of``, given the output of ``build_edge_versions``."""
    still_valid = isnull("valid_to") | (col("valid_to") > as_of)
    return versions.filter((col("valid_from") <= as_of) & still_valid)
