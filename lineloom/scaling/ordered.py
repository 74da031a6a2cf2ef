"""Running aggregates over groups that are too large for one task.

A window function sorts each group in a single task. Here the rows are first range-partitioned by
the group and order columns, so a skewed group spans many partitions of similar size. Windows run
within each partition, seeded by a carry row with the group's aggregate over earlier partitions.
Only the last group of a partition can continue into the next, so each has at most one carry row.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from lineloom.scaling.joins import get_shuffle_partitions
from lineloom.scratch import materialize


def running_total(
    rows: DataFrame, group: list[str], order: list[str], amount: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, including the current row."""
    return _add_running_aggregate(
        rows.withColumn(output_col, amount.cast("long")),
        group,
        order,
        output_col,
        F.sum,
    )


def running_max(
    rows: DataFrame, group: list[str], order: list[str], value: Column, output_col: str
) -> DataFrame:
    """Add the running maximum of non-null ``value`` per group, including the current row."""
    return _add_running_aggregate(
        rows.withColumn(output_col, value), group, order, output_col, F.max
    )


def _add_running_aggregate(
    rows: DataFrame,
    group: list[str],
    order: list[str],
    value_col: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    num_partitions = get_shuffle_partitions(rows)
    # Range boundaries are sampled, so materialise to give both uses the same partitioning.
    partitioned = materialize(
        rows.repartitionByRange(num_partitions, *group, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    running_window = (
        Window.partitionBy("_slice", *group)
        .orderBy(desc("_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carry_rows = _compute_carry_rows(
        partitioned, group, value_col, agg_func
    ).withColumn("_carried", lit(True))
    return (
        partitioned.withColumn("_carried", lit(False))
        .unionByName(carry_rows, allowMissingColumns=True)
        .repartitionById(num_partitions, "_slice")
        .withColumn(value_col, agg_func(value_col).over(running_window))
        .filter(~col("_carried"))
        .select(*rows.columns)
    )


def _compute_carry_rows(
    partitioned: DataFrame,
    group: list[str],
    value_col: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """For each partition that continues a group, aggregate that group's preceding partitions."""
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned.groupBy("_slice", *group)
        .agg(agg_func(value_col).alias(value_col))
        .withColumn(value_col, agg_func(value_col).over(preceding_window))
        .filter(col(value_col).isNotNull())
    )
