"""Checkpointing helpers for algorithms that iterate until convergence.

Any DataFrame carried into the next iteration must be materialised by one of these helpers, so that
the query plan and the cost per iteration do not keep growing.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from lineloom.scaling.joins import Sized, estimate_row_bytes
from lineloom.scratch import materialize_measured, materialize_as_parquet

MAX_UNION_PARTS = 12
MIN_TASK_BYTES = 1024**2


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, float]:
    """Materialise ``df`` and compute the aggregate ``metric``, defaulting to 0 if it is null."""
    materialized, metrics = materialize_measured(df, value=metric)
    return reset_size_estimate(materialized), metrics["value"] or 0


def keep(df: DataFrame) -> Sized:
    """Materialise ``df`` and estimate its size in bytes."""
    return Sized(*materialize_with_metric(df, F.sum(estimate_row_bytes(df))))


def materialize_as_table(df: DataFrame) -> Sized:
    """Like ``keep``, but write to Parquet, for large data that later iterations scan repeatedly."""
    observation = Observation()
    table = materialize_as_parquet(
        df.observe(observation, F.sum(estimate_row_bytes(df)).alias("size"))
    )
    return Sized(table, observation.get["size"] or 0)


def materialize_compacted(df: DataFrame) -> Sized:
    """Like ``keep``, but coalesce the result, for data that may be much smaller than its input.

    The partition count is based on the data size rather than the number of tasks that wrote it.
    """
    sized = keep(df)
    return sized.bounding(sized.rows.coalesce(sized.size_bytes // MIN_TASK_BYTES + 1))


def keep_with_measures(df: DataFrame, /, **aggregates: Column) -> tuple[Sized, dict]:
    """Materialise ``df``, estimate its size and compute the named aggregates."""
    materialized, metrics = materialize_measured(
        df, size=F.sum(estimate_row_bytes(df)), **aggregates
    )
    return Sized(reset_size_estimate(materialized), metrics["size"] or 0), metrics


def materialize_with_subset(df: DataFrame, condition: Column) -> tuple[Sized, Sized]:
    """Materialise ``df`` and return it and the subset matching ``condition``, with their sizes."""
    sized, metrics = keep_with_measures(
        df, part=F.sum(when(condition, estimate_row_bytes(df)))
    )
    return sized, Sized(sized.rows.filter(condition), metrics["part"] or 0)


class UnionAccumulator:
    """A running union of iteration results, compacted into one table above ``MAX_UNION_PARTS``."""

    def __init__(self, initial_df: DataFrame):
        self._parts = [initial_df]

    def add(self, df: DataFrame) -> None:
        self._parts.append(df)
        if len(self._parts) > MAX_UNION_PARTS:
            self._parts = [materialize_as_parquet(self.rows)]

    @property
    def rows(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self._parts)


def reset_size_estimate(df: DataFrame) -> DataFrame:
    """Rebuild a materialised DataFrame without the size estimate of the plan that produced it.

    Joins multiply size estimates. Carried across checkpoints, they reach millions of digits
    within a few dozen iterations and stall query planning. The rows stay in the JVM.
    """
    spark, jdf = df.sparkSession, df._jdf
    jdf_without_stats = spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema())
    return DataFrame(jdf_without_stats, spark)
