"""Approximate access log metrics using mergeable sketches. Only the sketches are shuffled."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from lineloom.functions.times import SECOND, elapsed, utc_day

# 2^14 registers: at most 8 kB per sketch and a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Top-k counters per day. The count error is less than 0.04% of the day's records.
MAX_TRACKED_SOURCES = 10_000
# The quantile rank error is at most 1 / QUANTILE_ACCURACY of the day's records.
QUANTILE_ACCURACY = 2_000
LAG_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}

AUDIENCE_SKETCH_SCHEMA = (
    "source_object_name string, statement_sketch binary, user_sketch binary"
)


def build_daily_audience_sketches(history: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of distinct statements and users per source object and day."""
    return (
        history.filter(isnotnull("source_object_name"))
        .groupBy("source_object_name", _access_day())
        .agg(
            _distinct_sketch("query_id").alias("statement_sketch"),
            _distinct_sketch("user_name").alias("user_sketch"),
        )
    )


def merge_audience_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into distinct count estimates per object, without rescanning the log."""
    return daily_sketches.groupBy("source_object_name").agg(
        count("*").alias("active_days"),
        hll_sketch_estimate(hll_union_agg("statement_sketch")).alias("statements"),
        hll_sketch_estimate(hll_union_agg("user_sketch")).alias("user_count"),
    )


def find_heavy_hitters(history: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the sources that account for at least ``min_share`` of a day's reads.

    The sketch never underestimates a frequent source, so there are no false negatives.
    """
    max_candidates = 2 * math.ceil(1 / min_share)
    top_sources = call_function(
        "approx_top_k",
        col("source_object_name"),
        lit(max_candidates),
        lit(MAX_TRACKED_SOURCES),
    )
    return (
        history.filter(isnotnull("source_object_name"))
        .groupBy(_access_day())
        .agg(count("*").alias("day_records"), top_sources.alias("leaders"))
        .select("*", inline("leaders").alias("source_object_name", "records"))
        .filter(col("records") / col("day_records") >= min_share)
        .select("access_day", "source_object_name", "day_records", "records")
    )


def compute_arrival_lag(history: DataFrame) -> DataFrame:
    """Compute daily quantiles and the maximum of the lag from query start to load, in seconds."""
    lag = elapsed("query_start_time", "loaded_at", SECOND)
    quantiles = percentile_approx(lag, list(LAG_QUANTILES.values()), QUANTILE_ACCURACY)
    return history.groupBy(_access_day()).agg(
        count("*").alias("records"),
        F.max(lag).alias("max_seconds"),
        *[quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)],
    )


def _access_day() -> Column:
    return utc_day("query_start_time").alias("access_day")


def _distinct_sketch(column_name: str) -> Column:
    """Build a HyperLogLog sketch of a column's non-null values.

    Values are hashed first because the sketch would otherwise skip empty strings as it does nulls.
    """
    return hll_sketch_agg(
        when(isnotnull(column_name), xxhash64(column_name)), DISTINCT_SKETCH_BITS
    )
