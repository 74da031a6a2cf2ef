"""Equi-joins for inputs with skewed join keys."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    call_function,
    ceil,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from lineloom.scratch import materialize_measured

BROADCAST_BYTES = 8 * 1024 * 1024
FIELD_OVERHEAD_BYTES = 16
TILE_ROWS = 250
TASK_ROWS = 500_000
SLICES_PER_TASK = 8


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Return a conservative estimate of each row's in-memory size in bytes."""
    lengths = [f"coalesce(octet_length(string(`{name}`)), 0)" for name in rows.columns]
    return expr(" + ".join([f"{FIELD_OVERHEAD_BYTES * len(lengths)}L", *lengths]))


@dataclass(frozen=True)
class Sized:
    """A materialised DataFrame with a size measured from its data rather than plan statistics."""

    rows: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Sized":
        """Materialise ``rows`` and measure their size in one pass."""
        materialized, metrics = materialize_measured(
            rows, size=F.sum(estimate_row_bytes(rows))
        )
        return cls(materialized, metrics["size"] or 0)

    def bounding(self, rows: DataFrame) -> "Sized":
        """Reuse this size as an upper bound for ``rows`` known to be no larger, like aggregates."""
        return Sized(rows, self.size_bytes)

    @property
    def is_empty(self) -> bool:
        return self.size_bytes == 0

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= BROADCAST_BYTES

    def for_join(self) -> DataFrame:
        """Return the rows with a broadcast hint if they are small; otherwise Spark shuffles."""
        return broadcast(self.rows) if self.is_small else self.rows


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a lookup with one row per key, allowing hot keys to be split across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle. A lookup that was just aggregated by the join key does not: Spark reuses its
    partitioning and the hot key stays in one task. Null-safe equality hashes differently, which
    forces a new shuffle on both sides. It also makes null keys match, as they do in a ``groupBy``.

    Consecutive lookups on the same key reuse the partitioning again, so merge them into one.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return facts.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def scatter(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows across all shuffle partitions before an operation with high fan-out.

    AQE sizes tasks by their input, and would coalesce a small input into a single partition.
    Without keys, rows are partitioned by a hash of all columns. Using the columns directly would
    let Spark skip the shuffle if a preceding aggregate had grouped by them.
    """
    return rows.repartition(
        get_shuffle_partitions(rows), *(keys or [xxhash64(*rows.columns)])
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: list[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a salted inner join for many-to-many keys with high fan-out.

    Each key's rows are salted into tiles of about ``tile_rows`` on each side, and every pair of
    tiles is joined independently. Keys that fit in one tile are not replicated.
    """
    tile_cols = ["_left_tile", "_right_tile"]
    tagged_keys = left.select(*keys, lit(tile_cols[0])).union(
        right.select(*keys, lit(tile_cols[1]))
    )
    tile_counts = [
        ceil(count_if(col("_side") == name) / tile_rows).alias(name)
        for name in tile_cols
    ]
    tiles_per_key = (
        tagged_keys.toDF(*keys, "_side").dropna().groupBy(*keys).agg(*tile_counts)
    )
    tiles_per_key = tiles_per_key.filter(least(*tile_cols) > 0)

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        salt = pmod(xxhash64(*rows.columns), salt_col)
        salted = lookup_join(rows, tiles_per_key, keys).withColumn(salt_col, salt)
        replicated = salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )
        return scatter(replicated, *keys, *tile_cols)

    return (
        salt_and_replicate(left, *tile_cols)
        .join(salt_and_replicate(right, *tile_cols[::-1]), [*keys, *tile_cols])
        .drop(*tile_cols)
    )


def broadcast_or_tiled_join(
    left: DataFrame, right: Sized, keys: list[str]
) -> DataFrame:
    """Broadcast a small ``right`` to an evenly repartitioned ``left``, or use ``tiled_join``."""
    if right.is_small:
        return scatter(left).join(right.for_join(), keys)
    return tiled_join(left, right.rows, keys)


def balanced_join(facts: DataFrame, right: Sized, keys: list[str]) -> DataFrame:
    """Like ``broadcast_or_tiled_join``, for fact tables where a key may have millions of rows.

    Unless the right side can be broadcast, the join cost of each key is computed first. Hot keys
    are salted into slices, with one partition per ``TASK_ROWS`` of cost. The shuffle hash join
    holds only one partition of the right side per task and streams the facts without sorting.
    """
    if right.is_small:
        return broadcast_or_tiled_join(
            facts.join(right.for_join(), keys, "left_semi"), right, keys
        )
    facts = facts.dropna(subset=keys)
    tagged_keys = facts.select(*keys, lit(True)).union(
        right.rows.select(*keys, lit(False))
    )
    right_count = count_if(~col("_is_fact"))
    cost = count_if("_is_fact") * greatest(right_count, lit(1)) + right_count
    key_costs, metrics = materialize_measured(
        tagged_keys.toDF(*keys, "_is_fact").groupBy(*keys).agg(cost.alias("_work")),
        work=F.sum("_work"),
    )
    num_slices = ceil(col("_work") * SLICES_PER_TASK / TASK_ROWS)
    hot_keys = Sized.of(
        key_costs.filter(num_slices > 1).select(*keys, num_slices.alias("_slices"))
    )
    num_partitions = max(
        get_shuffle_partitions(facts), metrics["work"] // TASK_ROWS + 1
    )

    def salt_and_repartition(rows: DataFrame, salt: Column) -> DataFrame:
        with_slice_counts = lookup_join(rows, hot_keys.for_join(), keys, "left").fillna(
            {"_slices": 1}
        )
        salted = with_slice_counts.select(*rows.columns, salt.alias("_slice"))
        return salted.repartition(num_partitions, *keys, "_slice")

    salted_facts = salt_and_repartition(
        facts, pmod(xxhash64(*facts.columns), "_slices")
    )
    replicated_right = salt_and_repartition(
        right.rows, explode(sequence(lit(0), col("_slices") - 1))
    )
    return salted_facts.join(
        replicated_right.hint("shuffle_hash"), [*keys, "_slice"]
    ).drop("_slice")


def prefix_join(
    rows: DataFrame, url: Column, prefixes: DataFrame, prefix: str
) -> DataFrame:
    """Join each row to every prefix that matches its URL exactly or up to a slash.

    Each URL is truncated at the few distinct path depths of the prefixes, which turns the match
    into an equi-join. The number of depths is bounded by the length of the longest prefix.
    """
    depths = prefixes.agg(collect_set(size(split(prefix, "/")))).scalar()
    url_prefixes = transform(
        "_depths", lambda depth: call_function("substring_index", url, lit("/"), depth)
    )
    exploded = rows.withColumn("_depths", depths).select(
        *rows.columns, explode(array_distinct(url_prefixes)).alias(prefix)
    )
    return lookup_join(exploded.dropna(subset=[prefix]), prefixes, [prefix])
