"""Two-pass external shuffle of a corpus into shards, using only DataFrame operations.

The first pass partitions records by a seeded hash into buckets that fit in task memory. The second
applies a Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniform random
permutation of the corpus (Rao 1961; Sandelius 1962), which is split into equal-sized shards.
Records are sent over the network only once.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    flatten,
    get,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lineloom.errors import require_positive
from lineloom.llm.corpus import to_keyed_records, unwrap_records
from lineloom.scaling.joins import estimate_row_bytes
from lineloom.scaling.ordered import running_total

BUCKET_BYTES = 32 * 1024**2


def write_shards(
    docs: DataFrame,
    output_dir: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` to a new directory and read it back.

    Each shard is a ``shard=N`` partition. Reading its files in name order gives rows in slot order.
    """
    shuffled = shuffle_into_shards(docs, shards, seed, bucket_bytes)
    sorted_docs = shuffled.sortWithinPartitions("shard", "slot")
    sorted_docs.write.parquet(output_dir, partitionBy="shard", compression="zstd")
    return docs.sparkSession.read.schema(shuffled.schema).parquet(output_dir)


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard, both zero-based.

    Shard sizes differ by at most one row. The result depends only on the rows and the arguments,
    not on the input partitioning. Duplicate texts, duplicate rows and rows with nulls are shuffled
    like any other row and never dropped. Empty input produces empty output.

    Each bucket runs as one task, so set ``bucket_bytes`` as high as executor memory allows.
    """
    require_positive(shards=shards, bucket_bytes=bucket_bytes)
    records = to_keyed_records(docs)
    row_count, total_bytes = records.agg(
        count("*"), F.sum(estimate_row_bytes(records))
    ).first()
    num_buckets = max(shards, ceil((total_bytes or 0) / bucket_bytes))
    bucket = pmod(xxhash64(lit(seed), "key"), num_buckets).cast("int")
    shuffled = _shuffle_buckets(records.withColumn("bucket", bucket), num_buckets, seed)
    shard = expr(f"int(position * {shards} div {max(row_count, 1)})")
    slot = expr(f"position - (shard * {row_count}L + {shards - 1}) div {shards}")
    return unwrap_records(
        shuffled.withColumn("shard", shard).withColumn("slot", slot), "shard", "slot"
    )


def draw_swap_index(seed: int, bucket: Column, step: Column) -> Column:
    """Return the pseudorandom swap index in ``[0, step]`` for one step of a bucket's shuffle."""
    return pmod(xxhash64(lit(seed), bucket, step), step + 1).cast("int")


def fisher_yates(buckets: DataFrame, seed: int) -> DataFrame:
    """Map each ``index`` to its shuffled ``place`` for every ``bucket`` of ``count`` records.

    Step ``i`` swaps position ``i`` with a random position. SQL arrays are immutable, so the swaps
    are resolved through a dependency graph in O(n log n) (based on Shun et al., SODA 2015). Step
    ``i`` creates two nodes: ``2i`` for record ``i`` at the random position, and ``2i + 1`` for the
    displaced record at position ``i``. If the next node at the same position is created in step
    ``k``, the earlier node's record moves to node ``2k + 1``. Pointer jumping finds each record's
    terminal node.
    """

    def build_swap_nodes(step: Column) -> Column:
        swap_index = draw_swap_index(seed, col("bucket"), step)
        inserted_node = struct(swap_index.alias("place"), (2 * step).alias("id"))
        return array(
            inserted_node, struct(step.alias("place"), (2 * step + 1).alias("id"))
        )

    def add_successor(node: Column, rank: Column) -> Column:
        next_node = get("by_place", rank + 1)
        is_displaced = next_node["place"] == node["place"]
        successor = when(is_displaced, next_node["id"].bitwiseOR(1)).otherwise(
            node["id"]
        )
        return struct(
            node["id"], node["place"].alias("place"), successor.alias("onward")
        )

    steps = sequence(lit(0), col("count").cast("int") - 1)
    positions = aggregate(
        sequence(lit(0), F.ceil(log2("count"))),
        transform("by_id", lambda node: node["onward"]).cast("array<int>"),
        lambda successors, _: transform(
            successors, lambda node_id: get(successors, node_id)
        ),
        lambda terminals: transform(
            steps, lambda step: col("by_id")[terminals[2 * step]]["place"]
        ),
    )
    return (
        buckets.withColumn(
            "by_place", sort_array(flatten(transform(steps, build_swap_nodes)))
        )
        .withColumn("by_id", sort_array(transform("by_place", add_successor)))
        .select(*buckets.columns, posexplode(positions).alias("index", "place"))
    )


def _shuffle_buckets(bucketed: DataFrame, num_buckets: int, seed: int) -> DataFrame:
    """Add each record's global ``position`` in the concatenation of the shuffled buckets.

    Each bucket's permutation is co-partitioned with its records and matched to them by index.
    """
    counts = bucketed.groupBy("bucket").count()
    offsets = running_total(counts, [], ["bucket"], col("count"), "end")
    position = col("end") - col("count") + col("place")
    permutation = fisher_yates(offsets, seed).select(
        "bucket", "index", position.alias("position")
    )
    row_number = F.row_number().over(
        Window.partitionBy("bucket").orderBy(asc_nulls_last("key"))
    )
    return (
        bucketed.unionByName(permutation, allowMissingColumns=True)
        .repartitionById(num_buckets, "bucket")
        .withColumn("index", coalesce("index", row_number - 1))
        .withColumn(
            "position", F.max("position").over(Window.partitionBy("bucket", "index"))
        )
        .filter(col("key").isNotNull())
    )
