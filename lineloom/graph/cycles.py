"""Detect cycles by finding the strongly connected components (SCCs) of a graph.

Label propagation gives every node its minimum upstream and downstream labels. If they are equal,
the node is in the same SCC as the node that owns the label. Nodes in an SCC always share both
labels, so edges whose endpoints have different labels cannot be on a cycle. These are dropped and
the search repeats on the remaining graph. All parts of the graph are searched in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from lineloom.graph.links import distinct_nodes
from lineloom.graph.merging import label_groups
from lineloom.graph.passes import UnionAccumulator, keep
from lineloom.graph.traversal import send_messages, propagate_until_stable
from lineloom.scaling.joins import Sized, lookup_join

# Keep trimming while each iteration retains at most this fraction of the edges.
TRIM_RATIO_THRESHOLD = 0.8


def cycle_groups(links: DataFrame) -> DataFrame:
    """Return each object on a cycle, labelled with its SCC's smallest name and size."""
    remaining_links = _trim(links)
    members = UnionAccumulator(
        distinct_nodes(links).limit(0).withColumn("group", col("node"))
    )
    while not remaining_links.is_empty:
        labels = Sized.of(_propagate_min_labels(remaining_links.rows))
        is_resolved = col("upstream") == col("downstream")
        members.add(
            labels.rows.filter(is_resolved).select(
                "node", col("upstream").alias("group")
            )
        )
        unresolved = labels.for_join().filter(~is_resolved)
        labelled_links = lookup_join(
            remaining_links.rows, unresolved.withColumnRenamed("node", "src"), ["src"]
        )
        same_label_links = lookup_join(
            labelled_links,
            unresolved.withColumnRenamed("node", "dst"),
            ["dst", "upstream", "downstream"],
        )
        remaining_links = _trim(same_label_links.select("src", "dst"))
    groups = label_groups(
        members.rows.withColumnRenamed("node", "object_name"), "group"
    )
    return groups.filter(col("group_size") > 1)


def _trim(links: DataFrame) -> Sized:
    """Drop nodes with zero in-degree or out-degree. This removes most of a lineage graph."""
    current = keep(links)
    while not current.is_empty:
        links = current.rows
        internal_nodes = (
            links.select(posexplode(array("src", "dst")).alias("end", "node"))
            .groupBy("node")
            .agg((F.min("end") != F.max("end")).alias("passes_through"))
            .filter("passes_through")
            .select("node")
        )
        for endpoint in ("src", "dst"):
            links = lookup_join(
                links, internal_nodes.toDF(endpoint), [endpoint], "left_semi"
            )
        previous, current = current, keep(links)
        if current.size_bytes > TRIM_RATIO_THRESHOLD * previous.size_bytes:
            break
    return current


def _propagate_min_labels(links: DataFrame) -> DataFrame:
    """Label each node with its lowest-hash ``upstream`` and ``downstream`` nodes, itself included.

    Both directions run in one loop, on forward and reversed copies of the graph. Each node also
    receives messages from the owner of its current label (pointer jumping), which speeds up
    convergence on long chains.
    """
    edge_structs = [
        struct(
            struct(lit(direction).alias("way"), col(src).alias("name")).alias("src"),
            struct(lit(direction).alias("way"), col(dst).alias("name")).alias("dst"),
        )
        for direction, src, dst in (
            ("upstream", "src", "dst"),
            ("downstream", "dst", "src"),
        )
    ]
    directed_links = links.select(inline(array(*edge_structs)))
    initial_label = struct(
        xxhash64("node.name").alias("hash"), col("node").alias("holder")
    )

    def build_messages(changed: DataFrame, labels: DataFrame) -> DataFrame:
        shortcut_links = labels.select(
            col("value.holder").alias("src"), col("node").alias("dst")
        )
        return send_messages(directed_links.unionByName(shortcut_links), changed)

    labels = propagate_until_stable(
        distinct_nodes(directed_links).withColumn("value", initial_label),
        build_messages,
        F.min,
    )
    return labels.groupBy(col("node.name").alias("node")).agg(
        *[
            F.min(when(col("node.way") == direction, col("value.holder.name"))).alias(
                direction
            )
            for direction in ("upstream", "downstream")
        ]
    )
