"""Centrality scores that measure how much of the warehouse depends on each object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
    zeroifnull,
)

from lineloom.graph.links import NumberedGraph, reverse
from lineloom.graph.passes import materialize_with_metric
from lineloom.graph.traversal import send_messages, propagate_until_stable
from lineloom.scaling.joins import lookup_join
from lineloom.scratch import materialize

# A sketch keeps 2^11 hashes: it is exact up to that many objects, then has a 2.2% standard error.
REACH_SKETCH_BITS = 11


def compute_reverse_pagerank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the reversed graph, so that rank flows from targets to their sources.

    A score is the contributions an object ``received`` along links plus a uniform base score.
    Scores sum to 1, so the base is an equal share of the rank not propagated along links. This
    handles dangling nodes (objects without sources) without linking each to every other object.
    """
    graph = NumberedGraph.of(links)
    weights = graph.links.groupBy("dst").agg((damping / count("*")).alias("share"))
    weighted_links = materialize(lookup_join(graph.links, weights, ["dst"]))
    contributions = graph.names.rows.select("node", lit(0.0).alias("received"))
    total = 0.0

    def compute_score(propagated_rank: float) -> Column:
        return zeroifnull("received") + (1 - propagated_rank) / max(graph.node_count, 1)

    for _ in range(iterations):
        senders = graph.names.bounding(contributions).for_join().toDF("dst", "received")
        contributions, total = materialize_with_metric(
            lookup_join(weighted_links, senders, ["dst"], "left")
            .groupBy(col("src").alias("node"))
            .agg(F.sum(compute_score(total) * col("share")).alias("received")),
            F.sum("received"),
        )
    return graph.named(contributions).select(
        "object_name", compute_score(total).alias("importance")
    )


def downstream_reach(
    links: DataFrame, sketch_bits: int = REACH_SKETCH_BITS
) -> DataFrame:
    """Estimate how many other objects are downstream of each object.

    Every object holds a bounded theta sketch of itself and its descendants, and merges in its
    targets' sketches until convergence. The transitive closure is never materialised.
    """
    # Each initial sketch contains the node itself and its direct targets.
    endpoints = links.select(explode(array("src", "dst")).alias("node"), "dst")
    members = endpoints.select("node", explode(array("node", "dst")).alias("member"))
    initial_sketches = members.groupBy("node").agg(
        theta_sketch_agg(xxhash64("member"), sketch_bits).alias("value")
    )
    sketches = propagate_until_stable(
        initial_sketches,
        lambda changed, _: send_messages(reverse(links), changed),
        lambda sketch: theta_union_agg(sketch, sketch_bits),
    )
    out_degrees = links.groupBy(col("src").alias("node")).agg(
        count("*").alias("direct_targets")
    )
    return (
        sketches.select("node", (theta_sketch_estimate("value") - 1).alias("others"))
        .join(out_degrees, "node", "left")
        .fillna({"direct_targets": 0})
        .select(
            col("node").alias("object_name"),
            "direct_targets",
            greatest("others", "direct_targets").alias("reach"),
        )
    )
