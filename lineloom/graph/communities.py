"""Detect communities of densely connected objects as candidate business domains.

This is a parallel variant of the Louvain method (Blondel et al., "Fast unfolding of communities in
large networks", 2008). Nodes move to their best neighbouring community until no move improves the
objective. Each community is then contracted to one node, and this repeats until no merge helps.

Modularity favours larger communities as the graph grows, so the objective is instead the constant
Potts model (Traag et al., "Narrow scope for resolution-limit-free community detection", 2011), with
degrees as node weights. Each pair in a community contributes its edge weight minus the product of
its degrees divided by a fixed scale. This does not depend on the rest of the graph.

Moves involving different communities are therefore independent and do not each need a full pass
over the graph. Nearby communities are partitioned into blocks of bounded size, and each task
optimizes its block to convergence. Joins then find cross-block moves, and the two phases alternate
until neither finds a move.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    every,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from lineloom.errors import require_positive
from lineloom.functions.names import split_name
from lineloom.graph.links import symmetrize, distinct_nodes
from lineloom.graph.merging import compose_merges, relabel
from lineloom.graph.passes import keep, materialize_compacted, keep_with_measures
from lineloom.graph.sweeps import OPTIMIZED_BLOCK_SCHEMA, optimize_block
from lineloom.scaling.joins import Sized, lookup_join
from lineloom.scratch import materialize, materialize_as_parquet

# Use integer weights so that sums do not depend on row order.
LINK_WEIGHT = 100
# Edges to high-degree nodes are less informative. Above this degree they are downweighted
# proportionally, so that a widely read table does not merge all domains into one.
HUB_DEGREE = 10
DOMAIN_LINKS = 500
# Approximate number of nodes and edges that a task holds in memory at once.
BLOCK_ROWS = 100_000
# Regions only determine the initial block assignment. Nodes can still move across regions.
REGION_PASSES = 6
REGION_SCALE = 3_000_000


def propose_domains(links: DataFrame, domain_links: int = DOMAIN_LINKS) -> DataFrame:
    """Label each object with its community's smallest name, size and most common schema."""
    members = materialize(detect_communities(links, domain_links))
    schema = split_name(col("object_name"))[1]
    summaries = (
        members.groupBy("group", schema.alias("schema"))
        .agg(F.min("object_name").alias("first"), count("*").alias("objects"))
        .groupBy("group")
        .agg(
            F.min("first").alias("community_name"),
            F.sum("objects").alias("community_size"),
            F.min(struct(-col("objects"), "schema"))["schema"].alias("proposed_domain"),
            (F.max("objects") / F.sum("objects")).alias("domain_share"),
        )
    )
    return lookup_join(members, summaries, ["group"]).drop("group")


def detect_communities(links: DataFrame, domain_links: int = DOMAIN_LINKS) -> DataFrame:
    """Assign each ``object_name`` an arbitrary community id in ``group``, ignoring edge direction.

    ``domain_links`` sets the resolution: a community with that many links gains no more objects.
    """
    require_positive(domain_links=domain_links)
    scale = 2 * domain_links * LINK_WEIGHT
    edges = _build_weighted_links(links)
    regions = None
    merges = []
    while True:
        nodes, num_blocks = _build_adjacency_lists(edges, scale)
        if regions is None:
            regions = _assign_regions(nodes, num_blocks)
        assignments, quality = _settle(nodes, regions, num_blocks, scale)
        merges.append(assignments.bounding(assignments.rows.select("node", "group")))
        if not quality:
            break
        regions = assignments.rows.groupBy("group").min("region").toDF("node", "region")
        grouped_edges = relabel(edges, merges[-1]).groupBy("src", "dst")
        edges = keep(grouped_edges.agg(F.sum("weight").alias("weight"))).rows
    names = (
        distinct_nodes(links)
        .toDF("object_name")
        .withColumn("node", xxhash64("object_name"))
    )
    return names.join(compose_merges(merges), "node").drop("node")


def _build_weighted_links(links: DataFrame) -> DataFrame:
    """Build weighted edges in both directions, using hashed names as node ids."""
    hashed = links.select(xxhash64("src").alias("src"), xxhash64("dst").alias("dst"))
    edges = symmetrize(hashed).distinct()
    degrees = edges.groupBy("src").count()
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges, degrees.toDF(endpoint, f"{endpoint}_degree"), [endpoint]
        )
    max_degree = greatest("src_degree", "dst_degree", lit(HUB_DEGREE))
    weight = ceil(LINK_WEIGHT * HUB_DEGREE / max_degree)
    return keep(edges.select("src", "dst", weight.alias("weight"))).rows


def _build_adjacency_lists(edges: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """Return each ``node`` with its ``degree`` and adjacency list (``ties``), and the block count.

    A node whose degree reaches ``scale`` lowers the objective by sharing a community. Its edges
    count towards degrees but are omitted from the lists, so no list is longer than ``scale``.
    """
    degrees = edges.groupBy("src").agg(F.sum("weight").alias("degree"))
    high_degree_nodes = Sized.of(degrees.filter(col("degree") >= scale))
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges,
            high_degree_nodes.for_join().toDF(endpoint, f"heavy_{endpoint}"),
            [endpoint],
            "left",
        )
    is_eligible = (col("src") != col("dst")) & isnull("heavy_src") & isnull("heavy_dst")
    nodes = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("degree"),
        collect_list(when(is_eligible, struct("dst", "weight"))).alias("ties"),
    )
    nodes = materialize_as_parquet(nodes.withColumn("rows", size("ties") + 1))
    return nodes, (nodes.agg(F.sum("rows")).first()[0] or 0) // BLOCK_ROWS + 1


def _assign_regions(nodes: DataFrame, num_blocks: int) -> DataFrame:
    """Assign each ``node`` a ``region`` that fits in a block and holds most of its neighbours."""
    if num_blocks == 1:
        return nodes.select("node", col("node").alias("region"))
    edges = nodes.select(col("node").alias("src"), inline("ties"))
    merges = []
    for _ in range(REGION_PASSES):
        if merges:
            grouped_edges = relabel(edges, merges[-1]).groupBy("src", "dst")
            edges = materialize_compacted(
                grouped_edges.agg(F.sum("weight").alias("weight"))
            ).rows
        merges.append(materialize_compacted(_merge_closest_neighbours(edges)))
    assignments = nodes.join(compose_merges(merges), "node", "left")
    assignments = materialize(
        assignments.select("node", "rows", coalesce("group", "node").alias("group"))
    )
    split_counts = assignments.groupBy("group").agg(
        ceil(F.sum("rows") / BLOCK_ROWS).alias("parts")
    )
    region = xxhash64("group", pmod("node", "parts")).alias("region")
    return lookup_join(assignments, split_counts, ["group"]).select("node", region)


def _merge_closest_neighbours(edges: DataFrame) -> DataFrame:
    """Merge each node with the neighbour that has the highest degree-normalized edge weight."""
    degrees = materialize_compacted(
        edges.groupBy("src").agg(F.sum("weight").alias("degree"))
    )
    for endpoint in ("dst", "src"):
        edges = lookup_join(
            edges, degrees.for_join().toDF(endpoint, f"{endpoint}_degree"), [endpoint]
        )
    normalized_weight = col("weight") / (
        col("src_degree").cast("double") * col("dst_degree")
    )
    is_candidate = (col("src") != col("dst")) & (normalized_weight * REGION_SCALE > 1)
    sort_key = struct(normalized_weight, col("src").bitwiseXOR(col("dst")), "dst")
    closest = coalesce(F.max(when(is_candidate, sort_key))["dst"], "src")
    parents = materialize_compacted(
        edges.groupBy("src").agg(closest).toDF("node", "group")
    )
    # Resolve mutual selections to the smaller node id, then propagate it by pointer jumping.
    grandparents = lookup_join(
        parents.rows, parents.for_join().toDF("group", "next"), ["group"]
    )
    resolved = materialize_compacted(
        grandparents.select("node", least("group", "next").alias("group"))
    )
    return compose_merges([resolved, resolved])


def _settle(
    nodes: DataFrame, regions: DataFrame, num_blocks: int, scale: int
) -> tuple[Sized, int]:
    """Start from singleton communities (quality 0) and move nodes until no move improves quality."""
    assignments = nodes.join(regions, "node").withColumn("group", col("node"))
    quality = F.sum(col("own").cast("decimal(38)"))
    while True:
        optimized_blocks = (
            assignments.withColumns(
                {"block": pmod("region", num_blocks), "seed": xxhash64("node")}
            )
            .repartition(num_blocks, "block")
            .groupBy("block")
            .applyInArrow(
                lambda block: optimize_block(block, scale), OPTIMIZED_BLOCK_SCHEMA
            )
        )
        converged, metrics = keep_with_measures(optimized_blocks, quality=quality)
        if (
            num_blocks == 1
            or (
                moves := materialize_compacted(
                    _compatible(_find_cross_block_moves(converged, scale))
                )
            ).is_empty
        ):
            return converged, int(metrics["quality"] or 0)
        updated_assignments = converged.rows.join(
            moves.for_join(), "node", "left"
        ).select(
            "node",
            coalesce("choice", "group").alias("group"),
            coalesce("choice_region", "region").alias("region"),
        )
        assignments = nodes.join(updated_assignments, "node")


def _find_cross_block_moves(settled: Sized, scale: int) -> DataFrame:
    """Find each node's best target community (``choice``) in another block, if its gain is positive."""
    node_columns = ["node", "degree", "group"]
    cross_block_edges = settled.rows.select(*node_columns, "own", inline("outside"))
    targets = settled.for_join().select("node", "group", "mass", "region")
    score = F.sum("weight") * scale - col("degree").cast("decimal(18)") * col("mass")
    return (
        lookup_join(
            cross_block_edges, targets.toDF("dst", "choice", "mass", "region"), ["dst"]
        )
        .groupBy(*node_columns, "own", "choice", "mass")
        .agg((score - col("own")).alias("gain"), F.min("region").alias("choice_region"))
        .filter(col("gain") > 0)
        .groupBy(*node_columns)
        .agg(F.max(struct("gain", "choice", "choice_region")).alias("best"))
        .select(*node_columns, "best.*")
    )


def _compatible(moves: DataFrame) -> DataFrame:
    """Select moves that are guaranteed to improve quality when applied together.

    Each community either gains or loses nodes, as determined by its highest-gain move. A move's gain
    must also exceed its worst-case loss from higher-gain moves with the same source or target
    community. The move with the highest overall gain is always selected.
    """
    endpoints = moves.select(
        "*", posexplode(array("group", "choice")).alias("enters", "place")
    )
    gain_window = Window.partitionBy("place").orderBy(desc("gain"), desc("node"))
    endpoints = endpoints.withColumn(
        "agrees", first("enters").over(gain_window) == col("enters")
    )
    preceding_degree_sum = F.sum(when(col("agrees"), col("degree"))).over(
        gain_window
    ) - col("degree")
    return (
        endpoints.withColumn(
            "loss", col("degree").cast("decimal(18)") * preceding_degree_sum
        )
        .groupBy("node", "gain", "choice", "choice_region")
        .agg((every("agrees") & (col("gain") > F.sum("loss"))).alias("sure"))
        .filter("sure")
        .select("node", "choice", "choice_region")
    )
