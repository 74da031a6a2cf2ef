"""Find transitively redundant links, which a longer path already implies.

Each link gets a bidirectional search, forward from its source and backward from its target, until
the frontiers intersect or either is exhausted. A side with many more links to follow than the
other is deferred, so hubs are usually reached without being expanded, and no closure is built.

The state has one row per link and visited node. For each side it holds the node's ``depth``, if
that side has reached it, and its ``cost``, the number of transitions still to expand from it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from lineloom.graph.links import NumberedGraph, reverse
from lineloom.graph.passes import UnionAccumulator, keep
from lineloom.scaling.joins import Sized, lookup_join
from lineloom.schemas import FLOW_COLUMNS

LINK_KEY = ["src", "dst"]
DIRECTIONS = ["forward", "back"]
STATE_COLUMNS = [
    f"{side}_{field}" for side in DIRECTIONS for field in ("depth", "cost")
]
# A side with at most this many pending transitions is never deferred, which saves iterations.
CHEAP_EXPANSION_LIMIT = 8


def shortcuts(links: DataFrame) -> DataFrame:
    """Return each link that has an alternative path, with the length of the shortest one."""
    graph = NumberedGraph.of(links)
    transitions = Sized.of(_build_transitions(graph.links))
    visits = keep(_initial_visits(transitions.rows))
    intersections = UnionAccumulator(_find_frontier_intersections(visits.rows))
    while not visits.is_empty:
        visits = keep(_expand_frontiers(visits, transitions))
        intersections.add(_find_frontier_intersections(visits.rows))
    detours = intersections.rows.groupBy(*LINK_KEY).agg(F.min("hops"))
    return graph.named_links(detours).toDF(*FLOW_COLUMNS, "detour_hops")


def _build_transitions(links: DataFrame) -> DataFrame:
    """Return a transition per link and direction, with both nodes' degrees in that direction."""
    transitions = (
        links.withColumn("side", lit("forward"))
        .union(reverse(links).withColumn("side", lit("back")))
        .toDF("node", "next", "side")
    )
    degrees = transitions.groupBy("node", "side").count()
    transitions = lookup_join(
        transitions, degrees.toDF("node", "side", "choices"), ["node", "side"]
    )
    transitions = lookup_join(
        transitions, degrees.toDF("next", "side", "onward"), ["next", "side"], "left"
    )
    return transitions.fillna({"onward": 0})


def _initial_visits(transitions: DataFrame) -> DataFrame:
    """Seed each link's search at both endpoints, excluding the link itself from the cost."""
    is_forward = col("side") == "forward"
    return transitions.select(
        when(is_forward, col("node")).otherwise(col("next")).alias("src"),
        when(is_forward, col("next")).otherwise(col("node")).alias("dst"),
        "node",
        *_direction_state_columns(lit(0), col("choices") - 1),
    )


def _expand_frontiers(visits: Sized, transitions: Sized) -> DataFrame:
    """Drop finished searches and expand the rest by one hop in their chosen directions."""
    directions = visits.bounding(_choose_directions(visits.rows))
    active_visits = lookup_join(visits.rows, directions.for_join(), LINK_KEY)
    should_expand = {
        side: col(f"{side}_goes") & (col(f"{side}_cost") > 0) for side in DIRECTIONS
    }
    side = coalesce(
        *[when(condition, side) for side, condition in should_expand.items()]
    )
    depth = coalesce("forward_depth", "back_depth")
    is_direct_link = (depth == 0) & col("next").isin(col("src"), col("dst"))
    next_visits = (
        active_visits.withColumn("side", side)
        .join(transitions.for_join(), ["node", "side"])
        .filter(~is_direct_link)
        .select(
            *LINK_KEY,
            col("next").alias("node"),
            *_direction_state_columns(depth + 1, col("onward")),
        )
    )
    remaining_costs = {
        f"{side}_cost": when(condition, 0).otherwise(col(f"{side}_cost"))
        for side, condition in should_expand.items()
    }
    # Taking the minimum keeps a revisited node's depth and zero cost, so it is not expanded again.
    return (
        active_visits.withColumns(remaining_costs)
        .select(*next_visits.columns)
        .union(next_visits)
        .groupBy(*LINK_KEY, "node")
        .agg(*[F.min(column).alias(column) for column in STATE_COLUMNS])
    )


def _choose_directions(visits: DataFrame) -> DataFrame:
    """Choose the sides to expand for links whose frontiers have neither met nor been exhausted."""
    costs = [F.sum(f"{side}_cost") for side in DIRECTIONS]
    limit = greatest(least(*costs), lit(CHEAP_EXPANSION_LIMIT))
    is_open = (least(*costs) > 0) & (count(_detour_length()) == 0)
    expand_flags = [
        (cost <= limit).alias(f"{side}_goes")
        for side, cost in zip(DIRECTIONS, costs, strict=True)
    ]
    return (
        visits.groupBy(*LINK_KEY)
        .agg(is_open.alias("is_open"), *expand_flags)
        .filter("is_open")
    )


def _find_frontier_intersections(visits: DataFrame) -> DataFrame:
    return visits.select(*LINK_KEY, _detour_length().alias("hops")).dropna()


def _detour_length() -> Column:
    return col("forward_depth") + col("back_depth")


def _direction_state_columns(depth: Column, cost: Column) -> list[Column]:
    """Return the four state columns, populated for the row's ``side`` and null for the other."""
    return [
        when(col("side") == side, value).alias(f"{side}_{field}")
        for side in DIRECTIONS
        for field, value in (("depth", depth), ("cost", cost))
    ]
