"""Following links to any depth. Each pass carries on only what changed in the one before."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, every, lit

from lineloom.graph.links import reverse
from lineloom.graph.passes import (
    UnionAccumulator,
    keep,
    materialize_as_table,
    materialize_with_subset,
    reset_size_estimate,
)
from lineloom.scaling.joins import TILE_ROWS, Sized, lookup_join, scatter, tiled_join
from lineloom.scratch import materialize

VISIT_KEY = ["origin", "node"]
# Sifting the visited pairs takes two more passes, which pay once they outweigh a hop this much.
PREFILTER_RATIO = 8


@dataclass(frozen=True)
class Leg:
    """Links that many origins may follow from one node.

    At a hub, few rows on either side make a huge number of pairs, which adaptive execution does not
    foresee. So the links of ``hubs`` are kept apart, already shared among all tasks.
    """

    links: DataFrame
    hubs: Sized | None = None
    hub_links: DataFrame | None = None

    @classmethod
    def splitting_hubs(cls, links: DataFrame) -> "Leg":
        degrees = links.groupBy("src").count()
        hubs = Sized.of(degrees.filter(col("count") > TILE_ROWS).select("src"))
        if hubs.is_empty:
            return cls(links)
        ordinary = lookup_join(links, hubs.for_join(), ["src"], "left_anti")
        of_hubs = lookup_join(links, hubs.for_join(), ["src"], "left_semi")
        return cls(materialize(ordinary), hubs, materialize(scatter(of_hubs)))

    def follow(self, rows: Sized) -> DataFrame:
        """Move each row from its ``node`` to the far end of each of the node's links."""
        if self.hubs is None:
            return _follow_links(rows.for_join(), self.links)
        if rows.is_small:
            return _follow_links(
                rows.for_join(), self.links.unionByName(self.hub_links)
            )
        at_hubs = lookup_join(
            rows.rows, self.hubs.for_join().toDF("node"), ["node"], "left_semi"
        )
        return _follow_links(rows.rows, self.links).unionByName(
            _follow_links(at_hubs, self.hub_links, tiled=True)
        )


def breadth_first_search(seeds: DataFrame, *legs: DataFrame) -> DataFrame:
    """The least ``hops`` from each ``origin`` to each ``node`` it reaches; 0 for the seeds.

    Args:
        seeds: rows of ``origin`` and ``node``. An origin may start at many nodes.
        legs: tables of links. One hop follows a link of each in turn.
    """
    return _search(seeds, list(map(Leg.splitting_hubs, legs)))


def find_reachable(starts: DataFrame, *legs: DataFrame) -> DataFrame:
    """The least ``hops`` to each ``node`` from any of the starts. No link is followed twice."""
    return _search(starts.withColumn("origin", lit(0)), list(map(Leg, legs))).drop(
        "origin"
    )


def prune_dead_ends(goals: DataFrame, *legs: DataFrame) -> list[DataFrame]:
    """The legs without the links from which no goal ``node`` can be reached.

    This search visits each node once. A search from many origins would walk every dead end
    behind a hub once for each of them.
    """
    backwards = [reverse(leg) for leg in reversed(legs)]
    useful = find_reachable(goals, *backwards).select("node")
    pruned: list[DataFrame] = []
    for leg in reversed(legs):
        pruned.insert(
            0, materialize(lookup_join(leg, useful.toDF("dst"), ["dst"], "left_semi"))
        )
        useful = pruned[0].select("src").distinct()
    return pruned


def propagate_until_stable(
    values: DataFrame,
    offers: Callable[[DataFrame, DataFrame], DataFrame],
    merge: Callable[[Column], Column],
) -> DataFrame:
    """Let nodes pass values to each other until none changes.

    Once only a few of many nodes are still offered anything, the others are no longer rewritten.

    Args:
        values: the starting rows of ``node`` and ``value``, one per node.
        offers: given the rows that just changed and all rows, the values sent to other nodes.
        merge: an aggregate, such as ``min``, for which repeats and order make no difference.
    """
    stored = changed = keep(values)
    values, recent = stored.rows, stored.rows.limit(0)
    while not changed.is_empty:
        offered = offers(changed.for_join(), values)
        nodes = offered.select("node").union(recent.select("node")).distinct()
        if (
            stored.is_small
            or not changed.is_small
            or not (touched := keep(nodes)).is_small
        ):
            stored, changed = _merge_offers(values, offered, merge)
            values, recent = stored.rows, stored.rows.limit(0)
        else:
            own = values.join(touched.for_join(), "node", "left_semi")
            merged, changed = _merge_offers(own, offered, merge)
            recent = merged.rows
            values = stored.rows.join(
                touched.for_join(), "node", "left_anti"
            ).unionByName(recent)
    return values


def send_messages(links: DataFrame, values: DataFrame) -> DataFrame:
    """Each node's value, offered to the nodes that its links lead to."""
    return _follow_links(values.select("node", "value"), links)


def closure(links: DataFrame) -> DataFrame:
    """The least ``hops`` from every ``origin`` to every other ``node`` that it reaches."""
    beyond_first = breadth_first_search(links.toDF("origin", "node"), links)
    others = beyond_first.filter(col("origin") != col("node"))
    return others.withColumn("hops", col("hops") + 1)


def _merge_offers(
    values: DataFrame, offered: DataFrame, merge: Callable[[Column], Column]
) -> tuple[Sized, Sized]:
    """Each node's value merged with those offered to it, and the rows that this has changed."""
    merged = (
        values.withColumn("before", col("value"))
        .unionByName(offered, allowMissingColumns=True)
        .groupBy("node")
        .agg(merge(col("value")).alias("value"), F.max("before").alias("before"))
        .select("node", "value", equal_null("value", "before").alias("settled"))
    )
    everything, changed = materialize_with_subset(merged, ~col("settled"))
    return everything.bounding(everything.rows.drop("settled")), changed


def _search(seeds: DataFrame, legs: list[Leg]) -> DataFrame:
    frontier = keep(seeds.select(*VISIT_KEY).distinct())
    reached = UnionAccumulator(frontier.rows.withColumn("hops", lit(0)))
    reached_bytes = frontier.size_bytes
    for hops in count(1):
        visited = Sized(reached.rows.select(*VISIT_KEY), reached_bytes)
        if frontier.is_empty:
            return (
                reached.rows if visited.is_small else reset_size_estimate(reached.rows)
            )
        for leg in legs[:-1]:
            frontier = keep(leg.follow(frontier).distinct())
        sift = (
            not visited.is_small
            and reached_bytes > PREFILTER_RATIO * frontier.size_bytes
        )
        unvisited = _unvisited(legs[-1].follow(frontier), visited.rows, sift)
        if frontier.is_small:
            found = frontier = keep(unvisited)
        else:
            found = materialize_as_table(unvisited)
            # Pairs compress so well that the table's size would pass them for a broadcast.
            frontier = found.bounding(reset_size_estimate(found.rows))
        reached.add(found.rows.withColumn("hops", lit(hops)))
        reached_bytes += frontier.size_bytes


def _unvisited(arrivals: DataFrame, earlier: DataFrame, sift: bool) -> DataFrame:
    """The distinct pairs that no earlier hop has reached.

    With ``sift``, only earlier pairs at the arrivals' nodes are shuffled, if these nodes are few.
    """
    if sift:
        arrivals = keep(arrivals.distinct()).rows
        nodes = Sized.of(arrivals.select(F.hash("node").alias("mark")).distinct())
        if nodes.is_small:
            earlier = earlier.join(
                nodes.for_join(), F.hash("node") == col("mark"), "left_semi"
            )
    return (
        arrivals.withColumn("is_new", lit(True))
        .unionByName(earlier.withColumn("is_new", lit(False)))
        .groupBy(*VISIT_KEY)
        .agg(every("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _follow_links(rows: DataFrame, links: DataFrame, tiled: bool = False) -> DataFrame:
    leaving = rows.withColumnRenamed("node", "src")
    moved = tiled_join(leaving, links, ["src"]) if tiled else leaving.join(links, "src")
    return moved.drop("src").withColumnRenamed("dst", "node")
