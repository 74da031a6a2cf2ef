"""Prune candidate links between the tiles of a large unit without pairwise comparison.

A *stray* is a member that is not connected to its unit's leader. Pages that share a template can
produce millions of strays, each of which could still match a member of another tile.

A member's *deviations* are the symmetric difference of its shingles and the leader's. Its *loss*
is the leader's margin with itself minus the member's margin with the leader. Then

    margin(a, b) = margin(a, leader) - loss(b) + (100 + percent) * deviations shared by a and b.

A stray can therefore only match a member whose gain from shared deviations exceeds its loss. At
most, a member shares the leader shingles it lacks and its extra shingles that also occur in another
group. This is an upper bound on the gain, so pruning introduces no false negatives.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when, zeroifnull

from lineloom.graph.passes import materialize_compacted
from lineloom.llm.batches import map_cells
from lineloom.llm.minhash import SimilarityConfig, shingle_sets
from lineloom.llm.words import lengths_to_offsets
from lineloom.scaling.joins import Sized, lookup_join
from lineloom.scratch import materialize_as_parquet

MEMBER_COLUMNS = ["leader", "node", "label"]
COMPARISON_SCHEMA = """
    leader bigint, node bigint, label bigint, stray boolean,
    n_shingles bigint, shortfall bigint, loss bigint, shared bigint, posted array<bigint>
"""


def find_unresolved_members(
    tiles: DataFrame, groups: Sized, similarity: SimilarityConfig
) -> Sized:
    """Return members that may still link to another group, with their own group as ``label``.

    ``tiles`` has columns ``cell``, ``leader``, ``node`` and ``text``, with the leader in each cell.
    Every such link joins a stray (``seeks`` true) to a row in the same unit with ``seeks`` false.
    """
    members = tiles.join(groups.for_join().toDF("node", "label"), "node")
    members = lookup_join(members, groups.for_join().toDF("leader", "home"), ["leader"])
    members = members.withColumn("stray", col("label") != col("home"))
    units_with_strays = materialize_compacted(
        members.filter("stray").select("leader").distinct()
    )
    if units_with_strays.is_empty:
        return units_with_strays
    members = lookup_join(
        members, units_with_strays.for_join(), ["leader"], "left_semi"
    )
    compare = partial(_compare_with_leaders, similarity=similarity)
    comparisons = materialize_as_parquet(map_cells(members, compare, COMPARISON_SCHEMA))
    return materialize_compacted(
        _select_candidate_members(
            materialize_compacted(_add_max_gain(comparisons, similarity)).rows
        )
    )


def _select_candidate_members(members: DataFrame) -> DataFrame:
    """Select strays that could reach the similarity threshold, and their candidate matches."""
    shortfall = col("shortfall")
    net_gain = col("gain") - col("loss")
    is_candidate_stray = col("stray") & (shortfall <= col("gain"))
    unit_bounds = members.groupBy("leader").agg(
        F.min(when(is_candidate_stray, shortfall)).alias("least_needed"),
        F.max(net_gain).alias("most_offered"),
    )
    members = lookup_join(members, unit_bounds, ["leader"])
    probes = members.filter(is_candidate_stray & (shortfall <= col("most_offered")))
    targets = members.filter(net_gain >= col("least_needed"))
    candidates = probes.withColumn("seeks", lit(True)).union(
        targets.select("*", lit(False))
    )
    return candidates.select(*MEMBER_COLUMNS, "n_shingles", "seeks")


def _add_max_gain(comparisons: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add ``gain``, an upper bound on the margin a member can gain from shared deviations."""
    join_keys = ["leader", "deviation"]
    postings = comparisons.select(*MEMBER_COLUMNS, explode("posted").alias("deviation"))
    deviations = postings.groupBy(*join_keys).agg(
        (F.min("label") < F.max("label")).alias("mixed")
    )
    shared_by_member = lookup_join(
        postings, deviations.filter("mixed"), join_keys, "left_semi"
    ).groupBy(*MEMBER_COLUMNS)
    gain = (col("shared") + zeroifnull("count")) * (100 + similarity.percent)
    return (
        comparisons.drop("posted")
        .join(shared_by_member.count(), MEMBER_COLUMNS, "left")
        .withColumn("gain", gain)
    )


def _compare_with_leaders(block: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare each member with its leader and return rows matching ``COMPARISON_SCHEMA``.

    Strays are below the similarity threshold, so ``shortfall`` is at least 1.
    """
    shingles = shingle_sets(block["text"].to_pylist(), similarity.shingle_words)
    shingles_by_node = dict(zip(block["node"].to_pylist(), shingles))
    leader_shingles = [
        shingles_by_node[leader] for leader in block["leader"].to_pylist()
    ]
    extra_shingles = [
        np.setdiff1d(*pair, assume_unique=True)
        for pair in zip(shingles, leader_shingles)
    ]
    sizes, leader_sizes, extra_counts = np.array(
        [[*map(len, sets)] for sets in (shingles, leader_shingles, extra_shingles)]
    )
    overlaps = sizes - extra_counts
    margins = similarity.margin(overlaps, sizes + leader_sizes)
    indexed_shingles = _select_shingles_to_index(
        block, np.concatenate(extra_shingles).view(np.int64), extra_counts
    )
    columns = {
        **{name: block[name] for name in [*MEMBER_COLUMNS, "stray"]},
        "n_shingles": sizes,
        "shortfall": np.maximum(-margins, 1),
        "loss": similarity.margin(leader_sizes, 2 * leader_sizes) - margins,
        "shared": leader_sizes
        - overlaps
        + extra_counts
        - indexed_shingles.value_lengths().to_numpy(),
        "posted": indexed_shingles,
    }
    return pa.table(columns)


def _select_shingles_to_index(
    block: pa.Table, deviations: np.ndarray, counts: np.ndarray
) -> pa.ListArray:
    """Return each member's extra shingles, excluding those known to be ``shared`` in this block.

    A shingle found in multiple groups here is still indexed for one member from each of two
    groups, so that other tiles can detect that it is shared.
    """
    leaders, labels = (
        np.repeat(block[name].to_numpy(), counts) for name in ("leader", "label")
    )
    order = np.lexsort([labels, deviations, leaders])
    is_run_start = np.ones(len(order) + 1, bool)
    is_run_start[1:-1] = (np.diff(deviations[order]) != 0) | (
        np.diff(leaders[order]) != 0
    )
    run_offsets = np.flatnonzero(is_run_start)
    min_label_idx = order[run_offsets[:-1]]
    max_label_idx = order[run_offsets[1:] - 1]
    should_index = np.empty(len(order), bool)
    should_index[order] = np.repeat(
        labels[min_label_idx] == labels[max_label_idx], np.diff(run_offsets)
    )
    should_index[min_label_idx] = should_index[max_label_idx] = True
    return pa.ListArray.from_arrays(
        lengths_to_offsets(should_index)[lengths_to_offsets(counts)],
        deviations[should_index],
    )
