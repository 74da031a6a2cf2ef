"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

1. Each text is a *node*, indexed by each coordinate-value pair of its signature. Nodes with
   identical shingle sets are deduplicated.
2. Prefix filtering: with posting lists ordered by length, two nodes with enough collisions share a
   list in both of their prefixes. Boilerplate yields the longest lists, which most prefixes omit.
3. Prefix lists with the same most central node, their *leader*, are merged into a candidate *unit*,
   so the many posting lists of one near-duplicate group are processed together.
4. Tasks count the collisions within each unit and verify the matches on the full shingle sets.
   They return one label per node rather than pairs.
5. The connected components of the labels are the near-duplicate groups.
6. A large unit is split into tiles with the leader replicated to each, so the cost is linear for a
   group whose members all match the leader. Members of different tiles are compared only if the
   exact bound in ``strays`` cannot rule out an additional edge between them.
"""

import hashlib
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from lineloom.errors import SettingsError, require_positive
from lineloom.graph.components import compute_component_merges
from lineloom.graph.merging import compose_merges
from lineloom.graph.passes import materialize_compacted, materialize_with_metric
from lineloom.llm.batches import map_cells, map_texts
from lineloom.llm.corpus import to_keyed_records, unwrap_records, utf8_bytes
from lineloom.llm.minhash import (
    SimilarityConfig,
    merge_near_duplicate_labels,
    shingle_sets,
    compute_signatures,
)
from lineloom.llm.strays import find_unresolved_members
from lineloom.llm.words import mix64
from lineloom.scaling.joins import Sized, lookup_join, get_shuffle_partitions
from lineloom.scratch import materialize, materialize_as_parquet

TILE_SHINGLES = 400_000
NODE_OVERHEAD_SHINGLES = 256
LARGE_UNIT_THRESHOLD = 256
MIN_TILE_MEMBERS = 64

UNIT_MEMBER_KEY = ["leader", "node"]
SKETCH_SCHEMA = (
    "n_shingles bigint, fingerprint binary, signature array<bigint>, marks binary"
)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    A component contains all rows that are transitively connected as near-duplicates, and is
    identified by its smallest id. Exactly one row per component is kept, even with duplicate rows;
    null ids sort last. Null texts and texts without words never match. Texts are not truncated.
    Empty input returns an empty result. ``tile_shingles`` bounds per-task memory and does not
    affect the result.
    """
    groups = _find_components(
        to_keyed_records(docs, text=utf8_bytes()), similarity, tile_shingles
    )
    return groups.select(
        col("key.id").alias("doc_id"),
        "n_shingles",
        col("first.id").alias("component_id"),
        (col("key") == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` keeps, with their columns unchanged."""
    rows = to_keyed_records(docs, text=utf8_bytes())
    groups = _find_components(rows, similarity, tile_shingles)
    duplicate_keys = Sized.of(groups.filter(col("key") != col("first")).select("key"))
    return unwrap_records(rows.join(duplicate_keys.for_join(), "key", "left_anti"))


def _find_components(
    rows: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and its component's smallest key (``first``)."""
    require_positive(tile_shingles=tile_shingles, **vars(similarity))
    if similarity.percent > 100:
        raise SettingsError("percent must be at most 100")
    sketch = map_texts(
        col("text"), partial(_compute_sketches, similarity=similarity), SKETCH_SCHEMA
    )
    keyed_sketches = rows.select("key", sketch.alias("sketch")).select(
        "key", "sketch.*"
    )
    sketches = materialize_as_parquet(
        keyed_sketches.withColumn("node", monotonically_increasing_id())
    )
    distinct_sets = materialize_as_parquet(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(F.min("node").alias("node"), F.min("key").alias("first"))
    )
    # Dropping exact duplicates any earlier would require shuffling all signatures.
    prefixes = _prefix_postings(sketches, similarity).join(
        distinct_sets, "node", "left_semi"
    )
    units = _build_candidate_units(materialize_as_parquet(prefixes), similarity)
    enriched_units = materialize_compacted(
        units.join(sketches.drop("signature", "fingerprint"), "node")
    )
    members = _assign_tiles(enriched_units.rows, tile_shingles)
    groups = _cluster_members(
        _with_texts(members, rows, similarity), similarity, tile_shingles
    )
    return lookup_join(
        sketches,
        _get_component_representatives(distinct_sets, groups),
        ["fingerprint"],
        "left",
    ).select("key", "n_shingles", coalesce("first", "key").alias("first"))


def _prefix_postings(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each node's shared tokens, excluding its ``min_collisions - 1`` most frequent ones."""
    nodes = sketches.filter(col("n_shingles") > 0)
    postings = nodes.select("node", explode("signature").alias("token"))
    token_counts = (
        postings.groupBy("token")
        .agg(count("*").alias("length"))
        .filter(col("length") > 1)
    )
    rank_window = Window.partitionBy("node").orderBy(desc("length"), "token")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = lookup_join(postings, token_counts, ["token"]).select(
        "node",
        "token",
        row_number().over(rank_window).alias("rank"),
        F.sum(log("length")).over(unbounded_window).alias("centrality"),
    )
    return ranked.filter(col("rank") >= similarity.min_collisions).drop("rank")


def _build_candidate_units(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a (``leader``, ``node``) pair for every unit member, including the leader itself.

    Where members of a group differ from its leader, they form additional posting lists with other
    leaders. Each leader's lists are therefore reassigned to its parent (``chief``), the most
    frequent leader in its own prefix. Nodes that share enough tokens with the original leader to
    differ from the parent's group, such as near-duplicates within a template, also stay in its unit.
    """
    leaders = (
        prefixes.groupBy("token")
        .agg(
            F.max(struct("centrality", "node")).alias("most"),
            count("*").alias("length"),
        )
        .filter(col("length") > 1)
        .select("token", col("most.node").alias("leader"))
    )
    overlap_counts = materialize_compacted(
        lookup_join(prefixes, leaders, ["token"]).groupBy(*UNIT_MEMBER_KEY).count()
    )
    parent_leader = F.max(struct("count", "leader"))["leader"]
    parents = overlap_counts.bounding(
        overlap_counts.rows.groupBy("node").agg(parent_leader).toDF("leader", "chief")
    )
    with_parents = lookup_join(overlap_counts.rows, parents.for_join(), ["leader"])
    allowed_difference = similarity.coordinates * (100 - similarity.percent) / 100
    retained_leader = when(col("count") >= allowed_difference / 2, col("leader"))
    assignments = with_parents.withColumn(
        "leader", explode(array_compact(array("chief", retained_leader)))
    )
    return (
        assignments.select("leader", explode(array("node", "leader")))
        .toDF(*UNIT_MEMBER_KEY)
        .distinct()
    )


def _assign_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign members to tiles, adding the unit's tile count (``tiles``) and a ``cell`` key."""
    num_tiles = _tile_count(lit(True), tile_shingles, get_shuffle_partitions(members))
    units = members.groupBy("leader").agg(num_tiles.alias("tiles"))
    is_leader = col("node") == col("leader")
    tiled = _distribute_to_tiles(
        lookup_join(members, units, ["leader"]), "tile", "tiles", to_all=is_leader
    )
    return tiled.withColumn("cell", xxhash64("leader", "tile"))


def _distribute_to_tiles(
    members: DataFrame, tile_col: str, tile_count_col: str, to_all: Column
) -> DataFrame:
    """Hash each member to one tile, or replicate it to every tile where ``to_all`` is true."""
    all_tiles = sequence(lit(0), col(tile_count_col) - 1)
    hashed_tile = array(pmod(xxhash64("node"), tile_count_col))
    return members.withColumn(
        tile_col, explode(when(to_all, all_tiles).otherwise(hashed_tile))
    )


def _tile_count(condition: Column, tile_shingles: int, num_tasks: int) -> Column:
    """Return the tile count for the members matching ``condition``, at most one per member.

    The memory budget sets the minimum. Large units may be split further, into up to ``num_tasks``.
    """
    weight = least(col("n_shingles") + NODE_OVERHEAD_SHINGLES, lit(tile_shingles))
    tiles_for_memory = ceil(F.sum(when(condition, weight)) / tile_shingles)
    member_count = count_if(condition)
    tiles_for_parallelism = least(
        floor(member_count / MIN_TILE_MEMBERS), lit(num_tasks)
    )
    return greatest(
        tiles_for_memory,
        when(member_count > LARGE_UNIT_THRESHOLD, tiles_for_parallelism),
    )


def _with_texts(
    members: DataFrame, rows: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune members by signature, then join the remaining candidates to their texts."""
    prune = partial(_prune_candidates, similarity=similarity)
    candidates = materialize_compacted(
        map_cells(members, prune, members.drop("marks").schema)
    ).rows
    candidate_docs = rows.join(
        Sized.of(candidates.select("key")).for_join(), "key", "left_semi"
    )
    return candidates.join(candidate_docs.select("key", "text"), "key").drop("key")


def _cluster_members(
    members: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> Sized:
    """Map each ``node`` to its connected component (``group``), within and across tiles."""

    def label_cells(cells: DataFrame) -> DataFrame:
        return map_cells(
            cells, partial(_label_local_components, similarity=similarity), cells.schema
        )

    is_tiled = col("tiles") > 1
    local_labels = label_cells(members.withColumn("label", col("node")))
    local_labels = local_labels.withColumn("text", when(is_tiled, col("text")))
    local_labels, tiled_row_count = materialize_with_metric(
        local_labels, count_if(is_tiled)
    )
    groups = _find_connected_components(local_labels)
    if not tiled_row_count:
        return groups
    tiles = local_labels.filter(is_tiled).select("cell", "leader", "node", "text")
    unresolved = find_unresolved_members(tiles, groups, similarity)
    if unresolved.is_empty:
        return groups
    cells = tiles.drop("cell").join(
        _build_cross_tile_cells(unresolved.rows, tile_shingles), UNIT_MEMBER_KEY
    )
    return _find_connected_components(
        label_cells(cells).select("node", "label").union(groups.rows)
    )


def _build_cross_tile_cells(unresolved: DataFrame, tile_shingles: int) -> DataFrame:
    """Tile a unit's probe (``seeks``) and other rows separately, with a ``cell`` per tile pair."""
    is_probe = col("seeks")
    tasks_per_side = isqrt(get_shuffle_partitions(unresolved))
    grids = unresolved.groupBy("leader").agg(
        _tile_count(is_probe, tile_shingles, tasks_per_side).alias("rows"),
        _tile_count(~is_probe, tile_shingles, tasks_per_side).alias("columns"),
    )
    cells = lookup_join(unresolved, grids.dropna(), ["leader"])
    cells = _distribute_to_tiles(
        _distribute_to_tiles(cells, "row", "rows", to_all=~is_probe),
        "column",
        "columns",
        to_all=is_probe,
    )
    return cells.select(
        *UNIT_MEMBER_KEY, "label", xxhash64("leader", "row", "column").alias("cell")
    )


def _find_connected_components(labels: DataFrame) -> Sized:
    """Map each ``node`` to its ``group``, treating nodes that share a ``label`` as connected."""
    labels = materialize_compacted(labels.select("node", "label")).rows
    initial_groups = materialize_compacted(
        labels.groupBy("node").agg(F.min("label").alias("group"))
    )
    edges = (
        labels.join(initial_groups.for_join(), "node")
        .select("group", "label")
        .toDF("src", "dst")
    )
    cross_group_edges = materialize_compacted(
        edges.filter(col("src") != col("dst")).distinct()
    )
    if cross_group_edges.is_empty:
        return initial_groups
    return materialize_compacted(
        compose_merges(
            [initial_groups, *compute_component_merges(cross_group_edges.rows)]
        )
    )


def _get_component_representatives(
    distinct_sets: DataFrame, groups: Sized
) -> DataFrame:
    """Map each shingle set's ``fingerprint`` to the smallest key in its component (``first``)."""
    assignments = distinct_sets.join(groups.for_join(), "node", "left")
    assignments = materialize(
        assignments.withColumn("group", coalesce("group", "node"))
    )
    representatives = assignments.groupBy("group").agg(F.min("first").alias("first"))
    return lookup_join(
        assignments.select("fingerprint", "group"), representatives, ["group"]
    ).drop("group")


def _compute_sketches(texts: list[bytes], similarity: SimilarityConfig) -> pa.Array:
    """Compute the ``SKETCH_SCHEMA`` columns. ``marks`` is a one-byte hash of each coordinate."""
    sets = shingle_sets(texts, similarity.shingle_words)
    signatures = compute_signatures(sets, similarity.coordinates)
    columns = {
        "n_shingles": list(map(len, sets)),
        "fingerprint": [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
        "signature": list(signatures.view(np.int64)),
        "marks": list(map(bytes, mix64(signatures).astype(np.uint8))),
    }
    return pa.record_batch(columns).to_struct_array()


def _prune_candidates(block: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """In single-tile units, drop members with too few collisions against all others combined."""
    byte_signatures = np.frombuffer(
        b"".join(block["marks"].to_pylist()), np.uint8
    ).reshape(len(block), -1)
    cell_indices = np.unique(block["cell"].to_numpy(), return_inverse=True)[1]
    bucket_offsets = (
        cell_indices[:, None] * similarity.coordinates
        + np.arange(similarity.coordinates)
    ) * 256
    _, bucket_indices, bucket_sizes = np.unique(
        bucket_offsets + byte_signatures, return_inverse=True, return_counts=True
    )
    collisions = np.count_nonzero(
        bucket_sizes[bucket_indices].reshape(byte_signatures.shape) > 1, axis=1
    )
    is_candidate = (collisions >= similarity.min_collisions) | (
        block["tiles"].to_numpy() > 1
    )
    return block.drop_columns("marks").filter(is_candidate)


def _label_local_components(block: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Set each row's ``label`` to the smallest node of its connected component in the block."""
    nodes, first_rows, node_of_row = np.unique(
        block["node"], return_index=True, return_inverse=True
    )
    sets = shingle_sets(
        block["text"].take(first_rows).to_pylist(), similarity.shingle_words
    )
    merged_labels = merge_near_duplicate_labels(
        sets, block["label"].to_numpy()[first_rows], similarity
    )
    _, min_node_indices, group_of_node = np.unique(
        merged_labels, return_index=True, return_inverse=True
    )
    labels = pa.array(nodes[min_node_indices][group_of_node][node_of_row])
    return block.set_column(block.schema.get_field_index("label"), "label", labels)
