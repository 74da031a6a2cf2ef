"""Exact set similarity joins and frequent pair mining on rows of ``owner`` and ``member``.

Only small sets are collected into a single row, and oversized sets are distributed across tasks,
so sets can be of any size.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from lineloom.scaling.joins import (
    TASK_ROWS,
    Sized,
    lookup_join,
    get_shuffle_partitions,
    tiled_join,
)
from lineloom.scaling.ordered import running_total
from lineloom.scratch import materialize, materialize_measured

BUCKETS_PER_TASK = 1_000
BUSY_BUCKET_ROWS = 50_000
# Sets up to this size have under four pairs per member, so counting is cheaper than pruning.
SMALL_SET_THRESHOLD = 8


def find_similar_sets(
    sets: DataFrame, min_similarity: Fraction, min_size: int
) -> DataFrame:
    """Find all owner pairs whose sets have a Jaccard similarity of at least ``min_similarity``.

    Input rows must be distinct. Uses prefix filtering: with members ordered by ascending
    frequency, similar sets must share a member of their prefixes (Xiao et al., "Efficient
    Similarity Joins for Near Duplicate Detection", WWW 2008). Very frequent members sort last,
    which avoids pairing all the sets that contain them.

    Returns ``owner_a``, ``owner_b``, ``shared`` and ``similarity``.
    """
    sets = materialize(sets)
    sizes = (
        sets.groupBy("owner")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    sized_sets = materialize(lookup_join(sets, sizes, ["owner"]))
    owners_per_member = sized_sets.groupBy("member").agg(count("*").alias("owners"))
    shared_members = lookup_join(
        sized_sets, owners_per_member.filter(col("owners") > 1), ["member"]
    )
    # Counting from the most frequent member gives an upper bound on the overlap remaining at
    # each position.
    ranked = running_total(
        shared_members.withColumn("rarity", -col("owners")),
        ["owner"],
        ["rarity", "member"],
        lit(1),
        "remaining",
    )
    prefixes = materialize(
        ranked.filter(_meets_min_ratio("remaining", "size", min_similarity))
    )
    candidates = materialize(_generate_candidate_pairs(prefixes, min_similarity))
    union_size = col("small_size") + col("large_size") - col("shared")
    return (
        tiled_join(
            candidates,
            sized_sets.select(col("owner").alias("small"), "member"),
            ["small"],
        )
        .join(
            sized_sets.select(col("owner").alias("large"), "member"),
            ["large", "member"],
        )
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared"))
        .withColumn("union", union_size)
        .filter(_meets_min_ratio("shared", "union", min_similarity))
        .select(
            least("small", "large").alias("owner_a"),
            greatest("small", "large").alias("owner_b"),
            "shared",
            (col("shared") / col("union")).alias("similarity"),
        )
    )


def find_frequent_pairs(sets: DataFrame, min_support: int) -> DataFrame:
    """Find all pairs of members that co-occur in at least ``min_support`` sets.

    Rows are deduplicated, and identical sets are merged into one weighted set. Small sets generate
    their pairs without a join. For large sets, infrequent members are pruned, and each remaining
    member defers its largest sets while their cumulative weight is below ``min_support``. A
    frequent pair must also occur outside the deferred sets, so they are never expanded into pairs
    for that member; they are only used to complete the counts of candidates found elsewhere.

    Returns ``member_a``, ``member_b``, ``owners``, and per-member counts ``owners_a``/``owners_b``.
    """
    member_lists = materialize(_collect_member_lists(sets))
    exploded = member_lists.withColumn("member", explode("members"))
    is_large = isnotnull("owner")
    member_counts = exploded.groupBy("member").agg(
        F.sum("weight").alias("total"),
        F.sum(when(is_large, col("weight")).otherwise(0)).alias("in_large"),
    )
    frequent_members = materialize(member_counts.filter(col("total") >= min_support))
    large_sets = exploded.filter(is_large).select("owner", "member", "weight")
    members = materialize(
        lookup_join(
            large_sets, frequent_members.filter("in_large > 0"), ["member"], "left_semi"
        )
    )

    largest_first = Window.partitionBy("member").orderBy(desc("owner.size"), "owner")
    deferred = materialize(
        members.withColumn("place", row_number().over(largest_first))
        .filter(col("place") < min_support)
        .withColumn("weight_so_far", F.sum("weight").over(largest_first))
        .filter(col("weight_so_far") < min_support)
        .select("owner", "member", "weight")
    )
    members_to_pair = materialize(
        members.join(deferred, ["owner", "member"], "left_anti")
    )

    pair_cols = ["member_a", "member_b"]
    left = members_to_pair.select("owner", "weight", col("member").alias("member_a"))
    right = members_to_pair.select("owner", col("member").alias("member_b"))
    candidates = (
        tiled_join(left, right, ["owner"])
        .select(*pair_cols, "weight")
        .union(
            exploded.filter(~is_large).select("member", explode("members"), "weight")
        )
        .filter(col("member_a") < col("member_b"))
        .groupBy(*pair_cols)
        .agg(F.sum("weight").alias("weight"))
    )
    for side in "ab":
        candidates = lookup_join(
            candidates,
            frequent_members.select(*_alias_for_side(side)),
            [f"member_{side}"],
        )
        candidates = candidates.filter(
            col("weight") + col(f"in_large_{side}") >= min_support
        )
    candidates = materialize(candidates)

    group_cols = [*pair_cols, "owners_a", "owners_b"]
    may_be_deferred = least("in_large_a", "in_large_b") > 0
    partial_counts = candidates.filter(may_be_deferred).select(*group_cols, "weight")
    adjusted_counts = (
        partial_counts.unionByName(
            _find_deferred_overlaps(
                partial_counts.select(*group_cols), deferred, members
            )
        )
        .groupBy(*group_cols)
        .agg(F.sum("weight").alias("owners"))
    )
    direct_counts = candidates.filter(~may_be_deferred).select(
        *group_cols, col("weight").alias("owners")
    )
    return direct_counts.unionByName(adjusted_counts).filter(
        col("owners") >= min_support
    )


def _meets_min_ratio(part: str, total: str, min_ratio: Fraction) -> Column:
    """Check ``part / total >= min_ratio`` using integers to avoid rounding at the threshold."""
    return col(part) * min_ratio.denominator >= col(total) * min_ratio.numerator


def _generate_candidate_pairs(
    prefixes: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Pair ``small`` and ``large`` sets whose maximum overlap could reach ``min_similarity``."""
    small, large = (
        prefixes.select("member", "owner", "size", "remaining").toDF(
            "member", side, f"{side}_size", f"{side}_remaining"
        )
        for side in ("small", "large")
    )
    min_overlap_ratio = min_similarity / (1 + min_similarity)
    small = small.filter(
        _meets_min_ratio("small_remaining", "small_size", 2 * min_overlap_ratio)
    )
    is_ordered = (col("small_size") < col("large_size")) | (
        (col("small_size") == col("large_size")) & (col("small") < col("large"))
    )
    return (
        tiled_join(small, large, ["member"])
        .withColumn("possible", least("small_remaining", "large_remaining"))
        .withColumn("both_sizes", col("small_size") + col("large_size"))
        .filter(
            is_ordered & _meets_min_ratio("possible", "both_sizes", min_overlap_ratio)
        )
        .select("small", "small_size", "large", "large_size")
        .distinct()
    )


def _collect_member_lists(sets: DataFrame) -> DataFrame:
    """Collect sets into arrays of distinct ``members``, counting identical sets in ``weight``.

    A small set becomes one array with a null ``owner``. A larger set, or any set in a hot bucket,
    has its fingerprint as ``owner`` and a single-element array for each member.
    """
    regular_sets, hot_sets = _split_oversized_sets(sets)
    owner_window = Window.partitionBy("owner")
    ordered_window = owner_window.orderBy("member")
    member = col("member")
    is_small = col("size") <= SMALL_SET_THRESHOLD
    capped_members = collect_list(when(col("place") <= SMALL_SET_THRESHOLD, member))
    aggregates = {**_fingerprint_aggregates(), "members": capped_members}
    regular_lists = (
        regular_sets.withColumn("place", dense_rank().over(ordered_window))
        .withColumn("previous", lag(member).over(ordered_window))
        .filter(~member.eqNullSafe(col("previous")))
        .withColumns({name: agg.over(owner_window) for name, agg in aggregates.items()})
        .filter(~is_small | isnull("previous"))
        .select(
            when(~is_small, struct(*_fingerprint_aggregates())).alias("owner"),
            when(is_small, col("members")).otherwise(array(member)).alias("members"),
            lit(1).alias("weight"),
        )
    )
    distinct_hot_sets = _deduplicate_sets(materialize(hot_sets.distinct()))
    return (
        regular_lists.union(distinct_hot_sets.select("owner", array(member), "weight"))
        .groupBy("owner", "members")
        .agg(F.sum("weight").alias("weight"))
    )


def _split_oversized_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into sets that fit in a single task and sets in hot buckets.

    Rows are counted per hash bucket of owners, so the counts table scales with the number of
    partitions rather than the number of owners.
    """
    bucket = pmod(xxhash64("owner"), BUCKETS_PER_TASK * get_shuffle_partitions(sets))
    bucketed = sets.select("owner", "member", bucket.alias("bucket"))
    counts, metrics = materialize_measured(
        bucketed.groupBy("bucket").count(), rows=F.sum("count")
    )
    hot_buckets = Sized.of(
        counts.filter(col("count") > BUSY_BUCKET_ROWS).select("bucket")
    ).for_join()
    regular_sets = lookup_join(bucketed, hot_buckets, ["bucket"], "left_anti").drop(
        "bucket"
    )
    hot_sets = lookup_join(bucketed, hot_buckets, ["bucket"], "left_semi").drop(
        "bucket"
    )
    # Duplicate rows compress so well that AQE would create partitions too large to sort.
    num_partitions = max(
        get_shuffle_partitions(sets), (metrics["rows"] or 0) // TASK_ROWS + 1
    )
    return regular_sets.repartition(num_partitions, "owner"), hot_sets


def _fingerprint_aggregates() -> dict[str, Column]:
    """Return aggregates for an order-independent set fingerprint: its size and a 128-bit hash."""
    hashes = {half: bit_xor(xxhash64(lit(half), "member")) for half in ("high", "low")}
    return {"size": count("*"), **hashes}


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate sets, using the fingerprint as ``owner`` and the set count as ``weight``."""
    representatives = (
        sets.groupBy("owner")
        .agg(
            struct(
                *[agg.alias(name) for name, agg in _fingerprint_aggregates().items()]
            ).alias("kind")
        )
        .groupBy("kind")
        .agg(F.min("owner").alias("owner"), count("*").alias("weight"))
    )
    deduplicated = lookup_join(sets, representatives, ["owner"])
    return deduplicated.select(col("kind").alias("owner"), "member", "weight")


def _alias_for_side(side: str) -> list[Column]:
    aliases = {"member": "member", "total": "owners", "in_large": "in_large"}
    return [col(old).alias(f"{new}_{side}") for old, new in aliases.items()]


def _find_deferred_overlaps(
    pairs: DataFrame, deferred: DataFrame, members: DataFrame
) -> DataFrame:
    """Return a weighted row per pair and set that has both members but was deferred by either."""
    both_directions = array(
        *[
            struct(col(member_col).alias("member"), col(partner_col).alias("partner"))
            for member_col, partner_col in (
                ("member_a", "member_b"),
                ("member_b", "member_a"),
            )
        ]
    )
    partners = members.select("owner", col("member").alias("partner"))
    return (
        pairs.select("*", inline(both_directions))
        .join(deferred, "member")
        .join(partners, ["owner", "partner"], "left_semi")
        .select(*pairs.columns, "owner", "weight")
        .distinct()
        .drop("owner")
    )
