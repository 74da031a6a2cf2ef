"""Find all string pairs within an edit distance of two, without an all-pairs comparison.

In groups with few entries, comparing a probe with all of them is cheaper than shuffling its
blocking keys. In larger groups, two lossless filters generate candidate pairs for verification:

* Split each entry into three segments. Two edits leave one segment intact and shift it by at most
  two positions, so a probe only needs to look up a few of its substrings (Li et al., "Pass-Join",
  VLDB 2011).
* When many entries share a segment, as numbered names do, that approaches a cross join. Those
  strings are joined instead on variants with up to two characters deleted, since any matching
  pair shares one (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    sequence,
    substring,
    xxhash64,
)

from lineloom.scaling.joins import lookup_join, scatter, tiled_join
from lineloom.scratch import materialize

MAX_EDITS = 2
NUM_SEGMENTS = MAX_EDITS + 1
FEW_ENTRIES = 100


def close_texts(
    probes: DataFrame,
    entries: DataFrame,
    group: list[str],
    hot_key_threshold: int | None = None,
) -> DataFrame:
    """Pair each ``probe`` with every ``entry`` in its group within an edit ``distance`` of two.

    Falls back to deletion variants when more than ``hot_key_threshold`` entries share a segment.
    The default is the approximate number of variants per entry. The threshold does not affect
    the result.
    """
    entries = materialize(entries.select(*group, "entry"))
    size_flags = entries.groupBy(*group).agg((count("*") <= FEW_ENTRIES).alias("few"))
    probes = _assign_text_ids(
        lookup_join(probes.select(*group, "probe"), size_flags, group), "probe"
    )
    probed_groups = probes.select(*group, "few").distinct()
    entries = _assign_text_ids(lookup_join(entries, probed_groups, group), "entry")

    pair_cols = [*group, "probe", "entry"]
    is_small = col("few")
    small_group_pairs = probes.filter(is_small).join(entries.filter(is_small), group)
    candidates = _generate_candidate_pairs(
        probes.filter(~is_small), entries.filter(~is_small), group, hot_key_threshold
    )
    return (
        small_group_pairs.select(*pair_cols)
        .union(candidates.select(*pair_cols))
        .withColumn("distance", levenshtein("probe", "entry", MAX_EDITS))
        .filter(col("distance") >= 0)
    )


def _generate_candidate_pairs(
    probes: DataFrame,
    entries: DataFrame,
    group: list[str],
    hot_key_threshold: int | None,
) -> DataFrame:
    """Return the distinct probe-entry pairs within each group that pass either filter.

    Both inputs must already have text IDs.
    """
    segments = _segment_keys(entries, group, "entry", slack=0)
    substrings = _segment_keys(probes, group, "probe", slack=MAX_EDITS)

    limit = (
        F.pow(F.max(F.length("entry")), 2) / 2
        if hot_key_threshold is None
        else lit(hot_key_threshold)
    )
    shared_keys = materialize(
        segments.groupBy("key")
        .agg((count("*") > limit).alias("crowded"))
        .join(substrings.select("key").distinct(), "key", "left_semi")
    )
    segments, substrings = (
        materialize(lookup_join(keys, shared_keys, ["key"]))
        for keys in (segments, substrings)
    )
    distance = levenshtein("probe", "entry", MAX_EDITS)
    segment_matches = tiled_join(
        _drop_hot_keys(substrings), _drop_hot_keys(segments), ["key"]
    )
    # Force a sort-merge join: the optimiser underestimates the exploded variants and could
    # otherwise broadcast them.
    variant_matches = _generate_deletion_keys(substrings, "probe").join(
        _generate_deletion_keys(segments, "entry").hint("merge"), "key"
    )
    id_cols = ["probe_id", "entry_id"]
    return (
        segment_matches.filter(distance >= 0)
        .select(*id_cols)
        .union(variant_matches.select(*id_cols))
        .distinct()
        .join(probes, "probe_id")
        .join(entries, ["entry_id", *group])
    )


def _assign_text_ids(texts: DataFrame, text: str) -> DataFrame:
    """Deduplicate texts and assign stable IDs, so their many key rows can omit group columns."""
    return materialize(
        texts.distinct().withColumn(f"{text}_id", monotonically_increasing_id())
    )


def _segment_keys(
    texts: DataFrame, group: list[str], text: str, slack: int
) -> DataFrame:
    """Hash each substring that could be a segment of a string within ``slack`` edits.

    For an entry that is ``growth`` characters longer, segment ``index`` can match at offset
    ``shift`` only if the edits before and after it account for both the offset and the length.
    """
    offsets = range(-slack, slack + 1)
    positions_sql = ", ".join(
        f"({growth} AS growth, {index} AS index, {shift} AS shift)"
        for growth in offsets
        for index in range(NUM_SEGMENTS)
        for shift in offsets
        if abs(shift) <= index and abs(growth + shift) <= MAX_EDITS - index
    )
    length = F.length(text) + col("growth")
    start, end = (
        floor(length * (col("index") + step) / NUM_SEGMENTS) for step in (0, 1)
    )
    segment = substring(text, start + col("shift") + 1, end - start)
    return (
        texts.select(f"{text}_id", text, xxhash64(*group).alias("group_hash"))
        .selectExpr("*", f"inline(array({positions_sql}))")
        .withColumn("key", xxhash64("group_hash", length, "index", segment))
        .drop("growth", "index", "shift")
    )


def _drop_hot_keys(keys: DataFrame) -> DataFrame:
    return keys.filter(~col("crowded")).drop("crowded", "group_hash")


def _generate_deletion_keys(keys: DataFrame, text: str) -> DataFrame:
    """For each text with a hot segment key, hash every variant with up to two characters deleted.

    Deleting at a position past the end is a no-op.
    """
    texts = keys.filter("crowded").select(f"{text}_id", text, "group_hash").distinct()
    past_end = F.length(text) + 1
    variant = _delete_char(_delete_char(col(text), col("first")), col("second"))
    return (
        scatter(texts, f"{text}_id")
        .withColumn("first", explode(sequence(lit(1), past_end)))
        .withColumn(
            "second", explode(sequence("first", greatest("first", past_end - 1)))
        )
        .select(f"{text}_id", xxhash64("group_hash", variant).alias("key"))
        .distinct()
    )


def _delete_char(text: Column, position: Column) -> Column:
    return overlay(text, lit(""), position, lit(1))
