import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    md5,
    spark_partition_id,
    substring,
    when,
)

from lineloom.operators.usage import find_co_read_pairs
from lineloom.scaling import edit_distance as edit_search
from lineloom.scaling import joins, set_overlap
from lineloom.scaling.edit_distance import close_texts
from lineloom.scaling.joins import Sized, lookup_join, tiled_join
from lineloom.scaling.ordered import running_max, running_total
from lineloom.scaling.set_overlap import find_frequent_pairs, find_similar_sets
from tests.support import (
    make_access_record,
    collect_multiset,
    make_df,
    get_physical_plan,
    count_rows_per_task,
    spy_on,
)

MEMBERSHIP_SCHEMA = "owner int, member int"


@pytest.fixture
def like_a_cluster(session_settings):
    """Disable auto-broadcast and lower AQE thresholds so small inputs trigger skew handling."""
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(30_000, numPartitions=16)
    return df.withColumns({"key": key, "load": md5(F.hex("id"))})


def compute_max_share(df):
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_lookup_join_splits_skewed_key_unlike_plain_join(hot_rows, like_a_cluster):
    counts_df = hot_rows.groupBy("key").count()
    assert compute_max_share(hot_rows.join(counts_df, "key")) > 1 / 3
    assert compute_max_share(lookup_join(hot_rows, counts_df, ["key"])) < 1 / 10


def test_running_total_distributes_skewed_group_across_partitions(
    hot_rows, like_a_cluster
):
    numbered_df = running_total(hot_rows, ["key"], ["id"], lit(1), "position")
    assert compute_max_share(numbered_df) < 1 / 5
    assert numbered_df.filter("key = 0 AND position != id / 3 + 1").isEmpty()


def test_broadcasts_only_when_measured_size_is_below_threshold(
    hot_rows, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    small = Sized.of(hot_rows.filter("id < 10"))
    large = Sized.of(hot_rows)
    assert "Broadcast" in get_physical_plan(hot_rows.join(small.for_join(), "id"))
    assert "Broadcast" not in get_physical_plan(hot_rows.join(large.for_join(), "id"))


def test_tiled_join_matches_plain_join(spark):
    left = [("cold", 0), ("lone", 0), *[("hot", index) for index in range(40)]]
    right = [("hot", 1), ("hot", 1), ("hot", 2), ("cold", 3), ("other", 4)]
    left = make_df(spark, left, "k string, a int")
    right = make_df(spark, right, "k string, b int")
    assert collect_multiset(
        tiled_join(left, right, ["k"], tile_rows=4)
    ) == collect_multiset(left.join(right, "k"))


def test_running_max_propagates_across_all_null_partitions(spark):
    values_by_group = {"hot": {3: 5, 150: 2, 151: 9}, "idle": {}, None: {0: 1}}

    def compute_expected_max(group, step):
        return max(
            (
                value
                for position, value in values_by_group[group].items()
                if position <= step
            ),
            default=None,
        )

    rows = [
        (group, step, values_by_group[group].get(step))
        for group, step in product(values_by_group, range(200))
    ]
    expected = Counter(
        (group, step, compute_expected_max(group, step)) for group, step, _ in rows
    )
    timeline_df = make_df(spark, rows, "g string, step int, mark int")
    result_df = running_max(timeline_df, ["g"], ["step"], col("mark"), "best")
    assert collect_multiset(result_df, "g", "step", "best") == expected


def test_running_total_without_partition_keys_spans_whole_table(spark):
    result_df = running_total(spark.range(300), [], ["id"], col("id"), "total")
    assert collect_multiset(result_df) == Counter(enumerate(accumulate(range(300))))


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(
                min(row[-1] + 1, previous_row[j] + 1, previous_row[j - 1] + (a != b))
            )
    return row[-1]


@pytest.mark.parametrize(
    "crowded", [0, None, 10_000], ids=["variants", "both", "segments"]
)
def test_fuzzy_search_matches_brute_force_with_either_filter(
    spark, crowded, monkeypatch
):
    monkeypatch.setattr(edit_search, "FEW_ENTRIES", 0)
    rng = random.Random(3)

    def generate_texts():
        words = {"".join(rng.choices("ab😀", k=rng.randint(0, 9))) for _ in range(250)}
        return [(rng.choice("xy"), word) for word in sorted(words)]

    probes = generate_texts()
    entries = generate_texts()
    expected = {
        (group, probe, entry, distance)
        for (group, probe), (entry_group, entry) in product(probes, entries)
        if group == entry_group and (distance := edit_distance(probe, entry)) <= 2
    }
    matches_df = close_texts(
        make_df(spark, probes, "g string, probe string"),
        make_df(spark, entries, "g string, entry string"),
        ["g"],
        crowded,
    )
    assert set(collect_multiset(matches_df)) == expected


def test_blocking_keys_are_generated_only_for_large_groups(spark, monkeypatch):
    keyed_inputs = spy_on(
        monkeypatch, edit_search, "_segment_keys", lambda _, texts_df, *args: texts_df
    )
    names = {
        "large": [f"T_{n:03}" for n in range(150)],
        "small": ["T_001", "T_01", "V", "😀"],
    }
    entries = [(group, name) for group in names for name in names[group]]
    probes = list(product(["large", "small", "empty"], ["T_001", "T_9", "ab"]))
    matches_df = close_texts(
        make_df(spark, probes * 2, "g string, probe string"),
        make_df(spark, entries * 2, "g string, entry string"),
        ["g"],
    )
    assert collect_multiset(matches_df) == {
        (group, probe, entry, distance): 1
        for (group, probe), (entry_group, entry) in product(probes, entries)
        if group == entry_group and (distance := edit_distance(probe, entry)) <= 2
    }
    assert [set(collect_multiset(texts_df, "g")) for texts_df in keyed_inputs] == [
        {("large",)}
    ] * 2


def test_null_texts_and_group_keys_never_match(spark):
    texts_df = make_df(
        spark, [("x", ""), ("x", None), (None, ""), (None, None)], "g string, t string"
    )
    matches_df = close_texts(
        texts_df.toDF("g", "probe"), texts_df.toDF("g", "entry"), ["g"]
    )
    assert collect_multiset(matches_df) == {("x", "", "", 0): 1}


def test_large_group_with_common_prefix_avoids_all_pairs_comparison(spark):
    suffix = substring(md5(F.hex("id")), 1, 10)
    names_df = spark.range(40_000).withColumns({"g": lit("x"), "tail": suffix})
    entries_df = names_df.withColumn("entry", concat(lit("LOAD_"), "tail"))
    probes_df = names_df.withColumn("probe", concat(lit("LOAD_"), "tail", lit("Z")))
    assert (
        close_texts(probes_df, entries_df, ["g"]).filter("distance = 1").count()
        == 40_000
    )


@pytest.fixture(scope="module")
def sets():
    """Return similar sets, with exact duplicates, a near-universal member and two large sets."""
    rng = random.Random(5)
    base_sets = [set(rng.sample(range(1, 40), rng.randint(3, 11))) for _ in range(8)]
    variants = [
        rng.choice(base_sets) ^ set(rng.sample(range(40), rng.randint(0, 2))) ^ {0}
        for _ in range(90)
    ]
    return dict(enumerate([*variants, set(range(60)), set(range(42))]))


def make_membership_df(spark, sets):
    return make_df(
        spark,
        [(owner, member) for owner in sets for member in sets[owner]],
        MEMBERSHIP_SCHEMA,
    )


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 3), Fraction(1)])
def test_similar_sets_match_brute_force_jaccard(spark, sets, threshold):
    expected = Counter(
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
        if min(len(sets[a]), len(sets[b])) >= 4
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    )
    pairs_df = find_similar_sets(make_membership_df(spark, sets), threshold, 4)
    assert collect_multiset(pairs_df, "owner_a", "owner_b", "shared") == expected != {}


@pytest.mark.parametrize("min_owners", [1, 5])
def test_frequent_pairs_match_brute_force_counts(spark, sets, min_owners):
    pair_counts = Counter(
        pair for members in sets.values() for pair in combinations(sorted(members), 2)
    )
    expected = Counter(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_owners
    )
    pairs_df = find_frequent_pairs(make_membership_df(spark, sets), min_owners)
    assert collect_multiset(pairs_df, "member_a", "member_b", "owners") == expected


def test_oversized_set_is_counted_without_pair_expansion(spark):
    members_df = spark.range(60_000).toDF("member")
    oversized_df = members_df.withColumn("owner", lit(-1))
    two_member_sets_df = members_df.withColumn(
        "copy", explode(lit([0, 1, 2, 3]))
    ).selectExpr("member", "member div 2 * 4 + copy AS owner")
    assert collect_multiset(
        find_frequent_pairs(oversized_df.unionByName(two_member_sets_df), 5), "owners"
    ) == {(5,): 30_000}


def test_only_large_sets_use_tiled_join(spark, monkeypatch):
    join_input_counts = spy_on(
        monkeypatch,
        set_overlap,
        "tiled_join",
        lambda _, left_df, *args: left_df.count(),
    )
    large_set = set(range(100, 101 + set_overlap.SMALL_SET_THRESHOLD))
    sets = {owner: {0, owner} for owner in range(1, 50)} | {
        50: large_set,
        51: large_set,
    }
    pairs_df = find_frequent_pairs(make_membership_df(spark, sets), 1)
    assert collect_multiset(pairs_df, "owners") == {
        (1,): 49,
        (2,): len(list(combinations(large_set, 2))),
    }
    assert join_input_counts == [len(large_set)]


@pytest.mark.usefixtures("with_and_without_broadcasts")
def test_duplicate_rows_count_once_in_small_large_and_oversized_sets(
    spark, sets, monkeypatch
):
    monkeypatch.setattr(set_overlap, "BUSY_BUCKET_ROWS", 20)
    # Identical sets get different numbers of duplicate rows, so only some are treated as oversized.
    rows = [
        (owner, member) for owner in sets for member in [*sets[owner]] * (1 + owner % 4)
    ]
    member_counts = Counter(member for members in sets.values() for member in members)
    pair_counts = Counter(
        pair for members in sets.values() for pair in combinations(sorted(members), 2)
    )
    expected = {
        (a, b, n, member_counts[a], member_counts[b]): 1
        for (a, b), n in pair_counts.items()
        if n >= 5
    }
    pairs_df = find_frequent_pairs(make_df(spark, rows, MEMBERSHIP_SCHEMA), 5)
    assert (
        collect_multiset(
            pairs_df, "member_a", "member_b", "owners", "owners_a", "owners_b"
        )
        == expected
    )


def test_oversized_set_is_not_aggregated_in_one_task(hot_rows, monkeypatch):
    monkeypatch.setattr(set_overlap, "BUSY_BUCKET_ROWS", 1_000)
    regular_df, oversized_df = set_overlap._split_oversized_sets(
        hot_rows.selectExpr("key AS owner", "id AS member")
    )
    assert regular_df.filter("owner = 0").isEmpty()
    assert 10_000 <= oversized_df.count() == 30_000 - regular_df.count() < 10_100


def test_set_aggregation_task_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(set_overlap, "TASK_ROWS", 1_000)
    duplicates_df = spark.range(30_000).selectExpr("id div 10 AS owner", "0 AS member")
    regular_df, _ = set_overlap._split_oversized_sets(duplicates_df)
    assert max(count_rows_per_task(regular_df)) < 1_500


def test_co_read_pairs_ignore_nulls_and_duplicates(spark):
    sources_by_query = {
        "p": ["", "A", "A", None],
        "q": ["A", "", "a"],
        "r": ["A"],
        "s": [None],
    }
    sources_by_query[None] = ["", "A"]
    rows = [
        make_access_record(source, None, query_id)
        for query_id in sources_by_query
        for source in sources_by_query[query_id]
    ]
    assert collect_multiset(
        find_co_read_pairs(make_df(spark, rows, "access_history"), 2)
    ) == {("", "A", 2, 1.0, 2 / 3): 1}
    assert find_co_read_pairs(make_df(spark, [], "access_history")).isEmpty()
