import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lineloom.llm import plans
from lineloom.llm.sharding import (
    draw_swap_index,
    fisher_yates,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    make_dirty_rows,
    with_conflicting_columns,
)
from tests.support import (
    collect_multiset,
    make_df,
    get_physical_plan,
    count_rows_per_task,
)


def test_fisher_yates_matches_sequential_shuffle(spark):
    counts = [1, 2, 3, 4, 17, 30_000]
    permutation_df = fisher_yates(
        make_df(spark, enumerate(counts), "bucket int, count bigint"), seed=7
    )
    permutation_df = permutation_df.withColumn(
        "drawn", draw_swap_index(7, col("bucket"), col("index"))
    )
    expected, actual = defaultdict(list), {}
    for bucket, index, swap_index, position in sorted(
        collect_multiset(permutation_df, "bucket", "index", "drawn", "place")
    ):
        order = expected[bucket]
        order.append(index)
        order[index], order[swap_index] = order[swap_index], order[index]
        actual[bucket, position] = index
    assert list(map(len, expected.values())) == counts
    assert all(
        expected[bucket][position] == index
        for (bucket, position), index in actual.items()
    )
    assert len(actual) == sum(counts)


def test_bucket_permutations_are_uniformly_distributed(spark):
    buckets_df = spark.range(12_000).selectExpr("int(id) AS bucket", "3L AS count")
    permutation_id = F.sum(col("index") * F.pow(3, "place")).alias("order")
    frequencies = collect_multiset(
        fisher_yates(buckets_df, seed=1).groupBy("bucket").agg(permutation_id), "order"
    )
    assert len(frequencies) == 6
    assert all(1850 < count < 2150 for count in frequencies.values())


def test_shards_are_complete_balanced_and_sorted_by_slot(spark, store):
    docs = with_conflicting_columns(documents(spark, make_dirty_rows())).withColumn(
        "Shard", lit("old")
    )
    written_df = write_shards(docs, store, shards=4, bucket_bytes=200_000)
    assert collect_multiset(written_df, "doc_id", "text", "lang", "source") == Counter(
        make_dirty_rows()
    )
    assert set(collect_multiset(written_df, "key", "bucket", "position")) == {
        ("mine",) * 3
    }
    slots_by_shard = [
        [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"]
        ]
        for shard_dir in Path(store).glob("shard=*")
    ]
    assert sorted(map(len, slots_by_shard)) == [8, 8, 9, 9]
    assert all(
        [slot.as_py() for slot in slots] == list(range(len(slots)))
        for slots in slots_by_shard
    )


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    def get_positions(docs, seed):
        return dict(
            collect_multiset(
                shuffle_into_shards(docs, 1, seed, 20_000), "doc_id", "slot"
            ).keys()
        )

    docs = spark.range(2000).toDF("doc_id")
    positions = get_positions(docs, 1)
    assert positions == get_positions(docs.repartition(3), 1) != get_positions(docs, 2)
    assert (
        900
        < sum(positions[doc_id] < positions[doc_id + 1] for doc_id in range(1999))
        < 1100
    )


def test_identical_rows_do_not_cause_partition_skew(spark):
    docs = spark.range(8000).selectExpr("1L AS doc_id", "'same' AS text")
    assert max(count_rows_per_task(shuffle_into_shards(docs, 8))) < 1200


def test_texts_are_shuffled_once_without_python_udfs(spark, sample):
    plan = get_physical_plan(
        shuffle_into_shards(spark.read.parquet(f"{sample}/documents.parquet"), 8)
    )
    assert (
        sum("Exchange" in node and "record#" in node for node in plan.split("\n\n"))
        == 1
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_shuffled_shards_reports_size_and_checksum_per_document(spark, odd_corpus):
    result_df = plans.shuffled_shards(spark, odd_corpus)
    encoded_texts = {
        doc_id: (text or "").encode() for doc_id, text, *_ in make_edge_case_rows()
    }
    expected = Counter(
        (doc_id, len(raw) + 1, zlib.crc32(raw)) for doc_id, raw in encoded_texts.items()
    )
    assert collect_multiset(result_df, "doc_id", "size", "text_crc32") == expected
    assert set(collect_multiset(result_df, "law", "shard", "grown_shard")) == {
        ("rows", n, None) for n in range(8)
    }
