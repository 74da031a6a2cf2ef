from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from lineloom.errors import SettingsError
from lineloom.llm import plans
from lineloom.llm.mixing import plan_mix
from lineloom.llm.recipes import build_sharpening_schedule
from tests.llm.texts import (
    documents,
    read_texts_by_id,
    make_dirty_rows,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_dicts, make_df

SCHEDULE_SCHEMA = "source string, weights array<double>"


def compute_redistributed_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        targets = {
            source: budget_per_weight * weight for source, weight in weights.items()
        }
        sources_over_cap = [
            source for source in targets if targets[source] > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return targets | capped_targets
        for source in sources_over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def test_plan_meets_source_targets_within_half_a_document(
    spark, larger_sample, odd_corpus
):
    for data_dir in (larger_sample, odd_corpus):
        texts = read_texts_by_id(spark, data_dir)
        rows_by_source = defaultdict(list)
        for row in collect_dicts(plans.curriculum_mix(spark, data_dir)):
            assert row["size"] == len((texts.pop(row["doc_id"]) or "").encode().split())
            assert row["taken"] in [row["size"] * epochs for epochs in range(4)]
            rows_by_source[row["source"]].append(row)
        sizes = {
            source: sum(row["size"] for row in rows)
            for source, rows in rows_by_source.items()
        }
        for source, target in compute_redistributed_targets(sizes).items():
            rows = rows_by_source[source]
            assert rows[0]["source_size"] == sizes[source]
            assert rows[0]["target"] == pytest.approx(target)
            absolute_error = abs(sum(row["taken"] for row in rows) - target)
            assert absolute_error <= max(row["size"] for row in rows) / 2
        assert not texts


def test_source_mix_follows_schedule_throughout_training(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id < 2500, 'web', 'books') AS source"
    )
    schedule_df = make_df(
        spark, [("web", [1.0, 1.0, 0.0]), ("books", [0.0, 0.0, 1.0])], SCHEDULE_SCHEMA
    )
    mixed_rows = collect_dicts(
        plan_mix(docs_df, schedule_df, lit(10), 32_000).documents("position", "epoch")
    )
    assert [row["position"] for row in mixed_rows] == list(range(0, 32_000, 10))
    book_counts = Counter(
        n // 400 for n, row in enumerate(mixed_rows) if row["source"] == "books"
    )
    assert [book_counts[bucket] for bucket in range(8)] == [
        0,
        0,
        0,
        0,
        50,
        150,
        250,
        350,
    ]
    assert [row["epoch"] for row in mixed_rows if row["source"] == "books"] == [
        0
    ] * 500 + [1] * 300


def test_dirty_row_order_is_independent_of_partitioning(spark):
    def collect_mix(docs_df):
        return collect_dicts(
            plan_mix(docs_df, build_sharpening_schedule(docs_df)).documents()
        )

    docs_df = with_conflicting_columns(documents(spark, make_dirty_rows()))
    mixed_rows = collect_mix(docs_df)
    assert mixed_rows == collect_mix(docs_df.repartition(5))
    assert list(mixed_rows[0]) == docs_df.columns
    assert sum(row["doc_id"] == 100 for row in mixed_rows) == 3 * 3
    assert all(row["text"].split() for row in mixed_rows)


def test_caps_budget_at_max_epochs_and_skips_unscheduled_sources(spark):
    docs_df = documents(spark, [(1, "a b", "en", None), (2, "c", "en", "other")])
    mix = plan_mix(
        docs_df,
        make_df(spark, [(None, [1.0, 1.0])], SCHEDULE_SCHEMA),
        budget=99,
        max_epochs=2,
    )
    assert set(collect_multiset(mix.usage(), "doc_id", "target", "taken")) == {
        (1, 4.0, 4),
        (2, 0.0, 0),
    }


@pytest.mark.parametrize(
    "rows", [[[1.0]], [[1.0, -1.0]], [[1.0, None]], [None], [[1.0, 1.0]] * 2]
)
def test_rejects_invalid_schedule(spark, rows):
    with pytest.raises(SettingsError, match="web"):
        plan_mix(
            documents(spark, []),
            make_df(spark, [("web", weights) for weights in rows], SCHEDULE_SCHEMA),
        )
