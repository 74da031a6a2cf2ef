from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from lineloom.llm import plans
from lineloom.llm.crf import ChainCrf
from lineloom.llm.quality import (
    BASELINE_CRF,
    content_text,
    drop_low_quality,
    evaluate_quality,
    train_line_labeller,
)
from lineloom.sources.tables import read_with_inferred_schema
from tests.llm.texts import (
    LABELS_SCHEMA,
    assert_matches_reference_sql,
    documents,
    generate_text,
    make_dirty_rows,
    with_conflicting_columns,
)
from tests.support import collect_multiset, make_df, get_physical_plan, values


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    weights, transitions, features = (
        rng.normal(size=shape) for shape in (3, (2, 2), (7, 3))
    )
    crf = ChainCrf(weights, transitions)
    paths = np.array(list(product([0, 1], repeat=7)))
    scores = paths @ features @ weights + transitions[paths[:, :-1], paths[:, 1:]].sum(
        axis=1
    )
    path_probs = np.exp(scores) / np.exp(scores).sum()
    marginals, transition_counts = crf.marginals(features[None])
    assert crf.decode(features) == paths[scores.argmax()].tolist()
    assert marginals[0] == pytest.approx(path_probs @ paths)
    assert transition_counts[0, 1] == pytest.approx(
        path_probs @ (np.diff(paths) == 1).sum(axis=1)
    )


def test_short_line_inherits_label_of_neighbours(spark):
    menu = ["Home | News | Shop", "See above", "© | 2025 | >>"]
    article = [generate_text(25, 1), "See below", "", generate_text(25, 2)]
    evaluated_df = evaluate_quality(
        documents(spark, [(1, "\n".join(menu + article + menu[:1]))])
    )
    assert collect_multiset(evaluated_df.select("kept", content_text())) == {
        (True, "\n".join(article)): 1
    }


def test_base_rule_thresholds_are_inclusive(spark):
    def make_text(word_count, repeated_words):
        return " ".join(
            [
                *map(str, range(word_count - repeated_words)),
                *map(str, range(repeated_words)),
            ]
        )

    rows = enumerate(
        [make_text(19, 0), make_text(20, 0), make_text(60, 9), make_text(59, 9)]
    )
    assert values(
        evaluate_quality(documents(spark, rows)).filter("base_failed"), "doc_id"
    ) == [0, 3]


def test_held_out_predictions_match_labels(spark, larger_sample):
    docs, labels = (
        read_with_inferred_schema(spark, larger_sample, name)
        for name in ("documents", "labels")
    )
    is_train = col("doc_id") % 2 == 0
    evaluated_df = evaluate_quality(
        docs, train_line_labeller(docs, labels.filter(is_train))
    )
    assert "Exchange" not in get_physical_plan(evaluated_df)
    held_out_df = evaluated_df.filter("NOT base_failed").join(
        labels.filter(~is_train), "doc_id"
    )
    confusion_matrix = collect_multiset(held_out_df, "quality", "kept")
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False] > 0


def test_training_labels_override_baseline_weights(spark):
    def generate_uppercase_text(seed):
        return generate_text(75, seed).upper()

    rows = [
        (n, generate_text(75, n) if n % 2 else generate_uppercase_text(n))
        for n in range(200)
    ]
    labels = make_df(spark, [(n, 1 - n % 2) for n in range(100)], LABELS_SCHEMA)
    docs = documents(spark, rows)
    filtered_df = drop_low_quality(docs, train_line_labeller(docs, labels))
    assert values(filtered_df, "doc_id") == list(range(0, 200, 2))


def test_dirty_rows_are_evaluated_independently(spark):
    docs = with_conflicting_columns(documents(spark, make_dirty_rows()))
    invalid_labels = make_df(
        spark, [(100, 0), (100, 1), (101, None), (None, 1)], LABELS_SCHEMA
    )
    assert train_line_labeller(docs, invalid_labels) is BASELINE_CRF
    assert drop_low_quality(docs).columns == docs.columns
    retained_counts = collect_multiset(evaluate_quality(docs).filter("kept"), "doc_id")
    assert retained_counts == {(9,): 1, (22,): 1, (100,): 3, (101,): 2, (None,): 2}


def test_quality_counts_match_reference_sql(spark, sample, odd_corpus):
    for tables_dir in (sample, odd_corpus):
        counts_df = plans.quality_verdicts(spark, tables_dir).drop(
            "kept", "content_share"
        )
        assert_matches_reference_sql(counts_df, tables_dir, "quality_counts")
