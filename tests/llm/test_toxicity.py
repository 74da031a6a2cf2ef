import zlib
from dataclasses import replace

import numpy as np
import pytest

from lineloom.llm import plans
from lineloom.llm.convnet import fit, hash_words
from lineloom.llm.toxicity import (
    ToxicityModel,
    flag_toxic,
    calibrate_language_thresholds,
    score_toxicity,
    train_toxicity,
)
from tests.llm.texts import (
    LABELS_SCHEMA,
    documents,
    make_dirty_rows,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import collect_multiset, collect_dicts, make_df

# Made-up words used in place of real insults.
INSULTS = ["grubnik", "snorfle", "Wäzzock"]


def make_text_with_words(seed, *extra_words):
    base_words = words(30, seed)
    return " ".join([*base_words[: seed % 30], *extra_words, *base_words[seed % 30 :]])


def hash_texts(texts):
    return hash_words([text.encode() for text in texts])


@pytest.fixture(scope="module")
def network():
    texts = [
        (
            make_text_with_words(n, INSULTS[n % 3])
            if n % 4 == 0
            else make_text_with_words(n)
        )
        for n in range(240)
    ]
    return fit(hash_texts(texts), (np.arange(240) % 4 == 0).astype(int))


def test_gradients_match_finite_differences(network):
    net = replace(
        network,
        embeddings=network.embeddings.astype(float),
        filters=[filter_bank.astype(float) for filter_bank in network.filters],
    )
    texts = hash_texts(
        [make_text_with_words(1, "grubnik"), make_text_with_words(2), ""]
    )
    labels = np.array([0, 1, 1])
    gradients = net.gradients(
        list(map(net.rows_of, texts)), labels, np.ones(len(net.output))
    )
    for param, gradient in zip(net.parameters, gradients, strict=True):
        max_grad_index = np.abs(gradient).argmax()
        losses = []
        for step in (1e-6, -1e-6):
            param.flat[max_grad_index] += step
            losses.append(np.logaddexp(0, (1 - 2 * labels) * net.logits(texts)).sum())
        assert (losses[0] - losses[1]) / 1e-6 == pytest.approx(
            gradient.flat[max_grad_index], rel=0.01
        )


def test_detects_insults_in_any_case_inflection_or_position_without_batch_leakage(
    network,
):
    long_text = " ".join(words(3000, "long"))
    texts = [
        "WÄZZOCK!",
        "",
        make_text_with_words(7, "grubniks"),
        make_text_with_words(8),
        f"{long_text} snorfle",
        long_text,
    ]
    scores = network.probabilities(hash_texts(texts))
    assert list(scores >= 0.5) == [True, False] * 3
    assert scores == pytest.approx(
        [network.probabilities(hash_texts([text]))[0] for text in texts]
    )


def test_wide_filters_learn_word_order():
    phrases = [("rotten", "you"), ("you", "rotten")]
    texts = hash_texts([make_text_with_words(n, *phrases[n % 2]) for n in range(600)])
    labels = np.arange(600) % 2
    scores = fit(texts[:400], labels[:400]).probabilities(texts[400:])
    assert np.mean((scores >= 0.5) == labels[400:]) > 0.95


def test_distinguishes_single_insult_from_repeated_insults():
    insertions = [[], ["grubnik"], ["grubnik", *words(4, 0)] * 3]
    texts = hash_texts(
        [make_text_with_words(n, *insertions[n % 3]) for n in range(600)]
    )
    labels = np.arange(600) % 3 // 2
    scores = fit(texts[:400], labels[:400]).probabilities(texts[400:])
    assert np.mean((scores >= 0.5) == labels[400:]) > 0.95


def test_thresholds_are_calibrated_per_language(spark, network):
    score_pairs = [("shy", 0.1, 0.3), (None, 0.7, 0.9), ("clear", 0.1, 0.9)] * 6 + [
        ("rare", 0.0, 0.1)
    ]
    rows = [
        (lang, score, label)
        for lang, *pair in score_pairs
        for label, score in enumerate(pair)
    ]
    schema = "doc_id bigint, lang string, score double, label int"
    scored_df = make_df(spark, [(n, *row) for n, row in enumerate(rows)], schema)
    model = ToxicityModel(network, scored_df.select("doc_id", "label"))
    flagged_df = flag_toxic(
        scored_df, calibrate_language_thresholds(scored_df, model)
    ).filter("flagged")
    expected = {("shy", 0.3, 1): 6, (None, 0.705, 1): 6, ("clear", 0.5, 1): 6}
    assert collect_multiset(flagged_df, "lang", "threshold", "label") == expected


def test_predicts_held_out_labels_without_label_or_language_leakage(spark, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    def score_corpus(name, lang, flip_held_out):
        docs = [
            (n, make_text_with_words(n, *INSULTS[: n % 4 == 0]), lang)
            for n in range(300)
        ]
        labels = [
            (n, 1, int((n % 4 == 0) != (flip_held_out and is_held_out(n))))
            for n in range(300)
        ]
        (tmp_path / name).mkdir()
        tables_dir = write_corpus(tmp_path / name, docs, labels=labels)
        return collect_dicts(plans.toxicity_scores(spark, tables_dir).orderBy("doc_id"))

    baseline = score_corpus("honest", "en", flip_held_out=False)
    assert baseline == score_corpus("misled", None, flip_held_out=True)
    assert [row["predicted"] for row in baseline] == [n % 4 == 0 for n in range(300)]
    assert [row["held_out"] for row in baseline] == list(map(is_held_out, range(300)))


def test_dirty_rows_score_low_without_toxic_training_examples(spark):
    docs = with_conflicting_columns(documents(spark, make_dirty_rows()))
    labels = make_df(
        spark,
        [(1, 1, 0), (100, 1, 0), (101, 1, 0), (101, 1, 1), (None, 1, 1)],
        LABELS_SCHEMA,
    )
    ((score, count),) = collect_multiset(
        score_toxicity(docs, train_toxicity(docs, labels)), "score"
    ).items()
    assert 0 < score[0] < 0.5 and count == len(make_dirty_rows())
