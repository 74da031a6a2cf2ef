"""Toxicity scoring with a convolutional network and per-language decision thresholds.

The network is trained on a bounded sample, then scores every text in one pass without a shuffle.
Scores depend only on the text. Model quality varies by language, so each language gets its own
threshold, calibrated on all labelled documents held out from training.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    lead,
    least,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from lineloom.errors import require_positive
from lineloom.llm.batches import map_texts, chunk_by_size, values_of
from lineloom.llm.convnet import ConvNet, fit, hash_words
from lineloom.llm.corpus import unwrap_records, utf8_bytes
from lineloom.llm.samples import (
    get_consistent_labels,
    bounded_sample,
    get_labelled_texts,
)
from lineloom.scaling.joins import Sized, lookup_join
from lineloom.scratch import materialize

CALIBRATION_MODULUS = 10
THRESHOLD_STEPS = 200
MIN_CALIBRATION_DOCUMENTS = 5
DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class SampleLimits:
    """Per-label limits on the training sample. Texts that do not fit are skipped, not truncated."""

    documents: int = 3000
    total_bytes: int = 12 * 1024**2
    text_bytes: int = 256 * 1024


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network, with the ``doc_id`` and ``label`` of each held-out document."""

    network: ConvNet
    unseen_labels: DataFrame


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> ToxicityModel:
    """Train the network on ``labels``, which has columns ``doc_id`` and ``toxic`` (1 or 0).

    Null and conflicting labels are ignored, and texts are deduplicated. Unless both classes are
    present, every text gets the same score, which is below 0.5 if there are no toxic examples.
    """
    require_positive(**vars(limits))
    consistent_labels = materialize(get_consistent_labels(labels, "toxic"))
    train_pool = consistent_labels.filter(
        pmod(F.hash("doc_id", lit(seed)), CALIBRATION_MODULUS) != 0
    )
    non_toxic, toxic = (
        bounded_sample(
            train_pool.filter(col("label") == label), ["doc_id"], limits.documents, seed
        )
        for label in (0, 1)
    )
    train_labels = materialize(non_toxic.unionByName(toxic))
    sample = _sample_within_limits(
        limits, get_labelled_texts(docs, train_labels)
    ).toArrow()
    text_chunks = chunk_by_size(values_of(sample["text"]))
    targets = sample["label"].to_numpy()
    network = fit(
        [row for chunk in text_chunks for row in hash_words(chunk)], targets, seed
    )
    if len(set(targets)) == 2:
        # Correct for the minority class's higher sampling rate, which would inflate its odds.
        class_counts = dict(consistent_labels.groupBy("label").count().collect())
        network.output[-1] += np.log(
            class_counts[1] / targets.sum() * (1 - targets).sum() / class_counts[0]
        )
    return ToxicityModel(
        network, consistent_labels.join(train_labels, "doc_id", "left_anti")
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that each row's full text is toxic.

    Null text is scored as an empty string, and identical texts get identical scores.
    """
    score = map_texts(
        utf8_bytes(), partial(_predict_scores, network=model.network), "double"
    )
    return docs.withColumn("score", score)


def calibrate_language_thresholds(scored: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the ``threshold`` that maximizes F1 on the held-out labels for each ``lang``.

    Ties go to the threshold closest to 0.5. Null is treated as its own language. Languages with
    fewer than ``MIN_CALIBRATION_DOCUMENTS`` in either class are omitted.
    """
    histogram = (
        scored.select(
            "doc_id", "lang", floor(col("score") * THRESHOLD_STEPS).alias("step")
        )
        .join(model.unseen_labels, "doc_id")
        .groupBy("lang", "step")
        .agg(F.sum("label").alias("toxic"), count("*").alias("documents"))
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(desc("step"))
    toxic_count = F.sum("toxic").over(lang_window)
    doc_count = F.sum("documents").over(lang_window)
    true_positives = F.sum("toxic").over(desc_window)
    predicted_positives = F.sum("documents").over(desc_window)
    # All thresholds above the next lower observed step, up to this one, flag the same documents.
    min_step = lead("step", 1, -1).over(desc_window) + 1
    nearest_step = least(
        "step", greatest(min_step, lit(DEFAULT_THRESHOLD * THRESHOLD_STEPS))
    )
    candidates = histogram.select(
        "lang",
        (nearest_step / THRESHOLD_STEPS).alias("threshold"),
        (2 * true_positives / (predicted_positives + toxic_count)).alias("f1"),
        (
            least(toxic_count, doc_count - toxic_count) >= MIN_CALIBRATION_DOCUMENTS
        ).alias("enough"),
    )
    best = F.max(
        struct("f1", -F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold")
    )
    return (
        candidates.filter("enough")
        .groupBy("lang")
        .agg(best["threshold"].alias("threshold"))
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the per-language ``threshold`` (default 0.5) and mark rows that reach it ``flagged``."""
    records = scored.select("lang", "score", struct("*").alias("record"))
    classified = (
        lookup_join(records, Sized.of(thresholds).for_join(), ["lang"], "left")
        .withColumn("threshold", coalesce("threshold", lit(DEFAULT_THRESHOLD)))
        .withColumn("flagged", col("score") >= col("threshold"))
    )
    return unwrap_records(classified, "threshold", "flagged")


def _sample_within_limits(limits: SampleLimits, labelled: DataFrame) -> DataFrame:
    """Return distinct texts per ``label`` within the byte limits, in deterministic order."""
    size = length("text")
    sort_keys = [xxhash64("text"), "label"]
    texts = labelled.select("label", utf8_bytes().alias("text")).filter(
        size <= limits.text_bytes
    )
    cumulative_bytes = F.sum(size).over(Window.partitionBy("label").orderBy(*sort_keys))
    sample = (
        texts.distinct()
        .withColumn("fits", cumulative_bytes <= limits.total_bytes)
        .filter("fits")
    )
    return sample.orderBy(*sort_keys).limit(2 * limits.documents)


def _predict_scores(texts: list[bytes], network: ConvNet) -> pa.Array:
    return pa.array(network.probabilities(hash_words(texts)), pa.float64())
