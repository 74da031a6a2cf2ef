"""Quality filtering by labelling each document's lines as content or boilerplate.

A linear-chain conditional random field (CRF) labels the lines jointly, so a short line counts as
content within prose and as boilerplate within a menu. A document is kept if it passes two base
rules and enough of its characters are in content lines. Evaluation is one pass with no shuffle.
"""

from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_join, split, struct

from lineloom.errors import require_positive
from lineloom.llm.batches import map_texts
from lineloom.llm.corpus import text_or_empty, unwrap_records, utf8_bytes
from lineloom.llm.crf import ChainCrf
from lineloom.llm.lines import LineFeatures
from lineloom.llm.samples import (
    get_consistent_labels,
    bounded_sample,
    get_labelled_texts,
)
from lineloom.llm.words import lengths_to_offsets

MAX_TRAINING_DOCUMENTS = 3000
TRAINING_LINES_PER_DOCUMENT = 32
CRF_CHAIN_LENGTH = 16

# Line feature weights before training. Positive weights favour the content label.
RULE_WEIGHTS = {
    "bias": -1.5,
    "length": 6.0,
    "ends_sentence": 2.5,
    "symbols": -6.0,
    "punctuation": -5.0,
    "capitals": -9.0,
    "digits": -6.0,
    "separators": -6.0,
    "echoes": -14.0,
    "repeats": -1.0,
    "duplicate": -6.0,
}
BASELINE_CRF = ChainCrf(np.array(list(RULE_WEIGHTS.values())), np.eye(2))

VERDICT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, content_share double, boilerplate_lines array<bigint>
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to be kept. The first two are the base rules."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_content_share: float = 0.5


def evaluate_quality(
    docs: DataFrame,
    labeller: ChainCrf = BASELINE_CRF,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add the ``VERDICT_SCHEMA`` columns to every row.

    ``word_chars`` counts the code points in words, and ``content_share`` is the fraction of them in
    content lines. ``n_dup_lines`` counts duplicates of earlier lines, and ``n_repeat_words`` counts
    the words in repeated 8-word windows. ``boilerplate_lines`` holds zero-based line numbers.

    Results depend only on the full text, so duplicate rows get the same result. A null or empty
    text has counts and a share of 0, and fails the base rules. Thresholds are inclusive.
    """
    evaluated = docs.select(
        struct("*").alias("record"),
        _build_verdict_column(labeller, rules).alias("verdict"),
    )
    return unwrap_records(
        evaluated.select("record", "verdict.*"),
        *evaluated.schema["verdict"].dataType.names
    )


def drop_low_quality(
    docs: DataFrame,
    labeller: ChainCrf = BASELINE_CRF,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, with their columns unchanged."""
    return docs.filter(_build_verdict_column(labeller, rules)["kept"])


def content_text() -> Column:
    """Return the text of an ``evaluate_quality`` row with its boilerplate lines removed."""
    lines = split(text_or_empty(), "\n")
    content_lines = F.filter(
        lines, lambda _, index: ~array_contains("boilerplate_lines", index)
    )
    return array_join(content_lines, "\n")


def train_line_labeller(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> ChainCrf:
    """Train the CRF on document-level ``labels``: ``doc_id`` and ``quality`` (1 good, 0 bad).

    Line labels are weakly supervised. If the baseline CRF agrees with a document's label, its line
    predictions are used; otherwise every line inherits the document's label.

    Training uses up to ``TRAINING_LINES_PER_DOCUMENT`` lines from each of up to ``max_documents``
    documents. Null and conflicting labels are ignored. Returns ``BASELINE_CRF`` if there are too
    few labelled lines.
    """
    require_positive(max_documents=max_documents)
    sampled_labels = bounded_sample(
        get_consistent_labels(labels, "quality"), ["doc_id"], max_documents
    )
    example_col = map_texts(
        utf8_bytes(),
        _extract_training_examples,
        "features binary, content binary, accepted boolean",
    )
    examples = (
        get_labelled_texts(docs, sampled_labels)
        .select("doc_id", "label", example_col)
        .collect()
    )
    features, line_labels = [], []
    for _, label, example in sorted(examples):
        features.append(example.features)
        inherited_labels = bytes([label]) * len(example.content)
        line_labels.append(
            example.content if example.accepted == label else inherited_labels
        )
    return _fit_crf(b"".join(features), b"".join(line_labels))


def _fit_crf(features: bytes, line_labels: bytes) -> ChainCrf:
    """Fit the CRF to the concatenated lines of all examples, split into fixed-length chains."""
    num_chains = len(line_labels) // CRF_CHAIN_LENGTH
    if not num_chains:
        return BASELINE_CRF
    return BASELINE_CRF.refitted(
        np.ndarray(
            (num_chains, CRF_CHAIN_LENGTH, len(RULE_WEIGHTS)), np.float64, features
        ),
        np.ndarray((num_chains, CRF_CHAIN_LENGTH), np.int8, line_labels),
    )


def _build_verdict_column(labeller: ChainCrf, rules: QualityRules) -> Column:
    return map_texts(
        utf8_bytes(),
        partial(_evaluate_texts, labeller=labeller, rules=rules),
        VERDICT_SCHEMA,
    )


def _label_lines(
    lines: LineFeatures, labeller: ChainCrf
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-line features, per-line content flags and each text's content share."""
    features_by_name = {"bias": np.ones(len(lines.words)), **lines.features()}
    features = np.column_stack([features_by_name[name] for name in RULE_WEIGHTS])
    decoded = (
        labeller.decode(features[start:end]) for start, end in pairwise(lines.bounds)
    )
    is_content = np.fromiter(chain.from_iterable(decoded), bool)
    char_counts = np.maximum(lines.per_text(lines.characters), 1)
    return (
        features,
        is_content,
        lines.per_text(lines.characters * is_content) / char_counts,
    )


def _evaluate_texts(
    texts: list[bytes], labeller: ChainCrf, rules: QualityRules
) -> pa.Array:
    lines = LineFeatures(texts)
    _, is_content, content_shares = _label_lines(lines, labeller)
    word_counts = lines.per_text(lines.words)
    repeat_counts = lines.per_text(lines.repeated_words)
    base_failed = (word_counts < rules.min_words) | (
        100 * repeat_counts > rules.max_repeat_percent * word_counts
    )
    list_offsets = lengths_to_offsets(lines.per_text(~is_content))
    verdicts = {
        "n_words": word_counts,
        "word_chars": lines.per_text(lines.characters),
        "n_symbols": lines.per_text(lines.symbols),
        "n_dup_lines": lines.per_text(lines.is_duplicate),
        "n_repeat_words": repeat_counts,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_shares >= rules.min_content_share),
        "content_share": content_shares,
        "boilerplate_lines": pa.ListArray.from_arrays(
            list_offsets, lines.numbers[~is_content]
        ),
    }
    return pa.record_batch(verdicts).to_struct_array()


def _extract_training_examples(texts: list[bytes]) -> pa.Array:
    """Return features and baseline labels for each text's middle lines, and its baseline verdict."""
    lines = LineFeatures(texts)
    features, is_content, content_shares = _label_lines(lines, BASELINE_CRF)
    examples = []
    for (start, end), content_share in zip(pairwise(lines.bounds), content_shares):
        start = max(start, (start + end - TRAINING_LINES_PER_DOCUMENT) // 2)
        middle = slice(start, min(end, start + TRAINING_LINES_PER_DOCUMENT))
        examples.append(
            {
                "features": features[middle].tobytes(),
                "content": is_content[middle].tobytes(),
                "accepted": bool(content_share >= QualityRules.min_content_share),
            }
        )
    return pa.RecordBatch.from_pylist(examples).to_struct_array()
