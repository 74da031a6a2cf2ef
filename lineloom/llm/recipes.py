"""Operator settings shared by the plans and the pipeline."""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, isnull, length, lit, regexp_replace

from lineloom.errors import require_settings
from lineloom.llm.corpus import WHITE_SPACE, text_or_empty
from lineloom.scaling.ordered import running_total
from lineloom.scratch import materialize_measured

TOKENIZER_NAME = "byte_bpe_50k.json"
WEIGHT_CYCLE_LENGTH = 3
SHARPENING_FACTOR = 0.5


def get_tokenizer_path(directory: str | None = None) -> str:
    """Return the byte-level BPE tokenizer's path in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    require_settings(TOKENIZER_DIR=directory)
    return os.path.join(directory, TOKENIZER_NAME)


def get_whitespace_dedup_args() -> dict[str, Column]:
    """Return exact deduplication arguments that ignore whitespace and keep the longest text."""
    return {
        "content": regexp_replace(text_or_empty(), WHITE_SPACE, ""),
        "rank": -length(text_or_empty()),
    }


def build_sharpening_schedule(docs: DataFrame) -> DataFrame:
    """Build a curriculum with mean source weights 1, 2, 3, 1, 2, ... in name order, nulls last.

    Training starts halfway between those weights and a uniform mix, and ends equally far from them
    in the opposite direction. The total weight is constant throughout.
    """
    sources = docs.select("source", isnull("source").alias("unnamed")).distinct()
    ranked = running_total(sources, [], ["unnamed", "source"], lit(1), "rank")
    weight = (col("rank") - 1) % WEIGHT_CYCLE_LENGTH + 1
    ranked, metrics = materialize_measured(ranked, even=avg(weight))
    adjustment = SHARPENING_FACTOR * (lit(metrics["even"]) - weight)
    return ranked.select(
        "source", array(weight + adjustment, weight - adjustment).alias("weights")
    )
