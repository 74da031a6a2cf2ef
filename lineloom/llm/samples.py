"""Bounded, reproducible sampling for training models and dictionaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from lineloom.llm.corpus import text_or_empty
from lineloom.scaling.joins import Sized


def bounded_sample(
    df: DataFrame, key_cols: list[str], limit: int, seed: int = 0
) -> DataFrame:
    """Sample at most ``limit`` rows, selected and ordered by a seeded hash of ``key_cols``.

    The input is prefiltered to about twice ``limit`` rows to keep the final sort small.
    """
    normalized_hash = xxhash64(lit(seed), *key_cols) / 2.0**64 + 0.5
    fraction = 2 * limit / max(df.count(), 1)
    return df.filter(normalized_hash <= fraction).orderBy(normalized_hash).limit(limit)


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping null ids and null or conflicting labels."""
    label = col(label_col).cast("int")
    return (
        labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(col("label") == col("highest"))
        .drop("highest")
    )


def get_labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for labelled documents, keeping one text per id."""
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    labelled = texts.join(Sized.of(labels).for_join(), "doc_id")
    return labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
