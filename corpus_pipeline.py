"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes a session, the previous stage's output, and the input table directory. All but
the last preserve their input columns. Handling of nulls, empty and very long texts, duplicate rows,
extra columns and empty tables is documented on each stage's underlying operator.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from lineloom.llm import recipes
from lineloom.llm.exact_dedup import drop_exact_duplicates
from lineloom.llm.mixing import plan_mix
from lineloom.llm.near_dedup import drop_near_duplicates
from lineloom.llm.packing import has_stored_order, pack_documents
from lineloom.llm.quality import drop_low_quality, train_line_labeller
from lineloom.scratch import new_scratch_path
from lineloom.session import build_session
from lineloom.sinks.commits import FULL, CommitStore
from lineloom.sources.tables import read_with_inferred_schema


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or mostly boilerplate.

    The line labeller is trained on the labelled documents in ``sf_dir``.
    """
    examples, labels = (
        read_with_inferred_schema(spark, sf_dir, name)
        for name in ("documents", "labels")
    )
    return drop_low_quality(docs, train_line_labeller(examples, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest id."""
    return drop_exact_duplicates(docs, **recipes.get_whitespace_dedup_args())


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of texts linked by 80% five-word shingle overlap.

    Texts without words never match another document and are always kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times and return the mix in curriculum order.

    A null source is treated as its own source. Texts without words are never sampled.
    """
    return plan_mix(docs, recipes.build_sharpening_schedule(docs)).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences in stored row order and return the segments.

    Duplicate rows are packed once per occurrence. A null text yields only the end token id.
    """
    return pack_documents(
        docs, recipes.get_tokenizer_path(), in_stored_order=has_stored_order(docs)
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet to ``store``.

    ``store`` defaults to a new path in the shared scratch directory. Pass the store of an
    interrupted run to resume after its last completed stage.
    """
    store = store or new_scratch_path(spark, "corpus")
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_store = CommitStore(spark, f"{store}/{name}")
        if not stage_store.log.commits():
            stage_store.write(stage(spark, docs, sf_dir), FULL)
        docs = spark.read.parquet(stage_store.folder(stage_store.log.commits()[-1]))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "store", help="folder for the stages' results; reuse it only to resume"
    )
    args = parser.parse_args()
    run(build_session(), args.tables, args.store)
