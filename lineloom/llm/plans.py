"""Plans that run each corpus operator on a directory of ``documents``, ``labels`` and ``pages``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, sha1

from lineloom.llm import recipes
from lineloom.llm.corpus import utf8_bytes
from lineloom.llm.exact_dedup import mark_exact_duplicates
from lineloom.llm.html_extraction import extract_main_text
from lineloom.llm.licenses import scan_licenses, train_license_model
from lineloom.llm.minhash import SimilarityConfig
from lineloom.llm.mixing import plan_mix
from lineloom.llm.near_dedup import find_near_duplicate_groups
from lineloom.llm.packing import pack_documents
from lineloom.llm.quality import evaluate_quality, train_line_labeller
from lineloom.llm.sharding import write_shards
from lineloom.llm.toxicity import (
    flag_toxic,
    calibrate_language_thresholds,
    score_toxicity,
    train_toxicity,
)
from lineloom.llm.warc import read_archives, resolve_revisits, write_archives
from lineloom.scratch import new_scratch_path, materialize_as_parquet
from lineloom.sources.tables import read_with_inferred_schema

NUM_SHARDS = 8
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)
HOLDOUT_MODULUS = 5


def shuffled_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shuffle the documents into eight shards of equal row counts and return the assignments.

    ``size`` is the text's byte length plus one. ``grown_shard``, the assignment after adding a
    shard, is null: shuffling balances ``rows`` and gives no guarantees about resharding.
    """
    docs = read_with_inferred_schema(spark, tables, "documents")
    return write_shards(docs, new_scratch_path(spark, "shards"), NUM_SHARDS).select(
        "doc_id",
        (length(utf8_bytes()).cast("long") + 1).alias("size"),
        crc32(utf8_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_with_inferred_schema(spark, tables, "pages"), archive_dir)
    size = length("payload").cast("long")
    payload_metadata = {"payload_bytes": size, "payload_digest": sha1("payload")}
    records = (
        read_archives(spark, archive_dir).withColumns(payload_metadata).drop("payload")
    )
    return resolve_revisits(records, *payload_metadata).select(
        "page_id", *payload_metadata, "record_type", "refers_to"
    )


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Mark exact duplicates, ignoring whitespace and keeping the longest document per group."""
    docs = read_with_inferred_schema(spark, tables, "documents")
    digest = lower(F.hex("content_sha256")).alias("text_sha256")
    marked = mark_exact_duplicates(docs, **recipes.get_whitespace_dedup_args())
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest)


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document to a near-duplicate group at 85% three-word shingle similarity."""
    return find_near_duplicate_groups(
        read_with_inferred_schema(spark, tables, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's declared license and the supporting paragraphs."""
    docs = read_with_inferred_schema(spark, tables, "documents")
    return scan_licenses(docs, train_license_model(docs))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's word and line counts, content share and ``kept`` flag."""
    docs = read_with_inferred_schema(spark, tables, "documents").select(
        "doc_id", "text"
    )
    labeller = train_line_labeller(
        docs, read_with_inferred_schema(spark, tables, "labels")
    )
    return evaluate_quality(docs, labeller).drop("text", "boilerplate_lines")


def curriculum_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's word usage and position in a curriculum over all sources."""
    docs = read_with_inferred_schema(spark, tables, "documents")
    return plan_mix(docs, recipes.build_sharpening_schedule(docs)).usage()


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Pack the documents into 1,024-token sequences and return each piece with its checksum."""
    pieces = pack_documents(
        read_with_inferred_schema(spark, tables, "documents"),
        recipes.get_tokenizer_path(),
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_with_inferred_schema(spark, tables, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity, excluding a 20% ``held_out`` split from the training labels.

    ``predicted`` compares the score with 0.5, and ``flagged`` with the per-language ``threshold``.
    """
    docs = read_with_inferred_schema(spark, tables, "documents")
    fold = crc32(col("doc_id").cast("string").cast("binary")) % HOLDOUT_MODULUS
    held_out = fold.eqNullSafe(0)
    model = train_toxicity(
        docs, read_with_inferred_schema(spark, tables, "labels").filter(~held_out)
    )
    scored = materialize_as_parquet(
        score_toxicity(docs, model).select("doc_id", "lang", "score")
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return flag_toxic(scored, calibrate_language_thresholds(scored, model)).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "threshold", "flagged"
    )
