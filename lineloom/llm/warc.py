"""Read and write web pages as dictionary-compressed WARC archives.

Compressing records individually allows random access but gives a poor compression ratio, because
headers and markup repeat across records. A Zstandard dictionary, trained on a sample of the records
and embedded in every archive, restores the ratio.

Tasks only build the archive bytes and Spark's own writer stores them, so any file system is
supported and task retries leave no orphaned files.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    sha2,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lineloom.files import FileSystem
from lineloom.llm.batches import chunk_by_size, rows_of
from lineloom.llm.corpus import to_keyed_records, utf8_bytes
from lineloom.llm.samples import bounded_sample
from lineloom.llm.warc_format import (
    DICTIONARY_MAGIC,
    PLACEHOLDER_URL,
    REVISIT_PROFILE,
    build_record,
    decompress_records,
    digest_to_hex,
    build_http_header,
    compute_labelled_digest,
    parse_record,
    generate_record_id,
    build_skippable_frame,
    parse_header,
    encode_target_uri,
)
from lineloom.scaling.joins import Sized, lookup_join
from lineloom.scratch import materialize_as_parquet

ARCHIVE_SUFFIX = ".warc.zst"

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "payload_sha1": pa.string(),
        "archive": pa.string(),
        "archive_offset": pa.int64(),
        "stored_bytes": pa.int64(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing WARC archives.

    Payloads of at least ``revisit_bytes`` are deduplicated. An archive rolls over after
    ``archive_bytes`` of compressed records and is held entirely in memory when written or read.
    The dictionary is trained on the first ``sample_bytes`` of up to ``sample_records`` payloads.
    """

    revisit_bytes: int = 1000
    archive_bytes: int = 32 * 1024**2
    level: int = 6
    dictionary_bytes: int = 110 * 1024
    sample_records: int = 1000
    sample_bytes: int = 32 * 1024


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    settings: ArchiveSettings = ArchiveSettings(),
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to archives in a new directory.

    Among rows with the same large payload, the one with the highest id becomes the ``response`` and
    the rest become ``revisit`` records. This includes duplicate rows, and null ids rank highest.
    Null html is written as an empty payload, and a null or empty URL as ``about:blank``.
    No dictionary is used if there are too few records to train one. Empty input writes no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    keyed_pages = to_keyed_records(
        pages, "page_id", url=col("url"), payload=utf8_bytes("html")
    ).drop("record")
    dictionary = _train_dictionary(keyed_pages, date, settings)
    compress = partial(
        _compress_partition, date=date, dictionary=dictionary, settings=settings
    )
    archives = _add_revisit_references(keyed_pages, settings.revisit_bytes).mapInArrow(
        compress, "archive binary"
    )
    # The text writer outputs each string's raw bytes followed by a separator. Use an empty
    # skippable frame as the separator, since all Zstandard readers ignore it.
    writer = archives.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(
        output_dir, compression="none", lineSep=build_skippable_frame().decode()
    )
    fs = FileSystem(pages.sparkSession, output_dir)
    for name in fs.names(output_dir):
        if name.endswith(".txt"):
            fs.rename(
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}{ARCHIVE_SUFFIX}",
            )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the page records written by ``write_archives``, using ``RECORD_SCHEMA``.

    Revisit records have a null ``payload``. A corrupt or truncated archive fails the job.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(input_dir)
    )
    return files.select("path", "content").mapInArrow(
        _decompress_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *inherited_columns: str) -> DataFrame:
    """Copy each response's ``inherited_columns`` and page id (as ``refers_to``) to its revisits."""
    records = materialize_as_parquet(records)
    responses = records.where(col("record_type") == "response")
    originals = responses.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *inherited_columns,
    )
    revisits = records.where(col("record_type") == "revisit").drop(*inherited_columns)
    resolved = lookup_join(revisits, originals, ["refers_to_record"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _add_revisit_references(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Add ``original``, the key and URL of the page a revisit refers to (null for responses)."""
    digest = when(length("payload") >= revisit_bytes, unhex(sha2("payload", 256)))
    hashed_pages = pages.withColumn("digest", digest)
    originals = Sized.of(
        hashed_pages.where(length("payload") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.max(struct("key", "url")).alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    original = when(col("original.key") != col("key"), col("original"))
    joined = lookup_join(hashed_pages, originals.for_join(), ["digest"], "left")
    return joined.select(*pages.columns, original.alias("original"))


def _train_dictionary(pages: DataFrame, date: str, settings: ArchiveSettings) -> bytes:
    truncated = pages.withColumn(
        "payload", substring("payload", 1, settings.sample_bytes)
    )
    sample = bounded_sample(truncated, ["key"], settings.sample_records).toArrow()
    records = [_build_page_record(date, *row) for row in rows_of(sample.to_batches())]
    try:
        # Setting the segment size (k) and d-mer size (d) skips the trainer's parameter search.
        dictionary = zstandard.train_dictionary(
            settings.dictionary_bytes, records, k=256, d=8, level=settings.level
        )
    except zstandard.ZstdError:
        return b""
    return dictionary.as_bytes()


def _build_page_record(
    date: str, key: dict, url: str | None, payload: bytes, original: dict | None = None
) -> bytes:
    digest = compute_labelled_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": generate_record_id(date, key, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(url),
        "WARC-Page-ID": key["id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return build_record(fields, build_http_header(len(payload)) + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": generate_record_id(
            date, original["key"], original["url"], digest
        ),
        "WARC-Refers-To-Target-URI": encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return build_record(fields | revisit_fields, build_http_header(len(payload)))


def _build_warcinfo_record(date: str, first_frame: bytes) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": generate_record_id(compute_labelled_digest(first_frame)),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return build_record(
        fields, b"software: lineloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _compress_partition(
    batches: Iterable[pa.RecordBatch],
    date: str,
    dictionary: bytes,
    settings: ArchiveSettings,
) -> Iterator[pa.RecordBatch]:
    """Compress a partition's pages into archives, yielding one row per archive."""
    compressor = zstandard.ZstdCompressor(
        settings.level,
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None,
        write_checksum=True,
    )
    dictionary_frame = (
        build_skippable_frame(dictionary, DICTIONARY_MAGIC) if dictionary else b""
    )
    compressed = (
        compressor.compress(_build_page_record(date, *row)) for row in rows_of(batches)
    )
    for frames in chunk_by_size(compressed, limit=settings.archive_bytes):
        warcinfo_frame = compressor.compress(_build_warcinfo_record(date, frames[0]))
        yield pa.record_batch(
            {"archive": [b"".join([dictionary_frame, warcinfo_frame, *frames])]}
        )


def _decompress_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for path, archive in rows_of(batches):
        for rows in chunk_by_size(
            _iter_page_rows(path, archive), lambda row: len(row["payload"] or b"")
        ):
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _iter_page_rows(path: str, archive: bytes) -> Iterator[dict]:
    for offset, stored_bytes, record in decompress_records(archive):
        fields, block = parse_record(record)
        record_type = fields["WARC-Type"]
        url = fields.get("WARC-Target-URI")
        if record_type != "warcinfo":
            yield {
                "page_id": (
                    int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None
                ),
                "url": None if url == PLACEHOLDER_URL else url,
                "record_type": record_type,
                "record_id": fields["WARC-Record-ID"],
                "refers_to_record": fields.get("WARC-Refers-To"),
                "payload": (
                    parse_header(block)[1] if record_type == "response" else None
                ),
                "payload_sha1": digest_to_hex(fields["WARC-Payload-Digest"]),
                "archive": path,
                "archive_offset": offset,
                "stored_bytes": stored_bytes,
            }
