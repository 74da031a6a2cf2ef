"""Exact deduplication using radix tries over the full bytes to pick each text's canonical row.

Texts are partitioned by length and hash, and each partition inserts its texts into a trie whose
terminal nodes keep the smallest identifier. The same trie also acts as a map-side combiner, so each
task shuffles a text only a few times even if it has a billion duplicates.

A trie that exceeds its memory budget spills its largest subtree. Spills go to a table in the shared
folder rather than to an executor's disk, and are deduplicated in another pass sized to the spill.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    sha2,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from lineloom.errors import require_positive
from lineloom.llm.batches import map_batches, chunk_by_size, rows_of
from lineloom.llm.corpus import to_keyed_records, text_or_empty, unwrap_records
from lineloom.llm.radix_trie import NODE_OVERHEAD_BYTES, Entry, RadixTrie
from lineloom.scaling.joins import (
    Sized,
    lookup_join,
    estimate_row_bytes,
    get_shuffle_partitions,
)
from lineloom.scratch import materialize_measured

TRIE_BYTES = 64 * 1024**2

ENTRY_SCHEMA = "content binary, owner array<bigint>, copies bigint"


def mark_exact_duplicates(
    docs: DataFrame,
    content: Column | None = None,
    rank: Column | None = None,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``content_sha256`` (binary) to every row.

    Rows are duplicates if their ``content``, by default the text, is byte-identical; null is
    treated as empty. Exactly one row per group is kept, even if entire rows are identical: the one
    with the lowest integer ``rank``, then the smallest ID. A null rank counts as 0 and null IDs
    sort last. A text may be larger than ``trie_bytes``. Empty input gives an empty result.
    """
    marked = _with_duplicate_info(docs, content, rank, trie_bytes)
    return unwrap_records(marked, "keep_id", "group_size", "kept", "content_sha256")


def drop_exact_duplicates(
    docs: DataFrame,
    content: Column | None = None,
    rank: Column | None = None,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` marks as kept, with columns unchanged."""
    return unwrap_records(
        _with_duplicate_info(docs, content, rank, trie_bytes).filter("kept")
    )


def _with_duplicate_info(
    docs: DataFrame, content: Column | None, rank: Column | None, trie_bytes: int
) -> DataFrame:
    require_positive(trie_bytes=trie_bytes)
    content = coalesce(text_or_empty() if content is None else content, lit("")).cast(
        "binary"
    )
    records = to_keyed_records(
        docs, content=content, rank=lit(0) if rank is None else rank
    )
    sort_keys = ["rank", "key.anonymous", "key.id", "key.copy"]
    identifier = array(*(zeroifnull(col(name).cast("long")) for name in sort_keys))
    entries = records.select("content", identifier, lit(1).cast("long")).toDF(
        *Entry._fields
    )
    groups = _find_duplicate_groups(entries, trie_bytes)
    # Join the groups back on a digest to avoid shuffling the texts a second time.
    hashed = records.withColumn("content_sha256", unhex(sha2("content", 256)))
    canonical_key = coalesce("owner", identifier)
    _, id_is_null, canonical_id, _ = (
        canonical_key[index] for index in range(len(sort_keys))
    )
    return lookup_join(
        hashed, groups.for_join(), ["content_sha256"], "left"
    ).withColumns(
        {
            "keep_id": when(id_is_null == 0, canonical_id),
            "group_size": coalesce("copies", lit(1)),
            "kept": canonical_key == identifier,
        }
    )


def _find_duplicate_groups(entries: DataFrame, trie_bytes: int) -> Sized:
    """Return the digest, canonical row identifier and row count of each duplicate group."""
    combine = partial(_combine_partition, trie_bytes=trie_bytes)
    finalize = partial(_settle, trie_bytes=trie_bytes)
    pending = map_batches(entries, combine, ENTRY_SCHEMA)
    num_partitions = get_shuffle_partitions(entries)
    is_spilled = col("content").isNotNull()
    groups, group_bytes = [], 0
    for attempt in count():
        partition_keys = [length("content"), xxhash64("content", lit(attempt))]
        partitioned = pending.repartition(num_partitions, *partition_keys)
        result = map_batches(
            partitioned, finalize, f"{ENTRY_SCHEMA}, content_sha256 binary"
        )
        result, metrics = materialize_measured(
            result,
            settled=F.sum(when(~is_spilled, estimate_row_bytes(result))),
            spilled=F.sum(length("content").cast("long") + NODE_OVERHEAD_BYTES),
        )
        groups.append(result.filter(~is_spilled).drop("content"))
        group_bytes += metrics["settled"] or 0
        if not metrics["spilled"]:
            return Sized(reduce(DataFrame.unionByName, groups), group_bytes)
        pending = result.filter(is_spilled).drop("content_sha256")
        num_partitions = 2 * metrics["spilled"] // trie_bytes + 1


def _combine_partition(
    batches: Iterable[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge duplicates within one input partition before the shuffle."""
    return _to_batches(_deduplicate_with_trie(batches, trie_bytes, set()))


def _settle(
    batches: Iterable[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Emit a partition's complete duplicate groups by digest, and pass spilled entries through."""
    spilled_prefixes: set[bytes] = set()
    for batch in _to_batches(
        _deduplicate_with_trie(batches, trie_bytes, spilled_prefixes)
    ):
        prefixes = tuple(spilled_prefixes)
        output_rows = []
        for entry in batch.to_pylist():
            if entry["content"].startswith(prefixes):
                output_rows.append(entry)
            elif entry["copies"] > 1:
                digest = hashlib.sha256(entry.pop("content")).digest()
                output_rows.append({**entry, "content_sha256": digest})
        schema = batch.schema.append(pa.field("content_sha256", pa.binary()))
        yield pa.RecordBatch.from_pylist(output_rows, schema)


def _deduplicate_with_trie(
    batches: Iterable[pa.RecordBatch], trie_bytes: int, spilled_prefixes: set[bytes]
) -> Iterator[Entry]:
    """Merge entries by content. Content with a spilled prefix may be yielded more than once."""
    trie = RadixTrie()
    for row in rows_of(batches):
        trie.insert(Entry(*row))
        while trie.size_bytes > trie_bytes and trie.distinct > 1:
            prefix, evicted = trie.evict()
            spilled_prefixes.add(prefix)
            yield from evicted
    yield from trie.entries()


def _to_batches(entries: Iterable[Entry]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        zip(Entry._fields, [pa.binary(), pa.list_(pa.int64()), pa.int64()])
    )
    for chunk in chunk_by_size(entries, size=lambda entry: len(entry.content)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)
