"""Pack tokenized documents into training sequences of equal length and similar compute cost.

With attention confined to each piece, a sequence of one long piece costs more than a sequence of
many short ones, and a training step waits for its most expensive sequence. Pieces are therefore
placed longest first, each into the lowest-cost sequence with enough remaining capacity.

The corpus is partitioned into pools of bounded size. One task tokenizes and packs each pool, so
texts are shuffled once and token ids are never shuffled. Padding per pool is under one sequence.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from heapq import heapify, heappop, heappush
from math import ceil
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from lineloom.errors import require_positive
from lineloom.llm.batches import map_batches, chunk_by_size, values_of
from lineloom.llm.corpus import to_keyed_records, text_or_empty
from lineloom.llm.tokens import encode_texts
from lineloom.scaling.joins import Sized, lookup_join
from lineloom.scaling.ordered import running_total

POOL_BYTES = 24 * 1024**2
DOCUMENT_OVERHEAD_BYTES = 256
SEQUENCE_IDS_PER_POOL = 2**32

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "occurrence": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class SequenceConfig:
    """Packing settings: sequence ``length``, end-of-document token id and model width."""

    length: int = 1024
    end_id: int = 0
    model_width: int = 768

    def cost(self, num_tokens: int) -> int:
        """Estimate a piece's dense-layer plus attention compute cost (Kaplan et al., 2020)."""
        return 12 * self.model_width * num_tokens + num_tokens**2


class Placement(NamedTuple):
    """A span of one document's token ids and its position in a sequence."""

    sequence: int
    offset: int
    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequences: SequenceConfig = SequenceConfig(),
    in_stored_order: bool = False,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Return one ``PIECE_SCHEMA`` row per piece, plus the CRC of its little-endian uint32 ids.

    A document is encoded as its token ids followed by the end id, and each token belongs to exactly
    one piece. A null or empty text yields only the end id. Duplicate rows and rows with a null id
    are packed normally, and ``occurrence`` distinguishes them. Sequence ids increase across pools,
    with gaps. Ties go to the earlier document and sequence. Empty input returns no pieces.

    Pools are random samples of the corpus. With ``in_stored_order``, which requires rows read
    directly from Parquet, they are contiguous ranges instead, which preserves curriculum order.
    """
    require_positive(length=sequences.length, pool_bytes=pool_bytes)
    pooled, num_pools = (
        _assign_pools_by_stored_order if in_stored_order else _assign_pools_by_hash
    )(docs, pool_bytes)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    pack = partial(_pack_pool, definition=definition, sequences=sequences)
    partitioned = (
        pooled.repartitionById(num_pools, "pool")
        .sortWithinPartitions("order")
        .select("pool", "doc_id", make_valid_utf8("text").cast("binary").alias("text"))
    )
    pieces = map_batches(partitioned, pack, from_arrow_schema(PIECE_SCHEMA))
    return pieces.withColumn("ids_crc32", crc32("ids"))


def has_stored_order(docs: DataFrame) -> bool:
    """Return whether the Parquet ``_metadata.row_index`` column is still available."""
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        return False
    return True


def assemble_sequences(
    pieces: DataFrame, sequences: SequenceConfig = SequenceConfig()
) -> DataFrame:
    """Return one row per sequence with its zero-padded ``ids`` and its pieces' ``lengths``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(concatenated, 4 * sequences.length, lit(b"\0"))
    grouped = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    lengths = col("pieces.length").alias("lengths")
    return grouped.select("sequence_id", padded.alias("ids"), lengths)


def bin_pack_documents(
    lengths: list[int], sequences: SequenceConfig
) -> list[Placement]:
    """Pack documents of the given lengths into the minimum number of sequences.

    A document is split only if it is longer than a sequence, or if no sequence has room for it.
    It then fills the sequence with the most free capacity, and the remainder is requeued by length.
    """
    capacity = sequences.length
    piece_heap = [
        (-min(capacity, length - start), document, start)
        for document, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    heapify(piece_heap)
    # Pieces are popped longest first, so a sequence that fits one also fits any later one.
    usage_heap = [(0, 0, sequence) for sequence in range(ceil(sum(lengths) / capacity))]
    cost_heap, placements = [], []
    while piece_heap:
        negated_length, document, start = heappop(piece_heap)
        length = -negated_length
        while usage_heap and (usage_heap[0][0] + length <= capacity or not cost_heap):
            used, cost, sequence = heappop(usage_heap)
            heappush(cost_heap, (cost, sequence, used))
        cost, sequence, used = heappop(cost_heap)
        placed_length = min(length, capacity - used)
        placements.append(Placement(sequence, used, document, start, placed_length))
        if used + placed_length < capacity:
            heappush(
                usage_heap,
                (used + placed_length, cost + sequences.cost(placed_length), sequence),
            )
        if placed_length < length:
            heappush(
                piece_heap, (placed_length - length, document, start + placed_length)
            )
    return sorted(placements)


def _total_bytes() -> Column:
    return zeroifnull(F.sum(octet_length("text") + DOCUMENT_OVERHEAD_BYTES))


def _assign_pools_by_hash(docs: DataFrame, pool_bytes: int) -> tuple[DataFrame, int]:
    rows = to_keyed_records(docs, text=text_or_empty())
    num_pools = rows.agg(_total_bytes()).first()[0] // pool_bytes + 1
    pool = pmod(xxhash64("key"), num_pools).cast("int")
    return (
        rows.withColumns({"pool": pool, "order": col("key"), "doc_id": col("key.id")}),
        num_pools,
    )


def _assign_pools_by_stored_order(
    docs: DataFrame, pool_bytes: int
) -> tuple[DataFrame, int]:
    """Assign contiguous row ranges to pools in file path order, assuming equal row sizes per file."""
    metadata = docs.metadataColumn("_metadata")
    rows = docs.select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("row"),
    )
    file_stats = rows.groupBy("file").agg(
        _total_bytes().alias("bytes"), F.max("row").alias("last")
    )
    file_offsets = Sized.of(
        running_total(file_stats, [], ["file"], col("bytes"), "end")
    )
    total_bytes = file_offsets.rows.agg(F.max("end")).first()[0] or 1
    num_pools = total_bytes // pool_bytes + 1
    byte_offset = col("end") - col("bytes") * (1 - col("row") / (col("last") + 1))
    pool = floor(byte_offset / total_bytes * num_pools).cast("int")
    with_offsets = lookup_join(rows, file_offsets.for_join(), ["file"])
    return (
        with_offsets.withColumns({"pool": pool, "order": struct("end", "row")}),
        num_pools,
    )


def _pack_pool(
    batches: Iterable[pa.RecordBatch], definition: str, sequences: SequenceConfig
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    # Spark allocates one core per task; the tokenizer would otherwise start a thread per host core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    pool = pa.Table.from_batches(batches)
    base_id = pool["pool"][0].as_py() * SEQUENCE_IDS_PER_POOL
    doc_ids = pool["doc_id"].to_pylist()
    encoded = encode_texts(Tokenizer.from_str(definition), values_of(pool["text"]))
    documents = [np.append(ids, np.uint32(sequences.end_id)) for ids in encoded]
    pieces = (
        {
            "doc_id": doc_ids[document],
            "occurrence": base_id + document,
            "doc_tokens": len(documents[document]),
            "start": start,
            "length": length,
            "sequence_id": base_id + sequence,
            "offset": offset,
            "ids": documents[document][start : start + length].astype("<u4").tobytes(),
        }
        for sequence, offset, document, start, length in bin_pack_documents(
            [*map(len, documents)], sequences
        )
    )
    for chunk in chunk_by_size(pieces, lambda piece: len(piece["ids"])):
        yield pa.RecordBatch.from_pylist(chunk, PIECE_SCHEMA)
