import random
import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor
from tokenizers import Tokenizer

from lineloom.llm import plans
from lineloom.llm.packing import (
    SEQUENCE_IDS_PER_POOL,
    SequenceConfig,
    assemble_sequences,
    bin_pack_documents,
    has_stored_order,
    pack_documents,
)
from lineloom.llm.recipes import TOKENIZER_NAME, get_tokenizer_path
from lineloom.llm.tokens import encode_texts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_texts_by_id,
    make_dirty_rows,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_dicts

FRAGMENTS = [
    *" \n\t\r\u00a0\u0085\u2003\u3000\x1c\0'sé😀1.<",
    " the",
    "\n\n",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path().replace(TOKENIZER_NAME, name))
    rng = random.Random(1)
    fuzzed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(9))) for _ in range(20_000)
    ]
    for texts in (fuzzed_texts, EDGE_CASE_TEXTS[1:], [""], []):
        encoded = encode_texts(tokenizer, [text.encode() for text in texts])
        assert [ids.tolist() for ids in encoded] == [
            encode_token_ids(tokenizer, text) for text in texts
        ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=30))
def test_bin_packing_matches_naive_lowest_cost_search(lengths):
    config = SequenceConfig(length=16, model_width=1)
    pending = [
        (-min(16, n - i), doc, i)
        for doc, n in enumerate(lengths)
        for i in range(0, n, 16)
    ]
    bins = [[] for _ in range(ceil(sum(lengths) / 16))]
    expected = []
    while pending:
        neg_length, doc, start = min(pending)
        pending.remove((neg_length, doc, start))
        piece_length = min(
            -neg_length, max(16 - sum(bin_lengths) for bin_lengths in bins)
        )
        candidate_bins = [
            n
            for n, bin_lengths in enumerate(bins)
            if sum(bin_lengths) + piece_length <= 16
        ]
        best_bin = min(candidate_bins, key=lambda n: sum(map(config.cost, bins[n])))
        expected.append((best_bin, sum(bins[best_bin]), doc, start, piece_length))
        bins[best_bin].append(piece_length)
        if piece_length < -neg_length:
            pending.append((neg_length + piece_length, doc, start + piece_length))
    assert bin_pack_documents(lengths, config) == sorted(expected)


def test_dirty_rows_can_be_reconstructed_from_packed_pieces(spark, tokenizer):
    docs_df = with_conflicting_columns(documents(spark, make_dirty_rows()))
    pieces_df = pack_documents(docs_df, get_tokenizer_path(), pool_bytes=500_000)
    reconstructed = defaultdict(bytes)
    for row in collect_dicts(pieces_df.orderBy("start")):
        assert len(reconstructed[row["doc_id"], row["occurrence"]]) == 4 * row["start"]
        reconstructed[row["doc_id"], row["occurrence"]] += row["ids"]
    expected = [
        (row[0], (*encode_token_ids(tokenizer, row[1]), 0)) for row in make_dirty_rows()
    ]
    actual = [
        (doc_id, tuple(np.frombuffer(ids, "<u4")))
        for (doc_id, _), ids in reconstructed.items()
    ]
    assert Counter(actual) == Counter(expected)
    repartitioned_pieces_df = pack_documents(
        docs_df.repartition(3), get_tokenizer_path(), pool_bytes=500_000
    )
    assert collect_multiset(pieces_df) == collect_multiset(repartitioned_pieces_df)


def test_assemble_sequences_concatenates_and_pads_pieces(spark, tokenizer):
    config = SequenceConfig(length=8, end_id=9)
    pieces_df = pack_documents(
        documents(spark, [(1, "a"), (2, "b c")]), get_tokenizer_path(), config
    )
    (row,) = collect_dicts(assemble_sequences(pieces_df, config))
    expected_ids = [
        *encode_token_ids(tokenizer, "b c"),
        9,
        *encode_token_ids(tokenizer, "a"),
        9,
    ]
    assert (list(np.frombuffer(row["ids"], "<u4")), row["lengths"]) == (
        expected_ids + [0] * 3,
        [3, 2],
    )


def test_pools_can_preserve_stored_order(spark, store):
    docs_df = documents(spark, [(n, generate_text(50, n)) for n in range(600)])
    docs_df.repartitionByRange(5, "doc_id").sortWithinPartitions(
        "doc_id"
    ).write.parquet(store)
    stored_df = spark.read.parquet(store)
    assert has_stored_order(stored_df) and not has_stored_order(docs_df)
    pieces_df = pack_documents(
        stored_df, get_tokenizer_path(), in_stored_order=True, pool_bytes=50_000
    )
    pool_col = floor(col("sequence_id") / SEQUENCE_IDS_PER_POOL)
    pool_ids = [
        pool_id
        for _, pool_id in sorted(collect_multiset(pieces_df.select("doc_id", pool_col)))
    ]
    assert (
        pool_ids == sorted(pool_ids) and len(pool_ids) == 600 and len(set(pool_ids)) > 5
    )


def test_plan_packs_all_tokens_without_gaps(spark, sample, tokenizer):
    texts = read_texts_by_id(spark, sample)
    tokens_by_doc = {
        doc_id: np.array([*encode_token_ids(tokenizer, text), 0], "<u4")
        for doc_id, text in texts.items()
    }
    sequence_lengths = Counter()
    for row in collect_dicts(plans.packed_pieces(spark, sample).orderBy("offset")):
        token_ids = tokens_by_doc[row["doc_id"]]
        assert row["ids_crc32"] == zlib.crc32(
            token_ids[row["start"] :][: row["length"]]
        )
        assert (row["doc_tokens"], row["offset"]) == (
            len(token_ids),
            sequence_lengths[row["sequence_id"]],
        )
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert sequence_lengths.total() == sum(map(len, tokens_by_doc.values()))
    assert (max(sequence_lengths.values()), len(sequence_lengths)) == (
        1024,
        ceil(sequence_lengths.total() / 1024),
    )
