from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lineloom.llm import exact_dedup, plans
from lineloom.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from lineloom.llm.radix_trie import Entry, RadixTrie
from tests.llm.texts import (
    assert_matches_reference_sql,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, spy_on


@given(st.lists(st.text("a\0b", max_size=6).map(str.encode), min_size=1))
def test_trie_matches_dict_and_evicts_entire_prefixes(contents):
    trie = RadixTrie()
    ids_by_content = defaultdict(list)
    for index, content in enumerate(contents):
        trie.insert(Entry(content, [-index], 2))
        ids_by_content[content].append(-index)
    evicted = []
    while trie.distinct > 1:
        size_before = trie.size_bytes
        prefix, entries = trie.evict()
        evicted += (entries := list(entries))
        assert all(entry.content.startswith(prefix) for entry in entries)
        assert not any(entry.content.startswith(prefix) for entry in trie.entries())
        assert 0 <= trie.size_bytes < size_before
    expected = [
        Entry(content, [min(ids)], 2 * len(ids))
        for content, ids in ids_by_content.items()
    ]
    assert sorted([*evicted, *trie.entries()]) == sorted(expected)


def test_trie_depth_can_exceed_recursion_limit():
    trie = RadixTrie()
    for length in range(1500):
        trie.insert(Entry(b"a" * length, [length], 1))
    assert len(list(trie.entries())) == 1500


def test_map_side_combine_emits_one_row_for_hot_key():
    batch = pa.RecordBatch.from_pylist(
        [Entry(b"hot", [n], 1)._asdict() for n in range(1000)]
    )
    (combined,) = exact_dedup._combine_partition([batch] * 3, trie_bytes=10_000)
    assert combined.to_pylist() == [Entry(b"hot", [0], 3000)._asdict()]


@pytest.mark.usefixtures("without_broadcasts")
def test_spilling_does_not_change_retained_ids(spark, monkeypatch):
    rows = [
        (n, "same start " + generate_text(700 if n % 40 < 2 else 9, n % 40))
        for n in range(100)
    ]
    materialize_calls = spy_on(
        monkeypatch, exact_dedup, "materialize_measured", lambda *_: None
    )
    marked_df = mark_exact_duplicates(documents(spark, rows), trie_bytes=4000)
    expected = Counter((n, n % 40, 3 if n % 40 < 20 else 2, n < 40) for n in range(100))
    assert (
        collect_multiset(marked_df, "doc_id", "keep_id", "group_size", "kept")
        == expected
    )
    assert len(materialize_calls) > 1


def test_keeps_one_row_per_text_with_duplicate_rows_and_null_ids(spark):
    rows = [(1, "a")] * 3 + [
        (1, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
        (7, None),
        (8, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(1, "a"), (1, "b"), (None, "c"), (7, None)]
    )


def test_plan_matches_reference_sql(spark, sample, odd_corpus):
    for data_dir in (sample, odd_corpus):
        assert_matches_reference_sql(
            plans.exact_duplicates(spark, data_dir), data_dir, "exact_duplicates"
        )
