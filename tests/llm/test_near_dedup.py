from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lineloom.llm import near_dedup, plans, strays
from lineloom.llm.batches import rebatch_by_key
from lineloom.llm.minhash import (
    SimilarityConfig,
    merge_near_duplicate_labels,
    shingle_sets,
    compute_signatures,
)
from lineloom.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.texts import (
    assert_matches_reference_sql,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, make_df, spy_on


def shingles(text: str, width: int) -> set:
    words = text.encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(texts: list[str], similarity: SimilarityConfig) -> list[int]:
    doc_shingles, labels = [
        shingles(text, similarity.shingle_words) for text in texts
    ], range(len(texts))
    for (i, a), (j, b) in combinations(enumerate(doc_shingles), 2):
        if a and 100 * len(a & b) >= similarity.percent * len(a | b):
            min_label, max_label = sorted([labels[i], labels[j]])
            labels = [min_label if label == max_label else label for label in labels]
    return list(labels)


def spy_on_cell_sizes(monkeypatch) -> list[Counter]:
    """Record the row count per cell for each candidate filtering or comparison step."""
    return spy_on(
        monkeypatch,
        near_dedup,
        "map_cells",
        lambda _, df, *args: collect_multiset(df, "cell"),
    )


@given(st.lists(st.text("aAéÉ\0 \n\u00a0", max_size=40), min_size=1), st.integers(1, 5))
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, width):
    hashed = [
        set(hashes) for hashes in shingle_sets([text.encode() for text in texts], width)
    ]
    unhashed = [shingles(text, width) for text in texts]
    assert [len(hashes & hashed[0]) for hashes in hashed] == [
        len(ngrams & unhashed[0]) for ngrams in unhashed
    ]
    assert list(map(len, hashed)) == list(map(len, unhashed))


def test_minhash_collision_counts_follow_binomial_distribution():
    hashes = np.random.default_rng(0).integers(2**64, size=(3000, 100), dtype=np.uint64)
    collisions = compute_signatures(list(hashes[:, :90]), 128) == compute_signatures(
        list(hashes[:, 10:]), 128
    )
    counts = collisions.sum(axis=1)
    assert counts.mean() == pytest.approx(128 * 0.8, abs=0.3)
    assert counts.var() == pytest.approx(128 * 0.8 * 0.2, rel=0.1)
    assert counts.min() >= SimilarityConfig().min_collisions > 64


def test_jaccard_threshold_is_exact():
    spans = [range(1000), range(850), range(2000, 3000), range(2000, 2849)]
    texts = [" ".join(map(str, span)).encode() for span in spans]
    labels = merge_near_duplicate_labels(
        shingle_sets(texts, 1), np.arange(4), SimilarityConfig(1, 85)
    )
    assert labels[0] == labels[1] and labels[2] != labels[3]


@given(st.lists(st.integers(0, 6)), st.integers(1, 5), st.integers(1, 5))
def test_rebatch_by_key_does_not_split_groups(keys, batch_rows, block_rows):
    batches = pa.table({"cell": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    blocks = [
        block["cell"].to_pylist()
        for block in rebatch_by_key(batches, "cell", block_rows)
    ]
    assert all(blocks) and sum(blocks, []) == sorted(keys)
    assert sum(len(set(block)) for block in blocks) == len(set(keys))


@pytest.mark.usefixtures("without_broadcasts")
def test_tiled_clustering_matches_brute_force_for_mixed_similarities(spark):
    texts = [replace_words(generate_text(200, "base"), n % 9, n) for n in range(90)]
    texts += [replace_words(text, 1, "twin") for text in texts[8::9]]
    for step in range(25):
        texts.append(replace_words(texts[-1], 3, ("chain", step)))
    texts += [
        f"{generate_text(120, 'boilerplate')} {generate_text(n, n)}"
        for n in range(5, 45)
    ]
    texts += texts[::7]
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), tile_shingles=4000
    )
    expected = brute_force_components(texts, SimilarityConfig())
    assert collect_multiset(groups_df, "doc_id", "component_id") == Counter(
        enumerate(expected)
    )
    assert 10 < len(set(expected)) < 100


def test_intermediate_row_count_is_linear_in_group_size(spark, monkeypatch):
    base_text = generate_text(100, "base")
    docs_df = documents(
        spark, [(n, f"{base_text} tail{n % 3000}") for n in range(6000)]
    )
    cell_sizes = spy_on_cell_sizes(monkeypatch)
    groups_df = find_near_duplicate_groups(docs_df, tile_shingles=40_000)
    assert collect_multiset(groups_df, "component_id", "kept") == {
        (0, True): 1,
        (0, False): 5999,
    }
    assert all(
        sizes.total() < 3 * 3000 and max(sizes.values()) < 200 for sizes in cell_sizes
    )


@given(
    st.lists(st.sets(st.sampled_from("abcdefgh"), min_size=1), min_size=1, max_size=7)
)
def test_shared_deviations_bound_cross_group_similarity_margin(doc_shingles):
    num_nodes = len(doc_shingles)
    leader = doc_shingles[0]
    labels = [node % 3 for node in range(num_nodes)]
    texts = [" ".join(shingle_set).encode() for shingle_set in doc_shingles]
    columns = ["leader", "node", "label", "stray", "text"]
    block = pa.table(
        [[0] * num_nodes, range(num_nodes), labels, [True] * num_nodes, texts], columns
    )
    rows = strays._compare_with_leaders(block, SimilarityConfig(1, 85)).to_pylist()
    for row, shingle_set in zip(rows, doc_shingles):
        other_nodes = [
            node for node in range(num_nodes) if labels[node] != row["label"]
        ]
        other_deviations = {
            deviation for node in other_nodes for deviation in rows[node]["posted"]
        }
        total_shared = row["shared"] + len(other_deviations.intersection(row["posted"]))
        assert total_shared == len(
            (shingle_set ^ leader)
            & leader.union(*(doc_shingles[node] for node in other_nodes))
        )
        for node in other_nodes:
            pairwise_shared = len(
                (shingle_set ^ leader) & (doc_shingles[node] ^ leader)
            )
            margin = 100 * len(shingle_set & doc_shingles[node]) - 85 * len(
                shingle_set | doc_shingles[node]
            )
            assert (
                margin
                == 15 * len(leader)
                - row["loss"]
                - rows[node]["loss"]
                + 185 * pairwise_shared
            )
            assert pairwise_shared <= total_shared


def test_finds_match_that_requires_cross_tile_comparison(spark, monkeypatch):
    spans = [range(100), range(10, 100), range(25, 100), range(70), range(60, 160)]
    texts = [" ".join(map(str, span)).encode() for span in spans]
    rows = [
        (tile, 0, 4, node, texts[node]) for tile in range(1, 5) for node in (0, tile)
    ]
    tiles_df = make_df(
        spark,
        rows,
        "cell bigint, leader bigint, tiles bigint, node bigint, text binary",
    )
    cell_sizes = spy_on_cell_sizes(monkeypatch)
    labels = dict(
        collect_multiset(
            near_dedup._cluster_members(tiles_df, SimilarityConfig(1), 400).rows
        ).keys()
    )
    assert [labels[node] == labels[0] for node in range(5)] == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert len(cell_sizes) == 2


def test_avoids_all_pairs_comparison_for_pages_sharing_a_template(spark, monkeypatch):
    pages = [
        f"{generate_text(150, 'template')} {generate_text(30 + n % 20, n)}"
        for n in range(2000)
    ]
    near_duplicates = [f"{page} again" for page in pages[::4]]
    cell_sizes = spy_on_cell_sizes(monkeypatch)
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(pages + near_duplicates)), tile_shingles=20_000
    )
    expected = Counter(enumerate([*range(2000), *range(0, 2000, 4)]))
    assert collect_multiset(groups_df, "doc_id", "component_id") == expected
    filter_step_sizes, within_tile_sizes = cell_sizes
    assert within_tile_sizes.total() <= filter_step_sizes.total() < 2 * len(expected)


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    text_a = generate_text(100, 1)
    text_b = generate_text(100, 2)
    rows = [(1, text_a), (1, text_a), (None, replace_words(text_a, 1, 0)), (1, text_b)]
    rows += [(2, None), (2, None), (3, "")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(1, text_a), *rows[3:]]
    )


def test_plan_matches_reference_sql(spark, larger_sample, odd_corpus):
    for data_dir in (larger_sample, odd_corpus):
        assert_matches_reference_sql(
            plans.near_duplicates(spark, data_dir), data_dir, "near_duplicates"
        )
