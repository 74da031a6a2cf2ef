"""Shingle sets, MinHash signatures and an inverted-index similarity join within one block."""

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np

from lineloom.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    sum_segments,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. ``percent`` is the Jaccard threshold for shingle sets.

    ``coordinates`` is the signature length. ``miss_rate`` bounds the false negative rate: the
    probability that a pair exactly at the threshold has too few signature collisions to be
    compared. That probability falls steeply above the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-6

    @property
    def min_collisions(self) -> int:
        """Minimum number of matching signature coordinates required for an exact comparison."""
        p, n = self.percent / 100, self.coordinates
        binomial_pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf)))

    def margin(self, overlap: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        """Return how far the overlap exceeds the Jaccard threshold, in hundredths of a shingle."""
        return 100 * overlap - self.percent * (summed_sizes - overlap)

    def is_reached(self, overlap: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        return self.margin(overlap, summed_sizes) >= 0


def shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text shorter than ``shingle_words`` yields one shingle, and a text with no words yields none.
    """
    words = Words([text.lower() for text in texts])
    window_hashes = words.window_hashes(words.hashes(), shingle_words)
    sets = []
    for text_hashes in np.split(window_hashes, words.bounds[1:-1]):
        shingles = np.sort(text_hashes[: max(1, len(text_hashes) - shingle_words + 1)])
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets


def compute_signatures(sets: list[np.ndarray], num_hashes: int) -> np.ndarray:
    """Compute one MinHash signature per set. Each token encodes a coordinate and its minimum."""
    sizes = np.array(list(map(len, sets)))
    shingles = np.concatenate(sets)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    hash_indices = np.arange(num_hashes, dtype=np.uint64)
    min_hashes = np.zeros((num_hashes, len(sets)), np.uint64)
    permuted = np.empty_like(shingles)
    for row, multiplier in zip(
        min_hashes, mix64((hash_indices + 1) * GOLDEN_RATIO_64) | 1
    ):
        np.multiply(shingles, multiplier, out=permuted)
        row[sizes > 0] = np.minimum.reduceat(permuted, starts)
    return np.ascontiguousarray(min_hashes.T * num_hashes + hash_indices)


def merge_near_duplicate_labels(
    sets: list[np.ndarray], labels: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Merge the cluster ``labels`` of non-empty sets so that near-duplicates share a label.

    Sets that already share a label are not compared, so a cluster of near-duplicates needs about
    one comparison per member.
    """
    index = _InvertedIndex(
        compute_signatures(sets, similarity.coordinates), similarity.min_collisions
    )
    shingle_index = _ShingleSetIndex(sets)
    labels = labels.copy()
    for probe in index.probes():
        matches = index.matches(probe, among=labels != labels[probe])
        # Verify the top candidate first: it usually matches, so the rest of its cluster is skipped.
        for candidates in np.split(matches, [1]):
            candidates = candidates[labels[candidates] != labels[probe]]
            if len(candidates) and len(
                confirmed := shingle_index.similar(probe, candidates, similarity)
            ):
                labels[np.isin(labels, labels[confirmed])] = labels[probe]
    return labels


class _InvertedIndex:
    """Maps each token to a sorted posting list of the signatures that contain it."""

    def __init__(self, signatures: np.ndarray, min_collisions: int):
        self.min_collisions = min_collisions
        sort_order = np.argsort(signatures, axis=None, kind="stable")
        sorted_tokens = signatures.ravel()[sort_order]
        ranks = np.argsort(sort_order).reshape(signatures.shape)
        self.postings = sort_order // signatures.shape[1]
        self.list_starts = np.searchsorted(sorted_tokens, sorted_tokens).astype(
            np.int32
        )[ranks]
        self.earlier = ranks - self.list_starts

    def probes(self) -> np.ndarray:
        """Return indices of signatures sharing enough tokens with earlier ones to allow a match."""
        return np.flatnonzero(
            np.count_nonzero(self.earlier, axis=1) >= self.min_collisions
        )

    def matches(self, probe: int, among: np.ndarray) -> np.ndarray:
        """Find earlier signatures with enough collisions with ``probe``, most collisions first.

        A match cannot appear only in the ``min_collisions - 1`` longest posting lists. Candidates
        are therefore generated by merging the shorter lists, and the long lists are checked only
        for those candidates (Li, Lu and Lu, "DivideSkip", ICDE 2008).
        """
        starts = self.list_starts[probe]
        lengths = self.earlier[probe]
        short_lists, long_lists = np.split(
            np.argsort(lengths), [len(lengths) - self.min_collisions + 1]
        )
        postings = self.postings[
            concat_ranges(starts[short_lists], lengths[short_lists])
        ]
        partial_counts = np.bincount(postings, minlength=probe)
        candidates = np.flatnonzero((partial_counts > 0) & among[:probe])
        in_long_lists = (
            self.list_starts[candidates][:, long_lists] == starts[long_lists]
        )
        collisions = partial_counts[candidates] + np.count_nonzero(
            in_long_lists, axis=1
        )
        meets_threshold = collisions >= self.min_collisions
        return candidates[meets_threshold][np.argsort(-collisions[meets_threshold])]


class _ShingleSetIndex:
    """A block's shingle sets, encoded as dense ids so that intersections use array lookups."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array(list(map(len, sets)))
        self.bounds = lengths_to_offsets(self.sizes)
        shingles = np.concatenate(sets)
        _, self.shingles, doc_freqs = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        self.shareable = sum_segments(doc_freqs[self.shingles] > 1, self.bounds)
        self.last_probe = np.full(len(doc_freqs), -1)

    def similar(
        self, probe: int, candidates: np.ndarray, similarity: SimilarityConfig
    ) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to ``probe`` meets the threshold."""
        max_overlap = np.minimum(self.shareable[probe], self.shareable[candidates])
        candidates = candidates[
            similarity.is_reached(
                max_overlap, self.sizes[probe] + self.sizes[candidates]
            )
        ]
        sizes = self.sizes[candidates]
        self.last_probe[self.shingles[self.bounds[probe] : self.bounds[probe + 1]]] = (
            probe
        )
        is_shared = (
            self.last_probe[
                self.shingles[concat_ranges(self.bounds[candidates], sizes)]
            ]
            == probe
        )
        overlaps = sum_segments(is_shared, lengths_to_offsets(sizes))
        return candidates[similarity.is_reached(overlaps, self.sizes[probe] + sizes)]
