"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

from collections.abc import Iterable

import numpy as np

WHITESPACE_BYTES = b" \t\n\v\f\r"
NON_WHITESPACE_BYTES = bytes(set(range(256)) - set(WHITESPACE_BYTES))
NON_ASCII_BYTES = bytes(range(128, 256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


class Words:
    """Word offsets for a batch of UTF-8 texts, where a word is a maximal run of ``word_bytes``.

    ``raw`` holds the concatenated, newline-terminated texts. ``starts`` and ``ends`` are byte
    offsets, and text ``i`` contains the words in the range ``[bounds[i], bounds[i + 1])``.
    """

    def __init__(self, texts: list[bytes], word_bytes: bytes = NON_WHITESPACE_BYTES):
        # Pad the buffer so that an 8-byte read is safe from any offset in a text.
        self.raw = b"\n".join([*texts, b" " * 8])
        boundaries = np.flatnonzero(
            np.diff(self.bytes_among(word_bytes), prepend=False)
        )
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def bytes_among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``raw`` that are in ``byte_values``."""
        lookup_table = np.zeros(256, np.uint8)
        lookup_table[list(byte_values)] = 1
        return np.frombuffer(self.raw.translate(lookup_table.tobytes()), bool)

    def text_of_words(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def words_left(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.span_hashes(self.starts, self.ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each non-empty span of ``raw``, read in 8-byte blocks."""
        blocks = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
        block_counts = (ends - starts + 7) // 8
        offsets = np.repeat(starts, block_counts) + 8 * concat_ranges(
            np.zeros_like(starts), block_counts
        )
        remaining = np.repeat(ends, block_counts) - offsets
        salted = (
            blocks[offsets] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        ) + remaining.view(np.uint64) * GOLDEN_RATIO_64
        return np.diff(np.cumsum(mix64(salted))[remaining <= 8], prepend=np.uint64(0))

    def window_hashes(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Hash the ``width``-word window starting at each word, truncated at its text's end."""
        remaining = self.words_left()
        windows = hashes.copy()
        for shift in range(1, width):
            windows *= GOLDEN_RATIO_64
            windows[:-shift] += hashes[shift:] * (remaining[:-shift] > shift)
        return mix64(windows)
