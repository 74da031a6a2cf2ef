"""Vectorized line-level features for a batch of texts. Lines with no words are ignored."""

from string import ascii_letters, ascii_uppercase, digits, punctuation

import numpy as np

from lineloom.llm.words import (
    GOLDEN_RATIO_64,
    NON_ASCII_BYTES,
    NON_WHITESPACE_BYTES,
    Words,
    sum_segments,
)

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = b".!?:\"')"
UTF8_CONTINUATIONS = range(0x80, 0xC0)
CHARACTER_STARTS = bytes(set(NON_WHITESPACE_BYTES) - set(UTF8_CONTINUATIONS))
LETTERS_AND_DIGITS = (ascii_letters + digits).encode() + NON_ASCII_BYTES


class LineFeatures:
    """Per-line feature arrays. The lines of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: list[bytes]):
        self._words = words = Words(texts)
        self._hashes = words.hashes()
        newline_offsets = np.flatnonzero(words.bytes_among(b"\n"))
        cumulative_words = np.searchsorted(words.starts, newline_offsets)
        line_indices = np.flatnonzero(np.diff(cumulative_words, prepend=0))
        self._word_bounds = np.append(0, cumulative_words[line_indices])
        self._starts = np.append(0, newline_offsets + 1)[line_indices]
        text_indices = (
            np.searchsorted(words.text_starts, self._starts, side="right") - 1
        )

        self.bounds = np.searchsorted(self._starts, words.text_starts)
        self.numbers = (
            line_indices
            - np.searchsorted(newline_offsets, words.text_starts)[text_indices]
        )
        self.words = np.diff(self._word_bounds)
        self.characters = self._count(CHARACTER_STARTS)
        self.symbols = self._count(SYMBOLS)
        self.repeated_words = sum_segments(
            self._in_repeated_window(), self._word_bounds
        )
        line_hashes = _salt_hashes_by_text(
            words.span_hashes(self._starts, newline_offsets[line_indices]), text_indices
        )
        self.is_duplicate = np.ones(len(line_indices), bool)
        self.is_duplicate[np.unique(line_hashes, return_index=True)[1]] = False

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line integer or boolean values for each text."""
        return sum_segments(values, self.bounds)

    def features(self) -> dict[str, np.ndarray]:
        """Return features scaled to [0, 1] that distinguish prose from menus, tables and noise."""
        words = self._words
        first_word_indices = self._word_bounds[:-1]
        last_byte_offsets = words.ends[self._word_bounds[1:] - 1] - 1
        repeats_previous = self._hashes == np.roll(self._hashes, 1)
        repeats_previous[first_word_indices] = False
        is_separator = ~words.bytes_among(LETTERS_AND_DIGITS)
        is_separator = is_separator[words.starts] & is_separator[words.ends - 1]
        # Smooth the denominators so that very short lines do not produce extreme ratios.
        smoothed_chars = self.characters + 8
        smoothed_words = self.words + 1
        return {
            "length": np.minimum(np.log2(smoothed_chars / 8) / 5, 1),
            "ends_sentence": words.bytes_among(SENTENCE_ENDS)[last_byte_offsets],
            "symbols": np.minimum(4 * self.symbols / smoothed_chars, 1),
            "punctuation": np.minimum(
                2 * self._count(punctuation.encode()) / smoothed_chars, 1
            ),
            "capitals": self._count(ascii_uppercase.encode()) / smoothed_chars,
            "digits": self._count(digits.encode()) / smoothed_chars,
            "separators": np.minimum(
                2 * sum_segments(is_separator, self._word_bounds) / smoothed_words, 1
            ),
            "echoes": sum_segments(repeats_previous, self._word_bounds)
            / smoothed_words,
            "repeats": self.repeated_words / smoothed_words,
            "duplicate": self.is_duplicate,
        }

    def _count(self, byte_set: bytes) -> np.ndarray:
        """Count each line's bytes in ``byte_set``. It has no whitespace, so blank lines add 0."""
        return np.add.reduceat(
            self._words.bytes_among(byte_set), self._starts, dtype=np.int64
        )

    def _in_repeated_window(self) -> np.ndarray:
        """Return a mask of words covered by an n-gram that occurs more than once in their text."""
        words = self._words
        starts = np.flatnonzero(words.words_left() >= REPEAT_WINDOW)
        window_hashes = _salt_hashes_by_text(
            words.window_hashes(self._hashes, REPEAT_WINDOW), words.text_of_words()
        )
        _, inverse, counts = np.unique(
            window_hashes[starts], return_inverse=True, return_counts=True
        )
        repeated_starts = starts[counts[inverse] > 1]
        mask = np.zeros(len(window_hashes), bool)
        for offset in range(REPEAT_WINDOW):
            mask[repeated_starts + offset] = True
        return mask


def _salt_hashes_by_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Salt hashes with their text index so that equal content matches only within one text."""
    return hashes + text_indices.astype(np.uint64) * GOLDEN_RATIO_64
