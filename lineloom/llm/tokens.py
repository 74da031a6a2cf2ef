"""Batch tokenization that encodes each distinct word only once.

A byte-level BPE tokenizer always starts a new token at the last whitespace character before a word.
Texts can be split there without changing their token ids, and most of the pieces are duplicates.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lineloom.llm.batches import chunk_by_size
from lineloom.llm.words import lengths_to_offsets, concat_ranges

WORDS_PER_CALL = 256
WORD_DELIMITER_BYTES = list(b" \n")

# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def encode_texts(tokenizer: Tokenizer, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Encode each UTF-8 text to the exact ids ``tokenizer`` produces without special tokens."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _supports_per_word_encoding(tokenizer):
        return _encode_by_word(tokenizer, texts)
    return (_encode(tokenizer, text) for text in texts)


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether each word's tokens are context-independent and cover its bytes exactly."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and all(
            token.content.isascii()
            and token.content.split() == [token.content]
            and not (token.lstrip or token.rstrip)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _encode(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    encoding = tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0]
    return np.array(encoding.ids, "<u4")


def _encode_by_word(
    tokenizer: Tokenizer, texts: Iterable[bytes]
) -> Iterator[np.ndarray]:
    can_start_word = np.arange(256) > ord(" ")
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    can_start_word[
        UNICODE_SPACE_LEAD_BYTES + [ord(token.content[0]) for token in added_tokens]
    ] = False
    word_chunks, first_word_indices = _dictionary_encode_words(texts, can_start_word)
    if not first_word_indices:
        return
    ids, id_offsets = _encode_words(
        tokenizer, word_chunks[-1].dictionary, can_start_word
    )
    for chunk, text_starts in zip(word_chunks, first_word_indices, strict=True):
        word_indices = chunk.indices.to_numpy()
        lengths = id_offsets[word_indices + 1] - id_offsets[word_indices]
        chunk_token_ids = ids[concat_ranges(id_offsets[word_indices], lengths)]
        yield from np.split(
            chunk_token_ids, lengths_to_offsets(lengths)[text_starts[1:]]
        )


def _dictionary_encode_words(
    texts: Iterable[bytes], can_start_word: np.ndarray
) -> tuple[list[pa.DictionaryArray], list[np.ndarray]]:
    """Split texts into words and encode them with one shared dictionary.

    For each chunk of texts, return the encoded words and the index of each text's first word.
    """
    word_chunks, first_word_indices = [], []
    for chunk in chunk_by_size(texts):
        raw = b"".join(chunk)
        text_offsets = lengths_to_offsets(list(map(len, chunk)))
        data = np.frombuffer(raw, np.uint8)
        is_boundary = np.zeros(len(raw) + 1, bool)
        spaces = np.flatnonzero(np.isin(data[:-1], WORD_DELIMITER_BYTES, kind="sort"))
        is_boundary[text_offsets] = True
        is_boundary[
            spaces[can_start_word[data[spaces + 1]] & ~is_boundary[spaces + 1]]
        ] = True
        # Append an empty word so that a chunk containing only empty texts is not dropped.
        word_offsets = np.append(np.flatnonzero(is_boundary), len(raw)).astype(np.int32)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(raw)]
        word_chunks.append(
            pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
        )
        first_word_indices.append(np.searchsorted(word_offsets, text_offsets[:-1]))
    return (
        pa.chunked_array(word_chunks, pa.binary()).dictionary_encode().chunks,
        first_word_indices,
    )


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array, can_start_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all words, and each word's offsets into them.

    Words are batched into one string per call, except where the tokenizer might merge them.
    """
    _, offsets, raw = words.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(words) + 1)
    raw = raw.to_pybytes()[: offsets[-1]]
    starts = offsets[:-1]
    data = np.frombuffer(raw + b"  ", np.uint8)
    extends_batch = (
        np.isin(data[starts], WORD_DELIMITER_BYTES) & can_start_word[data[starts + 1]]
    )
    extends_batch &= np.diff(offsets) > 1
    extends_batch[::WORDS_PER_CALL] = False
    batch_ranges = pairwise([*starts[~extends_batch], len(raw)])
    ids = np.concatenate(
        [_encode(tokenizer, raw[start:end]) for start, end in batch_ranges]
    )
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)
