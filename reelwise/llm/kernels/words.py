"""Vectorized word tokenization, representing words as offsets into a shared byte array."""

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.llm.kernels.hashing import xxh64
from reelwise.llm.kernels.segments import chunk_segments, get_bytes_and_offsets

SPACE = ord(" ")
WHITESPACE = " \t\n\v\f\r"

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
_CHUNK_BYTES = 2**19

_FOLD_ASCII = bytes.maketrans(
    (string.ascii_uppercase + WHITESPACE).encode(),
    (string.ascii_lowercase + " " * len(WHITESPACE)).encode(),
)
_ASCII_SYMBOLS_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE for b in range(256)
)

# UTF-8 leading bytes of the general punctuation and CJK punctuation blocks, and of Latin-1 symbols.
_THREE_BYTE_SYMBOL_PREFIXES = (0xE280, 0xE281, 0xE380)
_LATIN1_SYMBOL_LEAD_BYTE = 0xC2


class Words(NamedTuple):
    """Concatenated, space-terminated texts with their word and text offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_byte: np.ndarray
    first_word: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first_word)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return xxh64(self.data, self.starts, self.ends)

    def of_text(self, text_index: int) -> list[bytes]:
        """Return the words of the text at `text_index`."""
        span = slice(*self.first_word[text_index : text_index + 2])
        base = self.first_byte[text_index]
        data = self.data[base : self.first_byte[text_index + 1]].tobytes()
        bounds = zip(
            (self.starts[span] - base).tolist(), (self.ends[span] - base).tolist()
        )
        return [data[start:end] for start, end in bounds]

    def code_points(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets."""
        return positions - np.searchsorted(
            np.flatnonzero(self.data & 0xC0 == 0x80), positions
        )


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and lowercase ASCII letters."""
    data, text_offsets = _translate_bytes(texts, _FOLD_ASCII)
    return _find_words(data, text_offsets, data != SPACE)


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, preserving code point offsets."""
    data, text_offsets = _translate_bytes(
        pc.utf8_lower(texts), _ASCII_SYMBOLS_TO_SPACES
    )
    word_mask = data != SPACE
    lead_pos = np.flatnonzero(data >= _LATIN1_SYMBOL_LEAD_BYTE)
    punct_pos = lead_pos[
        np.isin(
            data[lead_pos].astype(np.uint16) << 8 | data[lead_pos + 1],
            _THREE_BYTE_SYMBOL_PREFIXES,
        )
    ]
    latin1_pos = lead_pos[data[lead_pos] == _LATIN1_SYMBOL_LEAD_BYTE]
    word_mask[
        np.concatenate(
            (punct_pos, punct_pos + 1, punct_pos + 2, latin1_pos, latin1_pos + 1)
        )
    ] = False
    return _find_words(data, text_offsets, word_mask)


def chunk_texts(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about `chunk_bytes` bytes each, without splitting any text."""
    return chunk_segments(
        np.asarray(pc.binary_length(texts).fill_null(0)) + 1, chunk_bytes
    )


def apply_in_chunks(
    kernel: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> pa.Array:
    """Apply a kernel chunk by chunk so its memory use does not grow with the batch size."""
    results = [kernel(texts[rows]) for rows in chunk_texts(texts)]
    return pa.concat_arrays(results) if results else kernel(texts)


def _translate_bytes(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    data, offsets = get_bytes_and_offsets(terminated)
    return np.frombuffer(data.tobytes().translate(table), np.uint8), offsets


def _find_words(
    data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        data, starts, ends, text_offsets, np.searchsorted(starts, text_offsets)
    )
