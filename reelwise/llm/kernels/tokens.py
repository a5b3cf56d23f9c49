"""Tokenize texts and pack the token ids into blocks with Elias-Fano encoded boundaries."""

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelwise.llm.kernels import elias_fano
from reelwise.llm.kernels.segments import (
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
)
from reelwise.llm.kernels.words import chunk_texts

# Per-worker token cache limits: the number of cached words and their total size in bytes.
_MAX_CACHED_WORDS = 1_500_000
_MAX_CACHED_BYTES = 2**25

_WORDS_PER_CALL = 256

_IS_ASCII_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])

_PROBE_TEXT = " It's  two\tlines,\r\nof 12 words... Or more. "


class TokenEncoder:
    """Encodes texts as token ids, with optional word-level caching.

    With `by_word`, texts are split on ASCII whitespace and before trailing periods and commas,
    and each distinct piece is tokenized once, which is many times faster. This is only correct
    for tokenizers that split at the same places and discard whitespace. By default a probe text
    selects the mode. In word mode, one text per block is also encoded in full for validation.
    """

    def __init__(self, tokenizer_json: str, dtype: str, by_word: bool | None = None):
        self._definition = tokenizer_json
        self.dtype = np.dtype(dtype)
        self._by_word = by_word
        self._tokenizer = self._ends_word = None
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and each text's offset into them."""
        if self._tokenizer is None:
            self._load()
        if not self._by_word:
            encoded = [self._whole(text.as_py()) for text in texts]
            return np.concatenate(encoded), sizes_to_offsets(
                [len(ids) for ids in encoded]
            )

        ids, offsets = self._word_by_word(texts.cast(pa.string()))
        sample_index = int(np.argsort(np.diff(offsets))[len(texts) // 2])
        expected = self._whole(texts[sample_index].as_py())
        if not np.array_equal(
            ids[offsets[sample_index] : offsets[sample_index + 1]], expected
        ):
            raise ValueError(
                "This tokenizer does not work word by word; pass by_word=False"
            )
        return ids, offsets

    def _load(self) -> None:
        # Spark already runs a task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
        if self._by_word is None:
            ids, _ = self._word_by_word(pa.array([_PROBE_TEXT]))
            self._by_word = np.array_equal(ids, self._whole(_PROBE_TEXT))

    def _whole(self, text: str) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, self.dtype)

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        dict_array = pc.dictionary_encode(words.flatten())
        data, offsets = get_bytes_and_offsets(
            self._remembered(_split_trailing_punctuation(dict_array.dictionary))
        )
        data, offsets = get_bytes_and_offsets(
            to_binary_array(data, offsets[::2]).take(dict_array.indices)
        )
        return (
            data.view(self.dtype),
            offsets[np.asarray(words.offsets)] // self.dtype.itemsize,
        )

    def _remembered(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as bytes, tokenizing only cache misses."""
        if (
            len(self._words) > _MAX_CACHED_WORDS
            or self._words.nbytes > _MAX_CACHED_BYTES
        ):
            self._forget()
        # Put cached pieces first so they keep their dictionary indices and new ones are appended.
        n_cached = len(self._words)
        dict_array = pc.dictionary_encode(pa.concat_arrays([self._words, pieces]))
        misses = dict_array.dictionary[n_cached:]
        # Group purely alphabetic pieces together so they can use the fast path in `_look_up`.
        order = np.argsort(np.asarray(pc.utf8_is_alpha(misses)), kind="stable")
        misses = misses.take(order)
        chunks = (
            misses[i : i + _WORDS_PER_CALL]
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        new_ids = pa.concat_arrays([self._ids[:0], *map(self._look_up, chunks)])
        self._ids = pa.concat_arrays([self._ids, new_ids.take(np.argsort(order))])
        self._words = dict_array.dictionary
        return self._ids.take(dict_array.indices[n_cached:])

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        words = pieces.to_numpy(zero_copy_only=False).tolist()
        if self._ends_word is not None and all(map(str.isalpha, words)):
            # One string encodes twice as fast as a word list; end-of-word tokens mark boundaries.
            ids = self._whole(" ".join(words))
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) == len(words):
                return to_binary_array(ids, np.append(0, ends))
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
        return to_binary_array(np.array(encoded.ids, self.dtype), offsets)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())


def pack_blocks(
    encoder: TokenEncoder,
    end_id: int,
    block_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize one shard's sorted documents into blocks of about `block_bytes` of text each."""
    token_offset = 0
    for batch in batches:
        for rows in chunk_texts(batch["text"], block_bytes):
            ids, offsets = encoder.encode(batch["text"][rows])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_ids = np.asarray(batch["doc_id"][rows])
            yield pa.record_batch(
                {
                    "shard": batch["shard"][:1],
                    "offset": [token_offset],
                    "n_tokens": [len(ids)],
                    "first_doc_id": doc_ids[:1],
                    "last_doc_id": doc_ids[-1:],
                    "doc_ids": [elias_fano.encode(doc_ids - doc_ids[:1])],
                    "boundaries": [
                        elias_fano.encode(offsets + np.arange(len(offsets)))
                    ],
                    "ids": to_binary_array(ids, np.array([0, len(ids)])),
                }
            )
            token_offset += len(ids)


def unpack_blocks(
    first: int, last: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Unpack documents with ids in `[first, last]`. `offset` must be global, from shard 0."""
    for row in range(len(batch)):
        (block,) = batch.slice(row, 1).to_pylist()
        relative_ids = elias_fano.EliasFano(block["doc_ids"])
        doc_ids = (
            relative_ids.select(0, len(relative_ids)).astype(np.int64)
            + block["first_doc_id"]
        )
        start = int(doc_ids.searchsorted(first))
        stop = int(doc_ids.searchsorted(last, "right"))
        bounds = (
            elias_fano.EliasFano(block["boundaries"])
            .select(start, stop + 1)
            .astype(np.int64)
        )
        ids = np.frombuffer(block["ids"], f"<u{len(block['ids']) // block['n_tokens']}")
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:stop],
                "start": bounds[:-1] + block["offset"],
                "n_tokens": np.diff(bounds),
                "ids": to_binary_array(
                    ids[bounds[0] : bounds[-1]].astype("<u4"), bounds - bounds[0]
                ),
            }
        )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word in two, before any trailing periods and commas that follow a letter."""
    data, offsets = get_bytes_and_offsets(words)
    stem_ends = offsets[:-1] + np.asarray(pc.binary_length(pc.ascii_rtrim(words, ".,")))
    should_split = _IS_ASCII_LETTER[np.append(data, np.uint8(0))[stem_ends - 1]]
    bounds = np.repeat(offsets, 2)[1:]
    bounds[1::2] = np.where(should_split, stem_ends, offsets[1:])
    return to_binary_array(data, bounds).view(pa.string())
