"""A linear-chain conditional random field that tags each word as toxic or not.

With binary tags, any first-order model can be expressed as a unary score per toxic word plus a
pairwise score for each pair of adjacent toxic words:

    P(tags | text) ~ exp(sum of score[t] * tag[t] + coupling * sum of tag[t - 1] * tag[t])
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.llm.kernels.hashing import read_lanes, mix64
from reelwise.llm.kernels.segments import to_struct_lists
from reelwise.llm.kernels.words import Words, tokenize_alphanumeric

# Features are the whole word plus its prefixes and suffixes of these byte lengths.
PREFIX_BYTES = (2, 3, 4, 5, 6, 7, 8, 10, 12)
SUFFIX_BYTES = (3, 5)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_MAX_SCORE = 30.0


class Tagger(NamedTuple):
    """A fitted CRF model. `document_weights` map `document_summary` features to log-odds."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float
    document_weights: np.ndarray


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the words and return their IDs and the feature hashes for each ID."""
    encoded = pc.dictionary_encode(pa.array(words.hashes()))
    word_ids = np.asarray(encoded.indices)
    vocab_hashes = np.asarray(encoded.dictionary)
    occurrence = np.zeros(len(vocab_hashes), np.int64)
    occurrence[word_ids] = np.arange(len(word_ids))
    starts = words.starts[occurrence]
    ends = words.ends[occurrence]
    lanes = read_lanes(words.data)

    def read_bytes(start: np.ndarray, size: int) -> np.ndarray:
        start = np.clip(start, starts, ends)
        return (
            lanes[start]
            & _LOW_BYTE_MASKS[np.clip(ends - start, 0, min(max(size, 0), 8))]
        )

    affixes = [
        mix64(read_bytes(starts, size)) ^ read_bytes(starts + 8, size - 8)
        for size in PREFIX_BYTES
    ]
    affixes += [mix64(read_bytes(ends - size, size)) for size in SUFFIX_BYTES]
    feature_types = np.arange(len(affixes) + 1, dtype=np.uint64)
    return word_ids, np.column_stack((vocab_hashes, *affixes)) + feature_types


def lookup_feature_indices(features: np.ndarray, vocab: np.ndarray) -> np.ndarray:
    """Return each feature's index in `vocab`, or `len(vocab)` if it is out of vocabulary."""
    indices = pc.index_in(pa.array(features.ravel()), pa.array(vocab)).fill_null(
        len(vocab)
    )
    return np.asarray(indices).reshape(features.shape)


def forward_backward(
    scores: np.ndarray, has_prev: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability that each word, and each adjacent pair in a text, is toxic.

    `has_prev` is false for the first word of a text, so many texts can be tagged as one chain.
    """
    unary = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    transition = np.where(has_prev, np.exp(coupling), 1.0)
    ones = np.ones(len(unary))
    forward = _solve_forward_recurrence(unary * transition, unary, ones)
    backward = _solve_forward_recurrence(
        (unary * np.roll(transition, -1))[::-1], unary[::-1], ones
    )[::-1]
    odds = forward * backward / unary
    joint = transition[1:] * forward[:-1] * backward[1:]
    return odds / (1 + odds), has_prev[1:] * joint / (
        1 + forward[:-1] + backward[1:] + joint
    )


def marginals(tagger: Tagger, words: Words) -> np.ndarray:
    """Return the probability that each word is toxic, given its whole text."""
    word_ids, features = word_features(words)
    weights = np.append(tagger.weights, 0.0)[
        lookup_feature_indices(features, tagger.features)
    ]
    scores = (weights.sum(axis=1) + tagger.bias)[word_ids]
    return forward_backward(
        scores, np.diff(words.owners(), prepend=-1) == 0, tagger.coupling
    )[0]


def document_summary(words: Words, toxic_probs: np.ndarray) -> np.ndarray:
    """Return per-text features: intercept and log1p of expected toxic word count and percentage."""
    expected = np.bincount(words.owners(), toxic_probs, len(words.counts))
    percent = 100 * expected / np.maximum(words.counts, 1)
    return np.column_stack(
        (np.ones(len(expected)), np.log1p(expected), np.log1p(percent))
    )


def tag(tagger: Tagger, texts: pa.Array) -> pa.StructArray:
    """Return each text's toxicity score and its spans of words with toxic probability above 0.5."""
    words = tokenize_alphanumeric(texts)
    toxic_probs = marginals(tagger, words)
    score = sigmoid(document_summary(words, toxic_probs) @ tagger.document_weights)

    tagged = np.flatnonzero(toxic_probs > 0.5)
    text_idx = np.searchsorted(words.first_word, tagged, "right") - 1
    first = np.flatnonzero(np.diff(tagged + text_idx, prepend=-2) > 1)
    last = np.append(first, len(tagged))[1:] - 1
    bounds = (
        words.first_byte[text_idx[first]],
        words.starts[tagged[first]],
        words.ends[tagged[last]],
    )
    text_offset, start, end = words.code_points(np.stack(bounds))
    spans = to_struct_lists(
        text_idx[first],
        len(texts),
        start=start - text_offset,
        end=end - text_offset,
        probability=np.maximum.reduceat(toxic_probs[tagged], first),
    )
    return pa.StructArray.from_arrays([score, spans], ["score", "spans"])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _solve_forward_recurrence(
    p: np.ndarray, q: np.ndarray, r: np.ndarray
) -> np.ndarray:
    """Solve x[t] = (p[t] * x[t - 1] + q[t]) / (r[t] * x[t - 1] + 1), starting from zero.

    This is the forward recursion for the odds of the toxic tag. Two steps compose into one of the
    same form, so a vectorised prefix scan halves the chain recursively instead of looping per word.
    """
    if len(p) < 2:
        return q.copy()
    even = slice(0, len(p) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (r[odd] * q[even] + 1)
    odds = np.empty(len(p))
    odds[0] = q[0]
    odds[odd] = _solve_forward_recurrence(
        (p[odd] * p[even] + q[odd] * r[even]) * scale,
        (p[odd] * q[even] + q[odd]) * scale,
        (r[odd] * p[even] + r[even]) * scale,
    )
    prev_odds = odds[1:-1:2]
    odds[2::2] = (p[2::2] * prev_odds + q[2::2]) / (r[2::2] * prev_odds + 1)
    return odds
