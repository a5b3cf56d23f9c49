"""Fit the toxicity tagger on a bounded sample of labelled texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.llm.kernels import crf
from reelwise.llm.kernels.hashing import mix64
from reelwise.llm.kernels.segments import expand_segments, chunk_segments
from reelwise.llm.kernels.words import Words, tokenize_alphanumeric

# A cue is a feature over `_CUE_RATIO` times as frequent in toxic texts, with a log-likelihood ratio
# of at least `_CUE_EVIDENCE`. `_CUE_RATIO` excludes merely overrepresented languages or topics.
_CUE_RATIO = 3.0
_CUE_EVIDENCE = 8.0

# Keep a feature only if at least this fraction of its occurrences is tagged toxic.
_MIN_PRECISION = 0.1

_EPOCHS = 5
_STEPS_PER_EPOCH = 32
_LEARNING_RATE = 1.5
_PENALTY = 0.05


def fit(
    texts: pa.Array, labels: np.ndarray, spans: pa.ListArray | None = None
) -> crf.Tagger:
    """Fit a tagger on pre-shuffled texts, taking word tags from `spans` if given or from cues."""
    words = tokenize_alphanumeric(texts)
    word_ids, features = crf.word_features(words)
    vocab, feature_ids = np.unique(features, return_inverse=True)
    if spans is None:
        tags = tags_from_cues(word_ids, feature_ids, labels[words.owners()])
    else:
        tags = tags_from_spans(words, spans)

    positives = _count_feature_occurrences(word_ids[tags], feature_ids)
    totals = _count_feature_occurrences(word_ids, feature_ids)
    vocab = vocab[positives >= _MIN_PRECISION * totals]
    weights, bias, coupling = _maximise_likelihood(
        words, word_ids, crf.lookup_feature_indices(features, vocab), len(vocab), tags
    )
    tagger = crf.Tagger(vocab, weights, bias, coupling, np.empty(0))
    summary = crf.document_summary(words, crf.marginals(tagger, words))
    return tagger._replace(document_weights=_fit_logistic_regression(summary, labels))


def tags_from_spans(words: Words, spans: pa.ListArray) -> np.ndarray:
    """Tag the words that overlap an annotated span of code points."""
    text_idx = np.asarray(pc.list_parent_indices(spans))
    flat_spans = spans.flatten()
    text_offsets = words.code_points(words.first_byte)
    start, end = (
        np.clip(
            text_offsets[text_idx]
            + np.asarray(pc.struct_field(flat_spans, name).fill_null(default)),
            text_offsets[text_idx],
            text_offsets[text_idx + 1],
        )
        for name, default in (("start", 2**31 - 1), ("end", 0))
    )
    first = np.searchsorted(words.code_points(words.ends), start, "right")
    stop = np.searchsorted(words.code_points(words.starts), end)
    span_idx, offset = expand_segments(np.where(start < end, stop - first, 0))
    tags = np.zeros(len(words.starts), bool)
    tags[first[span_idx] + offset] = True
    return tags


def tags_from_cues(
    word_ids: np.ndarray, feature_ids: np.ndarray, in_toxic: np.ndarray
) -> np.ndarray:
    """Tag words in toxic texts that have a feature associated with the toxic label.

    Cues are selected greedily, strongest first, and covered words are excluded from later scoring.
    Occurrences are deduplicated by adjacent words, so duplicates and boilerplate add no evidence.
    """
    ids = word_ids.astype(np.uint64)
    context_hashes = (
        mix64(mix64(mix64(np.roll(ids, 1)) + ids) + np.roll(ids, -1)) + in_toxic
    )
    distinct = np.unique(context_hashes, return_index=True)[1]
    n_toxic, n_clean = (
        np.bincount(
            word_ids[distinct[in_toxic[distinct] == label]], minlength=len(feature_ids)
        )
        for label in (True, False)
    )
    null_rate = (_CUE_RATIO * n_toxic.sum() + 1) / (
        _CUE_RATIO * n_toxic.sum() + n_clean.sum() + 2
    )

    def compute_llr(rows: np.ndarray, row_features: np.ndarray) -> np.ndarray:
        positives, negatives = (
            _sum_per_feature(counts[rows], row_features)
            for counts in (n_toxic, n_clean)
        )
        rate = np.clip(positives / (positives + negatives), null_rate, 1 - 1e-12)
        return positives * np.log(rate / null_rate) + negatives * np.log(
            (1 - rate) / (1 - null_rate)
        )

    has_cue = np.zeros(len(feature_ids), bool)
    is_significant = (
        compute_llr(np.arange(len(feature_ids)), feature_ids) >= _CUE_EVIDENCE
    )
    rows = np.flatnonzero(is_significant[feature_ids].any(axis=1))
    while len(rows):
        active_features, row_features = np.unique(
            feature_ids[rows], return_inverse=True
        )
        scores = compute_llr(rows, row_features) * is_significant[active_features]
        if scores.max() < _CUE_EVIDENCE:
            break
        covered = (row_features == scores.argmax()).any(axis=1)
        has_cue[rows[covered]] = True
        rows = rows[~covered]
    return has_cue[word_ids] & in_toxic


def _sum_per_feature(
    word_values: np.ndarray, feature_ids: np.ndarray, size: int = 0
) -> np.ndarray:
    return np.bincount(
        feature_ids.ravel(), np.repeat(word_values, feature_ids.shape[1]), size
    )


def _count_feature_occurrences(
    word_ids: np.ndarray, feature_ids: np.ndarray
) -> np.ndarray:
    return _sum_per_feature(
        np.bincount(word_ids, minlength=len(feature_ids)), feature_ids
    )


def _maximise_likelihood(
    words: Words,
    word_ids: np.ndarray,
    feature_ids: np.ndarray,
    n_features: int,
    tags: np.ndarray,
) -> tuple[np.ndarray, float, float]:
    """Run AdaGrad on the L2-regularised conditional likelihood, in mini-batches of whole texts."""
    feature_ids, inverse = np.unique(feature_ids, axis=0, return_inverse=True)
    word_ids = inverse.ravel()[word_ids]
    has_prev = np.diff(words.owners(), prepend=-1) == 0
    batches = [
        slice(words.first_word[texts.start], words.first_word[texts.stop])
        for texts in chunk_segments(words.counts, len(tags) // _STEPS_PER_EPOCH)
    ]
    # Parameter layout: feature weights, bias, coupling.
    prior = np.append(
        np.zeros(n_features), [np.log((tags.sum() + 1) / (len(tags) + 100)), 0]
    )
    params = prior.copy()
    grad_sq_sum = np.ones(len(prior))
    for batch in batches * _EPOCHS:
        scores = np.append(params[:-2], 0.0)[feature_ids].sum(axis=1) + params[-2]
        unary, pairwise = crf.forward_backward(
            scores[word_ids[batch]], has_prev[batch], params[-1]
        )
        residuals = np.bincount(word_ids[batch], tags[batch] - unary, len(feature_ids))
        pairs = tags[batch][:-1] & tags[batch][1:] & has_prev[batch][1:]
        gradient = np.append(
            _sum_per_feature(residuals, feature_ids, n_features)[:n_features],
            [residuals.sum(), pairs.sum() - pairwise.sum()],
        )
        gradient -= _PENALTY / len(batches) * (params - prior)
        # Clip so that large early gradients do not shrink every later step size.
        gradient = np.clip(gradient, -1, 1)
        grad_sq_sum += gradient**2
        params += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    return params[:-2], float(params[-2]), float(params[-1])


def _fit_logistic_regression(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit with Newton's method. L2 regularisation keeps the weights finite on separable data."""
    weights = np.zeros(inputs.shape[1])
    penalty = _PENALTY * np.eye(inputs.shape[1])
    for _ in range(25):
        predicted = crf.sigmoid(inputs @ weights)
        hessian = (inputs.T * (predicted * (1 - predicted))) @ inputs + penalty
        weights += np.linalg.solve(
            hessian, inputs.T @ (labels - predicted) - penalty @ weights
        )
    return weights
