"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

The CRF labels each line good or bad, using the features of the line and its two neighbours as well
as the adjacent labels. A document's quality is the expected fraction of its characters in good
lines. Features describe form rather than vocabulary. Punctuation from other scripts is normalized
to ASCII, and in scripts without spaces every two letters count as a word, so a model trained on one
language transfers to others.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linemill.llm.batches import (
    list_array,
    map_text,
    lengths_to_offsets,
    offsets_to_parent_indices,
    offsets_to_local_positions,
    to_byte_buffer,
    struct_array,
)
from linemill.llm.columns import draw, with_struct_fields
from linemill.llm.learning import (
    SCORE_DECIMALS,
    balanced_sample,
    normalize_binary_labels,
    minimize_lbfgs,
    sigmoid,
)
from linemill.llm.scripts import normalize_spacing
from linemill.llm.words import BLANK_PUNCTUATION, split_words

# Character classes whose ratios are line features. Class 0 is the rest, mostly lowercase letters.
CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-",
    "!?",
    "|/\\<>[]{}",
    "#$%&*+=@^_`~",
)
KIND_OF_BYTE = bytes(
    next(
        (kind for kind, chars in enumerate(CHARACTER_KINDS, 1) if chr(byte) in chars), 0
    )
    for byte in range(256)
)
SENTENCE_ENDS = np.frombuffer(b'.?"', np.uint8)
N_LINE_FEATURES = len(CHARACTER_KINDS) + 8
UNSPACED_WORD_LETTERS = 2

# Longer chains are split into blocks of this many lines, which are scanned in parallel.
SCAN_BLOCK_LINES = 128
TRAINING_CHAIN_LINES = 64
WEIGHT_PENALTY = 0.05


@dataclass(frozen=True)
class NonBlankLines:
    """The non-blank lines of a batch of texts, grouped by text through ``offsets``."""

    values: pa.Array
    offsets: np.ndarray
    filled: np.ndarray
    offsets_with_blanks: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Parameters of the line-level CRF.

    ``weights`` are the emission weights for the good label, and ``transitions[a, b]`` is the score
    of label b following label a.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``quality`` and ``line_quality`` for each text."""
        lines = _split_lines(texts)
        emissions = (
            _add_neighbour_features(_line_features(lines), lines.offsets) @ self.weights
        )
        good_probs = good_label_marginals(
            *forward_backward(emissions, lines.offsets, self.transitions)
        )
        text_indices = offsets_to_parent_indices(lines.offsets)
        lengths = pc.utf8_length(lines.values).to_numpy()
        good_chars = np.bincount(text_indices, good_probs * lengths, len(texts))
        quality = good_chars / np.maximum(
            np.bincount(text_indices, lengths, len(texts)), 1
        )
        line_quality = np.zeros(len(lines.filled))
        line_quality[lines.filled] = good_probs
        line_quality = list_array(
            pa.array(line_quality, mask=~lines.filled), lines.offsets_with_blanks
        )
        return struct_array(
            quality=quality.round(SCORE_DECIMALS), line_quality=line_quality
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 32,
) -> QualityModel:
    """Fit the model on ``labels``, which map a ``doc_id`` to a ``label`` of 1 (good) or 0 (bad).

    Training samples up to ``max_documents`` documents and takes a window of up to ``max_lines``
    lines from anywhere in each. Lines inherit their document's label. The windows are concatenated
    into longer chains so that the CRF also sees transitions between good and bad text.
    If there are no labelled lines, the model scores every line 0.5.
    """

    def extract_window_features(texts: pa.Array, start_fractions: pa.Array) -> pa.Array:
        lines = _split_lines(texts)
        n_lines = np.diff(lines.offsets)
        window_sizes = np.minimum(n_lines, max_lines)
        window_starts = (
            start_fractions.to_numpy() * (n_lines - window_sizes + 1)
        ).astype(np.int64)
        position = offsets_to_local_positions(lines.offsets) - np.repeat(
            window_starts, n_lines
        )
        features = _line_features(lines)[(position >= 0) & (position < max_lines)]
        return list_array(
            features.ravel(), lengths_to_offsets(window_sizes) * N_LINE_FEATURES
        )

    start_fraction = draw("doc_id", "label")
    sample = balanced_sample(
        documents, normalize_binary_labels(labels), max_documents
    ).select(
        "label",
        start_fraction.alias("place"),
        map_text(extract_window_features, "array<double>", start_fraction).alias(
            "lines"
        ),
    )
    sample = sample.toArrow().sort_by("place")
    features = pc.list_flatten(sample["lines"]).to_numpy().reshape(-1, N_LINE_FEATURES)
    n_lines = pc.list_value_length(sample["lines"]).to_numpy() // N_LINE_FEATURES
    chain_offsets = np.append(
        np.arange(0, len(features), TRAINING_CHAIN_LINES), len(features)
    )
    line_labels = np.repeat(sample["label"].to_numpy(), n_lines)
    return _fit_crf(
        _add_neighbour_features(features, chain_offsets), line_labels, chain_offsets
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality`` (0 to 1) and ``line_quality`` columns without a shuffle.

    ``line_quality`` holds the probability that each newline-delimited line is good, or null for a
    blank line. Null, empty and blank texts have quality 0, and long texts are not truncated.
    Duplicate rows are each scored, empty input gives empty output, and existing columns with
    either name are overwritten.
    """
    schema = "quality double, line_quality array<double>"
    return with_struct_fields(documents, map_text(model.predict, schema))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows whose quality is at least ``threshold``, with their columns unchanged."""
    quality = map_text(lambda texts: model.predict(texts).field("quality"), "double")
    return documents.filter(quality >= threshold)


def forward_backward(
    emissions: np.ndarray, chain_offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward log scores for each line and label.

    ``chain_offsets`` marks the boundaries between chains.
    """
    scores = np.column_stack([np.zeros(len(emissions)), emissions])
    from_start = _incoming_log_scores(
        scores, offsets_to_local_positions(chain_offsets), transitions
    )
    from_end = _incoming_log_scores(
        scores[::-1],
        offsets_to_local_positions(chain_offsets[-1] - chain_offsets[::-1]),
        transitions.T,
    )
    return scores + from_start, from_end[::-1]


def good_label_marginals(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Return the marginal probability of the good label for each line."""
    log_scores = forward + backward
    return sigmoid(log_scores[:, 1] - log_scores[:, 0])


def _incoming_log_scores(
    scores: np.ndarray, positions: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the log score of all paths into each line and label, excluding its own emission.

    The scan is vectorized across blocks and advances one line per step. The blocks of a long chain
    are first reduced to one transfer matrix each, which propagates the scores from the start of a
    block to the start of the next.
    """
    incoming = np.zeros_like(scores)
    block_positions = positions % SCAN_BLOCK_LINES
    continuation_starts = np.flatnonzero((block_positions == 0) & (positions > 0))
    if len(continuation_starts):
        transfer_matrices = np.tile(
            [[0, -np.inf], [-np.inf, 0]], (len(continuation_starts), 1)
        )
        for lag in range(SCAN_BLOCK_LINES, 0, -1):
            transfer_matrices = _log_product(
                transfer_matrices + scores[continuation_starts - lag].repeat(2, 0),
                transitions,
            )
        for start, matrix in zip(
            continuation_starts, transfer_matrices.reshape(-1, 2, 2)
        ):
            incoming[start] = _log_product(incoming[[start - SCAN_BLOCK_LINES]], matrix)
    for rows in np.split(
        np.argsort(block_positions, kind="stable"),
        np.cumsum(np.bincount(block_positions)),
    )[1:-1]:
        incoming[rows] = _log_product(
            incoming[rows - 1] + scores[rows - 1], transitions
        )
    return incoming


def _log_product(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return np.logaddexp(rows[:, :1] + matrix[0], rows[:, 1:] + matrix[1])


def _fit_crf(
    features: np.ndarray, labels: np.ndarray, chain_offsets: np.ndarray
) -> QualityModel:
    """Fit the CRF by maximizing the L2-regularized log-likelihood of ``labels``."""
    non_initial = np.flatnonzero(offsets_to_local_positions(chain_offsets) > 0)
    observed_transitions = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )
    observed = np.concatenate([observed_transitions, labels @ features])

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = parameters[:4].reshape(2, 2)
        emissions = features @ parameters[4:]
        forward, backward = forward_backward(emissions, chain_offsets, transitions)
        log_partition = np.logaddexp(*(forward + backward).T)
        suffix_scores = (
            backward[non_initial]
            + np.outer(emissions[non_initial], [0, 1])
            - log_partition[non_initial, None]
        )
        expected_transitions = np.exp(
            forward[non_initial - 1, :, None] + transitions + suffix_scores[:, None, :]
        ).sum(axis=0)
        expected = np.concatenate(
            [
                expected_transitions.ravel(),
                good_label_marginals(forward, backward) @ features,
            ]
        )
        loss = log_partition[chain_offsets[:-1]].sum() - observed @ parameters
        penalty = WEIGHT_PENALTY * parameters
        return loss + penalty @ parameters, expected - observed + 2 * penalty

    parameters = minimize_lbfgs(objective, len(observed))
    return QualityModel(parameters[4:], parameters[:4].reshape(2, 2))


def _split_lines(texts: pa.Array) -> NonBlankLines:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.utf8_trim_whitespace(line_lists.flatten())
    is_non_blank = pc.binary_length(lines).to_numpy() > 0
    offsets = line_lists.offsets.to_numpy()
    return NonBlankLines(
        lines.filter(is_non_blank),
        lengths_to_offsets(is_non_blank)[offsets],
        is_non_blank,
        offsets,
    )


def _line_features(lines: NonBlankLines) -> np.ndarray:
    """Compute ``N_LINE_FEATURES`` features per line, each roughly in the range 0 to 1."""
    normalized = normalize_spacing(lines.values, UNSPACED_WORD_LETTERS)
    data, offsets = to_byte_buffer(normalized)
    n_lines = len(lines.values)
    n_bytes = np.diff(offsets)
    n_kinds = len(CHARACTER_KINDS) + 1
    kinds = np.frombuffer(data.tobytes().translate(KIND_OF_BYTE), np.uint8)
    flat_indices = np.repeat(np.arange(n_lines) * n_kinds, n_bytes) + kinds
    kind_counts = np.bincount(flat_indices, minlength=n_lines * n_kinds).reshape(
        n_lines, n_kinds
    )

    words = split_words(normalized, BLANK_PUNCTUATION)
    line_indices = offsets_to_parent_indices(words.offsets)
    n_words = np.diff(words.offsets)
    word_bytes = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    is_duplicate_word = (
        np.diff(np.sort(line_indices << 32 | words.codes), prepend=-1) == 0
    )

    def mean_per_line(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(line_indices, word_values, n_lines) / np.maximum(n_words, 1)

    line_keys = (
        offsets_to_parent_indices(lines.offsets) << 32
        | lines.values.dictionary_encode().indices.to_numpy()
    )
    _, key_indices, key_counts = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )
    return np.column_stack(
        [
            np.sqrt(kind_counts[:, 1:] / n_bytes[:, None]),
            n_bytes / (n_bytes + 100),
            n_words == 0,
            np.tanh(mean_per_line(word_bytes) / 10),
            mean_per_line(word_bytes <= 3),
            mean_per_line(is_duplicate_word),
            mean_per_line(is_duplicate_word) ** 4,
            1 - 1 / key_counts[key_indices],
            np.isin(data[offsets[1:] - 1], SENTENCE_ENDS),
        ]
    )


def _add_neighbour_features(
    features: np.ndarray, chain_offsets: np.ndarray
) -> np.ndarray:
    """Return a bias term, each line's features, and the deltas to the previous and next lines."""
    rows = np.arange(len(features))
    chain_indices = offsets_to_parent_indices(chain_offsets)
    prev_features = features[np.maximum(rows - 1, chain_offsets[chain_indices])]
    next_features = features[np.minimum(rows + 1, chain_offsets[chain_indices + 1] - 1)]
    return np.column_stack(
        [
            np.ones(len(features)),
            features,
            prev_features - features,
            next_features - features,
        ]
    )
