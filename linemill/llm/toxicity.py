"""Toxicity scoring with two Kneser-Ney language models, for toxic and for ordinary text.

Each word produces three events: its stem, its suffix given the stem, and the next word's prefix
given the stem. This recognizes unseen inflections of an insult by their stem, and threats made of
two harmless words by their adjacency, without a full bigram table. A text's log-likelihood is the
sum over its events divided by its word count. The score is derived from the difference between the
two log-likelihoods.

Even toxic text consists mostly of ordinary words, so the toxic model interpolates the toxic class
with the ordinary one. This stops common prose from outweighing an insult, and limits the effect of
sampling noise between the classes, which is widespread in a large vocabulary. The more strongly a
stem indicates the toxic class, the more weight that class gets in the word's other two events.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.batches import offsets_to_parent_indices, split_batches
from linemill.llm.columns import temp_column_name, sanitized_text
from linemill.llm.kneser_ney import (
    CLASSES,
    HALF_BITS,
    WORD_START,
    KneserNeyTables,
    estimate_kneser_ney,
    term_keys,
)
from linemill.llm.learning import (
    balanced_sample,
    normalize_binary_labels,
    minimize_lbfgs,
    sigmoid,
)
from linemill.llm.lookup import HeadTailTable, split_table, with_lookup_means
from linemill.llm.scratch import ScratchStorage, filter_by_ids
from linemill.llm.scripts import normalize_spacing
from linemill.llm.words import BLANK_PUNCTUATION, hash_bytes, split_words

STEM_LETTERS = 5
ONSET_LETTERS = 2
EVENTS_PER_WORD = 3
# Sentinel half-key used as the next-word prefix after the last word of a text.
END_OF_TEXT = 1
CALIBRATION_PENALTY = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models and the calibration from log-likelihood margin to probability."""

    log_terms: HeadTailTable
    log_unseen_piece: float
    toxic_share: float
    slope: float
    intercept: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_broadcast: int = 500_000,
    max_calibration_documents: int = 4000,
    toxic_share: float = 0.002,
    tail_folder: str | None = None,
) -> ToxicityModel:
    """Fit a model from ``labels``, which map ``doc_id`` to a ``label``: 1 (toxic) or 0 (ordinary).

    All labelled texts are counted and no events are pruned. To limit the influence of any single
    text, duplicates under other ids are ignored, and within a text a word counts once per distinct
    following word. ``toxic_share`` is the interpolation weight of the toxic class in the toxic
    model; 1 disables interpolation.

    At most ``max_broadcast`` model terms are held in memory. The rest stay in a table, which does
    not affect scores. That table is written to ``tail_folder``, which must not exist yet and which
    the caller must clean up. Without a folder, it is checkpointed for the lifetime of the model.

    The calibration curve is fitted on at most ``max_calibration_documents``, with balanced class
    weights and each document's own occurrences held out when scoring its events. If the labelled
    texts contain no words, every text with words scores 0.5.
    """
    if not 0 < toxic_share <= 1:
        raise ValueError("toxic_share must be above 0 and at most 1")
    with ScratchStorage(documents.sparkSession) as scratch:
        texts_df = documents.select("doc_id", "text")
        labels = scratch.save(
            _deduplicate_labelled(
                filter_by_ids(texts_df, scratch.save(normalize_binary_labels(labels)))
            )
        )
        models = estimate_kneser_ney(
            scratch.save(_count_events(filter_by_ids(texts_df, labels))), scratch
        )
        sample_df = scratch.save(
            balanced_sample(documents, labels, max_calibration_documents)
        )
        margins = (
            _compute_held_out_margins(sample_df, models, toxic_share)
            .toArrow()
            .sort_by("doc_id")
        )
        log_terms = split_table(
            models.log_terms(toxic_share), max_broadcast, tail_folder
        )
    calibration = _calibrate(
        np.arcsinh(margins["gap"].to_numpy() / toxic_share), margins["label"].to_numpy()
    )
    return ToxicityModel(
        log_terms, math.log(models.unseen_piece), toxic_share, *calibration
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1), ``toxic_log_likelihood`` and ``ordinary_log_likelihood``.

    Existing columns with those names are replaced. A text that is null or has no words gets a score
    of 0 and null likelihoods. Long texts are not truncated, duplicate rows are each scored, and
    empty input gives empty output. No shuffle is needed if the model fits within ``max_broadcast``.
    """
    means_col = temp_column_name()
    ordinary_ll, toxic_ll = (
        EVENTS_PER_WORD * (F.col(means_col)[label] + model.log_unseen_piece)
        for label in (0, 1)
    )
    log_odds = (
        model.slope * F.asinh((toxic_ll - ordinary_ll) / model.toxic_share)
        + model.intercept
    )
    score_columns = {
        "toxicity": F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0)),
        "toxic_log_likelihood": toxic_ll,
        "ordinary_log_likelihood": ordinary_ll,
    }
    return (
        with_lookup_means(documents, model.log_terms, _encode_events, means_col)
        .withColumns(score_columns)
        .drop(means_col)
    )


def _extract_word_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of event keys per word, and each text's offset into those rows."""
    words = split_words(normalize_spacing(pc.utf8_lower(texts), 1), BLANK_PUNCTUATION)
    vocabulary = words.vocabulary.view(pa.large_string())
    stem = _hash_to_even_keys(pc.utf8_slice_codeunits(vocabulary, 0, STEM_LETTERS))
    suffix = _hash_to_even_keys(pc.utf8_replace_slice(vocabulary, 0, STEM_LETTERS, ""))
    prefix = _hash_to_even_keys(pc.utf8_slice_codeunits(vocabulary, 0, ONSET_LETTERS))
    next_prefix = _lead_within_text(prefix[words.codes], words.offsets, END_OF_TEXT)
    events = [
        (WORD_START << HALF_BITS | stem)[words.codes],
        (stem << HALF_BITS | suffix)[words.codes],
        ((stem + 1) << HALF_BITS)[words.codes] | next_prefix,
    ]
    return np.column_stack(events), words.offsets


def _hash_to_even_keys(pieces: pa.Array) -> np.ndarray:
    """Hash each word piece to a positive even integer."""
    encoded = pieces.view(pa.large_binary()).dictionary_encode()
    hashes = hash_bytes(encoded.dictionary.to_numpy(zero_copy_only=False))
    return np.maximum((hashes >> HALF_BITS).view(np.int64) & ~1, 2)[encoded.indices]


def _lead_within_text(
    values: np.ndarray, offsets: np.ndarray, fill_value: int
) -> np.ndarray:
    shifted = np.append(values, fill_value)
    shifted[offsets] = fill_value
    return shifted[1:]


def _encode_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    events, offsets = _extract_word_events(texts)
    encoded = pa.array(events.ravel()).dictionary_encode()
    keys = term_keys(encoded.dictionary.to_numpy())
    return keys, encoded.indices.to_numpy(), offsets * EVENTS_PER_WORD


def _extract_event_occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield tables with one ``(doc_id, label, key, share)`` row per counted event.

    ``share`` is the fraction of the document's words that the row represents.
    """
    for batch in split_batches(batches):
        events, offsets = _extract_word_events(batch["text"])
        row_indices = offsets_to_parent_indices(offsets)
        word_keys = events[:, 1]
        bigram_columns = {
            "row": row_indices,
            "word": word_keys,
            "next": _lead_within_text(word_keys, offsets, 0),
        }
        bigrams = _group_by(
            pa.table({**bigram_columns, "at": np.arange(len(row_indices))}),
            *bigram_columns,
        )
        bigrams = bigrams.aggregate([("at", "min"), ("at", "count")])
        first_positions = bigrams["at_min"].to_numpy()
        row_indices = np.repeat(bigrams["row"], EVENTS_PER_WORD)
        yield pa.table(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "label": batch["label"].take(row_indices),
                "key": events[first_positions].ravel(),
                "share": np.repeat(bigrams["at_count"], EVENTS_PER_WORD)
                / np.diff(offsets)[row_indices],
            }
        )


def _group_by(table: pa.Table, *keys: str) -> pa.TableGroupBy:
    return table.group_by(list(keys), use_threads=False)


def _deduplicate_labelled(labelled_df: DataFrame) -> DataFrame:
    """Return ``(doc_id, label)`` with the lowest ``doc_id`` for each distinct label and text."""
    deduplicated_df = labelled_df.groupBy("label", F.xxhash64("text")).agg(
        F.min("doc_id").alias("doc_id")
    )
    return deduplicated_df.select("doc_id", "label").distinct()


def _select_labelled_texts(labelled_df: DataFrame) -> DataFrame:
    return labelled_df.select(
        F.col("doc_id").cast("bigint"), "label", sanitized_text().alias("text")
    )


def _count_events(labelled_df: DataFrame) -> DataFrame:
    """Return ``(key, n_ordinary, n_toxic)`` counts, pre-aggregated in tasks before the shuffle."""
    count_columns = [f"n_{name}" for name in CLASSES]

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for occurrences in _extract_event_occurrences(batches):
            sums = _group_by(occurrences, "key").aggregate(
                [("label", "count"), ("label", "sum")]
            )
            counts = [
                pc.subtract(sums["label_count"], sums["label_sum"]),
                sums["label_sum"],
            ]
            yield from pa.table(
                [sums["key"], *counts], ["key", *count_columns]
            ).to_batches()

    schema = ", ".join(f"{name} bigint" for name in ("key", *count_columns))
    partial_counts_df = _select_labelled_texts(labelled_df).mapInArrow(
        count_partition, schema
    )
    return partial_counts_df.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def _compute_held_out_margins(
    sample_df: DataFrame, models: KneserNeyTables, toxic_share: float
) -> DataFrame:
    """Return ``(doc_id, label, gap)``, where ``gap`` is the held-out log-likelihood margin."""

    def count_document_events(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for occurrences in _extract_event_occurrences(batches):
            by_event = _group_by(occurrences, "doc_id", "label", "key")
            sums = by_event.aggregate([("share", "count"), ("share", "sum")])
            yield from sums.rename_columns(
                ["doc_id", "label", "key", "own", "share"]
            ).to_batches()

    schema = "doc_id bigint, label int, key bigint, own bigint, share double"
    event_counts_df = _select_labelled_texts(sample_df).mapInArrow(
        count_document_events, schema
    )
    ratios_df = models.with_held_out_ratio(event_counts_df, toxic_share)
    margin = F.sum(F.col("share") * F.log("ratio"))
    return ratios_df.groupBy("doc_id", "label").agg(margin.alias("gap"))


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a class-balanced logistic regression on the scores and return its slope and intercept."""
    features = np.column_stack([scores, np.ones(len(scores))])
    weights = len(labels) / (2 * np.bincount(labels)[labels])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ params
        penalty = CALIBRATION_PENALTY * params
        loss = weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return (
            loss + penalty @ params,
            weights * (sigmoid(log_odds) - labels) @ features + 2 * penalty,
        )

    slope, intercept = minimize_lbfgs(objective, 2)
    return float(slope), float(intercept)
