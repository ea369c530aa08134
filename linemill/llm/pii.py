"""Detect and redact email addresses, IP addresses, card numbers and phone numbers.

Strict patterns with a validity check produce spans marked ``certain``. Loose patterns generate many
more candidates, which may overlap; these are scored by boosted trees and filtered with a threshold
calibrated per PII kind. Detection and redaction use only row-level built-in expressions, so they
need no Python worker and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.boosting import BoostedTrees, calibrate_threshold, fit_boosted_trees
from linemill.llm.columns import (
    draw,
    bind_once,
    replace_spans,
    exclusive_running_max,
    temp_column_name,
)
from linemill.llm.pii_candidates import PII_KINDS, generate_candidates

CALIBRATION_FRACTION = 0.25


@dataclass(frozen=True)
class PiiModel:
    """Classifier that selects a candidate if its log odds meet the threshold for its kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def fit_pii_model(
    examples: DataFrame, min_precision: float = 0.8, max_candidates: int = 50_000
) -> PiiModel:
    """Train a model on rows with ``text`` and labelled ``spans`` of ``(kind, start, end)``.

    A candidate is positive if it exactly matches a labelled span. At most ``max_candidates`` are
    sampled. Most are used to fit the trees; the holdout set calibrates each threshold to the score
    at which a candidate is positive with probability ``min_precision``. For a kind without such
    examples, only ``certain`` spans are detected.
    """
    candidate = F.col("candidate")

    def equals_candidate(span: Column) -> Column:
        field_matches = [
            span[field] == candidate[field] for field in ("kind", "start", "end")
        ]
        return field_matches[0] & field_matches[1] & field_matches[2]

    sample = (
        examples.select(
            "text", "spans", F.explode(generate_candidates()).alias("candidate")
        )
        .filter(~candidate["certain"])
        .select(
            draw("text").alias("draw"),
            "candidate.kind",
            "candidate.features",
            F.exists("spans", equals_candidate).eqNullSafe(True).alias("right"),
        )
        .orderBy("draw", "features", "right")
        .take(max_candidates)
    )
    if not sample:
        return PiiModel(BoostedTrees((0.0,)), dict.fromkeys(PII_KINDS, float("inf")))
    _, kinds, features, labels = map(np.array, zip(*sample))
    is_holdout = np.arange(len(sample)) < CALIBRATION_FRACTION * len(sample)
    trees = fit_boosted_trees(features[~is_holdout], labels[~is_holdout])

    def fit_threshold(kind: str) -> float:
        mask = is_holdout & (kinds == kind)
        return calibrate_threshold(
            trees.log_odds(features[mask]), labels[mask], min_precision
        )

    return PiiModel(trees, {kind: fit_threshold(kind) for kind in PII_KINDS})


def find_pii(
    documents: DataFrame, model: PiiModel, output: str = "pii_spans"
) -> DataFrame:
    """Add an array column of PII spans, each a ``(start, kind, end, certain, probability)``.

    Spans are sorted by start, then in ``PII_KINDS`` order. Offsets are in code points, and ends are
    exclusive. All ``certain`` spans are returned. Other selected spans are dropped if contained in
    a returned span; for identical ranges, the one with the higher probability is kept.

    A null or empty text has no spans, and long texts are not truncated. Duplicate rows are
    preserved, empty input gives empty output, and an existing ``output`` column is overwritten.
    """
    log_odds_sql = (
        f"if(one.certain, double('inf'), {model.trees.as_sql('one.features')})"
    )
    scored_sql = (
        f"struct(one.kind, one.start, one.end, one.certain, {log_odds_sql} AS log_odds)"
    )
    candidates_col = temp_column_name()
    return (
        documents.withColumn(candidates_col, generate_candidates())
        .withColumn(
            output,
            _select_spans(
                F.expr(f"transform({candidates_col}, one -> {scored_sql})"), model
            ),
        )
        .drop(candidates_col)
    )


def redact_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``. Nulls are preserved."""
    spans_col = temp_column_name()
    redacted = replace_spans(
        F.col(spans_col), lambda span: F.format_string("[%S]", span["kind"])
    )
    return (
        find_pii(documents, model, spans_col)
        .withColumn("text", redacted)
        .drop(spans_col)
    )


def _select_spans(scored: Column, model: PiiModel) -> Column:
    thresholds = F.create_map(
        *(F.lit(item) for pair in model.thresholds.items() for item in pair)
    )

    def with_nesting_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"], -span["end"], -span["log_odds"], span.alias("span")
        )

    def drop_nested(spans: Column) -> Column:
        def null_if_nested(span: Column, max_prior_end: Column) -> Column:
            return F.when(span["certain"] | (span["end"] > max_prior_end), span)

        return F.array_compact(
            F.zip_with(spans, exclusive_running_max(spans["end"]), null_if_nested)
        )

    def with_output_sort_key(span: Column) -> Column:
        fields = (
            span[name].alias(name) for name in ("start", "kind", "end", "certain")
        )
        output_span = F.struct(
            *fields, (1 / (1 + F.exp(-span["log_odds"]))).alias("probability")
        )
        kind_rank = F.array_position(F.lit(list(PII_KINDS)), span["kind"])
        return F.struct(span["start"], kind_rank, output_span.alias("span"))

    selected = F.filter(
        scored, lambda span: span["log_odds"] >= thresholds[span["kind"]]
    )
    retained = bind_once(
        F.sort_array(F.transform(selected, with_nesting_sort_key))["span"], drop_nested
    )
    return F.sort_array(F.transform(retained, with_output_sort_key))["span"]
