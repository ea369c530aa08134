"""Tests for PII detection and redaction. All addresses and numbers in this file are synthetic."""

import importlib
import inspect
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from linemill.llm.boosting import calibrate_threshold, fit_boosted_trees
from linemill.llm.pii import find_pii, fit_pii_model, redact_pii
from linemill.llm.pii_candidates import PII_KINDS
from linemill.llm.pii_examples import generate_synthetic_examples
from linemill.llm.quality import fit_quality_model, score_quality
from tests.llm.support import EDGE_CASE_TEXTS, corpus, with_conflicting_columns
from tests.support import frame, get_physical_plan, rows


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_examples(spark))


def certain_spans(text):
    """Return PII spans using a plain reference implementation of the strict patterns and validators."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        weighted = (
            digit * (1 + position % 2)
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        return sum(sum(divmod(number, 10)) for number in weighted) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    matches = sorted(
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [(start, PII_KINDS[kind_index], end) for start, kind_index, end in matches]


def detect_spans(spark, model, texts):
    spans_df = find_pii(corpus(spark, texts), model).select("pii_spans")
    return [spans for spans, in rows(spans_df)]


def test_certain_spans_match_reference_patterns(spark, model):
    rng = random.Random(0)
    fragments = [
        *"a_.@-+ ()\n😀é",
        *(
            "b.c",
            "x@y.zz",
            "1",
            "25",
            "256",
            "0000000000007",
            "1.2.3.4",
            "+1 (555) ",
            "010-9999",
        ),
        *("4111111111111111", "4111 1111 1111 1111", "00000000000000"),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.1.1.1", *EDGE_CASE_TEXTS[:-1]]
    expected = list(map(certain_spans, texts))
    assert {kind for spans in expected for _, kind, _ in spans} == set(PII_KINDS)
    actual = detect_spans(spark, model, texts)
    assert [
        [span[:3] for span in spans if span.certain] for spans in actual
    ] == expected


def test_model_redacts_pii_missed_by_strict_patterns_and_ignores_hard_negatives(
    spark, model
):
    cases = {
        "Write to jo.doe [at] example [dot] org today": "Write to [EMAIL] today",
        "Her number: (555) 010-4477.": "Her number: [PHONE].",
        "Call 5550104477 now": "Call [PHONE] now",
        "From 2001:db8:85a3::8a2e:370:7334 it came": "From [IP] it came",
        "Blocked 192[.]0[.]2[.]44 twice": "Blocked [IP] twice",
        "Use 4111111111111111 5555555555554444 here": "Use [CARD] [CARD] here",
        "😀 +1 (555) 010-4477 192.0.2.44 a@example.com": "😀 [PHONE] [IP] [EMAIL]",
        "My card 4111 1111 1111 1112 failed": "My card [CARD] failed",
        "Rufnummer 030 123456": "Rufnummer [PHONE]",
        "My cell is 5550144": "My cell is [PHONE]",
    }
    negatives = [
        "Order 5550104477 has shipped",
        "Visa applications 2019 2020 2021 2022",
        "cell count 1234567",
        "Mobile subscribers reached 4815162 last year",
        "It was 4111111111111112 in all",
        "On 2024-05-17 at 12:30:45, for 1914-1918",
        "Pi is 3.14159265 and std::vector is a type",
        "Look at example.com or 300.400.500.600",
    ]
    redacted_df = redact_pii(corpus(spark, [*cases, *negatives]), model).select("text")
    assert [text for text, in rows(redacted_df)] == [*cases.values(), *negatives]


def test_precision_and_recall_on_held_out_examples(spark, model):
    held_out_df = generate_synthetic_examples(spark, 10_000).subtract(
        generate_synthetic_examples(spark)
    )
    n_expected = n_predicted = n_correct = 0
    for expected, predicted in rows(
        find_pii(held_out_df, model).select("spans", "pii_spans")
    ):
        expected, predicted = (
            {(span.kind, span.start, span.end) for span in spans}
            for spans in (expected, predicted)
        )
        n_expected += len(expected)
        n_predicted += len(predicted)
        n_correct += len(expected & predicted)
    assert (
        n_expected > 500
        and n_correct > 0.95 * n_expected
        and n_correct > 0.9 * n_predicted
    )


def test_precision_and_recall_on_out_of_distribution_text(spark, model):
    """Evaluate on digit-heavy lines from Python's standard library and on handwritten sentences."""
    modules = "_pydecimal calendar colorsys difflib fractions random statistics tarfile zipfile"
    source = "\n".join(
        inspect.getsource(importlib.import_module(name)) for name in modules.split()
    )
    numeric_lines = {
        line for line in source.splitlines() if len(re.findall(r"\d", line)) >= 6
    }
    negatives = sorted(line for line in numeric_lines if not certain_spans(line))
    annotated = [
        "Questions? The front desk answers at <212-555-0147> until noon.",
        "Lost dog, brown collar. Please phone <555-0199>!",
        "Tel. <(030) 5550 1234>, Zimmer 4",
        "Appelez le <01 99 00 12 34> avant midi",
        "Mi móvil es <655 50 01 23>",
        "Handy: <0171 5550123>",
        "fax <415.555.0132> (attn. billing)",
        "Reservations: <020 7946 0958>",
        "patches go to <maintainer (at) example (dot) net>, not to me",
        "ping <sam at example dot org> about it",
        "The beacon called back to <203[.]0[.]113[.]9> every hour.",
        "inet6 <2001:db8::ff00:42:8329> scope global",
        "Paid by Amex <3782 822463 10006> on Monday",
        "Kreditkarte <5555.5555.5555.4444> gesperrt",
    ]
    expected = {
        (i, line.index("<"), line.index(">") - 1) for i, line in enumerate(annotated)
    }
    spans_by_line = detect_spans(
        spark, model, [re.sub("[<>]", "", line) for line in annotated] + negatives
    )
    predicted = {
        (i, span.start, span.end)
        for i, spans in enumerate(spans_by_line)
        for span in spans
    }
    misclassified = [(annotated + negatives)[i] for i, *_ in predicted ^ expected]
    assert len(negatives) > 300
    assert len(expected & predicted) >= 0.9 * len(expected) and len(
        expected & predicted
    ) >= 0.9 * len(predicted), misclassified


def test_redacts_long_and_adversarial_texts_in_linear_time(spark, model):
    adversarial_texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "1 " * 150_000,
        "a@" + "b." * 100_000 + "c",
    ]
    pii_dense_text = "é 192.0.2.44, " * 20_000
    redacted_df = redact_pii(
        corpus(spark, [*adversarial_texts, pii_dense_text]), model
    ).select("text")
    assert [text for text, in rows(redacted_df)] == [
        *adversarial_texts[:3],
        "[EMAIL]",
        "é [IP], " * 20_000,
    ]


def test_redaction_avoids_udfs_and_shuffles_and_preserves_edge_case_rows_and_columns(
    spark, model
):
    documents_df = with_conflicting_columns(
        corpus(spark, EDGE_CASE_TEXTS * 2), "pii_spans", "one", "kind"
    )
    redacted_df = redact_pii(documents_df, model)
    assert redacted_df.columns == documents_df.columns and rows(redacted_df) == rows(
        documents_df
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(redacted_df))
    assert redact_pii(documents_df.limit(0), model).count() == 0


def test_untrained_model_redacts_only_certain_spans_and_composes_with_other_operators(
    spark,
):
    untrained_model = fit_pii_model(generate_synthetic_examples(spark, 0))
    documents_df = corpus(spark, ["a@example.com or (555) 010-4477"]).repartition(2)
    unlabelled_df = documents_df.withColumn("label", F.lit(None))
    scored_df = score_quality(
        redact_pii(documents_df, untrained_model),
        fit_quality_model(unlabelled_df, unlabelled_df),
    )
    assert rows(scored_df.select("text", "quality")) == [
        ("[EMAIL] or (555) 010-4477", 0.5)
    ]


def test_boosted_trees_learn_feature_interaction_and_match_sql_scores(spark):
    features = np.random.default_rng(1).integers(0, 10, (600, 3))
    labels = (features[:, 0] > 6) != (features[:, 1] > 2)
    trees = fit_boosted_trees(features[:400], labels[:400])
    scores = trees.log_odds(features[400:])
    assert ((scores > 0) == labels[400:]).all()
    held_out_df = frame(spark, "f array<int>", zip(features[400:].tolist()))
    sql_scores = [score for score, in rows(held_out_df.selectExpr(trees.as_sql("f")))]
    assert sql_scores == pytest.approx(scores)


def test_threshold_is_calibrated_to_target_precision():
    scores = np.repeat([3.0, 1.0, -1.0], 10)
    labels = np.array([1] * 10 + [1] * 7 + [0] * 3 + [0] * 10)
    assert calibrate_threshold(scores, labels, 0.9) == 2.0
    assert calibrate_threshold(scores, labels, 0.6) == 0.0
    assert calibrate_threshold(scores[10:], labels[10:], 0.9) == float("inf")
