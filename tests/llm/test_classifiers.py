"""Tests for the language and quality classifiers, using synthetic text with known labels."""

import math
import random
import re
from collections import Counter
from itertools import combinations, product
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from linemill.llm import quality, toxicity
from linemill.llm.language import fit_language_id, identify_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    corpus,
    random_sentence,
    vocabulary,
    with_conflicting_columns,
)
from tests.support import frame, get_physical_plan

WORDS = vocabulary(1, 600)
LABELS_SCHEMA = "doc_id bigint, label int"
ALPHABETS = {
    "en": "ethaoins",
    "de": "enischrä",
    "fr": "eaiuxtré",
    "es": "aoeisñdc",
    "zh": "中文字语言",
}


def random_text_in_language(generator, language):
    return random_sentence(generator, vocabulary(5, 300, ALPHABETS[language]), 25)


@pytest.fixture(scope="module")
def language_model(spark):
    generator = random.Random(6)
    samples = [
        (random_text_in_language(generator, language), language)
        for language in [*ALPHABETS] * 40
    ]
    samples += [(None, "xx"), ("123", "xx"), ("no language", None)]
    training_rows = [(doc_id, *sample) for doc_id, sample in enumerate(samples)]
    return fit_language_id(
        frame(spark, "doc_id bigint, text string, lang string", training_rows)
    )


def test_distinguishes_languages_within_families(spark, language_model):
    families = {
        family: list(classifier.classes)
        for family, classifier in language_model.within.items()
    }
    assert families == {"germanic": ["de", "en"], "romance": ["es", "fr"], "zh": ["zh"]}
    assert len(language_model.between.weights) == 3
    generator = random.Random(7)
    expected = [*ALPHABETS] * 20
    texts = [
        random_text_in_language(generator, language).upper() for language in expected
    ]
    predictions_df = identify_languages(corpus(spark, texts), language_model)
    assert (
        collect_column(predictions_df, "lang_pred") == expected
        and min(collect_column(predictions_df, "lang_score")) > 0.5
    )


def reference_trigram_features(text):
    normalized = re.sub(rb"[^a-z0-9\x80-\xff]", b" ", f" {text.lower()} ".encode())
    trigrams = (
        normalized[i : i + 3]
        for i in range(len(normalized) - 2)
        if normalized[i + 1] != ord(" ")
    )
    counts = Counter(
        int.from_bytes(trigram) * 0x9E3779B1 % 2**32 >> 20 for trigram in trigrams
    )
    return {bucket: math.sqrt(n / counts.total()) for bucket, n in counts.items()}


def reference_vote(classifier, features):
    margins = {label: [] for label in classifier.classes}
    for (first, second), weights in zip(
        combinations(classifier.classes, 2), classifier.weights
    ):
        margins[first].append(
            sum(weights[bucket] * value for bucket, value in features.items())
        )
        margins[second].append(-margins[first][-1])
    class_scores = {
        label: (
            sum(margin > 0 for margin in class_margins),
            min(class_margins, default=math.inf),
        )
        for label, class_margins in margins.items()
    }
    prediction = max(class_scores, key=class_scores.get)
    return prediction, 1 / (1 + math.exp(-4 * class_scores[prediction][1]))


def test_language_id_matches_reference_implementation(spark, language_model):
    generator = random.Random(17)
    texts = [
        f"{random_text_in_language(generator, lang_a)[:40]}, 7! {random_text_in_language(generator, lang_b)[:40]}"
        for lang_a, lang_b in product(ALPHABETS, repeat=2)
    ]
    for row in identify_languages(corpus(spark, texts), language_model).collect():
        features = reference_trigram_features(row.text)
        family, family_score = reference_vote(language_model.between, features)
        language, language_score = reference_vote(
            language_model.within[family], features
        )
        assert (row.lang_pred, row.lang_score) == (
            language,
            pytest.approx(family_score * language_score),
        )


def test_language_id_uses_full_text(spark, language_model):
    generator = random.Random(8)
    text = (
        random_text_in_language(generator, "en") * 500
        + random_text_in_language(generator, "fr") * 9000
    )
    assert collect_column(
        identify_languages(corpus(spark, [text]), language_model), "lang_pred"
    ) == ["fr"]


def test_language_id_handles_edge_case_rows(spark, language_model):
    documents_df = with_conflicting_columns(
        corpus(spark, ["12 € 😀", *EDGE_CASE_TEXTS]), "lang_pred"
    )
    predictions_df = identify_languages(documents_df, language_model)
    languages = collect_column(predictions_df, "lang_pred")
    assert languages[:6] == ["und"] * 6 and set(languages[6:]) <= set(ALPHABETS)
    assert collect_column(predictions_df, "lang_score")[:6] == [
        0.0
    ] * 6 and "Exchange" not in get_physical_plan(predictions_df)


def good_line(generator):
    return random_sentence(generator, WORDS, generator.randint(8, 30))


def bad_line(generator):
    """Return a synthetic, deliberately low-quality line."""
    words = good_line(generator).split()
    return generator.choice(
        [
            " | ".join(words),
            "!! ".join(words).upper(),
            "$$$ ".join(words),
            f"{words[0]} " * 20,
        ]
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    generator = random.Random(10)
    texts = [
        "\n".join(make_line(generator) for _ in range(5))
        for make_line in [bad_line, good_line] * 60
    ]
    labels_df = frame(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(130)]
    )
    return quality.fit_quality_model(corpus(spark, [*texts, None, ""]), labels_df)


@pytest.mark.parametrize("block_lines", [1, 2, 3, quality.SCAN_BLOCK_LINES])
def test_forward_backward_matches_brute_force_marginals(monkeypatch, block_lines):
    monkeypatch.setattr(quality, "SCAN_BLOCK_LINES", block_lines)
    generator = np.random.default_rng(11)
    emissions = generator.normal(size=8)
    transitions = generator.normal(size=(2, 2))
    chain_offsets = np.array([0, 5, 5, 6, 8])
    expected = []
    for chain in filter(len, np.split(emissions, chain_offsets[1:-1])):
        paths = np.array(list(product((0, 1), repeat=len(chain))))
        weights = np.exp(
            paths @ chain + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        expected.extend(weights @ paths / weights.sum())
    actual = quality.good_label_marginals(
        *quality.forward_backward(emissions, chain_offsets, transitions)
    )
    assert actual == pytest.approx(expected)


def test_forward_backward_vectorizes_long_chains(monkeypatch):
    calls = []
    original_log_product = quality._log_product
    monkeypatch.setattr(
        quality,
        "_log_product",
        lambda *args: calls.append(1) or original_log_product(*args),
    )
    emissions = np.random.default_rng(18).normal(size=200_000)
    result = quality.forward_backward(
        emissions, np.array([0, 200_000]), np.zeros((2, 2))
    )
    assert np.allclose(
        quality.good_label_marginals(*result), 1 / (1 + np.exp(-emissions))
    )
    assert len(calls) < 4000


def reference_line_features(line, all_lines):
    words = re.findall("[a-z0-9]+", line.lower())
    repetition_ratio = 1 - len(set(words)) / len(words) if words else 0
    return [
        *(
            math.sqrt(fmean(char in char_class for char in line))
            for char_class in quality.CHARACTER_KINDS
        ),
        len(line) / (len(line) + 100),
        not words,
        math.tanh(fmean(map(len, words)) / 10) if words else 0,
        fmean(len(word) <= 3 for word in words) if words else 0,
        repetition_ratio,
        repetition_ratio**4,
        1 - 1 / all_lines.count(line),
        line[-1] in '.?"',
    ]


def test_quality_matches_brute_force_reference(spark, quality_model):
    generator = random.Random(19)
    line_pool = [
        good_line(generator),
        bad_line(generator),
        "Ab cde fg",
        "12 or so",
        "--",
        " ",
        "Why?",
    ]
    texts = [
        "\n".join([*generator.choices(line_pool, k=n), "the end"])
        for n in [*range(8)] * 3
    ]
    for row in quality.score_quality(corpus(spark, texts), quality_model).collect():
        lines = [line.strip() for line in row.text.split("\n") if line.strip()]
        current = np.array([reference_line_features(line, lines) for line in lines])
        previous = np.vstack([current[:1], current[:-1]])
        following = np.vstack([current[1:], current[-1:]])
        features = np.column_stack(
            [np.ones(len(current)), current, previous - current, following - current]
        )
        paths = np.array(list(product((0, 1), repeat=len(lines))))
        transition_scores = quality_model.transitions[paths[:, :-1], paths[:, 1:]].sum(
            axis=1
        )
        weights = np.exp(paths @ features @ quality_model.weights + transition_scores)
        good_fractions = np.average(paths, axis=1, weights=[*map(len, lines)])
        assert row.quality == pytest.approx(
            np.average(good_fractions, weights=weights), abs=1e-9
        )


def test_quality_model_generalizes_to_non_latin_scripts(spark, quality_model):
    # Synthetic samples: prose about a river in spring, then a navigation menu and an advertisement.
    clean_texts = [
        "春天来了，河边的柳树长出了新的叶子。孩子们在草地上放风筝。",
        "春になると、川沿いの桜が一斉に咲き始めます。",
        "Весной река выходит из берегов, и жители переносят лодки поближе к дому.",
        "वसंत में नदी का पानी बढ़ जाता है, और लोग अपनी नावें घर ले आते हैं।",
    ]
    junk_texts = [
        "首页｜登录｜注册｜联系我们｜购物车",
        "免费！！！免费！！！点击点击点击点击 $$$",
    ]
    scores = collect_column(
        quality.score_quality(corpus(spark, clean_texts + junk_texts), quality_model),
        "quality",
    )
    assert min(scores[:4]) > 0.7 and max(scores[4:]) < 0.3


def test_quality_is_length_weighted_mean_of_line_scores(spark, quality_model):
    generator = random.Random(12)
    lines = [
        make_line(generator).strip() for make_line in [good_line] * 4 + [bad_line] * 4
    ]
    text = "\n".join([*lines[:4], " ", *lines[4:]])
    row = quality.score_quality(corpus(spark, [text]), quality_model).first()
    assert row.line_quality.pop(4) is None
    assert min(row.line_quality[:4]) > 0.8 and max(row.line_quality[4:]) < 0.2
    lengths = [len(line) for line in lines]
    assert row.quality == pytest.approx(np.average(row.line_quality, weights=lengths))


def test_ambiguous_line_score_depends_on_adjacent_lines(spark, quality_model):
    generator = random.Random(13)
    texts = [
        f"{make_line(generator)}\nAb cde fg\n{make_line(generator)}"
        for make_line in (good_line, bad_line)
    ]
    scored_df = quality.score_quality(corpus(spark, texts), quality_model)
    good_context_score, bad_context_score = (
        scores[1] for scores in collect_column(scored_df, "line_quality")
    )
    assert good_context_score > 2 * bad_context_score


def test_quality_filter_keeps_exactly_the_good_documents(spark, quality_model):
    generator = random.Random(14)
    texts = [
        "\n".join(make_line(generator) for _ in range(3))
        for make_line in [good_line, bad_line] * 30
    ]
    texts.append(f"{bad_line(generator)}\n" * 100 + "\n".join(texts[::2] * 300))
    documents_df = with_conflicting_columns(
        corpus(spark, [*texts, None, " \n"]), "quality"
    )
    filtered_df = quality.filter_by_quality(documents_df, quality_model, 0.3)
    assert filtered_df.columns == documents_df.columns and set(
        collect_column(filtered_df, "quality")
    ) == {"mine"}
    assert collect_column(filtered_df, "doc_id") == list(range(0, 61, 2))


def test_quality_handles_edge_case_rows(spark, quality_model):
    documents_df = corpus(spark, EDGE_CASE_TEXTS).repartition(len(EDGE_CASE_TEXTS) * 2)
    scores = collect_column(
        quality.score_quality(documents_df.union(documents_df), quality_model),
        "quality",
    )
    assert scores[:6] == [0.0] * 6 and all(0 <= score <= 1 for score in scores)


def test_classifiers_handle_empty_training_data(spark):
    documents_df = corpus(spark, ["Some words.", None])
    empty_df = documents_df.withColumns({"label": F.lit(1), "lang": F.lit("en")}).limit(
        0
    )
    for predict, model, column, expected in [
        (
            toxicity.score_toxicity,
            toxicity.fit_toxicity(empty_df, empty_df),
            "toxicity",
            [0.5, 0],
        ),
        (
            quality.score_quality,
            quality.fit_quality_model(empty_df, empty_df),
            "quality",
            [0.5, 0],
        ),
        (identify_languages, fit_language_id(empty_df), "lang_pred", ["und", "und"]),
    ]:
        assert collect_column(predict(documents_df, model), column) == expected
        assert collect_column(predict(empty_df, model), column) == []
