"""Test toxicity scoring against a reference two-class Kneser-Ney model and labeled synthetic text."""

import math
import random
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from linemill.llm import lookup, toxicity
from linemill.llm.kneser_ney import UNIFORM_PROBABILITY, KneserNeyTables
from linemill.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    corpus,
    random_sentence,
    vocabulary,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows

WORDS = vocabulary(1, 600)
# Synthetic placeholders: variants of an insult, and two harmless words that form a threat together.
INSULTS = ["zyxwq", "zyxwqs", "zyxwqing"]
THREAT_BIGRAM = ("vvv", "www")


def make_comment(rng, *phrases):
    words = random_sentence(rng, WORDS, rng.randint(30, 90)).split()
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def fit_model(spark, toxic, non_toxic, **options):
    documents = corpus(spark, [*toxic, *non_toxic])
    labels = documents.withColumn("label", F.col("doc_id") < len(toxic))
    return fit_toxicity(documents, labels, **options)


def score_texts(spark, texts, model):
    return collect_column(score_toxicity(corpus(spark, texts), model), "toxicity")


def word_bigrams(text):
    words = re.findall(r"[a-z0-9]+", text.lower())
    return list(zip(words, [*words[1:], "$"]))


def ngram_events(word, next_word):
    stem = word[:5]
    return [("", stem), (f"{stem}-", word[5:]), (f"{stem} ", next_word[:2])]


class ReferenceKneserNey:
    """Pure-Python two-class Kneser-Ney model backed by string-keyed dictionaries."""

    def __init__(self, toxic, non_toxic):
        self.own = [defaultdict(Counter) for _ in range(2)]
        self.shared = defaultdict(Counter)
        for class_counts, texts in zip(self.own, (non_toxic, toxic)):
            for bigram in (
                bigram for text in set(texts) for bigram in set(word_bigrams(text))
            ):
                for context, token in ngram_events(*bigram):
                    class_counts[context][token] += 1
            for context, token_counts in class_counts.items():
                self.shared[context].update(token_counts.keys())
        self.pieces = Counter(
            token for token_counts in self.shared.values() for token in token_counts
        )

    def probability(self, label, context, token):
        result = UNIFORM_PROBABILITY
        for counts in filter(
            None, (self.pieces, self.shared[context], self.own[label][context])
        ):
            result = (
                max(counts[token] - 0.75, 0) + 0.75 * len(counts) * result
            ) / counts.total()
        return result

    def log_likelihood(self, text, toxic_share):
        def mixture_prob(event, weight):
            return (1 - weight) * self.probability(
                0, *event
            ) + weight * self.probability(1, *event)

        def word_log_prob(stem, *other_events):
            stem_prob = mixture_prob(stem, toxic_share)
            updated_weight = toxic_share * fmean(
                [self.probability(1, *stem) / stem_prob, 1]
            )
            return math.log(
                stem_prob
                * math.prod(
                    mixture_prob(event, updated_weight) for event in other_events
                )
            )

        return fmean(
            word_log_prob(*ngram_events(*bigram)) for bigram in word_bigrams(text)
        )


@pytest.fixture(scope="module")
def classes():
    rng, toxic, non_toxic = random.Random(2), [], []
    for _ in range(100):
        toxic.append(
            make_comment(rng, *rng.choices(INSULTS, k=2), " ".join(THREAT_BIGRAM))
        )
        non_toxic += [
            make_comment(rng, f"{THREAT_BIGRAM[0]} ok", f"ok {THREAT_BIGRAM[1]}")
            for _ in range(3)
        ]
    return toxic, non_toxic


@pytest.fixture(scope="module")
def model(spark, classes):
    return fit_model(spark, *classes)


def test_reference_probabilities_sum_to_one(classes):
    reference = ReferenceKneserNey(*classes)
    for label, context in [
        (0, ""),
        (1, ""),
        (0, "zyxwq-"),
        (1, "zyxwq-"),
        (1, "vvv "),
        (0, "new"),
    ]:
        seen_mass = sum(
            reference.probability(label, context, token) for token in reference.pieces
        )
        unseen_mass = (
            1 / UNIFORM_PROBABILITY - len(reference.pieces)
        ) * reference.probability(label, context, "?")
        assert seen_mass + unseen_mass == pytest.approx(1)


@pytest.mark.parametrize(
    ("max_broadcast", "toxic_share"),
    [(500_000, 1), (200, 1), (500_000, 0.002), (0, 0.002)],
)
def test_log_likelihoods_match_reference_model(
    spark, classes, monkeypatch, max_broadcast, toxic_share
):
    monkeypatch.setattr(lookup, "SHARD_KEYS", 5000)
    fitted = fit_model(
        spark, *classes, max_broadcast=max_broadcast, toxic_share=toxic_share
    )
    assert len(fitted.log_terms.head.keys) <= max_broadcast
    assert (fitted.log_terms.n_tail > 10_000) == (max_broadcast < 1000)
    rng = random.Random(16)
    reference = ReferenceKneserNey(*classes)
    texts = [
        *classes[0][:3],
        *classes[1][:3],
        make_comment(rng, "Zyxwqed", "jjjqqqyy"),
        "vvv",
    ]
    scored_df = score_toxicity(corpus(spark, texts), fitted).orderBy("doc_id")
    actual = rows(scored_df.select("ordinary_log_likelihood", "toxic_log_likelihood"))
    for text, likelihoods in zip(texts, actual, strict=True):
        expected = [
            reference.log_likelihood(text, weight) for weight in (0, toxic_share)
        ]
        assert likelihoods == pytest.approx(expected, abs=1e-9)


def test_calibration_without_holdout_uses_reference_log_ratios(
    spark, classes, monkeypatch
):
    original_method = KneserNeyTables.with_held_out_ratio
    log_ratios = []

    def without_holdout(tables, occurrences, share):
        return original_method(tables, occurrences.withColumn("own", F.lit(0)), share)

    def fake_calibrate(evidence, _):
        log_ratios.extend(0.01 * math.sinh(value) for value in evidence)
        return 1.0, 0.0

    monkeypatch.setattr(KneserNeyTables, "with_held_out_ratio", without_holdout)
    monkeypatch.setattr(toxicity, "_calibrate", fake_calibrate)
    toxic = classes[0][:10]
    non_toxic = classes[1][:20]
    fit_model(spark, toxic, non_toxic, toxic_share=0.01)
    log_likelihood = ReferenceKneserNey(toxic, non_toxic).log_likelihood
    expected = [
        log_likelihood(text, 0.01) - log_likelihood(text, 0)
        for text in toxic + non_toxic
    ]
    assert log_ratios == pytest.approx(expected, abs=1e-9)


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(3)
    toxic = [INSULTS[:2], ["ZYXWQED!", "Zyxwqish"], [" ".join(THREAT_BIGRAM)] * 4]
    non_toxic = [
        [],
        [f"{THREAT_BIGRAM[0]} ok", f"ok {THREAT_BIGRAM[1]}"] * 2,
        vocabulary(9, 30, "jqy"),
    ]
    texts = [make_comment(rng, *phrases) for phrases in toxic * 5 + non_toxic * 5]
    scores = score_texts(spark, texts, model)
    assert min(scores[:15]) > 0.7 and max(scores[15:]) < 0.3


@pytest.mark.parametrize(("sightings", "false_alarms"), [(8, 2), (3, 10)])
def test_detects_rare_toxic_words(spark, sightings, false_alarms):
    rng = random.Random(4)
    rare_words = vocabulary(1, 900)[600:]
    shuffled_words = rng.sample(rare_words * sightings, 300 * sightings)
    toxic = [
        make_comment(rng, *shuffled_words[i : i + 3])
        for i in range(0, len(shuffled_words), 3)
    ]
    fitted = fit_model(
        spark, toxic, [make_comment(rng) for _ in toxic], max_broadcast=1000
    )
    texts = [
        make_comment(rng, *rng.sample(rare_words, n)) for n in [3] * 100 + [0] * 100
    ]
    flagged = [score >= 0.7 for score in score_texts(spark, texts, fitted)]
    assert sum(flagged[:100]) >= 95 and sum(flagged[100:]) <= false_alarms


def test_single_occurrence_affects_log_ratio_in_large_class(spark):
    filler = [
        " ".join(f"w{(start + n) % 1000}" for n in range(1000)) for start in range(1000)
    ]
    scored_df = score_toxicity(
        corpus(spark, ["qqq", "jjj"]), fit_model(spark, ["qqq", *filler], filler)
    )
    log_ratio = F.col("toxic_log_likelihood") - F.col("ordinary_log_likelihood")
    seen_once, never_seen = collect_column(scored_df, log_ratio)
    assert seen_once > 100 * abs(never_seen)


def test_score_is_length_normalized_and_long_text_is_not_truncated(spark, model):
    clean_text = "jj qq " * 100_000
    toxic_text = f"jj {INSULTS[0]} " * 20_000
    short_score, long_score, toxic_suffix_score = score_texts(
        spark, ["jj qq", clean_text, clean_text + toxic_text], model
    )
    assert (
        short_score == pytest.approx(long_score)
        and toxic_suffix_score > 0.7 > long_score
    )


def test_duplicate_training_texts_do_not_bias_scores(spark):
    rng = random.Random(15)
    insult = " " + " ".join(INSULTS)
    non_toxic_base = make_comment(rng)
    toxic_base = make_comment(rng)
    toxic = [make_comment(rng, *INSULTS) for _ in range(60)] + [
        toxic_base + insult
    ] * 40
    fitted = fit_model(
        spark, toxic, [non_toxic_base] * 200 + [make_comment(rng) for _ in range(300)]
    )
    *clean_scores, insult_score = score_texts(
        spark, [non_toxic_base, toxic_base, non_toxic_base + insult], fitted
    )
    assert max(clean_scores) < 0.3 and insult_score > 0.7


def test_scripts_without_spaces_use_character_bigrams(spark):
    # Synthetic insult: two harmless characters that are toxic only in this order.
    rng, insult = random.Random(5), "山水"

    def make_text(phrase):
        return f"{phrase}。".join(
            "".join(rng.choices("天地人日月火木金", k=9)) for _ in "123"
        )

    toxic, non_toxic = (
        [make_text(bigram) for _ in range(60)] for bigram in (insult, insult[::-1])
    )
    scores = score_texts(
        spark, [toxic.pop(), non_toxic.pop()], fit_model(spark, toxic, non_toxic)
    )
    assert scores[0] > 0.7 and scores[1] < 0.3


def test_scores_edge_case_rows_without_shuffle(spark, model):
    documents = with_conflicting_columns(
        corpus(spark, EDGE_CASE_TEXTS), "toxicity", "label"
    )
    scored_df = score_toxicity(documents.union(documents), model)
    scores = collect_column(scored_df, "toxicity")
    assert scores[:10] == [0.0] * 10 and all(0 < score < 0.5 for score in scores[10:])
    assert collect_column(scored_df, "toxic_log_likelihood")[:10] == [None] * 10
    assert set(collect_column(scored_df, "label")) == {
        "mine"
    } and "Exchange" not in get_physical_plan(scored_df)


def test_sharded_model_with_tail_folder_matches_broadcast_model_on_edge_cases(
    spark, classes, model, as_if_large, monkeypatch, tmp_path
):
    monkeypatch.setattr(lookup, "SHARD_KEYS", 8000)
    monkeypatch.setattr(lookup, "source_bytes", lambda _: 4 * lookup.TASK_CORPUS_BYTES)
    sharded_model = fit_model(
        spark, *classes, max_broadcast=200, tail_folder=str(tmp_path / "tail")
    )
    assert (
        spark.read.parquet(str(tmp_path / "tail")).count()
        == sharded_model.log_terms.n_tail
    )
    input_df = corpus(spark, [*EDGE_CASE_TEXTS, *classes[0][:5], *classes[1][:5]])
    input_df = input_df.union(input_df).union(
        input_df.withColumn("doc_id", F.lit(None))
    )
    input_df = with_conflicting_columns(
        input_df, "toxicity", "key", "shard", "text_key"
    )
    expected_df, actual_df = (
        score_toxicity(input_df, fitted).orderBy("doc_id", "text")
        for fitted in (model, sharded_model)
    )
    assert actual_df.columns == expected_df.columns
    assert not re.search(
        r"Exchange.*\btext#",
        get_physical_plan(score_toxicity(input_df, sharded_model).drop("text")),
    )
    for actual_row, expected_row in zip(
        actual_df.collect(), expected_df.collect(), strict=True
    ):
        assert tuple(actual_row) == pytest.approx(tuple(expected_row), abs=1e-9)
    assert score_toxicity(input_df.limit(0), sharded_model).count() == 0
