"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte trigrams. The
second-stage SVMs are trained only on related languages, so their weights concentrate on the few
trigrams that distinguish them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.batches import (
    map_text,
    offsets_to_parent_indices,
    to_byte_buffer,
    matrix_to_list_array,
    struct_array,
)
from linemill.llm.columns import sanitized_text, with_struct_fields
from linemill.llm.learning import (
    MAX_CLASSES,
    SCORE_DECIMALS,
    balanced_sample,
    minimize_lbfgs,
    sigmoid,
)
from linemill.llm.words import BLANK_PUNCTUATION

UNDETERMINED_LANGUAGE = "und"

# ISO 639-1 codes of languages that are easily mistaken for each other, by family.
LANGUAGES_BY_FAMILY = {
    "germanic": "af da de en fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "malayic": "id ms",
    "turkic": "az kk ky tr uz",
}
FAMILY_BY_LANGUAGE = {
    code: name for name, codes in LANGUAGES_BY_FAMILY.items() for code in codes.split()
}

# 2^32 divided by the golden ratio, for multiplicative hashing.
TRIGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# The SVM's C parameter: the weight of margin violations relative to the L2 penalty.
SVM_COST = 4.0
# Scales margins to log odds, so that a text exactly on the margin has a confidence of 0.98.
MARGIN_LOG_ODDS = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of classes; a positive margin is a vote for the pair's first class."""

    classes: np.ndarray
    weights: np.ndarray

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and its minimum pairwise confidence, for each row.

        Ties are broken by that confidence, then by class name.
        """
        n_rows = len(features)
        n_classes = len(self.classes)
        votes = np.zeros((n_classes, n_rows))
        min_confidence = np.ones((n_classes, n_rows))
        for pair, margins in zip(
            combinations(range(n_classes), 2), self.weights @ features.T
        ):
            for class_index, margin in zip(pair, (margins, -margins)):
                votes[class_index] += margin > 0
                confidence = sigmoid(MARGIN_LOG_ODDS * margin)
                min_confidence[class_index] = np.minimum(
                    min_confidence[class_index], confidence
                )
        predicted = np.argmax(votes + min_confidence / 2, axis=0)
        return self.classes[predicted], min_confidence[predicted, np.arange(n_rows)]


@dataclass(frozen=True)
class LanguageIdModel:
    """A family classifier (``between``) and one language classifier per family (``within``)."""

    feature_bits: int
    between: OneVsOneClassifier
    within: dict[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        """Return a struct of ``lang_pred`` and ``lang_score`` for each text."""
        languages = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(texts))
        if self.within:
            features = trigram_features(texts, self.feature_bits)
            families, family_confidence = self.between.predict(features)
            has_letter_mask = has_letter.to_numpy(zero_copy_only=False)
            for family, classifier in self.within.items():
                mask = has_letter_mask & (families == family)
                languages[mask], scores[mask] = classifier.predict(features[mask])
            scores = (scores * family_confidence).round(SCORE_DECIMALS)
        return struct_array(
            lang_pred=pa.array(languages, pa.string()), lang_score=scores
        )


def fit_language_id(
    documents: DataFrame,
    families: Mapping[str, str] = FAMILY_BY_LANGUAGE,
    max_documents: int = 4000,
    feature_bits: int = 12,
    max_languages: int = MAX_CLASSES,
) -> LanguageIdModel:
    """Train a model to predict the ``lang`` column from at most ``max_documents`` full texts.

    Rows with no id, no language or no letters are ignored. A language missing from ``families`` is
    treated as its own family. The sample is collected to the driver as ``2 ** feature_bits`` floats
    per row. The number of SVMs is quadratic in the number of languages, so more than
    ``max_languages`` raises ``ValueError``.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            trigram_features(texts, feature_bits).astype(np.float32)
        )

    labels = documents.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = balanced_sample(documents, labels, max_documents, max_languages).filter(
        _has_letter()
    )
    sample = sample.select(
        "doc_id", "label", map_text(extract_features, "array<float>").alias("features")
    )
    sample = sample.toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    features = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, 1 << feature_bits)
    )
    languages = np.array(sample["label"].to_pylist(), object)
    family_labels = np.array(
        [families.get(language, language) for language in languages], object
    )
    language_classifiers = {
        family: _fit_one_vs_one(
            features[family_labels == family], languages[family_labels == family]
        )
        for family in np.unique(family_labels)
    }
    return LanguageIdModel(
        feature_bits, _fit_one_vs_one(features, family_labels), language_classifiers
    )


def identify_languages(documents: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``lang_score``, from 0 to 1, without a shuffle.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model was
    trained on no languages. Long texts are not truncated. Duplicate rows are each labelled, empty
    input gives empty output, and existing columns with those two names are overwritten.
    """
    schema = "lang_pred string, lang_score double"
    return with_struct_fields(documents, map_text(model.predict, schema, _has_letter()))


def trigram_features(texts: pa.Array, bits: int) -> np.ndarray:
    """Return the square roots of each text's hashed trigram frequencies, as a unit vector."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(
        space, pc.utf8_lower(texts), space, space, separator
    )
    data, offsets = to_byte_buffer(padded)
    text_bytes = np.frombuffer(
        data.tobytes().translate(BLANK_PUNCTUATION), np.uint8
    ).astype(np.uint32)
    trigrams = text_bytes[:-2] << 16 | text_bytes[1:-1] << 8 | text_bytes[2:]
    flat_indices = (offsets_to_parent_indices(offsets)[1:-1] << bits) + (
        trigrams * TRIGRAM_HASH_MULTIPLIER >> (32 - bits)
    )
    within_word = text_bytes[1:-1] != ord(" ")
    counts = np.bincount(
        flat_indices[within_word], minlength=len(texts) << bits
    ).reshape(len(texts), -1)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _has_letter() -> Column:
    return sanitized_text().rlike(r"\p{L}")


def _fit_one_vs_one(features: np.ndarray, labels: np.ndarray) -> OneVsOneClassifier:
    classes, svm_weights = np.unique(labels), []
    for first, second in combinations(classes, 2):
        mask = (labels == first) | (labels == second)
        svm_weights.append(
            _fit_linear_svm(features[mask], np.where(labels[mask] == first, 1.0, -1.0))
        )
    return OneVsOneClassifier(classes, np.reshape(svm_weights, (-1, features.shape[1])))


def _fit_linear_svm(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss to targets of +1 or -1 and return its weights."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        violation = np.maximum(
            1 - targets * (features @ weights.astype(features.dtype)), 0
        )
        weighted_feature_sum = (violation * targets).astype(features.dtype) @ features
        loss = weights @ weights + SVM_COST * violation @ violation
        return loss, 2 * (weights - SVM_COST * weighted_feature_sum)

    return minimize_lbfgs(objective, features.shape[1], tolerance=1e-4)
