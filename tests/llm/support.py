"""Synthetic corpora and pure-Python reference implementations for training-data operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame, rows

# Synthetic texts that contain no words, or that stress tokenisation and counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "!?",
    "\x00",
    "\ufeffÉ 😀 中文 x",
    "z" * 70_000,
]


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents from ``texts``, with ids starting at 0."""
    return frame(spark, "doc_id bigint, text string", enumerate(texts))


def collect_column(documents: DataFrame, column: Column | str) -> list:
    """Collect the values of one column, ordered by ``doc_id``."""
    return [value for value, in rows(documents.orderBy("doc_id").select(column))]


def with_conflicting_columns(documents: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with an operator's own, plus one whose name needs quoting."""
    return documents.withColumns({name: F.lit("mine") for name in (*names, "odd.name")})


def vocabulary(seed: int, size: int, letters: str = "abcdefghiklmnoprstu") -> list[str]:
    """Generate ``size`` distinct random words."""
    rng, words = random.Random(seed), {}
    while len(words) < size:
        words["".join(rng.choices(letters, k=rng.randint(2, 8)))] = None
    return list(words)


def random_sentence(rng: random.Random, words: Sequence[str], num_words: int) -> str:
    """Generate a sentence with Zipf-distributed words, favouring those earlier in ``words``."""
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    return " ".join(rng.choices(words, weights, k=num_words)).capitalize() + "."


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
