"""Interpolated Kneser-Ney models for two classes that back off to shared counts.

An event is a subword piece ``x`` following a context ``h``. Each class discounts its own counts by
``D``. The discounted mass is redistributed using continuation counts shared by both classes: first
the number of classes containing the event, then the number of contexts containing the piece, and
finally a uniform distribution.

    P_class(x | h)  = (max(count(h, x) - D, 0) + D * types_class(h) * P_shared(x | h)) / total(h)
    P_shared(x | h) = (max(classes(h, x) - D, 0) + D * types(h) * P_piece(x)) / classes(h, *)
    P_piece(x)      = (max(contexts(x) - D, 0) + D * pieces * UNIFORM) / contexts(*)

A level that has not seen the context backs off entirely to the next. Rare events are not pruned.
For an event seen only in the toxic class, the likelihood ratio grows with its count, because its
shared count stays at 1.

An event key packs the context hash into its upper 32 bits and the piece hash into its lower 32.
Neither hash is 0, so a context or a piece alone is also a valid key.

Events are grouped into words. A word's first piece has the context ``WORD_START`` and an even hash.
The word's other events use that hash, or that hash plus 1, as their context.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.scratch import ScratchStorage
from linemill.plans.skew import find_hot_keys

CLASSES = ("ordinary", "toxic")
DISCOUNT = 0.75
HALF_BITS = 32
PIECE_MASK = (1 << HALF_BITS) - 1
UNIFORM_PROBABILITY = 1 / PIECE_MASK
WORD_START = 1
# Probability that an event inherits the class of its word's first piece rather than resampling it.
# At 1, a suffix unseen in the toxic class would make any stem score as non-toxic.
SAME_CLASS_PROBABILITY = 0.5


@dataclass(frozen=True)
class KneserNeyTables:
    """Both class models as DataFrames. ``unseen_piece`` is the probability of an unseen piece."""

    events: DataFrame
    contexts: DataFrame
    pieces: DataFrame
    unseen_piece: float

    def log_terms(self, toxic_prior: float) -> DataFrame:
        """Return ``(key, weight, ordinary, toxic)`` for every observed event, context and piece.

        An event's log probability is that of an unseen piece plus the terms for whichever of its
        ``term_keys`` are present. Toxic text is modelled as a mixture that draws a ``toxic_prior``
        fraction of its words from the toxic class and the rest from the ordinary class.
        """

        def apply_mixture(class_expr: Callable[[str], Column]) -> tuple[Column, Column]:
            ordinary, toxic = map(class_expr, CLASSES)
            return ordinary, _mixture_probability(ordinary, toxic, toxic_prior)

        backoffs = apply_mixture(_backoff_weight)
        piece_prob = F.col("piece_probability")
        event_terms = (
            F.log(prob / (backoff * piece_prob))
            for prob, backoff in zip(apply_mixture(_class_probability), backoffs)
        )
        piece_term = F.log(piece_prob / self.unseen_piece)
        return (
            self.events.select("key", _sum_over_classes("n"), *event_terms)
            .union(
                self.contexts.select(
                    "context", _sum_over_classes("total"), *map(F.log, backoffs)
                )
            )
            .union(self.pieces.select("piece", "weight", piece_term, piece_term))
            .toDF("key", "weight", *CLASSES)
        )

    def with_held_out_ratio(
        self, doc_counts: DataFrame, toxic_prior: float
    ) -> DataFrame:
        """Add the toxic-to-ordinary likelihood ``ratio`` to each ``(doc_id, key, label, own)`` row.

        The ratio is leave-one-out: the document's ``own`` count is first subtracted from its class.
        """
        own_count, adjusted_cols = F.col("own"), {}
        for label, name in enumerate(CLASSES):
            n_held_out = F.when(F.col("label") == label, own_count).otherwise(0)
            n = F.col(f"n_{name}")
            adjusted_cols[f"n_{name}"] = n - n_held_out
            adjusted_cols[f"total_{name}"] = F.col(f"total_{name}") - n_held_out
            adjusted_cols[f"types_{name}"] = F.col(f"types_{name}") - (
                (n > 0) & (n == n_held_out)
            ).cast("int")
        adjusted_cols["types"] = F.col("types") - (
            _sum_over_classes("n") == own_count
        ).cast("int")
        ordinary, toxic = map(_class_probability, CLASSES)
        held_out = doc_counts.join(self.events, "key").withColumns(adjusted_cols)
        ratios = held_out.select(*doc_counts.columns, (toxic / ordinary).alias("ratio"))
        word_window = Window.partitionBy("doc_id", _first_piece("key"))
        first_piece_ratio = F.max(F.when(_is_word_start("key"), F.col("ratio"))).over(
            word_window
        )
        odds = F.when(_is_word_start("key"), 1.0).otherwise(first_piece_ratio)
        mixture_ratio = _mixture_probability(F.lit(1.0), F.col("ratio"), toxic_prior)
        return (
            ratios.repartition("doc_id")
            .withColumn("odds", odds)
            .withColumn("ratio", mixture_ratio)
        )


def estimate_kneser_ney(counts: DataFrame, scratch: ScratchStorage) -> KneserNeyTables:
    """Estimate both models from materialised ``n_ordinary`` and ``n_toxic`` counts per ``key``."""
    key = F.col("key")
    key_parts = {
        "context": key.bitwiseAND(~PIECE_MASK),
        "piece": key.bitwiseAND(PIECE_MASK),
    }
    events = counts.withColumns(key_parts)
    contexts = events.groupBy("context").agg(
        F.count("*").alias("types"),
        *(
            F.count_if(F.col(f"n_{name}") > 0).alias(f"types_{name}")
            for name in CLASSES
        ),
        *(F.sum(f"n_{name}").alias(f"total_{name}") for name in CLASSES),
    )
    weight = F.sum(_sum_over_classes("n")).alias("weight")
    pieces = events.groupBy("piece").agg(F.count("*").alias("contexts"), weight)
    contexts = scratch.save(contexts)
    pieces = scratch.save(pieces)

    n_pieces, n_events = pieces.agg(F.count("*"), F.sum("contexts")).first()
    unseen_prob = UNIFORM_PROBABILITY * (
        DISCOUNT * n_pieces / n_events if n_events else 1
    )
    piece_prob = (
        _discounted_probability(F.col("contexts"), F.lit(n_events or 0)) + unseen_prob
    )
    pieces = pieces.withColumn("piece_probability", piece_prob)
    contexts = scratch.save(_with_class_odds(contexts, events, pieces))
    for table, join_key, count_col in (
        (pieces, "piece", "contexts"),
        (contexts, "context", "types"),
    ):
        key_counts = table.select(join_key, count_col, F.lit(1)).toDF(
            join_key, "n_left", "n_right"
        )
        hot_keys = find_hot_keys(events, table, [join_key], "left", key_counts)
        events = hot_keys.join(events, table.drop("contexts", "weight")).drop(join_key)
    return KneserNeyTables(scratch.save(events), contexts, pieces, unseen_prob)


def term_keys(events: np.ndarray) -> np.ndarray:
    """Return one row of ``(event key, context key, piece key)`` per event."""
    return np.column_stack([events, events & ~PIECE_MASK, events & PIECE_MASK])


def _with_class_odds(
    contexts: DataFrame, events: DataFrame, pieces: DataFrame
) -> DataFrame:
    """Add ``odds``, the toxic-to-ordinary likelihood ratio of the first piece in the context's word."""
    start_context = F.broadcast(contexts.filter(_is_word_start("context")))
    start_events = (
        events.filter(_is_word_start("key"))
        .join(start_context, "context")
        .join(pieces, "piece")
    )
    ordinary, toxic = map(_class_probability, CLASSES)
    odds = start_events.select("piece", (toxic / ordinary).alias("odds"))
    with_odds = contexts.withColumn("piece", _first_piece("context")).join(
        odds, "piece", "left"
    )
    return with_odds.drop("piece").fillna(1.0, "odds")


def _is_word_start(key_col: str) -> Column:
    return F.shiftrightunsigned(key_col, HALF_BITS) == WORD_START


def _first_piece(key_col: str) -> Column:
    """Return the first piece of an event's or context's word, or 0 for ``WORD_START`` itself."""
    piece_from_context = F.shiftrightunsigned(key_col, HALF_BITS).bitwiseAND(~1)
    return F.when(
        _is_word_start(key_col), F.col(key_col).bitwiseAND(PIECE_MASK)
    ).otherwise(piece_from_context)


def _mixture_probability(ordinary: Column, toxic: Column, toxic_prior: float) -> Column:
    """Mix the two classes, weighting each by its posterior probability given the word's ``odds``."""
    weighted_odds = toxic_prior * F.col("odds")
    posterior = (
        SAME_CLASS_PROBABILITY * weighted_odds / (1 - toxic_prior + weighted_odds)
        + (1 - SAME_CLASS_PROBABILITY) * toxic_prior
    )
    return (1 - posterior) * ordinary + posterior * toxic


def _class_probability(name: str) -> Column:
    n_classes = sum(
        (F.col(f"n_{class_name}") > 0).cast("int") for class_name in CLASSES
    )
    class_term = _discounted_probability(F.col(f"n_{name}"), F.col(f"total_{name}"))
    shared_term = _class_discount_mass(name) * _discounted_probability(
        n_classes, _sum_over_classes("types")
    )
    return class_term + shared_term + _backoff_weight(name) * F.col("piece_probability")


def _backoff_weight(name: str) -> Column:
    """Return the fraction of a context's probability mass that backs off to the piece level."""
    return _class_discount_mass(name) * _discount_mass(
        F.col("types"), _sum_over_classes("types")
    )


def _class_discount_mass(name: str) -> Column:
    return _discount_mass(F.col(f"types_{name}"), F.col(f"total_{name}"))


def _discounted_probability(count: Column, total: Column) -> Column:
    return F.when(count > 0, (count - DISCOUNT) / total).otherwise(0.0)


def _discount_mass(types: Column, total: Column) -> Column:
    return F.when(total > 0, DISCOUNT * types / total).otherwise(1.0)


def _sum_over_classes(prefix: str) -> Column:
    ordinary, toxic = (F.col(f"{prefix}_{name}") for name in CLASSES)
    return ordinary + toxic
