"""Shared classifier utilities: class-balanced sampling and an L-BFGS optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.columns import draw

MAX_CLASSES = 1000
# Round scores for determinism: a matrix product's last digits depend on the row's batch position.
SCORE_DECIMALS = 10
# L-BFGS: the number of correction pairs stored, and the line search's sufficient-decrease constant.
LBFGS_HISTORY_SIZE = 10
ARMIJO_CONSTANT = 1e-4

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def normalize_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping other values and resolving conflicts to 1."""
    label = F.col("label").cast("int")
    return (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )


def balanced_sample(
    documents: DataFrame, labels: DataFrame, size: int, max_classes: int = MAX_CLASSES
) -> DataFrame:
    """Sample at most ``size`` labelled documents as ``(doc_id, label, text)``.

    Classes are balanced as far as their row counts allow. Sampling uses only the ids, so it is
    deterministic and shuffles no text. Raises ``ValueError`` for more than ``max_classes`` classes.
    """
    labels = labels.select("doc_id", "label").dropna()
    class_counts = labels.groupBy("label").count().limit(max_classes + 1).collect()
    if len(class_counts) > max_classes:
        raise ValueError(f"the labels name more than {max_classes} classes")
    if not class_counts:
        return labels.limit(0).withColumn("text", F.lit(""))
    class_size = F.create_map(*(F.lit(value) for row in class_counts for value in row))[
        F.col("label")
    ]
    rank = draw("doc_id") * class_size
    sampled_labels = (
        labels.filter(rank < 2 * size)
        .distinct()
        .orderBy(rank, "doc_id", "label")
        .limit(size)
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimize_lbfgs(
    objective: Objective, n_weights: int, max_steps: int = 5000, tolerance: float = 1e-6
) -> np.ndarray:
    """Return the weights that minimise a smooth convex ``objective`` returning (loss, gradient).

    Runs L-BFGS from zero until the relative decrease in loss is at most ``tolerance``. Raises
    ``RuntimeError`` if it does not converge within ``max_steps``.
    """
    weights = np.zeros(n_weights)
    loss, gradient = objective(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        new_loss, new_gradient = objective(weights + step)
        while new_loss > loss + ARMIJO_CONSTANT * (gradient @ step):
            step /= 2
            new_loss, new_gradient = objective(weights + step)
        weights = weights + step
        if loss - new_loss <= tolerance * abs(loss):
            return weights
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        loss, gradient = new_loss, new_gradient
    raise RuntimeError(f"the weights have not settled after {max_steps} steps")


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
