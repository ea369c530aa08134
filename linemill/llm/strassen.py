"""Exact inner products of integer vectors using Strassen's algorithm.

Only 64-bit integer additions and multiplications are used. These are exact modulo 2^64, so even if
an intermediate sum of quadrants overflows, every result that fits in 64 bits is still correct.
"""

from __future__ import annotations

import numpy as np

# Below this size, the additions of another recursion level cost more than the product they save.
LEAF_SIZE = 32


def inner_products(
    left: np.ndarray, right: np.ndarray, leaf_side: int = LEAF_SIZE
) -> np.ndarray:
    """Compute ``left @ right.T`` for two int64 matrices with the same number of columns.

    All three dimensions are halved at least once, and until the smallest is at most ``leaf_side``.
    The inputs are first zero-padded so that each dimension divides evenly at every level.
    """
    depth = 1
    while min(*left.shape, len(right)) > leaf_side << depth:
        depth += 1
    padded = (
        np.pad(matrix, [(0, -dim % (1 << depth)) for dim in matrix.shape])
        for matrix in (left, right)
    )
    return _strassen_multiply(*padded, depth)[: len(left), : len(right)]


def _strassen_multiply(left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
    if depth == 0:
        return np.einsum("ik,jk->ij", left, right)
    a11, a12, a21, a22 = _split_quadrants(left)
    # The right operand is stored transposed, so its off-diagonal quadrants are swapped.
    b11, b21, b12, b22 = _split_quadrants(right)
    m1 = _strassen_multiply(a11 + a22, b11 + b22, depth - 1)
    m2 = _strassen_multiply(a21 + a22, b11, depth - 1)
    m3 = _strassen_multiply(a11, b12 - b22, depth - 1)
    m4 = _strassen_multiply(a22, b21 - b11, depth - 1)
    m5 = _strassen_multiply(a11 + a12, b22, depth - 1)
    m6 = _strassen_multiply(a21 - a11, b11 + b12, depth - 1)
    m7 = _strassen_multiply(a12 - a22, b21 + b22, depth - 1)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])


def _split_quadrants(matrix: np.ndarray) -> list[np.ndarray]:
    return [
        quadrant for half in np.vsplit(matrix, 2) for quadrant in np.hsplit(half, 2)
    ]
