"""Eigenvalues and eigenvectors of a symmetric matrix of whole numbers, by exact arithmetic.

The characteristic polynomial is worked out modulo many primes, by reduction
to Hessenberg form, and put together by Chinese remaindering. All its roots
are real, so the number of roots above a point is the number of sign changes
of the polynomial shifted there; bisection isolates each root to any
precision. Inverse iteration in long fixed-point numbers finds the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

# Primes below 2^31: the product of two residues fits 64 bits.
PRIME_BELOW = 1 << 31
# Binary places behind the point: of roots, and of numbers in the inverse iteration.
ROOT_BITS = 64
WORK_BITS = 320


def primes(count: int) -> list[int]:
    """The ``count`` largest primes below 2^31."""
    small = np.ones(1 << 16, dtype=bool)
    small[:2] = False
    for p in range(2, 1 << 8):
        if small[p]:
            small[p * p :: p] = False
    found: list[int] = []
    end = PRIME_BELOW
    while len(found) < count:
        start = end - (1 << 16)
        is_prime = np.ones(end - start, dtype=bool)
        for p in np.flatnonzero(small).tolist():
            is_prime[-start % p :: p] = False
        found += (np.flatnonzero(is_prime)[::-1] + start).tolist()
        end = start
    return found[:count]


def coefficient_limit(matrix: np.ndarray) -> int:
    """No coefficient of the characteristic polynomial of a matrix without negative eigenvalues is larger."""
    d = len(matrix)
    mean = -(-int(np.trace(matrix)) // d)
    return max(math.comb(d, k) * mean**k for k in range(d + 1))


def polynomials_modulo(matrix: np.ndarray, moduli: Sequence[int]) -> np.ndarray:
    """One row per prime: coefficients of the characteristic polynomial modulo it, the constant one first."""
    d, p = len(matrix), np.array(moduli, dtype=np.int64)
    at, p2, p3 = np.arange(len(p)), p[:, None], p[:, None, None]
    h = np.stack([(matrix % int(q)).astype(np.int64) for q in p])
    for m in range(1, d - 1):
        # A row with a non-zero entry below the diagonal becomes row m; columns follow, which keeps the polynomial.
        pivot = m + (h[:, m:, m - 1] != 0).argmax(axis=1)
        h[at, m], h[at, pivot] = h[at, pivot].copy(), h[at, m].copy()
        h[at, :, m], h[at, :, pivot] = h[at, :, pivot].copy(), h[at, :, m].copy()
        inverse = np.array([pow(int(x), -1, int(q)) if x else 0 for x, q in zip(h[:, m, m - 1], p)], dtype=np.int64)
        u = h[:, m + 1 :, m - 1] * inverse[:, None] % p2
        h[:, m + 1 :] = (h[:, m + 1 :] - u[:, :, None] * h[:, m : m + 1] % p3) % p3
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1 :] * u[:, None, :] % p3).sum(axis=2)) % p2
    poly = np.zeros((d + 1, len(p), d + 1), dtype=np.int64)
    poly[0, :, 0] = 1
    for k in range(1, d + 1):
        poly[k, :, 1:] = poly[k - 1, :, :-1]
        poly[k] = (poly[k] - h[:, k - 1, k - 1, None] * poly[k - 1] % p2) % p2
        below = np.ones(len(p), dtype=np.int64)
        for i in range(1, k):
            below = below * h[:, k - i, k - i - 1] % p
            factor = below * h[:, k - i - 1, k - 1] % p
            poly[k] = (poly[k] - factor[:, None] * poly[k - i - 1] % p2) % p2
    return poly[d]


def from_residues(residues: np.ndarray, moduli: Sequence[int]) -> list[int]:
    """The whole numbers, at most half the moduli's product in size, with the given residues (one row per prime)."""
    product = math.prod(moduli)
    parts = [product // q for q in moduli]
    weights = [part * pow(part % q, -1, q) for part, q in zip(parts, moduli)]
    values = [sum(w * int(r) for w, r in zip(weights, column)) % product for column in residues.T]
    return [v - product if v > product // 2 else v for v in values]


def _roots_above(coefficients: Sequence[int], point: int) -> int:
    """How many roots lie above ``point``; all roots must be real."""
    shifted = list(coefficients)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += point * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def positive_roots(coefficients: Sequence[int]) -> int:
    return _roots_above(coefficients, 0)


def root(coefficients: Sequence[int], place: int, limit: int) -> tuple[int, int]:
    """The ``place``-th largest root times 2^ROOT_BITS, and how many of the larger ones differ from it.

    ``limit`` is a whole number that no root exceeds; no root may be negative.
    """
    degree = len(coefficients) - 1
    scaled = [c << (ROOT_BITS * (degree - i)) for i, c in enumerate(coefficients)]
    low, high, above = -1, limit << ROOT_BITS, 0
    while high - low > 1:
        middle = (low + high) // 2
        n = _roots_above(scaled, middle)
        if n >= place:
            low = middle
        else:
            high, above = middle, n
    return high, above


def _times(a, b):
    return (a * b) >> WORK_BITS


def _unit(x: np.ndarray) -> np.ndarray:
    return (x << WORK_BITS) // math.isqrt(int((x * x).sum()))


def eigenvectors(matrix: np.ndarray, value: int, count: int) -> list[np.ndarray]:
    """``count`` orthogonal unit vectors of the eigenvalue ``value`` (times 2^ROOT_BITS), as doubles.

    An eigenvalue that occurs several times has as many vectors; the same ones come first in every call.
    """
    d = len(matrix)
    rows = matrix.astype(object) << WORK_BITS
    rows[np.arange(d), np.arange(d)] -= value << (WORK_BITS - ROOT_BITS)
    order, factors = list(range(d)), np.zeros((d, d), dtype=object)
    for k in range(d):
        pivot = k + max(range(d - k), key=lambda i: abs(rows[k + i, k]))
        rows[[k, pivot]], factors[[k, pivot]] = rows[[pivot, k]], factors[[pivot, k]]
        order[k], order[pivot] = order[pivot], order[k]
        rows[k, k] = rows[k, k] or 1
        factors[k + 1 :, k] = (rows[k + 1 :, k] << WORK_BITS) // rows[k, k]
        rows[k + 1 :, k:] -= _times(factors[k + 1 :, k, None], rows[None, k, k:])
    found: list[np.ndarray] = []
    for start in range(count):
        x = np.array([pow(i + 2, start + 3, 10007) for i in range(d)], dtype=object) << WORK_BITS
        for _ in range(3):
            for v in found:
                x = x - _times(v, int(_times(x, v).sum()))
            x = _unit(x)[order]
            for k in range(d):
                x[k + 1 :] -= _times(factors[k + 1 :, k], x[k])
            for k in range(d - 1, -1, -1):
                x[k] = ((x[k] - int(_times(rows[k, k + 1 :], x[k + 1 :]).sum())) << WORK_BITS) // rows[k, k]
            x = _unit(x)
        found.append(x)
    return [np.array([int(c) / (1 << WORK_BITS) for c in x]) for x in found]
