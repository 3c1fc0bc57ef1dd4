"""Eigenvalues and eigenvectors of symmetric integer matrices, as exactly as wanted.

The characteristic polynomial is found modulo many primes and put together by Chinese
remaindering, so its integer coefficients are exact. All its roots are real. For such a
polynomial, the sign changes among the coefficients of p(x + a) count the roots above a,
repeated ones included, so bisection isolates every eigenvalue to any precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from fractions import Fraction
from math import isqrt, prod

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Primes lie below this, so that products fit in 64 bits.
_TOP = 1 << 31
#: Binary places of an eigenvalue behind the point.
PLACES = 64
#: Decimal digits of the arithmetic that finds eigenvectors.
DIGITS = 80


def primes_below(top: int, count: int) -> list[int]:
    """The largest ``count`` primes below ``top``."""
    small = np.flatnonzero(_sieve(isqrt(top) + 1))
    found: list[int] = []
    while len(found) < count:
        low = max(top - 100_000, 2)
        marks = np.ones(top - low, bool)
        for prime in small.tolist():
            marks[max(prime * prime, -(-low // prime) * prime) - low :: prime] = False
        found += (np.flatnonzero(marks)[::-1] + low).tolist()
        top = low
    return found[:count]


def _sieve(size: int) -> np.ndarray:
    marks = np.arange(size) > 1
    for number in range(2, isqrt(size) + 1):
        if marks[number]:
            marks[number * number :: number] = False
    return marks


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(x I - matrix) modulo a prime, lowest power first.

    The matrix is brought to Hessenberg form (zero below the first subdiagonal) by row
    and column steps that keep the polynomial, which then follows from its leading parts.
    """
    h = matrix % prime
    size = len(h)
    for column in range(size - 2):
        below = column + 1
        filled = np.flatnonzero(h[below:, column])
        if not len(filled):
            continue
        pivot = below + filled[0]
        h[[below, pivot]] = h[[pivot, below]]
        h[:, [below, pivot]] = h[:, [pivot, below]]
        factor = h[below + 1 :, column] * pow(int(h[below, column]), -1, prime) % prime
        h[below + 1 :] = (h[below + 1 :] - factor[:, None] * h[below] % prime) % prime
        h[:, below] = (h[:, below] + (h[:, below + 1 :] * factor % prime).sum(axis=1)) % prime
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    for k in range(1, size + 1):
        # weights[i]: entry (i, k) times the subdiagonal entries from there to k
        weights = np.zeros(k, np.int64)
        chain = 1
        for i in range(k - 1, -1, -1):
            weights[i] = int(h[i, k - 1]) * chain % prime
            chain = chain * int(h[i, i - 1]) % prime if i else 0
        leading[k, 1:] = leading[k - 1, :-1]
        leading[k] = (leading[k] - (leading[:k] * weights[:, None] % prime).sum(axis=0)) % prime
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients of det(x I - matrix), lowest power first, for a matrix without negative eigenvalues.

    The primes are shared out over tasks. No coefficient is larger than (1 + trace) to
    the power of the matrix's size, which tells how many are needed.
    """
    size = len(matrix)
    trace = sum(matrix[i][i] for i in range(size))
    primes = primes_below(_TOP, size * (trace + 1).bit_length() // 30 + 2)
    entries = np.array(matrix, object).reshape(size, size)

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rest = [polynomial_modulo((entries % prime).astype(np.int64), prime).tolist() for prime in frame["prime"].tolist()]
            yield pd.DataFrame({"prime": frame["prime"], "rest": rest})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    numbered = spark.range(0, len(primes), 1, tasks).select(F.get(F.lit(primes), F.col("id").cast("int")).alias("prime"))
    rows = numbered.mapInPandas(reduce, "prime long, rest array<long>").collect()
    whole = prod(row["prime"] for row in rows)
    total = [0] * (size + 1)
    for row in rows:
        others = whole // row["prime"]
        factor = others * pow(others, -1, row["prime"])
        total = [(value + factor * rest) % whole for value, rest in zip(total, row["rest"])]
    return [value - whole if value > whole // 2 else value for value in total]


def roots_above(polynomial: list[int], place: int) -> int:
    """How many roots of a real-rooted polynomial are greater than ``place``, repeated ones counted."""
    shifted = polynomial[::-1]
    for end in range(len(shifted), 1, -1):  # Horner's scheme, again and again: the polynomial at x + place
        for i in range(1, end):
            shifted[i] += place * shifted[i - 1]
    signs = [value > 0 for value in shifted if value]
    return sum(one != other for one, other in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, places: int = PLACES) -> list[Fraction]:
    """The largest roots of a polynomial whose roots are real and not negative, in falling order.

    Each is off by less than 2 to the power of -``places``; roots of zero are exact.
    """
    degree = len(polynomial) - 1
    scaled = [value << places * (degree - power) for power, value in enumerate(polynomial)]
    top = -scaled[-2] + 1 if degree else 1  # the sum of all roots
    roots = []
    for number in range(1, min(count, degree) + 1):
        if roots_above(scaled, 0) < number:
            roots.append(Fraction(0))
            continue
        low, high = 0, top
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(scaled, middle) >= number else (low, middle)
        roots.append(Fraction(2 * low + 1, 2 << places))
        top = high
    return roots


def _eliminate(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve matrix x = right; a matrix without an inverse counts as one that is off by its last digit."""
    rows = np.concatenate([matrix, right[:, None]], axis=1)
    size = len(rows)
    tiny = max(abs(value) for value in matrix.ravel()).scaleb(-DIGITS) or Decimal(1)
    for column in range(size):
        pivot = max(range(column, size), key=lambda row: abs(rows[row, column]))
        rows[[column, pivot]] = rows[[pivot, column]]
        if abs(rows[column, column]) < tiny:
            rows[column, column] = tiny
        factor = rows[column + 1 :, column] / rows[column, column]
        rows[column + 1 :, column:] -= factor[:, None] * rows[column, column:]
    solved = rows[:, size]
    for column in range(size - 1, -1, -1):
        solved[column] = (solved[column] - (rows[column, column + 1 : size] * solved[column + 1 :]).sum()) / rows[column, column]
    return solved


def eigenvectors(matrix: list[list[int]], values: list[Fraction]) -> np.ndarray:
    """Unit eigenvectors (one a row) of a symmetric matrix for its largest eigenvalues, in double precision.

    Solving with the matrix less an eigenvalue turns any vector towards the eigenvectors
    of that value. Each result is made orthogonal to those before, so repeated
    eigenvalues get different vectors.
    """
    size = len(matrix)
    with localcontext() as context:
        context.prec = DIGITS
        entries = np.array([[Decimal(value) for value in row] for row in matrix], object).reshape(size, size)
        found: list[np.ndarray] = []

        def clean(vector: np.ndarray) -> np.ndarray:
            for _ in range(2):
                for other in found:
                    vector = vector - other * (vector * other).sum()
                vector = vector / (vector * vector).sum().sqrt()
            return vector

        for value in values:
            less = entries - np.diag([Decimal(value.numerator) / Decimal(value.denominator)] * size)
            vector = clean(np.array([Decimal((7 * i * i + 3 * i) % 11 + 1 + (i == len(found)) * 20) for i in range(size)], object))
            for _ in range(2):
                vector = clean(_eliminate(less, vector))
            found.append(vector)
        return np.array(found, object).reshape(len(values), size).astype(np.float64)
