"""Eigenvalues and eigenvectors of a symmetric matrix of whole numbers, to any precision.

The characteristic polynomial is exact: it is computed modulo many primes, through a Hessenberg
form, and put together by the Chinese remainder theorem. All its roots are real, so the signs of its
coefficients around a point tell exactly how many roots lie above it, repeated ones included.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, isqrt

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from rankwise.session import shuffle_partitions

#: Binary places of the eigenvalues, and of the arithmetic for the eigenvectors.
ROOT_BITS, VECTOR_BITS = 64, 160


def is_prime(n: int) -> bool:
    """Miller-Rabin test, exact for odd numbers from 11 to 2**31."""
    twos = ((n - 1) & (1 - n)).bit_length() - 1
    for base in (2, 3, 5, 7):
        x = pow(base, (n - 1) >> twos, n)
        if x != 1 and all(pow(x, 2**i, n) != n - 1 for i in range(twos)):
            return False
    return True


def primes_beyond(limit: int) -> list[int]:
    """Largest primes under 2**31 whose product exceeds `limit`."""
    found, product, n = [], 1, 2**31 - 1
    while product <= limit:
        if is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """det(x - matrix) modulo p; the coefficient of x**i is at place i."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for k in range(size - 2):  # clear column k under the subdiagonal by similar matrices
        nonzero = np.flatnonzero(h[k + 1:, k])
        if not len(nonzero):
            continue
        swap = [k + 1, k + 1 + nonzero[0]]
        h[swap] = h[swap[::-1]]
        h[:, swap] = h[:, swap[::-1]]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factor % p).sum(axis=1)) % p
    leading = np.zeros((size + 1, size + 1), np.int64)  # polynomials of the leading blocks
    leading[0, 0] = 1
    below = np.ones(0, np.int64)  # products of the subdiagonal up to the current column
    for k in range(size):
        below = np.append(below * h[k, k - 1] % p if k else below, 1)
        leading[k + 1, 1:] = leading[k, :-1]
        weights = h[:k + 1, k] * below % p
        leading[k + 1] = (leading[k + 1] - (weights[:, None] * leading[:k + 1] % p).sum(axis=0)) % p
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix), lowest first, of a matrix without negative eigenvalues.

    Spark deals the primes out to tasks; their number grows with the size of the result.
    """
    size, trace = len(matrix), int(np.trace(matrix))
    primes = primes_beyond(2 * max(comb(size, k) * (trace // size + 1)**k for k in range(size + 1)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"prime": batch["prime"], "rest": [polynomial_modulo(matrix, p).tolist() for p in batch["prime"].tolist()]})
    table = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(len(primes), shuffle_partitions(spark)))
    product, values = 1, np.zeros(size + 1, object)
    for r in table.mapInPandas(run, "prime long, rest array<long>").collect():
        values += product * ((np.array(r.rest, object) - values) * pow(product, -1, r.prime) % r.prime)
        product *= r.prime
    return [v - product if 2 * v > product else v for v in values.tolist()]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots exceed `point`, for a polynomial that has only real ones."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += point * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int) -> list[int]:
    """Up to `most` positive roots, largest first, in units of 2**-ROOT_BITS and rounded up."""
    size = len(polynomial) - 1
    fine = [c << ROOT_BITS * (size - i) for i, c in enumerate(polynomial)]
    found, high = [], -fine[size - 1]  # no root exceeds their sum
    for place in range(min(most, roots_above(fine, 0))):
        low = 0
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(fine, middle) > place else (low, middle)
        found.append(high)
    return found


def unit(vector: np.ndarray) -> np.ndarray:
    return (vector << VECTOR_BITS) // isqrt(int((vector * vector).sum()))


def solved(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The solution of matrix @ x = right in fixed-point numbers, by elimination with row exchange."""
    rows, size = np.column_stack([matrix, right]), len(matrix)
    for k in range(size):
        best = k + int(np.abs(rows[k:, k]).argmax())
        rows[[k, best]] = rows[[best, k]]
        rows[k, k] = rows[k, k] or 1  # singular up to the last place, as it should be near a root
        factor = (rows[k + 1:, k] << VECTOR_BITS) // rows[k, k]
        rows[k + 1:, k:] -= (factor[:, None] * rows[k, k:]) >> VECTOR_BITS
    x = np.zeros(size, object)
    for k in range(size - 1, -1, -1):
        x[k] = ((rows[k, size] << VECTOR_BITS) - (rows[k, k + 1:size] * x[k + 1:]).sum()) // rows[k, k]
    return x


def eigenvectors(matrix: np.ndarray, roots: list[int]) -> np.ndarray:
    """A unit eigenvector for each root, as rows; those of equal roots are orthogonal as well."""
    found, diagonal = [], np.eye(len(matrix), dtype=np.int64).astype(object)
    for place, root in enumerate(roots):
        shifted = (matrix << VECTOR_BITS) - diagonal * (root << VECTOR_BITS - ROOT_BITS)
        vector = np.random.default_rng(place).integers(1, 2**31, len(matrix)).astype(object)
        for _ in range(3):
            vector = unit(solved(shifted, unit(vector)))
            for other in found:
                vector = vector - (((vector * other).sum() >> VECTOR_BITS) * other >> VECTOR_BITS)
        found.append(unit(vector))
    return np.array([[int(x) / 2**VECTOR_BITS for x in v] for v in found], np.float64).reshape(len(roots), len(matrix))
