"""Whiten vectors: uncorrelated components of unit variance, exact up to rounding.

Entries are cut to whole steps, so the scatter matrix, n times the sum of
products less the product of sums, holds integers and is summed in Spark
without rounding. Its characteristic polynomial comes from Hessenberg reduction
modulo many primes, a Spark task for each few of them, and the Chinese remainder
theorem. The polynomial tells which components exist at all and which
eigenvalues coincide. Its real roots are isolated by counting sign changes and
halved down to more digits than a double has. One step of inverse iteration on
the null space of (scatter - root) then gives each component.

The matrix has as many rows as a vector has entries, whatever the number of
vectors; only such matrices reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import factorial, prod

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STEPS = 64
"""Whole steps that one unit of an entry is cut to."""
PRIMES_PER_TASK = 8
ROOT_BITS = 160
"""Binary digits of a root, counted from the sum of all roots."""
LIMB = 10**18
"""Sums travel in parts below this size."""


@dataclass
class Model:
    """What whitening needs to know about the fitted vectors."""

    n: int
    sums: list[int]  # of every entry, in steps
    components: np.ndarray  # one unit vector in each column, by falling variance
    variances: np.ndarray  # in squared steps
    explained: np.ndarray  # share of the total variance


def usable(vector: Column) -> Column:
    """Whether a vector is there and has only finite entries."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite


def _steps(vectors: pd.Series, width: int) -> np.ndarray:
    """Entries in whole steps, a row for each vector; short vectors end in zeros."""
    if all(len(v) == width for v in vectors):
        return np.floor(np.stack(vectors.to_list()).astype(float) * STEPS)
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = np.floor(np.asarray(v, float) * STEPS)
    return out


def _integers(values: np.ndarray) -> np.ndarray:
    """Floats with whole values as Python integers of any size."""
    return np.array([int(v) for v in values.ravel()], dtype=object).reshape(values.shape)


def scatter_sums(vectors: DataFrame, column: str, width: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, sum of each entry and sums of all products, exactly."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width + 1, width + 1), dtype=object)
        for batch in batches:
            steps = np.ones((len(batch), width + 1))
            steps[:, 1:] = _steps(batch[column], width)
            if len(steps) * np.abs(steps).max(initial=0) ** 2 >= 2**53:
                steps = _integers(steps)
            total += _integers(steps.T @ steps)
        parts = []
        for i, j in zip(*np.triu_indices(width + 1)):
            value, limb = total[i, j], 0
            while abs(value) >= LIMB:
                value, rest = divmod(value, LIMB)
                parts.append((i, j, limb, rest))
                limb += 1
            parts.append((i, j, limb, value))
        yield pd.DataFrame(parts, columns=["i", "j", "limb", "value"])

    parts = vectors.select(column).mapInPandas(products, "i int, j int, limb int, value long")
    sums = np.zeros((width + 1, width + 1), dtype=object)
    for i, j, limb, value in parts.groupBy("i", "j", "limb").agg(F.sum(F.col("value").cast("decimal(20,0)"))).collect():
        sums[i, j] += int(value) * LIMB**limb
    sums = np.triu(sums) + np.triu(sums, 1).T
    return sums[0, 0], sums[0, 1:].tolist(), sums[1:, 1:]


def _is_prime(n: int) -> bool:
    """Exact for odd n below three thousand million."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def _primes(least_product: int) -> list[int]:
    """The largest primes of 31 bits, as many as their product needs."""
    found, product, n = [], 1, 2**31 - 1
    while product < least_product:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomials_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of the characteristic polynomial, lowest first, modulo each prime."""
    size = len(matrix)
    p, p2, p3 = primes, primes[:, None], primes[:, None, None]
    every = np.arange(len(primes))
    a = np.stack([(matrix % int(q)).astype(np.int64) for q in primes])
    for k in range(1, size - 1):
        # Similar matrix with zeros under the entry below the diagonal.
        pivot = k + np.argmax(a[:, k:, k - 1] != 0, axis=1)
        a[every, pivot], a[:, k] = a[:, k].copy(), a[every, pivot]
        a[every, :, pivot], a[:, :, k] = a[:, :, k].copy(), a[every, :, pivot]
        inverse = np.array([pow(int(x), -1, int(q)) if x else 0 for x, q in zip(a[:, k, k - 1], p)])
        factor = a[:, k + 1 :, k - 1] * inverse[:, None] % p2
        a[:, k + 1 :] = (a[:, k + 1 :] - factor[:, :, None] * a[:, None, k] % p3) % p3
        a[:, :, k] = (a[:, :, k] + (a[:, :, k + 1 :] * factor[:, None] % p3).sum(axis=2)) % p2
    polynomials = np.zeros((len(primes), size + 1, size + 1), dtype=np.int64)
    polynomials[:, 0, 0] = 1
    below = np.ones((len(primes), size), dtype=np.int64)  # products of entries under the diagonal
    for k in range(size):
        if k:
            below[:, :k] = below[:, :k] * a[:, k, k - 1, None] % p2
        factor = a[:, : k + 1, k] * below[:, : k + 1] % p2
        polynomials[:, k + 1, 1:] = polynomials[:, k, :-1]
        known = (polynomials[:, : k + 1] * factor[:, :, None] % p3).sum(axis=1)
        polynomials[:, k + 1] = (polynomials[:, k + 1] - known) % p2
    return polynomials[:, size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, lowest first, for a matrix of integers without negative eigenvalues."""
    size, trace = len(matrix), int(np.trace(matrix))
    largest = max(trace**k // factorial(k) for k in range(size + 1)) + 1
    primes = _primes(2 * largest)

    def residues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), PRIMES_PER_TASK):
                chosen = batch["id"].to_numpy()[i : i + PRIMES_PER_TASK]
                found = polynomials_modulo(matrix, np.array([primes[k] for k in chosen]))
                yield pd.DataFrame({"id": chosen, "residues": list(found)})

    tasks = -(-len(primes) // PRIMES_PER_TASK)
    rows = spark.range(0, len(primes), 1, tasks).mapInPandas(residues, "id long, residues array<long>").collect()
    modulus = prod(primes)
    coefficients = [0] * (size + 1)
    for k, found in rows:
        rest = modulus // primes[k]
        weight = rest * pow(rest, -1, primes[k])
        coefficients = [c + r * weight for c, r in zip(coefficients, found)]
    coefficients = [c % modulus for c in coefficients]
    return [c - modulus if 2 * c > modulus else c for c in coefficients]


def _roots_above(polynomial: list[int], at: int) -> int:
    """How many roots lie above a point: sign changes after shifting it to 0, as all roots are real."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += at * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(polynomial: list[int], at: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * at + c
    return total


def largest_roots(polynomial: list[int], count: int, shift: int) -> list[tuple[int, int]]:
    """``(root, multiplicity)`` of the positive roots, largest first, until ``count`` are found.

    A root is a whole number of 2**-shift, at most one such step too small. All
    roots must be real and none negative.
    """
    size = len(polynomial) - 1
    scaled = [c << shift * (size - k) for k, c in enumerate(polynomial)]
    above = {0: _roots_above(scaled, 0), -scaled[size - 1] + 1: 0}
    found: list[tuple[int, int]] = []
    stack = [(0, -scaled[size - 1] + 1)]  # their sum bounds the roots
    while stack and sum(m for _, m in found) < count:
        low, high = stack.pop()
        inside = above[low] - above[high]
        if inside == 0:
            continue
        if inside == 1:
            rising = above[high] % 2 == 0
            while high - low > 1:
                middle = (low + high) // 2
                value = _value(scaled, middle)
                low, high = (low, middle) if value == 0 or (value > 0) == rising else (middle, high)
        if high - low == 1:
            found.append((low if _value(scaled, high) else high, inside))
            continue
        middle = (low + high) // 2
        above[middle] = _roots_above(scaled, middle)
        stack += [(low, middle), (middle, high)]
    return found


def null_space(matrix: np.ndarray, dimension: int, bits: int) -> np.ndarray:
    """Orthonormal columns that a nearly singular matrix takes to nearly zero.

    Inverse iteration, started at the vectors that elimination leaves with only
    the last ``dimension`` pivots to divide by, is done after one step. Entries
    are integers; quotients keep ``bits`` binary digits.
    """
    a, size = matrix.copy(), len(matrix)
    columns = np.arange(size)
    rank = size - dimension
    for k in range(rank):
        i, j = divmod(int(np.argmax(np.abs(a[k:, k:]))), size - k)
        a[[k, k + i]] = a[[k + i, k]]
        a[:, [k, k + j]] = a[:, [k + j, k]]
        columns[[k, k + j]] = columns[[k + j, k]]
        factor = (a[k + 1 :, k] << bits) // a[k, k]
        a[k + 1 :, k:] -= factor[:, None] * a[k, k:] >> bits
    space = np.zeros((size, dimension), dtype=object)
    space[range(rank, size), range(dimension)] = 1 << bits
    for k in range(rank - 1, -1, -1):
        space[k] = -(a[k, k + 1 :] @ space[k + 1 :]) // a[k, k]
    out = np.zeros((size, dimension))
    out[columns] = (space / (1 << bits)).astype(float)
    return np.linalg.qr(out)[0]


def fit(vectors: DataFrame, column: str = "embedding", components: int = 32) -> Model:
    """Fit on all usable vectors.

    There are fewer components where the vectors vary in fewer directions.
    Shorter vectors count as ending in zeros. Without vectors there is no
    component.
    """
    vectors = vectors.where(usable(F.col(column))).select(column)
    width = vectors.agg(F.max(F.size(column))).first()[0] or 0
    n, sums, products = scatter_sums(vectors, column, width) if width else (0, [], np.zeros((0, 0)))
    scatter = n * products - np.outer(np.array(sums, dtype=object), np.array(sums, dtype=object))
    trace = int(np.trace(scatter)) if width else 0
    if trace == 0:
        return Model(n, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0))
    shift = max(0, ROOT_BITS - trace.bit_length())
    polynomial = characteristic_polynomial(vectors.sparkSession, scatter)
    found, roots = [], []
    for root, multiplicity in largest_roots(polynomial, components, shift):
        shifted = scatter * (1 << shift)
        shifted[range(width), range(width)] -= root
        found.append(null_space(shifted, multiplicity, ROOT_BITS))
        roots += [Fraction(root, 1 << shift)] * multiplicity
    return Model(
        n, sums, np.hstack(found)[:, :components],
        np.array([float(r / n**2) for r in roots[:components]]),
        np.array([float(r / trace) for r in roots[:components]]),
    )


def whitened(vector: Column, model: Model) -> Column:
    """``struct(deviation, components)`` of each usable vector.

    ``deviation`` is the squared distance from the mean times n squared, in
    squared steps, exactly; null where a long can't hold it.
    """
    width, n = model.components.shape[0], model.n
    mean = np.array([float(Fraction(s, n)) for s in model.sums])
    scale = model.components / np.sqrt(model.variances)
    largest = max((abs(s) for s in model.sums), default=0)

    @F.pandas_udf("struct<deviation:long,components:array<double>>")
    def project(vectors: pd.Series) -> pd.DataFrame:
        steps = _steps(vectors, width)
        if (n * int(np.abs(steps).max(initial=0)) + largest) ** 2 * width < 2**63:
            away = steps.astype(np.int64) * n - np.array(model.sums, dtype=np.int64)
        else:
            away = _integers(steps) * n - np.array(model.sums, dtype=object)
        exact = [int(d) if d < 2**63 else None for d in (away * away).sum(axis=1)]
        return pd.DataFrame({
            "deviation": pd.array(exact, dtype="Int64"), "components": list((steps - mean) @ scale)
        })

    return project(vector)


def identity_error(components: DataFrame, column: str, count: int) -> float:
    """Largest difference between the covariance of whitened vectors and the identity matrix."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((count + 1, count + 1))
        for batch in batches:
            values = np.ones((len(batch), count + 1))
            if len(batch):
                values[:, 1:] = np.stack(batch[column].to_list())
            total += values.T @ values
        i, j = np.triu_indices(count + 1)
        yield pd.DataFrame({"i": i, "j": j, "value": total[i, j]})

    sums = np.zeros((count + 1, count + 1))
    parts = components.select(column).mapInPandas(products, "i int, j int, value double")
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("value")).collect():
        sums[i, j] = sums[j, i] = value
    if not count:
        return 0.0
    means = sums[0, 1:] / sums[0, 0]
    return float(np.abs(sums[1:, 1:] / sums[0, 0] - np.outer(means, means) - np.eye(count)).max())
