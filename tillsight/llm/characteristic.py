"""Leading eigenvalues and eigenvectors of a symmetric matrix of integers without negative eigenvalues, by exact arithmetic.

The characteristic polynomial is found modulo many primes, by reduction to Hessenberg form, and put together by Chinese
remaindering. All its roots are real, so Descartes' rule of signs counts those above any point exactly: halving intervals
isolates each root to as many bits as wanted. Eigenvectors come from inverse iteration at these roots, corrected
by residuals in integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Bits to which roots are isolated, relative to the largest.
ROOT_BITS = 90


def primes_below(limit: int, count: int) -> list[int]:
    """The largest odd primes below limit, at most 2 ** 31."""

    def is_prime(n: int) -> bool:  # Miller-Rabin; these bases decide it for all n below 3,215,031,751
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        for base in (2, 3, 5, 7):
            power = pow(base, odd, n)
            if power != 1 and not any(pow(power, 1 << i, n) == n - 1 for i in range(twos)):
                return False
        return True

    found, n = [], limit - 1 + limit % 2
    while len(found) < count:
        n -= 2
        if is_prime(n):
            found.append(n)
    return found


def residues(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """For each prime the coefficients of det(x - matrix), highest power first."""
    p = np.array(primes, np.int64)
    cube, wide = p[:, None, None], p[:, None]
    h = np.stack([(matrix % prime).astype(np.int64) for prime in primes])
    each, d = np.arange(len(p)), len(matrix)
    for m in range(1, d - 1):  # clear column m - 1 below the subdiagonal, by similar matrices
        pivot = m + np.argmax(h[:, m:, m - 1] != 0, axis=1)
        h[each, m], h[each, pivot] = h[each, pivot], h[each, m]
        h[each, :, m], h[each, :, pivot] = h[each, :, pivot], h[each, :, m]
        inverse = np.array([pow(int(x), -1, int(q)) if x else 0 for x, q in zip(h[:, m, m - 1], p)])
        u = h[:, m + 1 :, m - 1] * inverse[:, None] % wide
        h[:, m + 1 :] = (h[:, m + 1 :] - u[:, :, None] * h[:, m, None] % cube) % cube
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1 :] * u[:, None] % cube).sum(2)) % wide
    # leading minors of x - h, each from the ones before
    minors = np.zeros((len(p), d + 1, d + 1), np.int64)  # lowest power first
    minors[:, 0, 0] = 1
    for k in range(1, d + 1):
        minors[:, k, 1:] = minors[:, k - 1, :-1]
        chain = np.ones(len(p), np.int64)
        for i in range(k):
            factor = h[:, k - 1 - i, k - 1] * chain % p
            minors[:, k] = (minors[:, k] - factor[:, None] * minors[:, k - 1 - i]) % wide
            if i < k - 1:
                chain = chain * h[:, k - 1 - i, k - 2 - i] % p
    return minors[:, d, ::-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix), highest power first; tasks share the primes.

    matrix: Python integers, symmetric, without negative eigenvalues. Its coefficients are then
    at most (1 + trace / d) ** d in size, which says how many primes are needed.
    """
    d = len(matrix)
    largest = (1 + int(np.trace(matrix)) // d + 1) ** d
    primes = primes_below(1 << 31, (2 * largest).bit_length() // 30 + 1)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["prime"].to_pylist()
            size = max(1, (1 << 22) // (d * d))
            for at in range(0, len(own), size):
                part = own[at : at + size]
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(residues(matrix, part).tolist(), pa.list_(pa.int64()))], ["prime", "r"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(x,) for x in primes], "prime long").repartition(tasks).mapInArrow(solve, "prime long, r array<long>").collect()
    product = reduce(lambda a, b: a * b, primes)
    weights = [(product // row.prime) * pow(product // row.prime, -1, row.prime) for row in rows]
    coefficients = (sum(w * row.r[k] for w, row in zip(weights, rows)) % product for k in range(d + 1))
    return [c - product if 2 * c > product else c for c in coefficients]


def _roots_above(polynomial: list[int], point: int) -> int:
    """How many roots, all of them real, lie above point: the sign changes of the polynomial moved there."""
    moved = list(polynomial)
    for stop in range(len(moved), 1, -1):
        for k in range(1, stop):
            moved[k] += point * moved[k - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> tuple[list[int], int]:
    """The largest positive roots, falling, with repeats, at most count: each times 2 ** bits, and bits."""
    top = -polynomial[1]  # the sum of all roots
    bits = max(0, ROOT_BITS - top.bit_length())
    scaled = [c << bits * k for k, c in enumerate(polynomial)]

    def is_positive(x: int) -> bool:
        return reduce(lambda value, c: value * x + c, scaled, 0) > 0

    roots = []
    for rank in range(1, min(count, _roots_above(scaled, 0)) + 1):
        low, high, above_low, above_high = 0, (top << bits) + 1, len(polynomial), 0
        while high - low > 1:
            middle = (low + high) // 2
            if above_low == rank and above_high == rank - 1:  # one root in between: the sign tells its side
                above = rank if is_positive(middle) == (rank % 2 == 0) else rank - 1
            else:
                above = _roots_above(scaled, middle)
            if above >= rank:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        roots.append(high)
    return roots, bits


def eigenvectors(matrix: np.ndarray, roots: list[int], bits: int) -> np.ndarray:
    """Unit eigenvectors for these roots, as columns, each with its largest entry above 0.

    Roots that agree to 40 bits share a space, in which any orthonormal vectors will do.
    """
    d, trace = len(matrix), int(np.trace(matrix))
    near = (matrix / trace).astype(float)
    groups: list[list[int]] = []
    for root in roots:
        if groups and (groups[-1][-1] - root) << 40 < root:
            groups[-1].append(root)
        else:
            groups.append([root])
    found = []
    for group in groups:
        root, size = group[0], len(group)
        shifted = near - np.eye(d) * (root / (trace << bits) * (1 + 1e-13))
        v = np.random.default_rng(1).standard_normal((d, size))
        for _ in range(5):
            v = np.linalg.qr(np.linalg.solve(shifted, v))[0]
        frame = np.block([[near - np.eye(d) * (root / (trace << bits)), v], [v.T, np.zeros((size, size))]])
        exact = np.vectorize(lambda x: int(x * (1 << 60)) << 40, otypes=[object])(v)
        for _ in range(4):  # what is left of (matrix - root) v, in integers, says how far v is off
            left = ((matrix << bits) @ exact - root * exact) / (trace << bits + 40)
            step = np.linalg.solve(frame, np.vstack([-left.astype(float), np.zeros((size, size))]))[:d]
            exact = exact + np.vectorize(lambda x: int(x * (1 << 40)), otypes=[object])(step)
        found.append(np.linalg.qr((exact / (1 << 100)).astype(float))[0])
    v = np.hstack(found)
    return v * np.sign(v[np.argmax(np.abs(v), axis=0), np.arange(v.shape[1])])
