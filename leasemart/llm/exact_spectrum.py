"""Leading eigenvalues and eigenvectors of a symmetric matrix of whole numbers.

The characteristic polynomial is computed exactly: for many primes, the matrix
is brought to Hessenberg form and its polynomial read off in whole numbers; the
remainders are then combined. All roots of such a polynomial are real, so the
number of roots above a point is the number of sign changes among the
coefficients around that point. Halving an interval by that count isolates each
root to as many digits as wanted, repeated and close roots included. With a
root known that well, a few steps of inverse iteration give its eigenvector.

The cost depends on the matrix alone, not on the rows it sums up.
"""

from __future__ import annotations

from decimal import Decimal, localcontext

import numpy as np

ROOT_BITS = 120  # to which a root is narrowed down
DIGITS = 70  # of the arithmetic that finds eigenvectors


def primes_below(limit: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``limit``, which is at most 2 ** 31."""
    def prime(n: int) -> bool:
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        return all((x := pow(a, odd, n)) == 1 or any(pow(x, 1 << k, n) == n - 1 for k in range(twos))
                   for a in (2, 3, 5, 7))

    found, n = [], limit - 1 - limit % 2
    while len(found) < count:
        if prime(n):
            found.append(n)
        n -= 2
    return found


def _inverses(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    return np.array([pow(int(v), -1, int(p)) if v else 0 for v, p in zip(values, primes)], np.int64)


def _polynomials(matrices: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Characteristic polynomials modulo primes, a row each, lowest power first.

    ``matrices`` holds the matrix modulo each prime and is overwritten.
    """
    h, (count, size, _) = matrices, matrices.shape
    each, p1 = np.arange(count), primes[:, None]
    p2 = p1[:, :, None]
    for m in range(1, size - 1):  # clear column m - 1 below row m
        pivot = m + (h[:, m:, m - 1] != 0).argmax(axis=1)
        h[each, pivot], h[:, m] = h[:, m].copy(), h[each, pivot].copy()
        h[each, :, pivot], h[:, :, m] = h[:, :, m].copy(), h[each, :, pivot].copy()
        factor = h[:, m + 1:, m - 1] * _inverses(h[:, m, m - 1], primes)[:, None] % p1
        h[:, m + 1:] = (h[:, m + 1:] - factor[:, :, None] * h[:, m:m + 1] % p2) % p2
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1:] * factor[:, None, :] % p2).sum(axis=2)) % p1
    found = np.zeros((size + 1, count, size + 1), np.int64)  # of the leading blocks
    found[0, :, 0] = 1
    for k in range(size):
        found[k + 1, :, 1:] = found[k, :, :-1]
        found[k + 1] = (found[k + 1] - h[:, k, k, None] * found[k]) % p1
        below = np.ones(count, np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % primes
            found[k + 1] = (found[k + 1] - (below * h[:, i, k] % primes)[:, None] * found[i]) % p1
    return found[size]


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix), lowest power first.

    ``matrix`` holds Python integers, is symmetric and has no negative eigenvalue.
    """
    size = len(matrix)
    trace = sum(int(matrix[i, i]) for i in range(size))
    # the largest coefficient, if all eigenvalues were equal; doubled for the sign
    bits = size * (trace // size + 2).bit_length() + 1
    primes = primes_below(1 << 31, bits // 30 + 1)
    remainders = _polynomials(np.array([(matrix % p).astype(np.int64) for p in primes]), np.array(primes))
    product = 1
    for p in primes:
        product *= p
    shares = [product // p * pow(product // p, -1, p) for p in primes]
    found = [sum(s * r for s, r in zip(shares, column)) % product for column in remainders.T.tolist()]
    return [c - product if 2 * c > product else c for c in found]


def roots_above(polynomial: list[int], point: int, shift: int) -> int:
    """How many roots, counted as often as they repeat, exceed ``point`` / 2 ** ``shift``."""
    size = len(polynomial) - 1
    around = [c << shift * (size - i) for i, c in enumerate(polynomial)]
    for i in range(size):
        for j in range(size - 1, i - 1, -1):
            around[j] += point * around[j + 1]
    signs = [c > 0 for c in around if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int]]:
    """Up to ``count`` positive roots, falling, as pairs: root = first / 2 ** second.

    All roots must be real and none negative. Each is given from above, with
    a relative error under 2 ** -ROOT_BITS.
    """
    zeros = next(i for i, c in enumerate(polynomial) if c)
    polynomial = polynomial[zeros:]
    found = []
    for k in range(1, min(count, len(polynomial) - 1) + 1):
        shift, high = 0, 1
        while roots_above(polynomial, high, 0) >= k:
            high *= 2
        low = high // 2
        while not low or roots_above(polynomial, low, shift) < k:  # roots below 1
            shift, low, high = shift + 1, 1, 2
            if roots_above(polynomial, low, shift) >= k:
                break
        while high.bit_length() <= ROOT_BITS or high - low > 1:
            if high - low == 1:
                low, high, shift = 2 * low, 2 * high, shift + 1
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(polynomial, middle, shift) >= k else (low, middle)
        found.append((high, shift))
    return found


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solution of a system in decimals; a pivot of zero counts as a tiny one."""
    a, size = np.c_[matrix, right], len(matrix)
    tiny = max(abs(matrix).max(), Decimal(1)).scaleb(-DIGITS)
    for k in range(size):
        pivot = k + int(np.argmax(abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or tiny
        a[k + 1:, k:] = a[k + 1:, k:] - np.outer(a[k + 1:, k] / a[k, k], a[k, k:])
    x = a[:, size]
    for k in range(size - 1, -1, -1):
        x[k] = (x[k] - a[k, k + 1:size].dot(x[k + 1:])) / a[k, k] if k + 1 < size else x[k] / a[k, k]
    return x


def leading_components(matrix: np.ndarray, count: int) -> tuple[list[Decimal], np.ndarray]:
    """The largest positive eigenvalues, falling, and their unit eigenvectors as rows of decimals."""
    with localcontext(prec=DIGITS):
        roots = [Decimal(a) / (1 << s) for a, s in largest_roots(characteristic_polynomial(matrix), count)]
        own = np.vectorize(Decimal, otypes=[object])(matrix)
        vectors: list[np.ndarray] = []
        for k, root in enumerate(roots):
            x = np.array([Decimal((i * (k + 2)) % 17 + 1) for i in range(len(own))], object)
            shifted = own - np.diag(np.full(len(own), root, object)) if len(own) > 1 else own - root
            for _ in range(3):
                x = _solve(shifted, x)
                for _ in range(2):  # repeated roots leave the vectors of the others free to return
                    for v in vectors:
                        x = x - v * v.dot(x)
                    x = x / x.dot(x).sqrt()
            vectors.append(x)
        return roots, np.array(vectors, object).reshape(len(roots), len(own))
