"""Largest eigenvalues of an integer matrix, and their eigenvectors, from its exact characteristic polynomial.

For covariance matrices of a few hundred dimensions at most, whose eigenvalues may lie close together.
"""

from __future__ import annotations

from math import isqrt
from typing import NamedTuple

import numpy as np

ROOT_BITS = 96
"""Binary digits to which an eigenvalue is found, counted from the trace."""
VECTOR_BITS = 256
"""Binary digits after the point while eigenvectors are solved for."""
SOLVES = 3


class Root(NamedTuple):
    """``times`` eigenvalues at ``value / 2 ** shift``, closer together than the last digit."""

    value: int
    shift: int
    times: int


def primes(bits: int) -> list[int]:
    """The largest primes below 2 ** 31 whose product has more than ``bits`` binary digits."""
    found, number, product = [], (1 << 31) - 1, 1
    while product.bit_length() <= bits:
        if all(_passes(number, base) for base in (2, 3, 5, 7)):
            found.append(number)
            product *= number
        number -= 2
    return found


def _passes(number: int, base: int) -> bool:
    """The strong probable-prime test, which the bases 2, 3, 5 and 7 make exact below 3,215,031,751."""
    odd, twos = number - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    power = pow(base, odd, number)
    return power == 1 or any(pow(power, 1 << twice, number) == number - 1 for twice in range(twos))


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Coefficients, the constant first, of det(xI - matrix) for a positive semidefinite matrix of Python integers.

    It is found modulo many primes side by side: similar transformations bring the matrix to Hessenberg form, whose
    leading minors follow from each other. No coefficient exceeds (1 + trace) ** size, so the remainders fix it.
    """
    size = len(matrix)
    moduli = primes(size * (1 + int(np.trace(matrix))).bit_length() + 2)
    p = np.array(moduli)
    a = np.stack([(matrix % prime).astype(np.int64) for prime in moduli])
    each = np.arange(len(p))
    for k in range(size - 2):
        pivot = k + 1 + (a[:, k + 1 :, k] != 0).argmax(axis=1)
        a[each, k + 1], a[each, pivot] = a[each, pivot], a[each, k + 1].copy()
        a[each, :, k + 1], a[each, :, pivot] = a[each, :, pivot], a[each, :, k + 1].copy()
        inverse = np.array([pow(int(value), -1, prime) if value else 0 for value, prime in zip(a[:, k + 1, k], moduli)])
        factors = a[:, k + 2 :, k] * inverse[:, None] % p[:, None]
        a[:, k + 2 :, k:] = (a[:, k + 2 :, k:] - factors[:, :, None] * a[:, k + 1, None, k:] % p[:, None, None]) % p[:, None, None]
        moved = (a[:, :, k + 2 :] * factors[:, None, :] % p[:, None, None]).sum(axis=2)
        a[:, :, k + 1] = (a[:, :, k + 1] + moved) % p[:, None]
    minors = np.zeros((len(p), size + 1, size + 1), np.int64)
    minors[:, 0, 0] = 1
    for k in range(size):
        minors[:, k + 1, 1:] = minors[:, k, :-1]
        factors = a[:, : k + 1, k].copy()
        below = np.ones(len(p), np.int64)
        for row in range(k - 1, -1, -1):
            below = below * a[:, row + 1, row] % p
            factors[:, row] = factors[:, row] * below % p
        taken = (factors[:, :, None] * minors[:, : k + 1] % p[:, None, None]).sum(axis=1)
        minors[:, k + 1] = (minors[:, k + 1] - taken) % p[:, None]
    product = 1
    for prime in moduli:
        product *= prime
    shares = np.array([product // prime * pow(product // prime, -1, prime) for prime in moduli], object)
    values = (minors[:, size].astype(object) * shares[:, None]).sum(axis=0) % product
    return [int(value - product if 2 * value > product else value) for value in values]


def roots_above(polynomial: list[int], bound: int) -> int:
    """How many roots exceed ``bound``, for a polynomial that has only real ones.

    That is how often the coefficients change sign once ``bound`` is moved to zero.
    """
    moved = np.array(polynomial, object)
    if bound:
        power = 1
        for at in range(len(moved)):
            moved[at] *= power
            power *= bound
        for at in range(len(moved) - 1):
            moved[at:] = np.add.accumulate(moved[at:][::-1])[::-1]
    signs = [value > 0 for value in moved if value]
    return sum(one != other for one, other in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[Root]:
    """The ``count`` largest positive roots, or all if there are fewer, falling; only real roots are allowed.

    Halving the range keeps the wanted root inside until it is known to ``ROOT_BITS`` digits.
    """
    size = len(polynomial) - 1
    trace = -polynomial[-2] if size else 0
    shift = max(0, ROOT_BITS - trace.bit_length())
    scaled = [value << shift * (size - at) for at, value in enumerate(polynomial)]
    positive, found, done = roots_above(polynomial, 0), [], 0
    while done < min(count, positive):
        low, high, above = 0, (trace << shift) + 1, positive
        while high - low > 1:
            middle = (low + high) // 2
            more = roots_above(scaled, middle)
            low, high, above = (middle, high, more) if more > done else (low, middle, above)
        found.append(Root(high, shift, above - done))
        done = above
    return found


def eigenvectors(matrix: np.ndarray, root: Root) -> np.ndarray:
    """Orthonormal eigenvectors of the symmetric integer ``matrix`` for ``root``, one a row, to double precision.

    The matrix less the root is all but singular. Solving with it again and again leaves of any start only what
    lies in its null space.
    """
    size, one = len(matrix), 1 << VECTOR_BITS
    unit = max(1, int(np.trace(matrix)))
    near = (matrix << VECTOR_BITS) // unit
    near[np.arange(size), np.arange(size)] -= (root.value << VECTOR_BITS) // (unit << root.shift)
    vectors = np.random.default_rng(size).integers(-999, 1000, (size, root.times)).astype(object) * one
    order = np.arange(size)
    for k in range(size):
        pivot = k + int(np.abs(near[k:, k]).argmax())
        near[[k, pivot]], order[[k, pivot]] = near[[pivot, k]], order[[pivot, k]]
        near[k, k] = near[k, k] or 1
        near[k + 1 :, k] = (near[k + 1 :, k] << VECTOR_BITS) // near[k, k]
        near[k + 1 :, k + 1 :] -= near[k + 1 :, k, None] * near[k, k + 1 :] >> VECTOR_BITS
    for _ in range(SOLVES):
        vectors = vectors[order]
        for k in range(size):
            vectors[k + 1 :] -= near[k + 1 :, k, None] * vectors[k] >> VECTOR_BITS
        for k in range(size - 1, -1, -1):
            vectors[k] = (vectors[k] << VECTOR_BITS) // near[k, k]
            vectors[:k] -= near[:k, k, None] * vectors[k] >> VECTOR_BITS
        for at in range(root.times):
            for before in range(at):
                vectors[:, at] -= vectors[:, before] * (vectors[:, before] @ vectors[:, at] >> VECTOR_BITS) >> VECTOR_BITS
            length = isqrt(int(vectors[:, at] @ vectors[:, at]))
            vectors[:, at] = (vectors[:, at] << VECTOR_BITS) // length
    return (vectors / one).astype(float).T
