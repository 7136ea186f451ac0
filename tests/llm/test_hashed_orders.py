"""Which pairs of sets pass the hashed orders. All sets are made up."""

import numpy as np

from feedlang.llm import similarity_join


def test_similar_sets_agree_under_every_hashed_order():
    draw = np.random.default_rng(4)
    rejected = 0
    for _ in range(300):
        size, shared = int(draw.integers(1, 400)), draw.random()
        one = draw.integers(0, 1 << 63, size, np.uint64)
        other = np.append(one[: int(size * shared) + 1], draw.integers(0, 1 << 63, int(size * (1 - shared)), np.uint64))
        common = len(np.intersect1d(one, other))
        similar = 100 * common >= 85 * (len(one) + len(other) - common)
        for order in (1, 2):
            sides = (similarity_join.hashed_prefix(codes, order, 85) for codes in (one, other))
            passed = similarity_join.agree(*sides, len(one), len(other), 85)
            assert passed or not similar
            rejected += not passed
    assert rejected > 100
