"""Links between two tiles of fingerprints, against a plain walk over all near pairs."""

import numpy as np
import pytest

from earworm.llm.simhash import near_stars


def _components(nodes, links):
    least = {int(n): int(n) for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("spread", [2, 64])
def test_near_stars_join_what_near_pairs_join(spread):
    rng = np.random.default_rng(5)
    # With a spread of 2 bits nearly all codes are close, with 64 hardly any.
    flips = rng.integers(0, 64, (700, spread // 2)).astype(np.uint64)
    codes = np.bitwise_xor.reduce(np.uint64(1) << flips, axis=1)
    codes[650:] = codes[:50] ^ np.uint64(7)
    nodes = rng.permutation(700).astype(np.int64)
    one, other = slice(0, 300), slice(300, 700)
    a, b = near_stars(codes[one], nodes[one], codes[other], nodes[other], 3)
    near = [(int(nodes[i]), int(nodes[j])) for i in range(300) for j in range(300, 700)
            if int(codes[i] ^ codes[j]).bit_count() <= 3]
    assert near
    assert _components(nodes, zip(a.tolist(), b.tolist())) == _components(nodes, near)
    assert len(a) < len(nodes)


def test_near_stars_without_near_pairs():
    codes, nodes = np.array([0], np.uint64), np.array([1], np.int64)
    a, b = near_stars(codes, nodes, ~codes, nodes + 1, 3)
    assert len(a) == len(b) == 0
