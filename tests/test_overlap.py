import random
from itertools import combinations

import pytest

from earworm.operators import overlap


# Small tiles make sets of every size meet in several rows.
@pytest.mark.parametrize("tile_sets,tile_items", [(overlap.TILE_SETS, overlap.TILE_ITEMS), (6, 300)])
def test_similar_sets_are_all_found(spark, monkeypatch, tile_sets, tile_items):
    monkeypatch.setattr(overlap, "TILE_SETS", tile_sets)
    monkeypatch.setattr(overlap, "TILE_ITEMS", tile_items)
    rng = random.Random(5)
    sets = [set(rng.choices(range(900), k=rng.choice([1, 3, 8, 40, 300]))) for _ in range(60)]
    sets += [{i for i in rng.choice(sets) if rng.random() < 0.8} | {rng.randrange(900)} for _ in range(60)] + sets[:9] * 2
    rows = [(7 * n % 1009, list(s)) for n, s in enumerate(sets)]
    want = sorted((min(a, b), max(a, b), len({*x} & {*y}) / len({*x} | {*y})) for (a, x), (b, y) in combinations(rows, 2)
                  if len({*x} & {*y}) / len({*x} | {*y}) >= 0.6)
    got = overlap.similar_sets(spark.createDataFrame(rows, "id long, items array<int>"), 0.6)
    assert sorted(tuple(r) for r in got.collect()) == want and want


def test_no_sets(spark):
    assert overlap.similar_sets(spark.createDataFrame([], "id long, items array<int>"), 0.6).collect() == []
