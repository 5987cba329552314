import random

import numpy as np
import pytest

from earworm.operators import neighbours
from earworm.plans import features
from tests import brute
from tests.oracle import normalise


def brute_force(points, k):
    names, vectors = sorted(points), np.array([points[n] for n in sorted(points)])
    found = []
    for i, name in enumerate(names):
        apart = np.sqrt(sum((vectors[:, d] - vectors[i, d]) ** 2 for d in range(vectors.shape[1])))
        near = sorted((apart[j], other) for j, other in enumerate(names) if j != i)[:k]
        found += [(name, rank, other, distance) for rank, (distance, other) in enumerate(near, 1)]
    return found


# Few pivots and small tiles make points look into many others.
@pytest.mark.parametrize("pivots,tile_points", [(256, 1000), (7, 9)])
def test_neighbours_with_ties_and_equal_points(spark, monkeypatch, pivots, tile_points):
    monkeypatch.setattr(neighbours, "TILE_POINTS", tile_points)
    monkeypatch.setattr(neighbours, "CELL_POINTS", 4 * tile_points)
    rng = random.Random(pivots)
    points = {f"p{i:03}": [rng.choice([0.0, 0.25, 0.5, 1.0]) if i % 2 else rng.random() ** 3 for _ in range(3)] for i in range(300)}
    points |= {f"same{i}": [0.5, 0.5, 0.5] for i in range(20)}
    got = neighbours.nearest_neighbours(spark.createDataFrame([*points.items()], "id string, point array<double>"), 5, pivots)
    assert normalise(tuple(r) for r in got.collect()) == normalise(brute_force(points, 5))


def test_few_or_no_points(spark):
    schema = "id string, point array<double>"
    assert neighbours.nearest_neighbours(spark.createDataFrame([], schema)).collect() == []
    assert neighbours.nearest_neighbours(spark.createDataFrame([("a", [1.0])], schema)).collect() == []


def test_similar_tracks_by_features(spark, sf001):
    tracks = {t: [float(f[c]) for c in features.CHARACTER] for t, f in brute.features(sf001).items() if all(f[c] is not None for c in features.CHARACTER)}
    got = features.similar_tracks_by_features(spark, sf001)
    assert got.columns == ["track_id", "rank", "neighbour_id", "distance"]
    assert normalise(tuple(r) for r in got.collect()) == normalise(brute_force(tracks, 5))


def test_tiles_are_read_from_any_part_of_a_batch():
    import pyarrow as pa
    tile = lambda start, n: [{"point": [float(start + i), 0.5], "ids": [f"p{start + i}"]} for i in range(n)]
    batch = pa.record_batch([pa.array([tile(0, 3), tile(3, 1), tile(4, 2)])], ["members"])
    got = [(neighbours._vectors(members).tolist(), members.values.field("ids").to_pylist()) for members, in neighbours._rows([batch, batch.slice(1)])]
    want = [([p["point"] for p in t], [p["ids"] for p in t]) for t in (tile(0, 3), tile(3, 1), tile(4, 2))]
    assert got == want + want[1:]
