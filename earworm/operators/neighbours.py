"""Exact nearest neighbours of all points of a table.

Every point belongs to the nearest of some pivots. A cell of such points has a radius, so
the triangle inequality says how near its points can be to one of another cell. Points look
around in their own tile first; after that only those cells are compared that can hold
anything nearer than what they have. Equal points are compared as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earworm.session import scratch_path
from earworm.sinks.files import written_once

PIVOTS = 256
CELL_POINTS = 400
TILE_POINTS = 1000
FOUND = "point array<double>, near array<struct<distance: double, id: string>>"
ARROW_NEAR = pa.list_(pa.struct([("distance", pa.float64()), ("id", pa.string())]))
# Bounds are compared with rounded distances.
SLACK = 1e-9


def distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of ``one`` and ``other``, summed in the order of the columns."""
    total = np.zeros((len(one), len(other)))
    for a, b in zip(one.T, other.T):
        total += (a[:, None] - b[None, :]) ** 2
    return np.sqrt(total)


def _nearest(apart: np.ndarray, ids: list[list[str]], k: int) -> list[list[tuple[float, str]]]:
    """Per row the ``k`` first of all ids by distance, then id; equal points share a distance."""
    found = []
    for row in apart:
        reach = np.partition(row, k - 1)[k - 1] if len(row) > k else np.inf
        found.append(sorted((row[i], name) for i in np.flatnonzero(row <= reach).tolist() for name in ids[i])[:k])
    return found


def _vectors(points: pa.ListScalar) -> np.ndarray:
    """The points of one tile as rows, without a Python object for each number."""
    return np.asarray(points.values.field("point").flatten()).reshape(len(points), -1)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches, each still in Arrow's form, so that only one at a time is unpacked."""
    for batch in batches:
        yield from zip(*batch.columns)


def nearest_neighbours(points: DataFrame, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """id, rank, neighbour_id and distance of each point's ``k`` nearest others, ties by id.

    ``points`` has a string ``id``, each once, and ``point``, an array of as many finite doubles
    in every row. Tables of fewer points give fewer neighbours.
    """
    spark = points.sparkSession
    points = written_once(points.select("id", "point"), scratch_path(spark, "points"))
    # One more than k, since a point finds itself too.
    order = F.row_number().over(Window.partitionBy("point").orderBy("id"))
    distinct = written_once(points.withColumn("_n", order).where(F.col("_n") <= k + 1)
                            .groupBy("point").agg(F.sort_array(F.collect_list("id")).alias("ids")), scratch_path(spark, "distinct-points"))
    # Cells of fewer points would cost more than they spare.
    pivots = min(pivots, distinct.count() // CELL_POINTS + 1)
    centres = np.array([r["point"] for r in distinct.orderBy(F.xxhash64("point"), "point").limit(pivots).collect()])
    if not len(centres):
        return spark.createDataFrame([], "id string, rank int, neighbour_id string, distance double")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = distances(np.array(batch.column(0).to_pylist()), centres)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(apart.argmin(axis=1), pa.int32()), pa.array(apart.min(axis=1))],
                                             ["point", "ids", "cell", "reach"])

    cells = written_once(distinct.mapInArrow(assign, "point array<double>, ids array<string>, cell int, reach double"), scratch_path(spark, "cells"))
    sizes = {r["cell"]: r for r in cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("reach").alias("radius")).collect()}
    radius = np.array([sizes[c]["radius"] if c in sizes else -np.inf for c in range(len(centres))])
    tiles_of = [-(-sizes[c]["n"] // TILE_POINTS) if c in sizes else 0 for c in range(len(centres))]
    # At most one row per pivot.
    counts = F.broadcast(spark.createDataFrame([*enumerate(tiles_of)], "cell int, tiles int"))
    tiles = written_once(cells.join(counts, "cell").groupBy("cell", F.pmod(F.xxhash64("point"), F.col("tiles")).cast("int").alias("tile"))
                         .agg(F.collect_list(F.struct("point", "ids")).alias("members")), scratch_path(spark, "tiles"))

    def look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Neighbours within the tile, the distance to beat, and the other tiles that may hold nearer points."""
        for cell, tile, members in _rows(batches):
            cell, tile, vectors, ids = cell.as_py(), tile.as_py(), _vectors(members), members.values.field("ids").to_pylist()
            near = _nearest(distances(vectors, vectors), ids, k + 1)
            beat = np.array([n[k][0] if len(n) > k else np.inf for n in near])
            open_cells = ((distances(vectors, centres) - radius <= beat[:, None] + SLACK).any(axis=0)).nonzero()[0].tolist()
            targets = [{"cell": c, "tile": t} for c in open_cells for t in range(tiles_of[c]) if (c, t) != (cell, tile)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([cell], pa.int32()), pa.array([tile], pa.int32()),
                 pa.array([targets], pa.list_(pa.struct([("cell", pa.int32()), ("tile", pa.int32())]))),
                 pa.array([[{"point": p, "beat": b, "near": [dict(zip(("distance", "id"), x)) for x in n]}
                            for p, b, n in zip(vectors.tolist(), beat.tolist(), near)]],
                          pa.list_(pa.struct([("point", pa.list_(pa.float64())), ("beat", pa.float64()), ("near", ARROW_NEAR)])))],
                ["cell", "tile", "targets", "seekers"])

    seeking = written_once(tiles.mapInArrow(look_around, (
        "cell int, tile int, targets array<struct<cell: int, tile: int>>, "
        "seekers array<struct<point: array<double>, beat: double, near: array<struct<distance: double, id: string>>>>")), scratch_path(spark, "seeking"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seekers, members, cell in _rows(batches):
            cell, vectors, beat = cell.as_py(), _vectors(seekers), np.asarray(seekers.values.field("beat"))
            may = distances(vectors, centres[[cell]])[:, 0] - radius[cell] <= beat + SLACK
            apart = distances(vectors[may], _vectors(members))
            nearer = (apart <= beat[may][:, None]).any(axis=1)
            if not nearer.any():
                continue
            ids = members.values.field("ids").to_pylist()
            near = [[n for n in found if n[0] <= limit] for found, limit in zip(_nearest(apart[nearer], ids, k + 1), beat[may][nearer])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(vectors[may][nearer].tolist(), pa.list_(pa.float64())),
                 pa.array([[dict(zip(("distance", "id"), x)) for x in n] for n in near], ARROW_NEAR)], ["point", "near"])

    # A row holds two tiles, however many points look into a crowded cell.
    pairs = (seeking.select("cell", "tile", F.explode("targets").alias("to")).select("cell", "tile", F.col("to.cell").alias("other"), F.col("to.tile").alias("part"))
             .join(seeking.select("cell", "tile", F.transform("seekers", lambda s: F.struct(s["point"].alias("point"), s["beat"].alias("beat"))).alias("seekers")),
                   ["cell", "tile"])
             .join(tiles.select(F.col("cell").alias("other"), F.col("tile").alias("part"), "members"), ["other", "part"])
             .select("seekers", "members", "other"))
    own = seeking.select(F.explode("seekers").alias("s")).select("s.point", "s.near")
    near = (own.unionByName(pairs.mapInArrow(compare, FOUND)).groupBy("point")
            .agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k + 1).alias("near")))
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, k)
    return (points.join(near, "point").select("id", F.posexplode(others).alias("at", "n"))
            .select("id", (F.col("at") + 1).cast("int").alias("rank"), F.col("n.id").alias("neighbour_id"), "n.distance"))
