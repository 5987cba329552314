"""Near-duplicate embeddings by binary codes of randomly rotated vectors, with error bounds.

A unit vector is padded, rotated at random and cut to the signs of its components. With
the stored dot product of vector and signs as a correction factor, the product of signs and
another rotated vector estimates the cosine without bias, and the factor also bounds the
error of that estimate. Pairs whose upper bound reaches the threshold are computed again
from the vectors in double precision; no other pair can be a link, but for a chance of
about one in a million per pair at the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earworm.llm.components import smallest_linked, star_links
from earworm.llm.tables import saved
from earworm.llm.tiles import meetings

LEAST_COSINE = 0.93
CODE_BITS = 256
ERROR_WIDTH = 5.0
TILE_ROWS = 2048
STRIP_ROWS = 256
SEED = 17


def rotation(width: int, bits: int, seed: int = SEED) -> np.ndarray:
    """The first ``width`` rows of a random rotation; vectors padded with zeros need no more."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((max(bits, width), width)))[0].T


def unit_of(vector: np.ndarray | None) -> bytes | None:
    """The vector at length one, as doubles; none for null and zero vectors or null and non-finite components."""
    if vector is None or not len(vector):
        return None
    vector = np.array(vector, np.float64)
    top = np.abs(vector).max()
    if not np.isfinite(top) or top == 0:
        return None
    vector /= top
    return (vector / np.sqrt(vector @ vector)).tobytes()


@F.pandas_udf(T.BinaryType())
def units(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for vectors in batches:
        yield vectors.map(unit_of, na_action=None)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, and the product of each with its own unit sign vector."""
    turned = vectors @ turn
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def candidates(codes: np.ndarray, factors: np.ndarray, turned: np.ndarray, least: float) -> np.ndarray:
    """Whether the cosine of each coded vector with each rotated one may reach ``least``."""
    bits = turned.shape[1]
    signs = (2 * np.unpackbits(codes, axis=1, count=bits).astype(np.float32) - 1) / np.float32(np.sqrt(bits))
    estimates = (signs @ turned.T.astype(np.float32)) / factors[:, None]
    errors = ERROR_WIDTH * np.sqrt((1 - factors**2).clip(0) / factors**2 / (bits - 1))
    return estimates + errors[:, None] >= least


def _matrix(units_of_tile) -> np.ndarray:
    return np.frombuffer(b"".join(units_of_tile.values.to_pylist())).reshape(len(units_of_tile.values), -1)


def _with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, factors = [], []
        for tile in batch.column("units"):
            vectors = _matrix(tile)
            signs, own = encode(vectors, rotation(vectors.shape[1], CODE_BITS))
            codes.append(signs.tobytes())
            factors.append(own.tobytes())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary()), pa.array(factors, pa.binary())],
                                         [*batch.schema.names, "codes", "factors"])


def _compare(least: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, other in zip(batch.column(0), batch.column(1)):
                vectors, others = _matrix(one["units"]), _matrix(other["units"])
                nodes, other_nodes = (np.asarray(t["nodes"].values) for t in (one, other))
                copies, other_copies = (np.asarray(t["copies"].values) for t in (one, other))
                codes = np.frombuffer(one["codes"].as_py(), np.uint8).reshape(len(vectors), -1)
                factors = np.frombuffer(one["factors"].as_py())
                turned = others @ rotation(others.shape[1], CODE_BITS)
                same = one["tile"].as_py() == other["tile"].as_py()
                found, other_found = np.zeros(len(nodes), np.int64), np.zeros(len(other_nodes), np.int64)
                stars = []
                for at in range(0, len(vectors), STRIP_ROWS):
                    strip = slice(at, at + STRIP_ROWS)
                    r, c = np.nonzero(candidates(codes[strip], factors[strip], turned, least))
                    r += at
                    if same:
                        r, c = r[r < c], c[r < c]
                    near = np.concatenate([np.einsum("ij,ij->i", vectors[r[i:i + 65536]], others[c[i:i + 65536]])
                                           for i in range(0, len(r), 65536)] or [np.zeros(0)]) >= least
                    r, c = r[near], c[near]
                    found += np.bincount(r, other_copies[c], len(found)).astype(np.int64)
                    other_found += np.bincount(c, copies[r], len(other_found)).astype(np.int64)
                    stars.append(star_links(nodes[r], other_nodes[c]))
                a, b = (np.concatenate(x) for x in zip(*stars))
                linked = np.concatenate([nodes[found > 0], other_nodes[other_found > 0]])
                counts = np.concatenate([found[found > 0], other_found[other_found > 0]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([a, linked])), pa.array([*b.tolist(), *[None] * len(linked)], pa.int64()),
                     pa.array(np.concatenate([np.zeros(len(a), np.int64), counts]))], ["a", "b", "links"])
    return compare


def group_near_vectors(vectors: DataFrame, least: float = LEAST_COSINE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of vec_id, label and embedding.

    Rows are linked when their labels are equal and their cosine is ``least`` or more;
    component_id is the smallest vec_id that links reach, and kept marks that row. Null
    labels and unusable vectors (null, empty, zero, or with null or non-finite components)
    link with nothing, nor do vectors of different lengths. Equal vectors are compared once.
    """
    rows = saved(vectors.select("vec_id", "label", units("embedding").alias("unit")), "unit-vectors")
    usable = F.col("label").isNotNull() & F.col("unit").isNotNull()
    distinct = saved(rows.where(usable).groupBy("label", "unit")
                     .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    group = ["label", F.octet_length("unit").alias("width")]
    counts = distinct.groupBy(*group).count()
    ends = F.sum("tiles").over(Window.orderBy("label", "width"))
    spans = saved(counts.withColumn("tiles", F.ceil(F.col("count") / tile_rows)).withColumn("end", ends)
                  .select("label", "width", "tiles", "end"), "tile-spans")
    tiled = (distinct.select("*", group[1]).join(spans, ["label", "width"])
             .withColumn("tile", F.col("end") - 1 - F.pmod(F.xxhash64("unit"), F.col("tiles")))
             .groupBy("tile", "end").agg(F.collect_list(F.struct("unit", "node", "copies")).alias("rows"))
             .select("tile", "end", F.col("rows.unit").alias("units"), F.col("rows.node").alias("nodes"),
                     F.col("rows.copies").alias("copies")))
    coded = saved(tiled.mapInArrow(_with_codes, T.StructType(
        [*tiled.schema.fields, T.StructField("codes", T.BinaryType()), T.StructField("factors", T.BinaryType())])), "tiles")
    found = saved(meetings(coded, F.sequence("tile", F.col("end") - 1)).mapInArrow(
        _compare(least), "a long, b long, links long"), "vector-links")
    links = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    joined = smallest_linked(found.where("b is not null").select("a", "b"))
    groups = distinct.join(links, "node", "left").join(joined, "node", "left").select(
        "label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(groups, ["label", "unit"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))
