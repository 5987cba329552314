"""All pairs of sets that share most of their items, found exactly.

Sets are dealt into tiles by size, and only tiles whose sizes allow the wanted similarity
meet, each two in a row of their own. There every set has a row of bits, one set for each
item. Two sets differ in at least as many items as their bits do, which rules out nearly
all pairs; the others are counted. Only pairs that are alike leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earworm.session import scratch_path
from earworm.sinks.files import written_once

# A tile ends at either number.
TILE_SETS = 8192
TILE_ITEMS = 1 << 21
STRIP_SETS = 64
# Sizes that differ by less than this factor share their tiles.
SIZE_STEP = 1.25


def _bits(items: np.ndarray, sizes: np.ndarray, power: int) -> np.ndarray:
    """A row of 2**power bits per set, as unsigned longs."""
    marks = np.zeros((len(sizes), 1 << power), bool)
    marks[np.repeat(np.arange(len(sizes)), sizes), (items.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(32 - power)] = True
    return np.packbits(marks, axis=1).view(np.uint64)


def _alike(one: tuple, other: tuple, least: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids and similarity of the pairs from two tiles, each with ids, sizes in rising order and items."""
    (ids, sizes, items), (others, other_sizes, other_items) = one, other
    power = max(6, int(2 * max(sizes[-1], other_sizes[-1]) - 1).bit_length())
    bits, other_bits = _bits(items, sizes, power), np.ascontiguousarray(_bits(other_items, other_sizes, power).T)
    starts, other_starts = np.cumsum(sizes) - sizes, np.cumsum(other_sizes) - other_sizes
    mine = np.zeros(max(items.max(), other_items.max()) + 1, bool)
    for at in range(0, len(ids), STRIP_SETS):
        strip = sizes[at:at + STRIP_SETS]
        lo = np.searchsorted(other_sizes, least * strip[0] - 1e-6)
        hi = np.searchsorted(other_sizes, strip[-1] / least + 1e-6, "right")
        lo = max(lo, at + 1) if same else lo
        if lo >= hi:
            continue
        apart = np.zeros((len(strip), hi - lo), np.int32)
        for a, b in zip(bits[at:at + STRIP_SETS].T, other_bits[:, lo:hi]):
            apart += np.bitwise_count(a[:, None] ^ b[None, :])
        may = apart <= (1 - least) / (1 + least) * (strip[:, None] + other_sizes[None, lo:hi]) + 1e-6
        for r in np.flatnonzero(may.any(axis=1)) + at:
            cols = np.flatnonzero(may[r - at]) + lo
            cols = cols[cols > r] if same else cols
            if not len(cols):
                continue
            own = items[starts[r]:starts[r] + sizes[r]]
            mine[own] = True
            lengths = other_sizes[cols]
            begins = np.cumsum(lengths) - lengths
            places = np.repeat(other_starts[cols] - begins, lengths) + np.arange(lengths.sum())
            shared = np.add.reduceat(mine[other_items[places]].astype(np.int64), begins)
            mine[own] = False
            jaccard = shared / (sizes[r] + lengths - shared)
            kept = jaccard >= least
            yield np.minimum(ids[r], others[cols[kept]]), np.maximum(ids[r], others[cols[kept]]), jaccard[kept]


def _tile(row: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    items = row.values.field("items")
    return np.asarray(row.values.field("id")), np.asarray(row.values.field("size")).astype(np.int64), np.asarray(items.flatten())


def similar_sets(sets: DataFrame, least: float) -> DataFrame:
    """a, b and jaccard of all pairs of sets with a Jaccard similarity of ``least`` or more, a < b.

    ``sets`` has a long ``id``, each once, and ``items``, an array of different ints from 0 on, never empty.
    """
    spark = sets.sparkSession
    size = F.size("items")
    sets = written_once(sets.select("id", size.alias("size"), "items", F.floor(F.log(size) / F.log(F.lit(SIZE_STEP))).cast("int").alias("step")),
                        scratch_path(spark, "sets"))
    # One row per step of sizes: some fifty for sets of up to 100,000 items.
    steps = sets.groupBy("step").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("items"), F.min("size").alias("low"),
                                     F.max("size").alias("high")).orderBy("step").collect()
    if not steps:
        return spark.createDataFrame([], "a long, b long, jaccard double")
    tiles = [max(-(-s["n"] // TILE_SETS), -(-s["items"] // TILE_ITEMS)) for s in steps]
    first = [sum(tiles[:at]) for at in range(len(tiles) + 1)]
    end = [max(first[at + 1] for at, t in enumerate(steps) if least * t["low"] <= s["high"] + 1e-6) for s in steps]
    spans = spark.createDataFrame([(s["step"], *x) for s, x in zip(steps, zip(first, tiles, end))], "step int, first int, tiles int, end int")
    tiled = written_once(sets.join(F.broadcast(spans), "step")
                         .groupBy((F.col("first") + F.pmod(F.xxhash64("id"), F.col("tiles"))).cast("int").alias("tile"), "end")
                         .agg(F.sort_array(F.collect_list(F.struct("size", "id", "items"))).alias("sets")), scratch_path(spark, "set_tiles"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, other, same in zip(*batch.columns):
                for a, b, jaccard in _alike(_tile(one), _tile(other), least, same.as_py()):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(jaccard)], ["a", "b", "jaccard"])

    # A tile meets itself and the later ones with sets that are not too large for its own.
    sent = tiled.select(F.col("tile").alias("from"), F.col("sets").alias("one"), F.explode(F.sequence("tile", F.col("end") - 1)).alias("tile"))
    met = sent.join(tiled.select("tile", F.col("sets").alias("other")), "tile").select("one", "other", (F.col("from") == F.col("tile")).alias("same"))
    # Few rows with much to compare: each may go to a task of its own.
    return met.repartition(min(sum(e - f for e, f in zip(end, first)) + len(end), 1000)).mapInArrow(compare, "a long, b long, jaccard double")
