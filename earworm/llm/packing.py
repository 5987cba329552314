"""Packing pieces of documents into training windows by non-negative least squares.

Lengths are counted in grains of 16 tokens. All combinations of up to three
lengths that fill a window exactly are listed, and the number of times each is
used is solved against the histogram of lengths. The counts are rounded down,
and what is left is packed greedily, longest first. Only the histogram, at most
one row per grain, reaches the program that plans; the pieces are numbered
within their length and look up their window by that number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earworm.llm.tables import numbered, saved
from earworm.llm.tokens import KNOWN_WORDS, WordEncoder, encoder, slices

WINDOW = 2048
GRAIN = 16
END_ID = 1


def token_pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID,
                 known_words: int = KNOWN_WORDS, keep_encoder: bool = True) -> DataFrame:
    """The token ids of every document and its end id, cut into pieces of at most one window.

    Returns doc_id, start (the document's ids before the piece), length, ids
    (little-endian unsigned 32-bit integers) and doc_tokens. A null text is empty:
    its only piece holds the end id. Python workers keep their encoder, some 250 MB with all
    the words it knows, for later tasks; without ``keep_encoder`` it goes with each task.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        words = (encoder if keep_encoder else WordEncoder)(tokenizer, known_words)
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1).to_pylist()
            for first, last in slices(texts):
                out = []
                for i, ids in enumerate(words.encode([t or "" for t in texts[first:last]]), first):
                    ids += end
                    out += [(i, at // 4, ids[at:at + 4 * window], len(ids) // 4)
                            for at in range(0, len(ids), 4 * window)]
                rows, starts, pieces, totals = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(rows)), pa.array(starts, pa.int64()),
                     pa.array([len(p) // 4 for p in pieces], pa.int64()), pa.array(pieces, pa.binary()),
                     pa.array(totals, pa.int64())], ["doc_id", "start", "length", "ids", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long")


def combinations(grains: int) -> list[tuple[int, ...]]:
    """All ways to fill a window of ``grains`` with one, two or three lengths, longest first."""
    two = [(grains - a, a) for a in range(1, grains // 2 + 1)]
    three = [(grains - a - b, b, a) for a in range(1, grains // 3 + 1) for b in range(a, (grains - a) // 2 + 1)]
    return [(grains,), *two, *three]


def solve_nonnegative(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings a @ x nearest to b, by the active-set method."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gain = a.T @ (b - a @ x)
        gain[used] = -np.inf
        if gain.max() <= 1e-9 * max(1.0, b.max()):
            break
        used[gain.argmax()] = True
        while True:
            free = np.flatnonzero(used)
            best = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            if best.min() > 0:
                x[:] = 0
                x[free] = best
                break
            short = best <= 0
            step = np.min(x[free][short] / np.maximum(x[free][short] - best[short], 1e-300))
            x[free] += step * (best - x[free])
            used[free[x[free] <= 1e-12 * max(1.0, b.max())]] = False
            x[~used] = 0
            if not used.any():
                break
    return x


def plan_windows(histogram: dict[int, int], grains: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how often each is used; together they take every piece once.

    ``histogram`` gives the number of pieces by length in grains, 1 to ``grains``.
    """
    left = np.zeros(grains + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    full = int(left[grains])
    left[grains] = 0
    plan = [((grains,), full)] if full else []
    if left.any():
        ways = combinations(grains)[1:]
        uses = np.zeros((grains + 1, len(ways)))
        for i, way in enumerate(ways):
            np.add.at(uses[:, i], list(way), 1)
        scale = float(left.max())
        counts = np.floor(solve_nonnegative(uses, left / scale) * scale + 1e-6).astype(np.int64)
        for i in np.argsort(-counts, kind="stable"):
            needs = uses[:, i].astype(np.int64)
            count = min(int(counts[i]), int((left[needs > 0] // needs[needs > 0]).min()))
            if count > 0:
                left -= count * needs
                plan.append((ways[i], count))
    while left.any():
        way, needs, room = [], np.zeros_like(left), grains
        while (fits := np.flatnonzero((left - needs)[:room + 1] > 0)).size:
            way.append(int(fits[-1]))
            needs[way[-1]] += 1
            room -= way[-1]
        count = int((left[needs > 0] // needs[needs > 0]).min())
        left -= count * needs
        plan.append((tuple(way), count))
    return plan


def pack_pieces(pieces: DataFrame, by: list[str], window: int = WINDOW, grain: int = GRAIN) -> DataFrame:
    """``pieces`` with sequence_id and offset: the window that holds each piece, and its place there.

    ``pieces`` has a ``length`` of 1 to ``window``; ``by`` names columns that tell its
    rows apart. Other columns are kept. Equal rows are packed one by one, and no
    pieces give no windows. Only lengths and ``by`` go through the planning steps; the
    other columns, token ids among them, move once, to meet their place.
    """
    spark = pieces.sparkSession
    pieces = saved(pieces.withColumn("_grains", F.ceil(F.col("length") / grain).cast("int"))
                   .withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    histogram = {r["_grains"]: r["count"] for r in pieces.groupBy("_grains").count().collect()}
    taken, base, runs = dict.fromkeys(histogram, 0), 0, {g: [] for g in histogram}
    for way, count in plan_windows(histogram, -(-window // grain)):
        for position, length in enumerate(way):
            runs[length].append((taken[length], base, position))
            taken[length] += count
        base += count
    # One row per length in grains: a bounded side.
    lookup = spark.createDataFrame(
        list(runs.items()), "_grains int, _runs array<struct<first: long, base: long, position: int>>")
    run = F.element_at(F.filter("_runs", lambda r: r["first"] <= F.col("_rank")), -1)
    lengths = pieces.select("_piece", "_grains", "length", *by)
    placed = (numbered(lengths, "_grains", by, "_rank", ties=("_piece",)).join(F.broadcast(lookup), "_grains")
              .withColumn("_run", run)
              .withColumn("sequence_id", F.col("_run.base") + F.col("_rank") - F.col("_run.first"))
              .withColumn("_position", F.col("_run.position")))
    before = Window.partitionBy("sequence_id").orderBy("_position").rowsBetween(Window.unboundedPreceding, -1)
    places = placed.select("_piece", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
    return pieces.join(places.hint("shuffle_hash"), "_piece").drop("_piece", "_grains")
