"""Removing passages of 100 bytes or more that also occur earlier, with suffix arrays over shared parts only.

Two texts that share 100 bytes share the anchor of those bytes: the 32 bytes in them with
the smallest hash. Texts are cut into pieces of up to 168 bytes, each made of all
100-byte strings with one anchor, so equal strings always meet under their anchor. Pieces
that occur again as a whole are settled by their hash. The different pieces of an anchor go
into an enhanced suffix array, whose common-prefix intervals are walked with a stack: an
interval of 100 bytes or more whose occurrences follow different bytes is a maximal
repeat, and all its occurrences but the first are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earworm.llm.tables import saved
from earworm.llm.tokens import slices

LEAST_BYTES = 100
ANCHOR_BYTES = 32
PLACE_BITS = 24
# Texts longer than this are cut in parts that overlap by one string less a byte.
PART_BYTES = 8_000_000
# An anchor with more different pieces than this is dealt out by its single strings.
MOST_PIECES = 20_000
ARRAY_BYTES = 4_000_000


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each place on, joined from those of halves."""
    hashes, width = data.astype(np.uint64) + np.uint64(1), 1
    whole, done = None, 0
    while True:
        if length & width:  # this power of two is part of the length
            part = hashes[done:]
            whole = part if whole is None else mixed(whole[:len(part)]) + part
            done += width
        if done == length:
            return mixed(whole)
        hashes = mixed(hashes[:-width]) + hashes[width:]
        width *= 2


def least_of_next(values: np.ndarray, count: int) -> np.ndarray:
    """The smallest of each value and the ``count - 1`` after it."""
    width = 1
    while 2 * width <= count:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - (count - width)], values[count - width:]) if count > width else values


def cut_pieces(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the pieces of joined texts begin, how many 100-byte strings each has, and their anchors' hashes."""
    if len(data) < LEAST_BYTES:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = string_hashes(data, ANCHOR_BYTES)
    places = np.arange(len(hashes), dtype=np.uint64)
    mask = np.uint64((1 << PLACE_BITS) - 1)
    anchors = (least_of_next(hashes & ~mask | places, LEAST_BYTES - ANCHOR_BYTES + 1) & mask).astype(np.int64)
    # Strings that reach over the end of a text belong to none.
    edges = np.zeros(len(data) + 1, np.int32)
    np.add.at(edges, np.maximum(ends - LEAST_BYTES + 1, np.concatenate([[0], ends[:-1]])), 1)
    np.add.at(edges, ends, -1)
    anchors[np.cumsum(edges)[:len(anchors)] > 0] = -1
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    strings = np.diff(first, append=len(anchors))
    inside = anchors[first] >= 0
    first, strings = first[inside], strings[inside]
    return first, strings, hashes[anchors[first]].view(np.int64)


def _parts(doc_ids: list, texts: list) -> Iterator[list[tuple[int, int, bytes]]]:
    """Groups of (doc_id, offset, bytes) of some megabytes, in ascending order of both numbers."""
    for first, last in slices(texts):
        group = []
        for doc_id, text in sorted(zip(doc_ids[first:last], texts[first:last]), key=lambda x: x[0]):
            data = (text or "").encode()
            if len(data) <= PART_BYTES:
                group.append((doc_id, 0, data))
                continue
            for at in range(0, len(data) - LEAST_BYTES + 1, PART_BYTES):
                yield [(doc_id, at, data[at:at + PART_BYTES + LEAST_BYTES - 1])]
        while group:
            size = n = 0
            while n < len(group) and (not n or size + len(group[n][2]) <= PART_BYTES):
                size, n = size + len(group[n][2]), n + 1
            yield group[:n]
            group = group[n:]


def _find_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """anchor, piece, doc_id, start, strings, and seen: whether an earlier copy lies in the same part of the input.

    Copies that are settled here get an anchor of their own, so that no frequent passage gathers them.
    """
    for batch in batches:
        for group in _parts(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            data = b"".join(d for _, _, d in group)
            ends = np.cumsum([len(d) for _, _, d in group])
            first, strings, anchors = cut_pieces(np.frombuffer(data, np.uint8), ends)
            pieces = np.array([xxhash.xxh3_64_intdigest(data[at:at + n + LEAST_BYTES - 1])
                               for at, n in zip(first.tolist(), strings.tolist())], np.uint64).view(np.int64)
            doc = np.searchsorted(ends, first, side="right")
            doc_ids = np.array([d for d, _, _ in group], np.int64)[doc]
            starts = first - np.concatenate([[0], ends[:-1]])[doc] + np.array([o for _, o, _ in group], np.int64)[doc]
            _, original, copy_of = np.unique(pieces, return_index=True, return_inverse=True)
            original = original[copy_of]
            seen = (doc_ids[original] != doc_ids) | (starts[original] != starts)
            own = mixed((pieces ^ doc_ids * 0x9E3779B1 ^ starts).view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (np.where(seen, own, anchors), pieces, doc_ids, starts, strings, seen)],
                ["anchor", "piece", "doc_id", "start", "strings", "seen"])


def common_intervals(order: np.ndarray, shared: np.ndarray, before: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """How many bytes from each suffix on are a maximal repeat with an earlier occurrence.

    ``order`` lists the suffixes in suffix-array order, ``shared`` the bytes that each has in
    common with the one ahead of it in that order (0 for less than LEAST_BYTES), ``before`` the byte ahead of
    each suffix (below 0 if there is none), and ``rank`` its place in the corpus.
    """
    removed = np.zeros(len(order), np.int64)
    depths, lows, highs, firsts = [], [], [], []
    stack: list[list] = []  # depth, first place in order, byte ahead (None if they differ), first occurrence
    places, lefts, ranks = shared.tolist(), before[order].tolist(), rank[order].tolist()
    places.append(0)
    for i in range(1, len(places)):
        depth = places[i]
        if not depth and not stack:
            continue
        low, left, first = i - 1, lefts[i - 1], ranks[i - 1]
        left = None if left < 0 else left
        while stack and stack[-1][0] > depth:
            length, low, seen, least = stack.pop()
            # The suffix just left belongs to every interval that ends with it.
            seen, least = (seen if seen == left else None), min(least, first)
            if seen is None:
                depths.append(length)
                lows.append(low)
                highs.append(i)
                firsts.append(least)
            left, first = seen, least
        if depth:
            if stack and stack[-1][0] == depth:
                stack[-1][2] = stack[-1][2] if stack[-1][2] == left else None
                stack[-1][3] = min(stack[-1][3], first)
            else:
                stack.append([depth, low, left, first])
    if depths:
        sizes = np.array(highs) - np.array(lows)
        members = np.repeat(np.array(lows) - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        later = rank[order[members]] != np.repeat(firsts, sizes)
        np.maximum.at(removed, order[members[later]], np.repeat(depths, sizes)[later])
    return removed


def repeats_in_pieces(pieces: list[bytes], doc_ids: np.ndarray,
                      starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """doc_id, start and length of all occurrences but the first of the pieces' maximal repeats."""
    data = np.frombuffer(b"".join(pieces) + bytes(LEAST_BYTES), np.uint8)
    lengths = np.array([len(p) for p in pieces])
    strings = lengths - LEAST_BYTES + 1
    of = np.repeat(np.arange(len(pieces)), strings)
    inside = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
    at = (np.cumsum(lengths) - lengths)[of] + inside
    hashes = string_hashes(data, LEAST_BYTES)[at]
    # A string that occurs once is in no interval of its length.
    _, copy_of, count = np.unique(hashes, return_inverse=True, return_counts=True)
    wanted = np.flatnonzero(count[copy_of] > 1)
    if not len(wanted):
        return doc_ids[:0], starts[:0], starts[:0]
    of, inside, at, hashes = of[wanted], inside[wanted], at[wanted], hashes[wanted]
    # Suffix order: equal first strings lie together, and what follows them is in byte order.
    rest = lengths[of] - inside - LEAST_BYTES
    width = -(-(int(rest.max()) + 1) // 8) * 8
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    tails = np.lib.stride_tricks.sliding_window_view(padded, width)[at + LEAST_BYTES]
    tails = np.where(np.arange(width) < rest[:, None], tails, 0).astype(np.uint8)
    order = np.lexsort([*tails.view(">u8").T[::-1], hashes])
    near = tails[order]
    differs = np.concatenate([near[1:] != near[:-1], np.ones((len(near) - 1, 1), bool)], axis=1)
    shared = np.minimum(differs.argmax(axis=1), np.minimum(rest[order][1:], rest[order][:-1])) + LEAST_BYTES
    shared[hashes[order][1:] != hashes[order][:-1]] = 0
    before = np.where(inside > 0, data[at - 1].astype(np.int64), -1)
    documents, offsets = doc_ids[of], starts[of] + inside
    corpus_order = np.lexsort([offsets, documents])
    moved = (np.diff(documents[corpus_order]) != 0) | (np.diff(offsets[corpus_order]) != 0)
    rank = np.empty(len(at), np.int64)
    rank[corpus_order] = np.concatenate([[0], np.cumsum(moved)])
    removed = common_intervals(order, np.concatenate([[0], shared]), before, rank)
    found = np.flatnonzero(removed)
    return documents[found], offsets[found], removed[found]


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of wanted pieces; for anchors that are dealt out, the hash of each string instead."""
    for batch in batches:
        out = []
        for doc_id, text, pieces in zip(*(c.to_pylist() for c in batch.columns)):
            data = text.encode()
            for p in pieces:
                start, strings = p["start"], p["strings"]
                if p["dealt"]:
                    out += [(p["anchor"], xxhash.xxh3_64_intdigest(data[at:at + LEAST_BYTES]) >> 1, doc_id, at, None)
                            for at in range(start, start + strings)]
                else:
                    out.append((p["anchor"], None, doc_id, start, data[start:start + strings + LEAST_BYTES - 1]))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), PIECE_TYPES)],
                                         ["anchor", "string", "doc_id", "start", "data"])


PIECE_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffix arrays over whole anchors; of the strings of dealt anchors, all but the first.

    The rows of an anchor, or of a single string, lie next to each other in corpus order.
    """
    def spans(doc_ids, starts, lengths) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (doc_ids, starts, lengths)],
                                          ["doc_id", "start", "length"])

    pieces: list[bytes] = []
    places: list[tuple[int, int]] = []
    size, anchor, string = 0, None, None
    for batch in batches:
        again = []
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[4] is None:
                if row[:2] == string and row[2:4] != first:
                    again.append(row[2:4])
                elif row[:2] != string:
                    string, first = row[:2], row[2:4]
                continue
            if row[0] != anchor and size >= ARRAY_BYTES:
                yield spans(*repeats_in_pieces(pieces, *np.array(places).T))
                pieces, places, size = [], [], 0
            anchor = row[0]
            pieces.append(row[4])
            places.append(row[2:4])
            size += len(row[4])
        if again:
            yield spans(*zip(*again), [LEAST_BYTES] * len(again))
    if pieces:
        yield spans(*repeats_in_pieces(pieces, *np.array(places).T))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
            data, kept, end, runs = (text or "").encode(), [], 0, 0
            for start, length in sorted((s["start"], s["length"]) for s in spans or ()):
                if start > end or not runs:
                    kept.append(data[end:start])
                    runs += 1
                end = max(end, start + length)
            kept = b"".join([*kept, data[end:]])
            out.append((doc_id, len(data), len(data) - len(kept), runs, kept))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), RESULT_TYPES)],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


RESULT_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]


def numbered_texts(docs: DataFrame) -> DataFrame:
    """doc_id, text, and ``number``, which tells different texts apart and puts them in order.

    The number is the doc_id. Rows without one, and all texts but one of those that share a
    doc_id, get numbers after all others. Only hashes are compared to find these rows.
    """
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    rows = docs.select("doc_id", "text", text.alias("hash"))
    versions = rows.groupBy("doc_id", "hash").agg(F.count(F.lit(1)).alias("rows"))
    several = versions.groupBy("doc_id").agg(F.min("hash").alias("hash"), F.count(F.lit(1)).alias("texts")).where(
        (F.col("texts") > 1) & F.col("doc_id").isNotNull())
    others = versions.where(F.col("doc_id").isNull()).select("doc_id", "hash").unionByName(
        versions.join(several.select("doc_id", F.col("hash").alias("first")), "doc_id").where(F.col("hash") != F.col("first")).select("doc_id", "hash"))
    last = docs.agg(F.coalesce(F.max("doc_id"), F.lit(0))).first()[0]
    others = saved(others.repartitionByRange("doc_id", "hash").sortWithinPartitions("doc_id", "hash").select(
        F.col("doc_id").alias("other_id"), F.col("hash").alias("other_hash"),
        (F.monotonically_increasing_id() + last + 1).alias("other")), "texts-without-own-id")
    return (rows.join(others, F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.col("hash") == F.col("other_hash")), "left")
            .select("doc_id", "text", F.coalesce("other", "doc_id").alias("number")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the bytes that are left) of every document.

    A byte goes if 100 bytes around it also start earlier: in a document with a smaller
    doc_id, or earlier in the same one. Null texts are empty, and texts under 100 bytes stay
    whole. Equal rows with one doc_id are one document, and each row keeps the same bytes.
    Rows without doc_id, and further texts under a doc_id, come after all others.
    """
    named = numbered_texts(docs)
    texts = named.select(F.col("number").alias("doc_id"), "text")
    pieces = texts.where(F.octet_length("text") >= LEAST_BYTES).mapInArrow(
        _find_pieces, "anchor long, piece long, doc_id long, start long, strings long, seen boolean")
    anchor = Window.partitionBy("anchor")
    ahead = F.lag(F.struct("piece", "doc_id", "start")).over(anchor.orderBy("piece", "doc_id", "start"))
    met = saved(pieces.withColumn("ahead", ahead)
                .withColumn("copy", F.col("seen") | F.coalesce(
                    (F.col("ahead.piece") == F.col("piece"))
                    & ((F.col("ahead.doc_id") != F.col("doc_id")) | (F.col("ahead.start") != F.col("start"))), F.lit(False)))
                .withColumn("different", F.count_if(~F.col("copy")).over(anchor))
                .where(F.col("copy") | (F.col("different") > 1))
                .select("anchor", "doc_id", "start", "strings", "copy", "different"), "pieces")

    wanted = (met.where(~F.col("copy"))
              .withColumn("dealt", F.col("different") > MOST_PIECES)
              .groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "strings", "dealt")).alias("pieces")))
    cut = texts.join(wanted, "doc_id").mapInArrow(
        _cut_out, "anchor long, string long, doc_id long, start long, data binary")
    maximal = (cut.repartition("anchor", "string").sortWithinPartitions("anchor", "string", "doc_id", "start")
               .mapInArrow(_search, "doc_id long, start long, length long"))
    copies = met.where("copy").select("doc_id", "start", (F.col("strings") + LEAST_BYTES - 1).alias("length"))
    spans = (copies.unionByName(maximal).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "length")).alias("spans")))
    return named.join(spans.withColumnRenamed("doc_id", "number"), "number", "left").select("doc_id", "text", "spans").mapInArrow(
        _without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
