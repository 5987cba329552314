"""Words that belong together: phrases of two to five words that are far more frequent than chance.

Every position of a text points at the words that follow it. These suffixes are dealt to
tasks by their leading words, so that all places of a phrase meet, and sorted there by a
three-way quicksort that looks at one word at a time: it splits the pointers into smaller,
equal and greater, and goes one word deeper into the equal ones. The size of an equal part
is the count of a phrase. Parts with fewer suffixes than a phrase needs are left unsorted.

Three things keep the work small and even:

* Texts become numbers once, slice by slice, and are written. Words too rare for any phrase
  cut the suffixes. So do pairs of words: they are routed and counted first, as short hashes,
  and the parts of rare pairs are abandoned before any longer suffix travels. What is frequent
  is kept in bit tables of fixed size, where chance neighbours may let a rare word or pair
  pass, which costs time but changes no count.
* Equal suffixes of a slice travel as one with a weight.
* Leading words are two, or more where so many suffixes begin with the same two words that
  one task could not hold them. Hashed totals of fixed size tell which. The counts of such
  short beginnings are added up over the tasks afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earworm.llm.tables import saved
from earworm.llm.tokens import slices

LEAST_COUNT = 100
LONGEST = 5
TOP = 2000
SLICE_CHARS = 6_000_000
# Suffixes that one task sorts at a time; they take about 100 bytes each.
GROUP_ROWS = 1_500_000
TOTALS = 1 << 16
BIT_BLOCKS, BIT_BLOCK = 512, 32_768

# One table turns capitals small and marks the ends of pieces with a byte that UTF-8 never uses.
END = b"\xff"
LETTERS = bytes(ord(END) if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
MIX = np.uint64(0x9E3779B97F4A7C15)


def numbered_words(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` as numbers, one row for every few million characters.

    ``words`` has lang, word, key and count of each distinct word of the row; ``at`` holds the
    place in ``words`` of every word in turn as 32-bit integers, -1 after each piece; ``totals``
    counts the suffixes by the hash of their first two, three and four words.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = (c.to_pylist() for c in batch.columns)
            for first, last in slices(texts, SLICE_CHARS):
                by_lang: dict[str, list[bytes]] = {}
                for lang, text in zip(langs[first:last], texts[first:last]):
                    if text:
                        by_lang.setdefault("und" if lang is None else lang, []).append(text.encode())
                words, places = [], []
                for lang, found in by_lang.items():
                    line = END.join([*found, b""]).translate(LETTERS).replace(END, b" " + END + b" ")
                    tokens = pa.array(line.split(), pa.binary()).dictionary_encode()
                    distinct, at = tokens.dictionary.to_pylist(), tokens.indices.to_numpy()
                    counts = np.bincount(at, minlength=len(distinct))
                    end = distinct.index(END)
                    places.append(np.where(at == end, -1, at - (at > end) + len(words)))
                    prefix = lang.encode() + b"\0"
                    words += [{"lang": lang, "word": w, "key": xxhash.xxh64_intdigest(prefix + w) - (1 << 63), "count": n}
                              for w, n in zip(distinct, counts.tolist()) if w != END]
                if words:
                    at = np.concatenate(places).astype(np.int32)
                    keys = np.array([w["key"] for w in words] + [0])
                    totals = [np.bincount((lead % TOTALS).astype(np.int64), minlength=TOTALS) for lead in leads(suffixes(keys[at]))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([words], pa.list_(ARROW_WORD)), pa.array([at.tobytes()]),
                         pa.array([np.array(totals, np.int64).tobytes()])], ["words", "at", "totals"])

    return docs.select("lang", "text").mapInArrow(
        number, "words array<struct<lang: string, word: binary, key: long, count: long>>, at binary, totals binary")


ARROW_WORD = pa.struct([("lang", pa.string()), ("word", pa.binary()), ("key", pa.int64()), ("count", pa.int64())])


def suffixes(keys: np.ndarray, joined: np.ndarray | None = None) -> np.ndarray:
    """Per position with at least two words up to the next 0 those words, up to LONGEST, then zeros; one row per depth.

    ``joined`` tells for each position whether its word and the next may stand in one suffix.
    """
    padded = np.r_[keys, np.zeros(LONGEST, np.int64)]
    after = padded[1:].copy()
    if joined is not None:
        after[:len(keys)][~joined] = 0
    rows = [keys]
    for depth in range(1, LONGEST):
        rows.append(np.where((rows[-1] == 0) | (after[depth - 1:depth - 1 + len(keys)] == 0), 0, padded[depth:depth + len(keys)]))
    return np.array(rows)[:, rows[1] != 0]


def pair_hashes(keys: np.ndarray) -> np.ndarray:
    """The hash of each word and the next."""
    return next(leads(np.array([keys, np.r_[keys[1:], 0]])))


def leads(rows: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of the first two, three, ... words of each suffix, but not of all of them."""
    mixed = rows[0].astype(np.uint64)
    for depth in range(1, LONGEST - 1):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX + rows[depth].astype(np.uint64)
        yield (mixed ^ (mixed >> np.uint64(32))) * MIX >> np.uint64(20)


def bit_table(counts: DataFrame) -> np.ndarray:
    """A bit for each ``key`` of ``counts`` at its hashed place."""
    place = F.pmod("key", F.lit(BIT_BLOCKS * BIT_BLOCK))
    rows = counts.groupBy(F.floor(place / BIT_BLOCK).alias("block")).agg(
        F.bitmap_construct_agg(place % BIT_BLOCK).alias("bits")).collect()
    bits = np.zeros((BIT_BLOCKS, BIT_BLOCK // 8), np.uint8)
    for row in rows:
        bits[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return np.unpackbits(bits.reshape(-1), bitorder="little").astype(bool)


def summed_totals(numbered: DataFrame) -> np.ndarray:
    """The totals of all rows, added up by a few tasks first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((LONGEST - 2, TOTALS), np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.frombuffer(row.as_buffer(), np.int64).reshape(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["totals"])

    parts = numbered.select("totals").mapInArrow(add, "totals binary").repartition(8).mapInArrow(add, "totals binary").collect()
    return sum(np.frombuffer(p["totals"], np.int64).reshape(LONGEST - 2, TOTALS) for p in parts)


def pack(rows: np.ndarray) -> bytes:
    """Rows of numbers below 2**32; all their high bytes come first and are mostly zeros, which take no room."""
    return zstandard.compress(rows.astype("<u4").reshape(-1, 1).view(np.uint8)[:, ::-1].T.tobytes(), 1)


def unpack(packed: bytes, rows: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes[::-1].T).view("<u4").reshape(rows, -1).astype(np.int64)


def frequent_words_at(keys: pa.Array, at: pa.Scalar, frequent: np.ndarray) -> np.ndarray:
    """The key of the word at each place of a row, 0 for rare words and ends of pieces."""
    known = np.r_[keys.to_numpy(), 0]
    known[:-1][~frequent[known[:-1] % len(frequent)]] = 0
    return known[np.frombuffer(at.as_buffer(), np.int32)]


def frequent_pairs(numbered: DataFrame, frequent: np.ndarray, totals: np.ndarray, least: int) -> DataFrame:
    """``key``, the last 32 bits of a hash, and ``count`` of all pairs of frequent words that occur ``least`` times.

    Pairs with like hashes are counted as one, so a rare pair may be among them, but no frequent one is missing.
    """
    groups = int(totals[0].sum() // GROUP_ROWS) + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, at in zip(*batch.columns):
                keys = frequent_words_at(words.values, at, frequent)
                hashes = pair_hashes(keys)[(keys != 0) & (np.r_[keys[1:], 0] != 0)].astype(np.int64)
                pairs, weights = np.unique((hashes >> 24) % groups << 32 | hashes & 0xFFFFFFFF, return_counts=True)
                group = pairs >> 32
                cuts = np.r_[0, np.flatnonzero(np.diff(group)) + 1, len(pairs)] if len(pairs) else [0]
                spans = [slice(*span) for span in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(group[span.start]) for span in spans], pa.int64()),
                     pa.array([pack(np.array([pairs[span] & 0xFFFFFFFF, weights[span]])) for span in spans], pa.binary())],
                    ["group", "pairs"])

    def count(group: pa.Table) -> pa.Table:
        pairs, weights = np.concatenate([unpack(p, 2) for p in group["pairs"].to_pylist()], axis=1)
        order = np.argsort(pairs)
        first = np.flatnonzero(np.diff(pairs[order], prepend=-1))
        counts = np.add.reduceat(weights[order], first)
        return pa.table({"key": pairs[order][first][counts >= least], "count": counts[counts >= least]})

    return (numbered.select("words.key", "at").mapInArrow(deal, "group long, pairs binary")
            .groupBy("group").applyInArrow(count, "key long, count long"))


def dealt_suffixes(numbered: DataFrame, frequent: np.ndarray, pairs: np.ndarray, rows: int, totals: np.ndarray,
                   least: int) -> DataFrame:
    """Suffixes of frequent words and pairs with weights, about ``rows``, packed by the group whose task sorts them.

    ``lead`` is the number of leading words that all their suffixes in the table share a group by.
    """
    groups = rows // GROUP_ROWS + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, at in zip(*batch.columns):
                keys = frequent_words_at(words.values, at, frequent)
                rows = suffixes(keys, pairs[pair_hashes(keys) % np.uint64(len(pairs))])
                if not rows.size:
                    continue
                # Equal suffixes lie together after sorting by a hash; they are told apart by their words.
                hashes = [*leads(rows)]
                whole = hashes[-1] * MIX ^ rows[-1].astype(np.uint64)
                order = np.argsort(whole)
                rows = rows[:, order]
                first = np.flatnonzero(np.r_[True, (rows[:, 1:] != rows[:, :-1]).any(axis=0)])
                weights, rows, order = np.diff(np.r_[first, len(order)]), rows[:, first], order[first]
                group, lead = whole[order] % np.uint64(groups), np.full(len(first), LONGEST)
                for depth in range(LONGEST - 3, -1, -1):
                    hashed = hashes[depth][order]
                    total = totals[depth][hashed % np.uint64(TOTALS)]
                    fits = total <= GROUP_ROWS
                    group = np.where(fits, hashed // np.uint64(TOTALS) % np.uint64(groups), group)
                    lead = np.where(fits, depth + 2, lead)
                    if depth == 0:
                        lead[total < least] = 0
                group = group.astype(np.int64) * (LONGEST + 1) + lead
                order = np.lexsort((rows[1], rows[0], group))
                order = order[lead[order] > 0]
                cuts = np.flatnonzero(np.diff(group[order])) + 1
                parts = [p for p in np.split(order, cuts) if p.size]
                packed = [pack_suffixes(rows[:, p], weights[p]) for p in parts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(group[p[0]]) for p in parts], pa.int64()), pa.array([int(lead[p[0]]) for p in parts], pa.int32()),
                     *(pa.array(column, pa.binary()) for column in ([p[0] for p in packed], [p[1] for p in packed]))],
                    ["group", "lead", "keys", "suffixes"])

    return numbered.select("words.key", "at").mapInArrow(deal, "group long, lead int, keys binary, suffixes binary")


def pack_suffixes(rows: np.ndarray, weights: np.ndarray) -> tuple[bytes, bytes]:
    """The distinct words, and the suffixes as places in that list with their weights, which takes half the room."""
    keys, places = np.unique(rows, return_inverse=True)
    return keys.tobytes(), pack(np.vstack([places.reshape(rows.shape), weights]))


def unpack_suffixes(keys: bytes, suffixes: bytes) -> np.ndarray:
    """One row per depth, and the weights as the last."""
    packed = unpack(suffixes, LONGEST + 1)
    return np.vstack([np.frombuffer(keys, np.int64)[packed[:-1]], packed[-1:]])


def sort_suffixes(rows: np.ndarray, weights: np.ndarray, least: int, lead: int = 2) -> Iterator[tuple[list[int], int]]:
    """Phrases of two or more words that begin at least ``least`` suffixes, with their counts.

    Phrases shorter than ``lead`` may have more suffixes elsewhere: they are all returned.
    """
    parts = [(np.arange(rows.shape[1]), 0)]
    while parts:
        at, depth = parts.pop()
        if max(depth + 1, 2) >= lead and weights[at].sum() < least:
            continue
        words = rows[depth][at]
        pivot = np.sort(words[[0, len(words) // 2, -1]])[1]
        equal = at[words == pivot]
        parts += [(part, depth) for part in (at[words < pivot], at[words > pivot]) if part.size]
        if pivot:
            count = int(weights[equal].sum())
            if depth and (count >= least or depth + 1 < lead):
                yield rows[:depth + 1, equal[0]].tolist(), count
            if depth + 1 < len(rows):
                parts.append((equal, depth + 1))


def phrase_counts(dealt: DataFrame, least: int) -> DataFrame:
    """``keys`` of the words and ``count`` of every phrase that occurs ``least`` times."""
    def count(group: pa.Table) -> pa.Table:
        parts = zip(group["keys"].to_pylist(), group["suffixes"].to_pylist())
        table = np.concatenate([unpack_suffixes(*part) for part in parts], axis=1)
        found = [*sort_suffixes(table[:-1], table[-1], least, group["lead"][0].as_py())]
        return pa.table([pa.array([f[0] for f in found], pa.list_(pa.int64())), pa.array([f[1] for f in found], pa.int64())],
                        names=["keys", "count"])

    return (dealt.groupBy("group").applyInArrow(count, "keys array<long>, count long")
            .groupBy("keys").agg(F.sum("count").alias("count")).where(F.col("count") >= least))


def find_phrases(docs: DataFrame, top: int = TOP, least: int = LEAST_COUNT, share: float = 1.0) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together most above chance.

    Words are what stands between spaces and tabs, capitals A to Z made small; phrases don't cross
    ``.,;:!?`` or line ends. A phrase needs ``least`` occurrences (a, overlaps counted). It is cut in
    two where that explains it best: l and r count the two parts, n all words of the language, and
    the score is 1000 a n / (l r), rounded down, the least of all cuts. Phrases inside a longer one
    that occurs at least ``share`` times as often are left out. Ties go to the more frequent phrase,
    then to the first by UTF-8 bytes. A null ``lang`` counts as ``und``; null and empty texts have no
    words. Returns lang, rank, phrase, a, l, r, n and score.
    """
    numbered = saved(numbered_words(docs), "numbered-words")
    words = saved(numbered.select(F.explode("words").alias("w")).groupBy("w.key", "w.lang", "w.word")
                  .agg(F.sum("w.count").alias("count")), "words")
    sizes = words.groupBy("lang").agg(F.sum("count").alias("n"))
    words = words.where(F.col("count") >= least)
    frequent, totals = bit_table(words), summed_totals(numbered)
    pairs = saved(frequent_pairs(numbered, frequent, totals, least), "pairs")
    rows = pairs.agg(F.sum("count")).first()[0] or 0
    dealt = dealt_suffixes(numbered, frequent, bit_table(pairs), rows, totals, least)
    phrases = saved(phrase_counts(dealt, least), "phrases")

    counts = phrases.unionByName(words.select(F.array("key").alias("keys"), "count"))
    size = F.size("keys")
    # A phrase one word longer is at least as frequent as any longer still.
    longer = (phrases.where(size > 2).select(F.explode(F.array(F.slice("keys", F.lit(1), size - 1), F.slice("keys", F.lit(2), size - 1)))
                                             .alias("keys"), "count")
              .groupBy("keys").agg(F.max("count").alias("longer")))
    open_ends = (phrases.join(longer, "keys", "left").where(F.coalesce("longer", F.lit(0)) < F.lit(share) * F.col("count"))
                 .select("keys", F.col("count").alias("a")))
    cuts = open_ends.select("keys", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "*", F.slice("keys", F.lit(1), F.col("k")).alias("left"), F.slice("keys", F.col("k") + 1, size - F.col("k")).alias("right"))
    cuts = (cuts.join(counts.select(F.col("keys").alias("left"), F.col("count").alias("l")), "left")
            .join(counts.select(F.col("keys").alias("right"), F.col("count").alias("r")), "right"))
    spelled = (open_ends.select("keys", F.posexplode("keys").alias("at", "key")).join(words.select("key", "lang", "word"), "key")
               .groupBy("keys").agg(F.first("lang").alias("lang"), F.array_join(F.transform(
                   F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"].cast("string")), " ").alias("phrase")))
    # Products of counts may pass 64 bits; decimals of 38 digits hold them exactly.
    wide = {c: F.col(c).cast("decimal(18,0)") for c in "alrn"}
    score = F.call_function("div", wide["a"] * (wide["n"] * 1000).cast("decimal(19,0)"), wide["l"] * wide["r"])
    scored = (cuts.join(spelled.select("keys", "lang", "phrase"), "keys").join(sizes, "lang").withColumn("score", score)
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
