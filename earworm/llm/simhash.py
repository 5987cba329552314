"""Near-duplicate documents by SimHash, with an exact tiled comparison of all fingerprints.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the text's
word shingles. Equal fingerprints are one node. Distinct ones are sorted into tiles by
their number of set bits, as two fingerprints within the radius differ by no more in that
number; other pairs of tiles never meet. Tiles that meet are compared whole with
exclusive-or and bit counts, so no near pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earworm.llm.components import smallest_linked, star_links
from earworm.llm.tables import row_key, saved
from earworm.llm.tiles import meetings

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
TILE_ROWS = 4096
STRIP_ROWS = 128


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed long; 0 for texts without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = list(zip(*(words[i:] for i in range(shingle_words)))) or [tuple(words)]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, *more: str) -> DataFrame:
    """doc_id, the columns ``more``, and fingerprint, a long, of every document."""
    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", *more, fingerprint("text").alias("fingerprint"))


def near_stars(codes: np.ndarray, nodes: np.ndarray, others: np.ndarray, other_nodes: np.ndarray,
               radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all nodes of two tiles whose unsigned 64-bit codes are at most ``radius`` bits apart.

    Each strip of rows is reduced to one link per node before the next is compared, so tiles
    full of near-duplicates take no more memory than others.
    """
    ends, least = [], []
    for at in range(0, len(codes), STRIP_ROWS):
        near = np.bitwise_count(codes[at:at + STRIP_ROWS, None] ^ others[None, :]) <= radius
        r, c = np.nonzero(near)
        a, b = star_links(nodes[r + at], other_nodes[c])
        ends.append(a)
        least.append(b)
    return star_links(np.concatenate(ends), np.concatenate(least))


def linked_fingerprints(distinct: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links a-b between the nodes of fingerprints at most ``radius`` bits apart.

    ``distinct`` is a written table of fingerprint and node. Of each pair of tiles one link
    per linked node comes back, enough to join all that are linked.
    """
    spark = distinct.sparkSession
    rows = distinct.withColumn("ones", F.bit_count("fingerprint"))
    sizes = {r.ones: r["count"] for r in rows.groupBy("ones").count().collect()}  # at most 65 rows
    if not sizes:
        return spark.createDataFrame([], "a long, b long")
    first, tiles = {}, 0
    for ones in sorted(sizes):
        first[ones] = tiles
        tiles += -(-sizes[ones] // tile_rows)
    first[max(first) + 1] = tiles
    # A tile meets itself and the later tiles whose bit counts are within the radius.
    spans = spark.createDataFrame(
        [(ones, first[ones], -(-sizes[ones] // tile_rows),
          max((first[o] + -(-sizes[o] // tile_rows) for o in sizes if ones <= o <= ones + radius)))
         for ones in sizes], "ones int, first int, tiles int, end int")
    tiled = (rows.join(F.broadcast(spans), "ones")
             .withColumn("tile", F.col("first") + F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int"))
             .groupBy("tile", "end")
             .agg(F.collect_list(F.struct("fingerprint", "node")).alias("rows"))
             .select("tile", "end", F.col("rows.fingerprint").alias("codes"), F.col("rows.node").alias("nodes")))
    pairs = meetings(saved(tiled, "tiles"), F.sequence("tile", F.col("end") - 1))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, other in zip(batch.column(0), batch.column(1)):
                codes, others = (np.asarray(x["codes"].values).view(np.uint64) for x in (one, other))
                nodes, other_nodes = (np.asarray(x["nodes"].values) for x in (one, other))
                a, b = near_stars(codes, nodes, others, other_nodes, radius)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint (a long) and component_id, the smallest doc_id of the document's group.

    Documents are linked when their fingerprints differ in at most ``radius`` bits, and
    groups are all that links reach. Texts without words, null ones included, have the
    fingerprint zero. Rows that share a doc_id are linked by it only if their texts are alike.
    Rows without doc_id link like others; a group of nothing else has no component_id.
    """
    marks = saved(fingerprints(docs, shingle_words), "fingerprints")
    return _grouped(marks, "doc_id", radius).select("doc_id", "fingerprint", "component_id")


def _grouped(marks: DataFrame, key: str, radius: int) -> DataFrame:
    """``marks``, a written table with fingerprint, and component_id, the smallest ``key`` of each row's group."""
    distinct = saved(marks.groupBy("fingerprint").agg(F.min(key).alias("least"))
                     .withColumn("node", F.col("fingerprint")), "distinct-fingerprints")
    joined = smallest_linked(linked_fingerprints(distinct.select("fingerprint", "node"), radius))
    groups = distinct.join(joined, "node", "left").select("fingerprint", "least", F.coalesce("component", "node").alias("group"))
    least = groups.groupBy("group").agg(F.min("least").alias("component_id"))
    return marks.join(groups.join(least, "group").select("fingerprint", "component_id"), "fingerprint")


def keep_first_of_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` without near-duplicates: of each group the document with the smallest doc_id stays.

    Rows are told apart by doc_id and text together, so different texts under one doc_id, or
    under none, all stay. A row without doc_id stays only if its whole group has none.
    """
    keyed = docs.withColumn("_row", row_key())
    marks = saved(fingerprints(keyed, shingle_words, "_row"), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = _grouped(marks, "_row", radius).groupBy("component_id").agg(F.min(order).alias("first")).select("first._row")
    return keyed.join(first, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
