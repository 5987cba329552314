"""Shards of near-equal bytes that keep alike documents together: a k-d tree over metadata.

The root holds all documents. A node that owes several shards is cut in two at
the weighted median along its widest dimension (source, language or text
length) until every leaf is one shard of the target bytes. Equal texts move as
one point, so copies share a shard; only texts whose copies outweigh a whole
shard are dealt copy by copy. Where large groups leave leaves uneven, small
texts move from the fuller ones to the emptier ones.

The points stay in a written table, each with its node. Per level the program sees one
row per open node and, for all of them together, a histogram of at most BINS rows or two a node.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earworm.llm.tables import numbered, saved

ROW_BYTES = 16
BINS = 32_768
CUT_SHARE = 0.001
# Texts that may leave their leaf to even out sizes, as a share of a shard: larger ones first.
LIGHT_SHARES = (0.2, 0.02)
DIMENSIONS = ("by_source", "by_lang", "by_length")
# A point's place along a dimension: 30 bits of the coordinate, then 32 bits of
# the point's own hash, which order the points that share a coordinate.
PLACES = 2**30 - 1
TIES = 2**32


def _place(coordinate: Column) -> Column:
    return (coordinate * PLACES).cast("long") * TIES + F.pmod("unit", F.lit(TIES))


def _category(name: str) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(PLACES)) / PLACES


def _along(dimension: str) -> Column:
    """A point's place along the dimension that the column ``dimension`` names."""
    return F.coalesce(*[F.when(F.col(dimension) == d, F.col(d)) for d in DIMENSIONS])


def _cut_level(points: DataFrame, least: float) -> DataFrame | None:
    """``points`` after one cut of every node that owes several shards; None when there is no such node.

    ``node`` is the first shard of a point's node, and ``shards`` the number that the node owes.
    """
    spark = points.sparkSession
    extents = points.where(F.col("shards") > 1).groupBy("node", "shards").agg(
        F.sum("bytes").alias("bytes"), *[f(d).alias(f"{d}_{f.__name__}") for d in DIMENSIONS for f in (F.min, F.max)]).collect()
    if not extents:
        return None
    search, cuts, bins = {}, [], max(2, BINS // len(extents))
    for row in extents:
        widest = max(DIMENSIONS, key=lambda d: row[f"{d}_max"] // TIES - row[f"{d}_min"] // TIES)
        search[row.node] = {"dimension": widest, "half": row.shards // 2, "aim": row.bytes * (row.shards // 2) / row.shards,
                            "low": row[f"{widest}_min"], "high": row[f"{widest}_max"] + 1, "before": 0}
    while search:
        ranges = spark.createDataFrame([(n, s["dimension"], s["low"], s["high"], math.ceil((s["high"] - s["low"]) / bins))
                                        for n, s in search.items()], "node int, dimension string, low long, high long, width long")
        # One row per open node, of which there are fewer than shards.
        inside = points.join(F.broadcast(ranges), "node").withColumn("place", _along("dimension"))
        histogram: dict[int, list] = {}
        for row in (inside.where((F.col("place") >= F.col("low")) & (F.col("place") < F.col("high")))
                    .groupBy("node", F.expr("(place - low) div width").alias("bin"))
                    .agg(F.sum("bytes").alias("bytes"), F.min("place").alias("low"), F.max("place").alias("high"))).collect():
            histogram.setdefault(row.node, []).append(row)
        for n, rows in histogram.items():
            s, total = search[n], search[n]["before"]
            for row in sorted(rows, key=lambda r: r.low):
                if total + row.bytes >= s["aim"]:
                    break
                total += row.bytes
            if row.low == row.high or row.bytes <= least:
                nearer_end = total + row.bytes - s["aim"] < s["aim"] - total
                cuts.append((n, s["dimension"], row.high + 1 if nearer_end else row.low, s["half"]))
                del search[n]
            else:
                s.update(low=row.low, high=row.high + 1, before=total)
    table = spark.createDataFrame(cuts, "node int, dimension string, cut long, half int")
    right = _along("dimension") >= F.col("cut")
    return saved(points.join(F.broadcast(table), "node", "left").select(
        "unit", "bytes", *DIMENSIONS, (F.col("node") + F.when(right, F.col("half")).otherwise(0)).alias("node"),
        F.when(right, F.col("shards") - F.col("half")).otherwise(F.coalesce("half", "shards")).alias("shards")), "points")


def _evened_out(points: DataFrame, shards: int, light: float) -> DataFrame:
    """unit, bytes and node of all ``points``, after those of up to ``light`` shards have moved from fuller leaves to emptier ones."""
    held = dict.fromkeys(range(shards), 0) | {r["node"]: r["bytes"] for r in points.groupBy("node").agg(F.sum("bytes").alias("bytes")).collect()}
    share = sum(held.values()) / shards
    over = {n: b - share for n, b in held.items() if b > share}
    short = {n: share - b for n, b in held.items() if b < share}
    if not over:
        return points
    ahead = [sum([*over.values()][:i]) for i in range(len(over))]
    ends = [sum([*short.values()][:i + 1]) for i in range(len(short))]
    spare = points.sparkSession.createDataFrame([(n, o, float(a)) for (n, o), a in zip(over.items(), ahead)], "node int, over double, ahead double")
    leaf = Window.partitionBy("node").orderBy("bytes", "unit").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # What leaves the fuller shards fills the emptier ones one after another.
    place = F.col("ahead") + F.col("upto") - F.col("bytes") / 2
    filled = F.size(F.filter(F.lit(ends), lambda end: end <= place))
    moved = (points.where(F.col("bytes") <= light * share).join(F.broadcast(spare), "node")
             .withColumn("upto", F.sum("bytes").over(leaf)).where(F.col("upto") <= F.col("over"))
             .select("unit", F.get(F.lit([*short]), F.least(filled, F.lit(len(short) - 1))).alias("to")))
    return points.join(moved, "unit", "left").select("unit", "bytes", F.coalesce("to", "node").alias("node"))


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, and slot, its number within the shard.

    Give the number of ``shards`` or the ``target_bytes`` of each. A document counts
    its UTF-8 bytes plus 16; a null text counts as an empty one. Null sources and
    languages form values of their own, repeated rows each take a slot, and an
    empty table gives no rows. With few points some shards can stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"), "source", "lang"), "sizes")
    total, largest = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(1))).first()
    shards = shards or max(1, math.ceil(total / target_bytes))
    # Fewer texts than shards outweigh a shard, so this side is small at any scale.
    heavy = (rows.groupBy("text_key").agg(F.sum("size").alias("bytes"))
             .where(F.col("bytes") > total / shards).select("text_key", F.lit(True).alias("heavy")))
    rows = saved(rows.join(F.broadcast(heavy), "text_key", "left").withColumn(
        "unit", F.when(F.col("heavy"), F.xxhash64("text_key", "doc_id")).otherwise(F.col("text_key")))
        .drop("text_key", "heavy"), "units")
    places = (rows.groupBy("unit")
              .agg(F.sum("size").alias("bytes"), F.min("source").alias("source"), F.min("lang").alias("lang"),
                   F.max("size").alias("length"))
              .select("unit", "bytes", _place(_category("source")).alias("by_source"),
                      _place(_category("lang")).alias("by_lang"),
                      _place(F.log2("length") / math.log2(largest + 1)).alias("by_length")))
    points = saved(places.withColumns({"node": F.lit(0), "shards": F.lit(shards)}), "points")
    while (cut := _cut_level(points, CUT_SHARE * total / shards)) is not None:
        points = cut
    for light in LIGHT_SHARES:
        points = saved(_evened_out(points, shards, light), "points")
    placed = saved(rows.join(points, "unit").select("doc_id", "size", "text_crc32", F.col("node").alias("shard")), "placed")
    return numbered(placed, "shard", ["doc_id", "text_crc32"], "slot")
