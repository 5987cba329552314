"""Mixing sources to target weights with whole blocks of words, dealt by the Sainte-Lague method.

Every source has a target number of words. The targets of large sources are divided into
equal blocks, and each block in turn goes to the source with the highest quotient of its
target and the odd numbers, so every source gets a whole number of blocks. The blocks are
dealt to the output shards in that order, which gives each shard the same mix. A source
with less than one such block for each shard is divided into smaller blocks of its own, so
that it comes as near to its target as the large ones. A source's documents lie in a
seeded random order; its blocks are cut from the start of that order, and from a
second pass over it when the target is larger than the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earworm.llm.tables import BUCKET_ROWS, LEAST_BUCKETS, row_key, saved

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2
BLOCKS = 10_000
SHARDS = 16
SEED = 11
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Each source's number, source_size and target, from documents with source and size.

    Sources in code point order, null last, take the weights in turn and share ``share``
    times all words. None gets more than MOST_REPEATS times its size; what is above that goes to
    the others by weight. All windows here run over one row per source.
    """
    every, order = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    most = F.col("source_size") * F.lit(float(MOST_REPEATS))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "number")
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    later = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # If all sources with less room per weight are full, the rest get this much per weight.
    # The largest such level is the one at which the targets add up.
    level = (F.lit(share) * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) \
        / F.sum("weight").over(later)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("number", F.row_number().over(order) - 1)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("number") % len(weights) + 1))
            .withColumn("most", most).withColumn("level", level)
            .withColumn("target", F.least("most", F.max("level").over(every) * F.col("weight")))
            .select("number", "source", "source_size", "target"))


def deal_blocks(targets: DataFrame, blocks: int = BLOCKS, shards: int = SHARDS) -> DataFrame:
    """One row per block: the source's number, the block's place among its blocks, words and shard.

    Large sources share at most ``blocks`` blocks, whatever the size of the corpus. Sources
    with less than ``shards`` of these get blocks of their own, fewer than twice ``shards`` each.
    """
    every = Window.partitionBy()
    words = F.greatest(F.lit(1), F.ceil(F.sum("target").over(every) / blocks))
    sized = (targets.where("target > 0").withColumn("words", words)
             .withColumn("large", F.col("target") >= shards * F.col("words")))
    total = F.round(F.sum("target").over(every) / F.col("words"))
    chances = (sized.where("large").withColumn("total", total)
               .withColumn("place", F.explode(F.sequence(F.lit(0), F.ceil(F.col("target") / F.col("words")) + 1))))
    turn = F.row_number().over(Window.orderBy((F.col("target") / (2 * F.col("place") + 1)).desc(), "number", "place"))
    dealt = (chances.withColumn("turn", turn).where(F.col("turn") <= F.col("total"))
             .select("number", "place", "words", ((F.col("turn") - 1) % shards).cast("int").alias("shard")))
    count = F.greatest(F.lit(1), F.round(F.col("target") / F.col("words"))).cast("long")
    own = (sized.where(~F.col("large"))
           .withColumn("words", F.greatest(F.lit(1), F.floor(F.col("target") / shards)))
           .withColumn("place", F.explode(F.sequence(F.lit(0).cast("long"), count - 1)))
           .select("number", "place", "words", ((F.col("number") + F.col("place")) % shards).cast("int").alias("shard")))
    return dealt.unionByName(own)


def _part(words: Column) -> Column:
    """How many of the document's words lie in the first ``words`` of its source's order."""
    return F.greatest(F.lit(0), F.least(words - F.col("start"), F.col("size"))).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, seed: int = SEED) -> DataFrame:
    """doc_id, size, source_size, target, taken, copies and shard of every document.

    ``taken`` counts the document's words in the source's blocks, both passes together;
    ``copies`` is how often it goes into the mix when documents stay whole, and ``shard``
    holds its first block. A null text has no words and a null source is one of its own.
    Rows that share a doc_id are drawn one by one.
    """
    sizes = saved(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                              .cast("long").alias("size")), "word-counts")
    targets = saved(source_targets(sizes, weights, share), "targets")
    blocks = saved(deal_blocks(targets), "blocks")
    quotas = blocks.groupBy("number").agg((F.count(F.lit(1)) * F.max("words")).alias("quota"), F.max("words").alias("words"))
    plan = saved(targets.join(quotas, "number", "left")
                 .withColumn("quota", F.least(F.coalesce("quota", F.lit(0)), MOST_REPEATS * F.col("source_size"))), "quotas")

    # Documents are ordered by a seeded hash. Its highest bits name a bucket, so positions
    # are summed within small buckets and shifted by the words of the buckets before.
    buckets = max(LEAST_BUCKETS, sizes.count() // BUCKET_ROWS)
    drawn = (sizes.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
             .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
             .withColumn("bucket", F.shiftright("draw", 64 - buckets.bit_length())))
    earlier = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (drawn.groupBy("number", "bucket").agg(F.sum("size").alias("words_here"))
              .select("number", "bucket", F.coalesce(F.sum("words_here").over(earlier), F.lit(0)).alias("shift")))
    within = (Window.partitionBy("number", "bucket").orderBy("draw", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (drawn.join(shifts, ["number", "bucket"])
              .withColumn("start", F.col("shift") + F.coalesce(F.sum("size").over(within), F.lit(0))))
    second = F.col("quota") - F.col("source_size")
    middle = F.col("start") + F.col("size") / 2
    first_block = F.floor(F.col("start") / F.col("words"))
    return (placed.withColumn("place", first_block).join(blocks.select("number", "place", "shard"), ["number", "place"], "left")
            .select("doc_id", "size", "source_size", "target", (_part(F.col("quota")) + _part(second)).alias("taken"),
                    ((middle < F.col("quota")).cast("int") + (middle < second).cast("int")).alias("copies"), "shard"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, seed: int = SEED) -> DataFrame:
    """The mix as whole documents: every row of ``docs`` none, one or two times, with the columns it came with.

    Rows are told apart by doc_id and text together, so those without a doc_id are drawn like others.
    """
    keyed = docs.select(row_key().alias("doc_id"), "source", "text")
    copies = mix_sources(keyed, weights, share, seed).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    rows = docs.select(row_key().alias("_row"), F.struct(*docs.columns).alias("doc"))
    return (rows.join(copies.where("copies > 0").withColumnRenamed("doc_id", "_row"), "_row")
            .select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).select("doc.*"))
