"""Removing lines that many documents share, with levelled sorted runs of line hashes.

Documents come in batches of falling doc_id, so the last document of a line, which keeps
it, is always seen first. Each batch is merge-joined with the runs of the batches before it.
A line that three documents hold by then goes from the whole batch; what the runs don't know
as shared stays, and is added to them as a run of its own. A line that two documents hold
waits: the runs name both, so the second can lose it when a third appears. When a level
holds several runs they are merged into one run of the next level, so a growing corpus is
read against few runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earworm.llm.tables import saved

# The first and last document of a run's line name all that hold it as long as it is not shared.
LEAST_DOCS = 3
LEAST_CHARS = 20
BATCHES = 4
RUNS_PER_LEVEL = 3
# Lines that make up more than this part of a batch are looked up in place, not moved to one task.
COMMON_PART = 1000


def line_key(line: bytes, least_chars: int = LEAST_CHARS) -> bytes | None:
    """128 bits of the line without outer ASCII white space and with A-Z lowered; none for short lines."""
    line = line.strip()
    if len(line) < least_chars or (len(line) < 4 * least_chars and len(line.decode()) < least_chars):
        return None
    return xxhash.xxh3_128_digest(line.lower())


@F.pandas_udf(T.ArrayType(T.BinaryType()))
def distinct_line_keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([list({k for line in (t or "").encode().split(b"\n") if (k := line_key(line))}) for t in texts])


@F.pandas_udf(T.StructType([T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType()),
                            T.StructField("kept_text", T.StringType())]))
def without_lines(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, dropped in batches:
        rows = []
        for text, keys in zip(texts, dropped):
            text = text or ""
            if keys is None:
                rows.append((text.count("\n") + 1, 0, text))
                continue
            lines, keys = text.encode().split(b"\n"), set(keys)
            kept = [line for line in lines if line_key(line) not in keys]
            rows.append((len(lines), len(lines) - len(kept), b"\n".join(kept).decode()))
        yield pd.DataFrame(rows, columns=["n_lines", "n_dropped", "kept_text"])


class LineRuns:
    """The runs, by level; each is a written table of key, docs, first_doc and last_doc."""

    def __init__(self, runs_per_level: int = RUNS_PER_LEVEL):
        self.runs_per_level = runs_per_level
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> DataFrame:
        """Adds a batch and returns doc_id and key of the lines that go because of it.

        ``lines`` is a written table with one row per document and distinct line. Its doc_ids
        must lie below those of all batches before it, or be null in the first batch. Besides
        lines of the batch, the result can hold one line each of earlier documents.
        """
        own = lines.groupBy("key").agg(F.count(F.lit(1)).alias("docs"), F.min("doc_id").alias("first_doc"),
                                       F.max("doc_id").alias("last_doc"))
        runs = [run for level in self.levels for run in level]
        known = self._merged(runs) if runs else own.limit(0)
        known = known.select("key", F.struct("docs", "first_doc", "last_doc").alias("known"))
        seen = F.coalesce("known.docs", F.lit(0))
        met = saved(own.join(known.hint("merge"), "key", "left").withColumn("seen", seen)
                    .withColumn("keeper", F.greatest("known.last_doc", "last_doc")), "lines-met")
        self._put(0, met.where((F.col("seen") < LEAST_DOCS) | F.col("known.last_doc").isNull())
                  .select("key", "docs", "first_doc", "last_doc"))

        shared = met.where(F.col("seen") + F.col("docs") >= LEAST_DOCS)
        waiting = (shared.where((F.col("seen") == LEAST_DOCS - 1) & (F.col("known.first_doc") < F.col("keeper")))
                   .select(F.col("known.first_doc").alias("doc_id"), "key"))
        # No more than COMMON_PART lines can each make up that part of the batch, so these are few.
        common = F.col("docs") * COMMON_PART > (met.agg(F.sum("docs")).first()[0] or 0)
        few = F.broadcast(shared.where(common).select("key", "keeper"))
        moved = lines.join(few, "key", "left_anti").join(shared.where(~common).select("key", "keeper"), "key")
        return (lines.join(few, "key").unionByName(moved, allowMissingColumns=True)
                .where(F.col("doc_id") < F.col("keeper")).select("doc_id", "key").unionByName(waiting))

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(saved(run.sortWithinPartitions("key"), f"line-run-{level}"))
        if len(self.levels[level]) == self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            self._put(level + 1, self._merged(full))

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy("key").agg(
            F.sum("docs").alias("docs"), F.min("first_doc").alias("first_doc"), F.max("last_doc").alias("last_doc"))


def falling_batches(docs: DataFrame, batches: int) -> Column:
    """The batch of a doc_id: 0 for the largest and for null, equal ones together, sizes about equal."""
    shares = [1 - i / batches for i in range(1, batches)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares)).first()[0] if shares else None
    return sum((F.coalesce((F.col("doc_id") <= cut).cast("int"), F.lit(0)) for cut in cuts or []), F.lit(0))


def drop_shared_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Each row of ``docs`` as the struct ``doc``, with n_lines, n_dropped and kept_text, its text without shared lines.

    Lines that three documents hold stay only in the one with the largest doc_id. Null and
    empty texts are one empty line. Rows that share a doc_id count as documents each, and are
    cleaned alike. Rows without a doc_id count too, and keep all their lines.
    """
    lines = saved(docs.select("doc_id", F.explode(distinct_line_keys("text")).alias("key"))
                  .withColumn("batch", falling_batches(docs, batches)), "lines")
    runs = LineRuns()
    gone = reduce(DataFrame.unionByName, [runs.add(lines.where(F.col("batch") == batch).drop("batch"))
                                          for batch in range(batches)])
    gone = gone.groupBy("doc_id").agg(F.collect_set("key").alias("gone"))
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("doc"))
    return (rows.join(gone, "doc_id", "left").withColumn("cut", without_lines("doc.text", "gone"))
            .select("doc", "cut.*"))
