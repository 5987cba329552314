"""Quality rules whose limits come from the corpus: quantile sketches per language and source.

Fixed rules reject what is no prose anywhere: fewer than ten words, or more than a
fifth of the words in repeated passages. The other limits adapt. Documents that pass
the fixed rules feed one mergeable quantile sketch per metric, language and source.
Small groups take the limits of their language's merged sketches, and small languages
those of the whole corpus. A document is rejected when a metric lies far above the
median of its group. How far is measured by the lower half of the group alone: junk lies
above it, so a group that is nearly half junk still has the limits of its good documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earworm.llm.tables import saved

LEAST_WORDS = 10
MOST_REPEATED_PCT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE_SPACE = b" \t\n\v\f\r"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# How many quartile spreads above the median a document may lie, and how many
# documents a group needs for limits of its own.
SPREADS = 6.0
LEAST_DOCS = 200
# Each metric, and the least quartile spread it is taken to have, so that groups of
# like documents tolerate the odd long word or repeated line.
METRICS = {
    "word_length": ("word_chars / n_words", 0.8),
    "symbols_per_word": ("n_symbols / n_words", 0.02),
    "capital_share": ("n_capitals / word_chars", 0.03),
    "dup_line_share": ("n_dup_lines / n_lines", 0.1),
    "repeat_share": ("n_repeat_words / n_words", 0.04),
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines"]


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside runs of ``window`` words that the text holds twice or more."""
    runs = list(zip(*(words[i:] for i in range(window))))
    if len(set(runs)) == len(runs):
        return 0
    seen: dict[tuple, int] = {}
    for run in runs:
        seen[run] = seen.get(run, 0) + 1
    covered, end = 0, 0
    for at, run in enumerate(runs):
        if seen[run] > 1:
            covered += at + window - max(at, end)
            end = at + window
    return covered


def counts_of(text: str | None) -> tuple[int, ...]:
    """COUNTS of one whole text; a word is a run of anything but ASCII white space."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(data.translate(None, WHITE_SPACE + CONTINUATION_BYTES)),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
            len(data) - len(data.translate(None, CAPITALS)), len(lines))


def measure(text: str) -> Column:
    """A struct of COUNTS for the text column of that name."""
    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([counts_of(t) for t in texts], columns=COUNTS, dtype="int64")

    return counts(text)


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PCT * F.col("n_words"))


def learn_limits(measured: DataFrame) -> DataFrame:
    """One row per lang and source, and rows with null markers for whole languages and the corpus.

    ``measured`` has lang, source and COUNTS. Returns scope (``source``, ``lang`` or
    ``all``), lang, source, the documents seen, and a limit per metric.
    """
    good = measured.where(~base_failed())
    groups = saved(good.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("docs"),
        *[F.kll_sketch_agg_double(F.expr(f"double({rule})")).alias(m) for m, (rule, _) in METRICS.items()]), "sketches")
    merged = [F.sum("docs").alias("docs"), *[F.kll_merge_agg_double(m).alias(m) for m in METRICS]]
    sketches = (groups.withColumn("scope", F.lit("source"))
                .unionByName(groups.groupBy("lang").agg(*merged).withColumn("scope", F.lit("lang")),
                             allowMissingColumns=True)
                .unionByName(groups.agg(*merged).where("docs > 0").withColumn("scope", F.lit("all")),
                             allowMissingColumns=True))

    def limit(metric: str, least: float) -> Column:
        low, middle = (F.kll_sketch_get_quantile_double(metric, F.lit(q)) for q in (0.25, 0.5))
        return (middle + SPREADS * F.greatest(2 * (middle - low), F.lit(least))).alias(metric)

    return sketches.select("scope", "lang", "source", "docs", *[limit(m, least) for m, (_, least) in METRICS.items()])


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """``measured`` with base_failed and kept.

    ``limits`` comes from learn_limits, best as a written table: Spark then knows its
    size and sends it to the tasks only if it is small.
    """
    one = F.struct(*METRICS)
    own = limits.where(F.col("scope") == "source").where(F.col("docs") >= LEAST_DOCS)
    lang = limits.where(F.col("scope") == "lang").where(F.col("docs") >= LEAST_DOCS)
    corpus = limits.where(F.col("scope") == "all").select(one.alias("_all"))
    own = own.select(F.col("lang").alias("_l1"), F.col("source").alias("_s1"), one.alias("_own"))
    lang = lang.select(F.col("lang").alias("_l2"), one.alias("_lang"))
    corpus_row = corpus.first()
    joined = (measured.join(own, F.col("lang").eqNullSafe(F.col("_l1")) & F.col("source").eqNullSafe(F.col("_s1")), "left")
              .join(lang, F.col("lang").eqNullSafe(F.col("_l2")), "left"))
    above = F.lit(False)
    for metric, (rule, _) in METRICS.items():
        widest = F.lit(corpus_row[0][metric] if corpus_row else None).cast("double")
        above |= F.expr(f"double({rule})") > F.coalesce(F.col("_own")[metric], F.col("_lang")[metric], widest)
    return (joined.withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(above, F.lit(False)))
            .drop("_l1", "_s1", "_own", "_l2", "_lang"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Every document's doc_id, COUNTS, base_failed and kept, without its text.

    A null text has no words and fails the fixed rules. Null languages and sources form
    groups of their own; repeated rows are judged one by one.
    """
    measured = saved(docs.select("doc_id", "lang", "source", measure("text").alias("_counts"))
                     .select("doc_id", "lang", "source", "_counts.*"), "counts")
    return judge(measured, saved(learn_limits(measured), "limits"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with the columns they came with.

    The counts are taken twice, once for the limits and once beside the texts, so
    that no text has to be moved.
    """
    fields = docs.columns
    measured = saved(docs.select("lang", "source", measure("text").alias("_counts"))
                     .select("lang", "source", "_counts.*"), "counts")
    limits = saved(learn_limits(measured), "limits")
    beside = docs.select("lang", "source", F.struct(*fields).alias("_row"), measure("text").alias("_counts"))
    return (judge(beside.select("lang", "source", "_row", "_counts.*"), limits)
            .where("kept").select("_row.*"))
