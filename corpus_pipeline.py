"""From raw documents to packed training windows, one written stage after another.

Each stage takes the session, the documents its predecessor kept, and the folder of the
tables. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earworm.llm import line_dedup, mixing, packing, quality, simhash
from earworm.llm.tables import input_table, saved
from earworm.llm.tokens import tokenizer_file


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed and the learned quality limits."""
    return quality.keep_good_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; n_chars follows the text."""
    cleaned = line_dedup.drop_shared_lines(docs)
    changed = F.col("n_dropped") > 0
    new = {"text": F.when(changed, F.col("kept_text")).otherwise(F.col("doc.text")),
           "n_chars": F.when(changed, F.length("kept_text")).otherwise(F.col("doc.n_chars"))}
    return cleaned.select(*[new[c].cast(docs.schema[c].dataType).alias(c) if c in new else F.col(f"doc.`{c}`")
                            for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_first_of_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources come near their target weights."""
    return mixing.mix_documents(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids and their place in windows of 2048 tokens."""
    # Fewer known words than usual: the ids are sorted beside the workers that make them.
    # The same workers serve the other stages, so they give the encoder back after each task.
    pieces = packing.token_pieces(docs, tokenizer_file(), known_words=400_000, keep_encoder=False)
    return packing.pack_pieces(pieces, ["doc_id", "start"])


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written to the shared checkpoint folder and read again."""
    docs = input_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
