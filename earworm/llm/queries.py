"""The operators applied to whole tables in a folder, with production parameters.

Each function takes the session and the folder that holds ``documents.parquet`` and the
other tables, and returns one row per input row or piece, with checksums in place of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earworm.llm import embeddings, line_dedup, mixing, packing, phrases, quality, repeats, secrets, sharding, simhash
from earworm.llm import token_files, url_filter
from earworm.llm.tables import input_table
from earworm.llm.tokens import tokenizer_file
from earworm.session import scratch_path

SHARDS = 40


def metadata_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard out of 40 with near-equal bytes, and its slot there."""
    return sharding.shard_documents(input_table(spark, folder, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every tokenized document with its place in a window of 2048 tokens."""
    pieces = packing.token_pieces(input_table(spark, folder, "documents"), tokenizer_file())
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), ["doc_id", "start"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts, whether it fails the fixed rules, and whether it is kept."""
    return quality.judge_documents(input_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the lines it had, the lines dropped, and the hash of what is left."""
    docs = input_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links, its component, and whether it is the one to keep."""
    return embeddings.group_near_vectors(input_table(spark, folder, "embeddings"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, rule and verdict; hosts are known by how many of their pages hold no proper text."""
    pages = input_table(spark, folder, "pages")
    return url_filter.judge_urls(pages, url_filter.text_outcomes(pages)).select("page_id", "host", "path", "rule", "verdict")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its bytes, those removed because they repeat earlier ones, and the hash of what is left."""
    return repeats.remove_repeats(input_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to token files and returns what a reader finds in them."""
    files = scratch_path(spark, "token-files")
    token_files.write_token_files(input_table(spark, folder, "documents"), files, tokenizer_file())
    return token_files.read_token_files(spark, files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint as hexadecimal digits and the smallest doc_id of its group."""
    return simhash.group_near_duplicates(input_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, its source's target, and the words that the mix takes from it."""
    return mixing.mix_sources(input_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "shard")


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the secrets of each fixed pattern, a digest of those, and all secrets as kind:start:end."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    patterned = F.filter("secrets", lambda s: s["kind"] != "random")
    return secrets.find_secrets(input_table(spark, folder, "documents")).select(
        "doc_id", of_kind("assign").alias("n_assign"), of_kind("access").alias("n_access"), of_kind("hex").alias("n_hex"),
        F.sha2(listed(patterned).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def collocated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.find_phrases(input_table(spark, folder, "documents"))
