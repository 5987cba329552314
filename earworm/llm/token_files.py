"""Token files for training: documents compressed one by one with a shared dictionary.

Token ids of short documents compress badly on their own, so a dictionary is trained on a
sample of serialized id arrays and shared by all. Every document becomes a frame of its
own; frames lie in blocks of some megabytes with the offset of each, so a reader that
knows a document's block and place unpacks nothing else. Blocks are rows of Parquet files,
which any store can hold and a lost executor's tasks write again.

A folder holds ``dictionary`` (its hash and bytes) and ``blocks`` (part, block, dictionary
hash, frames, and per document doc_id, first id within the part, ids, frame offset).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earworm.llm.tokens import encoder, slices

END_ID = 2
DICTIONARY_BYTES = 64 * 1024
# The dictionary learns from about this many short documents, which need it most; all documents are written.
SAMPLE_DOCS = 2000
SHORT_CHARS = 20_000
BLOCK_BYTES = 4 * 1024 * 1024
LEVEL = 3

INDEX = T.ArrayType(T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
                                  T.StructField("n_tokens", T.LongType()), T.StructField("offset", T.LongType())]))
BLOCKS = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("block", T.IntegerType()),
                       T.StructField("dictionary_hash", T.StringType()), T.StructField("frames", T.BinaryType()),
                       T.StructField("documents", INDEX)])


def train_dictionary(docs: DataFrame, tokenizer: str, seed: int = 5) -> bytes:
    """A dictionary for id arrays, from a seeded sample of short documents; empty when the sample is too small."""
    share = min(1.0, SAMPLE_DOCS / max(1, docs.count()))
    texts = [r.text for r in docs.select("text").sample(share, seed).where(F.length("text").between(1, SHORT_CHARS))
             .limit(2 * SAMPLE_DOCS).collect()]
    arrays = [i for a, b in slices(texts) for i in encoder(tokenizer).encode(texts[a:b])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


@lru_cache(maxsize=4)
def _shared(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Writes the ids of all documents, each with its end id, in ascending doc_id order to the new ``folder``.

    A null text is empty. Repeated rows are written one after another.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "dictionary_hash string, dictionary binary").write.parquet(
        f"{folder}/dictionary")
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=LEVEL, **_shared(dictionary))
        frames, index, start, size, block = [], [], 0, 0, 0

        def full() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"block": block, "dictionary_hash": digest, "frames": b"".join(frames),
                                                "documents": index}], schema=ARROW_BLOCKS)

        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, last in slices(texts):
                encoded = encoder(tokenizer).encode([t or "" for t in texts[first:last]])
                for doc_id, ids in zip(doc_ids[first:last], encoded):
                    ids += end
                    frames.append(packer.compress(ids))
                    index.append({"doc_id": doc_id, "start": start, "n_tokens": len(ids) // 4, "offset": size})
                    start, size = start + len(ids) // 4, size + len(frames[-1])
                    if size >= BLOCK_BYTES:
                        yield full()
                        frames, index, size, block = [], [], 0, block + 1
        if index:
            yield full()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(write, T.StructType(BLOCKS.fields[1:]))
     .select(F.spark_partition_id().alias("part"), "*")
     .write.option("compression", "uncompressed").parquet(f"{folder}/blocks"))


ARROW_BLOCKS = pa.schema([
    ("block", pa.int32()), ("dictionary_hash", pa.string()), ("frames", pa.binary()),
    ("documents", pa.list_(pa.struct([(n, pa.int64()) for n in ("doc_id", "start", "n_tokens", "offset")])))])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (the ids of all documents before it), n_tokens and ids of every document in ``folder``."""
    dictionaries = {r.dictionary_hash: bytes(r.dictionary)
                    for r in spark.read.parquet(f"{folder}/dictionary").collect()}
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    last = F.element_at("documents", -1)
    # One row per part file: a bounded side.
    parts = blocks.groupBy("part").agg(F.max(last["start"] + last["n_tokens"]).alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shift"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                opener = zstandard.ZstdDecompressor(**_shared(dictionaries[row["dictionary_hash"]]))
                docs, frames = row["documents"], memoryview(row["frames"])
                ends = [d["offset"] for d in docs[1:]] + [len(frames)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d["doc_id"] for d in docs], pa.int64()),
                     pa.array([d["start"] + row["shift"] for d in docs], pa.int64()),
                     pa.array([d["n_tokens"] for d in docs], pa.int64()),
                     pa.array([opener.decompress(frames[d["offset"]:end]) for d, end in zip(docs, ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (blocks.join(F.broadcast(shifts), "part").select("dictionary_hash", "frames", "documents", "shift")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
