"""Upserting the one-row-per-track audio feature table from a stream of feature responses.

The table is stored in hash buckets of track_id. A micro-batch reduces its
entries to one candidate per track, then rewrites only the buckets it touches:
old rows and candidates of those buckets are merged by keeping, per track, the
entry from the latest (fetched_at, page_id) page, first within a page. The
merge is a maximum, so replaying an epoch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earworm.operators import flatten
from earworm.schemas import FEATURE_COLUMNS, INTEGER_FEATURES
from earworm.session import path_exists, scratch_path
from earworm.streaming.runner import run_available, table_stream

BUCKETS = 64
ORDER = ["fetched_at", "page_id", "neg_position"]


def _best_per_track(entries: DataFrame) -> DataFrame:
    value = F.struct(*[F.col(c) for c in FEATURE_COLUMNS + ORDER])
    order = F.struct(*[F.col(c) for c in ORDER])
    best = entries.groupBy("track_id").agg(F.max_by(value, order).alias("v"))
    return best.select("track_id", *[F.col("v")[c].alias(c) for c in FEATURE_COLUMNS + ORDER])


def stream_feature_upserts(spark: SparkSession, folder: str, run_folder: str | None = None,
                           landing: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """The feature table after upserting every streamed feature response."""
    out = (run_folder or scratch_path(spark, "feature_upserts")).rstrip("/")
    table = f"{out}/table"

    fields = ", ".join(f"{c} {'bigint' if c in INTEGER_FEATURES else 'double'}" for c in FEATURE_COLUMNS)
    schema = f"track_id string, {fields}, fetched_at timestamp, page_id bigint, neg_position int, bucket int"

    def handle(batch: DataFrame, epoch: int) -> None:
        entries = flatten.feature_entries(batch).withColumn("neg_position", -F.col("position"))
        candidates = _best_per_track(entries).withColumn("bucket", F.pmod(F.xxhash64("track_id"), F.lit(buckets)).cast("int"))
        staging = f"{out}/staging/batch={epoch}"
        if path_exists(spark, table):
            current = spark.read.schema(schema).parquet(table)
            touched = candidates.select("bucket").distinct()
            old = current.join(touched, "bucket", "left_semi")
            merged = _best_per_track(old.drop("bucket").unionByName(candidates.drop("bucket")))
        else:
            merged = candidates.drop("bucket")
        merged = merged.withColumn("bucket", F.pmod(F.xxhash64("track_id"), F.lit(buckets)).cast("int"))
        merged.write.mode("overwrite").parquet(staging)
        (spark.read.schema(schema).parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(table))

    run_available(table_stream(spark, landing or folder, "feature_pages"), handle, f"{out}/checkpoint")
    rows = spark.read.schema(schema).parquet(table) if path_exists(spark, table) else spark.createDataFrame([], schema)
    return rows.select("track_id", *FEATURE_COLUMNS)
