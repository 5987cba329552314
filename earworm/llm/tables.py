"""Written intermediate tables, and row numbers that need no single large group."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import earworm
from earworm.session import scratch_path
from earworm.sources.tables import read_table

BUCKET_ROWS = 20_000
LEAST_BUCKETS = 64


def input_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` in ``folder``.

    Python workers that start outside this package's folder are told where it lies. On a
    cluster whose workers do not share that folder, install the package or pass ``--py-files``.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(earworm.__file__)))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([root, *filter(None, paths)])
    return read_table(spark, folder, name)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    Later jobs start from these files: the work before them runs once, and a
    lost executor costs no more than its own tasks.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """A long that tells documents apart by doc_id and text, also where doc_id is null or repeated."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text")


def numbered(rows: DataFrame, group: str, by: list[str], column: str, ties: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``column``: numbers from 0 without gaps within each value of ``group``.

    Rows equal in ``by`` are ordered by ``ties``.

    ``group`` must not be null; ``rows`` should be a written table, as it is read
    three times. Rows of a group are dealt into buckets by the hash of ``by``, numbered
    within each bucket, and shifted by the sizes of the buckets before it, so a
    group of any size is spread over many tasks.
    """
    buckets = max(LEAST_BUCKETS, rows.count() // BUCKET_ROWS)
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*by), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (dealt.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift")))
    within = Window.partitionBy(group, "_bucket").orderBy(*by, *ties)
    return (dealt.join(shifts, [group, "_bucket"])
            .withColumn(column, F.col("_shift") + F.row_number().over(within) - 1)
            .drop("_bucket", "_shift"))
