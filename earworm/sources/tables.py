"""Reading the stored tables.

Every table is Parquet under a folder; ``read_table`` reads ``<folder>/<name>.parquet``
(a file or a partitioned directory). Reads are lazy, so filters and column
selections of the calling job reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earworm.session import path_exists


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


# Hidden columns giving each history row's position in append order.
LOAD_ORDER = ["_load_file", "_load_row"]


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """The play history table (one row per loaded play, repeats included).

    History is stored in append order, so each row's file and row index are
    kept as ``_load_file`` and ``_load_row``: the last tie-break when two copies
    of a play agree on every ordering column the question names. Unused, they
    are pruned from the scan.
    """
    df = read_table(spark, folder, "play_history")
    return df.select("*", F.col("_metadata.file_path").alias("_load_file"),
                     F.col("_metadata.row_index").alias("_load_row"))


def history_view(spark: SparkSession, folder: str, name: str = "play_history") -> str:
    """Exposes stored history to SQL as the temporary view ``name``, which is returned."""
    read_table(spark, folder, "play_history").createOrReplaceTempView(name)
    return name


def stored_plays(spark: SparkSession, folder: str, added: list[str]) -> DataFrame:
    """listener_id and unique_id of every play in history and in those of the ``added`` tables that exist."""
    keys = ["listener_id", "unique_id"]
    plays = read_table(spark, folder, "play_history").select(*keys)
    for path in added:
        if path_exists(spark, path):
            plays = plays.unionByName(spark.read.schema("listener_id long, unique_id string").parquet(path).select(*keys))
    return plays


def read_play_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "play_pages")


def read_feature_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_pages")


def read_staged_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staged_files")
