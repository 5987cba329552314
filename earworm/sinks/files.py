"""Table writers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earworm.session import path_exists


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` whole."""
    df.write.format(fmt).mode("overwrite").save(path)


def written_once(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, so that several outputs share one computation."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_history(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("ingest_date",)) -> None:
    """Append rows to a history table partitioned by load day."""
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    Re-running a write for the same partition values replaces its files, so a
    retried micro-batch or job leaves one copy.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def replace_partitions(df: DataFrame, path: str, day_column: str) -> None:
    """Make the table at ``path``, partitioned by ``day_column``, hold the rows of ``df``.

    Days that ``df`` does not hold get an empty file. ``df`` must not read from
    ``path``. Only those days, at most one value a day, are listed here.
    """
    spark = df.sparkSession
    emptied = []
    if path_exists(spark, path):
        old = spark.read.schema(df.schema).parquet(path).select(day_column).distinct()
        emptied = old.exceptAll(df.select(day_column).distinct()).select(
            F.coalesce(F.col(day_column).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))).collect()
    overwrite_partitions(df, path, (day_column,))
    for (day,) in emptied:
        df.drop(day_column).limit(0).write.mode("overwrite").parquet(f"{path}/{day_column}={day}")
