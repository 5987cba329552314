"""Stream sources and the run loop shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earworm.session import path_exists
from earworm.schemas import LANDED_TABLES


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` as it lands in ``folder``.

    The table is ``<name>.parquet``, a file or a folder of part files, or several such
    entries ``<name>*.parquet``. What lands later is picked up by later triggers, other
    tables in ``folder`` are not looked at, and a table that is not there yet is empty.
    """
    reader = spark.readStream.schema(LANDED_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> None:
    """Process everything available now through ``handler`` and stop; progress lives in ``checkpoint``."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def write_epoch(df: DataFrame, path: str, epoch: int, partition_by: tuple[str, ...] = (),
                fmt: str = "parquet") -> None:
    """Write one micro-batch's rows under ``batch=<epoch>`` (plus ``partition_by``), replacing a replay."""
    (df.withColumn("batch", F.lit(epoch).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch", *partition_by).format(fmt).save(path))


def read_epochs(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame:
    """Rows written by earlier micro-batches (all of them when ``before`` is None); empty if none yet."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(path)
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df
