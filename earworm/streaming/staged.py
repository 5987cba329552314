"""Loading staged CSV files into history as they arrive, each file judged alone, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from earworm.plans.staging import LOADED_COLUMNS
from earworm.schemas import HISTORY
from earworm.session import scratch_path
from earworm.sources.staged import accepted_rows, file_report, judge_staged_files
from earworm.streaming.runner import read_epochs, run_available, table_stream, write_epoch


def _loaded_schema() -> T.StructType:
    return T.StructType([T.StructField("file_id", T.LongType()), T.StructField("listener_id", T.LongType())]
                        + list(HISTORY.fields) + [T.StructField("ingest_date", T.DateType())])


def stream_staged_file_loader(spark: SparkSession, folder: str, run_folder: str | None = None,
                              landing: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every row appended to history by loading staged files as they appear.

    Each micro-batch appends accepted rows under ``history/batch=<epoch>/ingest_date=<day>/``
    and reports every file's verdict under ``report/batch=<epoch>/``; the file
    source's checkpoint makes sure no file is loaded twice after a restart.
    """
    out = (run_folder or scratch_path(spark, "staged_stream")).rstrip("/")

    def handle(batch: DataFrame, epoch: int) -> None:
        judged = judge_staged_files(batch)
        judged.write.mode("overwrite").parquet(f"{out}/staging/batch={epoch}")
        judged = spark.read.parquet(f"{out}/staging/batch={epoch}")
        write_epoch(file_report(judged), f"{out}/report", epoch)
        write_epoch(accepted_rows(judged).select(*LOADED_COLUMNS), f"{out}/history", epoch, ("ingest_date",))

    run_available(table_stream(spark, landing or folder, "staged_files", max_files_per_trigger), handle,
                  f"{out}/checkpoint")
    return read_epochs(spark, f"{out}/history", _loaded_schema()).select(*LOADED_COLUMNS)
