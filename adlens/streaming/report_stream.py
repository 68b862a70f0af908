"""The location KPI report kept up to date over a stream of ad-log files.

New Parquet files of the ad log are read as a stream with the declared log
schema. A stateful streaming aggregation keeps running KPI totals per
(province, city) in Spark's checkpointed state store, so rows count in their
group whatever their event time or arrival order: there is no watermark and
nothing is dropped as late. Each micro-batch writes the groups it updated to
``totals/batch_id=<n>``, overwriting that folder if the batch is replayed after
a failure, so a stop and restart neither drops nor double-counts rows. The
current report is the newest total of every group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.reports import LOCATION_KEYS, kpi_report
from adlens.schema import KPI_COLUMNS, LOG_SCHEMA


def read_log_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """New log files under ``source_dir`` (sub-folders included) whose names match ``file_glob``.

    ``source_dir`` may also be a path pattern, which selects one stored table
    whether it is a folder of part files or a single file.
    """
    reader = (spark.readStream.schema(LOG_SCHEMA).option("pathGlobFilter", file_glob)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def running_location_totals(stream: DataFrame) -> DataFrame:
    """The streaming KPI aggregation per province and city."""
    return kpi_report(stream, LOCATION_KEYS, "core")


def start_report_stream(spark: SparkSession, source_dir: str, state_dir: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming report; returns the running ``StreamingQuery``.

    ``state_dir`` holds the stream's checkpoint and the per-batch totals; reuse
    it to resume after a stop.
    """
    totals = running_location_totals(read_log_stream(spark, source_dir, file_glob, max_files_per_trigger))
    out = f"{state_dir.rstrip('/')}/totals"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest running total of every group written so far."""
    totals = spark.read.parquet(f"{state_dir.rstrip('/')}/totals")
    newest = F.max_by(F.struct(*KPI_COLUMNS), F.col("batch_id")).alias("t")
    report = totals.groupBy(*LOCATION_KEYS).agg(newest)
    return report.select(*LOCATION_KEYS, *[F.col(f"t.{k}").alias(k) for k in KPI_COLUMNS])


def stream_report_location(spark: SparkSession, source_dir: str, state_dir: str, file_glob: str = "*.parquet",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every log file available now, then return the current report."""
    query = start_report_stream(spark, source_dir, state_dir, file_glob, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_report(spark, state_dir)
