"""Alerts for users who see more ads in a day than a cap allows, kept up to date over a stream of log files.

State per user and day is the number of impressions and the times of the first
ones, one more than the cap. Both can take rows in any order, so a row counts
however late it arrives and state never expires. Each micro-batch writes the
alerts that it added or changed to ``alerts/batch_id=<n>``, and overwrites that
folder if it is replayed, so a stop and restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from adlens.functions.times import time_text
from adlens.operators.audience import shown_to_users
from adlens.streaming.report_stream import read_log_stream


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of one user and second as one row, so that a shared ID sends few to its task."""
    for batch in batches:
        yield batch.groupby(["user_id", "event_day", "at"], as_index=False).size().rename(columns={"size": "n"})


def _watch(cap: int):
    def run(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        impressions, first = state.get if state.exists else (0, [])
        for part in parts:
            part = part.sort_values("at")
            impressions += int(part["n"].sum())
            times = part["at"].repeat(part["n"].clip(upper=cap + 1)).head(cap + 1)
            first = sorted([*first, *map(int, times)])[:cap + 1]
        state.update((impressions, first))
        if impressions > cap:
            yield pd.DataFrame({"user_id": [key[0]], "event_day": [key[1]], "impressions": [impressions], "capped_at": [first[cap]]})

    return run


def capped_users(stream: DataFrame, cap: int) -> DataFrame:
    """The streaming alerts: ``(user_id, event_day, impressions, capped_at)``, with day and time as numbers."""
    shown = shown_to_users(stream).where("at IS NOT NULL").select("user_id", F.expr("at div 86400").alias("event_day"), "at")
    counted = shown.mapInPandas(_counted, "user_id string, event_day long, at long, n long")
    return counted.groupBy("user_id", "event_day").applyInPandasWithState(
        _watch(cap), "user_id string, event_day long, impressions long, capped_at long", "impressions long, first array<long>",
        "update", GroupStateTimeout.NoTimeout)


def frequency_cap_alerts(spark: SparkSession, source_dir: str, state_dir: str, cap: int = 3, file_glob: str = "*.parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every log file available now, then return the current alerts.

    ``state_dir`` holds the stream's state and its alerts; reuse it to go on after a stop.
    """
    folder = state_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/alerts/batch_id={batch_id}")

    alerts = capped_users(read_log_stream(spark, source_dir, file_glob, max_files_per_trigger), cap)
    query = (alerts.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/checkpoint")
             .foreachBatch(write_batch).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_alerts(spark, state_dir)


def current_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest alert of every user and day: with more rows, impressions only grow and ``capped_at`` only moves back."""
    schema = "user_id STRING, event_day BIGINT, impressions BIGINT, capped_at BIGINT"
    newest = spark.read.schema(schema).parquet(f"{state_dir.rstrip('/')}/alerts").groupBy("user_id", "event_day").agg(
        F.max("impressions").alias("impressions"), F.min("capped_at").alias("capped_at"))
    return newest.select("user_id", F.expr("date_from_unix_date(int(event_day))").alias("event_day"), "impressions",
                         time_text("capped_at").alias("capped_at"))
