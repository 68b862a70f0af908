"""Streaming jobs over a data set folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.config import scratch_path
from adlens.plans.reports import REPORT_LOCATION_SQL
from adlens.plans.sql_text import EVENT_TIME_SQL, IDENTIFIED_SQL, KPI_CONDITIONS, PRIMARY_ID_SQL
from adlens.sources.tables import table_path
from adlens.streaming.cap_alerts import frequency_cap_alerts as _cap_alerts
from adlens.streaming.report_stream import stream_report_location as _stream_report


def _log_source(tables_dir: str) -> str:
    """The log as a one-name pattern (its last letter as a class), which matches a folder of part files and a single file."""
    table = table_path(tables_dir, "ad_events")
    return f"{table[:-1]}[{table[-1]}]"


def stream_report_location(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the streaming location report over the folder's ``ad_events`` file and return its totals.

    A fresh ``state_dir`` under the checkpoint folder starts from nothing;
    passing the same one again resumes from the saved stream state.
    """
    return _stream_report(spark, _log_source(tables_dir), state_dir or scratch_path(spark, "stream-report-location"))


# After every available file is processed the running totals equal the batch report.
STREAM_REPORT_LOCATION_SQL = REPORT_LOCATION_SQL


def frequency_cap_alerts(spark: SparkSession, tables_dir: str, cap: int = 3, state_dir: str | None = None) -> DataFrame:
    """Watch the folder's ad log as a stream; users who saw more than ``cap`` ads in a day, and when they passed it."""
    return _cap_alerts(spark, _log_source(tables_dir), state_dir or scratch_path(spark, "frequency-cap-alerts"), cap)


FREQUENCY_CAP_ALERTS_SQL = f"""
SELECT user_id, CAST(t AS DATE) AS event_day, count(*) AS impressions, CAST(list_sort(list(t))[4] AS VARCHAR) AS capped_at
FROM (SELECT {PRIMARY_ID_SQL} AS user_id, {EVENT_TIME_SQL} AS t FROM ad_events WHERE ({IDENTIFIED_SQL}) AND {KPI_CONDITIONS['impressions']})
WHERE t IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 3
"""
