"""Writing results: report files, the SQL staging table and the profile store.

Every writer that replaces stored data first writes the new rows to a new
location and only then swaps them in, so a plan never overwrites a path it is
still reading and a failed task leaves the old data intact.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.config import scratch_path
from adlens.schema import STAGE_COLUMNS


def write_report_json(report: DataFrame, path: str) -> None:
    """Replace ``path`` with the report as JSON lines, one object per row."""
    report.write.mode("overwrite").json(path)


def location_count_lines(counts: DataFrame) -> DataFrame:
    """``count,province,city`` text of each location count, unquoted; NULL names as ''."""
    line = F.concat_ws(",", F.col("ct").cast("string"),
                       F.coalesce("provincename", F.lit("")), F.coalesce("cityname", F.lit("")))
    return counts.select(line.alias("line"))


def write_report_text(lines: DataFrame, path: str) -> None:
    """Replace ``path`` with one text line per row of the single string column."""
    lines.write.mode("overwrite").text(path)


def query_log(log: DataFrame, sql: str, view: str = "log") -> DataFrame:
    """Expose the log as temporary view ``view`` and run ``sql`` over it."""
    log.createOrReplaceTempView(view)
    return log.sparkSession.sql(sql)


def stage_log(log: DataFrame, table: str, refresh: bool = False, path: str | None = None) -> DataFrame:
    """Keep a catalog table of the nine columns the SQL report reads.

    The table is created when absent and replaced only when ``refresh`` is
    true; otherwise it is left as it is, even if stale. ``path`` makes it an
    external table stored there. Returns the table's rows.
    """
    spark = log.sparkSession
    if refresh or not spark.catalog.tableExists(table):
        writer = log.select(*STAGE_COLUMNS).write.mode("overwrite").format("parquet")
        if path is not None:
            writer = writer.option("path", path)
        writer.saveAsTable(table)
    return spark.table(table)


STORE_SCHEMA = "user_id STRING, tags STRING, period STRING"


def _read_store(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(STORE_SCHEMA).parquet(path).select("user_id", "period", "tags")
    except AnalysisException:
        return None


def read_profile_store(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a profile store."""
    return spark.read.schema(STORE_SCHEMA).parquet(path).select("user_id", "period", "tags")


def create_profile_store(rows: DataFrame, path: str) -> None:
    """Write ``(user_id, period, tags)`` rows as a new store partitioned by period."""
    rows.select("user_id", "tags", "period").write.mode("errorifexists").partitionBy("period").parquet(path)


def _stored_once(profiles: DataFrame) -> DataFrame:
    """The profiles from a table in the scratch folder, as an upsert reads them twice."""
    path = scratch_path(profiles.sparkSession, "new-profiles")
    profiles.select("user_id", "tags").write.parquet(path)
    return profiles.sparkSession.read.parquet(path)


def upsert_rows(stored: DataFrame, profiles: DataFrame, period: str) -> DataFrame:
    """Stored ``(user_id, period, tags)`` rows with ``profiles`` upserted into ``period``."""
    new = profiles.select("user_id", F.lit(period).alias("period"), "tags")
    untouched = stored.where(F.col("period") != period)
    kept = stored.where(F.col("period") == period).join(new.select("user_id"), "user_id", "left_anti")
    return untouched.unionByName(kept).unionByName(new)


def copy_store_with_upsert(stored: DataFrame, profiles: DataFrame, period: str, new_path: str) -> DataFrame:
    """Write a new store at ``new_path``: ``stored`` with ``profiles`` upserted into ``period``.

    Used when the current store may not be written to (it is someone else's
    table): the new store is created in one pass, partitioned by period.
    """
    create_profile_store(upsert_rows(stored.select("user_id", "period", "tags"), _stored_once(profiles), period), new_path)
    return read_profile_store(profiles.sparkSession, new_path)


def write_profiles(profiles: DataFrame, store_path: str, period: str, staging_path: str) -> DataFrame:
    """Upsert one serialized profile per user into ``period`` of the store.

    ``profiles`` holds ``(user_id, tags)``. Within the period a new row
    replaces the stored row of the same user, stored users missing from
    ``profiles`` stay, and other periods are not touched at all (only the one
    partition is rewritten). The store is created when absent. The merged
    partition is first written to ``staging_path``, a new location, and only
    then swapped into the store.
    """
    spark = profiles.sparkSession
    new = profiles.select("user_id", F.lit(period).alias("period"), "tags")
    store = _read_store(spark, store_path)
    if store is None:
        create_profile_store(new, store_path)
        return read_profile_store(spark, store_path)
    merged = upsert_rows(store.where(F.col("period") == period), _stored_once(profiles), period)
    merged.select("user_id", "tags", "period").write.mode("errorifexists").partitionBy("period").parquet(staging_path)
    staged = spark.read.schema(STORE_SCHEMA).parquet(staging_path)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("period").parquet(store_path))
    return read_profile_store(spark, store_path)
