"""App dictionary and stop-word inputs.

The app dictionary arrives as tab-separated lines (0 rank, 1 app name,
2 category, 3 URL, 4 app ID, possibly more) in numbered loads: load 0 is a
full load, later loads are updates. A newer load's name replaces an older
one; within one load the greatest name wins for a repeated ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.text import nonblank, split_all

APP_ID_FIELD = 4
APP_NAME_FIELD = 1
MIN_DICT_FIELDS = 5


def _dict_entries(lines: DataFrame, line_col: str, id_field: int, name_field: int) -> DataFrame:
    fields = split_all(line_col, "\t")
    need = max(MIN_DICT_FIELDS, id_field + 1, name_field + 1)
    kept = lines.where(F.size(fields) >= need)
    return kept.withColumns({
        "appid": F.get(fields, id_field),
        "appname": F.get(fields, name_field),
    }).where(nonblank("appid"))


def parse_app_dict(lines: DataFrame, load_id: int | None = 0, line_col: str = "line",
                   id_field: int = APP_ID_FIELD, name_field: int = APP_NAME_FIELD) -> DataFrame:
    """One ``(appid, appname)`` per app ID of one load; the greatest name wins a repeat.

    ``load_id=None`` parses lines that carry no load number (a plain text file).
    """
    if load_id is not None:
        lines = lines.where(F.col("load_id") == load_id)
    entries = _dict_entries(lines, line_col, id_field, name_field)
    return entries.groupBy("appid").agg(F.max("appname").alias("appname"))


def read_app_dict(spark: SparkSession, path: str, id_field: int = APP_ID_FIELD,
                  name_field: int = APP_NAME_FIELD) -> DataFrame:
    """Parse a tab-separated dictionary text file."""
    return parse_app_dict(spark.read.text(path), None, "value", id_field, name_field)


def merge_app_dict_loads(lines: DataFrame, line_col: str = "line", id_field: int = APP_ID_FIELD,
                         name_field: int = APP_NAME_FIELD) -> DataFrame:
    """Apply every load in increasing ``load_id`` order, in one aggregation.

    The greatest ``(load_id, appname)`` pair of an ID is the newest load's name,
    and within that load the greatest name, which is what applying the loads one
    after another gives.
    """
    entries = _dict_entries(lines, line_col, id_field, name_field)
    best = F.max(F.struct(F.col("load_id"), F.col("appname")))
    return entries.groupBy("appid").agg(best.alias("b")).select("appid", F.col("b.appname").alias("appname"))


def publish_app_dict(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert one update load into the current dictionary: an update replaces the old name."""
    kept = current.join(updates.select("appid"), "appid", "left_anti")
    return kept.unionByName(updates.select("appid", "appname"))


def write_dict_snapshot(dictionary: DataFrame, path: str) -> DataFrame:
    """Write the dictionary as a new snapshot table and return it read back.

    ``path`` must be a new location: a snapshot never overwrites the table it
    was computed from.
    """
    dictionary.write.mode("errorifexists").parquet(path)
    return dictionary.sparkSession.read.parquet(path)


def parse_stop_words(lines: DataFrame, line_col: str = "word") -> DataFrame:
    """One row per distinct stop word; each whole line is a word, compared exactly."""
    return lines.select(F.col(line_col).alias("word")).distinct()


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Read a stop-word text file, one word per line."""
    return parse_stop_words(spark.read.text(path), "value")
