"""Dictionary jobs: the app dictionary, its published merge and the stop words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.config import scratch_path
from adlens.operators.joins import drop_stop_words, resolve_app_for_report as _resolve_report
from adlens.operators.joins import resolve_app_for_tag as _resolve_tag
from adlens.operators.tags import keyword_tokens
from adlens.plans.reports import APP_DICT_LOAD0_SQL
from adlens.plans.sql_text import APP_DICT_LOAD0, MERGED_APP_DICT, TAG_APP_NAME_SQL
from adlens.sources import dictionaries as D
from adlens.sources.tables import read_ad_events, read_table


def load0_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The app dictionary of the first full load."""
    return D.parse_app_dict(read_table(spark, tables_dir, "app_dict_lines"), 0)


def stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct stop words."""
    return D.parse_stop_words(read_table(spark, tables_dir, "stop_word_lines"))


def parse_app_dict(spark: SparkSession, tables_dir: str, load_id: int = 0) -> DataFrame:
    """One name per app ID of one dictionary load."""
    return D.parse_app_dict(read_table(spark, tables_dir, "app_dict_lines"), load_id)


PARSE_APP_DICT_SQL = APP_DICT_LOAD0_SQL


def parse_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct stop word, compared exactly."""
    return stop_words(spark, tables_dir)


PARSE_STOP_WORDS_SQL = "SELECT DISTINCT word FROM stop_word_lines"


def publish_app_dict(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Merge every dictionary load (newest name wins) and write it as a new snapshot table."""
    merged = D.merge_app_dict_loads(read_table(spark, tables_dir, "app_dict_lines"))
    return D.write_dict_snapshot(merged, out_path or scratch_path(spark, "app-dict"))


PUBLISH_APP_DICT_SQL = MERGED_APP_DICT


def resolve_app_for_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's app name for reports: dictionary name first, else the logged name."""
    resolved = _resolve_report(read_ad_events(spark, tables_dir), load0_dictionary(spark, tables_dir))
    return resolved.select("sessionid", "appid", "app")


RESOLVE_APP_FOR_REPORT_SQL = f"""
SELECT e.sessionid, e.appid, COALESCE(d.appname, e.appname, '') AS app
FROM ad_events e LEFT JOIN ({APP_DICT_LOAD0_SQL}) d ON e.appid = d.appid
"""


def resolve_app_for_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's app name for tags: logged name, else dictionary name, else the ID."""
    resolved = _resolve_tag(read_ad_events(spark, tables_dir), load0_dictionary(spark, tables_dir))
    return resolved.select("sessionid", "app")


RESOLVE_APP_FOR_TAG_SQL = f"""
SELECT e.sessionid, {TAG_APP_NAME_SQL} AS app
FROM ad_events e LEFT JOIN ({APP_DICT_LOAD0}) d ON e.appid = d.appid
"""


def keyword_stop_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty keyword token that is not a stop word, one row per occurrence."""
    log = read_ad_events(spark, tables_dir)
    words = log.select("sessionid", F.explode(keyword_tokens()).alias("word")).where(F.col("word") != "")
    return drop_stop_words(words, stop_words(spark, tables_dir)).select("sessionid", "word")


KEYWORD_STOP_FILTER_SQL = """
SELECT sessionid, word
FROM (SELECT sessionid, unnest(string_split(keywords, '|')) AS word FROM ad_events WHERE keywords IS NOT NULL)
WHERE word <> '' AND word NOT IN (SELECT word FROM stop_word_lines)
"""
