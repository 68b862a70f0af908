"""Ingest jobs over the ``log_lines`` table of raw comma-separated log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.config import scratch_path
from adlens.operators.reports import count_by_location
from adlens.sources import sinks
from adlens.schema import LOG_FIELDS
from adlens.sources.log_text import dropped_lines, number_losses, parse_log, split_log, write_log
from adlens.sources.tables import read_table


def split_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 85 text fields of every line that is long enough."""
    return split_log(read_table(spark, tables_dir, "log_lines"), "line")


SPLIT_LOG_LINES_SQL = """
SELECT f[1:85] AS fields
FROM (SELECT line, string_split(line, ',') AS f FROM log_lines)
WHERE length(line) >= 85 AND len(f) >= 85
"""


def ingest_log(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Type every kept line into the 85-column log, write it as Parquet and return it read back."""
    path = out_path or scratch_path(spark, "ingested-log")
    write_log(parse_log(read_table(spark, tables_dir, "log_lines"), "line"), path)
    return spark.read.parquet(path)


def ingest_losses(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Per number column, the fields that ingest turned into 0. Dropped lines are stored at ``quarantine_path``."""
    lines = read_table(spark, tables_dir, "log_lines")
    dropped_lines(lines, "line").write.parquet(quarantine_path or scratch_path(spark, "dropped-lines"))
    return number_losses(lines, "line")


def location_counts_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the raw lines, then write events per province and city as JSON lines.

    The typed log is written as Parquet first and the counts are computed from
    that stored log. Each JSON object has the keys ``count(1)``,
    ``provincename`` and ``cityname``; the result is the written file read back.
    """
    root = out_dir or scratch_path(spark, "location-counts-json")
    log = ingest_log(spark, tables_dir, f"{root}/log")
    counts = count_by_location(log)
    sinks.write_report_json(counts.withColumnRenamed("ct", "count(1)"), f"{root}/counts")
    back = spark.read.schema("`count(1)` BIGINT, provincename STRING, cityname STRING").json(f"{root}/counts")
    return back.select(F.col("`count(1)`").alias("ct"), "provincename", "cityname")


LOCATION_COUNTS_JSON_SQL = """
SELECT CAST(count(*) AS BIGINT) AS ct, f[25] AS provincename, f[26] AS cityname
FROM (SELECT line, string_split(line, ',') AS f FROM log_lines)
WHERE length(line) >= 85 AND len(f) >= 85
GROUP BY 2, 3
"""


# The typed log by the JDK parsing rules: ints are signed ASCII or full-width
# digits in range, doubles are decimal text (or NaN, Infinity) after trimming
# control characters and spaces; anything else is 0.
_FULL_WIDTH = "０１２３４５６７８９"
_ASCII_DIGITS = "translate({f}, '" + _FULL_WIDTH + "', '0123456789')"
_INT_SQL = ("COALESCE(CASE WHEN regexp_full_match(" + _ASCII_DIGITS + ", '[+-]?[0-9]+') "
            "THEN TRY_CAST(" + _ASCII_DIGITS + " AS INTEGER) END, 0)")
_TRIMMED = "regexp_replace({f}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_DOUBLE_SQL = ("COALESCE(CASE WHEN regexp_full_match(" + _TRIMMED + ", "
               "'[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') "
               "THEN TRY_CAST(regexp_replace(" + _TRIMMED + ", '[fFdD]$', '') AS DOUBLE) END, 0.0)")


def _typed_field_sql(i: int, dtype: T.DataType) -> str:
    f = f"f[{i + 1}]"
    if isinstance(dtype, T.IntegerType):
        return _INT_SQL.format(f=f)
    if isinstance(dtype, T.DoubleType):
        return _DOUBLE_SQL.format(f=f)
    return f


INGEST_LOG_SQL = (
    "SELECT " + ", ".join(f"{_typed_field_sql(i, t)} AS {n}" for i, (n, t) in enumerate(LOG_FIELDS))
    + " FROM (SELECT line, string_split(line, ',') AS f FROM log_lines)"
    + " WHERE length(line) >= 85 AND len(f) >= 85"
)
