"""Ingest: raw comma-separated log lines to the typed ad log.

A line is split on every comma with no quote handling, so a quoted ``"a,b"``
field simply shifts the later columns. Lines shorter than 85 characters or
with fewer than 85 fields are dropped; fields after the 85th are ignored. A
number that does not parse becomes 0. Ingest is a single map-only stage:
nothing is shuffled or collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.text import (
    parse_double_or_null_sql, parse_double_sql, parse_int_or_null_sql, parse_int_sql, split_all,
)
from adlens.functions.times import event_day
from adlens.schema import LOG_FIELDS, LOG_WIDTH


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Scan raw log text files; one row per line in column ``value``."""
    return spark.read.text(path)


def split_log(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Split each kept line into its first 85 text fields, column ``fields``."""
    fields = split_all(line_col, ",")
    return (
        lines.where((F.length(line_col) >= LOG_WIDTH) & (F.size(fields) >= LOG_WIDTH))
        .select(F.slice(fields, 1, LOG_WIDTH).alias("fields"))
    )


def _typed_sql(i: int, dtype: T.DataType) -> str:
    field = f"get(fields, {i})"
    if isinstance(dtype, T.IntegerType):
        return parse_int_sql(field)
    if isinstance(dtype, T.DoubleType):
        return parse_double_sql(field)
    return field


def parse_log(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Type every field of every kept line by position into the 85-column ad log."""
    split = split_log(lines, line_col)
    return split.selectExpr(*[f"{_typed_sql(i, dtype)} AS `{name}`" for i, (name, dtype) in enumerate(LOG_FIELDS)])


def write_log(log: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace ``path`` with the typed log as Snappy-compressed Parquet.

    ``partition_by`` names columns to lay the files out by (for example a day
    column derived from ``requestdate``), so later scans can skip partitions.
    """
    writer = log.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_log_by_day(log: DataFrame, path: str) -> None:
    """Replace ``path`` with the log in one folder per ``event_day``; events without a day have their own.

    Rows are dealt to tasks by day first, so that a day has few files, and a
    large day is split between tasks.
    """
    write_log(log.withColumn("event_day", event_day()).hint("rebalance", "event_day"), path, ["event_day"])


def dropped_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """The lines that ``split_log`` drops, as they are."""
    kept = (F.length(line_col) >= LOG_WIDTH) & (F.size(split_all(line_col, ",")) >= LOG_WIDTH)
    return lines.where(~F.coalesce(kept, F.lit(False)))


def number_losses(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """``(column_name, empty, invalid)``: fields of kept lines that were empty or no number, and so became 0."""
    kinds = {T.IntegerType: parse_int_or_null_sql, T.DoubleType: parse_double_or_null_sql}
    numbers = [(i, name, kinds[type(dtype)]) for i, (name, dtype) in enumerate(LOG_FIELDS) if type(dtype) in kinds]
    counts = split_log(lines, line_col).selectExpr(*(
        expr for i, name, parse in numbers for expr in (
            f"count_if(get(fields, {i}) = '') AS `empty {name}`",
            f"count_if(get(fields, {i}) <> '' AND ({parse(f'get(fields, {i})')}) IS NULL) AS `invalid {name}`")))
    pairs = ", ".join(f"'{name}', `empty {name}`, `invalid {name}`" for _, name, _ in numbers)
    return counts.selectExpr(f"stack({len(numbers)}, {pairs}) AS (column_name, empty, invalid)")


def ingest_log(spark: SparkSession, text_path: str, parquet_path: str) -> DataFrame:
    """Read raw text, type it, write it as Parquet and return the stored log."""
    write_log(parse_log(read_log_text(spark, text_path)), parquet_path)
    return spark.read.parquet(parquet_path)
