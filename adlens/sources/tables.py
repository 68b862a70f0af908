"""Reading the stored tables of a data set folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.schema import LOG_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<name>.parquet`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan stored table ``name`` of ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Scan the typed ad log with its declared schema (no footer schema merging)."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_ad_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the typed ad log of ``tables_dir``."""
    return read_log(spark, table_path(tables_dir, "ad_events"))
