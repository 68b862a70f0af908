"""Helpers for building small logs and comparing results."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from adlens.schema import LOG_COLUMNS, LOG_SCHEMA


def make_log(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A typed ad log of the given rows; unspecified columns are NULL."""
    unknown = {k for r in rows for k in r} - set(LOG_COLUMNS)
    assert not unknown, unknown
    data = [tuple(r.get(c) for c in LOG_COLUMNS) for r in rows]
    return spark.createDataFrame(data, LOG_SCHEMA)


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def bag(rows) -> list:
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def collect_bag(df: DataFrame) -> list:
    return bag(df.collect())
