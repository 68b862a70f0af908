"""Lookups against dictionaries, stop words, the geo cache and component labels.

Lookup tables are unique on their key, so a join never multiplies log rows.
Joins are plain equi-joins: Spark broadcasts a lookup side by its size in bytes,
and adaptive execution splits a hot key (one app or one geohash cell with a large
share of events) when both sides are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import nonblank


def _with_dict_name(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    side = dictionary.select(F.col("appid").alias("__appid"), F.col("appname").alias("__dict_appname"))
    return log.join(side, log["appid"] == side["__appid"], "left").drop("__appid")


def resolve_app_for_report(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``app``: the dictionary name of ``appid`` when listed, else the logged name (NULL as '')."""
    joined = _with_dict_name(log, dictionary)
    app = F.coalesce(F.col("__dict_appname"), F.col("appname"), F.lit(""))
    return joined.withColumn("app", app).drop("__dict_appname")


def resolve_app_for_tag(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``app``: the logged name when not blank; else, for a non-blank ID, its
    dictionary name or the ID itself; else NULL."""
    joined = _with_dict_name(log, dictionary)
    app = (F.when(nonblank("appname"), F.col("appname"))
           .when(nonblank("appid"), F.coalesce(F.col("__dict_appname"), F.col("appid"))))
    return joined.withColumn("app", app).drop("__dict_appname")


def drop_stop_words(words: DataFrame, stop_words: DataFrame, word_col: str = "word") -> DataFrame:
    """Remove rows whose word equals a stop word exactly; NULL words are kept."""
    side = stop_words.select(F.col("word").alias("__stop"))
    return words.join(side, words[word_col] == side["__stop"], "left_anti")


def lookup_business_areas(cells: DataFrame, cache: DataFrame) -> DataFrame:
    """Add ``areas``: the cached list of the row's ``geohash``, or NULL when not cached."""
    side = cache.select(F.col("geohash").alias("__gh"), F.col("areas"))
    return cells.join(side, cells["geohash"] == side["__gh"], "left").drop("__gh")


def geo_cache_misses(cells: DataFrame, cache: DataFrame) -> DataFrame:
    """Cells of ``cells`` the cache lacks, each with its smallest (lon_deg, lat_deg).

    Events are hashed down to one row per cell and longitude; only those that the
    cache lacks are then compared as pairs. A cached empty list is a hit.
    ``cells`` should hold only rows with a cell (see ``in_box_cells``).
    """
    places = cells.groupBy("geohash", "lon_deg").agg(F.min("lat_deg").alias("lat_deg"))
    missing = places.join(cache.select("geohash"), "geohash", "left_anti")
    first = F.min(F.struct("lon_deg", "lat_deg")).alias("p")
    return missing.groupBy("geohash").agg(first).select("geohash", "p.lon_deg", "p.lat_deg")


def attach_component(payload: DataFrame, components: DataFrame, key: str = "id") -> DataFrame:
    """Inner join of component labels to payload rows; repeated payload rows are all kept."""
    return payload.join(components, key)
