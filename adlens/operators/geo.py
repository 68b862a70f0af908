"""Geo enrichment: geohash cells, the business-area cache and point-of-interest counts.

The cache maps an 8-character geohash cell to its business-area names. Events
are reduced to their distinct cells before any lookup, so the number of
geocoder answers needed grows with the number of cells, not of events.
"""

from __future__ import annotations

from math import pi, sin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.geohash import with_geohash
from adlens.functions.text import parse_double_or_null, split_all
from adlens.operators.filters import filter_geo_bounds, with_primary_user_id
from adlens.operators.joins import geo_cache_misses, lookup_business_areas
from adlens.sources import geo_replies as replies_src


def assign_geo_cells(df: DataFrame, precision: int = 8, lon: str = "lon_deg", lat: str = "lat_deg",
                     in_range: bool = False) -> DataFrame:
    """Add ``geohash`` of ``(lon, lat)``; NULL outside [-180, 180] x [-90, 90]."""
    return with_geohash(df, lon, lat, precision, in_range=in_range)


def in_box_cells(log: DataFrame, precision: int = 8) -> DataFrame:
    """In-box events with ``lon_deg``, ``lat_deg`` and ``geohash``."""
    return assign_geo_cells(filter_geo_bounds(log), precision, in_range=True)


def reply_cells(replies: DataFrame, precision: int = 8) -> DataFrame:
    """Each reply's cell (no bounds check) and business areas; unusable coordinates dropped."""
    areas = replies_src.extract_business_areas(replies)
    located = areas.withColumns({"lon": parse_double_or_null("longing"), "lat": parse_double_or_null("lat")})
    valid = located.where(F.col("lon").between(-180.0, 180.0) & F.col("lat").between(-90.0, 90.0))
    # Declare the kept coordinates non-NULL so the cell is too.
    valid = valid.withColumns({"lon": F.coalesce("lon", F.lit(0.0)), "lat": F.coalesce("lat", F.lit(0.0))})
    return with_geohash(valid, "lon", "lat", precision, in_range=True)


def refresh_geo_cache(cache: DataFrame, replies: DataFrame, precision: int = 8) -> DataFrame:
    """The cache plus one entry per uncached cell that some reply hits.

    The reply with the smallest (lon, lat, areas) fixes a new cell's answer, so
    the result does not depend on row order; an empty answer is cached too and a
    cached answer is never replaced.
    """
    cells = reply_cells(replies, precision)
    best = F.min(F.struct("lon", "lat", "areas")).alias("b")
    candidates = cells.groupBy("geohash").agg(best).select("geohash", F.col("b.areas").alias("areas"))
    new = candidates.join(cache.select("geohash"), "geohash", "left_anti")
    return cache.select("geohash", "areas").unionByName(new)


def located_points(points: DataFrame) -> DataFrame:
    """``"lon,lat"`` texts with ``__lon`` and ``__lat``: NULL without exactly one comma, or where a number does not parse."""
    parts = split_all("point", ",")
    one_comma = F.size(parts) == 2
    split = points.withColumns({"__lon_text": F.when(one_comma, F.get(parts, 0)),
                                "__lat_text": F.when(one_comma, F.get(parts, 1))})
    return split.withColumns({"__lon": parse_double_or_null("__lon_text"),
                              "__lat": parse_double_or_null("__lat_text")})


def geocode_points(points: DataFrame, cache: DataFrame, precision: int = 8) -> DataFrame:
    """``(point, geohash, areas)`` for ``"lon,lat"`` texts, with no bounds check.

    A point needs exactly one comma and two parsable numbers inside the
    world's range; otherwise its geohash and areas are NULL.
    """
    cells = with_geohash(located_points(points), "__lon", "__lat", precision)
    return lookup_business_areas(cells, cache).select("point", "geohash", "areas")


#: The sphere that distances are measured on, in metres.
EARTH_RADIUS = 6_371_000.0


def _in_space(lon: str, lat: str, size: float, prefix: str) -> list[str]:
    """SQL for a place's position in space, in metres, and the cube of edge ``size`` that holds it."""
    x = {"x": f"cos(radians({lat})) * cos(radians({lon}))", "y": f"cos(radians({lat})) * sin(radians({lon}))", "z": f"sin(radians({lat}))"}
    return [f"{EARTH_RADIUS}D * {v} AS {prefix}{k}" for k, v in x.items()] + [
        f"CAST(floor({EARTH_RADIUS}D * {v} / {size}D) AS BIGINT) AS c{k}" for k, v in x.items()]


def events_near_points(points: DataFrame, log: DataFrame, radius: float = 1000.0) -> DataFrame:
    """``(point, events, users)``: in-box events within ``radius`` metres of each distinct usable point.

    Places are compared in space, where cubes as wide as the radius have no odd
    cells at the poles or the date line: an event is near a point only if their
    cubes touch. Events at one place are summed per user first. ``users`` counts
    primary user IDs; a point without near events has zeros.
    """
    # The straight line through the earth between places that lie the radius apart.
    reach = 2 * EARTH_RADIUS * sin(min(radius / EARTH_RADIUS, pi) / 2)
    usable = located_points(points.select("point").distinct()).where("__lon BETWEEN -180 AND 180 AND __lat BETWEEN -90 AND 90")
    # Stable numbers: 0.0 and -0.0 are one place.
    usable = usable.select("point", (F.col("__lon") + 0.0).alias("lon"), (F.col("__lat") + 0.0).alias("lat"))
    around = usable.select("lon", "lat").distinct().selectExpr("lon", "lat", *_in_space("lon", "lat", reach, "p"))
    for c in ("cx", "cy", "cz"):
        around = around.withColumn(c, F.explode(F.array(*(F.col(c) + step for step in (-1, 0, 1)))))
    seen = with_primary_user_id(filter_geo_bounds(log)).groupBy("lon_deg", "lat_deg", "user_id").agg(F.count(F.lit(1)).alias("n"))
    seen = seen.selectExpr("user_id", "n", *_in_space("lon_deg", "lat_deg", reach, "e"))
    near = around.join(seen, ["cx", "cy", "cz"]).where(f"pow(px - ex, 2) + pow(py - ey, 2) + pow(pz - ez, 2) <= {reach * reach}D")
    counts = near.groupBy("lon", "lat", "user_id").agg(F.sum("n").alias("n")).groupBy("lon", "lat").agg(
        F.sum("n").alias("events"), F.count("user_id").alias("users"))
    return usable.join(counts, ["lon", "lat"], "left").select(
        "point", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"), F.coalesce("users", F.lit(0)).cast("bigint").alias("users"))


def business_area_tags(cells: DataFrame, cache: DataFrame, key: str) -> DataFrame:
    """``(key, tag, weight)`` of cached business areas, aggregated per key.

    Rows are first counted per ``(key, geohash)``, so the cache join and the
    explode see one row per distinct pair instead of one per event.
    """
    per_cell = cells.groupBy(key, "geohash").agg(F.count(F.lit(1)).alias("n"))
    joined = lookup_business_areas(per_cell, cache).where(F.col("areas").isNotNull())
    exploded = joined.select(key, F.explode("areas").alias("tag"), "n")
    return exploded.groupBy(key, "tag").agg(F.sum("n").cast("bigint").alias("weight"))


def _valid_pois(replies: DataFrame) -> DataFrame:
    # One expression, not a filter and a projection: Spark would parse the body for each.
    v = F.col("__v")
    pois = F.when(replies_src.valid_reply(v), replies_src.poi_structs(v))
    return replies.select(replies_src.reply_variant("body").alias("__v")).select(F.explode(pois).alias("poi"))


def poi_count_by_area(replies: DataFrame) -> DataFrame:
    """Points of interest per business area over valid replies; blank or non-string areas skipped."""
    pois = _valid_pois(replies).select(F.col("poi.businessarea").alias("businessarea"))
    named = pois.where(F.col("businessarea").isNotNull() & (F.col("businessarea") != ""))
    return named.groupBy("businessarea").agg(F.count(F.lit(1)).alias("ct"))


def poi_count_by_type(replies: DataFrame) -> DataFrame:
    """Occurrences of each non-empty ``;``-separated POI type token over valid replies."""
    types = _valid_pois(replies).select(F.col("poi.type").alias("type")).where(F.col("type").isNotNull())
    tokens = types.select(F.explode(split_all("type", ";")).alias("poi_type")).where(F.col("poi_type") != "")
    return tokens.groupBy("poi_type").agg(F.count(F.lit(1)).alias("ct"))


__all__ = [
    "assign_geo_cells", "in_box_cells", "reply_cells", "refresh_geo_cache", "located_points", "geocode_points",
    "events_near_points", "business_area_tags",
    "poi_count_by_area", "poi_count_by_type", "geo_cache_misses", "lookup_business_areas",
]
