"""Geo jobs: bounds, geohash cells, the business-area cache, replies and POI counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.config import scratch_path
from adlens.operators import geo as G
from adlens.operators.filters import filter_geo_bounds as _filter_geo_bounds
from adlens.operators.filters import filter_identified, with_primary_user_id
from adlens.sources import geo_replies as R
from adlens.plans.sql_text import (
    IDENTIFIED_SQL, PRIMARY_ID_SQL, REPLY_FIELDS_SQL, geohash_sql, jdk_double_sql, nonblank_sql,
)
from adlens.sources.tables import read_ad_events, read_table


def filter_geo_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose coordinates fall inside the mainland box, with the parsed degrees."""
    return _filter_geo_bounds(read_ad_events(spark, tables_dir)).select("sessionid", "lon_deg", "lat_deg")


def assign_geo_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-box events with their 8-character geohash cell."""
    return G.in_box_cells(read_ad_events(spark, tables_dir)).select("sessionid", "lon_deg", "lat_deg", "geohash")


def lookup_business_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-box events with the cached business areas of their cell (NULL when uncached)."""
    cells = G.in_box_cells(read_ad_events(spark, tables_dir))
    return G.lookup_business_areas(cells, read_table(spark, tables_dir, "geo_cache")).select(
        "sessionid", "geohash", "areas")


def geo_cache_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of in-box events that the cache lacks, each with one coordinate to geocode."""
    cells = G.in_box_cells(read_ad_events(spark, tables_dir))
    return G.geo_cache_misses(cells, read_table(spark, tables_dir, "geo_cache"))


def parse_geo_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields of every stored reply."""
    return R.parse_geo_replies(read_table(spark, tables_dir, "geo_replies"))


def filter_valid_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored replies that succeeded and carry a non-empty result."""
    return R.filter_valid_replies(read_table(spark, tables_dir, "geo_replies")).select("longing", "lat", "body")


def extract_business_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business-area names of every stored reply."""
    return R.extract_business_areas(read_table(spark, tables_dir, "geo_replies"))


def refresh_geo_cache(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The cache with entries added for uncached cells from stored replies, written as a new table."""
    refreshed = G.refresh_geo_cache(read_table(spark, tables_dir, "geo_cache"),
                                    read_table(spark, tables_dir, "geo_replies"))
    path = out_path or scratch_path(spark, "geo-cache")
    refreshed.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def geo_enrich_cycle(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """One enrichment cycle: find the log's uncached cells, answer them from stored
    replies, save the refreshed cache as a new table, then tag users with business areas.

    The list of uncached cells is stored beside the new cache, with ``-misses``
    added to its path. Cached answers are never replaced.
    """
    log = read_ad_events(spark, tables_dir)
    path = out_path or scratch_path(spark, "geo-cache")
    misses = G.geo_cache_misses(G.in_box_cells(log), read_table(spark, tables_dir, "geo_cache"))
    misses.write.mode("errorifexists").parquet(f"{path}-misses")
    refreshed = refresh_geo_cache(spark, tables_dir, path)
    users = G.in_box_cells(with_primary_user_id(filter_identified(log)))
    return G.business_area_tags(users, refreshed, "user_id")


def geocode_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geohash cell and cached business areas of every ``lon,lat`` point."""
    return G.geocode_points(read_table(spark, tables_dir, "geo_points"), read_table(spark, tables_dir, "geo_cache"))


def poi_count_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of interest per business area over valid replies."""
    return G.poi_count_by_area(read_table(spark, tables_dir, "geo_replies"))


def poi_count_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each point-of-interest type token over valid replies."""
    return G.poi_count_by_type(read_table(spark, tables_dir, "geo_replies"))


_COORDS = (f"SELECT sessionid, COALESCE({jdk_double_sql('longing')}, 0.0) AS lon_deg, "
           f"COALESCE({jdk_double_sql('lat')}, 0.0) AS lat_deg FROM ad_events")

FILTER_GEO_BOUNDS_SQL = f"SELECT * FROM ({_COORDS}) WHERE lon_deg BETWEEN 73 AND 135 AND lat_deg BETWEEN 3 AND 54"

ASSIGN_GEO_CELLS_SQL = (f"SELECT sessionid, lon_deg, lat_deg, {geohash_sql('lon_deg', 'lat_deg')} AS geohash "
                        f"FROM ({FILTER_GEO_BOUNDS_SQL})")

LOOKUP_BUSINESS_AREAS_SQL = f"""
SELECT c.sessionid, c.geohash, g.areas FROM ({ASSIGN_GEO_CELLS_SQL}) c LEFT JOIN geo_cache g ON c.geohash = g.geohash
"""

GEO_CACHE_MISSES_SQL = f"""
SELECT geohash, p.lon_deg AS lon_deg, p.lat_deg AS lat_deg FROM (
  SELECT geohash, min({{'lon_deg': lon_deg, 'lat_deg': lat_deg}}) AS p FROM ({ASSIGN_GEO_CELLS_SQL}) GROUP BY geohash
) WHERE geohash NOT IN (SELECT geohash FROM geo_cache)
"""

_POINT_PARTS = f"""
SELECT point,
  CASE WHEN len(string_split(point, ',')) = 2 THEN {jdk_double_sql("string_split(point, ',')[1]")} END AS lon,
  CASE WHEN len(string_split(point, ',')) = 2 THEN {jdk_double_sql("string_split(point, ',')[2]")} END AS lat
FROM geo_points
"""

GEOCODE_POINTS_SQL = f"""
SELECT p.point, p.geohash, g.areas FROM (
  SELECT point, CASE WHEN lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 THEN {geohash_sql('lon', 'lat')} END
    AS geohash FROM ({_POINT_PARTS})
) p LEFT JOIN geo_cache g ON p.geohash = g.geohash
"""

FILTER_VALID_REPLIES_SQL = f"SELECT longing, lat, body FROM ({REPLY_FIELDS_SQL}) WHERE status_ok AND regeocode_ok"

_POI_ITEMS = f"""
SELECT unnest(json_extract(body, '$.regeocode.pois[*]')) AS item
FROM ({FILTER_VALID_REPLIES_SQL}) WHERE json_type(body, '$.regeocode.pois') = 'ARRAY'
"""

POI_COUNT_BY_AREA_SQL = f"""
SELECT json_extract_string(item, '$.businessarea') AS businessarea, CAST(count(*) AS BIGINT) AS ct
FROM ({_POI_ITEMS})
WHERE json_type(item) = 'OBJECT' AND json_type(item, '$.businessarea') = 'VARCHAR'
  AND json_extract_string(item, '$.businessarea') <> ''
GROUP BY 1
"""

POI_COUNT_BY_TYPE_SQL = f"""
SELECT poi_type, CAST(count(*) AS BIGINT) AS ct FROM (
  SELECT unnest(string_split(json_extract_string(item, '$.type'), ';')) AS poi_type FROM ({_POI_ITEMS})
  WHERE json_type(item) = 'OBJECT' AND json_type(item, '$.type') = 'VARCHAR'
) WHERE poi_type <> '' GROUP BY 1
"""

_AREA_ITEMS = """
CASE WHEN json_exists(body, '$.regeocode.addressComponent.businessAreas')
     THEN CASE WHEN json_type(body, '$.regeocode.addressComponent.businessAreas') = 'ARRAY'
               THEN json_extract(body, '$.regeocode.addressComponent.businessAreas[*]') END
     ELSE CASE WHEN json_type(body, '$.regeocode.addressComponent.businessAress') = 'ARRAY'
               THEN json_extract(body, '$.regeocode.addressComponent.businessAress[*]') END END
"""

_NAMES = (f"list_filter(list_transform({_AREA_ITEMS}, lambda x: CASE WHEN json_type(x) = 'OBJECT' AND "
          f"json_type(x, '$.name') = 'VARCHAR' THEN json_extract_string(x, '$.name') END), "
          f"lambda n: {nonblank_sql('n')})")

EXTRACT_BUSINESS_AREAS_SQL = f"""
SELECT g.longing, g.lat, COALESCE(a.areas, CAST([] AS VARCHAR[])) AS areas
FROM geo_replies g LEFT JOIN (
  SELECT body, longing, lat, first(COALESCE({_NAMES}, CAST([] AS VARCHAR[]))) AS areas
  FROM ({REPLY_FIELDS_SQL})
  WHERE status_ok AND regeocode_ok AND json_type(body, '$.regeocode.addressComponent') = 'OBJECT'
    AND len(json_keys(json_extract(body, '$.regeocode.addressComponent'))) > 0
  GROUP BY body, longing, lat
) a ON g.body = a.body AND g.longing = a.longing AND g.lat = a.lat
"""

REFRESH_GEO_CACHE_SQL = f"""
WITH located AS (
  SELECT {jdk_double_sql('longing')} AS lon, {jdk_double_sql('lat')} AS lat, areas
  FROM ({EXTRACT_BUSINESS_AREAS_SQL})
), cells AS (
  SELECT {geohash_sql('lon', 'lat')} AS geohash, lon, lat, areas FROM located
  WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
), best AS (
  SELECT geohash, min({{'lon': lon, 'lat': lat, 'areas': areas}}) AS b FROM cells GROUP BY geohash
)
SELECT geohash, areas FROM geo_cache
UNION ALL
SELECT geohash, b.areas FROM best WHERE geohash NOT IN (SELECT geohash FROM geo_cache)
"""

GEO_ENRICH_CYCLE_SQL = f"""
WITH cache AS ({REFRESH_GEO_CACHE_SQL}),
users AS (
  SELECT {PRIMARY_ID_SQL} AS user_id, COALESCE({jdk_double_sql('longing')}, 0.0) AS lon,
    COALESCE({jdk_double_sql('lat')}, 0.0) AS lat
  FROM ad_events WHERE ({IDENTIFIED_SQL})
)
SELECT user_id, tag, CAST(count(*) AS BIGINT) AS weight FROM (
  SELECT u.user_id, unnest(c.areas) AS tag FROM users u JOIN cache c ON {geohash_sql('u.lon', 'u.lat')} = c.geohash
  WHERE u.lon BETWEEN 73 AND 135 AND u.lat BETWEEN 3 AND 54
) WHERE tag IS NOT NULL GROUP BY 1, 2
"""

_POI_FIELD = ("CASE WHEN json_type(x, '$.{f}') = 'VARCHAR' THEN json_extract_string(x, '$.{f}') END")

PARSE_GEO_REPLIES_SQL = f"""
SELECT g.longing, g.lat, a.status, COALESCE(a.regeocode_ok, false) AS regeocode_ok, a.pois
FROM geo_replies g LEFT JOIN (
  SELECT body, json_extract_string(body, '$.status') AS status,
    COALESCE(json_type(body, '$.regeocode') = 'OBJECT'
             AND len(json_keys(json_extract(body, '$.regeocode'))) > 0, false) AS regeocode_ok,
    CASE WHEN json_type(body, '$.regeocode.pois') = 'ARRAY' THEN
      list_transform(list_filter(json_extract(body, '$.regeocode.pois[*]'), lambda x: json_type(x) = 'OBJECT'),
                     lambda x: {{'businessarea': {_POI_FIELD.format(f='businessarea')},
                                 'type': {_POI_FIELD.format(f='type')}}})
    END AS pois
  FROM (SELECT DISTINCT body FROM geo_replies WHERE json_valid(body) AND json_type(body) = 'OBJECT')
) a ON g.body = a.body
"""


def events_near_points(spark: SparkSession, tables_dir: str, radius: float = 1000.0) -> DataFrame:
    """Events and users within ``radius`` metres of each given place."""
    return G.events_near_points(read_table(spark, tables_dir, "geo_points"), read_ad_events(spark, tables_dir), radius)


# Every place against every event, by the haversine formula.
EVENTS_NEAR_POINTS_SQL = f"""
WITH p AS (SELECT DISTINCT point, lon, lat FROM ({_POINT_PARTS}) WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90),
     e AS (SELECT COALESCE({jdk_double_sql('longing')}, 0.0) AS x, COALESCE({jdk_double_sql('lat')}, 0.0) AS y, {PRIMARY_ID_SQL} AS user_id FROM ad_events),
     n AS (SELECT p.point, e.user_id FROM p JOIN e ON x BETWEEN 73 AND 135 AND y BETWEEN 3 AND 54
           AND 2 * 6371000 * asin(least(1, sqrt(sin(radians(y - p.lat) / 2) ** 2 + cos(radians(y)) * cos(radians(p.lat)) * sin(radians(x - p.lon) / 2) ** 2))) <= 1000)
SELECT p.point, (SELECT count(*) FROM n WHERE n.point = p.point) AS events,
       (SELECT count(DISTINCT user_id) FROM n WHERE n.point = p.point) AS users
FROM p
"""
