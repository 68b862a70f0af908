"""Geohash cells, the business-area cache and geocoder replies.

Every reply below is made up for the test.
"""

from __future__ import annotations

import json

import pytest
from adlens.functions.geohash import with_geohash
from adlens.operators import geo as G
from adlens.operators.joins import geo_cache_misses
from adlens.sources import geo_replies as R

VECTORS = [
    (116.310003, 39.991957, "wx4ew8q6"),
    (73.0, 3.0, "t8ecj4hu"),
    (135.0, 54.0, "z1850n2h"),
    (10.40744, 57.64911, "u4pruydq"),
]


def _bisect_geohash(lon: float, lat: float, precision: int = 8) -> str:
    """Textbook geohash by interval halving, longitude first."""
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    lo = [-180.0, -90.0]
    hi = [180.0, 90.0]
    bits, out, even = [], [], True
    while len(out) < precision:
        k = 0 if even else 1
        v = lon if even else lat
        mid = (lo[k] + hi[k]) / 2
        if v >= mid:
            bits.append(1)
            lo[k] = mid
        else:
            bits.append(0)
            hi[k] = mid
        even = not even
        if len(bits) == 5:
            out.append(alphabet[int("".join(map(str, bits)), 2)])
            bits = []
    return "".join(out)


def test_geohash_vectors(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in VECTORS], "lon double, lat double")
    got = [r["geohash"] for r in with_geohash(df, "lon", "lat").collect()]
    assert got == [h for _, _, h in VECTORS]


def test_geohash_agrees_with_bisection(spark):
    import random
    rng = random.Random(7)
    points = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(500)]
    points += [(180.0, 90.0), (-180.0, -90.0), (0.0, 0.0)]
    df = spark.createDataFrame(points, "lon double, lat double")
    for precision in (5, 8, 12):
        got = [r["geohash"] for r in with_geohash(df, "lon", "lat", precision).collect()]
        assert got == [_bisect_geohash(a, b, precision) for a, b in points]


def test_out_of_range_gives_null(spark):
    df = spark.createDataFrame([(181.0, 0.0), (0.0, -91.0), (None, 1.0), (float("nan"), 1.0)],
                               "lon double, lat double")
    assert [r["geohash"] for r in with_geohash(df, "lon", "lat").collect()] == [None] * 4


def _replies(spark, bodies):
    return spark.createDataFrame([("116.310003", "39.991957", b) for b in bodies],
                                 "longing string, lat string, body string")


GOOD = json.dumps({"status": "1", "regeocode": {
    "addressComponent": {"businessAreas": [{"name": "north"}, [], "junk", {"name": " "}, {"name": "harbour"}]},
    "pois": [{"businessarea": "north", "type": "food;;cafe;"}, "junk", {"businessarea": []},
             {"businessarea": "", "type": "shop"}, {"type": None}]}})
MISSPELT = json.dumps({"status": 1, "regeocode": {"addressComponent": {"businessAress": [{"name": "market"}]},
                                                  "pois": []}})
FAILED = json.dumps({"status": "0", "regeocode": {"addressComponent": {"businessAreas": [{"name": "x"}]}}})
EMPTY = json.dumps({"status": "1", "regeocode": {}})
STRING_ARRAY = json.dumps({"status": "1", "regeocode": {"addressComponent": {"businessAreas": "[]"}}})
TRUNCATED = GOOD[:40]


def test_reply_parsing_is_per_reply(spark):
    replies = _replies(spark, [GOOD, MISSPELT, FAILED, EMPTY, STRING_ARRAY, TRUNCATED])
    areas = [r["areas"] for r in R.extract_business_areas(replies).collect()]
    assert areas == [["north", "harbour"], ["market"], [], [], [], []]
    valid = [r["body"] for r in R.filter_valid_replies(replies).collect()]
    assert valid == [GOOD, MISSPELT, STRING_ARRAY]
    parsed = R.parse_geo_replies(replies).collect()
    assert [r["status"] for r in parsed] == ["1", "1", "0", "1", "1", None]
    assert [r["regeocode_ok"] for r in parsed] == [True, True, True, False, True, False]
    assert [tuple(p) for p in parsed[0]["pois"]] == [("north", "food;;cafe;"), (None, None), ("", "shop"),
                                                      (None, None)]
    assert parsed[5]["pois"] is None


def test_poi_counts(spark):
    replies = _replies(spark, [GOOD, GOOD, FAILED, TRUNCATED])
    by_area = {r["businessarea"]: r["ct"] for r in G.poi_count_by_area(replies).collect()}
    assert by_area == {"north": 2}
    by_type = {r["poi_type"]: r["ct"] for r in G.poi_count_by_type(replies).collect()}
    assert by_type == {"food": 2, "cafe": 2, "shop": 2}


def test_refresh_never_replaces_a_cached_answer(spark):
    cache = spark.createDataFrame([("wx4ew8q6", [])], "geohash string, areas array<string>")
    replies = spark.createDataFrame([
        ("116.310003", "39.991957", GOOD),
        ("73", "3", MISSPELT),
        ("73", "3.0000001", GOOD),
        ("abc", "1", GOOD),
        ("200", "1", GOOD),
    ], "longing string, lat string, body string")
    refreshed = {r["geohash"]: r["areas"] for r in G.refresh_geo_cache(cache, replies).collect()}
    assert refreshed == {"wx4ew8q6": [], "t8ecj4hu": ["market"]}


def test_cache_misses_pick_smallest_point(spark):
    points = [(116.3100031, 39.991957), (116.310003, 39.9919571), (116.310003, 39.991957), (73.0, 3.0)]
    cells = spark.createDataFrame(points, "lon_deg double, lat_deg double")
    cells = G.assign_geo_cells(cells)
    cache = spark.createDataFrame([("t8ecj4hu", [])], "geohash string, areas array<string>")
    misses = [tuple(r) for r in geo_cache_misses(cells, cache).collect()]
    assert misses == [("wx4ew8q6", 116.310003, 39.991957)]


def test_geocode_points(spark):
    points = spark.createDataFrame([("116.310003,39.991957",), ("116.310003, 39.991957",), ("1,2,3",),
                                    ("abc,1",), ("190,1",), ("73",)], "point string")
    cache = spark.createDataFrame([("wx4ew8q6", ["north"])], "geohash string, areas array<string>")
    got = sorted(((r["geohash"], r["areas"]) for r in G.geocode_points(points, cache).collect()), key=lambda r: r[0] is None)
    assert got == [("wx4ew8q6", ["north"]), ("wx4ew8q6", ["north"]), (None, None), (None, None), (None, None),
                   (None, None)]


@pytest.mark.parametrize("text,inside", [("116.31", True), (" 116.31 ", True), ("abc", False), ("NaN", False),
                                         ("", False), ("135", True), ("135.0000001", False)])
def test_bounds(spark, text, inside):
    from support import make_log

    from adlens.operators.filters import filter_geo_bounds
    log = make_log(spark, [dict(sessionid="s", longing=text, lat="30")])
    assert (filter_geo_bounds(log).count() == 1) is inside


def test_business_area_tags_are_summed(spark):
    cells = spark.createDataFrame([("u", "wx4ew8q6"), ("u", "wx4ew8q6"), ("v", "zzzzzzzz")],
                                  "user_id string, geohash string")
    cache = spark.createDataFrame([("wx4ew8q6", ["north", "north"])], "geohash string, areas array<string>")
    got = sorted(map(tuple, G.business_area_tags(cells, cache, "user_id").collect()))
    assert got == [("u", "north", 4)]


def test_enrich_cycle_against_brute_force(spark, sf_dir):
    from collections import Counter

    from adlens.operators.filters import filter_identified, with_primary_user_id
    from adlens.plans import geo as plans
    from adlens.sources.tables import read_ad_events, read_table
    got = {(r["user_id"], r["tag"]): r["weight"] for r in plans.geo_enrich_cycle(spark, sf_dir).collect()}
    cache = {r["geohash"]: r["areas"] for r in G.refresh_geo_cache(
        read_table(spark, sf_dir, "geo_cache"), read_table(spark, sf_dir, "geo_replies")).collect()}
    rows = G.in_box_cells(with_primary_user_id(filter_identified(read_ad_events(spark, sf_dir)))).select(
        "user_id", "geohash").collect()
    expected = Counter()
    for r in rows:
        for area in cache.get(r["geohash"]) or []:
            expected[(r["user_id"], area)] += 1
    assert got == dict(expected)


def test_reply_text_files(spark, tmp_path):
    path = tmp_path / "replies.json"
    path.write_text("\n".join([GOOD, TRUNCATED, MISSPELT]) + "\n", encoding="utf-8")
    replies = R.read_reply_text(spark, str(path))
    by_area = {r["businessarea"]: r["ct"] for r in G.poi_count_by_area(replies).collect()}
    assert by_area == {"north": 1}
    assert [r["areas"] for r in R.extract_business_areas(replies).collect()] == [["north", "harbour"], [], ["market"]]


def test_only_one_whole_json_value_is_a_reply(spark):
    bodies = ['{"a":1}', ' {"a":1}\n', "1, 2", "1] x", '{"a":1} x', "", "  ", "1,", "1],[2", '{"a":1}}', '{"a":1,"a":2}', None]
    got = _replies(spark, bodies).select(R.reply_variant("body").cast("string").alias("v")).collect()
    assert [r.v for r in got] == ['{"a":1}', '{"a":1}'] + [None] * 10


def test_cache_miss_names_the_smallest_place_of_its_cell(spark):
    cells = spark.createDataFrame([("a", 2.0, 1.0), ("a", 1.0, 9.0), ("a", 1.0, 8.0), ("b", 1.0, 1.0)], "geohash string, lon_deg double, lat_deg double")
    cache = spark.createDataFrame([("b", [])], "geohash string, areas array<string>")
    assert [tuple(r) for r in geo_cache_misses(cells, cache).collect()] == [("a", 1.0, 8.0)]
