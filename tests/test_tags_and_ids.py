"""Device IDs, app resolution and the six taggers on hand-written events."""

from __future__ import annotations

from support import make_log

from adlens.operators import filters, joins, profiles, tags as T


def _tags(df):
    return sorted((r["sessionid"], r["tag"], r["weight"]) for r in df.collect())


def test_primary_and_linking_ids(spark):
    log = make_log(spark, [
        dict(sessionid="a", idfa="x", openudid="y"),
        dict(sessionid="b", androididsha1="z"),
        dict(sessionid="c", imei=" ", mac="\t", idfa="\u3000"),
        # A no-break space is not white space, so this ID counts.
        dict(sessionid="d", imei="\u00a0"),
        dict(sessionid="e"),
    ])
    kept = filters.with_linking_ids(filters.with_primary_user_id(filters.filter_identified(log)))
    rows = {r["sessionid"]: r for r in kept.collect()}
    assert set(rows) == {"a", "b", "d"}
    assert rows["a"]["user_id"] == "ID:x"
    assert rows["a"]["ids"] == ["OD: y", "ID: x"]
    assert rows["b"]["user_id"] == "ADS:z"
    assert rows["d"]["user_id"] == "IM:\u00a0"


def test_app_resolution_for_reports_and_tags(spark):
    log = make_log(spark, [
        dict(sessionid="1", appid="a", appname="Row"),
        dict(sessionid="2", appid="b", appname=""),
        dict(sessionid="3", appid=" ", appname=None),
        dict(sessionid="4", appid="a", appname=" "),
    ])
    dictionary = spark.createDataFrame([("a", "Dict")], "appid string, appname string")
    report = {r["sessionid"]: r["app"] for r in joins.resolve_app_for_report(log, dictionary).collect()}
    assert report == {"1": "Dict", "2": "", "3": "", "4": "Dict"}
    tagged = {r["sessionid"]: r["app"] for r in joins.resolve_app_for_tag(log, dictionary).collect()}
    assert tagged == {"1": "Row", "2": "b", "3": None, "4": "Dict"}
    app_tags = _tags(T.apply_taggers(log, "sessionid", [T.app_tagger(dictionary)]))
    assert app_tags == [("1", "APPRow", 1), ("2", "APPb", 1), ("4", "APPDict", 1)]


def test_repeated_dictionary_key_does_not_multiply_rows(spark):
    from adlens.sources.dictionaries import parse_app_dict
    lines = spark.createDataFrame([(0, "1\tB\tc\tu\tk"), (0, "2\tA\tc\tu\tk"), (0, "3\tZ\tc\tu\t ")],
                                  "load_id int, line string")
    dictionary = parse_app_dict(lines)
    assert [tuple(r) for r in dictionary.collect()] == [("k", "B")]
    log = make_log(spark, [dict(sessionid="s", appid="k")])
    assert joins.resolve_app_for_report(log, dictionary).count() == 1


def test_ad_slot_tags(spark):
    log = make_log(spark, [dict(sessionid=str(n), adspacetype=n, adspacetypename=name)
                           for n, name in [(0, "banner"), (9, None), (10, " "), (100, "video"), (-1, "")]])
    assert _tags(T.apply_taggers(log, "sessionid", [T.ad_slot_tagger()])) == [
        ("0", "LNbanner", 1), ("10", "LC10", 1), ("100", "LC100", 1),
        ("100", "LNvideo", 1), ("9", "LC09", 1)]


def test_keyword_tags_keep_repeats_and_case(spark):
    log = make_log(spark, [dict(sessionid="k", keywords="tv|car|car|football|education|the|The||😀😀|ab ")])
    stop = spark.createDataFrame([("the",)], "word string")
    got = _tags(profiles.sum_tags(T.apply_taggers(log, "sessionid", [T.keyword_tagger(stop)]), "sessionid"))
    assert got == [("k", "KThe", 1), ("k", "Kab ", 1), ("k", "Kcar", 2), ("k", "Kfootball", 1),
                   ("k", "K😀😀", 1)]


def test_device_and_location_tags(spark):
    log = make_log(spark, [
        dict(sessionid="d", client=9, networkmannername="Wifi", ispname="电信", provincename="未知",
             cityname=" "),
        dict(sessionid="e", client=1, networkmannername="WIFI", ispname="移动 ", provincename="云南省 "),
    ])
    got = _tags(T.apply_taggers(log, "sessionid", [T.device_tagger(), T.location_tagger()]))
    assert got == [("d", "D00010004", 1), ("d", "D00020005", 1), ("d", "D00030003", 1), ("d", "ZP未知", 1),
                   ("e", "D00010001", 1), ("e", "D00020001", 1), ("e", "D00030004", 1), ("e", "ZP云南省 ", 1)]


def test_business_area_tags_only_for_cached_in_box_rows(spark):
    log = make_log(spark, [
        dict(sessionid="in", longing="116.310003", lat="39.991957"),
        dict(sessionid="empty", longing="73", lat="3"),
        dict(sessionid="out", longing="10.40744", lat="57.64911"),
        dict(sessionid="bad", longing="abc", lat="NaN"),
    ])
    cache = spark.createDataFrame([("wx4ew8q6", ["north", "harbour"]), ("t8ecj4hu", []),
                                   ("u4pruydq", ["far"])], "geohash string, areas array<string>")
    got = _tags(T.apply_taggers(log, "sessionid", [T.business_area_tagger(cache)]))
    assert got == [("in", "harbour", 1), ("in", "north", 1)]


def test_apply_taggers_is_the_union_of_taggers(spark, sf_dir):
    from adlens.plans import tagging
    total = tagging.apply_taggers(spark, sf_dir).count()
    parts = sum(f(spark, sf_dir).count() for f in (
        tagging.tag_ad_slot, tagging.tag_app, tagging.tag_keywords, tagging.tag_device, tagging.tag_location,
        tagging.tag_business_area))
    assert total == parts


def test_profile_weights_sum_to_emitted_tags(spark, sf_dir):
    from pyspark.sql import functions as F

    from adlens.plans import tagging
    weights = tagging.user_profiles(spark, sf_dir).agg(F.sum("weight")).collect()[0][0]
    assert weights > 0
    totals = tagging.tag_totals(spark, sf_dir).agg(F.sum("weight")).collect()[0][0]
    assert weights == totals
