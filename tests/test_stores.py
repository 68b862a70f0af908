"""Writers that keep state: the profile store, the staging table and the published dictionary."""

from __future__ import annotations

from support import make_log

from adlens.plans import tagging
from adlens.sources import sinks
from adlens.sources.dictionaries import merge_app_dict_loads, parse_app_dict, publish_app_dict


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_profile_upsert_keeps_untouched_rows_and_is_idempotent(spark, tmp_path):
    store = str(tmp_path / "store")
    old = spark.createDataFrame([("u1", "2019", "a,1"), ("u2", "2019", "b,1"), ("u1", "2018", "c,1")],
                                "user_id string, period string, tags string")
    sinks.create_profile_store(old, store)
    new = spark.createDataFrame([("u1", "d,2"), ("u3", "e,1")], "user_id string, tags string")
    first = _rows(sinks.write_profiles(new, store, "2019", str(tmp_path / "stage1")))
    assert first == [("u1", "2018", "c,1"), ("u1", "2019", "d,2"), ("u2", "2019", "b,1"), ("u3", "2019", "e,1")]
    again = _rows(sinks.write_profiles(new, store, "2019", str(tmp_path / "stage2")))
    assert again == first


def test_profile_store_created_when_absent(spark, tmp_path):
    new = spark.createDataFrame([("u1", "d,2")], "user_id string, tags string")
    got = _rows(sinks.write_profiles(new, str(tmp_path / "fresh"), "2019", str(tmp_path / "stage")))
    assert got == [("u1", "2019", "d,2")]


def test_store_user_profiles_job(spark, sf_dir, tmp_path):
    from adlens.sources.tables import read_table
    stored = read_table(spark, sf_dir, "profile_store")
    result = tagging.store_user_profiles(spark, sf_dir)
    serialized = {r["user_id"]: r["tags"] for r in tagging.serialize_profiles(spark, sf_dir).collect()}
    rows = result.collect()
    keys = [(r["user_id"], r["period"]) for r in rows]
    assert len(keys) == len(set(keys))
    by_key = {(r["user_id"], r["period"]): r["tags"] for r in rows}
    for user, text in serialized.items():
        assert by_key[(user, "2019")] == text
    for r in stored.collect():
        if not (r["period"] == "2019" and r["user_id"] in serialized):
            assert by_key[(r["user_id"], r["period"])] == r["tags"]


def test_stage_table_is_created_once_unless_refreshed(spark, tmp_path):
    first = make_log(spark, [dict(requestmode=1, provincename="a")])
    second = make_log(spark, [dict(requestmode=2, provincename="b"), dict(requestmode=3)])
    name = "stage_test_table"
    assert sinks.stage_log(first, name, path=str(tmp_path / "t1")).count() == 1
    assert sinks.stage_log(second, name, path=str(tmp_path / "t2")).count() == 1
    refreshed = sinks.stage_log(second, name, refresh=True, path=str(tmp_path / "t3"))
    assert refreshed.count() == 2
    assert refreshed.columns == ["requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
                                 "adorderid", "provincename", "cityname"]


def test_dictionary_loads_merge_newest_first(spark):
    lines = spark.createDataFrame([
        (0, "1\tOld\tc\tu\ta"), (0, "2\tKeep\tc\tu\tb"), (0, "# comment"), (0, "3\tB\tc\tu\tc"),
        (0, "4\tA\tc\tu\tc"), (1, "1\tNew\tc\tu\ta"), (1, "2\tX\tc\tu\t "), (2, "1\tNewest\tc\tu\ta\t"),
        (2, "5\tAdded\tc\tu\td"),
    ], "load_id int, line string")
    merged = dict(_rows(merge_app_dict_loads(lines)))
    assert merged == {"a": "Newest", "b": "Keep", "c": "B", "d": "Added"}
    stepwise = parse_app_dict(lines, 0)
    for load in (1, 2):
        stepwise = publish_app_dict(stepwise, parse_app_dict(lines, load))
    assert dict(_rows(stepwise)) == merged
    twice = publish_app_dict(stepwise, parse_app_dict(lines, 2))
    assert dict(_rows(twice)) == merged


def test_report_text_and_json_sinks(spark, tmp_path):
    counts = spark.createDataFrame([(3, "云南省", None)], "ct bigint, provincename string, cityname string")
    path = str(tmp_path / "lines")
    sinks.write_report_text(sinks.location_count_lines(counts), path)
    assert [r["value"] for r in spark.read.text(path).collect()] == ["3,云南省,"]
    sinks.write_report_json(counts, str(tmp_path / "json"))
    assert spark.read.json(str(tmp_path / "json")).count() == 1


def test_copy_with_upsert_equals_in_place_upsert(spark, tmp_path):
    old = spark.createDataFrame([("u1", "2019", "a,1"), ("u2", "2019", "b,1"), ("u1", "2018", "c,1")],
                                "user_id string, period string, tags string")
    new = spark.createDataFrame([("u1", "d,2"), ("u3", "e,1")], "user_id string, tags string")
    copied = _rows(sinks.copy_store_with_upsert(old, new, "2019", str(tmp_path / "copy")))
    store = str(tmp_path / "store")
    sinks.create_profile_store(old, store)
    in_place = _rows(sinks.write_profiles(new, store, "2019", str(tmp_path / "stage")))
    assert copied == in_place
