"""Audience, identity and day jobs on small made-up logs with results worked out by hand or by plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from conftest import data_dir, duck
from support import collect_bag, make_log

from adlens.operators import audience as A
from adlens.operators import graph
from adlens.operators.reports import report_day
from adlens.plans import audience, ingest, reports
from adlens.sources.log_text import write_log_by_day
from adlens.streaming.cap_alerts import frequency_cap_alerts

CLICK, SHOWN = {"iseffective": 1, "requestmode": 3}, {"iseffective": 1, "requestmode": 2}


def event(kind, at, user="u", creative=None, session="s", advertiser=5):
    return {"sessionid": session, "imei": user, "advertisersid": advertiser, "requestdate": at, "adcreativeid": creative, **kind}


def test_click_goes_to_the_latest_impression(spark):
    log = make_log(spark, [
        event(SHOWN, "2026-03-01 10:00:00", creative=1), event(SHOWN, "2026/03/01 10:05:00", creative=None),
        event(SHOWN, "2026-03-01 10:05:00", creative=-3), event(SHOWN, "2026-03-01 12:00:01", creative=9),
        event(SHOWN, "2026-03-01 11:59:00", creative=8, advertiser=None), event(SHOWN, "2026-03-01 11:59:00", user="v", creative=8),
        event(CLICK, "2026-03-01 11:58:00", creative=7, session="earlier click"),
        event(CLICK, "2026-03-01 12:00:00", session="a"), event(CLICK, "2026-03-01 12:00:00", session="a"),
        event(CLICK, "2026-03-08 12:00:01", session="edge"), event(CLICK, "2026-03-08 12:00:02", session="late"),
        event(CLICK, "2026-02-30 12:00:00", session="no time"), event(CLICK, "2026-03-01 11:59:00", session="b", advertiser=None)])
    got = sorted((r.sessionid, r.advertisersid, r.clicked_at, r.shown_at, r.adcreativeid) for r in A.attribute_clicks(log).collect())
    assert got == [
        ("a", 5, "2026-03-01 12:00:00", "2026-03-01 10:05:00", 0), ("a", 5, "2026-03-01 12:00:00", "2026-03-01 10:05:00", 0),
        ("b", 0, "2026-03-01 11:59:00", "2026-03-01 11:59:00", 8), ("earlier click", 5, "2026-03-01 11:58:00", "2026-03-01 10:05:00", 0),
        ("edge", 5, "2026-03-08 12:00:01", "2026-03-01 12:00:01", 9), ("late", 5, "2026-03-08 12:00:02", None, None),
        ("no time", 5, None, None, None)]


def test_visits_end_after_a_pause(spark):
    times = ["2026-03-01 23:50:00", "2026/03/02 00:20:00", "2026-03-02 00:50:01", "2026-03-02 00:50:01", "bad", None]
    log = make_log(spark, [event(CLICK if i == 1 else SHOWN if i == 0 else {}, t) for i, t in enumerate(times)])
    assert collect_bag(A.user_sessions(log)) == [
        ("IM:u", "2026-03-01 23:50:00", "2026-03-02 00:20:00", 2, 2, 1), ("IM:u", "2026-03-02 00:50:01", "2026-03-02 00:50:01", 2, 0, 0)]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_reach_estimates_are_close(spark, dataset):
    exact = {r[:2]: r[2:] for r in duck(data_dir(dataset)).sql(audience.EXACT_REACH_TREND_SQL).fetchall()}
    got = {tuple(r[:2]): r[2:] for r in audience.reach_trend(spark, data_dir(dataset)).collect()}
    assert got.keys() == exact.keys()
    for key, (impressions, day, week) in exact.items():
        assert got[key][0] == impressions
        assert got[key][1:] == pytest.approx((day, week), rel=0.05)


def test_lookalikes_by_hand(spark):
    profiles = spark.createDataFrame([("s1", "a", 3), ("s1", "b", 4), ("s2", "a", 10), ("x", "a", 2), ("y", "b", 1), ("y", "c", 1), ("z", "c", 5)],
                                     "user_id string, tag string, weight long")
    seeds = spark.createDataFrame([("s1",), ("s1",), ("s2",), ("unknown",)], "user_id string")
    size = (1.6 ** 2 + 0.8 ** 2) ** 0.5  # of (0.6, 0.8) + (1, 0)
    got = {r.user_id: r.score for r in A.lookalikes(profiles, seeds).collect()}
    assert got == pytest.approx({"x": 1.6 / size, "y": 0.8 / 2 ** 0.5 / size, "z": 0.0})
    assert A.lookalikes(profiles, seeds.limit(0)).count() == 0


def test_tags_at_the_least_share_are_kept(spark):
    rows = [(f"u{k}", tag, 1) for k in range(700) for tag in ["all"] * 1 + ["seven"] * (k < 7) + ["six"] * (k < 6)]
    got = A.tag_affinity(spark.createDataFrame(rows, "user_id string, tag string, weight long")).collect()
    assert [tuple(r) for r in got] == [("all", "seven", 7, 700, 7, 1.0)]


def plain_cores(edges):
    """Core numbers by taking away the vertex with the fewest neighbours, again and again."""
    around = defaultdict(set)
    for a, b in edges:
        if a != b:
            around[a].add(b)
            around[b].add(a)
    cores, most, degree = {}, 0, {v: len(n) for v, n in around.items()}
    while around:
        v = min(around, key=lambda v: len(around[v]))
        most = max(most, len(around[v]))
        cores[v] = (v, degree[v], most)
        for w in around.pop(v):
            around[w].discard(v)
    return sorted(cores.values())


def test_core_numbers(spark):
    rng = random.Random(6)
    edges = [(f"v{rng.randrange(12)}", f"v{rng.randrange(40)}") for _ in range(120)] + [("hub", f"leaf{k}") for k in range(60)]
    got = graph.core_numbers(spark.createDataFrame(edges, "src string, dst string")).collect()
    assert sorted(map(tuple, got)) == plain_cores(edges)


def test_only_the_days_asked_for_are_read(spark, tmp_path):
    log = make_log(spark, [event(SHOWN, f"2026-03-0{d} 01:00:00") for d in (1, 2, 2, 3)] + [event(SHOWN, "soon")])
    write_log_by_day(log, str(tmp_path / "log"))
    stored = spark.read.parquet(str(tmp_path / "log"))
    days = lambda df: sorted((str(r.event_day), r.impressions) for r in df.collect())
    assert days(report_day(stored)) == [("2026-03-01", 1), ("2026-03-02", 2), ("2026-03-03", 1), ("None", 1)]
    some = report_day(stored, "2026-03-02", "2026-03-02")
    assert days(some) == [("2026-03-02", 2)]
    assert "PartitionFilters: [isnotnull(event_day" in some._jdf.queryExecution().toString()


def test_staged_rows_follow_the_input(spark, tmp_path):
    for city in ("昆明市", "大理"):
        log = make_log(spark, [{"sessionid": "s", "provincename": "云南省", "cityname": city}])
        log.write.mode("overwrite").parquet(str(tmp_path / "ad_events.parquet"))
        for table in (None, "named_stage"):
            assert [r.cityname for r in reports.report_location_sql(spark, str(tmp_path), table=table).collect()] == [city]


def test_fields_lost_at_ingest(spark, tmp_path):
    fields = ["x"] * 85
    lines = []
    for mode, price in (("", ""), ("0", "0"), ("１", "1e3"), (" 1", " "), ("1.0", "abc"), ("2147483648", "NaN")):
        fields[8], fields[41] = mode, price
        lines.append((",".join(fields),))
    lines += [("too short",), ("",), ("too short",)]
    spark.createDataFrame(lines, "line string").write.parquet(str(tmp_path / "log_lines.parquet"))
    got = {r.column_name: (r.empty, r.invalid) for r in ingest.ingest_losses(spark, str(tmp_path), str(tmp_path / "dropped")).collect()}
    assert len(got) == 37
    assert got["requestmode"] == (1, 3) and got["winprice"] == (1, 2) and got["processnode"] == (0, 6)
    assert sorted(r.line for r in spark.read.parquet(str(tmp_path / "dropped")).collect()) == ["", "too short", "too short"]


def test_alerts_survive_a_restart(spark, tmp_path):
    """Files arrive one by one, the latest events first, with a stop in between."""
    source, state = tmp_path / "log", str(tmp_path / "state")
    parts = [["10:05", "10:04"], ["10:01", "10:02", "10:02"], ["10:03"]]
    for k, times in enumerate(parts):
        make_log(spark, [event(SHOWN, f"2026-03-01 {t}:00") for t in times]).coalesce(1).write.mode("append").parquet(str(source))
        if k:
            got = frequency_cap_alerts(spark, str(source), state, cap=3, max_files_per_trigger=1).collect()
            n, capped = ((5, "10:04"), (6, "10:03"))[k - 1]
            assert [(r.user_id, str(r.event_day), r.impressions, r.capped_at) for r in got] == [("IM:u", "2026-03-01", n, f"2026-03-01 {capped}:00")]
