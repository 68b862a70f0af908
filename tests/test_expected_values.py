"""Reports, labels, identity links and reach on a small made-up log, with results written by hand."""

from __future__ import annotations

import pytest
from support import collect_bag, make_log

from adlens.operators import reports
from adlens.operators.joins import resolve_app_for_report
from adlens.plans import audience

#: A billed win of an order, one without an order, a click, a plain impression and a request.
EVENTS = [
    {"client": 1, "devicetype": 1, "iseffective": 1, "isbilling": 1, "isbid": 1, "iswin": 1, "adorderid": 7, "winprice": 2000.0, "adpayment": 500.0},
    {"client": 2, "devicetype": 2, "iseffective": 1, "isbilling": 1, "isbid": 0, "iswin": 1, "adorderid": 0, "winprice": 3000.0, "adpayment": 250.0},
    {"client": 3, "devicetype": 0, "iseffective": 1, "requestmode": 3},
    {"client": 0, "devicetype": None, "iseffective": 1, "requestmode": 2},
    {"client": None, "devicetype": 3, "requestmode": 1, "processnode": 3},
]


@pytest.fixture(scope="module")
def log(spark):
    return make_log(spark, [{"sessionid": str(k), **e} for k, e in enumerate(EVENTS)])


def column(df, *names):
    return [tuple(r[n] for n in names) if len(names) > 1 else r[names[0]] for r in sorted(df.collect(), key=lambda r: r.sessionid)]


def test_labels(log):
    assert column(reports.label_os(log), "os") == ["android", "ios", "wp", "其它", "其它"]
    assert column(reports.label_device_type(log), "device_type") == ["手机", "平板", "其它", "其它", "其它"]


def test_flags_and_money_of_each_rule_set(log):
    flags = {rules: column(reports.exposure_flags(log, rules), "impressions", "clicks") for rules in ("core", "sql")}
    assert flags == {"core": [(0, 0), (0, 0), (1, 1), (1, 0), (0, 0)], "sql": [(0, 0), (0, 0), (0, 1), (1, 0), (0, 0)]}
    money = {rules: column(reports.bid_measures(log, rules), "bids", "wins", "spend", "cost")[:3] for rules in ("core", "sql", "billed")}
    assert money == {"core": [(1, 1, 0.0, 0.0), (0, 0, 3.0, 0.25), (0, 0, 0.0, 0.0)],
                     "sql": [(1, 1, 1.0, 1.0), (0, 0, 1.0, 1.0), (0, 0, 0.0, 0.0)],
                     "billed": [(1, 1, 2.0, 0.5), (0, 0, 3.0, 0.25), (0, 0, 0.0, 0.0)]}


def test_reports_by_system_device_and_app(spark, log):
    # Requests (raw, valid, ad), impressions, clicks, bids, wins, spend, cost.
    request, shown, click = (1, 1, 1, 0, 0, 0, 0, 0.0, 0.0), (0, 0, 0, 1, 0, 0, 0, 0.0, 0.0), (0, 0, 0, 1, 1, 0, 0, 0.0, 0.0)
    order, free = (0, 0, 0, 0, 0, 1, 1, 0.0, 0.0), (0, 0, 0, 0, 0, 0, 0, 3.0, 0.25)
    total = lambda *rows: tuple(map(sum, zip(*rows)))
    by = lambda df: {r[0]: tuple(r[1:]) for r in df.collect()}
    assert by(reports.report_os(log)) == {"android": order, "ios": free, "wp": click, "其它": total(shown, request)}
    assert by(reports.report_device_type(log)) == {"手机": order, "平板": free, "其它": total(click, shown, request)}
    apps = make_log(spark, [{**e, "appid": i, "appname": n} for e, i, n in zip(EVENTS, ["a", "a", "b", "", None], ["Old", None, "Own", None, "Own"])])
    dictionary = spark.createDataFrame([("a", "New"), ("c", "Unused")], "appid string, appname string")
    assert by(reports.report_app(resolve_app_for_report(apps, dictionary))) == {
        "New": total(order, free), "Own": total(click, request), "": shown}


def test_province_and_preview(spark):
    log = make_log(spark, [{"sessionid": str(k), "provincename": p} for k, p in enumerate(["云南省", "云南省 ", "云南", None, "云南省"])])
    assert column(reports.filter_province(log), "sessionid") == ["0", "4"]
    rows = spark.createDataFrame([(k * 7 % 30, "x") for k in range(30)], "k int, v string")
    assert [r.k for r in reports.preview(rows, ["k"]).collect()] == list(range(20))


def test_reach_frequency(spark, tmp_path):
    seen = [("a", 5, 2), ("a", 5, 3), ("b", 5, 2), ("c", 5, 2), ("c", 5, 2), ("c", 5, 2), ("a", None, 3), ("", 5, 2), ("d", 5, 1)]
    make_log(spark, [{"imei": u, "advertisersid": a, "requestmode": m, "iseffective": 1} for u, a, m in seen]).write.parquet(
        str(tmp_path / "ad_events.parquet"))
    assert collect_bag(audience.reach_frequency(spark, str(tmp_path))) == [(0, 1, 1, 1, 1), (5, 1, 1, 3, 0), (5, 2, 1, 2, 1), (5, 3, 1, 1, 0)]
