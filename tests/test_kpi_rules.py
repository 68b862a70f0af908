"""The nine KPIs under the three rule sets, on hand-written events."""

from __future__ import annotations

import pytest
from support import make_log

from adlens.operators import reports as R
from adlens.schema import KPI_COLUMNS

FIELDS = ["requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid"]

# (inputs, core KPIs, sql KPIs, billed spend and cost); winprice 2000, adpayment 1500.
CASES = [
    ((1, 3, 0, 0, 0, 0, 0), (1, 1, 1, 0, 0, 0, 0, 0.0, 0.0), (1, 1, 1, 0, 0, 0, 0, 0, 0), (0.0, 0.0)),
    ((1, 4, 0, 0, 0, 0, 0), (1, 1, 0, 0, 0, 0, 0, 0.0, 0.0), (1, 1, 0, 0, 0, 0, 0, 0, 0), (0.0, 0.0)),
    ((3, 0, 1, 0, 0, 0, 0), (0, 0, 0, 1, 1, 0, 0, 0.0, 0.0), (0, 0, 0, 0, 1, 0, 0, 0, 0), (0.0, 0.0)),
    ((2, 0, 1, 1, 1, 1, 7), (0, 0, 0, 1, 0, 1, 1, 0.0, 0.0), (0, 0, 0, 1, 0, 1, 1, 1, 1), (2.0, 1.5)),
    ((2, 0, 1, 1, 0, 1, 0), (0, 0, 0, 1, 0, 0, 0, 2.0, 1.5), (0, 0, 0, 1, 0, 0, 0, 1, 1), (2.0, 1.5)),
    ((2, 0, 0, 1, 1, 1, 7), (0, 0, 0, 0, 0, 0, 0, 0.0, 0.0), (0, 0, 0, 0, 0, 0, 0, 0, 0), (0.0, 0.0)),
]


def _one(spark, values):
    row = dict(zip(FIELDS, values), winprice=2000.0, adpayment=1500.0, provincename="p", cityname="c")
    return make_log(spark, [row])


@pytest.mark.parametrize("values,core,sql,billed", CASES)
def test_rule_sets(spark, values, core, sql, billed):
    log = _one(spark, values)
    got_core = R.kpi_totals(log, "core").collect()[0]
    assert tuple(got_core[k] for k in KPI_COLUMNS) == core
    got_sql = R.kpi_totals(log, "sql").collect()[0]
    assert tuple(got_sql[k] for k in KPI_COLUMNS) == sql
    got_billed = R.kpi_totals(log, "billed").collect()[0]
    assert (got_billed["spend"], got_billed["cost"]) == billed


def test_per_event_values_sum_to_report(spark, sf_dir):
    from adlens.sources.tables import read_ad_events
    log = read_ad_events(spark, sf_dir)
    detail = R.kpi_detail(log, ["networkmannername"])
    summed = detail.groupBy("networkmannername").sum(*KPI_COLUMNS).collect()
    report = {r["networkmannername"]: r for r in R.report_network(log).collect()}
    assert len(summed) == len(report)
    for r in summed:
        rep = report[r["networkmannername"]]
        for k in KPI_COLUMNS:
            assert r[f"sum({k})"] == pytest.approx(rep[k], abs=1e-6)


def test_nulls_and_non_finite_prices(spark):
    rows = [
        dict(requestmode=None, processnode=3, provincename=None, cityname=None),
        dict(requestmode=2, iseffective=1, isbilling=1, iswin=1, adorderid=0, winprice=float("nan"),
             adpayment=float("inf")),
        dict(requestmode=2, iseffective=1, isbilling=1, iswin=1, adorderid=0, winprice=1000.0, adpayment=None),
        dict(requestmode=1, processnode=2, iseffective=2),
    ]
    report = R.report_location(make_log(spark, rows)).collect()
    assert len(report) == 1
    r = report[0]
    assert (r["provincename"], r["cityname"]) == ("", "")
    assert r["raw_requests"] == 1 and r["valid_requests"] == 1 and r["ad_requests"] == 0
    assert r["impressions"] == 2
    assert r["spend"] == pytest.approx(1.0) and r["cost"] == 0.0


def test_funnel_law_and_equal_totals(spark, sf_dir):
    from adlens.sources.tables import read_ad_events
    log = read_ad_events(spark, sf_dir)
    totals = R.kpi_totals(log).collect()[0]
    for report in (R.report_location(log), R.report_carrier(log), R.report_network(log),
                   R.report_device_type(log), R.report_os(log)):
        rows = report.collect()
        for r in rows:
            assert r["raw_requests"] >= r["valid_requests"] >= r["ad_requests"]
        for k in KPI_COLUMNS:
            assert sum(r[k] for r in rows) == pytest.approx(totals[k], abs=1e-6)


def test_result_survives_repartitioning(spark, sf_dir):
    from adlens.sources.tables import read_ad_events
    log = read_ad_events(spark, sf_dir)
    a = sorted(map(tuple, R.report_location(log).collect()))
    b = sorted(map(tuple, R.report_location(log.repartition(13)).collect()))
    assert a == b


def test_unknown_rules_rejected():
    with pytest.raises(ValueError):
        from adlens.functions.kpi import check_rules
        check_rules("other")
