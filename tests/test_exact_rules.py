"""Rules that the stored tables never put to the test."""

from __future__ import annotations

import pytest
from support import collect_bag, make_log

from adlens.operators.reports import report_location
from adlens.plans import geo, reports
from adlens.sources.geo_replies import filter_valid_replies, parse_geo_replies
from adlens.operators.geo import poi_count_by_area


def test_every_finite_price_counts(spark):
    win = {"iseffective": 1, "isbilling": 1, "iswin": 1, "adorderid": 0, "provincename": "P", "cityname": "C"}
    prices = [2e12, 1000.0, 4e-7, float("nan"), float("inf"), None]
    row = report_location(make_log(spark, [win | {"winprice": p, "adpayment": 0.1} for p in prices])).first()
    assert row["spend"] == pytest.approx(2000000001.0000000004) and row["cost"] == pytest.approx(0.0006)
    tiny = report_location(make_log(spark, [win | {"winprice": 4e-7}])).first()
    assert tiny["spend"] == pytest.approx(4e-10)


GOOD = '{"status": "1", "regeocode": {"addressComponent": {}, "pois": [{"businessarea": "A", "type": "t"}]}}'


def test_only_one_whole_json_object_is_a_reply(spark):
    bad = [GOOD + " xx", GOOD + GOOD, GOOD + "] xx", GOOD + "," + GOOD, GOOD + "}", GOOD.replace('"1"', '"NaN"'), GOOD[:-1], "", None, "[" + GOOD + "]"]
    rows = spark.createDataFrame([("1", "2", b) for b in [*bad, GOOD, f" {GOOD}\n"]], "longing string, lat string, body string")
    assert sorted(r.body.strip() for r in filter_valid_replies(rows).collect()) == [GOOD, GOOD]
    assert [r.ct for r in poi_count_by_area(rows).collect()] == [2]
    assert parse_geo_replies(rows).where("status = '1'").count() == 2


def test_enrichment_saves_the_whole_refreshed_cache(spark, sf_dir, tmp_path):
    geo.geo_enrich_cycle(spark, sf_dir, str(tmp_path / "cache"))
    saved = spark.read.parquet(str(tmp_path / "cache"))
    assert collect_bag(saved) == collect_bag(geo.refresh_geo_cache(spark, sf_dir))
    assert spark.read.parquet(str(tmp_path / "cache-misses")).count() > 0


def test_a_line_break_in_a_name_keeps_one_row(spark, tmp_path):
    make_log(spark, [{"provincename": "P", "cityname": "a\nb"}] * 2).write.parquet(str(tmp_path / "ad_events.parquet"))
    assert [r.line for r in reports.location_counts_text(spark, str(tmp_path)).collect()] == ["2,P,a\nb"]
