"""Plan shape: pruned scans, pushed filters, broadcast lookups and no Python evaluation."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from adlens.plans import geo, persons, reports


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_report_reads_only_needed_columns_and_shuffles_once(spark, small_dir):
    text = plan_text(reports.report_location(spark, small_dir))
    schema = re.search(r"ReadSchema: struct<(.*)>", text).group(1)
    columns = {c.split(":")[0] for c in schema.split(",")}
    assert columns == {"requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid",
                       "winprice", "adpayment", "provincename", "cityname"}
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1
    assert "HashAggregate" in text


def test_province_filter_is_pushed_to_the_scan(spark, small_dir):
    text = plan_text(reports.filter_province(spark, small_dir))
    assert "PushedFilters: [IsNotNull(provincename), EqualTo(provincename,云南省)]" in text


def test_dictionary_lookups_are_broadcast(spark, small_dir):
    text = plan_text(reports.report_app(spark, small_dir))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_shuffled_lookups_read_only_needed_columns(spark, small_dir):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job, columns in ((reports.report_app, 11), (geo.lookup_business_areas, 3)):
            text = plan_text(job(spark, small_dir))
            read = max(re.findall(r"ReadSchema: struct<(.*)>", text), key=len)
            assert "SortMergeJoin" in text and read.count(":") == columns
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_component_rounds_are_checkpointed(spark, small_dir):
    text = plan_text(persons.person_components(spark, small_dir))
    assert "Scan ExistingRDD" in text
