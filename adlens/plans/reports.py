"""KPI report jobs over a data set folder holding the ``ad_events`` table.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. The
``*_SQL`` constants state in plain SQL what the matching job returns.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from adlens.config import scratch_path
from adlens.functions.labels import device_type_label, os_label
from adlens.operators import reports as R
from adlens.operators.joins import resolve_app_for_report
from adlens.plans.sql_text import (
    APP_DICT_LOAD0, CORE_MONEY, EVENT_TIME_SQL, KPI_CONDITIONS, MERGED_APP_DICT, SQL_IMPRESSIONS, WIN, count_sql, kpi_report_sql,
    kpi_select_sql, money_sql, text_key,
)
from adlens.sources import sinks
from adlens.sources.dictionaries import merge_app_dict_loads, parse_app_dict, write_dict_snapshot
from adlens.sources.log_text import write_log_by_day
from adlens.sources.tables import read_ad_events, read_table


def _stage_name(spark: SparkSession, tables_dir: str) -> str:
    """A catalog table name stable for one input folder.

    A catalog in memory forgets its tables but not their files, so there each
    session has a name of its own.
    """
    name = "adlens_stage_" + hashlib.sha1(tables_dir.encode()).hexdigest()[:12]
    if spark.sparkContext.getConf().get("spark.sql.catalogImplementation", "in-memory") == "hive":
        return name
    return name + "_" + hashlib.sha1(spark.sparkContext.applicationId.encode()).hexdigest()[:12]


_LOCATION = {"provincename": text_key("provincename"), "cityname": text_key("cityname")}


def report_location(spark: SparkSession, tables_dir: str, rules: str = "core") -> DataFrame:
    """Nine KPIs per province and city (``core`` rules by default); the flagship report."""
    return R.report_location(read_ad_events(spark, tables_dir), rules)


REPORT_LOCATION_SQL = kpi_report_sql(_LOCATION)


def kpi_totals(spark: SparkSession, tables_dir: str, rules: str = "core") -> DataFrame:
    """Whole-log totals of the nine KPIs, the figure every dimension report adds up to."""
    return R.kpi_totals(read_ad_events(spark, tables_dir), rules)


KPI_TOTALS_SQL = f"SELECT {kpi_select_sql()}\nFROM ad_events"


def report_carrier(spark: SparkSession, tables_dir: str, rules: str = "core") -> DataFrame:
    """Nine KPIs per carrier name."""
    return R.report_carrier(read_ad_events(spark, tables_dir), rules)


REPORT_CARRIER_SQL = kpi_report_sql({"ispname": text_key("ispname")})


def report_network(spark: SparkSession, tables_dir: str, rules: str = "core") -> DataFrame:
    """Nine KPIs per network name."""
    return R.report_network(read_ad_events(spark, tables_dir), rules)


REPORT_NETWORK_SQL = kpi_report_sql({"networkmannername": text_key("networkmannername")})


def report_device_type(spark: SparkSession, tables_dir: str, rules: str = "core") -> DataFrame:
    """Nine KPIs per decoded device type."""
    return R.report_device_type(read_ad_events(spark, tables_dir), rules)


REPORT_DEVICE_TYPE_SQL = kpi_report_sql(
    {"device_type": "CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其它' END"})


def report_os(spark: SparkSession, tables_dir: str, rules: str = "core") -> DataFrame:
    """Nine KPIs per decoded operating system."""
    return R.report_os(read_ad_events(spark, tables_dir), rules)


REPORT_OS_SQL = kpi_report_sql(
    {"os": "CASE client WHEN 1 THEN 'android' WHEN 2 THEN 'ios' WHEN 3 THEN 'wp' ELSE '其它' END"})


def report_app(spark: SparkSession, tables_dir: str, rules: str = "core") -> DataFrame:
    """KPIs per app name, resolving IDs through load 0 of the dictionary first."""
    dictionary = parse_app_dict(read_table(spark, tables_dir, "app_dict_lines"), 0)
    return R.report_app(resolve_app_for_report(read_ad_events(spark, tables_dir), dictionary), rules)


APP_DICT_LOAD0_SQL = APP_DICT_LOAD0

REPORT_APP_SQL = kpi_report_sql(
    {"app": "COALESCE(d.appname, e.appname, '')"},
    source=f"ad_events e LEFT JOIN ({APP_DICT_LOAD0_SQL}) d ON e.appid = d.appid",
)


def report_app_from_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs per app name through the published dictionary (every load merged, newest wins).

    The merged dictionary is first written as a new snapshot table and the
    report reads that snapshot.
    """
    merged = merge_app_dict_loads(read_table(spark, tables_dir, "app_dict_lines"))
    published = write_dict_snapshot(merged, scratch_path(spark, "app-dict"))
    return R.report_app(resolve_app_for_report(read_ad_events(spark, tables_dir), published))


REPORT_APP_FROM_STORE_SQL = kpi_report_sql(
    {"app": "COALESCE(d.appname, e.appname, '')"},
    source=f"ad_events e LEFT JOIN ({MERGED_APP_DICT}) d ON e.appid = d.appid",
)


def report_location_rules_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impression and money KPIs per location under the three rule sets."""
    return R.report_location_rules_compare(read_ad_events(spark, tables_dir))


REPORT_LOCATION_RULES_COMPARE_SQL = f"""
SELECT {text_key('provincename')} AS provincename, {text_key('cityname')} AS cityname,
  {count_sql(KPI_CONDITIONS['impressions'])} AS impressions_core,
  {count_sql(SQL_IMPRESSIONS)} AS impressions_sql,
  {money_sql(CORE_MONEY, 'winprice')} AS spend_core,
  {money_sql(CORE_MONEY, 'adpayment')} AS cost_core,
  {count_sql(WIN)} AS billed_wins,
  {money_sql(WIN, 'winprice')} AS spend_billed,
  {money_sql(WIN, 'adpayment')} AS cost_billed
FROM ad_events
GROUP BY 1, 2
"""


def report_location_sql(spark: SparkSession, tables_dir: str, province: str = "云南省",
                        table: str | None = None) -> DataFrame:
    """Stage the nine SQL-report columns as a catalog table of this run's own, then report one province from it.

    A ``table`` that is named is replaced, so no run reports what another has staged.
    """
    name = table or f"adlens_stage_{uuid.uuid4().hex[:12]}"
    staged = sinks.stage_log(read_ad_events(spark, tables_dir), name, refresh=True)
    return R.report_location_sql(staged, province)


REPORT_LOCATION_SQL_SQL = f"""
SELECT {text_key('provincename')} AS provincename, {text_key('cityname')} AS cityname,
  {count_sql(KPI_CONDITIONS['raw_requests'])} AS raw_requests,
  {count_sql(KPI_CONDITIONS['valid_requests'])} AS valid_requests,
  {count_sql(KPI_CONDITIONS['ad_requests'])} AS ad_requests,
  {count_sql(KPI_CONDITIONS['bids'])} AS bids,
  {count_sql(KPI_CONDITIONS['wins'])} AS wins,
  {count_sql(SQL_IMPRESSIONS)} AS impressions,
  {count_sql(KPI_CONDITIONS['clicks'])} AS clicks,
  {count_sql(WIN)} AS spend,
  {count_sql(WIN)} AS cost
FROM ad_events
WHERE provincename = '云南省'
GROUP BY 1, 2
"""


def report_day(spark: SparkSession, tables_dir: str, first: str | None = None, last: str | None = None,
               path: str | None = None) -> DataFrame:
    """Store the log by event day at ``path``, then report the KPIs per day from ``first`` to ``last`` (``yyyy-MM-dd``)."""
    path = path or scratch_path(spark, "log-by-day")
    write_log_by_day(read_ad_events(spark, tables_dir), path)
    return R.report_day(spark.read.parquet(path), first, last)


REPORT_DAY_SQL = kpi_report_sql({"event_day": f"CAST({EVENT_TIME_SQL} AS DATE)"})


def stage_log_table(spark: SparkSession, tables_dir: str, refresh: bool = False,
                    table: str | None = None) -> DataFrame:
    """The staging table after the job: created when absent, replaced only on ``refresh``."""
    log = read_ad_events(spark, tables_dir)
    name = table or _stage_name(spark, tables_dir)
    return sinks.stage_log(log, name, refresh=refresh)


STAGE_LOG_TABLE_SQL = """
SELECT requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid, provincename, cityname
FROM ad_events
"""


def preview_location_report(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the location report in key order."""
    return R.preview(report_location(spark, tables_dir), R.LOCATION_KEYS, n)


PREVIEW_LOCATION_REPORT_SQL = f"SELECT * FROM ({REPORT_LOCATION_SQL}) ORDER BY provincename, cityname LIMIT 20"


def network_kpi_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One unaggregated KPI row per event keyed by network name."""
    return R.kpi_detail(read_ad_events(spark, tables_dir), ["networkmannername"])


def _flag_sql(cond: str) -> str:
    return f"CAST(CASE WHEN {cond} THEN 1 ELSE 0 END AS INTEGER)"


def _money_row_sql(cond: str, price: str) -> str:
    p = f"COALESCE({price}, 0.0)"
    return f"CASE WHEN {cond} AND NOT isnan({p}) AND NOT isinf({p}) THEN {p} / 1000 ELSE 0.0 END"


NETWORK_KPI_DETAIL_SQL = (
    f"SELECT {text_key('networkmannername')} AS networkmannername, "
    + ", ".join(f"{_flag_sql(c)} AS {k}" for k, c in KPI_CONDITIONS.items())
    + f", {_money_row_sql(CORE_MONEY, 'winprice')} AS spend, {_money_row_sql(CORE_MONEY, 'adpayment')} AS cost"
    + " FROM ad_events"
)


def request_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-event request funnel flags."""
    flagged = R.request_flags(read_ad_events(spark, tables_dir))
    return flagged.select("sessionid", "raw_requests", "valid_requests", "ad_requests")


REQUEST_FLAGS_SQL = (
    "SELECT sessionid, " + ", ".join(f"{_flag_sql(KPI_CONDITIONS[k])} AS {k}"
                                      for k in ("raw_requests", "valid_requests", "ad_requests"))
    + " FROM ad_events"
)


def exposure_flags(spark: SparkSession, tables_dir: str, rules: str = "core") -> DataFrame:
    """Per-event impression and click flags under ``rules``."""
    return R.exposure_flags(read_ad_events(spark, tables_dir), rules).select("sessionid", "impressions", "clicks")


EXPOSURE_FLAGS_SQL = (f"SELECT sessionid, {_flag_sql(KPI_CONDITIONS['impressions'])} AS impressions, "
                      f"{_flag_sql(KPI_CONDITIONS['clicks'])} AS clicks FROM ad_events")


def bid_measures(spark: SparkSession, tables_dir: str, rules: str = "core") -> DataFrame:
    """Per-event bid, win, spend and cost under ``rules``."""
    measured = R.bid_measures(read_ad_events(spark, tables_dir), rules)
    return measured.select("sessionid", "bids", "wins", "spend", "cost")


BID_MEASURES_SQL = (f"SELECT sessionid, {_flag_sql(KPI_CONDITIONS['bids'])} AS bids, "
                    f"{_flag_sql(KPI_CONDITIONS['wins'])} AS wins, {_money_row_sql(CORE_MONEY, 'winprice')} AS spend, "
                    f"{_money_row_sql(CORE_MONEY, 'adpayment')} AS cost FROM ad_events")


def label_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's client code with its operating-system label."""
    return read_ad_events(spark, tables_dir).select("sessionid", "client", os_label("client").alias("os"))


LABEL_OS_SQL = ("SELECT sessionid, client, CASE client WHEN 1 THEN 'android' WHEN 2 THEN 'ios' WHEN 3 THEN 'wp' "
                "ELSE '其它' END AS os FROM ad_events")


def label_device_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's device-type code with its label."""
    log = read_ad_events(spark, tables_dir)
    return log.select("sessionid", "devicetype", device_type_label("devicetype").alias("device_type"))


LABEL_DEVICE_TYPE_SQL = ("SELECT sessionid, devicetype, CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' "
                         "ELSE '其它' END AS device_type FROM ad_events")


def filter_province(spark: SparkSession, tables_dir: str, province: str = "云南省") -> DataFrame:
    """Events of one province, matched exactly."""
    return R.filter_province(read_ad_events(spark, tables_dir), province).select(
        "sessionid", "provincename", "cityname")


FILTER_PROVINCE_SQL = "SELECT sessionid, provincename, cityname FROM ad_events WHERE provincename = '云南省'"


def count_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of events per province and city."""
    return R.count_by_location(read_ad_events(spark, tables_dir))


COUNT_BY_LOCATION_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS ct, {text_key('provincename')} AS provincename, {text_key('cityname')} AS cityname
FROM ad_events GROUP BY 2, 3
"""


def location_counts_text(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write ``count,province,city`` lines as a text folder (replacing it) and return them, one row each."""
    path = out_path or scratch_path(spark, "location-counts-text")
    lines = sinks.location_count_lines(count_by_location(spark, tables_dir))
    sinks.write_report_text(lines, path)
    return lines


LOCATION_COUNTS_TEXT_SQL = f"""
SELECT CAST(ct AS VARCHAR) || ',' || provincename || ',' || cityname AS line FROM ({COUNT_BY_LOCATION_SQL})
"""

DEFAULT_LOG_SQL = "SELECT requestmode, COUNT(*) AS events FROM log GROUP BY requestmode"


def sql_over_log(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_LOG_SQL) -> DataFrame:
    """Expose the typed log as view ``log`` and run ``sql`` over it."""
    return sinks.query_log(read_ad_events(spark, tables_dir), sql)


SQL_OVER_LOG_SQL = "SELECT requestmode, COUNT(*) AS events FROM ad_events GROUP BY requestmode"
