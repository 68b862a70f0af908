"""KPI reports over the ad log.

Every report is one ``groupBy().agg()`` of the nine KPI aggregates. Spark
computes it as a partial aggregate inside each scan task and a final
aggregate after one shuffle of the small partial rows, so a group holding a
third of the log costs no more than any other. Catalyst prunes the scan to the
dimension columns and the nine KPI inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions import kpi
from adlens.functions.labels import device_type_label, os_label
from adlens.functions.text import blank_as_empty
from adlens.schema import KPI_COLUMNS

LOCATION_KEYS = ["provincename", "cityname"]

# Column order of the SQL location report.
SQL_REPORT_ORDER = ["raw_requests", "valid_requests", "ad_requests", "bids", "wins", "impressions", "clicks",
                    "spend", "cost"]


def _flags(log: DataFrame, names: list[str], rules: str) -> DataFrame:
    values = dict(zip(KPI_COLUMNS, kpi.row_values(rules)))
    return log.withColumns({n: values[n] for n in names})


def request_flags(log: DataFrame) -> DataFrame:
    """Add per-event 0/1 flags ``raw_requests``, ``valid_requests`` and ``ad_requests``."""
    return _flags(log, ["raw_requests", "valid_requests", "ad_requests"], "core")


def exposure_flags(log: DataFrame, rules: str = "core") -> DataFrame:
    """Add per-event 0/1 flags ``impressions`` and ``clicks`` under ``rules``."""
    return _flags(log, ["impressions", "clicks"], rules)


def bid_measures(log: DataFrame, rules: str = "core") -> DataFrame:
    """Add per-event ``bids``, ``wins`` (0/1) and ``spend``, ``cost`` under ``rules``."""
    return _flags(log, ["bids", "wins", "spend", "cost"], rules)


def kpi_detail(log: DataFrame, dims: list[str], rules: str = "core") -> DataFrame:
    """One unaggregated row per event: the dimensions (NULL as '') and its nine KPI values."""
    return log.select(*[blank_as_empty(d).alias(d) for d in dims], *kpi.row_values(rules))


def label_os(log: DataFrame) -> DataFrame:
    """Add ``os`` decoded from ``client``."""
    return log.withColumn("os", os_label("client"))


def label_device_type(log: DataFrame) -> DataFrame:
    """Add ``device_type`` decoded from ``devicetype``."""
    return log.withColumn("device_type", device_type_label("devicetype"))


def kpi_report(log: DataFrame, dims: list[Column | str], rules: str = "core") -> DataFrame:
    """The nine KPIs per group of ``dims``; text keys read NULL as ''.

    Blank keys form ordinary groups and all-zero groups are kept.
    """
    keys = [blank_as_empty(d).alias(d) if isinstance(d, str) else d for d in dims]
    return log.groupBy(*keys).agg(*kpi.aggregates(rules))


def kpi_totals(log: DataFrame, rules: str = "core") -> DataFrame:
    """Whole-log totals of the nine KPIs, one row."""
    return log.agg(*kpi.aggregates(rules))


def report_location(log: DataFrame, rules: str = "core") -> DataFrame:
    """KPIs per province and city."""
    return kpi_report(log, LOCATION_KEYS, rules)


def report_carrier(log: DataFrame, rules: str = "core") -> DataFrame:
    """KPIs per carrier name as stored."""
    return kpi_report(log, ["ispname"], rules)


def report_network(log: DataFrame, rules: str = "core") -> DataFrame:
    """KPIs per network name as stored (case-sensitive)."""
    return kpi_report(log, ["networkmannername"], rules)


def report_device_type(log: DataFrame, rules: str = "core") -> DataFrame:
    """KPIs per decoded device type."""
    return kpi_report(log, [device_type_label("devicetype").alias("device_type")], rules)


def report_os(log: DataFrame, rules: str = "core") -> DataFrame:
    """KPIs per decoded operating system."""
    return kpi_report(log, [os_label("client").alias("os")], rules)


def report_app(resolved: DataFrame, rules: str = "core") -> DataFrame:
    """KPIs per resolved app name; give it the log with column ``app`` (see ``resolve_app_for_report``)."""
    return kpi_report(resolved, ["app"], rules)


def report_day(log: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """KPIs per ``event_day``, from ``first`` to ``last``; events without a day form a group where neither is given.

    On a log that is stored by day, only the days asked for are read.
    """
    for kept in [F.col("event_day") >= F.lit(first).cast("date")] * bool(first) + [F.col("event_day") <= F.lit(last).cast("date")] * bool(last):
        log = log.where(kept)
    return kpi_report(log, [F.col("event_day")])


def filter_province(log: DataFrame, province: str = "云南省") -> DataFrame:
    """Rows whose province equals ``province`` exactly; pushed down to the Parquet scan."""
    return log.where(F.col("provincename") == F.lit(province))


def report_location_sql(staged: DataFrame, province: str = "云南省") -> DataFrame:
    """The ``sql`` rules for one province, in the SQL report's column order."""
    report = kpi_report(filter_province(staged, province), LOCATION_KEYS, "sql")
    return report.select(*LOCATION_KEYS, *SQL_REPORT_ORDER)


def report_location_rules_compare(log: DataFrame) -> DataFrame:
    """Impression and money KPIs of each location under the three rule sets, side by side."""
    core, sql, billed = kpi.conditions("core"), kpi.conditions("sql"), kpi.conditions("billed")
    keys = [blank_as_empty(k).alias(k) for k in LOCATION_KEYS]
    return log.groupBy(*keys).agg(
        F.count_if(core["impressions"]).alias("impressions_core"),
        F.count_if(sql["impressions"]).alias("impressions_sql"),
        kpi.money_sum(core["money"], "winprice").alias("spend_core"),
        kpi.money_sum(core["money"], "adpayment").alias("cost_core"),
        F.count_if(billed["money"]).alias("billed_wins"),
        kpi.money_sum(billed["money"], "winprice").alias("spend_billed"),
        kpi.money_sum(billed["money"], "adpayment").alias("cost_billed"),
    )


def count_by_location(log: DataFrame) -> DataFrame:
    """Events per province and city, as ``(ct, provincename, cityname)``."""
    keys = [blank_as_empty(k).alias(k) for k in LOCATION_KEYS]
    return log.groupBy(*keys).agg(F.count(F.lit(1)).alias("ct")).select("ct", *LOCATION_KEYS)


def preview(df: DataFrame, keys: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in key order: a top-n sort, not a full sort, of the result."""
    return df.orderBy(*keys).limit(n)
