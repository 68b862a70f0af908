"""The nine funnel and spend KPIs as Column expressions.

Three rule sets exist:

* ``core``: the default. A click is also an impression; money is summed only
  over billed wins whose ``adorderid`` is 0.
* ``sql``: an impression is requestmode 2 only; spend and cost are the number
  of billed wins instead of money.
* ``billed``: as ``core``, but money is summed over every billed win.

Every NULL number reads as 0 and only the value exactly 1 counts as true for
the ``is*`` flags. A price that is NaN or infinite adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import num_or_zero
from adlens.schema import KPI_COLUMNS

RULES = ("core", "sql", "billed")

# Prices that fit this type unchanged are summed exactly, so their total does not
# depend on the order in which partitions are combined. Others are summed as doubles.
MONEY_DECIMAL = "decimal(18,6)"


def _n(name: str) -> Column:
    return num_or_zero(name)


def check_rules(rules: str) -> str:
    """Return ``rules`` if it names a known rule set, else raise ValueError."""
    if rules not in RULES:
        raise ValueError(f"rules must be one of {RULES}, got {rules!r}")
    return rules


def conditions(rules: str = "core") -> dict[str, Column]:
    """Boolean condition of each count KPI, plus the money condition under ``money``."""
    check_rules(rules)
    mode, node = _n("requestmode"), _n("processnode")
    effective = _n("iseffective") == 1
    billed = effective & (_n("isbilling") == 1)
    win = billed & (_n("iswin") == 1)
    impression_modes = mode.isin(2, 3) if rules in ("core", "billed") else mode == 2
    money = win & (_n("adorderid") == 0) if rules == "core" else win
    return {
        "raw_requests": (mode == 1) & (node >= 1),
        "valid_requests": (mode == 1) & (node >= 2),
        "ad_requests": (mode == 1) & (node == 3),
        "impressions": effective & impression_modes,
        "clicks": effective & (mode == 3),
        "bids": billed & (_n("isbid") == 1),
        "wins": win & (_n("adorderid") != 0),
        "money": money,
    }


def finite_or_zero(c: Column | str) -> Column:
    """The value, with NULL, NaN and infinities read as 0.0."""
    c = F.col(c) if isinstance(c, str) else c
    v = F.coalesce(c, F.lit(0.0))
    return F.when(F.isnan(v) | (F.abs(v) == float("inf")), F.lit(0.0)).otherwise(v)


def row_values(rules: str = "core") -> list[Column]:
    """Per-event KPI values: counts are INT 0/1, spend and cost DOUBLE."""
    cond = conditions(rules)
    cols = [F.when(cond[k], 1).otherwise(0).alias(k) for k in KPI_COLUMNS[:7]]
    if rules == "sql":
        money = [F.when(cond["money"], 1.0).otherwise(0.0).alias(k) for k in ("spend", "cost")]
    else:
        money = [
            F.when(cond["money"], finite_or_zero(price) / 1000).otherwise(0.0).alias(k)
            for k, price in (("spend", "winprice"), ("cost", "adpayment"))
        ]
    return cols + money


def money_sum(cond: Column, price: str) -> Column:
    """Sum of ``price / 1000`` over rows meeting ``cond``; 0.0 when none."""
    dec = F.col(price).try_cast(MONEY_DECIMAL)
    fits = F.coalesce(dec.cast("double") == F.col(price), F.lit(False))
    exact = F.sum(F.when(cond & fits, dec))
    rest = F.sum(F.when(cond & ~fits, finite_or_zero(price)))
    return F.coalesce((exact / 1000).cast("double"), F.lit(0.0)) + F.coalesce(rest / 1000, F.lit(0.0))


def aggregates(rules: str = "core") -> list[Column]:
    """The nine KPI aggregates. Counts are BIGINT; spend and cost DOUBLE, or BIGINT under ``sql``."""
    cond = conditions(rules)
    counts = [F.count_if(cond[k]).alias(k) for k in KPI_COLUMNS[:7]]
    if rules == "sql":
        money = [F.count_if(cond["money"]).alias(k) for k in ("spend", "cost")]
    else:
        money = [money_sum(cond["money"], "winprice").alias("spend"),
                 money_sum(cond["money"], "adpayment").alias("cost")]
    return counts + money


# Columns of the log that the KPI expressions read.
KPI_INPUT_COLUMNS = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid",
    "winprice", "adpayment",
]
