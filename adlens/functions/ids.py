"""Device identifiers of an event.

Two independent orderings exist and they must never be mixed:

* the *primary* user ID of an event, used to key user profiles: the first
  non-blank ID in priority order, prefixed with no space after the colon;
* the *linking* ID list of an event, used to build the identity graph: every
  non-blank ID in a different order, each prefix ending in a space.

So ``IM:123`` (primary) and ``IM: 123`` (linking) are different strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import nonblank_sql
from adlens.schema import ID_COLUMNS

# Primary user ID: (column, prefix) in priority order.
PRIMARY_ID_ORDER = [
    ("imei", "IM:"), ("mac", "MA:"), ("idfa", "ID:"), ("openudid", "OP:"), ("androidid", "AD:"),
    ("imeimd5", "IM5:"), ("macmd5", "MA5:"), ("idfamd5", "ID5:"), ("openudidmd5", "OP5:"),
    ("androididmd5", "AD5:"),
    ("imeisha1", "IMS:"), ("macsha1", "MAS:"), ("idfasha1", "IDS:"), ("openudidsha1", "OPS:"),
    ("androididsha1", "ADS:"),
]

# Identity-linking IDs: (column, prefix) in list order; every prefix ends in a space.
LINK_ID_ORDER = [
    ("imei", "IM: "), ("mac", "MC: "), ("openudid", "OD: "), ("androidid", "AD: "), ("idfa", "ID: "),
    ("imeimd5", "IMM: "), ("macmd5", "MCM: "), ("openudidmd5", "ODM: "), ("androididmd5", "ADM: "),
    ("idfamd5", "IDM: "),
    ("imeisha1", "IMS: "), ("macsha1", "MCS: "), ("openudidsha1", "ODS: "), ("androididsha1", "ADS: "),
    ("idfasha1", "IDS: "),
]


# The 15-column expressions are written as SQL text: Spark parses each one in
# a single call, where the Column builder would need a round trip per node.


def has_any_id() -> Column:
    """True when at least one of the 15 ID columns is not blank."""
    return F.expr(" OR ".join(nonblank_sql(c) for c in ID_COLUMNS))


def id_count() -> Column:
    """Number of non-blank ID columns, 0 to 15."""
    return F.expr(" + ".join(f"CAST({nonblank_sql(c)} AS INT)" for c in ID_COLUMNS))


def _prefixed(c: str, prefix: str) -> str:
    return f"CASE WHEN {nonblank_sql(c)} THEN concat('{prefix}', `{c}`) END"


def primary_user_id() -> Column:
    """Prefixed first non-blank ID in priority order; NULL when the event has none."""
    return F.expr("coalesce(" + ", ".join(_prefixed(c, p) for c, p in PRIMARY_ID_ORDER) + ")")


def linking_ids() -> Column:
    """Every non-blank ID, prefixed, in linking order; repeats kept.

    Each column adds a one-element or an empty array and the arrays are
    concatenated, which stays inside generated code (no higher-order filter).
    """
    parts = [f"CASE WHEN {nonblank_sql(c)} THEN array(concat('{p}', `{c}`)) ELSE array() END"
             for c, p in LINK_ID_ORDER]
    return F.expr("concat(" + ", ".join(parts) + ")")
