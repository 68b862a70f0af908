"""Decoded labels and tag codes of coded log columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operating system by client code; any other code is 其它 (other).
OS_LABELS = {1: "android", 2: "ios", 3: "wp"}
OTHER_LABEL = "其它"

# Device type by devicetype code: 1 phone (手机), 2 tablet (平板); else other.
DEVICE_TYPE_LABELS = {1: "手机", 2: "平板"}

# Device tag codes. OS by client code, network by exact network name and
# carrier by exact carrier name; the last code of each family is "anything else".
OS_TAGS = {1: "D00010001", 2: "D00010002", 3: "D00010003"}
OS_TAG_OTHER = "D00010004"
NETWORK_TAGS = {"WIFI": "D00020001", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}
NETWORK_TAG_OTHER = "D00020005"
CARRIER_TAGS = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}
CARRIER_TAG_OTHER = "D00030004"


def decode(c: Column | str, table: dict, other: str) -> Column:
    """Map exact values through ``table``; everything else, NULL included, is ``other``."""
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for k, v in table.items():
        out = F.when(c == F.lit(k), F.lit(v)) if out is None else out.when(c == F.lit(k), F.lit(v))
    return out.otherwise(F.lit(other))


def os_label(c: Column | str = "client") -> Column:
    """Operating-system label of the client code."""
    return decode(c, OS_LABELS, OTHER_LABEL)


def device_type_label(c: Column | str = "devicetype") -> Column:
    """Phone, tablet or other label of the device-type code."""
    return decode(c, DEVICE_TYPE_LABELS, OTHER_LABEL)
