"""Declared schemas of the ad log and the tables around it.

The ad log is a flat, positional record of 85 fields. Every job refers to its
columns by name, so a misspelt column fails at analysis time instead of at run
time.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {"S": T.StringType(), "I": T.IntegerType(), "D": T.DoubleType()}

# The 85 fields of one log line, in line order, as name:type
# (S = string, I = 32-bit int, D = double).
_LOG_FIELDS = """
sessionid:S advertisersid:I adorderid:I adcreativeid:I adplatformproviderid:I sdkversion:S adplatformkey:S
putinmodeltype:I requestmode:I adprice:D adppprice:D requestdate:S ip:S appid:S appname:S uuid:S device:S client:I
osversion:S density:S pw:I ph:I longing:S lat:S provincename:S cityname:S ispid:I ispname:S networkmannerid:I
networkmannername:S iseffective:I isbilling:I adspacetype:I adspacetypename:S devicetype:I processnode:I apptype:I
district:S paymode:I isbid:I bidprice:D winprice:D iswin:I cur:S rate:D cnywinprice:D imei:S mac:S idfa:S
openudid:S androidid:S rtbprovince:S rtbcity:S rtbdistrict:S rtbstreet:S storeurl:S realip:S isqualityapp:I
bidfloor:D aw:I ah:I imeimd5:S macmd5:S idfamd5:S openudidmd5:S androididmd5:S imeisha1:S macsha1:S idfasha1:S
openudidsha1:S androididsha1:S uuidunknow:S userid:S iptype:I initbidprice:D adpayment:D agentrate:D lomarkrate:D
adxrate:D title:S keywords:S tagid:S callbackdate:S channelid:S mediatype:I
"""

LOG_FIELDS: list[tuple[str, T.DataType]] = [
    (name, _TYPES[code]) for name, code in (f.split(":") for f in _LOG_FIELDS.split())
]
LOG_COLUMNS: list[str] = [name for name, _ in LOG_FIELDS]
LOG_WIDTH = len(LOG_FIELDS)

LOG_SCHEMA = T.StructType([T.StructField(name, dtype, True) for name, dtype in LOG_FIELDS])

# The nine log columns the SQL location report needs, in staging-table order.
STAGE_COLUMNS = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid",
    "provincename", "cityname",
]

# The five device-ID families; each also exists hashed with suffix md5 and sha1.
ID_BASES = ["imei", "mac", "idfa", "openudid", "androidid"]
ID_COLUMNS = ID_BASES + [b + "md5" for b in ID_BASES] + [b + "sha1" for b in ID_BASES]

KPI_COUNT_COLUMNS = [
    "raw_requests", "valid_requests", "ad_requests", "impressions", "clicks", "bids", "wins",
]
KPI_MONEY_COLUMNS = ["spend", "cost"]
KPI_COLUMNS = KPI_COUNT_COLUMNS + KPI_MONEY_COLUMNS

TAG_SCHEMA = "tag STRING, weight BIGINT"

PERSON_VERTEX_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType(), True),
    T.StructField("age", T.IntegerType(), True),
])
PERSON_EDGE_SCHEMA = T.StructType([
    T.StructField("src", T.LongType(), False),
    T.StructField("dst", T.LongType(), False),
    T.StructField("attr", T.IntegerType(), False),
])
