"""Building blocks of the SQL statements that state what the jobs return.

The statements are written for DuckDB (its ``string_split``, list, regular
expression and JSON functions) over views named after the stored tables.
They are an independent second statement of each job's result: the tests run
them in DuckDB and compare with what the Spark jobs return.
"""

from __future__ import annotations

from adlens.functions.geohash import BASE32
from adlens.functions.ids import LINK_ID_ORDER, PRIMARY_ID_ORDER

_N = "COALESCE({c}, 0)"


def _n(c: str) -> str:
    return _N.format(c=c)


BILLED = f"{_n('iseffective')} = 1 AND {_n('isbilling')} = 1"
WIN = f"{BILLED} AND {_n('iswin')} = 1"

KPI_CONDITIONS = {
    "raw_requests": f"{_n('requestmode')} = 1 AND {_n('processnode')} >= 1",
    "valid_requests": f"{_n('requestmode')} = 1 AND {_n('processnode')} >= 2",
    "ad_requests": f"{_n('requestmode')} = 1 AND {_n('processnode')} = 3",
    "impressions": f"{_n('iseffective')} = 1 AND {_n('requestmode')} IN (2, 3)",
    "clicks": f"{_n('iseffective')} = 1 AND {_n('requestmode')} = 3",
    "bids": f"{BILLED} AND {_n('isbid')} = 1",
    "wins": f"{WIN} AND {_n('adorderid')} <> 0",
}
CORE_MONEY = f"{WIN} AND {_n('adorderid')} = 0"
SQL_IMPRESSIONS = f"{_n('iseffective')} = 1 AND {_n('requestmode')} = 2"


def count_sql(cond: str) -> str:
    """SQL counting the rows that meet ``cond``."""
    return f"CAST(SUM(CASE WHEN {cond} THEN 1 ELSE 0 END) AS BIGINT)"


def money_sql(cond: str, price: str) -> str:
    """SQL for the sum of ``price / 1000`` over rows that meet ``cond``; exact for prices of up to 6 decimals."""
    dec = f"TRY_CAST({price} AS DECIMAL(18,6))"
    fits = f"COALESCE(CAST({dec} AS DOUBLE) = {price}, false)"
    return (f"COALESCE(CAST(SUM(CASE WHEN ({cond}) AND {fits} THEN {dec} END) / 1000 AS DOUBLE), 0.0)"
            f" + COALESCE(SUM(CASE WHEN ({cond}) AND NOT {fits} AND isfinite({price}) THEN {price} END) / 1000, 0.0)")


def kpi_select_sql() -> str:
    """SQL select list of the nine core-rule KPIs."""
    parts = [f"{count_sql(c)} AS {k}" for k, c in KPI_CONDITIONS.items()]
    parts += [f"{money_sql(CORE_MONEY, 'winprice')} AS spend", f"{money_sql(CORE_MONEY, 'adpayment')} AS cost"]
    return ",\n  ".join(parts)


def kpi_report_sql(keys: dict[str, str], source: str = "ad_events") -> str:
    """Core-rule KPIs grouped by ``keys`` (output name -> SQL expression)."""
    key_sql = ", ".join(f"{expr} AS {name}" for name, expr in keys.items())
    group = ", ".join(expr for expr in keys.values())
    return f"SELECT {key_sql},\n  {kpi_select_sql()}\nFROM {source}\nGROUP BY {group}"


def text_key(c: str) -> str:
    """SQL reading a NULL text key as ''."""
    return f"COALESCE({c}, '')"


# A character that is not JDK white space, as an RE2 class (space separators
# other than no-break spaces, line and paragraph separators, tab, line breaks
# and the ASCII separators 0x1C-0x1F).
NOT_WHITESPACE_RE = (r"[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
                     r"\x{2028}\x{2029}\x{205F}\x{3000}]")


def nonblank_sql(c: str) -> str:
    """SQL testing that a value holds a character that is not white space."""
    return f"COALESCE(regexp_matches({c}, '{NOT_WHITESPACE_RE}'), false)"


def utf16_length_sql(c: str) -> str:
    """SQL length in UTF-16 code units."""
    return f"(length({c}) + length(regexp_replace({c}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


ID_PRIMARY = PRIMARY_ID_ORDER
ID_LINKING = LINK_ID_ORDER

IDENTIFIED_SQL = " OR ".join(nonblank_sql(c) for c, _ in ID_PRIMARY)
PRIMARY_ID_SQL = "COALESCE(" + ", ".join(
    f"CASE WHEN {nonblank_sql(c)} THEN '{p}' || {c} END" for c, p in ID_PRIMARY) + ")"
LINKING_IDS_SQL = "list_filter([" + ", ".join(
    f"CASE WHEN {nonblank_sql(c)} THEN '{p}' || {c} END" for c, p in ID_LINKING) + "], lambda x: x IS NOT NULL)"

# The event's time; DuckDB's cast refuses dates that do not exist.
EVENT_TIME_SQL = (r"CASE WHEN regexp_full_match(translate(requestdate, '/', '-'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') "
                  "THEN TRY_CAST(translate(requestdate, '/', '-') AS TIMESTAMP) END")

APP_DICT_LOAD0 = rf"""
SELECT f[5] AS appid, max(f[2]) AS appname
FROM (SELECT string_split(line, chr(9)) AS f FROM app_dict_lines WHERE load_id = 0)
WHERE len(f) >= 5 AND {nonblank_sql('f[5]')}
GROUP BY f[5]
"""

# Every dictionary load merged, the newest load's name winning.
MERGED_APP_DICT = rf"""
WITH entries AS (
  SELECT load_id, f[5] AS appid, max(f[2]) AS appname
  FROM (SELECT load_id, string_split(line, chr(9)) AS f FROM app_dict_lines)
  WHERE len(f) >= 5 AND {nonblank_sql('f[5]')}
  GROUP BY load_id, f[5]
)
SELECT appid, arg_max(appname, load_id) AS appname FROM entries GROUP BY appid
"""

TAG_APP_NAME_SQL = (f"CASE WHEN {nonblank_sql('e.appname')} THEN e.appname "
                    f"WHEN {nonblank_sql('e.appid')} THEN COALESCE(d.appname, e.appid) END")


def event_tags_sql(key: str, where: str = "true", dictionary: str = APP_DICT_LOAD0) -> str:
    """``(k, tag)`` rows of the ad-slot, app, keyword, device and location taggers.

    ``key`` and ``where`` are SQL expressions over the log row ``e``;
    ``dictionary`` is a query of ``(appid, appname)``.
    """
    n = "COALESCE(e.adspacetype, 0)"
    where = f"({where})"
    parts = [
        f"SELECT {key} AS k, CASE WHEN {n} BETWEEN 1 AND 9 THEN 'LC0' || CAST({n} AS VARCHAR) "
        f"WHEN {n} > 9 THEN 'LC' || CAST({n} AS VARCHAR) END AS tag FROM ad_events e WHERE {where}",
        f"SELECT {key}, 'LN' || e.adspacetypename FROM ad_events e "
        f"WHERE {where} AND {nonblank_sql('e.adspacetypename')}",
        f"SELECT {key}, 'APP' || ({TAG_APP_NAME_SQL}) FROM ad_events e LEFT JOIN ({dictionary}) d "
        f"ON e.appid = d.appid WHERE {where}",
        f"SELECT k, 'K' || w FROM (SELECT {key} AS k, unnest(string_split(e.keywords, '|')) AS w FROM ad_events e "
        f"WHERE {where} AND e.keywords IS NOT NULL) WHERE {utf16_length_sql('w')} BETWEEN 3 AND 8 "
        f"AND w NOT IN (SELECT word FROM stop_word_lines)",
        f"SELECT {key}, CASE COALESCE(e.client, 0) WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' "
        f"WHEN 3 THEN 'D00010003' ELSE 'D00010004' END FROM ad_events e WHERE {where}",
        f"SELECT {key}, CASE WHEN e.networkmannername = 'WIFI' THEN 'D00020001' WHEN e.networkmannername = '4G' "
        f"THEN 'D00020002' WHEN e.networkmannername = '3G' THEN 'D00020003' WHEN e.networkmannername = '2G' "
        f"THEN 'D00020004' ELSE 'D00020005' END FROM ad_events e WHERE {where}",
        f"SELECT {key}, CASE WHEN e.ispname = '移动' THEN 'D00030001' WHEN e.ispname = '联通' THEN 'D00030002' "
        f"WHEN e.ispname = '电信' THEN 'D00030003' ELSE 'D00030004' END FROM ad_events e WHERE {where}",
        f"SELECT {key}, 'ZP' || e.provincename FROM ad_events e WHERE {where} AND {nonblank_sql('e.provincename')}",
        f"SELECT {key}, 'ZC' || e.cityname FROM ad_events e WHERE {where} AND {nonblank_sql('e.cityname')}",
    ]
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT k, tag FROM (\n{body}\n) WHERE tag IS NOT NULL"


def geohash_sql(lon: str, lat: str, precision: int = 8) -> str:
    """Geohash text of in-range coordinates, by the same bit interleaving as the jobs."""
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    x = f"CAST(least(floor(({lon} + 180.0) / 360.0 * {1 << lon_bits}), {(1 << lon_bits) - 1}) AS BIGINT)"
    y = f"CAST(least(floor(({lat} + 90.0) / 180.0 * {1 << lat_bits}), {(1 << lat_bits) - 1}) AS BIGINT)"
    chars = []
    for k in range(precision):
        terms = []
        for j in range(5):
            i = 5 * k + j
            src, shift = (x, lon_bits - 1 - i // 2) if i % 2 == 0 else (y, lat_bits - 1 - i // 2)
            terms.append(f"((({src}) >> {shift}) & 1) * {1 << (4 - j)}")
        chars.append(f"substr('{BASE32}', CAST({' + '.join(terms)} AS INTEGER) + 1, 1)")
    return " || ".join(chars)


def jdk_double_sql(c: str) -> str:
    """Coordinate text read as a double, edge control characters trimmed; NULL when it does not parse."""
    return f"TRY_CAST(regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS DOUBLE)"


# Stored replies that are JSON objects, with their status and regeocode checks.
REPLY_FIELDS_SQL = """
SELECT longing, lat, body,
  json_extract_string(body, '$.status') AS status,
  COALESCE(TRY_CAST(json_extract_string(body, '$.status') AS DOUBLE), 0) <> 0 AS status_ok,
  COALESCE(json_type(body, '$.regeocode') = 'OBJECT'
           AND len(json_keys(json_extract(body, '$.regeocode'))) > 0, false) AS regeocode_ok
FROM (SELECT * FROM geo_replies WHERE json_valid(body) AND json_type(body) = 'OBJECT')
"""
