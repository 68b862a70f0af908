"""Raw log lines to the typed log: splitting, dropping and number parsing."""

from __future__ import annotations

from adlens.schema import LOG_COLUMNS
from adlens.sources.log_text import ingest_log, parse_log, split_log

WIDTH = len(LOG_COLUMNS)


def _line(values: dict[int, str] | None = None, width: int = WIDTH) -> str:
    fields = ["x"] * width
    for i, v in (values or {}).items():
        fields[i] = v
    return ",".join(fields)


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "value string")


def test_short_and_empty_lines_dropped(spark):
    lines = [_line(width=84), "", "," * 84, _line()]
    assert split_log(_lines(spark, lines)).count() == 1


def test_trailing_empty_fields_and_extra_fields(spark):
    trailing = ",".join(["s"] + [""] * (WIDTH - 1))
    extra = _line() + ",extra,more"
    rows = parse_log(_lines(spark, [trailing, extra])).collect()
    assert len(rows) == 2
    by_session = {r["sessionid"]: r for r in rows}
    assert by_session["s"]["mediatype"] == 0
    assert by_session["x"]["channelid"] == "x"


def test_quoted_comma_shifts_columns(spark):
    line = _line({0: '"a', 1: 'b"'}) + ",tail"
    row = parse_log(_lines(spark, [line])).collect()[0]
    assert row["sessionid"] == '"a'
    assert row["advertisersid"] == 0


def test_int_and_double_parsing(spark):
    ints = ["+1", "007", "-7", "", "abc", "1.0", "2147483648", " 1", "１"]
    expected_ints = [1, 7, -7, 0, 0, 0, 0, 0, 1]
    doubles = ["1e3", " 1", "abc", "1d", "NaN", "nan", "Infinity", ""]
    lines = []
    for i, v in enumerate(ints):
        lines.append(_line({0: f"i{i}", 8: v}))
    for i, v in enumerate(doubles):
        lines.append(_line({0: f"d{i}", 9: v}))
    rows = {r["sessionid"]: r for r in parse_log(_lines(spark, lines)).collect()}
    assert [rows[f"i{i}"]["requestmode"] for i in range(len(ints))] == expected_ints
    got = [rows[f"d{i}"]["adprice"] for i in range(len(doubles))]
    assert got[0] == 1000.0 and got[1] == 1.0 and got[2] == 0.0 and got[3] == 1.0
    assert got[4] != got[4]
    assert got[5] == 0.0 and got[6] == float("inf") and got[7] == 0.0


def test_round_trip_through_parquet(spark, tmp_path):
    text = tmp_path / "log.txt"
    text.write_text("\n".join([_line({0: "a", 24: "云南省", 25: "昆明市"}), _line(width=10)]) + "\n",
                    encoding="utf-8")
    stored = ingest_log(spark, str(text), str(tmp_path / "log.parquet"))
    rows = stored.collect()
    assert len(rows) == 1
    assert rows[0]["provincename"] == "云南省" and rows[0]["cityname"] == "昆明市"
    assert stored.columns == LOG_COLUMNS
