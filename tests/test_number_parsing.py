"""Number parsing against a plain-Python statement of the JDK rules, on generated text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.functions.text import parse_double, parse_int

_JDK_INT = re.compile(r"[+-]?[0-9]+")
_JDK_DOUBLE = re.compile(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)")


def jdk_int(text: str | None) -> int:
    if text is None:
        return 0
    text = text.translate(str.maketrans("０１２３４５６７８９", "0123456789"))
    if not _JDK_INT.fullmatch(text):
        return 0
    value = int(text)
    return value if -2**31 <= value < 2**31 else 0


def jdk_double(text: str | None) -> float:
    if text is None:
        return 0.0
    trimmed = text.strip("".join(chr(c) for c in range(0x21)))
    if not _JDK_DOUBLE.fullmatch(trimmed):
        return 0.0
    core = trimmed.rstrip("fFdD") if not trimmed.endswith(("NaN", "Infinity")) else trimmed
    return float(core.replace("Infinity", "inf").replace("NaN", "nan"))


PIECES = ["0", "1", "7", "9", "00", "+", "-", ".", "e", "E", "d", "f", " ", "\t", "１", "NaN", "nan", "Infinity",
          "inf", "x", "2147483648", "2147483647", "-2147483648", "1_0", ","]
TEXTS = st.lists(st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=5).map("".join)),
                 min_size=50, max_size=200)


@settings(max_examples=5, deadline=None)
@given(TEXTS)
def test_int_parsing_matches_jdk_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_int("s")).collect()]
    assert got == [jdk_int(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(TEXTS)
def test_double_parsing_matches_jdk_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_double("s")).collect()]
    expected = [jdk_double(t) for t in texts]
    for g, e, t in zip(got, expected, texts):
        assert (g != g and e != e) or g == e, (t, g, e)
