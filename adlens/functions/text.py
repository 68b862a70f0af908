"""Text tests and number parsing as Column expressions.

The log is raw text typed by position, so these helpers decide what counts as
blank and how a field becomes a number. All of them stay inside Spark's code
generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is not white space in the JDK's sense (space separators other
# than no-break spaces, line and paragraph separators, tab, line breaks and the
# ASCII separators 0x1C-0x1F). A value is blank when it has none of them.
NOT_WHITESPACE = r"\P{javaWhitespace}"

# Full-width digits, which the JDK's integer parser reads like ASCII digits.
_FULL_WIDTH_DIGITS = "０１２３４５６７８９"
_ASCII_DIGITS = "0123456789"

_INT_TEXT = r"\A[+-]?[0-9]+\z"
# Spark's cast also reads lower-case "nan" and "inf"; the JDK reads only these
# exact spellings, with optional sign and edge control characters.
_JDK_SPECIAL_DOUBLE = r"\A[\x00-\x20]*[+-]?(NaN|Infinity)[\x00-\x20]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nonblank(c: Column | str) -> Column:
    """True when the value holds a character that is not white space; NULL is blank."""
    return F.coalesce(_col(c).rlike(NOT_WHITESPACE), F.lit(False))


def nonblank_sql(name: str) -> str:
    """SQL form of ``nonblank`` for column ``name``."""
    return f"coalesce(`{name}` rlike r'{NOT_WHITESPACE}', false)"


def blank(c: Column | str) -> Column:
    """True when the value is NULL, empty or only white space."""
    return ~nonblank(c)


def blank_as_empty(c: Column | str) -> Column:
    """NULL text read as the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def num_or_zero(c: Column | str) -> Column:
    """NULL numbers read as 0, as the reports require."""
    return F.coalesce(_col(c), F.lit(0))


# The parsers are written as SQL text so that a wide typed projection (the 85
# log fields) is built with one call per column instead of one per node.


def parse_int_or_null_sql(expr: str) -> str:
    """SQL for text to a 32-bit int the way the JDK parses it, else NULL.

    Accepts an optional sign and decimal digits only (full-width digits count
    as digits); padding, a decimal point or a value outside the int range
    gives NULL.
    """
    t = f"translate({expr}, '{_FULL_WIDTH_DIGITS}', '{_ASCII_DIGITS}')"
    return f"CASE WHEN {t} rlike r'{_INT_TEXT}' THEN try_cast({t} AS INT) END"


def parse_int_sql(expr: str) -> str:
    """SQL for text to a 32-bit int the way the JDK parses it, else 0."""
    return f"coalesce({parse_int_or_null_sql(expr)}, 0)"


def parse_double_or_null_sql(expr: str) -> str:
    """SQL for text to a double the way the JDK parses it, else NULL.

    Spark's cast already trims the same edge characters and reads the same
    decimal, exponent, suffix and hexadecimal forms; only its extra spellings
    of NaN and infinity are refused here.
    """
    maybe_special = f"(contains({expr}, 'n') OR contains({expr}, 'N'))"
    return (f"CASE WHEN NOT {maybe_special} OR {expr} rlike r'{_JDK_SPECIAL_DOUBLE}' "
            f"THEN try_cast({expr} AS DOUBLE) END")


def parse_double_sql(expr: str) -> str:
    """SQL for text to a double the way the JDK parses it, else 0.0."""
    return f"coalesce({parse_double_or_null_sql(expr)}, 0.0D)"


def parse_int(name: str) -> Column:
    """Column ``name`` parsed as a JDK int, else 0."""
    return F.expr(parse_int_sql(f"`{name}`"))


def parse_double_or_null(name: str) -> Column:
    """Column ``name`` parsed as a JDK double, else NULL."""
    return F.expr(parse_double_or_null_sql(f"`{name}`"))


def parse_double(name: str) -> Column:
    """Column ``name`` parsed as a JDK double, else 0.0."""
    return F.expr(parse_double_sql(f"`{name}`"))


def split_all(c: Column | str, sep_regex: str) -> Column:
    """Split on a separator keeping every field, trailing empty ones included."""
    return F.split(_col(c), sep_regex, -1)
