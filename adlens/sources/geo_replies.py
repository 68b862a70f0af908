"""Stored reverse-geocoder replies: loosely typed JSON read without a Python parser.

Replies are parsed once into Spark's VARIANT type, which keeps every JSON
value with its own type. That lets the jobs tell a string from an array
holding the same text, skip array items that are not objects, and survive
truncated bodies (``try_parse_json`` gives NULL) without losing the other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MAP = "map<string,variant>"
_ARRAY = "array<variant>"


def read_reply_text(spark: SparkSession, path: str) -> DataFrame:
    """Geocoder replies stored as JSON text files, one reply per line, as column ``body``.

    Such files carry no coordinates, so ``longing`` and ``lat`` are NULL.
    """
    lines = spark.read.text(path)
    return lines.select(F.lit(None).cast("string").alias("longing"), F.lit(None).cast("string").alias("lat"),
                        F.col("value").alias("body"))


def reply_variant(body: Column | str = "body") -> Column:
    """The reply body as VARIANT, or NULL when it is not one valid JSON value.

    The parser ignores what follows a first value. The body is therefore parsed
    as the first of two items, before a hash of itself: text that ends the array
    early, or adds items to it, keeps the hash from standing second. An object
    that repeats a key is not valid.
    """
    text = F.col(body) if isinstance(body, str) else body
    mark = F.xxhash64(text)
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    alone = (F.size(F.try_variant_get(items, "$", _ARRAY)) == 2) & (F.try_variant_get(items, "$[1]", "bigint") == mark)
    return F.when(alone, F.try_variant_get(items, "$[0]", "variant"))


def _get(v: Column, path: str, dtype: str) -> Column:
    return F.try_variant_get(v, path, dtype)


def _is_object(v: Column, path: str = "$") -> Column:
    return _get(v, path, _MAP).isNotNull()


def _nonempty_object(v: Column, path: str) -> Column:
    return F.coalesce(F.size(_get(v, path, _MAP)) > 0, F.lit(False))


def _string_at(item: Column, path: str) -> Column:
    """The JSON string at ``path``; NULL when missing, null or of another type."""
    node = F.variant_get(item, path, "variant")
    return F.when(F.schema_of_variant(node) == "STRING", _get(item, path, "string"))


def status_text(v: Column) -> Column:
    """``status`` as text: '1' for both 1 and "1"; NULL when missing."""
    return _get(v, "$.status", "string")


def status_ok(v: Column) -> Column:
    """Status is a number, or numeric text, other than 0 (missing counts as 0, and so does NaN)."""
    return F.coalesce(F.nanvl(status_text(v).try_cast("double"), F.lit(0.0)), F.lit(0.0)) != 0


def regeocode_ok(v: Column) -> Column:
    """``regeocode`` is a non-empty JSON object."""
    return _is_object(v) & _nonempty_object(v, "$.regeocode")


def valid_reply(v: Column) -> Column:
    """The reply is a JSON object with a non-zero status and a non-empty ``regeocode``."""
    return F.coalesce(_is_object(v) & status_ok(v) & regeocode_ok(v), F.lit(False))


def object_items(v: Column, path: str) -> Column:
    """Items of the array at ``path`` that are JSON objects; NULL when it is not an array."""
    return F.filter(_get(v, path, _ARRAY), lambda x: _is_object(x))


def poi_structs(v: Column) -> Column:
    """``regeocode.pois`` object items as ``(businessarea, type)`` string structs."""
    return F.transform(
        object_items(v, "$.regeocode.pois"),
        lambda x: F.struct(_string_at(x, "$.businessarea").alias("businessarea"),
                           _string_at(x, "$.type").alias("type")),
    )


def business_area_names(v: Column) -> Column:
    """Non-blank names of the business-area objects of a valid reply, in order; else empty.

    The array is read from ``businessAreas``, or from the misspelt
    ``businessAress`` when the first key is absent.
    """
    comp = "$.regeocode.addressComponent"
    has_proper = F.variant_get(v, f"{comp}.businessAreas", "variant").isNotNull()
    arr = F.when(has_proper, _get(v, f"{comp}.businessAreas", _ARRAY)).otherwise(
        _get(v, f"{comp}.businessAress", _ARRAY))
    items = F.filter(arr, lambda x: _is_object(x))
    names = F.transform(items, lambda x: _string_at(x, "$.name"))
    names = F.filter(names, lambda n: F.coalesce(n.rlike(r"\P{javaWhitespace}"), F.lit(False)))
    usable = valid_reply(v) & _nonempty_object(v, comp)
    empty = F.array().cast("array<string>")
    return F.when(usable, F.coalesce(names, empty)).otherwise(empty)


def parse_geo_replies(replies: DataFrame) -> DataFrame:
    """Typed fields of each reply: status text, whether regeocode is usable, and its POIs."""
    v = reply_variant("body")
    staged = replies.select("longing", "lat", v.alias("__v"))
    vv = F.col("__v")
    return staged.select(
        "longing", "lat",
        F.when(_is_object(vv), status_text(vv)).alias("status"),
        F.coalesce(regeocode_ok(vv), F.lit(False)).alias("regeocode_ok"),
        F.when(_is_object(vv), poi_structs(vv)).alias("pois"),
    )


def filter_valid_replies(replies: DataFrame) -> DataFrame:
    """Keep replies that succeeded and carry a non-empty ``regeocode`` object."""
    return replies.where(valid_reply(reply_variant("body")))


def extract_business_areas(replies: DataFrame) -> DataFrame:
    """Each reply's coordinates with its business-area names (empty for a failed reply)."""
    staged = replies.select("longing", "lat", reply_variant("body").alias("__v"))
    return staged.select("longing", "lat", business_area_names(F.col("__v")).alias("areas"))
