"""Taggers: one event to many weighted tags, all run in a single pass.

A tagger contributes a Column of ``ARRAY<STRUCT<tag, weight, word>>`` per event,
optionally after an enrichment join (``prepare``) and with an optional step
on the exploded rows (``finish``). ``apply_taggers`` runs every enrichment
join first, concatenates the taggers' arrays and explodes once, so the log is
scanned once however many taggers run. Array elements may be NULL (a tag that
does not apply); such rows are dropped after the explode.

Keyword rows carry the raw token in ``word`` and no tag text yet: the keyword
step filters tokens by length, forms ``K<word>`` and removes stop words with
an anti join that leaves every other tag alone. The arrays are built without
higher-order functions (``filter``, ``transform``), which Spark evaluates
outside generated code; ``arrays_zip`` and ``array_repeat`` stay inside it.
User-written taggers plug in the same way.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.geohash import with_geohash
from adlens.functions.labels import (
    CARRIER_TAG_OTHER, CARRIER_TAGS, NETWORK_TAG_OTHER, NETWORK_TAGS, OS_TAG_OTHER, OS_TAGS,
)
from adlens.functions.text import nonblank_sql, split_all
from adlens.operators.filters import MAINLAND_BOX, with_coordinates
from adlens.operators.joins import drop_stop_words, lookup_business_areas, resolve_app_for_tag

TAG_STRUCT = "array<struct<tag:string,weight:bigint,word:string>>"

KEYWORD_MIN_LEN = 3
KEYWORD_MAX_LEN = 8

# Tag arrays are written as SQL text: each tagger's array is then one parsed
# expression rather than a tree built node by node.
_NO_WORD = "CAST(NULL AS STRING)"


def tag_sql(text: str, word: str = _NO_WORD) -> str:
    """One tag of weight 1 as an SQL struct; ``word`` is set only on keyword tags."""
    return f"named_struct('tag', {text}, 'weight', 1L, 'word', {word})"


def optional_tags_sql(*cases: tuple[str, str]) -> str:
    """An array holding, per case (condition, tag text), the tag or NULL when the condition fails."""
    items = ", ".join(f"CASE WHEN {cond} THEN {tag_sql(text)} END" for cond, text in cases)
    return f"array({items})"


def list_tags_sql(values: str, as_word: bool) -> str:
    """One weight-1 element per item of the array ``values``, as the tag text or as ``word``."""
    n = f"size({values})"
    nulls, ones = f"array_repeat({_NO_WORD}, {n})", f"array_repeat(1L, {n})"
    fields = f"{nulls}, {ones}, {values}" if as_word else f"{values}, {ones}, {nulls}"
    return f"CAST(arrays_zip({fields}) AS {TAG_STRUCT})"


def decode_sql(expr: str, table: dict, other: str) -> str:
    """SQL CASE mapping exact values of ``expr`` through ``table``; anything else is ``other``."""
    def lit(v):
        return str(v) if isinstance(v, int) else "'" + v.replace("'", "''") + "'"
    arms = " ".join(f"WHEN {expr} = {lit(k)} THEN {lit(v)}" for k, v in table.items())
    return f"CASE {arms} ELSE {lit(other)} END"


@dataclass(frozen=True)
class Tagger:
    """A tag source: ``column()`` gives each event's tag array, after the optional
    ``prepare`` enrichment of the log and before the optional ``finish`` step on
    the exploded ``(key, tag, weight, word)`` rows."""

    name: str
    column: Callable[[], Column]
    prepare: Callable[[DataFrame], DataFrame] | None = None
    finish: Callable[[DataFrame], DataFrame] | None = None


def ad_slot_tagger() -> Tagger:
    """``LC0n`` for slot type 1-9, ``LCn`` above 9, none at or below 0; ``LN<name>`` if not blank."""
    n = "coalesce(adspacetype, 0)"
    sql = optional_tags_sql(
        (f"{n} BETWEEN 1 AND 9", f"concat('LC0', CAST({n} AS STRING))"),
        (f"{n} > 9", f"concat('LC', CAST({n} AS STRING))"),
        (nonblank_sql("adspacetypename"), "concat('LN', adspacetypename)"),
    )
    return Tagger("ad_slot", lambda: F.expr(sql))


def app_tagger(dictionary: DataFrame) -> Tagger:
    """``APP<app>`` with the logged name first, then the dictionary name, then the ID."""
    sql = optional_tags_sql(("app IS NOT NULL", "concat('APP', app)"))
    return Tagger("app", lambda: F.expr(sql), prepare=lambda df: resolve_app_for_tag(df, dictionary))


def keyword_tokens(c: str = "keywords") -> Column:
    """Pipe-separated tokens, verbatim, every occurrence kept; NULL keywords give NULL."""
    return split_all(c, r"\|")


def keyword_tagger(stop_words: DataFrame | None) -> Tagger:
    """``K<word>`` for each keyword of 3-8 UTF-16 units that is not a stop word.

    Tokens are kept verbatim and a repeated token is tagged each time; the
    length counts UTF-16 code units, so an emoji counts 2.
    """
    sql = list_tags_sql("split(keywords, '[|]', -1)", as_word=True)
    units = "(octet_length(encode(word, 'UTF-16BE')) DIV 2)"
    keep = f"word IS NULL OR {units} BETWEEN {KEYWORD_MIN_LEN} AND {KEYWORD_MAX_LEN}"
    text = "coalesce(tag, concat('K', word))"

    def finish(df: DataFrame) -> DataFrame:
        tagged = df.where(F.expr(keep)).withColumn("tag", F.expr(text))
        return tagged if stop_words is None else drop_stop_words(tagged, stop_words)
    return Tagger("keywords", lambda: F.expr(sql), finish=finish)


def device_tagger() -> Tagger:
    """Always three tags: OS by client code, network by exact name, carrier by exact name."""
    sql = "array({}, {}, {})".format(
        tag_sql(decode_sql("coalesce(client, 0)", OS_TAGS, OS_TAG_OTHER)),
        tag_sql(decode_sql("networkmannername", NETWORK_TAGS, NETWORK_TAG_OTHER)),
        tag_sql(decode_sql("ispname", CARRIER_TAGS, CARRIER_TAG_OTHER)),
    )
    return Tagger("device", lambda: F.expr(sql))


def location_tagger() -> Tagger:
    """``ZP<province>`` and ``ZC<city>``, each only when not blank, verbatim."""
    sql = optional_tags_sql((nonblank_sql("provincename"), "concat('ZP', provincename)"),
                            (nonblank_sql("cityname"), "concat('ZC', cityname)"))
    return Tagger("location", lambda: F.expr(sql))


def with_box_cell(log: DataFrame, box: tuple[float, float, float, float] = MAINLAND_BOX,
                  precision: int = 8) -> DataFrame:
    """Add ``geohash`` for rows inside ``box`` and NULL for every other row."""
    lon_min, lon_max, lat_min, lat_max = box
    located = with_coordinates(log)
    inside = F.col("lon_deg").between(lon_min, lon_max) & F.col("lat_deg").between(lat_min, lat_max)
    boxed = located.withColumns({"__lon": F.when(inside, F.col("lon_deg")),
                                 "__lat": F.when(inside, F.col("lat_deg"))})
    return with_geohash(boxed, "__lon", "__lat", precision).drop("__lon", "__lat")


def business_area_tagger(cache: DataFrame, box: tuple[float, float, float, float] = MAINLAND_BOX) -> Tagger:
    """One unprefixed tag per cached business area of an in-box event's cell."""
    def prepare(df: DataFrame) -> DataFrame:
        return lookup_business_areas(with_box_cell(df, box), cache)
    return Tagger("business_area", lambda: F.expr(list_tags_sql("areas", as_word=False)), prepare=prepare)


def standard_taggers(dictionary: DataFrame, stop_words: DataFrame, cache: DataFrame | None = None) -> list[Tagger]:
    """Ad slot, app, keywords, device and location taggers, plus business areas when a cache is given."""
    out = [ad_slot_tagger(), app_tagger(dictionary), keyword_tagger(stop_words), device_tagger(),
           location_tagger()]
    if cache is not None:
        out.append(business_area_tagger(cache))
    return out


def apply_taggers(log: DataFrame, key: str, taggers: list[Tagger]) -> DataFrame:
    """``(key, tag, weight)`` rows of every tagger over every event; duplicates kept."""
    df = log
    for t in taggers:
        if t.prepare is not None:
            df = t.prepare(df)
    arrays = [F.coalesce(t.column(), F.expr(f"CAST(array() AS {TAG_STRUCT})")) for t in taggers]
    combined = arrays[0] if len(arrays) == 1 else F.concat(*arrays)
    exploded = df.select(F.col(key), F.inline(combined)).where("tag IS NOT NULL OR word IS NOT NULL")
    for t in taggers:
        if t.finish is not None:
            exploded = t.finish(exploded)
    return exploded.select(key, "tag", "weight")
