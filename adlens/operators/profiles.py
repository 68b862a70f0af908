"""User profiles: tags summed per user, their serialized form and tag audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.filters import filter_identified, with_primary_user_id
from adlens.operators.tags import Tagger, apply_taggers, standard_taggers


def sum_tags(tags: DataFrame, key: str) -> DataFrame:
    """One row per ``(key, tag)`` with the summed weight.

    The partial aggregate merges a hot user's tags inside each task before the
    shuffle, so a placeholder ID shared by millions of events stays cheap.
    """
    return tags.groupBy(key, "tag").agg(F.sum("weight").cast("bigint").alias("weight"))


def user_profiles(log: DataFrame, dictionary: DataFrame, stop_words: DataFrame,
                  taggers: list[Tagger] | None = None) -> DataFrame:
    """``(user_id, tag, weight)`` for identified events keyed by their primary user ID."""
    identified = with_primary_user_id(filter_identified(log))
    chosen = taggers if taggers is not None else standard_taggers(dictionary, stop_words)
    return sum_tags(apply_taggers(identified, "user_id", chosen), "user_id")


def serialize_tags(profiles: DataFrame, key: str) -> DataFrame:
    """One ``tag,weight,tag,weight,...`` string per key, tags in binary order, unescaped."""
    pairs = F.sort_array(F.collect_list(F.struct("tag", "weight")))
    text = F.array_join(F.transform(pairs, lambda p: F.concat(p["tag"], F.lit(","), p["weight"].cast("string"))), ",")
    return profiles.groupBy(key).agg(text.alias("tags"))


def serialize_profiles(profiles: DataFrame) -> DataFrame:
    """One ``tag,weight,...`` string per user of a profile table."""
    return serialize_tags(profiles, "user_id")


def tag_totals(profiles: DataFrame) -> DataFrame:
    """Audience (users holding the tag) and total weight per tag.

    Profiles hold one row per (user, tag), so the audience is a plain count
    and needs no distinct aggregation.
    """
    return profiles.groupBy("tag").agg(F.count(F.lit(1)).alias("users"),
                                       F.sum("weight").cast("bigint").alias("weight"))
