"""Audiences over time: what users saw before they clicked, their visits, and how many an ad reached.

A placeholder ID shared by many devices is one user with a large part of the
log. Rows are therefore first summed per user and second: nobody has more than
86,400 of those a day, whatever the number of events.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.kpi import conditions
from adlens.functions.times import event_day, event_time, seconds, time_text
from adlens.operators.filters import filter_identified, with_primary_user_id

#: log2 of a sketch's registers: an estimate is off by about 0.8 %.
SKETCH_BITS = 14


def users_events(log: DataFrame) -> DataFrame:
    """Identified events with ``user_id``, ``time`` (text), ``at`` (seconds) and ``advertisersid`` (NULL read as 0)."""
    events = with_primary_user_id(filter_identified(log)).withColumns(
        {"time": event_time(), "advertisersid": F.coalesce("advertisersid", F.lit(0))})
    return events.withColumn("at", seconds("time"))


def shown_to_users(log: DataFrame) -> DataFrame:
    """``users_events`` that are impressions; a click is one, too."""
    return users_events(log.where(conditions()["impressions"]))


def attribute_clicks(log: DataFrame, look_back_seconds: int = 7 * 86_400) -> DataFrame:
    """``(sessionid, user_id, advertisersid, clicked_at, shown_at, adcreativeid)`` of every click.

    Credit goes to the latest impression of the same user and advertiser, at or
    before the click and at most ``look_back_seconds`` earlier; of those at the
    same time, to the greatest ``adcreativeid`` (NULL read as 0). Clicks without
    a time or such an impression are kept.
    """
    seen = conditions("sql")["impressions"]
    clicked = conditions()["clicks"]
    events = users_events(log.where(seen | clicked)).withColumn("creative", F.when(seen, F.coalesce("adcreativeid", F.lit(0))))
    key = ["user_id", "advertisersid", "at"]
    moments = events.where("at IS NOT NULL").groupBy(*key).agg(F.max("creative").alias("creative"))
    earlier = Window.partitionBy("user_id", "advertisersid").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    shown = F.last(F.when(F.col("creative").isNotNull(), F.struct("at", "creative")), ignorenulls=True).over(earlier)
    credited = moments.select(*key, shown.alias("shown")).where(F.col("at") - F.col("shown.at") <= look_back_seconds)
    credited = credited.select(*key, F.col("shown.at").alias("shown_second"), F.col("shown.creative").alias("adcreativeid"))
    clicks = events.where(clicked).select("sessionid", *key, F.col("time").alias("clicked_at"))
    return clicks.join(credited, key, "left").select(
        "sessionid", "user_id", "advertisersid", "clicked_at", time_text("shown_second").alias("shown_at"), "adcreativeid")


def user_sessions(log: DataFrame, longest_pause: int = 30 * 60) -> DataFrame:
    """``(user_id, started_at, ended_at, events, impressions, clicks)`` of each visit.

    A visit ends where its user pauses for more than ``longest_pause`` seconds.
    Events without a time belong to none.
    """
    rules = conditions()
    moments = users_events(log).where("at IS NOT NULL").groupBy("user_id", "at").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(rules["impressions"]).alias("impressions"), F.count_if(rules["clicks"]).alias("clicks"))
    in_order = Window.partitionBy("user_id").orderBy("at")
    begins = F.coalesce(F.col("at") - F.lag("at").over(in_order) > longest_pause, F.lit(True))
    visits = moments.withColumn("begins", begins).withColumn("visit", F.count_if("begins").over(in_order))
    visits = visits.groupBy("user_id", "visit").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), *(F.sum(c).alias(c) for c in ("events", "impressions", "clicks")))
    return visits.select("user_id", time_text("first").alias("started_at"), time_text("last").alias("ended_at"),
                         "events", "impressions", "clicks")


def daily_reach(log: DataFrame) -> DataFrame:
    """``(advertisersid, event_day, impressions, users)``: a mergeable sketch of the users of each advertiser and day."""
    shown = shown_to_users(log).withColumn("event_day", event_day()).where("event_day IS NOT NULL")
    return shown.groupBy("advertisersid", "event_day").agg(
        F.count(F.lit(1)).alias("impressions"), F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))


def reach_trend(days: DataFrame, period: int = 7) -> DataFrame:
    """``(advertisersid, event_day, impressions, users_day, users_week)`` from the sketches of ``daily_reach``.

    ``users_week`` covers the day and those before it, ``period`` calendar days
    in all. Both numbers of users are estimates.
    """
    counts_for = F.explode(F.expr(f"sequence(event_day, date_add(event_day, {period - 1}))"))
    longer = days.select("advertisersid", counts_for.alias("event_day"), "users").groupBy("advertisersid", "event_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users_week"))
    return days.join(longer, ["advertisersid", "event_day"]).select(
        "advertisersid", "event_day", "impressions", F.hll_sketch_estimate("users").cast("double").alias("users_day"), "users_week")


def lookalikes(profiles: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(user_id, score)``: how closely each user's profile resembles those of the seed users.

    ``profiles`` holds ``(user_id, tag, weight)`` and is read several times;
    ``seeds`` holds ``user_id``. The score is the cosine between a user's tags
    and the mean of the seed users' tags, each user's scaled to length 1. Seed
    users themselves are left out. Without seed users there are no rows.
    """
    lengths = profiles.groupBy("user_id").agg(F.sqrt(F.sum(F.col("weight").cast("double") ** 2)).alias("length"))
    lengths = lengths.join(seeds.select("user_id").distinct().withColumn("seed", F.lit(True)), "user_id", "left")
    vectors = profiles.join(lengths, "user_id").select("user_id", "tag", (F.col("weight") / F.col("length")).alias("part"), "seed")
    # A sum points the same way as the mean.
    target = vectors.where("seed").groupBy("tag").agg(F.sum("part").alias("target"))
    size = target.agg(F.sqrt(F.sum(F.col("target") ** 2)).alias("size")).where("size > 0")
    scores = vectors.where("seed IS NULL").join(target, "tag", "left").groupBy("user_id").agg(
        F.coalesce(F.sum(F.col("part") * F.col("target")), F.lit(0.0)).alias("product"))
    # One row, or none without seeds.
    return scores.join(F.broadcast(size)).select("user_id", F.least(F.lit(1.0), F.col("product") / F.col("size")).alias("score"))


def tag_affinity(profiles: DataFrame, least_share: str = "0.01") -> DataFrame:
    """``(tag_a, tag_b, users, users_a, users_b, lift)`` of tags that at least this share of all users hold together.

    ``profiles`` holds one row per ``(user_id, tag)`` and is read several times.
    Tags that too few users hold are dropped before tags are paired. The number
    of tags left can't exceed the tags of an average user divided by the share,
    which also bounds the pairs of a user who holds every tag.
    """
    everyone = F.broadcast(profiles.agg(F.count_distinct("user_id").alias("everyone")))  # one row
    enough = F.col("users") >= F.lit(Decimal(least_share)) * F.col("everyone")
    tags = profiles.groupBy("tag").agg(F.count(F.lit(1)).alias("users")).join(everyone).where(enough).select("tag", "users")
    held = profiles.join(tags, "tag").select("user_id", "tag", "users")
    pairs = held.toDF("user_id", "tag_a", "users_a").join(held.toDF("user_id", "tag_b", "users_b"), "user_id").where("tag_a < tag_b")
    pairs = pairs.groupBy("tag_a", "tag_b", "users_a", "users_b").agg(F.count(F.lit(1)).alias("users")).join(everyone).where(enough)
    lift = F.col("users").cast("double") * F.col("everyone") / (F.col("users_a").cast("double") * F.col("users_b"))
    return pairs.select("tag_a", "tag_b", "users", "users_a", "users_b", lift.alias("lift"))
