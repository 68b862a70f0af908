"""Audience jobs: reach, visits, clicks and the impressions behind them, and users or tags that go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.config import checkpoint_dir, scratch_path
from adlens.functions.kpi import conditions
from adlens.operators import audience as A
from adlens.operators.filters import filter_identified, with_primary_user_id
from adlens.plans.sql_text import EVENT_TIME_SQL, IDENTIFIED_SQL, KPI_CONDITIONS, PRIMARY_ID_SQL, SQL_IMPRESSIONS
from adlens.plans.tagging import USER_PROFILES_SQL, user_profiles
from adlens.sources.tables import read_ad_events


def reach_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per advertiser and frequency: users who saw its ads exactly and at least so often, and the former's clicks."""
    shown = with_primary_user_id(filter_identified(read_ad_events(spark, tables_dir)).where(conditions()["impressions"]))
    advertiser = F.coalesce("advertisersid", F.lit(0)).alias("advertisersid")
    per_user = shown.groupBy(advertiser, "user_id").agg(
        F.count(F.lit(1)).alias("frequency"), F.count_if(F.col("requestmode") == 3).alias("clicks"))
    counts = per_user.groupBy("advertisersid", "frequency").agg(F.count(F.lit(1)).alias("users"), F.sum("clicks").alias("clicks"))
    higher = Window.partitionBy("advertisersid").orderBy(F.desc("frequency"))
    return counts.select("advertisersid", "frequency", "users", F.sum("users").over(higher).alias("users_at_least"), "clicks")


REACH_FREQUENCY_SQL = f"""
WITH u AS (SELECT COALESCE(advertisersid, 0) AS advertisersid, {PRIMARY_ID_SQL} AS user_id, count(*) AS frequency,
                  count(*) FILTER (requestmode = 3) AS clicks
           FROM ad_events WHERE ({IDENTIFIED_SQL}) AND ({KPI_CONDITIONS['impressions']}) GROUP BY 1, 2)
SELECT advertisersid, frequency, count(*) AS users,
  CAST(sum(count(*)) OVER (PARTITION BY advertisersid ORDER BY frequency DESC) AS BIGINT) AS users_at_least,
  CAST(sum(clicks) AS BIGINT) AS clicks
FROM u GROUP BY 1, 2
"""


def click_attribution(spark: SparkSession, tables_dir: str, look_back_days: int = 7) -> DataFrame:
    """Every click with the latest earlier impression that its user saw from the same advertiser."""
    return A.attribute_clicks(read_ad_events(spark, tables_dir), look_back_days * 86_400)


_TIMED = f"""
SELECT *, {PRIMARY_ID_SQL} AS user_id, COALESCE(advertisersid, 0) AS adv, {EVENT_TIME_SQL} AS t
FROM ad_events WHERE ({IDENTIFIED_SQL})
"""

CLICK_ATTRIBUTION_SQL = f"""
WITH e AS ({_TIMED}),
     c AS (SELECT row_number() OVER () AS n, * FROM e WHERE {KPI_CONDITIONS['clicks']}),
     i AS (SELECT user_id, adv, t, COALESCE(adcreativeid, 0) AS creative FROM e WHERE {SQL_IMPRESSIONS} AND t IS NOT NULL),
     m AS (SELECT c.n, max((i.t, i.creative)) AS shown FROM c JOIN i ON c.user_id = i.user_id AND c.adv = i.adv
             AND i.t <= c.t AND i.t >= c.t - INTERVAL 7 DAY GROUP BY c.n)
SELECT c.sessionid, c.user_id, c.adv AS advertisersid, CAST(c.t AS VARCHAR) AS clicked_at, CAST(m.shown[1] AS VARCHAR) AS shown_at,
       m.shown[2] AS adcreativeid
FROM c LEFT JOIN m ON c.n = m.n
"""


def user_sessions(spark: SparkSession, tables_dir: str, longest_pause: int = 30 * 60) -> DataFrame:
    """Each user's visits, cut wherever the user pauses for more than ``longest_pause`` seconds."""
    return A.user_sessions(read_ad_events(spark, tables_dir), longest_pause)


USER_SESSIONS_SQL = f"""
WITH e AS (SELECT * FROM ({_TIMED}) WHERE t IS NOT NULL),
     g AS (SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh FROM e WINDOW w AS (PARTITION BY user_id ORDER BY t)),
     v AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT user_id, CAST(min(t) AS VARCHAR) AS started_at, CAST(max(t) AS VARCHAR) AS ended_at, count(*) AS events,
       count(*) FILTER ({KPI_CONDITIONS['impressions']}) AS impressions, count(*) FILTER ({KPI_CONDITIONS['clicks']}) AS clicks
FROM v GROUP BY user_id, visit
"""


def reach_trend(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Estimated users per advertiser on each day and in the week up to it, from sketches stored at ``path``."""
    path = path or scratch_path(spark, "daily-reach")
    A.daily_reach(read_ad_events(spark, tables_dir)).write.parquet(path)
    return A.reach_trend(spark.read.parquet(path))


# Exact numbers, which the estimates may miss by a few percent.
EXACT_REACH_TREND_SQL = f"""
WITH e AS (SELECT adv, CAST(t AS DATE) AS d, user_id FROM ({_TIMED}) WHERE t IS NOT NULL AND {KPI_CONDITIONS['impressions']}),
     k AS (SELECT adv, d, count(*) AS impressions, count(DISTINCT user_id) AS users_day FROM e GROUP BY ALL)
SELECT k.adv AS advertisersid, k.d AS event_day, k.impressions, k.users_day,
       (SELECT count(DISTINCT e.user_id) FROM e WHERE e.adv = k.adv AND e.d BETWEEN k.d - 6 AND k.d) AS users_week
FROM k
"""


def _stored_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All user profiles, worked out once for several uses."""
    checkpoint_dir(spark)
    return user_profiles(spark, tables_dir).checkpoint()


def lookalike_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely each user who never clicked resembles those who did."""
    clicks = read_ad_events(spark, tables_dir).where(conditions()["clicks"])
    return A.lookalikes(_stored_profiles(spark, tables_dir), with_primary_user_id(filter_identified(clicks)))


LOOKALIKE_AUDIENCE_SQL = f"""
WITH p AS ({USER_PROFILES_SQL}),
     s AS (SELECT DISTINCT {PRIMARY_ID_SQL} AS user_id FROM ad_events WHERE ({IDENTIFIED_SQL}) AND {KPI_CONDITIONS['clicks']}),
     v AS (SELECT user_id, tag, weight / sqrt(sum(weight * weight) OVER (PARTITION BY user_id)) AS w FROM p),
     m AS (SELECT tag, sum(w) / (SELECT count(*) FROM s) AS w FROM v WHERE user_id IN (FROM s) GROUP BY tag)
SELECT v.user_id, COALESCE(sum(v.w * m.w), 0) / (SELECT sqrt(sum(w * w)) FROM m) AS score
FROM v LEFT JOIN m ON v.tag = m.tag WHERE v.user_id NOT IN (FROM s) AND EXISTS (FROM s) GROUP BY v.user_id
"""


def tag_affinity(spark: SparkSession, tables_dir: str, least_share: str = "0.01") -> DataFrame:
    """Tags that at least ``least_share`` of all users hold together, and how much more often than by chance."""
    return A.tag_affinity(_stored_profiles(spark, tables_dir), least_share)


TAG_AFFINITY_SQL = f"""
WITH p AS ({USER_PROFILES_SQL}),
     n AS (SELECT count(DISTINCT user_id) AS n FROM p),
     t AS (SELECT tag, count(*) AS users FROM p GROUP BY tag),
     ab AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS users FROM p a JOIN p b ON a.user_id = b.user_id AND a.tag < b.tag GROUP BY ALL)
SELECT tag_a, tag_b, ab.users, a.users AS users_a, b.users AS users_b, ab.users::DOUBLE * n.n / (a.users::DOUBLE * b.users) AS lift
FROM ab JOIN t a ON a.tag = tag_a JOIN t b ON b.tag = tag_b, n WHERE 100 * ab.users >= n.n
"""
