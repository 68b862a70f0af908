"""Tagging and user-profile jobs over the ad log and its dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.config import scratch_path
from adlens.operators import profiles as P
from adlens.operators import tags as T
from adlens.plans.dictionaries import PUBLISH_APP_DICT_SQL, load0_dictionary, publish_app_dict, stop_words
from adlens.plans.geo import ASSIGN_GEO_CELLS_SQL
from adlens.plans.sql_text import IDENTIFIED_SQL, PRIMARY_ID_SQL, event_tags_sql
from adlens.sources import sinks
from adlens.sources.tables import read_ad_events, read_table


def _per_event(spark: SparkSession, tables_dir: str, taggers: list[T.Tagger]) -> DataFrame:
    return T.apply_taggers(read_ad_events(spark, tables_dir), "sessionid", taggers)


def tag_ad_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad-slot tags of every event."""
    return _per_event(spark, tables_dir, [T.ad_slot_tagger()])


def tag_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App tag of every event."""
    return _per_event(spark, tables_dir, [T.app_tagger(load0_dictionary(spark, tables_dir))])


def tag_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword tags of every event."""
    return _per_event(spark, tables_dir, [T.keyword_tagger(stop_words(spark, tables_dir))])


def tag_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operating-system, network and carrier tags of every event."""
    return _per_event(spark, tables_dir, [T.device_tagger()])


def tag_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province and city tags of every event."""
    return _per_event(spark, tables_dir, [T.location_tagger()])


def tag_business_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business-area tags of every in-box event with a cached cell."""
    return _per_event(spark, tables_dir, [T.business_area_tagger(read_table(spark, tables_dir, "geo_cache"))])


def apply_taggers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six taggers over each event in one pass, duplicates kept."""
    taggers = T.standard_taggers(load0_dictionary(spark, tables_dir), stop_words(spark, tables_dir),
                                 read_table(spark, tables_dir, "geo_cache"))
    return _per_event(spark, tables_dir, taggers)


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted tags per primary user ID from the load-0 dictionary."""
    return P.user_profiles(read_ad_events(spark, tables_dir), load0_dictionary(spark, tables_dir),
                           stop_words(spark, tables_dir))


def user_profiles_from_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User profiles whose app names come from the published (merged) dictionary snapshot."""
    published = publish_app_dict(spark, tables_dir)
    return P.user_profiles(read_ad_events(spark, tables_dir), published, stop_words(spark, tables_dir))


def serialize_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One serialized tag string per user."""
    return P.serialize_profiles(user_profiles(spark, tables_dir))


def tag_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audience size and total weight of each tag."""
    return P.tag_totals(user_profiles(spark, tables_dir))


def store_user_profiles(spark: SparkSession, tables_dir: str, period: str = "2019",
                        store_path: str | None = None) -> DataFrame:
    """Upsert this log's serialized profiles into the profile store under ``period``.

    With ``store_path`` the store there is updated in place: only the one period
    is rewritten, through a staging copy. Without it the stored
    ``profile_store`` table is left as it is and the upserted store is written
    once to a new location, partitioned by period.
    """
    return upsert_profiles(spark, tables_dir, serialize_profiles(spark, tables_dir), period, store_path)


def upsert_profiles(spark: SparkSession, tables_dir: str, serialized: DataFrame, period: str,
                    store_path: str | None) -> DataFrame:
    """Upsert ``(user_id, tags)`` rows as ``store_user_profiles`` does."""
    if store_path is None:
        stored = read_table(spark, tables_dir, "profile_store")
        return sinks.copy_store_with_upsert(stored, serialized, period, scratch_path(spark, "profile-store"))
    return sinks.write_profiles(serialized, store_path, period, scratch_path(spark, "profile-staging"))



# Per-event tags of one tagger family, selected by tag prefix from all five.
_EVENT_TAGS = event_tags_sql("e.sessionid")


def _family_sql(cond: str) -> str:
    return f"SELECT k AS sessionid, tag, CAST(1 AS BIGINT) AS weight FROM ({_EVENT_TAGS}) WHERE {cond}"


TAG_AD_SLOT_SQL = _family_sql("tag LIKE 'LC%' OR tag LIKE 'LN%'")
TAG_DEVICE_SQL = _family_sql("regexp_matches(tag, '^D000[123]000[1-5]$')")
TAG_LOCATION_SQL = _family_sql("tag LIKE 'ZP%' OR tag LIKE 'ZC%'")

USER_PROFILES_SQL = f"""
SELECT k AS user_id, tag, CAST(count(*) AS BIGINT) AS weight
FROM ({event_tags_sql(PRIMARY_ID_SQL, IDENTIFIED_SQL)})
GROUP BY k, tag
"""

TAG_TOTALS_SQL = f"""
SELECT tag, CAST(count(*) AS BIGINT) AS users, CAST(sum(weight) AS BIGINT) AS weight
FROM ({USER_PROFILES_SQL}) GROUP BY tag
"""

SERIALIZE_PROFILES_SQL = f"""
SELECT user_id, string_agg(tag || ',' || CAST(weight AS VARCHAR), ',' ORDER BY tag) AS tags
FROM ({USER_PROFILES_SQL}) GROUP BY user_id
"""

TAG_APP_SQL = _family_sql("tag LIKE 'APP%'")
TAG_KEYWORDS_SQL = _family_sql("tag LIKE 'K%'")

USER_PROFILES_FROM_STORE_SQL = f"""
SELECT k AS user_id, tag, CAST(count(*) AS BIGINT) AS weight
FROM ({event_tags_sql(PRIMARY_ID_SQL, IDENTIFIED_SQL, PUBLISH_APP_DICT_SQL)})
GROUP BY k, tag
"""

TAG_BUSINESS_AREA_SQL = f"""
SELECT sessionid, tag, CAST(1 AS BIGINT) AS weight FROM (
  SELECT c.sessionid, unnest(g.areas) AS tag FROM ({ASSIGN_GEO_CELLS_SQL}) c JOIN geo_cache g ON c.geohash = g.geohash
) WHERE tag IS NOT NULL
"""

APPLY_TAGGERS_SQL = f"{_family_sql('true')}\nUNION ALL\n{TAG_BUSINESS_AREA_SQL}"

STORE_USER_PROFILES_SQL = f"""
WITH s AS ({SERIALIZE_PROFILES_SQL})
SELECT user_id, period, tags FROM profile_store
WHERE NOT (period = '2019' AND user_id IN (SELECT user_id FROM s))
UNION ALL
SELECT user_id, '2019' AS period, tags FROM s
"""
