"""Jobs over the social message feed: cleaning, flattening and dashboard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pushboard.operators import messages as msg
from pushboard.plans.publish_jobs import fresh_target
from pushboard.session import read_table
from pushboard.sinks.publish import publish


def _messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "messages")


def late_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows that reached the feed more than ten minutes after posting."""
    return msg.late(_messages(spark, sf_dir))


def flatten_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every message row with its nested author and place flattened into columns."""
    return msg.flatten(_messages(spark, sf_dir))


def reply_threads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Posts grouped into conversation threads by their replies, one row per thread."""
    return msg.reply_threads(_messages(spark, sf_dir))


def rank_authors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every author with the replies drawn and a score that weighs them by who replied."""
    return msg.rank_authors(_messages(spark, sf_dir))


def dedupe_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each post once, as its first arrival, with all columns unchanged."""
    return msg.dedupe(_messages(spark, sf_dir))


def explode_hashtags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One child row per hashtag entity of each post, with position and author."""
    return msg.hashtag_entities(_messages(spark, sf_dir))


def extract_hashtags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hashtags found by pattern in each post's text."""
    return msg.text_hashtags(_messages(spark, sf_dir))


def match_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(msg_id, keyword) for every post mentioning a tracked keyword."""
    return msg.keyword_matches(_messages(spark, sf_dir))


def hashtag_counts_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Posts per hour and tag, published to table HashtagsHourly (overwrite) and read back."""
    counts = msg.hashtag_counts_hourly(_messages(spark, sf_dir))
    target = fresh_target(spark)
    publish(counts, target, "Social", "HashtagsHourly", "overwrite")
    return target.read(spark, "Social", "HashtagsHourly")


def top_hashtags_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten most used hashtags of each day."""
    return msg.top_hashtags_daily(_messages(spark, sf_dir))


def author_daily_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each author's posting per day."""
    return msg.author_daily_activity(_messages(spark, sf_dir))


def ingest_delay_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate feed-delay percentiles per hour."""
    return msg.ingest_delay_percentiles(_messages(spark, sf_dir))


def approx_distinct_authors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Posts and estimated distinct authors per day and tracked keyword."""
    return msg.approx_distinct_authors(_messages(spark, sf_dir))


# -- DuckDB statements of the same results ------------------------------------------


def _first(order: str, source: str = "messages") -> str:
    """First arrival per msg_id; ties on received_at go to the row first in ``order`` (nulls first)."""
    return f"""
first AS (
  SELECT * FROM {source}
  QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY received_at, {order}) = 1
)
"""


_ALL_COLUMNS = ", ".join(
    f"{c} ASC NULLS FIRST" for c in ["created_at", '"user"', "text", "lang", "hashtags", "place", "reply_to_id"]
)

LATE_MESSAGES_SQL = """
SELECT msg_id, created_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS delay_s
FROM messages WHERE epoch_us(received_at) - epoch_us(created_at) > 600000000
"""

FLATTEN_MESSAGES_SQL = """
SELECT msg_id, created_at, received_at, "user".id AS author_id, "user".screen_name AS author,
       "user".followers AS followers, "user".verified AS verified, place.country_code AS country_code,
       place.name AS place_name, text, lang, CAST(len(hashtags) AS INTEGER) AS n_hashtags
FROM messages
"""

DEDUPE_MESSAGES_SQL = "WITH " + _first(_ALL_COLUMNS) + "SELECT * FROM first"

EXPLODE_HASHTAGS_SQL = "WITH " + _first('hashtags ASC NULLS FIRST, "user".id ASC NULLS FIRST') + """
SELECT msg_id, CAST(i - 1 AS INTEGER) AS pos, hashtags[i] AS tag, "user".id AS author_id
FROM first, range(1, len(hashtags) + 1) AS t(i)
"""

MATCH_KEYWORDS_SQL = """
WITH masked AS (
  SELECT msg_id, received_at,
         coalesce(CAST(contains(lower(text), 'outage') AS INT) + 2 * CAST(contains(lower(text), 'launch') AS INT)
                  + 4 * CAST(contains(lower(text), 'storm') AS INT), 0) AS mask
  FROM messages
), """ + _first("mask", "masked") + """
SELECT msg_id, k AS keyword FROM first, (VALUES ('outage', 1), ('launch', 2), ('storm', 4)) AS kw(k, bit)
WHERE mask & bit <> 0
"""

_TAGS = _first("created_at ASC NULLS FIRST, hashtags ASC NULLS FIRST") + """,
tags AS (
  SELECT DISTINCT msg_id, created_at, lower(t) AS tag FROM first, unnest(hashtags) AS u(t) WHERE t IS NOT NULL
)
"""

HASHTAG_COUNTS_HOURLY_SQL = "WITH " + _TAGS + """
SELECT date_trunc('hour', timezone('UTC', created_at)) AS hour, tag, count(*) AS n_posts FROM tags GROUP BY 1, 2
"""

TOP_HASHTAGS_DAILY_SQL = "WITH " + _TAGS + """,
counts AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, tag, count(*) AS n_posts FROM tags GROUP BY 1, 2)
SELECT day, CAST(rank AS INTEGER) AS rank, tag, n_posts FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_posts DESC, tag ASC) AS rank FROM counts
) WHERE rank <= 10
"""

AUTHOR_DAILY_ACTIVITY_SQL = """
WITH flags AS (
  SELECT msg_id, received_at, "user".id AS author_id, created_at, reply_to_id IS NOT NULL AS is_reply,
         coalesce(len(hashtags) > 0, false) AS is_tagged
  FROM messages
), """ + _first(
    "author_id ASC NULLS FIRST, created_at ASC NULLS FIRST, is_reply ASC NULLS FIRST, is_tagged ASC NULLS FIRST", "flags"
) + """
SELECT author_id, CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS n_posts,
       count(*) FILTER (WHERE is_reply) AS n_replies, count(*) FILTER (WHERE is_tagged) AS n_tagged,
       min(created_at) AS first_post, max(created_at) AS last_post
FROM first GROUP BY 1, 2
"""
