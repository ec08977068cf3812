"""Brand and channel analytics built on the recorded stage answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.functions.text import url_channel, url_message_id


def channel_yield(first: DataFrame, both: DataFrame) -> DataFrame:
    """Per channel: first-check keys, keys passing it, keys passing both checks, and the ratio."""
    j = first.join(both.select("row_key", F.lit(True).alias("both")), "row_key", "left")
    return (
        j.withColumn("channel", url_channel(F.col("row_key")))
        .filter(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("checked"),
             F.count_if(F.col("passed")).alias("passed_first"),
             F.count_if(F.coalesce(F.col("both"), F.lit(False))).alias("passed_both"))
        .withColumn("ratio", (F.col("passed_both") / F.col("checked")).cast("double"))
    )


def matched_mentions(mentions: DataFrame, resolution: DataFrame, messages: DataFrame) -> DataFrame:
    """Mentions whose brand matched the catalog, with the post's channel and posting day.

    The posting time is the smallest ts of the post's ``(channel, message_id)``;
    mentions of posts with no message are left out (inner join).
    """
    m = mentions.select("post_url", F.concat(F.col("post_url"), F.lit("#"), F.col("pos").cast("string"))
                        .alias("mention_key"))
    r = resolution.filter(F.col("status") == "matched").select("mention_key", "brand")
    posted = messages.groupBy("channel", "message_id").agg(F.min("ts").alias("ts"))
    keyed = m.join(r, "mention_key").select(
        "mention_key", "brand", "post_url",
        url_channel(F.col("post_url")).alias("channel"), url_message_id(F.col("post_url")).alias("message_id"))
    return keyed.join(posted, ["channel", "message_id"]).withColumn("day", F.to_date("ts"))


def brand_mentions_daily(matched: DataFrame) -> DataFrame:
    """Matched mentions, distinct posts and distinct channels per brand and posting day."""
    return matched.groupBy("brand", "day").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("post_url").alias("posts"),
        F.count_distinct("channel").alias("channels"),
    )


def top_brands_weekly(daily: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most mentioned brands of each ISO week (Monday), ties by brand."""
    weekly = daily.groupBy(F.date_trunc("week", F.col("day")).cast("date").alias("week"), "brand").agg(
        F.sum("mentions").cast("bigint").alias("mentions"))
    w = Window.partitionBy("week").orderBy(F.col("mentions").desc(), F.col("brand").asc())
    return (
        weekly.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("week", F.col("rank").cast("int").alias("rank"), "brand", "mentions")
    )


__all__ = ["channel_yield", "matched_mentions", "brand_mentions_daily", "top_brands_weekly"]


# ---------------------------------------------- equivalent SQL (DuckDB)

def _sql():
    from postsift.operators.answers import BRAND_MATCH_RESOLUTION_SQL, CASCADE_FILTER_SQL, EXTRACT_MENTIONS_SQL
    from postsift.operators.answers import semantic_filter_sql

    channel_yield_sql = f"""
SELECT regexp_extract(f.row_key, '^https://t\\.me/([^/]+)/[0-9]+$', 1) AS channel, count(*) AS checked,
       count(*) FILTER (WHERE f.passed) AS passed_first, count(c.row_key) AS passed_both,
       count(c.row_key) / count(*) AS ratio
FROM ({semantic_filter_sql('first_check')}) f LEFT JOIN ({CASCADE_FILTER_SQL}) c USING (row_key)
WHERE regexp_full_match(f.row_key, 'https://t\\.me/[^/]+/[0-9]+')
GROUP BY 1
"""
    daily_sql = f"""
WITH m AS (SELECT post_url, post_url || '#' || CAST(pos AS VARCHAR) AS mention_key FROM ({EXTRACT_MENTIONS_SQL})),
r AS (SELECT mention_key, brand FROM ({BRAND_MATCH_RESOLUTION_SQL}) WHERE status = 'matched'),
p AS (SELECT channel, message_id, min(ts) AS ts FROM messages GROUP BY ALL),
k AS (SELECT m.post_url, r.brand, regexp_extract(m.post_url, '^https://t\\.me/([^/]+)/', 1) AS channel,
             TRY_CAST(regexp_extract(m.post_url, '/([0-9]+)$', 1) AS BIGINT) AS message_id
      FROM m JOIN r USING (mention_key)
      WHERE regexp_full_match(m.post_url, 'https://t\\.me/[^/]+/[0-9]+'))
SELECT k.brand, CAST(p.ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS mentions,
       count(DISTINCT k.post_url) AS posts, count(DISTINCT k.channel) AS channels
FROM k JOIN p USING (channel, message_id) GROUP BY ALL
"""
    weekly_sql = f"""
SELECT week, CAST(rank AS INTEGER) AS rank, brand, mentions FROM (
  SELECT week, brand, mentions, row_number() OVER (PARTITION BY week ORDER BY mentions DESC, brand) AS rank
  FROM (SELECT CAST(date_trunc('week', day) AS DATE) AS week, brand, CAST(sum(mentions) AS BIGINT) AS mentions
        FROM ({daily_sql}) GROUP BY ALL))
WHERE rank <= 10
"""
    return channel_yield_sql, daily_sql, weekly_sql


CHANNEL_YIELD_SQL, BRAND_MENTIONS_DAILY_SQL, TOP_BRANDS_WEEKLY_SQL = _sql()


def _brand_coverage_sql() -> str:
    from postsift.operators.answers import BRAND_MATCH_RESOLUTION_SQL

    return f"""
WITH p AS (SELECT brand, count(*) AS products, count(DISTINCT flavor) AS flavors FROM products GROUP BY brand),
d AS (SELECT brand, count(*) AS discovered FROM discovered GROUP BY brand),
m AS (SELECT brand, count(*) AS mentions FROM ({BRAND_MATCH_RESOLUTION_SQL}) WHERE status = 'matched' GROUP BY brand)
SELECT p.brand, p.products, p.flavors, coalesce(d.discovered, 0) AS discovered, coalesce(m.mentions, 0) AS mentions
FROM p LEFT JOIN d USING (brand) LEFT JOIN m USING (brand)
"""


BRAND_COVERAGE_SQL = _brand_coverage_sql()
