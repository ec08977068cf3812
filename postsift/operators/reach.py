"""Who was reached: digests by recipient, and product launches by channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.text import post_url, text_key, url_channel


def digest_reach(receipts: DataFrame) -> DataFrame:
    """Per story of a run: recipients, reached, first_try, max_attempts and the recipients it missed.

    A run is meant for everyone who had received anything by its latest
    receipt, so that a recipient whom a whole run skipped shows as missed.  The join of runs with recipients makes
    only the deliveries that were due, which the result lists or counts.
    """
    known = receipts.groupBy("recipient").agg(F.min("sent_at").alias("since"))
    runs = receipts.groupBy("run_id").agg(F.max("sent_at").alias("until"))
    stories = receipts.filter(F.col("seq") > 0).select("run_id", "seq").distinct()
    due = runs.join(known, F.col("since") <= F.col("until")).select("run_id", "recipient").join(stories, "run_id")
    tried = receipts.groupBy("run_id", "seq", "recipient").agg(
        F.sort_array(F.collect_list(F.struct("sent_at", "receipt_id", (F.col("status_code") == 200).alias("ok")))).alias("tries"))
    attempts = tried.select("run_id", "seq", "recipient", F.array_position("tries.ok", True).alias("attempts"))
    reached = F.coalesce(F.col("attempts") > 0, F.lit(False))
    return due.join(attempts, ["run_id", "seq", "recipient"], "left").groupBy("run_id", "seq").agg(
        F.count("*").alias("recipients"), F.count_if(reached).alias("reached"), F.count_if(F.col("attempts") == 1).alias("first_try"),
        F.max(F.when(reached, F.col("attempts"))).alias("max_attempts"),
        F.sort_array(F.collect_list(F.when(~reached, F.col("recipient")))).alias("missed"))


def launch_report(decisions: DataFrame, messages: DataFrame) -> DataFrame:
    """Per new product: who announced it first, how many posts and channels followed, and when another channel did.

    ``decisions`` are those of the catalog update.  Flavors that differ in case or spacing are one product; a post counts once.
    """
    posted = messages.groupBy(post_url(F.col("channel"), F.col("message_id")).alias("url")).agg(F.min("ts").alias("ts"))
    found = decisions.filter(F.col("decision").isin("new", "new_brand")).select(
        "brand", text_key(F.col("flavor")).alias("flavor"), F.substring_index("mention_key", "#", 1).alias("url")).distinct()
    by_channel = found.join(posted, "url").groupBy("brand", "flavor", url_channel(F.col("url")).alias("channel")).agg(
        F.min(F.struct("ts", "url")).alias("first"), F.count("*").alias("posts"), F.max("ts").alias("last_ts"))
    products = by_channel.groupBy("brand", "flavor").agg(
        F.sort_array(F.collect_list("first")).alias("firsts"), F.sum("posts").alias("posts"), F.max("last_ts").alias("last_ts"))
    first = F.col("firsts")[0]
    return products.select("brand", "flavor", first["url"].alias("first_post_url"), first["ts"].alias("first_ts"), "posts",
                           F.size("firsts").cast("long").alias("channels"), F.get("firsts", F.lit(1))["ts"].alias("picked_up_at"), "last_ts")


__all__ = ["digest_reach", "launch_report"]


# ---------------------------------------------- equivalent SQL (DuckDB)

DIGEST_REACH_SQL = """
WITH due AS (
  SELECT s.run_id, s.seq, k.recipient FROM (SELECT DISTINCT run_id, seq FROM receipts WHERE seq > 0) s
  JOIN (SELECT run_id, max(sent_at) AS until FROM receipts GROUP BY run_id) r USING (run_id)
  JOIN (SELECT recipient, min(sent_at) AS since FROM receipts GROUP BY recipient) k ON k.since <= r.until),
numbered AS (SELECT *, row_number() OVER (PARTITION BY run_id, seq, recipient ORDER BY sent_at, receipt_id) AS n FROM receipts),
won AS (SELECT run_id, seq, recipient, min(n) AS n FROM numbered WHERE status_code = 200 GROUP BY ALL)
SELECT run_id, seq, count(*) AS recipients, count(n) AS reached, count(*) FILTER (n = 1) AS first_try, max(n) AS max_attempts,
       coalesce(list(recipient ORDER BY recipient) FILTER (n IS NULL), []) AS missed
FROM due LEFT JOIN won USING (run_id, seq, recipient) GROUP BY run_id, seq
"""


def _launch_report_sql() -> str:
    from postsift.plans.catalog_update import UPDATE_CATALOG_SQL

    return f"""
WITH found AS (
  SELECT DISTINCT brand, trim(regexp_replace(lower(flavor), '\\s+', ' ', 'g'), ' ') AS flavor, split_part(mention_key, '#', 1) AS url
  FROM ({UPDATE_CATALOG_SQL}) WHERE decision IN ('new', 'new_brand')),
posted AS (SELECT 'https://t.me/' || channel || '/' || message_id AS url, channel, min(ts) AS ts FROM messages GROUP BY ALL),
p AS (SELECT *, first_value(channel) OVER (PARTITION BY brand, flavor ORDER BY ts, url) AS origin FROM found JOIN posted USING (url))
SELECT brand, flavor, arg_min(url, (ts, url)) AS first_post_url, min(ts) AS first_ts, count(*) AS posts, count(DISTINCT channel) AS channels,
       min(ts) FILTER (channel <> origin) AS picked_up_at, max(ts) AS last_ts
FROM p GROUP BY brand, flavor
"""


LAUNCH_REPORT_SQL = _launch_report_sql()
