"""How far each post has come through the relevance checks, kept current from two streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.text import answer_int, is_textless, post_url
from postsift.sources.tables import CALLS, MESSAGES
from postsift.streaming.feeds import landing_stream, latest, run_upserts

CHECKS = ("first_check", "second_check")


def post_events(messages: DataFrame, calls: DataFrame) -> DataFrame:
    """Message versions and relevance calls as rows of one stream, keyed by post_url."""
    version = F.struct("edited_at", "landed_at", (~is_textless(F.col("text"))).alias("has_text"))
    call = F.struct("stage", "status", "called_at", "call_id", "answer")
    versions = messages.select(post_url(F.col("channel"), F.col("message_id")).alias("post_url"), "channel",
                               version.alias("version"))
    made = calls.filter(F.col("stage").isin(*CHECKS)).select(F.col("row_key").alias("post_url"), call.alias("call"))
    return versions.unionByName(made, allowMissingColumns=True)


def status_state(events: DataFrame) -> DataFrame:
    """Merged state of each post: its current version and, for each check, the last answer and the failed calls.

    Every merge is a maximum or a set, so that neither the order of arrival nor repeats change it.
    """
    of = lambda stage, status: (F.col("call.stage") == stage) & (F.col("call.status") == status)
    answer = F.struct("call.called_at", "call.call_id", "call.answer")
    return events.groupBy("post_url").agg(
        F.max("channel").alias("channel"), F.max("version").alias("version"),
        *[F.max(F.when(of(stage, "ok"), answer)).alias(stage) for stage in CHECKS],
        *[F.collect_set(F.when(of(stage, "error"), F.col("call.call_id"))).alias(f"{stage}_failed") for stage in CHECKS])


def _passed(stage: str) -> Column:
    return F.coalesce(answer_int(F.col(f"{stage}.answer")) != 0, F.lit(False))


def post_status(state: DataFrame, channels: DataFrame) -> DataFrame:
    """Columns post_url, stage, state, answered_at, failed of the posts with text in registered channels.

    A post is at the second check once it passes the first.  It is ``relevant`` or ``rejected`` after an answer,
    ``failed`` if all its calls failed, and ``waiting`` if none was made.
    """
    first, second = CHECKS
    posts = state.filter("version.has_text").join(
        channels.select(F.col("channel").alias("registered")), F.lower("channel") == F.col("registered"), "left_semi")
    at_second = _passed(first)
    at = lambda name: F.when(at_second, F.col(second + name)).otherwise(F.col(first + name))
    posts = posts.select("post_url", F.when(at_second, second).otherwise(first).alias("stage"), at(".called_at").alias("answered_at"),
                         F.size(at("_failed")).cast("long").alias("failed"), at("").isNotNull().alias("answered"),
                         (at_second & _passed(second)).alias("relevant"))
    status = F.when(F.col("relevant"), "relevant").when(F.col("answered"), "rejected").when(F.col("failed") > 0, "failed").otherwise("waiting")
    return posts.select("post_url", "stage", status.alias("state"), "answered_at", "failed")


def stream_post_status(spark: SparkSession, messages: str, calls: str, channels: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Process landed files of messages and calls, in any order, and return the status of every post.

    Either stream may run ahead: a call may come before its post, and an answer after failures gives the post its verdict.
    """
    events = post_events(landing_stream(spark, messages, MESSAGES), landing_stream(spark, calls, CALLS))
    run_upserts(status_state(events), table, checkpoint)
    return post_status(latest(spark, table, ["post_url"]), channels)


__all__ = ["post_events", "status_state", "post_status", "stream_post_status"]


# ---------------------------------------------- equivalent SQL (DuckDB)

def _stream_post_status_sql() -> str:
    from postsift.operators.answers import CASCADE_FILTER_SQL, SEMANTIC_FILTER_SQL
    from postsift.streaming.feeds import INCREMENTAL_NEWS_RUN_SQL

    return f"""
WITH p AS (
  SELECT post_url, CASE WHEN post_url IN (SELECT row_key FROM ({SEMANTIC_FILTER_SQL}) WHERE passed)
                        THEN 'second_check' ELSE 'first_check' END AS stage FROM ({INCREMENTAL_NEWS_RUN_SQL})),
c AS (SELECT DISTINCT row_key, stage, call_id, status, called_at FROM calls)
SELECT post_url, p.stage,
       CASE WHEN count(*) FILTER (status = 'ok') > 0 THEN
              CASE WHEN post_url IN (SELECT row_key FROM ({CASCADE_FILTER_SQL})) THEN 'relevant' ELSE 'rejected' END
            WHEN count(*) FILTER (status = 'error') > 0 THEN 'failed' ELSE 'waiting' END AS state,
       max(called_at) FILTER (status = 'ok') AS answered_at, count(*) FILTER (status = 'error') AS failed
FROM p LEFT JOIN c ON c.row_key = p.post_url AND c.stage = p.stage GROUP BY post_url, p.stage
"""


STREAM_POST_STATUS_SQL = _stream_post_status_sql()
