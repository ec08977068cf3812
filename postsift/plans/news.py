"""The news job: registry and messages to posts, relevant posts, stories, mentions and the digest.

Model decisions come from the call log (``recorded_calls``), so a run is a
pure function of the tables and ``as_of``.  Everything a post needs from the
log is folded into one row per post by a single aggregation
(:func:`post_flags`); a run, and a replay of every day of history, is then a
join of that table with the run's posts.

Run outputs are written under ``<root>/<stage>/run_id=<run_id>`` and read
back, which cuts lineage and means each stage is computed once.  A re-run of
a stopped run reuses the model-derived stages it already completed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.functions.text import is_textless, post_url
from postsift.operators import answers, delivery, feed
from postsift.session import stored
from postsift.sources import sinks

STAGES = ["posts", "first_check", "second_check", "dedup", "summarized", "mentions"]
DEDUP_STAGE = "dedup"


def window_messages(messages: DataFrame, as_of=feed.DEFAULT_AS_OF,
                    lookback: dt.timedelta = feed.DEFAULT_LOOKBACK) -> DataFrame:
    """All landed rows of the messages that have some row posted inside the run's window.

    A message whose current version lies in the window has at least that row
    there, so folding only these keys gives the same current rows for the run
    as folding the whole history, while the window filter reaches the scan.
    """
    keys = messages.filter(feed.in_lookback(F.col("ts"), as_of, lookback)).select("channel", "message_id").distinct()
    return messages.join(keys, ["channel", "message_id"], "left_semi")


def run_recent(messages: DataFrame | Callable, registry: DataFrame, as_of=feed.DEFAULT_AS_OF,
               lookback: dt.timedelta = feed.DEFAULT_LOOKBACK, cap: int = feed.DEFAULT_CAP) -> DataFrame:
    """The run's candidate messages: current, subscribed, in the window, newest ``cap`` per channel.

    ``messages`` holds all landed rows, or is a function ``(as_of, lookback)`` that returns the current
    messages of the window, such as those kept by day (:mod:`postsift.plans.daily_messages`).
    """
    current = messages(as_of, lookback) if callable(messages) else feed.current_messages(
        window_messages(messages, as_of, lookback))
    subscribed = feed.subscribed_messages(current, feed.clean_registry(registry))
    return feed.recent_messages(subscribed, as_of, lookback, cap)


def run_posts(messages: DataFrame | Callable, registry: DataFrame, as_of=feed.DEFAULT_AS_OF,
              lookback: dt.timedelta = feed.DEFAULT_LOOKBACK, cap: int = feed.DEFAULT_CAP) -> DataFrame:
    """The run's posts stage table."""
    return feed.build_posts(run_recent(messages, registry, as_of, lookback, cap))


POST_STAGES = ["first_check", "second_check", "summary", "extract"]


def run_calls(calls: DataFrame, posts: DataFrame) -> DataFrame:
    """The calls a run needs: per-post stages of its posts, and every call of a dedup block listing one.

    The call log holds the whole history; a run touches only its own posts,
    so the log is cut to them with semi-joins before any aggregation.  A
    block is kept when any of its calls lists a run post, which includes the
    call whose answer is recorded.
    """
    keys = posts.select(F.col("post_url").alias("row_key"))
    per_post = calls.filter(F.col("stage").isin(POST_STAGES)).join(keys, "row_key", "left_semi")
    dedup_calls = calls.filter(F.col("stage") == DEDUP_STAGE)
    listing = dedup_calls.select("row_key", F.explode("input_keys").alias("post_url"))
    blocks = listing.join(keys.select(F.col("row_key").alias("post_url")), "post_url", "left_semi") \
        .select("row_key").distinct()
    return per_post.unionByName(dedup_calls.join(blocks, "row_key", "left_semi"))


def post_flags(recorded: DataFrame) -> DataFrame:
    """One row per post_url with every per-post fact the job reads from the call log.

    ``first``: passes the first check; ``relevant``: passes both checks;
    ``verdict``: the second check's verdict; ``summary``; ``mentions``: rows
    its extraction answer yields; ``has_*``: a call of that stage exists.
    """
    first = answers.semantic_filter(recorded, "first_check").select("row_key", F.col("passed").alias("p1"))
    second = answers.semantic_filter(recorded, "second_check").select(
        "row_key", F.col("passed").alias("p2"), F.col("verdict").alias("v2"))
    per_stage = recorded.filter(F.col("stage").isin("first_check", "second_check", "summary", "extract")).select(
        "row_key", "stage",
        F.when((F.col("stage") == "summary") & (F.col("status") == "ok"),
               answers.strip_ws(F.col("answer"))).alias("summary"),
        F.when((F.col("stage") == "extract") & (F.col("status") == "ok"),
               answers.mention_count(F.col("answer"))).alias("mentions"),
    )
    folded = per_stage.groupBy("row_key").agg(
        F.max(F.col("summary")).alias("summary"),
        F.max(F.col("mentions")).alias("mentions"),
        F.max((F.col("stage") == "first_check").cast("int")).alias("has_first"),
        F.max((F.col("stage") == "second_check").cast("int")).alias("has_second"),
        F.max((F.col("stage") == "summary").cast("int")).alias("has_summary"),
        F.max((F.col("stage") == "extract").cast("int")).alias("has_extract"),
    )
    j = folded.join(first, "row_key", "left").join(second, "row_key", "left")
    return j.select(
        F.col("row_key").alias("post_url"),
        F.coalesce("p1", F.lit(False)).alias("first"),
        (F.coalesce("p1", F.lit(False)) & F.coalesce("p2", F.lit(False))).alias("relevant"),
        F.when(F.coalesce("p1", F.lit(False)) & F.coalesce("p2", F.lit(False)), F.col("v2")).alias("verdict"),
        "summary",
        F.coalesce("mentions", F.lit(0)).alias("mentions"),
        (F.col("has_first") == 1).alias("has_first"),
        (F.col("has_second") == 1).alias("has_second"),
        (F.col("has_summary") == 1).alias("has_summary"),
        (F.col("has_extract") == 1).alias("has_extract"),
    )


def flagged_posts(posts: DataFrame, recorded: DataFrame) -> DataFrame:
    """Posts with their flags and ``story``: relevant and not dropped by any duplicate block."""
    dropped = answers.dedup_dropped(recorded, DEDUP_STAGE).select("post_url", F.lit(True).alias("dropped"))
    j = posts.join(post_flags(recorded), "post_url", "left").join(dropped, "post_url", "left")
    relevant = F.coalesce(F.col("relevant"), F.lit(False))
    return j.withColumn("relevant", relevant).withColumn(
        "story", relevant & F.col("dropped").isNull()).drop("dropped")


def number_stories(stories: DataFrame, group: list[str] | None = None) -> DataFrame:
    """``seq`` = 1-based position by channel then newest message first, and ``n`` = stories.

    Positions come from per-channel counts: a running sum over one row per
    channel gives each channel's offset, and a window partitioned by channel
    numbers within it, so no single task holds all stories.
    """
    group = group or []
    per_channel = stories.groupBy(*group, "channel").agg(F.count(F.lit(1)).alias("c"))
    before = Window.partitionBy(*group).orderBy("channel").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = per_channel.select(
        *group, "channel",
        F.coalesce(F.sum("c").over(before), F.lit(0)).alias("offset"),
        F.sum("c").over(whole).alias("n"),
    )
    within = Window.partitionBy(*group, "channel").orderBy(F.col("message_id").desc())
    return (
        stories.join(offsets, [*group, "channel"])
        .withColumn("seq", (F.col("offset") + F.row_number().over(within)).cast("int"))
        .withColumn("n", F.col("n").cast("int"))
        .drop("offset")
    )


def funnel(flagged: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Rows entering and leaving each stage, one aggregation and an unpivot."""
    group = group or []
    story = F.col("story")
    counts = flagged.groupBy(*group).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.coalesce(F.col("first"), F.lit(False))).alias("first_check"),
        F.count_if(F.col("relevant")).alias("second_check"),
        F.count_if(story).alias("dedup"),
        F.count_if(story & F.col("summary").isNotNull()).alias("summarized"),
        F.coalesce(F.sum(F.when(story, F.col("mentions"))), F.lit(0)).cast("bigint").alias("mentions"),
    )
    pairs = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("stage_no"), F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("rows"))
        for i, s in enumerate(STAGES)
    ])).alias("x")
    return counts.select(*group, pairs).select(*group, "x.stage_no", "x.stage", "x.rows")


def funnel_counts(messages: DataFrame, registry: DataFrame, calls: DataFrame, as_of=feed.DEFAULT_AS_OF) -> DataFrame:
    """Funnel of one run, computed without writing anything."""
    posts = run_posts(messages, registry, as_of)
    return funnel(flagged_posts(posts, answers.recorded_calls(run_calls(calls, posts))))


def backfill_digest_counts(messages: DataFrame, registry: DataFrame, calls: DataFrame,
                           first_as_of="2026-02-02 00:00:00", last_as_of="2026-03-15 00:00:00",
                           step: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """The funnel of every daily run of a history, replayed in one plan.

    Runs without any post still report their six stages with 0 rows: the
    funnel is left-joined to the grid of run times, which has one row per run.
    """
    subscribed = feed.subscribed_messages(feed.current_messages(messages), feed.clean_registry(registry))
    posts = feed.build_posts(feed.recent_messages_grid(subscribed, first_as_of, last_as_of, step))
    counts = funnel(flagged_posts(posts, answers.recorded_calls(calls)), ["as_of"])
    start = feed.ts_literal(first_as_of)
    step_us = int(step.total_seconds() * 1_000_000)
    span = feed.as_utc(last_as_of) - feed.as_utc(first_as_of)
    runs = int(span.total_seconds() * 1_000_000) // step_us + 1
    grid = messages.sparkSession.range(runs).select(
        F.timestamp_micros(F.unix_micros(start) + F.col("id") * F.lit(step_us)).alias("as_of"),
        F.explode(F.array(*[F.struct(F.lit(i + 1).alias("stage_no"), F.lit(s).alias("stage"))
                            for i, s in enumerate(STAGES)])).alias("x"),
    ).select("as_of", "x.stage_no", "x.stage")
    return grid.join(counts, ["as_of", "stage_no", "stage"], "left").select(
        "as_of", "stage_no", "stage", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def pending_calls(messages: DataFrame, registry: DataFrame, calls: DataFrame) -> DataFrame:
    """Model calls that are due but have not succeeded: ``post_url, stage, ts, failed, last_error``.

    Every post with text is due a first check, those that pass it a second one, and stories an
    extraction and a summary.  An answer that cannot be read counts as answered.
    """
    current = feed.subscribed_messages(feed.current_messages(messages), feed.clean_registry(registry))
    posts = current.filter(~is_textless(F.col("text"))).select(
        post_url(F.col("channel"), F.col("message_id")).alias("post_url"), "ts")
    flagged = flagged_posts(posts, answers.recorded_calls(calls))
    due = flagged.select("post_url", "ts", F.explode(F.array_compact(F.array(
        F.lit("first_check"), F.when(F.col("first"), "second_check"),
        F.when(F.col("story"), "extract"), F.when(F.col("story"), "summary")))).alias("stage"))
    error = F.col("status") == "error"
    made = calls.filter(F.col("stage").isin(POST_STAGES)).groupBy(F.col("row_key").alias("post_url"), "stage").agg(
        F.bool_or(F.col("status") == "ok").alias("answered"), F.count_if(error).alias("failed"),
        F.max(F.when(error, F.struct("called_at", "call_id", "error"))).alias("last"))
    return due.join(made, ["post_url", "stage"], "left").filter(~F.coalesce("answered", F.lit(False))).select(
        "post_url", "stage", "ts", F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
        F.col("last.error").alias("last_error"))


def outbox_history(runs: DataFrame, messages: DataFrame, registry: DataFrame, calls: DataFrame, path: str,
                   recipients=delivery.DEFAULT_RECIPIENTS) -> DataFrame:
    """Write the digests of all logged runs to the outbox at ``path``, one partition per ``run_id``, and return them.

    A later start of a run replaces what the earlier ones sent, so only the last start of each
    ``run_id`` is rendered.  All runs share one plan, and partitions of other runs stay as they are.
    """
    last = runs.groupBy("run_id").agg(F.max_by("as_of", F.struct("started_at", "attempt_id")).alias("as_of"))
    times = last.select("as_of").distinct()
    subscribed = feed.subscribed_messages(feed.current_messages(messages), feed.clean_registry(registry))
    posts = stored(feed.build_posts(feed.recent_messages_at(subscribed, times)), "outbox-posts")
    flagged = flagged_posts(posts, answers.recorded_calls(run_calls(calls, posts))).select(
        "as_of", "channel", "message_id", "post_url", "summary", "story")
    flagged = stored(flagged, "outbox-stories")
    found = flagged.groupBy("as_of").agg(F.count_if("story").alias("found"), F.count("*").alias("checked"))
    counts = times.join(found, "as_of", "left").select(
        "as_of", *[F.coalesce(c, F.lit(0)).cast("int").alias(f"n_{c}") for c in ("found", "checked")])
    rows = delivery.digest_messages(number_stories(flagged.filter("story"), ["as_of"]), counts, "as_of")
    outbox = last.join(rows, "as_of").select(
        "run_id", F.explode(F.array(*[F.lit(r) for r in recipients])).alias("recipient"), "seq", "as_of", "format",
        "n_found", "n_checked", "post_url", "summary", "body", "plain_body")
    sinks.write_partition(outbox, path)
    return runs.sparkSession.read.schema(outbox.schema).parquet(path).select(*outbox.columns)


def _attempt(spark: SparkSession, root: str, run_id: str, params: dict) -> str | None:
    """The attempt to go on with: the last one, if it had these parameters and did not finish."""
    last = sinks.read_note(spark, root, "manifest", run_id)
    if last.get("params") != params or last == sinks.read_note(spark, root, "finished", run_id):
        return None
    return last["attempt"]


def _stage(spark: SparkSession, root: str, run_id: str, name: str, build: Callable[[], DataFrame], attempt: str,
           seen: Observation | None = None) -> DataFrame:
    """The stage's stored output, built and written unless this attempt has done so.

    What ``seen`` counts while the rows are written is noted with the attempt.
    """
    if sinks.read_note(spark, root, name, run_id).get("attempt") == attempt:
        return sinks.read_stage(spark, root, name, run_id)
    rows = build()
    path = sinks.write_stage(rows, root, name, run_id)
    sinks.write_note(spark, root, name, run_id, {"attempt": attempt, "seen": seen.get if seen else {}})
    return spark.read.schema(rows.schema).parquet(path)


def news_digest_run(messages: DataFrame | Callable, registry: DataFrame, calls: DataFrame | Callable, root: str, run_id: str,
                    as_of=feed.DEFAULT_AS_OF, recipients=delivery.DEFAULT_RECIPIENTS,
                    reuse: bool = True) -> DataFrame:
    """Run the whole news job for ``as_of`` and return its stories.

    Writes ``posts``, the run's slice of the call log (``calls``),
    ``relevant``, ``stories``, ``mentions`` and ``call_counts`` under ``run_id`` and the digest into the ``outbox``
    table's ``run_id`` partition.  With ``reuse``, a run that was stopped goes on
    with the stages that it has written.  A finished run, or one with other
    parameters, starts anew and replaces every output: each stage records the attempt that
    wrote it, and only stages of the same attempt are reused.

    ``messages`` is as in :func:`run_recent`.  ``calls`` is the recorded call log, or a function ``(posts, keep)`` that makes the calls and
    returns them as such a log (see :func:`postsift.plans.live_calls.live_calls`).
    """
    spark = registry.sparkSession
    params = {"as_of": feed.as_utc(as_of).isoformat(), "recipients": list(recipients)}
    attempt = _attempt(spark, root, run_id, params) if reuse else None
    if attempt is None:
        attempt = uuid.uuid4().hex
        sinks.write_note(spark, root, "manifest", run_id, {"attempt": attempt, "params": params})

    def keep(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return _stage(spark, root, run_id, name, build, attempt)

    posts = keep("posts", lambda: run_posts(messages, registry, as_of))
    log = keep("calls", lambda: calls(posts, keep) if callable(calls) else run_calls(calls, posts))
    recorded = answers.recorded_calls(log)

    flagged_cols = ["post_url", "channel", "message_id", "post_text", "post_date", "verdict", "summary",
                    "mentions", "first", "relevant", "story", "has_first", "has_second", "has_summary",
                    "has_extract"]
    seen = Observation()
    relevant = _stage(spark, root, run_id, "relevant", lambda: flagged_posts(posts, recorded).observe(
        seen, *[F.count_if(made).alias(stage) for stage, made in calls_made().items()]).filter("relevant").select(*flagged_cols),
        attempt, seen)

    def build_stories() -> DataFrame:
        s = relevant.filter("story").select("post_url", "channel", "message_id", "verdict", "summary")
        return number_stories(s).select("post_url", "channel", "message_id", "verdict", "summary", "seq", "n")

    stories = _stage(spark, root, run_id, "stories", build_stories, attempt)
    _stage(spark, root, run_id, "mentions",
           lambda: answers.extract_mentions(recorded).join(stories.select("post_url"), "post_url", "left_semi"),
           attempt)

    # n_checked and n_found in one global aggregate (a row even when both are 0).
    counts = (
        posts.select(F.lit(1).alias("c"), F.lit(0).alias("f"))
        .unionByName(stories.select(F.lit(0).alias("c"), F.lit(1).alias("f")))
        .agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n_checked"), F.coalesce(F.sum("f"), F.lit(0)).alias("n_found"))
    )
    outbox = delivery.render_digest(stories, counts, run_id, recipients)
    sinks.write_partition(outbox, f"{root.rstrip('/')}/outbox")
    made = sinks.read_note(spark, root, "relevant", run_id)["seen"]
    sinks.write_stage(stage_call_counts(made, relevant, recorded), root, "call_counts", run_id)
    sinks.write_note(spark, root, "finished", run_id, {"attempt": attempt, "params": params})
    return stories


def calls_made() -> dict[str, Column]:
    """For each stage that asks about single posts, whether the run used a recorded call for a post of ``flagged_posts``."""
    made = lambda stage, due=F.lit(True): F.coalesce(due & F.col(f"has_{stage}"), F.lit(False))
    return {"first_check": made("first"), "second_check": made("second", F.col("first")),
            "extract": made("extract", F.col("story")), "summary": made("summary", F.col("story"))}


def stage_call_counts(made: dict[str, int], relevant: DataFrame, recorded: DataFrame) -> DataFrame:
    """Recorded model calls the run consumed, per stage, as the cascade makes them.

    first_check: posts with a first-check call (N); second_check: first-check
    survivors with a second-check call (N1); dedup: blocks listing a relevant
    post (D); extract and summary: stories with such a call (U each).
    ``made`` holds those of single posts, counted when the relevant ones were written.
    """
    rows = relevant.sparkSession.createDataFrame([(s, made.get(s, 0)) for s in calls_made()], "stage string, calls bigint")
    blocks = answers.dedup_listing(recorded, DEDUP_STAGE).join(relevant.select("post_url"), "post_url", "left_semi") \
        .agg(F.count_distinct("block_key").cast("bigint").alias("calls")).select(F.lit("dedup").alias("stage"), "calls")
    return rows.unionByName(blocks)


def outbox_rows(spark, root: str, run_id: str) -> DataFrame:
    """The digest rows written for ``run_id``."""
    path = f"{root.rstrip('/')}/outbox"
    # Declared, because a run id such as 007 would be read as a number.
    schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name == "run_id" else f
                           for f in spark.read.parquet(path).schema])
    return (spark.read.schema(schema).parquet(path).filter(F.col("run_id") == F.lit(run_id))
            .select("run_id", "recipient", "seq", "n_found", "n_checked", "post_url", "summary", "body",
                    "plain_body"))


__all__ = ["run_posts", "post_flags", "flagged_posts", "number_stories", "funnel", "funnel_counts",
           "backfill_digest_counts", "pending_calls", "outbox_history", "news_digest_run", "outbox_rows"]


# ---------------------------------------------- equivalent SQL (DuckDB)

INCREMENTAL_POSTS_SQL = f"""
SELECT 'https://t.me/' || channel || '/' || CAST(message_id AS VARCHAR) AS post_url, ts
FROM ({feed.CURRENT_MESSAGES_SQL})
WHERE lower(channel) IN (SELECT channel FROM ({feed.CLEAN_REGISTRY_SQL})) AND text <> ''
"""


def _news_sql(as_of: str = "2026-03-15 00:00:00") -> str:
    from postsift.operators.answers import (CASCADE_FILTER_SQL, SEMANTIC_DEDUP_LISTING_SQL, SUMMARIES_SQL,
                                            semantic_filter_sql, EXTRACT_MENTIONS_SQL)
    from postsift.operators.feed import BUILD_POSTS_SQL

    posts = BUILD_POSTS_SQL.replace("2026-03-15 00:00:00", as_of)
    return f"""
WITH posts AS ({posts}),
f1 AS ({semantic_filter_sql('first_check')}),
casc AS ({CASCADE_FILTER_SQL}),
listing AS ({SEMANTIC_DEDUP_LISTING_SQL}),
dropped AS (SELECT post_url FROM listing GROUP BY post_url HAVING NOT bool_and(kept)),
summ AS ({SUMMARIES_SQL}),
ment AS ({EXTRACT_MENTIONS_SQL}),
rel AS (SELECT p.*, c.verdict FROM posts p JOIN casc c ON c.row_key = p.post_url),
st AS (SELECT r.post_url, r.channel, r.message_id, r.verdict, s.summary FROM rel r LEFT JOIN summ s USING (post_url)
       WHERE r.post_url NOT IN (SELECT post_url FROM dropped))
"""


NEWS_DIGEST_RUN_SQL = _news_sql() + """
SELECT post_url, channel, message_id, verdict, summary,
       CAST(row_number() OVER (ORDER BY channel, message_id DESC) AS INTEGER) AS seq,
       CAST(count(*) OVER () AS INTEGER) AS n
FROM st
"""

FUNNEL_COUNTS_SQL = _news_sql() + """
SELECT * FROM (VALUES
  (1, 'posts', (SELECT count(*) FROM posts)),
  (2, 'first_check', (SELECT count(*) FROM posts JOIN f1 ON f1.row_key = posts.post_url WHERE f1.passed)),
  (3, 'second_check', (SELECT count(*) FROM rel)),
  (4, 'dedup', (SELECT count(*) FROM st)),
  (5, 'summarized', (SELECT count(*) FROM st WHERE summary IS NOT NULL)),
  (6, 'mentions', (SELECT count(*) FROM ment WHERE post_url IN (SELECT post_url FROM st)))
) AS t(stage_no, stage, rows)
"""

PENDING_CALLS_SQL = _news_sql() + f"""
, live AS (SELECT post_url, ts FROM ({INCREMENTAL_POSTS_SQL})),
story AS (SELECT post_url FROM live WHERE post_url IN (SELECT row_key FROM casc)
          AND post_url NOT IN (SELECT post_url FROM dropped)),
due AS (SELECT post_url, 'first_check' AS stage FROM live
        UNION ALL SELECT post_url, 'second_check' FROM live WHERE post_url IN (SELECT row_key FROM f1 WHERE passed)
        UNION ALL SELECT post_url, unnest(['extract', 'summary']) FROM story)
SELECT d.post_url, d.stage, l.ts, count(c.call_id) FILTER (WHERE c.status = 'error') AS failed,
       arg_max(c.error, (c.called_at, c.call_id)) FILTER (WHERE c.status = 'error') AS last_error
FROM due d JOIN live l USING (post_url) LEFT JOIN calls c ON c.row_key = d.post_url AND c.stage = d.stage
GROUP BY ALL HAVING count(*) FILTER (WHERE c.status = 'ok') = 0
"""
