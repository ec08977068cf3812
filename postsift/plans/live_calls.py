"""The news job's model calls made live, and logged like recorded ones.

A model is a function ``ask(requests, stage)``.  ``requests`` holds
``row_key, input_keys, text``; the answer is one row per request with
``row_key, model, answer, status, error, prompt_tokens, completion_tokens``.
:func:`model_calls` makes one from model backends, and :func:`replayed_calls`
from an earlier call log, to replay a run without paying for it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.models import Task, model_map, reply_columns
from postsift.operators import answers
from postsift.sources.tables import CALLS

REPLY = ["model", "answer", "status", "error", "prompt_tokens", "completion_tokens"]

Ask = Callable[[DataFrame, str], DataFrame]


def model_calls(backends: Mapping[str, tuple[Task, object]]) -> Ask:
    """Ask the task and backend of each stage."""
    def ask(requests: DataFrame, stage: str) -> DataFrame:
        task, backend = backends[stage]
        replies = reply_columns(model_map(requests, "text", task, backend))
        return replies.withColumn("model", F.lit(task.model)).select("row_key", *REPLY)
    return ask


def replayed_calls(calls: DataFrame, models: Mapping[str, str], other: str) -> Ask:
    """Repeat the latest successful call of each key and stage; a request without one fails.

    ``models`` names the model that a failed request of a stage is logged under, ``other`` that of all other stages.
    """
    def ask(requests: DataFrame, stage: str) -> DataFrame:
        asked = requests.select("row_key")
        made = calls.filter((F.col("stage") == stage) & (F.col("status") == "ok")).join(asked, "row_key", "left_semi")
        last = made.groupBy("row_key").agg(F.max(F.struct(
            "called_at", "call_id", "model", "answer", "prompt_tokens", "completion_tokens")).alias("r"))
        found = F.col("r").isNotNull()
        return asked.join(last, "row_key", "left").select(
            "row_key", F.when(found, F.col("r.model")).otherwise(models.get(stage, other)).alias("model"), "r.answer",
            F.when(found, "ok").otherwise("error").alias("status"),
            F.when(~found, "no recorded answer").alias("error"), "r.prompt_tokens", "r.completion_tokens")
    return ask


def recorded_blocks(calls: DataFrame) -> DataFrame:
    """The duplicate blocks of a call log: ``row_key`` and the posts in order as ``input_keys``."""
    recorded = answers.recorded_calls(calls.filter(F.col("stage") == "dedup"))
    return recorded.select("row_key", F.coalesce("input_keys", "last_input_keys").alias("input_keys"))


def _block_requests(blocks: DataFrame, texts: DataFrame, relevant: DataFrame) -> DataFrame:
    """A request for each block of several posts that lists a relevant one: its numbered texts."""
    listed = blocks.filter(F.size("input_keys") > 1).select("row_key", F.posexplode("input_keys").alias("pos", "post"))
    asked = listed.join(relevant.select(F.col("row_key").alias("post")), "post", "left_semi").select("row_key").distinct()
    lines = listed.join(asked, "row_key", "left_semi").join(
        texts.select(F.col("row_key").alias("post"), "text"), "post", "left")
    line = F.concat(F.col("pos").cast("string"), F.lit(". "), F.coalesce("text", F.lit("")))
    prompts = lines.groupBy("row_key").agg(F.sort_array(F.collect_list(F.struct("pos", line.alias("line")))).alias("lines"))
    return blocks.join(prompts, "row_key").select(
        "row_key", "input_keys", F.array_join(F.col("lines.line"), "\n").alias("text"))


def live_calls(posts: DataFrame, keep: Callable[[str, Callable[[], DataFrame]], DataFrame], *, ask: Ask,
               blocks: DataFrame, calls_per_commit: int = 10_000) -> DataFrame:
    """Make the calls that a run over ``posts`` needs and return them as rows of the ``calls`` table.

    Each stage asks about what the stages before it left: all posts, those that pass the first
    check, the duplicate ``blocks`` that list a relevant post, and the remaining stories.
    ``keep(name, build)`` stores a table once and returns it, also in a rerun.  Replies are stored
    in groups of about ``calls_per_commit``, so that a run that stops repeats at most the calls of one group.
    ``call_id`` is unique within the run.
    """
    def made(stage: str, requests: DataFrame) -> DataFrame:
        due = keep(f"{stage}_requests", lambda: requests)
        groups = max(1, -(-due.count() // calls_per_commit))

        def group(i: int) -> DataFrame:
            some = due.filter(F.pmod(F.xxhash64("row_key"), F.lit(groups)) == i)
            return some.select("row_key", "input_keys").join(ask(some, stage), "row_key").select(
                F.lit(0).cast("long").alias("call_id"), "row_key", F.lit(stage).alias("stage"), "model", "input_keys",
                *REPLY[1:], F.current_timestamp().alias("called_at"))

        return reduce(DataFrame.unionByName, [keep(f"{stage}_replies_{i}", lambda i=i: group(i)) for i in range(groups)])

    def passed(log: DataFrame, stage: str) -> DataFrame:
        return answers.semantic_filter(answers.recorded_calls(log), stage).filter("passed").select("row_key")

    texts = posts.select(F.col("post_url").alias("row_key"), F.lit(None).cast("array<string>").alias("input_keys"),
                         F.col("post_text").alias("text"))
    first = made("first_check", texts)
    second = made("second_check", texts.join(passed(first, "first_check"), "row_key", "left_semi"))
    relevant = texts.join(passed(second, "second_check"), "row_key", "left_semi")
    judged = made("dedup", _block_requests(blocks, texts, relevant))
    dropped = answers.dedup_dropped(answers.recorded_calls(judged)).select(F.col("post_url").alias("row_key"))
    stories = relevant.join(dropped, "row_key", "left_anti")
    log = reduce(DataFrame.unionByName, [first, second, judged, made("extract", stories), made("summary", stories)])
    return log.withColumn("call_id", F.monotonically_increasing_id()).select(*CALLS.fieldNames())


__all__ = ["model_calls", "replayed_calls", "recorded_blocks", "live_calls"]


# ---------------------------------------------- equivalent SQL (DuckDB)

def _live_call_log_sql() -> str:
    from postsift.operators.answers import CASCADE_FILTER_SQL, SEMANTIC_FILTER_SQL
    from postsift.operators.feed import BUILD_POSTS_SQL
    from postsift.plans.news import NEWS_DIGEST_RUN_SQL

    return f"""
WITH posts AS ({BUILD_POSTS_SQL}), stories AS ({NEWS_DIGEST_RUN_SQL}),
relevant AS (SELECT post_url FROM posts WHERE post_url IN (SELECT row_key FROM ({CASCADE_FILTER_SQL}))),
best AS (SELECT * FROM calls WHERE status = 'ok'
         QUALIFY row_number() OVER (PARTITION BY row_key, stage ORDER BY called_at DESC, call_id DESC) = 1),
latest AS (SELECT * FROM calls WHERE stage = 'dedup'
           QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY called_at DESC, call_id DESC) = 1),
blocks AS (SELECT l.row_key, coalesce(b.input_keys, l.input_keys) AS input_keys
           FROM latest l LEFT JOIN best b ON b.row_key = l.row_key AND b.stage = 'dedup'),
due AS (
  SELECT post_url AS row_key, 'first_check' AS stage, NULL::VARCHAR[] AS input_keys FROM posts
  UNION ALL SELECT post_url, 'second_check', NULL FROM posts
    WHERE post_url IN (SELECT row_key FROM ({SEMANTIC_FILTER_SQL}) WHERE passed)
  UNION ALL SELECT row_key, 'dedup', input_keys FROM blocks
    WHERE len(input_keys) > 1 AND list_has_any(input_keys, (SELECT list(post_url) FROM relevant))
  UNION ALL SELECT post_url, 'extract', NULL FROM stories
  UNION ALL SELECT post_url, 'summary', NULL FROM stories)
SELECT due.row_key, due.stage, CASE WHEN b.call_id IS NOT NULL THEN b.model
         WHEN due.stage = 'first_check' THEN 'lite-2407' ELSE 'max-2408' END AS model,
       due.input_keys, b.answer, CASE WHEN b.call_id IS NULL THEN 'error' ELSE 'ok' END AS status,
       b.prompt_tokens, b.completion_tokens
FROM due LEFT JOIN best b ON b.row_key = due.row_key AND b.stage = due.stage
"""


LIVE_CALL_LOG_SQL = _live_call_log_sql()
