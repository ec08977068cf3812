"""Incremental jobs over landing streams, with checkpoints and idempotent micro-batch writes.

Every job follows one pattern.  A stateful streaming aggregation keeps the
merged state of each key (the state store lives in the checkpoint), and in
``update`` mode each micro-batch emits the full merged row of every key it
touched.  ``foreachBatch`` writes those rows to ``<table>/batch_id=<n>``,
replacing that folder, so a micro-batch re-run after a failure rewrites the
same rows.  The table's current content is the row of the highest batch per
key (:func:`latest`), which makes the write an upsert by key.

The merges are order-free (``max`` of a struct, set union, ``min``), so rows
landing in any order or twice give the same state: an older version that
arrives later never replaces a newer one.  Late rows always count; no
watermark drops them, which is what the jobs promise.

Messages carry their texts, which a state store would keep a second time.  Their micro-batches write the merged
rows of what they brought, and :func:`latest` merges these rows in the same order-free way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.functions.text import is_textless, post_url
from postsift.session import exists, stored
from postsift.operators import answers, costs, delivery

BATCH = "batch_id"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, spilled and checkpointed) unless a provider is chosen.

    The per-key state of these jobs grows with the number of messages, which
    the default in-memory provider would have to hold on the JVM heap.  The
    provider of an existing checkpoint cannot change, so set it once per
    deployment.
    """
    current = spark.conf.get(STATE_PROVIDER_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


#: Bytes of landed files that one micro-batch takes.
BATCH_BYTES = 512 * 1024 ** 2


def landing_stream(spark: SparkSession, source: str, schema: T.StructType, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Parquet files as they land under ``source`` (a folder or glob), oldest first.

    A micro-batch takes files up to ``batch_bytes`` in all, and at least one.  Each micro-batch opens and commits the
    state of every partition, so their number must follow from the amount of data and not from how many files hold it.
    """
    use_rocksdb_state(spark)
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(source)


def _batch_writer(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("compression", "zstd").parquet(f"{table.rstrip('/')}/{BATCH}={batch_id}")
    return write


def run_upserts(updates: DataFrame, table: str, checkpoint: str, available_now: bool = True, name: str | None = None):
    """Start the query writing each micro-batch's merged rows to ``table``; wait when processing what is there."""
    writer = (updates.writeStream.outputMode("update").foreachBatch(_batch_writer(table))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


def run_message_upserts(stream: DataFrame, write, checkpoint: str) -> None:
    """Process what has landed; ``write(messages, batch_id)`` upserts the messages of one micro-batch."""
    stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start().awaitTermination()


def latest(spark: SparkSession, table: str, key: list[str]) -> DataFrame:
    """The current rows of an upsert table: per key, the row of the highest batch, or the merged message states of all."""
    df = spark.read.parquet(table)
    if "cur" in df.columns:
        return merged_states(df)
    cols = [c for c in df.columns if c not in key and c != BATCH]
    return (
        df.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("r"))
        .select(*key, *[F.col(f"r.{c}").alias(c) for c in cols])
    )


def compact(spark: SparkSession, table: str, key: list[str], target: str) -> DataFrame:
    """Write an upsert table's current rows to ``target`` as one batch and return them.

    Readers of ``target`` see the same rows through :func:`latest` with one
    version per key.  The source table is left in place; remove it once
    nothing reads it.
    """
    latest(spark, table, key).withColumn(BATCH, F.lit(0)).write.mode("errorifexists") \
        .partitionBy(BATCH).parquet(target)
    return latest(spark, target, key)


# --------------------------------------------------------- current messages

def message_state(stream: DataFrame) -> DataFrame:
    """Merged state per ``(channel, message_id)``: current version, edits seen, first landing."""
    return stream.groupBy("channel", "message_id").agg(
        F.max(F.struct("edited_at", "landed_at", "text", "channel_id", "ts", "media")).alias("cur"),
        F.collect_set("edited_at").alias("edits"),
        F.max(F.col("edited_at").isNull().cast("int")).alias("has_original"),
        F.min("landed_at").alias("first_landed_at"),
    )


def merged_states(states: DataFrame) -> DataFrame:
    """One state per message from those of several micro-batches."""
    return states.groupBy("channel", "message_id").agg(
        F.max("cur").alias("cur"), F.array_distinct(F.flatten(F.collect_set("edits"))).alias("edits"),
        F.max("has_original").alias("has_original"), F.min("first_landed_at").alias("first_landed_at"))


def current_from_state(state: DataFrame) -> DataFrame:
    """Current-messages rows from merged state rows."""
    return state.select(
        "channel", F.col("cur.channel_id").alias("channel_id"), "message_id", F.col("cur.ts").alias("ts"),
        F.col("cur.edited_at").alias("edited_at"), F.col("cur.text").alias("text"),
        F.col("cur.media").alias("media"), F.col("cur.landed_at").alias("landed_at"),
        (F.size("edits") + F.col("has_original")).cast("int").alias("versions"), "first_landed_at",
    )


def stream_current_messages(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Process landed message files into the current-messages table; return its current content."""
    write = _batch_writer(table)
    run_message_upserts(landing_stream(spark, source, feed_schema()),
                        lambda messages, batch_id: write(message_state(messages), batch_id), checkpoint)
    return current_from_state(latest(spark, table, ["channel", "message_id"]))


def feed_schema() -> T.StructType:
    from postsift.sources.tables import MESSAGES

    return MESSAGES


# ------------------------------------------------------- hourly activity

def hourly_state(stream: DataFrame) -> DataFrame:
    """Per channel and posting hour: distinct messages, and distinct messages with some non-empty text.

    Each row becomes one or two marks (``all``, and ``text`` when its text is
    non-empty) keyed by message and hour; streaming deduplication keeps each
    mark once, and the counters per hour are plain counts.  State per key is
    one small row and per hour two counters, so a very active channel never
    grows one state row.
    """
    marks = F.explode(F.when(is_textless(F.col("text")), F.array(F.lit("all")))
                      .otherwise(F.array(F.lit("all"), F.lit("text")))).alias("mark")
    return (
        stream.select("channel", "message_id", F.window("ts", "1 hour").start.alias("window_start"), marks)
        .dropDuplicates(["channel", "window_start", "message_id", "mark"])
        .groupBy("channel", "window_start")
        .agg(F.count_if(F.col("mark") == "all").alias("messages"),
             F.count_if(F.col("mark") == "text").alias("with_text"))
    )


def hourly_channel_activity(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Distinct messages per channel and hour of posting, from the landing stream."""
    stream = landing_stream(spark, source, feed_schema())
    run_upserts(hourly_state(stream), table, checkpoint)
    return latest(spark, table, ["channel", "window_start"]).select(
        "channel", "window_start", F.col("messages").cast("bigint").alias("messages"),
        F.col("with_text").cast("bigint").alias("with_text"))


# ------------------------------------------------------------ cost totals

def cost_state(stream: DataFrame, prices: DataFrame) -> DataFrame:
    """Running spend per stage and model; a call id delivered twice is counted once."""
    priced = costs.cost_per_call(stream.dropDuplicates(["call_id"]), prices)
    return costs.cost_report(priced)


def stream_cost_totals(spark: SparkSession, source: str, prices: DataFrame, table: str,
                       checkpoint: str) -> DataFrame:
    """Model spend per stage and model over the call-log stream."""
    from postsift.sources.tables import CALLS

    stream = landing_stream(spark, source, CALLS)
    run_upserts(cost_state(stream, prices), table, checkpoint)
    return latest(spark, table, ["stage", "model"])


# ------------------------------------------------------- delivery retries

def retry_state(stream: DataFrame) -> DataFrame:
    """Per digest message: first markup rejection of a formatted send, and whether a plain retry came."""
    markup = ((F.col("status_code") == 400) & (F.col("format") != "plain")
              & F.coalesce(F.col("error").contains(delivery.MARKUP_ERROR), F.lit(False)))
    return stream.groupBy("run_id", "recipient", "seq").agg(
        F.min(F.when(markup, F.col("sent_at"))).alias("first_error_at"),
        F.max((F.col("format") == "plain").cast("int")).alias("retried"),
    )


def stream_delivery_retries(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """The set of digest messages still awaiting their plain-text retry."""
    from postsift.sources.tables import RECEIPTS

    stream = landing_stream(spark, source, RECEIPTS)
    run_upserts(retry_state(stream), table, checkpoint)
    return (latest(spark, table, ["run_id", "recipient", "seq"])
            .filter(F.col("first_error_at").isNotNull() & (F.col("retried") == 0))
            .select("run_id", "recipient", "seq", "first_error_at"))


# ------------------------------------------------------ incremental news

JUDGED_BUCKETS = 64


def _bucket():
    return F.pmod(F.xxhash64("post_url"), F.lit(JUDGED_BUCKETS)).cast("int")


def recorded_judge(calls: DataFrame):
    """A judge that reads the recorded relevance checks of the posts it is given, and of no others."""
    def judge(posts: DataFrame) -> DataFrame:
        checks = calls.filter(F.col("stage").isin("first_check", "second_check")).join(
            posts.select(F.col("post_url").alias("row_key")), "row_key", "left_semi")
        known = answers.verdicts(answers.recorded_calls(checks)).filter(F.col("status") != "error")
        of = lambda stage: F.bool_or(F.when(F.col("stage") == stage, F.col("passed"))).alias(stage)
        both = known.groupBy("row_key").agg(of("first_check"), of("second_check"))
        return both.filter(~F.col("first_check") | F.col("first_check") & F.col("second_check").isNotNull()).select(
            F.col("row_key").alias("post_url"), (F.col("first_check") & F.coalesce("second_check", F.lit(False))).alias("passed"))
    return judge


JUDGED = f"post_url string, passed boolean, {BATCH} int, bucket int"
VERSION = "version struct<edited_at: timestamp, landed_at: timestamp>"
WAITING = f"post_url string, bucket int, {VERSION}"


def _unjudged(posts: DataFrame, judged_table: str, batch_id: int | None = None) -> DataFrame:
    """The posts that no micro-batch but this one has judged; reads their buckets only."""
    spark = posts.sparkSession
    if not exists(spark, judged_table):
        return posts
    done = spark.read.schema(JUDGED).parquet(judged_table)
    if batch_id is not None:
        done = done.filter(F.col(BATCH) != batch_id)
    buckets = [r.bucket for r in posts.select("bucket").distinct().collect()]
    return posts.join(done.filter(F.col("bucket").isin(buckets)), ["post_url", "bucket"], "left_anti")


def _not_emptied(posts: DataFrame, states: DataFrame) -> DataFrame:
    """Posts whose text no later version in ``states`` has taken away; reads the versions without text only."""
    emptied = states.filter(~F.col("active")).groupBy("post_url").agg(F.max("version").alias("emptied"))
    return posts.join(emptied, "post_url", "left").filter(
        F.col("emptied").isNull() | (F.col("emptied") <= F.col("version"))).drop("emptied")


def _judge(todo: DataFrame, judge, root: str, batch_id: int, mode: str) -> DataFrame:
    """Add the answers that ``judge`` has to the judged table, one file per bucket, and return the judged posts."""
    judged = stored(todo.join(judge(todo), "post_url").select("post_url", "passed", "bucket"), "judged-posts")
    judged.repartition("bucket").write.mode(mode).partitionBy("bucket").parquet(f"{root}/judged/{BATCH}={batch_id}")
    return judged


def _judge_writer(root: str, channels: DataFrame, judge):
    """Micro-batch step: upsert the touched posts, and judge those that have no answer yet.

    ``judge(posts)`` returns ``post_url, passed`` for the posts that it has an answer for.  A post is
    judged once; one whose calls failed or are not made yet waits and is asked about again later.
    """
    names = channels.select(F.col("channel").alias("reg"))
    write_posts = _batch_writer(f"{root}/posts")

    def write(messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        state = message_state(messages.join(names, F.lower("channel") == F.col("reg"), "left_semi"))
        posts = state.select("*", post_url(F.col("channel"), F.col("message_id")).alias("post_url"),
                             F.struct("cur.edited_at", "cur.landed_at").alias("version"),
                             (~is_textless(F.col("cur.text"))).alias("active"))
        write_posts(posts, batch_id)
        states = spark.read.schema(T.StructType([*posts.schema, T.StructField(BATCH, T.IntegerType())])).parquet(f"{root}/posts") \
            .filter(F.col(BATCH) <= batch_id)
        due = states.filter((F.col(BATCH) == batch_id) & F.col("active")).select("post_url", _bucket().alias("bucket"), "version")
        before = f"{root}/waiting/{BATCH}={batch_id - 1}"
        if exists(spark, before):
            due = due.union(spark.read.schema(WAITING).parquet(before)).groupBy("post_url", "bucket").agg(F.max("version").alias("version"))
        todo = stored(_unjudged(_not_emptied(due, states), f"{root}/judged", batch_id), "unjudged-posts")
        judged = _judge(todo, judge, root, batch_id, "overwrite")
        todo.join(judged, "post_url", "left_anti").write.mode("overwrite").parquet(f"{root}/waiting/{BATCH}={batch_id}")

    return write


def _ask_again(spark: SparkSession, root: str, judge) -> None:
    """Judge the posts that still wait after the last micro-batch; their calls may have been made since."""
    if not exists(spark, f"{root}/waiting"):
        return
    waiting = spark.read.schema(f"{WAITING}, {BATCH} int").parquet(f"{root}/waiting")
    last = waiting.agg(F.max(BATCH)).first()[0]
    if last is None:
        return
    todo = stored(_unjudged(waiting.filter(F.col(BATCH) == last).drop(BATCH), f"{root}/judged"), "waiting-posts")
    _judge(todo, judge, root, last, "append")


def incremental_news_run(spark: SparkSession, source: str, channels: DataFrame, judge,
                         root: str, checkpoint: str) -> DataFrame:
    """Keep the posts of registered channels and their relevance current as messages land.

    ``channels`` is the cleaned registry; ``judge`` gives the relevance of new
    posts (see :func:`recorded_judge`).  Posts that it has no answer for count as not passed until
    a later micro-batch or call of this function gets one.  Returns the
    current posts with non-empty text and their ``passed`` flag.
    """
    run_message_upserts(landing_stream(spark, source, feed_schema()), _judge_writer(root, channels, judge), checkpoint)
    _ask_again(spark, root, judge)
    return incremental_posts(spark, root)


def incremental_posts(spark: SparkSession, root: str) -> DataFrame:
    """Current posts with text, joined to their judgement."""
    posts = spark.read.parquet(f"{root}/posts").groupBy("post_url").agg(
        F.max(F.struct("cur", "channel", "message_id")).alias("last")).filter(~is_textless(F.col("last.cur.text")))
    judged = spark.read.schema(JUDGED).parquet(f"{root}/judged").groupBy("post_url").agg(
        F.min_by("passed", F.col(BATCH)).alias("passed"))
    return posts.join(judged, "post_url", "left").select(
        "post_url", "last.channel", "last.message_id", "last.cur.ts", F.col("last.cur.text").alias("post_text"),
        F.coalesce("passed", F.lit(False)).alias("passed"))


__all__ = ["landing_stream", "run_upserts", "latest", "compact", "message_state", "current_from_state",
           "stream_current_messages", "hourly_state", "hourly_channel_activity", "cost_state", "stream_cost_totals",
           "retry_state", "stream_delivery_retries", "recorded_judge", "incremental_news_run", "incremental_posts"]


# ---------------------------------------------- equivalent SQL (DuckDB)

HOURLY_CHANNEL_ACTIVITY_SQL = """
SELECT channel, date_trunc('hour', ts) AS window_start, count(DISTINCT message_id) AS messages,
       count(DISTINCT message_id) FILTER (WHERE text IS NOT NULL AND text <> '') AS with_text
FROM messages GROUP BY ALL
"""


def _incremental_sql() -> str:
    from postsift.operators.answers import CASCADE_FILTER_SQL
    from postsift.operators.feed import CLEAN_REGISTRY_SQL, CURRENT_MESSAGES_SQL

    return f"""
WITH cur AS ({CURRENT_MESSAGES_SQL}), reg AS ({CLEAN_REGISTRY_SQL}), casc AS ({CASCADE_FILTER_SQL})
SELECT 'https://t.me/' || channel || '/' || CAST(message_id AS VARCHAR) AS post_url, channel, message_id, ts,
       text AS post_text,
       ('https://t.me/' || channel || '/' || CAST(message_id AS VARCHAR)) IN (SELECT row_key FROM casc) AS passed
FROM cur WHERE lower(channel) IN (SELECT channel FROM reg) AND text IS NOT NULL AND text <> ''
"""


INCREMENTAL_NEWS_RUN_SQL = _incremental_sql()
