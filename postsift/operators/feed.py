"""Feed operators: landed messages, their current versions, the registry and the run's posts.

Message rows arrive from the feed as versions: exact replays, re-landings of
the same version and edits all share ``(channel, message_id)``.  Everything
downstream works on one current row per message.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.functions.text import TELEGRAM_PREFIX, is_textless, post_url, text_key

KEY = ["channel", "message_id"]
MESSAGE_COLUMNS = ["channel", "channel_id", "message_id", "ts", "edited_at", "text", "media", "landed_at"]
DEFAULT_AS_OF = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
DEFAULT_LOOKBACK = dt.timedelta(days=1)
DEFAULT_CAP = 100


def ts_literal(value: dt.datetime | str) -> Column:
    """A UTC instant literal; naive datetimes and strings are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    text = value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(text + "Z"), "yyyy-MM-dd HH:mm:ss.SSSSSSX")


# ---------------------------------------------------------------- ingest

def invalid_reason(df: DataFrame) -> Column:
    """Why a landed row cannot be used, or NULL when it is valid."""
    return (
        F.when(F.col("channel").isNull(), F.lit("null_channel"))
        .when(F.col("message_id").isNull(), F.lit("null_message_id"))
        .when(F.col("ts").isNull(), F.lit("null_ts"))
        .when(F.col("message_id") <= 0, F.lit("bad_message_id"))
        .when(F.col("edited_at") < F.col("ts"), F.lit("edited_before_posted"))
    )


def split_landed(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows with exact replays collapsed, and invalid rows with a reason.

    Re-landings (different ``landed_at``) and edits stay separate rows; text is
    kept byte for byte.
    """
    tagged = messages.select(*MESSAGE_COLUMNS).withColumn("reason", invalid_reason(messages))
    valid = tagged.filter(F.col("reason").isNull()).drop("reason").dropDuplicates()
    rejects = tagged.filter(F.col("reason").isNotNull())
    return valid, rejects


# ---------------------------------------------------------- current rows

def current_messages(messages: DataFrame) -> DataFrame:
    """One current row per ``(channel, message_id)``.

    The current version has the latest ``edited_at`` (never edited lowest),
    then the latest ``landed_at``, then the greatest text (NULL lowest).  A
    struct ``max`` picks it in one aggregation, so the result is independent of
    row order and idempotent under replays.  ``versions`` counts distinct
    ``edited_at`` values with NULL as one value.
    """
    order = F.struct(
        F.col("edited_at"), F.col("landed_at"), F.col("text"),
        F.col("channel_id"), F.col("ts"), F.col("media"),
    )
    agg = messages.groupBy(*KEY).agg(
        F.max(order).alias("cur"),
        F.min("landed_at").alias("first_landed_at"),
        F.size(F.collect_set("edited_at")).alias("edits"),  # unlike a distinct count, in the same shuffle
        F.max(F.col("edited_at").isNull().cast("int")).alias("has_original"),
    )
    return agg.select(
        "channel",
        F.col("cur.channel_id").alias("channel_id"),
        "message_id",
        F.col("cur.ts").alias("ts"),
        F.col("cur.edited_at").alias("edited_at"),
        F.col("cur.text").alias("text"),
        F.col("cur.media").alias("media"),
        F.col("cur.landed_at").alias("landed_at"),
        (F.col("edits") + F.col("has_original")).cast("int").alias("versions"),
        "first_landed_at",
    )


def messages_as_of_landing(messages: DataFrame, cutoff: dt.datetime | str) -> DataFrame:
    """The current-messages table as the feed knew it at ``cutoff`` (landing time)."""
    return current_messages(messages.filter(F.col("landed_at") <= ts_literal(cutoff)))


# -------------------------------------------------------------- registry

def registry_channel(url: Column) -> Column:
    """Channel name of a registry url that starts with the Telegram prefix.

    The text after the prefix up to the next ``/``; the whole url when nothing
    follows the prefix; lower-cased since channel names ignore case.
    """
    rest = F.substring(url, len(TELEGRAM_PREFIX) + 1, 1 << 30)
    return F.lower(F.when(rest == F.lit(""), url).otherwise(F.substring_index(rest, "/", 1)))


def _accepted(url: Column) -> Column:
    return url.isNotNull() & url.startswith(TELEGRAM_PREFIX)


def clean_registry(registry: DataFrame) -> DataFrame:
    """Distinct subscribed channel names with the first entry and entry count."""
    return (
        registry.filter(_accepted(F.col("url")))
        .groupBy(registry_channel(F.col("url")).alias("channel"))
        .agg(F.min("entry_id").alias("first_entry_id"), F.count(F.lit(1)).alias("entries"))
    )


def registry_rejects(registry: DataFrame) -> DataFrame:
    """Registry rows that give no channel, with the reason."""
    url = F.col("url")
    return registry.filter(~_accepted(url) | url.isNull()).select(
        "entry_id",
        "url",
        F.when(url.isNull(), "null").when(url == "", "empty").otherwise("not_telegram").alias("reason"),
    )


def subscribed_messages(current: DataFrame, channels: DataFrame) -> DataFrame:
    """Current messages of registered channels (case-insensitive name match).

    A left-semi join keeps each message once however many registry rows name
    its channel.  The registry side is small and is broadcast when the
    planner's size check allows it.
    """
    names = channels.select(F.col("channel").alias("reg_channel"))
    return (
        current.join(names, F.lower(current["channel"]) == names["reg_channel"], "left_semi")
        .select(*MESSAGE_COLUMNS)
    )


# ------------------------------------------------------------ run window

def in_lookback(ts: Column, as_of: dt.datetime | str, lookback: dt.timedelta) -> Column:
    end = ts_literal(as_of)
    start = end - F.make_dt_interval(F.lit(lookback.days), F.lit(0), F.lit(0), F.lit(lookback.seconds))
    return (ts >= start) & (ts <= end)


def recent_messages(
    subscribed: DataFrame,
    as_of: dt.datetime | str = DEFAULT_AS_OF,
    lookback: dt.timedelta = DEFAULT_LOOKBACK,
    cap: int = DEFAULT_CAP,
) -> DataFrame:
    """Each channel's newest ``cap`` messages of the lookback window.

    Textless messages use up the cap and are dropped afterwards.  The rank
    filter becomes a partial top-k before the shuffle (``WindowGroupLimit``),
    so a very active channel sends at most ``cap`` rows per input partition.
    """
    w = Window.partitionBy("channel").orderBy(F.col("message_id").desc())
    return (
        subscribed.filter(in_lookback(F.col("ts"), as_of, lookback))
        .select("channel", "message_id", "ts", "text")
        .withColumn("rn", F.row_number().over(w))
        .filter(F.col("rn") <= cap)
        .filter(~is_textless(F.col("text")))
        .drop("rn")
    )


def recent_messages_grid(
    subscribed: DataFrame,
    first_as_of: dt.datetime | str,
    last_as_of: dt.datetime | str,
    step: dt.timedelta = dt.timedelta(days=1),
    lookback: dt.timedelta = DEFAULT_LOOKBACK,
    cap: int = DEFAULT_CAP,
) -> DataFrame:
    """:func:`recent_messages` for every ``as_of`` of a regular grid, in one plan.

    Each message is assigned to the grid points whose window holds it (at
    most ``lookback / step + 1`` of them) and the per-channel cap is taken
    per ``(as_of, channel)``.  Replaying a whole history costs one pass over
    the messages instead of one job per day.
    """
    start = ts_literal(first_as_of)
    step_us = int(step.total_seconds() * 1_000_000)
    back_us = int(lookback.total_seconds() * 1_000_000)
    last_k = int((as_utc(last_as_of) - as_utc(first_as_of)).total_seconds() * 1_000_000) // step_us
    off = (F.unix_micros(F.col("ts")) - F.unix_micros(start)).cast("double")
    k_lo = F.greatest(F.ceil(off / F.lit(float(step_us))), F.lit(0)).cast("int")
    k_hi = F.least(F.floor((off + F.lit(float(back_us))) / F.lit(float(step_us))), F.lit(last_k)).cast("int")
    return _newest_per_run(
        subscribed.select("channel", "message_id", "ts", "text")
        .filter(k_lo <= k_hi)
        .withColumn("k", F.explode(F.sequence(k_lo, k_hi)))
        .withColumn("as_of", F.timestamp_micros(F.unix_micros(start) + F.col("k").cast("long") * F.lit(step_us))), cap)


def recent_messages_at(subscribed: DataFrame, times: DataFrame, lookback: dt.timedelta = DEFAULT_LOOKBACK,
                       cap: int = DEFAULT_CAP) -> DataFrame:
    """:func:`recent_messages` for every ``as_of`` in ``times`` (distinct), in one plan.

    A window touches two buckets of its own length, so messages meet their runs in an equi-join.
    """
    width = F.lit(int(lookback.total_seconds() * 1_000_000))
    bucket = lambda ts: F.unix_micros(ts) - F.pmod(F.unix_micros(ts), width)
    last = bucket(F.col("as_of"))
    windows = times.select("as_of", F.explode(F.array(last, last - width)).alias("bucket"))
    rows = subscribed.select("channel", "message_id", "ts", "text", bucket(F.col("ts")).alias("bucket"))
    age = F.unix_micros("as_of") - F.unix_micros("ts")
    return _newest_per_run(rows.join(windows, "bucket").filter(age.between(F.lit(0), width)), cap)


def _newest_per_run(rows: DataFrame, cap: int) -> DataFrame:
    """The newest ``cap`` messages of each run and channel, then without textless ones."""
    w = Window.partitionBy("as_of", "channel").orderBy(F.col("message_id").desc())
    return (
        rows.withColumn("rn", F.row_number().over(w))
        .filter(F.col("rn") <= cap)
        .filter(~is_textless(F.col("text")))
        .select("as_of", "channel", "message_id", "ts", "text")
    )


def as_utc(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def build_posts(recent: DataFrame) -> DataFrame:
    """Posts stage table: channel and permalink URLs, text and second-precision date.

    Extra leading columns of ``recent`` named ``as_of`` are kept (grid runs).
    """
    lead = ["as_of"] if "as_of" in recent.columns else []
    return recent.select(*lead,
        "channel",
        "message_id",
        F.concat(F.lit(TELEGRAM_PREFIX), F.col("channel")).alias("channel_url"),
        F.col("text").alias("post_text"),
        post_url(F.col("channel"), F.col("message_id")).alias("post_url"),
        F.date_trunc("second", F.col("ts")).alias("post_date"),
    )


def channel_activity(channels: DataFrame, recent: DataFrame) -> DataFrame:
    """Posts of the run per registered channel, silent channels with 0."""
    per = recent.groupBy(F.lower("channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("posts"), F.max("ts").alias("last_post_ts")
    )
    return (
        channels.select("channel")
        .join(per, "channel", "left")
        .select("channel", F.coalesce("posts", F.lit(0)).alias("posts"), "last_post_ts")
    )


def stale_channels(
    channels: DataFrame, current: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF, days: int = 7
) -> DataFrame:
    """Registered channels idle for ``days`` days (or never seen) at ``as_of``."""
    end = ts_literal(as_of)
    last = (
        current.filter(F.col("ts") <= end)
        .groupBy(F.lower("channel").alias("channel"))
        .agg(F.max("ts").alias("last_ts"))
    )
    idle_seconds = F.unix_micros(end) - F.unix_micros(F.col("last_ts"))
    return (
        channels.select("channel")
        .join(last, "channel", "left")
        .filter(F.col("last_ts").isNull() | (F.col("last_ts") < end - F.make_dt_interval(F.lit(days))))
        .select("channel", "last_ts", F.floor(idle_seconds / F.lit(86_400_000_000)).cast("int").alias("idle_days"))
    )


# ---------------------------------------------------- landing statistics

def _key_firsts(messages: DataFrame) -> DataFrame:
    return messages.groupBy(*KEY).agg(F.min("ts").alias("ts"), F.min("landed_at").alias("first_landed_at"))


def _lag_micros(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def late_arrivals(messages: DataFrame, lateness: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Messages first landed more than ``lateness`` after posting."""
    limit = int(lateness.total_seconds() * 1_000_000)
    lag = _lag_micros(F.col("first_landed_at"), F.col("ts"))
    return (
        _key_firsts(messages)
        .filter(lag > limit)
        .select(*KEY, "ts", "first_landed_at", F.floor(lag / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"))
    )


def message_edit_history(messages: DataFrame) -> DataFrame:
    """Per edited message: versions, last edit, landings and whether text changed.

    ``text_changed`` uses min/max and null presence instead of a distinct
    count, so the aggregate stays a single pass.
    """
    text = F.col("text")
    agg = messages.groupBy(*KEY).agg(
        F.count_distinct("edited_at").alias("edits"),
        F.max(F.col("edited_at").isNull().cast("int")).alias("has_original"),
        F.max("edited_at").alias("last_edited_at"),
        F.count(F.lit(1)).alias("landings"),
        F.min(text).alias("tmin"),
        F.max(text).alias("tmax"),
        F.max(text.isNull().cast("int")).alias("tnull"),
        F.max(text.isNotNull().cast("int")).alias("tval"),
    )
    return agg.filter(F.col("last_edited_at").isNotNull()).select(
        *KEY,
        (F.col("edits") + F.col("has_original")).cast("int").alias("versions"),
        "last_edited_at",
        "landings",
        ((F.col("tmin") != F.col("tmax")) | ((F.col("tnull") == 1) & (F.col("tval") == 1))).alias("text_changed"),
    )


def channel_daily_volume(current: DataFrame) -> DataFrame:
    """Messages per channel and UTC posting day with textless, edited and late counts."""
    late = (_lag_micros(F.col("first_landed_at"), F.col("ts")) > 86_400_000_000).cast("long")
    return current.groupBy("channel", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(is_textless(F.col("text")).cast("long")).alias("textless"),
        F.sum((F.col("versions") > 1).cast("long")).alias("edited"),
        F.sum(late).alias("late"),
    )


def landing_lag_percentiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per channel: landing delay percentiles (approximate) and the exact maximum.

    ``percentile_approx`` keeps a bounded sketch per channel, so a channel with
    a third of all rows costs no more memory than a small one.
    """
    lag = (_lag_micros(F.col("first_landed_at"), F.col("ts")) / F.lit(1_000_000.0)).alias("lag")
    per_key = _key_firsts(messages).select("channel", lag)
    pct = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return per_key.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"), F.max("lag").alias("max_lag"), pct.alias("p")
    ).select("channel", "n", "max_lag",
             F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99"))


def approx_unique_texts(current: DataFrame, bits: int = 14) -> DataFrame:
    """Messages and estimated distinct normalized texts per channel and day.

    The sketch counts hashes, since it would skip empty texts; it is exact for small groups.
    """
    return (
        current.filter(F.col("text").isNotNull())
        .groupBy("channel", F.to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("messages"), F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(text_key(F.col("text"))), bits)).alias("u"))
        .select("channel", "day", "messages", F.least("u", "messages").alias("unique_texts"))
    )


__all__ = [
    "split_landed", "current_messages", "messages_as_of_landing", "clean_registry", "registry_rejects",
    "subscribed_messages", "recent_messages", "recent_messages_grid", "recent_messages_at", "build_posts", "channel_activity", "stale_channels",
    "late_arrivals", "message_edit_history", "channel_daily_volume", "landing_lag_percentiles",
    "approx_unique_texts",
]


# ---------------------------------------------- equivalent SQL (DuckDB)
# Plain SQL statements of what the jobs above return, over tables named
# like the data sets.  Tests run them in DuckDB and compare results.

CURRENT_MESSAGES_SQL = """
WITH k AS (
  SELECT channel, message_id,
         (count(DISTINCT edited_at) + max(CASE WHEN edited_at IS NULL THEN 1 ELSE 0 END))::INTEGER AS versions,
         min(landed_at) AS first_landed_at
  FROM messages GROUP BY channel, message_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY channel, message_id
      ORDER BY edited_at DESC NULLS LAST, landed_at DESC NULLS LAST, text DESC NULLS LAST,
               channel_id DESC NULLS LAST, ts DESC NULLS LAST, media DESC NULLS LAST) AS rn
  FROM messages
)
SELECT r.channel, r.channel_id, r.message_id, r.ts, r.edited_at, r.text, r.media, r.landed_at,
       k.versions, k.first_landed_at
FROM r JOIN k USING (channel, message_id) WHERE rn = 1
"""

MESSAGES_AS_OF_LANDING_SQL = CURRENT_MESSAGES_SQL.replace(
    "FROM messages", "FROM (SELECT * FROM messages WHERE landed_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00')")

CLEAN_REGISTRY_SQL = """
SELECT lower(CASE WHEN substr(url, 14) = '' THEN url ELSE split_part(substr(url, 14), '/', 1) END) AS channel,
       min(entry_id) AS first_entry_id, count(*) AS entries
FROM channel_registry
WHERE url IS NOT NULL AND starts_with(url, 'https://t.me/')
GROUP BY 1
"""

REGISTRY_REJECTS_SQL = """
SELECT entry_id, url,
       CASE WHEN url IS NULL THEN 'null' WHEN url = '' THEN 'empty' ELSE 'not_telegram' END AS reason
FROM channel_registry
WHERE url IS NULL OR NOT starts_with(url, 'https://t.me/')
"""

SUBSCRIBED_MESSAGES_SQL = f"""
WITH cur AS ({CURRENT_MESSAGES_SQL}), reg AS ({CLEAN_REGISTRY_SQL})
SELECT channel, channel_id, message_id, ts, edited_at, text, media, landed_at
FROM cur WHERE lower(channel) IN (SELECT channel FROM reg)
"""

RECENT_MESSAGES_SQL = f"""
WITH sub AS ({SUBSCRIBED_MESSAGES_SQL}),
win AS (
  SELECT channel, message_id, ts, text,
         row_number() OVER (PARTITION BY channel ORDER BY message_id DESC) AS rn
  FROM sub
  WHERE ts >= TIMESTAMPTZ '2026-03-15 00:00:00+00' - INTERVAL 1 DAY
    AND ts <= TIMESTAMPTZ '2026-03-15 00:00:00+00'
)
SELECT channel, message_id, ts, text FROM win
WHERE rn <= 100 AND text IS NOT NULL AND text <> ''
"""

BUILD_POSTS_SQL = f"""
SELECT channel, message_id, 'https://t.me/' || channel AS channel_url, text AS post_text,
       'https://t.me/' || channel || '/' || CAST(message_id AS VARCHAR) AS post_url,
       date_trunc('second', ts) AS post_date
FROM ({RECENT_MESSAGES_SQL})
"""

CHANNEL_ACTIVITY_SQL = f"""
WITH reg AS ({CLEAN_REGISTRY_SQL}), rec AS ({RECENT_MESSAGES_SQL}),
per AS (SELECT lower(channel) AS channel, count(*) AS posts, max(ts) AS last_post_ts FROM rec GROUP BY 1)
SELECT reg.channel, coalesce(per.posts, 0) AS posts, per.last_post_ts
FROM reg LEFT JOIN per USING (channel)
"""

STALE_CHANNELS_SQL = f"""
WITH reg AS ({CLEAN_REGISTRY_SQL}), cur AS ({CURRENT_MESSAGES_SQL}),
last AS (SELECT lower(channel) AS channel, max(ts) AS last_ts FROM cur
         WHERE ts <= TIMESTAMPTZ '2026-03-15 00:00:00+00' GROUP BY 1)
SELECT reg.channel, last.last_ts,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-03-15 00:00:00+00') - epoch_us(last.last_ts)) / 86400000000) AS INTEGER)
         AS idle_days
FROM reg LEFT JOIN last USING (channel)
WHERE last.last_ts IS NULL OR last.last_ts < TIMESTAMPTZ '2026-03-15 00:00:00+00' - INTERVAL 7 DAY
"""

LATE_ARRIVALS_SQL = """
SELECT channel, message_id, ts, first_landed_at,
       CAST(floor((epoch_us(first_landed_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS lag_seconds
FROM (SELECT channel, message_id, min(ts) AS ts, min(landed_at) AS first_landed_at
      FROM messages GROUP BY channel, message_id)
WHERE epoch_us(first_landed_at) - epoch_us(ts) > 86400000000
"""

MESSAGE_EDIT_HISTORY_SQL = """
SELECT channel, message_id,
       (count(DISTINCT edited_at) + max(CASE WHEN edited_at IS NULL THEN 1 ELSE 0 END))::INTEGER AS versions,
       max(edited_at) AS last_edited_at, count(*) AS landings,
       (count(DISTINCT text) + max(CASE WHEN text IS NULL THEN 1 ELSE 0 END)) > 1 AS text_changed
FROM messages GROUP BY channel, message_id
HAVING max(edited_at) IS NOT NULL
"""

CHANNEL_DAILY_VOLUME_SQL = f"""
SELECT channel, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE text IS NULL OR text = '') AS textless,
       count(*) FILTER (WHERE versions > 1) AS edited,
       count(*) FILTER (WHERE epoch_us(first_landed_at) - epoch_us(ts) > 86400000000) AS late
FROM ({CURRENT_MESSAGES_SQL}) GROUP BY 1, 2
"""

INGEST_MESSAGES_SQL = """
SELECT DISTINCT channel, channel_id, message_id, ts, edited_at, text, media, landed_at FROM messages
WHERE channel IS NOT NULL AND message_id IS NOT NULL AND ts IS NOT NULL AND message_id > 0
  AND (edited_at IS NULL OR edited_at >= ts)
"""
