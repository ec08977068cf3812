"""Current messages kept by day of posting, so that a run reads its own days and not the whole history.

Each row of the table holds all that is known of a message: its current version, the times of its
edits, its first landing and the days on which some version says it was posted.  It
stands in the partition of each of these days, and is ``here`` in that of its current version.
Merging is free of order, so batches may arrive in any order, twice or in parts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.operators import feed
from postsift.session import exists, stored, use_utc
from postsift.sources import sinks
from postsift.sources.tables import MESSAGES

DAY = "day"
VERSION = ["edited_at", "landed_at", "text", "channel_id", "ts", "media"]
TABLE = T.StructType([
    MESSAGES["channel"], MESSAGES["message_id"],
    T.StructField("cur", T.StructType([MESSAGES[c] for c in VERSION])),
    T.StructField("edits", T.ArrayType(T.TimestampType())),
    T.StructField("has_original", T.BooleanType()),
    T.StructField("first_landed_at", T.TimestampType()),
    T.StructField("days", T.ArrayType(T.DateType())),
    T.StructField("here", T.BooleanType()),
    T.StructField(DAY, T.DateType()),
])


def _landed(messages: DataFrame) -> DataFrame:
    """Each landed row as all that is known of its message."""
    return messages.select(
        *feed.KEY, F.struct(*VERSION).alias("cur"), F.array_compact(F.array("edited_at")).alias("edits"),
        F.col("edited_at").isNull().alias("has_original"), F.col("landed_at").alias("first_landed_at"),
        F.array(F.to_date("ts")).alias("days"))


def _merged(rows: DataFrame) -> DataFrame:
    union = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_set(c)))).alias(c)
    return rows.groupBy(*feed.KEY).agg(
        F.max("cur").alias("cur"), union("edits"), F.bool_or("has_original").alias("has_original"),
        F.min("first_landed_at").alias("first_landed_at"), union("days"))


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows; without any the table does not exist yet."""
    use_utc(spark)
    return spark.read.schema(TABLE).parquet(path) if exists(spark, path) else spark.createDataFrame([], TABLE)


def add_messages(messages: DataFrame, path: str) -> None:
    """Merge landed rows, which have a posting time, into the table at ``path``.

    Only days that a landed message has, or had in an earlier version, are written again.  To find them,
    the keys of the table are read, but no texts.  One update may run at a time.  If it stops
    halfway, some days are old; adding the same rows again sets that right.
    """
    spark = messages.sparkSession
    table = read_days(spark, path)
    keys = messages.select(*feed.KEY).distinct()
    days = messages.select(F.to_date("ts").alias(DAY)).union(table.join(keys, feed.KEY, "left_semi").select(DAY))
    touched = [r[DAY] for r in days.distinct().collect()]  # days of the calendar, a few thousand in ten years
    if not touched:
        return
    rows = _merged(table.filter(F.col(DAY).isin(touched)).drop("here", DAY).unionByName(_landed(messages)))
    dealt = rows.select("*", F.explode("days").alias(DAY)).filter(F.col(DAY).isin(touched)).withColumn(
        "here", F.col(DAY) == F.to_date("cur.ts"))
    # Stored first, as the table cannot be read while its days are replaced.
    new = stored(dealt.select(*TABLE.fieldNames()), "daily-messages")
    sinks.write_partition(new.hint("rebalance", DAY), path, DAY)


def current_messages(spark: SparkSession, path: str, as_of: dt.datetime | str | None = None,
                     lookback: dt.timedelta = feed.DEFAULT_LOOKBACK) -> DataFrame:
    """The current row of each message, as :func:`postsift.operators.feed.current_messages` gives it.

    With ``as_of``, only messages posted within ``lookback`` before it; other days are not read.
    """
    rows = read_days(spark, path).filter("here")
    if as_of is not None:
        end = feed.as_utc(as_of)
        days = [F.lit(t.astimezone(dt.timezone.utc).date()) for t in (end - lookback, end)]
        rows = rows.filter(F.col(DAY).between(*days) & feed.in_lookback(F.col("cur.ts"), as_of, lookback))
    return rows.select(
        "channel", "cur.channel_id", "message_id", "cur.ts", "cur.edited_at", "cur.text", "cur.media", "cur.landed_at",
        (F.size("edits") + F.col("has_original").cast("int")).alias("versions"), "first_landed_at")


__all__ = ["read_days", "add_messages", "current_messages"]
