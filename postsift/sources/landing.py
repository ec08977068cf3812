"""Landed message files in JSON Lines, read with the declared schema.

Feeds often land JSON.  Reading keeps going past bad records: a line that
does not parse, or parses to an invalid message, is set aside with a reason
instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.operators.feed import MESSAGE_COLUMNS, invalid_reason
from postsift.sources.tables import MESSAGES

CORRUPT = "_corrupt_record"


def read_landed_json(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejects)``: messages as declared, and rejected lines with ``reason`` and the raw text."""
    schema = T.StructType(MESSAGES.fields + [T.StructField(CORRUPT, T.StringType())])
    raw = (spark.read.schema(schema).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
           .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX").json(path))
    reason = F.when(F.col(CORRUPT).isNotNull(), F.lit("unparsable")).otherwise(invalid_reason(raw))
    tagged = raw.withColumn("reason", reason)
    valid = tagged.filter(F.col("reason").isNull()).select(*MESSAGE_COLUMNS)
    rejects = tagged.filter(F.col("reason").isNotNull()).select(*MESSAGE_COLUMNS, "reason", CORRUPT)
    return valid, rejects


__all__ = ["read_landed_json"]
