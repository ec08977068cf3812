"""Declared schemas of the service's tables and a reader that never infers.

Each table is a Parquet data set ``<base>/<name>.parquet``.  Reading with the
declared schema keeps types stable across files and lets Catalyst prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGES = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("channel_id", T.LongType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("edited_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("media", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

CHANNEL_REGISTRY = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("added_on", T.DateType()),
])

PRODUCTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("flavor", T.StringType()),
    T.StructField("desc_short", T.StringType()),
    T.StructField("desc_long", T.StringType()),
    T.StructField("embedding", T.StringType()),
])

DISCOVERED = T.StructType([
    T.StructField("brand", T.StringType()),
    T.StructField("flavor", T.StringType()),
    T.StructField("info", T.StringType()),
    T.StructField("added_on", T.DateType()),
    T.StructField("embedding", T.StringType()),
])

CALLS = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("input_keys", T.ArrayType(T.StringType())),
    T.StructField("answer", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("prompt_tokens", T.LongType()),
    T.StructField("completion_tokens", T.LongType()),
    T.StructField("called_at", T.TimestampType()),
])

MODEL_PRICES = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("prompt_usd", T.DecimalType(12, 8)),
    T.StructField("output_usd", T.DecimalType(12, 8)),
])

RECEIPTS = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("recipient", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("format", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

RUN_CALLS = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
])

RUNS = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("as_of", T.TimestampType()),
    T.StructField("started_at", T.TimestampType()),
])

LANDINGS = T.StructType([
    T.StructField("landing_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])

PRODUCT_VECTORS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

POST_VECTORS = T.StructType([
    T.StructField("post_url", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

SCHEMAS: dict[str, T.StructType] = {
    "messages": MESSAGES,
    "channel_registry": CHANNEL_REGISTRY,
    "products": PRODUCTS,
    "discovered": DISCOVERED,
    "calls": CALLS,
    "model_prices": MODEL_PRICES,
    "receipts": RECEIPTS,
    "run_calls": RUN_CALLS,
    "runs": RUNS,
    "landings": LANDINGS,
    "product_vectors": PRODUCT_VECTORS,
    "post_vectors": POST_VECTORS,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
