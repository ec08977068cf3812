"""Model spend and call health from the call log.

Every call is priced from the per-token price table in exact decimal
arithmetic.  The price table is a handful of rows; the join leaves the
broadcast decision to the planner's size check
(``spark.sql.autoBroadcastJoinThreshold``), so a larger table falls back to a
shuffle join instead of overflowing executor memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.functions.text import key_post_url, url_channel

# Local currency units per US dollar.
LOCAL_PER_USD = 85


def cost_per_call(calls: DataFrame, prices: DataFrame, rate: int = LOCAL_PER_USD) -> DataFrame:
    """Price of each call in US dollars (5 places) and local currency (3 places), half-up.

    An unpriced model or a missing token count gives NULL.  Besides the public
    columns, ``row_key`` and ``called_at`` are kept for the attribution jobs.
    """
    p = prices.select("model", "prompt_usd", "output_usd")
    raw = (F.col("completion_tokens").cast("decimal(20,0)") * F.col("output_usd")
           + F.col("prompt_tokens").cast("decimal(20,0)") * F.col("prompt_usd"))
    usd = F.round(raw, 5).cast("decimal(12,5)")
    return (
        calls.select("call_id", "row_key", "stage", "model", "prompt_tokens", "completion_tokens", "called_at")
        .join(p, "model", "left")
        .withColumn("usd", usd)
        .withColumn("local", F.round(F.col("usd") * F.lit(rate), 3).cast("decimal(14,3)"))
        .select("call_id", "stage", "model", "usd", "local", "row_key", "called_at",
                "prompt_tokens", "completion_tokens")
    )


def cost_report(priced: DataFrame) -> DataFrame:
    """Spend per stage and model; unpriced calls are counted but not summed."""
    return priced.groupBy("stage", "model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("usd").alias("priced"),
        F.sum("usd").alias("usd"),
        F.sum("local").alias("local"),
        F.coalesce(F.sum("prompt_tokens"), F.lit(0)).cast("bigint").alias("prompt_tokens"),
        F.coalesce(F.sum("completion_tokens"), F.lit(0)).cast("bigint").alias("completion_tokens"),
    )


def _usd_or_zero() -> Column:
    return F.coalesce(F.sum("usd"), F.lit(0).cast("decimal(22,5)")).cast("decimal(22,5)")


def cost_by_channel(priced: DataFrame) -> DataFrame:
    """Spend per source channel and call day; calls without a post (dedup blocks) under NULL."""
    return (
        priced.withColumn("channel", url_channel(key_post_url(F.col("row_key"))))
        .groupBy("channel", F.to_date("called_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("calls"), _usd_or_zero().alias("usd"),
             F.count_if(F.col("usd").isNull()).alias("unpriced"))
    )


def post_cost(priced: DataFrame) -> DataFrame:
    """Total spend per post over all its stages, mentions included."""
    url = key_post_url(F.col("row_key"))
    return (
        priced.withColumn("post_url", url)
        .filter(url_channel(F.col("post_url")).isNotNull())
        .groupBy("post_url")
        .agg(F.count(F.lit(1)).alias("calls"), F.count_distinct("stage").alias("stages"),
             _usd_or_zero().alias("usd"), (F.count_if(F.col("usd").isNull()) == 0).alias("complete"))
    )


def daily_cost_running_total(priced: DataFrame) -> DataFrame:
    """Spend per call day with a running total.

    The window runs over one row per day after aggregation, so its single
    partition holds only as many rows as there are days.
    """
    daily = priced.groupBy(F.to_date("called_at").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"), _usd_or_zero().alias("usd"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_usd", F.sum("usd").over(w).cast("decimal(22,5)"))


def run_report(run_calls: DataFrame, priced: DataFrame, relevant: DataFrame, receipts: DataFrame) -> DataFrame:
    """What each news run cost, how many posts it checked and found relevant, and how many stories arrived.

    ``relevant`` holds the row keys that pass both checks.  Posts are first made
    distinct per run, so a run with many retries costs one aggregation more but no large state.
    """
    calls = run_calls.join(priced.select("call_id", "row_key", "stage", "usd", "local"), "call_id")
    spend = calls.groupBy("run_id").agg(
        F.count("*").alias("calls"), F.count_if(F.col("usd").isNull()).alias("unpriced"),
        F.sum("usd").alias("usd"), F.sum("local").alias("local"))
    posts = calls.filter(F.col("stage").isin("first_check", "summary")).select("run_id", "stage", "row_key").distinct()
    posts = posts.join(relevant.select("row_key", F.lit(True).alias("passed")), "row_key", "left").groupBy("run_id").agg(
        F.count_if(F.col("stage") == "first_check").alias("checked"),
        F.count_if((F.col("stage") == "first_check") & F.col("passed")).alias("relevant"),
        F.count_if(F.col("stage") == "summary").alias("stories"))
    messages = receipts.groupBy("run_id", "recipient", "seq").agg(F.max((F.col("status_code") == 200).cast("int")).alias("ok"))
    sent = messages.groupBy("run_id").agg(F.count_if(F.col("seq") > 0).alias("sent"),
                                          F.count_if((F.col("seq") > 0) & (F.col("ok") == 1)).alias("delivered"))
    runs = run_calls.select("run_id").union(receipts.select("run_id")).distinct()
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return (runs.join(spend, "run_id", "left").join(posts, "run_id", "left").join(sent, "run_id", "left")
            .select("run_id", count("calls"), count("unpriced"), F.col("usd").cast("decimal(22,5)").alias("usd"),
                    F.col("local").cast("decimal(24,3)").alias("local"),
                    *[count(c) for c in ("checked", "relevant", "stories", "sent", "delivered")]))


def call_health(calls: DataFrame) -> DataFrame:
    """Outcomes, retries and unresolved keys per stage and model.

    Calls are first folded per ``(stage, model, row_key)`` so that the key
    counts need no distinct aggregation over the raw log.
    """
    per_key = calls.groupBy("stage", "model", "row_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "error").alias("error"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
    )
    return per_key.groupBy("stage", "model").agg(
        F.sum("ok").cast("bigint").alias("ok"),
        F.sum("error").cast("bigint").alias("error"),
        F.sum("skipped").cast("bigint").alias("skipped"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("n") > 1).alias("retried"),
        F.count_if(F.col("error") == F.col("n")).alias("unresolved"),
        (F.sum("error") / F.sum("n")).cast("double").alias("error_rate"),
    )


__all__ = ["cost_per_call", "cost_report", "cost_by_channel", "post_cost", "daily_cost_running_total",
           "call_health"]


# ---------------------------------------------- equivalent SQL (DuckDB)

COST_PER_CALL_SQL = """
WITH j AS (
  SELECT c.call_id, c.stage, c.model, c.row_key, c.called_at,
         round(CAST(c.completion_tokens AS DECIMAL(38,8)) * p.output_usd
               + CAST(c.prompt_tokens AS DECIMAL(38,8)) * p.prompt_usd, 5) AS usd
  FROM calls c LEFT JOIN model_prices p USING (model)
)
SELECT call_id, stage, model, CAST(usd AS DECIMAL(12,5)) AS usd,
       CAST(round(usd * 85, 3) AS DECIMAL(14,3)) AS local
FROM j
"""

_PRICED = COST_PER_CALL_SQL.replace(
    "SELECT call_id, stage, model, CAST(usd", "SELECT call_id, stage, model, row_key, called_at, CAST(usd")

COST_REPORT_SQL = f"""
SELECT p.stage, p.model, count(*) AS calls, count(p.usd) AS priced, sum(p.usd) AS usd, sum(p.local) AS local,
       CAST(coalesce(sum(c.prompt_tokens), 0) AS BIGINT) AS prompt_tokens,
       CAST(coalesce(sum(c.completion_tokens), 0) AS BIGINT) AS completion_tokens
FROM ({_PRICED}) p JOIN calls c USING (call_id)
GROUP BY p.stage, p.model
"""

_POST = "split_part(row_key, '#', 1)"
_CHANNEL = f"CASE WHEN regexp_full_match({_POST}, 'https://t\\.me/[^/]+/[0-9]+') THEN regexp_extract({_POST}, '^https://t\\.me/([^/]+)/', 1) END"

COST_BY_CHANNEL_SQL = f"""
SELECT {_CHANNEL} AS channel, CAST(called_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS calls,
       coalesce(sum(usd), 0) AS usd, count(*) FILTER (WHERE usd IS NULL) AS unpriced
FROM ({_PRICED}) GROUP BY 1, 2
"""

POST_COST_SQL = f"""
SELECT {_POST} AS post_url, count(*) AS calls, count(DISTINCT stage) AS stages, coalesce(sum(usd), 0) AS usd,
       count(*) FILTER (WHERE usd IS NULL) = 0 AS complete
FROM ({_PRICED}) WHERE regexp_full_match({_POST}, 'https://t\\.me/[^/]+/[0-9]+') GROUP BY 1
"""

DAILY_COST_RUNNING_TOTAL_SQL = f"""
SELECT day, calls, usd, sum(usd) OVER (ORDER BY day) AS running_usd FROM (
  SELECT CAST(called_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS calls, coalesce(sum(usd), 0) AS usd
  FROM ({_PRICED}) GROUP BY 1)
"""

CALL_HEALTH_SQL = """
WITH k AS (
  SELECT stage, model, row_key, count(*) AS n, count(*) FILTER (WHERE status = 'error') AS e
  FROM calls GROUP BY ALL
)
SELECT c.stage, c.model, c.ok, c.error, c.skipped, k2.keys, k2.retried, k2.unresolved,
       c.error / c.n AS error_rate
FROM (SELECT stage, model, count(*) AS n, count(*) FILTER (WHERE status = 'ok') AS ok,
             count(*) FILTER (WHERE status = 'error') AS error, count(*) FILTER (WHERE status = 'skipped') AS skipped
      FROM calls GROUP BY ALL) c
JOIN (SELECT stage, model, count(*) AS keys, count(*) FILTER (WHERE n > 1) AS retried,
             count(*) FILTER (WHERE e = n) AS unresolved FROM k GROUP BY ALL) k2 USING (stage, model)
"""

RUN_REPORT_CALLS_SQL = f"""
WITH c AS (SELECT r.run_id, p.usd, p.local, c.stage, c.row_key FROM run_calls r JOIN calls c USING (call_id)
           JOIN ({COST_PER_CALL_SQL}) p USING (call_id)),
k AS (SELECT DISTINCT run_id FROM run_calls UNION SELECT DISTINCT run_id FROM receipts)
SELECT k.run_id, (SELECT count(*) FROM c WHERE c.run_id = k.run_id) AS calls,
       (SELECT count(*) FROM c WHERE c.run_id = k.run_id AND usd IS NULL) AS unpriced,
       (SELECT sum(usd) FROM c WHERE c.run_id = k.run_id) AS usd, (SELECT sum(local) FROM c WHERE c.run_id = k.run_id) AS local,
       (SELECT count(DISTINCT row_key) FROM c WHERE c.run_id = k.run_id AND stage = 'first_check') AS checked,
       (SELECT count(DISTINCT row_key) FROM c WHERE c.run_id = k.run_id AND stage = 'first_check'
          AND row_key IN (SELECT row_key FROM relevant_keys)) AS relevant,
       (SELECT count(DISTINCT row_key) FROM c WHERE c.run_id = k.run_id AND stage = 'summary') AS stories,
       (SELECT count(DISTINCT (recipient, seq)) FROM receipts x WHERE x.run_id = k.run_id AND seq > 0) AS sent,
       (SELECT count(DISTINCT (recipient, seq)) FROM receipts x WHERE x.run_id = k.run_id AND seq > 0 AND status_code = 200) AS delivered
FROM k
"""


def run_report_sql(cascade_filter: str) -> str:
    """``run_report`` over the tables; ``cascade_filter`` is the statement of the keys that pass both checks."""
    return f"WITH relevant_keys AS ({cascade_filter}) SELECT * FROM ({RUN_REPORT_CALLS_SQL})"
