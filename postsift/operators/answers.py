"""Recorded model answers and the stage parsers that turn them into decisions.

The ``calls`` log holds every model call, retries included.  Each stage reads
the latest successful answer per ``(row_key, stage)`` and validates it against
the values it allows; raw model text is never trusted or pasted into code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.text import answer_int, strip_answer, strip_ws

INT_ANSWER_STAGES = ["first_check", "second_check", "novelty"]


def recorded_calls(calls: DataFrame) -> DataFrame:
    """Per ``(row_key, stage)``: the latest ok call and counts of all calls.

    Besides the public columns this keeps ``called_at`` of the recorded call
    and ``last_input_keys`` of the latest call of any status.  One aggregation
    with struct ``max`` picks both calls, so retries need no self-join.
    """
    ok = F.col("status") == "ok"
    order = [F.col("called_at"), F.col("call_id")]
    best_ok = F.max(F.when(ok, F.struct(*order, "answer", "model", "input_keys")))
    last_any = F.max(F.struct(*order, "input_keys"))
    agg = calls.groupBy("row_key", "stage").agg(
        best_ok.alias("r"),
        last_any.alias("l"),
        F.count(F.lit(1)).alias("calls"),
        F.sum((F.col("status") == "error").cast("long")).alias("failed"),
    )
    return agg.select(
        "row_key", "stage",
        F.col("r.model").alias("model"),
        F.col("r.input_keys").alias("input_keys"),
        F.col("r.answer").alias("answer"),
        F.when(F.col("r").isNotNull(), "ok").when(F.col("failed") > 0, "error").otherwise("skipped").alias("status"),
        "calls",
        F.coalesce("failed", F.lit(0)).alias("failed"),
        F.col("r.called_at").alias("called_at"),
        F.col("l.input_keys").alias("last_input_keys"),
    )


def recorded_answers(calls: DataFrame) -> DataFrame:
    """The answer of the latest successful call per key and stage, with call counts."""
    return recorded_calls(calls).select(
        "row_key", "stage", "model", "input_keys", "answer", "status", "calls", "failed"
    )


def _stage(recorded: DataFrame, stage: str) -> DataFrame:
    return recorded.filter(F.col("stage") == stage)


def _has_answer() -> Column:
    return F.col("status") == "ok"


def semantic_filter(recorded: DataFrame, stage: str = "first_check") -> DataFrame:
    """Integer verdicts of one filter stage; non-zero passes."""
    return verdicts(_stage(recorded, stage)).drop("stage")


def verdicts(recorded: DataFrame) -> DataFrame:
    """Integer verdicts of recorded filter stages; non-zero passes."""
    verdict = answer_int(F.col("answer"))
    return recorded.select(
        "row_key", "stage",
        F.when(_has_answer(), verdict).alias("verdict"),
        F.when(~_has_answer(), "error").when(verdict.isNotNull(), "ok").otherwise("invalid").alias("status"),
        (_has_answer() & verdict.isNotNull() & (verdict != 0)).alias("passed"),
    )


def cascade_filter(first: DataFrame, second: DataFrame) -> DataFrame:
    """Keys that pass every stage in order; the last verdict is kept."""
    a = first.filter("passed").select("row_key")
    b = second.filter("passed").select("row_key", "verdict")
    return a.join(b, "row_key", "inner")


def cascade(recorded: DataFrame, stages: list[str]) -> DataFrame:
    """Any number of filter stages chained: a key must pass all of them."""
    out = semantic_filter(recorded, stages[0]).filter("passed").select("row_key", "verdict")
    for s in stages[1:]:
        nxt = semantic_filter(recorded, s).filter("passed").select("row_key", "verdict")
        out = out.select("row_key").join(nxt, "row_key", "inner")
    return out


def dedup_listing(recorded: DataFrame, stage: str = "dedup") -> DataFrame:
    """Every ``(block, post)`` a duplicate-removal block lists, with whether it survives.

    A block lists its posts in ``input_keys``; the answer lists the indices to
    keep.  Indices outside the block are ignored and repeats count once; an
    invalid or empty answer, or a block without an answer, keeps every post.
    """
    rec = _stage(recorded, stage)
    posts = F.coalesce(F.col("input_keys"), F.col("last_input_keys"))
    cleaned = F.regexp_replace(F.col("answer"), r'^[\s"]+|[\s"]+$', "")
    items = F.transform(F.split(cleaned, ","), strip_ws)
    valid = F.forall(items, lambda x: x.rlike(r"^-?[0-9]+\z"))
    idx = F.array_distinct(F.filter(
        F.transform(items, lambda x: x.try_cast("int")),
        lambda i: i.isNotNull() & (i >= 0) & (i < F.size(posts)),
    ))
    use_answer = _has_answer() & F.col("answer").isNotNull() & valid & (F.size(idx) > 0)
    blocks = rec.select(
        F.col("row_key").alias("block_key"),
        posts.alias("posts"),
        F.when(use_answer, idx).alias("keep"),
    )
    exploded = blocks.select("block_key", "keep", F.posexplode("posts").alias("pos", "post_url"))
    kept = F.when(F.col("keep").isNull(), F.lit(True)).otherwise(F.array_contains("keep", F.col("pos")))
    return (
        exploded.groupBy("block_key", "post_url")
        .agg(
            F.min("pos").alias("idx"),
            F.max(kept.cast("int")).alias("kept"),
            F.max(F.col("keep").isNotNull().cast("int")).alias("answered"),
        )
        .select("block_key", "post_url", F.col("idx").cast("int").alias("idx"),
                F.when(F.col("answered") == 1, "answer").otherwise("fallback").alias("kept_by"),
                (F.col("kept") == 1).alias("kept"))
    )


def dedup_survivors(recorded: DataFrame, stage: str = "dedup") -> DataFrame:
    """Survivors of each judged duplicate block."""
    return dedup_listing(recorded, stage).filter("kept").drop("kept")


def dedup_dropped(recorded: DataFrame, stage: str = "dedup") -> DataFrame:
    """Posts that some block listing them does not keep: a post must survive every block."""
    return (
        dedup_listing(recorded, stage).groupBy("post_url")
        .agg(F.min(F.col("kept").cast("int")).alias("k"))
        .filter(F.col("k") == 0).select("post_url")
    )


# ------------------------------------------------------------ extraction

FIELDS = ["brand", "flavor", "info"]


def strip_fence(c: Column) -> Column:
    """Drop a leading code fence (with an optional language word) and a trailing one."""
    return F.regexp_replace(F.regexp_replace(c, r"^\s*```[A-Za-z0-9_+-]*", ""), r"\s*```\s*$", "")


def _fields(element: Column) -> list[Column]:
    """The fields of a JSON object as text: NULL when missing, null, 0 or false; strings verbatim, others as JSON."""
    texts = F.from_json(element, ", ".join(f"{f} string" for f in FIELDS))
    typed = F.from_json(element, ", ".join(f"{f} variant" for f in FIELDS))
    out = []
    for name in FIELDS:
        text, kind = texts[name], F.coalesce(F.schema_of_variant(typed[name]), F.lit(""))
        number = kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)")
        empty = (number & (text.try_cast("double") == 0)) | ((kind == "BOOLEAN") & (text == "false"))
        out.append(F.when(~empty, text).alias(name))
    return out


def mention_elements(answer: Column) -> Column:
    """The objects of an extraction answer as JSON texts, other elements as NULL; NULL if there is no list or object.

    The answer is read as the only element of an array, which refuses text after the JSON.  Parsing
    into strings keeps numbers and the order of keys as they were written.
    """
    body = strip_fence(answer)
    whole = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>")
    one = F.when(F.size(whole) == 1, whole[0])
    elements = F.when(body.rlike(r"^\s*\["), F.from_json(one, "array<string>")).when(body.rlike(r"^\s*\{"), F.array(one))
    return F.transform(elements, lambda e: F.when(e.startswith("{"), e))


def mention_count(answer: Column) -> Column:
    """How many mention rows an extraction answer yields (object elements only)."""
    return F.coalesce(F.size(F.array_compact(mention_elements(answer))), F.lit(0))


def extract_mentions(recorded: DataFrame, stage: str = "extract") -> DataFrame:
    """One row per product mentioned in a recorded extraction answer.

    An object counts as a one-element array; elements that are not objects are
    skipped and keep their position.
    """
    rec = _stage(recorded, stage).filter(_has_answer() & F.col("answer").isNotNull())
    exploded = rec.select(F.col("row_key").alias("post_url"),
                          F.posexplode(mention_elements(F.col("answer"))).alias("pos", "e"))
    return exploded.filter(F.col("e").isNotNull()).select(
        "post_url", F.col("pos").cast("int").alias("pos"), *_fields(F.col("e")))


def summaries(recorded: DataFrame, stage: str = "summary") -> DataFrame:
    """Each post's recorded one-phrase summary, trimmed; NULL when every call failed."""
    return _stage(recorded, stage).select(
        F.col("row_key").alias("post_url"),
        F.when(_has_answer(), strip_ws(F.col("answer"))).alias("summary"),
    )


def novelty_decisions(recorded: DataFrame, stage: str = "novelty") -> DataFrame:
    """'new', 'known' or 'undecided' per mention from recorded novelty answers."""
    a = strip_answer(F.col("answer"))
    keys = F.col("input_keys")
    no_neighbours = keys.isNull() | (F.size(keys) == 0)
    return _stage(recorded, stage).select(
        F.col("row_key").alias("mention_key"),
        F.when(~_has_answer(), "undecided")
        .when(no_neighbours, "new")
        .when(a == "0", "known")
        .when(a == "1", "new")
        .otherwise("undecided").alias("decision"),
        F.coalesce(F.size(F.array_distinct(keys)), F.lit(0)).cast("int").alias("candidates"),
    )


def brand_match_resolution(recorded: DataFrame, brands: DataFrame, stage: str = "brand_match") -> DataFrame:
    """Validate brand answers against the catalog's exact brand list."""
    a = F.regexp_replace(strip_ws(F.col("answer")), r'^"|"$', "")
    rec = _stage(recorded, stage).select(
        F.col("row_key").alias("mention_key"), F.when(_has_answer(), a).alias("a"), _has_answer().alias("has")
    )
    known = brands.select(F.col("brand").alias("a"), F.lit(True).alias("listed"))
    j = rec.join(known, "a", "left")
    return j.select(
        "mention_key",
        F.when(F.col("listed"), F.col("a")).alias("brand"),
        F.when(~F.col("has"), "error")
        .when(F.col("listed"), "matched")
        .when(F.col("a") == "0", "new_brand")
        .otherwise("invalid").alias("status"),
    )


def answer_format_audit(recorded: DataFrame, stages: list[str] = INT_ANSWER_STAGES) -> DataFrame:
    """How often integer-answer stages reply clean, padded or invalid."""
    a = F.col("answer")
    fmt = (
        F.when(a.rlike(r"^-?[0-9]+\z"), "clean")
        .when(answer_int(a).isNotNull(), "padded")
        .otherwise("invalid")
    )
    return (
        recorded.filter(F.col("stage").isin(stages) & _has_answer() & a.isNotNull())
        .groupBy("stage", "model", fmt.alias("format"))
        .agg(F.count(F.lit(1)).alias("answers"))
    )


def extraction_quality(recorded: DataFrame, mentions: DataFrame, stage: str = "extract") -> DataFrame:
    """Per day of the recorded extraction call: answers, mentions and missing fields."""
    per_post = mentions.groupBy("post_url").agg(
        F.count(F.lit(1)).alias("m"),
        *[F.sum(F.col(f).isNull().cast("long")).alias(f"n_{f}") for f in FIELDS],
    )
    rec = _stage(recorded, stage).filter(_has_answer()).select(
        F.col("row_key").alias("post_url"), F.to_date("called_at").alias("day")
    )
    j = rec.join(per_post, "post_url", "left")
    return j.groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("m").alias("with_mentions"),
        F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("mentions"),
        *[F.coalesce(F.sum(f"n_{f}"), F.lit(0)).cast("bigint").alias(f"null_{f}") for f in FIELDS],
    )


# ---------------------------------------------- equivalent SQL (DuckDB)

RECORDED_CALLS_SQL = """
WITH ok AS (
  SELECT *, row_number() OVER (PARTITION BY row_key, stage ORDER BY called_at DESC, call_id DESC) AS rn
  FROM calls WHERE status = 'ok'
), anyc AS (
  SELECT row_key, stage, input_keys AS last_input_keys,
         row_number() OVER (PARTITION BY row_key, stage ORDER BY called_at DESC, call_id DESC) AS rn
  FROM calls
), cnt AS (
  SELECT row_key, stage, count(*) AS calls, count(*) FILTER (WHERE status = 'error') AS failed
  FROM calls GROUP BY row_key, stage
)
SELECT c.row_key, c.stage, o.model, o.input_keys, o.answer,
       CASE WHEN o.row_key IS NOT NULL THEN 'ok' WHEN c.failed > 0 THEN 'error' ELSE 'skipped' END AS status,
       c.calls, c.failed, o.called_at, a.last_input_keys
FROM cnt c
LEFT JOIN (SELECT * FROM ok WHERE rn = 1) o ON o.row_key = c.row_key AND o.stage = c.stage
LEFT JOIN (SELECT * FROM anyc WHERE rn = 1) a ON a.row_key = c.row_key AND a.stage = c.stage
"""

RECORDED_ANSWERS_SQL = f"""
SELECT row_key, stage, model, input_keys, answer, status, calls, failed FROM ({RECORDED_CALLS_SQL})
"""

# An answer with white space, then one double quote at each end, then white space removed.
_STRIPPED = (
    "regexp_replace(regexp_replace(regexp_replace(answer, '^\\s+|\\s+$', '', 'g'), '^\"|\"$', '', 'g'),"
    " '^\\s+|\\s+$', '', 'g')"
)


def semantic_filter_sql(stage: str) -> str:
    return f"""
WITH r AS (SELECT row_key, status, {_STRIPPED} AS s FROM ({RECORDED_CALLS_SQL}) WHERE stage = '{stage}'),
v AS (SELECT row_key, status,
             CASE WHEN status = 'ok' AND regexp_full_match(s, '-?[0-9]+') THEN TRY_CAST(s AS INTEGER) END AS verdict
      FROM r)
SELECT row_key, verdict,
       CASE WHEN status <> 'ok' THEN 'error' WHEN verdict IS NOT NULL THEN 'ok' ELSE 'invalid' END AS status,
       coalesce(verdict IS NOT NULL AND verdict <> 0, false) AS passed
FROM v
"""


SEMANTIC_FILTER_SQL = semantic_filter_sql("first_check")

CASCADE_FILTER_SQL = f"""
SELECT b.row_key, b.verdict
FROM ({semantic_filter_sql('first_check')}) a JOIN ({semantic_filter_sql('second_check')}) b USING (row_key)
WHERE a.passed AND b.passed
"""

SEMANTIC_DEDUP_SQL = f"""
WITH b AS (
  SELECT row_key AS block_key, coalesce(input_keys, last_input_keys) AS posts, status, answer,
         list_transform(string_split(regexp_replace(answer, '^[\\s"]+|[\\s"]+$', '', 'g'), ','),
                        lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS items
  FROM ({RECORDED_CALLS_SQL}) WHERE stage = 'dedup'
), b2 AS (
  SELECT block_key, posts,
         status = 'ok' AND answer IS NOT NULL
           AND list_bool_and(list_transform(items, lambda x: regexp_full_match(x, '-?[0-9]+'))) AS valid,
         list_distinct(list_filter(list_transform(items, lambda x: TRY_CAST(x AS INTEGER)),
                                   lambda i: i IS NOT NULL AND i >= 0 AND i < len(posts))) AS idx
  FROM b
), b3 AS (
  SELECT block_key, posts, CASE WHEN valid AND len(idx) > 0 THEN idx END AS keep FROM b2
), e AS (
  SELECT block_key, keep, unnest(posts) AS post_url, unnest(range(len(posts))) AS pos FROM b3
)
SELECT block_key, post_url, min(pos)::INTEGER AS idx,
       CASE WHEN bool_or(keep IS NOT NULL) THEN 'answer' ELSE 'fallback' END AS kept_by
FROM e GROUP BY block_key, post_url
HAVING bool_or(keep IS NULL OR list_contains(keep, pos))
"""


SEMANTIC_DEDUP_LISTING_SQL = SEMANTIC_DEDUP_SQL.replace(
    "HAVING bool_or(keep IS NULL OR list_contains(keep, pos))", "").replace(
    "END AS kept_by\n", "END AS kept_by,\n       bool_or(keep IS NULL OR list_contains(keep, pos)) AS kept\n")


def _json_field(name: str) -> str:
    x = f"json_extract(e, '$.{name}')"
    return f"""CASE WHEN {x} IS NULL THEN NULL
     WHEN json_type({x}) = 'VARCHAR' THEN json_extract_string(e, '$.{name}')
     WHEN json_type({x}) = 'NULL' THEN NULL
     WHEN json_type({x}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND CAST({x} AS DOUBLE) = 0 THEN NULL
     WHEN json_type({x}) = 'BOOLEAN' AND CAST({x} AS VARCHAR) = 'false' THEN NULL
     ELSE CAST({x} AS VARCHAR) END AS {name}"""


EXTRACT_MENTIONS_SQL = f"""
WITH s AS (
  SELECT row_key AS post_url,
         regexp_replace(regexp_replace(answer, '^\\s*```[A-Za-z0-9_+-]*', ''), '\\s*```\\s*$', '') AS j
  FROM ({RECORDED_CALLS_SQL}) WHERE stage = 'extract' AND status = 'ok' AND answer IS NOT NULL
), v AS (SELECT post_url, CAST(j AS JSON) AS js FROM s WHERE json_valid(j)),
a AS (SELECT post_url, CASE json_type(js) WHEN 'ARRAY' THEN js
                                          WHEN 'OBJECT' THEN CAST('[' || CAST(js AS VARCHAR) || ']' AS JSON) END AS arr
      FROM v),
p AS (SELECT post_url, arr, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS pos FROM a WHERE arr IS NOT NULL),
el AS (SELECT post_url, pos, json_extract(arr, '$[' || pos || ']') AS e FROM p)
SELECT post_url, CAST(pos AS INTEGER) AS pos, {_json_field('brand')}, {_json_field('flavor')}, {_json_field('info')}
FROM el WHERE json_type(e) = 'OBJECT'
"""

SUMMARIES_SQL = f"""
SELECT row_key AS post_url,
       CASE WHEN status = 'ok' THEN regexp_replace(answer, '^\\s+|\\s+$', '', 'g') END AS summary
FROM ({RECORDED_CALLS_SQL}) WHERE stage = 'summary'
"""

NOVELTY_DECISIONS_SQL = f"""
SELECT row_key AS mention_key,
       CASE WHEN status <> 'ok' THEN 'undecided'
            WHEN input_keys IS NULL OR len(input_keys) = 0 THEN 'new'
            WHEN s = '0' THEN 'known' WHEN s = '1' THEN 'new' ELSE 'undecided' END AS decision,
       CAST(coalesce(len(list_distinct(input_keys)), 0) AS INTEGER) AS candidates
FROM (SELECT *, {_STRIPPED} AS s FROM ({RECORDED_CALLS_SQL}) WHERE stage = 'novelty')
"""

BRAND_MATCH_RESOLUTION_SQL = f"""
WITH r AS (
  SELECT row_key AS mention_key, status = 'ok' AS has,
         regexp_replace(regexp_replace(answer, '^\\s+|\\s+$', '', 'g'), '^"|"$', '', 'g') AS a
  FROM ({RECORDED_CALLS_SQL}) WHERE stage = 'brand_match'
), b AS (SELECT DISTINCT brand FROM products)
SELECT mention_key, CASE WHEN has AND b.brand IS NOT NULL THEN a END AS brand,
       CASE WHEN NOT has THEN 'error' WHEN b.brand IS NOT NULL THEN 'matched'
            WHEN a = '0' THEN 'new_brand' ELSE 'invalid' END AS status
FROM r LEFT JOIN b ON r.a = b.brand
"""

ANSWER_FORMAT_AUDIT_SQL = f"""
SELECT stage, model,
       CASE WHEN regexp_full_match(answer, '-?[0-9]+') THEN 'clean'
            WHEN regexp_full_match(s, '-?[0-9]+') AND TRY_CAST(s AS INTEGER) IS NOT NULL THEN 'padded'
            ELSE 'invalid' END AS format,
       count(*) AS answers
FROM (SELECT *, {_STRIPPED} AS s FROM ({RECORDED_CALLS_SQL}))
WHERE stage IN ('first_check', 'second_check', 'novelty') AND status = 'ok' AND answer IS NOT NULL
GROUP BY ALL
"""

EXTRACTION_QUALITY_SQL = f"""
WITH rec AS (SELECT row_key AS post_url, CAST(called_at AT TIME ZONE 'UTC' AS DATE) AS day
             FROM ({RECORDED_CALLS_SQL}) WHERE stage = 'extract' AND status = 'ok'),
m AS (SELECT post_url, count(*) AS m, count(*) FILTER (WHERE brand IS NULL) AS nb,
             count(*) FILTER (WHERE flavor IS NULL) AS nf, count(*) FILTER (WHERE info IS NULL) AS ni
      FROM ({EXTRACT_MENTIONS_SQL}) GROUP BY post_url)
SELECT day, count(*) AS posts, count(m.m) AS with_mentions, CAST(coalesce(sum(m.m), 0) AS BIGINT) AS mentions,
       CAST(coalesce(sum(nb), 0) AS BIGINT) AS null_brand, CAST(coalesce(sum(nf), 0) AS BIGINT) AS null_flavor,
       CAST(coalesce(sum(ni), 0) AS BIGINT) AS null_info
FROM rec LEFT JOIN m USING (post_url) GROUP BY day
"""
