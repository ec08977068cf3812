"""Catalog update: decide for every extracted mention whether it is a new product, and store new ones.

Decisions come from the recorded brand-match and novelty answers.  All
mentions are judged against one snapshot of ``discovered`` taken before the
run, so the order of mentions does not matter.  New products are then
deduplicated within the batch on ``(brand, flavor, info)`` (NULLs equal):
the smallest mention key appends, the others point at it.  Appending first
removes rows the target table already holds, so re-running the same input
appends nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.models import HashingEmbedder, embed, vector_text
from postsift.session import exists, scratch_root

PRODUCT_KEY = ["brand", "flavor", "info"]
DEFAULT_AS_OF = dt.date(2026, 3, 15)


def decide(mentions: DataFrame, resolution: DataFrame, novelty: DataFrame) -> DataFrame:
    """One decision per mention: new, new_brand, known or undecided, with the brand to store."""
    m = mentions.select(
        F.concat(F.col("post_url"), F.lit("#"), F.col("pos").cast("string")).alias("mention_key"),
        F.col("brand").alias("spelling"), "flavor", "info")
    r = resolution.select("mention_key", F.col("brand").alias("resolved"), F.col("status").alias("brand_status"))
    n = novelty.select("mention_key", F.col("decision").alias("novelty"))
    j = m.join(r, "mention_key", "left").join(n, "mention_key", "left")
    decision = (
        F.when(F.col("spelling").isNull() | F.col("flavor").isNull(), "undecided")
        .when(F.col("brand_status") == "new_brand", "new_brand")
        .when(F.coalesce(F.col("brand_status"), F.lit("missing")) != "matched", "undecided")
        .otherwise(F.coalesce(F.col("novelty"), F.lit("undecided")))
    )
    brand = (F.when(F.col("brand_status") == "matched", F.col("resolved"))
             .when(F.col("brand_status") == "new_brand", F.col("spelling")))
    return j.select("mention_key", brand.alias("brand"), "flavor", "info", decision.alias("decision"))


def _null_safe_key(left: DataFrame, right: DataFrame):
    return [left[c].eqNullSafe(right[c]) for c in PRODUCT_KEY]


def update_catalog(mentions: DataFrame, resolution: DataFrame, novelty: DataFrame, discovered: DataFrame,
                   as_of: dt.date = DEFAULT_AS_OF, target: str | None = None,
                   embedder=HashingEmbedder()) -> DataFrame:
    """Decisions per mention with ``appended``; appends new products to ``target`` when given.

    ``discovered`` is the snapshot judged against.  The appended rows carry
    ``added_on = as_of`` and the document embedding of ``flavor + ' ' + info``.
    """
    decided = decide(mentions, resolution, novelty)
    fresh = decided.filter(F.col("decision").isin("new", "new_brand"))
    known = discovered.select(*PRODUCT_KEY)
    spark = mentions.sparkSession
    if target is not None and exists(spark, target):  # an earlier run's additions are not new
        known = known.unionByName(spark.read.parquet(target).select(*PRODUCT_KEY))
    known = known.distinct()
    unseen = fresh.join(known, _null_safe_key(fresh, known), "left_anti")
    first = unseen.groupBy(*PRODUCT_KEY).agg(F.min("mention_key").alias("mention_key")).select(
        "mention_key", F.lit(True).alias("appended"))
    result = decided.join(first, "mention_key", "left").select(
        "mention_key", "brand", "flavor", "info", "decision",
        F.coalesce("appended", F.lit(False)).alias("appended"))
    if target is None:
        return result

    scratch_root(spark)
    # Fix the decisions before appending, so a target that is also the snapshot is not read again.
    result = result.checkpoint()
    new_rows = result.filter("appended").select(
        *PRODUCT_KEY, F.lit(as_of).cast("date").alias("added_on"),
        F.concat(F.coalesce("flavor", F.lit("")), F.lit(" "), F.coalesce("info", F.lit(""))).alias("text"))
    new_rows = embed(new_rows, "text", embedder, "document", "vec").select(
        *PRODUCT_KEY, "added_on", vector_text(F.col("vec")).alias("embedding"))
    new_rows.write.mode("append").parquet(target)
    return result


__all__ = ["decide", "update_catalog"]


# ---------------------------------------------- equivalent SQL (DuckDB)

def _update_catalog_sql() -> str:
    from postsift.operators.answers import BRAND_MATCH_RESOLUTION_SQL, EXTRACT_MENTIONS_SQL, NOVELTY_DECISIONS_SQL

    return f"""
WITH m AS (SELECT post_url || '#' || CAST(pos AS VARCHAR) AS mention_key, brand AS spelling, flavor, info
           FROM ({EXTRACT_MENTIONS_SQL})),
r AS ({BRAND_MATCH_RESOLUTION_SQL}),
n AS ({NOVELTY_DECISIONS_SQL}),
d AS (SELECT m.mention_key, m.flavor, m.info,
             CASE WHEN r.status = 'matched' THEN r.brand WHEN r.status = 'new_brand' THEN m.spelling END AS brand,
             CASE WHEN m.spelling IS NULL OR m.flavor IS NULL THEN 'undecided'
                  WHEN r.status = 'new_brand' THEN 'new_brand'
                  WHEN coalesce(r.status, 'missing') <> 'matched' THEN 'undecided'
                  ELSE coalesce(n.decision, 'undecided') END AS decision
      FROM m LEFT JOIN r USING (mention_key) LEFT JOIN n USING (mention_key)),
u AS (SELECT * FROM d WHERE decision IN ('new', 'new_brand') AND NOT EXISTS (
        SELECT 1 FROM discovered x WHERE x.brand IS NOT DISTINCT FROM d.brand
          AND x.flavor IS NOT DISTINCT FROM d.flavor AND x.info IS NOT DISTINCT FROM d.info)),
f AS (SELECT min(mention_key) AS mention_key FROM u GROUP BY brand, flavor, info)
SELECT d.mention_key, d.brand, d.flavor, d.info, d.decision, f.mention_key IS NOT NULL AS appended
FROM d LEFT JOIN f USING (mention_key)
"""


UPDATE_CATALOG_SQL = _update_catalog_sql()
