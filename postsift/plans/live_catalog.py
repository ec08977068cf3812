"""The catalog update with live model calls: match brands, judge novelty against neighbours, store what is new."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.models import HashingEmbedder, embed, vector_text
from postsift.functions.text import strip_answer
from postsift.functions.vectors import norm
from postsift.operators import answers, catalog, neighbours
from postsift.operators.brand_search import closest_brands
from postsift.plans.catalog_update import DEFAULT_AS_OF, PRODUCT_KEY
from postsift.plans.live_calls import Ask
from postsift.session import exists, stored
from postsift.sources.tables import DISCOVERED


def _matched_brands(mentions: DataFrame, brands: DataFrame, ask: Ask) -> DataFrame:
    """Mentions with the brand that the model names, if it is known, or their own spelling if it says '0'.

    A request holds the spelling and, on numbered lines, the known brands closest to it.
    """
    near = closest_brands(mentions.select(F.col("spelling").alias("brand")), brands).groupBy("spelling").agg(
        F.sort_array(F.collect_list(F.struct("rank", "candidate"))).alias("near"))
    lines = F.transform("near", lambda n: F.concat(n["rank"].cast("string"), F.lit(". "), n["candidate"]))
    requests = mentions.join(near, "spelling", "left").select(
        "row_key", F.col("near.candidate").alias("input_keys"), F.concat_ws("\n", "spelling", lines).alias("text"))
    replies = stored(ask(requests, "brand_match"), "brand-replies").withColumn("stage", F.lit("brand_match"))
    found = answers.brand_match_resolution(replies, brands).filter(F.col("status").isin("matched", "new_brand"))
    return mentions.join(found.withColumnRenamed("mention_key", "row_key"), "row_key").withColumn(
        "brand", F.coalesce("brand", "spelling")).select("row_key", *PRODUCT_KEY)


def _candidates(products: DataFrame, discovered: DataFrame) -> DataFrame:
    """Known products with a usable vector; rows of ``discovered`` that repeat count once."""
    known = catalog.known_products(catalog.one_per_product(products), discovered).distinct()
    made_up = F.concat(F.lit("discovered:"), F.sha2(F.to_json(F.struct("brand", "text", "embedding")), 256))
    return catalog.vector_rows(known).filter(F.col("norm") > 0).select(
        "brand", "text", "vec", "norm", F.coalesce("id", made_up).alias("candidate_id"))


def _judged_new(mentions: DataFrame, candidates: DataFrame, ask: Ask, embedder, k: int) -> DataFrame:
    """Mentions whose brand has no known product, or whose neighbours the model finds different."""
    listed = candidates.select("brand").distinct()
    compared = mentions.join(listed, "brand", "left_semi").withColumn("query", catalog.discovered_text())
    queries = stored(embed(compared, "query", embedder, "query", "vec").withColumn("norm", norm(F.col("vec")))
                     .withColumn("qid", F.monotonically_increasing_id()), "mention-vectors")
    near = neighbours.knn_pairs(queries.filter(F.col("norm") > 0), candidates, k).join(
        candidates.select("candidate_id", "text"), "candidate_id")
    shown = near.groupBy("qid").agg(F.sort_array(F.collect_list(F.struct("rank", "candidate_id", "text"))).alias("near"))
    lines = F.transform("near", lambda n: F.concat(n["rank"].cast("string"), F.lit(". "), n["text"]))
    requests = queries.join(shown, "qid", "left").select(
        "row_key", F.col("near.candidate_id").alias("input_keys"),
        F.concat_ws("\n", "query", F.array_join(lines, "\n")).alias("text"))
    replies = stored(ask(requests, "novelty"), "novelty-replies")
    different = replies.filter((F.col("status") == "ok") & (strip_answer(F.col("answer")) == "1"))
    return mentions.join(listed, "brand", "left_anti").unionByName(mentions.join(different, "row_key", "left_semi"))


def live_catalog_update(mentions: DataFrame, products: DataFrame, discovered: DataFrame, ask: Ask, target: str,
                        as_of: dt.date = DEFAULT_AS_OF, embedder=HashingEmbedder(), k: int = 5) -> DataFrame:
    """Append the new products among ``mentions`` to ``target`` and return them.

    The model (see :mod:`postsift.plans.live_calls`) matches each brand; an answer that is no known
    brand rejects the mention.  It then compares the product with its ``k`` nearest known ones of that
    brand.  What an earlier run has added to ``target`` is known, so a rerun adds nothing twice.
    Each row counts the accepted ``mentions`` that gave the product.
    """
    spark = mentions.sparkSession
    before = discovered.select(*DISCOVERED.fieldNames())
    if exists(spark, target):
        before = before.unionByName(spark.read.schema(DISCOVERED).parquet(target))
    before = stored(before, "known-discoveries")
    usable = mentions.filter(F.col("flavor").isNotNull() & (F.col("brand") != "0")).select(
        F.concat("post_url", F.lit("#"), F.col("pos").cast("string")).alias("row_key"),
        F.col("brand").alias("spelling"), "flavor", "info")
    brands = products.select("brand").union(before.select("brand")).filter(F.col("brand") != "0").distinct()
    matched = stored(_matched_brands(usable, brands, ask), "matched-mentions")
    accepted = _judged_new(matched, stored(_candidates(products, before), "known-vectors"), ask, embedder, k)
    found = accepted.groupBy(*PRODUCT_KEY).agg(F.count("*").alias("mentions"))
    held = before.select(*PRODUCT_KEY).distinct()
    new = found.join(held, [found[c].eqNullSafe(held[c]) for c in PRODUCT_KEY], "left_anti")
    new = embed(new.withColumn("text", catalog.discovered_text()), "text", embedder, "document")
    new = stored(new.select(*PRODUCT_KEY, F.lit(as_of).cast("date").alias("added_on"), "mentions", "embedding"),
                 "new-products")
    new.drop("mentions").withColumn("embedding", vector_text(F.col("embedding"))).write.mode("append").parquet(target)
    return new


__all__ = ["live_catalog_update"]


# ---------------------------------------------- equivalent SQL (DuckDB)

def _live_catalog_update_sql() -> str:
    from postsift.operators.answers import EXTRACT_MENTIONS_SQL
    from postsift.operators.catalog import KNOWN_PRODUCTS_SQL, PARSED_VECTOR, VALID_VECTOR

    return f"""
WITH m AS (SELECT post_url || '#' || pos AS k, brand AS spelling, flavor, info FROM ({EXTRACT_MENTIONS_SQL})
           WHERE flavor IS NOT NULL AND brand <> '0'),
best AS (SELECT row_key, stage, answer FROM calls WHERE status = 'ok'
         QUALIFY row_number() OVER (PARTITION BY row_key, stage ORDER BY called_at DESC, call_id DESC) = 1),
b AS (SELECT row_key, regexp_replace(regexp_replace(regexp_replace(answer, '^\\s+|\\s+$', '', 'g'), '^"', ''), '"$', '')
             AS answer FROM best WHERE stage = 'brand_match'),
brands AS (SELECT brand FROM products WHERE brand <> '0' UNION SELECT brand FROM discovered WHERE brand <> '0'),
taken AS (SELECT k, CASE WHEN b.answer = '0' THEN spelling ELSE b.answer END AS brand, flavor, info
          FROM m JOIN b ON b.row_key = m.k WHERE b.answer = '0' OR b.answer IN (SELECT brand FROM brands)),
near AS (SELECT DISTINCT brand FROM (SELECT brand, {PARSED_VECTOR} AS vec FROM ({KNOWN_PRODUCTS_SQL})
                                     WHERE embedding IS NOT NULL AND {VALID_VECTOR})
         WHERE list_sum(list_transform(vec, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE))) > 0),
accepted AS (
  SELECT * FROM taken WHERE brand NOT IN (SELECT brand FROM near WHERE brand IS NOT NULL)
     OR k IN (SELECT row_key FROM best WHERE stage = 'novelty'
              AND regexp_replace(answer, '^[\\s"]+|[\\s"]+$', '', 'g') = '1'))
SELECT brand, flavor, info, DATE '2026-03-15' AS added_on, count(*) AS mentions FROM accepted a
WHERE NOT EXISTS (SELECT 1 FROM discovered d WHERE d.brand IS NOT DISTINCT FROM a.brand
                  AND d.flavor IS NOT DISTINCT FROM a.flavor AND d.info IS NOT DISTINCT FROM a.info)
GROUP BY ALL
"""


LIVE_CATALOG_UPDATE_SQL = _live_catalog_update_sql()
