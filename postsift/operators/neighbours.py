"""Exact same-brand nearest-neighbour search and the novelty decisions built on it.

Work is the sum over brands of queries x candidates x dimension, and one brand
may hold a third of the catalog.  The search therefore never emits all pairs
of a brand as rows: queries and candidates of a brand are cut into chunks of
bounded size, each (query chunk, candidate chunk) pair is scored as one NumPy
matrix product inside ``cogroup().applyInPandas`` and only its top k per query
leaves the task; the partial top-k lists are then merged per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.operators.catalog import DIM, vector_rows
from postsift.session import ship_package

QUERY_KEY = ["brand", "flavor", "info", "added_on", "query_embedding"]

_PARTIAL = T.StructType([
    T.StructField("qid", T.LongType()),
    T.StructField("candidate_id", T.StringType()),
    T.StructField("similarity", T.DoubleType()),
])


def knn_queries(discovered: DataFrame, dim: int = DIM) -> DataFrame:
    """Distinct discovered products with a valid non-zero vector, numbered by ``qid``."""
    q = vector_rows(discovered.select("brand", "flavor", "info", "added_on", "embedding").distinct(), dim)
    return (
        q.filter(F.col("reason").isNull() & (F.col("norm") > 0))
        .select("brand", "flavor", "info", "added_on", F.col("embedding").alias("query_embedding"), "vec", "norm")
        .withColumn("qid", F.xxhash64(F.to_json(F.struct(*QUERY_KEY))))
    )


def knn_candidates(unique_products: DataFrame, dim: int = DIM) -> DataFrame:
    """Catalog products (one per brand and flavor) with a valid non-zero vector."""
    c = vector_rows(unique_products.select("id", "brand", "embedding"), dim)
    return c.filter(F.col("reason").isNull() & (F.col("norm") > 0)).select(
        "brand", F.col("id").alias("candidate_id"), "vec", "norm")


def _chunked(df: DataFrame, key: str, size: int, counts_col: str) -> DataFrame:
    """Assign each row a chunk number so that a brand's chunks hold about ``size`` rows."""
    counts = df.groupBy("brand").agg(F.count(F.lit(1)).alias(counts_col))
    n = F.greatest(F.lit(1), F.ceil(F.col(counts_col) / F.lit(size))).cast("int")
    return df.join(counts, "brand").withColumn(
        "chunk", F.pmod(F.xxhash64(key), n.cast("long")).cast("int")).withColumn("nchunks", n)


def _top_k_block(k: int):
    def score(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return pd.DataFrame({"qid": pd.Series([], dtype="int64"),
                                 "candidate_id": pd.Series([], dtype="object"),
                                 "similarity": pd.Series([], dtype="float64")})
        qv = np.stack(q["vec"].to_numpy()).astype(np.float64)
        cv = np.stack(c["vec"].to_numpy()).astype(np.float64)
        sims = (qv @ cv.T) / np.outer(q["norm"].to_numpy(), c["norm"].to_numpy())
        cids = c["candidate_id"].to_numpy().astype(object)
        order_ids = np.argsort(cids, kind="stable")
        sims = sims[:, order_ids]
        cids = cids[order_ids]
        kk = min(k, sims.shape[1])
        # stable argsort on -similarity keeps ids ascending among equal similarities
        top = np.argsort(-sims, axis=1, kind="stable")[:, :kk]
        rows = np.repeat(np.arange(sims.shape[0]), kk)
        cols = top.reshape(-1)
        return pd.DataFrame({
            "qid": q["qid"].to_numpy()[rows],
            "candidate_id": cids[cols],
            "similarity": sims[rows, cols],
        })

    return score


def knn_pairs(queries: DataFrame, candidates: DataFrame, k: int = 5, chunk: int = 4096) -> DataFrame:
    """Top ``k`` candidates per query: ``qid, candidate_id, similarity, rank``.

    Each query chunk is paired with every candidate chunk of its brand (and
    vice versa) through an equi-join on ``(brand, qchunk, cchunk)``; the number
    of pairs per task is bounded by ``chunk`` squared.
    """
    ship_package(queries.sparkSession)
    q = _chunked(queries.select("brand", "qid", "vec", "norm"), "qid", chunk, "nq")
    c = _chunked(candidates.select("brand", "candidate_id", "vec", "norm"), "candidate_id", chunk, "nc")
    qn = c.select("brand", F.col("nchunks").alias("other")).distinct()
    cn = q.select("brand", F.col("nchunks").alias("other")).distinct()
    qx = q.join(qn, "brand").select(
        "brand", F.col("chunk").alias("qchunk"),
        F.explode(F.sequence(F.lit(0), F.col("other") - 1)).alias("cchunk"), "qid", "vec", "norm")
    cx = c.join(cn, "brand").select(
        "brand", F.explode(F.sequence(F.lit(0), F.col("other") - 1)).alias("qchunk"),
        F.col("chunk").alias("cchunk"), "candidate_id", "vec", "norm")
    keys = ["brand", "qchunk", "cchunk"]
    partial = qx.groupBy(*keys).cogroup(cx.groupBy(*keys)).applyInPandas(_top_k_block(k), _PARTIAL)
    w = Window.partitionBy("qid").orderBy(F.col("similarity").desc(), F.col("candidate_id").asc())
    return partial.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def knn_join(discovered: DataFrame, unique_products: DataFrame, k: int = 5, dim: int = DIM,
             chunk: int = 4096) -> DataFrame:
    """For each discovered product, its ``k`` most similar same-brand catalog products."""
    queries = knn_queries(discovered, dim)
    pairs = knn_pairs(queries, knn_candidates(unique_products, dim), k, chunk)
    return pairs.join(queries.select("qid", *QUERY_KEY), "qid").select(
        *QUERY_KEY, F.col("rank").cast("int").alias("rank"), "candidate_id", "similarity")


def novelty_by_threshold(discovered: DataFrame, neighbours: DataFrame, threshold: float = 0.30,
                         dim: int = DIM) -> DataFrame:
    """'known' when the best same-brand similarity reaches ``threshold``, else 'new'."""
    queries = knn_queries(discovered, dim).select(*QUERY_KEY)
    best = neighbours.filter(F.col("rank") == 1).select(*QUERY_KEY, F.col("similarity").alias("best"))
    j = queries.join(best, [queries[c].eqNullSafe(best[c]) for c in QUERY_KEY], "left")
    return j.select(
        *[queries[c] for c in QUERY_KEY], "best",
        F.when(F.col("best") >= threshold, "known").otherwise("new").alias("decision"),
    )


def pack_neighbours(neighbours: DataFrame, entries: DataFrame) -> DataFrame:
    """Fold each query's ranked neighbours into one numbered text block."""
    lines = neighbours.join(entries.select(F.col("id").alias("candidate_id"), "text"), "candidate_id").select(
        *QUERY_KEY, F.struct("rank", F.concat(F.col("rank").cast("string"), F.lit(". "), F.col("text")).alias("line"))
        .alias("item"))
    return lines.groupBy(*QUERY_KEY).agg(F.sort_array(F.collect_list("item")).alias("items")).select(
        *QUERY_KEY, F.size("items").cast("int").alias("n"),
        F.array_join(F.transform("items", lambda x: x["line"]), "\n").alias("context"),
    )


__all__ = ["knn_join", "knn_pairs", "knn_queries", "knn_candidates", "novelty_by_threshold", "pack_neighbours"]


# ---------------------------------------------- equivalent SQL (DuckDB)

def _knn_sql(k: int = 5) -> str:
    from postsift.operators.catalog import ONE_PER_PRODUCT_SQL, PARSED_VECTOR, VALID_VECTOR

    return f"""
WITH q AS (
  SELECT brand, flavor, info, added_on, embedding AS query_embedding, vec,
         sqrt(list_sum(list_transform(vec, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS norm
  FROM (SELECT DISTINCT brand, flavor, info, added_on, embedding, {PARSED_VECTOR} AS vec
        FROM discovered WHERE embedding IS NOT NULL AND {VALID_VECTOR})
), c AS (
  SELECT brand, id AS candidate_id, vec,
         sqrt(list_sum(list_transform(vec, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS norm
  FROM (SELECT brand, id, {PARSED_VECTOR} AS vec FROM ({ONE_PER_PRODUCT_SQL})
        WHERE embedding IS NOT NULL AND {VALID_VECTOR})
), s AS (
  SELECT q.brand, q.flavor, q.info, q.added_on, q.query_embedding, c.candidate_id,
         list_dot_product(CAST(q.vec AS DOUBLE[]), CAST(c.vec AS DOUBLE[])) / (q.norm * c.norm) AS similarity
  FROM q JOIN c ON q.brand = c.brand WHERE q.norm > 0 AND c.norm > 0
), r AS (
  SELECT *, row_number() OVER (PARTITION BY brand, flavor, info, added_on, query_embedding
                               ORDER BY similarity DESC, candidate_id) AS rank FROM s
)
SELECT brand, flavor, info, added_on, query_embedding, CAST(rank AS INTEGER) AS rank, candidate_id, similarity
FROM r WHERE rank <= {k}
"""


KNN_JOIN_SQL = _knn_sql(5)


def _queries_sql() -> str:
    from postsift.operators.catalog import PARSED_VECTOR, VALID_VECTOR

    return f"""
SELECT DISTINCT brand, flavor, info, added_on, embedding AS query_embedding FROM discovered
WHERE embedding IS NOT NULL AND {VALID_VECTOR}
  AND list_sum(list_transform({PARSED_VECTOR}, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE))) > 0
"""


NOVELTY_BY_THRESHOLD_SQL = f"""
SELECT q.brand, q.flavor, q.info, q.added_on, q.query_embedding, k.similarity AS best,
       CASE WHEN k.similarity >= 0.30 THEN 'known' ELSE 'new' END AS decision
FROM ({_queries_sql()}) q
LEFT JOIN (SELECT * FROM ({KNN_JOIN_SQL}) WHERE rank = 1) k
  ON q.brand IS NOT DISTINCT FROM k.brand AND q.flavor IS NOT DISTINCT FROM k.flavor
 AND q.info IS NOT DISTINCT FROM k.info AND q.added_on IS NOT DISTINCT FROM k.added_on
 AND q.query_embedding IS NOT DISTINCT FROM k.query_embedding
"""


def _pack_sql() -> str:
    from postsift.operators.catalog import CATALOG_ENTRIES_SQL

    return f"""
SELECT k.brand, k.flavor, k.info, k.added_on, k.query_embedding, CAST(count(*) AS INTEGER) AS n,
       string_agg(CAST(k.rank AS VARCHAR) || '. ' || e.text, chr(10) ORDER BY k.rank) AS context
FROM ({KNN_JOIN_SQL}) k JOIN ({CATALOG_ENTRIES_SQL}) e ON e.id = k.candidate_id
GROUP BY k.brand, k.flavor, k.info, k.added_on, k.query_embedding
"""


PACK_NEIGHBOURS_SQL = _pack_sql()
