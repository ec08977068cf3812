"""An inverted index for similarity search across a whole catalog.

Spherical k-means on a bounded sample gives the centres; every row belongs to
the list of its nearest centre.  A query is compared exactly with the rows of the lists whose
centres are nearest to it, so that its cost is that of a few lists instead of the catalog.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.vectors import norm
from postsift.operators.meaning import DIM, unit_rows, usable
from postsift.operators.neighbours import knn_pairs
from postsift.session import ship_package, stored

#: Rows that the centres are fitted on, and the most lists. Both bound what the driver and each task hold.
SAMPLE_ROWS = 20_000
MOST_LISTS = 4096

#: How many lists a query looks into.
PROBES = 4


def fit_centres(rows: np.ndarray, lists: int, turns: int = 12, seed: int = 5) -> np.ndarray:
    """Unit vectors that the unit vectors ``rows`` gather around."""
    draw = np.random.default_rng(seed)
    centres = rows[draw.choice(len(rows), min(lists, len(rows)), replace=False)]
    for _ in range(turns):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        empty = np.bincount(nearest, minlength=len(centres)) == 0
        sums[empty] = rows[draw.choice(len(rows), empty.sum())]
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def probed(likeness: np.ndarray, sizes: np.ndarray, probes: int, k: int) -> np.ndarray:
    """Which lists (columns) each query looks into: the ``probes`` nearest, and more until they hold ``k`` rows."""
    order = np.argsort(-likeness, axis=1)
    held = np.cumsum(sizes[order], axis=1)
    wanted = (np.arange(len(sizes)) < probes) | (held - sizes[order] < k)
    out = np.zeros(likeness.shape, bool)
    np.put_along_axis(out, order, wanted, axis=1)
    return out


def search_index(queries: DataFrame, candidates: DataFrame, k: int = 5, dim: int = DIM, probes: int = PROBES) -> DataFrame:
    """The ``k`` candidates most similar to each query: query, rank, candidate, similarity.

    ``queries`` and ``candidates`` have columns ``key`` and ``vec``; rows without a usable vector take no part.
    Every similarity is exact, and every query gets ``k`` candidates or all there are.
    """
    ship_package(queries.sparkSession)
    candidates = candidates.where(usable(F.col("vec"), dim)).select("key", "vec")
    count = candidates.count()
    sample = candidates.orderBy(F.xxhash64("key")).limit(SAMPLE_ROWS).toArrow()
    if not count:
        return queries.sparkSession.createDataFrame([], "query string, rank int, candidate string, similarity double")
    centres = fit_centres(unit_rows(sample.column("vec").combine_chunks(), dim), min(MOST_LISTS, math.ceil(count ** 0.5)))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = (unit_rows(batch.column("vec"), dim) @ centres.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.int32())], ["key", "vec", "brand"])

    held = stored(candidates.mapInArrow(listed, "key string, vec array<float>, brand int"), "vector-lists")
    sizes = np.zeros(len(centres), np.int64)
    for row in held.groupBy("brand").count().collect():
        sizes[row["brand"]] = row["count"]

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, where = np.nonzero(probed(unit_rows(batch.column("vec"), dim) @ centres.T, sizes, probes, k))
            full = sizes[where] > 0
            yield pa.RecordBatch.from_arrays([batch.column("qid").take(pa.array(row[full])), batch.column("vec").take(pa.array(row[full])),
                                              pa.array(where[full], pa.int32())], ["qid", "vec", "brand"])

    named = stored(queries.where(usable(F.col("vec"), dim)).select("key", "vec").withColumn("qid", F.monotonically_increasing_id()), "vector-queries")
    spread = named.select("qid", "vec").mapInArrow(asked, "qid long, vec array<float>, brand int")
    near = knn_pairs(spread.withColumn("norm", norm(F.col("vec"))),
                     held.select("brand", F.col("key").alias("candidate_id"), "vec", norm(F.col("vec")).alias("norm")), k)
    return near.join(named.select("qid", "key"), "qid").select(
        F.col("key").alias("query"), "rank", F.col("candidate_id").alias("candidate"), "similarity")


__all__ = ["fit_centres", "probed", "search_index"]
