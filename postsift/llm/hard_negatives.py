"""Hard negatives: rows of another label that score nearly as high as an anchor's positives."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.llm.columns import restored_id
from postsift.llm.query_blocks import Vectors, against_blocks, as_wide, one_per_id
from postsift.session import stored

#: Into how many segments a vector is cut at each level of refinement.
LEVELS = (1, 4, 16)


class SegmentSummaries:
    """Mean and deviation of each vector's segments, at several levels.

    Over a segment of n components, an inner product is n times the means' product, plus or minus at most n times
    the deviations' product.  So the sums over segments bound a score, and more segments bound it more closely.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.levels = [self.summary(vectors, n) for n in LEVELS]

    @staticmethod
    def summary(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
        """Means and deviations, each times the square root of the segment's length."""
        length = max(1, -(-vectors.shape[1] // segments))
        cut = as_wide(vectors, length * segments).reshape(len(vectors), segments, length).astype(np.float64)
        mean = cut.mean(axis=2)
        return mean * length ** 0.5, np.sqrt(((cut - mean[:, :, None]) ** 2).sum(axis=2))

    def within(self, query: np.ndarray, rows: np.ndarray, least: float, most: float) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that score from ``least`` to ``most``, and their scores."""
        for (means, deviations), segments in zip(self.levels, LEVELS):
            mean, deviation = self.summary(query[None], segments)
            middle, spread = means[rows] @ mean[0], deviations[rows] @ deviation[0]
            spread += 1 + 1e-9 * (np.abs(middle) + spread)
            rows = rows[(middle + spread >= least) & (middle - spread <= most)]
        scores = self.vectors[rows] @ query
        fits = (scores >= least) & (scores <= most)
        return rows[fits], scores[fits]

    def best(self, query: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` of ``rows`` that score highest, ties by smaller id."""
        least = -np.inf
        if len(rows) > k:
            means = self.levels[-1][0][rows] @ self.summary(query[None], LEVELS[-1])[0][0]
            likely = rows[np.argpartition(-means, k)[:k]]
            least = (self.vectors[likely] @ query).min()
        rows, scores = self.within(query, rows, least, np.inf)
        order = np.lexsort((ids[rows], -scores))[:k]
        return ids[rows[order]], scores[order]


def _summaries(block: Vectors, width: int) -> SegmentSummaries:
    return SegmentSummaries(as_wide(block.vectors, width).astype(np.int64))


def _searcher(block: Vectors, find):
    """Apply ``find(summaries, id, label, vector, wanted)`` to each query; it yields tuples of result columns."""
    built: dict[int, SegmentSummaries] = {}

    def search(asked: Vectors) -> pa.RecordBatch:
        width = max(block.vectors.shape[1], asked.vectors.shape[1])
        if width not in built:
            built.clear()
            built[width] = _summaries(block, width)
        queries = zip(asked.ids.tolist(), asked.labels.tolist(), as_wide(asked.vectors, width).astype(np.int64), asked.wanted)
        found = [(np.full(len(other), ident), np.full(len(other), positive), other, scores)
                 for ident, label, query, wanted in queries
                 for positive, other, scores in find(built[width], ident, label, query, wanted)]
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "positive_score", "other", "score"])
    return search


FOUND = "anchor long, positive_score long, other long, score long"


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, most_percent: int = 100) -> DataFrame:
    """Columns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``rows`` and ``anchors`` come from ``query_blocks.vector_rows`` with a
    label.  An anchor's positives are the rows of its label with the highest inner
    products; for each, the negatives are the highest-scoring rows of other labels whose score is from
    ``least_percent`` to ``most_percent`` of the positive's.  Ties go to the smaller id, with NULL first.  Rows with the anchor's own
    id are never its positives, rows without a label take no part, repeated rows count each time and
    repeated anchors once.  An anchor without positives or negatives has no rows.
    """
    rows = rows.where(F.col("label").isNotNull())
    anchors = one_per_id(anchors.where(F.col("label").isNotNull()))

    def positives_in(block: Vectors):
        def find(summaries, ident, label, query, wanted):
            same = np.flatnonzero((block.labels == label) & (block.ids != ident))
            yield 0, *summaries.best(query, same, block.ids, positives)
        return _searcher(block, find)

    def negatives_in(block: Vectors):
        def find(summaries, ident, label, query, wanted):
            scores = sorted(wanted.as_py())
            windows = [(p, -(-p * least_percent // 100), p * most_percent // 100) for p in scores]
            others = np.flatnonzero(block.labels != label)
            near, found = summaries.within(query, others, min(w[1] for w in windows), max(w[2] for w in windows))
            order = np.lexsort((block.ids[near], -found))
            near, found = near[order], found[order]
            for positive, least, most in windows:
                first, stop = np.searchsorted(-found, -most, "left"), np.searchsorted(-found, -least, "right")
                fits = slice(first, min(stop, first + negatives))
                yield positive, block.ids[near[fits]], found[fits]
        return _searcher(block, find)

    chosen = stored(_ranked(against_blocks(rows, anchors, positives_in, FOUND), ["anchor"], positives).select(
        "anchor", F.col("other").alias("positive"), F.col("score").alias("positive_score")), "positives")
    wanted = anchors.join(chosen.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("positive_score").alias("wanted")), "id")
    mined = _ranked(against_blocks(rows, wanted, negatives_in, FOUND), ["anchor", "positive_score"], negatives)
    return chosen.join(mined, ["anchor", "positive_score"]).select(
        restored_id("anchor").alias("anchor_id"), restored_id("positive").alias("positive_id"), "rank",
        restored_id("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
