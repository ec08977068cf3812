"""Exact top-k search by inner product over a bit-sliced index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.llm.columns import restored_id
from postsift.llm.query_blocks import Vectors, against_blocks, as_wide, one_per_id

#: Rows whose bitmaps are worked on at a time; their slices fit into a core's cache.
SEGMENT_ROWS = 1 << 15
ATTRIBUTE_BITS = 6
WEIGHT_BITS = 5


def add_slices(by_weight: dict[int, np.ndarray]) -> list[np.ndarray]:
    """Sum bitmaps as binary numbers: ``by_weight[w]`` holds bitmaps (rows of a matrix) that count 2^w in each position.

    Three bitmaps of one weight become their sum bit and, one weight up, their
    carry, until one is left.  Returns the slices of the sum from 2^0 up.
    """
    waiting = {w: [stack] for w, stack in by_weight.items() if len(stack)}
    width = next(iter(waiting.values()))[0].shape[1] if waiting else 0
    sums = []
    while waiting:
        parts = waiting.pop(len(sums), [])
        stack = np.concatenate(parts) if len(parts) > 1 else parts[0] if parts else np.zeros((1, width), np.uint64)
        carries = []
        while len(stack) > 1:
            n = max(1, len(stack) // 3)
            a, b = stack[:n], stack[n:2 * n]
            half = a ^ b
            carry = a & b
            if len(stack) > 2:
                c = stack[2 * n:3 * n]
                carry |= half & c
                half ^= c
            carries.append(carry)
            stack = np.concatenate([half, stack[3 * n:]]) if len(stack) > 3 * n else half
        if carries:
            waiting.setdefault(len(sums) + 1, []).extend(carries)
        sums.append(stack[0])
    return sums


def _members(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def top_positions(sums: list[np.ndarray], among: np.ndarray, k: int) -> np.ndarray:
    """Positions of k largest sums in the bitmap ``among``, found from the most significant slice downward; ties are cut anywhere."""
    sure, open_ = np.zeros_like(among), among
    for bits in reversed(sums):
        high = open_ & bits
        more = sure | high
        if np.bitwise_count(more).sum() > k:
            open_ = high
        else:
            sure, open_ = more, open_ & ~bits
    found = _members(sure)
    return np.concatenate([found, _members(open_)[:k - len(found)]])


def at_least(sums: list[np.ndarray], among: np.ndarray, least: int) -> np.ndarray:
    """The bitmap of positions in ``among`` whose sum is ``least`` or more."""
    if least <= 0:
        return among
    if least >> len(sums):
        return np.zeros_like(among)
    above, equal = np.zeros_like(among), among
    for i in reversed(range(len(sums))):
        if least >> i & 1:
            equal = equal & sums[i]
        else:
            above = above | equal & sums[i]
            equal = equal & ~sums[i]
    return above | equal


class SlicedSegment:
    """The quantised components of some rows as bitmaps, one for each component and bit.

    A component loses its lowest bits where it has more than ``ATTRIBUTE_BITS``; what that can change in a
    score is bounded by the length of the lost part.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        rows, width = vectors.shape
        low = vectors.min(axis=0).astype(np.int64)
        span = vectors.max(axis=0) - low
        self.shift = np.array([max(0, int(s).bit_length() - ATTRIBUTE_BITS) for s in span], np.int64)
        level = (vectors - low) >> self.shift
        self.base = low + ((1 << self.shift) - 1) / 2
        kept = level * (1 << self.shift) + self.base
        self.longest = float(np.sqrt((kept ** 2).sum(axis=1).max(initial=0)))
        self.lost = float(np.sqrt(((vectors - kept) ** 2).sum(axis=1).max(initial=0)))
        bits = (level.T[:, None] >> np.arange(ATTRIBUTE_BITS)[:, None] & 1).astype(np.uint8)
        padded = np.pad(bits, ((0, 0), (0, 0), (0, -rows % 64)))
        plain = np.packbits(padded, axis=2, bitorder="little").view(np.uint64).reshape(width * ATTRIBUTE_BITS, -1)
        self.slices = np.concatenate([plain, ~plain])
        everyone = np.zeros(rows + -rows % 64, np.uint8)
        everyone[:rows] = 1
        self.everyone = np.packbits(everyone, bitorder="little").view(np.uint64)

    def sums(self, query: np.ndarray) -> tuple[list[np.ndarray], float, float, int]:
        """Slices of a sum s for each row, with offset, error and unit: the score is within error of offset + unit * s.

        Each component's slices are added once for each bit of the query's
        component.  Where that is negative, the complement counts instead.
        """
        size = np.abs(query)
        drop = max(0, int(size.max(initial=0)).bit_length() - WEIGHT_BITS)
        weight = (size + (1 << drop >> 1)) >> drop
        sign = np.sign(query)
        used = sign * (weight << drop)
        error = np.linalg.norm(query - used) * self.longest + np.linalg.norm(query) * self.lost
        top = ((1 << ATTRIBUTE_BITS) - 1 << self.shift)
        offset = float((used * self.base).sum() + (used * top)[sign < 0].sum())
        component, bit = np.nonzero(weight[:, None] >> np.arange(WEIGHT_BITS + 1) & 1)
        place = (bit + self.shift[component])[:, None] + np.arange(ATTRIBUTE_BITS)
        at = (component * ATTRIBUTE_BITS + (sign[component] < 0) * (len(self.slices) // 2))[:, None] + np.arange(ATTRIBUTE_BITS)
        place, at = place.ravel(), at.ravel()
        by_weight = {int(w): self.slices[at[place == w]] for w in np.unique(place)}
        rounding = 1 + 1e-9 * error + 1e-12 * np.linalg.norm(query) * self.longest
        return add_slices(by_weight), offset, float(error + rounding), 1 << drop

    def top(self, query_id: int, query: np.ndarray, k: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The k best of the rows found so far (``scores``, ``ids``) and those of this segment, without the query's own."""
        among = self.everyone
        own = np.flatnonzero(self.ids == query_id)
        if len(own):
            among = among.copy()
            np.bitwise_and.at(among, own // 64, ~(np.uint64(1) << (own % 64).astype(np.uint64)))
        sums, offset, error, unit = self.sums(query)
        if len(scores) == k:
            least = scores[-1]
        else:
            likely = top_positions(sums, among, k)
            least = (self.vectors[likely] @ query).min() if len(likely) == k else -np.inf
        if least > -np.inf:
            among = at_least(sums, among, int(np.ceil((least - error - offset) / unit)))
        near = _members(among)
        scores, ids = np.concatenate([scores, self.vectors[near] @ query]), np.concatenate([ids, self.ids[near]])
        best = np.lexsort((ids, -scores))[:k]
        return scores[best], ids[best]


def top_k(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the ``k`` rows with the highest integer inner product: query_id, rank, vec_id, score.

    ``rows`` and ``queries`` come from ``query_blocks.vector_rows``.  Rows with
    the query's id are left out, ties go to the smaller id, and NULL ids come before all others.  Fewer
    rows give fewer results.  A repeated row counts each time, a repeated query once.
    """
    def index(block: Vectors):
        vectors = block.vectors.astype(np.int64)
        segments = [(block.ids[i:i + SEGMENT_ROWS], vectors[i:i + SEGMENT_ROWS]) for i in range(0, len(vectors), SEGMENT_ROWS)]
        sliced: dict[int, list[SlicedSegment]] = {}

        def search(asked: Vectors) -> pa.RecordBatch:
            width = max(vectors.shape[1], asked.vectors.shape[1])
            if width not in sliced:
                sliced.clear()
                sliced[width] = [SlicedSegment(ids, as_wide(part, width)) for ids, part in segments]
            found = []
            for query_id, query in zip(asked.ids.tolist(), as_wide(asked.vectors, width).astype(np.int64)):
                scores, ids = np.empty(0, np.int64), np.empty(0, np.int64)
                for segment in sliced[width]:
                    scores, ids = segment.top(query_id, query, k, scores, ids)
                found.append((np.full(len(ids), query_id), ids, scores))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)],
                                              ["query_id", "vec_id", "score"])
        return search

    found = against_blocks(rows, one_per_id(queries), index, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        restored_id("query_id"), "rank", restored_id("vec_id"), "score")
