"""Groups of texts that say the same in other words, found by their embeddings.

Of a set of random directions and their opposites, vectors with a large cosine
often have the same one nearest to them (Andoni et al., "Practical and Optimal LSH
for Angular Distance", 2015).  The nearest directions of two sets name a vector's
bucket, and each vector gets one bucket in each of several tables.  Those that share
a bucket are compared exactly, so no link joins vectors that are less alike than
asked.  The number of tables follows from the share of alike pairs that must meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.operators.components import connected_components
from postsift.session import ship_package, stored

DIM = 64

#: Directions of a set, at most.
DIRECTIONS = 64

#: Sets that name a bucket; one more leaves fewer chance comparisons in a bucket and needs more tables.
SETS = 2

#: A larger bucket is cut into shares of this many vectors, and each pair of shares is compared by itself.
SHARE = 1024


def usable(vector: Column, dim: int = DIM) -> Column:
    """Whether a vector has ``dim`` finite numbers that are not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.coalesce((F.size(vector) == dim) & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _directions(sets: int, dim: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dim, sets, min(dim, DIRECTIONS)))


def _nearest(rows: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """For each row and set the number of the nearest direction; opposites have the odd numbers."""
    dim, sets, size = directions.shape
    found = np.empty((len(rows), sets), np.int64)
    for at in range(0, len(rows), 1000):
        products = (rows[at:at + 1000] @ directions.reshape(dim, -1)).reshape(-1, sets, size)
        best = np.abs(products).argmax(axis=2)[:, :, None]
        found[at:at + 1000] = (2 * best + (np.take_along_axis(products, best, axis=2) < 0))[:, :, 0]
    return found


def same_nearest(likeness: float, dim: int, pairs: int = 5000, sets: int = 8) -> float:
    """Probability that two vectors with this cosine have the same nearest direction, measured on random pairs."""
    draw = np.random.default_rng(5)
    first, other = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in draw.standard_normal((2, pairs, dim)))
    other -= (other * first).sum(axis=1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    near = likeness * first + math.sqrt(1 - likeness ** 2) * other
    directions = _directions(sets, dim, seed=6)
    return float((_nearest(first, directions) == _nearest(near, directions)).mean())


def tables_for(likeness: float, sets: int, found: float, dim: int = DIM) -> int:
    """Tables needed so that a pair with exactly this cosine shares a bucket with probability ``found``."""
    return math.ceil(math.log(1 - found) / math.log(1 - same_nearest(likeness, dim) ** sets))


def unit_rows(column: pa.ListArray, dim: int) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix, each scaled to length one."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _hashed(sets: int, tables: int, dim: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions, places = _directions(tables * sets, dim, seed), 2 * min(dim, DIRECTIONS)
        for batch in batches:
            nearest = _nearest(unit_rows(batch.column("vec"), dim), directions).reshape(-1, tables, sets)
            keys = nearest @ places ** np.arange(sets) + np.arange(tables) * places ** sets
            lists = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * tables, keys.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "buckets"])
    return run


def spanning_links(alike: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what a square table of truth values connects, without its other pairs."""
    waiting, links = np.ones(len(alike), bool), []
    while waiting.any():
        queue = [int(waiting.argmax())]
        waiting[queue[0]] = False
        while queue:
            at = queue.pop()
            near = np.flatnonzero(alike[at] & waiting)
            waiting[near] = False
            links += [(at, int(x)) for x in near]
            queue.extend(near.tolist())
    return links


def _few_links(rows: np.ndarray, likeness: float) -> np.ndarray:
    """Links between the rows of one cell: all alike pairs, or a spanning forest of them if they are many."""
    alike = rows @ rows.T >= likeness
    if np.count_nonzero(alike) > 8 * len(rows):
        return np.array(spanning_links(alike), np.int64).reshape(-1, 2)
    pairs = np.argwhere(alike)
    return pairs[pairs[:, 0] < pairs[:, 1]]


def _linked(likeness: float, dim: int, small: int = 16):
    """Links within each cell; cells stand one after the other in a partition."""
    def links(table: pa.Table, cuts: np.ndarray) -> pa.RecordBatch:
        """Cells of up to ``small`` rows are compared together, each row with the next, the one after it and so on."""
        rows = unit_rows(table.column("vec").combine_chunks(), dim)
        sizes = np.diff(cuts)
        cell = np.repeat(np.arange(len(sizes)), sizes)
        few = np.flatnonzero(sizes[cell] <= small)
        found = [np.zeros((0, 2), np.int64)]
        for step in range(1, small):
            at = np.flatnonzero(cell[few[:-step]] == cell[few[step:]])
            one, other = few[at], few[at + step]
            alike = np.einsum("nd,nd->n", rows[one], rows[other]) >= likeness
            found.append(np.stack([one[alike], other[alike]], axis=1))
        for c in np.flatnonzero(sizes > small):
            found.append(_few_links(rows[cuts[c]:cuts[c + 1]], likeness) + cuts[c])
        nodes, pairs = table.column("node").combine_chunks(), np.concatenate(found)
        return pa.RecordBatch.from_arrays([nodes.take(pa.array(pairs[:, i])) for i in (0, 1)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, last = [], None  # rows of a cell that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in ("bucket", "low", "high")])
            starts = np.flatnonzero((np.diff(keys, axis=1, prepend=keys[:, :1] if last is None else last) != 0).any(axis=0))
            last = keys[:, -1:]
            if len(starts):
                before = sum(b.num_rows for b in waiting)
                whole = pa.Table.from_batches([*waiting, batch.slice(0, starts[-1])])
                yield links(whole, np.unique([0, *(starts + before)]))
                waiting, batch = [], batch.slice(starts[-1])
            waiting.append(batch)
        if waiting:
            whole = pa.Table.from_batches(waiting)
            yield links(whole, np.array([0, whole.num_rows]))
    return run


def alike_links(vectors: DataFrame, likeness: float = 0.9, found: float = 0.95, dim: int = DIM, sets: int = SETS,
                share: int = SHARE, seed: int = 11) -> DataFrame:
    """Links ``a, b`` that connect rows (node, vec) with a cosine of ``likeness`` or more.

    Every link is exact.  A pair that is just alike meets with probability
    ``found``, a closer one more often.  Vectors must be ``usable``; give equal ones one node, so that
    copies are not compared with each other.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select("node", "vec")
    schema = T.StructType([*vectors.schema.fields, T.StructField("buckets", T.ArrayType(T.LongType()))])
    tables = tables_for(likeness, sets, found, dim)
    hashed = stored(vectors.mapInArrow(_hashed(sets, tables, dim, seed), schema), "vector-buckets")
    placed = hashed.select("node", "vec", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("members")).where(F.col("members") > 1)
    shares = F.ceil(F.col("members") / share)
    cells = placed.join(F.broadcast(shared), "bucket").withColumn("own", F.pmod(F.xxhash64("node"), shares)) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1))) \
        .select("node", "vec", "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    compared = cells.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    node = vectors.schema["node"].dataType.simpleString()
    return compared.mapInArrow(_linked(likeness, dim), f"a {node}, b {node}").distinct()


def meaning_groups(rows: DataFrame, key: str, vector: str, likeness: float = 0.9, found: float = 0.95, dim: int = DIM) -> DataFrame:
    """``key`` and ``group``, the smallest key of the rows that alike vectors connect it with.

    Rows with equal vectors share a group; a row without a usable vector is a group of its own.
    """
    rows = stored(rows.select(F.col(key).alias("key"), F.when(usable(F.col(vector), dim), F.col(vector)).alias("vec")), "usable-vectors")
    known = rows.where(F.col("vec").isNotNull()).withColumn("code", F.xxhash64("vec"))  # sorts faster than the vectors
    nodes = stored(known.groupBy("code", "vec").agg(F.min("key").alias("node")), "distinct-vectors")
    labels = connected_components(alike_links(nodes, likeness, found, dim))
    named = nodes.join(labels, "node", "left").select("code", "vec", F.coalesce("label", "node").alias("group"))
    return known.join(named, ["code", "vec"]).select(F.col("key").alias(key), "group").unionByName(
        rows.where(F.col("vec").isNull()).select(F.col("key").alias(key), F.col("key").alias("group")))


def stories_by_meaning(relevant: DataFrame, vectors: DataFrame, current: DataFrame, likeness: float = 0.9) -> DataFrame:
    """Stories of the ``relevant`` posts: post_url, story, posts, kept.

    ``vectors`` holds ``post_url, embedding`` and ``current`` one row with
    ``text`` for each post.  A story's post with the longest text is kept, ties by smallest post_url.
    """
    embedded = relevant.select("post_url").distinct().join(vectors.select("post_url", "embedding"), "post_url", "left")
    grouped = stored(meaning_groups(embedded, "post_url", "embedding", likeness), "stories")
    sized = grouped.join(current.select("post_url", F.length("text").alias("chars")), "post_url", "left")
    best = F.min(F.struct((-F.coalesce("chars", F.lit(0))).alias("shorter"), "post_url"))
    stories = sized.groupBy("group").agg(F.count("*").alias("posts"), best.alias("best"))
    return grouped.join(stories, "group").select(
        "post_url", F.col("group").alias("story"), "posts", (F.col("post_url") == F.col("best.post_url")).alias("kept"))


__all__ = ["usable", "same_nearest", "tables_for", "alike_links", "meaning_groups", "stories_by_meaning"]
