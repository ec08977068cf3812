"""A set of query vectors against all rows: rows are dealt into blocks, and every block sees every query."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.llm.columns import NO_ID, whole_id
from postsift.session import ship_package

#: A block is held in memory by one task: at 64 components this many rows take 64 MB.
BLOCK_ROWS = 1 << 17

#: Components are kept within this size, so that inner products of up to 256 components fit into 64 bits.
LARGEST = (1 << 27) - 1


class Vectors(NamedTuple):
    """Rows of one block or one batch of queries."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    wanted: pa.ListArray


def quantised(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component x, within ``LARGEST``; NULL for a vector that is NULL or holds NULL, NaN or infinity."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int")
    return F.when(usable, F.transform(vector, whole))


def vector_rows(df: DataFrame, ident: str, vector: Column, label: Column | None = None) -> DataFrame:
    """The columns that ``against_blocks`` works on, without rows that have no vector."""
    return df.select(whole_id(ident).alias("id"), (F.lit(0) if label is None else label).cast("bigint").alias("label"),
                     vector.alias("vec")).where(F.col("vec").isNotNull())


def one_per_id(rows: DataFrame) -> DataFrame:
    """Queries with one row for each id: of repeated ids, the row with the smallest label and vector."""
    return rows.groupBy("id").agg(F.min(F.struct("label", "vec")).alias("q")).select("id", "q.label", "q.vec")


def matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0))
    if (lengths == width).all():
        return values.reshape(len(column), width)
    out = np.zeros((len(column), width), values.dtype)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def as_wide(vectors: np.ndarray, width: int) -> np.ndarray:
    """The vectors with zeros appended up to ``width`` components."""
    return np.pad(vectors, ((0, 0), (0, max(0, width - vectors.shape[1]))))


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, bool, Vectors]]:
    """A batch cut where the block changes or queries begin."""
    block, query = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("block", "query"))
    cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(query.astype(np.int8)) != 0)) + 1
    for start, stop in zip([0, *cuts], [*cuts, len(block)]):
        part = batch.slice(start, stop - start)
        yield int(block[start]), bool(query[start]), Vectors(
            part.column("id").to_numpy(), part.column("label").to_numpy(), matrix(part.column("vec")), part.column("wanted"))


def _joined(parts: list[Vectors]) -> Vectors:
    width = max(p.vectors.shape[1] for p in parts)
    return Vectors(np.concatenate([p.ids for p in parts]), np.concatenate([p.labels for p in parts]),
                   np.concatenate([as_wide(p.vectors, width) for p in parts]), pa.nulls(0))


def against_blocks(rows: DataFrame, queries: DataFrame, index: Callable[[Vectors], Callable[[Vectors], pa.RecordBatch]],
                   schema: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """What ``index(block)(queries)`` returns for each block of ``rows`` and each batch of ``queries``.

    Both have the columns of ``vector_rows``; queries may have ``wanted``, a
    list of long.  A row is shuffled once and a query once for each block.  Blocks are of even size
    whatever the data, and there are enough of them to keep all cores busy.
    """
    ship_package(rows.sparkSession)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    count = rows.count()
    blocks = max(-(-count // block_rows), min(cores, -(-count // 4096)), 1)
    none, label = F.lit(None).cast("array<bigint>"), F.coalesce("label", F.lit(NO_ID)).alias("label")
    if "wanted" not in queries.columns:
        queries = queries.withColumn("wanted", none)
    dealt = rows.select(F.pmod(F.xxhash64("id", "vec", F.rand(7)), F.lit(blocks)).cast("int").alias("block"),
                        F.lit(False).alias("query"), "id", label, "vec", none.alias("wanted"))
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                           F.lit(True).alias("query"), "id", label, "vec", "wanted")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, search = None, [], None
        for batch in batches:
            for block, query, found in _runs(batch) if batch.num_rows else ():
                if block != current:
                    current, parts, search = block, [], None
                if not query:
                    parts.append(found)
                elif parts or search:
                    if search is None:
                        search, parts = index(_joined(parts)), []
                    yield search(found)

    together = dealt.unionByName(asked).repartitionById(blocks, "block").sortWithinPartitions("block", "query")
    return together.mapInArrow(scan, schema)
