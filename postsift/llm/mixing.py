"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.session import stored


def share_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight; no share exceeds ``most`` times its size, and what is above goes to the others."""
    targets = [0.0] * len(sizes)
    active, left = [i for i, w in enumerate(weights) if w > 0], total
    while active:
        unit = left / sum(weights[i] for i in active)
        full = [i for i in active if unit * weights[i] > most * sizes[i]]
        if not full:
            for i in active:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = float(most * sizes[i])
            left -= targets[i]
        active = [i for i in active if i not in set(full)]
    return targets


def mix_sources(docs: DataFrame, size: Column, *, ident: str = "doc_id", source: str = "source",
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, offsets: int = 16,
                rows_per_block: int = 50_000, carry: Sequence[str] = ()) -> DataFrame:
    """How often the mix takes each document: ident, size, source_size, target, copies, and the columns ``carry``.

    Sources in code point order (NULL last) take the weights in turn and share
    ``share`` times all sizes; a source gives at most ``most`` times its size.
    Every document of a source expects target / size copies.  The running sum of
    these expectations, over the source's documents ordered by size, starts at
    an offset, and a document is taken once for each integer that the sum
    crosses in it, so all sizes are represented evenly.  Of ``offsets`` evenly spread
    offsets each source takes the one that brings it nearest to its target,
    so equal inputs give equal mixes.  The mix configuration, one entry per
    source, is the only thing on the driver.  NULL is a source of its own; repeated rows count separately.
    """
    rows = stored(docs.select(F.col(ident).alias("id"), F.col(source).alias("source"), size.cast("bigint").alias("size"),
                              *carry), "mix-sizes")
    by_source = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    by_source.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in by_source]
    wanted = share_targets(sizes, [w for w, _ in zip(cycle(weights), sizes)], share * sum(sizes), most)
    plan = docs.sparkSession.createDataFrame(
        [(r.source, r["size"], t, t / r["size"] if r["size"] else 0.0) for r, t in zip(by_source, wanted)],
        T.StructType([T.StructField("source", docs.schema[source].dataType), T.StructField("source_size", T.LongType()),
                      T.StructField("target", T.DoubleType()), T.StructField("rate", T.DoubleType())]))

    blocks = max(1, sum(r.n for r in by_source) // rows_per_block)
    rows = rows.withColumn("order", F.xxhash64("id")).withColumn("block", F.pmod("order", F.lit(blocks)))
    earlier = (Window.unboundedPreceding, -1)
    cells = rows.groupBy("source", "size", "block").count()
    in_size = F.sum("count").over(Window.partitionBy("source", "size").orderBy("block").rowsBetween(*earlier))
    per_size = rows.groupBy("source", "size").count()
    in_source = F.sum("count").over(Window.partitionBy("source").orderBy("size").rowsBetween(*earlier))
    per_size = per_size.select(F.col("source").alias("s"), F.col("size").alias("z"),
                               F.coalesce(in_source, F.lit(0)).alias("start"))
    starts = (cells.withColumn("skip", F.coalesce(in_size, F.lit(0)))
              .join(per_size, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
              .select(F.col("source").alias("s"), F.col("size").alias("z"), F.col("block").alias("b"),
                      (F.col("start") + F.col("skip")).alias("before")))
    place = F.row_number().over(Window.partitionBy("source", "size", "block").orderBy("order", "id"))
    numbered = rows.withColumn("place", place).join(
        starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("block") == F.col("b")))
    plan = plan.withColumnRenamed("source", "t")
    rank = F.col("before") + F.col("place")
    placed = stored(numbered.join(plan, F.col("source").eqNullSafe(F.col("t"))).select(
        "id", "source", "size", "source_size", "target", "rate", rank.alias("rank"), *carry), "mix-ranks")

    def copies(offset: Column) -> Column:
        return F.floor(F.col("rank") * F.col("rate") + offset) - F.floor((F.col("rank") - 1) * F.col("rate") + offset)

    tried = [(i + 0.5) / offsets for i in range(offsets)]
    missed = [F.struct(F.abs(F.sum(F.col("size") * copies(F.lit(o))) - F.first("target")).alias("missed"),
                       F.lit(o).alias("offset")) for o in tried]
    chosen = placed.groupBy(F.col("source").alias("t")).agg(F.array_min(F.array(*missed))["offset"].alias("offset"))
    return (placed.join(chosen, F.col("source").eqNullSafe(F.col("t")))
            .select(F.col("id").alias(ident), "size", "source_size", "target", copies(F.col("offset")).alias("copies"), *carry))
