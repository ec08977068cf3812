"""Shards of near-equal bytes, cut as a k-d tree over document metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.session import stored

BINS = 1024


def hashed(column: Column) -> Column:
    """A coordinate for a categorical column: equal values lie on one point, NULL at zero."""
    return F.when(column.isNotNull(), F.pmod(F.xxhash64(column), F.lit(1 << 31))).otherwise(0)


def _coordinates(docs: DataFrame, dimensions: dict[str, Column], ident: Column, weight: Column,
                 extra: list[Column]) -> DataFrame:
    """id, weight, a tie breaker, and every dimension scaled to 31 bits over its whole range."""
    names = [f"d{i}" for i in range(len(dimensions))]
    raw = docs.select(ident.alias("id"), weight.cast("bigint").alias("weight"), *extra,
                      *[c.cast("double").alias(n) for n, c in zip(names, dimensions.values())])
    raw = stored(raw, "shard-metadata")
    spans = raw.agg(*[f(n).alias(f"{k}_{n}") for n in names for k, f in (("lo", F.min), ("hi", F.max))]).first()
    scaled = []
    for n in names:
        lo, hi = spans[f"lo_{n}"], spans[f"hi_{n}"]
        width = (hi - lo) if lo is not None and hi > lo else 1.0
        scaled.append(F.coalesce(((F.col(n) - F.lit(lo or 0.0)) / width * ((1 << 31) - 1)).cast("bigint"), F.lit(0))
                      .alias(n))
    keep = [c for c in raw.columns if c not in names]
    return raw.select(*keep, F.pmod(F.xxhash64("id"), F.lit(1 << 32)).alias("tie"), F.array(*scaled).alias("point"))


def _cuts(rows: DataFrame, nodes: dict[int, dict]) -> None:
    """Set ``axis`` and ``cut`` of every node: its widest axis, cut at the weighted quantile.

    A cut is a pair of coordinate and tie breaker in one integer, so rows that
    share a coordinate (one source holding a third of the rows) are still
    divided evenly.  Each pass bins the open interval of every node at once
    and zooms into the bin that holds the quantile.
    """
    axes = len(rows.select("point").first().point)
    by_node = F.col("node").isin(list(nodes))
    spans = rows.where(by_node).groupBy("node").agg(
        F.sum("weight").alias("weight"),
        *[f(F.col("point")[a]).alias(f"{k}{a}") for a in range(axes) for k, f in (("lo", F.min), ("hi", F.max))])
    for r in spans.collect():
        n = nodes[r.node]
        n["axis"] = max(range(axes), key=lambda a: (r[f"hi{a}"] - r[f"lo{a}"], -a))
        n["goal"] = r.weight * (n["leaves"] // 2) / n["leaves"]
        n["fine"] = r.weight / 20_000
        n["lo"], n["hi"], n["below"] = r[f"lo{n['axis']}"] << 32, (r[f"hi{n['axis']}"] + 1 << 32) - 1, 0
    empty = [k for k, n in nodes.items() if "axis" not in n]
    for k in empty:
        nodes[k] |= {"axis": 0, "cut": 0}
    open_nodes = {k: n for k, n in nodes.items() if "cut" not in n}
    while open_nodes:
        lo, hi, width = (_lookup({k: f(n) for k, n in open_nodes.items()}) for f in (
            lambda n: n["lo"], lambda n: n["hi"], lambda n: (n["hi"] - n["lo"]) // BINS + 1))
        key = _key(_lookup({k: n["axis"] for k, n in open_nodes.items()}))
        placed = rows.where(F.col("node").isin(list(open_nodes))).select("node", "weight", key.alias("key"))
        bins = (placed.where(F.col("key").between(lo, hi))
                .groupBy("node", F.floor((F.col("key") - lo) / width).alias("bin"))
                .agg(F.sum("weight").alias("w"), F.min("key").alias("first"), F.max("key").alias("last")))
        goal = _lookup({k: n["goal"] - n["below"] for k, n in open_nodes.items()}, "double")
        upto = F.sum("w").over(Window.partitionBy("node").orderBy("bin"))
        crossing = (bins.withColumn("upto", upto).where((F.col("upto") >= goal) & (F.col("upto") - F.col("w") < goal)))
        found = {r.node: r for r in crossing.collect()}
        for k, n in list(open_nodes.items()):
            r = found.get(k)
            if r is None:  # the quantile is zero: everything goes right
                n["cut"] = n["lo"]
            elif r.first == r.last or r.w <= n["fine"]:
                before, after = n["below"] + r.upto - r.w, n["below"] + r.upto
                n["cut"] = r.first if n["goal"] - before < after - n["goal"] else r.last + 1
            else:
                n["below"] += r.upto - r.w
                n["lo"], n["hi"] = r.first, r.last
                continue
            del open_nodes[k]


def _lookup(values: dict[int, float], kind: str = "bigint") -> Column:
    """The value of the row's node, from a constant map."""
    return F.element_at(F.create_map(*[x for k, v in values.items() for x in (F.lit(k), F.lit(v).cast(kind))]),
                        F.col("node"))


def _key(axis: Column) -> Column:
    return F.shiftleft(F.element_at("point", (axis + 1).cast("int")), 32) + F.col("tie")


def kd_shards(docs: DataFrame, dimensions: dict[str, Column], weight: Column, ident: Column, *,
              shards: int | None = None, target_bytes: int | None = None, extra: list[Column] = (),
              rows_per_block: int = 16_384) -> DataFrame:
    """Put every row into a shard: id, weight, ``extra`` columns, shard and slot.

    Nodes are split at weighted medians (a quantile where the number of shards
    below a node is odd) along their widest dimension until each leaf holds about
    ``target_bytes``, or until there are ``shards`` leaves.  ``slot`` numbers
    a shard's rows without gaps from 0.  The driver holds one entry for each
    node of the tree.  NULL dimensions lie at zero; repeated ids are separate
    rows; an empty table gives an empty result.
    """
    rows = _coordinates(docs, dimensions, ident, weight, list(extra))
    total = rows.agg(F.sum("weight").alias("w"), F.count("*").alias("n")).first()
    leaves = shards or max(1, -(-(total.w or 0) // target_bytes))
    nodes = {1: {"leaves": leaves, "first": 0}}
    shard_of: dict[int, int] = {}
    rows = rows.withColumn("node", F.lit(1))
    while nodes and total.n:
        shard_of |= {k: n["first"] for k, n in nodes.items() if n["leaves"] == 1}
        nodes = {k: n for k, n in nodes.items() if n["leaves"] > 1}
        if not nodes:
            break
        _cuts(rows, nodes)
        right = _key(_lookup({k: n["axis"] for k, n in nodes.items()})) >= _lookup(
            {k: n["cut"] for k, n in nodes.items()})
        moved = F.when(right.isNull(), F.col("node")).otherwise(F.col("node") * 2 + right.cast("int"))
        rows = stored(rows.withColumn("node", moved), "shard-nodes")  # each level reads flat rows, not all levels' rules
        nodes = {2 * k + side: {"leaves": (n["leaves"] + side) // 2, "first": n["first"] + side * (n["leaves"] // 2)}
                 for k, n in nodes.items() for side in (0, 1)}
    placed = rows.withColumn("shard", (_lookup(shard_of) if shard_of else F.lit(0)).cast("int")).drop("node", "point")
    blocks = max(1, total.n // (leaves * rows_per_block))
    placed = placed.withColumn("block", F.pmod(F.col("tie"), F.lit(blocks)))
    return number_slots(placed).drop("tie", "block")


def number_slots(rows: DataFrame) -> DataFrame:
    """``slot``: the row's place in its shard, from a count of the blocks before it and its rank in the block."""
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "block").count()
              .select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("tie", "id"))
    return (rows.withColumn("place", place).join(starts, ["shard", "block"])
            .withColumn("slot", F.col("start") + F.col("place") - 1).drop("start", "place"))
