"""Near-duplicates by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.llm.columns import partitions_for, whole_text
from postsift.session import scratch_root, ship_package, stored

BITS = 64
SEED = 42
#: Memory that one fingerprint takes while the buckets of a partition are compared.
BUCKET_ROW_BYTES = 128


def text_fingerprint(text: str, words: int) -> int:
    """64 bits, each set when more than half of the shingle hashes have it set.

    Words are split at the space and the ASCII controls 9 to 13, with A-Z
    lower-cased; a text of fewer than ``words`` words is one shingle, and a text
    without words has fingerprint zero.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    data = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(words, len(tokens))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], SEED) for a, b in zip(starts.tolist(), ends[k - 1:].tolist())), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """The SimHash fingerprint of a text column as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((text_fingerprint(t, words) for t in texts), np.uint64, len(texts)).view(np.int64))

    return of(text)


def covering_masks(distance: int) -> list[int]:
    """2^(distance+1) - 1 bit masks, one of which keeps none of any ``distance`` given bit positions.

    Every position has a nonzero vector of distance + 1 bits, and mask v keeps
    the positions whose vector has an odd inner product with v.  Any ``distance`` vectors
    have a common orthogonal v, so two fingerprints that differ at these
    positions agree under mask v.
    """
    size = (1 << distance + 1) - 1
    vectors = [1 + i % size for i in range(BITS)]
    return [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, size + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bits fingerprints differ; unsigned, as the bit count of a negative number is that of its absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def bucket_links(values: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is within ``distance`` bits in one bucket: a spanning forest, not all pairs."""
    left = values
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = differing_bits(left, at) <= distance
            if near.any():
                found = left[near]
                left = left[~near]
                queue.extend(found)
                yield from ((int(at), int(x)) for x in found)


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp`` that connect all within ``distance`` bits.

    Each fingerprint goes to one bucket of each mask's table.  A bucket holds
    distinct fingerprints that agree in about half of their bits, however many copies a text has.
    """
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key"))
                       for i, m in enumerate(covering_masks(distance))])
    keyed = prints.select("fp", F.explode(tables).alias("t")).select("fp", "t.table", "t.key")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(b["table"].to_numpy(), b["key"].to_numpy(), b["fp"].to_numpy()) for b in batches]
        if not rows:
            return
        table, key, fp = (np.concatenate(c) for c in zip(*rows))
        order = np.lexsort((fp, key, table))
        table, key, fp = table[order], key[order], fp[order]
        first = np.flatnonzero(np.r_[True, (table[1:] != table[:-1]) | (key[1:] != key[:-1])])
        size = np.diff(np.r_[first, len(fp)])
        two = first[size == 2]
        near = two[differing_bits(fp[two], fp[two + 1]) <= distance]
        yield pd.DataFrame({"a": fp[near], "b": fp[near + 1]})
        found = [x for i, n in zip(first[size > 2], size[size > 2]) for x in bucket_links(fp[i:i + n], distance)]
        yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    parts = partitions_for(prints.count() * len(covering_masks(distance)) * BUCKET_ROW_BYTES, prints)
    return keyed.repartition(parts, "table", "key").mapInPandas(link, "a long, b long").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, label`` for every node of an undirected edge list ``a, b``; label = smallest node.

    Each round sets a node's label to the smallest label among itself and its
    neighbours, then jumps to its label's label, until no label changes.
    Labels only ever fall, so the rounds end.  Rounds are checkpointed so the
    plan stays short and a lost executor recomputes one round only.
    """
    scratch_root(edges.sparkSession)
    e = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    e = e.checkpoint()
    labels = (
        e.groupBy("a").agg(F.min("b").alias("mb"))
        .select(F.col("a").alias("node"), F.least("a", "mb").alias("label"))
        .checkpoint()
    )
    changed = True
    while changed:
        nb = e.join(labels.select(F.col("node").alias("b"), F.col("label").alias("lb")), "b") \
            .groupBy(F.col("a").alias("node")).agg(F.min("lb").alias("lb"))
        hooked = labels.join(nb, "node").select("node", F.least("label", "lb").alias("label"))
        jumped = hooked.join(hooked.select(F.col("node").alias("label"), F.col("label").alias("l2")), "label", "left") \
            .select("node", F.least("label", F.coalesce("l2", "label")).alias("label")).checkpoint()
        changed = jumped.join(labels.select("node", F.col("label").alias("old")), "node") \
            .filter(F.col("label") != F.col("old")).limit(1).count() > 0
        labels = jumped
    return labels


def near_duplicates(docs: DataFrame, ident: str = "doc_id", text: str = "text", *, words: int = 3,
                    distance: int = 3) -> DataFrame:
    """One row per document: ident, fingerprint (long) and component_id.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits; component_id is the smallest id that links lead to.  Equal fingerprints are
    merged before any comparison.  A NULL text counts as empty; texts
    without words are linked with each other; repeated rows share a component.
    """
    ship_package(docs.sparkSession)
    rows = stored(docs.select(F.col(ident).alias("id"), fingerprint(whole_text(text), words).alias("fp")), "fingerprints")
    prints = stored(rows.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    labels = connected_components(fingerprint_links(prints, distance))
    groups = prints.join(labels, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("label", "fp").alias("label"))
    smallest = groups.groupBy("label").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "label").select("fp", "component_id")
    return rows.join(named, "fp").select(F.col("id").alias(ident), F.col("fp").alias("fingerprint"), "component_id")
