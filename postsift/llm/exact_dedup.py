"""Exact duplicates by sorting the texts themselves."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.llm.columns import partitions_for, whole_text
from postsift.session import stored

#: Characters of a text by which it is sorted before its digest.
SPLITTER_CHARS = 32


def duplicate_classes(docs: DataFrame, ident: str = "doc_id", text: str = "text", *, keep: str = "smallest",
                      normalise: Callable[[Column], Column] | None = None) -> DataFrame:
    """One row per document: ident, keep_id, group_size, kept, text_sha256, and ``record`` with the whole input row.

    Texts are range-partitioned by sampled splitters and sorted, so equals lie
    side by side and are compared in full.  Splitters hold the first characters of a text and its
    digest, so that no whole text is sampled.  A text whose copies outweigh a
    partition is dealt over several; there are at most as many such texts as
    partitions, and their totals come from a count of SHA-256 digests.
    NULL counts as an empty text.  ``keep`` names the identifier that stays,
    'smallest' or 'largest'; rows that repeat it stay together.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    body = whole_text(text)
    body = normalise(body) if normalise else body
    digest = F.sha2(body, 256)
    weights = stored(docs.select(F.col(ident).alias("id"), digest.alias("sha"),
                                 (F.octet_length(body) + 64).alias("weight")), "text-digests")
    total = weights.agg(F.sum("weight")).first()[0] or 0
    parts = partitions_for(total, docs)
    share = total / parts
    heavy = weights.groupBy("sha").agg(F.sum("weight").alias("weight"), pick("id").alias("heavy_keep"),
                                       F.count("*").alias("heavy_size")).where(F.col("weight") > share)
    heavy_rows = heavy.collect()  # at most one for each partition
    heavy = docs.sparkSession.createDataFrame(heavy_rows, heavy.schema).select(
        "sha", "heavy_keep", "heavy_size", F.ceil(F.col("weight") / share * 4).cast("int").alias("salts"))

    others = F.struct(*[F.col(c) for c in docs.columns if c != text or normalise])
    rows = docs.select(F.col(ident).alias("id"), body.alias("body"), F.col(text).isNull().alias("none"),
                       digest.alias("sha"), others.alias("others"))
    rows = rows.join(F.broadcast(heavy), "sha", "left")
    salt = F.when(F.col("salts").isNotNull(), F.pmod(F.xxhash64("id"), F.col("salts"))).otherwise(0)
    place = ["start", "sha", "salt"]
    ranged = rows.withColumn("salt", salt).withColumn("start", F.substring("body", 1, SPLITTER_CHARS)).repartitionByRange(parts, *place)
    equals = Window.partitionBy(*place, "body")
    found = ranged.select("*", pick("id").over(equals).alias("near_keep"), F.count("*").over(equals).alias("near_size"))
    keep_id = F.coalesce("heavy_keep", "near_keep")
    original = F.when(~F.col("none"), F.col("body"))
    record = F.struct(*[original.alias(c) if c == text and not normalise else F.col("others").getField(c).alias(c)
                        for c in docs.columns])
    return found.select(F.col("id").alias(ident), keep_id.alias("keep_id"),
                        F.coalesce("heavy_size", "near_size").alias("group_size"),
                        F.col("id").eqNullSafe(keep_id).alias("kept"), F.col("sha").alias("text_sha256"),
                        record.alias("record"))
