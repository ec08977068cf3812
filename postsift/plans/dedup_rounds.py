"""Duplicate removal by a judge that sees a bounded number of posts at a time.

One prompt cannot hold every post of a large duplicate block, so each round
cuts every block's surviving posts into chunks of at most ``max_rows`` posts
and ``max_chars`` characters, shows each chunk to the judge, and keeps the
posts it lists.  A hash of the post and the round first deals a hot block over
many tasks, which then cut their share.  Survivors of a block are judged again in the next round
until the block fits one chunk or ``rounds`` is reached.  Single posts never
reach the judge.  Each round is checkpointed, so a lost executor redoes one
round, not the whole chain.

A judge is a function ``pandas.DataFrame -> list[int]``: it receives a chunk
(``post_url``, ``post_text``, numbered from 0 in post_url order) and returns
the indices to keep; an empty or failing answer keeps the whole chunk.  The
default offline judge keeps the most informative post (the longest text) of
each chunk, which is the survivor rule the model is asked to apply to posts
telling one story.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.session import scratch_root, ship_package

Judge = Callable[[pd.DataFrame], list]

_OUT = T.StructType([
    T.StructField("block", T.StringType()),
    T.StructField("post_url", T.StringType()),
    T.StructField("kept", T.BooleanType()),
    T.StructField("judged", T.BooleanType()),
])


def longest_post(chunk: pd.DataFrame) -> list:
    """Offline judge: the index of the longest text (ties: first in order)."""
    lengths = chunk["post_text"].fillna("").str.len().to_numpy()
    return [int(lengths.argmax())] if len(lengths) else []


def _judge_chunks(judge: Judge):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("post_url").reset_index(drop=True)
        judged = len(pdf) > 1
        keep = set(range(len(pdf)))
        if judged:
            try:
                picked = {int(i) for i in judge(pdf[["post_url", "post_text"]]) if 0 <= int(i) < len(pdf)}
            except Exception:  # a failing judge keeps the chunk, as an invalid answer does
                picked = set()
            keep = picked or keep
        return pd.DataFrame({"block": pdf["block"], "post_url": pdf["post_url"],
                             "kept": [i in keep for i in range(len(pdf))], "judged": judged})
    return run


#: Chunks that one task cuts in one piece.
CHUNKS_PER_SHARE = 256


def _chunked(alive: DataFrame, turn: int, max_rows: int, max_chars: int) -> DataFrame:
    """``alive`` with the ``chunk`` of each post, and ``last`` where its block fits one chunk.

    Posts stand in a row by a hash, which is cut after every ``max_rows`` posts and at every multiple of
    ``max_chars``; a post across such a multiple is a chunk of its own.
    """
    size = F.length("post_text")
    blocks = alive.groupBy("block").agg(F.count("*").alias("n"), F.sum(size).alias("chars"))
    per_share = F.greatest(F.col("n") / max_rows, F.col("chars") / max_chars) / CHUNKS_PER_SHARE
    blocks = blocks.select("block", F.greatest(F.lit(1), F.ceil(per_share)).cast("long").alias("shares"),
                           ((F.col("n") <= max_rows) & (F.col("chars") <= max_chars)).alias("last"))
    row = Window.partitionBy("block", "share").orderBy("place", "post_url")
    dealt = alive.join(blocks, "block").withColumn("place", F.xxhash64("post_url", F.lit(turn))) \
        .withColumn("share", F.pmod(F.xxhash64("place"), F.col("shares"))) \
        .withColumn("number", F.row_number().over(row) - 1) \
        .withColumn("end", F.sum(size).over(row.rowsBetween(Window.unboundedPreceding, 0)))
    first, final = (F.floor(at / max_chars) for at in (F.col("end") - size, F.greatest(F.col("end") - 1, F.lit(0))))
    alone = F.when((size > 0) & (first != final), F.col("post_url"))
    chunk = F.struct("share", F.floor(F.col("number") / max_rows), F.when(size > 0, first).otherwise(final), alone)
    return dealt.withColumn("chunk", F.to_json(chunk)).drop("shares", "place", "share", "number", "end")


def dedup_rounds(posts: DataFrame, blocks: DataFrame, judge: Judge = longest_post, max_rows: int = 10,
                 rounds: int = 3, max_chars: int = 40_000) -> DataFrame:
    """Per post of a block: ``block, post_url, kept, rounds_judged``.

    ``posts`` holds ``post_url, post_text``; ``blocks`` maps ``post_url`` to
    ``block``.  Posts outside any block are not returned.
    """
    scratch_root(posts.sparkSession)
    ship_package(posts.sparkSession)
    texts = posts.select("post_url", F.coalesce("post_text", F.lit("")).alias("post_text"))
    alive = blocks.select("post_url", "block").join(texts, "post_url") \
        .withColumn("rounds_judged", F.lit(0)).checkpoint()
    done = None
    for r in range(rounds):
        staged = _chunked(alive, r, max_rows, max_chars)
        verdicts = staged.select("block", "chunk", "post_url", "post_text").groupBy("block", "chunk") \
            .applyInPandas(_judge_chunks(judge), _OUT)
        step = staged.join(verdicts, ["block", "post_url"]).select(
            "post_url", "block", "post_text", "kept", "last",
            (F.col("rounds_judged") + F.col("judged").cast("int")).alias("rounds_judged")).checkpoint()
        dropped = step.filter(~F.col("kept")).select("block", "post_url", F.lit(False).alias("kept"), "rounds_judged")
        finished = step.filter(F.col("kept") & F.col("last")).select(
            "block", "post_url", F.lit(True).alias("kept"), "rounds_judged")
        out = dropped.unionByName(finished)
        done = out if done is None else done.unionByName(out)
        alive = step.filter(F.col("kept") & ~F.col("last")).select(
            "post_url", "block", "post_text", "rounds_judged")
    rest = alive.select("block", "post_url", F.lit(True).alias("kept"), "rounds_judged")
    return done.unionByName(rest)


__all__ = ["dedup_rounds", "longest_post"]
