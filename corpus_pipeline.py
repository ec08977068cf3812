"""Prepare a document corpus for training: filter, deduplicate, mix and tokenize.

Each stage takes (spark, docs, folder) and returns the documents that it keeps, with their
columns as they were; the last returns their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.bpe import IDS, encode_documents, ids_of
from postsift.llm.columns import WORD, whole_text
from postsift.llm.exact_dedup import duplicate_classes
from postsift.llm.mixing import mix_sources
from postsift.llm.simhash import near_duplicates
from postsift.llm.toxicity import toxicity_score, train
from postsift.session import ship_package, stored

TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below ``TOXIC``, by a model trained on the labelled ones.

    A NULL text counts as empty, and repeated rows share a score.  Without labelled toxic documents all stay.
    """
    ship_package(spark)
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity_score(model, F.col("text")) < TOXIC)


def _keyed(docs: DataFrame) -> DataFrame:
    """``row_key``, doc_id, text and source of each row, and all columns but the text in ``rest``, whatever their names.

    Every row has a key of its own, as ids can repeat or be NULL; keys order by doc_id, NULL last.
    Stored, so that every later read sees the same keys.
    """
    key = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", F.monotonically_increasing_id().alias("row"))
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    return stored(docs.select(key.alias("row_key"), "doc_id", "text", "source", rest.alias("rest")), "keyed-documents")


def _columns(docs: DataFrame, within: str = "") -> list[Column]:
    """The columns of ``docs`` from rows of ``_keyed``, which may stand in the struct ``within``."""
    return [F.col(f"{within}text") if c == "text" else F.col(f"{within}rest").getField(c).alias(c) for c in docs.columns]


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of identical texts, the one with the smallest id.

    NULL and empty texts are one group.  Where ids tie, one of their rows stays.
    """
    return duplicate_classes(_keyed(docs), ident="row_key").where("kept").select(_columns(docs, "record."))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate component, the one with the smallest id.

    Texts without words, NULL included, are one component.  Where ids tie, one of their rows stays.
    """
    rows = _keyed(docs)
    kept = near_duplicates(rows, ident="row_key", words=3, distance=3).where("row_key.row = component_id.row")
    kept = kept.select(F.col("row_key.row").alias("kept_row"))
    return rows.join(kept, F.col("row_key.row") == F.col("kept_row"), "left_semi").select(_columns(docs))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the source mix takes them.

    A NULL source is a source of its own, and repeated rows count one by one.
    """
    words = F.regexp_count(whole_text(), F.lit(WORD))
    rows = _keyed(docs)
    taken = mix_sources(rows, words, carry=["row_key"]).where("copies > 0").select(
        F.col("row_key.row").alias("taken_row"), "copies")
    taken = rows.join(taken, F.col("row_key.row") == F.col("taken_row"))
    times = F.sequence(F.lit(1), F.col("copies").cast("int"))
    return taken.select("text", "rest", F.explode(times)).select(_columns(docs))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, ids and decoded text of every document of the mix."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), ids_of, IDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near-duplicates", drop_near_copies),
    ("source mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, folder)
