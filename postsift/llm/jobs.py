"""Corpus jobs over a folder of tables: each reads ``documents`` whole and returns one row per document."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.bit_sliced import top_k
from postsift.llm.bpe import encode_documents
from postsift.llm.collocations import mine_collocations
from postsift.llm.columns import WORD, whole_text
from postsift.llm.exact_dedup import duplicate_classes
from postsift.llm.hard_negatives import mine_hard_negatives
from postsift.llm.language_model import score_texts
from postsift.llm.mixing import mix_sources
from postsift.llm.personal_data import BASE, find_personal_data, span_list
from postsift.llm.query_blocks import quantised, vector_rows
from postsift.llm.sharding import hashed, kd_shards
from postsift.llm.simhash import near_duplicates
from postsift.llm.similarity_digest import compare_edits
from postsift.llm.token_files import read_token_index, write_token_files
from postsift.llm.toxicity import score_documents, train
from postsift.session import fresh_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def word_count(text: str = "text"):
    return F.regexp_count(whole_text(text), F.lit(WORD))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near-equal bytes, each holding documents of similar age, source, language and length."""
    docs = _documents(spark, folder)
    size = F.octet_length(whole_text()) + 1
    found = kd_shards(
        docs, {"doc_id": F.col("doc_id"), "source": hashed(F.col("source")), "lang": hashed(F.col("lang")),
               "length": F.log(size.cast("double"))},
        size, F.col("doc_id"), shards=8, extra=[F.crc32(whole_text()).alias("text_crc32")])
    return found.select(F.col("id").alias("doc_id"), F.col("weight").alias("size"), "text_crc32",
                        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of identical texts; the row with the largest doc_id stays."""
    return duplicate_classes(_documents(spark, folder), keep="largest").drop("record")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, and how much of each kind."""
    found = find_personal_data(_documents(spark, folder))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *[count(k) for k in BASE], F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components: fingerprints of 3-word shingles within 3 bits."""
    found = near_duplicates(_documents(spark, folder), words=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2 and 1 in turn."""
    mixed = mix_sources(_documents(spark, folder), word_count(), weights=(5, 2, 1), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def digest_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Similarity digests, and how well they recognise a text of which half is replaced."""
    return compare_edits(_documents(spark, folder))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as coded token files, read them back and return each document's place and checksum."""
    path = fresh_dir(spark, "token-files")
    write_token_files(_documents(spark, folder), path, _tokenizer("byte_bpe_50k.json"), end_id=0)
    return read_token_index(spark, path)


def _digests(tokenizer, ids: bytes) -> tuple[int, str, str]:
    return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(tokenizer.decode(ids).encode()).hexdigest()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word-level BPE ids of all documents and the texts they decode to, as digests."""
    return encode_documents(_documents(spark, folder), _tokenizer("word_bpe_49k.json"), _digests,
                            {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"})


def _fold(parts: int):
    """A fixed fold of a document: the checksum of its id modulo ``parts``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three folds out of four."""
    docs = _documents(spark, folder)
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet").where(_fold(4) != 2))
    scored = score_documents(docs, model)
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Bigram log-probabilities of every document, learned from six folds out of seven."""
    scored = score_texts(_documents(spark, folder), _fold(7) != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every 50th vector with all others, in whole 256ths."""
    rows = vector_rows(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", quantised(F.col("embedding"), 256))
    return top_k(rows, rows.where(F.col("id") % 50 == 0), k=5)


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of another label that score 80 to 100% of a positive's score, for every 100th vector.

    Every seventh row gets the next label first, as noise that mining has to bear.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = vector_rows(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", quantised(F.col("embedding"), 256), label)
    return mine_hard_negatives(rows, rows.where(F.col("id") % 100 == 0))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most tightly bound phrases of each language."""
    return mine_collocations(_documents(spark, folder))
