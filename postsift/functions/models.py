"""Pluggable model backends: instructions applied to text columns, and text embeddings.

An operator takes a :class:`Task` (instruction, model name, temperature,
output cap) and a backend:

* :class:`ExpressionBackend` maps the text column to an answer column inside
  the JVM (keyword rules, regex extraction, leading words).  It is
  deterministic, cheap and keeps the plan in whole-stage code generation.
* :class:`BatchBackend` wraps a picklable factory that builds one client per
  partition; the client maps a list of texts to replies.  It runs in
  ``mapInPandas`` with Arrow batches, which is where a real model plugs in.

Both produce the same reply columns: ``answer``, ``status`` (``ok``,
``skipped`` or ``error``), ``error``, ``prompt_tokens`` and
``completion_tokens``.  NULL or empty text is ``skipped`` with no call, and a
failing call affects only its own row.

Spark may evaluate an expression twice when a later filter reads it, but a
``mapInPandas`` stage runs once per input row; paid stages should still be
written out before they are read twice.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.session import ship_package

REPLY_FIELDS = [
    T.StructField("answer", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("prompt_tokens", T.LongType()),
    T.StructField("completion_tokens", T.LongType()),
]


@dataclass(frozen=True)
class Task:
    """What to ask: an instruction, a model name, a temperature and an output-token cap."""

    instruction: str
    model: str = "offline"
    temperature: float = 0.0
    max_tokens: int = 1000


@dataclass(frozen=True)
class Reply:
    answer: str | None
    prompt_tokens: int | None = None
    completion_tokens: int | None = None


@dataclass(frozen=True)
class ExpressionBackend:
    """``answer = fn(text)`` as a Spark column expression."""

    fn: Callable[[Column], Column]


@dataclass(frozen=True)
class BatchBackend:
    """``factory(task)`` returns a client ``list[str] -> list[Reply | str]``, built once per partition."""

    factory: Callable[[Task], Callable[[list[str]], list]]
    batch_size: int = 64


def approx_tokens(text: Column) -> Column:
    """A token estimate of about four characters per token."""
    return F.ceil(F.length(text) / F.lit(4.0)).cast("long")


def _skipped(text: Column) -> Column:
    return text.isNull() | (text == F.lit(""))


def _expression_reply(text: Column, task: Task, backend: ExpressionBackend) -> Column:
    answer = backend.fn(text)
    prompt = approx_tokens(F.concat(F.lit(task.instruction + "\n"), text))
    return F.when(_skipped(text), F.struct(
        F.lit(None).cast("string").alias("answer"), F.lit("skipped").alias("status"),
        F.lit(None).cast("string").alias("error"), F.lit(0).cast("long").alias("prompt_tokens"),
        F.lit(0).cast("long").alias("completion_tokens"),
    )).otherwise(F.struct(
        answer.alias("answer"), F.lit("ok").alias("status"), F.lit(None).cast("string").alias("error"),
        prompt.alias("prompt_tokens"), approx_tokens(answer).alias("completion_tokens"),
    ))


def _call_rows(client, texts: list[str], task: Task) -> list[tuple]:
    """Call the client on a batch; if the batch fails, call row by row so one failure stays on its row."""
    def as_reply(r) -> Reply:
        return r if isinstance(r, Reply) else Reply(None if r is None else str(r))

    def ok(text: str, r: Reply) -> tuple:
        prompt = r.prompt_tokens if r.prompt_tokens is not None else math.ceil(len(task.instruction + text) / 4)
        out = r.completion_tokens
        if out is None:
            out = math.ceil(len(r.answer or "") / 4)
        return (r.answer, "ok", None, int(prompt), int(out))

    try:
        replies = [as_reply(r) for r in client(texts)]
        if len(replies) != len(texts):
            raise ValueError(f"{len(replies)} replies for {len(texts)} texts")
        return [ok(t, r) for t, r in zip(texts, replies)]
    except Exception:  # a batch failure is retried per row to isolate the bad row
        out = []
        for t in texts:
            try:
                out.append(ok(t, as_reply(client([t])[0])))
            except Exception as e:  # the row keeps its error; the rest of the partition goes on
                out.append((None, "error", f"{type(e).__name__}: {e}", None, None))
        return out


def model_map(df: DataFrame, text_col: str, task: Task, backend, out: str = "reply") -> DataFrame:
    """Add a reply struct column ``out`` for ``text_col`` under ``task``; other columns unchanged."""
    if isinstance(backend, ExpressionBackend):
        return df.withColumn(out, _expression_reply(F.col(text_col), task, backend))
    if not isinstance(backend, BatchBackend):
        raise TypeError("backend must be an ExpressionBackend or a BatchBackend")
    ship_package(df.sparkSession)
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.StructType(REPLY_FIELDS))])
    factory, size = backend.factory, backend.batch_size

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = None
        for pdf in batches:
            texts = pdf[text_col]
            replies: list = [None] * len(pdf)
            todo = [i for i, t in enumerate(texts) if isinstance(t, str) and t != ""]
            if todo and client is None:
                client = factory(task)
            for start in range(0, len(todo), size):
                chunk = todo[start:start + size]
                for i, r in zip(chunk, _call_rows(client, [texts.iloc[i] for i in chunk], task)):
                    replies[i] = r
            rows = [
                dict(zip(["answer", "status", "error", "prompt_tokens", "completion_tokens"], r)) if r else
                {"answer": None, "status": "skipped", "error": None, "prompt_tokens": 0, "completion_tokens": 0}
                for r in replies
            ]
            res = pdf.copy()
            res[out] = rows
            yield res

    return df.mapInPandas(run, schema)


def reply_columns(df: DataFrame, out: str = "reply") -> DataFrame:
    """Flatten a reply struct into its columns."""
    return df.select(*[c for c in df.columns if c != out], *[F.col(f"{out}.{f.name}").alias(f.name)
                                                             for f in REPLY_FIELDS])


# ----------------------------------------------------------- embeddings

QUERY_PREFIX = "search_query: "
DOCUMENT_PREFIX = "search_document: "


_WORD = re.compile(r"[^\W_]+")


def _hashing_vectors(texts: pd.Series, dim: int) -> pd.Series:
    """Signed feature hashing of lower-cased words (CRC-32), scaled to unit length, one array per text."""
    out = []
    for text in texts:
        vec = np.zeros(dim, dtype=np.float64)
        words = _WORD.findall(text.lower()) if isinstance(text, str) else []
        if words:
            codes = np.fromiter((zlib.crc32(w.encode("utf-8")) for w in words), dtype=np.uint64, count=len(words))
            signs = np.where((codes >> np.uint64(31)) & np.uint64(1), -1.0, 1.0)
            np.add.at(vec, (codes % np.uint64(dim)).astype(np.int64), signs)
        length = np.sqrt((vec * vec).sum())
        out.append((vec / length if length > 0 else vec).astype(np.float32))
    return pd.Series(out)


@dataclass(frozen=True)
class HashingEmbedder:
    """Offline embedding: signed feature hashing of lower-cased words, scaled to unit length.

    Deterministic.  Query and document modes prepend different task prefixes,
    as retrieval embedding models do.  The hashing runs on Arrow batches with
    NumPy: a word is hashed once, where a column expression would need one
    pass over the words per dimension.
    """

    dim: int = 32

    def column(self, text: Column, mode: str = "document") -> Column:
        prefix = QUERY_PREFIX if mode == "query" else DOCUMENT_PREFIX
        dim = self.dim

        @F.pandas_udf(T.ArrayType(T.FloatType()))
        def vectors(texts: pd.Series) -> pd.Series:
            return _hashing_vectors(texts, dim)

        return vectors(F.concat(F.lit(prefix), F.coalesce(text, F.lit(""))))

    def add(self, df: DataFrame, text_col: str, mode: str, out: str) -> DataFrame:
        """Add the embedding of ``text_col`` as column ``out``."""
        ship_package(df.sparkSession)
        return df.withColumn(out, self.column(F.col(text_col), mode))


@dataclass(frozen=True)
class BatchEmbedder:
    """A user embedding model: ``factory(mode)`` returns ``list[str] -> array (n, dim)``, built per partition."""

    factory: Callable[[str], Callable[[list[str]], np.ndarray]]
    dim: int = 32
    options: dict = field(default_factory=dict)


def embed(df: DataFrame, text_col: str, embedder, mode: str = "document", out: str = "embedding") -> DataFrame:
    """Add ``out`` (``array<float>``) holding the embedding of ``text_col`` in ``mode`` (query or document)."""
    if isinstance(embedder, HashingEmbedder):
        return embedder.add(df, text_col, mode, out)
    if not isinstance(embedder, BatchEmbedder):
        raise TypeError("embedder must be a HashingEmbedder or a BatchEmbedder")
    ship_package(df.sparkSession)
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.ArrayType(T.FloatType()))])
    factory = embedder.factory

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = None
        for pdf in batches:
            if model is None:
                model = factory(mode)
            texts = pdf[text_col].fillna("").astype(str).tolist()
            vecs = np.asarray(model(texts), dtype=np.float32) if texts else np.zeros((0, embedder.dim), np.float32)
            res = pdf.copy()
            res[out] = list(vecs)
            yield res

    return df.mapInPandas(run, schema)


def vector_text(vec: Column) -> Column:
    """A vector as the text ``[x1,x2,...]`` stored in the catalog tables."""
    return F.to_json(vec)


__all__ = ["Task", "Reply", "ExpressionBackend", "BatchBackend", "model_map", "reply_columns", "approx_tokens",
           "HashingEmbedder", "BatchEmbedder", "embed", "vector_text", "REPLY_FIELDS"]
