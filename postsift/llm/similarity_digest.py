"""Similarity digests: a text's statistically improbable features in a chain of Bloom filters."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.llm.columns import partitions_for, restored_id, whole_id, whole_text
from postsift.session import ship_package

WINDOW = 32
#: Windows of this many bytes describe what is too short for the long ones.  Texts up to ``SHORT_TEXT`` bytes keep
#: all of them, longer texts a share that falls with the square of their length.
SHORT_WINDOW, SHORT_TEXT = 8, 64
#: Neighbouring windows among which the rarest wins, and the wins that make it a feature.
NEIGHBOURS, WINS = 32, 8
FILTER_BITS, FEATURES, HASHES = 2048, 160, 5
#: Entropies in 1/1000 of the largest possible; windows below the floor (runs, rulers) are never features.
FLOOR = 300
#: Bytes of text handled at once.
SLICE = 1 << 20


def window_entropy(data: np.ndarray, width: int) -> np.ndarray:
    """Shannon entropy of every window of ``width`` bytes, scaled to 0..1000.

    Sliding by one byte changes two counts only: of the byte that leaves and
    of the one that enters.
    """
    n = len(data)
    if n < width:
        return np.zeros(0, np.int64)
    before, after = np.zeros(n, np.uint8), np.zeros(n, np.uint8)  # equal bytes among the width - 1 on either side
    for k in range(1, width):
        same = data[k:] == data[:-k]
        before[k:] += same
        after[:-k] += same
    counts = np.arange(width + 2)
    term = np.round(counts * np.log2(np.maximum(counts, 1)) * (1 << 20)).astype(np.int64)
    enters = term[before + 1] - term[before]
    leaves = term[after + 1] - term[after]
    first = term[np.bincount(data[:width])].sum() if width else 0
    total = first + np.r_[0, np.cumsum(enters[width:] - leaves[:n - width])]
    bits = np.log2(width) - total / (width * (1 << 20))
    return np.clip(np.round(bits / np.log2(width) * 1000), 0, 1000).astype(np.int64)


def rarity() -> np.ndarray:
    """Rank of each entropy, lower for rarer windows.

    Windows of running text have an entropy around three quarters of the maximum; the
    further above or below, the less probable.  What lies below ``FLOOR`` has no rank.
    """
    level = np.arange(1001)
    rank = 1000 - np.abs(level - 800)
    return np.where(level < FLOOR, 1 << 20, rank)


RARITY = rarity()


def _features(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, text) of the improbable windows of texts that lie one after another."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    rank = RARITY[window_entropy(data, WINDOW)]
    n = len(rank)
    rank = np.where(text[:n] == text[WINDOW - 1:], rank, 1 << 20)  # windows stay in one text
    best = (rank << 32 | np.arange(n)).astype(np.int64)
    best = np.r_[np.full(NEIGHBOURS - 1, 1 << 60), best, np.full(NEIGHBOURS - 1, 1 << 60)]
    reach = 1
    while reach < NEIGHBOURS:
        best = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    won = best[best >> 32 < 1 << 20] & 0xFFFFFFFF
    at = np.flatnonzero(np.bincount(won, minlength=n) >= WINS)
    return at, text[at]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hashed(windows: np.ndarray) -> np.ndarray:
    """Hash each row of bytes."""
    hashed = np.full(len(windows), 0x9E3779B97F4A7C15, np.uint64)
    for column in range(0, windows.shape[1], 8):
        hashed = _mixed(hashed ^ np.ascontiguousarray(windows[:, column:column + 8]).view("<u8")[:, 0])
    return hashed


def _short_features(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(position, text, hash) of the short windows that are kept, at least one for each text.

    A window is kept when its hash lies below a limit that falls with the length of the text.  So what a
    long text keeps, a shorter one with the same window keeps as well.
    """
    text = np.repeat(np.arange(len(sizes)), sizes)
    n = len(data) - SHORT_WINDOW + 1
    hashed = _mixed(np.ndarray((n,), "<u8", data.tobytes(), strides=(1,)) ^ np.uint64(0xA0761D6478BD642F))
    inside = text[:n] == text[SHORT_WINDOW - 1:]
    hashed[~inside] = np.iinfo(np.uint64).max
    least = np.minimum.reduceat(hashed, np.cumsum(sizes) - sizes)
    limit = np.minimum(1.0, (SHORT_TEXT / sizes) ** 2) * 2.0 ** 32
    at = np.flatnonzero(inside & (((hashed >> np.uint64(32)) < limit[text[:n]]) | (hashed == least[text[:n]])))
    _, first = np.unique(np.stack([text[at].astype(np.uint64), hashed[at]]), axis=1, return_index=True)
    at = at[np.sort(first)]
    return at, text[at], hashed[at]


def _filters(hashed: np.ndarray, text: np.ndarray, texts: int) -> list[np.ndarray]:
    """Insert each hash into its text's current filter; a full filter starts the next one."""
    per_text = np.bincount(text, minlength=texts)
    chain = -(-per_text // FEATURES)
    order = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    row = (np.cumsum(chain) - chain)[text] + order // FEATURES
    bits = np.zeros((int(chain.sum()), FILTER_BITS), bool)
    for i in range(HASHES):
        bits[row, ((hashed >> np.uint64(11 * i)) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
    return np.split(np.packbits(bits, axis=1), np.cumsum(chain)[:-1])


def _digests(part: list[bytes]) -> list[np.ndarray]:
    part = [bytes(SHORT_WINDOW - 1) + t for t in part]  # so that the first windows hold one byte, two bytes and so on
    data, sizes = np.frombuffer(b"".join(part), np.uint8), np.fromiter(map(len, part), np.int64, len(part))
    short_at, short_text, short = _short_features(data, sizes)
    if len(data) < WINDOW:
        return _filters(short, short_text, len(part))
    at, text = _features(data, sizes)
    long = _hashed(np.lib.stride_tricks.sliding_window_view(data, WINDOW)[at])
    order = np.argsort(np.concatenate([at, short_at]), kind="stable")
    return _filters(np.concatenate([long, short])[order], np.concatenate([text, short_text])[order], len(part))


def digests(texts: list[bytes]) -> list[np.ndarray]:
    """The filters of each text, one row of bytes per filter; an empty text has none."""
    out: list[np.ndarray] = [np.zeros((0, FILTER_BITS // 8), np.uint8)] * len(texts)
    filled = [i for i, t in enumerate(texts) if t]
    at = 0
    while at < len(filled):
        stop, size = at, 0
        while stop < len(filled) and (stop == at or size + len(texts[filled[stop]]) <= SLICE):
            size += len(texts[filled[stop]])
            stop += 1
        for i, rows in zip(filled[at:stop], _digests([texts[i] for i in filled[at:stop]])):
            out[i] = rows
        at = stop
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Overlap of two digests from 0 to 1.

    Each filter of the shorter chain counts its best match in the other, weighted by its
    bits.  The overlap that two unrelated filters have by chance counts as 0, and
    the most that their bits allow as 1.  Two empty texts are alike.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    x, y = np.unpackbits(a, axis=1).astype(np.float32), np.unpackbits(b, axis=1).astype(np.float32)
    in_a, in_b = x.sum(1)[:, None], y.sum(1)[None, :]
    chance = in_a * in_b / FILTER_BITS
    score = np.clip((x @ y.T - chance) / np.maximum(np.minimum(in_a, in_b) - chance, 1), 0, 1).max(1)
    return float(np.clip((score * in_a[:, 0]).sum() / in_a.sum(), 0, 1))


def digest_text(rows: np.ndarray) -> str:
    """A digest as hexadecimal text, its filters one after another."""
    return rows.tobytes().hex()


def digest(text: Column) -> Column:
    """The digest of a text column; NULL counts as an empty text."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([digest_text(d) for d in digests([t.encode() for t in texts])], dtype=object)

    return of(F.coalesce(text, F.lit("")))


def _steps(value: Column, cuts: list[int]) -> Column:
    """How many of the rising ``cuts`` lie at or below ``value``, found in two steps."""
    if not cuts:
        return F.lit(0)
    width = max(1, int(len(cuts) ** 0.5))
    groups = [cuts[i:i + width] for i in range(0, len(cuts), width)]
    below = lambda xs: F.size(F.filter(xs, lambda x: x <= value))
    long = lambda xs: F.array(*[F.lit(x).cast("bigint") for x in xs])
    group = F.greatest(below(long([g[0] for g in groups])) - 1, F.lit(0))
    return group * width + below(F.element_at(F.array(*[long(g) for g in groups]), group + 1))


def with_next(docs: DataFrame, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """id and text, so dealt and sorted that each row follows the one with the next smaller id.

    Rows go to id ranges; the largest row of each range also goes to the next range (that
    of the last to the first), marked as ``lead``.  Within a partition the rows
    of a range (``part``) are in rising order of id, after their lead; rows with one id are ordered by text.
    """
    ids = docs.select(whole_id(ident).alias("id"), whole_text(text).alias("text"))
    total = ids.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("id").alias("n")).first()
    parts = partitions_for(total.bytes, docs) if total.n else 1
    cuts = sorted({int(x) for x in ids.approxQuantile("id", [i / parts for i in range(1, parts)], 0.1 / parts)}
                  if parts > 1 and total.n else set())
    part = _steps(F.col("id"), cuts)
    tops = sorted((r.part, r.top) for r in ids.groupBy(part.alias("part")).agg(F.max("id").alias("top")).collect())
    after = {p: tops[(i + 1) % len(tops)][0] for i, (p, _) in enumerate(tops)}
    own = F.struct(F.lit(1).alias("own"), F.col("part"))
    if not tops:
        return ids.select(F.lit(1).alias("own"), F.lit(0).alias("part"), "id", "text")
    ends = F.create_map(*[x for p, t in tops for x in (F.lit(p), F.struct(
        F.lit(t).cast("bigint").alias("top"), F.lit(after[p]).alias("to")))])
    end = F.element_at(ends, F.col("part"))
    copies = F.when(F.col("id") == end["top"], F.array(own, F.struct(F.lit(0).alias("own"), end["to"].alias("part"))))
    dealt = ids.withColumn("part", part).withColumn("copy", F.explode(F.coalesce(copies, F.array(own))))
    return (dealt.select("copy.own", "copy.part", "id", "text").repartition(parts, "part")
            .sortWithinPartitions("part", "own", "id", "text"))


def compare_edits(docs: DataFrame, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """How far a digest still recognises a half-replaced text, and how it likes an unrelated one.

    Each text is compared with an edit of itself, whose second half is
    replaced by the beginning of the next document in falling order of id (the last document
    takes the first), and with that next document.  Returns ident, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next.
    """
    ship_package(docs.sparkSession)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, last_digest = "", None
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at:at + 500]
                texts, own = rows["text"].tolist(), rows["own"].tolist()
                plain = digests([t.encode() for t in texts])
                others = [last, *texts[:-1]]
                edited = [t[:len(t) - len(t) // 2] + o[:len(t) // 2] for t, o in zip(texts, others)]
                raw = [e.encode() for e in edited]
                changed = digests(raw)
                before = [last_digest, *plain[:-1]]
                yield pd.DataFrame([
                    (i, len(t), hashlib.sha256(e).hexdigest(), digest_text(p), digest_text(c), likeness(p, c), likeness(p, b))
                    for i, t, e, p, c, b, o in zip(rows["id"], texts, raw, plain, changed, before, own) if o
                ], columns=schema.names)
                last, last_digest = texts[-1], plain[-1]

    schema = T.StructType([
        T.StructField(ident, T.LongType()), T.StructField("n_chars", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")],
        T.StructField("near_edited", T.DoubleType()), T.StructField("near_next", T.DoubleType())])
    return with_next(docs, ident, text).mapInPandas(compare, schema).select(restored_id(ident), *schema.names[1:])
