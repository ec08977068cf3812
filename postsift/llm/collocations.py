"""Phrases whose words occur together more often than apart, counted from windows of the longest order."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.llm.columns import whole_text
from postsift.session import ship_package, stored

#: What ends a piece of text; no phrase reaches over it.
BREAKS = re.compile(rb"[.,;:!?\x0A-\x0D]+")
BREAK = b"."
ORDER = 4

#: Bits of each of the two filters that every task holds: 8 MB. A fuller filter lets more rare windows through, which costs time but changes no count.
FILTER_BITS = 1 << 26

#: Phrases are counted by 32 bits of their hash; so many of these slots share a bit of the filter.
SHARED = (1 << 32) // FILTER_BITS
#: Slots that are summed together: an array of 32 MB holds their counts, however large the corpus.
RANGE = 1 << 22
#: Phrases that a task holds before it counts them.
HELD = 2_000_000

TEXT_BYTES = 2 << 20
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
PADDING = -1


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language joined by breaks, a few megabytes at a time."""
    waiting: dict[str, list[bytes]] = {}
    size: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            waiting.setdefault(lang, []).append(text.as_py())
            size[lang] = size.get(lang, 0) + len(waiting[lang][-1])
            if size[lang] > TEXT_BYTES:
                yield lang, BREAK.join(waiting.pop(lang))
                size[lang] = 0
    for lang, texts in waiting.items():
        yield lang, BREAK.join(texts)


class Words:
    """The words of a text as numbers of its vocabulary; breaks are ``PADDING``."""

    def __init__(self, lang: str, text: bytes):
        spaced = BREAKS.sub(b" . ", text.translate(LOWER))
        coded = pa.array(spaced.split(), pa.binary()).dictionary_encode()
        self.vocabulary = coded.dictionary
        codes = coded.indices.to_numpy()
        stop = self.vocabulary.index(BREAK).as_py()
        self.codes = np.append(np.where(codes == stop, PADDING, codes), [PADDING] * ORDER).astype(np.int64)
        seed = xxhash.xxh64_intdigest(lang.encode())
        self.hashes = np.array([*(xxhash.xxh64_intdigest(w, seed) | 1 for w in self.vocabulary.to_pylist()), 0], np.uint64)

    def __len__(self) -> int:
        return len(self.codes) - ORDER

    def phrases(self) -> list[np.ndarray]:
        """A hash of the one to four words from each position on; 0 where a break comes first."""
        single = self.hashes[self.codes]
        found = [single[:len(self)]]
        for i in range(1, ORDER):
            last, word = found[-1], single[i:len(self) + i]
            mixed = (last * np.uint64(0x9E3779B97F4A7C15)) ^ (word + (last >> np.uint64(29))) | np.uint64(1)
            found.append(np.where((last == 0) | (word == 0), np.uint64(0), mixed))
        return found


def _slots(hashes: np.ndarray) -> np.ndarray:
    """32 of the bits of each hash, which is what phrases are counted by."""
    return (hashes >> np.uint64(24)).astype(np.uint32)


def _marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the bitmap holds."""
    at = _slots(hashes) // SHARED
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool) & (hashes != 0)


def _packed(values: np.ndarray) -> bytes:
    """Integers in as few bytes as the largest needs, whose number comes first; all lowest bytes stand together, which compresses well."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u4").view(np.uint8).reshape(-1, 4).T[:width].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    width = packed[0]
    out = np.zeros(((len(packed) - 1) // width, 4), np.uint8)
    out[:, :width] = np.frombuffer(packed, np.uint8, offset=1).reshape(width, -1).T
    return out.view("<u4").ravel()


def _slot_counts(slots: list[np.ndarray]) -> pa.RecordBatch:
    """How often each slot occurs, one row for each range of slots: the steps from slot to slot, and the counts."""
    found, counts = np.unique(np.concatenate(slots), return_counts=True)
    ranges, first = np.unique(found // RANGE, return_index=True)
    rows = [(_packed(np.diff(s % RANGE, prepend=np.uint32(0))), _packed(n))
            for s, n in zip(np.split(found, first[1:]), np.split(counts, first[1:]))]
    return pa.RecordBatch.from_arrays(
        [pa.array(ranges, pa.int32()), pa.array([s for s, _ in rows], pa.binary()), pa.array([n for _, n in rows], pa.binary())],
        ["range", "steps", "counts"])


def _frequent_slots(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Sum the counts of each range, whose rows follow each other, and mark the filter's bits of frequent slots."""
    at, total = None, np.zeros(RANGE, np.int64)

    def marked() -> pa.RecordBatch:
        bits = np.packbits((total >= least).reshape(-1, SHARED).any(axis=1), bitorder="little")
        return pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([bits.tobytes()], pa.binary())], ["range", "bits"])

    for batch in batches:
        for part, steps, counts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            if part != at:
                if at is not None:
                    yield marked()
                at = part
                total[:] = 0
            total[np.cumsum(_unpacked(steps.as_py()))] += _unpacked(counts.as_py())
    if at is not None:
        yield marked()


def _counted(*keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct rows of integer columns from 0 up, with how often each occurs."""
    order = np.lexsort(keys[::-1])
    keys = tuple(k[order] for k in keys)
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    first = np.flatnonzero(new)
    return *(k[first] for k in keys), np.diff(np.append(first, len(order)))


def _frequent_bits(texts: DataFrame, least: int, shorter: Broadcast | None = None) -> np.ndarray:
    """A bitmap with the slots of all phrases that occur ``least`` times; others may share them.

    Counts words and pairs, or, given the bitmap of those, phrases of three and four words that consist of frequent pairs.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for lang, text in _texts(batches):
            one, two, three, four = Words(lang, text).phrases()
            if shorter is not None:
                pair = np.append(_marked(shorter.value, two), [False] * 2)
                triple = pair[:-2] & pair[1:-1]
                one, two = three[triple], four[triple & pair[2:]]
            found = np.concatenate([one, two])
            held.append(_slots(found[found != 0]))
            size += len(held[-1])
            if size > HELD:
                yield _slot_counts(held)
                held, size = [], 0
        if size:
            yield _slot_counts(held)

    counted = texts.mapInArrow(hashed, "range int, steps binary, counts binary")
    marked = counted.repartition("range").sortWithinPartitions("range").mapInArrow(
        lambda batches: _frequent_slots(batches, least), "range int, bits binary")
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    size = RANGE // SHARED // 8
    for row in marked.collect():  # the filter's 8 MB
        bits[row["range"] * size:(row["range"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return bits


def lead_windows(docs: DataFrame, lang: str, text: str, least: int) -> DataFrame:
    """Columns lang, w1 to w4, n: each position's word and the next three, as far as they form a frequent phrase.

    A window ends, padded with NULL, at the end of its piece of text and
    before the word that makes it occur fewer than ``least`` times in the language; a rare word has only
    NULLs.  So each word occurrence is in one window, and every frequent phrase is a prefix of the windows where it occurs.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), whole_text(text).alias("text"))
    short = spark.sparkContext.broadcast(_frequent_bits(texts, least))
    long = spark.sparkContext.broadcast(_frequent_bits(texts, least, short))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, whole in _texts(batches):
            words = Words(language, whole)
            n = len(words)
            present, goes_on, columns = words.codes[:n] != PADDING, True, []
            for i, (hashes, marks) in enumerate(zip(words.phrases(), (short, short, long, long))):
                goes_on = goes_on & _marked(marks.value, hashes)
                columns.append(np.where(goes_on, words.codes[i:n + i], PADDING)[present])
            *columns, counts = _counted(*columns)
            named = [words.vocabulary.take(pa.array(c, pa.int64(), mask=c == PADDING)).cast(pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(counts), pa.string()), *named, pa.array(counts, pa.int64())],
                                             ["lang", *WORDS, "n"])

    return texts.mapInArrow(cut, f"lang string, {', '.join(f'{w} string' for w in WORDS)}, n long")


WORDS = [f"w{i}" for i in range(1, ORDER + 1)]


def phrase_counts(windows: DataFrame, least: int) -> DataFrame:
    """Columns lang, words, phrase, n of every phrase of one to four words with ``least`` occurrences, and each language's total (words 0).

    Only windows of the longest order are counted in the corpus; the ROLLUP sums
    those that share a shorter prefix.
    """
    level = ORDER - F.round(F.log2(F.grouping_id() + 1)).cast("int")
    counted = windows.groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))
    summed = counted.rollup("lang", *WORDS).agg(F.sum("n").alias("n"), level.alias("words"))
    last = F.coalesce(*[F.when(F.col("words") == i + 1, F.col(w)) for i, w in enumerate(WORDS)])
    return summed.where((F.col("words") == 0) & F.col("lang").isNotNull() | last.isNotNull() & (F.col("n") >= least)).select(
        "lang", "words", F.concat_ws(" ", *WORDS).alias("phrase"), "n")


def _parts(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("parts", start, length), " ")


def mine_collocations(docs: DataFrame, lang: str = "lang", text: str = "text", *, least: int = 30, inside_percent: int = 80,
                      scale: int = 2_000_000, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Words are lower-cased (A-Z) and split at spaces and tabs; phrases of two to
    four words end at punctuation and line ends.  A phrase that occurs a times, cut in two parts that
    occur l and r times, scores floor(scale * a / (l + r)) at its worst cut, ties at the earliest.  Phrases that
    occur fewer than ``least`` times are left out, and so are those with ``inside_percent`` of their occurrences, or more, within one
    longer phrase.  n counts all words of the language.  A NULL text is empty and a NULL language
    is ``und``; repeated rows count each time, and a language without frequent phrases has no rows.
    """
    counts = stored(phrase_counts(lead_windows(docs, lang, text, least), least), "phrase-counts")
    phrases = counts.where(F.col("words") > 0).select("lang", "phrase", "n")
    found = counts.where(F.col("words") > 1).withColumn("parts", F.split("phrase", " "))

    cuts = found.select("lang", "phrase", F.col("n").alias("a"), "words", "parts", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _parts(F.lit(1), F.col("k")).alias("first"),
                       _parts(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]) \
        .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    cuts = cuts.withColumn("l_r", wide("l") + wide("r")).withColumn("scaled", wide("a") * F.lit(scale).cast("decimal(10,0)")) \
        .withColumn("score", F.expr("scaled div l_r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("words") - length + 1), lambda start: F.array_join(F.slice("parts", start, length), " "))))
    longer = found.where(F.col("words") > 2).select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))

    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (wide("longer") * 100 < wide("a") * inside_percent))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
    totals = counts.where(F.col("words") == 0).select("lang", F.col("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
