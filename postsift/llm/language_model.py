"""Language-model scores of texts from a weighted backoff automaton learned on the corpus itself."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.llm.columns import WORD, partitions_for, restored_id, whole_id, whole_text
from postsift.session import ship_package, stored

BLOCK_BYTES = 24 << 20
#: Mass that each known word gives to unknown ones, in occurrences.
DISCOUNT = 0.5
#: Successors of a frequent word are counted in so many places.
SPREAD = 16
#: A word is frequent above this share of the sampled words, so there are at most 1/share of them.
FREQUENT = 0.001
SAMPLED_TEXTS = 2000
#: Symbols beside the words: all tokens together, the end and the start of a text.
ALL, END, START = range(3)


def word_key(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, 1)


def _uint(values: np.ndarray, kind: str = "<u4") -> bytes:
    return values.astype(kind).tobytes()


def pack_totals(values: np.ndarray) -> bytes:
    """Counts over the whole corpus, which outgrow 32 bits.

    All lowest bytes come first and all highest last, so that the zeros of small counts compress to next to nothing.
    """
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def read_totals(packed: Iterable[bytes]) -> np.ndarray:
    """The counts of several packs, one after the other."""
    return np.concatenate([np.frombuffer(x, np.uint8).reshape(8, -1).T.copy("C").view("<u8").ravel() for x in packed])


class Block:
    """The texts of one block as token numbers, and the automaton states and arcs that they pass.

    A word is a state with arcs to the words that followed it in training.
    Everything is ordered by hashed words, so the same texts give the same order in any
    row order, and answers need no keys.
    """

    def __init__(self, texts: list[str], train: np.ndarray, frequent: np.ndarray, parts: int):
        numbers: dict[bytes, int] = defaultdict(count(3).__next__)
        tokens, sizes = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            words = text.encode().lower().split()
            tokens += [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), [END]]
            sizes[i] = len(words) + 1
        keys = np.fromiter((word_key(w) for w in (b"\n", b"\n\n", b" ", *numbers)), np.uint64, len(numbers) + 3)
        order = np.argsort(keys)
        renumbered = np.empty_like(order)
        renumbered[order] = np.arange(len(order))
        self.keys, self.size = keys[order], len(keys)
        self.all, _, start = renumbered[:3]
        self.starts = np.cumsum(sizes) - sizes
        self.tokens = renumbered[np.concatenate(tokens).astype(np.int64)]
        self.states = np.roll(self.tokens, 1)
        self.states[self.starts] = start
        self.sizes = sizes

        learned = np.repeat(train, sizes)
        self.counts = np.bincount(self.tokens[learned], minlength=self.size)
        self.counts[self.all], self.counts[start] = learned.sum(), train.sum()
        arcs, self.arc_of = np.unique(self.states * self.size + self.tokens, return_inverse=True)
        self.arc_counts = np.bincount(self.arc_of[learned], minlength=len(arcs))
        source, target = np.divmod(arcs, self.size)

        home = (self.keys % np.uint64(parts)).astype(np.int64)
        wide = np.flatnonzero(np.isin(self.keys, frequent))
        part = home[source]
        spread = np.isin(source, wide)
        part[spread] = (home[source[spread]] + 1 + (self.keys[target[spread]] % np.uint64(SPREAD)).astype(np.int64)) % parts
        everywhere = ((home[wide, None] + 1 + np.arange(SPREAD)) % parts * self.size + wide[:, None]).ravel()
        own = home * self.size + np.arange(self.size)
        self.entries = np.unique(np.concatenate([own, part * self.size + source, everywhere]))
        self.entry_part, self.entry_state = np.divmod(self.entries, self.size)
        self.at_home = home[self.entry_state] == self.entry_part
        self.arc_order = np.argsort(part, kind="stable")
        self.arc_part, self.source, self.target = part[self.arc_order], source[self.arc_order], target[self.arc_order]

    def questions(self) -> pd.DataFrame:
        """What this block knows and asks about its states and arcs, one row for each place of counting."""
        fanout = np.bincount(np.searchsorted(self.entries, self.arc_part * self.size + self.source), minlength=len(self.entries))
        counts = np.where(self.at_home, self.counts[self.entry_state], 0)
        rows = []
        for p in np.unique(self.entry_part).tolist():
            e = slice(*np.searchsorted(self.entry_part, [p, p + 1]))
            a = slice(*np.searchsorted(self.arc_part, [p, p + 1]))
            words = self.keys[self.target[a]]
            rows.append((p, _uint(self.keys[self.entry_state[e]], "<u8"), _uint(counts[e]), _uint(fanout[e]), _uint(words),
                         _uint(words >> np.uint64(32), "<u2"), _uint(self.arc_counts[self.arc_order[a]])))
        return pd.DataFrame(rows, columns=["part", "states", "counts", "fanout", "low", "high", "arc_counts"])

    def scores(self, counts: np.ndarray, repeats: np.ndarray, arc_counts: np.ndarray) -> dict[str, np.ndarray]:
        """Pass every text once, from its start to its end.

        An arc h -> w weighs (c(hw) - 1) / c(h).  The failure arc of h leads to the root with the mass that
        these discounts leave, and the root knows single words.  The probability of a
        word is the sum of both ways.  Unknown words are counted for later: their share needs the whole vocabulary.
        """
        c = np.bincount(self.entry_state, counts, self.size)
        repeated = np.bincount(self.entry_state, repeats, self.size)
        arcs = np.empty(len(self.arc_order))
        arcs[self.arc_order] = np.maximum(arc_counts.astype(float) - 1, 0)
        total = max(c[self.all], 1)
        seen = np.maximum(c, 1)
        failure = 1 - repeated / seen
        root = np.where(c > 0, (c - DISCOUNT) / total, 1.0)
        chance = arcs[self.arc_of] / seen[self.states] + failure[self.states] * root[self.tokens]
        known = c[self.tokens] > 0
        by_text = lambda x: np.add.reduceat(x, self.starts)
        return {"n_tokens": self.sizes, "n_known": by_text(known.astype(np.int64)), "log_counts": by_text(np.log10(c[self.tokens] + 1)),
                "log_chance": by_text(np.log10(chance)), "train_tokens": np.full(len(self.sizes), int(c[self.all]))}


def _answers(rows: pd.DataFrame) -> pd.DataFrame:
    """Sum the counts of one place over all blocks and tell each block those of its states and arcs.

    ``repeats`` is the sum of c(hw) - 1 over the arcs of a state; ``types`` counts the words met in training, in the first row.
    """
    read = lambda column, kind="<u4": [np.frombuffer(x, kind) for x in rows[column]]
    states, fanout, low = read("states", "<u8"), read("fanout"), read("low")
    keys, state = np.unique(np.concatenate(states), return_inverse=True)
    counts = np.bincount(state, np.concatenate(read("counts")), len(keys))
    source = np.repeat(state, np.concatenate(fanout))
    word = np.concatenate(low).astype(np.uint64) | np.concatenate(read("high", "<u2")).astype(np.uint64) << np.uint64(32)
    mixed = (keys[source] ^ (word * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    arcs, first, arc = np.unique(mixed, return_index=True, return_inverse=True)
    arc_counts = np.bincount(arc, np.concatenate(read("arc_counts")), len(arcs))
    repeats = np.bincount(source[first], np.maximum(arc_counts - 1, 0), len(keys))
    special = np.array([word_key(b"\n"), word_key(b" ")], np.uint64)
    types = int(((counts > 0) & ~np.isin(keys, special)).sum())
    cut = lambda values, like: np.split(values, np.cumsum([len(x) for x in like])[:-1])
    return pd.DataFrame({
        "block": rows["block"], "part": rows["part"], "counts": [pack_totals(x) for x in cut(counts[state], states)],
        "repeats": [pack_totals(x) for x in cut(repeats[state], states)],
        "arc_counts": [pack_totals(x) for x in cut(arc_counts[arc], low)], "types": [types] + [0] * (len(rows) - 1)})


def _frequent_words(rows: DataFrame, n: int) -> list[int]:
    """Keys of words with many successors, from a sample; they decide where counts are summed, not the counts."""
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(max(1, n // SAMPLED_TEXTS))) == 0)
    words = drawn.select(F.explode(F.regexp_extract_all(F.col("text"), F.lit(WORD), F.lit(0))).alias("w"))
    sizes = words.groupBy("w").count()
    total = sizes.agg(F.sum("count")).first()[0] or 0
    found = sizes.where(F.col("count") > max(total * FREQUENT, 50)).collect() if total else []
    return sorted({word_key(r.w.encode().lower()) for r in found} | {word_key(b" ")})


def score_texts(docs: DataFrame, train: Column, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text under a bigram model of those for which ``train`` holds.

    Returns ident, learned, n_tokens, n_known, train_tokens, base_score (add-one unigrams) and score,
    both as log10.  A text's words are followed by an end token; A-Z count as lower case.  NULL counts as an empty text.

    Texts are dealt into blocks.  A block sends its distinct words and word pairs to the places that
    count them and gets back the totals it needs, so that neither the model nor the counts
    ever stand in one place, and a pair is sent once for each block, not for each occurrence.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(whole_id(ident).alias("id"), whole_text(text).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    size = rows.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("n")).first()
    parts = partitions_for(size.bytes, docs, BLOCK_BYTES)
    frequent = np.array(_frequent_words(rows, size.n), np.uint64)
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).repartition(parts, "block")

    def block(group: pd.DataFrame) -> Block:
        return Block(group["text"].tolist(), group["train"].to_numpy(bool), frequent, parts)

    def ask(group: pd.DataFrame) -> pd.DataFrame:
        return block(group).questions().assign(block=group["block"].iloc[0])

    def score(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        answers = answers.sort_values("part")
        found = block(group).scores(*(read_totals(answers[c]) for c in ("counts", "repeats", "arc_counts")))
        types = np.zeros(len(group), np.int64)
        types[0] = answers["types"].sum()
        return pd.DataFrame({"id": group["id"].to_numpy(), "learned": group["train"].to_numpy(bool), **found, "types": types})

    asked = dealt.groupBy("block").applyInPandas(
        ask, "block int, part int, states binary, counts binary, fanout binary, low binary, high binary, arc_counts binary")
    answered = asked.groupBy("part").applyInPandas(
        _answers, "block int, part int, counts binary, repeats binary, arc_counts binary, types long")
    scored = stored(dealt.groupBy("block").cogroup(answered.groupBy("block")).applyInPandas(
        score, "id long, learned boolean, n_tokens long, n_known long, log_counts double, log_chance double, train_tokens long, types long"),
        "language-model-scores")
    total = scored.agg(F.max("train_tokens").alias("tokens"), F.sum("types").alias("types")).first()
    tokens, types = total.tokens or 0, total.types or 0
    unknown = float(np.log10(DISCOUNT * types / tokens)) if tokens else 0.0
    return scored.withColumnRenamed("id", ident).select(
        restored_id(ident), "learned", "n_tokens", "n_known", "train_tokens",
        (F.col("log_counts") - F.col("n_tokens") * F.lit(float(np.log10(tokens + types + 1)))).alias("base_score"),
        (F.col("log_chance") + (F.col("n_tokens") - F.col("n_known")) * F.lit(unknown)).alias("score"))
