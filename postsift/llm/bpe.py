"""Byte-pair encoding by a tokenization automaton compiled from the merges."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.llm.columns import Memory
from postsift.session import ship_package

#: Words encoded together; longer words are grouped with words of like length.
BATCH_SYMBOLS = 2_000_000
#: Chunks whose encoding a worker remembers, about 200 bytes each.
REMEMBERED = 800_000


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Table:
    """An immutable hash table from non-negative 63-bit keys to integers, read for whole arrays at once."""

    def __init__(self, items: dict[int, int]):
        self.bits = max(4, (2 * len(items)).bit_length())
        self.keys = np.full((1 << self.bits) + 64, -1, np.int64)
        self.values = np.full(len(self.keys), -1, np.int64)
        keys = np.fromiter(items, np.int64, len(items))
        for slot, key, value in zip(self._slots(keys).tolist(), items, items.values()):
            while self.keys[slot] >= 0:
                slot = slot + 1 if slot + 1 < len(self.keys) else 0
            self.keys[slot], self.values[slot] = key, value

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).view(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Values of ``keys``, -1 where a key is missing."""
        slots = self._slots(keys)
        seen = self.keys[slots]
        out = np.where(seen == keys, self.values[slots], -1)
        open_ = np.flatnonzero((seen != keys) & (seen >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % len(self.keys)
            seen = self.keys[slots[open_]]
            hit = seen == keys[open_]
            out[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (seen >= 0)]
        return out


class Automaton:
    """States are tokens, and an arc u -> v says that v may follow u in an encoding.

    It starts with one state for each base symbol and all arcs between them.  Merge k
    of (a, b) adds a gadget: a state c for the joined token, which takes the arcs into
    a and the arcs out of b as they are at that time, and removes the arc
    a -> b.  Arcs are therefore kept once, in the gadget where they change; ``follows`` looks
    an arc up by walking the gadgets of both states from the newest to the oldest.
    An encoding is right when all its neighbours are joined by arcs, so each
    prefix of a word has exactly one last token, and one pass from left to right finds it.
    """

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], word_end: str = ""):
        size = max(vocabulary.values()) + 1
        self.labels = [""] * size
        for label, i in vocabulary.items():
            self.labels[i] = label
        self.born = np.full(size, -1, np.int64)  # the merge that made the state
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        joins = {}
        for k, (a, b) in enumerate(merges):
            u, v, c = vocabulary[a], vocabulary[b], vocabulary[a + b]
            if self.born[c] >= 0:
                raise ValueError(f"two merges make the token {a + b!r}")
            self.born[c], self.left[c], self.right[c] = k, u, v
            joins[u << 32 | v] = k
        self.joins = Table(joins)
        made = np.flatnonzero(self.born >= 0)
        sound = np.ones(size, bool)
        whole = self.follows(self.left[made], self.right[made], self.born[made])
        for c, ok in sorted(zip(made.tolist(), whole.tolist()), key=lambda x: self.born[x[0]]):
            sound[c] = ok and sound[self.left[c]] and sound[self.right[c]]
        self._spell(vocabulary, sound, word_end)

    def _spell(self, vocabulary: dict[str, int], sound: np.ndarray, word_end: str) -> None:
        """The trie of the tokens' symbols: a byte's letter, or a letter that ends a word (+256)."""
        symbol = {letter: b for b, letter in byte_letters().items()}
        nodes, tokens, step = 1, {}, {}
        self.longest = 1
        for label, i in vocabulary.items():
            if not sound[i]:
                continue
            ends = bool(word_end) and label.endswith(word_end) and label != word_end
            spelt = [symbol[x] for x in (label[: -len(word_end)] if ends else label)]
            if ends:
                spelt[-1] += 256
            at = 0
            for s in spelt:
                key = at << 9 | s
                if key not in step:
                    step[key] = nodes
                    nodes += 1
                at = step[key]
            tokens[at] = i
            self.longest = max(self.longest, len(spelt))
        self.step = Table(step)
        self.token = np.full(nodes, -1, np.int64)
        self.token[list(tokens)] = list(tokens.values())
        self.marks_ends = bool(word_end)

    def follows(self, u: np.ndarray, v: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether the arc u -> v exists, or existed before merge ``until``.

        Going back in time, the newer of both states is replaced by the part of it
        that touches the border.  A merge of the two touching parts removes the
        arc if it came before either part was joined away from the border.  Within one merge,
        pairs are joined from the left.
        """
        out = np.ones(len(u), bool)
        at = np.arange(len(u))
        u, v = u.astype(np.int64), v.astype(np.int64)
        end = np.full(len(u), 1 << 40) if until is None else until.astype(np.int64)
        while len(at):
            k = self.joins.get(u << 32 | v)
            cut = (k >= 0) & (k < end)
            out[at[cut]] = False
            bu, bv = self.born[u], self.born[v]
            more = ~cut & ((bu >= 0) | (bv >= 0))
            at, u, v, bu, bv = at[more], u[more], v[more], bu[more], bv[more]
            newer = bu > bv
            end = np.where(newer, bu, bv + 1)
            u, v = np.where(newer, self.right[u], u), np.where(newer, v, self.left[v])
        return out

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word as little-endian unsigned 32-bit integers."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(sizes, kind="stable")
        out = [b""] * len(words)
        at = 0
        while at < len(order):
            upto = at + int(np.searchsorted(np.cumsum(sizes[order[at:]]), BATCH_SYMBOLS)) + 1
            batch = order[at:upto]
            for i, ids in zip(batch.tolist(), self._encode([words[i] for i in batch.tolist()], sizes[batch])):
                out[i] = ids
            at = upto
        return out

    def _encode(self, words: list[bytes], sizes: np.ndarray) -> list[bytes]:
        """One pass over the positions of all words at once; ``sizes`` rise."""
        n = int(sizes.sum())
        symbols = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        first = np.cumsum(sizes) - sizes
        if self.marks_ends:
            symbols[(first + sizes - 1)[sizes > 0]] += 256
        left = np.repeat(first + sizes, sizes) - np.arange(n)  # symbols from here to the word's end
        arcs = []  # tokens that start at each position, by length
        at, node = np.arange(n), np.zeros(n, np.int64)
        for length in range(1, self.longest + 1):
            node = self.step.get(node << 9 | symbols[at + length - 1])
            on = node >= 0
            at, node = at[on], node[on]
            token = self.token[node]
            arcs.append((at[token >= 0], token[token >= 0]))
            on = left[at] > length
            at, node = at[on], node[on]
            if not len(at):
                break
        start = np.concatenate([a for a, _ in arcs])
        length = np.repeat(np.arange(1, len(arcs) + 1), [len(a) for a, _ in arcs])
        token = np.concatenate([t for _, t in arcs])
        place = start - np.repeat(first, sizes)[start]
        by_place = np.argsort(place, kind="stable")
        start, length, token = start[by_place], length[by_place], token[by_place]
        borders = np.searchsorted(place[by_place], np.arange(int(sizes.max(initial=0)) + 1))
        last = np.full(n + 1, -1, np.int64)  # last[i]: the last token of the word up to symbol i
        for i, (a, b) in enumerate(zip(borders[:-1], borders[1:])):
            s, t = start[a:b], token[a:b]
            good = slice(None) if i == 0 else self.follows(last[s - 1], t)
            last[s[good] + length[a:b][good] - 1] = t[good]
        spans = np.zeros(len(self.labels), np.int64)
        spans[token] = length
        ids, stop, live = np.full(n, -1, np.int64), first + sizes, np.flatnonzero(sizes)
        while len(live):  # back from the ends
            end = stop[live] - 1
            ids[end] = last[end]
            stop[live] -= spans[last[end]]
            live = live[stop[live] > first[live]]
        kept = ids >= 0
        cuts = (np.r_[0, np.cumsum(kept)][np.r_[first, n]] * 4).tolist()
        data = ids[kept].astype("<u4").tobytes()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]


class WordTokenizer:
    """Encodes like a word-level BPE file: lower case, white space dropped, words ended by a mark.

    ``encode`` gives the ids as little-endian unsigned 32-bit integers, and
    ``decode`` joins the labels of the arcs with spaces.
    """

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.automaton = Automaton(model["vocab"], map(tuple, model["merges"]), model["end_of_word_suffix"] or "")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.labels = list(self.automaton.labels)
        for label, i in self.special.items():
            self.labels += [""] * (i + 1 - len(self.labels))
            self.labels[i] = label
        self.known = Memory(REMEMBERED)

    def _normal(self, text: str) -> str:
        """NFC, then lower case letter by letter (no rule for a final sigma)."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower()

    def _chunks(self, text: str) -> list[str]:
        """Runs without white space; no piece of the split pattern crosses it.

        ``str.split`` also splits at the four separators 28 to 31, which are not white space here.
        """
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return regex.findall(r"\S+", text)
        return text.split()

    def _learn(self, chunks: set[str]) -> dict[str, bytes]:
        """Encodings of new chunks, each distinct piece encoded once."""
        new = chunks - self.known.keys()
        split = {}  # letters alone are one piece, with one more character two
        for c in new:
            if not c.isalpha():
                split[c] = [c[:-1], c[-1]] if c[:-1].isalpha() else self.pieces.findall(c)
        distinct = list((new - split.keys()).union(*split.values()) - self.known.keys())
        found = dict(zip(distinct, self.automaton.encode_words([p.encode() for p in distinct])))
        known = self.known
        for c, ps in split.items():
            found[c] = b"".join([found.get(p) or known[p] for p in ps])
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts."""
        parts = [self._segments(t) for t in texts]
        chunks = [[s if isinstance(s, int) else self._chunks(self._normal(s)) for s in p] for p in parts]
        found = self._learn({c for p in chunks for s in p if not isinstance(s, int) for c in s})
        with self.known.extended(found) as one:
            return [b"".join([s.to_bytes(4, "little") if isinstance(s, int) else b"".join(map(one, s)) for s in p])
                    for p in chunks]

    def _segments(self, text: str) -> list[str | int]:
        """The text between special tokens, and their ids."""
        if not self.at_special or not any(s in text for s in self.special):
            return [text]
        out: list[str | int] = []
        at = 0
        for m in self.at_special.finditer(text):
            out += [text[at:m.start()], self.special[m[0]]]
            at = m.end()
        return [*out, text[at:]]

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_TOKENIZERS: dict[str, WordTokenizer] = {}


def encode_documents(docs: DataFrame, tokenizer_file: str, derive: Callable[[WordTokenizer, bytes], tuple],
                     columns: dict[str, str], *, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode the whole text of every row: ident, then what ``derive`` makes of the tokenizer and the ids.

    ``columns`` maps the names of derive's values to their types.  A worker compiles the automaton once and
    keeps it for later tasks.  NULL counts as an empty text, which has no ids.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[ident].dataType.simpleString()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _TOKENIZERS.get(tokenizer_file) or _TOKENIZERS.setdefault(tokenizer_file, WordTokenizer(tokenizer_file))
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                rows = [derive(tokenizer, ids) for ids in tokenizer.encode(part["text"].tolist())]
                yield pd.concat([part[["id"]].reset_index(drop=True), pd.DataFrame(rows, columns=list(columns))], axis=1)

    rows = docs.select(F.col(ident).cast("string").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = rows.mapInPandas(encode, ", ".join(["id string", *map(" ".join, columns.items())]))
    return found.select(F.col("id").cast(kind).alias(ident), *columns)


IDS = {"ids": "array<int>", "decoded": "string"}


def ids_of(tokenizer: WordTokenizer, ids: bytes) -> tuple[list[int], str]:
    """Ids and the text they decode to, for ``encode_documents`` with the columns of ``IDS``."""
    return np.frombuffer(ids, "<u4").tolist(), tokenizer.decode(ids)
