"""Token ids in files coded with a range asymmetric numeral system."""

from __future__ import annotations

import gc
import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift.llm.columns import Memory, partitions_for, restored_id, whole_id, whole_text
from postsift.session import ship_package

SCALE = 20  # frequencies of a table sum to 2^SCALE
LANES = 2048
BLOCK_TOKENS = 1 << 20
FRAME_TOKENS = 1 << 22
HEAD = struct.Struct("<4sIQIII")  # mark, documents, tokens, bytes of table and of document index, blocks
BLOCK = struct.Struct("<III")  # tokens, checksum of the ids, coded words
MARK = b"RNS1"
#: Words whose ids a worker remembers, about 200 bytes each.
REMEMBERED = 1_000_000


# ------------------------------------------------------------ coding

def frequency_table(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids that occur, rising, and their frequencies scaled to 2^SCALE, each at least 1."""
    counts = np.bincount(tokens)
    ids = np.flatnonzero(counts).astype(np.uint32)
    counts = counts[ids]
    if len(ids) < 2:  # one symbol alone would need the full range
        other = np.uint32(0 if len(ids) and ids[0] else 1)
        ids, counts = np.r_[ids, other].astype(np.uint32), np.r_[counts, 1]
        ids, counts = ids[np.argsort(ids)], counts[np.argsort(ids)]
    if len(ids) > 1 << SCALE - 1:
        raise ValueError(f"more than {1 << SCALE - 1} different ids in one table")
    scaled = np.maximum(1, counts * ((1 << SCALE) - len(ids)) // counts.sum())
    scaled[np.argmax(scaled)] += (1 << SCALE) - scaled.sum()
    return ids.astype("<u4"), scaled.astype("<u4")


def _lanes(tokens: int) -> int:
    return min(LANES, max(1, tokens // 256))


def encode_block(symbols: np.ndarray, freq: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(final states, words): token i belongs to lane i mod lanes, and all lanes advance together, last token first."""
    lanes = _lanes(len(symbols))
    state = np.full(lanes, 1 << 32, np.uint64)
    words = []
    low, half, scale = np.uint64(0xFFFFFFFF), np.uint64(32), np.uint64(SCALE)
    for at in range((len(symbols) - 1) // lanes * lanes, -1, -lanes):
        s = symbols[at:at + lanes]
        x, f = state[:len(s)], freq[s]
        full = (x >> np.uint64(64 - SCALE)) >= f
        words.append((x[full] & low).astype("<u4"))
        x = np.where(full, x >> half, x)
        q = x // f
        state[:len(s)] = (q << scale) + (x - q * f) + start[s]
    return state, np.concatenate(words[::-1]) if words else np.zeros(0, "<u4")


def decode_block(state: np.ndarray, words: np.ndarray, tokens: int, freq: np.ndarray, start: np.ndarray,
                 slots: np.ndarray) -> np.ndarray:
    """The symbols of a block, from its states and words alone."""
    out = np.empty(tokens, slots.dtype)
    state, lanes, at = state.copy(), len(state), 0
    mask, scale, half = np.uint64((1 << SCALE) - 1), np.uint64(SCALE), np.uint64(32)
    for first in range(0, tokens, lanes):
        n = min(lanes, tokens - first)
        x = state[:n]
        slot = x & mask
        s = slots[slot.view(np.int64)]
        out[first:first + n] = s
        x = freq[s] * (x >> scale) + slot - start[s]
        low = np.flatnonzero(x < np.uint64(1 << 32))
        x[low] = (x[low] << half) | words[at:at + len(low)]
        at += len(low)
        state[:n] = x
    return out


def pack_frame(doc_ids: np.ndarray, sizes: np.ndarray, tokens: np.ndarray) -> bytes:
    """Documents as one frame: a table shared by its blocks, the documents' ids and sizes, and the blocks.

    A block carries its own lane states and a checksum, so each can be decoded alone.
    """
    ids, freq = frequency_table(tokens)
    table = zlib.compress(np.r_[np.diff(ids, prepend=np.uint32(0)), freq].astype("<u4").tobytes(), 6)
    index = zlib.compress(np.diff(doc_ids.astype("<i8"), prepend=np.int64(0)).tobytes() + sizes.astype("<u8").tobytes(), 6)
    f = freq.astype(np.uint64)
    start = np.cumsum(f) - f
    heads, data = [], []
    symbol = np.zeros(int(ids[-1]) + 1, np.int64)
    symbol[ids] = np.arange(len(ids))
    for at in range(0, len(tokens), BLOCK_TOKENS):
        part = tokens[at:at + BLOCK_TOKENS]
        state, words = encode_block(symbol[part], f, start)
        heads.append(BLOCK.pack(len(part), zlib.crc32(part.astype("<u4").tobytes()), len(words)))
        data += [state.astype("<u8").tobytes(), words.tobytes()]
    head = HEAD.pack(MARK, len(doc_ids), len(tokens), len(table), len(index), len(heads))
    return b"".join([head, table, index, *heads, *data])


def unpack_frame(frame: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, sizes and tokens of a frame; raises ValueError if a block fails its checksum."""
    mark, docs, total, table_size, index_size, blocks = HEAD.unpack_from(frame)
    if mark != MARK:
        raise ValueError("not a token frame")
    at = HEAD.size
    ids, freq = np.frombuffer(zlib.decompress(frame[at:at + table_size]), "<u4").reshape(2, -1)
    ids, f = np.cumsum(ids, dtype=np.uint32), freq.astype(np.uint64)
    start = np.cumsum(f) - f
    slots = np.repeat(np.arange(len(ids), dtype=np.int32), freq)
    at += table_size
    index = np.frombuffer(zlib.decompress(frame[at:at + index_size]), "<i8")
    at += index_size
    data = at + blocks * BLOCK.size
    tokens = np.empty(total, "<u4")
    done = 0
    for b in range(blocks):
        n, check, words = BLOCK.unpack_from(frame, at + b * BLOCK.size)
        lanes = _lanes(n)
        state = np.frombuffer(frame, "<u8", lanes, data)
        coded = np.frombuffer(frame, "<u4", words, data + 8 * lanes).astype(np.uint64)
        part = ids[decode_block(state, coded, n, f, start, slots)]
        if zlib.crc32(part.astype("<u4").tobytes()) != check:
            raise ValueError(f"block {b} fails its checksum")
        tokens[done:done + n] = part
        done += n
        data += 8 * lanes + 4 * words
    return np.cumsum(index[:docs]), index[docs:], tokens


# ------------------------------------------------------------ tokens

class ChunkTokenizer:
    """A byte-level tokenizer of the tokenizers library that encodes each distinct piece of text once.

    The tokenizer splits texts before it merges, and never joins what stands before a space
    with the space, so texts can be cut there without a change in the result.
    """

    #: The split of byte-level tokenizers: contractions, letters, numbers and others with a space before, white space.
    PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    #: White space after a space can change the split, and so can the separators 28 to 31: such texts are encoded whole.
    WHOLE = re.compile(r" (?:\s|\Z)")

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known, self.pieces = Memory(REMEMBERED), Memory(REMEMBERED // 4)

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of words after a space, made of pieces that are remembered or new."""
        letters, pieces = [], {}
        for w in words:
            if w.isalpha():
                letters.append(w)
            elif w[:-1].isalpha():
                pieces[w] = (" " + w[:-1], w[-1])
            else:
                chunk = " " + w
                pieces[w] = (chunk,) if any(s in w for s in self.special) else self.PIECES.findall(chunk)
        spaced, bare = set(), set()
        for ps in pieces.values():
            for p in ps:
                if p[0] == " " and p[1:].isalpha():
                    spaced.add(p[1:])
                else:
                    bare.add(p)
        letters = [*letters, *(spaced - words - self.known.keys())]
        found = dict(zip(letters, self._ids([" " + w for w in letters])))
        bare -= self.pieces.keys()
        with self.pieces.extended(dict(zip(bare, self._ids(list(bare))))) as piece:
            known = self.known
            for w, ps in pieces.items():
                found[w] = b"".join([
                    (found.get(p[1:]) or known[p[1:]]) if p[0] == " " and p[1:].isalpha() else piece(p) for p in ps])
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as unsigned 32-bit integers."""
        whole = [i for i, t in enumerate(texts) if self.WHOLE.search(t) or any(c in t for c in "\x1c\x1d\x1e\x1f")]
        split = [t.split(" ") for t in texts]
        for i in whole:
            split[i] = [""]
        firsts = list({s[0] for s in split})
        first = dict(zip(firsts, self._ids(firsts)))
        found = self._learn(set().union(*split) - self.known.keys())
        with self.known.extended(found) as one:
            out = [b"".join([first[s[0]], *map(one, s[1:])]) for s in split]
        for i, data in zip(whole, self._ids([texts[i] for i in whole])):
            out[i] = data
        return out


_TOKENIZERS: dict[str, ChunkTokenizer] = {}


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int | None = None,
                      ident: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts and write their ids in rising order of ``ident`` to the folder ``path``.

    ``end_id`` is added to each document.  A file holds frames (see ``pack_frame``) with the
    range of their ids, so a reader can start at any frame.  NULL texts count as empty, repeated
    ids stay next to each other, and NULL ids come first.
    """
    ship_package(docs.sparkSession)
    end = b"" if end_id is None else end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _TOKENIZERS.get(tokenizer_file) or _TOKENIZERS.setdefault(tokenizer_file, ChunkTokenizer(tokenizer_file))
        ids, data, size, number = [], [], 0, 0

        def frame() -> pd.DataFrame:
            sizes = np.fromiter((len(d) // 4 for d in data), np.int64, len(data))
            packed = pack_frame(np.array(ids, np.int64), sizes, np.frombuffer(b"".join(data), "<u4"))
            return pd.DataFrame({"first_id": ids[:1], "last_id": ids[-1:], "number": [number], "n_docs": [len(ids)],
                                 "n_tokens": [int(sizes.sum())], "frame": [packed]})

        gc.disable()  # millions of short-lived strings and no cycles
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.iloc[at:at + 2000]
                for i, d in zip(part["id"].tolist(), tokenizer.encode(part["text"].tolist())):
                    ids.append(i)
                    data.append(d + end)
                    size += len(data[-1]) // 4
                    if size >= FRAME_TOKENS:
                        yield frame()
                        ids, data, size, number = [], [], 0, number + 1
        if ids:
            yield frame()
        gc.enable()

    rows = docs.select(whole_id(ident).alias("id"), whole_text(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0]
    frames = rows.repartitionByRange(partitions_for(total, docs), "id").sortWithinPartitions("id").mapInPandas(
        encode, "first_id long, last_id long, number int, n_docs long, n_tokens long, frame binary")
    frames.write.option("compression", "uncompressed").parquet(path)


def read_token_index(spark: SparkSession, path: str, ident: str = "doc_id") -> DataFrame:
    """Per document of the files at ``path``: ident, start (ids of all documents before it), n_tokens and ids_crc32.

    Every id is decoded; a damaged block raises an error.
    """
    ship_package(spark)
    frames = spark.read.parquet(path)
    before = Window.orderBy("first_id", "last_id", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = frames.select("first_id", "last_id", "number", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, data in zip(batch["start"], batch["frame"]):
                ids, sizes, tokens = unpack_frame(data)
                ends = np.cumsum(sizes)
                raw = memoryview(tokens.tobytes())
                yield pd.DataFrame({ident: ids, "start": start + ends - sizes, "n_tokens": sizes, "ids_crc32": [
                    zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]})

    placed = frames.select("first_id", "last_id", "number", "frame").join(starts, ["first_id", "last_id", "number"])
    found = placed.select("start", "frame").mapInPandas(read, f"`{ident}` long, start long, n_tokens long, ids_crc32 long")
    return found.select(restored_id(ident), "start", "n_tokens", "ids_crc32")
