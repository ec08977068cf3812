"""Toxicity of texts: a support vector machine on a subsequence string kernel with Nyström landmarks."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.llm.columns import Memory, whole_text
from postsift.session import ship_package

#: Steps between the letters of a subsequence; more than 1 skips inserted characters.
GAPS = (1, 2, 3)
DECAY = 0.5
LETTERS = 64
SENTENCE = re.compile(r"[.!?\n]+")
#: Three or more words of one letter each, with or without punctuation.
SPACED = re.compile(r"(?<!\S)[^\w\s]*[^\W\d_][^\w\s]*(?:\s+[^\w\s]*[^\W\d_][^\w\s]*){2,}(?!\S)")
WIDE = re.compile(r"\s{2,}")
#: Words whose score a worker remembers.
REMEMBERED = 500_000


def letter_codes() -> np.ndarray:
    """Code of each character below U+3000: 1 to 63 for letters, 0 for all that is dropped."""
    codes = np.zeros(0x3000, np.int64)
    for c in range(len(codes)):
        if chr(c).isalpha():
            codes[c] = c - 96 if 97 <= c <= 122 else 27 + c % 37
    return codes


CODES = letter_codes()


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, subsequence, weight) of all words' subsequences of three letters.

    A subsequence weighs ``DECAY`` for each character that it skips.  Both ends of a
    word count as a letter, and characters other than letters are dropped
    first, so punctuation between letters changes nothing.  Weights have unit length per word.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where(points < len(CODES), CODES[np.minimum(points, len(CODES) - 1)], 27 + points % 37)
    word = np.repeat(np.arange(len(words)), sizes)[codes > 0]
    codes = codes[codes > 0]
    ends = np.arange(len(words))
    word, codes = np.r_[ends, word, ends], np.r_[np.zeros(len(words), np.int64), codes, np.zeros(len(words), np.int64)]
    order = np.argsort(word, kind="stable")
    word, codes = word[order], codes[order]
    out = []
    for g in GAPS:
        for h in GAPS:
            n = len(codes) - g - h
            if n > 0:
                same = np.flatnonzero(word[:n] == word[g + h:])
                out.append((word[same], (codes[same] * LETTERS + codes[same + g]) * LETTERS + codes[same + g + h],
                            np.full(len(same), DECAY ** (g + h - 2))))
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    word, code, weight = (np.concatenate(x) for x in zip(*out))
    norm = np.sqrt(np.bincount(word, weight ** 2, len(words)))
    return word, code, weight / norm[word]


def distinct_words(text: str) -> set[str]:
    """The words of a text, and those spelled with spaces between their letters, which wider spaces may part."""
    text = text.lower()
    words = set(text.split())
    for run in SPACED.findall(text):
        words.update("".join(part.split()) for part in (run, *WIDE.split(run)))
    return words


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """The subsequence kernel of each word with each landmark."""
    at, code, weight = subsequences(landmarks)
    used, column = np.unique(code, return_inverse=True)
    features = np.zeros((len(used), len(landmarks)), np.float32)
    np.add.at(features, (column, at), weight)
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for first in range(0, len(words), 2000):
        word, code, weight = subsequences(words[first:first + 2000])
        row = np.minimum(np.searchsorted(used, code), len(used) - 1)
        hit = used[row] == code
        np.add.at(out, first + word[hit], features[row[hit]] * weight[hit, None].astype(np.float32))
    return out


@dataclass
class ToxicityModel:
    """``words`` maps a subsequence to its weight in the word score; ``scale`` turns a text's evidence into a score."""

    words: np.ndarray
    bias: float
    scale: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """The support vector machine's decision for each word, above 0 for insults."""
        out = np.empty(len(words))
        for at in range(0, len(words), 10_000):
            word, code, weight = subsequences(words[at:at + 10_000])
            out[at:at + 10_000] = np.bincount(word, weight * self.words[code], len(words[at:at + 10_000]))
        return out + self.bias

    def evidence(self, texts: list[str], known: Memory) -> np.ndarray:
        """Of each text: the highest word score, and how many distinct words score above zero."""
        split = [distinct_words(t) for t in texts]
        new = list(set().union(*split) - known.keys()) if split else []
        found = dict(zip(new, self.word_scores(new).tolist()))
        out = np.zeros((len(texts), 2))
        with known.extended(found) as score:
            for i, words in enumerate(split):
                scores = list(map(score, words))
                out[i] = max(scores, default=self.bias), sum(s > 0 for s in scores)
        return out

    def score(self, evidence: np.ndarray) -> np.ndarray:
        """Probability that a text is toxic."""
        return 1 / (1 + np.exp(-np.clip(_inputs(evidence) @ self.scale, -30, 30)))


def _inputs(evidence: np.ndarray) -> np.ndarray:
    return np.c_[np.ones(len(evidence)), np.clip(evidence[:, 0], -2, 2), np.log1p(evidence[:, 1])]


def insult_words(toxic: list[str], clean: list[str]) -> tuple[Counter, Counter]:
    """Words that speak for toxicity, and all other words, each with its weight.

    Words take the label of the sentences they stand in.  An insult occurs
    in toxic texts after several different words, so that a passage which many toxic texts
    copy does not make its words insults, and next to never in clean ones.
    """
    before: dict[str, set[str]] = defaultdict(set)
    in_toxic, in_clean = Counter(), Counter()
    for texts, count in ((toxic, in_toxic), (clean, in_clean)):
        for text in set(texts):
            seen = set()
            for sentence in SENTENCE.split(text.lower()):
                words = [w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in sentence.split()]
                seen.update(words)
                if texts is toxic:
                    for a, b in zip(["", *words], words):
                        before[b].add(a)
            count.update(seen)
    rate = (len(set(clean)) + 1) / (len(set(toxic)) + 1)
    least = 2 + 0.004 * len(set(toxic))
    bad = Counter({w: n for w, n in in_toxic.items() if len(w) > 2 and n >= least and len(before[w]) >= max(3, n / 2)
                   and n * rate >= 20 * (in_clean[w] + 0.2)})
    return bad, Counter({w: n + in_toxic[w] for w, n in (in_clean | in_toxic).items() if w and w not in bad})


def _squared_hinge(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float) -> np.ndarray:
    """Weights of a linear support vector machine, by Newton steps on its active rows."""
    w, active = np.zeros(x.shape[1]), None
    for _ in range(50):
        now = y * (x @ w) < 1
        if active is not None and (now == active).all():
            break
        active = now
        a = x[active] * cost[active, None]
        w = np.linalg.solve(x[active].T @ a + ridge * np.eye(x.shape[1]), a.T @ y[active])
    return w


def fit(toxic: list[str], clean: list[str], *, landmarks: int = 200, words: int = 8_000, seed: int = 7) -> ToxicityModel:
    """Train on labelled texts.

    The landmarks are the most frequent insults and as many other words.  Word vectors are
    the kernel with the landmarks times the inverse root of the landmarks' own kernel (Nyström).
    Insults are also shown with an inserted letter.
    """
    bad, good = insult_words(toxic, clean)
    rng = np.random.default_rng(seed)
    insults = [w for w, _ in sorted(bad.items(), key=lambda x: (-x[1], x[0]))][:words // 4]
    others = sorted(good, key=lambda w: (-good[w], w))
    common, rest = others[:words // 2], others[words // 2:]
    plain = common + [rest[i] for i in sorted(rng.permutation(len(rest))[:words // 2])]
    table = np.zeros(LETTERS ** 3)
    if not insults or not plain:
        return ToxicityModel(table, -1.0, np.array([-4.0, 0.0, 0.0]))
    marks = insults[:landmarks // 2]
    spelt = insults + [w[:i] + c + w[i:] for w in marks for i in {len(w) // 3, 2 * len(w) // 3} for c in "xe" if len(w) > 3]
    for _ in range(3):  # words taken for insults join the landmarks and the examples
        chosen = marks + plain[:landmarks - len(marks)]
        values, vectors = np.linalg.eigh(kernel(chosen, chosen).astype(float))
        root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
        x = np.c_[kernel(spelt + plain, chosen) @ root, np.ones(len(spelt) + len(plain))]
        y = np.r_[np.ones(len(spelt)), -np.ones(len(plain))]
        cost = np.where(y > 0, max(1.0, len(plain) / len(spelt) / 10), 1.0)
        w = _squared_hinge(x, y, cost, 0.05)
        at, code, weight = subsequences(chosen)
        table = np.bincount(code, weight * (root @ w[:-1])[at], LETTERS ** 3)
        model = ToxicityModel(table, float(w[-1]), np.zeros(3))
        wrong = [(s, v) for v, s in zip(others, model.word_scores(others)) if s > -0.3]
        hard = [v for _, v in sorted(wrong, reverse=True)][:words // 4]
        if not set(hard) - set(plain):
            break
        plain = hard[:landmarks // 4] + [v for v in dict.fromkeys(hard + plain) if v not in set(hard[:landmarks // 4])]
    known = Memory(REMEMBERED)
    texts = toxic + clean
    evidence = np.concatenate([model.evidence(texts[i:i + 200], known) for i in range(0, len(texts), 200)])
    model.scale = _logistic(_inputs(evidence), np.r_[np.ones(len(toxic)), np.zeros(len(clean))])
    return model


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(docs: DataFrame, labels: DataFrame, *, ident: str = "doc_id", text: str = "text", label: str = "toxic",
          most: int = 3000) -> ToxicityModel:
    """Fit on at most ``most`` toxic and twice as many clean texts, drawn by a hash of their id.

    ``labels`` has one row for each labelled id; rows without a label are left out.  Without any toxic
    text the model scores every text low.
    """
    marked = labels.where(F.col(label).isNotNull()).select(F.col(ident).alias("id"), F.col(label).cast("int").alias("y"))
    marked = marked.withColumn("order", F.xxhash64("id", F.lit("toxicity")))
    drawn = marked.where("y = 1").orderBy("order").limit(most).unionAll(
        marked.where("y = 0").orderBy("order").limit(2 * most)).drop("order")
    rows = docs.select(F.col(ident).alias("id"), whole_text(text).alias("t")).join(F.broadcast(drawn), "id").collect()
    rows.sort(key=lambda r: (r.id, r.t))
    return fit([r.t for r in rows if r.y == 1], [r.t for r in rows if r.y == 0])


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic; NULL counts as an empty text."""
    known = Memory(REMEMBERED)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        values = texts.tolist()
        parts = [model.evidence(values[i:i + 1000], known) for i in range(0, len(values), 1000)]
        return pd.Series(model.score(np.concatenate(parts)) if parts else np.zeros(0))

    return score(F.coalesce(text, F.lit("")))


def score_documents(docs: DataFrame, model: ToxicityModel, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """ident and score of every row."""
    ship_package(docs.sparkSession)
    return docs.select(F.col(ident), toxicity_score(model, F.col(text)).alias("score"))
