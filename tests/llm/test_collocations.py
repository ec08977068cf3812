"""Collocations against a plain count of all phrases, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

from postsift.llm import collocations
from postsift.llm.collocations import mine_collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n string"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least, most):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in frequent.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                longer[part] = max(longer[part], a)
        scored = []
        for p, a in frequent.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(scored)[:most])]
    return sorted(found)


def texts():
    """Made-up texts with set phrases, repeated words, odd white space and breaks; some empty, very long or NULL."""
    draw = random.Random(2)
    words = ["New", "york", "CITY", "the", "the", "of", "ÉTÉ", "a b", "x", "-", *(f"rare{i}" for i in range(40))]
    made = [" ".join(draw.choices([*words, "new york city hall", "out of", "ha ha ha ha ha", "end. Start", "tab\there", "line\r\nend"],
                                  k=draw.randint(0, 40))) for _ in range(200)]
    made += [None, "", " \t", ".,;", "ha " * 3000, "New York City Hall, " * 50, "\x00 nul"]
    return [(t, [None, "en", "und", "de"][i % 4]) for i, t in enumerate([*made, *made[:20]])]


def test_equal_to_counting_every_phrase(spark, monkeypatch):
    rows = texts()
    docs = spark.createDataFrame([(i, t, lang, "p", "n") for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)
    for least, most in ((5, 2000), (12, 4)):
        got = sorted(tuple(r) for r in mine_collocations(docs, least=least, most=most).collect())
        assert got and got == plain(rows, least, most)


def test_filter_marks_exactly_the_frequent_slots():
    np, draw = collocations.np, random.Random(3)
    slots = [draw.randrange(1 << 32) for _ in range(300)] + [0, 1, collocations.RANGE - 1, collocations.RANGE, (1 << 32) - 1]
    tasks = [np.array(draw.choices(slots, k=900) + [7] * 70_000, np.uint32) for _ in range(3)]
    sent = collocations.pa.Table.from_batches([collocations._slot_counts([t[:100], t[100:]]) for t in tasks]).sort_by("range")
    size, bits = collocations.RANGE // collocations.SHARED // 8, np.zeros(collocations.FILTER_BITS // 8, np.uint8)
    for row in (r for b in collocations._frequent_slots(sent.to_batches(max_chunksize=50), 10) for r in b.to_pylist()):
        bits[row["range"] * size:(row["range"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    frequent = {s // collocations.SHARED for s, n in Counter(np.concatenate(tasks).tolist()).items() if n >= 10}
    assert 7 // collocations.SHARED in frequent and len(frequent) < 300
    assert set(np.flatnonzero(np.unpackbits(bits, bitorder="little")).tolist()) == frequent


def test_a_full_filter_changes_no_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "_frequent_bits", lambda *_: collocations.np.full(collocations.FILTER_BITS // 8, 255, "uint8"))
    rows = texts()
    docs = spark.createDataFrame([(i, t, lang, "p", "n") for i, (t, lang) in enumerate(rows)], SCHEMA)
    assert sorted(tuple(r) for r in mine_collocations(docs, least=5).collect()) == plain(rows, 5, 2000)


def test_no_documents(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
