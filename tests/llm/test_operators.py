"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from postsift.llm import bpe, language_model, mixing, similarity_digest, simhash, token_files, toxicity
from postsift.llm.exact_dedup import duplicate_classes
from postsift.llm.personal_data import find_personal_data, span_list
from postsift.llm.sharding import kd_shards

SCHEMA = "doc_id long, text string, source string, kept string, record string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: nulls, empty and long ones, ties, copies, and columns named like the operators' own."""
    draw = random.Random(5)
    words = ["".join(draw.choices("aeinorst", k=draw.randint(1, 7))) for _ in range(80)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(60)]
    texts += [None, "", "", " \n ", "x", "É Ü ß 中文 😀", "word " * 3000, texts[0], texts[0], texts[0] + " more", "a  b \t c"]
    return [(i * 3, t, None if i % 11 == 5 else f"s{i % 4}", "k", "r") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_have_equal_bytes_and_gapless_slots(docs, rows, none):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    cut = lambda d: kd_shards(d, {"id": F.col("doc_id"), "size": size}, size, F.col("doc_id"), shards=3, rows_per_block=5)
    small = docs.where("doc_id <> 198")  # without the one text that outweighs a shard
    found = cut(small).collect()
    assert sorted(r.id for r in found) == sorted(r[0] for r in rows if r[0] != 198)
    weight, slots = Counter(), defaultdict(list)
    for r in found:
        weight[r.shard] += r.weight
        slots[r.shard].append(r.slot)
    assert max(weight.values()) - min(weight.values()) <= 2 * max(r.weight for r in found)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert cut(none).count() == 0
    assert sorted(r.slot for r in cut(docs.limit(1).union(docs.limit(1))).collect()) in ([0, 0], [0, 1])


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies(docs, rows, none, keep):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    pick = min if keep == "smallest" else max
    found = duplicate_classes(docs, keep=keep).collect()
    assert len(found) == len(rows)
    by_id = {r[0]: r for r in rows}
    for r in found:
        text = by_id[r.doc_id][1] or ""
        assert (r.keep_id, r.group_size, r.kept) == (pick(groups[text]), len(groups[text]), r.doc_id == pick(groups[text]))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert tuple(r.record) == by_id[r.doc_id]
    assert duplicate_classes(none).count() == 0


def test_a_heavy_text_is_split_and_still_one_group(spark):
    copies = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 < 2, "same").otherwise(
        F.col("id").cast("string")).alias("text"))
    found = duplicate_classes(copies).groupBy("group_size", "keep_id").count().where("group_size > 1").collect()
    assert [tuple(r) for r in found] == [(2000, 0, 2000)]


def test_personal_data_spans(spark):
    # Made-up addresses and numbers; the account and card numbers are published examples with right checksums.
    texts = ["é mail a.b@c.de, x@y@z.com_d@e.f! 1.2.3.4.5.6.7.8 and 300.1.1.1 or 010.0.0.255", "+1 (017) 555-7713 4539 1488 0343 6467 0",
             "4539148803436467 4539148803436468 IBAN GB82 WEST 1234 5698 7654 32 GB83WEST12345698765432", "ssn 123-45-6789; part 123-45-6789",
             None, "", "5" * 5000, "a" * 20000 + "@b.c"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in match.split(".")),
                "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.s.split(",") if r.s else [] for r in find_personal_data(docs).select("doc_id", span_list(F.col("spans")).alias("s")).collect()}
    for i, text in enumerate(texts):
        text = "" if text is None or len(text) > 9000 else text  # the plain email pattern is quadratic in long runs
        want = [f"{k}:{a}:{b}" for a, _, b, k in sorted((m.start(), n, m.end(), k) for n, (k, p) in enumerate(patterns.items())
                                                        for m in re.finditer(p, text) if valid(k, m[0]))]
        if i < 7:
            assert [s for s in found[i] if s.split(":")[0] in patterns] == want, text[:80]
    assert found[7] == ["email:0:20004"]
    assert [s for s in found[2] if s.startswith("iban")] == ["iban:39:66"]
    assert found[3] == ["national_id:4:15"]  # only with a word that says what it is


def _kind_spans(spark, kind, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [[t[s.start:s.stop] for s in r.spans if s.kind == kind]
            for t, r in zip(texts, find_personal_data(docs).orderBy("doc_id").collect())]


def test_account_numbers_end_where_their_country_says(spark):
    # Published example numbers with right checksums, in made-up texts.
    be, at, de, gb = "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    texts = [f"IBAN {be} BIC GKCCBEBB", f"{at} 2024 EUR", f"{be} {de} {gb} BIC", f"{be.replace(' ', '')} BIC", f"{be[:-1]}5 BIC"]
    assert _kind_spans(spark, "iban", texts) == [[be], [at], [be, de, gb], [be.replace(" ", "")], []]


def test_context_names_all_numbers_of_a_list(spark):
    # Made-up numbers.
    a, b, c = "123-45-6789", "234-56-7890", "345-67-8901"
    texts = [f"ssn {a}, {b}", f"{a} is my SSN", f"SSN: {a}; {b}\n{c}", f"{a}, {b} are tax ids, tax id", f"ssn {'x' * 40} {a} {'x' * 40} ssn"]
    assert _kind_spans(spark, "national_id", texts) == [[a, b], [a], [a, b, c], [a, b], []]


def test_covering_masks_miss_no_pair():
    draw = random.Random(1)
    for distance in (1, 2, 3):
        masks = simhash.covering_masks(distance)
        for _ in range(3000):
            flipped = sum(1 << b for b in draw.sample(range(64), distance))
            assert any(m & flipped == 0 for m in masks)


def test_near_duplicates_match_all_pairs(docs, rows, none):
    prints = {r[0]: simhash.text_fingerprint(r[1] or "", 3) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == group and len(found) == len(rows)
    assert simhash.near_duplicates(none).count() == 0


def test_bucket_links_connect_chains_without_all_pairs():
    values = np.array([(1 << i) - 1 for i in range(60)], np.uint64)
    assert len(list(simhash.bucket_links(values, 3))) == 59


def test_near_duplicates_that_differ_in_the_sign_bit(spark, monkeypatch):
    """Texts that spell their own fingerprints: pairs, and a group that shares buckets."""
    monkeypatch.setattr(simhash, "fingerprint", lambda text, words: text.cast("long"))
    top, far = 1 << 63, 0x0F0F_3333_5555_00FF
    prints = [0, top | 1, far, far ^ (top | 1 << 20 | 1 << 41), 0xFFFF << 24, 0xFFFF << 24 ^ (top | 2), 0xFFFF << 24 ^ (top | 4)]
    docs = spark.createDataFrame([(i, str(p - (1 << 64) if p >> 63 else p)) for i, p in enumerate(prints)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 4, 6: 4}
    signed = np.array(prints[4:], np.uint64).view(np.int64)
    assert len(list(simhash.bucket_links(signed, 2))) == 2


def test_mix_targets_and_copies(docs, rows, none):
    assert mixing.share_targets([10, 100, 100], [5, 2, 1], 315, 2.0) == [20.0, pytest.approx(590 / 3), pytest.approx(295 / 3)]
    words = F.coalesce(F.size(F.filter(F.split("text", "\\s+"), lambda w: w != "")), F.lit(0))
    words = F.when(F.col("text").isNull(), 0).otherwise(words)
    run = lambda: sorted(map(tuple, mixing.mix_sources(docs, words).collect()))
    found = run()
    assert found == run() and len(found) == len(rows)
    source = {r[0]: r[2] for r in rows}
    taken, target, largest = Counter(), {}, Counter()
    for i, size, _, goal, copies in found:
        assert 0 <= copies <= 2
        taken[source[i]] += size * copies
        target[source[i]] = goal
        largest[source[i]] = max(largest[source[i]], size)
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    assert mixing.mix_sources(none, words).count() == 0


def test_automaton_encodes_like_merging_by_rank():
    """A made-up vocabulary with overlapping merges, against merging the best pair again and again."""
    merges = [("a", "a"), ("a", "b"), ("aa", "b"), ("b", "a"), ("ab", "ab"), ("aa", "aa"), ("b", "b"), ("ba", "aa"), ("bb", "a")]
    vocabulary = {t: i for i, t in enumerate(["a", "b", *["".join(m) for m in merges]])}
    rank = {m: k for k, m in enumerate(merges)}

    def plain(word):
        parts = list(word)
        while pairs := [(rank[p], i) for i, p in enumerate(zip(parts, parts[1:])) if p in rank]:
            _, i = min(pairs)
            parts[i:i + 2] = ["".join(parts[i:i + 2])]
        return [vocabulary[p] for p in parts]

    words = ["".join(random.Random(i).choices("ab", k=i % 40)) for i in range(1500)]
    automaton = bpe.Automaton(vocabulary, merges)
    assert [np.frombuffer(x, "<u4").tolist() for x in automaton.encode_words([w.encode() for w in words])] == [plain(w) for w in words]


ODD_TEXTS = ["", " ", "<|endoftext|>", "a<|endoftext|> b <|endoftext|>  ", "a  b   c ", "a \n b", "\n\n a", "it's 'S WE'LL", "ΑΣ ΟΔΟΣ",
             "x\x1cy !\x1d!", "中文 😀🎉", "ÅÅ é", "hahaha" * 40, "12 345.6", "İstanbul ǅ"]


def _texts():
    draw = random.Random(3)
    return ODD_TEXTS + ["".join(draw.choices("aabcdeth  \n\t'sré19.,!Éß中", k=draw.randint(0, 40))) for _ in range(500)]


def test_tokenizers_agree_with_the_library():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    for file, own in (("word_bpe_49k.json", bpe.WordTokenizer), ("byte_bpe_50k.json", token_files.ChunkTokenizer)):
        library, ours = Tokenizer.from_file(os.path.join(folder, file)), own(os.path.join(folder, file))
        for text, ids in zip(_texts(), ours.encode(_texts())):
            want = library.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == want, text
            if own is bpe.WordTokenizer:
                assert ours.decode(ids) == library.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("n", [0, 1, 2, 255, 256, 257, 40_000])
@pytest.mark.parametrize("ids", [1, 2, 60_000])
def test_frames_round_trip(n, ids):
    tokens = np.random.default_rng(n).integers(0, ids, n).astype("<u4")
    frame = token_files.pack_frame(np.array([-5, 7]), np.array([n, 0]), tokens)
    doc_ids, sizes, found = token_files.unpack_frame(frame)
    assert doc_ids.tolist() == [-5, 7] and sizes.tolist() == [n, 0] and (found == tokens).all()
    if n > 1000 and ids > 1:
        with pytest.raises(ValueError):
            token_files.unpack_frame(frame[:-4] + bytes(b ^ 1 for b in frame[-4:]))


def test_token_files_keep_order_and_place(docs, rows, none, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = token_files.ChunkTokenizer(file).encode
    token_files.write_token_files(docs, str(tmp_path / "a"), file, end_id=0)
    found = {r.doc_id: r for r in token_files.read_token_index(docs.sparkSession, str(tmp_path / "a")).collect()}
    at = 0
    for i, text, *_ in rows:
        ids = encode([text or ""])[0] + bytes(4)
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (at, len(ids) // 4, zlib.crc32(ids))
        at += len(ids) // 4
    token_files.write_token_files(none, str(tmp_path / "b"), file, end_id=0)
    assert token_files.read_token_index(docs.sparkSession, str(tmp_path / "b")).count() == 0


def test_window_entropy_is_shannons():
    data = bytes(random.Random(2).choices(b"abcdefgh ", k=300))
    plain = [-sum(c / 32 * math.log2(c / 32) for c in Counter(data[i:i + 32]).values()) / 5 * 1000 for i in range(len(data) - 31)]
    assert np.abs(similarity_digest.window_entropy(np.frombuffer(data, np.uint8), 32) - plain).max() <= 0.51


def test_one_more_character_changes_a_digest_little():
    words = random.Random(5).choices([a + b + c for a in "bdkmst" for b in "aeiou" for c in "lnrx"], k=4000)  # made up
    texts = [" ".join(words[i:i + 100]).encode() for i in range(0, 4000, 100)]
    for size in (3, 7, 8, 31, 32, 63, 64, 65, 127, 300):
        now, more = (similarity_digest.digests([t[:n] for t in texts]) for n in (size, size + 1))
        assert min(similarity_digest.likeness(a, b) for a, b in zip(now, more)) > 0.6
        assert np.mean([similarity_digest.likeness(a, b) for a, b in zip(now, more[1:])]) < 0.3


def test_digests_recognise_edits(docs, rows, none):
    found = {r.doc_id: r for r in similarity_digest.compare_edits(docs).collect()}
    assert len(found) == len(rows)
    order = sorted(rows, reverse=True)
    for (i, text, *_), (_, other, *_) in zip(order, order[1:] + order[:1]):
        text, other = text or "", other or ""
        edited = text[:len(text) - len(text) // 2] + other[:len(text) // 2]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    same = [found[r[0]].fingerprint for r in rows if r[1] == rows[0][1]]
    assert len(same) == 3 and len(set(same)) == 1
    long = [r for i, r in found.items() if r.n_chars > 100]
    assert np.mean([r.near_edited for r in long]) > np.mean([r.near_next for r in long])
    assert similarity_digest.compare_edits(none).count() == 0


def test_language_model_counts_and_distribution(docs, rows, none):
    held = F.col("doc_id") % 5 == 0
    found = {r.doc_id: r for r in language_model.score_texts(docs, ~held).collect()}
    tokens = {r[0]: [*(r[1] or "").encode().lower().split(), None] for r in rows}
    c = Counter(w for i, ws in tokens.items() if i % 5 for w in ws)
    pairs = Counter(p for i, ws in tokens.items() if i % 5 for p in zip([0, *ws], ws))
    n, v = sum(c.values()), len(c)
    after = Counter()
    repeats = Counter()
    for (h, _), k in pairs.items():
        after[h] += k
        repeats[h] += k - 1
    for i, ws in tokens.items():
        base = sum(math.log10((c[w] + 1) / (n + v + 1)) for w in ws)
        score = sum(math.log10((max(pairs[h, w] - 1, 0) / after[h] if after[h] else 0)
                               + (1 - repeats[h] / after[h] if after[h] else 1) * ((c[w] - 0.5) / n if c[w] else 0.5 * v / n))
                    for h, w in zip([0, *ws], ws))
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(ws), sum(c[w] > 0 for w in ws), n)
        assert found[i].base_score == pytest.approx(base) and found[i].score == pytest.approx(score)
    assert language_model.score_texts(none, ~held).count() == 0


def test_language_model_totals_beyond_32_bits():
    """Two blocks that each claim three billion of every word and word pair."""
    block = language_model.Block(["a b a b", "b"], np.array([True, True]), np.zeros(0, np.uint64), 1)
    asked = block.questions()
    for column in ("counts", "arc_counts"):
        asked[column] = [np.full(len(x) // 4, 3_000_000_000, "<u4").tobytes() for x in asked[column]]
    answers = language_model._answers(pd.concat([asked.assign(block=0), asked.assign(block=1)], ignore_index=True))
    counts, repeats, arcs = (language_model.read_totals(answers[c][:1]) for c in ("counts", "repeats", "arc_counts"))
    assert set(counts) == set(arcs) == {6_000_000_000} and max(repeats) == 2 * 5_999_999_999
    assert set(block.scores(counts, repeats, arcs)["train_tokens"]) == {6_000_000_000}


def test_toxicity_on_held_out_texts(spark):
    """Made-up sentences in which made-up insults mark the toxic texts."""
    draw = random.Random(4)
    insults = ["blorghead", "snivvel", "grumpwit"]
    plain = ["".join(draw.choices("aeinorstlmd", k=draw.randint(2, 8))) for _ in range(600)]

    def text(toxic, change=lambda w: w):
        words = draw.choices(plain, k=30)
        for _ in range(3 * toxic):
            words.insert(draw.randint(0, 30), change(draw.choice(insults)))
        return " ".join(words) + "."

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 300] + [(1000, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    found = {r.doc_id: r.score for r in toxicity.score_documents(docs, model).collect()}
    assert all((found[i] >= 0.3) == y for i, _, y in rows if i >= 300)
    assert found[1000] == found[1001] < 0.3
    gapped = model.word_scores(["b.l.o.r.g.h.e.a.d", "blorgxhead", "snivvel!!", *plain])
    assert gapped[:3].min() > np.median(gapped[3:])
    spaced = spark.createDataFrame([(i, text(i % 2, " ".join)) for i in range(20)], docs.schema)
    assert all((r.score >= 0.3) == r.doc_id % 2 for r in toxicity.score_documents(spaced, model).collect())
    assert {"you", "bl.org"} <= toxicity.distinct_words("Y o u  b l. o r g")
    assert toxicity.score_documents(docs.limit(0), toxicity.train(docs, labels.limit(0))).count() == 0
