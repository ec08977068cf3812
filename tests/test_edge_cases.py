"""Edge cases with small rows built here; all rows are made up for the tests."""

import datetime as dt

from postsift.operators import answers, catalog, feed, neighbours
from postsift.sources.tables import CALLS, CHANNEL_REGISTRY, MESSAGES

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _calls(spark, rows):
    """rows: (row_key, stage, answer, status, input_keys)"""
    full = [(i, k, s, "m", keys, a, st, None, 1, 1, T0 + dt.timedelta(seconds=i))
            for i, (k, s, a, st, keys) in enumerate(rows)]
    return spark.createDataFrame(full, CALLS)


def test_filter_answers(spark):
    given = {"a": "1", "b": '"1"', "c": " 1 ", "d": "2", "e": "-1", "f": "0", "g": "yes", "h": "1.0", "i": "",
             "j": "99999999999"}
    calls = _calls(spark, [(k, "first_check", a, "ok", None) for k, a in given.items()] +
                   [("k", "first_check", None, "error", None)])
    got = {r.row_key: (r.status, r.passed) for r in
           answers.semantic_filter(answers.recorded_calls(calls)).collect()}
    assert {k for k, (_, p) in got.items() if p} == {"a", "b", "c", "d", "e"}
    assert got["f"] == ("ok", False)
    assert all(got[k] == ("invalid", False) for k in "ghij")
    assert got["k"] == ("error", False)


def test_dedup_answers(spark):
    posts = ["p0", "p1", "p2"]
    good = {"b1": "0,2", "b2": '"0,2"', "b3": "2,0,0"}
    bad = {"b4": "7", "b5": "-1", "b6": "none", "b7": ""}
    calls = _calls(spark, [(b, "dedup", a, "ok", posts) for b, a in {**good, **bad}.items()])
    got = {}
    for r in answers.dedup_survivors(answers.recorded_calls(calls)).collect():
        got.setdefault(r.block_key, set()).add((r.post_url, r.kept_by))
    for b in good:
        assert got[b] == {("p0", "answer"), ("p2", "answer")}
    for b in bad:
        assert got[b] == {(p, "fallback") for p in posts}


def test_extraction_answers(spark):
    obj = '{"brand":"A","flavor":0,"info":"0"}'
    given = {"u1": obj, "u2": "```json\n" + obj + "\n```\n", "u3": '[{"brand":"A"},5,{"brand":"B"}]',
             "u4": "{}", "u5": "[]", "u6": "0", "u7": '[{"brand":"A"', "u8": '[{"brand": false, "flavor": 1.5}]'}
    calls = _calls(spark, [(k, "extract", a, "ok", None) for k, a in given.items()])
    rows = answers.extract_mentions(answers.recorded_calls(calls)).collect()
    got = {}
    for r in rows:
        got.setdefault(r.post_url, []).append((r.pos, r.brand, r.flavor, r.info))
    assert got["u1"] == [(0, "A", None, "0")] and got["u2"] == [(0, "A", None, "0")]
    assert sorted(got["u3"]) == [(0, "A", None, None), (2, "B", None, None)]
    assert got["u4"] == [(0, None, None, None)]
    assert got["u8"] == [(0, None, "1.5", None)]
    assert not ({"u5", "u6", "u7"} & set(got))


def test_registry_urls(spark):
    urls = ["https://t.me/abc", "https://t.me/abc/12", "https://t.me/s/abc", "https://t.me/abc?x=1", None,
            "http://t.me/abc", "@abc", "", "https://t.me/ABC", "https://example.com/abc"]
    reg = spark.createDataFrame([(i, u, None, None, None) for i, u in enumerate(urls)], CHANNEL_REGISTRY)
    got = {r.channel: r.entries for r in feed.clean_registry(reg).collect()}
    assert got == {"abc": 3, "s": 1, "abc?x=1": 1}
    rejects = {r.entry_id: r.reason for r in feed.registry_rejects(reg).collect()}
    assert rejects == {4: "null", 5: "not_telegram", 6: "not_telegram", 7: "empty", 9: "not_telegram"}


def test_window_bounds_and_cap(spark):
    as_of = T0
    rows = [("c", 1, 1, as_of - dt.timedelta(days=1), None, "edge", None, as_of),
            ("c", 1, 2, as_of - dt.timedelta(days=1, seconds=1), None, "old", None, as_of),
            ("c", 1, 3, as_of + dt.timedelta(seconds=1), None, "future", None, as_of)]
    rows += [("d", 2, 100 + i, as_of - dt.timedelta(minutes=200 - i), None, "t" if i < 100 else None, None, as_of)
             for i in range(101)]
    msgs = spark.createDataFrame(rows, MESSAGES)
    got = feed.recent_messages(msgs, as_of).collect()
    assert {r.message_id for r in got if r.channel == "c"} == {1}
    assert len([r for r in got if r.channel == "d"]) == 99


def test_vectors_and_neighbours(spark):
    prods = spark.createDataFrame(
        [("a", "B", "x", None, None, "[0.1,-2e-05,3]"), ("b", "B", "x", None, None, "[a]"),
         ("c", "B", "y", None, None, "[]"), ("d", "B", "z", None, None, "[1,0,0]"),
         ("e", "B", "w", None, None, "[0,0,0]"), ("f", "B", "v", None, None, "{1,2,3}")],
        "id string, brand string, flavor string, desc_short string, desc_long string, embedding string")
    assert {r.id for r in catalog.load_vectors(prods, dim=3).collect()} == {"a", "d", "e"}
    uniq = catalog.one_per_product(prods)
    assert {r.flavor: r.id for r in uniq.collect()}["x"] == "a"
    disc = spark.createDataFrame([("B", "q", None, dt.date(2026, 3, 1), "[1,0,0.5]")],
                                 "brand string, flavor string, info string, added_on date, embedding string")
    rows = neighbours.knn_join(disc, uniq, k=5, dim=3).orderBy("rank").collect()
    assert [r.candidate_id for r in rows] == ["d", "a"]


def test_novelty_answers(spark):
    calls = _calls(spark, [("m#0", "novelty", "0", "ok", ["x"]), ("m#1", "novelty", " \"1\" ", "ok", ["x", "x"]),
                           ("m#2", "novelty", "maybe", "ok", ["x"]), ("m#3", "novelty", "0", "ok", []),
                           ("m#4", "novelty", None, "error", ["x"])])
    got = {r.mention_key: (r.decision, r.candidates) for r in
           answers.novelty_decisions(answers.recorded_calls(calls)).collect()}
    assert got == {"m#0": ("known", 1), "m#1": ("new", 1), "m#2": ("undecided", 1), "m#3": ("new", 0),
                   "m#4": ("undecided", 0)}


def test_current_version_rules(spark):
    e1, e2 = T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2)
    rows = [("c", 1, 1, T0, None, "orig", None, T0), ("c", 1, 1, T0, e2, "second", None, T0),
            ("c", 1, 1, T0, e1, "first", None, e2), ("c", 1, 1, T0, e2, "second", None, e2),
            ("c", 1, 1, T0, e2, "second", None, e2)]
    cur = feed.current_messages(spark.createDataFrame(rows, MESSAGES)).collect()
    assert len(cur) == 1 and cur[0].text == "second" and cur[0].landed_at == e2.replace(tzinfo=None)
    assert cur[0].versions == 3 and cur[0].first_landed_at == T0.replace(tzinfo=None)
