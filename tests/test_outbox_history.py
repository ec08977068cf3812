"""The outbox after a history of runs, and the calls that runs still owe."""

import html
import re

import pytest

from postsift import jobs
from postsift.operators import answers
from postsift.plans import news
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_pending_calls_match_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert assert_same(jobs.pending_calls(spark, base), base, news.PENDING_CALLS_SQL) > 0


def test_each_run_keeps_the_digest_of_its_last_start(spark, sf, tmp_path):
    runs = jobs._t(spark, sf, "runs").collect()
    last = {r.run_id: r.as_of for r in sorted(runs, key=lambda r: (r.started_at, r.attempt_id))}
    got = {}
    for r in jobs.outbox_history(spark, sf).collect():
        assert r.as_of == last[r.run_id]
        got.setdefault(r.run_id, {})[r.seq] = r
        if r.format == "HTML":
            assert html.unescape(re.sub("<[^>]*>", "", r.body)) == r.plain_body
        else:
            assert re.sub(r"\\(.)", r"\1", r.body.replace("*", "")) == r.plain_body
            assert not re.search(r"(?<!\\)[_\[\]()~`>#+\-=|{}.!]", r.body)
    assert got.keys() == last.keys()
    for run_id in sorted(last)[:2] + sorted(last)[-1:]:
        digest = jobs.build_digest(spark, sf, as_of=last[run_id], run_id=run_id, root=str(tmp_path / "one")).collect()
        columns = ("seq", "n_found", "n_checked", "post_url", "summary")
        assert {tuple(r[c] for c in columns) for r in digest} == {tuple(r[c] for c in columns) for r in got[run_id].values()}


def test_other_runs_stay_in_the_outbox(spark, sf, tmp_path):
    tables = [jobs._t(spark, sf, t) for t in ("messages", "channel_registry", "calls")]
    runs, path = jobs._t(spark, sf, "runs"), str(tmp_path / "outbox")
    names = [r.run_id for r in runs.select("run_id").distinct().orderBy("run_id").limit(2).collect()]
    first = news.outbox_history(runs.where(runs.run_id == names[0]), *tables, path).count()
    both = news.outbox_history(runs.where(runs.run_id == names[1]), *tables, path)
    assert {r.run_id for r in both.select("run_id").distinct().collect()} == set(names)
    assert both.where(both.run_id == names[0]).count() == first


def test_extracted_fields_keep_their_json_text(spark):
    # Made-up model answers with numbers, objects, repeated keys, a fence and text after the JSON.
    given = {
        "a": '[{"brand": 2.0, "flavor": {"b": 1, "a": 2}, "info": 0.0}, 7, {"brand": "0", "info": false}]',
        "b": '```json\n{"brand": "x", "flavor": true, "flavor": [1, "y"], "info": null}\n```',
        "c": '{"brand": "x"} and more', "d": "[]", "e": "{}", "f": "5", "g": '[{"brand": "x"', "h": "",
    }
    rec = spark.createDataFrame([(k, "extract", v, "ok") for k, v in given.items()],
                                "row_key string, stage string, answer string, status string")
    got = sorted(tuple(r) for r in answers.extract_mentions(rec).collect())
    assert got == [("a", 0, "2.0", '{"b":1,"a":2}', None), ("a", 2, "0", None, None),
                   ("b", 0, "x", '[1,"y"]', None), ("e", 0, None, None, None)]
    counts = {r.row_key: r.n for r in rec.select("row_key", answers.mention_count(rec.answer).alias("n")).collect()}
    assert counts == {"a": 2, "b": 1, "c": 0, "d": 0, "e": 1, "f": 0, "g": 0, "h": 0}
