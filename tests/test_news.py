import pytest
from pyspark.sql import functions as F

from postsift import jobs
from postsift.plans import news


def test_csv_roundtrip_is_lossless(spark, sf):
    back = jobs.stage_csv_roundtrip(spark, sf)
    posts = news.run_posts(jobs._t(spark, sf, "messages"), jobs._t(spark, sf, "channel_registry"))
    assert back.exceptAll(posts).count() == 0 and posts.exceptAll(back).count() == 0


def test_backfill_day_equals_single_run(spark, sf):
    full = jobs.backfill_digest_counts(spark, sf)
    assert full.count() == 42 * 6
    for day in ["2026-02-10 00:00:00", "2026-03-15 00:00:00"]:
        one = {r.stage_no: r.rows for r in jobs.funnel_counts(spark, sf, day).collect()}
        got = {r.stage_no: r.rows for r in full.filter(f"as_of = timestamp'{day}'").collect()}
        assert one == got, (day, one, got)


def test_digest_has_header_and_items(spark, sf):
    rows = jobs.build_digest(spark, sf).orderBy("seq").collect()
    assert rows[0].seq == 0 and rows[0].post_url is None
    n = rows[0].n_found
    assert [r.seq for r in rows] == list(range(0, max(n, 1) + 1))
    for r in rows[1:]:
        if n:
            assert f"{r.seq}/{n}" in r.body and r.post_url in r.plain_body


def _stories(spark, base, **options):
    return {r.post_url for r in jobs.news_digest_run(spark, base, **options).collect()}


def test_finished_runs_start_anew_and_keep_their_name(spark, sf, tmp_path):
    root = str(tmp_path / "runs")
    _stories(spark, sf, run_id="007", root=root)
    assert _stories(spark, sf, as_of="2020-01-01 00:00:00", run_id="007", root=root) == set()
    outbox = news.outbox_rows(spark, root, "007").orderBy("seq").collect()
    assert [(r.run_id, r.seq) for r in outbox] == [("007", 0), ("007", 1)]
    assert _stories(spark, sf, run_id="007", root=root) == _stories(spark, sf, run_id="007", root=root)
