"""Streaming jobs: land a table as ordered files, stop, restart, re-deliver, and compare with batch."""

import os

import pytest
from pyspark.sql import functions as F

from postsift import jobs
from postsift.operators import feed
from postsift.streaming import feeds, post_status
from tests.oracle import assert_same


def _land(df, col, folder, chunks=3):
    cuts = df.agg(F.percentile_approx(col, [i / chunks for i in range(1, chunks)], 1000).alias("q")).first()["q"]
    bounds = [None] + list(cuts) + [None]
    parts = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(col) > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(col) <= F.lit(hi))
        parts.append(df.filter(cond))
    return parts


def _run_twice(df, col, folder, job):
    parts = _land(df, col, folder)
    parts[0].write.parquet(f"{folder}/landing/c0")
    job(f"{folder}/landing/*", f"{folder}/table", f"{folder}/ckpt")
    for i, p in enumerate(parts[1:], start=1):
        p.write.parquet(f"{folder}/landing/c{i}")
    parts[0].write.parquet(f"{folder}/landing/c9")
    return job(f"{folder}/landing/*", f"{folder}/table", f"{folder}/ckpt")


def test_compaction_keeps_current_rows(spark, odd, tmp_path):
    folder = str(tmp_path)
    got = _run_twice(jobs._t(spark, odd, "messages"), "landed_at", folder,
                     lambda s, tb, ck: feeds.stream_current_messages(spark, s, tb, ck))
    compacted = feeds.current_from_state(
        feeds.compact(spark, f"{folder}/table", ["channel", "message_id"], f"{folder}/compacted"))
    assert got.exceptAll(compacted).count() == 0 and compacted.exceptAll(got).count() == 0


@pytest.mark.parametrize("calls_first", [True, False])
def test_post_status_in_any_order(spark, odd, tmp_path, calls_first):
    channels = feed.clean_registry(jobs._t(spark, odd, "channel_registry"))
    messages, calls = ({"name": n, "rows": jobs._t(spark, odd, n), "half": F.pmod(F.xxhash64(k), F.lit(2))}
                       for n, k in (("messages", "landed_at"), ("calls", "call_id")))
    ahead, behind = (calls, messages) if calls_first else (messages, calls)

    def land(table, name, rows):
        rows.coalesce(1).write.parquet(f"{tmp_path}/{table['name']}/{name}")

    for table in (ahead, behind):
        land(table, "none", table["rows"].limit(0))
    land(ahead, "a", ahead["rows"].filter(ahead["half"] == 1))
    land(ahead, "b", ahead["rows"].filter(ahead["half"] == 0))
    run = lambda: post_status.stream_post_status(spark, f"{tmp_path}/messages/*", f"{tmp_path}/calls/*", channels,
                                                 f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    run()
    land(behind, "c", behind["rows"].filter(behind["half"] == 0))
    land(ahead, "again", ahead["rows"].filter(ahead["half"] == 1))
    run()
    land(behind, "d", behind["rows"].filter(behind["half"] == 1))
    assert_same(run(), odd, post_status.STREAM_POST_STATUS_SQL)


def test_a_post_without_an_answer_is_judged_later(spark, odd, tmp_path):
    calls = jobs._t(spark, odd, "calls")
    channels = feed.clean_registry(jobs._t(spark, odd, "channel_registry"))
    jobs._t(spark, odd, "messages").coalesce(1).write.parquet(str(tmp_path / "landing" / "a"))
    run = lambda known: feeds.incremental_news_run(spark, f"{tmp_path}/landing/*", channels, feeds.recorded_judge(known),
                                                   str(tmp_path / "news"), str(tmp_path / "checkpoint"))
    assert run(calls.filter("stage = 'first_check' and call_id % 2 = 0")).filter("passed").count() == 0
    assert_same(run(calls), odd, feeds.INCREMENTAL_NEWS_RUN_SQL)


def _landed(rows, folder):
    rows.repartition(5).write.parquet(folder)
    return folder


def test_only_posts_with_a_current_text_are_judged(spark, tmp_path):
    """The texts are made up for this test."""
    asked = []

    def judge(posts):
        asked.append(sorted(r.post_url.rsplit("/", 1)[1] for r in posts.select("post_url").collect()))
        return posts.select("post_url", F.lit(True).alias("passed"))

    def run(*versions):
        rows = [("shop", 1, number, f"2026-01-0{day} 10:00:00", None, text, None, f"2026-01-0{day} 10:00:00") for number, day, text in versions]
        columns = feeds.feed_schema()
        spark.createDataFrame(rows, "channel string, channel_id long, message_id long, ts string, edited_at string, text string, "
                              "media string, landed_at string").select(*[F.col(c.name).cast(c.dataType) for c in columns]) \
            .coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        asked.clear()
        found = feeds.incremental_news_run(spark, f"{tmp_path}/landing", spark.createDataFrame([("shop",)], "channel string"), judge,
                                           f"{tmp_path}/news", f"{tmp_path}/checkpoint")
        return [x for a in asked for x in a], sorted((r.message_id, r.post_text) for r in found.collect())

    assert run((1, 5, "new mints"), (2, 5, ""), (3, 5, "a sale")) == (["1", "3"], [(1, "new mints"), (3, "a sale")])
    # A late older text does not bring an emptied post back, a newer one does, and a judged post is not asked about again.
    assert run((2, 4, "old text"), (3, 6, "")) == ([], [(1, "new mints")])
    assert run((2, 7, "new text"), (1, 7, "more mints")) == (["2"], [(1, "more mints"), (2, "new text")])
