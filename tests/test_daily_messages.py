"""Messages kept by posting day: batches in any order, moved messages, and what a run reads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postsift import jobs
from postsift.operators import feed
from postsift.plans import daily_messages, news
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_batches_in_any_order_give_the_current_messages(spark, request, tmp_path, folder):
    base, path = request.getfixturevalue(folder), str(tmp_path / "days")
    messages = jobs._t(spark, base, "messages")
    part = F.pmod(F.xxhash64("landed_at", "message_id"), F.lit(3))
    for i in (2, 0, 1, 0):
        daily_messages.add_messages(messages.filter(part == i), path)
    assert_same(daily_messages.current_messages(spark, path), base, feed.CURRENT_MESSAGES_SQL)
    posts = feed.build_posts(news.run_recent(
        lambda *window: daily_messages.current_messages(spark, path, *window), jobs._t(spark, base, "channel_registry")))
    assert_same(posts, base, feed.BUILD_POSTS_SQL)


def _row(message_id, ts, text, edited_at=None):
    day = lambda x: x and dt.datetime.fromisoformat(x)
    return ("a", 1, message_id, day(ts), day(edited_at), text, None, dt.datetime(2026, 1, 9))


def test_runs_read_their_own_days_only(spark, tmp_path):
    path = tmp_path / "days"
    schema = jobs.SCHEMAS["messages"]
    add = lambda *rows: daily_messages.add_messages(spark.createDataFrame(rows, schema), str(path))
    add()
    assert not path.exists() and daily_messages.current_messages(spark, str(path)).count() == 0
    add(_row(1, "2026-01-01 10:00:00", "one"), _row(2, "2026-01-05 10:00:00", "two"), _row(3, "2026-01-07 10:00:00", "three"))
    # An edit moves the first message to another day, and its old day keeps no trace of it.
    add(_row(1, "2026-01-05 11:00:00", "moved", "2026-01-06 00:00:00"))
    (path / "day=2026-01-07" / "part-broken.parquet").write_text("made up: not a Parquet file, so reading this day fails")
    read = lambda as_of: {(r.message_id, r.text, r.versions) for r in daily_messages.current_messages(spark, str(path), as_of).collect()}
    assert read("2026-01-05 12:00:00") == {(1, "moved", 2), (2, "two", 1)}
    assert read("2026-01-01 12:00:00") == set()
    with pytest.raises(Exception, match="part-broken"):
        read("2026-01-07 12:00:00")


def test_news_run_from_daily_messages_matches_sql(spark, sf, tmp_path):
    for _ in range(2):
        assert_same(jobs.daily_news_run(spark, sf, root=str(tmp_path)), sf, news.NEWS_DIGEST_RUN_SQL)
