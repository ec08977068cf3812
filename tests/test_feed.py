import pytest

from pyspark.sql import functions as F

from postsift import jobs
from postsift.operators import feed
from tests.oracle import assert_same

CASES = [
    ("current_messages", feed.CURRENT_MESSAGES_SQL),
    ("messages_as_of_landing", feed.MESSAGES_AS_OF_LANDING_SQL),
    ("clean_registry", feed.CLEAN_REGISTRY_SQL),
    ("registry_rejects", feed.REGISTRY_REJECTS_SQL),
    ("subscribed_messages", feed.SUBSCRIBED_MESSAGES_SQL),
    ("recent_messages", feed.RECENT_MESSAGES_SQL),
    ("channel_activity", feed.CHANNEL_ACTIVITY_SQL),
    ("stale_channels", feed.STALE_CHANNELS_SQL),
    ("late_arrivals", feed.LATE_ARRIVALS_SQL),
    ("message_edit_history", feed.MESSAGE_EDIT_HISTORY_SQL),
    ("channel_daily_volume", feed.CHANNEL_DAILY_VOLUME_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, base), base, sql)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_ingest_matches_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same(jobs.ingest_messages(spark, base), base, feed.INGEST_MESSAGES_SQL)


def test_quarantine_reasons(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    earlier = t0 - dt.timedelta(hours=1)
    rows = [("a", 1, 1, t0, None, "ok", None, t0), (None, 1, 2, t0, None, "x", None, t0),
            ("a", 1, 0, t0, None, "x", None, t0), ("a", 1, 3, None, None, "x", None, t0),
            ("a", 1, 4, t0, earlier, "x", None, t0), ("a", 1, 1, t0, None, "ok", None, t0)]
    df = spark.createDataFrame(rows, jobs.SCHEMAS["messages"])
    valid, rejects = feed.split_landed(df)
    assert valid.count() == 1
    assert sorted(r.reason for r in rejects.collect()) == [
        "bad_message_id", "edited_before_posted", "null_channel", "null_ts"]


def test_current_messages_ignores_order_partitioning_and_replays(spark, odd):
    msgs = jobs._t(spark, odd, "messages")
    once = feed.current_messages(msgs)
    twice = feed.current_messages(msgs.unionByName(msgs).repartition(7, "text"))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_cascade_is_the_conjunction_of_its_stages(spark, sf):
    from postsift.operators import answers

    rec = answers.recorded_calls(jobs._t(spark, sf, "calls"))
    first = {r.row_key for r in answers.semantic_filter(rec, "first_check").filter("passed").collect()}
    second = {r.row_key for r in answers.semantic_filter(rec, "second_check").filter("passed").collect()}
    both = {r.row_key for r in jobs.cascade_filter(spark, sf).collect()}
    assert both == first & second


def test_landed_json_quarantines_bad_lines(spark, tmp_path):
    from postsift.sources.landing import read_landed_json

    # Made-up landed lines: two good messages, a broken line and a message without a channel.
    lines = [
        '{"channel":"a","channel_id":1,"message_id":5,"ts":"2026-03-01T10:00:00Z","text":"NA","landed_at":"2026-03-01T10:00:05Z"}',
        '{"channel":"a","channel_id":1,"message_id":6,"ts":"2026-03-01T11:00:00Z","text":null,"landed_at":"2026-03-01T11:00:01Z"}',
        '{"channel":"a", "message_id": ',
        '{"channel":null,"channel_id":1,"message_id":7,"ts":"2026-03-01T12:00:00Z","landed_at":"2026-03-01T12:00:00Z"}',
    ]
    path = tmp_path / "landed.json"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    valid, rejects = read_landed_json(spark, str(path))
    got = {r.message_id: r.text for r in valid.collect()}
    assert got == {5: "NA", 6: None}
    assert sorted(r.reason for r in rejects.collect()) == ["null_channel", "unparsable"]


def test_unique_texts_are_within_five_percent(spark, sf):
    from postsift.functions.text import text_key

    current = feed.current_messages(jobs._t(spark, sf, "messages"))
    exact = {(r.channel, r.day): r.n for r in current.filter(F.col("text").isNotNull()).groupBy(
        "channel", F.to_date("ts").alias("day")).agg(F.count_distinct(text_key(F.col("text"))).alias("n")).collect()}
    found = {(r.channel, r.day): r.unique_texts for r in feed.approx_unique_texts(current).collect()}
    assert found.keys() == exact.keys() and all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())
