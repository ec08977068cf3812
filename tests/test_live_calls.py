"""Live runs that repeat recorded answers: their call log, what they publish, and reruns."""

import pytest
from pyspark.sql import functions as F

from postsift import jobs
from postsift.operators import answers
from postsift.plans import live_calls, live_catalog, news
from tests.oracle import assert_same

LOGGED = ["row_key", "stage", "model", "input_keys", "answer", "status", "prompt_tokens", "completion_tokens"]


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_call_log_matches_sql(spark, request, tmp_path, folder):
    base = request.getfixturevalue(folder)
    log = jobs.live_call_log(spark, base, run_id="007", root=str(tmp_path))
    assert_same(log.select(*LOGGED), base, live_calls.LIVE_CALL_LOG_SQL)
    assert log.select("call_id").distinct().count() == log.count()
    assert log.filter((F.col("status") == "error") != F.col("error").isNotNull()).count() == 0
    stories = spark.read.parquet(str(tmp_path / "stories" / "run_id=007"))
    assert_same(stories, base, news.NEWS_DIGEST_RUN_SQL)
    assert news.outbox_rows(spark, str(tmp_path), "007").count() >= 1


def test_rerun_repeats_no_stored_call(spark, sf, tmp_path):
    calls = jobs._t(spark, sf, "calls")
    replay = live_calls.replayed_calls(calls, {}, other="made-up")
    asked, broken = [], [True]

    def ask(requests, stage):
        asked.append(stage)
        if stage == "extract" and broken:
            broken.clear()
            raise RuntimeError("stopped")
        return replay(requests, stage)

    with pytest.raises(RuntimeError, match="stopped"):
        jobs.live_call_log(spark, sf, root=str(tmp_path), ask=ask)
    jobs.live_call_log(spark, sf, root=str(tmp_path), ask=ask)
    assert asked == ["first_check", "second_check", "dedup", "extract", "extract", "summary"]


def test_replies_in_groups_give_the_same_log(spark, sf):
    calls = jobs._t(spark, sf, "calls")
    posts = news.run_posts(jobs._t(spark, sf, "messages"), jobs._t(spark, sf, "channel_registry"))
    log = live_calls.live_calls(
        posts, lambda name, build: build().checkpoint(), blocks=live_calls.recorded_blocks(calls), calls_per_commit=50,
        ask=live_calls.replayed_calls(calls, {"first_check": "lite-2407"}, other="max-2408"))
    assert_same(log.select(*LOGGED), sf, live_calls.LIVE_CALL_LOG_SQL)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_catalog_update_matches_sql_and_stores_once(spark, request, tmp_path, folder):
    base, target = request.getfixturevalue(folder), str(tmp_path / "added")
    new = jobs.live_catalog_update(spark, base, target=target)
    assert_same(new.drop("embedding"), base, live_catalog.LIVE_CATALOG_UPDATE_SQL)
    assert all(len(r.embedding) == 32 for r in new.collect())
    assert spark.read.parquet(target).count() == new.count()
    assert jobs.live_catalog_update(spark, base, target=target).count() == 0


def test_catalog_update_judges_against_neighbours(spark, tmp_path):
    # Made-up products and mentions; the model knows one alias and finds every mint familiar.
    vector = "[" + ",".join(["0.5"] * 32) + "]"
    products = spark.createDataFrame([("p1", "Acme", "Mint", None, None, vector)],
                                     "id string, brand string, flavor string, desc_short string, desc_long string, embedding string")
    discovered = spark.createDataFrame([], "brand string, flavor string, info string, added_on date, embedding string")
    mentions = spark.createDataFrame(
        [("u1", 0, "akme", "Mint", None), ("u1", 1, "akme", "Lime\tIce", None), ("u2", 0, "akme", "Lime\tIce", None),
         ("u3", 0, "Zeta", "Mint", "x"), ("u4", 0, "liar", "Fig", None), ("u5", 0, "0", "Fig", None), ("u6", 0, "Acme", None, None)],
        "post_url string, pos int, brand string, flavor string, info string")

    def ask(requests, stage):
        text = F.col("text")
        brand = F.when(text == "akme\n1. Acme", '"Acme"').when(text.startswith("liar\n"), "Nobody").otherwise("0")
        fresh = F.when(text.startswith("Mint"), "0").when(text.endswith("1. Mint  "), "1")
        return requests.select("row_key", (brand if stage == "brand_match" else fresh).alias("answer"),
                               F.lit("ok").alias("status"), F.col("input_keys"), F.lit("made-up").alias("model"))

    got = live_catalog.live_catalog_update(mentions, products, discovered, ask, str(tmp_path / "added"))
    assert {(r.brand, r.flavor, r.info, r.mentions) for r in got.collect()} == {
        ("Acme", "Lime\tIce", None, 2), ("Zeta", "Mint", "x", 1)}


def test_block_listing_of_a_log(spark, odd):
    calls = jobs._t(spark, odd, "calls")
    blocks = live_calls.recorded_blocks(calls)
    listed = blocks.select("row_key", F.explode("input_keys").alias("post")).distinct()
    known = answers.dedup_listing(answers.recorded_calls(calls)).select("block_key", "post_url").distinct()
    assert listed.exceptAll(known).count() == 0 and known.exceptAll(listed).count() == 0
