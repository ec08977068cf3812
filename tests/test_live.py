"""Model backends and the live stages, with offline backends and made-up clients."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from postsift import jobs
from postsift.functions import models
from postsift.plans import live
from postsift.sources.tables import SCHEMAS


def _calls_client(task):
    # A made-up client: answers "1" for texts containing "new", fails on texts containing "boom".
    def call(texts):
        out = []
        for t in texts:
            if "boom" in t:
                raise RuntimeError("service failed")
            out.append(models.Reply("1" if "new" in t.lower() else "0", 10, 1))
        return out
    return call


def test_batch_and_expression_backends_agree(spark):
    df = spark.createDataFrame([(1, "A new flavor"), (2, "old stock"), (3, None), (4, ""), (5, "boom new")],
                               "id int, text string")
    task = models.Task("Answer 1 for new products.")
    batch = {r.id: (r.answer, r.status) for r in models.reply_columns(
        models.model_map(df, "text", task, models.BatchBackend(_calls_client, batch_size=2))).collect()}
    expr = {r.id: (r.answer, r.status) for r in models.reply_columns(models.model_map(
        df, "text", task, models.ExpressionBackend(lambda c: models.F.when(
            models.F.lower(c).contains("new"), "1").otherwise("0")))).collect()}
    assert batch[1] == ("1", "ok") and batch[2] == ("0", "ok")
    assert batch[3] == (None, "skipped") and batch[4] == (None, "skipped")
    assert batch[5][1] == "error"
    assert all(batch[i] == expr[i] for i in (1, 2, 3, 4))


def test_cascade_calls_second_stage_only_for_survivors(spark, sf):
    out = jobs.semantic_filter_live(spark, sf).collect()
    assert all(r.second_status is None for r in out if r.first_answer != "1")
    assert all(r.passed == (r.first_answer == "1" and r.second_answer == "1") for r in out)


def test_embeddings_have_unit_length(spark, sf):
    rows = jobs.embed(spark, sf).collect()
    assert {r.mode for r in rows} == {"document", "query"}
    for r in rows[:50]:
        n = sum(x * x for x in r.embedding)
        assert len(r.embedding) == 32 and (abs(n - 1) < 1e-4 or n == 0)


def test_novelty_decisions_are_valid(spark, odd):
    rows = jobs.novelty_check_live(spark, odd).collect()
    assert {r.decision for r in rows} <= {"new", "known", "undecided", "new_brand"}
    assert len({r.mention_key for r in rows}) == len(rows)


def test_novelty_knows_discovered_brands_and_texts_with_tabs(spark):
    # Made-up tables: the only known product was discovered earlier and has a tab in its name.
    products = spark.createDataFrame([("p1", "Other", "Plum", None, None, None)], SCHEMAS["products"])
    discovered = spark.createDataFrame([("Acme", "Lime\tIce", None, None, None)], SCHEMAS["discovered"])
    mentions = spark.createDataFrame([("u1", 0, "Acme", "Lime\tIce", None), ("u2", 0, "Acme", "Lime\tFig", None)],
                                     "post_url string, pos int, brand string, flavor string, info string")
    got = live.novelty_check(mentions, products, discovered).collect()
    assert {(r.mention_key, r.brand, r.decision) for r in got} == {("u1#0", "Acme", "known"), ("u2#0", "Acme", "new")}


def test_relevance_scorer_quality(spark, sf):
    out = jobs.train_relevance_filter(spark, sf)
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
        out.withColumn("label", out.label.cast("double")))
    assert auc >= 0.65
    again = {r.post_url for r in jobs.train_relevance_filter(spark, sf).collect()}
    assert again == {r.post_url for r in out.collect()}


def test_keyword_rule():
    assert "новинка" in live.LAUNCH_WORDS


def test_each_eligible_row_is_called_once_per_stage(spark):
    # Made-up posts; the client counts its calls in accumulators.
    first_calls = spark.sparkContext.accumulator(0)
    second_calls = spark.sparkContext.accumulator(0)

    def counting(acc, rule):
        def factory(task):
            def call(texts):
                acc.add(len(texts))
                return [rule(t) for t in texts]
            return call
        return factory

    posts = spark.createDataFrame(
        [(f"https://t.me/c/{i}", "c", i, text) for i, text in enumerate(
            ["new mango", "old stock", None, "", "new line of mint", "nothing", "new", "plain"] * 5)],
        "post_url string, channel string, message_id bigint, post_text string").repartition(3)
    first = models.BatchBackend(counting(first_calls, lambda t: "1" if "new" in t else "0"), batch_size=4)
    second = models.BatchBackend(counting(second_calls, lambda t: "1" if "line" in t else "0"), batch_size=4)
    out = live.cascade_live(posts, first, second).collect()
    eligible = sum(1 for r in out if r.first_status == "ok")
    assert first_calls.value == eligible == 30
    assert second_calls.value == sum(1 for r in out if r.first_answer == "1") == 15
    assert {r.post_url for r in out if r.passed} == {f"https://t.me/c/{i}" for i in range(40) if i % 8 == 4}


def test_live_news_run(spark, sf):
    from postsift.plans import news

    posts = news.run_posts(jobs._t(spark, sf, "messages"), jobs._t(spark, sf, "channel_registry"))
    stories, mentions = live.news_run_live(posts)
    rows = stories.collect()
    assert sorted(r.seq for r in rows) == list(range(1, len(rows) + 1))
    assert all(r.n == len(rows) for r in rows)
    urls = {r.post_url for r in rows}
    assert urls <= {r.post_url for r in posts.collect()}
    assert {r.post_url for r in mentions.collect()} <= urls


def test_pattern_extractor_gives_parseable_json(spark):
    # Made-up announcement and a plain post.
    df = spark.createDataFrame([("u1", "🎉 Новинка от Acme: Mango Mint!"), ("u2", "просто разговор")],
                               "post_url string, post_text string")
    from postsift.operators import answers

    replies = models.reply_columns(models.model_map(df, "post_text", live.EXTRACT, live.pattern_extractor(), "r"), "r")
    got = [(r.post_url, r.brand, r.flavor, r.info) for r in
           answers.extract_mentions(live.as_recorded(replies, "post_url", "extract")).collect()]
    assert got == [("u1", "Acme", "Mango Mint", None)]
