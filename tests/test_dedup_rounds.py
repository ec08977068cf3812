from postsift.plans import dedup_rounds as rounds


def test_rounds_shrink_a_large_block_to_its_longest_post(spark):
    # Made-up block: 25 copies of one story with different lengths, plus a single post of its own block.
    rows = [(f"https://t.me/c/{i}", "story " + "x" * i, "b1") for i in range(1, 26)]
    rows.append(("https://t.me/d/1", "alone", "b2"))
    df = spark.createDataFrame(rows, "post_url string, post_text string, block string")
    out = {r.post_url: (r.kept, r.rounds_judged) for r in
           rounds.dedup_rounds(df.select("post_url", "post_text"), df.select("post_url", "block"),
                               max_rows=4, rounds=3).collect()}
    assert len(out) == 26
    kept = [u for u, (k, _) in out.items() if k and u.startswith("https://t.me/c/")]
    assert kept == ["https://t.me/c/25"]
    assert out["https://t.me/c/25"][1] == 3
    assert out["https://t.me/d/1"] == (True, 0)


def test_failing_judge_keeps_everything(spark):
    # Made-up block of three posts and a judge that always fails.
    df = spark.createDataFrame([(f"u{i}", "t" * i, "b") for i in range(3)], "post_url string, post_text string, block string")

    def broken(chunk):
        raise RuntimeError("judge unavailable")

    out = rounds.dedup_rounds(df.select("post_url", "post_text"), df.select("post_url", "block"), judge=broken)
    assert all(r.kept for r in out.collect())


def test_chunks_keep_to_their_limits(spark):
    # Made-up blocks: a large one of short and long posts, and one that fits a single chunk.
    rows = [(f"u{i}", "x" * (i % 7 * 30), "b") for i in range(6000)] + [(f"v{i}", "y" * 10, "c") for i in range(10)]
    posts = spark.createDataFrame(rows, "post_url string, post_text string, block string")
    seen = rounds._chunked(posts, 0, 10, 500).selectExpr("block", "chunk", "length(post_text) AS size", "last")
    chunks = seen.groupBy("block", "chunk").agg({"*": "count", "size": "sum"}).toPandas()
    assert chunks["count(1)"].sum() == 6010
    assert chunks["count(1)"].max() <= 10 and chunks["sum(size)"].max() <= 500
    assert (chunks["block"] == "c").sum() == 1 and 900 <= len(chunks) < 4000
    assert {(r.block, r.last) for r in seen.select("block", "last").distinct().collect()} == {("b", False), ("c", True)}
