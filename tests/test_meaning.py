"""Stories told in other words: against all pairs of vectors, and as blocks of a live run."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from postsift import jobs
from postsift.functions import models
from postsift.operators import meaning
from postsift.plans import live


def exact_groups(keys, vectors, likeness):
    """Which keys alike vectors connect, and the pairs that are alike."""
    rows = np.array(vectors, float)
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    pairs = [(i, j) for i, j in np.argwhere(rows @ rows.T >= likeness).tolist() if i < j]
    group = list(range(len(keys)))
    for _ in keys:
        before = list(group)
        for i, j in pairs:
            group[i] = group[j] = min(group[i], group[j])
        if group == before:
            break
    return {k: group[i] for i, k in enumerate(keys)}, [(keys[i], keys[j]) for i, j in pairs]


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_stories_equal_all_pairs_of_vectors(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {r.post_url: r for r in jobs.stories_by_meaning(spark, base).collect()}
    relevant = {r.row_key for r in jobs.cascade_filter(spark, base).collect()}
    assert set(got) == relevant
    vectors = {r.post_url: r.embedding for r in jobs._t(spark, base, "post_vectors").where(meaning.usable(F.col("embedding"))).collect()
               if r.post_url in relevant}
    exact, pairs = exact_groups(list(vectors), list(vectors.values()), 0.9)
    assert sum(got[a].story == got[b].story for a, b in pairs) >= 0.95 * len(pairs) > 0
    mixed = pd.DataFrame([(got[u].story, g) for u, g in exact.items()], columns=["story", "exact"])
    assert (mixed.groupby("story")["exact"].nunique() == 1).all()

    chars = {r.post_url: r.chars for r in jobs.current_messages(spark, base).select(
        F.concat(F.lit("https://t.me/"), "channel", F.lit("/"), "message_id").alias("post_url"), F.length("text").alias("chars")).collect()}
    for story, rows in pd.DataFrame([r.asDict() for r in got.values()]).groupby("story"):
        urls = rows["post_url"].tolist()
        best = min(urls, key=lambda u: (-(chars.get(u) or 0), u))
        assert story == min(urls) and set(rows["posts"]) == {len(urls)} and rows.loc[rows["kept"], "post_url"].tolist() == [best]


def _topics(task=None):
    # A made-up embedder that knows which words mean the same.
    topics = [("mango", "манго"), ("launch", "релиз", "debut"), ("mint", "мята"), ("sale", "скидки")]

    def call(texts):
        return [[float(any(w in t.lower() for w in words)) + 0.01 for words in topics] for t in texts]
    return call


def test_reworded_posts_meet_in_one_block(spark):
    # Made-up posts: the first two tell one story in other words, the next two share their wording.
    texts = ["Mango launch today", "Сегодня релиз: манго", "Big sale of all mint packs this week only", "Big sale of all mint packs this week only!", "Nothing"]
    posts = spark.createDataFrame([(f"https://t.me/c/{i}", "c", i, t) for i, t in enumerate(texts)],
                                  "post_url string, channel string, message_id long, post_text string")
    blocks = lambda embedder: sorted(sorted(int(u[-1]) for u in g) for g in live.story_blocks(posts, embedder).groupBy("block").agg(
        F.collect_list("post_url").alias("urls")).toPandas()["urls"])
    assert blocks(None) == [[2, 3]]
    assert blocks(models.BatchEmbedder(_topics, dim=4)) == [[0, 1], [2, 3]]


def test_vectors_are_compared_once(spark, monkeypatch):
    # Made-up vectors: 3000 in loose bundles of three.
    draw = np.random.default_rng(8)
    rows = np.repeat(draw.standard_normal((1000, 64)), 3, axis=0) + draw.standard_normal((3000, 64)) * 0.2
    compared = spark.sparkContext.accumulator(0)
    linked = meaning._linked

    def counted(*args):
        def run(batches):
            def seen():
                for batch in batches:
                    compared.add(batch.num_rows)
                    yield batch
            yield from linked(*args)(seen())
        return run

    monkeypatch.setattr(meaning, "_linked", counted)
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "id long, vec array<double>")
    got = {r.id: r.group for r in meaning.meaning_groups(df, "id", "vec").collect()}
    exact, pairs = exact_groups(list(range(3000)), rows, 0.9)
    assert sum(got[a] == got[b] for a, b in pairs) >= 0.95 * len(pairs) > 0
    assert compared.value <= 3000 * meaning.tables_for(0.9, meaning.SETS, 0.95)
