"""The learned relevance scorer: scores from its weights, and inputs that are read once."""

import math
from types import SimpleNamespace

import numpy as np

from postsift.plans import relevance


def test_score_needs_only_the_weights(spark):
    weights = np.zeros(1 << 16)
    posts = spark.createDataFrame([("a", "new drink"), ("b", "drink drink"), ("c", ""), ("d", "new")], "post_url string, text string")
    *features, _ = relevance.relevance_pipeline().getStages()
    words = features[1].indexOf
    weights[words("new")], weights[words("drink")] = 1.5, -0.5
    regression = SimpleNamespace(coefficients=SimpleNamespace(toArray=lambda: weights), intercept=0.25)
    got = {r.post_url: r.score for r in relevance.score(SimpleNamespace(stages=[*features, regression]), posts).collect()}
    for url, margin in {"a": 1.25, "b": -0.25, "c": 0.25, "d": 1.75}.items():
        assert math.isclose(got[url], 1 / (1 + math.exp(-margin)))


def test_training_and_scoring_read_messages_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    current = spark.range(60).selectExpr("'c' channel", "id message_id", "if(id % 2 = 0, 'new drink', 'old news') text")
    current = current.mapInArrow(counted, current.schema)
    verdicts = spark.range(60).selectExpr("concat('https://t.me/c/', id) row_key", "'ok' status", "id % 2 = 0 passed")
    assert relevance.train_relevance_filter(verdicts, current).count() > 0
    assert read.value == 60
