"""A cheap learned relevance scorer that pre-screens posts before the paid checks.

Labels are the strong check's recorded verdicts; the feature is the post's
current text.  The model is Spark ML's hashed binary term features and an
L1-regularized logistic regression, so training is a distributed pass over
the labelled posts and scoring is a map over them.  Keys are split into train
and test by a hash of the post_url, so the same inputs always give the same
split and a post never moves between the two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.functions.text import is_blank, post_url
from postsift.session import stored

TEST_SHARE_BUCKETS = 5


def labelled_posts(verdicts: DataFrame, current: DataFrame) -> DataFrame:
    """``post_url, label, text`` for recorded verdicts whose post has a current message."""
    labels = verdicts.filter(F.col("status") == "ok").select(
        F.col("row_key").alias("post_url"), F.col("passed").cast("int").alias("label"))
    texts = current.select(post_url(F.col("channel"), F.col("message_id")).alias("post_url"),
                           F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return labels.join(texts, "post_url")


def is_test(url: Column) -> Column:
    """About one key in ``TEST_SHARE_BUCKETS`` (20%) goes to test, by a hash of the post_url."""
    return F.pmod(F.xxhash64(url), F.lit(TEST_SHARE_BUCKETS)) == 0


def relevance_pipeline(features: int = 1 << 16, reg: float = 0.02) -> Pipeline:
    """Words, numbers and single symbols (emoji and punctuation carry announcement cues) as binary
    hashed features, and an L1-regularized logistic regression that keeps only informative ones."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]", gaps=False,
                       toLowercase=True),
        HashingTF(inputCol="words", outputCol="features", numFeatures=features, binary=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=reg,
                           elasticNetParam=1.0),
    ])


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the scorer on the train keys."""
    return relevance_pipeline().fit(labelled.filter(~is_test(F.col("post_url"))).withColumn(
        "label", F.col("label").cast("double")))


def _probabilities(weights: np.ndarray, intercept: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch.column("features").field("indices")
            post = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy(zero_copy_only=False))
            margin = intercept + np.bincount(post, weights[terms.flatten().to_numpy()], len(terms))
            scores = pa.array(1 / (1 + np.exp(-margin)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], [*batch.schema.names[:-1], "score"])
    return run


def score(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """``posts`` with ``score`` in [0, 1]: the model's probability that a post passes the strong check.

    Tasks get the weights alone. The fitted regression's own functions cannot always be sent to
    them once a session has run many queries.
    """
    *features, regression = model.stages
    found = PipelineModel(features).transform(posts).select(*posts.columns, "features")
    schema = T.StructType([*posts.schema.fields, T.StructField("score", T.DoubleType())])
    return found.mapInArrow(_probabilities(regression.coefficients.toArray(), regression.intercept), schema)


def train_relevance_filter(verdicts: DataFrame, current: DataFrame) -> DataFrame:
    """Train on the train keys and score the held-out test keys: ``post_url, label, score``."""
    data = stored(labelled_posts(verdicts, current), "labelled-posts")
    model = train(data)
    return score(model, data.filter(is_test(F.col("post_url")))).select("post_url", "label", "score")


def most_lost(relevant: int, kept_share: float, confidence: float) -> int:
    """How many of so many relevant posts a cut-off may lose and still keep ``kept_share`` of all with this confidence; -1 if none.

    If the true loss were larger than allowed, losing so few would have a probability of at most 1 - ``confidence``.
    """
    lost = 1 - kept_share
    log_term, total, k = relevant * math.log(kept_share), 0.0, 0
    while k <= relevant:
        total += math.exp(log_term)
        if total > 1 - confidence:
            return k - 1
        log_term += math.log((relevant - k) / (k + 1) * lost / kept_share) if k < relevant else 0
        k += 1
    return relevant


def prescreen(first: DataFrame, passed: DataFrame, current: DataFrame, kept_share: float = 0.95,
              confidence: float = 0.95) -> tuple[DataFrame, float]:
    """Posts with a learned score and whether it is worth paying for their checks, and the cut-off.

    ``first`` holds the verdicts of the first check and ``passed`` the keys that pass both.  One
    part of the training posts fits the scorer.  The cut-off is the score that loses so few relevant posts of the other
    part that ``kept_share`` of all relevant posts stay with this ``confidence``; with too few of them, every post stays.
    Returns post_url, relevant, part (train, test or new), score, kept.
    """
    posts = current.filter(~is_blank(F.col("text"))).select(post_url(F.col("channel"), F.col("message_id")).alias("post_url"), "text")
    judged = first.filter(F.col("status") == "ok").select(F.col("row_key").alias("post_url"), F.lit(True).alias("judged"))
    good = passed.select(F.col("row_key").alias("post_url"), F.lit(True).alias("good")).distinct()
    posts = posts.join(judged, "post_url", "left").join(good, "post_url", "left").select(
        "post_url", "text", F.when(F.col("judged"), F.coalesce("good", F.lit(False))).alias("relevant"))
    part = F.when(F.col("relevant").isNull(), "new").when(is_test(F.col("post_url")), "test").otherwise("train")
    posts = stored(posts.withColumn("part", part), "posts-to-screen")
    fitted = F.pmod(F.xxhash64("post_url", F.lit("fit")), F.lit(2)) == 0
    training = posts.filter("part = 'train'")
    sample = training.filter(fitted).withColumn("label", F.col("relevant").cast("double"))
    if sample.select("label").distinct().count() < 2:
        return posts.select("post_url", "relevant", "part", F.lit(1.0).alias("score"), F.lit(True).alias("kept")), 0.0
    scored = stored(score(relevance_pipeline().fit(sample), posts).select("post_url", "relevant", "part", "score"), "screened-posts")
    held = scored.filter((F.col("part") == "train") & F.col("relevant") & ~fitted)
    count = held.count()
    lost = most_lost(count, kept_share, confidence)
    cut = held.select(F.percentile_approx("score", max(lost, 0) / max(count, 1), 1_000_000)).first()[0] if lost > 0 else 0.0
    return scored.withColumn("kept", F.col("score") >= F.lit(cut)), float(cut)


def prescreen_report(screened: DataFrame, cut: float) -> DataFrame:
    """Per part: the cut-off, posts, calls saved, and the shares of relevant and irrelevant posts kept."""
    share = lambda rows: F.count_if(rows & F.col("kept")) / F.nullif(F.count_if(rows), F.lit(0))
    return screened.groupBy("part").agg(F.lit(cut).alias("cut_off"), F.count("*").alias("posts"), F.count_if(~F.col("kept")).alias("calls_saved"),
                                        share(F.col("relevant")).alias("relevant_kept"), share(~F.col("relevant")).alias("irrelevant_kept"))


__all__ = ["prescreen", "prescreen_report", "most_lost", "labelled_posts", "is_test", "relevance_pipeline", "train", "score", "train_relevance_filter"]
