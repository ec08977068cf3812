"""The model-driven stages run live: relevance cascade, embeddings and the novelty check.

Backends are parameters (see :mod:`postsift.functions.models`).  The defaults
are offline stand-ins that run inside the JVM, so the dataflow can be run and
checked without a model service:

* a keyword rule for the cheap first check (any launch word),
* a stricter rule for the strong second check (a launch word and a product noun),
* signed feature hashing for embeddings,
* a containment rule for the novelty judge (known when the mention's flavor
  appears in a neighbour's text).

A real model plugs in as a :class:`BatchBackend` or :class:`BatchEmbedder`;
everything around the calls stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.models import (ExpressionBackend, HashingEmbedder, Task, embed, model_map,
                                       reply_columns)
from postsift.functions.text import answer_int, post_url, strip_answer
from postsift.operators import catalog, neighbours
from postsift.session import scratch_root, stored

# Offline stand-in vocabulary: words that announce a product launch, in Russian and English.
LAUNCH_WORDS = ["новинка", "новинки", "новый", "новая", "новое", "новые", "релиз", "лимитка", "лимитированная",
                "скоро", "анонс", "запуск", "new", "launch", "release", "limited", "drop", "announce"]
# Offline stand-in vocabulary: product nouns the strong check also asks for.
PRODUCT_WORDS = ["вкус", "вкусы", "линейка", "табак", "flavor", "flavour", "line", "tobacco", "blend", "mix"]

FIRST_CHECK = Task("Answer 1 if the post hints at a new product, else 0.", "small", 0.0)
SECOND_CHECK = Task("Answer 1 if the post itself announces a product that readers could not buy before, else 0.", "large", 0.0)
NOVELTY = Task("Given a product and numbered known products, answer 0 if it is one of them, else 1.", "large", 0.0)


def keyword_backend(words: list[str] = LAUNCH_WORDS) -> ExpressionBackend:
    """Answer ``1`` when the text holds one of ``words`` as a whole word, else ``0``."""
    pattern = r"(?iU)(^|[^\p{L}\p{N}])(" + "|".join(words) + r")($|[^\p{L}\p{N}])"
    return ExpressionBackend(lambda text: F.when(text.rlike(pattern), "1").otherwise("0"))


def strict_backend(words: list[str] = LAUNCH_WORDS, nouns: list[str] = PRODUCT_WORDS) -> ExpressionBackend:
    """Answer ``1`` for a launch word with a product noun."""
    launch = r"(?iU)(^|[^\p{L}\p{N}])(" + "|".join(words) + r")($|[^\p{L}\p{N}])"
    noun = r"(?iU)(^|[^\p{L}\p{N}])(" + "|".join(nouns) + r")($|[^\p{L}\p{N}])"
    return ExpressionBackend(lambda text: F.when(text.rlike(launch) & text.rlike(noun), "1").otherwise("0"))


def contains_backend() -> ExpressionBackend:
    """Novelty judge on ``flavor <TAB> context``: ``0`` (known) when the flavor occurs in the context."""
    def judge(prompt: Column) -> Column:
        flavor = F.lower(F.substring_index(prompt, "\t", 1))
        context = F.lower(F.regexp_replace(prompt, "^[^\t]*\t", ""))
        return F.when((flavor != "") & context.contains(flavor), "0").otherwise("1")
    return ExpressionBackend(judge)


def cascade_live(posts: DataFrame, first=None, second=None, first_task: Task = FIRST_CHECK,
                 second_task: Task = SECOND_CHECK) -> DataFrame:
    """Judge posts with a cheap then a strong model; the strong one sees only the cheap one's survivors.

    Returns every post with ``first_answer``, ``first_status``, ``second_answer``, ``second_status``,
    ``verdict`` (the last stage's integer) and ``passed``.  Posts with NULL or
    empty text make no call.
    """
    first = first or keyword_backend()
    second = second or strict_backend()
    one = reply_columns(model_map(posts, "post_text", first_task, first, "r1"), "r1").withColumnsRenamed({
        "answer": "first_answer", "status": "first_status", "error": "first_error",
        "prompt_tokens": "first_prompt_tokens", "completion_tokens": "first_completion_tokens"})
    v1 = answer_int(F.col("first_answer"))
    one = one.withColumn("first_passed", (F.col("first_status") == "ok") & F.coalesce(v1 != 0, F.lit(False)))
    # The first stage's answers feed both the second stage and the result; a reliable checkpoint
    # stores them once, so no first-stage call is made twice.
    scratch_root(posts.sparkSession)
    one = one.checkpoint()
    survivors = one.filter("first_passed")
    two = reply_columns(model_map(survivors.select("post_url", "post_text"), "post_text", second_task, second, "r2"),
                        "r2").select("post_url", F.col("answer").alias("second_answer"),
                                     F.col("status").alias("second_status"),
                                     F.col("prompt_tokens").alias("second_prompt_tokens"),
                                     F.col("completion_tokens").alias("second_completion_tokens"))
    j = one.join(two, "post_url", "left")
    v2 = answer_int(F.col("second_answer"))
    return j.select(
        "post_url", "channel", "message_id", "first_answer", "first_status", "second_answer", "second_status",
        F.when(F.col("second_status") == "ok", v2).alias("verdict"),
        (F.col("first_passed") & (F.col("second_status") == "ok") & F.coalesce(v2 != 0, F.lit(False))).alias("passed"),
        (F.coalesce("first_prompt_tokens", F.lit(0)) + F.coalesce("second_prompt_tokens", F.lit(0)))
        .alias("prompt_tokens"),
        (F.coalesce("first_completion_tokens", F.lit(0)) + F.coalesce("second_completion_tokens", F.lit(0)))
        .alias("completion_tokens"),
    )


def embed_products(products: DataFrame, discovered: DataFrame, embedder=HashingEmbedder()) -> DataFrame:
    """Catalog entries embedded as documents and discovered products embedded as queries."""
    entries = catalog.catalog_entries(catalog.one_per_product(products)).select(
        F.lit("catalog").alias("source"), "id", "brand", "text", F.lit("document").alias("mode"))
    queries = discovered.select(
        F.lit("discovered").alias("source"), F.lit(None).cast("string").alias("id"), "brand",
        catalog.discovered_text().alias("text"), F.lit("query").alias("mode"))
    docs = embed(entries, "text", embedder, "document")
    qs = embed(queries, "text", embedder, "query")
    return docs.unionByName(qs)


def novelty_check(mentions: DataFrame, products: DataFrame, discovered: DataFrame, embedder=HashingEmbedder(),
                  judge=None, k: int = 5) -> DataFrame:
    """Decide for each extracted mention whether it is new, with live brand resolution, search and judge.

    Brands are resolved against the catalog and earlier discoveries (exact, normalized, one edit);
    unresolved brands are ``new_brand``.  A mention is embedded as a query and
    searched among the known products of its brand (catalog entries and
    earlier discoveries, embedded as documents); with no neighbour it is
    ``new``; otherwise the judge reads the numbered neighbours.
    """
    judge = judge or contains_backend()
    m = mentions.select(
        F.concat(F.col("post_url"), F.lit("#"), F.col("pos").cast("string")).alias("mention_key"),
        F.col("brand").alias("spelling"), "flavor", "info")
    brands = catalog.distinct_brands(products.select("brand").union(discovered.select("brand")))
    resolved = catalog.resolve_brands(m.select(F.col("spelling").alias("brand")), brands)
    m = m.join(resolved.select("spelling", F.col("brand").alias("resolved"), "method"), "spelling", "left")

    known = catalog.known_products(catalog.one_per_product(products), discovered).withColumn(
        "candidate_id", F.coalesce(F.col("id"), F.concat(F.lit("discovered:"), F.xxhash64("brand", "text").cast(
            "string"))))
    scratch_root(mentions.sparkSession)
    # Embedded documents and queries are each read twice (search and context), so they are stored once.
    docs = embed(known.select("brand", "candidate_id", "text"), "text", embedder, "document", "vec")
    docs = docs.dropDuplicates(["candidate_id"]).withColumn("norm", _norm(F.col("vec"))).filter(F.col("norm") > 0) \
        .checkpoint()
    qs = m.filter(F.col("resolved").isNotNull() & F.col("flavor").isNotNull()).select(
        "mention_key", F.col("resolved").alias("brand"), catalog.discovered_text().alias("qtext"), "flavor")
    qs = embed(qs, "qtext", embedder, "query", "vec").withColumn("norm", _norm(F.col("vec"))) \
        .withColumn("qid", F.xxhash64("mention_key")).checkpoint()
    pairs = neighbours.knn_pairs(qs.filter(F.col("norm") > 0), docs, k)
    ctx = (
        pairs.join(docs.select("candidate_id", "text"), "candidate_id")
        .groupBy("qid").agg(F.sort_array(F.collect_list(F.struct("rank", "text"))).alias("items"))
        .select("qid", F.size("items").alias("neighbours"), F.array_join(F.transform(
            "items", lambda x: F.concat(x["rank"].cast("string"), F.lit(". "), x["text"])), "\n").alias("context"))
    )
    asked = qs.join(ctx, "qid").select("mention_key", "neighbours",
                                       F.concat(_untabbed("flavor"), F.lit("\t"), _untabbed("context")).alias("prompt"))
    judged = reply_columns(model_map(asked, "prompt", NOVELTY, judge, "r"), "r").select(
        "mention_key", "neighbours", F.col("answer").alias("novelty_answer"), F.col("status").alias("novelty_status"))
    j = m.join(judged, "mention_key", "left")
    a = strip_answer(F.col("novelty_answer"))
    decision = (
        F.when(F.col("spelling").isNull() | F.col("flavor").isNull(), "undecided")
        .when(F.col("resolved").isNull(), "new_brand")
        .when(F.col("neighbours").isNull(), "new")
        .when(a == "0", "known").when(a == "1", "new").otherwise("undecided")
    )
    return j.select("mention_key", F.coalesce("resolved", "spelling").alias("brand"), "flavor", "info",
                    F.col("method").alias("brand_method"), F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
                    decision.alias("decision"))


def _untabbed(name: str) -> Column:
    """A text without tabs, which separate the parts of a prompt."""
    return F.translate(F.coalesce(name, F.lit("")), "\t", " ")


def _norm(vec: Column) -> Column:
    return F.sqrt(F.aggregate(vec, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))


# ------------------------------------------------------ extraction, summaries and the live run

EXTRACT = Task("List every product the post announces as JSON objects with brand, flavor and info; 0 if unknown.",
               "large", 0.0)
SUMMARY = Task("Summarize the post in one short phrase naming every brand and product.", "large", 1.0)

# Offline stand-in pattern: "<launch word> от <brand>: <flavor>" style announcements.
ANNOUNCEMENT = r"(?iU)\bот\s+([\p{L}\p{N}][\p{L}\p{N} &'.-]*?)\s*:\s*([^!\n.?]+)"


def pattern_extractor(pattern: str = ANNOUNCEMENT) -> ExpressionBackend:
    """Offline extraction: every announcement of the post as a JSON array of objects."""
    def extract(text: Column) -> Column:
        brands, flavors = (F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) for group in (1, 2))
        return F.to_json(F.zip_with(brands, flavors, lambda brand, flavor: F.struct(
            brand.alias("brand"), F.trim(flavor).alias("flavor"), F.lit(0).alias("info"))))
    return ExpressionBackend(extract)


def leading_words(words: int = 8) -> ExpressionBackend:
    """Offline summary: the first ``words`` words of the post."""
    return ExpressionBackend(lambda text: F.array_join(F.slice(F.split(F.trim(text), r"\s+"), 1, words), " "))


def as_recorded(replies: DataFrame, key: str, stage: str) -> DataFrame:
    """Live replies in the shape of recorded answers, so the recorded-answer parsers apply unchanged."""
    return replies.select(F.col(key).alias("row_key"), F.lit(stage).alias("stage"), "answer", "status")


def story_blocks(posts: DataFrame, embedder=None, likeness: float = 0.9) -> DataFrame:
    """Blocks of posts that may tell one story, for a judge to compare: post_url, block.

    Posts meet by shared word sequences and, with an ``embedder``, also by
    embeddings of at least ``likeness``, so that a story told in other words reaches the judge as well.
    """
    from postsift.operators import components, dedup, meaning

    worded = dedup.duplicate_blocks(posts.select("channel", "message_id", F.col("post_text").alias("text"))).select(
        post_url(F.col("channel"), F.col("message_id")).alias("post_url"), F.col("component").alias("block"))
    if embedder is None:
        return worded
    vectors = embed(posts.select("post_url", "post_text"), "post_text", embedder, "document", "vec")
    alike = meaning.meaning_groups(vectors, "post_url", "vec", likeness, dim=embedder.dim)
    links = worded.union(alike).select(F.col("post_url").alias("a"), F.col("block").alias("b"))
    grouped = stored(components.connected_components(links), "story-blocks")
    several = grouped.groupBy("label").agg(F.count("*").alias("posts")).where(F.col("posts") > 1)
    return grouped.join(several, "label").select(F.col("node").alias("post_url"), F.col("label").alias("block"))


def news_run_live(posts: DataFrame, cascade_first=None, cascade_second=None, extractor=None, summarizer=None,
                  judge=None, max_rows: int = 10, embedder=None) -> tuple[DataFrame, DataFrame]:
    """The news job with live models: cascade, near-duplicate rounds, extraction and summaries.

    Returns ``(stories, mentions)``.  Each paid stage runs on the previous
    stage's survivors only and is stored once before it is read again.  With an ``embedder``,
    reworded stories are compared too.
    """
    from postsift.operators import answers
    from postsift.plans import dedup_rounds
    from postsift.plans.news import number_stories

    judged = cascade_live(posts, cascade_first, cascade_second).filter("passed")
    relevant = posts.join(judged.select("post_url", "verdict"), "post_url").checkpoint()
    rounds = dedup_rounds.dedup_rounds(relevant.select("post_url", "post_text"), story_blocks(relevant, embedder),
                                       judge or dedup_rounds.longest_post, max_rows=max_rows)
    unique = relevant.join(rounds.filter(~F.col("kept")).select("post_url"), "post_url", "left_anti").checkpoint()
    # Replies are stored before they are parsed, so that no call is made twice.
    extracted = stored(reply_columns(model_map(unique, "post_text", EXTRACT, extractor or pattern_extractor(), "r"), "r"),
                       "extractions")
    mentions = answers.extract_mentions(as_recorded(extracted, "post_url", "extract"))
    summarized = stored(reply_columns(model_map(unique, "post_text", SUMMARY, summarizer or leading_words(), "r"), "r"),
                        "summaries")
    summaries = answers.summaries(as_recorded(summarized, "post_url", "summary"))
    stories = number_stories(unique.join(summaries, "post_url", "left").select(
        "post_url", "channel", "message_id", "verdict", "summary"))
    return stories.select("post_url", "channel", "message_id", "verdict", "summary", "seq", "n"), mentions


__all__ = ["keyword_backend", "strict_backend", "contains_backend", "cascade_live", "embed_products",
           "novelty_check", "pattern_extractor", "leading_words", "as_recorded", "story_blocks", "news_run_live",
           "LAUNCH_WORDS", "PRODUCT_WORDS"]
