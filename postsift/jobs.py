"""Runnable jobs over a data set folder.

Each job takes a session and the folder holding the service's tables
(``<folder>/<table>.parquet``), builds its plan from the operators and
returns the result DataFrame.  Jobs that publish tables write them under the
session's shared ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators import answers, brand_search, catalog, costs, dedup, delivery, feed, meaning, mentions, neighbours, reach, release, vector_index
from postsift.functions import models
from postsift.functions.text import post_url
from postsift.plans import catalog_update, daily_messages, dedup_rounds as rounds, live, live_calls, live_catalog, news, relevance
from postsift.session import fresh_dir, use_utc
from postsift.sources import sinks
from postsift.sources.tables import SCHEMAS, read_table


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, name)


# ------------------------------------------------------------------ feed

def ingest_messages(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Validate landed messages, quarantine bad rows and write the messages table.

    A later call with the same ``root`` replaces both tables; without it they go to a new folder.
    """
    valid, rejects = feed.split_landed(_t(spark, base, "messages"))
    out = root or fresh_dir(spark, "ingest_messages")
    return sinks.write_ingested(spark, valid, rejects, out)


def current_messages(spark: SparkSession, base: str) -> DataFrame:
    """One current row per channel message, latest edit first."""
    return feed.current_messages(_t(spark, base, "messages"))


def messages_as_of_landing(spark: SparkSession, base: str, cutoff: str = "2026-03-01 00:00:00") -> DataFrame:
    """Current messages as known at a past landing time."""
    return feed.messages_as_of_landing(_t(spark, base, "messages"), cutoff)


def clean_registry(spark: SparkSession, base: str) -> DataFrame:
    """Distinct subscribed channel names from the hand-kept registry."""
    return feed.clean_registry(_t(spark, base, "channel_registry"))


def registry_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Registry rows that give no channel, with the reason."""
    return feed.registry_rejects(_t(spark, base, "channel_registry"))


def subscribed_messages(spark: SparkSession, base: str) -> DataFrame:
    """Current messages of registered channels."""
    cur = feed.current_messages(_t(spark, base, "messages"))
    return feed.subscribed_messages(cur, feed.clean_registry(_t(spark, base, "channel_registry")))


def recent_messages(spark: SparkSession, base: str, as_of=feed.DEFAULT_AS_OF) -> DataFrame:
    """Each subscribed channel's newest messages of the last day, at most 100."""
    return news.run_recent(_t(spark, base, "messages"), _t(spark, base, "channel_registry"), as_of)


def channel_activity(spark: SparkSession, base: str, as_of=feed.DEFAULT_AS_OF) -> DataFrame:
    """Posts of the last day per registered channel, silent ones with 0."""
    channels = feed.clean_registry(_t(spark, base, "channel_registry"))
    return feed.channel_activity(channels, recent_messages(spark, base, as_of))


def stale_channels(spark: SparkSession, base: str, as_of=feed.DEFAULT_AS_OF) -> DataFrame:
    """Registered channels without a post for a week."""
    channels = feed.clean_registry(_t(spark, base, "channel_registry"))
    return feed.stale_channels(channels, feed.current_messages(_t(spark, base, "messages")), as_of)


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Messages first landed more than a day after posting."""
    return feed.late_arrivals(_t(spark, base, "messages"))


def message_edit_history(spark: SparkSession, base: str) -> DataFrame:
    """How each edited message changed."""
    return feed.message_edit_history(_t(spark, base, "messages"))


def channel_daily_volume(spark: SparkSession, base: str) -> DataFrame:
    """Messages per channel and posting day with textless, edited and late counts."""
    return feed.channel_daily_volume(feed.current_messages(_t(spark, base, "messages")))


def landing_lag_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Per-channel landing delay percentiles."""
    return feed.landing_lag_percentiles(_t(spark, base, "messages"))


def approx_unique_texts(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct post texts per channel and day."""
    return feed.approx_unique_texts(feed.current_messages(_t(spark, base, "messages")))


# --------------------------------------------------------- model answers

def _recorded(spark: SparkSession, base: str) -> DataFrame:
    return answers.recorded_calls(_t(spark, base, "calls"))


def recorded_answers(spark: SparkSession, base: str) -> DataFrame:
    """Latest successful answer per row key and stage, with call counts."""
    return answers.recorded_answers(_t(spark, base, "calls"))


def semantic_filter(spark: SparkSession, base: str, stage: str = "first_check") -> DataFrame:
    """Integer verdicts and pass flags of one recorded filter stage."""
    return answers.semantic_filter(_recorded(spark, base), stage)


def cascade_filter(spark: SparkSession, base: str) -> DataFrame:
    """Posts passing the cheap first check and then the strong second check."""
    rec = _recorded(spark, base)
    return answers.cascade_filter(answers.semantic_filter(rec, "first_check"),
                                  answers.semantic_filter(rec, "second_check"))


def semantic_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Survivors of each recorded duplicate-removal block."""
    return answers.dedup_survivors(_recorded(spark, base))


def extract_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Product mentions parsed from recorded extraction answers."""
    return answers.extract_mentions(_recorded(spark, base))


def summaries(spark: SparkSession, base: str) -> DataFrame:
    """Recorded one-phrase summaries per post."""
    return answers.summaries(_recorded(spark, base))


def novelty_decisions(spark: SparkSession, base: str) -> DataFrame:
    """New, known or undecided per mention from recorded novelty answers."""
    return answers.novelty_decisions(_recorded(spark, base))


def brand_match_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Recorded brand answers validated against the catalog's brands."""
    brands = _t(spark, base, "products").select("brand").distinct()
    return answers.brand_match_resolution(_recorded(spark, base), brands)


def answer_format_audit(spark: SparkSession, base: str) -> DataFrame:
    """Clean, padded and invalid answer shares of integer-answer stages."""
    return answers.answer_format_audit(_recorded(spark, base))


def extraction_quality(spark: SparkSession, base: str) -> DataFrame:
    """Extraction output per day of the recorded call."""
    rec = _recorded(spark, base)
    return answers.extraction_quality(rec, answers.extract_mentions(rec))


# --------------------------------------------------------------- catalog

def load_vectors(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Catalog vectors parsed to float arrays; invalid texts are written to ``vector_rejects`` with a reason."""
    root = root or fresh_dir(spark, "load_vectors")
    catalog.vector_rejects(_t(spark, base, "products")).write.mode("overwrite").parquet(f"{root}/vector_rejects")
    return catalog.load_vectors(_t(spark, base, "products"))


def one_per_product(spark: SparkSession, base: str) -> DataFrame:
    """One catalog row per exact brand and flavor, lowest id."""
    return catalog.one_per_product(_t(spark, base, "products"))


def catalog_entries(spark: SparkSession, base: str) -> DataFrame:
    """Searchable text of each known catalog product."""
    return catalog.catalog_entries(catalog.one_per_product(_t(spark, base, "products")))


def known_products(spark: SparkSession, base: str) -> DataFrame:
    """Catalog and discovered products as the novelty candidate set."""
    return catalog.known_products(catalog.one_per_product(_t(spark, base, "products")), _t(spark, base, "discovered"))


def distinct_brands(spark: SparkSession, base: str) -> DataFrame:
    """Distinct catalog brand spellings."""
    return catalog.distinct_brands(_t(spark, base, "products"))


def brand_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased brand to its set of product texts."""
    return catalog.brand_profiles(_t(spark, base, "products"))


def resolve_brands(spark: SparkSession, base: str) -> DataFrame:
    """Discovered brand spellings mapped to canonical catalog brands."""
    return catalog.resolve_brands(_t(spark, base, "discovered"), _t(spark, base, "products"))


def catalog_quality_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per-product flags for vector, description and brand problems."""
    return catalog.catalog_quality_audit(_t(spark, base, "products"))


def discovered_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Distinct discovered products per day and brand."""
    return catalog.discovered_timeline(_t(spark, base, "discovered"))


def new_brand_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Discovered spellings that match no catalog brand."""
    disc = _t(spark, base, "discovered")
    return catalog.new_brand_candidates(disc, catalog.resolve_brands(disc, _t(spark, base, "products")))


def brand_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per catalog brand: products, flavors, discovered rows and matched mentions."""
    products = _t(spark, base, "products")
    matched = answers.brand_match_resolution(_recorded(spark, base), catalog.distinct_brands(products))
    return catalog.brand_coverage(products, _t(spark, base, "discovered"), matched)


def brand_candidates(spark: SparkSession, base: str) -> DataFrame:
    """The five catalog brands closest to each brand spelling in posts, for a model to choose from."""
    return brand_search.brand_candidates(extract_mentions(spark, base), _t(spark, base, "discovered"), _t(spark, base, "products"))


def knn_join(spark: SparkSession, base: str) -> DataFrame:
    """Five most similar same-brand catalog products per discovered product."""
    unique = catalog.one_per_product(_t(spark, base, "products"))
    return neighbours.knn_join(_t(spark, base, "discovered"), unique)


def catalog_search(spark: SparkSession, base: str) -> DataFrame:
    """The five catalog products of any brand closest in meaning to each post, through an inverted index."""
    posts = _t(spark, base, "post_vectors").select(F.col("post_url").alias("key"), F.col("embedding").alias("vec"))
    products = _t(spark, base, "product_vectors").select(F.col("id").alias("key"), F.col("embedding").alias("vec"))
    return vector_index.search_index(posts, products).select(
        F.col("query").alias("post_url"), "rank", F.col("candidate").alias("product_id"), "similarity")


def approx_knn_join(spark: SparkSession, base: str) -> DataFrame:
    """Same-brand nearest catalog products within a stated recall: the exact blocked search, whose recall is 1.

    On the catalog's vectors it is faster than an inverted file that finds as much.
    """
    return knn_join(spark, base)


def novelty_by_threshold(spark: SparkSession, base: str) -> DataFrame:
    """New or known per discovered product from its best similarity."""
    disc = _t(spark, base, "discovered")
    return neighbours.novelty_by_threshold(disc, knn_join(spark, base))


def pack_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """Each query's ranked neighbours folded into a numbered text block."""
    entries = catalog.catalog_entries(catalog.one_per_product(_t(spark, base, "products")))
    return neighbours.pack_neighbours(knn_join(spark, base), entries)


# ------------------------------------------------------------ run posts

def build_posts(spark: SparkSession, base: str, as_of=feed.DEFAULT_AS_OF, run_id: str = "manual",
                root: str | None = None) -> DataFrame:
    """Write the run's posts stage table, replacing the run's earlier one under ``root``, and return it as written."""
    root = root or fresh_dir(spark, "build_posts")
    posts = news.run_posts(_t(spark, base, "messages"), _t(spark, base, "channel_registry"), as_of)
    sinks.write_stage(posts, root, "posts", run_id)
    return sinks.read_stage(spark, root, "posts", run_id)


def daily_news_run(spark: SparkSession, base: str, as_of=feed.DEFAULT_AS_OF, run_id: str | None = None,
                   root: str | None = None) -> DataFrame:
    """Add the landed messages to those kept by day under ``root``, and run the news job on the days it needs.

    Returns the run's stories.  A service that lands new rows only calls this with one ``root``, so no
    run reads the history of texts again.
    """
    root = root or fresh_dir(spark, "news")
    days = f"{root}/messages_by_day"
    daily_messages.add_messages(_t(spark, base, "messages"), days)
    return news.news_digest_run(partial(daily_messages.current_messages, spark, days), _t(spark, base, "channel_registry"),
                                _t(spark, base, "calls"), root, run_id or as_of_run_id(as_of), as_of)


def stage_csv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Export the posts stage to CSV and read it back with the declared schema."""
    posts = news.run_posts(_t(spark, base, "messages"), _t(spark, base, "channel_registry"))
    path = fresh_dir(spark, "stage_csv") + "/posts"
    sinks.write_csv(posts, path)
    return sinks.read_csv(spark, path, posts.schema)


def keep_most_informative(spark: SparkSession, base: str) -> DataFrame:
    """One post per normalized text among the run's posts."""
    posts = news.run_posts(_t(spark, base, "messages"), _t(spark, base, "channel_registry"))
    return dedup.keep_most_informative(posts)


def cross_channel_reposts(spark: SparkSession, base: str) -> DataFrame:
    """Texts reposted verbatim across channels, credited to the earliest poster."""
    return dedup.cross_channel_reposts(feed.current_messages(_t(spark, base, "messages")))


def duplicate_components(spark: SparkSession, base: str) -> DataFrame:
    """Exact near-duplicate components by word-shingle Jaccard."""
    return dedup.duplicate_components(feed.current_messages(_t(spark, base, "messages")))


def stories_by_meaning(spark: SparkSession, base: str) -> DataFrame:
    """Relevant posts that tell one story, also in other words, and the most informative post of each story."""
    relevant = cascade_filter(spark, base).select(F.col("row_key").alias("post_url"))
    current = feed.current_messages(_t(spark, base, "messages")).select(
        post_url(F.col("channel"), F.col("message_id")).alias("post_url"), "text")
    return meaning.stories_by_meaning(relevant, _t(spark, base, "post_vectors"), current)


def duplicate_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Approximate near-duplicate blocks (MinHash bands, linear work)."""
    return dedup.duplicate_blocks(feed.current_messages(_t(spark, base, "messages")))


def dedup_rounds(spark: SparkSession, base: str, max_rows: int = 10, max_rounds: int = 3) -> DataFrame:
    """Relevant posts blocked as near duplicates and judged in bounded chunks over several rounds."""
    rec = _recorded(spark, base)
    passed = answers.cascade_filter(answers.semantic_filter(rec, "first_check"),
                                    answers.semantic_filter(rec, "second_check")).select("row_key")
    cur = feed.current_messages(_t(spark, base, "messages")).withColumn(
        "post_url", feed.post_url(F.col("channel"), F.col("message_id")))
    relevant = cur.join(passed, cur["post_url"] == passed["row_key"], "left_semi")
    blocks = dedup.duplicate_blocks(relevant).select(
        feed.post_url(F.col("channel"), F.col("message_id")).alias("post_url"), F.col("component").alias("block"))
    posts = relevant.select("post_url", F.col("text").alias("post_text"))
    return rounds.dedup_rounds(posts, blocks, max_rows=max_rows, rounds=max_rounds)


# -------------------------------------------------------------- news job

def news_digest_run(spark: SparkSession, base: str, as_of=feed.DEFAULT_AS_OF, run_id: str | None = None,
                    root: str | None = None) -> DataFrame:
    """The whole news job for one ``as_of``; returns the run's stories."""
    root = root or fresh_dir(spark, "news")
    run_id = run_id or as_of_run_id(as_of)
    return news.news_digest_run(_t(spark, base, "messages"), _t(spark, base, "channel_registry"),
                                _t(spark, base, "calls"), root, run_id, as_of)


def as_of_run_id(as_of) -> str:
    text = as_of if isinstance(as_of, str) else as_of.strftime("%Y-%m-%dT%H%M%S")
    return "run-" + "".join(ch for ch in text if ch.isalnum() or ch in "-T")


def build_digest(spark: SparkSession, base: str, as_of=feed.DEFAULT_AS_OF, run_id: str | None = None,
                 recipients=delivery.DEFAULT_RECIPIENTS, root: str | None = None) -> DataFrame:
    """Run the news job for ``recipients`` and return the digest rows written to the outbox under ``root``."""
    root = root or fresh_dir(spark, "news")
    run_id = run_id or as_of_run_id(as_of)
    news.news_digest_run(_t(spark, base, "messages"), _t(spark, base, "channel_registry"), _t(spark, base, "calls"),
                         root, run_id, as_of, recipients)
    return news.outbox_rows(spark, root, run_id)


def outbox_history(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The outbox after every logged news run, where a rerun replaced only its own run."""
    return news.outbox_history(_t(spark, base, "runs"), _t(spark, base, "messages"), _t(spark, base, "channel_registry"),
                               _t(spark, base, "calls"), f"{root or fresh_dir(spark, 'news')}/outbox")


def pending_calls(spark: SparkSession, base: str) -> DataFrame:
    """Model calls that the news job still owes, with their failures so far."""
    return news.pending_calls(_t(spark, base, "messages"), _t(spark, base, "channel_registry"), _t(spark, base, "calls"))


def funnel_counts(spark: SparkSession, base: str, as_of=feed.DEFAULT_AS_OF) -> DataFrame:
    """Rows in and out of each stage of one run."""
    return news.funnel_counts(_t(spark, base, "messages"), _t(spark, base, "channel_registry"),
                              _t(spark, base, "calls"), as_of)


def backfill_digest_counts(spark: SparkSession, base: str) -> DataFrame:
    """The funnel of every daily run of the history."""
    return news.backfill_digest_counts(_t(spark, base, "messages"), _t(spark, base, "channel_registry"),
                                       _t(spark, base, "calls"))


# ----------------------------------------------------------------- costs

def _priced(spark: SparkSession, base: str) -> DataFrame:
    return costs.cost_per_call(_t(spark, base, "calls"), _t(spark, base, "model_prices"))


def run_report(spark: SparkSession, base: str) -> DataFrame:
    """Cost, checked and relevant posts, and delivered stories of each news run."""
    return costs.run_report(_t(spark, base, "run_calls"), _priced(spark, base), cascade_filter(spark, base),
                            _t(spark, base, "receipts"))


def cost_per_call(spark: SparkSession, base: str) -> DataFrame:
    """Every call priced in US dollars and local currency."""
    return _priced(spark, base).select("call_id", "stage", "model", "usd", "local")


def cost_report(spark: SparkSession, base: str) -> DataFrame:
    """Spend per stage and model."""
    return costs.cost_report(_priced(spark, base))


def cost_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Spend per source channel and day."""
    return costs.cost_by_channel(_priced(spark, base))


def post_cost(spark: SparkSession, base: str) -> DataFrame:
    """Spend per post across all stages."""
    return costs.post_cost(_priced(spark, base))


def daily_cost_running_total(spark: SparkSession, base: str) -> DataFrame:
    """Spend per day with a running total."""
    return costs.daily_cost_running_total(_priced(spark, base))


def call_health(spark: SparkSession, base: str) -> DataFrame:
    """Call outcomes and retries per stage and model."""
    return costs.call_health(_t(spark, base, "calls"))


# -------------------------------------------------------------- delivery

def plan_retries(spark: SparkSession, base: str) -> DataFrame:
    """Digest messages that still need their plain-text retry."""
    return delivery.plan_retries(_t(spark, base, "receipts"))


def delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Delivery outcomes per digest run and recipient."""
    return delivery.delivery_report(_t(spark, base, "receipts"))


# ------------------------------------------------------ brand analytics

def channel_yield(spark: SparkSession, base: str) -> DataFrame:
    """Share of each channel's checked posts passing both relevance checks."""
    rec = _recorded(spark, base)
    first = answers.semantic_filter(rec, "first_check")
    both = answers.cascade_filter(first, answers.semantic_filter(rec, "second_check"))
    return mentions.channel_yield(first, both)


def _matched_mentions(spark: SparkSession, base: str) -> DataFrame:
    rec = _recorded(spark, base)
    brands = catalog.distinct_brands(_t(spark, base, "products"))
    return mentions.matched_mentions(answers.extract_mentions(rec), answers.brand_match_resolution(rec, brands),
                                     _t(spark, base, "messages"))


def brand_mentions_daily(spark: SparkSession, base: str) -> DataFrame:
    """Matched mentions per catalog brand and posting day."""
    return mentions.brand_mentions_daily(_matched_mentions(spark, base))


def top_brands_weekly(spark: SparkSession, base: str) -> DataFrame:
    """The ten most mentioned catalog brands of each week."""
    return mentions.top_brands_weekly(mentions.brand_mentions_daily(_matched_mentions(spark, base)))


# -------------------------------------------------------- catalog update

def update_catalog(spark: SparkSession, base: str, as_of=catalog_update.DEFAULT_AS_OF,
                   target: str | None = None) -> DataFrame:
    """Decide for every extracted mention whether it is new; append new products to ``target``.

    Without ``target`` the additions go to a fresh table under the shared
    checkpoint folder.  Decisions are materialized there first, so the
    returned rows and the appended rows come from one evaluation.
    """
    rec = _recorded(spark, base)
    brands = catalog.distinct_brands(_t(spark, base, "products"))
    root = fresh_dir(spark, "update_catalog")
    target = target or f"{root}/discovered_additions"
    result = catalog_update.update_catalog(
        answers.extract_mentions(rec), answers.brand_match_resolution(rec, brands), answers.novelty_decisions(rec),
        _t(spark, base, "discovered"), as_of, target)
    result.write.mode("overwrite").parquet(f"{root}/decisions")
    return spark.read.parquet(f"{root}/decisions")


def catalog_release(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Write the next catalog to ``<root>/catalog`` and the rows left out, with a reason, to ``<root>/left_out``."""
    rows = release.release_rows(_t(spark, base, "products"), _t(spark, base, "discovered"))
    out = root or fresh_dir(spark, "catalog_release")
    rows.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/left_out")
    release.catalog_release(rows).write.mode("overwrite").parquet(f"{out}/catalog")
    return spark.read.parquet(f"{out}/catalog")


def launch_report(spark: SparkSession, base: str) -> DataFrame:
    """Who announced each new product first, how widely it spread and when another channel picked it up."""
    rec = _recorded(spark, base)
    resolution = answers.brand_match_resolution(rec, catalog.distinct_brands(_t(spark, base, "products")))
    decisions = catalog_update.decide(answers.extract_mentions(rec), resolution, answers.novelty_decisions(rec))
    return reach.launch_report(decisions, _t(spark, base, "messages"))


def digest_reach(spark: SparkSession, base: str) -> DataFrame:
    """How many recipients got each story, after how many attempts, and who missed it."""
    return reach.digest_reach(_t(spark, base, "receipts"))


def prescreen_posts(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Which posts a learned filter would spare the paid checks; the cut-off and calls saved go to ``<root>/report``."""
    rec = _recorded(spark, base)
    screened, cut = relevance.prescreen(answers.semantic_filter(rec, "first_check"), answers.cascade(rec, ["first_check", "second_check"]),
                                        feed.current_messages(_t(spark, base, "messages")))
    relevance.prescreen_report(screened, cut).write.mode("overwrite").parquet(f"{root or fresh_dir(spark, 'prescreen')}/report")
    return screened


# ---------------------------------------------------- live model stages

def model_map(spark: SparkSession, base: str, task: models.Task = live.FIRST_CHECK, backend=None) -> DataFrame:
    """Apply an instruction to every current message text with a pluggable model (offline rule by default)."""
    cur = feed.current_messages(_t(spark, base, "messages")).select("channel", "message_id", "text")
    return models.reply_columns(models.model_map(cur, "text", task, backend or live.keyword_backend()))


def embed(spark: SparkSession, base: str, embedder=None) -> DataFrame:
    """Catalog entries as document vectors and discovered products as query vectors."""
    return live.embed_products(_t(spark, base, "products"), _t(spark, base, "discovered"),
                               embedder or models.HashingEmbedder())


def semantic_filter_live(spark: SparkSession, base: str, first=None, second=None) -> DataFrame:
    """The run's posts judged by a live cheap-then-strong cascade."""
    posts = news.run_posts(_t(spark, base, "messages"), _t(spark, base, "channel_registry"))
    return live.cascade_live(posts, first, second)


def novelty_check_live(spark: SparkSession, base: str, embedder=None, judge=None) -> DataFrame:
    """Extracted mentions resolved, embedded, searched and judged live."""
    mentions_df = answers.extract_mentions(_recorded(spark, base))
    return live.novelty_check(mentions_df, _t(spark, base, "products"), _t(spark, base, "discovered"),
                              embedder or models.HashingEmbedder(), judge)


def news_run_live(spark: SparkSession, base: str, as_of=feed.DEFAULT_AS_OF) -> DataFrame:
    """The news job for one ``as_of`` with live (here offline) models instead of recorded answers."""
    posts = news.run_posts(_t(spark, base, "messages"), _t(spark, base, "channel_registry"), as_of)
    stories, _ = live.news_run_live(posts)
    return stories


def live_catalog_update(spark: SparkSession, base: str, as_of=catalog_update.DEFAULT_AS_OF, target: str | None = None,
                        ask: live_calls.Ask | None = None, embedder=None) -> DataFrame:
    """New products among the extracted mentions, judged live and appended to ``target``.

    ``ask`` is the model; by default it repeats the recorded answers.
    """
    recorded = _t(spark, base, "calls")
    return live_catalog.live_catalog_update(
        answers.extract_mentions(answers.recorded_calls(recorded)), _t(spark, base, "products"),
        _t(spark, base, "discovered"), ask or live_calls.replayed_calls(recorded, {}, other="max-2408"),
        target or f"{fresh_dir(spark, 'live_catalog_update')}/discovered_additions", as_of,
        embedder or models.HashingEmbedder())


def live_call_log(spark: SparkSession, base: str, as_of=feed.DEFAULT_AS_OF, run_id: str | None = None,
                  root: str | None = None, ask: live_calls.Ask | None = None) -> DataFrame:
    """Run and publish the news job with live calls and return the log of these calls.

    ``ask`` is the model; by default it repeats the recorded answers.
    """
    root = root or fresh_dir(spark, "news")
    run_id = run_id or as_of_run_id(as_of)
    recorded = _t(spark, base, "calls")
    ask = ask or live_calls.replayed_calls(recorded, {"first_check": "lite-2407"}, other="max-2408")
    make = partial(live_calls.live_calls, ask=ask, blocks=live_calls.recorded_blocks(recorded))
    news.news_digest_run(_t(spark, base, "messages"), _t(spark, base, "channel_registry"), make, root, run_id, as_of)
    return sinks.read_stage(spark, root, "calls", run_id)


def train_relevance_filter(spark: SparkSession, base: str) -> DataFrame:
    """Held-out scores of a relevance scorer trained on recorded strong-check verdicts."""
    verdicts = answers.semantic_filter(_recorded(spark, base), "second_check")
    return relevance.train_relevance_filter(verdicts, feed.current_messages(_t(spark, base, "messages")))


# Every public function defined in this module is a job (or a helper for naming runs).
__all__ = sorted(name for name, value in list(globals().items())
                 if callable(value) and getattr(value, "__module__", None) == __name__ and not name.startswith("_"))
