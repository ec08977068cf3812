"""Physical plans: no cartesian products, and no Python stage when backends are expressions."""

import pytest

from postsift import jobs
from postsift.plans import live, news

QUERIES = ["current_messages", "recent_messages", "subscribed_messages", "cascade_filter", "semantic_dedup",
           "extract_mentions", "knn_join", "resolve_brands", "cost_report", "funnel_counts", "brand_mentions_daily",
           "top_brands_weekly", "cross_channel_reposts", "channel_activity", "stale_channels", "plan_retries"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_cartesian_product(spark, sf, name):
    plan = _plan(getattr(jobs, name)(spark, sf))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_expression_backends_stay_in_the_jvm(spark, sf):
    posts = news.run_posts(jobs._t(spark, sf, "messages"), jobs._t(spark, sf, "channel_registry"))
    plan = _plan(live.cascade_live(posts))
    assert not any(node in plan for node in ("MapInPandas", "ArrowEvalPython", "BatchEvalPython"))


def test_run_window_reaches_the_scan(spark, sf):
    plan = _plan(jobs.recent_messages(spark, sf))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan


def test_per_channel_cap_is_a_partial_top_k(spark, sf):
    plan = _plan(jobs.recent_messages(spark, sf))
    assert "WindowGroupLimit" in plan


def test_price_table_join_is_left_to_the_size_check(spark, sf):
    plan = _plan(jobs.cost_report(spark, sf))
    assert "BroadcastHashJoin" in plan
