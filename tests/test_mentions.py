import pytest

from postsift import jobs
from postsift.operators import mentions
from tests.oracle import assert_same

CASES = [
    ("channel_yield", mentions.CHANNEL_YIELD_SQL),
    ("brand_mentions_daily", mentions.BRAND_MENTIONS_DAILY_SQL),
    ("top_brands_weekly", mentions.TOP_BRANDS_WEEKLY_SQL),
    ("brand_coverage", mentions.BRAND_COVERAGE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, base), base, sql)
