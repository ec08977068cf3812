import pytest

from postsift import jobs
from postsift.operators import answers
from tests.oracle import assert_same

CASES = [
    ("recorded_answers", answers.RECORDED_ANSWERS_SQL),
    ("semantic_filter", answers.SEMANTIC_FILTER_SQL),
    ("cascade_filter", answers.CASCADE_FILTER_SQL),
    ("semantic_dedup", answers.SEMANTIC_DEDUP_SQL),
    ("extract_mentions", answers.EXTRACT_MENTIONS_SQL),
    ("summaries", answers.SUMMARIES_SQL),
    ("novelty_decisions", answers.NOVELTY_DECISIONS_SQL),
    ("brand_match_resolution", answers.BRAND_MATCH_RESOLUTION_SQL),
    ("answer_format_audit", answers.ANSWER_FORMAT_AUDIT_SQL),
    ("extraction_quality", answers.EXTRACTION_QUALITY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, base), base, sql)
