"""Digest reach, launches, the catalog release and the learned pre-screening."""

import pytest
from pyspark.sql import functions as F

from postsift import jobs
from postsift.operators import reach, release
from postsift.plans import relevance
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("name, sql", [("digest_reach", reach.DIGEST_REACH_SQL), ("launch_report", reach.LAUNCH_REPORT_SQL),
                                       ("catalog_release", release.CATALOG_RELEASE_SQL)])
def test_job_matches_sql(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    assert assert_same(getattr(jobs, name)(spark, base), base, sql)


def test_cut_off_allows_few_losses():
    assert [relevance.most_lost(n, 0.95, 0.95) for n in (0, 58, 59, 92, 93, 1000)] == [-1, -1, 0, 0, 1, 38]


def test_prescreen_keeps_relevant_posts(spark, sf, tmp_path):
    got = jobs.prescreen_posts(spark, sf, root=str(tmp_path)).cache()
    assert got.select("post_url").distinct().count() == got.count()
    assert got.filter((F.col("part") == "new") != F.col("relevant").isNull()).count() == 0
    report = {r.part: r for r in spark.read.parquet(str(tmp_path / "report")).collect()}
    assert report["test"].relevant_kept >= 0.9 and report["test"].irrelevant_kept < 1
    assert got.filter(F.col("kept") != (F.col("score") >= report["test"].cut_off)).count() == 0
