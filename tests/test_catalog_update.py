import pytest

from postsift import jobs
from postsift.operators import answers, catalog
from postsift.plans import catalog_update
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same(jobs.update_catalog(spark, base), base, catalog_update.UPDATE_CATALOG_SQL)


def test_rerun_appends_nothing(spark, sf, tmp_path):
    rec = answers.recorded_calls(jobs._t(spark, sf, "calls"))
    brands = catalog.distinct_brands(jobs._t(spark, sf, "products"))
    args = (answers.extract_mentions(rec), answers.brand_match_resolution(rec, brands),
            answers.novelty_decisions(rec), jobs._t(spark, sf, "discovered"))
    target = str(tmp_path / "additions")
    first = catalog_update.update_catalog(*args, target=target)
    appended = first.filter("appended").count()
    assert spark.read.parquet(target).count() == appended
    assert catalog_update.update_catalog(*args, target=target).filter("appended").count() == 0
    assert spark.read.parquet(target).count() == appended
    rows = spark.read.parquet(target).collect()
    assert all(r.embedding.startswith("[") and len(r.embedding.strip("[]").split(",")) == 32 for r in rows)


def test_batch_repeats_append_once(spark, tmp_path):
    # Made-up mentions: the same new product twice in one batch, and one with an unknown brand.
    mentions = spark.createDataFrame(
        [("https://t.me/a/1", 0, "Acme", "Mint", None), ("https://t.me/a/2", 0, "Acme", "Mint", None),
         ("https://t.me/a/3", 0, "Zeta", "Lime", "x")],
        "post_url string, pos int, brand string, flavor string, info string")
    resolution = spark.createDataFrame(
        [("https://t.me/a/1#0", "Acme", "matched"), ("https://t.me/a/2#0", "Acme", "matched"),
         ("https://t.me/a/3#0", None, "new_brand")], "mention_key string, brand string, status string")
    novelty = spark.createDataFrame([("https://t.me/a/1#0", "new", 1), ("https://t.me/a/2#0", "new", 1)],
                                    "mention_key string, decision string, candidates int")
    discovered = spark.createDataFrame([], "brand string, flavor string, info string, added_on date, embedding string")
    got = {r.mention_key: (r.decision, r.appended) for r in
           catalog_update.update_catalog(mentions, resolution, novelty, discovered).collect()}
    assert got == {"https://t.me/a/1#0": ("new", True), "https://t.me/a/2#0": ("new", False),
                   "https://t.me/a/3#0": ("new_brand", True)}
