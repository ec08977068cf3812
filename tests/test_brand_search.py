"""Candidate brands for free spellings."""

import pytest
from pyspark.sql import functions as F

from postsift import jobs
from postsift.operators.catalog import brand_norm


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_variants_find_their_brand(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = jobs.brand_candidates(spark, base).cache()
    assert got.select("kind", "source", "spelling", "rank").distinct().count() == got.count()
    brands = jobs._t(spark, base, "products").groupBy(brand_norm(F.col("brand"))).agg(F.min("brand").alias("brand")).count()
    per_spelling = got.groupBy("kind", "source", "spelling").agg(F.count("*").alias("n"), F.count_distinct("candidate").alias("d"), F.max("rank").alias("r"))
    assert per_spelling.where((F.col("n") != min(5, brands)) | (F.col("d") != F.col("n")) | (F.col("r") != F.col("n"))).count() == 0
    hits = got.where("kind <> 'found'").groupBy("kind", "source").agg(F.max((F.col("source") == F.col("candidate")).cast("int")).alias("hit"))
    assert all(r.share >= 0.9 for r in hits.groupBy("kind").agg(F.avg("hit").alias("share")).collect())
    first = got.where((F.col("rank") == 1) & (brand_norm(F.col("spelling")) != ""))
    known = jobs._t(spark, base, "products").select(brand_norm(F.col("brand")).alias("norm")).distinct()
    same = first.withColumn("norm", brand_norm(F.col("spelling"))).join(known, "norm")
    assert same.count() and same.where(brand_norm(F.col("candidate")) != F.col("norm")).count() == 0
