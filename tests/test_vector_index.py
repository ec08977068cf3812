"""The inverted index against a search of all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from postsift import jobs
from postsift.operators import meaning, vector_index


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_catalog_search_recall(spark, request, folder):
    base = request.getfixturevalue(folder)
    read = lambda name, key: {r[0]: r[1] for r in jobs._t(spark, base, name).where(meaning.usable(F.col("embedding"))).select(key, "embedding").collect()}
    posts, products = read("post_vectors", "post_url"), read("product_vectors", "id")
    unit = lambda rows: (lambda m: m / np.linalg.norm(m, axis=1)[:, None])(np.array(list(rows.values()), float))
    cosine, names = unit(posts) @ unit(products).T, list(products)
    at = {name: i for i, name in enumerate(names)}
    got = {}
    for r in jobs.catalog_search(spark, base).orderBy("post_url", "rank").collect():
        got.setdefault(r.post_url, []).append(r)
    assert set(got) == set(posts)
    hits = 0
    for row, url in zip(cosine, posts):
        found = got[url]
        assert [r.rank for r in found] == [1, 2, 3, 4, 5] and len({r.product_id for r in found}) == 5
        assert found == sorted(found, key=lambda r: (-r.similarity, r.product_id))
        assert np.allclose([row[at[r.product_id]] for r in found], [r.similarity for r in found])
        hits += sum(r.similarity >= np.sort(row)[-5] - 1e-9 for r in found)
    assert hits >= 0.95 * 5 * len(posts)


def test_small_and_empty_catalogs(spark):
    # Made-up vectors; only three can be compared.
    rows = [("a", [1.0, 0.0]), ("b", [0.0, 1.0]), ("c", [1.0, 0.1]), ("none", None), ("zero", [0.0, 0.0]), ("long", [1.0] * 3)]
    df = spark.createDataFrame(rows, "key string, vec array<float>")
    got = [(r.query, r.rank, r.candidate) for r in vector_index.search_index(df.where("key = 'a'"), df, dim=2).orderBy("rank").collect()]
    assert got == [("a", 1, "a"), ("a", 2, "c"), ("a", 3, "b")]
    assert vector_index.search_index(df, df.limit(0), dim=2).count() == 0
