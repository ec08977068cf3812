import pytest

from postsift import jobs
from postsift.operators import catalog, neighbours
from tests.oracle import assert_same

CASES = [
    ("load_vectors", catalog.LOAD_VECTORS_SQL),
    ("one_per_product", catalog.ONE_PER_PRODUCT_SQL),
    ("catalog_entries", catalog.CATALOG_ENTRIES_SQL),
    ("known_products", catalog.KNOWN_PRODUCTS_SQL),
    ("distinct_brands", catalog.DISTINCT_BRANDS_SQL),
    ("brand_profiles", catalog.BRAND_PROFILES_SQL),
    ("resolve_brands", catalog.RESOLVE_BRANDS_SQL),
    ("catalog_quality_audit", catalog.CATALOG_QUALITY_AUDIT_SQL),
    ("discovered_timeline", catalog.DISCOVERED_TIMELINE_SQL),
    ("new_brand_candidates", catalog.NEW_BRAND_CANDIDATES_SQL),
    ("knn_join", neighbours.KNN_JOIN_SQL),
    ("novelty_by_threshold", neighbours.NOVELTY_BY_THRESHOLD_SQL),
    ("pack_neighbours", neighbours.PACK_NEIGHBOURS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, base), base, sql)


def test_search_in_a_large_brand_finds_the_true_neighbours(spark):
    """Several chunks of one brand, against a plain search over made-up vectors."""
    import numpy as np

    rng = np.random.default_rng(3)
    queries, candidates = rng.normal(size=(40, 8)), rng.normal(size=(500, 8))
    text = lambda v: "[" + ",".join(map(str, v)) + "]"
    discovered = spark.createDataFrame([("b", f"q{i}", "", None, text(v)) for i, v in enumerate(queries)],
                                       "brand string, flavor string, info string, added_on date, embedding string")
    products = spark.createDataFrame([(f"{i:04d}", "b", f"c{i}", text(v)) for i, v in enumerate(candidates)],
                                     "id string, brand string, flavor string, embedding string")
    found = neighbours.knn_join(discovered, products, dim=8, chunk=64).collect()
    unit = lambda m: m / np.linalg.norm(m, axis=1, keepdims=True)
    best = np.argsort(-(unit(queries) @ unit(candidates).T), axis=1)[:, :5]
    assert {(r.flavor, r.rank): int(r.candidate_id) for r in found} == {
        (f"q{i}", n + 1): int(c) for i, row in enumerate(best) for n, c in enumerate(row)}
