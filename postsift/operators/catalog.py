"""Catalog operators: vectors, one row per product, searchable text, brands.

The catalog (``products``) and the products accepted earlier as new
(``discovered``) are the candidate set of the novelty check.  Brands are free
text, so exact, case-folded and fuzzy spellings are handled explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.text import strip_ws
from postsift.functions.vectors import norm, parse_vector, vector_reason

DIM = 32


def _nz(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


# --------------------------------------------------------------- vectors

def vector_rows(df: DataFrame, dim: int = DIM, key: str = "id") -> DataFrame:
    """Every row with its parsed vector, norm and the reason it is invalid (or NULL)."""
    reason = vector_reason(F.col("embedding"), dim)
    vec = parse_vector(F.col("embedding"))
    return (
        df.withColumn("reason", reason)
        .withColumn("vec", F.when(F.col("reason").isNull(), vec))
        .withColumn("norm", norm(F.col("vec")))
    )


def load_vectors(products: DataFrame, dim: int = DIM) -> DataFrame:
    """Valid catalog vectors as ``array<float>`` with their norm."""
    v = vector_rows(products.select("id", "embedding"), dim)
    return v.filter(F.col("reason").isNull()).select("id", F.col("vec").alias("embedding"), "norm")


def vector_rejects(products: DataFrame, dim: int = DIM) -> DataFrame:
    """Catalog rows whose vector text was set aside, with the reason."""
    v = vector_rows(products.select("id", "embedding"), dim)
    return v.filter(F.col("reason").isNotNull()).select("id", "embedding", "reason")


# --------------------------------------------------------------- catalog

def one_per_product(products: DataFrame) -> DataFrame:
    """One row per exact ``(brand, flavor)``: the row with the lowest id.

    A struct ``min`` aggregates with map-side combining, so repeated products
    are collapsed before the shuffle.
    """
    rest = ["id", "desc_short", "desc_long", "embedding"]
    return (
        products.groupBy("brand", "flavor")
        .agg(F.min(F.struct(*rest)).alias("r"))
        .select(F.col("r.id").alias("id"), "brand", "flavor", *[F.col(f"r.{c}").alias(c) for c in rest[1:]])
    )


def entry_text() -> Column:
    """flavor, short and long description joined by spaces, NULL parts empty, untrimmed."""
    return F.concat(_nz("flavor"), F.lit(" "), _nz("desc_short"), F.lit(" "), _nz("desc_long"))


def discovered_text() -> Column:
    return F.concat(_nz("flavor"), F.lit(" "), _nz("info"))


def catalog_entries(unique_products: DataFrame) -> DataFrame:
    """Searchable text of each known catalog product."""
    return unique_products.select("id", "brand", entry_text().alias("text"))


def known_products(unique_products: DataFrame, discovered: DataFrame) -> DataFrame:
    """Catalog products and every discovered row, the candidate set of novelty search."""
    cat = unique_products.select(
        F.lit("catalog").alias("source"), "id", "brand", entry_text().alias("text"), "embedding"
    )
    disc = discovered.select(
        F.lit("discovered").alias("source"), F.lit(None).cast("string").alias("id"), "brand",
        discovered_text().alias("text"), "embedding",
    )
    return cat.unionByName(disc)


def distinct_brands(products: DataFrame) -> DataFrame:
    """Distinct catalog brand spellings, compared exactly."""
    return products.select("brand").distinct()


def brand_profiles(products: DataFrame) -> DataFrame:
    """Lower-cased brand -> sorted set of product texts and product count.

    Distinct ``(brand_key, text)`` pairs are formed first, spread over all
    partitions, so only the final set of a brand meets in one task.
    """
    text = strip_ws(F.concat_ws(" ", _nz("flavor"), _nz("desc_short"), _nz("desc_long")))
    keyed = products.select(F.lower("brand").alias("brand_key"), text.alias("text"))
    counts = keyed.groupBy("brand_key").agg(F.count(F.lit(1)).alias("products"))
    texts = keyed.distinct().groupBy("brand_key").agg(F.sort_array(F.collect_list("text")).alias("texts"))
    return texts.join(counts, "brand_key").select("brand_key", "texts", "products")


# ---------------------------------------------------------- brand spelling

def brand_norm(c: Column) -> Column:
    """Lower case keeping only Unicode letters and digits."""
    return F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]", "")


def _deletion_variants(df: DataFrame, col: str) -> DataFrame:
    """``col`` itself and every string with one character deleted.

    Two strings within edit distance 1 always share a variant, so an equi-join
    on variants finds every such pair without comparing all pairs.
    """
    n = F.length(F.col(col))
    positions = F.sequence(F.lit(0), n)
    return df.select(
        "*",
        F.explode(F.transform(
            positions,
            lambda i: F.when(i == 0, F.col(col)).otherwise(
                F.concat(F.col(col).substr(F.lit(1), i - 1), F.col(col).substr(i + 1, F.lit(1 << 30)))),
        )).alias("variant"),
    )


def resolve_brands(spellings: DataFrame, brands: DataFrame, min_fuzzy: int = 4) -> DataFrame:
    """Map each free-text spelling to one canonical brand, or NULL.

    Steps: exact match; else the smallest brand with the same normalized form;
    else, for normalized forms of at least ``min_fuzzy`` characters, the
    smallest brand whose normalized form is one edit away.
    """
    s = spellings.select(F.col("brand").alias("spelling")).distinct().withColumn("sn", brand_norm(F.col("spelling")))
    b = brands.select("brand").distinct().withColumn("bn", brand_norm(F.col("brand")))

    exact = s.join(b.select(F.col("brand").alias("exact")), F.col("spelling") == F.col("exact"), "left")
    by_norm = b.groupBy(F.col("bn").alias("sn")).agg(F.min("brand").alias("normalized"))

    sv = _deletion_variants(s.filter(F.length("sn") >= min_fuzzy).select("spelling", "sn"), "sn")
    bv = _deletion_variants(b.select("brand", "bn"), "bn")
    fuzzy = (
        sv.join(bv, "variant")
        .filter(F.levenshtein("sn", "bn") == 1)
        .groupBy("spelling").agg(F.min("brand").alias("edit"))
    )
    j = exact.join(by_norm, "sn", "left").join(fuzzy, "spelling", "left")
    return j.select(
        "spelling",
        F.coalesce("exact", "normalized", "edit").alias("brand"),
        F.when(F.col("exact").isNotNull(), "exact")
        .when(F.col("normalized").isNotNull(), "normalized")
        .when(F.col("edit").isNotNull(), "edit")
        .otherwise("none").alias("method"),
    )


# ------------------------------------------------------------------ audits

def catalog_quality_audit(products: DataFrame, dim: int = DIM) -> DataFrame:
    """Per product: flags for problems that break brand matching or vector search."""
    v = vector_rows(products, dim)
    zero = F.coalesce(F.forall(F.col("vec"), lambda x: x == 0), F.lit(False))
    base = v.select(
        "id", "brand", "flavor",
        F.col("reason").isNotNull().alias("bad_vector"),
        (F.col("reason").isNull() & zero).alias("zero_vector"),
        (F.col("desc_short").isNull() | (strip_ws(F.col("desc_short")) == "")).alias("missing_short"),
        strip_ws(F.lower("brand")).alias("bkey"),
    )
    variants = products.groupBy(strip_ws(F.lower("brand")).alias("bkey")).agg(
        (F.count_distinct("brand") > 1).alias("brand_variant"))
    pairs = products.groupBy("brand", "flavor").agg((F.count(F.lit(1)) > 1).alias("duplicate_pair"))
    j = base.join(variants, "bkey", "left").join(pairs, ["brand", "flavor"], "left")
    return j.select(
        "id", "bad_vector", "zero_vector", "missing_short",
        F.coalesce("brand_variant", F.lit(False)).alias("brand_variant"),
        F.coalesce("duplicate_pair", F.lit(False)).alias("duplicate_pair"),
    )


def brand_coverage(products: DataFrame, discovered: DataFrame, matched: DataFrame) -> DataFrame:
    """Per catalog brand: products, distinct flavors, discovered rows and matched mentions."""
    p = products.groupBy("brand").agg(
        F.count(F.lit(1)).alias("products"), F.count_distinct("flavor").alias("flavors"))
    d = discovered.groupBy("brand").agg(F.count(F.lit(1)).alias("discovered"))
    m = matched.filter(F.col("status") == "matched").groupBy("brand").agg(F.count(F.lit(1)).alias("mentions"))
    return p.join(d, "brand", "left").join(m, "brand", "left").select(
        "brand", "products", "flavors",
        F.coalesce("discovered", F.lit(0)).alias("discovered"),
        F.coalesce("mentions", F.lit(0)).alias("mentions"),
    )


def new_brand_candidates(discovered: DataFrame, resolved: DataFrame) -> DataFrame:
    """Discovered spellings that resolve to no catalog brand, with their activity."""
    unresolved = resolved.filter(F.col("brand").isNull()).select(F.col("spelling").alias("brand"))
    d = discovered.filter((F.col("brand") != "0") & (strip_ws(F.col("brand")) != ""))
    return (
        d.join(unresolved, "brand", "left_semi")
        .groupBy(F.col("brand").alias("spelling"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("flavor").alias("flavors"),
            F.min("added_on").alias("first_added"),
            F.max("added_on").alias("last_added"),
        )
    )


def discovered_timeline(discovered: DataFrame) -> DataFrame:
    """Distinct discovered products (NULLs equal) and rows per day and brand."""
    return discovered.groupBy("added_on", "brand").agg(
        F.count_distinct(F.struct("flavor", "info")).alias("products"),
        F.count(F.lit(1)).alias("rows"),
    )


# ---------------------------------------------- equivalent SQL (DuckDB)

_NUM = "[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?"
# A valid 32-number vector text.
VALID_VECTOR = f"regexp_full_match(embedding, '\\[\\s*{_NUM}(\\s*,\\s*{_NUM}){{31}}\\s*\\]')"
PARSED_VECTOR = (
    "list_transform(string_split(regexp_replace(embedding, '[\\[\\]\\s]', '', 'g'), ','), lambda x: CAST(x AS FLOAT))"
)

LOAD_VECTORS_SQL = f"""
SELECT id, v AS embedding, sqrt(list_sum(list_transform(v, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS norm
FROM (SELECT id, {PARSED_VECTOR} AS v FROM products WHERE embedding IS NOT NULL AND {VALID_VECTOR})
"""

ONE_PER_PRODUCT_SQL = """
SELECT id, brand, flavor, desc_short, desc_long, embedding FROM (
  SELECT *, row_number() OVER (PARTITION BY brand, flavor ORDER BY id) AS rn FROM products) WHERE rn = 1
"""

CATALOG_ENTRIES_SQL = f"""
SELECT id, brand, coalesce(flavor, '') || ' ' || coalesce(desc_short, '') || ' ' || coalesce(desc_long, '') AS text
FROM ({ONE_PER_PRODUCT_SQL})
"""

KNOWN_PRODUCTS_SQL = f"""
SELECT 'catalog' AS source, id, brand,
       coalesce(flavor, '') || ' ' || coalesce(desc_short, '') || ' ' || coalesce(desc_long, '') AS text, embedding
FROM ({ONE_PER_PRODUCT_SQL})
UNION ALL
SELECT 'discovered', NULL, brand, coalesce(flavor, '') || ' ' || coalesce(info, ''), embedding FROM discovered
"""

DISTINCT_BRANDS_SQL = "SELECT DISTINCT brand FROM products"

BRAND_PROFILES_SQL = """
WITH t AS (
  SELECT lower(brand) AS brand_key,
         regexp_replace(coalesce(flavor, '') || ' ' || coalesce(desc_short, '') || ' ' || coalesce(desc_long, ''),
                        '^\\s+|\\s+$', '', 'g') AS text
  FROM products)
SELECT brand_key, list_sort(list_distinct(list(text))) AS texts, count(*) AS products FROM t GROUP BY brand_key
"""

# Normalized brand: lower case, only letters and digits.
_NORM = "regexp_replace(lower({c}), '[^\\p{{L}}\\p{{N}}]', '', 'g')"

RESOLVE_BRANDS_SQL = f"""
WITH s AS (SELECT DISTINCT brand AS spelling, {_NORM.format(c='brand')} AS sn FROM discovered),
b AS (SELECT DISTINCT brand, {_NORM.format(c='brand')} AS bn FROM products),
sv AS (SELECT spelling, sn, unnest(range(0, length(sn) + 1)) AS i FROM s WHERE length(sn) >= 4),
sv2 AS (SELECT spelling, sn, i, CASE WHEN i = 0 THEN sn ELSE substr(sn, 1, i - 1) || substr(sn, i + 1) END AS var FROM sv),
bv AS (SELECT brand, bn, unnest(range(0, length(bn) + 1)) AS i FROM b),
bv2 AS (SELECT brand, bn, i, CASE WHEN i = 0 THEN bn ELSE substr(bn, 1, i - 1) || substr(bn, i + 1) END AS var FROM bv),
fz AS (
  SELECT sv2.spelling, min(bv2.brand) AS edit FROM sv2 JOIN bv2 ON sv2.var = bv2.var
  WHERE (sv2.i > 0 AND bv2.i > 0 AND sv2.i = bv2.i AND length(sv2.sn) = length(bv2.bn) AND sv2.sn <> bv2.bn)
     OR (sv2.i > 0 AND bv2.i = 0 AND length(sv2.sn) = length(bv2.bn) + 1)
     OR (sv2.i = 0 AND bv2.i > 0 AND length(bv2.bn) = length(sv2.sn) + 1)
  GROUP BY sv2.spelling
),
nm AS (SELECT bn, min(brand) AS normalized FROM b GROUP BY bn)
SELECT s.spelling, coalesce(e.brand, nm.normalized, fz.edit) AS brand,
       CASE WHEN e.brand IS NOT NULL THEN 'exact' WHEN nm.normalized IS NOT NULL THEN 'normalized'
            WHEN fz.edit IS NOT NULL THEN 'edit' ELSE 'none' END AS method
FROM s LEFT JOIN (SELECT DISTINCT brand FROM b) e ON e.brand = s.spelling
LEFT JOIN nm ON nm.bn = s.sn LEFT JOIN fz ON fz.spelling = s.spelling
"""

CATALOG_QUALITY_AUDIT_SQL = f"""
WITH v AS (
  SELECT *, embedding IS NOT NULL AND {VALID_VECTOR} AS ok FROM products
), v2 AS (
  SELECT *, CASE WHEN ok THEN {PARSED_VECTOR} END AS vec FROM v
), bk AS (
  SELECT regexp_replace(lower(brand), '^\\s+|\\s+$', '', 'g') AS bkey, count(DISTINCT brand) > 1 AS brand_variant
  FROM products GROUP BY 1
), dp AS (SELECT brand, flavor, count(*) > 1 AS duplicate_pair FROM products GROUP BY 1, 2)
SELECT id, NOT ok AS bad_vector,
       ok AND list_bool_and(list_transform(vec, lambda x: x = 0)) AS zero_vector,
       desc_short IS NULL OR regexp_replace(desc_short, '^\\s+|\\s+$', '', 'g') = '' AS missing_short,
       coalesce(bk.brand_variant, false) AS brand_variant, coalesce(dp.duplicate_pair, false) AS duplicate_pair
FROM v2 LEFT JOIN bk ON bk.bkey = regexp_replace(lower(v2.brand), '^\\s+|\\s+$', '', 'g')
LEFT JOIN dp ON dp.brand = v2.brand AND dp.flavor = v2.flavor
"""

DISCOVERED_TIMELINE_SQL = """
SELECT d.added_on, d.brand, p.products, d.rows
FROM (SELECT added_on, brand, count(*) AS rows FROM discovered GROUP BY ALL) d
JOIN (SELECT added_on, brand, count(*) AS products FROM (SELECT DISTINCT added_on, brand, flavor, info FROM discovered)
      GROUP BY ALL) p
  ON d.added_on IS NOT DISTINCT FROM p.added_on AND d.brand IS NOT DISTINCT FROM p.brand
"""

NEW_BRAND_CANDIDATES_SQL = f"""
SELECT brand AS spelling, count(*) AS rows, count(DISTINCT flavor) AS flavors,
       min(added_on) AS first_added, max(added_on) AS last_added
FROM discovered
WHERE brand <> '0' AND regexp_replace(brand, '^\\s+|\\s+$', '', 'g') <> ''
  AND brand IN (SELECT spelling FROM ({RESOLVE_BRANDS_SQL}) WHERE brand IS NULL)
GROUP BY brand
"""
