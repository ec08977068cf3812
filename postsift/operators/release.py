"""The next catalog: all known and discovered products, each once, under one spelling of its brand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.text import is_blank, text_key
from postsift.operators.catalog import brand_norm, resolve_brands


def release_rows(products: DataFrame, discovered: DataFrame) -> DataFrame:
    """All rows of both tables with the brand to use and, where a row must stay out, the reason."""
    known = products.select("brand", "flavor", "id", F.lit(None).cast("date").alias("added_on"), F.lit(True).alias("listed"))
    resolved = resolve_brands(discovered, products).select("spelling", F.col("brand").alias("resolved"))
    found = discovered.join(resolved, discovered["brand"] == resolved["spelling"], "left").select(
        "brand", "flavor", F.lit(None).cast("string").alias("id"), "added_on", F.lit(False).alias("listed"), "resolved")
    rows = known.unionByName(found, allowMissingColumns=True)
    reason = (F.when(is_blank(F.col("brand")), "no brand").when(F.col("brand") == "0", "unknown brand")
              .when(is_blank(F.col("flavor")), "no flavor"))
    return rows.withColumn("reason", reason).withColumn("brand", F.when(reason.isNull(), F.coalesce("resolved", "brand")).otherwise(F.col("brand"))).drop("resolved")


def catalog_release(rows: DataFrame) -> DataFrame:
    """One row per product of the ``release_rows`` that may go out: brand, flavor, id, first_added, rows.

    Brands that differ only in case, spaces or signs are one, spelled as in most catalog
    rows; flavors are one if case and spacing alone differ.  The catalog's row with the lowest id names the
    product, without one the earliest discovery.
    """
    norm = brand_norm(F.col("brand"))
    usable = rows.filter(F.col("reason").isNull()).withColumn(
        "brand_key", F.when(norm != "", norm).otherwise(F.concat(F.lit("="), "brand")))
    spellings = usable.groupBy("brand_key", "brand").agg(F.count_if("listed").alias("listed"), F.count("*").alias("all"))
    preferred = F.min(F.struct(-F.col("listed"), F.when(F.col("listed") == 0, -F.col("all")), "brand"))
    brands = spellings.groupBy("brand_key").agg(preferred.alias("best")).select("brand_key", F.col("best.brand").alias("brand"))
    products = usable.groupBy("brand_key", text_key(F.col("flavor")).alias("flavor_key")).agg(
        F.min(F.when(F.col("listed"), F.struct("id", "flavor"))).alias("listed"),
        F.min(F.when(~F.col("listed"), F.struct("added_on", "flavor"))).alias("found"), F.count("*").alias("rows"))
    return products.join(brands, "brand_key").select(
        "brand", F.coalesce("listed.flavor", "found.flavor").alias("flavor"), F.col("listed.id").alias("id"),
        F.col("found.added_on").alias("first_added"), "rows")


__all__ = ["release_rows", "catalog_release"]


# ---------------------------------------------- equivalent SQL (DuckDB)

def _catalog_release_sql() -> str:
    from postsift.operators.catalog import RESOLVE_BRANDS_SQL

    return f"""
WITH r AS (
  SELECT brand, flavor, id, NULL::DATE AS added_on FROM products WHERE trim(brand) NOT IN ('', '0')
  UNION ALL SELECT coalesce(s.brand, d.brand), flavor, NULL, added_on
  FROM discovered d LEFT JOIN ({RESOLVE_BRANDS_SQL}) s ON s.spelling = d.brand WHERE trim(d.brand) NOT IN ('', '0')),
k AS (SELECT *, coalesce(nullif(regexp_replace(lower(brand), '[^\\p{{L}}\\p{{N}}]', '', 'g'), ''), '=' || brand) AS b,
             trim(regexp_replace(lower(flavor), '\\s+', ' ', 'g'), ' ') AS f FROM r WHERE regexp_replace(flavor, '\\s', '', 'g') <> ''),
names AS (SELECT b, brand FROM k GROUP BY b, brand
          QUALIFY row_number() OVER (PARTITION BY b ORDER BY count(id) DESC, CASE WHEN count(id) = 0 THEN -count(*) END, brand) = 1)
SELECT names.brand, coalesce(arg_min(flavor, id) FILTER (id IS NOT NULL), arg_min(flavor, (added_on, flavor))) AS flavor,
       min(id) AS id, min(added_on) AS first_added, count(*) AS rows
FROM k JOIN names USING (b) GROUP BY b, f, names.brand
"""


CATALOG_RELEASE_SQL = _catalog_release_sql()
