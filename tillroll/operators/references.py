"""Different spellings of one customer, product or region.

Spellings are alike when they differ only in case, white space or canonically
equivalent Unicode text. They are compared once per distinct spelling, never per
sale, and only the spellings that change are joined to the sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import to_cents


def spelling_key(text: Column) -> Column:
    """A text that alike spellings share; empty for null and blank texts.

    Accents count: a letter with one differs from the plain letter, however the
    accent is encoded. Spark has no function that composes Unicode text, so this
    calls the one of the ICU library that Spark ships for collations.
    """
    folded = F.lower(F.regexp_replace(text, r"\p{IsWhite_Space}+", ""))
    return F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), F.coalesce(folded, F.lit("")), F.lit(False))


def standard_spellings(counts: DataFrame) -> DataFrame:
    """(spelling, standard, n_rows) for (spelling, n_rows): of alike spellings the
    one on the most rows is standard, then the first in code-point order. Null
    and blank spellings are left out."""
    keyed = counts.select("spelling", "n_rows", spelling_key(F.col("spelling")).alias("key")).where("key <> ''")
    best = keyed.groupBy("key").agg(F.min(F.struct((-F.col("n_rows")).alias("order"), "spelling")).alias("best"))
    return keyed.join(best, "key").select("spelling", F.col("best.spelling").alias("standard"), "n_rows")


def _counts(rows: DataFrame, column: str) -> DataFrame:
    return rows.groupBy(F.col(column).alias("spelling")).agg(F.count(F.lit(1)).alias("n_rows"))


def standardize_regions(raw: DataFrame) -> DataFrame:
    """(region, standard_region, n_rows) for every spelling of a region."""
    return standard_spellings(_counts(raw, "region")).toDF("region", "standard_region", "n_rows")


def standard_products(cleaned: DataFrame, catalog: DataFrame) -> DataFrame:
    """(spelling, standard) for the product ids of the sales that ``catalog`` does
    not hold: the alike id that it holds (the first of several), or else the
    commonest alike spelling."""
    ids = catalog.select(F.col("product_id").alias("spelling"))
    unknown = standard_spellings(_counts(cleaned, "product_id").join(ids, "spelling", "left_anti"))
    listed = ids.select("spelling", spelling_key(F.col("spelling")).alias("key")).where("key <> ''").groupBy("key").agg(F.min("spelling").alias("listed"))
    keyed = unknown.select("spelling", "standard", spelling_key(F.col("spelling")).alias("key"))
    return keyed.join(listed, "key", "left").select("spelling", F.coalesce("listed", "standard").alias("standard"))


def conform_references(cleaned: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cleaned sales with one spelling for each customer, product and region.

    Every row stays, and null and blank values are kept as they are. Conforming
    the result again changes nothing.
    """
    standards = {
        "customer_id": standard_spellings(_counts(cleaned, "customer_id")),
        "product_id": standard_products(cleaned, catalog),
        "region": standard_spellings(_counts(cleaned, "region")),
    }
    sales = cleaned.select("transaction_id", "customer_id", "product_id", "quantity", "date_std", "region", to_cents(F.col("total_value")).alias("total_value"))
    for column, standard in standards.items():
        changed = standard.where("spelling <> standard").select(F.col("spelling").alias(column), "standard")
        sales = sales.join(changed, column, "left").withColumn(column, F.coalesce("standard", column)).drop("standard")
    return sales.select("transaction_id", "customer_id", "product_id", "quantity", "date_std", "region", "total_value")
