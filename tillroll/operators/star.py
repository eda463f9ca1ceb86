"""Star-schema normalisation: customer and product dimensions and the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import price_to_cents, to_cents
from tillroll.schemas import FACT_COLUMNS_11, FACT_COLUMNS_12, PRODUCT_DIM_COLUMNS, UNKNOWN_CUSTOMER


def dim_products(cleaned: DataFrame) -> DataFrame:
    """Distinct (product_id, name, category, cent price) over rows with an id.

    Conflicting attributes give extra rows; they are reported by the key
    audits, never resolved here.
    """
    cols = [price_to_cents(F.col(c)).alias(c) if c == "price" else F.col(c) for c in PRODUCT_DIM_COLUMNS]
    return cleaned.where(F.col("product_id").isNotNull()).select(*cols).distinct()


def dim_customers(records: DataFrame) -> DataFrame:
    """Distinct non-null customer ids, compared exactly."""
    return records.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def dim_customers_unknown(records: DataFrame, sentinel: str = UNKNOWN_CUSTOMER) -> DataFrame:
    """Distinct customer ids with null replaced by the sentinel; one pass."""
    return records.select(F.coalesce(F.col("customer_id"), F.lit(sentinel)).alias("customer_id")).distinct()


def _fact(cleaned: DataFrame, columns: list[str], sentinel: str | None, keep=()) -> DataFrame:
    cols = []
    for c in columns:
        if c == "total_value":
            cols.append(to_cents(F.col("total_value")).alias("total_value"))
        elif c == "customer_id" and sentinel is not None:
            cols.append(F.coalesce(F.col("customer_id"), F.lit(sentinel)).alias("customer_id"))
        else:
            cols.append(F.col(c))
    return cleaned.select(*cols, *[F.col(k) for k in keep])


def fact_from_sales(sales: DataFrame) -> DataFrame:
    """Eleven-column fact of the flat sales table; null customers → Unknown."""
    return _fact(sales, FACT_COLUMNS_11, UNKNOWN_CUSTOMER)


def fact_transactions(cleaned: DataFrame, keep=()) -> DataFrame:
    """Twelve-column fact with the total rounded half up to cents; ``keep``
    names extra columns to carry after them."""
    return _fact(cleaned, FACT_COLUMNS_12, None, keep)
