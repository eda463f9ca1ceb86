"""Star-schema building jobs (dimensions and facts, not yet written)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import star as ops
from tillroll.plans.inputs import (
    BASIC_SALES_SQL,
    BATCH_SALES_SQL,
    CHECKED_SALES_SQL,
    basic_sales,
    batch_sales,
    checked_sales,
    raw_sales,
)


def dim_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct product attribute combinations of the checked-clean sales."""
    return ops.dim_products(checked_sales(spark, base_dir, keep=()))


def dim_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-null raw customer ids."""
    return ops.dim_customers(raw_sales(spark, base_dir))


def dim_customers_unknown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customer ids with one Unknown member for missing ones."""
    return ops.dim_customers_unknown(raw_sales(spark, base_dir))


def fact_from_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eleven-column fact of the basic-clean flat sales."""
    return ops.fact_from_sales(basic_sales(spark, base_dir, per_row=True))


def fact_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve-column fact of the batch-clean records."""
    return ops.fact_transactions(batch_sales(spark, base_dir, per_row=True))


# --- DuckDB SQL over the stored tables stating what each job returns.
DIM_PRODUCTS_SQL = f"""
SELECT DISTINCT product_id, product_name, category, try_cast(price AS DECIMAL(10,2)) AS price
FROM ({CHECKED_SALES_SQL}) c WHERE product_id IS NOT NULL
"""

DIM_CUSTOMERS_SQL = "SELECT DISTINCT customer_id FROM txn_raw WHERE customer_id IS NOT NULL"

DIM_CUSTOMERS_UNKNOWN_SQL = "SELECT DISTINCT coalesce(customer_id, 'Unknown') AS customer_id FROM txn_raw"

_FACT_TAIL = """quantity, date, date_std, region, try_cast(total_value AS DECIMAL(12,2)) AS total_value,
       has_missing_customer, had_negative_quantity, had_date_format_issue"""

FACT_FROM_SALES_SQL = f"""
SELECT transaction_id, coalesce(customer_id, 'Unknown') AS customer_id, product_id, {_FACT_TAIL}
FROM ({BASIC_SALES_SQL}) c
"""

FACT_TRANSACTIONS_SQL = f"""
SELECT transaction_id, customer_id, product_id, {_FACT_TAIL}, has_suspicious_values
FROM ({BATCH_SALES_SQL}) c
"""
