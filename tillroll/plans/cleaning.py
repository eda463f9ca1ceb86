"""Cleaning jobs over the landed raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import abs_quantity, coerce_price as coerce, is_negative, standardize_date as std_date
from tillroll.operators import clean as ops
from tillroll.plans.inputs import (
    BASIC_SALES_SQL,
    BATCH_SALES_SQL,
    CHECKED_SALES_SQL,
    SQL_TYPE_VIOLATIONS,
    basic_sales,
    batch_sales,
    checked_sales,
    raw_sales,
    sql_price,
    sql_standard_date,
)
from tillroll.schemas import CLEAN_COLUMNS, SALES_COLUMNS, UNKNOWN_CUSTOMER


def flatten_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records with the product object flattened into four text columns."""
    raw = raw_sales(spark, base_dir).drop("src_file", "ingested_at")
    return ops.flatten_product(raw)


def standardize_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct non-null date text with its standard date.

    Dates are parsed once per distinct text, after a partially aggregated
    distinct, rather than once per row.
    """
    texts = raw_sales(spark, base_dir).select("date").where(F.col("date").isNotNull()).distinct()
    return texts.select("date", std_date(F.col("date")).alias("date_std"))


def coerce_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct non-null price text with its exact decimal value."""
    texts = (
        raw_sales(spark, base_dir)
        .select(F.col("product.price").alias("price_text"))
        .where(F.col("price_text").isNotNull())
        .distinct()
    )
    return texts.select("price_text", coerce(F.col("price_text")).alias("price"))


def normalize_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw quantity with its absolute value and sign flag."""
    q = raw_sales(spark, base_dir).select(F.col("quantity").alias("raw_quantity")).distinct()
    return q.select(
        "raw_quantity",
        abs_quantity(F.col("raw_quantity")).alias("quantity"),
        is_negative(F.col("raw_quantity")).alias("had_negative_quantity"),
    )


def fill_customer_sentinel(spark: SparkSession, base_dir: str, sentinel: str = UNKNOWN_CUSTOMER) -> DataFrame:
    """Per row: customer id with the sentinel for missing ones, and the flag."""
    return ops.fill_customer(raw_sales(spark, base_dir), sentinel)


def flag_date_reformatted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct date text (null included) with its standard date and
    whether the text differs from the standard ISO form."""
    texts = raw_sales(spark, base_dir).select("date").distinct()
    with_std = texts.select("date", std_date(F.col("date")).alias("date_std"))
    return with_std.select(
        "date", "date_std", ops.date_reformatted(F.col("date"), F.col("date_std")).alias("had_date_format_issue")
    )


def conform_sales_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checked-clean rows that cannot be stored, with the broken columns."""
    return ops.conform_violations(checked_sales(spark, base_dir, keep=(), per_row=True))


def clean_basic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records cleaned the way the basic load does (14 columns)."""
    return basic_sales(spark, base_dir, per_row=True).select(*SALES_COLUMNS)


def clean_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records cleaned the way the batch load does (15 columns)."""
    return batch_sales(spark, base_dir, per_row=True).select(*CLEAN_COLUMNS)


def clean_checked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records cleaned with the default preset (15 columns)."""
    return checked_sales(spark, base_dir, keep=(), per_row=True).select(*CLEAN_COLUMNS)


# --- DuckDB SQL over the stored tables stating what each job returns.

_SALES_COLS = ", ".join(SALES_COLUMNS)
_CLEAN_COLS = ", ".join(CLEAN_COLUMNS)

FLATTEN_PRODUCT_SQL = """
SELECT transaction_id, customer_id, product.id AS product_id, product.name AS product_name,
       product.category AS category, product.price AS price, quantity, date, region
FROM txn_raw
"""

STANDARDIZE_DATE_SQL = f"""
SELECT date, {sql_standard_date("date")} AS date_std
FROM (SELECT DISTINCT date FROM txn_raw WHERE date IS NOT NULL) d
"""

COERCE_PRICE_SQL = f"""
SELECT price_text, {sql_price("price_text")} AS price
FROM (SELECT DISTINCT product.price AS price_text FROM txn_raw WHERE product.price IS NOT NULL) p
"""

NORMALIZE_QUANTITY_SQL = """
SELECT raw_quantity,
       CASE WHEN raw_quantity = -2147483648 THEN NULL ELSE abs(raw_quantity::BIGINT)::INTEGER END AS quantity,
       coalesce(raw_quantity < 0, false) AS had_negative_quantity
FROM (SELECT DISTINCT quantity AS raw_quantity FROM txn_raw) q
"""

FILL_CUSTOMER_SENTINEL_SQL = """
SELECT transaction_id, coalesce(customer_id, 'Unknown') AS customer_id, customer_id IS NULL AS has_missing_customer
FROM txn_raw
"""

FLAG_DATE_REFORMATTED_SQL = f"""
SELECT date, date_std, coalesce(date <> strftime(date_std, '%Y-%m-%d'), true) AS had_date_format_issue
FROM (SELECT date, {sql_standard_date("date")} AS date_std FROM (SELECT DISTINCT date FROM txn_raw) d) s
"""

CONFORM_SALES_TYPES_SQL = f"""
SELECT transaction_id, reasons
FROM (SELECT transaction_id, {SQL_TYPE_VIOLATIONS} AS reasons FROM ({CHECKED_SALES_SQL}) c) r
WHERE len(reasons) > 0
"""

CLEAN_BASIC_SQL = f"SELECT {_SALES_COLS} FROM ({BASIC_SALES_SQL}) c"
CLEAN_BATCH_SQL = f"SELECT {_CLEAN_COLS} FROM ({BATCH_SALES_SQL}) c"
CLEAN_CHECKED_SQL = f"SELECT {_CLEAN_COLS} FROM ({CHECKED_SALES_SQL}) c"
