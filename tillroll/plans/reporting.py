"""Reporting jobs over cleaned sales and the stored product dimension."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import reports as ops
from tillroll.plans.inputs import BATCH_SALES_SQL, CHECKED_SALES_SQL, batch_sales, checked_sales, product_catalog, raw_sales, sql_standard_date
from tillroll.sources.tables import run_dir
from tillroll.sources.versions import read_stored, replace_table


def _enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.enrich_fact_with_products(checked_sales(spark, base_dir, keep=()), product_catalog(spark, base_dir))


def enrich_fact_with_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned sales with their catalogue attributes."""
    return _enriched(spark, base_dir)


def sales_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total sales per region (exact text, null as a group), largest first."""
    return ops.sales_by_region(checked_sales(spark, base_dir, keep=()))


def sales_by_region_positive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional sales over positive (signed, batch-clean) totals only, as the
    batch load reports it; differs from sales_by_region where refunds exist."""
    return ops.sales_by_region_positive(batch_sales(spark, base_dir, date_flag=False))


def filter_positive_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """(region, total_value) of batch-clean rows with a positive total."""
    return ops.positive_sales(batch_sales(spark, base_dir, per_row=True, date_flag=False))


def top_products(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The n products with the largest sales, ranked, ties by product id."""
    return ops.top_products(_enriched(spark, base_dir), n)


def monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total sales per month of sale; late arrivals count in their sale month."""
    return ops.monthly_sales(checked_sales(spark, base_dir, keep=()))


def run_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch load's three reports as one long result."""
    return ops.run_reports(batch_sales(spark, base_dir, date_flag=False), product_catalog(spark, base_dir))


def sales_by_region_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total sales per region and month of sale."""
    return ops.sales_by_region_month(checked_sales(spark, base_dir, keep=()))


def monthly_sales_by_date_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales with ambiguous dates read month-first and day-first, to see
    what the day-first option would change."""
    return ops.monthly_sales_by_date_order(checked_sales(spark, base_dir, keep=()))


def customer_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per customer, Unknown included, to see how the dimension is used."""
    return ops.customer_sales(checked_sales(spark, base_dir, keep=(), per_row=True))


def dashboard_sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """The summary table behind the sales dashboard, written and read back."""
    path = os.path.join(run_dir(spark, "dashboard_sales_cube"), "sales_cube")
    replace_table(ops.sales_cube(checked_sales(spark, base_dir, keep=(), per_row=True), product_catalog(spark, base_dir)), path)
    return read_stored(spark, path)


def category_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, units and sale count per catalogue category."""
    return ops.category_sales(_enriched(spark, base_dir))


def top_products_by_region(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The n best-selling products within each region."""
    return ops.top_products_by_region(_enriched(spark, base_dir), n)


def approx_distinct_customers_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct customers per region."""
    return ops.approx_distinct_customers_by_region(raw_sales(spark, base_dir))


def approx_sale_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and upper quantiles of sale totals per region."""
    return ops.approx_sale_value_quantiles(checked_sales(spark, base_dir, keep=()))


# --- DuckDB SQL over the stored tables stating what each job returns.
_ROW_TOTAL = "try_cast(total_value AS DECIMAL(12,2))"

ENRICH_FACT_WITH_PRODUCTS_SQL = f"""
SELECT c.transaction_id, c.product_id, p.product_name, p.category, p.price AS list_price, c.quantity, c.date_std,
       c.region, {_ROW_TOTAL} AS total_value
FROM ({CHECKED_SALES_SQL}) c JOIN product_catalog p ON c.product_id = p.product_id
"""

SALES_BY_REGION_SQL = f"""
SELECT region, sum({_ROW_TOTAL})::DECIMAL(22,2) AS total_sales FROM ({CHECKED_SALES_SQL}) c
GROUP BY region ORDER BY total_sales DESC NULLS LAST, region NULLS LAST
"""

SALES_BY_REGION_POSITIVE_SQL = f"""
SELECT region, sum(t)::DECIMAL(22,2) AS total_sales
FROM (SELECT region, {_ROW_TOTAL} AS t FROM ({BATCH_SALES_SQL}) c) x WHERE t > 0
GROUP BY region ORDER BY total_sales DESC NULLS LAST, region NULLS LAST
"""


def _sql_top(enriched: str, n: int = 5) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY total_sales DESC NULLS LAST, product_id)::INTEGER AS rank,
       product_id, product_name, total_sales
FROM (SELECT product_id, product_name, sum(total_value)::DECIMAL(22,2) AS total_sales FROM ({enriched}) e
      GROUP BY product_id, product_name) g
ORDER BY total_sales DESC NULLS LAST, product_id LIMIT {n}
"""


TOP_PRODUCTS_SQL = _sql_top(ENRICH_FACT_WITH_PRODUCTS_SQL)


def _sql_monthly(clean_sql: str) -> str:
    return f"""
SELECT strftime(date_std, '%Y-%m') AS month, sum({_ROW_TOTAL})::DECIMAL(22,2) AS monthly_sales
FROM ({clean_sql}) c WHERE date_std IS NOT NULL GROUP BY month ORDER BY month
"""


MONTHLY_SALES_SQL = _sql_monthly(CHECKED_SALES_SQL)

_BATCH_ENRICHED_SQL = ENRICH_FACT_WITH_PRODUCTS_SQL.replace(CHECKED_SALES_SQL, BATCH_SALES_SQL)

RUN_REPORTS_SQL = f"""
SELECT report, item, label, amount FROM (
  SELECT 1 AS r, 'sales_by_region_positive' AS report, region AS item, NULL::VARCHAR AS label, total_sales AS amount
    FROM ({SALES_BY_REGION_POSITIVE_SQL}) a
  UNION ALL
  SELECT 2, 'top_products', product_id, product_name, total_sales FROM ({_sql_top(_BATCH_ENRICHED_SQL)}) b
  UNION ALL
  SELECT 3, 'monthly_sales', month, NULL, monthly_sales FROM ({_sql_monthly(BATCH_SALES_SQL)}) m
) u ORDER BY r, CASE WHEN r = 3 THEN item END, amount DESC NULLS LAST, item NULLS LAST
"""

SALES_BY_REGION_MONTH_SQL = f"""
SELECT region, strftime(date_std, '%Y-%m') AS month, sum({_ROW_TOTAL})::DECIMAL(22,2) AS total_sales
FROM ({CHECKED_SALES_SQL}) c WHERE date_std IS NOT NULL GROUP BY region, month
"""

CATEGORY_SALES_SQL = f"""
SELECT category, sum(total_value)::DECIMAL(22,2) AS total_sales, sum(quantity)::BIGINT AS units,
       count(*) AS n_sales
FROM ({ENRICH_FACT_WITH_PRODUCTS_SQL}) e GROUP BY category
"""

TOP_PRODUCTS_BY_REGION_SQL = f"""
SELECT region, rank, product_id, product_name, total_sales FROM (
  SELECT region, product_id, product_name, total_sales,
         row_number() OVER (PARTITION BY region ORDER BY total_sales DESC NULLS LAST, product_id)::INTEGER AS rank
  FROM (SELECT region, product_id, product_name, sum(total_value)::DECIMAL(22,2) AS total_sales
        FROM ({ENRICH_FACT_WITH_PRODUCTS_SQL}) e GROUP BY region, product_id, product_name) g) r
WHERE rank <= 5
"""

FILTER_POSITIVE_SALES_SQL = f"""
SELECT region, t AS total_value
FROM (SELECT region, {_ROW_TOTAL} AS t FROM ({BATCH_SALES_SQL}) c) x WHERE t > 0
"""

MONTHLY_SALES_BY_DATE_ORDER_SQL = f"""
WITH read AS (SELECT strftime(date_std, '%Y-%m') AS m, strftime({sql_standard_date("date", day_first=True)}, '%Y-%m') AS d,
                     try_cast(total_value AS DECIMAL(12,2)) AS t
              FROM ({CHECKED_SALES_SQL}) c WHERE date_std IS NOT NULL)
SELECT month, CAST(sum(t1) AS DECIMAL(22,2)) AS month_first_sales, CAST(sum(t2) AS DECIMAL(22,2)) AS day_first_sales,
       sum(o)::BIGINT AS rows_out, sum(i)::BIGINT AS rows_in
FROM (SELECT m AS month, t AS t1, NULL AS t2, (m <> d)::INT AS o, 0 AS i FROM read
      UNION ALL SELECT d, NULL, t, 0, (m <> d)::INT FROM read) s
GROUP BY month
"""

CUSTOMER_SALES_SUMMARY_SQL = f"""
SELECT customer_id, count(*) AS n_sales, sum(quantity)::BIGINT AS units,
       CAST(sum(try_cast(total_value AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS total_sales,
       strftime(min(date_std), '%Y-%m') AS first_month, strftime(max(date_std), '%Y-%m') AS last_month
FROM ({CHECKED_SALES_SQL}) c GROUP BY customer_id
"""

DASHBOARD_SALES_CUBE_SQL = f"""
SELECT grouping(region) = 0 AS by_region, grouping(category) = 0 AS by_category, grouping(month) = 0 AS by_month,
       region, category, month, CAST(sum(t) AS DECIMAL(22,2)) AS total_sales, sum(quantity)::BIGINT AS units,
       count(*) AS n_sales, count(DISTINCT customer) AS n_customers
FROM (SELECT c.region, p.category, strftime(c.date_std, '%Y-%m') AS month, try_cast(c.total_value AS DECIMAL(12,2)) AS t,
             c.quantity, CASE WHEN NOT c.has_missing_customer THEN c.customer_id END AS customer
      FROM ({CHECKED_SALES_SQL}) c LEFT JOIN product_catalog p ON c.product_id = p.product_id) s
GROUP BY CUBE (region, category, month)
"""
