"""Jobs that bring the spellings of customers, products and regions together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import references
from tillroll.plans.inputs import CHECKED_SALES_SQL, checked_sales, product_catalog, raw_sales


def standardize_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every spelling of a region with its standard name, so that regional
    reports are not split by case, spaces or Unicode form."""
    return references.standardize_regions(raw_sales(spark, base_dir))


def conform_sales_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales in which every customer, product and region has one spelling, so
    that none drops out of a report over case or spaces."""
    cleaned = checked_sales(spark, base_dir, keep=(), per_row=True)
    return references.conform_references(cleaned, product_catalog(spark, base_dir))


# --- DuckDB SQL over the stored tables stating what each job returns.
def _sql_key(text: str) -> str:
    return rf"nfc_normalize(lower(regexp_replace({text}, '\s+', '', 'g')))"


def _sql_standard(column: str, source: str) -> str:
    """Every spelling of ``column`` in ``source`` with the commonest alike one."""
    return f"""
SELECT {column}, first_value({column}) OVER (PARTITION BY name ORDER BY n_rows DESC, {column}) AS standard, n_rows, name
FROM (SELECT {column}, count(*) AS n_rows, {_sql_key(column)} AS name FROM {source} GROUP BY {column}) g
WHERE name <> ''
"""


STANDARDIZE_REGIONS_SQL = f"SELECT region, standard AS standard_region, n_rows FROM ({_sql_standard('region', 'txn_raw')}) s"

CONFORM_SALES_REFERENCES_SQL = f"""
WITH c AS ({CHECKED_SALES_SQL}),
     customers AS ({_sql_standard("customer_id", "c")}),
     regions AS ({_sql_standard("region", "c")}),
     others AS ({_sql_standard("product_id", "(SELECT * FROM c WHERE product_id NOT IN (SELECT product_id FROM product_catalog))")}),
     listed AS (SELECT {_sql_key("product_id")} AS name, min(product_id) AS product_id FROM product_catalog GROUP BY name)
SELECT c.transaction_id, coalesce(k.standard, c.customer_id) AS customer_id,
       coalesce(l.product_id, o.standard, c.product_id) AS product_id, c.quantity, c.date_std,
       coalesce(r.standard, c.region) AS region, try_cast(c.total_value AS DECIMAL(12,2)) AS total_value
FROM c LEFT JOIN customers k ON c.customer_id = k.customer_id LEFT JOIN regions r ON c.region = r.region
       LEFT JOIN others o ON c.product_id = o.product_id LEFT JOIN listed l ON o.name = l.name
"""
