"""Jobs that keep earlier states: product versions and restated monthly sales."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import history
from tillroll.plans.inputs import CHECKED_SALES_SQL, checked_sales_sql, product_catalog, raw_sales
from tillroll.plans.loads import staged
from tillroll.sources.tables import run_dir
from tillroll.sources.versions import read_stored, replace_table


def build_product_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each product with the time it was valid, written as a table
    and read back, so that a changed name, category or price no longer blocks the
    product key."""
    path = os.path.join(run_dir(spark, "build_product_history"), "product_history")
    sightings = history.product_sightings(raw_sales(spark, base_dir), product_catalog(spark, base_dir))
    replace_table(history.product_history(sightings, staged), path)
    return read_stored(spark, path)


def monthly_sales_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's sales as known at the end of every later month, so that
    published reports can be restated."""
    return history.monthly_sales_restatement(raw_sales(spark, base_dir))


# --- DuckDB SQL over the stored tables stating what each job returns.
_KNOWN = ", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in history.ATTRIBUTES)
_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in history.ATTRIBUTES)

BUILD_PRODUCT_HISTORY_SQL = f"""
WITH sales AS (SELECT product_id, ingested_at AS seen_at, product_name, category, try_cast(price AS DECIMAL(10,2)) AS price
               FROM ({CHECKED_SALES_SQL}) c WHERE product_id IS NOT NULL),
     seen AS (SELECT * FROM sales UNION SELECT product_id, updated_at, product_name, category, price FROM product_catalog),
     steady AS (SELECT * FROM seen QUALIFY count(*) OVER (PARTITION BY product_id, seen_at) = 1),
     known AS (SELECT product_id, seen_at, {_KNOWN} FROM steady WINDOW w AS (PARTITION BY product_id ORDER BY seen_at)),
     starts AS (SELECT * FROM known WINDOW w AS (PARTITION BY product_id ORDER BY seen_at) QUALIFY row_number() OVER w = 1 OR {_CHANGED}),
     versions AS (SELECT *, lead(seen_at) OVER (PARTITION BY product_id ORDER BY seen_at) AS valid_to FROM starts),
     counts AS (SELECT v.product_id, v.seen_at, count(*) AS n_sales
                FROM sales s ASOF JOIN versions v ON s.product_id = v.product_id AND s.seen_at >= v.seen_at GROUP BY ALL)
SELECT v.product_id, v.seen_at AS valid_from, v.valid_to, v.product_name, v.category, v.price, coalesce(c.n_sales, 0) AS n_sales
FROM versions v LEFT JOIN counts c ON v.product_id = c.product_id AND v.seen_at = c.seen_at
"""

MONTHLY_SALES_RESTATEMENT_SQL = f"""
WITH c AS (SELECT transaction_id, ingested_at, strftime(ingested_at, '%Y-%m') AS arrived, strftime(date_std, '%Y-%m') AS month,
                  try_cast(total_value AS DECIMAL(12,2)) AS total, record
           FROM ({checked_sales_sql(extra=", {'c': raw_customer_id, 'p': product, 'q': raw_quantity, 'd': date, 'r': region} AS record")}) s
           WHERE transaction_id IS NOT NULL),
     reports AS (SELECT DISTINCT arrived AS report_month FROM c),
     latest AS (SELECT DISTINCT report_month, transaction_id, record, month, total
                FROM (SELECT * FROM reports r JOIN c ON c.arrived <= r.report_month
                      QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY report_month, transaction_id)) l),
     known AS (SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY report_month, transaction_id) = 1),
     months AS (SELECT month, report_month, count(*) AS n, sum(total) AS sales FROM known WHERE month IS NOT NULL GROUP BY ALL),
     grid AS (SELECT month, r.report_month FROM (SELECT month, min(report_month) AS first FROM months GROUP BY month) f
              JOIN reports r ON r.report_month >= f.first)
SELECT g.month, g.report_month, coalesce(n, 0) AS n_transactions, CAST(sales AS DECIMAL(22,2)) AS monthly_sales,
       CAST(coalesce(sales, 0) - coalesce(lag(sales) OVER (PARTITION BY g.month ORDER BY g.report_month), 0) AS DECIMAL(22,2)) AS change
FROM grid g LEFT JOIN months m ON m.month = g.month AND m.report_month = g.report_month
"""
