"""The star tables as Spark SQL catalog tables, filled by INSERT … SELECT.

This is the SQL-script form of normalisation: typed tables are declared once
(``IF NOT EXISTS``, so the script can run again), and each is filled from the
flat sales rows by an ``INSERT INTO … SELECT`` statement, dimensions first.
Keys are audited before any insert, as in every other load.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.clean import clean
from tillroll.plans.inputs import raw_sales
from tillroll.plans.loads import LoadRejected, audit_before_load, log, staged
from tillroll.schemas import BASIC
from tillroll.sources.tables import run_dir, spread

# Column definitions of the star tables, in stored order.
STAR_DDL = {
    "customers": "customer_id STRING",
    "products": "product_id STRING, product_name STRING, category STRING, price DECIMAL(10,2)",
    "transactions": (
        "transaction_id STRING, customer_id STRING, product_id STRING, quantity INT, date STRING, "
        "date_std DATE, region STRING, total_value DECIMAL(12,2), has_missing_customer BOOLEAN, "
        "had_negative_quantity BOOLEAN, had_date_format_issue BOOLEAN"
    ),
}

# How each star table is filled from the flat ``sales`` view.
STAR_INSERTS = {
    "customers": "SELECT DISTINCT coalesce(customer_id, 'Unknown') FROM {sales}",
    "products": (
        "SELECT DISTINCT product_id, product_name, category, try_cast(price AS DECIMAL(10,2)) "
        "FROM {sales} WHERE product_id IS NOT NULL"
    ),
    "transactions": (
        "SELECT transaction_id, coalesce(customer_id, 'Unknown'), product_id, quantity, date, date_std, region, "
        "try_cast(total_value AS DECIMAL(12,2)), has_missing_customer, had_negative_quantity, "
        "had_date_format_issue FROM {sales}"
    ),
}


def create_star_tables(spark: SparkSession, database: str, location: str) -> None:
    """Declare the database and its three typed tables unless they exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name, columns in STAR_DDL.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet")


def insert_select(sales: DataFrame, database: str) -> None:
    """Fill the star tables anew from basic-clean flat sales, dimensions first,
    after auditing keys and stored types."""
    spark = sales.sparkSession
    audit_before_load(sales)
    view = f"sales_{uuid.uuid4().hex[:8]}"
    sales.createOrReplaceTempView(view)
    try:
        for name in STAR_DDL:
            spark.sql(f"INSERT OVERWRITE {database}.{name} " + STAR_INSERTS[name].format(sales=view))
    finally:
        spark.catalog.dropTempView(view)


def table_rows(spark: SparkSession, database: str) -> DataFrame:
    """Rows per star table, in load order."""
    parts = [
        spark.sql(f"SELECT {i} AS load_order, '{name}' AS table_name, count(*) AS rows FROM {database}.{name}")
        for i, name in enumerate(STAR_DDL, start=1)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("load_order")


def run_insert_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declare star tables in a new database and fill them from basic-clean
    ``txn_raw``; a refused load leaves them empty. Returns rows per table."""
    location = run_dir(spark, "insert_select")
    database = "tillroll_" + os.path.basename(location).replace("-", "_")
    create_star_tables(spark, database, location)
    try:
        insert_select(staged(clean(spread(raw_sales(spark, base_dir)), BASIC)), database)
    except LoadRejected as err:
        log.warning("load refused, tables left empty: %s", err)
    return table_rows(spark, database)
