"""The incremental load: one batch merged into all three stored star tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.keys import sales_without_product
from tillroll.plans import merges
from tillroll.plans.layout import PERIOD
from tillroll.plans.loads import stored_reports, write_reports
from tillroll.schemas import SUM_TOTAL
from tillroll.sources.versions import publish, read_folders, read_stored, write_version

# The output columns of each report: its item, the item's label and the amount.
REPORT_COLUMNS = {
    "sales_by_region_positive": ("region", None, "total_sales"),
    "top_products": ("product_id", "product_name", "total_sales"),
    "monthly_sales": ("month", None, "monthly_sales"),
}


def incremental_etl_load(raw: DataFrame, warehouse: str, n: int = 5) -> DataFrame:
    """Merge a raw batch into ``customers``, ``products`` and ``transactions`` of a
    warehouse, then report over the merged tables.

    Each table is merged as by its own merge job: the two dimensions first, then
    the months of the fact that the batch touches. The new content of all three is
    published in one step, so a load that stops leaves the tables as they were, and
    running it again finishes it. Transactions whose product has no row are listed
    in the table ``transactions_without_product``. The same batch again changes
    neither tables nor reports.

    Returns one row per report row as (report, item, label, amount); the reports
    are also stored under ``reports``.
    """
    spark = raw.sparkSession
    customers, products, fact, orphans = (os.path.join(warehouse, name) for name in ("customers", "products", "transactions", "transactions_without_product"))
    changed = {
        "customers": write_version(merges.merged_customers(raw, read_stored(spark, customers)), customers),
        "products": write_version(merges.merged_products(raw, read_stored(spark, products)), products),
    }
    winners = merges.fact_winners(raw, read_stored(spark, fact).schema)
    changed["transactions"] = merges.write_merged_fact(winners, fact, PERIOD)
    merged = read_folders(spark, fact, changed["transactions"])
    missing = sales_without_product(merged, read_folders(spark, products, changed["products"]))
    changed["transactions_without_product"] = write_version(missing.select("transaction_id", "product_id"), orphans)
    publish(spark, warehouse, changed)

    folder = write_reports(stored_reports(warehouse, spark, n=n), warehouse)
    rows = []
    for name, (item, label, amount) in REPORT_COLUMNS.items():
        stored = spark.read.parquet(os.path.join(folder, name))
        label = F.col(label) if label else F.lit(None).cast("string")
        rows.append(stored.select(F.lit(name).alias("report"), F.col(item).alias("item"), label.alias("label"), F.col(amount).cast(SUM_TOTAL).alias("amount")))
    return rows[0].unionByName(rows[1]).unionByName(rows[2])
