"""Loads that start from inbound JSON files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import coerce_price
from tillroll.operators import star
from tillroll.operators.clean import clean
from tillroll.operators.quality import quality_check_counts
from tillroll.plans import merges
from tillroll.plans.loads import EmptyInput, staged, stored_reports, write_quality, write_reports
from tillroll.schemas import CHECKED, FACT_COLUMNS_12, RECORD_FIELDS
from tillroll.sources import json_records
from tillroll.sources.versions import publish, read_stored, write_version


def with_plain_prices(records: DataFrame) -> DataFrame:
    """Records whose numeric prices are all written alike, so that 11 and 11.00
    do not make two records of one."""
    price = F.coalesce(coerce_price(F.col("product.price")).cast("string"), F.col("product.price"))
    return records.withColumn("product", F.when(F.col("product").isNotNull(), F.col("product").withField("price", price)))


def load_sales_files(spark: SparkSession, folder: str, warehouse: str, arrivals: DataFrame | None = None, day_first: bool = False, run_reports: bool = True) -> DataFrame:
    """Load all JSON Lines files under ``folder`` into the star tables of ``warehouse``.

    Lines that are not JSON objects go to the table ``rejected_lines``, and records
    that cannot be stored (no id, an id on several different records, values that
    do not fit) to ``rejected_records``, each with its reason. The others replace
    ``transactions`` and ``customers``, and their products are merged into
    ``products``, which must exist. All five tables are published in one step; if
    no record can be read, nothing is written and :class:`EmptyInput` is raised.
    Loading the same files again leaves the same tables.

    A file arrives when it was last modified, unless ``arrivals`` (file_name, body,
    arrived_at), the feed's own log, tells when each line did. With ``day_first``,
    a date such as 03/04/2023 is the 3rd of April. The eight quality counts are
    recorded, and the three reports unless ``run_reports`` is off; neither changes
    the tables. Returns the stored transactions.
    """
    lines = json_records.read_line_files(spark, folder)
    if arrivals is not None:
        known = arrivals.groupBy("file_name", "body").agg(F.max("arrived_at").alias("known_at"))
        lines = lines.join(known, ["file_name", "body"], "left").select("file_name", "body", F.coalesce("known_at", "arrived_at").alias("arrived_at"))
    records = json_records.read_sales_json(lines, keep_after=("file_name", "arrived_at"))
    if records.isEmpty():
        raise EmptyInput(f"no sale record in the files under {folder}")
    records = staged(with_plain_prices(records).withColumnRenamed("arrived_at", "ingested_at"))
    write_quality(quality_check_counts(clean(records, CHECKED, day_first=day_first)), warehouse)

    classified = staged(merges.classify_batch(records, day_first=day_first))
    accepted = classified.where("reason is null")
    fact = star.fact_transactions(accepted)
    sold = records.join(accepted.select("transaction_id"), "transaction_id", "left_semi").select(*RECORD_FIELDS, "ingested_at")
    products = os.path.join(warehouse, "products")
    contents = {
        "rejected_lines": json_records.quarantine_malformed_json(lines, keep=("file_name",)),
        "rejected_records": classified.where("reason is not null"),
        "customers": fact.select("customer_id").distinct(),
        "products": merges.merged_products(sold, read_stored(spark, products)),
        "transactions": fact,
    }
    publish(spark, warehouse, {name: write_version(df, os.path.join(warehouse, name)) for name, df in contents.items()})
    if run_reports:
        write_reports(stored_reports(warehouse, spark), warehouse)
    return read_stored(spark, os.path.join(warehouse, "transactions")).select(*FACT_COLUMNS_12)


def import_json_array_files(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Import sales files that each hold one JSON array of records.

    ``target`` becomes a folder with two tables: ``records`` has a row for each
    object in an array, with the name of its file, and ``unreadable_files`` the
    names of files that are not one complete array. If no file gives a record,
    nothing is written and :class:`EmptyInput` is raised. Returns the records.
    """
    files = json_records.read_array_files(spark, folder)
    records = json_records.array_records(files)
    if records.isEmpty():
        raise EmptyInput(f"no sale record in the files under {folder}")
    # Unreadable files are counted on the way, and read again only if there are any.
    seen = Observation()
    counted = files.observe(seen, F.count_if(F.col("array").isNull()).alias("unreadable"))
    changed = {"records": write_version(json_records.array_records(counted), os.path.join(target, "records"))}
    names = files.where("array is null").select("src_file") if seen.get["unreadable"] else spark.createDataFrame([], "src_file string")
    changed["unreadable_files"] = write_version(names, os.path.join(target, "unreadable_files"))
    publish(spark, target, changed)
    return read_stored(spark, os.path.join(target, "records"))
