"""Loading cleaned sales into stored tables.

Every load audits before it writes: null or repeated keys, conflicting
product attributes and values that do not fit the stored types stop the load
with :class:`LoadRejected` and nothing is written. A load cleans its records
once: the cleaned rows are written to the run's folder, and checks, audits and
tables read only the columns they need from there.

Tables live in a warehouse folder as ``<warehouse>/<table>`` Parquet folders.
"""

from __future__ import annotations

import logging
import os
import uuid
from datetime import datetime, timezone
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import price_to_cents, to_cents
from tillroll.operators import reports, star
from tillroll.operators.clean import any_unparseable_date, clean, conform_violations
from tillroll.operators.keys import KeyAuditError, audit_primary_keys
from tillroll.operators.quality import quality_check_counts, quality_summary
from tillroll.plans.inputs import raw_sales
from tillroll.plans.layout import layout_by_month
from tillroll.schemas import BASIC, BATCH, CHECKED, SALES_COLUMNS
from tillroll.sources.tables import batches_for, path_exists, run_dir, spread
from tillroll.sources.versions import append_counted, ensure_table, publish, read_stored, replace_table, write_counted, write_version

log = logging.getLogger(__name__)

SALES_SCHEMA = (
    "transaction_id string, customer_id string, product_id string, product_name string, category string, "
    "price decimal(10,2), quantity int, date string, date_std date, region string, total_value decimal(12,2), "
    "has_missing_customer boolean, had_negative_quantity boolean, had_date_format_issue boolean"
)
LOAD_RESULT = "load_order int, table_name string, rows bigint, batches bigint"
NORMALIZE_RESULT = "load_order int, table_name string, rows bigint"

# How many offending keys or rows a rejection reports.
REPORTED_PROBLEMS = 20


class LoadRejected(KeyAuditError):
    """The audit found problems; nothing was written."""

    def __init__(self, message: str, problems: list):
        super().__init__(f"{message}: {problems}")
        self.problems = problems


class EmptyInput(RuntimeError):
    """There were no records to load; nothing was written."""


def stored_sales(cleaned: DataFrame) -> DataFrame:
    """The flat sales table's columns in their stored types."""
    cols = []
    for c in SALES_COLUMNS:
        if c == "price":
            cols.append(price_to_cents(F.col("price")).alias("price"))
        elif c == "total_value":
            cols.append(to_cents(F.col("total_value")).alias("total_value"))
        else:
            cols.append(F.col(c))
    return cleaned.select(*cols)


def checked_fact(cleaned: DataFrame) -> DataFrame:
    """Twelve fact columns of checked-clean rows, total rounded to cents."""
    return star.fact_transactions(cleaned)


def audit_before_load(cleaned: DataFrame, tables=("transactions", "products"), stored: DataFrame | None = None, types: bool = True, warehouse: str | None = None) -> None:
    """Raise :class:`LoadRejected` when keys or, with ``types``, stored types
    would break.

    Only a sample of the problems is brought to the driver; with ``warehouse``,
    all key problems of a refused load are stored beside its quality counts.
    """
    # Kept, since a refusal reads them twice.
    keys = audit_primary_keys(cleaned, stored).where(F.col("table_name").isin(*tables)).persist()
    problems = keys.limit(REPORTED_PROBLEMS).collect()
    if problems:
        if warehouse:
            keys.write.parquet(os.path.join(_load_folder(warehouse, "quality"), "key_problems"))
        keys.unpersist()
        raise LoadRejected("key audit failed", [tuple(r) for r in problems])
    keys.unpersist()
    if not types:
        return
    bad_types = conform_violations(cleaned).limit(REPORTED_PROBLEMS).collect()
    if bad_types:
        raise LoadRejected("stored-type audit failed", [tuple(r) for r in bad_types])


def staged(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows written once to a new run folder and read back, for loads
    that read them several times."""
    folder = os.path.join(run_dir(cleaned.sparkSession, "cleaned"), "sales")
    cleaned.write.parquet(folder)
    return cleaned.sparkSession.read.schema(cleaned.schema).parquet(folder)


# --- The flat sales table ---------------------------------------------------


def full_refresh_sales_table(cleaned_basic: DataFrame, sales_path: str) -> DataFrame:
    """Replace the flat sales table with basic-cleaned rows, all or nothing.

    Creates the table if absent, audits ids and stored types, then publishes
    the new content in one step. Running twice gives the same table as running once.
    """
    spark = cleaned_basic.sparkSession
    content = stored_sales(cleaned_basic)
    ensure_table(spark, sales_path, content.schema)
    audit_before_load(cleaned_basic, tables=("transactions",))
    replace_table(content, sales_path)
    return read_stored(spark, sales_path)


def basic_etl_load(raw: DataFrame, sales_path: str) -> DataFrame:
    """Read records, clean them the basic way, fully refresh the sales table."""
    if raw.isEmpty():
        raise EmptyInput("no records to load")
    return full_refresh_sales_table(staged(clean(raw, BASIC)), sales_path)


def conform_to(df: DataFrame, schema) -> DataFrame:
    """``df`` in the column order and types of a stored ``schema``; a missing
    ``loaded_at`` is the load time, other missing columns are null."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "loaded_at":
            cols.append(F.localtimestamp().cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


APPEND_RESULT = "table_name string, rows_appended bigint, batches bigint"


def append_in_batches(rows: DataFrame, table_path: str, batch_size: int = 1000, table_name: str = "transactions") -> DataFrame:
    """Append ``rows`` to a stored table without a key check; empty input
    writes nothing. Returns the table name, rows appended and the number of
    ``batch_size`` batches they make, ceil(rows / batch_size)."""
    spark = rows.sparkSession
    if rows.isEmpty():
        return spark.createDataFrame([(table_name, 0, 0)], APPEND_RESULT)
    stored_schema = read_stored(spark, table_path).schema
    n = append_counted(conform_to(rows, stored_schema), table_path)
    return spark.createDataFrame([(table_name, n, batches_for(n, batch_size))], APPEND_RESULT)


# --- Star schema --------------------------------------------------------------


@dataclass
class StarTables:
    """The three star tables of a load, in load order."""

    customers: DataFrame
    products: DataFrame
    transactions: DataFrame

    def in_order(self):
        return [("customers", self.customers), ("products", self.products), ("transactions", self.transactions)]


def write_star(tables: StarTables, warehouse: str, batch_size: int = 1000, write_fact=None) -> list[tuple[int, str, int, int]]:
    """Replace customers, products and transactions, written in that order and
    published in one step; rows and batches of each. A stopped load leaves the old
    tables, and a repeated one leaves the same tables as one.

    ``write_fact`` may write the transactions to a given folder in a layout of its
    own and return their number.
    """
    out, folders = [], {}
    for order, (name, df) in enumerate(tables.in_order(), start=1):
        path = os.path.join(warehouse, name)
        if name == "transactions" and write_fact:
            written = []
            folders[name] = write_version(df, path, lambda folder: written.append(write_fact(folder)))
            rows = written[0]
        else:
            folders[name], rows = write_counted(df, path)
        out.append((order, name, rows, batches_for(rows, batch_size)))
    publish(tables.customers.sparkSession, warehouse, folders)
    return out


def load_star_schema(cleaned_batch: DataFrame, warehouse: str, batch_size: int = 1000) -> DataFrame:
    """Load customers, products and transactions from batch-cleaned rows."""
    spark = cleaned_batch.sparkSession
    tables = StarTables(
        star.dim_customers(cleaned_batch), star.dim_products(cleaned_batch), star.fact_transactions(cleaned_batch)
    )
    audit_before_load(cleaned_batch, types=False, warehouse=warehouse)
    return spark.createDataFrame(write_star(tables, warehouse, batch_size), LOAD_RESULT)


def stored_reports(warehouse: str, spark: SparkSession, positive: bool = True, n: int = 5) -> dict[str, DataFrame]:
    """The three reports over the written star tables."""
    fact = read_stored(spark, os.path.join(warehouse, "transactions"))
    products = read_stored(spark, os.path.join(warehouse, "products"))
    regional = reports.sales_by_region_positive(fact) if positive else reports.sales_by_region(fact)
    return {
        "sales_by_region_positive" if positive else "sales_by_region": regional,
        "top_products": reports.top_products(reports.enrich_fact_with_products(fact, products), n),
        "monthly_sales": reports.monthly_sales(fact, from_text=False),
    }


def _load_folder(warehouse: str, kind: str) -> str:
    """A new folder for one load's outputs of one kind, so that repeated loads
    into a warehouse never replace each other's records."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(warehouse, kind, f"load={stamp}-{uuid.uuid4().hex[:8]}")


def write_reports(found: dict[str, DataFrame], warehouse: str) -> str:
    """Store each report as ``<warehouse>/reports/load=<id>/<name>``; returns
    the load's report folder."""
    folder = _load_folder(warehouse, "reports")
    for name, df in found.items():
        df.write.mode("errorifexists").parquet(os.path.join(folder, name))
    return folder


def write_quality(counts: DataFrame, warehouse: str) -> None:
    """Store the quality counts and their summary next to the load.

    The eight counts are computed once and the summary is derived from the
    stored counts."""
    spark = counts.sparkSession
    folder = _load_folder(warehouse, "quality")
    path = os.path.join(folder, "counts")
    counts.write.mode("errorifexists").parquet(path)
    quality_summary(spark.read.parquet(path)).write.mode("errorifexists").parquet(os.path.join(folder, "summary"))


def batch_etl_load(
    raw: DataFrame, warehouse: str, batch_size: int = 1000, any_unparseable: bool | None = None, run_reports: bool = True
) -> DataFrame:
    """The batch load: batch-clean, record the checks, load, and report unless
    ``run_reports`` is off.

    ``any_unparseable`` may be given when already known for ``raw``.
    """
    spark = raw.sparkSession
    cleaned = staged(clean(raw, BATCH, any_unparseable=any_unparseable))
    write_quality(quality_check_counts(cleaned), warehouse)
    loaded = load_star_schema(cleaned, warehouse, batch_size)
    if run_reports:
        write_reports(stored_reports(warehouse, spark, positive=True), warehouse)
    return loaded


def checked_etl_load(raw: DataFrame, warehouse: str, batch_size: int = 1000, run_reports: bool = True) -> DataFrame:
    """The default load: checked cleaning, checks, audits, load, and reports
    unless ``run_reports`` is off."""
    spark = raw.sparkSession
    cleaned = staged(clean(raw, CHECKED))
    tables = StarTables(star.dim_customers_unknown(cleaned), star.dim_products(cleaned), checked_fact(cleaned))
    write_quality(quality_check_counts(cleaned), warehouse)
    audit_before_load(cleaned, types=False, warehouse=warehouse)
    result = write_star(tables, warehouse, batch_size)
    if run_reports:
        write_reports(stored_reports(warehouse, spark, positive=True), warehouse)
    return spark.createDataFrame(result, LOAD_RESULT)


def normalize_sales_to_star(sales: DataFrame, warehouse: str) -> DataFrame:
    """Normalise flat (basic-clean) sales into the star schema and report.

    The fact is laid out by sale month and sorted by region and product, so
    month, region and product filters read less data.
    """
    spark = sales.sparkSession
    fact = star.fact_from_sales(sales)
    tables = StarTables(star.dim_customers_unknown(sales), star.dim_products(sales), fact)
    audit_before_load(sales, types=False, warehouse=warehouse)
    out = write_star(tables, warehouse, write_fact=lambda folder: layout_by_month(fact, folder))
    write_reports(stored_reports(warehouse, spark, positive=False), warehouse)
    return spark.createDataFrame([row[:3] for row in out], NORMALIZE_RESULT)


# --- Jobs over the stored tables --------------------------------------------


def _rejected(spark: SparkSession, schema: str, err: Exception) -> DataFrame:
    log.warning("load refused, nothing written: %s", err)
    return spark.createDataFrame([], schema)


def run_full_refresh_sales_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh a new warehouse's sales table from ``txn_raw``; on a refused
    load the table stays as it was (created empty)."""
    sales_path = os.path.join(run_dir(spark, "full_refresh_sales_table"), "sales")
    try:
        return full_refresh_sales_table(staged(clean(spread(raw_sales(spark, base_dir)), BASIC)), sales_path)
    except LoadRejected as err:
        log.warning("load refused, sales table unchanged: %s", err)
        return read_stored(spark, sales_path)


def run_basic_etl_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The basic load of ``txn_raw`` into a new warehouse's sales table."""
    sales_path = os.path.join(run_dir(spark, "basic_etl_load"), "sales")
    try:
        return basic_etl_load(spread(raw_sales(spark, base_dir)), sales_path)
    except (LoadRejected, EmptyInput) as err:
        log.warning("load stopped, sales table unchanged: %s", err)
        if not path_exists(spark, sales_path):
            return spark.createDataFrame([], SALES_SCHEMA)
        return read_stored(spark, sales_path)


def run_load_star_schema(spark: SparkSession, base_dir: str, batch_size: int = 1000) -> DataFrame:
    """Load batch-cleaned ``txn_raw`` into a new warehouse's star tables."""
    warehouse = run_dir(spark, "load_star_schema")
    try:
        raw = raw_sales(spark, base_dir)
        cleaned = staged(clean(spread(raw), BATCH, any_unparseable=any_unparseable_date(raw)))
        return load_star_schema(cleaned, warehouse, batch_size)
    except LoadRejected as err:
        return _rejected(spark, LOAD_RESULT, err)


def run_batch_etl_load(spark: SparkSession, base_dir: str, batch_size: int = 1000) -> DataFrame:
    """The batch load of ``txn_raw`` into a new warehouse."""
    warehouse = run_dir(spark, "batch_etl_load")
    try:
        raw = raw_sales(spark, base_dir)
        return batch_etl_load(spread(raw), warehouse, batch_size, any_unparseable_date(raw))
    except LoadRejected as err:
        return _rejected(spark, LOAD_RESULT, err)


def run_checked_etl_load(spark: SparkSession, base_dir: str, batch_size: int = 1000) -> DataFrame:
    """The default load of ``txn_raw`` into a new warehouse."""
    warehouse = run_dir(spark, "checked_etl_load")
    try:
        return checked_etl_load(spread(raw_sales(spark, base_dir)), warehouse, batch_size)
    except LoadRejected as err:
        return _rejected(spark, LOAD_RESULT, err)


def run_normalize_sales_to_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalise basic-cleaned ``txn_raw`` into a new warehouse's star tables."""
    warehouse = run_dir(spark, "normalize_sales_to_star")
    try:
        return normalize_sales_to_star(staged(clean(spread(raw_sales(spark, base_dir)), BASIC)), warehouse)
    except LoadRejected as err:
        return _rejected(spark, NORMALIZE_RESULT, err)

