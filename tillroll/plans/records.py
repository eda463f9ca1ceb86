"""Jobs over raw record versions and the inbound JSON feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import dedup
from tillroll.operators.clean import flatten_product
from tillroll.plans.inputs import landing_lines, raw_sales
from tillroll.sources import json_records

_LINE_KEYS = ("msg_offset", "file_name", "line_no")


def drop_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct raw record with its first arrival and number of
    copies, collapsing replays and re-sent files."""
    return dedup.drop_exact_duplicates(raw_sales(spark, base_dir))


def latest_record_per_transaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest arrived version of each transaction id; ids whose latest
    versions disagree are flagged as tied instead of picking one."""
    return dedup.latest_record_per_transaction(raw_sales(spark, base_dir))


def read_sales_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records parsed from the inbound JSON feed; non-object lines skipped."""
    return json_records.read_sales_json(
        landing_lines(spark, base_dir), keep_before=_LINE_KEYS, keep_after=("arrived_at",)
    )


def flatten_product_tolerant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of the JSON feed with the product flattened; a product that
    arrives as a bare id, null or any non-object gives four null columns."""
    records = json_records.read_sales_json(landing_lines(spark, base_dir), keep_before=("msg_offset",))
    return flatten_product(records)


def quarantine_malformed_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inbound lines that are not JSON objects, with the reason."""
    return json_records.quarantine_malformed_json(landing_lines(spark, base_dir), keep=_LINE_KEYS)


# --- DuckDB SQL over the stored tables stating what each job returns.
DROP_EXACT_DUPLICATES_SQL = """
SELECT transaction_id, customer_id, product, quantity, date, region,
       first.src_file AS src_file, first.ingested_at AS ingested_at, n_copies
FROM (SELECT transaction_id, customer_id, product, quantity, date, region,
             min({'ingested_at': ingested_at, 'src_file': src_file}) AS first, count(*) AS n_copies
      FROM txn_raw GROUP BY ALL) g
"""

LATEST_RECORD_PER_TRANSACTION_SQL = """
WITH recs AS (
  SELECT transaction_id, customer_id, product, quantity, date, region, max(ingested_at) AS last_at
  FROM txn_raw WHERE transaction_id IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, max(last_at) OVER (PARTITION BY transaction_id) AS top_at,
         count(*) OVER (PARTITION BY transaction_id) AS n_versions FROM recs),
latest AS (
  SELECT transaction_id, any_value(top_at) AS ingested_at, any_value(n_versions) AS n_versions,
         count(*) AS n_latest,
         any_value({'c': customer_id, 'p': product, 'q': quantity, 'd': date, 'r': region}) AS rec
  FROM ranked WHERE last_at = top_at GROUP BY transaction_id)
SELECT transaction_id,
       CASE WHEN n_latest = 1 THEN rec.c END AS customer_id,
       CASE WHEN n_latest = 1 THEN rec.p END AS product,
       CASE WHEN n_latest = 1 THEN rec.q END AS quantity,
       CASE WHEN n_latest = 1 THEN rec.d END AS date,
       CASE WHEN n_latest = 1 THEN rec.r END AS region,
       ingested_at, n_latest > 1 AS tied, n_versions::BIGINT AS n_versions
FROM latest
"""

_SQL_STRING_FIELD = "CASE WHEN json_type(body, '$.{f}') = 'VARCHAR' THEN json_extract_string(body, '$.{f}') END"

_SQL_QUANTITY = """CASE WHEN json_type(body, '$.quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
     AND try_cast(trim(json_extract_string(body, '$.quantity')) AS DECIMAL(38,10))
       = floor(try_cast(trim(json_extract_string(body, '$.quantity')) AS DECIMAL(38,10)))
     THEN try_cast(try_cast(trim(json_extract_string(body, '$.quantity')) AS DECIMAL(38,10)) AS INTEGER) END"""

READ_SALES_JSON_SQL = f"""
SELECT msg_offset, file_name, line_no,
       {_SQL_STRING_FIELD.format(f="transaction_id")} AS transaction_id,
       {_SQL_STRING_FIELD.format(f="customer_id")} AS customer_id,
       CASE WHEN json_type(body, '$.product') = 'OBJECT' THEN struct_pack(
         id := {_SQL_STRING_FIELD.format(f="product.id")},
         name := {_SQL_STRING_FIELD.format(f="product.name")},
         category := {_SQL_STRING_FIELD.format(f="product.category")},
         price := CASE WHEN json_type(body, '$.product.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                       THEN regexp_replace(regexp_replace(
                              CAST(CAST(json_extract_string(body, '$.product.price') AS DECIMAL(38,10)) AS VARCHAR),
                              '0+$', ''), '\\.$', '')
                       WHEN json_type(body, '$.product.price') = 'VARCHAR'
                       THEN json_extract_string(body, '$.product.price') END) END AS product,
       {_SQL_QUANTITY} AS quantity,
       {_SQL_STRING_FIELD.format(f="date")} AS date,
       {_SQL_STRING_FIELD.format(f="region")} AS region,
       arrived_at
FROM txn_landing WHERE json_valid(body) AND json_type(body) = 'OBJECT'
"""

QUARANTINE_MALFORMED_JSON_SQL = """
SELECT msg_offset, file_name, line_no, body,
       CASE WHEN trim(regexp_replace(body, '\\s+', ' ', 'g')) = '' THEN 'blank'
            WHEN NOT json_valid(body) THEN 'malformed'
            ELSE 'not_object' END AS reason
FROM txn_landing
WHERE trim(regexp_replace(body, '\\s+', ' ', 'g')) = '' OR NOT json_valid(body) OR json_type(body) <> 'OBJECT'
"""

FLATTEN_PRODUCT_TOLERANT_SQL = f"""
SELECT msg_offset, transaction_id, customer_id, product.id AS product_id, product.name AS product_name,
       product.category AS category, product.price AS price, quantity, date, region
FROM ({READ_SALES_JSON_SQL}) r
"""
