"""Jobs that trace stored and reported sales back to the files they came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import deliveries
from tillroll.plans.inputs import CHECKED_SALES_SQL, SQL_TYPE_VIOLATIONS, checked_sales, checked_sales_sql, raw_sales, stored_fact
from tillroll.plans.records import LATEST_RECORD_PER_TRANSACTION_SQL
from tillroll.sources.tables import spread


def arrival_delay_by_source_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late rows and the spread of delays per inbound file, to find feeds that
    deliver late."""
    return deliveries.arrival_delays(checked_sales(spark, base_dir, per_row=True))


def resent_file_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of each re-sent file that its original had already delivered, and
    new ones."""
    return deliveries.resent_file_overlap(raw_sales(spark, base_dir))


def reconcile_load_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a merge did with every raw row of each inbound file, so that the load
    can be signed off."""
    return deliveries.reconcile_load(spread(raw_sales(spark, base_dir)))


def stale_stored_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored transactions that no longer match the latest record received, so
    that they can be loaded again."""
    return deliveries.stale_transactions(raw_sales(spark, base_dir), stored_fact(spark, base_dir))


# --- DuckDB SQL over the stored tables stating what each job returns.
ARRIVAL_DELAY_BY_SOURCE_FILE_SQL = f"""
SELECT src_file, count(*) AS n_rows, count(delay) AS dated_rows, count(*) FILTER (delay >= 30) AS late_rows,
       min(delay) AS min_delay, list_sort(list(delay) FILTER (delay IS NOT NULL))[(count(delay) + 1) // 2] AS median_delay,
       list_sort(list(delay) FILTER (delay IS NOT NULL))[(9 * count(delay) + 9) // 10] AS p90_delay, max(delay) AS max_delay
FROM (SELECT src_file, date_diff('day', date_std, ingested_at::DATE) AS delay FROM ({CHECKED_SALES_SQL}) c) d
GROUP BY src_file
"""

RESENT_FILE_OVERLAP_SQL = """
WITH recs AS (SELECT DISTINCT src_file, {'t': transaction_id, 'c': customer_id, 'p': product, 'q': quantity, 'd': date, 'r': region} AS record
              FROM txn_raw),
     resent AS (SELECT *, left(src_file, length(src_file) - 7) AS original_file FROM recs WHERE ends_with(src_file, '.resent'))
SELECT r.src_file, r.original_file, count(*) AS n_records, count(o.src_file) AS already_delivered,
       count(*) - count(o.src_file) AS new_records
FROM resent r LEFT JOIN recs o ON o.src_file = r.original_file AND o.record = r.record
GROUP BY r.src_file, r.original_file
"""

RECONCILE_LOAD_BY_FILE_SQL = f"""
WITH c AS ({checked_sales_sql(extra=", {'c': raw_customer_id, 'p': product, 'q': raw_quantity, 'd': date, 'r': region} AS record")}),
     judged AS (SELECT *, CASE WHEN transaction_id IS NULL THEN 'null_key' WHEN len({SQL_TYPE_VIOLATIONS}) > 0 THEN 'type_violation' END AS rejected FROM c),
     good AS (SELECT *, max(ingested_at) OVER (PARTITION BY transaction_id) AS top_at FROM judged WHERE rejected IS NULL),
     ids AS (SELECT transaction_id, count(DISTINCT record) AS n_latest, any_value(record) AS latest FROM good WHERE ingested_at = top_at GROUP BY transaction_id),
     ranked AS (SELECT g.*, i.n_latest, g.record = i.latest AS same,
                       row_number() OVER (PARTITION BY g.transaction_id ORDER BY g.ingested_at DESC, g.src_file) AS place
                FROM good g JOIN ids i ON g.transaction_id = i.transaction_id),
     outcomes AS (SELECT src_file, total_value, CASE WHEN n_latest > 1 THEN 'tied' WHEN place = 1 THEN 'loaded' WHEN same THEN 'repeated' ELSE 'superseded' END AS outcome FROM ranked
                  UNION ALL SELECT src_file, total_value, rejected FROM judged WHERE rejected IS NOT NULL)
SELECT src_file, count(*) AS n_rows, {", ".join(f"count(*) FILTER (outcome = '{o}') AS {o}" for o in deliveries.OUTCOMES)},
       CAST(sum(try_cast(total_value AS DECIMAL(12,2))) FILTER (outcome = 'loaded') AS DECIMAL(22,2)) AS loaded_sales
FROM outcomes GROUP BY src_file
"""

_COMPARED = ", ".join(
    f"CASE WHEN s.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in deliveries.COMPARED
)

STALE_STORED_TRANSACTIONS_SQL = f"""
WITH latest AS (SELECT * FROM ({LATEST_RECORD_PER_TRANSACTION_SQL}) l WHERE NOT tied),
     source AS (SELECT * REPLACE (try_cast(total_value AS DECIMAL(12,2)) AS total_value)
                FROM ({checked_sales_sql(source="latest", landing=False)}) c)
SELECT transaction_id, differs, stored_total, source_total
FROM (SELECT s.transaction_id, list_filter([{_COMPARED}], lambda x: x IS NOT NULL) AS differs,
             s.total_value AS stored_total, n.total_value AS source_total
      FROM txn_loaded s JOIN source n ON s.transaction_id = n.transaction_id) d
WHERE len(differs) > 0
"""
