"""Dataset expansion jobs over the stored sample."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import generate as ops
from tillroll.operators.quality import raw_defect_profile
from tillroll.plans.inputs import sample_records
from tillroll.schemas import RECORD_FIELDS
from tillroll.sources.json_records import read_json_files, write_json_lines
from tillroll.sources.tables import run_dir, shared_dir


def sample_product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products that expansion draws from."""
    return ops.sample_product_catalog(sample_records(spark, base_dir))


def sample_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regions that expansion draws from."""
    return ops.sample_regions(sample_records(spark, base_dir))


def sample_next_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number generated ids continue from."""
    return ops.sample_next_id(sample_records(spark, base_dir))


def generate_sales_records(spark: SparkSession, base_dir: str, num_records: int = 500, seed: int = 0) -> DataFrame:
    """New records continuing the sample's ids."""
    return ops.generate_sales_records(sample_records(spark, base_dir), num_records, seed)


def expand_records(sample: DataFrame, out_dir: str, num_records: int = 500, seed: int = 0):
    """Expand ``sample``, write it as JSON Lines to ``out_dir`` and return
    the records read back with their defect profile."""
    expanded = ops.expand_sample_dataset(sample, num_records, seed)
    write_json_lines(expanded, out_dir)
    written = read_json_files(sample.sparkSession, out_dir)
    return written, raw_defect_profile(written)


def expand_sample_dataset(spark: SparkSession, base_dir: str, num_records: int = 500, seed: int = 0) -> DataFrame:
    """The sample grown to ``num_records`` rows, written as JSON Lines with its
    defect profile stored beside it (``profile``)."""
    sample = sample_records(spark, base_dir)
    base = run_dir(spark, "expand_sample_dataset")
    _, profile = expand_records(sample, os.path.join(base, "records"), num_records, seed)
    profile.write.mode("errorifexists").parquet(os.path.join(base, "profile"))
    return ops.expand_sample_dataset(sample, num_records, seed)


def expand_rounds(sample: DataFrame, rounds: int = 3, num_records: int = 500, seed: int = 0) -> DataFrame:
    """Expand repeatedly, round r growing round r-1's output to r x num_records.

    Each round's output is checkpointed to the shared checkpoint folder so
    the lineage does not grow with the number of rounds.
    """
    spark = sample.sparkSession
    stats = []
    current = sample.select(*RECORD_FIELDS)
    for r in range(1, rounds + 1):
        generated = ops.generate_sales_records(current, r * num_records, seed).checkpoint()
        current = current.unionByName(generated).checkpoint()
        ids = generated.agg(
            F.min_by("transaction_id", F.substring("transaction_id", 2, 1 << 30).cast("decimal(38,0)")).alias("first"),
            F.max_by("transaction_id", F.substring("transaction_id", 2, 1 << 30).cast("decimal(38,0)")).alias("last"),
        ).first()
        next_id = ops.sample_next_id(current).first()["next_id"]
        repeated = (
            current.where(F.col("transaction_id").isNotNull())
            .groupBy("transaction_id")
            .count()
            .where("count > 1")
            .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"))
            .first()["n"]
        )
        stats.append((r, current.count(), ids["first"], ids["last"], next_id, repeated))
    schema = "round int, n_rows bigint, first_new_id string, last_new_id string, next_id bigint, repeated_id_rows bigint"
    return spark.createDataFrame(stats, schema)


def expand_dataset_rounds(spark: SparkSession, base_dir: str, rounds: int = 3, num_records: int = 500, seed: int = 0) -> DataFrame:
    """Per round of repeated expansion: size, new ids and repeated ids."""
    shared_dir(spark)
    return expand_rounds(sample_records(spark, base_dir), rounds, num_records, seed)


# --- DuckDB SQL over the stored tables stating what each job returns.
SAMPLE_PRODUCT_CATALOG_SQL = """
SELECT * FROM (SELECT DISTINCT product.id AS id, product.name AS name, product.category AS category,
                      product.price AS price, 'sample' AS origin
               FROM txn_sample WHERE product IS NOT NULL) s
UNION ALL
SELECT * FROM (VALUES
  ('P04', 'Keyboard', 'Accessories', '49.99', 'extra'),
  ('P05', 'Headphones', 'Audio', '129.99', 'extra'),
  ('P06', 'Smartphone', 'Electronics', '799.99', 'extra'),
  ('P07', 'Tablet', 'Electronics', '499.99', 'extra'),
  ('P08', 'USB Drive', 'Storage', '15.99', 'extra'),
  ('P09', 'External HDD', 'Storage', '89.99', 'extra'),
  ('P10', 'Camera', 'Electronics', '349.99', 'extra'),
  ('P11', 'Printer', 'Office', '199.99', 'extra'),
  ('P12', 'Speaker', 'Audio', '79.99', 'extra'),
  ('P13', 'Router', 'Networking', '59.99', 'extra')) e(id, name, category, price, origin)
"""

SAMPLE_REGIONS_SQL = """
SELECT DISTINCT region FROM txn_sample WHERE region IS NOT NULL AND region <> ''
UNION ALL
SELECT region FROM (VALUES ('North'), ('South'), ('East'), ('West')) f(region)
WHERE NOT EXISTS (SELECT 1 FROM txn_sample WHERE region IS NOT NULL AND region <> '')
"""

SAMPLE_NEXT_ID_SQL = """
SELECT next_id, 'T' || lpad(next_id::VARCHAR, CAST(greatest(3, length(next_id::VARCHAR)) AS INTEGER), '0') AS next_label
FROM (SELECT coalesce(max(try_cast(substr(transaction_id, 2) AS DECIMAL(38,0))) + 1, 1)::BIGINT AS next_id
      FROM txn_sample WHERE regexp_full_match(transaction_id, 'T[0-9]+')) t
"""
