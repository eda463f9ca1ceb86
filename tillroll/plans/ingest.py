"""Restartable loads: raw records file by file, and the inbound JSON feed.

Both write with per-unit idempotence, so a stopped run can simply be
started again:

* ``resume_stopped_load`` writes each commit's inbound files to a numbered
  folder of the target and then records the files in a ledger. A restart skips
  recorded files and first empties the folders of unrecorded commits, so redoing
  a partly written file never duplicates rows.
* ``ingest_landing_json`` is a Structured Streaming query. Its checkpoint
  records which source offsets each micro-batch covered, and the batch writes
  go to ``batch_id=<n>`` folders that a replay of the same batch overwrites.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.clean import clean, storable
from tillroll.operators.star import fact_transactions
from tillroll.plans.inputs import SQL_TYPE_VIOLATIONS, checked_sales_sql, raw_sales
from tillroll.plans.loads import staged
from tillroll.plans.records import READ_SALES_JSON_SQL
from tillroll.schemas import CHECKED, RECORD_FIELDS
from tillroll.sources import json_records
from tillroll.sources.tables import path_exists, run_dir, shared_dir, spread
from tillroll.sources.versions import value_folders

FILE_COLUMN = "src_file"
# How often a file-by-file load reads its input at most.
PASSES = 10


def _same_file() -> Column:
    """Join condition; rows without a file name form a file of their own."""
    return F.col(FILE_COLUMN).eqNullSafe(F.col("_file"))


def resume_stopped_load(
    raw: DataFrame,
    target: str,
    ledger: str,
    files_per_commit: int | None = None,
    max_commits: int | None = None,
) -> DataFrame:
    """Load checked-clean fact rows of ``raw`` into ``target`` by inbound file.

    Rows that do not fit the stored types are left out; repeated rows load as
    often as they occur; there is no key check. Files already in ``ledger``
    are skipped. Pending files are written in commits of about
    ``files_per_commit`` files (all at once when None), which are recorded in the
    ledger once their rows are written. A load of many commits writes several of
    them together, so that ``raw`` is read :data:`PASSES` times at most; a stop
    loses the work of one pass.
    ``max_commits`` stops after that many commits, as a stopped run would.
    Returns the rows per file now in the target.
    """
    spark = raw.sparkSession
    pending = raw.select(FILE_COLUMN).distinct()
    number = 1
    if path_exists(spark, ledger):
        done = spark.read.parquet(ledger)
        number += done.agg(F.max("commit")).first()[0]
        pending = pending.join(done.select(F.col(FILE_COLUMN).alias("_file")), _same_file(), "left_anti")
    files = _numbered_files(staged(pending), files_per_commit, number)
    name = F.col(FILE_COLUMN)
    commits = files.groupBy("commit").agg(F.min(name).alias("first"), F.max(name).alias("last")).orderBy("commit").collect()[:max_commits]
    if not commits:
        return loaded_files(spark, target)

    # Commits that a stopped run wrote but did not record are emptied. In a new
    # target, the empty file keeps the columns even if no row can be stored.
    found = value_folders(spark, target, "commit", [os.path.basename(target.rstrip("/"))])
    for part in [p for p in found if int(p.partition("=")[2]) >= number] or ([] if found else [f"commit={number}"]):
        _file_rows(raw.limit(0)).write.mode("overwrite").parquet(os.path.join(target, part))

    at_once = -(-len(commits) // PASSES)
    for start in range(0, len(commits), at_once):
        group = commits[start : start + at_once]
        chunk = files.where(F.col("commit").between(group[0]["commit"], group[-1]["commit"]))
        names = [c[end] for c in group for end in ("first", "last") if c[end] is not None]
        # The range reaches the Parquet scan, which skips the row groups of other files.
        near = name.isNull() | name.between(min(names, default=None), max(names, default=None))
        part = raw.where(near).join(chunk.withColumnRenamed(FILE_COLUMN, "_file"), _same_file())
        _file_rows(part, "commit").hint("rebalance", "commit").write.mode("append").partitionBy("commit").parquet(target)
        chunk.withColumn("committed_at", F.localtimestamp()).write.mode("append").parquet(ledger)
    return loaded_files(spark, target)


def _file_rows(raw: DataFrame, *keep: str) -> DataFrame:
    """The checked-clean fact rows that can be stored, with their file."""
    cleaned = clean(raw, CHECKED, keep=(FILE_COLUMN, *keep))
    return fact_transactions(cleaned.where(storable(cleaned)), keep=(FILE_COLUMN, *keep))


def _numbered_files(pending: DataFrame, files_per_commit: int | None, number: int) -> DataFrame:
    """The pending files with the ``commit`` each belongs to, from ``number`` on.

    A commit is a contiguous range of names with about ``files_per_commit`` files;
    Spark's range partitioning finds the ranges.
    """
    n_commits = -(-pending.count() // files_per_commit) if files_per_commit else 1
    dealt = pending.repartitionByRange(max(1, n_commits), FILE_COLUMN)
    return staged(dealt.select(FILE_COLUMN, (F.spark_partition_id() + number).alias("commit")).repartition(FILE_COLUMN))


def loaded_files(spark: SparkSession, target: str) -> DataFrame:
    """Rows per inbound file in the target of a file-by-file load."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], f"{FILE_COLUMN} string, n_rows bigint")
    return spark.read.parquet(target).groupBy(FILE_COLUMN).agg(F.count(F.lit(1)).alias("n_rows"))


def run_resume_stopped_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """File-by-file load of ``txn_raw`` into a new target."""
    base = run_dir(spark, "resume_stopped_load")
    return resume_stopped_load(
        spread(raw_sales(spark, base_dir)), os.path.join(base, "transactions"), os.path.join(base, "committed_files")
    )




# --- Inbound JSON feed ----------------------------------------------------------

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

# What tells a line from others, and how loaded lines are remembered: the text only
# as its SHA-256.
STORED_KEY = ["file_name", "line_no", "body_sha256"]


def _ingest_batch(raw_path: str, quarantine_path: str, keys_path: str):
    """The per-micro-batch step of the feed ingest; idempotent per batch id."""

    def step(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        part = f"batch_id={batch_id}"
        # Each line is parsed once, by all tasks of the cluster however few files arrived.
        json_records.allow_repeated_names(spark)
        parsed = spread(lines).withColumn("_v", json_records.parse_line(F.col("body")))
        read = parsed.select(
            "msg_offset", "file_name", "line_no", "body", F.sha2("body", 256).alias("body_sha256"), "arrived_at",
            json_records.line_reason(F.col("body"), F.col("_v")).alias("reason"), *json_records.records_from_variant(F.col("_v")),
        )
        read = read.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body"))).checkpoint(eager=True)
        quarantined = read.where(F.col("reason").isNotNull()).select("msg_offset", "file_name", "line_no", "body", "reason")
        quarantined.write.mode("overwrite").parquet(os.path.join(quarantine_path, part))

        first = F.min(F.struct("msg_offset", "arrived_at", *RECORD_FIELDS)).alias("first")
        firsts = read.where(F.col("reason").isNull()).groupBy(*STORED_KEY).agg(first)
        # Only lines of files in this batch can be second deliveries. The
        # loaded keys are stored by file bucket and sorted by file name, so
        # little more than the keys of this batch's files is read.
        files = read.agg(F.min("file_name"), F.max("file_name"), F.collect_set(_file_bucket())).first()
        earlier = _earlier_keys(spark, keys_path, batch_id, *files)
        if earlier is not None:
            firsts = firsts.join(earlier, STORED_KEY, "left_anti")
        firsts = firsts.checkpoint(eager=True)
        firsts.select(
            "first.msg_offset",
            *[f"first.{name}" for name in RECORD_FIELDS],
            F.col("file_name").alias("src_file"),
            F.col("first.arrived_at").alias("ingested_at"),
        ).write.mode("overwrite").parquet(os.path.join(raw_path, part))
        # Rebalanced, a bucket gets few files, not one from each task.
        keys = firsts.select(*STORED_KEY, _file_bucket().alias("file_bucket")).hint("rebalance", "file_bucket")
        keys = keys.sortWithinPartitions("file_bucket", "file_name")
        keys.write.mode("overwrite").partitionBy("file_bucket").parquet(os.path.join(keys_path, part))

    return step


# Number of file buckets the loaded line keys are stored under.
FILE_BUCKETS = 256


def _file_bucket():
    return F.pmod(F.xxhash64("file_name"), F.lit(FILE_BUCKETS)).cast("int")


def _earlier_keys(spark: SparkSession, keys_path: str, batch_id: int, first: str, last: str, buckets: list[int]) -> DataFrame | None:
    """Line keys loaded by earlier batches, read only in ``buckets`` and
    between the ``first`` and ``last`` file name."""
    if not path_exists(spark, keys_path) or not buckets:
        return None
    keys = spark.read.parquet(keys_path)
    near = F.col("file_bucket").isin(buckets) & F.col("file_name").between(first, last)
    return keys.where((F.col("batch_id") < batch_id) & near).select(*STORED_KEY)


def ingest_landing_json(
    spark: SparkSession,
    source: str,
    raw_path: str,
    quarantine_path: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest landed JSON lines (Parquet files of ``LANDING_SCHEMA``) into the
    raw records table, quarantining lines that are not JSON objects and
    loading each delivered line once, as its smallest offset.

    Runs every available file and stops; started again, it continues from
    its checkpoint. Returns the raw table.
    """
    shared_dir(spark)
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    keys_path = raw_path.rstrip("/") + ".line_keys"
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(_ingest_batch(raw_path, quarantine_path, keys_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_ingested(spark, raw_path)


def read_ingested(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw table written by the feed ingest, without its batch column."""
    cols = ["msg_offset", *RECORD_FIELDS, "src_file", "ingested_at"]
    if not path_exists(spark, raw_path):
        kinds = {"msg_offset": "bigint", "src_file": "string", "ingested_at": "timestamp_ntz"}
        empty = spark.createDataFrame([], json_records.RAW_RECORD)
        return empty.select("*", *(F.lit(None).cast(k).alias(c) for c, k in kinds.items())).select(*cols)
    return spark.read.parquet(raw_path).select(*cols)


def run_ingest_landing_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest ``txn_landing`` into a new raw table."""
    base = run_dir(spark, "ingest_landing_json")
    return ingest_landing_json(
        spark,
        base_dir,
        os.path.join(base, "txn_raw"),
        os.path.join(base, "quarantine"),
        os.path.join(base, "_checkpoint"),
        glob="txn_landing.parquet",
    )




# --- DuckDB SQL over the stored tables stating what each job returns.
RESUME_STOPPED_LOAD_SQL = f"""
SELECT src_file, count(*) AS n_rows FROM ({checked_sales_sql()}) c
WHERE len({SQL_TYPE_VIOLATIONS}) = 0 GROUP BY src_file
"""

INGEST_LANDING_JSON_SQL = f"""
SELECT msg_offset, transaction_id, customer_id, product, quantity, date, region,
       file_name AS src_file, arrived_at AS ingested_at
FROM ({READ_SALES_JSON_SQL}) r
WHERE msg_offset IN (SELECT min(msg_offset) FROM txn_landing
                     WHERE json_valid(body) AND json_type(body) = 'OBJECT'
                     GROUP BY file_name, line_no, body)
"""
