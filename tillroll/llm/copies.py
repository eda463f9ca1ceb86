"""Exact duplicates: documents whose whole texts are identical.

Copies are combined in steps, so that a text on a third of all rows never meets
in one task. Each input partition first combines its own copies. Digests that
many documents share are then merged in salted groups, and the winners of the
salts are combined last. Every step compares whole texts, not only digests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import cut, read_table, run_dir, spread

SALTS = 64
# A digest is salted if it has more than one in so many documents. No more
# digests than this can have that many, so their list is small enough to broadcast.
COMMON = 10_000


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def copy_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256, common: int = COMMON) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) for every document.

    Documents with equal texts are a group; the one with the largest id is kept.
    A null text is empty, and empty texts are equal. Rows that repeat both id
    and text are one document, returned and counted once; an id with several
    texts is a document for each. A null id is below all others. Texts whose
    digests clash stay apart. Other columns are ignored; an empty table gives
    no rows.
    """
    folder = run_dir(docs.sparkSession, "copies")
    rows = spread(docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")))
    rows = rows.select("doc_id", "text", digest(F.col("text")).alias("digest"))
    ids = cut(rows.select("doc_id", "digest").distinct(), folder, "ids")
    sizes = cut(ids.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size")), folder, "sizes")
    hot = F.broadcast(sizes.filter(F.col("group_size") * common > ids.count()).select("digest"))

    # Partial aggregation is the step within a partition. Cold digests have one
    # salt, so only texts of hot ones go on to the last step.
    salt = F.when(F.col("hot"), F.pmod(F.spark_partition_id(), F.lit(SALTS)))
    salted = rows.join(hot.withColumn("hot", F.lit(True)), "digest", "left").select("doc_id", "text", "digest", salt.alias("salt"))
    salted = salted.groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("keep_id"))
    salted = cut(salted.select("digest", "keep_id", F.col("salt").isNotNull().alias("hot"), F.when(F.col("salt").isNotNull(), F.col("text")).alias("text")), folder, "salted")
    joined = salted.filter("hot").groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"))
    texts = joined.select("digest", "keep_id").unionByName(salted.filter("not hot").select("digest", "keep_id"))
    texts = cut(texts.groupBy("digest").agg(F.count(F.lit(1)).alias("texts"), F.max("keep_id").alias("keep_id")), folder, "texts")

    groups = texts.filter("texts = 1").join(sizes, "digest").select("digest", "keep_id", "group_size")
    often = ids.join(F.broadcast(groups.join(hot, "digest", "left_semi")), "digest")
    found = often.unionByName(ids.join(hot, "digest", "left_anti").join(groups, "digest"))
    clashes = texts.filter("texts > 1").select("digest")
    if not clashes.isEmpty():
        apart = rows.join(clashes, "digest", "left_semi").distinct()
        by_text = apart.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        found = found.unionByName(apart.join(by_text, ["digest", "text"]).drop("text"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one that
    ``copy_groups`` keeps; all columns stay."""
    kept = copy_groups(docs).filter("kept").select(F.struct("doc_id", "digest").alias("key"))
    key = F.struct(F.col("row.doc_id").cast("bigint").alias("doc_id"), sha256(F.coalesce("row.text", F.lit(""))).alias("digest"))
    keyed = docs.select(F.struct("*").alias("row")).withColumn("key", key)
    return keyed.join(kept, keyed["key"].eqNullSafe(kept["key"]), "left_semi").dropDuplicates(["key"]).select("row.*")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which stored documents are exact copies, and which of them stays."""
    return copy_groups(read_table(spark, base_dir, "documents")).withColumnRenamed("digest", "text_sha256")
