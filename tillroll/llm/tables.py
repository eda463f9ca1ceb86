"""What the text operators share: run folders that cut lineage, and the
split of labelled rows into training and held-out ones."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table, run_dir, spread

__all__ = ["cut", "free_name", "held_out", "labelled_sample", "read_table", "run_dir", "spread"]


def cut(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written to ``folder`` (a run folder on the shared file system)
    and read back, so later steps neither recompute it nor depend on the
    executors that made it."""
    path = os.path.join(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(name: str, columns: list[str]) -> str:
    """``name``, or a longer one where ``columns`` has it in whatever case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the held-out fold: the CRC-32 of its id
    as text, modulo ``folds``, equals ``fold``. A null id is never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, training: Column, max_rows: int) -> DataFrame:
    """About ``max_rows`` labelled training documents as (text, label).

    ``training`` is a condition on ``doc_id``. When more rows qualify, an
    even sample by the hash of the id is taken, the same on every run. Rows
    without an id or label are left out; an id labelled several times keeps
    its largest label.
    """
    known = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .filter(training & F.col("label").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    total = max(1, known.count())
    steps = 1 << 20
    share = min(steps, -(-steps * max_rows // total))
    known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < share)
    # About max_rows ids: broadcast, so that the texts are not shuffled.
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "label")
