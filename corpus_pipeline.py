"""Prepares stored documents for language-model training, stage by stage.

Each stage takes (spark, docs, base_dir) and returns the documents that go on,
with their columns; the last returns the packed sequences. ``run`` writes every
stage's result to the shared run folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import credentials, decontamination, packing, simhash, toxicity
from tillroll.llm.tables import cut, free_name, read_table, run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half, learnt from the stored labels."""
    model = toxicity.fit(docs, read_table(spark, base_dir, "labels"))
    score = free_name("toxicity", docs.columns)
    return toxicity.toxicity(docs, model, score).filter(F.col(score) < 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no item of the stored benchmark."""
    return decontamination.without_items(docs, read_table(spark, base_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    masked = credentials.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents' pieces and their places in fixed-length sequences."""
    return packing.training_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over all stored documents."""
    docs = read_table(spark, base_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = cut(stage(spark, docs, base_dir), folder, f"stage-{number}")
    return docs
