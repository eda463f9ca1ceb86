"""Quality scores by regularised quadratic discriminant analysis.

Each text is described by a few statistics, transformed to be roughly normal.
Every class has its own mean and covariance; a covariance is shrunk towards its
diagonal and kept as a Cholesky factor. The score compares the two classes'
log densities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import held_out, labelled_sample, read_table, spread

FOLDS, HELD_OUT_FOLD = 3, 1
# At most about so many labelled documents are used for learning.
SAMPLE_ROWS = 40_000
SHRINKAGE = 0.1
SYMBOLS = "#$%&*|<>{}[]\\^~="


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a text: size, word length, variety, repeated
    neighbours, and the shares of symbols, exclamation marks, capitals, digits,
    words without a letter or digit, and repeated lines."""
    text = text or ""
    words = text.split()
    n, chars = len(words) or 1, len(text) or 1
    lines = [line for line in text.split("\n") if line.strip()]

    def share(part: float, whole: float) -> float:
        return float(np.log((part + 0.5) / (whole + 1)) - np.log(1 - part / (whole + 1)))

    different = len(set(words))
    return [
        float(np.log1p(len(words))),
        float(np.log1p(sum(map(len, words)) / n)),
        float(np.log((different + 1) / (n + 1)) / np.log(n + 2)),
        share(sum(map(str.__eq__, words, words[1:])), n),
        share(sum(map(text.count, SYMBOLS)), chars),
        share(text.count("!"), chars),
        share(sum(map(str.isupper, words)), n),
        share(sum(map(text.count, "0123456789")), chars),
        share(text.count(" | "), n),
        share(len(lines) - len(set(lines)), len(lines)),
    ]


class Discriminant:
    """Two normal classes with their priors; class 1 is good text."""

    def __init__(self, x: np.ndarray, y: np.ndarray, shrinkage: float = SHRINKAGE):
        spread_ = x.var(0) if len(x) else np.ones(x.shape[1])
        self.parts = []
        for label in (0, 1):
            own = x[y == label]
            size = len(own)
            mean = own.mean(0) if size else x.mean(0) if len(x) else np.zeros(x.shape[1])
            around = np.cov(own.T, bias=True) if size > 1 else np.diag(spread_)
            # Few rows say little: the overall variances count as ten of them.
            around = (size * around + 10 * np.diag(spread_)) / (size + 10)
            around = (1 - shrinkage) * around + shrinkage * np.diag(np.diag(around)) + 1e-3 * np.eye(len(mean))
            factor = np.linalg.cholesky(around)
            constant = np.log((size + 1) / (len(x) + 2)) - np.log(np.diag(factor)).sum()
            self.parts.append((mean, np.linalg.inv(factor), constant))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        bad, good = (c - 0.5 * (((x - m) @ inverse.T) ** 2).sum(1) for m, inverse, c in self.parts)
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def _described(texts) -> np.ndarray:
    return np.array([statistics(t) for t in texts], float).reshape(-1, len(statistics("")))


def fit(docs: DataFrame, labels: DataFrame, training=None, max_rows: int = SAMPLE_ROWS) -> Discriminant:
    """Learns from labelled documents (``labels``: doc_id, quality), at most
    about ``max_rows`` of those whose doc_id meets ``training``. Without
    labelled rows every text scores one half."""
    sample = spread(labelled_sample(docs, labels, "quality", F.lit(True) if training is None else training, max_rows))

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"x": list(_described(part["text"])), "label": part["label"].to_numpy()})

    rows = sample.mapInPandas(batches, "x array<double>, label int").toPandas()
    x = np.array([*rows["x"]], float).reshape(-1, len(statistics("")))
    return Discriminant(x, rows["label"].to_numpy(int))


def quality(docs: DataFrame, model: Discriminant) -> DataFrame:
    """``docs`` with a ``quality`` column, 0 to 1, from the whole text alone.

    Null and empty texts are scored by their (zero) statistics. Repeated rows
    and all columns stay; an existing column of that name is replaced; an
    empty table gives no rows.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(_described(texts)))

    return spread(docs).withColumn("quality", score(F.coalesce("text", F.lit(""))))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every stored document, learnt without the held-out fold."""
    docs = read_table(spark, base_dir, "documents").select(F.col("doc_id").cast("bigint"), "text")
    out = held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD)
    model = fit(docs, read_table(spark, base_dir, "labels"), ~out)
    scored = quality(docs, model)
    return scored.select("doc_id", out.alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.5).cast("int").alias("predicted"))
