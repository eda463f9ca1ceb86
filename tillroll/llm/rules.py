"""Quality rules: text statistics with fixed limits, and a likelihood ratio
between trusted text and the raw corpus.

Words and word pairs are hashed into a fixed number of buckets. Two
multinomials over the buckets, one of trusted documents and one of the whole
corpus, give each document a log likelihood ratio per word; documents far below
trusted text are rejected. No sampling: equal texts always get equal verdicts.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import cut, read_table, run_dir, spread

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 20
MOST_REPEATED = 30
WINDOW = 8

BUCKETS = 1 << 14
SMOOTHING = 1.0
# Least log likelihood ratio per n-gram of a document that is kept.
LEAST_RATIO = -0.12


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null gives none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))


def joined(hashes: Column, apart: int) -> Column:
    """Hashes of longer runs of words: each one with the one ``apart`` further on."""
    return F.when(F.size(hashes) > apart, F.transform(F.slice(hashes, 1, F.size(hashes) - apart), lambda h, i: F.xxhash64(h, F.get(hashes, i + apart)))).otherwise(F.array().cast("array<bigint>"))


def repeated_words(pairs: Column) -> Column:
    """How many words lie in windows of eight words that occur more than once
    in the text, the first occurrence included; ``pairs`` are the hashes of
    neighbouring words."""

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(rows: Column) -> Column:
            same = F.filter(rows, lambda r, j: F.coalesce(r["h"] == F.get(rows, j - 1)["h"], F.lit(False)) | F.coalesce(r["h"] == F.get(rows, j + 1)["h"], F.lit(False)))
            return F.sort_array(F.transform(same, lambda r: r["i"]))

        def length(starts: Column) -> Column:
            return F.aggregate(F.transform(starts, lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - p, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)

        return _let(_let(placed, repeats), length)

    windows = _let(_let(pairs, lambda two: joined(two, 2)), lambda four: joined(four, 4))
    return F.coalesce(_let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h))), F.lit(0)).cast("bigint")


def statistics(text: Column, tokens: Column, pairs: Column) -> dict[str, Column]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return {
        "n_words": F.size(tokens).cast("bigint"),
        "word_chars": F.length(F.array_join(tokens, "")).cast("bigint"),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("bigint"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        "n_repeat_words": repeated_words(pairs),
    }


def hashed(tokens: Column) -> Column:
    return F.transform(tokens, lambda w: F.xxhash64(w))


def bucket_ratios(docs: DataFrame, trusted: DataFrame, size: int = BUCKETS) -> list[float]:
    """For each bucket the log ratio of its share in the trusted documents
    (``trusted``: distinct doc_id, any number) to its share in all of ``docs``. Without trusted documents every ratio is 0."""

    def grams(one: Column) -> Column:
        return F.transform(F.concat(one, joined(one, 1)), lambda h: F.pmod(h, F.lit(size)).cast("int"))

    # The ids grow with the corpus, so they are not broadcast; hashing them saves sorting the texts.
    marked = spread(docs.select("doc_id", "text")).join(trusted.select("doc_id", F.lit(1).alias("trusted")).hint("shuffle_hash"), "doc_id", "left")
    counts = marked.select("trusted", F.explode(_let(hashed(words(F.col("text"))), grams)).alias("bucket"))
    rows = counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("raw"), F.count("trusted").alias("good")).collect()
    raw, good = sum(r["raw"] for r in rows), sum(r["good"] for r in rows)
    ratios = [0.0] * size
    if good:
        rest = log(good + SMOOTHING * size) - log(raw + SMOOTHING * size)
        for r in rows:
            ratios[r["bucket"]] = log(r["good"] + SMOOTHING) - log(r["raw"] + SMOOTHING) - rest
    return ratios


def judged(docs: DataFrame, ratios: list[float], least_ratio: float = LEAST_RATIO) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, ratio, kept) for every row of ``docs``.

    A document fails the base rules with fewer than 20 words or more than 30 %
    of its words in repeated windows; it is kept if it passes them and its
    ratio per n-gram is at least ``least_ratio``. Null and empty texts have no
    words and fail. Repeated rows each give a row; other columns are ignored;
    an empty table gives no rows.
    """
    # One constant array: folded once, not built per row.
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")

    def measured(w: Column) -> Column:
        return _let(_let(hashed(w), lambda one: F.struct(one.alias("one"), joined(one, 1).alias("two"))), lambda h: scored(w, h["one"], h["two"]))

    def scored(w: Column, one: Column, two: Column) -> Column:
        total = F.lit(0.0)
        for grams in (one, two):
            total = F.aggregate(grams, total, lambda s, h: s + F.get(table, F.pmod(h, F.lit(len(ratios))).cast("int")))
        ratio = total / F.greatest(F.lit(1), F.size(one) + F.size(two))
        return F.struct(*(c.alias(n) for n, c in statistics(F.col("text"), w, two).items()), ratio.alias("ratio"))

    found = spread(docs.select("doc_id", "text")).select("doc_id", _let(words(F.col("text")), measured).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """The distinct ids of all documents labelled as good quality."""
    return labels.filter("quality = 1 and doc_id is not null").select(F.col("doc_id").cast("bigint")).distinct()


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rules' verdict on every stored document; good labels are the trusted text."""
    docs = read_table(spark, base_dir, "documents").select(F.col("doc_id").cast("bigint"), "text")
    trusted = cut(trusted_documents(read_table(spark, base_dir, "labels")), run_dir(spark, "rules"), "trusted")
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"]
    return judged(docs, bucket_ratios(docs, trusted)).select(*names)
