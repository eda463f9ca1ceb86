"""Finding benchmark items inside training documents.

A search for containment, not similarity: a short test item can hide in a long
document. Items are partitioned by size, and each keeps as its sketch the
smallest hashes (MinHash) of its word shingles, as many as its size class needs
for a document that contains the item to hit at least one. Documents that hit
enough of a sketch are candidates, and the whole shingle sets decide. An item
shorter than a shingle is one run of words, looked up among the documents' runs
of that length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import cut, read_table, run_dir, spread

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# Sketch hits that an item at the threshold still has, whatever it lacks.
SPARE = 3
# Scripts written without spaces (Thai to Burmese, Khmer, Kana, Han): each character is a word.
UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])"


def tokens(text: Column) -> Column:
    """Lower-cased runs of letters and digits, and single characters of unspaced scripts."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), UNSPACED, " $1 "), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(text: Column, words: int = SHINGLE_WORDS, shorter: tuple[int, ...] = ()) -> Column:
    """The distinct hashes of a text's word shingles, and of its runs of each
    number of words in ``shorter``.

    Words are those of ``tokens``, so punctuation and case do not hide a copy.
    A text with fewer words is one shingle; a null text or one without words
    has none.
    """

    def hashed(t: Column) -> Column:
        def runs(size: int) -> Column:
            return F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(t) - (size - 1))), lambda i: F.xxhash64(F.slice(t, i, size)))

        return F.when(F.size(t) > 0, F.concat(*map(runs, (words, *shorter))) if shorter else runs(words))

    return F.array_distinct(F.coalesce(F.transform(F.array(tokens(text)), hashed)[0], F.array().cast("array<bigint>")))


def sketches(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Items (item_id, text) as (item_id, words, item, size, needed, sketch):
    their number of words, their shingles, how many they are, how many sketch
    hashes a containing document has at least, and the sketch.

    An item of ``size`` shingles may lack ``lacking`` of them. The sketch holds
    what the largest item of its size class may lack and ``SPARE`` more, so no
    containing document is missed. Items without words are left out.
    """
    known = items.select(F.col("item_id").cast("bigint"), F.size(tokens(F.col("text"))).alias("words"), shingles(F.col("text")).alias("item")).withColumn("size", F.size("item")).filter("size > 0")
    top = F.pow(F.lit(2), F.floor(F.log2("size")) + 1) - 1
    slack = 1 - containment + 1e-9
    length = F.least(F.col("size"), F.floor(top * slack).cast("int") + SPARE)
    lacking = F.floor(F.col("size") * slack).cast("int")
    return known.select("item_id", "words", "item", "size", F.greatest(F.lit(1), length - lacking).alias("needed"), F.slice(F.sort_array("item"), 1, length).alias("sketch"))


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(row_key, doc_id, item_id, containment) for every document that holds at
    least ``containment`` of an item's shingles; an item of fewer than five
    words must be there whole.

    ``row_key`` is a hash of a document's id and text. Null and empty texts and
    items contain nothing; repeated rows are found once; other columns are
    ignored; an empty table gives no rows.
    """
    folder = run_dir(docs.sparkSession, "decontamination")
    items = cut(sketches(items, containment), folder, "items")
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("bigint"), "text")
    shorter = tuple(sorted(r["words"] for r in items.filter(F.col("words") < SHINGLE_WORDS).select("words").distinct().collect()))
    hashes = cut(items.select("item_id", "needed", F.explode("sketch").alias("shingle")), folder, "sketches")
    # Spark broadcasts the sketches while they are small, and shuffles otherwise.
    seen = spread(rows).select("row_key", F.explode(shingles(F.col("text"), shorter=shorter)).alias("shingle"))
    near = seen.join(hashes, "shingle").distinct().groupBy("row_key", "item_id").agg(F.count(F.lit(1)).alias("hits"), F.max("needed").alias("needed"))
    near = cut(near.filter("hits >= needed").select("row_key", "item_id"), folder, "candidates")
    # Shingles meet one by one, so a document is not copied for each of its candidates.
    found = rows.join(near.select("row_key").distinct(), "row_key").dropDuplicates(["row_key"])
    held = found.select("row_key", "doc_id", F.explode(shingles(F.col("text"), shorter=shorter)).alias("shingle"))
    wanted = near.join(items, "item_id").select("row_key", "item_id", "size", F.explode("item").alias("shingle"))
    shared = held.join(wanted, ["row_key", "shingle"]).groupBy("row_key", "doc_id", "item_id", "size").agg(F.count(F.lit(1)).alias("shared"))
    return shared.select("row_key", "doc_id", "item_id", (F.col("shared") / F.col("size")).alias("containment")).filter(F.col("containment") >= containment - 1e-9)


def without_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` without the rows that contain an item; all columns stay."""
    found = contained_items(docs, items, containment).select("row_key").distinct()
    return docs.join(found, F.xxhash64(docs["doc_id"], docs["text"]) == found["row_key"], "left_anti")


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored documents that contain items of the stored benchmark."""
    found = contained_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "item_id", "containment")
