"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint summarises its word shingles; documents whose
fingerprints differ in few bits are near-duplicates. Every pair of distinct
fingerprints is compared exactly, in tiles: tiles whose population counts
differ by more than the allowed distance cannot hold a link and are skipped.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.tables import cut, free_name, read_table, run_dir, spread

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Fingerprints of one population count are split into blocks of about this many.
BLOCK_ROWS = 1 << 17
TILE = 128
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of ``text`` as an unsigned 64-bit number: a bit is set when
    more than half of the shingles' XXH64 hashes set it.

    ASCII letters are lower-cased and words end at ASCII white space. Repeated
    shingles count each time; a text with fewer words than a shingle is one
    shingle; a text without words (or null) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], ">u8")
    counts = np.zeros(64, np.uint64)
    for i in range(0, len(hashes), 4096):
        counts += np.unpackbits(hashes[i : i + 4096].view(np.uint8)).reshape(-1, 64).sum(0)
    return int.from_bytes(np.packbits(counts > len(hashes) // 2).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, row_key, fingerprint as a signed bigint) for every row of
    ``docs``; ``row_key`` is a hash of id and text."""

    @F.pandas_udf("bigint")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    rows = spread(docs.select(F.col("doc_id").cast("bigint"), "text"))
    return rows.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), prints(F.coalesce("text", F.lit(""))).alias("fingerprint"))


def _roots(prints: np.ndarray, split: int, distance: int) -> np.ndarray:
    """For each fingerprint the smallest index it is linked to, through any
    number of links between ``prints[:split]`` and ``prints[split:]`` (or
    within ``prints`` when ``split`` is 0)."""
    quarters = np.bitwise_count(prints.view(np.uint16).reshape(-1, 4)).astype(np.int8)

    def tiles(rows: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        rows = rows[np.lexsort(quarters[rows].T)]
        parts = [rows[i : i + TILE] for i in range(0, len(rows), TILE)]
        return parts, np.array([quarters[p].min(0) for p in parts]), np.array([quarters[p].max(0) for p in parts])

    everything = np.arange(len(prints))
    left, left_low, left_high = tiles(everything[:split] if split else everything)
    right, low, high = tiles(everything[split:]) if split else (left, left_low, left_high)
    label = everything.copy()
    for k, rows in enumerate(left):
        apart = np.maximum(0, np.maximum(low - left_high[k], left_low[k] - high)).sum(1)
        near = [right[j] for j in np.flatnonzero(apart <= distance) if split or j >= k]
        for i in range(0, len(near), 4):
            other = np.concatenate(near[i : i + 4])
            linked = np.bitwise_count(prints[rows][:, None] ^ prints[other][None, :]) <= distance
            if not linked.any():
                continue
            a, b = np.nonzero(linked)
            a, b = rows[a], other[b]
            while len(a):
                x, y = label[a], label[b]
                open_ = x != y
                a, b, x, y = a[open_], b[open_], x[open_], y[open_]
                np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
                while not np.array_equal(label, further := label[label]):
                    label = further
    return label


def links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges (a, b) that connect exactly the fingerprints of ``prints`` (one
    distinct ``fingerprint`` a row) linked at ``distance`` or fewer bits.

    Fingerprints are grouped by population count, large groups split into
    blocks, and every two blocks within reach meet in one task. A task returns
    an edge from each fingerprint to the root of its group, so a crowd of near
    copies gives as many edges as members rather than all their pairs.
    """
    prints = prints.select("fingerprint", F.bit_count("fingerprint").alias("ones"))
    sizes = {r["ones"]: -(-r["count"] // BLOCK_ROWS) for r in prints.groupBy("ones").count().collect()}
    if not sizes:
        return prints.selectExpr("fingerprint as a", "fingerprint as b")
    # Blocks are numbered in order of population count, at most 65 counts.
    first = dict(zip(sorted(sizes), accumulate([0, *(sizes[k] for k in sorted(sizes))]), strict=False))
    ones = F.col("ones")

    def of(numbers: dict[int, int], key) -> F.Column:
        return F.coalesce(F.element_at(F.create_map(*(F.lit(x) for kv in numbers.items() for x in kv)), key), F.lit(0))

    block = of(first, ones) + F.pmod(F.xxhash64("fingerprint"), of(sizes, ones)).cast("int")
    def blocks(key) -> F.Column:
        numbers = F.transform(F.sequence(F.lit(0), of(sizes, key) - 1), lambda i: of(first, key) + i)
        return F.when(of(sizes, key) > 0, numbers).otherwise(F.array().cast("array<int>"))

    reach = [blocks(ones + d) for d in range(-distance, distance + 1)]
    met = prints.select("fingerprint", block.alias("own"), F.explode(F.flatten(F.array(*reach))).alias("other"))
    met = met.select("fingerprint", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["own", "fingerprint"])
        split = int((group["own"] == group["low"]).sum()) if group["low"].iat[0] != group["high"].iat[0] else 0
        values = group["fingerprint"].to_numpy()
        if split == len(values):
            return pd.DataFrame({"a": values[:0], "b": values[:0]})
        root = _roots(values.view(np.uint64), split, distance)
        moved = root != np.arange(len(root))
        return pd.DataFrame({"a": values[moved], "b": values[root[moved]]})

    return met.groupBy("low", "high").applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id, group_key, row_key) for every row of
    ``docs`` (columns ``doc_id`` and ``text``; others are ignored).

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest
    doc_id reachable over links of at most ``distance`` differing bits, and
    ``group_key`` names the same group also where ids are repeated or null.
    Null and empty texts share fingerprint 0 and are linked like any other.
    Repeated rows keep their rows; a null id names a group only if no member
    has an id. An empty table gives no rows.
    """
    folder = run_dir(docs.sparkSession, "simhash")
    known = cut(fingerprints(docs, shingle_words), folder, "fingerprints")
    distinct = cut(known.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), folder, "distinct")
    roots = cut(connected_components(links(distinct, distance), folder), folder, "roots")
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
    grouped = grouped.select("fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("group_key"))
    lowest = grouped.groupBy("group_key").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(lowest, "group_key").select("fingerprint", "component_id", "group_key")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return known.join(named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id", "group_key", "row_key")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the
    smallest id; all columns stay, whatever their names."""
    key = free_name("kept_key", docs.columns)
    groups = near_duplicates(docs, shingle_words, distance)
    first = groups.groupBy("group_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"].alias(key)).select(key)
    kept = docs.withColumn(key, F.xxhash64(F.col("doc_id").cast("bigint"), "text")).join(first, key)
    return kept.dropDuplicates([key]).select(*(kept[c] for c in docs.columns))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
