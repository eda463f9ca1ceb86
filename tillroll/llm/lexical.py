"""Ranked search for documents by the terms they share with a query.

The index is stratified by length: a document's length enters its score only
through a whole-number normaliser, and documents of one normaliser form a
stratum. A term's postings are read by stratum and, within it, by term
frequency, so an impact is computed once for each frequency and the first
posting bounds the others. Strata are visited in order of the score they could
reach, until none can reach the results.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from tillroll.llm.tables import cut, read_table, run_dir, spread

BEST = 20
# Letters and digits of ASCII, and all characters beyond it (here as UTF-8 bytes).
NOT_TERM = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
TERM = re.compile(rb"[^" + NOT_TERM.encode() + rb"]+")
# Documents in a segment of the index, documents searched in one task, and queries
# answered in one pass over the index.
SEGMENT_ROWS, TASK_ROWS, QUERIES = 5_000, 20_000, 1_000
# Strata visited before the first look at the results.
VISIT = 16
LAST = (1 << 63) - 1
INDEX = "segment bigint, term binary, place array<int>, tf array<int>, length array<bigint>, doc_id array<bigint>"


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text; only A-Z are lower-cased."""
    return TERM.findall((text or b"").lower())


def segment(number: int, ids: np.ndarray, texts: Iterable[bytes | None]) -> pa.RecordBatch:
    """One segment of the index as rows (see ``INDEX``).

    A document's place is its rank by length and id. The first row, of an empty
    term, has the places' lengths and ids; a term's row has the places and
    frequencies of its postings, the most frequent first.
    """
    numbers: dict[bytes, int] = {}
    lengths, held, term_numbers, frequencies = [], [], array("q"), array("i")
    for text in texts:
        counts = Counter(terms(text))
        lengths.append(counts.total())
        held.append(len(counts))
        term_numbers.extend(numbers.setdefault(t, len(numbers)) for t in counts)
        frequencies.extend(counts.values())
    length = np.array(lengths, np.int64)
    order = np.lexsort((ids, length))
    place_of = np.empty(len(ids), np.int32)
    place_of[order] = np.arange(len(ids), dtype=np.int32)
    place, tf, number_of = np.repeat(place_of, held), np.array(frequencies, np.int32), np.array(term_numbers, np.int64)
    postings = np.lexsort((place, -tf, number_of))
    ends = np.concatenate([[0, 0], np.cumsum(np.bincount(number_of, minlength=len(numbers)))]).astype(np.int32)
    header = np.concatenate([[0], np.full(len(numbers) + 1, len(ids))]).astype(np.int32)

    def lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))

    columns = [pa.array(np.full(len(numbers) + 1, number)), pa.array([b"", *numbers], pa.binary()), lists(ends, place[postings]), lists(ends, tf[postings]), lists(header, length[order]), lists(header, ids[order])]
    return pa.RecordBatch.from_arrays(columns, names=["segment", "term", "place", "tf", "length", "doc_id"])


def build_index(docs: DataFrame) -> DataFrame:
    """The index of all ``docs`` (doc_id, text)."""

    def segments(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for part in parts:
            for start in range(0, part.num_rows, SEGMENT_ROWS):
                piece = part.slice(start, SEGMENT_ROWS)
                yield segment(number, piece["doc_id"].to_numpy(), (t.as_py() for t in piece["text"]))
                number += 1

    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST)).alias("doc_id"), F.col("text").cast("binary"))
    return spread(rows).mapInArrow(segments, INDEX)


class Corpus(NamedTuple):
    """The documents that have a term, and all their terms."""

    documents: int
    terms: int

    def normaliser(self, length: int) -> int:
        return 75 + 25 * length * self.documents // self.terms

    def weight(self, having: int) -> int:
        """The weight of a term that ``having`` documents hold."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * having + 1)))


class Postings:
    """A term's postings in one segment, with the stratum and impact of each,
    and the highest impact in each stratum that has any."""

    def __init__(self, place: np.ndarray, tf: np.ndarray, stratum_of: np.ndarray, m: np.ndarray):
        order = np.argsort(stratum_of[place], kind="stable")
        place, tf = place[order], tf[order]
        self.place, self.stratum = place, stratum_of[place]
        runs = np.flatnonzero(np.concatenate([[True], (np.diff(self.stratum) != 0) | (np.diff(tf) != 0)]))
        often = tf[runs].astype(np.int64)
        impacts = 1_000_000_000 * often // (1000 * often + 12 * m[self.stratum[runs]])
        self.impact = np.repeat(impacts, np.diff(np.append(runs, len(place))))
        self.strata, begin = np.unique(self.stratum, return_index=True)
        self.highest = self.impact[begin]


Found = tuple[np.ndarray, np.ndarray]


def search_segment(rows: pd.DataFrame, corpus: Corpus, queries: dict[int, dict[bytes, int]], best: dict[int, Found], size: int) -> None:
    """Adds a segment's best documents to ``best``: for each query the scores
    and ids of the ``size`` best so far.

    ``queries`` gives the weights of each query's terms.
    """
    lists = {t: (p, f) for t, p, f in zip(rows["term"], rows["place"], rows["tf"], strict=True)}
    header = rows[rows["term"] == b""].iloc[0]
    ids = header["doc_id"]
    lengths, length_of = np.unique(header["length"], return_inverse=True)
    m, stratum_of = np.unique([corpus.normaliser(n) for n in lengths.tolist()], return_inverse=True)
    stratum_of = stratum_of[length_of]
    postings = {t: Postings(p, f, stratum_of, m) for t, (p, f) in lists.items() if t}
    for query, weights in queries.items():
        known = [(w, postings[t]) for t, w in weights.items() if t in postings]
        bounds = np.zeros(len(m), np.int64)
        for w, p in known:
            bounds[p.strata] += w * p.highest
        scores, found = best.get(query, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
        order, done, visit = np.argsort(-bounds), 0, VISIT
        while done < len(m) and bounds[order[done]] >= (least := scores[-1] if len(scores) == size else 1):
            # A few strata at first, then more at a time.
            open_ = np.zeros(len(m), bool)
            open_[order[done : done + visit]] = True
            open_ &= bounds >= least
            done, visit = done + visit, 4 * visit
            sums = np.zeros(len(ids), np.int64)
            for w, p in known:
                seen = open_[p.stratum]
                sums[p.place[seen]] += w * p.impact[seen]
            better = np.flatnonzero(sums >= least)
            scores, found = np.append(scores, sums[better]), np.append(found, ids[better])
            top = np.lexsort((found, -scores))[:size]
            scores, found = scores[top], found[top]
        best[query] = scores, found


def _weighted(queries: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """(item_id, term, repeats, having) for the terms of ``queries``."""

    def counted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [(i, t, n) for i, text in zip(part["item_id"], part["text"], strict=True) for t, n in Counter(terms(text)).items()]
            yield pd.DataFrame(found, columns=["item_id", "term", "repeats"])

    wanted = queries.select(F.coalesce(F.col("item_id").cast("bigint"), F.lit(LAST)).alias("item_id"), F.col("text").cast("binary"))
    wanted = cut(wanted.mapInPandas(counted, "item_id bigint, term binary, repeats bigint"), folder, "queries")
    having = index.select("term", F.size("place").alias("n")).join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n").alias("having"))
    return cut(wanted.groupBy("item_id", "term").agg(F.sum("repeats").alias("repeats")).join(having, "term"), folder, "weighted")


def search(docs: DataFrame, queries: DataFrame, size: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``size`` best documents of ``docs``
    (doc_id, text) for each of ``queries`` (item_id, text).

    Every document is indexed. Documents without a term of the query are not
    returned, so a query may have fewer results or, as a null or empty one, none.
    Equal scores are ranked by doc_id, nulls last. Rows with one doc_id are
    ranked separately; queries with one item_id are one query. Other columns are
    ignored; empty tables give no rows.
    """
    folder = run_dir(docs.sparkSession, "lexical")
    index = cut(build_index(docs), folder, "index")
    lengths = index.filter(F.length("term") == 0).select(F.explode("length").alias("n")).filter("n > 0")
    corpus = Corpus(*lengths.agg(F.count("n"), F.sum("n")).first())
    weighted = _weighted(queries, index, folder)
    # Queries go to the tasks in blocks of limited size; hashing may fill a block somewhat beyond it.
    blocks = -(-weighted.select("item_id").distinct().count() // QUERIES)
    tasks = -(-corpus.documents // TASK_ROWS) or 1
    results = [_search_block(index, weighted.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), corpus, tasks, size) for block in range(blocks)]
    if not results:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    found = cut(reduce(DataFrame.unionByName, results), folder, "found")
    # The tasks' results meet in two steps, so that no task gets those of a whole corpus.
    order = [F.desc("score"), F.asc("doc_id")]
    some = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(256))).orderBy(*order))).filter(F.col("rank") <= size)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).filter(F.col("rank") <= size)
    return ranked.select(F.nullif("item_id", F.lit(LAST)).alias("item_id"), "rank", F.nullif("doc_id", F.lit(LAST)).alias("doc_id"), "score")


def _search_block(index: DataFrame, weighted: DataFrame, corpus: Corpus, tasks: int, size: int) -> DataFrame:
    queries: dict[int, dict[bytes, int]] = {}
    for item_id, term, repeats, having in weighted.select("item_id", "term", "repeats", "having").collect():
        queries.setdefault(item_id, {})[bytes(term)] = repeats * corpus.weight(having)

    def search_task(rows: pd.DataFrame) -> pd.DataFrame:
        best: dict[int, Found] = {}
        for _, part in rows.groupby("segment"):
            search_segment(part, corpus, queries, best, size)
        items = np.repeat(np.array([*best], np.int64), [len(s) for s, _ in best.values()])
        scores, ids = (np.concatenate(x) for x in zip(*best.values(), strict=True))
        return pd.DataFrame({"item_id": items, "doc_id": ids, "score": scores})

    wanted = weighted.select("term").distinct().union(weighted.sparkSession.createDataFrame([(bytearray(),)], "term binary"))
    lists = index.join(wanted, "term", "left_semi").withColumn("task", F.pmod(F.xxhash64("segment"), F.lit(tasks)))
    return lists.groupBy("task").applyInPandas(lambda rows: search_task(rows), "item_id bigint, doc_id bigint, score bigint")


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored documents that match each item of the stored benchmark best."""
    return search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
