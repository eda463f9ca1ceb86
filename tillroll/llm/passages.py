"""Removing passages that an earlier document already has.

Every document's fixed blocks (half a window long, side by side) are indexed,
and every rolling stretch of the same length probes them: a repeated window
always holds a whole block of the other document. Stretches are looked up by
their lead, the smallest hash of the short shingles inside, so neighbouring
stretches with one lead are a single row. Windows whose stretches all occur in
another document are then compared exactly, and hits that run on merge into
maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.rolling import covered, filled, lowest, run_hashes
from tillroll.llm.tables import cut, read_table, run_dir, spread

WINDOW = 50
LEAD = 8
CACHED_WORDS = 500_000
LAST = (1 << 63) - 1


class Codes(dict):
    """A 64-bit code for each word, remembered up to a fixed number."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = code = xxhash.xxh64_intdigest(word)
        return code


CODES = Codes()


def _words(text: str | None) -> tuple[list[bytes], np.ndarray]:
    words = (text or "").encode("utf-8", "surrogatepass").split()
    return words, np.fromiter(map(CODES.__getitem__, words), np.uint64, len(words))


def _leads(codes: np.ndarray, window: int) -> np.ndarray:
    """The lead of every stretch of half a window."""
    return lowest(run_hashes(codes, LEAD), window // 2 - LEAD + 1)


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``docs``: the text's
    words, joined by single spaces, without those covered by a ``window``-word
    run that also starts in a document with a smaller doc_id.

    Words end at ASCII white space. Runs are judged on the input. A null text
    is empty. Rows with one doc_id are one document to the others and are not
    compared with each other; rows without an id come after all others.
    Other columns are ignored; an empty table gives no rows.
    """
    folder = run_dir(docs.sparkSession, "passages")
    half = window // 2
    rows = spread(docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST)).alias("doc"), "text"))

    def leads(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            docs_, found, blocks = [], [], []
            for doc, text in zip(part["doc"], part["text"], strict=True):
                own = _leads(_words(text)[1], window)
                values = np.unique(own)
                found.append(values)
                blocks.append(np.isin(values, own[::half]))
                docs_.append(np.full(len(values), doc))
            if docs_:
                yield pd.DataFrame({"doc": np.concatenate(docs_), "lead": np.concatenate(found).view(np.int64), "block": np.concatenate(blocks)})

    probes = rows.mapInPandas(leads, "doc bigint, lead bigint, block boolean")
    probes = cut(probes, folder, "leads")
    shared = probes.groupBy("lead").agg(F.min("doc").alias("low"), F.max("doc").alias("high"), F.max("block").alias("indexed")).filter("low < high").select("lead", "indexed")
    shared = probes.select("doc", "lead").join(shared, "lead").groupBy("doc").agg(F.collect_set("lead").alias("shared"), F.collect_set(F.when(F.col("indexed"), F.col("lead"))).alias("indexed"))

    def settle(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Finishes documents without a possible repeat; the others keep their text."""
        for part in parts:
            out = []
            for doc, text, known, indexed in part[["doc", "text", "shared", "indexed"]].itertuples(index=False):
                words, codes = _words(text)
                starts = np.zeros(0, bool)
                if known is not None and len(words) >= window:
                    own = _leads(codes, window).view(np.int64)
                    starts = filled(np.isin(own, known), half + 1) & ~filled(~np.isin(own, indexed), half + 1)
                if starts.any():
                    windows = np.unique(run_hashes(codes, window)[starts[: len(words) - window + 1]]).view(np.int64)
                    out.append((doc, text, windows, len(words), None))
                else:
                    out.append((doc, None, None, len(words), b" ".join(words).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(out, columns=["doc", "text", "windows", "n_words", "kept"])

    state = cut(rows.join(shared, "doc", "left").mapInPandas(settle, "doc bigint, text string, windows array<bigint>, n_words bigint, kept string"), folder, "state")
    open_ = state.filter("windows is not null")
    windows = open_.select("doc", F.explode("windows").alias("window"))
    first = windows.groupBy("window").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).filter("low < high").select("window", "low")
    repeats = windows.join(first, "window").filter("low < doc").groupBy("doc").agg(F.collect_set("window").alias("repeats"))

    def remove(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out = []
            for doc, text, repeated in part[["doc", "text", "repeats"]].itertuples(index=False):
                words, codes = _words(text)
                gone = np.zeros(len(words), bool)
                if repeated is not None:
                    gone = covered(np.isin(run_hashes(codes, window).view(np.int64), repeated), window, len(words))
                kept = b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g)
                out.append((doc, len(words), int(gone.sum()), kept.decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(out, columns=["doc", "n_words", "n_removed", "kept"])

    changed = open_.select("doc", "text").join(repeats, "doc", "left").mapInPandas(remove, "doc bigint, n_words bigint, n_removed bigint, kept string")
    same = state.filter("windows is null").select("doc", "n_words", F.lit(0).cast("bigint").alias("n_removed"), "kept")
    return same.unionByName(changed).select(F.nullif("doc", F.lit(LAST)).alias("doc_id"), "n_words", "n_removed", "kept")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored document without the 50-word passages of earlier ones, as
    counts and a digest of what is kept."""
    found = without_repeats(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept"), 256).alias("kept_sha256"))
