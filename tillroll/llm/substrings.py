"""Removing long byte strings that occur more than once in a corpus.

Stretches that may repeat are found by anchors: the smallest hash of the
shorter strings inside a window is the same wherever the window occurs. For each
anchor the first document that has it owns it. Owners' stretches go into
run-length indexes of the Burrows-Wheeler transform, and all others are streamed
against the index of their anchor's owner; matching statistics of at least the
window's length are repeats. Windows that match no owner are compared among
themselves by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.rolling import covered, lowest, run_hashes
from tillroll.llm.runindex import RunIndex
from tillroll.llm.tables import cut, read_table, run_dir, spread

LENGTH = 400
# About how many bytes an index holds, and how many are streamed in one task.
INDEX_BYTES, STREAM_BYTES = 1 << 20, 4 << 20
CHUNK = 3000
# A code for each byte, and one for all separators of an index.
CODES = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)] + [xxhash.xxh64_intdigest(b"separator")], np.uint64)


def _codes(data: bytes) -> np.ndarray:
    return CODES[np.frombuffer(data, np.uint8)]


def _anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the strings of five eighths of ``length``, and for every
    window of ``length`` the smallest inside."""
    short = max(1, 5 * length // 8)
    hashes = run_hashes(_codes(data), short)
    return hashes, lowest(hashes, length - short + 1)


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of the runs of set flags."""
    steps = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1) - 1


def _flags(size: int, first, last) -> np.ndarray:
    steps = np.zeros(size + 1, np.int64)
    if first is not None:
        np.add.at(steps, np.asarray(first, np.int64), 1)
        np.subtract.at(steps, np.asarray(last, np.int64) + 1, 1)
    return np.cumsum(steps[:size]) > 0


def match_group(group: pd.DataFrame, length: int) -> pd.DataFrame:
    """Repeated windows, as runs (key, first, last), among the stretches of one
    group (key, start, indexed, data)."""
    group = group.drop_duplicates(["key", "start"])
    own, streams = group[group["indexed"]], group[~group["indexed"]]
    if own.empty:
        return pd.DataFrame({"key": [], "first": [], "last": []}).astype("int64")
    index = RunIndex([*own["data"]])
    known = run_hashes(CODES[np.minimum(index.text, 256)], length)
    repeated = np.zeros(index.size + 1, bool)
    twins = np.flatnonzero(index.common >= length)
    repeated[index.order[twins]] = repeated[index.order[twins - 1]] = True
    found = []
    pieces = [(key, start + i, data[i : i + CHUNK + length - 1]) for key, start, data in zip(streams["key"], streams["start"], streams["data"], strict=True) for i in range(0, len(data) - length + 1, CHUNK)]
    pieces.sort(key=lambda p: len(p[2]))  # texts read side by side are of like length
    for i in range(0, len(pieces), 1024):
        part = pieces[i : i + 1024]
        for (key, start, data), at in zip(part, index.pointers([p[2] for p in part]), strict=True):
            hashes = run_hashes(_codes(data), length)
            at = at[: len(hashes)]
            inside = (at >= 0) & (at < len(known))
            same = inside & (known[np.where(inside, at, 0)] == hashes)
            repeated[at[same]] = True
            first, last = _runs(same)
            found.append((np.full(len(first), key), start + first, start + last))
    for key, start, begin, end in zip(own["key"], own["start"], index.starts, index.starts[1:], strict=False):
        first, last = _runs(repeated[begin:end])
        found.append((np.full(len(first), key), start + first, start + last))
    keys, first, last = (np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True))
    return pd.DataFrame({"key": keys, "first": first, "last": last})


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, firsts, ends, kept_sha256) for every row of ``docs``:
    the byte spans of its UTF-8 text covered by strings of ``length`` bytes
    that also start elsewhere, in any row or the same one, and the SHA-256 of
    the other bytes.

    Strings are judged on the input and never cross texts; overlaps count. A
    null text is empty; every row is a document, whatever its id. Texts that
    occur more than once are compared once. Other columns are ignored; an empty
    table gives no rows.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "substrings")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = spread(docs.select(F.col("doc_id").cast("bigint"), text.cast("binary").alias("data"), F.xxhash64(text).alias("key")))
    long_rows = rows.filter(F.length("data") >= length)
    copies = cut(long_rows.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("leader")), folder, "copies")

    def anchors(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            keys, found, twice = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
            for key, data in zip(part["key"], part["data"], strict=True):
                hashes, lead = _anchors(data, length)
                values, counts = np.unique(hashes[np.isin(hashes, np.unique(lead))], return_counts=True)
                keys.append(np.full(len(values), key))
                found.append(values)
                twice.append(counts > 1)
            yield pd.DataFrame({"key": np.concatenate(keys), "anchor": np.concatenate(found).view(np.int64), "twice": np.concatenate(twice)})

    seen = cut(long_rows.select("key", "data").mapInPandas(anchors, "key bigint, anchor bigint, twice boolean"), folder, "anchors")
    shared = seen.groupBy("anchor").agg(F.min("key").alias("owner"), F.max("key").alias("other"), F.max("twice").alias("twice")).filter("owner < other or twice").select("anchor", "owner")
    shared = seen.select("key", "anchor").join(shared, "anchor").groupBy("key").agg(F.sort_array(F.collect_set(F.struct("anchor", "owner"))).alias("shared"))
    known = rows.join(copies, "key", "left").join(shared, "key", "left")
    known = known.select("doc_id", "key", "data", F.col("copies") > 1, F.col("doc_id").eqNullSafe(F.col("leader")), "shared.anchor", "shared.owner").toDF("doc_id", "key", "data", "copied", "leads", "anchor", "owner")

    def settle(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Finishes rows without a possible repeat and further copies of a
        text; the others keep their bytes and stretches by owner."""
        for part in parts:
            out = []
            for doc_id, key, data, copied, leads, anchor, owner in part.itertuples(index=False):
                size = len(data)
                copied = copied is not None and not pd.isna(copied) and bool(copied)
                if anchor is not None and (leads or not copied):
                    lead = _anchors(data, length)[1].view(np.int64)
                    place = np.minimum(np.searchsorted(anchor, lead), len(anchor) - 1)
                    possible = anchor[place] == lead
                    if possible.any():
                        # Owners numbered from 1, 0 where no repeat is possible.
                        label = np.where(possible, np.unique(owner, return_inverse=True)[1][place] + 1, 0)
                        ends = np.append(np.flatnonzero(np.diff(label)), len(label) - 1)
                        starts = np.append(0, ends[:-1] + 1)
                        used = label[starts] > 0
                        out.append((doc_id, key, size, copied, data, starts[used], ends[used], owner[place][starts[used]], None))
                        continue
                out.append((doc_id, key, size, copied, None, None, None, None, hashlib.sha256(b"" if copied else data).hexdigest()))
            names = ["doc_id", "key", "n_bytes", "copied", "data", "starts", "stops", "owners", "kept_sha256"]
            yield pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})

    state = "doc_id bigint, key bigint, n_bytes bigint, copied boolean, data binary, starts array<bigint>, stops array<bigint>, owners array<bigint>, kept_sha256 string"
    state = cut(known.mapInPandas(settle, state), folder, "state")
    open_ = state.filter("data is not null")

    stretches = open_.select("key", "data", F.explode(F.arrays_zip("starts", "stops", "owners")).alias("s"))
    stretches = stretches.select("key", F.col("s.starts").alias("start"), (F.col("s.owners") == F.col("key")).alias("indexed"), F.col("s.owners").alias("owner"), F.col("data").substr(F.col("s.starts").cast("int") + 1, (F.col("s.stops") - F.col("s.starts")).cast("int") + length).alias("data"))
    total = stretches.filter("indexed").agg(F.sum(F.length("data"))).first()[0] or 0
    stretches = stretches.withColumn("block", F.pmod(F.xxhash64("owner"), F.lit(-(-total // INDEX_BYTES) or 1))).drop("owner")
    # A block with much to stream is worked on by several tasks, each with the index.
    tasks = stretches.groupBy("block").agg(F.ceil(F.greatest(F.lit(1), F.sum(F.when(~F.col("indexed"), F.length("data")))) / STREAM_BYTES).cast("int").alias("tasks"))
    dealt = stretches.join(tasks, "block").withColumn("task", F.explode(F.when(F.col("indexed"), F.sequence(F.lit(0), F.col("tasks") - 1)).otherwise(F.array(F.pmod(F.xxhash64("key", "start"), F.col("tasks")).cast("int")))))
    matched = dealt.select("block", "task", "key", "start", "indexed", "data").groupBy("block", "task").applyInPandas(lambda g: match_group(g, length), "key bigint, first bigint, last bigint")
    matched = cut(matched, folder, "matched").groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("m")).select("key", "m.first", "m.last")

    def rest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Adds the hashes of windows that matched no owner."""
        for part in parts:
            windows = []
            for data, starts, stops, first, last in part[["data", "starts", "stops", "first", "last"]].itertuples(index=False):
                size = len(data) - length + 1
                left = _flags(size, starts, stops) & ~_flags(size, first, last)
                windows.append(np.unique(run_hashes(_codes(data), length)[left]).view(np.int64) if left.any() else None)
            yield part.assign(windows=windows)

    joined = open_.select("doc_id", "key", "n_bytes", "copied", "data", "starts", "stops").join(matched, "key", "left").select("doc_id", "key", "n_bytes", "copied", "data", "starts", "stops", "first", "last")
    second = cut(joined.mapInPandas(rest, joined.select("*", F.lit(None).cast("array<bigint>").alias("windows")).schema), folder, "second")
    others = second.select("key", F.explode("windows").alias("window"))
    again = others.groupBy("window").agg(F.min("key").alias("low"), F.max("key").alias("high")).filter("low < high").select("window")
    again = others.join(again, "window").groupBy("key").agg(F.collect_set("window").alias("again"))

    def finish(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out = []
            for doc_id, copied, data, first, last, windows, more in part[["doc_id", "copied", "data", "first", "last", "windows", "again"]].itertuples(index=False):
                size = len(data) - length + 1
                starts = _flags(size, first, last)
                if windows is not None:
                    hashes = run_hashes(_codes(data), length)
                    starts |= np.isin(hashes.view(np.int64), more if more is not None else [])
                    # Unmatched windows that occur twice in this text alone.
                    left, counts = np.unique(hashes[~starts], return_counts=True)
                    starts |= np.isin(hashes, left[counts > 1])
                gone = covered(starts, length, len(data)) if not copied else np.ones(len(data), bool)
                begin, end = _runs(gone)
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                out.append((doc_id, len(data), begin, end + 1, hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "firsts", "ends", "kept_sha256"]).astype({"doc_id": "Int64"})

    changed = second.join(again, "key", "left").mapInPandas(finish, "doc_id bigint, n_bytes bigint, firsts array<bigint>, ends array<bigint>, kept_sha256 string")
    none = F.array().cast("array<bigint>")
    whole = [F.when(F.col("copied"), F.array(v.cast("bigint"))).otherwise(none) for v in (F.lit(0), F.col("n_bytes"))]
    same = state.filter("data is null").select("doc_id", "n_bytes", whole[0].alias("firsts"), whole[1].alias("ends"), "kept_sha256")
    return same.unionByName(changed)


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every stored document repeats elsewhere, and a digest of the rest."""
    found = repeated_spans(read_table(spark, base_dir, "documents"))
    removed = F.aggregate(F.zip_with("firsts", "ends", lambda a, b: b - a), F.lit(0).cast("bigint"), lambda a, b: a + b)
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("firsts").cast("bigint").alias("n_spans"), "kept_sha256")
