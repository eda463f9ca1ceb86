"""Packing tokenised documents into fixed-length training sequences.

Best-fit packing in rounds: every task packs its own share of the pieces,
nearly full sequences are finished, and the underfull ones move on, as single
items, to a round with fewer tasks.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.tables import cut, read_table, run_dir, spread

CAPACITY = 1024
END_ID = 2
TOKENIZER = "byte_bpe_50k.json"
# A sequence with at most this many places left is finished.
SLACK = 1
# Pieces packed by one task.
TASK_ROWS = 100_000
MERGE = 4
CACHED_PIECES = 400_000

# The byte-level tokenizer's split pattern, for texts without rare numerals.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
# Characters that the two pattern engines class differently (numerals other than
# decimal digits, marks, some separators) lie outside these ranges, as do all
# scripts that the pieces above were not checked for; special tokens start "<|".
# Such texts go through the tokenizer whole.
RARE = re.compile(r"<\||[^\t-\r\x20-\x7e\u00a1-\u00b1\u00b4-\u00b8\u00ba\u00bb\u00bf-\u02af\u2013-\u2026\u20ac]")


class Encoder(dict):
    """Token ids of a text as little-endian unsigned 32-bit numbers.

    Pieces between which the tokenizer never merges are encoded once and
    remembered, up to a fixed number.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        # Byte-level vocabularies write printable bytes as themselves and the
        # others, in order, from U+0100 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes(map(of.__getitem__, token)): i for token, i in vocabulary.items() if not token.startswith("<|")}
        # The same merges; much faster on single pieces.
        self.piece = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = self.piece(piece)
        self[piece] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if RARE.search(text):
            return self.whole(text)
        return b"".join(map(self.__getitem__, PIECES.findall(text)))


@cache
def encoder_for(path: str) -> Encoder:
    """One encoder per Python worker, kept from task to task."""
    return Encoder(path)


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Every document cut into pieces of at most ``capacity`` tokens.

    A document is its text's ids followed by ``end_id``; only one longer than
    ``capacity`` is cut, and then its first piece takes the remainder. Columns:
    doc_id, piece (from 0), start (its document's ids before it), length and
    ids_crc32. A null text is empty: one piece holding the end id.
    """

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_for(tokenizer_path)
        for part in parts:
            rows = []
            for doc_id, text in zip(part["doc_id"].astype(object), part["text"], strict=True):
                ids = encoder.encode(text or "") + struct.pack("<I", end_id)
                size = len(ids) // 4
                start, number = 0, 0
                while start < size:
                    end = start + capacity if number else (size - 1) % capacity + 1
                    rows.append((doc_id, number, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
                    start, number = end, number + 1
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    docs = spread(docs.select(F.col("doc_id").cast("bigint"), "text"))
    return docs.mapInPandas(batches, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: for each item its bin and its offset in it.

    Open bins are kept by room left; a bit mask of the rooms that occur finds
    the smallest one that fits.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[item], offsets[item] = chosen, capacity - room
        if left := room - size:
            by_room[left].append(chosen)
            rooms |= 1 << left
    return bins, offsets


def pack(items: DataFrame, capacity: int = CAPACITY, task_rows: int = TASK_ROWS) -> DataFrame:
    """``items`` (with a ``length`` column) placed into sequences: the same
    rows with ``sequence_id`` and ``offset``, gapless from 0.

    A round's tasks each pack their share with best fit. Sequences with at
    most ``SLACK`` places left are done; the others travel on whole, as items,
    to a quarter of the tasks, until one task remains or a round no longer
    saves sequences. No task gets more than about ``task_rows`` rows.
    """
    folder = run_dir(items.sparkSession, "packing")
    names = items.columns
    schema = items.select("*", F.lit(0).cast("bigint").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"), F.lit(0).cast("bigint").alias("fill")).schema
    open_ = cut(items.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint"), "fill": F.col("length")}), folder, "items")
    rows = open_.count()
    count, tasks, turn = rows, -(-rows // task_rows), 0
    done = []
    while tasks:

        def fill(parts: Iterator[pd.DataFrame], turn: int = turn) -> Iterator[pd.DataFrame]:
            held = [p for p in parts if len(p)]
            if not held:
                return
            part = pd.concat(held, ignore_index=True)
            ids, first, of = np.unique(part["sequence_id"].to_numpy(), return_index=True, return_inverse=True)
            bins, offsets = best_fit(part["fill"].to_numpy()[first], capacity)
            part["offset"] += offsets[of]
            part["sequence_id"] = ((turn + 1) << 56) + (TaskContext.get().partitionId() << 32) + bins[of]
            part["fill"] = np.bincount(bins, part["fill"].to_numpy()[first]).astype(np.int64)[bins[of]]
            yield part

        packed = cut(open_.repartition(tasks, "sequence_id").mapInPandas(fill, schema), folder, f"round-{turn}")
        if tasks == 1:
            done.append(packed)
            break
        done.append(packed.filter(F.col("fill") >= capacity - SLACK))
        open_ = packed.filter(F.col("fill") < capacity - SLACK)
        left = open_.agg(F.count(F.lit(1)), F.count(F.when(F.col("offset") == 0, 1))).first()
        if turn and left[1] > 0.99 * count:
            done.append(open_)
            break
        count, tasks, turn = left[1], max(-(-left[0] // task_rows), tasks // MERGE, min(1, left[0])), turn + 1
    result = done[0] if done else open_
    for more in done[1:]:
        result = result.unionByName(more)
    return result.select(*names, "sequence_id", "offset")


def training_sequences(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    Null and empty texts give one piece with the end id; repeated rows are
    packed as often as they occur; other columns are ignored; an empty table
    gives no rows.
    """
    return pack(pieces(docs, tokenizer_path, capacity), capacity)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored documents packed into 1024-token sequences, with the public
    tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return training_sequences(read_table(spark, base_dir, "documents"), path)
