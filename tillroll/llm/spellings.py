"""Groups of words that are spelling variants of each other.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Near words are the pairs accepted by a composition of three machines: the
minimised acceptor of the vocabulary, a transducer that makes one edit, and the
acceptor again. One edit leaves the first or the second half of a word as it is,
so the vocabulary is dealt out by halves, and each part of the composition starts
in the state that a shared half leads to.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import cut, run_dir, spread

LEAST_LETTERS, LEAST_COUNT = 5, 3
# A word's form is at least so many times as frequent.
RATIO = 2
WORD = re.compile("[a-zÀ-ÿ]+")
# Texts whose words are counted together before Spark adds them up.
COUNTED_ROWS = 2_000
# About how many words (each counts four times) one task composes.
TASK_ROWS = 50_000


class Acceptor:
    """Minimised acyclic acceptors of several sets of words, which share their
    states: those that accept the same endings are one state."""

    def __init__(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        # How many words a state accepts.
        self.size: list[int] = []
        self.edits: dict[int, list[tuple[str, str]]] = {}

    def _state(self, arcs: dict[str, int], final: bool) -> int:
        key = (final, *arcs.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(final)
            self.size.append(final + sum(self.size[s] for s in arcs.values()))
        return self.numbers[key]

    def add(self, words: list[str]) -> int:
        """The initial state of an acceptor of ``words`` (sorted)."""
        # The states along the latest word; no later word changes those beyond a shared beginning.
        arcs: list[dict[str, int]] = [{}]
        final = [False]
        before = ""

        def close(depth: int) -> None:
            while len(arcs) > depth + 1:
                state = self._state(arcs.pop(), final.pop())
                arcs[-1][before[len(arcs) - 1]] = state

        for word in words:
            shared = 0
            while shared < min(len(word), len(before)) and word[shared] == before[shared]:
                shared += 1
            close(shared)
            arcs.extend({} for _ in word[shared:])
            final.extend(False for _ in word[shared:])
            final[-1] = True
            before = word
        close(0)
        return self._state(arcs[0], final[0])

    def _common(self, a: int, b: int, without: str = "") -> Iterator[str]:
        """The endings that both states accept, but for those that begin with ``without``."""
        places = [(a, b, "")]
        while places:
            a, b, read = places.pop()
            if self.final[a] and self.final[b]:
                yield read
            other = self.arcs[b]
            places.extend((below, other[x], read + x) for x, below in self.arcs[a].items() if x in other and (read or x != without))

    def _edited(self, state: int) -> list[tuple[str, str]]:
        """Pairs of endings that ``state`` accepts and that an edit of the next letter tells apart."""
        if state not in self.edits:
            arcs = list(self.arcs[state].items())
            found = [(x + rest, y + rest) for i, (x, a) in enumerate(arcs) for y, b in arcs[i + 1 :] for rest in self._common(a, b)]
            # Of equal neighbouring letters, the last counts as the inserted one.
            found += [(rest, y + rest) for y, b in arcs for rest in self._common(state, b, without=y)]
            self.edits[state] = found
        return self.edits[state]

    def near(self, start: int) -> Iterator[tuple[str, str]]:
        """Every two accepted words that one edit tells apart, once, the shorter first."""
        places = [(start, "")]
        while places:
            state, read = places.pop()
            for a, b in self._edited(state):
                yield read + a, read + b
            places.extend((below, read + x) for x, below in self.arcs[state].items() if self.size[below] > 1)


def near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """(word, near, form_n, form) for each word with near words in its groups:
    how many, and the most frequent of them.

    ``rows`` (side, length, half, word, n) has the words of ``length`` or one more
    letters that begin (side 0) or end (side 1) with ``half``.
    """
    acceptor = Acceptor()
    near: Counter[str] = Counter()
    forms: dict[str, tuple[int, str]] = {}
    groups: defaultdict[tuple[int, int, str], dict[str, int]] = defaultdict(dict)
    for side, length, half, word, n in zip(rows["side"], rows["length"], rows["half"], rows["word"], rows["n"].tolist(), strict=True):
        groups[side, length, half][word] = n
    for (side, length, half), counts in groups.items():
        if len(counts) < 2:
            continue
        start = acceptor.add(sorted(w[: -len(half)] if side else w[len(half) :] for w in counts))
        for a, b in acceptor.near(start):
            a, b = (a + half, b + half) if side else (half + a, half + b)
            # Two longer words meet in the group of their own length, and words alike in both halves on side 0.
            if len(a) > length or side and a[: length // 2] == b[: length // 2]:
                continue
            for word, other in ((a, b), (b, a)):
                near[word] += 1
                form = (-counts[other], other)
                forms[word] = min(forms.get(word, form), form)
    return pd.DataFrame([(w, n, -forms[w][0], forms[w][1]) for w, n in near.items()], columns=["word", "near", "form_n", "form"])


def vocabulary(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): the words of at least ``least_letters`` letters that occur at
    least ``least_count`` times in the texts of ``docs``.

    Words are runs of ASCII letters and U+00C0 to U+00FF; only A-Z are lower-cased.
    """

    def counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for start in range(0, part.num_rows, COUNTED_ROWS):
                found: Counter[str] = Counter()
                for text in part["text"].slice(start, COUNTED_ROWS):
                    found.update(WORD.findall(text.as_py().lower().decode()))
                words = [w for w in found if len(w) >= least_letters]
                yield pa.RecordBatch.from_pydict({"word": words, "n": [found[w] for w in words]})

    rows = spread(docs.select(F.col("text").cast("binary"))).filter(F.col("text").isNotNull())
    return rows.mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def roots(forms: DataFrame, folder: str) -> DataFrame:
    """(word, root) for links (word, form): where following the forms ends.

    Every round doubles the steps taken; a form is at least twice as frequent as
    its word, so the chains, and the rounds, are few.
    """
    links = cut(forms.select("word", F.col("form").alias("root")), folder, "roots-0")
    step = 0
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step += 1
        moved = cut(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), folder, f"roots-{step}")
        links = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the vocabulary of
    ``docs`` (column ``text``).

    ``n`` counts its occurrences and ``n_near`` its near words. ``form`` is the
    near word with the most occurrences (then the first in code-point order) if it
    has ``ratio`` times as many, at least twice, and ``form_n`` are those. ``root``
    is where the forms end, or the word itself. Null and empty texts have no words;
    repeated rows count each time; other columns are ignored; an empty table gives
    no rows.
    """
    folder = run_dir(docs.sparkSession, "spellings")
    words = cut(vocabulary(docs, least_letters, least_count), folder, "words")
    letters, word = F.char_length("word"), F.col("word")

    def halves(length) -> list:
        first = F.floor(length / 2).cast("int")
        start = F.struct(F.lit(0).alias("side"), length.alias("length"), F.substring(word, F.lit(1), first).alias("half"))
        end = F.struct(F.lit(1).alias("side"), length.alias("length"), F.right(word, length - first).alias("half"))
        return [start, end]

    groups = words.select("word", "n", F.explode(F.array(*halves(letters), *halves(letters - 1))).alias("group")).filter(F.col("group.length") >= least_letters)
    tasks = -(-4 * words.count() // TASK_ROWS) or 1
    dealt = groups.select("group.*", "word", "n", F.pmod(F.xxhash64("group"), F.lit(tasks)).alias("task"))
    found = dealt.groupBy("task").applyInPandas(lambda rows: near_words(rows), "word string, near bigint, form_n bigint, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    found = found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
    likely = -F.col("best.order") >= max(2, ratio) * F.col("n")
    known = words.join(found, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(likely, F.col("best.form")).alias("form"), F.when(likely, -F.col("best.order")).alias("form_n"))
    known = cut(known, folder, "known")
    ends = roots(known.filter("form is not null"), folder)
    return known.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
