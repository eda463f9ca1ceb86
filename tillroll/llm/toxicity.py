"""Toxicity scores from a learnt lexicon that also matches misspelt terms.

The lexicon (terms, and word beginnings shared by many terms) is learnt from
labelled documents. It is held in a trie, and a Levenshtein automaton runs over
the trie, so that one walk along a word finds every term within one edit. The
words around a match tell quotation from abuse.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import shingles
from tillroll.llm.tables import held_out, labelled_sample, read_table, spread

FOLDS, HELD_OUT_FOLD = 5, 0
# At most about so many labelled documents are used for learning.
SAMPLE_ROWS = 40_000
# A term occurs in at least so many toxic documents.
LEAST_DOCUMENTS = 5
# How many terms may be expected to enter the lexicon by chance, of all tested.
CHANCE_TERMS = 0.01
# A term's least log ratio between its shares in toxic and in other documents.
LEAST_WEIGHT = 2.0
# A beginning stands for many words: none of them has this share of its toxic documents.
LARGEST_SHARE = 0.8
LEAST_FUZZY_LENGTH = 5
PREFIXES = range(4, 8)
CACHED_WORDS = 400_000

WORD = re.compile(r"[^\W_]+")
CONTEXT = 48
# Quotation marks, and words that report speech, in the corpus's languages.
OPENING, CLOSING = "\"“„«‘'", "\"”“»’'"
REPORTING = frozenset("said says called calls wrote quoted quote quotes word term sagte nannte schrieb zitiert wort dit appelé écrit cité mot dijo llamó escribió citó palabra".split())


class Lexicon:
    """A trie of terms with a Levenshtein automaton of one edit run over it.

    ``terms`` maps a term to its weight; a term that ends in ``*`` matches
    every word that begins with it, exactly. The automaton's states (sets of
    trie nodes with the edits spent) are built when first reached.
    """

    def __init__(self, terms: dict[str, float], ordinary: frozenset[str] = frozenset()):
        self.terms, self.ordinary = terms, ordinary
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, tuple[float, bool, bool]] = {}
        for term, weight in sorted(terms.items()):
            node, letters = 0, term.rstrip("*")
            for letter in letters:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            begins = term.endswith("*")
            # A word and a beginning of the same letters share a node.
            known = self.ends.get(node, (weight, False, False))
            self.ends[node] = (max(weight, known[0]), begins or known[1], known[2] or not begins and len(letters) >= LEAST_FUZZY_LENGTH)
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.start = self._state({(0, 0)})
        self.known: dict[str, tuple[float, int] | None] = {}

    def _state(self, places: set[tuple[int, int]]) -> int:
        # A letter missing from the word: move down the trie without reading.
        places |= {(child, 1) for node, edits in places if not edits for child in self.children[node].values()}
        key = frozenset(p for p in places if not p[1] or (p[0], 0) not in places)
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.steps.append({})
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        places = set()
        for node, edits in self.members[state]:
            below = self.children[node]
            if letter in below:
                places.add((below[letter], edits))
            if not edits:
                places.add((node, 1))
                places.update((child, 1) for child in below.values())
            if not edits and node in self.ends and self.ends[node][1]:
                places.add((node, 0))
        self.steps[state][letter] = found = self._state(places)
        return found

    def _search(self, word: str) -> tuple[float, int] | None:
        state = self.start
        for letter in word:
            following = self.steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if not self.members[state]:
                return None
        found = [(self.ends[n][0], e) for n, e in self.members[state] if n in self.ends and (not e or self.ends[n][2])]
        exact = [f for f in found if not f[1]]
        return max(exact) if exact else max(found) if found and word not in self.ordinary else None

    def match(self, word: str) -> tuple[float, int] | None:
        """The weight and the edits (0 or 1) of the best term for a lower-case
        word; None if no term is near, or if only a misspelling would fit and
        the word is an ordinary one."""
        if word not in self.known:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            self.known[word] = self._search(word)
        return self.known[word]

    def __reduce__(self):
        return Lexicon, (self.terms, self.ordinary)


def quoted(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` is reported rather than said: it stands in
    quotation marks and a word of reporting is near, or the marks enclose just it."""
    before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    if before[-1:] and before[-1] in OPENING and after[:1] and after[0] in CLOSING:
        return True
    enclosed = any(o in before for o in OPENING[:4]) and any(c in after for c in CLOSING[:4])
    return enclosed and not REPORTING.isdisjoint(WORD.findall((before + " " + after).lower()))


def evidence(text: str, lexicon: Lexicon) -> tuple[float, float, float]:
    """Summed weights of the different terms in ``text``: said outright,
    misspelt, and quoted."""
    lowered = text.lower()
    words = set(WORD.findall(lowered))
    hits = {w: m for w in words if (m := lexicon.match(w))}
    sums = [0.0, 0.0, 0.0]
    if hits:
        direct = set()
        source = text if len(lowered) == len(text) else lowered
        for place in WORD.finditer(lowered):
            if place[0] in hits and place[0] not in direct and not quoted(source, *place.span()):
                direct.add(place[0])
        for word, (weight, edits) in hits.items():
            sums[2 if word not in direct else 1 if edits else 0] += weight
    return tuple(sums)


class Model:
    """Lexicon and the logistic weights of (1, outright, misspelt, quoted)."""

    def __init__(self, lexicon: Lexicon, weights: np.ndarray):
        self.lexicon, self.weights = lexicon, weights

    def score(self, text: str | None) -> float:
        x = np.minimum(evidence(text or "", self.lexicon), 30)
        return float(1 / (1 + np.exp(-(self.weights[0] + self.weights[1:] @ x))))


def _term_counts(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, label in zip(part["text"], part["label"], strict=True):
            words = set(WORD.findall(text.lower()))
            counts[label > 0].update(words | {w[:k] + "*" for w in words for k in PREFIXES if len(w) > k})
        terms = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"term": terms, "clean": [counts[0][t] for t in terms], "toxic": [counts[1][t] for t in terms]})


def significance(a: int, b: int, toxic: int, clean: int) -> float:
    """The likelihood-ratio statistic (G) of a term in ``a`` of ``toxic`` and ``b``
    of ``clean`` documents, against equal shares in both."""
    expected = (a + b) * toxic / (toxic + clean), (a + b) * clean / (toxic + clean)
    return 2 * sum(n * float(np.log(n / e)) for n, e in zip((a, b), expected, strict=True) if n)


def choose_terms(found: list[tuple[str, int, int]], toxic: int, clean: int, tested: int) -> dict[str, float]:
    """Lexicon of the likely ones of ``tested`` terms, given as (term, toxic
    documents, clean documents).

    A term is chosen if chance hardly explains its counts, however many terms were
    tested. Of beginnings of one another the most significant is taken. Whole words
    stay beside their beginning, with its weight, since only they also match misspelt.
    """
    # Chance alone gives one term a statistic above x with a probability of about exp(-x / 2).
    least = 2 * float(np.log(max(1, tested) / CHANCE_TERMS))
    weight = {t: float(np.log((a + 0.5) / (toxic + 1)) - np.log((b + 0.5) / (clean + 1))) for t, a, b in found}
    sure = {t: (g, a) for t, a, b in found if weight[t] >= LEAST_WEIGHT and (g := significance(a, b, toxic, clean)) >= least}
    largest: Counter[str] = Counter()
    for term, a, _ in found:
        if "*" not in term:
            for k in PREFIXES:
                largest[term[:k]] = max(largest[term[:k]], a)
    beginnings: list[str] = []
    for term in sorted((t for t in sure if "*" in t), key=lambda t: (-sure[t][0], t)):
        letters = term[:-1]
        if largest[letters] < LARGEST_SHARE * sure[term][1] and not any(letters.startswith(b) or b.startswith(letters) for b in beginnings):
            beginnings.append(letters)
    kept = {b + "*": weight[b + "*"] for b in beginnings}
    for term in (t for t in sure if "*" not in t):
        kept[term] = next((weight[b + "*"] for b in beginnings if term.startswith(b) and term != b), weight[term])
    return kept


def without_copies(sample: DataFrame) -> DataFrame:
    """(text, label) rows with one of each group of copies: rows that share their
    smallest or largest hash of three words, as exact and most near copies do.
    Otherwise every rare word of a much copied toxic text would pass for a term."""
    for end in (F.array_min, F.array_max):
        sample = sample.groupBy(end(shingles(F.col("text"), 3))).agg(F.min(F.struct("text", "label")).alias("row")).select("row.*")
    return sample


def fit(docs: DataFrame, labels: DataFrame, training=None, max_rows: int = SAMPLE_ROWS) -> Model:
    """Learns from labelled documents (``labels``: doc_id, toxic).

    ``training`` is a condition on doc_id; at most about ``max_rows`` rows are
    used, three quarters for the lexicon and the rest to weigh the evidence.
    Without labelled rows every text scores the same, below one half.
    """
    sample = labelled_sample(docs, labels, "toxic", F.lit(True) if training is None else training, max_rows).persist()
    part = F.pmod(F.xxhash64("text"), F.lit(4))
    learn, weigh = spread(without_copies(sample.filter(part > 0))).persist(), spread(sample.filter(part == 0))
    totals = learn.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("label")).first()
    toxic, clean = totals[0], totals[1] - totals[0]
    terms = learn.mapInPandas(_term_counts, "term string, clean bigint, toxic bigint").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    terms = terms.persist()
    ratio = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1))
    likely = terms.filter((F.col("toxic") >= LEAST_DOCUMENTS) & (ratio >= float(np.exp(LEAST_WEIGHT - 1))))
    # Rarer terms could not be chosen whatever their labels, so they are no tests.
    tested = terms.filter(F.col("toxic") + F.col("clean") >= LEAST_DOCUMENTS).count()
    chosen = choose_terms([(r["term"], r["toxic"], r["clean"]) for r in likely.collect()], toxic, clean, tested)
    lexicon = Lexicon(chosen)

    def near(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part[[(m := lexicon.match(t)) is not None and m[1] > 0 for t in part["term"]]]

    # Words one edit from a term, as many as there are edits at most, are ordinary if
    # several clean documents have them and their own counts would not make them terms.
    usual = terms.filter((F.col("clean") >= 2) & (ratio < float(np.exp(LEAST_WEIGHT))) & ~F.col("term").endswith("*")).select("term").mapInPandas(near, "term string").collect()
    lexicon = Lexicon(chosen, frozenset(r["term"] for r in usual))

    def measured(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = np.array([evidence(t, lexicon) for t in part["text"]]).reshape(-1, 3)
            yield pd.DataFrame({"outright": found[:, 0], "misspelt": found[:, 1], "quoted": found[:, 2], "label": part["label"].to_numpy()})

    rows = weigh.mapInPandas(measured, "outright double, misspelt double, quoted double, label int").toPandas().to_numpy(float)
    terms.unpersist()
    learn.unpersist()
    sample.unpersist()
    return Model(lexicon, _logistic(np.minimum(rows[:, :3], 30), rows[:, 3] > 0))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression drawn to weights that hold without any data; most for
    misspelt terms, which are rare."""
    start = np.array([-3.0, 1.0, 0.9, 0.1])
    pull = np.diag([1.0, 20.0, 60.0, 20.0])
    x, w = np.column_stack([np.ones(len(x)), x]), start.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-(x @ w)))
        slope = x.T @ (p - y) + pull @ (w - start)
        w -= np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, slope), -1, 1)
    return w


def toxicity(docs: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """``docs`` with its toxicity, 0 to 1, in a new ``column``, from the whole text alone.

    Null and empty texts have no evidence and score as a text without a term.
    Repeated rows and all columns stay; an existing column of that name is
    replaced; an empty table gives no rows.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score)

    return spread(docs).withColumn(column, score(F.coalesce("text", F.lit(""))))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every stored document, learnt without the held-out fold."""
    docs = read_table(spark, base_dir, "documents").select(F.col("doc_id").cast("bigint"), "text")
    out = held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD)
    model = fit(docs, read_table(spark, base_dir, "labels"), ~out)
    scored = toxicity(docs, model)
    return scored.select("doc_id", out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
