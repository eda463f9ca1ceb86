"""Exact duplicates, ranked search and spelling variants against brute force, on
small rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll.llm import copies, lexical, spellings

SCHEMA = "doc_id bigint, text string, digest string, term string, row string"


def words(seed: int, count: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdé", k=chance.randint(2, 7))) for _ in range(count))


def odd_texts() -> list:
    """Copies, repeated rows, repeated and missing ids, and texts without a term."""
    long = words(3, 3000)
    return [(1, "Same text"), (2, "Same text"), (2, "Same text"), (3, "same text"), (None, "Same text"), (None, "alone"), (None, "alone"), (4, None), (5, ""), (6, " \n.,;"),
            (7, long), (8, long + " "), (9, long), (9, "another text"), *((20 + i, words(i % 9, 30 + i)) for i in range(60)), (100, "x" * 5000), (101, "É é ÉCOLE école Ecole 1234")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "d", "t", "r") for i, t in odd_texts()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("common", [1, 10_000])
@pytest.mark.parametrize("digest", [copies.sha256, F.length])
def test_copy_groups(docs, digest, common):
    """Also with a digest that many different texts share, and with and without salted groups."""
    groups = defaultdict(set)
    for doc_id, text in odd_texts():
        groups[text or ""].add(doc_id)
    want = []
    for ids in groups.values():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep) for i in ids]
    got = [tuple(r)[:4] for r in copies.copy_groups(docs, digest, common).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_copies_are_dropped_with_all_columns(docs, empty):
    kept = copies.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["text"] or "" for r in kept.collect()) == sorted({t or "" for _, t in odd_texts()})
    assert copies.copy_groups(empty).collect() == [] and copies.without_copies(empty).collect() == []


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lowered)


def best_documents(texts, queries, size):
    found = [(d if d is not None else lexical.LAST, Counter(terms(t))) for d, t in texts if terms(t)]
    total, having = sum(c.total() for _, c in found), Counter(t for _, c in found for t in c)
    for item, query in queries:
        scores = []
        for doc, counts in found:
            m = 75 + 25 * counts.total() * len(found) // total
            score = sum(n * math.floor(1000 * math.log((2 * len(found) + 2) / (2 * having[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t, n in Counter(terms(query)).items() if t in counts)
            scores += [(-score, doc)] if score else []
        yield from ((item, rank, None if d == lexical.LAST else d, -s) for rank, (s, d) in enumerate(sorted(scores)[:size], 1))


@pytest.mark.parametrize("segment,task,queries_at_once", [(10_000, 40_000, 1000), (7, 20, 2)])
def test_ranked_search(spark, docs, monkeypatch, segment, task, queries_at_once):
    monkeypatch.setattr(lexical, "SEGMENT_ROWS", segment)
    monkeypatch.setattr(lexical, "TASK_ROWS", task)
    monkeypatch.setattr(lexical, "QUERIES", queries_at_once)
    queries = [(1, "same TEXT same"), (2, words(1, 40)), (3, "ÉCOLE nowhere"), (4, None), (5, ""), (6, "nowhere"), (7, words(3, 3000))]
    items = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id bigint, text string, segment int")
    got = [tuple(r) for r in lexical.search(docs, items, 5).collect()]
    assert sorted(got) == sorted(best_documents(odd_texts(), queries, 5))


def test_search_without_documents_or_queries(spark, docs, empty):
    items = spark.createDataFrame([(1, "same text")], "item_id bigint, text string")
    assert lexical.search(empty, items).collect() == []
    assert lexical.search(docs, items.limit(0)).collect() == []


def distance_is_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b))) if len(b) == len(a) + 1 else False


def test_near_words_of_an_acceptor():
    chance = random.Random(5)
    known = sorted({"".join(chance.choices("ab", k=chance.randint(0, 7))) for _ in range(120)})
    acceptor = spellings.Acceptor()
    got = [tuple(sorted(p)) for p in acceptor.near(acceptor.add(known))]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in known for b in known if a < b and distance_is_one(a, b)}
    # Minimised: endings that several words share are stored once.
    assert len(acceptor.arcs) < len({w[:i] for w in known for i in range(len(w) + 1)})


def test_spelling_variants(spark, empty):
    chance = random.Random(8)
    stems = ["".join(chance.choices("abcé", k=chance.randint(5, 9))) for _ in range(40)]
    texts = [None, "", "abc " * 5, "q" * 4000 + " ", "q" * 3999 + "z "] * 3
    for stem in stems:
        near = [stem, stem[1:], stem[:3] + "b" + stem[3:], stem[:-1] + "c", stem.upper()]
        texts += [" ".join(chance.choices(near, k=chance.randint(1, 40)))]
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in counts if distance_is_one(w, x)] for w in counts}
    forms = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    forms = {w: f for w, f in forms.items() if counts[f] >= 2 * counts[w]}

    def root(word):
        return root(forms[word]) if word in forms else word

    want = {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}
    docs = spark.createDataFrame([(t, "w") for t in texts], "text string, word string")
    rows = [tuple(r) for r in spellings.spelling_variants(docs).collect()]
    assert len(rows) == len(want) and set(rows) == want
    assert spellings.spelling_variants(empty).collect() == []


def test_digest_is_that_of_the_text(docs):
    rows = copies.copy_groups(docs).where("doc_id = 3").collect()
    assert [r["digest"] for r in rows] == [hashlib.sha256(b"same text").hexdigest()]
