"""Each text operator on small rows made up for the tests, against brute force
where the result is exact, with nulls, empty and long texts, repeated rows and
clashing column names."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tillroll.llm import credentials, decontamination, packing, pages, passages, quality, rules, simhash, substrings, toxicity
from tillroll.llm.components import connected_components
from tillroll.llm.runindex import RunIndex

SCHEMA = "doc_id bigint, text string, score double, key string, windows string"


def words(seed: int, count: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdeklmnorstu", k=chance.randint(2, 8))) for _ in range(count))


def odd_texts() -> list:
    """Made-up texts: copies, a near copy, a shared passage, repeats, and odd ones."""
    base, shared = words(1, 300), words(2, 120)
    near = base.split()
    near[150] = "changed"
    return [(1, base), (2, base), (3, " ".join(near)), (4, words(3, 80) + " " + shared + " " + words(4, 60)), (5, shared + "\n" + words(5, 70)), (6, "x " * 700), (7, None), (8, ""), (9, " \n\t "),
            (10, "Ünïcode ßtraße " * 90), (11, words(6, 4000) + " " + shared), (11, words(7, 90)), (1, base), (None, words(8, 60)), (12, "one two"), (13, words(9, 60) + " " + words(9, 60))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0.5, "k", "w") for i, t in odd_texts()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in (t for _, t in odd_texts()[:13]):
        tokens = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(tokens[i : i + 4]).encode(), 42) for i in range(max(1, len(tokens) - 3))] if tokens else []
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0
        assert simhash.fingerprint(text) == want


def test_near_duplicate_groups(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(odd_texts())
    prints = [int(r["fingerprint"], 16) for r in rows]
    for a, x in zip(rows, prints, strict=True):
        for b, y in zip(rows, prints, strict=True):
            if (x ^ y).bit_count() <= 4:
                assert a["group_key"] == b["group_key"] and a["component_id"] == b["component_id"]
    assert simhash.near_duplicates(empty).count() == 0
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len({r["group_key"] for r in rows})


def test_one_of_each_group_with_int_ids(docs):
    narrow = docs.withColumn("doc_id", F.col("doc_id").cast("int"))
    kept = simhash.one_of_each_group(narrow)
    assert kept.schema == narrow.schema
    assert Counter(map(tuple, kept.collect())) == Counter(map(tuple, simhash.one_of_each_group(docs).collect()))


def test_near_duplicate_groups_equal_brute_force(spark):
    """Texts that differ in a few words of many, and unrelated ones."""
    texts = []
    for i in range(60):
        tokens = words(i // 6 + 700, 400).split()
        for place in random.Random(i).sample(range(400), i % 6 * 2):
            tokens[place] = "changed"
        texts.append((i, " ".join(tokens)))
    prints = [simhash.fingerprint(t) for _, t in texts]
    label = list(range(60))
    for _ in range(60):
        label = [min(label[j] for j in range(60) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(60)]
    assert 10 <= len(set(label)) < 60
    rows = simhash.near_duplicates(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(label))


def test_columns_with_clashing_names_stay(docs):
    clashing = docs.selectExpr("doc_id", "text", "'a' as kept_key", "'b' as KEPT_KEY_", "'c' as fingerprint", "'d' as row_key")
    kept = simhash.one_of_each_group(clashing)
    assert kept.columns == clashing.columns
    assert {tuple(r)[2:] for r in kept.collect()} == {("a", "b", "c", "d")}


def test_tiles_lose_no_link():
    chance = np.random.default_rng(3)
    start = chance.integers(0, 1 << 63, 300, dtype=np.uint64)
    prints = np.unique(np.concatenate([start, *(start ^ (np.uint64(1) << chance.integers(0, 63, 300, dtype=np.uint64)) for _ in range(4))]))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    label = np.arange(len(prints))
    while not np.array_equal(label, lower := np.where(near, label[None, :], len(prints)).min(1)):
        label = lower
    assert np.array_equal(simhash._roots(prints, 0, 4), label)


def test_components_of_a_chain_and_a_star(spark, scratch):
    edges = [(i, i + 1) for i in range(20, 40)] + [(1, i) for i in range(2, 9)] + [(7, 7)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), scratch).collect()}
    assert found == {i: 20 for i in range(20, 41)} | {i: 1 for i in range(1, 9)}


def test_run_index_finds_longest_matches():
    chance = random.Random(5)
    for _ in range(40):
        parts = ["".join(chance.choices("ab", k=chance.randint(1, 30))).encode() for _ in range(3)]
        index = RunIndex(parts)
        text = "".join(chance.choices("abz", k=25)).encode()

        def common(i: int, j: int, text=text, index=index) -> int:
            size = 0
            while i + size < len(text) and j + size < index.size and text[i + size] == index.text[j + size]:
                size += 1
            return size

        for i, at in enumerate(index.pointers([text])[0]):
            assert (common(i, int(at)) if at >= 0 else 0) == max(common(i, j) for j in range(index.size))


def test_repeated_byte_strings(docs, empty):
    texts = [(t or "").encode() for _, t in odd_texts()]
    count = Counter(t[p : p + 400] for t in texts for p in range(len(t) - 399))
    want = []
    for (doc_id, _), t in zip(odd_texts(), texts, strict=True):
        gone = {q for p in range(len(t) - 399) if count[t[p : p + 400]] > 1 for q in range(p, p + 400)}
        want.append((doc_id, len(t), len(gone), hashlib.sha256(bytes(b for q, b in enumerate(t) if q not in gone)).hexdigest()))
    got = [(r["doc_id"], r["n_bytes"], sum(r["ends"]) - sum(r["firsts"]), r["kept_sha256"]) for r in substrings.repeated_spans(docs).collect()]
    assert Counter(got) == Counter(want)
    assert substrings.repeated_spans(empty).count() == 0


def test_passages_of_earlier_documents(docs, empty):
    first: dict = {}
    split = [(2**63 if i is None else i, i, (t or "").split()) for i, t in odd_texts()]
    for order, _, tokens in split:
        for p in range(len(tokens) - 49):
            run = tuple(tokens[p : p + 50])
            first[run] = min(order, first.get(run, order))
    want = []
    for order, doc_id, tokens in split:
        gone = {q for p in range(len(tokens) - 49) if first[tuple(tokens[p : p + 50])] < order for q in range(p, p + 50)}
        want.append((doc_id, len(tokens), len(gone), " ".join(w for q, w in enumerate(tokens) if q not in gone)))
    assert Counter(map(tuple, passages.without_repeats(docs).collect())) == Counter(want)
    assert passages.without_repeats(empty).count() == 0


def test_packing_round_trip(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    encoder = packing.Encoder(path)
    rows = packing.training_sequences(docs, path).collect()
    want = Counter()
    for doc_id, text in odd_texts():
        ids = [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        head = (len(ids) - 1) % 1024 + 1
        for start, end in [(0, head), *((i, i + 1024) for i in range(head, len(ids), 1024))]:
            want[doc_id, start, end - start, zlib.crc32(np.array(ids[start:end], "<u4").tobytes())] += 1
    assert Counter((r["doc_id"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == want
    at: dict = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == at.get(r["sequence_id"], 0)
        at[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(at.values()) <= 1024
    assert packing.training_sequences(empty, path).count() == 0


def test_packing_merges_underfull_sequences(spark):
    sizes = [random.Random(i).randint(1, 1000) for i in range(3000)]
    packed = packing.pack(spark.createDataFrame([(s,) for s in sizes], "length bigint"), task_rows=500)
    assert packed.count() == 3000
    alone = packing.best_fit(np.array(sizes), 1024)[0].max() + 1
    assert packed.select("sequence_id").distinct().count() <= 1.03 * alone


def test_secrets_base_kinds_and_masking(spark, empty):
    # Made-up credentials.
    text = "a password = 'hunter22' tokEN:x1 AKIA" + "Z9" * 8 + " and " + "0a" * 12 + " ghp_" + "g1" * 18
    found = credentials.find([text, "", "api_key=abcdef"])
    assert [k for _, _, k in found[0]] == ["assign", "access", "hex", "repository_token"]
    assert found[1:] == [[], [(0, 14, "assign")]]
    assert "hunter22" not in credentials.mask(text, found[0])
    rows = credentials.mask_secrets(spark.createDataFrame([(1, text, "x"), (2, None, "y")], "doc_id int, text string, secrets string")).collect()
    assert rows[0]["text"].startswith("a [assign]") and rows[1]["text"] is None and rows[1]["secrets"] == "y"
    assert credentials.secret_spans(empty).count() == 0


def test_base_secrets_equal_a_plain_search():
    """Texts put together from parts of made-up credentials."""
    plain = {
        "assign": (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    parts = ["password", "PassWd", "secret", "token", "api_key", "APIkey", "\u017fecret", "to\u212aen", '"', "'", " ", "\t", "\n", ":", "=", "AKIA", "Z9Q8", "0a1b2c", "deadbeef", "é", "x.y-z/", "AKIA" + "B2" * 8]
    chance = random.Random(8)
    texts = ["".join(chance.choices(parts, k=chance.randint(0, 40))) for _ in range(3000)]
    total = 0
    for text, found in zip(texts, credentials.find(texts), strict=True):
        want = [(m.start(), order, m.end(), kind) for order, (kind, (pattern, group, least)) in enumerate(plain.items()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
        assert [s for s in found if s[2] in plain] == [(start, end, kind) for start, _, end, kind in sorted(want)]
        total += len(want)
    assert total > 1000


def test_whole_private_keys_are_masked():
    # Made-up keys.
    body = "\n".join(["MIIEow+/" * 8] * 3 + ["Qk9="])
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"

    def masked(text: str) -> str:
        return credentials.mask(text, credentials.find([text])[0])

    for key in (f"{begin}\n{body}\n{end}", f"{begin}\n{headers}{body}\n{end}", f"{begin}\n{body}\n{end}".replace("\n", "\\n"), f"{begin}\n{body}", f"{begin}\r\n{headers}{body}"):
        assert masked(f"my key: {key}\nand more text") == "my key: [private_key]\nand more text"
    assert masked(f"{begin}\n{body}\n\nText between.\n{begin}\n{body}\n{end}.") == "[private_key]\n\nText between.\n[private_key]."
    assert masked(f"a line {begin} alone") == "a line [private_key] alone"


def test_piece_queries_are_mandatory():
    assert credentials.piece_query("AKIA[A-Z]+") == ("and", ("aki", "kia"))
    assert credentials.piece_query("[0-9a-f]+") is None
    assert credentials.piece_query("(abc|x)y") is None
    assert credentials.piece_query("(abc|def)+z") == ("or", ("abc", "def"))


def test_toxicity_learns_terms_and_misspellings(spark, empty):
    # Made-up abuse; one made-up stem with many endings.
    chance = random.Random(1)
    rows = []
    for i in range(900):
        text = words(i + 100, 40)
        toxic = i % 5 == 0
        rows.append((i, text + (chance.choice([" you wortless", " you grumblix", f" qwzx{words(i, 1)}"]) if toxic else ""), int(toxic)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id bigint, toxic int")
    model = toxicity.fit(docs, labels, F.col("doc_id") % 3 != 0)
    right = sum((model.score(t) >= 0.5) == bool(y) for i, t, y in rows if i % 3 == 0)
    assert right >= 0.97 * 300
    assert model.score("what a grumblixx") > 0.5 > model.score('they said "grumblix" is a word')
    assert model.score(None) == model.score("") < 0.5
    assert toxicity.toxicity(empty, model).count() == 0
    assert toxicity.fit(empty, labels).score("grumblix") < 0.5


def test_words_under_a_beginning_match_misspelt():
    # Made-up counts.
    found = [("insult", 100, 0), ("insults", 100, 0), ("insulted", 100, 0), ("insu*", 300, 0), ("idiot", 90, 0), ("idiot*", 200, 0)]
    lexicon = toxicity.Lexicon(toxicity.choose_terms(found, 1000, 9000, 100_000))
    assert {w: lexicon.match(w)[1] for w in ("imsult", "inslted", "insulting", "idjot", "idiotic")} == {"imsult": 1, "inslted": 1, "insulting": 0, "idjot": 1, "idiotic": 0}


def test_rare_terms_and_misspellings_in_clean_texts(spark):
    # Made-up abuse: a common term, a rare one, and a much copied toxic text.
    rows = [(i, words(i + 5000, 8) + (" florpish" if i % 60 == 0 and i < 900 else " grumblix" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(6000)]
    rows += [(6100 + i, words(i + 4000, 8) + " grumblyx", int(i > 0)) for i in range(4)]
    rows += [(6200 + i, words(i + 3000, 8) + " grumbli", int(i % 5 == 0)) for i in range(50)]
    rows += [(6000 + i, "zanterwick " + words(4999, 40), 1) for i in range(40)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id bigint, toxic int")
    lexicon = toxicity.fit(docs, labels).lexicon
    assert lexicon.match("florpish") and lexicon.match("grumblix")
    assert lexicon.match("zanterwick") is None
    # One clean text does not make a misspelling an ordinary word; many do.
    assert lexicon.match("grumblyx")[1] == 1 and "grumbli" in lexicon.ordinary


def test_quality_separates_held_out_texts(spark, empty):
    rows = [(i, words(i, 80) if i % 3 else " ".join(f"{w}%%%" for w in words(i, 80).split()), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id bigint, quality int")
    model = quality.fit(docs, labels, F.col("doc_id") % 2 == 0)
    scored = {r["doc_id"]: r["quality"] for r in quality.quality(docs, model).collect()}
    assert sum((scored[i] >= 0.5) == bool(y) for i, _, y in rows if i % 2) >= 0.98 * 300
    assert quality.quality(empty, model).count() == 0
    assert quality.fit(empty, labels).score(np.zeros((1, 10)))[0] == pytest.approx(0.5)


def test_rule_statistics(docs, empty):
    extra = [(20, "a b c d e f g h a b c d e f g h\nsame line\nsame line\n \n#$ x"), (21, words(3, 40))]
    docs = docs.select("doc_id", "text").unionByName(docs.sparkSession.createDataFrame(extra, "doc_id bigint, text string"))
    want = []
    for doc_id, text in odd_texts() + extra:
        text = text or ""
        tokens = text.split(None) if text.isascii() else re.findall("[^\x20\x09-\x0d]+", text)
        runs = Counter(tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7))
        repeated = {q for i in range(len(tokens) - 7) if runs[tuple(tokens[i : i + 8])] > 1 for q in range(i, i + 8)}
        lines = [line for line in text.split("\n") if line.strip()]
        want.append((doc_id, len(tokens), sum(map(len, tokens)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)))
    ratios = rules.bucket_ratios(docs, docs.filter("doc_id in (3, 4, 5)").select("doc_id").distinct(), 256)
    found = rules.judged(docs, ratios)
    assert Counter(tuple(r)[:6] for r in found.collect()) == Counter(want)
    assert rules.judged(empty, ratios).count() == 0
    assert not any(rules.bucket_ratios(docs, docs.limit(0).select("doc_id"), 64))


def test_every_trusted_document_counts(spark):
    docs = spark.range(25_000).selectExpr("id as doc_id", "'word' as text")
    trusted = rules.trusted_documents(spark.range(50_000).selectExpr("id % 25000 as doc_id", "1 as quality"))
    assert trusted.count() == 25_000
    assert rules.bucket_ratios(docs, trusted, 64) == pytest.approx([0.0] * 64)


def test_benchmark_items_in_long_documents(spark, docs, empty):
    item = words(50, 30)
    lacking = item.split()
    lacking[15] = "changed"
    texts = [(30, words(51, 3000) + " " + item.upper() + ". " + words(52, 10)), (31, words(53, 100) + " " + " ".join(lacking)), (32, words(54, 100)), (30, None)]
    long_docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    items = spark.createDataFrame([(1, item), (2, words(55, 9)), (3, ""), (4, None)], "item_id bigint, text string")
    found = decontamination.contained_items(long_docs, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(30, 1), (31, 1)}
    assert {(r["doc_id"], r["text"]) for r in decontamination.without_items(long_docs, items).collect()} == {(32, texts[2][1]), (30, None)}
    assert decontamination.contained_items(empty, items).count() == 0


def test_contained_items_equal_brute_force(spark):
    """Items with more and more words changed, in long documents; one document
    holds them all."""
    chance = random.Random(4)
    items = {i: words(800 + i, chance.choice([3, 6, 12, 40, 90])) for i in range(40)}
    texts = {}
    for i, item in items.items():
        tokens = item.split()
        for place in chance.sample(range(len(tokens)), min(len(tokens), i % 4)):
            tokens[place] = "changed"
        texts[i] = words(900 + i, 300) + " " + " ".join(tokens) + " " + words(950 + i, 20)
    texts[99] = " ".join(items.values())

    def runs(text: str, size: int) -> set:
        tokens = text.split()
        return {tuple(tokens[p : p + size]) for p in range(max(1, len(tokens) - size + 1))}

    want = {}
    for i, item in items.items():
        size = min(5, len(item.split()))
        for doc_id, text in texts.items():
            share = len(runs(item, size) & runs(text, size)) / len(runs(item, size))
            if share >= 0.8:
                want[doc_id, i] = pytest.approx(share)
    assert 60 > len(want) > 45
    found = decontamination.contained_items(spark.createDataFrame([*texts.items()], "doc_id bigint, text string"), spark.createDataFrame([*items.items()], "item_id bigint, text string"))
    assert {(r["doc_id"], r["item_id"]): r["containment"] for r in found.collect()} == want


def test_short_and_unspaced_benchmark_items(spark):
    # Made-up items and documents.
    question = "水の沸点は何度ですか"
    texts = [(1, words(60, 200) + " Capital of Peru? " + words(61, 50)), (2, "前の文章です。次の問題、" + question + "と聞かれた。"), (3, words(62, 200) + " capital, Peru of"), (4, "Peru"), (5, None)]
    items = spark.createDataFrame([(1, "capital of Peru"), (2, question), (3, "沸点")], "item_id bigint, text string")
    found = decontamination.contained_items(spark.createDataFrame(texts, "doc_id bigint, text string"), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (2, 2), (2, 3)}


def test_main_text_of_pages(spark):
    page = "<html><head><title>T</title></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><!-- x --><article><h1>Head &amp; line</h1><p><b>One.<br><p>Two   three.</p><script>var a='</p>';</script></article><footer>&copy; me</footer>"
    assert pages.main_text(page) == "Head & line\nOne.\nTwo three."
    rows = pages.extracted(spark.createDataFrame([(1, "u", page), (2, "u", None), (3, "u", "")], "page_id bigint, url string, html string")).collect()
    assert [r["text"] for r in rows][1:] == ["", ""]


def test_page_model_on_new_layouts():
    right = total = 0
    for page in pages.labelled_pages(150, seed=99):
        nodes, _ = pages.parse(page)
        for node, sure in zip(nodes, pages.trained().marginals(nodes), strict=True):
            if node.chars:
                right, total = right + ((sure >= 0.5) == node.main), total + 1
    assert right >= 0.94 * total


@pytest.mark.parametrize("start,piece", [("", "<a "), ("<div>" * 60_000, "</b></p>"), ("", "<a \"'>"), ("", "<b"), ("", "<!")])
def test_broken_pages_take_no_longer_than_whole_ones(start, piece):
    """A megabyte of tags and quotes that are never closed."""
    page = "<article><p>Kept text of the article, long enough to count.</p></article>" + start + piece * (700_000 // len(piece))
    begin = time.process_time()
    assert "Kept text" in pages.main_text(page)
    assert time.process_time() - begin < 10
