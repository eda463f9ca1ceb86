"""Finding and masking credentials in texts.

Each rule is a regular expression. A Boolean query over three-letter pieces is
derived from it; a block of texts is indexed by the pieces that the queries
use, and only texts that satisfy a rule's query are searched with its
expression. A rule without a mandatory piece searches every text.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from re import _constants as kinds
from re import _parser as parser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, spread


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, the group whose length counts, and
    the least length. Matches are taken leftmost first, without overlap, and
    too short ones are then dropped."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    # A run of hexadecimal digits is one match, so the length can be part of the expression.
    Rule("hex", r"[0-9a-f]{24,}"),
)
# A private key up to its END line. Where that line is missing: the key's headers,
# its base64 lines, and a shorter last line.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:[^-]|-(?!----BEGIN ))*?-----END [A-Z ]*PRIVATE KEY-----"
    r"""|(?:(?:\\[nr]|[\s>"'])+(?:Proc-Type|DEK-Info):\x20?[\w,-]+)*"""
    r"""(?:(?:(?:\\[nr]|[\s>"'])+[A-Za-z0-9+/]{16,}={0,2})+(?:\r?\n[\x20\t>]*[A-Za-z0-9+/]+={0,2}(?=\s*?(?:\n|\Z)))?)?)"""
)
# Published token formats of common services and key files.
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("repository_token", r"ghp_[A-Za-z0-9]{36}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES

# A query is None (every text qualifies), a three-letter piece, or
# ("and" | "or", queries).
Query = None | str | tuple[str, tuple]


def _both(queries: list[Query]) -> Query:
    queries = list(dict.fromkeys(q for q in queries if q))
    return ("and", tuple(queries)) if len(queries) > 1 else queries[0] if queries else None


def piece_query(pattern: str) -> Query:
    """The query that every text with a match of ``pattern`` satisfies, over
    lower-cased three-letter pieces."""

    def of(items) -> Query:
        found, run = [], ""

        def close() -> None:
            nonlocal run
            found.extend(run[i : i + 3] for i in range(len(run) - 2))
            run = ""

        for kind, value in items:
            if kind is kinds.LITERAL:
                run += chr(value).lower()
                continue
            close()
            if kind is kinds.SUBPATTERN:
                found.append(of(value[3]))
            elif kind is kinds.BRANCH:
                branches = [of(b) for b in value[1]]
                found.append(("or", tuple(branches)) if all(branches) else None)
            elif kind is kinds.MAX_REPEAT and value[0]:
                found.append(of(value[2]))
        close()
        return _both(found)

    return of(parser.parse(pattern))


def _pieces(query: Query) -> set[str]:
    return set() if query is None else {query} if isinstance(query, str) else set().union(*map(_pieces, query[1]))


def _rows(query: Query, postings: dict[str, set[int]], every: set[int]) -> set[int]:
    if query is None:
        return every
    if isinstance(query, str):
        return postings[query]
    parts = [_rows(q, postings, every) for q in query[1]]
    return set.intersection(*parts) if query[0] == "and" else set.union(*parts)


def find(texts: list[str], rules: tuple[Rule, ...] = RULES) -> list[list[tuple[int, int, str]]]:
    """For each text its secrets as (start, end, kind), by start and then in
    the order of ``rules``; positions count code points, the end excluded."""
    queries = [piece_query(rule.pattern) for rule in rules]
    lowered = [t.lower() for t in texts]
    postings = {p: {i for i, t in enumerate(lowered) if p in t} for p in set().union(*map(_pieces, queries))}
    every = set(range(len(texts)))
    found: list[list] = [[] for _ in texts]
    for order, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        search = rule.compiled().finditer
        for i in _rows(query, postings, every):
            found[i] += [(m.start(), order, m.end()) for m in search(texts[i]) if len(m[rule.group]) >= rule.least]
    return [[(start, end, rules[order].kind) for start, order, end in sorted(x)] for x in found]


def mask(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with each secret replaced by its kind in brackets; overlapping
    ones are replaced together, under the first one's kind."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with a column ``secrets``: the spans (start, end, kind) found
    in the whole text. A null text is empty and has none. All rows and columns
    stay; an empty table gives no rows."""

    @F.pandas_udf("array<struct<start: bigint, end: bigint, kind: string>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "end": b, "kind": k} for a, b, k in s] for s in find([*texts], rules)])

    return spread(docs).withColumn("secrets", spans(F.coalesce("text", F.lit(""))))


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; all rows and columns stay,
    and a null text stays null."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([mask(t, s) for t, s in zip(texts, find([*texts], rules), strict=True)])

    return spread(docs).withColumn("text", F.when(F.col("text").isNotNull(), masked(F.coalesce("text", F.lit("")))))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets per stored document: counts and a digest of the basic kinds,
    and the positions of all."""
    found = secret_spans(read_table(spark, base_dir, "documents").select(F.col("doc_id").cast("bigint"), "text"))
    base = [rule.kind for rule in BASE_RULES]

    def listed(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, base), F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))

