"""Finding credentials in texts with a trigram index over the rules' patterns.

Each rule is a regular expression.  From its parsed form follows a Boolean query
over trigrams that every match must hold: ``password|secret`` needs all of
``pas ass ssw ...`` or all of ``sec ecr ...``.  One vectorised pass over a batch
of texts gives the postings of all trigrams that occur in any query; the queries
intersect and unite them, and the expressions themselves only run over the texts
that remain.  A rule without mandatory trigrams scans every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.llm.textscan import TextChunk, byte_triples, column_chunks

MOST_ALTERNATIVES = 64
#: Stands for "any text may match"; queries are trigrams or (all | any, parts).
EVERYTHING = None


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters.
    Letters match in either case if ``fold`` is set; classes are ASCII."""
    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    fold: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | re.IGNORECASE * self.fold)


ASSIGN = Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
              least=8, group=2, fold=True)
ACCESS = Rule("access", r"AKIA[A-Z0-9]{12,}")
HEX = Rule("hex", r"[0-9a-f]{32,}")
#: What stands between the lines of a key, also where code or mail quotes them.
GAP = r"""(?:[\s"'+/>|*#,;]|\\[nrt])*+"""
#: A long run of base64, or a shorter one that ends its line.
KEY_LINE = r"""(?:[A-Za-z0-9+/=]{24,}+|[A-Za-z0-9+/=]++(?=[\x20\t"'+,;]*+(?:[\r\n\\]|\Z)))"""
#: The whole key: up to its END line or, if that is missing, over the base64 lines that follow.
PRIVATE_KEY = Rule("private_key", (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]{0,30}PRIVATE KEY-----"
    rf"|(?:{GAP}(?:Proc-Type|DEK-Info):\x20*[^\s\\]++)*+(?:{GAP}[A-Za-z0-9+/=]{{16,}}+(?:{GAP}{KEY_LINE})*+)?)"))
RULES = (
    ASSIGN, ACCESS, HEX, PRIVATE_KEY,
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_app", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"://[^\s/:@]++:[^\s/:@]++@"),
)


def _literal_query(texts: set[str]):
    """All trigrams of any of the texts."""
    if min(map(len, texts)) < 3:
        return EVERYTHING
    return ("any", tuple(("all", tuple(sorted({t[i:i + 3] for i in range(len(t) - 2)}))) for t in sorted(texts)))


def _walk(tokens) -> tuple[set[str] | None, list]:
    """The texts that a parsed sequence can stand for if they are few, and the
    queries that hold for all of its matches."""
    runs, queries, exact = {""}, [], True

    def close():
        nonlocal runs, exact
        queries.append(_literal_query(runs))
        runs, exact = {""}, False

    for op, value in tokens:
        name, choices = str(op), None
        if name == "LITERAL":
            choices = {chr(value).lower()}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            choices = {chr(v).lower() for _, v in value}
        elif name == "SUBPATTERN":
            choices, inner = _walk(value[-1])
            if choices is None:
                queries.extend(inner)
        elif name == "BRANCH":
            parts = [_walk(branch) for branch in value[1]]
            if all(texts is not None for texts, _ in parts):
                choices = set().union(*(texts for texts, _ in parts))
            else:
                sides = [_both(inner if texts is None else [_literal_query(texts)]) for texts, inner in parts]
                queries.append(EVERYTHING if EVERYTHING in sides else ("any", tuple(sides)))
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            least, most, inner = value
            texts, held = _walk(inner)
            if texts is not None and most == 1:
                choices = texts | ({""} if least == 0 else set())
            elif least:
                queries.extend(held if texts is None else [_literal_query(texts)])
        elif name == "AT":
            continue
        if choices is None or len(choices) * len(runs) > MOST_ALTERNATIVES:
            close()
            runs = choices if choices and len(choices) <= MOST_ALTERNATIVES else {""}
        else:
            runs = {a + b for a in runs for b in choices}
    if exact:
        return runs, []
    queries.append(_literal_query(runs))
    return None, queries


def _both(queries: list):
    kept = tuple(q for q in queries if q is not EVERYTHING)
    return ("all", kept) if kept else EVERYTHING


def trigram_query(pattern: str):
    """The Boolean trigram query of a regular expression, in lower case."""
    texts, queries = _walk(re._parser.parse(pattern))
    return _literal_query(texts) if texts is not None else _both(queries)


def _trigrams(query) -> set[str]:
    if query is EVERYTHING:
        return set()
    return {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1]))


def _matching(query, postings: dict[str, np.ndarray]) -> np.ndarray:
    if isinstance(query, str):
        return postings[query]
    return (np.logical_and if query[0] == "all" else np.logical_or).reduce([_matching(q, postings) for q in query[1]])


class TrigramIndex:
    """Postings of the rules' trigrams, chunk by chunk."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(rule, rule.compiled(), trigram_query(rule.pattern)) for rule in rules]
        self.trigrams = sorted({t for _, _, q in self.rules for t in _trigrams(q) if t.isascii()})
        self.numbers = np.zeros(1 << 24, np.uint16)
        for k, (a, b, c) in enumerate((t.encode() for t in self.trigrams), 1):
            self.numbers[a << 16 | b << 8 | c] = k

    def candidates(self, chunk: TextChunk) -> Iterator[tuple[Rule, re.Pattern, np.ndarray]]:
        """For each rule the rows that can hold a match."""
        codes, ends = byte_triples(chunk)
        numbers = self.numbers[codes]
        at = np.flatnonzero(numbers)
        held = np.zeros((len(self.trigrams) + 1, len(chunk)), bool)
        held[numbers[at], np.searchsorted(ends, at, "right")] = True
        postings = dict(zip(self.trigrams, held[1:]))
        every = np.ones(len(chunk), bool)
        for rule, compiled, query in self.rules:
            usable = query is not EVERYTHING and all(t in postings for t in _trigrams(query))
            yield rule, compiled, np.flatnonzero(_matching(query, postings) if usable else every)


@lru_cache(maxsize=4)
def _index(rules: tuple[Rule, ...]) -> TrigramIndex:
    return TrigramIndex(rules)


def _spans(chunk: TextChunk, rules: tuple[Rule, ...]) -> list[list[tuple[int, int, str]]]:
    """(start, rule's number, end, kind) of each row, in that order."""
    texts = chunk.rows.column(0).to_pylist()
    found: list[list] = [[] for _ in texts]
    for number, (rule, compiled, rows) in enumerate(_index(rules).candidates(chunk)):
        for row in rows.tolist():
            for m in compiled.finditer(texts[row] or ""):
                if m.end(rule.group) - m.start(rule.group) >= rule.least:
                    found[row].append((m.start(), number, m.end(), rule.kind))
    for spans in found:
        spans.sort()
    return found


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Array of (kind, start, end) for each text, by start and then in the order
    of the rules: code points, end exclusive.  Matches of one rule don't
    overlap, those of different rules may.  Null and empty texts have none."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "start": a, "end": b} for a, _, b, k in row]
                         for chunk in column_chunks(texts) for row in _spans(chunk, rules)], kind)
    return spans(text)


def redacted(text: Column, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``, overlapping ones by one.
    Texts without a secret, nulls included, stay as they are."""
    @F.arrow_udf("string")
    def cleaned(texts: pa.Array) -> pa.Array:
        out = []
        for chunk in column_chunks(texts):
            for value, spans in zip(chunk.rows.column(0).to_pylist(), _spans(chunk, rules)):
                parts, at = [], 0
                for start, _, end, _ in spans:
                    if start >= at:
                        parts += [value[at:start], mark]
                    at = max(at, end)
                out.append("".join([*parts, value[at:]]) if spans else value)
        return pa.array(out, pa.string())
    return cleaned(text)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, spans)."""
    return docs.select(id_column, secret_spans(F.col(text_column), rules).alias("spans"))
