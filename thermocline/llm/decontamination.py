"""Finding benchmark passages in documents, small edits included.

A passage of L bytes that occurs with at most e edits shares at least
L + 1 - q - q e of its q-grams with the text, all of them near one diagonal (text
position less passage position).  One vectorised pass looks up the q-grams of
all texts, counts hits in overlapping bands of diagonals, and keeps the bands
that reach the bound.  Banded alignment verifies those.  Letters A-Z are folded
and any ASCII white space counts as a blank.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.llm.tables import written
from thermocline.llm.textscan import LOWER, WORD_BYTES, TextChunk, column_chunks

Q = 12
TABLE_BITS = 20
#: Bytes of passages that one broadcast index holds; larger sets take several.
INDEX_BYTES = 8 << 20
FOLDED = np.where(np.isin(np.arange(256), [9, 10, 11, 12, 13]), 32, LOWER).astype(np.uint8)
FOUND = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())]))


def gram_codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit code of the Q bytes from each position on."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    eight = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    return (eight[:1 - Q + 7 or None] * np.uint64(0x9E3779B97F4A7C15)) ^ (eight[Q - 8:] * np.uint64(0xC2B2AE3D27D4EB4F))


def best_alignment(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest edits between all of ``item`` and any stretch of ``text`` that
    begins within the band, and where that stretch ends."""
    band = len(text) - len(item) + 1
    padded = np.concatenate([text, np.zeros(len(item) + 1, np.uint8)])
    steps = np.arange(band)
    cost = np.zeros(band, np.int64)  # by diagonal
    for i, byte in enumerate(item):
        skipped = np.append(cost[1:], len(item)) + 1
        cost = np.minimum(cost + (padded[i:i + band] != byte), skipped)
        cost = np.minimum.accumulate(cost - steps) + steps
    at = int(cost.argmin())
    return int(cost[at]), at + len(item)


@dataclass
class PassageIndex:
    """Q-grams of a set of passages with the passages' ids and edit budgets."""
    ids: list[int]
    items: list[np.ndarray]
    budgets: np.ndarray
    codes: np.ndarray
    owner: np.ndarray
    position: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, passages: list[tuple[int, str]], edit_rate: float) -> PassageIndex:
        ids = [i for i, _ in passages]
        items = [FOLDED[np.frombuffer(t.encode(), np.uint8)] for _, t in passages]
        budgets = np.array([int(len(x) * edit_rate) for x in items], np.int64)
        grams = [gram_codes(x) for x in items]
        codes = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(codes, kind="stable")
        owner = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        position = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)]).astype(np.int64)
        table = np.zeros(1 << TABLE_BITS, bool)
        table[codes >> np.uint64(64 - TABLE_BITS)] = True
        return cls(ids, items, budgets, codes[order], owner[order], position[order], table)

    def regions(self, data: np.ndarray) -> list[tuple[int, int]]:
        """(passage, lowest diagonal) of each band with enough shared q-grams."""
        codes = gram_codes(data)
        at = np.flatnonzero(self.table[codes >> np.uint64(64 - TABLE_BITS)])
        low, high = (np.searchsorted(self.codes, codes[at], side) for side in ("left", "right"))
        times = high - low
        which = np.repeat(low - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(times.sum()) if len(at) else at
        owner, width = self.owner[which], self.budgets[self.owner[which]] + 1
        longest = max(map(len, self.items), default=0)
        band = (np.repeat(at, times) - self.position[which] + longest) // width
        keys, shared = np.unique(np.concatenate([owner << 40 | band, owner << 40 | (band - 1).clip(0)]), return_counts=True)
        owner, band = keys >> 40, keys & ((1 << 40) - 1)
        lengths = np.array([len(x) for x in self.items], np.int64)
        enough = shared >= np.maximum(1, lengths[owner] + 1 - Q - Q * self.budgets[owner])
        return [(int(o), int(b * (self.budgets[o] + 1) - longest)) for o, b in zip(owner[enough], band[enough])]

    def find(self, chunk: TextChunk) -> list[list[dict]]:
        data = FOLDED[chunk.data]
        best: list[dict] = [{} for _ in range(len(chunk))]
        for owner, diagonal in self.regions(data):
            item, budget = self.items[owner], int(self.budgets[owner])
            middle = min(max(diagonal + budget + len(item) // 2, 0), len(data) - 1)
            row = int(np.searchsorted(chunk.offsets, middle, "right")) - 1
            from_, to = int(chunk.offsets[row]), int(chunk.offsets[row + 1])
            start, stop = max(diagonal - budget, from_), min(diagonal + len(item) + 3 * budget + 2, to)
            window = data[start:stop]
            at = window.tobytes().find(item.tobytes())
            if at >= 0:
                edits, first, last = 0, at, at + len(item)
            else:
                short = np.concatenate([window, np.zeros(max(0, len(item) - len(window)) + budget, np.uint8)])
                edits, last = best_alignment(item, short)
                last = min(last, len(window))
                margin = np.zeros(budget, np.uint8)
                back = np.concatenate([margin, short[:last][::-1], np.zeros(max(0, len(item) - last), np.uint8), margin])
                first = max(0, last + budget - best_alignment(item[::-1], back)[1])
            if edits <= budget:
                key = (owner, (start + first) // max(1, len(item)))
                near = [k for k in (key, (owner, key[1] - 1), (owner, key[1] + 1)) if k in best[row]
                        and abs(best[row][k][1] - start - first) <= len(item) // 2]
                if not near or edits < best[row][near[0]][0]:
                    for k in near:
                        del best[row][k]
                    best[row][key] = (edits, start + first, start + last)
        out = []
        for row, found in enumerate(best):
            heads = chunk.data[chunk.offsets[row]:chunk.offsets[row + 1]] & 0xC0 != 0x80 if found else None
            points = lambda at: int(np.count_nonzero(heads[:at - chunk.offsets[row]]))
            out.append([{"item_id": self.ids[o], "start": points(a), "end": points(b), "edits": e}
                        for (o, _), (e, a, b) in sorted(found.items(), key=lambda x: x[1][1])])
        return out


@dataclass
class ShortItems:
    """Items too short for edits: found only as they are, between word boundaries."""
    ids: list[int]
    items: list[bytes]
    search: ahocorasick.Automaton | None = None

    def find(self, chunk: TextChunk) -> list[list[dict]]:
        data = FOLDED[chunk.data]
        joined, inside = data.tobytes().decode("latin-1"), WORD_BYTES[data] != 0
        if self.search is None:
            self.search = ahocorasick.Automaton()
            for item in set(self.items):
                self.search.add_word(item.decode("latin-1"), (len(item), [i for i, same in zip(self.ids, self.items) if same == item]))
            self.search.make_automaton()
        out: list[list[dict]] = [[] for _ in range(len(chunk))]
        for last, (length, ids) in self.search.iter(joined):
            start, end = last + 1 - length, last + 1
            row = int(np.searchsorted(chunk.offsets, start, "right")) - 1
            from_, to = int(chunk.offsets[row]), int(chunk.offsets[row + 1])
            if end <= to and not (start > from_ and inside[start - 1] and inside[start]) and not (end < to and inside[end - 1] and inside[end]):
                first = int(np.count_nonzero(chunk.data[from_:start] & 0xC0 != 0x80))
                size = int(np.count_nonzero(chunk.data[start:end] & 0xC0 != 0x80))
                out[row] += [{"item_id": i, "start": first, "end": first + size, "edits": 0} for i in ids]
        return out


def benchmark_indexes(items: DataFrame, edit_rate: float = 0.06, least_chars: int = 24, short: bool = True,
                      id_column: str = "item_id", text_column: str = "text") -> Iterator[PassageIndex | ShortItems]:
    """Indexes over all passages, each of a bounded size and made when it is asked
    for.  Passages shorter than ``least_chars`` have indexes of their own, unless
    ``short`` is off; null and blank ones are never found."""
    folded = F.btrim(F.regexp_replace(text_column, r"[ \t-\r]", " "))
    is_long = F.length(text_column) >= max(least_chars, Q)
    usable = items.where(F.length(folded) > 0)
    for rows, make, most in ((usable.where(is_long).select(id_column, text_column), lambda found: PassageIndex.of(found, edit_rate), INDEX_BYTES),
                             (usable.where(~is_long).select(id_column, folded.alias(text_column)), _short_items, INDEX_BYTES >> 4)):
        rows = rows.distinct()
        total = rows.agg(F.coalesce(F.sum(F.octet_length(text_column)), F.lit(0))).first()[0] if short or make is not _short_items else 0
        parts = math.ceil(total / most)
        for k in range(parts):
            if found := rows.where(F.pmod(F.xxhash64(text_column), F.lit(parts)) == k).collect():
                yield make([(i, t) for i, t in found])


def _short_items(found: list[tuple[int, str]]) -> ShortItems:
    return ShortItems([i for i, _ in found], [FOLDED[np.frombuffer(t.encode(), np.uint8)].tobytes() for _, t in found])


def benchmark_passages(text: Column, index: PassageIndex | ShortItems) -> Column:
    """Array of (item_id, start, end, edits) for each text, in code points.
    Null and empty texts have none."""
    return F.arrow_udf(lambda texts: pa.array([row for chunk in column_chunks(texts) for row in index.find(chunk)], FOUND),
                       "array<struct<item_id:long,start:long,end:long,edits:int>>")(text)


def find_contamination(docs: DataFrame, items: DataFrame, edit_rate: float = 0.06,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per benchmark passage found in a document: (id, item_id, start,
    end, edits).  Documents without one have no row; repeated rows repeat theirs.
    A benchmark that takes several indexes is searched for in as many passes."""
    results = []
    for index in benchmark_indexes(items, edit_rate):
        if results:
            results[-1] = written(results[-1], "passages")
        found = benchmark_passages(F.col(text_column), index)
        results.append(docs.select(id_column, F.explode(found).alias("found")).select(id_column, "found.*"))
    if not results:
        none = F.expr("array()").cast("array<struct<item_id:long,start:long,end:long,edits:int>>")
        return docs.select(id_column, F.explode(none).alias("found")).select(id_column, "found.*")
    return reduce(DataFrame.union, results)


def without_passages(docs: DataFrame, items: DataFrame, edit_rate: float = 0.06, text_column: str = "text") -> DataFrame:
    """The documents that hold no passage of the benchmark.  Short items, which any
    text may hold by chance, don't count."""
    for k, index in enumerate(benchmark_indexes(items, edit_rate, short=False)):
        docs = (written(docs, "clean") if k else docs).where(F.size(benchmark_passages(F.col(text_column), index)) <= 0)
    return docs
