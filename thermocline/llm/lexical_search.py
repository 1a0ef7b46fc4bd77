"""Best-matching documents of many search items, in one pass over the documents.

The search is reversed: not the documents but the items are indexed, and every
document runs through that index.  Its counts of the items' terms are found once
and stored; they give the numbers of documents that hold each term, and then the
scores.  Each task keeps the best documents of every item so far, a bounded list,
and the lists of all tasks are merged.  An index has a bounded size; more items
take several, one after the other.

Scores are whole numbers: a term counts the more the fewer documents hold it and
the more often it occurs in the document, long documents being marked down.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocline.llm.tables import written
from thermocline.llm.textscan import column_chunks, scan_words, text_chunks

#: Bytes of the items' texts that one index holds.
INDEX_BYTES = 8 << 20
#: Scores that a task works out at once.
CELLS = 1 << 21
#: Percentage by which a document's length counts.
LENGTH_SHARE = 75
#: Whole numbers up to this one stay exact as doubles.
EXACT = 1 << 53
NO_ID = np.iinfo(np.int64).max


@dataclass
class ItemIndex:
    """Which items hold a term, and how often: those of term k are
    ``items[first[k]:first[k + 1]]``."""
    terms: np.ndarray
    first: np.ndarray
    items: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> ItemIndex:
        hashes, items, done = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        for chunk in column_chunks(texts):
            words = scan_words(chunk)
            hashes.append(words.hashes)
            items.append(words.rows() + done)
            done += len(chunk)
        terms, term = np.unique(np.concatenate(hashes), return_inverse=True)
        pairs, times = np.unique(term * max(1, done) + np.concatenate(items), return_counts=True)
        return cls(terms, np.searchsorted(pairs, np.arange(len(terms) + 1) * max(1, done)), pairs % max(1, done), times)

    def counted(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(id, number of terms, the items' terms in the text, times of each)."""
        for chunk in text_chunks(batches):
            words = scan_words(chunk)
            at = np.searchsorted(self.terms, words.hashes).clip(max=max(0, len(self.terms) - 1))
            known = self.terms[at] == words.hashes if len(self.terms) else np.zeros(len(at), bool)
            pairs, times = np.unique(words.rows()[known] << 32 | at[known], return_counts=True)
            cuts = pa.array(np.searchsorted(pairs, np.arange(len(chunk) + 1) << 32), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [chunk.rows.column(0), pa.array(np.diff(words.first), pa.int64()),
                 pa.ListArray.from_arrays(cuts, pa.array(pairs & 0xFFFFFFFF, pa.int32())),
                 pa.ListArray.from_arrays(cuts, pa.array(times, pa.int64()))], ["id", "n", "terms", "times"])


@dataclass
class Scorer:
    """An index with the weight of each term, for a collection of ``documents``
    with ``length`` terms in all."""
    index: ItemIndex
    weights: np.ndarray
    documents: int
    length: int
    n_items: int
    k: int

    def __post_init__(self):
        held = self.index.times * np.repeat(self.weights, np.diff(self.index.first)) * 1_000_000
        self.exact = np.bincount(self.index.items, held, self.n_items).max(initial=0) < EXACT

    def scores(self, lengths: np.ndarray, rows: np.ndarray, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Scores of some documents (rows) for all items (columns)."""
        slower = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * self.documents // max(1, self.length)
        part = self.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * slower[rows]))
        first, held = self.index.first[terms], np.diff(self.index.first)[terms]
        which = np.repeat(first - np.cumsum(held) + held, held) + np.arange(held.sum())
        cells = np.repeat(rows * self.n_items, held) + self.index.items[which]
        amounts, size = np.repeat(part, held) * self.index.times[which], len(lengths) * self.n_items
        if self.exact:
            return np.bincount(cells, amounts, size).astype(np.int64).reshape(-1, self.n_items)
        total = np.zeros(size, np.int64)
        np.add.at(total, cells, amounts)
        return total.reshape(-1, self.n_items)

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(item, id, score) of the ``k`` best documents of each item."""
        kept = np.zeros((3, 0), np.int64)  # items, scores and ids
        least = np.ones(self.n_items, np.int64)  # what a document must score to be among the best
        step = max(1, CELLS // max(1, self.n_items))
        for batch in (b.slice(k, step) for b in batches for k in range(0, b.num_rows, step)):
            ids = batch["id"].fill_null(NO_ID).to_numpy()
            rows = np.repeat(np.arange(len(ids)), batch["terms"].value_lengths().to_numpy())
            scores = self.scores(batch["n"].to_numpy(), rows, batch["terms"].flatten().to_numpy(), batch["times"].flatten().to_numpy())
            row, item = np.nonzero(scores >= least)
            found = np.concatenate([kept, [item, scores[row, item], ids[row]]], axis=1)
            found = found[:, np.lexsort((found[2], -found[1], found[0]))]
            place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
            kept = found[:, place < self.k]
            last = found[:, place == self.k - 1]
            least[last[0]] = last[1]
        yield pa.RecordBatch.from_arrays([pa.array(kept[0], pa.int32()), pa.array(kept[2], mask=kept[2] == NO_ID), pa.array(kept[1])],
                                         ["item", "id", "score"])


def _search(items: pa.Table, docs: DataFrame, k: int) -> DataFrame:
    """(item, rank, id, score) of the items with numbers by their place."""
    context = docs.sparkSession.sparkContext
    index = ItemIndex.of(items["text"].combine_chunks())
    shared = context.broadcast(index)
    counts = written(docs.mapInArrow(lambda batches: shared.value.counted(batches), "id long, n long, terms array<int>, times array<long>"),
                     "term_counts")
    documents, length = counts.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(index.terms), np.int64)
    for term, number in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # terms of one index
        holding[term] = number
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    scorer = context.broadcast(Scorer(index, weights, documents, length, len(items), k))
    found = counts.mapInArrow(lambda batches: scorer.value.best(batches), "item int, id long, score long")
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)


def best_documents(items: DataFrame, docs: DataFrame, k: int = 10, index_bytes: int = INDEX_BYTES, item_column: str = "item_id",
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ``k`` best documents of each item: (item, rank, id, score), from rank 1.

    Terms are runs of ASCII letters, digits and any characters beyond ASCII, with
    A-Z folded.  Only documents that share a term with the item are ranked, equal
    scores by ascending id, missing ids last.  An item whose text is null or has
    no terms gets no rows.  Items repeated as a whole count once, those with
    another text are items of their own; documents repeated are ranked each.
    Ids of documents are whole numbers.
    """
    wanted = items.select(F.col(item_column).alias("id"), F.col(text_column).alias("text")).where("text is not null").distinct()
    parts = math.ceil((wanted.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1) / index_bytes)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    results = []
    for part in range(parts):
        some = wanted.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).toArrow()
        names = items.sparkSession.createDataFrame(some.select(["id"]).append_column("item", pa.array(range(len(some)), pa.int32()))
                                                   ).withColumnRenamed("id", item_column)
        results.append(_search(some, texts, k).join(F.broadcast(names), "item").select(
            item_column, "rank", F.col("id").alias(id_column), "score"))
    return results[0] if parts == 1 else written(_union(results), "best_documents")


def _union(tables: list[DataFrame]) -> DataFrame:
    while len(tables) > 1:
        tables = [tables[k].union(tables[k + 1]) if k + 1 < len(tables) else tables[k] for k in range(0, len(tables), 2)]
    return tables[0]
