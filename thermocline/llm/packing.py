"""Packing documents into training sequences of a fixed number of tokens.

Only the number of pieces of each length matters for the packing, and there are
at most as many lengths as a sequence has tokens.  So the plan is made on that
histogram, whose size doesn't grow with the corpus:

1. Dominance reduction (Martello and Toth): a piece is fixed together with a
   partner, or alone, where no other way to fill its sequence can be better.
2. What is left goes best-fit, longest pieces first.

A plan says for the k-th piece of a length which sequence and offset it gets.
Pieces are numbered within their length by task, and a small table of counts
turns that into a number over all tasks; no task ever sees all pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocline.llm.tables import written
from thermocline.llm.tokens import encoder

RANK_BITS = 48


@dataclass
class Plan:
    """Where the pieces of each length go.  A segment places consecutive pieces
    of one length at one offset of consecutive sequences."""
    capacity: int
    sequences: int = 0
    placed: np.ndarray = None
    segments: list[tuple[int, int, int, int]] = field(default_factory=list)

    def __post_init__(self):
        self.placed = np.zeros(self.capacity + 1, np.int64)

    def open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def place(self, length: int, n: int, sequence: int, offset: int) -> None:
        self.segments.append((length << RANK_BITS | int(self.placed[length]), sequence, offset, n))
        self.placed[length] += n

    def table(self) -> np.ndarray:
        return np.array(sorted(self.segments), np.int64).reshape(-1, 4)


def _partner(counts: np.ndarray, length: int, capacity: int) -> int | None:
    """The length to fix beside ``length``: 0 if nothing fits, None if no set of
    pieces dominates all others."""
    others = counts.copy()
    others[length] -= 1
    room = capacity - length
    fitting = np.flatnonzero(others[:room + 1])
    if not len(fitting):
        return 0
    best = int(fitting[-1])
    if best == room:
        return best
    least = np.repeat(fitting[:3], np.minimum(others[fitting[:3]], 3))[:3]
    if len(least) < 2 or least[0] + least[1] > room:
        return best
    if len(least) < 3 or least.sum() > room:  # two more at most: does any pair beat the best single one?
        beside = np.searchsorted(fitting, room - fitting, "right") - 1
        pairs = [int(a + fitting[b]) for a, b in zip(fitting, beside) if b >= 0 and (fitting[b] != a or others[a] > 1)]
        if max(pairs, default=0) <= best:
            return best
    return None


def plan_packing(counts: np.ndarray, capacity: int) -> Plan:
    """``counts[n]`` pieces have ``n`` tokens."""
    plan, counts = Plan(capacity), counts.astype(np.int64)
    for length in range(capacity, 0, -1):
        while counts[length]:
            partner = _partner(counts, length, capacity)
            if partner is None:
                break
            n = int(counts[length]) if not partner else int(counts[length] // 2 if partner == length else min(counts[length], counts[partner]))
            first = plan.open(n)
            plan.place(length, n, first, 0)
            counts[length] -= n
            if partner:
                plan.place(partner, n, first, length)
                counts[partner] -= n
    free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room left: first sequence, number
    for length in range(capacity, 0, -1):
        left, room = int(counts[length]), length
        while left:
            while room <= capacity and not free[room]:
                room += 1
            if room > capacity:
                free[capacity].append((plan.open(n := -(-left // (capacity // length))), n))
                room = capacity
            first, n = free[room].pop()
            each = min(room // length, left)
            used = min(n, left // each)
            if used < n:
                free[room].append((first + used, n - used))
            for k in range(each):
                plan.place(length, used, first, capacity - room + k * length)
            free[room - each * length].append((first, used))
            left -= used * each
            room = length
    return plan


def _pieces(capacity: int, folder: str | None, vocabulary: str, end_id: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(folder, vocabulary).encode, TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                for doc, text in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    ids = encode(text or "") + end
                    total = len(ids) // 4
                    start, stop = 0, total % capacity or capacity
                    for piece in range(-(-total // capacity)):
                        own = ids[4 * start:4 * stop]
                        rows.append((doc, piece, start, stop - start, zlib.crc32(own), part, seen[stop - start], own if keep_ids else None))
                        seen[stop - start] += 1
                        start, stop = stop, stop + capacity
                columns = list(zip(*rows))
                types = [batch.schema[0].type, pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)],
                    ["id", "piece", "start", "length", "ids_crc32", "part", "slot", "ids"])
    return run


def _placed(table: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(table[:, 0], length << RANK_BITS | rank, "right") - 1
            sequence = table[at, 1] + rank - (table[at, 0] & ((1 << RANK_BITS) - 1))
            kept = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(table[at, 2])],
                                             [*kept.schema.names, "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, capacity: int = 2048, tokenizer_folder: str | None = None,
                   vocabulary: str = "byte_bpe_50k", end_id: int = 0, keep_ids: bool = False,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: (id, piece, start, length, ids_crc32, sequence_id,
    offset), and with ``keep_ids`` the ids as little-endian 32-bit integers.

    Each row of ``docs`` is a document: its token ids, then ``end_id``.  Null
    and empty texts consist of ``end_id`` alone.  A document of more than
    ``capacity`` tokens is cut so that only its first piece may be shorter;
    repeated rows are packed as often as they occur, and ids may be null.
    Sequences are filled from offset 0 without gaps.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    pieces = written(source.mapInArrow(
        _pieces(capacity, tokenizer_folder, vocabulary, end_id, keep_ids),
        f"id {kind}, piece int, start long, length long, ids_crc32 long, part int, slot long, ids binary"), "pieces")
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # a row per length at most
        histogram[length] = n
    table = plan_packing(histogram, capacity).table()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (pieces.join(counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")),
                          ["part", "length"])
              .select("id", "piece", "start", "length", "ids_crc32", "ids", (F.col("before") + F.col("slot")).alias("rank")))
    packed = ranked.mapInArrow(_placed(table), f"id {kind}, piece int, start long, length long, ids_crc32 long, "
                                               "ids binary, sequence_id long, offset long")
    packed = packed.withColumnRenamed("id", id_column)
    return packed if keep_ids else packed.drop("ids")
