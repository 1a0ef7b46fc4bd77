"""Running results of a user's own Python functions over ordered readings.

The functions only have to be associative, so a key's sequence is cut into buckets
like in the other scans: the buckets are folded in parallel, a small table carries
what came before each of them, and no task holds more than a few rows at a time.
Built-in running results are faster; these take what can't be written as columns.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from thermocline.operators.prefix import BUCKET, Bucketed


def _scan(df: DataFrame, group: list[str], order: list[str], column: str, begin: Callable, out: str, kind: str, per_row: bool) -> DataFrame:
    """Feed the sorted values of each group, a stretch of neighbouring rows, to the
    function that ``begin(carry)`` gives: its results become a column of the rows, or
    with ``per_row`` off the last one becomes the group's only row."""
    kept = df.columns if per_row else group
    added = T.StructType.fromDDL(f"`{out}` {kind}")
    schema, result_type = T.StructType([*df.select(*kept).schema, *added]), to_arrow_type(added[0].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, feed, last, keys_schema = None, None, None, None
        for batch in batches:
            keys_schema = pa.schema([batch.schema.field(name) for name in kept])
            found, ended = [], []
            carries = batch["_carry"].to_pylist() if "_carry" in batch.schema.names else [None] * batch.num_rows
            for *key, value, carry in zip(*(batch[g].to_pylist() for g in group), batch[column].to_pylist(), carries):
                if key != current:
                    if feed and not per_row:
                        ended.append((*current, last))
                    current, feed = key, begin(carry)
                last = feed(value)
                found.append(last)
            if per_row:
                yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), pa.array(found, result_type)], [*kept, out])
            elif ended:
                yield _rows(ended, keys_schema, out, result_type)
        if feed and not per_row:
            yield _rows([(*current, last)], keys_schema, out, result_type)

    return df.sortWithinPartitions(*group, *order).mapInArrow(run, schema)


def _rows(rows: list[tuple], keys_schema: pa.Schema, out: str, result_type: pa.DataType) -> pa.RecordBatch:
    *keys, values = zip(*rows)
    values = [list(v) if isinstance(v, deque) else v for v in values]
    return pa.RecordBatch.from_arrays([*(pa.array(k, f.type) for k, f in zip(keys, keys_schema)), pa.array(values, result_type)],
                                      [*keys_schema.names, out])


def running_reduce(b: Bucketed, columns: list[str], reduce: Callable[[dict, dict], dict], out: str = "reduced") -> DataFrame:
    """Each row with ``reduce`` applied to all rows of its key so far, in order.

    ``reduce`` takes two dicts of ``columns`` and gives one; it must be associative.
    A key's first row is its own result."""
    rows = b.df.withColumn("_value", F.struct(*columns))
    kind = rows.schema["_value"].dataType.simpleString()

    def folding(carry: dict | None, before: bool = False):
        total = carry

        def feed(value: dict) -> dict | None:
            nonlocal total
            earlier, total = total, value if total is None else reduce(total, value)
            return earlier if before else total
        return feed

    totals = _scan(rows, b.part, b.order, "_value", folding, "_total", kind, per_row=False)
    carry = _scan(totals.repartition(*b.keys), b.keys, [BUCKET], "_total", lambda c: folding(c, before=True), "_carry", kind, per_row=True)
    found = _scan(b.attach(rows, carry.drop("_total")), b.part, b.order, "_value", folding, out, kind, per_row=True)
    return found.drop("_value", "_carry", BUCKET)


class SlidingWindow:
    """The merged last ``size`` values, with about three merges a value and without
    ever taking one out of a merged result.

    New values are merged into one result; when the oldest has to go, the newer ones
    are merged from the back into a stack, whose top then covers the older half."""

    def __init__(self, size: int, merge: Callable):
        self.size, self.merge = size, merge
        self.older: list = []
        self.newer: list = []
        self.total = None

    def add(self, value):
        if len(self.older) + len(self.newer) == self.size:
            if not self.older:
                for v in reversed(self.newer):
                    self.older.append(self.merge(v, self.older[-1]) if self.older else v)
                self.newer = []
            self.older.pop()
        self.total = self.merge(self.total, value) if self.newer else value
        self.newer.append(value)
        return self.merge(self.older[-1], self.total) if self.older else self.total


def sliding_aggregate(b: Bucketed, value: str, size: int, create: Callable, merge: Callable, result: Callable,
                      out: str, kind: str) -> DataFrame:
    """Each row with ``result`` of the merged last ``size`` values of its key.

    ``create`` makes an accumulator of one value and ``merge`` joins two, the older
    one first; nothing is ever taken out again, so any associative function will do.
    ``kind`` is the type of the results."""
    def last_values(_):
        kept = deque(maxlen=size - 1)

        def feed(v):
            kept.append(v)
            return kept
        return feed

    def sliding(carry: list | None):
        window = SlidingWindow(size, merge)
        for v in carry or []:
            window.add(create(v))
        return lambda v: result(window.add(create(v)))

    def before_bucket(_):
        kept = deque(maxlen=size - 1)

        def feed(values):
            earlier = list(kept)
            kept.extend(values)
            return earlier
        return feed

    if size == 1:
        return _scan(b.df, b.part, b.order, value, sliding, out, kind, per_row=True).drop(BUCKET)
    list_kind = f"array<{b.df.schema[value].dataType.simpleString()}>"
    tails = _scan(b.df, b.part, b.order, value, last_values, "_tail", list_kind, per_row=False)
    carry = _scan(tails.repartition(*b.keys), b.keys, [BUCKET], "_tail", before_bucket, "_carry", list_kind, per_row=True)
    return _scan(b.attach(b.df, carry.drop("_tail")), b.part, b.order, value, sliding, out, kind, per_row=True).drop("_carry", BUCKET)
