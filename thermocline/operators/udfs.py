"""User-function entry points: per-task setup/teardown maps, mergeable
aggregates and whole-window functions.

These are the slow path: built-in column expressions cover every operator of
the library, and these hooks exist for user logic that cannot be written as
expressions.  All of them move data over Arrow in batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TaskHooks:
    """Setup before a task's first row and teardown after its last, also when
    the task fails.  Subclass and override; ``task_index`` is the index of
    the parallel task (partition) running the hooks."""

    def open(self, task_index: int) -> None:
        pass

    def close(self, task_index: int, failed: bool) -> None:
        pass


def map_with_task_hooks(df: DataFrame, columns: list[str], hooks_factory: Callable[[], TaskHooks],
                        index_col: str = "task_index") -> DataFrame:
    """Map each row to ``columns`` plus the index of the task that handled it,
    running ``open`` once per task before its first row and ``close`` once
    after its last (in a ``finally``, so also on failure)."""
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}"
                        for f in df.select(*columns).schema.fields] + [f"`{index_col}` int"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        index = ctx.partitionId() if ctx is not None else 0
        hooks = hooks_factory()
        hooks.open(index)
        failed = True
        try:
            for pdf in batches:
                out = pdf[columns].copy()
                out[index_col] = pd.Series([index] * len(out), dtype="int32")
                yield out
            failed = False
        finally:
            hooks.close(index, failed)

    return df.select(*columns).mapInPandas(run, schema)


def mergeable_aggregate(df: DataFrame, keys: list[str], value: str,
                        create: Callable[[], object],
                        add: Callable[[object, pd.Series], object],
                        merge: Callable[[object, object], object],
                        result: Callable[[object], float],
                        partial_encode: Callable[[object], list[float]],
                        partial_decode: Callable[[list[float]], object]) -> DataFrame:
    """A user aggregate with create / add / merge / result callbacks.

    Each input partition folds its rows into one accumulator per key
    (``mapInPandas``), accumulators are shuffled by key and merged per key
    (``applyInPandas``) -- the same partial/final split built-in aggregates
    use, so a hot key ships one small accumulator per task.
    Accumulators travel as ``array<double>`` via the encode / decode hooks.
    """
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                           for f in df.select(*keys).schema.fields)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for pdf in batches:
            for k, grp in pdf.groupby(keys, sort=False, dropna=False):
                k = k if isinstance(k, tuple) else (k,)
                accs[k] = add(accs.get(k, create()), grp[value])
        rows = [(*k, partial_encode(acc)) for k, acc in accs.items()]
        yield pd.DataFrame(rows, columns=[*keys, "_acc"])

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = create()
        for enc in pdf["_acc"]:
            acc = merge(acc, partial_decode(list(enc)))
        value_out = result(acc)
        # pandas-to-Arrow conversion turns NaN into null; carry a flag
        return pd.DataFrame([[*pdf.iloc[0][keys].tolist(), value_out, value_out != value_out]],
                            columns=[*keys, "result", "_is_nan"])

    partials = df.select(*keys, value).mapInPandas(partial, f"{key_schema}, _acc array<double>")
    finals = partials.groupBy(*keys).applyInPandas(
        final, f"{key_schema}, result double, _is_nan boolean")
    return finals.select(*keys, F.when(F.col("_is_nan"), F.lit(float("nan")))
                         .otherwise(F.col("result")).alias("result"))


def count_mean_aggregate(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Mean of ``value`` per key through the user-aggregate path (count and
    sum accumulator), the example aggregate of a windowed reading job."""
    return mergeable_aggregate(
        df, keys, value,
        create=lambda: (0, 0.0),
        add=lambda acc, s: (acc[0] + len(s), acc[1] + float(s.sum(skipna=False))),
        merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
        result=lambda acc: acc[1] / acc[0] if acc[0] else float("nan"),
        partial_encode=lambda acc: [float(acc[0]), acc[1]],
        partial_decode=lambda enc: (int(enc[0]), enc[1]))


def window_apply(df: DataFrame, keys: list[str],
                 func: Callable[[tuple, Iterator[pd.DataFrame]], Iterable[tuple]], schema: str) -> DataFrame:
    """Run ``func`` over the rows of each key-and-window group (e.g. keys
    ``[id, window_end]``), emitting any number of rows (tuples in the order of
    ``schema``) per group.  It gets the group's keys and its rows in batches, so a
    group of any size streams by."""
    names = T.StructType.fromDDL(schema).names
    # many small groups take long for few bytes, so their number of tasks is fixed
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple, pd.DataFrame]]:
        for batch in batches:
            changes = (batch[keys] != batch[keys].shift()).any(axis=1).to_numpy().nonzero()[0].tolist()
            heads = batch[keys].iloc[changes].itertuples(index=False, name=None)
            yield from ((head, batch.iloc[a:b]) for head, a, b in zip(heads, changes, [*changes[1:], len(batch)]))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for group, parts in groupby(pieces(batches), key=itemgetter(0)) for row in func(group, (p for _, p in parts)))
        while some := list(islice(rows, 10_000)):
            yield pd.DataFrame(some, columns=names)
    return df.repartition(tasks, *keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


def window_size_summary(df: DataFrame, key: str, window_end: str) -> DataFrame:
    """Example window function: key, window end in ms and group size."""
    def summarize(group: tuple, batches: Iterator[pd.DataFrame]) -> Iterable[tuple]:
        return [(*group, sum(map(len, batches)))]

    prepared = df.select(key, F.unix_millis(window_end).alias("window_end_ms"))
    return window_apply(prepared, [key, "window_end_ms"], summarize, f"`{key}` string, window_end_ms long, cnt long")
