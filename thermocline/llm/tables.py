"""Reading corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from thermocline.session import scratch_folder


def corpus_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it
    back: the rows are computed once, every later step sees the same ones, and
    losing an executor loses none of them."""
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that no group (first column) is cut."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        groups = batch.column(0).to_numpy()
        cut = int(np.searchsorted(groups, groups[-1]))
        if cut or (rest and rest[-1].column(0)[-1].as_py() != groups[0]):
            if cut == 0:
                yield pa.concat_batches(rest)
                rest = []
            else:
                yield pa.concat_batches([*rest, batch.slice(0, cut)])
                rest = []
        rest.append(batch.slice(cut))
    if rest:
        yield pa.concat_batches(rest)
