"""Tagging, splitting, side outputs, merging and key partitioning of readings.

Predicates are wrapped so NaN never counts as "above" a threshold (Spark
orders NaN above every number, the record format treats every comparison
with NaN as false) and a null predicate routes like false.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def above(value: str, threshold: float) -> Column:
    """``value > threshold`` with NaN and null counting as not above."""
    v = F.col(value)
    return F.coalesce((v > F.lit(threshold)) & ~F.isnan(v), F.lit(False))


def tag_high_low(df: DataFrame, value: str = "temperature", threshold: float = 30.0,
                 out: str = "tag", high: str = "high", low: str = "low") -> DataFrame:
    """Add a tag column; filtering on one tag selects that branch."""
    return df.withColumn(out, F.when(above(value, threshold), F.lit(high)).otherwise(F.lit(low)))


def select_branch(tagged: DataFrame, tag: str, tag_col: str = "tag") -> DataFrame:
    return tagged.where(F.col(tag_col) == F.lit(tag))


def connect_warnings(high: DataFrame, low: DataFrame) -> DataFrame:
    """Merge two differently shaped branches without matching rows.

    The high branch yields (id, temperature, 'high warning'); the low branch
    carries no id and yields (null, temperature, 'normal').
    """
    hi = high.select("id", "temperature", F.lit("high warning").alias("status"))
    lo = low.select(F.lit(None).cast("string").alias("id"), "temperature",
                    F.lit("normal").alias("status"))
    return hi.unionByName(lo)


def route(df: DataFrame, predicate: Column, main: str, side: str,
          out: str = "route") -> DataFrame:
    """One route label per row: ``main`` where predicate holds, else ``side``."""
    return df.withColumn(out, F.when(F.coalesce(predicate, F.lit(False)), F.lit(main))
                         .otherwise(F.lit(side)))


def write_routes(routed: DataFrame, path: str, route_col: str = "route",
                 fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write every route as its own output folder (``route=<name>``) in one pass."""
    routed.write.mode(mode).partitionBy(route_col).format(fmt).save(path)


def fan_out(df: DataFrame, branches: dict[str, Callable[[DataFrame], DataFrame]],
            writers: dict[str, Callable[[DataFrame], None]]) -> None:
    """Feed several outputs from one read: the input is persisted once, each
    branch is derived from the persisted rows and written by its own writer.

    Persisted blocks that are lost with an executor are rebuilt from lineage,
    so the job survives executor loss.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, make in branches.items():
            writers[name](make(cached))
    finally:
        cached.unpersist()


def key_by(df: DataFrame, *keys: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition rows so each key's rows sit in one partition; rows are
    unchanged.  Grouped operators do this implicitly; use it to co-locate
    data for several keyed steps that follow."""
    return df.repartition(partitions, *keys) if partitions else df.repartition(*keys)


def partition_report(df: DataFrame, key: str = "id") -> DataFrame:
    """Per key: rows and the number of distinct partitions holding them.

    The partition index is read right after the repartition (same stage), and
    the grouping by key reuses that partitioning, so no second shuffle moves
    rows before they are counted.
    """
    tagged = key_by(df, key).withColumn("_partition", F.spark_partition_id())
    return (tagged.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("_partition").cast("int").alias("n_partitions")))
