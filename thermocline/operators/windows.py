"""Tumbling time windows per key.

Windows are epoch-aligned and half-open ``[start, end)``; empty windows emit
nothing.  All aggregates are built-in and partially aggregated before the
shuffle, so a hot key costs one combined row per map task and window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.operators.watermarks import seconds_to_timestamp


@dataclass(frozen=True)
class Windows:
    """How to group rows into windows (a column ``w``), and each one's ends."""
    group: Column
    start: Column
    end: Column


def by_time(time: Column, size: str) -> Windows:
    return Windows(F.window(time, size), F.col("w.start"), F.col("w.end"))


def by_seconds(seconds: str, size: int) -> Windows:
    """Windows over epoch seconds of any size.  Readings whose window lies
    outside the range of timestamps keep it; its ends are null."""
    number = F.expr(f"`{seconds}` div {size}") - F.when((F.col(seconds) < 0) & (F.pmod(seconds, F.lit(size)) != 0), 1).otherwise(0)
    w = F.col("w").cast("decimal(20,0)") * size
    return Windows(number, seconds_to_timestamp(w), seconds_to_timestamp(w + size))


def _grouped(df: DataFrame, key: str, windows: Windows, *aggs: Column) -> DataFrame:
    return (df.groupBy(key, windows.group.alias("w")).agg(*aggs)
            .withColumns({"window_start": windows.start, "window_end": windows.end}))


def tumbling_count(df: DataFrame, key: str, windows: Windows) -> DataFrame:
    """Rows per key and window: key, window_start, window_end, cnt."""
    return _grouped(df, key, windows, F.count(F.lit(1)).alias("cnt")).select(key, "window_start", "window_end", "cnt")


def tumbling_end_summary(df: DataFrame, key: str, windows: Windows) -> DataFrame:
    """Per key and window: window end in epoch milliseconds and row count."""
    return tumbling_count(df, key, windows).select(key, F.unix_millis("window_end").alias("window_end_ms"), "cnt")


def tumbling_count_avg(df: DataFrame, key: str, windows: Windows, value: str = "temperature") -> DataFrame:
    """Per key and window: count and mean of ``value`` (NaN if any is NaN)."""
    return (_grouped(df, key, windows, F.count(F.lit(1)).alias("cnt"), F.avg(value).alias("avg_temp"))
            .select(key, "window_start", "window_end", "cnt", "avg_temp"))


def tumbling_min_by(df: DataFrame, key: str, windows: Windows, value: str, tiebreak: list[str],
                    payload: list[str]) -> DataFrame:
    """The whole row with the lowest ``value`` per key and window.

    Ties go to the smallest ``tiebreak``; NaN ranks above every number, so
    it is chosen only when every value of the window is NaN.  ``min`` over a
    struct is a built-in, partially aggregated before the shuffle.
    """
    best = F.min(F.struct(F.col(value).alias("_v"), *[F.col(c).alias(f"_t{k}") for k, c in enumerate(tiebreak)],
                          *[F.col(c).alias(c) for c in payload]))
    return _grouped(df, key, windows, best.alias("_best")).select(
        key, "window_start", "window_end", *[F.col(f"_best.{c}").alias(c) for c in payload])
