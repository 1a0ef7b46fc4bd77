"""Event-time watermarks and late-row detection over an ordered stream.

The watermark is one value for the whole stream: the largest event time seen
so far minus a delay.  It is a global running maximum along the arrival
order, computed with the bucketed scan (no single-partition window): a
per-bucket maximum, a scan over the small bucket table, and an in-bucket
running maximum.  Times are handled as integer seconds and microseconds, so
window-end and lateness tests are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermocline.operators.prefix import Bucketed

# Largest |epoch seconds| whose microseconds fit a Spark timestamp.
MAX_TIMESTAMP_SECONDS = 9_223_372_036_854


def seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to a timestamp; null where the value is out of range."""
    in_range = seconds.between(-MAX_TIMESTAMP_SECONDS, MAX_TIMESTAMP_SECONDS)
    return F.when(in_range, F.timestamp_seconds(seconds.cast("long")))


def micros_to_timestamp(micros: Column) -> Column:
    return F.timestamp_micros(micros)


def with_max_seen(b: Bucketed, seconds: str, out: str, inclusive: bool) -> DataFrame:
    """Add ``out``: the largest ``seconds`` among rows up to (``inclusive``) or
    strictly before each row in scan order; null when there is none."""
    summary = b.summarize(F.max(seconds).alias("_mx"))
    carry = summary.select(*b.part, F.max("_mx").over(
        b.over_buckets().rowsBetween(Window.unboundedPreceding, -1)
    ).alias("_carry_mx"))
    end = 0 if inclusive else -1
    running = F.max(seconds).over(b.within().rowsBetween(Window.unboundedPreceding, end))
    return b.attach(b.df, carry).withColumn(out, F.greatest("_carry_mx", running)).drop("_carry_mx")


def watermark_micros(max_seen_seconds: Column, delay_micros: int) -> Column:
    """Watermark in epoch microseconds from the largest event time seen."""
    return max_seen_seconds * F.lit(1_000_000) - F.lit(delay_micros)


def safe_watermark(max_seen_seconds: Column, delay_micros: int) -> Column:
    in_range = max_seen_seconds.between(1 - MAX_TIMESTAMP_SECONDS, MAX_TIMESTAMP_SECONDS - 1)
    return F.when(in_range, micros_to_timestamp(watermark_micros(max_seen_seconds, delay_micros)))


def exact(seconds: Column) -> Column:
    """Wide enough that differences and window ends of any BIGINT fit."""
    return seconds.cast("decimal(20,0)")


def window_end_seconds(seconds: Column, size_seconds: int) -> Column:
    """End of the epoch-aligned ``[start, end)`` window holding ``seconds``."""
    return exact(seconds) - F.pmod(seconds, F.lit(size_seconds)) + F.lit(size_seconds)


def lateness_flags(df: DataFrame, seconds: str, max_before: str, delay_seconds: int,
                   window_seconds: int) -> DataFrame:
    """Add ``_behind`` (event time before the watermark) and ``_dropped``
    (its window already closed: window end <= watermark).  Rows with no
    watermark yet are neither."""
    wm = exact(F.col(max_before)) - F.lit(delay_seconds)
    end = window_end_seconds(F.col(seconds), window_seconds)
    return (df.withColumn("_behind", F.coalesce(exact(F.col(seconds)) < wm, F.lit(False)))
            .withColumn("_dropped", F.coalesce(end <= wm, F.lit(False))))
