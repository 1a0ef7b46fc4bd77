"""Skew-proof running (prefix) computations over ordered keyed data.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task.  When one sensor or one word holds a third of all rows, that task
is the whole job.  The scans here split each key's sequence into ranges of
the order column (*buckets*) instead:

1. ``bucketize`` gives every row a bucket number from quantiles of the order
   column, so that a bucket holds about ``rows_per_bucket`` rows overall, and
   hash-partitions the rows by (key, bucket) once.
2. A small per-(key, bucket) summary (count, max, last value, ...) is
   aggregated from the same partitioned rows: one exchange, and so one read
   and parse of the input, feeds both passes.
3. A window over the summary, ordered by bucket, turns summaries into the
   *carry* each bucket starts from; a hot key has at most one summary row per
   bucket, so this window is small.
4. The carry is joined back on (key, bucket) and the in-bucket window
   finishes the scan.  The join and the in-bucket window reuse the
   (key, bucket) partitioning, so the large side is shuffled exactly once.

Global scans (no key) use the same steps with an empty key list; their carry
table has one row per bucket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermocline.session import spread

BUCKET = "_bucket"
# Rows per order-range bucket.  A bucket is the largest unit one task handles
# in a scan, so it bounds per-task memory and time whatever the key skew.
DEFAULT_ROWS_PER_BUCKET = 1 << 20
# Quantiles that bucket bounds are taken from; with more buckets than that,
# each stretch between two quantiles is cut into equal ranges.
MAX_QUANTILES = 4096


@dataclass(frozen=True)
class BucketSpec:
    """``bounds`` are the lower ends of all stretches but the first, ascending;
    a stretch from ``lows[i]`` on is cut into ranges of ``widths[i]``."""
    bounds: tuple[int, ...] = ()
    lows: tuple[int, ...] = (0,)
    widths: tuple[int, ...] = (0,)
    ranges: int = 1

    @property
    def buckets(self) -> int:
        return len(self.lows) * self.ranges

    def column(self, order_col: str) -> Column:
        """Bucket number, growing with the order column."""
        if not self.bounds:
            return F.lit(0).cast("long")
        value = F.col(order_col)
        bounds = F.array(*map(F.lit, self.bounds))
        # binary search: try ever smaller steps and keep those that stay at or below the value
        steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(self.bounds).bit_length()))])
        stretch = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(
            F.get(bounds, at + step - 1) <= value, step).otherwise(0))
        if self.ranges == 1:
            return stretch.cast("long")
        lows, widths = (F.array(*map(F.lit, x)) for x in (self.lows, self.widths))
        numbers = F.transform(F.array(stretch), lambda i: i * self.ranges + F.least(
            F.lit(self.ranges - 1), F.greatest(F.lit(0), F.floor((value - F.get(lows, i)) / F.get(widths, i)))))
        return F.get(numbers, F.lit(0)).cast("long")


def bucket_spec(stats_source: DataFrame, order_col: str,
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> BucketSpec:
    """Plan buckets of about equal row counts from quantiles of ``order_col``.

    The caller passes the raw table pruned to that column, so nothing else is
    read; the rows are only counted when one bucket is enough.
    """
    buckets = math.ceil(stats_source.count() / max(1, rows_per_bucket))
    if buckets <= 1:
        return BucketSpec()
    n = min(buckets, MAX_QUANTILES)
    shares = [k / n for k in range(n + 1)]
    ends = stats_source.agg(F.percentile_approx(order_col, shares, 10 * n)).first()[0]
    if ends is None:
        return BucketSpec()
    bounds = sorted({int(x) for x in ends[1:-1]})
    lows = [int(ends[0]), *bounds]
    ranges = math.ceil(buckets / n)
    widths = [max(1, math.ceil((high - low) / ranges)) for low, high in zip(lows, [*bounds, int(ends[-1]) + 1])]
    return BucketSpec(tuple(bounds), tuple(lows), tuple(widths), ranges)


@dataclass
class Bucketed:
    """Rows partitioned by (keys, bucket), plus the scan's windows."""
    df: DataFrame
    keys: list[str]
    order: list[str]
    spec: BucketSpec

    @property
    def part(self) -> list[str]:
        return [*self.keys, BUCKET]

    def within(self) -> Window:
        """Window over one key's rows inside one bucket, in scan order."""
        return Window.partitionBy(*self.part).orderBy(*self.order)

    def summarize(self, *aggs: Column) -> DataFrame:
        """Per-(key, bucket) aggregates of the partitioned rows.

        The hash of all columns keeps them in the summary's input, so that it
        is the same exchange as the main pass's and the source is read once.
        """
        summary = self.df.groupBy(*self.part).agg(*aggs, F.max(F.xxhash64(*self.df.columns)).alias("_row"))
        return summary.where(F.col("_row").isNotNull()).drop("_row")

    def over_buckets(self) -> Window:
        """Window over a key's summary rows ordered by bucket."""
        w = Window.orderBy(BUCKET)
        return Window.partitionBy(*self.keys).orderBy(BUCKET) if self.keys else w

    def attach(self, target: DataFrame, carry: DataFrame) -> DataFrame:
        """Join a per-(key, bucket) carry table onto ``target`` (null-safe)."""
        renamed = carry.select(*[F.col(c).alias(f"_c_{c}") for c in self.part],
                               *[c for c in carry.columns if c not in self.part])
        cond = reduce(lambda a, b: a & b,
                      [target[c].eqNullSafe(renamed[f"_c_{c}"]) for c in self.part])
        joined = target.join(renamed, cond, "left")
        return joined.drop(*[f"_c_{c}" for c in self.part])


def bucketize(df: DataFrame, keys: list[str], order: list[str],
              spec: BucketSpec) -> Bucketed:
    """Assign buckets on the first order column and partition by (keys, bucket).

    There are at least as many partitions as buckets, so a task sorts about one
    bucket's rows however many there are in all."""
    with_bucket = df.withColumn(BUCKET, spec.column(order[0]))
    return Bucketed(spread(with_bucket, spec.buckets, *keys, BUCKET), keys, order, spec)


def plan_buckets(df: DataFrame, keys: list[str], order: list[str],
                 stats_source: DataFrame | None = None,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Bucketed:
    source = stats_source if stats_source is not None else df.select(order[0])
    return bucketize(df, keys, order, bucket_spec(source, order[0], rows_per_bucket))
