"""Keyed alerts and timers over ordered readings.

* Jump alerts compare each reading with the key's previous one (bucketed
  scan, no per-key single task).
* Rising-temperature alerts are a small state machine per key.  Falling
  readings and silences of a whole interval reset it, so the readings are cut
  into *runs* there (a bucketed running count), runs are spread over tasks by
  (key, run), and each task searches its sorted runs in a stream of batches:
  no run is ever collected into memory, and a hot sensor's runs are spread
  over many tasks.
* Processing-time deadlines and event-time timers are lead / distinct
  computations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocline.operators.prefix import BUCKET, Bucketed
from thermocline.operators.rolling import previous_value, running_count
from thermocline.operators.watermarks import seconds_to_timestamp

# Initial "last temperature" of the rising-alert state: the smallest positive
# double, so a first reading of zero or below does not arm a timer.
SMALLEST_POSITIVE_DOUBLE = 4.9e-324


def jump_alerts(b: Bucketed, key: str, seq_cols: list[str], value: str = "temperature",
                threshold: float = 10.0) -> DataFrame:
    """Rows whose ``value`` differs from the key's previous one by at least
    ``threshold`` (either way): seq columns, key, previous, current.

    A NaN difference never alerts; an infinite one does.  Every reading is
    the next one's previous, whether or not it alerted.
    """
    return jumps_between(previous_value(b, value, "previous").withColumnRenamed(value, "current"), key, seq_cols, threshold)


def jumps_between(pairs: DataFrame, key: str, seq_cols: list[str], threshold: float = 10.0) -> DataFrame:
    """:func:`jump_alerts` from rows with the values ``previous`` and ``current``."""
    diff = F.abs(F.col("current") - F.col("previous"))
    hit = F.col("previous").isNotNull() & ~F.isnan(diff) & (diff >= F.lit(threshold))
    return pairs.where(hit).select(*seq_cols, key, "previous", "current")


@dataclass(frozen=True)
class Pairs:
    """Readings with the key's previous one: ``_at`` and ``_prev`` hold value
    ``v`` and time ``now`` in microseconds."""
    scan: Bucketed


def with_previous(b: Bucketed, key: str, now: str, value: str = "temperature") -> Pairs:
    timed = b.df.select(key, *b.order, BUCKET, F.struct(F.col(value).alias("v"), F.unix_micros(now).alias("now")).alias("_at"))
    return Pairs(Bucketed(previous_value(Bucketed(timed, b.keys, b.order, b.spec), "_at", "_prev"), b.keys, b.order, b.spec))


def jumps_of_pairs(pairs: Pairs, key: str, seq_cols: list[str], threshold: float = 10.0) -> DataFrame:
    """:func:`jump_alerts` from pairs that other alerts use too."""
    values = pairs.scan.df.withColumns({"previous": F.col("_prev.v"), "current": F.col("_at.v")})
    return jumps_between(values, key, seq_cols, threshold)


class _Runs:
    """Finds the alerts of sorted runs, batch by batch.

    A search over the times of each run leads from an armed deadline straight to
    the reading that it fires before, for all runs of a batch at once.  What is
    pending in the last run of a batch goes over to the next one.
    """

    def __init__(self, interval_us: int):
        self.interval, self.last, self.pending = interval_us, None, None

    def alerts(self, keys: np.ndarray, runs: np.ndarray, now: np.ndarray, rising: np.ndarray,
               falling: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(keys, times at which their deadlines were armed)."""
        n = len(keys)
        begins = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (runs[1:] != runs[:-1])]))
        ends = np.append(begins[1:], n)
        pending = np.zeros(len(begins), bool)
        armed = np.zeros(len(begins), np.int64)
        if self.pending is not None:
            if self.last == (keys[0], runs[0]):
                pending[0], armed[0] = True, self.pending
            else:
                yield np.array([self.last[0]], object), np.array([self.pending])
        times, rank = np.unique(now, return_inverse=True)
        places = np.repeat(np.arange(len(begins)), ends - begins) * (len(times) + 1) + rank
        risers = np.append(np.flatnonzero(rising), n)
        at, active = begins.copy(), np.arange(len(begins))
        while len(active):
            idle = active[~pending[active]]
            first = risers[np.searchsorted(risers, at[idle])]
            idle, first = idle[first < ends[idle]], first[first < ends[idle]]
            pending[idle], armed[idle], at[idle] = True, now[first], first + 1
            active = active[pending[active]]
            due = np.searchsorted(times, armed[active] + self.interval)
            reached = np.maximum(np.searchsorted(places, active * (len(times) + 1) + due), at[active])
            active, reached = active[reached < ends[active]], reached[reached < ends[active]]
            yield keys[begins[active]], armed[active].copy()
            pending[active], at[active] = False, reached
        # a fall ends a run and cancels; a run that ends without one fires
        left = np.flatnonzero(pending & ~falling[ends - 1])
        self.last, self.pending = (keys[-1], runs[-1]), None
        if len(left) and left[-1] == len(begins) - 1:
            self.pending, left = int(armed[-1]), left[:-1]
        yield keys[begins[left]], armed[left]


def _rising_fold(key: str, interval_us: int):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def frame(keys, armed):
            return pd.DataFrame({key: pd.Series(keys, dtype="object"), "_armed": np.asarray(armed, "int64")})

        state = _Runs(interval_us)
        for batch in batches:
            if len(batch):
                columns = (batch[c].to_numpy() for c in (key, "_run", "_now", "_rising", "_falling"))
                for keys, armed in state.alerts(*columns):
                    yield frame(keys, armed)
        if state.pending is not None:
            yield frame([state.last[0]], [state.pending])
    return fold


def rising_alerts(b: Bucketed, key: str, now: str, value: str = "temperature",
                  interval_seconds: int = 10,
                  initial: float = SMALLEST_POSITIVE_DOUBLE) -> DataFrame:
    """Alert when a key's value has not fallen for ``interval_seconds`` of
    processing time ``now``, which never runs back along the scan order.

    Per key, in scan order: before a reading, a set deadline at or before its
    ``now`` fires; a reading not below the last one arms a deadline
    ``now + interval`` when none is set; a reading below the last one cancels
    a set deadline; every reading becomes the last one (which starts at
    ``initial``); comparisons with NaN are false.  Deadlines still set at the
    end of input fire.  Output: key, armed_at, alert_at, interval_s.
    """
    return rising_alerts_of_pairs(with_previous(b, key, now, value), key, interval_seconds, initial)


def rising_alerts_of_pairs(pairs: Pairs, key: str, interval_seconds: int = 10,
                           initial: float = SMALLEST_POSITIVE_DOUBLE) -> DataFrame:
    """:func:`rising_alerts` from pairs that other alerts use too."""
    interval_us, b = interval_seconds * 1_000_000, pairs.scan
    v, p = F.col("_at.v"), F.coalesce(F.col("_prev.v"), F.lit(initial))
    comparable = ~F.isnan(v) & ~F.isnan(p)
    # whatever was pending has fired when a reading comes a whole interval later
    silent = F.coalesce(F.col("_at.now") - F.col("_prev.now") >= interval_us, F.lit(False))
    flagged = b.df.select(key, *b.order, BUCKET, F.col("_at.now").alias("_now"), (comparable & (v >= p)).alias("_rising"),
                               (comparable & (v < p)).alias("_falling"), silent.alias("_silent"))
    fb = Bucketed(flagged, b.keys, b.order, b.spec)
    cuts = running_count(fb, "_cuts", weight=F.col("_falling").cast("int") + F.col("_silent").cast("int"))
    # a falling reading closes its run: it is fire-checked, then cancels
    runs = cuts.select(key, *b.order, "_now", "_rising", "_falling",
                       (F.col("_cuts") - F.col("_falling").cast("long")).alias("_run"))
    ordered = (runs.repartition(key, "_run")
               .sortWithinPartitions(key, "_run", *b.order)
               .select(key, "_run", "_now", "_rising", "_falling"))
    fired = ordered.mapInPandas(_rising_fold(key, interval_us), f"`{key}` string, _armed long")
    return fired.select(key, F.timestamp_micros("_armed").alias("armed_at"),
                        F.timestamp_micros(F.col("_armed") + interval_us).alias("alert_at"),
                        F.lit(interval_seconds).cast("long").alias("interval_s"))


def next_value(b: Bucketed, value: str, out: str) -> DataFrame:
    """``value`` of the key's next row in scan order (null for its last).

    ``value`` must never be null: a null ``lead`` marks the last row of a
    bucket, which takes the first value of the key's next bucket instead.
    """
    order_struct = F.struct(*[F.col(c) for c in b.order])
    summary = b.summarize(F.min_by(F.col(value), order_struct).alias("_first"))
    carry = summary.select(*b.part, F.lead("_first").over(b.over_buckets()).alias("_carry_next"))
    return (b.attach(b.df, carry)
            .withColumn(out, F.coalesce(F.lead(value).over(b.within()), F.col("_carry_next")))
            .drop("_carry_next"))


def processing_time_deadlines(b: Bucketed, key: str, seq: str, now: str,
                              delay_seconds: int = 5) -> DataFrame:
    """Each reading arms a per-key timer ``now + delay``; the key's next
    reading cancels it if it arrives strictly before the deadline (a timer
    due at that instant fires first).  A timer nobody cancels fires at its
    deadline, also at the end of input.

    Output per reading: key, seq, armed_at, deadline, cancelled_at (the
    cancelling reading's time, or null), fired.
    """
    df = next_value(b, now, "_next_now")
    deadline = F.col(now) + F.make_interval(secs=F.lit(delay_seconds))
    cancelled = F.col("_next_now").isNotNull() & (F.col("_next_now") < deadline)
    return df.select(key, seq, F.col(now).alias("armed_at"), deadline.alias("deadline"),
                     F.when(cancelled, F.col("_next_now")).alias("cancelled_at"),
                     (~cancelled).alias("fired"))


def event_time_timer_fires(readings: DataFrame, key: str, seconds: str,
                           delay_seconds: int = 10) -> DataFrame:
    """Distinct (key, event time + delay): each registered timer fires once."""
    fire = F.try_add(F.col(seconds), F.lit(delay_seconds).cast("long"))
    return (readings.select(key, fire.alias("_fire_s")).distinct()
            .select(key, seconds_to_timestamp(F.col("_fire_s")).alias("fire_time")))


