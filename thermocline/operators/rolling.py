"""Per-key running results that depend on arrival order.

Every function takes a :class:`~thermocline.operators.prefix.Bucketed` input
(rows partitioned by key and order-range bucket) and emits one row per input
row.  Comparisons follow Spark's double ordering, in which ``NaN`` ranks above
every number and equals itself, so a running maximum becomes and stays NaN
once a NaN arrives.  Ties always go to the earlier row by putting the
(negated) order columns into the compared struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermocline.operators.prefix import BUCKET, Bucketed

_UNB = Window.unboundedPreceding


def _prev_frame(b: Bucketed) -> Window:
    return b.over_buckets().rowsBetween(_UNB, -1)


def running_count(b: Bucketed, out: str = "n", weight: Column | None = None) -> DataFrame:
    """1-based position of each row within its key, or with ``weight`` the sum
    of that whole number over the rows up to and including this one."""
    one = F.lit(1) if weight is None else weight
    summary = b.summarize(F.sum(one).alias("_cnt"))
    carry = summary.select(*b.part, F.coalesce(F.sum("_cnt").over(_prev_frame(b)),
                                               F.lit(0)).cast("long").alias("_carry_n"))
    running = F.sum(one).over(b.within().rowsBetween(_UNB, 0))
    return (b.attach(b.df, carry)
            .withColumn(out, (F.col("_carry_n") + running).cast("long"))
            .drop("_carry_n"))


def running_maxima(b: Bucketed, values: dict[str, str]) -> DataFrame:
    """Add the largest value of the key so far (NaN wins, nulls don't count) of
    each column in ``values`` under the name given there."""
    summary = b.summarize(*[F.max(value).alias(f"_mx{out}") for value, out in values.items()])
    carry = summary.select(*b.part, *[F.max(f"_mx{out}").over(_prev_frame(b)).alias(f"_carry{out}") for out in values.values()])
    w = b.within().rowsBetween(_UNB, 0)
    return (b.attach(b.df, carry)
            .withColumns({out: F.greatest(F.col(f"_carry{out}"), F.max(value).over(w)) for value, out in values.items()})
            .drop(*[f"_carry{out}" for out in values.values()]))


def running_max(b: Bucketed, value: str, out: str) -> DataFrame:
    """Largest ``value`` of the key so far (NaN wins)."""
    return running_maxima(b, {value: out})


def running_max_with_first(b: Bucketed, value: str, first: str, out: str, first_out: str) -> DataFrame:
    """Largest ``value`` of the key so far (NaN wins), and ``first`` of the key's
    first row, which is never null, from one summary."""
    earliest = F.min(F.struct(*[F.col(c) for c in b.order], F.col(first).alias("_v")))
    summary = b.summarize(F.max(value).alias("_mx"), earliest.alias("_first"))
    carry = summary.select(*b.part, F.max("_mx").over(_prev_frame(b)).alias("_carry_mx"),
                           F.min("_first").over(_prev_frame(b))["_v"].alias("_carry_first"))
    w = b.within().rowsBetween(_UNB, 0)
    return (b.attach(b.df, carry)
            .withColumns({out: F.greatest(F.col("_carry_mx"), F.max(value).over(w)),
                          first_out: F.coalesce(F.col("_carry_first"), F.first(first).over(w))})
            .drop("_carry_mx", "_carry_first"))


def running_best(b: Bucketed, value: str, payload: list[str], out: str = "_best") -> DataFrame:
    """The whole row with the highest ``value`` so far per key, earlier row
    winning ties, as struct ``out`` with fields ``value`` and ``payload``.

    Order columns are negated inside the compared struct so the smallest
    order wins among equal values.
    """
    best = F.struct(F.col(value).alias("_v"),
                    *[(-F.col(c)).alias(f"_neg_{c}") for c in b.order],
                    *[F.col(c).alias(c) for c in payload])
    summary = b.summarize(F.max(best).alias("_bmx"))
    carry = summary.select(*b.part, F.max("_bmx").over(_prev_frame(b)).alias("_carry_best"))
    running = F.max(best).over(b.within().rowsBetween(_UNB, 0))
    return (b.attach(b.df, carry)
            .withColumn(out, F.greatest(F.col("_carry_best"), running))
            .drop("_carry_best"))


def previous_value(b: Bucketed, value: str, out: str, df: DataFrame | None = None) -> DataFrame:
    """``value`` of the key's immediately preceding row (null for its first)."""
    order_struct = F.struct(*[F.col(c) for c in b.order])
    summary = b.summarize(F.max_by(F.col(value), order_struct).alias("_last"))
    carry = summary.select(*b.part, F.lag("_last").over(b.over_buckets()).alias("_carry_prev"))
    w = b.within()
    target = b.df if df is None else df
    return (b.attach(target, carry)
            .withColumn(out, F.when(F.row_number().over(w) == 1, F.col("_carry_prev"))
                        .otherwise(F.lag(value).over(w)))
            .drop("_carry_prev"))


def _with_tails(b: Bucketed, value: str, cap: int, counted: bool) -> DataFrame:
    """Rows with ``_inside``, the last values of their bucket up to and including
    their own (at most ``cap``), and ``_carry_tail``, the last ``cap - 1`` values
    of the key before the bucket, oldest first; with ``counted`` also the row's
    position ``_k`` within the key."""
    w = b.within()
    order = F.struct(*[F.col(c) for c in b.order])
    # the last values of a bucket are the largest by order of its rows
    inside = F.collect_list(F.col(value).cast("double")).over(w.rowsBetween(-(cap - 1), 0))
    rows = b.df.select("*", inside.alias("_inside"), F.row_number().over(w).alias("_k"))
    tails = rows.groupBy(*b.part).agg(F.max_by("_inside", order).alias("_tail"), F.max("_k").alias("_n"))
    # each non-empty bucket holds at least one row, so the previous `cap`
    # buckets hold at least `cap` values
    flat = F.flatten(F.collect_list("_tail").over(b.over_buckets().rowsBetween(-cap, -1)))
    carry = tails.select(*b.part, F.slice(flat, F.greatest(F.size(flat) - cap + 2, F.lit(1)), cap).alias("_carry_tail"),
                         F.coalesce(F.sum("_n").over(_prev_frame(b)), F.lit(0)).alias("_before"))
    joined = b.attach(rows, carry)
    return joined.withColumn("_k", F.col("_k") + F.col("_before")).drop("_before") if counted else joined.drop("_k", "_before")


def _last(values: Column, n: int | Column) -> Column:
    return F.slice(values, F.greatest(F.size(values) - n + 1, F.lit(1)), F.lit(n) if isinstance(n, int) else n)


def recent_history(b: Bucketed, value: str, cap: int, out: str = "history") -> DataFrame:
    """Up to ``cap`` earlier values of the key, oldest first, excluding the
    current row.  Memory per row and per bucket summary is bounded by ``cap``."""
    if cap <= 0:
        return b.df.withColumn(out, F.array().cast("array<double>"))
    rows = _with_tails(b, value, cap + 1, counted=False)
    both = F.concat("_carry_tail", "_inside")
    earlier = F.slice(both, F.lit(1), F.size(both) - 1)
    return rows.withColumn(out, _last(earlier, cap)).drop("_inside", "_carry_tail")


def history_after_tails(b: Bucketed, value: str, cap: int, tails: DataFrame, out: str = "history") -> tuple[DataFrame, DataFrame]:
    """:func:`recent_history` of rows that follow earlier ones, of which only the
    last values of each key are known (``tails``: key, tail), and the tails after
    these rows.  Only a key's first ``cap`` rows look at the tails."""
    key, order = b.keys[0], F.struct(*b.order)
    rows = recent_history(b, value, cap, out)
    begins = F.size(out) < cap
    known = tails.select(F.col(key).alias("_key"), F.col("tail").alias("_tail"))
    first = rows.where(begins).join(known, F.col(key).eqNullSafe(F.col("_key")), "left").withColumn(
        out, F.when(F.col("_tail").isNull(), F.col(out)).otherwise(_last(F.concat("_tail", out), cap))).drop("_key", "_tail")
    found = first.unionByName(rows.where(~begins))
    last = found.groupBy(key).agg(F.max_by(_last(F.concat(out, F.array(value)), cap), order).alias("tail"))
    return found, last


def sliding_count_average(b: Bucketed, value: str, size: int, slide: int,
                          k_out: str = "k", out: str = "avg_temp") -> DataFrame:
    """Every ``slide``-th row of a key: the mean of its last ``size`` values
    (fewer at the start).  Rows between firings are dropped."""
    rows = _with_tails(b, value, size, counted=True).where(F.col("_k") % slide == 0)
    window_values = _last(F.concat("_carry_tail", "_inside"), size)
    total = F.aggregate(window_values, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return (rows.withColumn(out, total / F.size(window_values))
            .withColumn(k_out, F.col("_k").cast("long")).drop("_k", "_inside", "_carry_tail"))


def running_count_sum(b: Bucketed, value: str) -> DataFrame:
    """Adds ``_cnt`` (rows so far), ``_sum`` (sum so far) and ``_sum_before``
    (sum of the earlier rows) per key."""
    summary = b.summarize(F.count(b.order[0]).alias("_c"), F.sum(value).alias("_s"))
    prev = _prev_frame(b)
    carry = summary.select(*b.part,
                           F.coalesce(F.sum("_c").over(prev), F.lit(0)).alias("_carry_c"),
                           F.coalesce(F.sum("_s").over(prev), F.lit(0.0)).alias("_carry_s"))
    w = b.within()
    return (b.attach(b.df, carry)
            .withColumn("_cnt", (F.col("_carry_c") + F.row_number().over(w)).cast("long"))
            .withColumn("_sum", F.col("_carry_s") + F.sum(value).over(w.rowsBetween(_UNB, 0)))
            .withColumn("_sum_before", F.col("_carry_s") + F.coalesce(
                F.sum(value).over(w.rowsBetween(_UNB, -1)), F.lit(0.0)))
            .drop("_carry_c", "_carry_s"))


def count_avg_changelog(b: Bucketed, key: str, value: str, seq_col: str) -> DataFrame:
    """Retract/add messages of the per-key (count, mean) table.

    A key's first row adds its row; every later row retracts the previous
    row (``msg_no`` 1, ``is_add`` false) and adds the new one (``msg_no`` 2).
    """
    df = running_count_sum(b, value)
    new_row = F.struct(F.lit(True).alias("is_add"), F.col("_cnt").alias("cnt"),
                       (F.col("_sum") / F.col("_cnt")).alias("avg_temp"))
    old_row = F.struct(F.lit(False).alias("is_add"), (F.col("_cnt") - 1).alias("cnt"),
                       (F.col("_sum_before") / (F.col("_cnt") - 1)).alias("avg_temp"))
    msgs = F.when(F.col("_cnt") == 1, F.array(new_row)).otherwise(F.array(old_row, new_row))
    return (df.select(seq_col, key, F.posexplode(msgs).alias("_pos", "_m"))
            .select(seq_col, (F.col("_pos") + 1).cast("int").alias("msg_no"),
                    F.col("_m.is_add").alias("is_add"), key,
                    F.col("_m.cnt").alias("cnt"), F.col("_m.avg_temp").alias("avg_temp")))


__all__ = ["running_count", "running_max", "running_maxima", "running_max_with_first", "running_best",
           "previous_value", "recent_history", "history_after_tails", "sliding_count_average",
           "running_count_sum", "count_avg_changelog", "BUCKET"]
