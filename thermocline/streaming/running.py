"""Running results kept while rows stream in, in any order.

The order is cut into stretches of about equally many rows.  Every row is stored with
its result within its stretch, and every key with one total per stretch.  A micro-batch
reads and writes the stretches of its own rows only, so news at the end cost the same
however much came before.  A late row changes its own stretch; the results of all rows
behind it follow from the totals when the results are read.  A stretch that has
outgrown its size is cut when it is written anew.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from thermocline.operators.prefix import BucketSpec, bucket_spec
from thermocline.streaming.runner import StoredTable

STRETCH = "_stretch"
#: Rows of a stretch; it holds up to twice as many.  One task sorts a stretch of one
#: key, and one file holds a stretch of all keys.
STRETCH_ROWS = 1 << 22
#: Start of the first stretch.
LOWEST = -(1 << 63)


@dataclass(frozen=True)
class Running:
    """How to take a running result of type ``kind`` stretch by stretch.

    ``within`` gives it for each row of a window that holds a stretch of a key in
    order, ``total`` aggregates what later stretches need to know, ``carry`` puts the
    totals of a window of earlier stretches together, and ``join`` adds that to the
    result within the stretch.  The carry is null in a key's first stretch."""
    kind: str
    within: Callable[[WindowSpec], Column]
    total_kind: str
    total: Callable[[], Column]
    carry: Callable[[Column, WindowSpec], Column]
    join: Callable[[Column, Column], Column]


def position() -> Running:
    """1-based position of each row."""
    return Running("bigint", lambda w: F.row_number().over(w).cast("long"), "bigint", lambda: F.count(F.lit(1)),
                   lambda total, w: F.sum(total).over(w), lambda carry, within: F.coalesce(carry, F.lit(0)) + within)


def highest(value: Column, kind: str) -> Running:
    """The largest ``value`` so far, the row's own included."""
    return Running(kind, lambda w: F.max(value).over(w.rowsBetween(Window.unboundedPreceding, 0)), kind, lambda: F.max(value),
                   lambda total, w: F.max(total).over(w), lambda carry, within: F.greatest(carry, within))


def previous(value: str, kind: str, order: list[str]) -> Running:
    """``value``, which is never null, of the row before; null for the first."""
    return Running(kind, lambda w: F.lag(value).over(w), kind, lambda: F.max_by(value, F.struct(*order)),
                   lambda total, w: F.last(total).over(w), lambda carry, within: F.coalesce(within, carry))


class RunningTable:
    """Rows with ``columns`` (name: type) and a running result per ``keys`` (none:
    over all rows) by ``order``, whose first column is a whole number without nulls.
    A stretch is named by its lower end."""

    def __init__(self, path: str, columns: dict[str, str], keys: list[str], order: list[str], running: Running,
                 stretch_rows: int = STRETCH_ROWS):
        def table(name: str, of: dict[str, str]) -> StoredTable:
            schema = ", ".join(f"{column} {kind}" for column, kind in of.items())
            return StoredTable(f"{path}/{name}", schema, (STRETCH,), named_parts=True)

        self.columns, self.keys, self.order, self.running, self.stretch_rows = list(columns), keys, order, running, stretch_rows
        self.rows = table("rows", columns | {STRETCH: "bigint", "_within": running.kind})
        self.totals = table("totals", {key: columns[key] for key in keys} | {STRETCH: "bigint", "_total": running.total_kind})

    def _stretch(self, starts: list[int]) -> Column:
        """The last of the ascending ``starts`` at or before a row; the first for rows before it."""
        place = BucketSpec(tuple(starts[1:])).column(self.order[0])
        return F.get(F.array(*map(F.lit, starts)), place.cast("int")).cast("long")

    def _cuts(self, rows: DataFrame) -> set[int]:
        """Where to cut stretches that hold more than twice their number of rows."""
        full = [start for start, in rows.groupBy(STRETCH).count().where(F.col("count") > 2 * self.stretch_rows).select(STRETCH).collect()]
        if not full:
            return set()
        spec = bucket_spec(rows.where(F.col(STRETCH).isin(full)).select(self.order[0]), self.order[0], self.stretch_rows)
        return {*spec.bounds, *(low + k * width for low, width in zip(spec.lows, spec.widths) for k in range(1, spec.ranges))}

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Put the rows of a micro-batch in their places."""
        first, last = rows.agg(F.min(self.order[0]), F.max(self.order[0])).first()
        if first is None:
            return
        known = sorted(self.rows.known_parts(rows.sparkSession, batch_id) | {LOWEST})
        starts = known[bisect_right(known, first) - 1:bisect_right(known, last)]

        def place(stored: DataFrame, new: DataFrame) -> DataFrame:
            both = stored.drop("_within").unionByName(new)
            cuts = self._cuts(both)
            if cuts:
                both = both.withColumn(STRETCH, self._stretch(sorted({*starts, *cuts})))
            return both.withColumn("_within", self.running.within(Window.partitionBy(*self.keys, STRETCH).orderBy(*self.order)))

        touched = self.rows.merge(rows.select(*self.columns, self._stretch(starts).alias(STRETCH)), batch_id, place)
        changed = self.rows.read(rows.sparkSession, batch_id + 1, touched)
        totals = changed.groupBy(*self.keys, STRETCH).agg(self.running.total().alias("_total"))
        self.totals.merge(totals, batch_id, lambda _, new: new)

    def read(self, spark: SparkSession, out: str) -> DataFrame:
        """All rows so far with their result as ``out``."""
        earlier = Window.partitionBy(*self.keys).orderBy(STRETCH).rowsBetween(Window.unboundedPreceding, -1)
        carries = self.totals.read(spark).select(*self.keys, STRETCH, self.running.carry(F.col("_total"), earlier).alias("_carry"))
        return self.rows.read(spark).join(carries, [*self.keys, STRETCH], "left").select(
            *self.columns, self.running.join(F.col("_carry"), F.col("_within")).alias(out))
