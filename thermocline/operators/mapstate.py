"""Per-key maps kept from a log of put / remove / clear operations.

The final map does not need the log replayed row by row: an entry is present
when its last put-or-remove (by operation order) is a put and comes after the
key's last clear.  Both "last" values are built-in aggregates (``max`` and
``max_by``), partially aggregated before the shuffle, and repeated deliveries
of one operation collapse on their own because they carry the same order
value and content.  The result is also independent of the order in which the
operations are delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PUT, REMOVE, CLEAR = "put", "remove", "clear"


def normalized_op(op: Column) -> Column:
    """Operation name trimmed of surrounding white space, lower case."""
    return F.lower(F.regexp_replace(op, r"^\s+|\s+$", ""))


def map_registers(ops: DataFrame, key: str = "sensor", seq: str = "op_seq",
                  op: str = "op", entry_key: str = "entry_key",
                  entry_value: str = "entry_value") -> DataFrame:
    """Last-writer-wins registers of a key's map, one aggregation for batch
    and stream alike.

    Rows: (key, _is_clear, entry_key, _last struct<kind, value>, _last_seq).
    Put/remove rows with an entry name form one register per entry; clear
    rows form one register per key (entry_key null) holding the last clear.
    Everything else (get, unknown operations, null names) is ignored.
    """
    kind = normalized_op(F.col(op))
    relevant = ops.where((kind == CLEAR) | (kind.isin(PUT, REMOVE) & F.col(entry_key).isNotNull()))
    is_clear = kind == CLEAR
    return (relevant
            .select(key, is_clear.alias("_is_clear"),
                    F.when(~is_clear, F.col(entry_key)).alias(entry_key),
                    F.struct(kind.alias("kind"), F.col(entry_value).alias("value")).alias("_op"),
                    F.col(seq).alias("_seq"))
            .groupBy(key, "_is_clear", entry_key)
            .agg(F.max_by("_op", "_seq").alias("_last"), F.max("_seq").alias("_last_seq")))


def merged_registers(registers: DataFrame, key: str = "sensor", entry_key: str = "entry_key") -> DataFrame:
    """One register of each entry and key, the later write winning."""
    return (registers.groupBy(key, "_is_clear", entry_key)
            .agg(F.max_by("_last", "_last_seq").alias("_last"), F.max("_last_seq").alias("_last_seq")))


def maps_from_registers(registers: DataFrame, key: str = "sensor",
                        entry_key: str = "entry_key",
                        entry_value: str = "entry_value") -> DataFrame:
    """Entries present: the entry's last write is a put after the key's last
    clear."""
    clears = (registers.where(F.col("_is_clear"))
              .select(key, F.col("_last_seq").alias("_last_clear")))
    entries = registers.where(~F.col("_is_clear"))
    joined = entries.join(clears, on=key, how="left")
    present = (F.col("_last.kind") == PUT) & (
        F.col("_last_clear").isNull() | (F.col("_last_seq") > F.col("_last_clear")))
    return joined.where(present).select(key, entry_key,
                                        F.col("_last.value").alias(entry_value))


def final_maps(ops: DataFrame, key: str = "sensor", seq: str = "op_seq",
               op: str = "op", entry_key: str = "entry_key",
               entry_value: str = "entry_value") -> DataFrame:
    """One row per entry present after all operations: key, entry_key,
    entry_value (a put of null stores null).  get, unknown operations and
    put/remove without an entry name change nothing."""
    registers = map_registers(ops, key, seq, op, entry_key, entry_value)
    return maps_from_registers(registers, key, entry_key, entry_value)
