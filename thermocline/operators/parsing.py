"""Turning raw ``id,timestamp,temperature`` lines into typed readings.

A line is valid when, after splitting at commas and dropping trailing empty
fields, it has at least three fields, the second is an optionally signed
integer that fits BIGINT and the third a decimal / exponent number, ``NaN``
or a signed ``Infinity`` (both after trimming spaces, tabs and carriage
returns).  Fields after the third are ignored; the id is kept exactly as
written.  A bad line never fails a job: it is routed to a quarantine output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.functions.numbers import parse_bigint, parse_double
from thermocline.functions.text import first_field, split_dropping_trailing_empty

READING_COLUMNS = ["id", "timestamp", "temperature"]


def reading_struct(value: Column) -> Column:
    """Parse one line into ``struct(id, timestamp, temperature)``, or null.

    One ``split`` with limit 4 yields the first three fields (the fourth
    element holds any rest, which is ignored).  Dropping trailing empty
    fields cannot change a line whose third field is non-empty, and an empty
    third field is invalid anyway, so no other splitting is needed.
    """
    parts = F.split(value, ",", 4)
    ts = parse_bigint(F.try_element_at(parts, F.lit(2)))
    temp = parse_double(F.try_element_at(parts, F.lit(3)))
    ok = (F.size(parts) >= 3) & ts.isNotNull() & temp.isNotNull()
    return F.when(ok, F.struct(F.try_element_at(parts, F.lit(1)).alias("id"),
                               ts.alias("timestamp"), temp.alias("temperature")))


def with_parsed(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add a nullable ``_reading`` struct column (null for invalid lines)."""
    return lines.withColumn("_reading", reading_struct(F.col(value_col)))


def parse_lines(lines: DataFrame, keep: list[str] | None = None,
                value_col: str = "value") -> DataFrame:
    """Valid lines as typed readings: ``keep`` columns plus id, timestamp,
    temperature.  Invalid lines are dropped here; see :func:`reject_lines`."""
    keep = keep if keep is not None else ["line_seq"]
    # a step for the split and one for its fields: each is evaluated once
    parts = lines.select(*keep, F.split(value_col, ",", 4).alias("_parts"))
    field = [F.get("_parts", F.lit(k)) for k in range(3)]
    return (parts.select(*keep, field[0].alias("id"), parse_bigint(field[1]).alias("timestamp"),
                         parse_double(field[2]).alias("temperature"))
            .where(F.col("timestamp").isNotNull() & F.col("temperature").isNotNull()))


def reject_lines(lines: DataFrame, keep: list[str] | None = None,
                 value_col: str = "value") -> DataFrame:
    """The lines :func:`parse_lines` finds invalid, unchanged."""
    keep = keep if keep is not None else ["line_seq", value_col]
    return (with_parsed(lines, value_col)
            .where(F.col("_reading").isNull())
            .select(*keep))


def split_valid_invalid(lines: DataFrame, keep: list[str] | None = None,
                        value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Both outputs of one parse: (readings, quarantined lines)."""
    return (parse_lines(lines, keep, value_col),
            reject_lines(lines, None if keep is None else keep + [value_col], value_col))


def validation_report(lines: DataFrame, group_col: str = "source",
                      line_no_col: str = "line_no",
                      value_col: str = "value") -> DataFrame:
    """Per source: lines, valid, invalid and the first invalid line number.

    A single aggregation with map-side partial aggregation, so a source that
    holds a large share of the lines does not concentrate work in one task.
    """
    parsed = with_parsed(lines.select(group_col, line_no_col, value_col), value_col)
    bad = F.col("_reading").isNull()
    return (parsed.groupBy(group_col)
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(~bad, F.lit(1))).alias("valid"),
                 F.min(F.when(bad, F.col(line_no_col))).alias("first_bad_line"))
            .select(group_col, "lines", "valid",
                    (F.col("lines") - F.col("valid")).alias("invalid"),
                    "first_bad_line"))


def line_lengths(lines: DataFrame) -> DataFrame:
    """Length of each raw line in Unicode code points, untrimmed."""
    return lines.select("line_seq", F.length("value").alias("length"))


def line_fields(lines: DataFrame) -> DataFrame:
    """One row per comma-separated field of each raw line (1-based ``pos``)."""
    fields = split_dropping_trailing_empty(F.col("value"), ",")
    return (lines.select("line_seq", F.posexplode(fields).alias("pos", "field"))
            .select("line_seq", (F.col("pos") + 1).cast("int").alias("pos"), "field"))


def drop_key_lines(lines: DataFrame, excluded_id: str = "sensor_1") -> DataFrame:
    """Drop the lines whose text before the first comma is exactly
    ``excluded_id``; every other line, valid or not, passes unchanged."""
    return lines.where(first_field(F.col("value"), ",") != F.lit(excluded_id))
