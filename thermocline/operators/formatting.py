"""Rendering readings as text messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermocline.functions.numbers import java_double_string


def reading_message(id_col: str = "id", ts_col: str = "timestamp",
                    temp_col: str = "temperature") -> Column:
    """``SensorReading{id='ID', timestamp=TS, temperature=T}``: the id as is,
    the timestamp as a decimal integer and the temperature as the shortest
    round-trip decimal in Java layout."""
    return F.concat(F.lit("SensorReading{id='"), F.col(id_col),
                    F.lit("', timestamp="), F.col(ts_col).cast("string"),
                    F.lit(", temperature="), java_double_string(F.col(temp_col)),
                    F.lit("}"))
