"""In-memory and generated reading sources.

``readings_from_rows`` and ``values_from_elements`` turn small driver-side
lists into typed DataFrames (for examples and tests).  ``generated_readings``
simulates sensors at scale: rows come from ``spark.range`` (batch) or the
``rate`` source (stream), so generation is spread over all executors, and
each temperature is a deterministic function of the row number, so a
re-executed task regenerates the same values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

READING_DDL = "id string, timestamp bigint, temperature double"


def readings_from_rows(spark: SparkSession, rows: list[tuple[str, int, float]]) -> DataFrame:
    """Typed readings from (id, timestamp, temperature) tuples."""
    return spark.createDataFrame(rows, READING_DDL)


def values_from_elements(spark: SparkSession, *values: int) -> DataFrame:
    """One integer column ``value`` from the given elements."""
    return spark.createDataFrame([(v,) for v in values], "value int")


def _unit_uniform(n: Column, salt: int) -> Column:
    """A uniform (0, 1) number derived from the row number by hashing."""
    h = F.pmod(F.xxhash64(n, F.lit(salt)), F.lit(1 << 52)).cast("double")
    return (h + F.lit(0.5)) / F.lit(float(1 << 52))


def gaussian(n: Column, seed: int = 0) -> Column:
    """A standard normal number per row number (Box-Muller over two hashes),
    independent of how rows are partitioned."""
    u1, u2 = _unit_uniform(n, 2 * seed + 1), _unit_uniform(n, 2 * seed + 2)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def sensor_rows(n: Column, start_seconds: int, sensors: int, seed: int) -> list[Column]:
    """Row ``n`` is tick ``n // sensors`` of sensor ``n % sensors + 1``."""
    return [F.concat(F.lit("sensor_"), (F.pmod(n, F.lit(sensors)) + 1).cast("string")).alias("id"),
            (F.lit(start_seconds) + F.floor(n / F.lit(sensors))).cast("bigint").alias("timestamp"),
            gaussian(n, seed).alias("temperature")]


def generated_readings(spark: SparkSession, ticks: int, sensors: int = 10,
                       start_seconds: int = 0, seed: int = 0) -> DataFrame:
    """``ticks`` rounds of one reading per sensor, one second apart, with
    standard normal temperatures."""
    n = F.col("id")
    return spark.range(ticks * sensors).select(*sensor_rows(n, start_seconds, sensors, seed))


def generated_reading_stream(spark: SparkSession, sensors: int = 10, seed: int = 0,
                             rows_per_second: int | None = None) -> DataFrame:
    """A live stream of generated readings (``rate`` source): each second,
    ``sensors`` rows by default, stamped with the row's generation second."""
    rate = (spark.readStream.format("rate")
            .option("rowsPerSecond", str(rows_per_second or sensors)).load())
    n = F.col("value")
    cols = sensor_rows(n, 0, sensors, seed)
    return rate.select(cols[0], F.unix_seconds("timestamp").alias("timestamp"), cols[2])
