"""Readings as named tables, and the table / SQL forms of the same queries.

Catalyst plans the table-operation form and the SQL form identically, so
the pairs below are interchangeable; both exist because jobs are written
both ways.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# SQL forms over a registered readings table with columns (id, timestamp, temp).
SELECT_WHERE_SQL = "SELECT id, temp FROM {table} WHERE id = '{sensor}'"
GROUP_COUNT_AVG_SQL = ("SELECT id, count(id) AS cnt, avg(temp) AS avgTemp "
                       "FROM {table} GROUP BY id")


def register_readings(readings: DataFrame, name: str, temperature_as: str = "temp") -> DataFrame:
    """Expose readings as a temporary view ``name`` (id, timestamp, temp).

    Works for batch and streaming frames alike."""
    view = readings.select("id", "timestamp", F.col("temperature").alias(temperature_as))
    view.createOrReplaceTempView(name)
    return view


def select_where(table: DataFrame, sensor: str, temperature: str = "temperature") -> DataFrame:
    """id and temperature of one sensor (exact, case-sensitive); duplicates kept."""
    return table.select("id", temperature).where(F.col("id") == F.lit(sensor))


def sql_select_where(spark: SparkSession, table: str, sensor: str) -> DataFrame:
    return spark.sql(SELECT_WHERE_SQL.format(table=table, sensor=sensor.replace("'", "''")))


def group_count_avg(table: DataFrame, temperature: str = "temperature") -> DataFrame:
    """Per id: count and mean temperature (NaN if any is NaN)."""
    return table.groupBy("id").agg(F.count("id").alias("cnt"), F.avg(temperature).alias("avgTemp"))


def sql_group_count_avg(spark: SparkSession, table: str) -> DataFrame:
    return spark.sql(GROUP_COUNT_AVG_SQL.format(table=table))


def approx_quantiles(readings: DataFrame, key: str = "id", value: str = "temperature",
                     accuracy: int = 10_000) -> DataFrame:
    """Per key: exact count and approximate median and 95th percentile of the
    finite values.  ``percentile_approx`` is a mergeable sketch, so a hot key
    is summarised per task before the shuffle; ``accuracy`` 10 000 keeps the
    rank error far below 1% of the count."""
    v = F.col(value)
    finite = readings.where(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    q = F.percentile_approx(value, [0.5, 0.95], accuracy)
    return (finite.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(key, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))
