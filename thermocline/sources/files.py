"""Text-file sources: lines in batch, lines as a stream, and headerless CSV
reading files registered as a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.operators.parsing import with_parsed


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``) of the text files under ``path``; only a
    line feed ends a line."""
    return spark.read.option("lineSep", "\n").text(path)


def stream_text_lines(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of text files landing under ``path``, as a stream; run with
    an ``availableNow`` trigger to read the files present once and stop."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path)


def register_reading_csv(lines: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Register headerless ``id,timestamp,temp`` lines as table ``name`` with
    the declared schema (id STRING, timestamp BIGINT, temp DOUBLE).

    Lines are parsed with the reading rules rather than a CSV reader's
    lenient ones; lines that do not parse are returned as the quarantine
    output instead of failing the job.  Returns (table, quarantine).
    """
    parsed = with_parsed(lines)
    table = (parsed.where(F.col("_reading").isNotNull())
             .select(F.col("_reading.id").alias("id"),
                     F.col("_reading.timestamp").alias("timestamp"),
                     F.col("_reading.temperature").alias("temp")))
    table.createOrReplaceTempView(name)
    quarantine = parsed.where(F.col("_reading").isNull()).drop("_reading")
    return table, quarantine
