"""Typed readers for the raw input tables.

Every table is read with a declared schema (never inferred) and only the
columns a job asks for, so Parquet column pruning and filter pushdown reach
the scan.  ``base`` is the folder that holds one ``<name>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READING_LINES = T.StructType([
    T.StructField("line_seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

WORD_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

STATE_OPS = T.StructType([
    T.StructField("op_seq", T.LongType()),
    T.StructField("sensor", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("entry_key", T.StringType()),
    T.StructField("entry_value", T.DoubleType()),
    T.StructField("issued_at", T.TimestampType()),
])

SENSOR_TEMPS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("temp", T.DoubleType()),
])

SCHEMAS = {
    "reading_lines": READING_LINES,
    "topic_records": TOPIC_RECORDS,
    "word_lines": WORD_LINES,
    "state_ops": STATE_OPS,
    "sensor_temps": SENSOR_TEMPS,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one raw table with its declared schema, optionally pruned."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def stream_path(base: str, name: str) -> str:
    """Where the files of one table land: ``<name>.parquet``, a file or a folder
    of part files, or several numbered ``<name>-<n>.parquet``."""
    return f"{base.rstrip('/')}/{name}{{,-[0-9]*}}.parquet"


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one raw table landing under ``base``, in order of
    their modification, ``max_files_per_trigger`` at a time when given."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(base, name))
