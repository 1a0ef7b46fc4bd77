"""Message-broker sources: the ``sensor`` topic as a stream of Kafka records.

``kafka_stream`` subscribes to a live topic (needs the Kafka connector on
the classpath).  ``topic_replay_stream`` replays a table of Kafka-shaped rows
(key, value, topic, partition, offset, timestamp, timestampType) as a file
stream, which is how recorded topic data is reprocessed and how the jobs are
tested.  Both give the same columns, so every downstream step is shared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.operators.parsing import reading_struct
from thermocline.sources.tables import stream_table

SENSOR_TOPIC = "sensor"


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str = SENSOR_TOPIC,
                 starting_offsets: str = "latest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topic``.  Offsets are tracked in the query checkpoint,
    so a restarted query resumes where it stopped (not at ``latest``)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def topic_replay_stream(spark: SparkSession, folder: str, table: str = "topic_records",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay recorded topic rows stored as Parquet under ``folder``."""
    return stream_table(spark, folder, table, max_files_per_trigger)


def of_topic(records: DataFrame, topic: str = SENSOR_TOPIC) -> DataFrame:
    return records.where(F.col("topic") == F.lit(topic))


def body_text(value: Column) -> Column:
    """Message body as text, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def message_reading(value: Column) -> Column:
    """Parsed reading struct of a message body, or null when the body is
    null, not valid UTF-8 or not a valid reading line."""
    text = value.cast("string")
    return F.when(value.isNotNull() & F.is_valid_utf8(text), reading_struct(text))


def parse_messages(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid readings with partition and offset, quarantined messages)."""
    tagged = records.withColumn("_reading", message_reading(F.col("value")))
    valid = (tagged.where(F.col("_reading").isNotNull())
             .select("partition", "offset", "_reading.*"))
    rejected = (tagged.where(F.col("_reading").isNull())
                .select("partition", "offset", "value"))
    return valid, rejected
