"""Message-broker sink: publish text values to a topic (at-least-once)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def publish(stream: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
            value: str = "value") -> StreamingQuery:
    """Publish the ``value`` column, unkeyed, to ``topic``.  The checkpoint
    tracks source offsets; after a failure the last micro-batch may be sent
    again, so consumers may see exact duplicates (at-least-once)."""
    return (stream.selectExpr(f"CAST(`{value}` AS STRING) AS value").writeStream
            .format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start())


def publish_batch(rows: DataFrame, bootstrap_servers: str, topic: str, value: str = "value") -> None:
    """Publish the ``value`` column of one micro-batch, unkeyed, to ``topic``."""
    (rows.selectExpr(f"CAST(`{value}` AS STRING) AS value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
