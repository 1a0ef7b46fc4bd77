"""Streaming jobs over the ``sensor`` topic.

Each job reads the topic as a stream (here a replay of recorded topic rows under
``base``; in production :func:`thermocline.sources.topic.kafka_stream`), works on
the messages that are there, and returns its stored result.  Run again with the
same ``paths``, it goes on from its checkpoint.

Results that depend on the order of messages are taken by offset and then
partition, over the stored readings or stretch by stretch.  So they don't depend on
how the stream was cut or in which order partitions were read, and a sensor with
very many messages is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.operators import alerts, rolling
from thermocline.operators.formatting import reading_message
from thermocline.operators.prefix import Bucketed, plan_buckets
from thermocline.operators.watermarks import exact, lateness_flags, with_max_seen
from thermocline.plans.readings import (EVENT_WINDOW_SECONDS, JUMP_THRESHOLD, WATERMARK_DELAY_SECONDS, coldest_per_window,
                                        last_finite_per_id, upsert_last_values)
from thermocline.sinks import kafka
from thermocline.sources import topic as topic_src
from thermocline.sources.tables import read_table
from thermocline.streaming import runner
from thermocline.streaming.runner import StoredTable, StreamPaths
from thermocline.streaming.running import STRETCH_ROWS, Running, RunningTable, highest, previous

ARRIVAL_ORDER = ["offset", "partition"]
READINGS = "partition int, offset bigint, received_at timestamp, id string, timestamp bigint, temperature double"
PUBLISHED_TOPIC = "sinktest"


def sensor_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return topic_src.of_topic(topic_src.topic_replay_stream(spark, base, max_files_per_trigger=max_files_per_trigger))


def with_quarantine(paths: StreamPaths, use: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that sets messages without a reading aside and
    hands the others to ``use``: partition, offset and the reading."""
    return runner.idempotent_batch_writer(
        {"quarantine": lambda b: b.where(F.col("_reading").isNull()).select("partition", "offset", "value")}, paths,
        also=lambda b, batch_id: use(b.where(F.col("_reading").isNotNull()).select("partition", "offset", "_reading.*"), batch_id))


def stored_readings(spark: SparkSession, base: str, job: str, paths: StreamPaths | None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse new messages into the job's ``readings`` and ``quarantine`` tables,
    once per micro-batch, and return all readings so far."""
    paths = paths or runner.new_paths(spark, job)
    records = sensor_stream(spark, base, max_files_per_trigger).withColumn("_reading", topic_src.message_reading(F.col("value")))
    writer = runner.idempotent_batch_writer({
        "readings": lambda b: b.where(F.col("_reading").isNotNull()).select(
            "partition", "offset", F.col("timestamp").alias("received_at"), "_reading.*"),
        "quarantine": lambda b: b.where(F.col("_reading").isNull()).select("partition", "offset", "value"),
    }, paths)
    runner.run_foreach_batch(records, writer, paths.checkpoint)
    return runner.read_batches(spark, paths.output("readings"), READINGS)


def _scan(readings: DataFrame, *columns: str, keys: tuple[str, ...] = ("id",)) -> Bucketed:
    return plan_buckets(readings.select(*ARRIVAL_ORDER, *columns), list(keys), ARRIVAL_ORDER)


def topic_sensor_messages(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    paths = paths or runner.new_paths(spark, "topic_sensor_messages")
    messages = sensor_stream(spark, base, max_files_per_trigger).select(
        "partition", "offset", topic_src.body_text(F.col("value")).alias("value"))
    runner.run_to_files(messages, paths.output(), paths.checkpoint)
    return spark.read.schema("partition int, offset bigint, value string").parquet(paths.output())


def topic_parse_readings_stream(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    readings = stored_readings(spark, base, "topic_parse_readings_stream", paths, max_files_per_trigger)
    return readings.select("partition", "offset", "id", "timestamp", "temperature")


def topic_reformat_to_topic(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                            max_files_per_trigger: int | None = None, bootstrap_servers: str | None = None) -> DataFrame:
    """Parse messages, render each reading as its record text and publish it to
    ``sinktest`` where ``bootstrap_servers`` names a broker.  What was published
    is stored too, and returned."""
    paths = paths or runner.new_paths(spark, "topic_reformat_to_topic")
    records = sensor_stream(spark, base, max_files_per_trigger).withColumn("_reading", topic_src.message_reading(F.col("value")))
    store = runner.idempotent_batch_writer({
        "published": lambda b: b.where(F.col("_reading").isNotNull()).select("_reading.*").select(reading_message().alias("value")),
        "quarantine": lambda b: b.where(F.col("_reading").isNull()).select("partition", "offset", "value"),
    }, paths)

    def publish(batch: DataFrame, batch_id: int) -> None:
        store(batch, batch_id)
        if bootstrap_servers:
            sent = batch.sparkSession.read.schema("value string").parquet(f"{paths.output('published')}/{runner.BATCH_ID}={batch_id}")
            kafka.publish_batch(sent, bootstrap_servers, PUBLISHED_TOPIC)

    runner.run_foreach_batch(records, publish, paths.checkpoint)
    return runner.read_batches(spark, paths.output("published"), "value string")


def topic_group_count_avg_stream(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Count and mean per sensor as streaming state; every micro-batch puts the
    rows that it changed into the current table."""
    paths = paths or runner.new_paths(spark, "topic_group_count_avg_stream")
    valid, _ = topic_src.parse_messages(sensor_stream(spark, base, max_files_per_trigger))
    counts = valid.groupBy("id").agg(F.count("id").alias("cnt"), F.avg("temperature").alias("avgTemp"))
    current = StoredTable(paths.output("current"), "id string, cnt bigint, avgTemp double", ("id",), runner.TABLE_PARTS)
    runner.run_foreach_batch(counts, lambda batch, batch_id: current.merge(batch, batch_id, runner.replace_by_key(["id"])),
                             paths.checkpoint, output_mode="update")
    return current.read(spark)


def running_results(spark: SparkSession, base: str, paths: StreamPaths, out: str, running: Running,
                    max_files_per_trigger: int | None, stretch_rows: int) -> DataFrame:
    """Put new readings in their places among their sensor's stored ones, and return
    all with their running result as ``out``."""
    columns = {"partition": "int", "offset": "bigint", "id": "string", "timestamp": "bigint", "temperature": "double"}
    table = RunningTable(paths.output("running"), columns, ["id"], ARRIVAL_ORDER, running, stretch_rows)
    records = sensor_stream(spark, base, max_files_per_trigger).withColumn("_reading", topic_src.message_reading(F.col("value")))
    runner.run_foreach_batch(records, with_quarantine(paths, table.add), paths.checkpoint)
    return table.read(spark, out)


def topic_rolling_max_by_stream(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                                max_files_per_trigger: int | None = None, stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """The warmest reading of its sensor so far for every message, the earlier one of
    equal ones.  Run again, it reads the new messages and their stretches of the order."""
    paths = paths or runner.new_paths(spark, "topic_rolling_max_by_stream")
    warmest = F.struct(F.col("temperature"), (-F.col("offset")).alias("back"), (-F.col("partition")).alias("back_partition"), F.col("timestamp"))
    kind = "struct<temperature:double,back:bigint,back_partition:int,timestamp:bigint>"
    best = running_results(spark, base, paths, "best", highest(warmest, kind), max_files_per_trigger, stretch_rows)
    return best.select("partition", "offset", "id", (-F.col("best.back_partition")).alias("best_partition"),
                       (-F.col("best.back")).alias("best_offset"), "best.timestamp", "best.temperature")


def topic_jump_alert_stream(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                            max_files_per_trigger: int | None = None, stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """Jumps between consecutive readings of a sensor.  Run again, it reads the new
    messages and their stretches of the order; a late message corrects the alerts
    around it."""
    paths = paths or runner.new_paths(spark, "topic_jump_alert_stream")
    before = previous("temperature", "double", ARRIVAL_ORDER)
    pairs = running_results(spark, base, paths, "previous", before, max_files_per_trigger, stretch_rows)
    return alerts.jumps_between(pairs.withColumnRenamed("temperature", "current"), "id", ["partition", "offset"], JUMP_THRESHOLD)


def jumps(readings: DataFrame) -> DataFrame:
    found = alerts.jump_alerts(_scan(readings, "id", "temperature"), "id", ARRIVAL_ORDER, threshold=JUMP_THRESHOLD)
    return found.select("partition", "offset", "id", "previous", "current")


def topic_spike_filter_stream(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                              max_files_per_trigger: int | None = None, cap: int = 10, threshold: float = JUMP_THRESHOLD) -> DataFrame:
    """Tell spikes from clean readings: a spike differs by ``threshold`` or more from
    the lower median of its sensor's last ``cap`` readings.  Both kinds are stored in
    a folder of their own, ``is_spike=true`` and ``is_spike=false``."""
    readings = stored_readings(spark, base, "topic_spike_filter_stream", paths, max_files_per_trigger)
    rows = rolling.recent_history(_scan(readings, "id", "timestamp", "temperature"), "temperature", cap)
    earlier = F.array_sort("history")  # NaN comes last
    judged = rows.withColumn("baseline", F.get(earlier, F.floor((F.size(earlier) + 1) / 2).cast("int") - 1))
    distance = F.abs(F.col("temperature") - F.col("baseline"))
    judged = judged.withColumn("is_spike", F.coalesce((distance >= threshold) & ~F.isnan(distance), F.lit(False)))
    columns = ["partition", "offset", "id", "timestamp", "temperature", "baseline"]
    out = runner.new_paths(spark, "topic_spike_filter_run").output()
    judged.select(*columns, "is_spike").write.partitionBy("is_spike").parquet(out)
    return spark.read.schema(judged.select(*columns, "is_spike").schema).parquet(out).select(*columns, "is_spike")


def topic_measurement_gap_stream(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                                 max_files_per_trigger: int | None = None, least_seconds: int = 10) -> DataFrame:
    """Stretches of event time of at least ``least_seconds`` without a measurement
    of a sensor.  Every distinct time is stored once, so a late message that fills a
    gap corrects it."""
    paths = paths or runner.new_paths(spark, "topic_measurement_gap_stream")
    times = StoredTable(paths.output("times"), "id string, timestamp bigint", ("id", "timestamp"), runner.TABLE_PARTS)
    records = sensor_stream(spark, base, max_files_per_trigger).withColumn("_reading", topic_src.message_reading(F.col("value")))

    def add(readings: DataFrame, batch_id: int) -> None:
        times.merge(readings.select("id", "timestamp"), batch_id, lambda known, rows: known.union(rows).distinct())

    runner.run_foreach_batch(records, with_quarantine(paths, add), paths.checkpoint)
    followed = alerts.next_value(plan_buckets(times.read(spark), ["id"], ["timestamp"]), "timestamp", "gap_end")
    return followed.where(exact(F.col("gap_end")) - exact(F.col("timestamp")) >= least_seconds).select(
        "id", F.col("timestamp").alias("gap_start"), "gap_end")


def topic_coldest_window_stream(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Coldest reading per sensor and 15-second event-time window.  A reading is
    too late when its window had closed before it came, 2 seconds behind the
    largest event time so far; the last windows close with the input."""
    readings = stored_readings(spark, base, "topic_coldest_window_stream", paths, max_files_per_trigger)
    seen = with_max_seen(_scan(readings, "id", "timestamp", "temperature", keys=()), "timestamp", "_max_seen", inclusive=False)
    kept = lateness_flags(seen, "timestamp", "_max_seen", WATERMARK_DELAY_SECONDS, EVENT_WINDOW_SECONDS).where(~F.col("_dropped"))
    return coldest_per_window(kept, ARRIVAL_ORDER)


def topic_rising_alert_replay(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                              max_files_per_trigger: int | None = None, interval_seconds: int = 10) -> DataFrame:
    """Rising-temperature alerts with the broker's timestamps as the clock, which
    never runs back for a sensor.  Deadlines still set at the end fire."""
    readings = stored_readings(spark, base, "topic_rising_alert", paths, max_files_per_trigger)
    b = _scan(readings, "id", "received_at", "temperature")
    timed = Bucketed(rolling.running_max(b, "received_at", "_now"), b.keys, b.order, b.spec)
    return alerts.rising_alerts(timed, "id", "_now", interval_seconds=interval_seconds)


def topic_rising_alert_live(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                            max_files_per_trigger: int | None = None, interval_seconds: int = 10) -> DataFrame:
    """The alerts that are due by now: a deadline fires once the wall clock has
    passed it, whether or not the sensor has sent anything since.  Run it again
    with the same ``paths`` for what has come due."""
    found = topic_rising_alert_replay(spark, base, paths, max_files_per_trigger, interval_seconds)
    return found.where(F.col("alert_at") <= F.current_timestamp())


def topic_upsert_last_temperature(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge each micro-batch's last temperatures into the sensor table.  Rows
    remember the message that they come from, so an older one that is read
    later, or again, changes nothing."""
    paths = paths or runner.new_paths(spark, "topic_upsert_last_temperature")
    valid, _ = topic_src.parse_messages(sensor_stream(spark, base, max_files_per_trigger))
    arrival = "struct<offset:bigint,partition:int>"
    target = StoredTable(paths.output("sensor"), f"id string, temp double, arrival {arrival}", ("id",), runner.TABLE_PARTS)
    target.start_with(read_table(spark, base, "sensor_temps").withColumn("arrival", F.lit(None).cast(arrival)))
    runner.run_foreach_batch(
        valid, lambda batch, batch_id: target.merge(last_finite_per_id(batch, ARRIVAL_ORDER), batch_id, upsert_last_values),
        paths.checkpoint)
    return target.read(spark).select("id", "temp")


def topic_distinct_readings_stream(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Every reading once, with its first message and its number of deliveries."""
    paths = paths or runner.new_paths(spark, "topic_distinct_readings_stream")
    valid, _ = topic_src.parse_messages(sensor_stream(spark, base, max_files_per_trigger))
    reading = ["id", "timestamp", "temperature"]
    table = StoredTable(paths.output("distinct"), "id string, timestamp bigint, temperature double, "
                        "first struct<offset:bigint,partition:int>, deliveries bigint", ("id", "timestamp"), runner.TABLE_PARTS)

    def add(known: DataFrame, rows: DataFrame) -> DataFrame:
        new = rows.select(*reading, F.struct(*ARRIVAL_ORDER).alias("first"), F.lit(1).cast("long").alias("deliveries"))
        return known.unionByName(new).groupBy(*reading).agg(F.min("first").alias("first"), F.sum("deliveries").alias("deliveries"))

    runner.run_foreach_batch(valid, lambda batch, batch_id: table.merge(batch, batch_id, add), paths.checkpoint)
    return table.read(spark).select("first.partition", "first.offset", *reading, "deliveries")


def topic_sensor_status(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per sensor: messages, its last reading, highest temperature and
    number of jump alerts.  Bad messages are in ``quarantine``; the alerts and the
    rows of this run are stored in a folder of its own each."""
    paths = paths or runner.new_paths(spark, "topic_sensor_status")
    readings = stored_readings(spark, base, "topic_sensor_status", paths, max_files_per_trigger)
    run = runner.new_paths(spark, "topic_sensor_status_run")
    jumps(readings).write.parquet(run.output("jump_alerts"))
    alerted = spark.read.parquet(run.output("jump_alerts")).groupBy("id").agg(F.count(F.lit(1)).alias("jump_alerts"))
    last = F.max_by(F.struct("timestamp", "temperature"), F.struct(*ARRIVAL_ORDER))
    status = (readings.groupBy("id").agg(F.count(F.lit(1)).alias("messages"), last.alias("last"), F.max("temperature").alias("max_temperature"))
              .join(alerted, "id", "left")
              .select("id", "messages", F.col("last.timestamp").alias("last_timestamp"), F.col("last.temperature").alias("last_temperature"),
                      "max_temperature", F.coalesce("jump_alerts", F.lit(0)).alias("jump_alerts")))
    status.write.parquet(run.output("status"))
    return spark.read.schema(status.schema).parquet(run.output("status"))
