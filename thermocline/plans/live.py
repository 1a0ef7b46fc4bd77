"""Live jobs over sensor lines that leave waiting to Spark: watermarks close
windows and let timers fire, and what is still waiting lies in Spark's state store.

Each job has two steps.  The first takes every micro-batch of raw lines, works out
what depends on their order with scans that split hot sensors, and stores a
reduced form, so that the second has little to hold for any one sensor.  The
second is a stateful query over the stored rows.  Run again with the same
``paths``, a job goes on where it stopped; its result is what was published so far
and what would be if the input ended now.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from thermocline.operators.alerts import next_value
from thermocline.operators.parsing import parse_lines
from thermocline.operators.prefix import plan_buckets
from thermocline.operators.watermarks import MAX_TIMESTAMP_SECONDS, lateness_flags, window_end_seconds, with_max_seen
from thermocline.operators.windows import by_seconds
from thermocline.plans.readings import EVENT_WINDOW_SECONDS, WATERMARK_DELAY_SECONDS
from thermocline.sources.tables import stream_table
from thermocline.streaming import runner
from thermocline.streaming.runner import StoredTable, StreamPaths

COUNTED = "id string, w bigint, closes_at timestamp, temperature double, n bigint"
REPORT = "id string, w bigint, on_time bigint, median_temperature double"


def split_late_readings(lines: DataFrame, paths: StreamPaths) -> None:
    """Store the readings that come too late for their window as ``late``, and how
    often each temperature occurs in a window among the others as ``on_time``."""
    clock = StoredTable(paths.output("clock"), "max_seen bigint")
    window = by_seconds("timestamp", EVENT_WINDOW_SECONDS)
    # a time that a watermark can hold: the epoch is where watermarks start
    end = F.greatest(F.lit(1), F.least(F.lit(MAX_TIMESTAMP_SECONDS), window_end_seconds(F.col("timestamp"), EVENT_WINDOW_SECONDS)))
    write = runner.idempotent_batch_writer({
        "late": lambda b: b.where("_dropped").select("line_seq", "id", "timestamp", "temperature"),
        "on_time": lambda b: b.where("not _dropped").groupBy(
            "id", window.group.alias("w"), F.timestamp_seconds(end.cast("long")).alias("closes_at"), "temperature").agg(F.count("id").alias("n")),
    }, paths)

    def split(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = clock.read(spark, before=batch_id).agg(F.max("max_seen")).first()[0]
        scan = plan_buckets(parse_lines(batch), [], ["line_seq"], stats_source=batch.select("line_seq"))
        seen = with_max_seen(scan, "timestamp", "_seen", inclusive=False)
        seen = seen.withColumn("_seen", F.greatest("_seen", F.lit(before).cast("bigint")))
        write(lateness_flags(seen, "timestamp", "_seen", WATERMARK_DELAY_SECONDS, EVENT_WINDOW_SECONDS), batch_id)
        newest = parse_lines(batch).agg(F.greatest(F.max("timestamp"), F.lit(before).cast("bigint")).alias("max_seen"))
        clock.merge(newest, batch_id, lambda _, rows: rows)

    runner.run_foreach_batch(lines, split, paths.checkpoint)


def window_reports(counted: DataFrame) -> DataFrame:
    """Readings and median temperature (the lower middle one) of each window."""
    sorted_window = Window.partitionBy("id", "w").orderBy("temperature")
    placed = counted.withColumns({"upto": F.sum("n").over(sorted_window), "all": F.sum("n").over(Window.partitionBy("id", "w"))})
    return placed.groupBy("id", "w").agg(F.sum("n").alias("on_time"), F.min(F.when(F.col("upto") * 2 >= F.col("all"), F.col("temperature")))
                                         .alias("median_temperature"))


def publish_closed_windows(spark: SparkSession, paths: StreamPaths) -> None:
    """Publish each window once, when the watermark has passed its end."""
    counted = (spark.readStream.schema(COUNTED).parquet(f"{paths.output('on_time')}/{runner.BATCH_ID}=*")
               # the largest end of a window is up to a window's length ahead of the largest time
               .withWatermark("closes_at", f"{EVENT_WINDOW_SECONDS + WATERMARK_DELAY_SECONDS} seconds")
               .groupBy("id", "w", "closes_at", "temperature").agg(F.sum("n").alias("n")))
    runner.run_foreach_batch(counted, runner.idempotent_batch_writer({"reports": window_reports}, paths), open_windows(paths))


def open_windows(paths: StreamPaths) -> str:
    """Checkpoint whose state holds the windows that aren't closed yet."""
    return f"{paths.root}/windows"


def window_report_stream(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """One report per sensor and event-time window, published when the window
    closes, 2 seconds behind the largest event time so far, with the number of
    readings that came too late for it."""
    paths = paths or runner.new_paths(spark, "window_report_stream")
    split_late_readings(stream_table(spark, base, "reading_lines", max_files_per_trigger).select("line_seq", "value"), paths)
    publish_closed_windows(spark, paths)
    waiting = runner.read_state(spark, open_windows(paths))
    still_open = window_reports(waiting.select("key.id", "key.w", "key.temperature", F.col("value")[waiting.schema["value"].dataType.names[0]].alias("n")))
    reports = runner.read_batches(spark, paths.output("reports"), REPORT).unionByName(still_open)
    late = (runner.read_batches(spark, paths.output("late"), "line_seq bigint, id string, timestamp bigint, temperature double")
            .groupBy("id", by_seconds("timestamp", EVENT_WINDOW_SECONDS).group.alias("w")).agg(F.count("id").alias("late")))
    window = by_seconds("timestamp", EVENT_WINDOW_SECONDS)
    return reports.join(late, ["id", "w"], "full").select(
        "id", window.start.alias("window_start"), window.end.alias("window_end"), F.coalesce("on_time", F.lit(0)).alias("on_time"),
        F.coalesce("late", F.lit(0)).alias("late"), "median_temperature")


# --- timers by event time ------------------------------------------------------------

TIMER = "id string, fires bigint"


def register_timers(lines: DataFrame, paths: StreamPaths, ahead_seconds: int) -> None:
    """Store the timers that each micro-batch sets, and apart from them those whose
    time was over before the batch came."""
    clock = StoredTable(paths.output("clock"), "latest bigint")
    fires = F.col("timestamp") + F.lit(ahead_seconds)
    write = runner.idempotent_batch_writer({
        "late": lambda b: b.where("over").select("id", "fires"),
        "timers": lambda b: b.where("not over").select("id", "fires", F.timestamp_seconds(F.greatest(F.lit(1), "fires")).alias("due")),
    }, paths)

    def register(batch: DataFrame, batch_id: int) -> None:
        before = clock.read(batch.sparkSession, batch_id).agg(F.max("latest")).first()[0]
        # times that no timestamp can hold are all the same to a timer: its time is never known
        in_range = F.col("timestamp").between(-MAX_TIMESTAMP_SECONDS, MAX_TIMESTAMP_SECONDS - ahead_seconds)
        timers = parse_lines(batch).select("id", F.when(in_range, fires).alias("fires")).distinct()
        over = F.coalesce(F.col("fires") <= F.lit(before).cast("bigint") - WATERMARK_DELAY_SECONDS, F.col("fires").isNull())
        write(timers.withColumn("over", over), batch_id)
        clock.merge(timers.agg(F.greatest(F.max("fires"), F.lit(before).cast("bigint")).alias("latest")), batch_id, lambda _, rows: rows)

    runner.run_foreach_batch(lines, register, paths.checkpoint)


def event_time_timer_stream(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                            max_files_per_trigger: int | None = None, ahead_seconds: int = 10) -> DataFrame:
    """Timers set ``ahead_seconds`` after the event time of each reading.  One fires
    when the watermark passes it, once for all readings that set it; one that is set
    when its time is over fires at once, unless it has done so before."""
    paths = paths or runner.new_paths(spark, "event_time_timer_stream")
    register_timers(stream_table(spark, base, "reading_lines", max_files_per_trigger).select("line_seq", "value"), paths, ahead_seconds)
    due = (spark.readStream.schema(f"{TIMER}, due timestamp").parquet(f"{paths.output('timers')}/{runner.BATCH_ID}=*")
           .withWatermark("due", f"{WATERMARK_DELAY_SECONDS} seconds").groupBy("id", "fires", "due").count().select("id", "fires"))
    runner.run_to_files(due, paths.output("fired"), f"{paths.root}/waiting")
    fired = spark.read.schema(TIMER).parquet(paths.output("fired"))
    waiting = runner.read_state(spark, f"{paths.root}/waiting").select("key.id", "key.fires")
    late = runner.read_batches(spark, paths.output("late"), TIMER).distinct()
    known = fired.union(waiting)
    at_once = late.join(known.withColumnsRenamed({"id": "_id", "fires": "_fires"}),
                        F.col("id").eqNullSafe(F.col("_id")) & F.col("fires").eqNullSafe(F.col("_fires")), "left_anti")
    return known.union(at_once).select("id", F.timestamp_seconds("fires").alias("fire_time"))


# --- silent sensors ------------------------------------------------------------------

STRETCHES = "id string, starts boolean, at bigint, line_seq bigint, next_at bigint, clock timestamp"
OUTAGE = "id string, last_seq bigint, silent_since bigint, resumed_at bigint"
NOT_YET = -1


def store_stretches(lines: DataFrame, paths: StreamPaths, silence_us: int) -> None:
    """Store where the readings of each sensor begin in a micro-batch, and each one
    that is followed by a silence or by nothing."""
    clock = StoredTable(paths.output("clock"), "now timestamp")
    write = runner.idempotent_batch_writer({"stretches": lambda b: b}, paths)

    def reduce(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        heard = parse_lines(batch, ["line_seq", "arrived_at"]).select("id", "line_seq", F.unix_micros("arrived_at").alias("at"))
        now = batch.agg(F.max("arrived_at").alias("now")).unionByName(clock.read(spark, before=batch_id)).agg(F.max("now").alias("now"))
        clock.merge(now, batch_id, lambda _, rows: rows)
        # one time for all rows of a batch, so that none is behind the watermark
        time = F.lit(clock.read(spark, before=batch_id + 1).first()[0])
        scan = plan_buckets(heard, ["id"], ["at", "line_seq"], stats_source=batch.select(F.unix_micros("arrived_at").alias("at")))
        followed = next_value(scan, "at", "next_at").where(F.col("next_at").isNull() | (F.col("next_at") - F.col("at") >= silence_us))
        ends = followed.select("id", F.lit(False).alias("starts"), "at", "line_seq", F.coalesce("next_at", F.lit(NOT_YET)).alias("next_at"))
        starts = heard.groupBy("id").agg(F.min("at").alias("at")).select(
            "id", F.lit(True).alias("starts"), "at", F.lit(NOT_YET).cast("long").alias("line_seq"), F.lit(NOT_YET).cast("long").alias("next_at"))
        write(ends.union(starts).withColumn("clock", time), batch_id)

    runner.run_foreach_batch(lines, reduce, paths.checkpoint)


def watch_silence(silence_us: int):
    """Keeps a sensor's last reading and a timer that fires when it has been silent
    for too long.  A reading in time takes the last one's place and sets the timer
    anew; one that comes later ends the outage."""
    def rows(found: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(found, columns=["id", "last_seq", "silent_since", "resumed_at"])

    def watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            yield rows([(*key, *state.get, NOT_YET)])
            return
        stretches = pd.concat(frames)
        starts = sorted(stretches["at"][stretches["starts"]])
        ends = sorted(stretches[~stretches["starts"]][["at", "line_seq", "next_at"]].itertuples(index=False, name=None))
        found = [(*key, seq, at, next_at) for at, seq, next_at in ends if next_at != NOT_YET]
        last = [(seq, at) for at, seq, next_at in ends if next_at == NOT_YET]
        # the last reading of one batch is followed by the first of the next
        earlier = [state.get] if state.exists else []
        found += [(*key, seq, at, start) for (seq, at), start in zip([*earlier, *last], starts if earlier else starts[1:]) if start - at >= silence_us]
        state.update(last[-1])
        due = -(-(last[-1][1] + silence_us) // 1000)
        if due > state.getCurrentWatermarkMs():
            state.setTimeoutTimestamp(due)
        else:
            found.append((*key, *last[-1], NOT_YET))
        if found:
            yield rows(found)
    return watch


def sensor_outage_stream(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                         max_files_per_trigger: int | None = None, silence_seconds: int = 5) -> DataFrame:
    """Every silence of a sensor: the last reading before it, when the alert was due,
    and when the sensor came back.  The clock is the arrival of lines of any sensor,
    in whose order they must come."""
    paths = paths or runner.new_paths(spark, "sensor_outage_stream")
    lines = stream_table(spark, base, "reading_lines", max_files_per_trigger).select("line_seq", "arrived_at", "value")
    silence_us = silence_seconds * 1_000_000
    store_stretches(lines, paths, silence_us)
    outages = (spark.readStream.schema(STRETCHES).parquet(f"{paths.output('stretches')}/{runner.BATCH_ID}=*")
               .withWatermark("clock", "1 millisecond").groupBy("id")
               .applyInPandasWithState(watch_silence(silence_us), OUTAGE, "last_seq bigint, silent_since bigint", "append", "EventTimeTimeout"))
    runner.run_to_files(outages, paths.output("outages"), f"{paths.root}/watch")
    waiting = runner.read_state(spark, f"{paths.root}/watch")
    # timers that are still running: the input ends before they are due
    waiting = waiting.select("key.id", "value.groupState.*", F.lit(NOT_YET).cast("long").alias("resumed_at"))
    alerts = spark.read.schema(OUTAGE).parquet(paths.output("outages")).unionByName(waiting)
    return alerts.groupBy("id", "last_seq", "silent_since").agg(F.max("resumed_at").alias("resumed_at")).select(
        "id", "last_seq", F.timestamp_micros("silent_since").alias("silent_since"),
        F.timestamp_micros(F.col("silent_since") + silence_us).alias("alert_at"),
        F.when(F.col("resumed_at") != NOT_YET, F.timestamp_micros("resumed_at")).alias("resumed_at"))
