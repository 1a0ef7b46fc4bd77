"""Jobs over raw sensor lines (``reading_lines``).

Each job takes a session and the folder holding the raw tables and returns a
DataFrame; nothing is collected.  "Readings" are the valid lines parsed into
(line_seq, id, timestamp, temperature), line_seq being the arrival order.
Order-dependent jobs use the bucketed scans of
:mod:`thermocline.operators.prefix`, planned from the raw line_seq column.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.operators import alerts, rolling, routing, tables, windows
from thermocline.operators.formatting import reading_message
from thermocline.operators.mapstate import CLEAR, PUT, REMOVE, normalized_op
from thermocline.operators.parsing import (READING_COLUMNS, drop_key_lines, line_fields, line_lengths,
                                           parse_lines, reject_lines, validation_report, with_parsed)
from thermocline.operators import prefix
from thermocline.operators.prefix import Bucketed, plan_buckets
from thermocline.operators.udfs import TaskHooks, count_mean_aggregate, map_with_task_hooks, window_size_summary
from thermocline.operators.user_scans import running_reduce, sliding_aggregate
from thermocline.operators.watermarks import (lateness_flags, safe_watermark,
                                              seconds_to_timestamp, window_end_seconds,
                                              with_max_seen)
from thermocline.session import scratch_folder
from thermocline.sinks.files import (read_headerless_csv, read_lines_by_source, write_headerless_csv,
                                     write_labelled_text, write_lines_by_source)
from thermocline.sources.files import read_text_lines, register_reading_csv
from thermocline.sources.tables import read_table
from thermocline.streaming.runner import StoredTable

HIGH_THRESHOLD = 30.0
JUMP_THRESHOLD = 10.0
WATERMARK_DELAY_SECONDS = 2
EVENT_WINDOW_SECONDS = 15


def raw_lines(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base, "reading_lines", columns)


def readings(spark: SparkSession, base: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid lines as typed readings (plus any ``extra`` raw columns)."""
    lines = raw_lines(spark, base, ["line_seq", *extra, "value"])
    return parse_lines(lines, keep=["line_seq", *extra])


def _columns(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Readings narrowed to line_seq and ``columns``: a scan's two passes then
    carry the same columns and share one shuffle."""
    return readings(spark, base).select("line_seq", *columns)


def keyed_scan(spark: SparkSession, base: str, df: DataFrame, keys: list[str],
               rows_per_bucket: int | None = None) -> Bucketed:
    """Bucket readings by arrival order for a per-key (or global) scan; the
    bucket plan reads only the raw line_seq column."""
    return plan_buckets(df, keys, ["line_seq"], stats_source=raw_lines(spark, base, ["line_seq"]),
                        rows_per_bucket=rows_per_bucket or prefix.DEFAULT_ROWS_PER_BUCKET)


# --- parsing and line-level jobs ----------------------------------------------

def parse_to_tables(lines: DataFrame, path: str) -> None:
    """Parse lines once and write them to one table in two parts: ``valid=true``
    has readings, ``valid=false`` is the quarantine of lines that don't parse."""
    parsed = with_parsed(lines)
    valid = F.col("_reading").isNotNull()
    (parsed.select("line_seq", "_reading.*", F.when(~valid, F.col("value")).alias("value"), valid.alias("valid"))
     .write.partitionBy("valid").parquet(path))


def parsed_part(spark: SparkSession, path: str, valid: bool) -> DataFrame:
    table = spark.read.schema("line_seq bigint, id string, timestamp bigint, temperature double, value string, valid boolean").parquet(path)
    part = table.where(F.col("valid") == valid)
    return part.select("line_seq", *READING_COLUMNS) if valid else part.select("line_seq", "value")


def parse_readings(spark: SparkSession, base: str) -> DataFrame:
    """Typed readings of all valid lines; the others go to a quarantine table."""
    path = scratch_folder(spark, "parse_readings")
    parse_to_tables(raw_lines(spark, base, ["line_seq", "value"]), path)
    return parsed_part(spark, path, valid=True)


def reading_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine table of the lines that don't parse."""
    path = scratch_folder(spark, "reading_line_rejects")
    reject_lines(raw_lines(spark, base, ["line_seq", "value"])).write.parquet(path)
    return spark.read.schema("line_seq bigint, value string").parquet(path)


def reading_file_validation_report(spark: SparkSession, base: str) -> DataFrame:
    return validation_report(raw_lines(spark, base, ["source", "line_no", "value"]))


def line_lengths_job(spark: SparkSession, base: str) -> DataFrame:
    return line_lengths(raw_lines(spark, base, ["line_seq", "value"]))


def line_fields_job(spark: SparkSession, base: str) -> DataFrame:
    return line_fields(raw_lines(spark, base, ["line_seq", "value"]))


def lines_without_sensor(spark: SparkSession, base: str, excluded_id: str = "sensor_1") -> DataFrame:
    return drop_key_lines(raw_lines(spark, base, ["line_seq", "value"]), excluded_id)


def format_reading_messages(spark: SparkSession, base: str) -> DataFrame:
    return readings(spark, base).select("line_seq", reading_message().alias("message"))


# --- partitioning and routing ------------------------------------------------

def keyed_repartition(spark: SparkSession, base: str) -> DataFrame:
    return routing.partition_report(readings(spark, base), "id")


def high_low_split(spark: SparkSession, base: str) -> DataFrame:
    return routing.tag_high_low(readings(spark, base), threshold=HIGH_THRESHOLD)


def high_low_connect(spark: SparkSession, base: str) -> DataFrame:
    """Both branches in one stream: high readings as a warning with their id,
    low ones as normal without it."""
    is_high = routing.above("temperature", HIGH_THRESHOLD)
    return readings(spark, base).select(F.when(is_high, F.col("id")).alias("id"), "temperature",
                                        F.when(is_high, F.lit("high warning")).otherwise(F.lit("normal")).alias("status"))


def fan_out_rows(tagged: DataFrame) -> DataFrame:
    """Every tagged reading yields its branch row ('high' or 'low') and its
    merged-warning row ('connect') from one projection: one scan feeds all
    three outputs, which differ only in ``label``."""
    is_high = F.col("tag") == "high"
    branch = F.struct(F.col("tag").alias("label"), F.col("line_seq"), F.col("id"),
                      F.col("timestamp"), F.col("temperature"),
                      F.lit(None).cast("string").alias("status"))
    connect = F.struct(F.lit("connect").alias("label"), F.col("line_seq"),
                       F.when(is_high, F.col("id")).alias("id"),
                       F.lit(None).cast("bigint").alias("timestamp"), F.col("temperature"),
                       F.when(is_high, F.lit("high warning")).otherwise(F.lit("normal"))
                       .alias("status"))
    return tagged.select(F.explode(F.array(branch, connect)).alias("_o")).select("_o.*")


def branch_rows(spark: SparkSession, base: str) -> DataFrame:
    return fan_out_rows(routing.tag_high_low(readings(spark, base), threshold=HIGH_THRESHOLD))


def fan_out_branches(spark: SparkSession, base: str) -> DataFrame:
    """Both branches and the merged warnings, each written to a folder of its own
    from one read, and returned together."""
    rows, out = branch_rows(spark, base), scratch_folder(spark, "fan_out_branches")
    write_fan_out(rows, out)
    return spark.read.schema(rows.schema).parquet(out).select(rows.columns)


def write_fan_out(rows: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write each label as its own output (``label=high|low|connect``) in one pass."""
    rows.write.mode("errorifexists").partitionBy("label").format(fmt).save(path)


def side_output_low_temperature(spark: SparkSession, base: str) -> DataFrame:
    """High readings and all others, written to ``route=highTemp`` and the side
    output ``route=lowTemp``, and returned together."""
    routed = routing.route(readings(spark, base), routing.above("temperature", HIGH_THRESHOLD),
                           "highTemp", "lowTemp").select("route", "line_seq", "id", "timestamp", "temperature")
    out = scratch_folder(spark, "side_output_low_temperature")
    routing.write_routes(routed, out)
    return spark.read.schema(routed.schema).parquet(out).select(routed.columns)


def rich_map_task_index(spark: SparkSession, base: str,
                        hooks: type[TaskHooks] = TaskHooks) -> DataFrame:
    return map_with_task_hooks(readings(spark, base), ["line_seq", "id"], hooks)


# --- tables and SQL ------------------------------------------------------------

def sql_select_where(spark: SparkSession, base: str, sensor: str = "sensor_6") -> DataFrame:
    tables.register_readings(readings(spark, base), "inputTable")
    return tables.sql_select_where(spark, "inputTable", sensor)


def table_group_count_avg(spark: SparkSession, base: str) -> DataFrame:
    return tables.group_count_avg(readings(spark, base))


def sql_group_count_avg(spark: SparkSession, base: str) -> DataFrame:
    tables.register_readings(readings(spark, base), "inputTable")
    return tables.sql_group_count_avg(spark, "inputTable")


def approx_temperature_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return tables.approx_quantiles(readings(spark, base))


# --- windows -----------------------------------------------------------------

def processing_time_tumbling_count(spark: SparkSession, base: str) -> DataFrame:
    return windows.tumbling_count(readings(spark, base, ("arrived_at",)), "id",
                                  windows.by_time(F.col("arrived_at"), "20 seconds"))


def processing_time_window_summary(spark: SparkSession, base: str) -> DataFrame:
    return windows.tumbling_end_summary(readings(spark, base, ("arrived_at",)), "id",
                                        windows.by_time(F.col("arrived_at"), "15 seconds"))


def window_function_summary(spark: SparkSession, base: str) -> DataFrame:
    """The same summary from a user function that sees each window's rows."""
    timed = readings(spark, base, ("arrived_at",)).select("id", F.window("arrived_at", "15 seconds")["end"].alias("window_end"))
    return window_size_summary(timed, "id", "window_end")


def user_aggregate_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean temperature per sensor from a user-defined aggregate whose partial
    results are merged."""
    return count_mean_aggregate(readings(spark, base), ["id"], "temperature").withColumnRenamed("result", "avgTemp")


def labelled_output_lines(spark: SparkSession, base: str) -> DataFrame:
    """Print both temperature branches as text lines, told apart by a label, to
    one folder each, and read the lines back."""
    out = scratch_folder(spark, "labelled_output_lines")
    tagged = routing.tag_high_low(readings(spark, base), threshold=HIGH_THRESHOLD).withColumn("message", reading_message())
    routing.fan_out(tagged.select("tag", "message"), {tag: lambda df, t=tag: routing.select_branch(df, t) for tag in ("high", "low")},
                    {tag: lambda df, t=tag: write_labelled_text(df, f"{out}/{t}", "message", t) for tag in ("high", "low")})
    return read_text_lines(spark, f"{out}/*")


def event_time_window_count_avg(spark: SparkSession, base: str) -> DataFrame:
    return windows.tumbling_count_avg(readings(spark, base), "id", windows.by_seconds("timestamp", EVENT_WINDOW_SECONDS))


def coldest_per_window(rows: DataFrame, order: list[str], size_seconds: int = EVENT_WINDOW_SECONDS) -> DataFrame:
    return windows.tumbling_min_by(rows, "id", windows.by_seconds("timestamp", size_seconds), "temperature", order,
                                   [*order, "timestamp", "temperature"])


def tumbling_coldest_reading(spark: SparkSession, base: str, size_seconds: int = EVENT_WINDOW_SECONDS) -> DataFrame:
    return coldest_per_window(readings(spark, base), ["line_seq"], size_seconds)


def event_time_timer_fires(spark: SparkSession, base: str) -> DataFrame:
    return alerts.event_time_timer_fires(readings(spark, base), "id", "timestamp", 10)


# --- per-key running results ----------------------------------------------------

def rolling_max_by_reading(spark: SparkSession, base: str) -> DataFrame:
    b = keyed_scan(spark, base, readings(spark, base), ["id"])
    best = rolling.running_best(b, "temperature", ["line_seq", "timestamp"])
    return best.select("line_seq", "id", F.col("_best.line_seq").alias("best_seq"),
                       F.col("_best.timestamp").alias("timestamp"),
                       F.col("_best._v").alias("temperature"))


def rolling_max_temperature(spark: SparkSession, base: str) -> DataFrame:
    b = keyed_scan(spark, base, readings(spark, base), ["id"])
    df = rolling.running_max_with_first(b, "temperature", "timestamp", "_max", "_first_ts")
    return df.select("line_seq", "id", F.col("_first_ts").alias("timestamp"),
                     F.col("_max").alias("temperature"))


def rolling_reduce_latest_time(spark: SparkSession, base: str) -> DataFrame:
    b = keyed_scan(spark, base, readings(spark, base), ["id"])
    return (rolling.running_max(b, "temperature", "_max")
            .select("line_seq", "id", "timestamp", F.col("_max").alias("temperature")))


def keyed_running_count(spark: SparkSession, base: str) -> DataFrame:
    b = keyed_scan(spark, base, readings(spark, base).select("line_seq", "id"), ["id"])
    return rolling.running_count(b, "n").select("line_seq", "id", "n")


def operator_state_running_count(spark: SparkSession, base: str) -> DataFrame:
    b = keyed_scan(spark, base, readings(spark, base).select("line_seq"), [])
    return rolling.running_count(b, "n").select("line_seq", "n")


def keyed_recent_history(spark: SparkSession, base: str, cap: int = 10) -> DataFrame:
    b = keyed_scan(spark, base, _columns(spark, base, "id", "temperature"), ["id"])
    return rolling.recent_history(b, "temperature", cap).select("line_seq", "id", "history")


def temperature_jump_alert(spark: SparkSession, base: str) -> DataFrame:
    b = keyed_scan(spark, base, _columns(spark, base, "id", "temperature"), ["id"])
    return alerts.jump_alerts(b, "id", ["line_seq"], threshold=JUMP_THRESHOLD)


def warming_phases(spark: SparkSession, base: str) -> DataFrame:
    """Stretches of readings of a sensor in which its temperature did not fall."""
    source = readings(spark, base, ("arrived_at",)).select("line_seq", "id", "arrived_at", "temperature")
    scan = keyed_scan(spark, base, source, ["id"])
    compared = rolling.previous_value(scan, "temperature", "_previous")
    t, before = F.col("temperature"), F.col("_previous")
    falls = F.coalesce((t < before) & ~F.isnan(t) & ~F.isnan(before), F.lit(False)).cast("int")
    numbered = rolling.running_count(Bucketed(compared, scan.keys, scan.order, scan.spec), "_phase", weight=falls)
    reading = F.struct("line_seq", "arrived_at", "temperature")
    phases = numbered.groupBy("id", "_phase").agg(F.min(reading).alias("first"), F.max(reading).alias("last"), F.count("line_seq").alias("readings"))
    return phases.select("id", F.col("first.line_seq").alias("first_seq"), F.col("last.line_seq").alias("last_seq"),
                         F.col("first.arrived_at").alias("started_at"), F.col("last.arrived_at").alias("ended_at"), "readings",
                         F.col("first.temperature").alias("start_temperature"), F.col("last.temperature").alias("end_temperature"))


def count_window_average(spark: SparkSession, base: str, size: int = 10, slide: int = 2) -> DataFrame:
    b = keyed_scan(spark, base, _columns(spark, base, "id", "temperature"), ["id"])
    return (rolling.sliding_count_average(b, "temperature", size, slide)
            .select("line_seq", "id", "k", "avg_temp"))


def _hotter_with_own_time(best: dict, new: dict) -> dict:
    # NaN ranks above every number
    hotter = math.isnan(new["temperature"]) or new["temperature"] > best["temperature"]
    return {"timestamp": new["timestamp"], "temperature": new["temperature"] if hotter else best["temperature"]}


def rolling_user_reduce(spark: SparkSession, base: str, reduce: Callable[[dict, dict], dict] = _hotter_with_own_time) -> DataFrame:
    """Readings of each sensor reduced one after the other by a Python function, by
    default to the highest temperature so far with the time of the newest one."""
    b = keyed_scan(spark, base, readings(spark, base), ["id"])
    return running_reduce(b, ["timestamp", "temperature"], reduce).select("line_seq", "id", "reduced.timestamp", "reduced.temperature")


def count_window_user_average(spark: SparkSession, base: str, size: int = 10, slide: int = 2) -> DataFrame:
    """Every ``slide``-th reading of a sensor, the mean of its last ``size``
    temperatures from a user's accumulators, which can only be merged."""
    counted = rolling.running_count(keyed_scan(spark, base, _columns(spark, base, "id", "temperature"), ["id"]), "k")
    b = keyed_scan(spark, base, counted.drop(prefix.BUCKET), ["id"])
    means = sliding_aggregate(b, "temperature", size, create=lambda t: (1, t), merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
                              result=lambda total: total[1] / total[0], out="avg_temp", kind="double")
    return means.where(F.col("k") % slide == 0).select("line_seq", "id", "k", "avg_temp")


def retract_changelog_count_avg(spark: SparkSession, base: str) -> DataFrame:
    b = keyed_scan(spark, base, _columns(spark, base, "id", "temperature"), ["id"])
    return rolling.count_avg_changelog(b, "id", "temperature", "line_seq")


# --- watermarks and lateness -----------------------------------------------------

def _global_max_seen(spark: SparkSession, base: str, df: DataFrame, inclusive: bool) -> DataFrame:
    b = keyed_scan(spark, base, df, [])
    return with_max_seen(b, "timestamp", "_max_seen", inclusive)


def watermark_bounded(spark: SparkSession, base: str,
                      delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    df = _global_max_seen(spark, base, _columns(spark, base, "timestamp"), inclusive=True)
    return df.select("line_seq", seconds_to_timestamp(F.col("timestamp")).alias("event_time"),
                     safe_watermark(F.col("_max_seen"), delay_seconds * 1_000_000).alias("watermark"))


def watermark_ascending(spark: SparkSession, base: str) -> DataFrame:
    df = _global_max_seen(spark, base, _columns(spark, base, "timestamp"), inclusive=True)
    return df.select("line_seq", seconds_to_timestamp(F.col("timestamp")).alias("event_time"),
                     safe_watermark(F.col("_max_seen"), 1_000).alias("watermark"))


def keyed_process_context(spark: SparkSession, base: str) -> DataFrame:
    source = readings(spark, base, ("arrived_at",)).select("line_seq", "id", "timestamp", "arrived_at")
    df = _global_max_seen(spark, base, source, inclusive=False)
    return df.select("line_seq", "id", F.length("id").alias("id_length"),
                     seconds_to_timestamp(F.col("timestamp")).alias("event_time"),
                     F.col("arrived_at").alias("processing_time"),
                     safe_watermark(F.col("_max_seen"),
                                    WATERMARK_DELAY_SECONDS * 1_000_000).alias("watermark"))


def _lateness(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    source = _columns(spark, base, *columns) if columns else readings(spark, base)
    df = _global_max_seen(spark, base, source, inclusive=False)
    return lateness_flags(df, "timestamp", "_max_seen", WATERMARK_DELAY_SECONDS,
                          EVENT_WINDOW_SECONDS)


def late_row_drop(spark: SparkSession, base: str) -> DataFrame:
    df = _lateness(spark, base, "id", "timestamp").where("_dropped")
    return df.select("line_seq", "id", seconds_to_timestamp(F.col("timestamp")).alias("event_time"),
                     seconds_to_timestamp(window_end_seconds(F.col("timestamp"), EVENT_WINDOW_SECONDS))
                     .alias("window_end"),
                     safe_watermark(F.col("_max_seen"),
                                    WATERMARK_DELAY_SECONDS * 1_000_000).alias("watermark"))


def late_row_summary(spark: SparkSession, base: str) -> DataFrame:
    return (_lateness(spark, base, "id", "timestamp").groupBy("id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("_behind"), F.lit(1))).alias("behind"),
                 F.count(F.when(F.col("_dropped"), F.lit(1))).alias("dropped")))


def event_time_coldest_per_window(spark: SparkSession, base: str) -> DataFrame:
    kept = _lateness(spark, base).where(~F.col("_dropped"))
    return coldest_per_window(kept, ["line_seq"])


# --- alerts and timers -------------------------------------------------------------

def _alert_scan(spark: SparkSession, base: str) -> Bucketed:
    source = readings(spark, base, ("arrived_at",)).select("line_seq", "id", "arrived_at", "temperature")
    return keyed_scan(spark, base, source, ["id"])


def rising_temperature_alert(spark: SparkSession, base: str, interval_seconds: int = 10) -> DataFrame:
    return alerts.rising_alerts(_alert_scan(spark, base), "id", "arrived_at", interval_seconds=interval_seconds)


def alert_fan_out(spark: SparkSession, base: str) -> DataFrame:
    """Both kinds of alerts, each written to its own table, returned together."""
    out = scratch_folder(spark, "alert_fan_out")
    write_alerts(_alert_scan(spark, base), f"{out}/jump", f"{out}/rising")
    jump, rising = (spark.read.parquet(f"{out}/{kind}").withColumn("kind", F.lit(kind)) for kind in ("jump", "rising"))
    return jump.unionByName(rising.drop("interval_s"), allowMissingColumns=True).select(
        "kind", "id", "line_seq", "previous", "current", "armed_at", "alert_at")


def write_alerts(b: Bucketed, jump_path: str, rising_path: str, interval_seconds: int = 10) -> None:
    """Deliver both alert kinds to their own tables.  Both start from the same pairs
    of consecutive readings, which are stored for the time of both."""
    def pairs(df: DataFrame) -> alerts.Pairs:
        return alerts.Pairs(Bucketed(df, b.keys, b.order, b.spec))

    routing.fan_out(
        alerts.with_previous(b, "id", "arrived_at").scan.df,
        {"jump": lambda df: alerts.jumps_of_pairs(pairs(df), "id", b.order, JUMP_THRESHOLD),
         "rising": lambda df: alerts.rising_alerts_of_pairs(pairs(df), "id", interval_seconds)},
        {"jump": lambda df: df.write.mode("errorifexists").parquet(jump_path),
         "rising": lambda df: df.write.mode("errorifexists").parquet(rising_path)})


def processing_time_timer_deadlines(spark: SparkSession, base: str, delay_seconds: int = 5) -> DataFrame:
    source = readings(spark, base, ("arrived_at",)).select("line_seq", "id", "arrived_at")
    b = keyed_scan(spark, base, source, ["id"])
    return alerts.processing_time_deadlines(b, "id", "line_seq", "arrived_at", delay_seconds)


# --- relational target -------------------------------------------------------------

def last_finite_per_id(df: DataFrame, order: list[str]) -> DataFrame:
    """Per id: temperature of its last arrived reading with a finite value, and
    where in ``order`` that reading stands."""
    v = F.col("temperature")
    finite = df.where(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    arrival = F.struct(*order)
    return finite.groupBy("id").agg(F.max_by(v, arrival).alias("temp"), F.max(arrival).alias("arrival"))


def upsert_last_values(target: DataFrame, updates: DataFrame) -> DataFrame:
    """The target table (id, temp, arrival) after an upsert by id: a later
    arrival replaces the temperature or adds the id, other ids keep their row.
    Applying the same updates again changes nothing."""
    old, new = target.alias("old"), updates.alias("new")
    newer = F.col("new.arrival").isNotNull() & (F.col("old.arrival").isNull() | (F.col("new.arrival") > F.col("old.arrival")))
    return old.join(new, F.col("old.id") == F.col("new.id"), "full_outer").select(
        F.coalesce("new.id", "old.id").alias("id"),
        *[F.when(newer, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in ("temp", "arrival")])


def db_last_temperature_upsert(spark: SparkSession, base: str, target: StoredTable | None = None, batch_id: int = 0) -> DataFrame:
    """Merge the last temperatures into the sensor table and return it."""
    arrival = "struct<line_seq:bigint>"
    target = target or StoredTable(scratch_folder(spark, "sensor_table"), f"id string, temp double, arrival {arrival}")
    target.start_with(read_table(spark, base, "sensor_temps").withColumn("arrival", F.lit(None).cast(arrival)))
    target.merge(last_finite_per_id(readings(spark, base), ["line_seq"]), batch_id, upsert_last_values)
    return target.read(spark).select("id", "temp")


# --- corrections and limits --------------------------------------------------------

def coldest_with_and_without_late(spark: SparkSession, base: str) -> DataFrame:
    """The coldest of all (``full``) and of the kept readings (``published``) of each
    window, from one pass."""
    flagged = _lateness(spark, base).withColumn("_kept", F.when(~F.col("_dropped"), F.col("line_seq")))
    w = windows.by_seconds("timestamp", EVENT_WINDOW_SECONDS)
    reading = F.struct(F.col("temperature"), F.col("line_seq"), F.col("timestamp"))
    return (flagged.groupBy("id", w.group.alias("w"))
            .agg(F.min(reading).alias("full"), F.min(F.when(F.col("_kept").isNotNull(), reading)).alias("published"))
            .withColumns({"window_start": w.start, "window_end": w.end}))


def late_window_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Windows whose coldest reading was dropped as too late, beside what was
    published for them.  The corrected table of windows is written too."""
    both, out = coldest_with_and_without_late(spark, base), scratch_folder(spark, "late_window_corrections")
    both.write.parquet(f"{out}/both")
    both = spark.read.schema(both.schema).parquet(f"{out}/both")
    changed = F.col("published").isNull() | (F.col("published.line_seq") != F.col("full.line_seq"))
    corrections = both.where(changed).select("id", "window_start", "window_end", "full.line_seq", "full.timestamp", "full.temperature",
                                             F.col("published.line_seq").alias("published_seq"),
                                             F.col("published.temperature").alias("published_temperature"))
    published = both.where("published is not null").select("id", "window_start", "window_end", "published.line_seq", "published.timestamp",
                                                           "published.temperature")
    correct_windows(published, corrections).write.parquet(f"{out}/windows")
    return corrections


def correct_windows(published: DataFrame, corrections: DataFrame) -> DataFrame:
    """Published windows with the corrected ones in their place; correcting the
    result again changes nothing."""
    window = ["id", "window_start"]
    kept = published.alias("p").join(corrections.select(*window).alias("c"),
                                     F.col("p.id").eqNullSafe(F.col("c.id")) & F.col("p.window_start").eqNullSafe(F.col("c.window_start")), "left_anti")
    return kept.unionByName(corrections.select(published.columns))


def alarm_limit_breaches(spark: SparkSession, base: str) -> DataFrame:
    """Readings beyond their sensor's own limits at the time they arrived.

    Operations and readings form one sequence per sensor; the last operation on
    each limit so far is a running maximum by time, which splits hot sensors."""
    limits = {"alarm_hi": lambda t, limit: t > limit, "alarm_lo": lambda t, limit: t < limit}
    ops = read_table(spark, base, "state_ops")
    kind = normalized_op(F.col("op"))
    place = {"at": F.unix_micros("issued_at"), "is_reading": F.lit(0), "seq": F.col("op_seq")}
    changes = [F.when((kind == CLEAR) | (kind.isin(PUT, REMOVE) & (F.col("entry_key") == name)),
                      F.struct(place["at"].alias("at"), place["seq"].alias("seq"), F.when(kind == PUT, F.col("entry_value")).alias("value"))
                      ).alias(name) for name in limits]
    rows = readings(spark, base, ("arrived_at",)).select(
        "id", F.unix_micros("arrived_at").alias("at"), F.lit(1).alias("is_reading"), F.col("line_seq").alias("seq"), "temperature")
    both = rows.unionByName(ops.select(F.col("sensor").alias("id"), *[c.alias(n) for n, c in place.items()], *changes),
                            allowMissingColumns=True)
    b = plan_buckets(both, ["id"], ["at", "is_reading", "seq"])
    checked = rolling.running_maxima(b, {name: f"_{name}" for name in limits}).where("is_reading = 1")
    t = F.col("temperature")
    found = F.array(*[F.struct(F.lit(name).alias("entry_key"), F.col(f"_{name}.value").alias("limit_value"),
                               (breach(t, F.col(f"_{name}.value")) & ~F.isnan(t) & ~F.isnan(F.col(f"_{name}.value"))).alias("hit"))
                      for name, breach in limits.items()])
    return (checked.select(F.col("seq").alias("line_seq"), "id", "temperature", F.explode(found).alias("f")).where("f.hit")
            .select("line_seq", "id", "f.entry_key", "f.limit_value", "temperature"))


# --- CSV table in, CSV file out --------------------------------------------------

def csv_table_filter_to_csv(spark: SparkSession, base: str, sensor: str = "sensor_6") -> DataFrame:
    """Register the reading lines as a headerless CSV table, select one
    sensor's id and temperature with SQL and write headerless CSV whose
    columns (id, temperature) take the result by position; returns the
    written files read back."""
    lines = raw_lines(spark, base, ["value"])
    reject_lines(lines, keep=["value"]).write.text(scratch_folder(spark, "csv_table_filter_quarantine"))
    register_reading_csv(lines, "sensor_csv")
    result = spark.sql(f"SELECT id, temp FROM sensor_csv WHERE id = '{sensor}'")
    out = scratch_folder(spark, "csv_table_filter_to_csv")
    write_headerless_csv(result, out, ["id", "temperature"])
    return read_headerless_csv(spark, out, "id string, temperature double")


def csv_reading_files(spark: SparkSession, base: str) -> DataFrame:
    """Write the raw lines as text files, one folder per source, and read them
    back with their position."""
    path = scratch_folder(spark, "csv_reading_files")
    write_lines_by_source(raw_lines(spark, base, ["source", "line_seq", "value"]), path)
    return read_lines_by_source(spark, path)
