"""Incremental file-stream jobs: line delivery, checkpointed ingest, running
counts, word totals and per-sensor map state, each resumable.

``base`` holds the landed files (Parquet tables of raw rows here); a stream
lists them, processes what is present and stops.  Running the same job again
with the same ``paths`` goes on from its checkpoint: files already committed are
not read again and stored tables are carried on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.operators import tables, words
from thermocline.operators.mapstate import map_registers, maps_from_registers, merged_registers
from thermocline.operators.parsing import parse_lines, reading_struct
from thermocline.operators.prefix import plan_buckets
from thermocline.operators.rolling import history_after_tails, running_count
from thermocline.sources.files import stream_text_lines
from thermocline.sources.tables import stream_table
from thermocline.streaming import runner
from thermocline.streaming.runner import StoredTable, StreamPaths
from thermocline.streaming.running import STRETCH_ROWS, RunningTable, position

READINGS_SCHEMA = "line_seq bigint, id string, timestamp bigint, temperature double"


def text_file_stream_once(spark: SparkSession, base: str) -> DataFrame:
    """Deliver every line present at start exactly once, then stop."""
    paths = runner.new_paths(spark, "text_file_stream_once")
    lines = stream_table(spark, base, "reading_lines").select("line_seq", "value")
    runner.run_to_files(lines, paths.output(), paths.checkpoint)
    return spark.read.schema("line_seq bigint, value string").parquet(paths.output())


def stream_table_select(spark: SparkSession, base: str, sensor: str = "sensor_1") -> DataFrame:
    """Register the reading stream as the named table ``readings`` and emit
    id and temperature of one sensor as an append-only stream."""
    paths = runner.new_paths(spark, "stream_table_select")
    lines = stream_table(spark, base, "reading_lines").select("line_seq", "value")
    tables.register_readings(parse_lines(lines), "readings", temperature_as="temperature")
    selected = spark.sql("SELECT id, temperature FROM readings WHERE id = :sensor", {"sensor": sensor})
    runner.run_to_files(selected, paths.output(), paths.checkpoint)
    return spark.read.schema("id string, temperature double").parquet(paths.output())


def ingest_readings(spark: SparkSession, base: str, paths: StreamPaths,
                    max_files_per_trigger: int | None = None) -> None:
    """Parse newly landed lines into the ``readings`` table and quarantine
    the rest, each micro-batch written once."""
    lines = (stream_table(spark, base, "reading_lines", max_files_per_trigger)
             .select("line_seq", "value")
             .withColumn("_reading", reading_struct(F.col("value"))))
    writer = runner.idempotent_batch_writer({
        "readings": lambda b: b.where(F.col("_reading").isNotNull()).select("line_seq", "_reading.*"),
        "quarantine": lambda b: b.where(F.col("_reading").isNull()).select("line_seq", "value"),
    }, paths)
    runner.run_foreach_batch(lines, writer, paths.checkpoint)


def ingested_readings(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return runner.read_batches(spark, paths.output("readings"), READINGS_SCHEMA)


def checkpointed_ingest_restart(spark: SparkSession, base: str) -> DataFrame:
    paths = runner.new_paths(spark, "checkpointed_ingest_restart")
    ingest_readings(spark, base, paths)
    return ingested_readings(spark, paths)


def _positions(spark: SparkSession, base: str, job: str, columns: dict[str, str], keys: list[str], paths: StreamPaths | None,
               max_files_per_trigger: int | None, stretch_rows: int) -> DataFrame:
    """Put newly landed readings in their places among the stored ones, bad lines in
    quarantine, and return the position of every reading as ``n``."""
    paths = paths or runner.new_paths(spark, job)
    counts = RunningTable(paths.output("positions"), columns, keys, ["line_seq"], position(), stretch_rows)

    writer = runner.idempotent_batch_writer(
        {"quarantine": lambda b: b.where(F.col("_reading").isNull()).select("line_seq", "value")}, paths,
        also=lambda b, batch_id: counts.add(b.where(F.col("_reading").isNotNull()).select("line_seq", "_reading.*"), batch_id))
    lines = stream_table(spark, base, "reading_lines", max_files_per_trigger).select("line_seq", "value")
    runner.run_foreach_batch(lines.withColumn("_reading", reading_struct(F.col("value"))), writer, paths.checkpoint)
    return counts.read(spark, "n")


def keyed_running_count_stream(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                               max_files_per_trigger: int | None = None, stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """Running count of readings per sensor while lines stream in.  A line that comes
    late takes its place by ``line_seq`` and raises the counts behind it; only its own
    stretch of lines is counted again."""
    return _positions(spark, base, "keyed_running_count_stream", {"line_seq": "bigint", "id": "string"}, ["id"],
                      paths, max_files_per_trigger, stretch_rows)


def keyed_recent_history_stream(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                                max_files_per_trigger: int | None = None, cap: int = 10) -> DataFrame:
    """Up to ``cap`` earlier temperatures of its sensor for every reading while lines
    stream in, in their order.  Each sensor's last ones are all that a micro-batch
    reads of what came before."""
    paths = paths or runner.new_paths(spark, "keyed_recent_history_stream")
    recent = StoredTable(paths.output("recent"), "id string, tail array<double>", ("id",), runner.TABLE_PARTS)

    def follow(batch: DataFrame, batch_id: int) -> None:
        readings = parse_lines(batch).select("line_seq", "id", "temperature")
        scan = plan_buckets(readings, ["id"], ["line_seq"], stats_source=batch.select("line_seq"))
        found, tails = history_after_tails(scan, "temperature", cap, recent.read(batch.sparkSession, batch_id))
        folder = f"{paths.output()}/{runner.BATCH_ID}={batch_id}"
        found.select("line_seq", "id", "temperature", "history").write.mode("overwrite").parquet(folder)
        recent.merge(tails, batch_id, runner.replace_by_key(["id"]))

    lines = stream_table(spark, base, "reading_lines", max_files_per_trigger).select("line_seq", "value")
    runner.run_foreach_batch(lines, follow, paths.checkpoint)
    return runner.read_batches(spark, paths.output(), "line_seq bigint, id string, history array<double>")


def running_total_stream(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                         max_files_per_trigger: int | None = None, stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """Running count of all readings while lines stream in, carried on from saved
    totals after a stop: each reading's position among all so far."""
    return _positions(spark, base, "running_total_stream", {"line_seq": "bigint"}, [], paths, max_files_per_trigger, stretch_rows)


def text_folder_word_count(spark: SparkSession, base: str, paths: StreamPaths | None = None) -> DataFrame:
    """Stream a folder of text files into word totals.  New note lines are landed
    as text files first, each once; a text file has no line numbers, and needs none
    here."""
    paths = paths or runner.new_paths(spark, "text_folder_word_count")
    runner.run_to_files(stream_table(spark, base, "word_lines").select("value"), paths.output("files"), f"{paths.root}/landing", fmt="text")
    totals = word_totals(paths)
    lines = stream_text_lines(spark, paths.output("files")).withColumn("line_id", F.lit(0))
    runner.run_foreach_batch(
        lines, lambda batch, batch_id: totals.merge(words.word_count(words.tokenize(batch)), batch_id, _add_counts), paths.checkpoint)
    return totals.read(spark)


def word_totals(paths: StreamPaths) -> StoredTable:
    return StoredTable(paths.output("totals"), "word string, count bigint", ("word",), runner.TABLE_PARTS)


def _add_counts(table: DataFrame, rows: DataFrame) -> DataFrame:
    return table.unionByName(rows).groupBy("word").agg(F.sum("count").alias("count"))


def update_word_totals(spark: SparkSession, base: str, paths: StreamPaths,
                       max_files_per_trigger: int | None = None) -> None:
    """Add the words of newly landed lines to the table of current totals."""
    totals = word_totals(paths)
    runner.run_foreach_batch(
        stream_table(spark, base, "word_lines", max_files_per_trigger),
        lambda batch, batch_id: totals.merge(words.word_count(words.tokenize(batch)), batch_id, _add_counts), paths.checkpoint)


def word_count_stream_restart(spark: SparkSession, base: str) -> DataFrame:
    paths = runner.new_paths(spark, "word_count_stream_restart")
    update_word_totals(spark, base, paths)
    return word_totals(paths).read(spark)


def histogram_changes(known: DataFrame, rows: DataFrame) -> DataFrame:
    """Words (word, count) with new occurrences as changes of the histogram: each
    word leaves the total ``n`` that it had and joins its new one."""
    both = rows.join(known.withColumnRenamed("count", "before"), "word", "left")
    moves = F.array(F.struct(F.col("before").alias("n"), F.lit(-1).cast("long").alias("words")),
                    F.struct((F.coalesce("before", F.lit(0)) + F.col("count")).alias("n"), F.lit(1).cast("long").alias("words")))
    return (both.select(F.explode(moves).alias("move")).select("move.*").where("n is not null")
            .groupBy("n").agg(F.sum("words").alias("words")).where("words <> 0"))


def word_histogram_table(paths: StreamPaths) -> StoredTable:
    return StoredTable(paths.output("histogram"), "n bigint, words bigint")


def word_frequency_histogram_stream(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """How many words occur once, twice and so on, while text streams in.

    Every micro-batch only looks up its own words.  It emits a changelog
    (``changes``: is_add, n, words) that takes back each outdated row of the
    histogram and adds the new one; applied in order, it gives the histogram."""
    paths = paths or runner.new_paths(spark, "word_frequency_histogram_stream")
    totals, histogram = word_totals(paths), word_histogram_table(paths)

    def update(batch: DataFrame, batch_id: int) -> None:
        counted = words.word_count(words.tokenize(batch)).persist()
        try:
            known = totals.read(batch.sparkSession, batch_id, totals.parts_of(counted))
            moved = histogram_changes(known, counted).persist()
            before = histogram.read(batch.sparkSession, batch_id)
            changed = moved.join(before.withColumnRenamed("words", "old"), "n", "left")
            messages = F.array(F.struct(F.lit(False).alias("is_add"), "n", F.col("old").alias("words")),
                               F.struct(F.lit(True).alias("is_add"), "n", (F.coalesce("old", F.lit(0)) + F.col("words")).alias("words")))
            (changed.select(F.explode(messages).alias("message")).select("message.*").where("words > 0")
             .write.mode("overwrite").parquet(f"{paths.output('changes')}/{runner.BATCH_ID}={batch_id}"))
            histogram.merge(moved, batch_id, lambda table, rows: table.unionByName(rows).groupBy("n").agg(
                F.sum("words").alias("words")).where("words > 0"))
            totals.merge(counted, batch_id, _add_counts)
            moved.unpersist()
        finally:
            counted.unpersist()

    runner.run_foreach_batch(stream_table(spark, base, "word_lines", max_files_per_trigger), update, paths.checkpoint)
    return histogram.read(spark)


def running_word_counts(paths: StreamPaths):
    """``foreachBatch`` body: running counts of one micro-batch of lines.

    The batch's tokens get a skew-proof bucketed running count per word
    (hot words are split over order-range buckets), offset by each word's
    total from earlier micro-batches.
    """
    totals = word_totals(paths)

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            tokens = words.tokenize(batch)
            b = plan_buckets(tokens, ["word"], ["line_id", "pos"], stats_source=batch.select("line_id"))
            earlier = totals.read(batch.sparkSession, before=batch_id)
            out = running_count(b, "_n").join(earlier, "word", "left").select(
                "line_id", "pos", "word", (F.coalesce("count", F.lit(0)) + F.col("_n")).alias("n"))
            out.write.mode("overwrite").parquet(f"{paths.output()}/{runner.BATCH_ID}={batch_id}")
            totals.merge(words.word_count(tokens), batch_id, _add_counts)
        finally:
            batch.unpersist()
    return run


def rolling_word_count_stream(spark: SparkSession, base: str,
                              max_files_per_trigger: int | None = None,
                              paths: StreamPaths | None = None) -> DataFrame:
    """Running count per word over a stream of lines; each occurrence gets
    the word's count so far, in (line_id, position) order."""
    paths = paths or runner.new_paths(spark, "rolling_word_count")
    lines = stream_table(spark, base, "word_lines", max_files_per_trigger).select("line_id", "value")
    runner.run_foreach_batch(lines, running_word_counts(paths), paths.checkpoint)
    return runner.read_batches(spark, paths.output(), "line_id bigint, pos int, word string, n bigint")


def map_tables(paths: StreamPaths) -> tuple[StoredTable, StoredTable]:
    """Last writes of every map entry, and the current maps."""
    return (StoredTable(paths.output("registers"), "sensor string, _is_clear boolean, entry_key string, "
                        "_last struct<kind:string,value:double>, _last_seq bigint", ("sensor",), runner.TABLE_PARTS),
            StoredTable(paths.output("maps"), "sensor string, entry_key string, entry_value double", ("sensor",), runner.TABLE_PARTS))


def update_map_state(spark: SparkSession, base: str, paths: StreamPaths,
                     max_files_per_trigger: int | None = None) -> None:
    """Apply newly landed operations to the stored maps."""
    registers, maps = map_tables(paths)

    def apply(batch: DataFrame, batch_id: int) -> None:
        changed = map_registers(batch)
        registers.merge(changed, batch_id, lambda table, rows: merged_registers(table.unionByName(rows)))
        # both tables are cut alike, so the maps follow from the same parts
        maps.merge(changed.select("sensor"), batch_id, lambda _, rows: maps_from_registers(
            registers.read(batch.sparkSession, before=batch_id + 1, parts=maps.parts_of(rows))))

    runner.run_foreach_batch(stream_table(spark, base, "state_ops", max_files_per_trigger), apply, paths.checkpoint)


def keyed_map_state_stream(spark: SparkSession, base: str) -> DataFrame:
    paths = runner.new_paths(spark, "keyed_map_state_stream")
    update_map_state(spark, base, paths)
    return map_tables(paths)[1].read(spark)
