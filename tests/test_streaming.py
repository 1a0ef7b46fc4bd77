"""Streams give the same rows however their tables are stored and cut, and go on
after a stop."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import compare, duck_connection, multiset_diff
from tests.helpers import copy_split
from thermocline.operators import prefix
from thermocline.plans import ingest, readings, state, text, text_sql, topic, topic_sql
from thermocline.plans import readings_sql as rsql
from thermocline.streaming import runner

TABLES = ["reading_lines", "topic_records", "word_lines", "state_ops", "sensor_temps"]


def rows(df, columns=None):
    return [tuple(r) for r in df.select(*(columns or df.columns)).collect()]


def same(got, want):
    columns = want.columns
    return not any(multiset_diff(rows(got, columns), rows(want, columns)))


# every job that reads a stream
STREAMS = [ingest.text_file_stream_once, ingest.stream_table_select, ingest.checkpointed_ingest_restart, ingest.word_count_stream_restart,
           ingest.rolling_word_count_stream, ingest.keyed_map_state_stream, ingest.word_frequency_histogram_stream, ingest.keyed_running_count_stream, topic.topic_sensor_messages,
           topic.topic_parse_readings_stream, topic.topic_reformat_to_topic, topic.topic_group_count_avg_stream,
           topic.topic_rolling_max_by_stream, topic.topic_jump_alert_stream, topic.topic_coldest_window_stream, topic.topic_rising_alert_live,
           topic.topic_rising_alert_replay, topic.topic_upsert_last_temperature, topic.topic_distinct_readings_stream, topic.topic_sensor_status,
           topic.topic_spike_filter_stream, topic.topic_measurement_gap_stream]


@pytest.fixture(scope="module")
def as_folders(small, tmp_path_factory):
    """The small tables, each a folder of part files, beside an older copy."""
    base = tmp_path_factory.mktemp("folders")
    for name in TABLES:
        table = pq.read_table(f"{small}/{name}.parquet")
        os.mkdir(base / f"{name}.parquet")
        for k in range(3):
            a, b = k * table.num_rows // 3, (k + 1) * table.num_rows // 3
            pq.write_table(table.slice(a, b - a), base / f"{name}.parquet" / f"part-{k}.parquet")
        pq.write_table(table, base / f"{name}_old.parquet")
    return str(base)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_folders_of_part_files_are_read_whole(spark, small, as_folders, job):
    found = job(spark, as_folders)
    assert found.count() > 0 and same(found, job(spark, small))


def landed_in_two_runs(spark, small, folder, table, order_col, run):
    """Land the first half of the files, run, land the rest, run again."""
    parts = copy_split(spark, small, table, folder / "all", 4, order_col)
    landing = folder / "landing"
    landing.mkdir()
    shutil.copy2(f"{small}/sensor_temps.parquet", landing)
    paths = runner.new_paths(spark, f"test-{table}")
    for some in (parts[:2], parts[2:]):
        for p in some:
            shutil.copy2(p, landing)
        result = run(str(landing), paths)
    return paths, result


def test_ingest_survives_restart(spark, small, tmp_path):
    paths, _ = landed_in_two_runs(spark, small, tmp_path, "reading_lines", "line_seq",
                                  lambda base, p: ingest.ingest_readings(spark, base, p, max_files_per_trigger=1))
    assert same(ingest.ingested_readings(spark, paths), readings.parse_readings(spark, small))


@pytest.mark.parametrize("job,batch_job", [(ingest.keyed_running_count_stream, readings.keyed_running_count),
                                           (ingest.running_total_stream, readings.operator_state_running_count)],
                         ids=lambda job: job.__name__)
def test_running_count_takes_late_lines_in_their_place(spark, small, tmp_path, job, batch_job):
    # files are cut by text, so later files hold lines with smaller numbers
    _, counts = landed_in_two_runs(spark, small, tmp_path, "reading_lines", "value",
                                   lambda base, p: job(spark, base, p, max_files_per_trigger=1, stretch_rows=701))
    assert same(counts, batch_job(spark, small))


def test_recent_history_survives_restart(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(prefix, "DEFAULT_ROWS_PER_BUCKET", 101)
    _, found = landed_in_two_runs(spark, small, tmp_path, "reading_lines", "line_seq",
                                  lambda base, p: ingest.keyed_recent_history_stream(spark, base, p, max_files_per_trigger=1))
    assert not any(compare(found, duck_connection(small), rsql.RECENT_TEN_TEMPERATURES_SQL))


def test_word_totals_survive_restart(spark, small, tmp_path):
    paths, _ = landed_in_two_runs(spark, small, tmp_path, "word_lines", "line_id",
                                  lambda base, p: ingest.update_word_totals(spark, base, p, max_files_per_trigger=1))
    assert same(ingest.word_totals(paths).read(spark), text.batch_word_count(spark, small))


def test_map_state_survives_restart(spark, small, tmp_path):
    paths, _ = landed_in_two_runs(spark, small, tmp_path, "state_ops", "op_seq",
                                  lambda base, p: ingest.update_map_state(spark, base, p, max_files_per_trigger=1))
    assert same(ingest.map_tables(paths)[1].read(spark), state.keyed_map_state(spark, small))


def test_rolling_word_count_survives_restart(spark, small, tmp_path):
    _, found = landed_in_two_runs(
        spark, small, tmp_path, "word_lines", "line_id",
        lambda base, p: ingest.rolling_word_count_stream(spark, base, max_files_per_trigger=1, paths=p))
    assert not any(compare(found, duck_connection(small), text_sql.RUNNING_WORD_COUNTS_SQL))


@pytest.mark.parametrize("job", [j for j in STREAMS if j.__name__.startswith("topic_")], ids=lambda job: job.__name__)
def test_topic_jobs_resume_and_ignore_the_cuts(spark, small, tmp_path, monkeypatch, job):
    monkeypatch.setattr(prefix, "DEFAULT_ROWS_PER_BUCKET", 101)
    # one file per stretch of partitions: order over the topic differs from the order of reading
    _, found = landed_in_two_runs(spark, small, tmp_path, "topic_records", "partition",
                                  lambda base, p: job(spark, base, p, max_files_per_trigger=1))
    assert same(found, job(spark, small))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_topic_jobs_match_statements(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    duck = duck_connection(base)
    for job, sql in [(topic.topic_parse_readings_stream, topic_sql.VALID_MESSAGES_SQL),
                     (topic.topic_group_count_avg_stream, topic_sql.MESSAGE_COUNT_AVG_SQL),
                     (topic.topic_upsert_last_temperature, topic_sql.MESSAGE_LAST_TEMPERATURE_TABLE_SQL),
                     (topic.topic_jump_alert_stream, topic_sql.MESSAGE_JUMPS_OF_TEN_SQL),
                     (topic.topic_rolling_max_by_stream, topic_sql.RUNNING_BEST_MESSAGE_SQL),
                     (topic.topic_distinct_readings_stream, topic_sql.DISTINCT_MESSAGE_READINGS_SQL),
                     (topic.topic_sensor_status, topic_sql.SENSOR_STATUS_SQL),
                     (topic.topic_spike_filter_stream, topic_sql.SPIKES_SQL),
                     (topic.topic_measurement_gap_stream, topic_sql.MEASUREMENT_GAPS_SQL),
                     (ingest.keyed_recent_history_stream, rsql.RECENT_TEN_TEMPERATURES_SQL),
                     (ingest.keyed_running_count_stream, rsql.RUNNING_COUNT_PER_ID_SQL)]:
        extra, missing = compare(job(spark, base), duck, sql)
        assert not extra and not missing, job.__name__


def test_topic_messages_decode_with_replacement(spark, small):
    got = {(r.partition, r.offset): r.value for r in topic.topic_sensor_messages(spark, small).collect()}
    raw = spark.read.parquet(f"{small}/topic_records.parquet").where("topic = 'sensor'").collect()
    assert got == {(r.partition, r.offset): None if r.value is None else bytes(r.value).decode("utf-8", errors="replace") for r in raw}


def test_replayed_batches_change_nothing(spark, small):
    target = runner.StoredTable(runner.new_paths(spark, "upsert").output(), "id string, temp double, arrival struct<line_seq:bigint>")
    first = rows(readings.db_last_temperature_upsert(spark, small, target, batch_id=0))
    for batch_id in (0, 1, 2, 3):
        assert not any(multiset_diff(rows(readings.db_last_temperature_upsert(spark, small, target, batch_id)), first))


def test_only_a_missing_table_counts_as_empty(spark, tmp_path):
    assert runner.read_batches(spark, str(tmp_path / "none"), "a int").collect() == []
    (tmp_path / "bad" / "batch_id=0").mkdir(parents=True)
    (tmp_path / "bad" / "batch_id=0" / "part-0.parquet").write_text("not parquet")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        runner.read_batches(spark, str(tmp_path / "bad"), "a int").collect()


def test_small_batch_rewrites_only_its_parts_of_a_table(spark, tmp_path):
    table = runner.StoredTable(str(tmp_path / "t"), "k long, v long", ("k",), parts=32)
    put = runner.replace_by_key(["k"])
    table.merge(spark.range(2000).selectExpr("id k", "0L v"), 0, put)
    want = {k: 0 for k in range(2000)}
    for batch_id in range(1, 6):
        table.merge(spark.createDataFrame([(7, batch_id), (9000 + batch_id, 1)], table.schema), batch_id, put)
        want |= {7: batch_id, 9000 + batch_id: 1}
        assert len(list((tmp_path / "t" / f"version={batch_id}").glob("part=*"))) <= 2
        assert {r.k: r.v for r in table.read(spark).collect()} == want


def test_table_resumes_after_a_stop_at_any_point(spark, tmp_path):
    def table():
        return runner.StoredTable(str(tmp_path / "t"), "k long, v long", ("k",), parts=4)

    def total(known, rows):
        return known.unionByName(rows).groupBy("k").agg(F.sum("v").alias("v"))

    first, more = spark.range(20).selectExpr("id k", "1L v"), spark.range(10).selectExpr("id k", "5L v")
    unfinished = tmp_path / "t" / "version=-1"
    (unfinished / "part=0").mkdir(parents=True)
    table().start_with(first)
    table().merge(more, 0, total)
    (tmp_path / "t" / "version=0" / "_COMPLETE").unlink()
    assert {r.v for r in table().read(spark).collect()} == {1}
    for _ in range(2):  # the batch runs again, also when it was complete
        table().merge(more, 0, total)
        assert sorted(r.v for r in table().read(spark).collect()) == [1] * 10 + [6] * 10
    table().merge(first, 1, lambda known, rows: rows.where("false"))
    assert table().read(spark).count() == 0


def test_text_folder_counts_each_line_once(spark, small):
    paths = runner.new_paths(spark, "text-folder")
    once = rows(ingest.text_folder_word_count(spark, small, paths))
    assert not any(multiset_diff(rows(ingest.text_folder_word_count(spark, small, paths)), once))


def test_changes_of_the_word_histogram_give_the_histogram(spark, small, tmp_path):
    duck = duck_connection(small)
    # files are cut by text, so each has many words of the others
    paths, found = landed_in_two_runs(spark, small, tmp_path, "word_lines", "value",
                                      lambda base, p: ingest.word_frequency_histogram_stream(spark, base, p, max_files_per_trigger=1))
    assert not any(compare(found, duck, text_sql.WORD_HISTOGRAM_SQL))
    current = {}
    for batch_id in range(4):
        changes = spark.read.parquet(f"{paths.output('changes')}/batch_id={batch_id}").collect()
        for change in sorted(changes, key=lambda c: c.is_add):
            if change.is_add:
                assert change.n not in current
                current[change.n] = change.words
            else:
                assert current.pop(change.n) == change.words
        assert changes
    assert current == {r.n: r.words for r in found.collect()}
