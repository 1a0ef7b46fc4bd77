"""Every batch job against the DuckDB statement of what it returns, on the
smallest tables; order-dependent jobs again with tiny scan buckets so the
carried state crosses many bucket boundaries."""

import pytest

from thermocline.operators import prefix
from thermocline.plans import ingest as I
from thermocline.plans import readings as R
from thermocline.plans import readings_sql as RS
from thermocline.plans import state as S
from thermocline.plans import state_sql as SS
from thermocline.plans import text as T
from thermocline.plans import text_sql as TS
from tests.compare import compare, duck_connection

CASES = [
    (R.parse_readings, RS.VALID_READINGS_SQL),
    (R.reading_line_rejects, RS.REJECTED_LINES_SQL),
    (R.reading_file_validation_report, RS.SOURCE_VALIDATION_SQL),
    (R.keyed_repartition, RS.READINGS_PER_ID_ONE_PARTITION_SQL),
    (R.high_low_split, RS.HIGH_LOW_TAGS_SQL),
    (R.high_low_connect, RS.CONNECTED_WARNINGS_SQL),
    (R.fan_out_branches, RS.BRANCH_OUTPUTS_SQL),
    (R.side_output_low_temperature, RS.TEMPERATURE_ROUTES_SQL),
    (I.stream_table_select, RS.SENSOR_1_SELECTION_SQL),
    (R.sql_select_where, RS.SENSOR_6_SELECTION_SQL),
    (R.table_group_count_avg, RS.COUNT_AVG_PER_ID_SQL),
    (R.sql_group_count_avg, RS.COUNT_AVG_PER_ID_SQL),
    (R.processing_time_tumbling_count, RS.PROCESSING_TIME_20S_COUNTS_SQL),
    (R.processing_time_window_summary, RS.PROCESSING_TIME_15S_END_MS_SQL),
    (R.event_time_window_count_avg, RS.EVENT_TIME_15S_COUNT_AVG_SQL),
    (R.tumbling_coldest_reading, RS.COLDEST_PER_15S_WINDOW_SQL),
    (R.event_time_timer_fires, RS.EVENT_TIMER_FIRES_SQL),
    (R.db_last_temperature_upsert, RS.LAST_FINITE_TEMPERATURE_TABLE_SQL),
    (R.csv_table_filter_to_csv, RS.SENSOR_6_CSV_ROWS_SQL),
    (R.line_lengths_job, RS.LINE_LENGTHS_SQL),
    (R.line_fields_job, RS.LINE_FIELDS_SQL),
    (R.lines_without_sensor, RS.LINES_WITHOUT_SENSOR_1_SQL),
    (I.running_total_stream, RS.RUNNING_COUNT_ALL_SQL),
    (I.text_folder_word_count, TS.WORD_TOTALS_SQL),
    (R.window_function_summary, RS.PROCESSING_TIME_15S_END_MS_SQL),
    (R.user_aggregate_mean, RS.MEAN_PER_ID_SQL),
    (R.csv_reading_files, RS.LINES_BY_SOURCE_SQL),
    (S.keyed_map_state, SS.FINAL_MAP_ENTRIES_SQL),
    (T.tokenize_words, TS.TOKENS_SQL),
    (T.batch_word_count, TS.WORD_TOTALS_SQL),
]

SCANS = [
    (R.rolling_max_by_reading, RS.RUNNING_BEST_READING_SQL),
    (R.rolling_max_temperature, RS.RUNNING_MAX_FIRST_TIMESTAMP_SQL),
    (R.rolling_reduce_latest_time, RS.RUNNING_MAX_OWN_TIMESTAMP_SQL),
    (R.keyed_running_count, RS.RUNNING_COUNT_PER_ID_SQL),
    (R.operator_state_running_count, RS.RUNNING_COUNT_ALL_SQL),
    (R.keyed_recent_history, RS.RECENT_TEN_TEMPERATURES_SQL),
    (R.temperature_jump_alert, RS.JUMPS_OF_TEN_SQL),
    (R.warming_phases, RS.WARMING_PHASES_SQL),
    (R.rolling_user_reduce, RS.RUNNING_MAX_OWN_TIMESTAMP_SQL),
    (R.count_window_user_average, RS.EVERY_SECOND_MEAN_OF_TEN_SQL),
    (R.count_window_average, RS.EVERY_SECOND_MEAN_OF_TEN_SQL),
    (R.retract_changelog_count_avg, RS.COUNT_AVG_CHANGELOG_SQL),
    (R.watermark_bounded, RS.BOUNDED_WATERMARK_SQL),
    (R.watermark_ascending, RS.ASCENDING_WATERMARK_SQL),
    (R.keyed_process_context, RS.PROCESS_CONTEXT_SQL),
    (R.late_row_drop, RS.DROPPED_LATE_ROWS_SQL),
    (R.late_row_summary, RS.LATENESS_PER_ID_SQL),
    (R.event_time_coldest_per_window, RS.COLDEST_KEPT_PER_15S_WINDOW_SQL),
    (R.late_window_corrections, RS.LATE_WINDOW_CORRECTIONS_SQL),
    (R.alarm_limit_breaches, RS.LIMIT_BREACHES_SQL),
    (R.processing_time_timer_deadlines, RS.FIVE_SECOND_DEADLINES_SQL),
    (T.rolling_word_count, TS.RUNNING_WORD_COUNTS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(base):
    return duck_connection(base)


def _check(spark, base, duck, job, sql):
    only_spark, only_duck = compare(job(spark, base), duck, sql)
    assert not only_spark and not only_duck, (list(only_spark.items())[:3],
                                              list(only_duck.items())[:3])


@pytest.mark.parametrize("job,sql", CASES + SCANS, ids=lambda x: getattr(x, "__name__", "sql"))
def test_job_matches_statement(spark, base, duck, job, sql):
    _check(spark, base, duck, job, sql)


@pytest.mark.parametrize("job,sql", SCANS, ids=lambda x: getattr(x, "__name__", "sql"))
def test_scan_with_tiny_buckets(spark, base, duck, job, sql, monkeypatch):
    monkeypatch.setattr(prefix, "DEFAULT_ROWS_PER_BUCKET", 37)
    _check(spark, base, duck, job, sql)
