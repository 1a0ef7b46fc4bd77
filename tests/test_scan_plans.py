"""Ordered scans read their input once and cut it into even buckets, and survive
readings at the ends of the range of times."""

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import write_lines, write_table
from thermocline.operators import prefix
from thermocline.operators.windows import by_seconds
from thermocline.plans import readings as R

SCANS = [R.rolling_max_by_reading, R.rolling_max_temperature, R.rolling_reduce_latest_time, R.keyed_running_count,
         R.operator_state_running_count, R.keyed_recent_history, R.temperature_jump_alert, R.count_window_average,
         R.retract_changelog_count_avg, R.watermark_bounded, R.watermark_ascending, R.keyed_process_context, R.late_row_drop,
         R.late_row_summary, R.event_time_coldest_per_window, R.coldest_with_and_without_late, R.rising_temperature_alert,
         R.processing_time_timer_deadlines, R.high_low_connect, R.branch_rows]


@pytest.mark.parametrize("job", SCANS, ids=lambda job: job.__name__)
def test_lines_are_read_once(spark, small, job, monkeypatch):
    monkeypatch.setattr(prefix, "DEFAULT_ROWS_PER_BUCKET", 500)
    found = job(spark, small)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # exchanges that are used again show their input again: count them apart
    scans = re.findall(r"^.*FileScan parquet.*\bvalue#.*$", re.sub(r"ReusedExchange.*", "", plan), re.M)
    assert len(scans) == 1, plan


@pytest.mark.parametrize("outliers", [[], [10 ** 15], [-10 ** 15, 10 ** 15]])
@pytest.mark.parametrize("quantiles", [4096, 16])
def test_buckets_hold_about_equal_numbers_of_rows(spark, monkeypatch, outliers, quantiles):
    monkeypatch.setattr(prefix, "MAX_QUANTILES", quantiles)
    rows = spark.range(100_000).union(spark.createDataFrame([(x,) for x in outliers], "id long"))
    spec = prefix.bucket_spec(rows, "id", 1000)
    sizes = [r["count"] for r in rows.groupBy(spec.column("id").alias("b")).count().collect()]
    share = 1 if quantiles == 4096 else 1 + 7 * bool(outliers)  # a stretch with an outlier may stay whole
    assert max(sizes) <= 1300 * share
    numbered = rows.select("id", spec.column("id").alias("b")).orderBy("id").agg(F.collect_list("b")).first()[0]
    assert numbered == sorted(numbered)


EXTREMES = ["s,9223372036854775807,1.0", "s,-9223372036854775808,2.0", "s,100,3.0", "s,200,4.0", "t,101,5.0"]


def test_extreme_times_pass_through_every_job(spark, tmp_path):
    base = write_lines(tmp_path, EXTREMES)
    for job in (R.watermark_bounded, R.watermark_ascending, R.keyed_process_context):
        rows = {r.line_seq: r for r in job(spark, base).collect()}
        assert len(rows) == 5 and rows[1].event_time is None and rows[3].event_time is not None
    # the first reading is ahead of all others, so every later window has closed
    assert sorted(r.line_seq for r in R.late_row_drop(spark, base).collect()) == [2, 3, 4, 5]
    summary = {r.id: tuple(r)[1:] for r in R.late_row_summary(spark, base).collect()}
    assert summary == {"s": (4, 3, 3), "t": (1, 1, 1)}
    assert [r.line_seq for r in R.event_time_coldest_per_window(spark, base).collect()] == [1]
    windows = {r.line_seq: r for r in R.tumbling_coldest_reading(spark, base).collect()}
    assert len(windows) == 5 and windows[2].window_start is None and windows[3].window_end is not None
    assert sum(r.cnt for r in R.event_time_window_count_avg(spark, base).collect()) == 5
    assert len(R.late_window_corrections(spark, base).collect()) == 4
    assert len(R.event_time_timer_fires(spark, base).collect()) == 5


def test_windows_in_seconds_equal_those_of_timestamps(spark):
    times = spark.range(-40, 40).withColumnRenamed("id", "t")
    w = by_seconds("t", 15)
    both = times.select(w.group.alias("w"), F.window(F.timestamp_seconds("t"), "15 seconds").alias("same")).select(
        (w.start == F.col("same.start")) & (w.end == F.col("same.end")))
    assert {r[0] for r in both.collect()} == {True}


def test_corrections_bring_published_windows_up_to_date(spark, small):
    published, whole = R.event_time_coldest_per_window(spark, small), R.tumbling_coldest_reading(spark, small)
    changes = R.late_window_corrections(spark, small)
    once = R.correct_windows(published, changes)
    assert sorted(once.collect()) == sorted(R.correct_windows(once, changes).collect()) == sorted(whole.collect())


def test_source_files_keep_lines_and_names_apart(spark, tmp_path):
    values = {"": ["a", "", " b ", "c\r", 'd"x",'], " ": ["e"], "A": ["f\ng"], "a": ["f"], "x/../y=%": ["h", "h"]}
    lines = [(k, None, source, 1, v) for k, (source, v) in enumerate((s, v) for s in values for v in values[s])]
    base = write_table(tmp_path, "reading_lines", lines)
    rows = sorted((r.source, r.pos, r.value) for r in R.csv_reading_files(spark, base).collect())
    assert rows == sorted((s, k, v) for s in values for k, v in enumerate("\n".join(values[s]).split("\n"), 1))
