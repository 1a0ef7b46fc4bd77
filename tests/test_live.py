"""Live jobs: nothing depends on where the input was cut, timers and windows don't
wait for more input of their sensor, and what is done leaves no state behind."""

import shutil

import pytest

from tests.compare import compare, duck_connection
from tests.helpers import copy_split, write_lines, write_table
from tests.test_streaming import landed_in_two_runs
from thermocline.operators import prefix
from thermocline.plans import live, readings_sql as rsql
from thermocline.streaming import runner

JOBS = [(live.window_report_stream, rsql.WINDOW_REPORTS_SQL), (live.sensor_outage_stream, rsql.SENSOR_OUTAGES_SQL),
        (live.event_time_timer_stream, rsql.EVENT_TIMER_FIRES_SQL)]
NAMES = dict(ids=lambda x: getattr(x, "__name__", "sql"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, **NAMES)
def test_live_job_matches_statement(spark, data_dir, job, sql, scale):
    base = f"{data_dir}/{scale}"
    assert not any(compare(job(spark, base), duck_connection(base), sql))


@pytest.mark.parametrize("job,sql", JOBS, **NAMES)
def test_cuts_and_restarts_change_nothing(spark, small, tmp_path, monkeypatch, job, sql):
    monkeypatch.setattr(prefix, "DEFAULT_ROWS_PER_BUCKET", 101)
    _, found = landed_in_two_runs(spark, small, tmp_path, "reading_lines", "line_seq",
                                  lambda base, p: job(spark, base, p, max_files_per_trigger=1))
    assert not any(compare(found, duck_connection(small), sql))


def test_closed_windows_are_published_once_and_leave_no_state(spark, small, tmp_path):
    parts = copy_split(spark, small, "reading_lines", tmp_path / "all", 6, "line_seq")
    landing = tmp_path / "landing"
    landing.mkdir()
    paths, held = runner.new_paths(spark, "window-state"), []
    for part in parts:
        shutil.copy2(part, landing)
        live.window_report_stream(spark, str(landing), paths)
        held.append(runner.read_state(spark, live.open_windows(paths)).count())
    published = runner.read_batches(spark, paths.output("reports"), live.REPORT)
    assert published.count() == published.select("id", "w").distinct().count() > 10 * max(held)


def test_timer_fires_while_its_sensor_is_silent(spark, tmp_path):
    # readings made up for the test, one line a second
    write_lines(tmp_path, ["a,1,20.0", "b,1,20.0", "b,2,20.0"])
    paths = runner.new_paths(spark, "outage")

    def alerts():
        live.sensor_outage_stream(spark, str(tmp_path), paths)
        return [(r.id, r.resumed_at != live.NOT_YET) for r in spark.read.schema(live.OUTAGE).parquet(paths.output("outages")).collect()]

    assert alerts() == []
    later = [(4 + k, line) for k, line in enumerate(["b,3,20.0"] * 5)]
    write_table(tmp_path, "reading_lines", [(k, at_second(k), "s", k, line) for k, line in later], "reading_lines-1.parquet")
    assert alerts() == [("a", False)]
    write_table(tmp_path, "reading_lines", [(9, at_second(9), "s", 9, "a,9,20.0")], "reading_lines-2.parquet")
    assert sorted(alerts()) == [("a", False), ("a", True)]


def at_second(k):
    import datetime as dt
    return dt.datetime(2026, 3, 2) + dt.timedelta(seconds=k - 1)


def test_times_at_the_ends_of_their_range(spark, tmp_path):
    base = write_lines(tmp_path, ["s,100,3.0", "s,-9223372036854775808,2.0", "t,-5,1.0", "s,9223372036854775807,1.0", "s,200,4.0"])
    reports = live.window_report_stream(spark, base).collect()
    assert len(reports) == 5 and sum(r.on_time for r in reports) == 2 and sum(r.late for r in reports) == 3
    assert live.event_time_timer_stream(spark, base).where("fire_time is not null").count() == 3
