"""Jobs over a small sensor sample with results worked out by hand."""

import pytest

from thermocline.plans import readings as R
from tests.fixtures import BASE_TIME
from tests.helpers import write_lines, write_sensor_sample


@pytest.fixture(scope="module")
def sample(tmp_path_factory):
    return write_sensor_sample(tmp_path_factory.mktemp("sample"))


def per_id(rows, key="id"):
    out = {}
    for r in sorted(rows, key=lambda r: r.line_seq):
        out.setdefault(r[key], []).append(r)
    return out


def test_count_and_mean(spark, sample):
    got = {r.id: (r.cnt, r.avgTemp) for r in R.table_group_count_avg(spark, sample).collect()}
    assert got == {"kiln_a": (5, pytest.approx(30.8)), "kiln_b": (3, 27.5), "vent_3": (4, 8.0)}
    sql = {r.id: (r.cnt, r.avgTemp) for r in R.sql_group_count_avg(spark, sample).collect()}
    assert sql == got


def test_rolling_max_by_winners(spark, sample):
    rows = per_id(R.rolling_max_by_reading(spark, sample).collect())
    assert {k: [r.best_seq for r in v] for k, v in rows.items()} == {
        "kiln_a": [1, 2, 2, 2, 2], "kiln_b": [3, 6, 6], "vent_3": [5, 5, 10, 10]}


def test_rolling_max_and_reduce_finals(spark, sample):
    def last(rows):
        return {k: (v[-1].timestamp - BASE_TIME, v[-1].temperature) for k, v in per_id(rows).items()}

    assert last(R.rolling_max_temperature(spark, sample).collect()) == {
        "kiln_a": (40, 35.0), "kiln_b": (41, 40.5), "vent_3": (60, 19.0)}
    assert last(R.rolling_reduce_latest_time(spark, sample).collect()) == {
        "kiln_a": (90, 35.0), "kiln_b": (20, 40.5), "vent_3": (59, 19.0)}


def test_count_window_means(spark, sample):
    rows = per_id(R.count_window_average(spark, sample).collect())
    assert {k: [(r.k, r.avg_temp) for r in v] for k, v in rows.items()} == {
        "kiln_a": [(2, 28.75), (4, 30.875)], "kiln_b": [(2, 26.25)], "vent_3": [(2, 8.5), (4, 8.0)]}


def test_count_window_values_one_to_thirteen(spark, tmp_path):
    base = write_lines(tmp_path, [f"k,{i},{float(i)}" for i in range(1, 14)])
    got = [r.avg_temp for r in sorted(R.count_window_average(spark, base).collect(),
                                      key=lambda r: r.k)]
    assert got == [1.5, 2.5, 3.5, 4.5, 5.5, 7.5]


def test_jump_alerts(spark, sample):
    seqs = sorted(r.line_seq for r in R.temperature_jump_alert(spark, sample).collect())
    assert seqs == [2, 6, 9, 10, 12]


def test_high_low_routes(spark, sample):
    high = sorted(r.line_seq for r in R.high_low_split(spark, sample).collect() if r.tag == "high")
    assert high == [2, 4, 6, 8, 11]
    routes = {r.line_seq: r.route for r in R.side_output_low_temperature(spark, sample).collect()}
    assert sorted(k for k, v in routes.items() if v == "highTemp") == high
    connect = R.high_low_connect(spark, sample).collect()
    assert sum(1 for r in connect if r.id is None) == 7


def test_changelog_message_count(spark, sample):
    msgs = R.retract_changelog_count_avg(spark, sample).collect()
    assert len(msgs) == 21
    assert sum(1 for m in msgs if m.is_add) == 12


def test_fan_out_rows(spark, sample):
    rows = R.fan_out_branches(spark, sample).collect()
    labels = [r.label for r in rows]
    assert (labels.count("high"), labels.count("low"), labels.count("connect")) == (5, 7, 12)


def test_csv_round_trip_selects_one_sensor(spark, sample):
    rows = R.csv_table_filter_to_csv(spark, sample, "vent_3").collect()
    assert sorted((r.id, r.temperature) for r in rows) == [("vent_3", t) for t in (-4.0, 8.5, 8.5, 19.0)]


def test_nan_and_threshold_edges(spark, tmp_path):
    base = write_lines(tmp_path, ["a,1,30.0", "a,2,NaN", "a,3,Infinity", "a,4,-Infinity"])
    tags = {r.line_seq: r.tag for r in R.high_low_split(spark, base).collect()}
    assert tags == {1: "low", 2: "low", 3: "high", 4: "low"}


def test_upsert_keeps_unmatched_and_takes_last_arrived(spark, tmp_path):
    from tests.helpers import write_table
    base = write_lines(tmp_path, ["a,1,1.0", "a,0,2.0", "b,1,NaN", "c,5,3.0", "c,6,Infinity"])
    write_table(tmp_path, "sensor_temps", [("a", 9.0), ("z", None), ("b", 4.0)])
    got = {r.id: r.temp for r in R.db_last_temperature_upsert(spark, base).collect()}
    assert got == {"a": 2.0, "z": None, "b": 4.0, "c": 3.0}


def test_outputs_written_separately(spark, sample, tmp_path):
    from thermocline.operators import routing

    R.write_fan_out(R.fan_out_branches(spark, sample), str(tmp_path / "fan"))
    for label, n in [("high", 5), ("low", 7), ("connect", 12)]:
        assert spark.read.parquet(str(tmp_path / "fan" / f"label={label}")).count() == n
    routed = R.side_output_low_temperature(spark, sample)
    routing.write_routes(routed, str(tmp_path / "routes"))
    assert spark.read.parquet(str(tmp_path / "routes" / "route=lowTemp")).count() == 7
    b = R.keyed_scan(spark, sample, R.readings(spark, sample, ("arrived_at",)), ["id"])
    R.write_alerts(b, str(tmp_path / "jump"), str(tmp_path / "rising"))
    jumps = sorted(r.line_seq for r in spark.read.parquet(str(tmp_path / "jump")).collect())
    assert jumps == [2, 6, 9, 10, 12]
    assert spark.read.parquet(str(tmp_path / "rising")).count() == R.rising_temperature_alert(
        spark, sample).count()


def test_labelled_lines_tell_the_branches_apart(spark, sample):
    lines = [r.value for r in R.labelled_output_lines(spark, sample).collect()]
    assert sum(v.startswith("high> SensorReading{") for v in lines) == 5 and sum(v.startswith("low> SensorReading{") for v in lines) == 7
