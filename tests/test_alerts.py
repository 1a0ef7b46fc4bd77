"""Rising-temperature alerts against a row-by-row model of the rule, plus
timer cases built by hand."""

import datetime as dt
import math

import pytest

from thermocline.operators import prefix
from thermocline.plans import readings as R
from tests.helpers import write_table

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def model(rows, interval_us=10_000_000, initial=4.9e-324, fire_at_end=True):
    """rows: (id, seq, now_us, temp) -> alerts (id, armed_us, alert_us)."""
    out = []
    by_id = {}
    for r in sorted(rows, key=lambda r: r[1]):
        by_id.setdefault(r[0], []).append(r)
    for sid, seq_rows in by_id.items():
        last, deadline, armed = initial, None, None
        for _, _, now, t in seq_rows:
            if deadline is not None and deadline <= now:
                out.append((sid, armed, deadline))
                deadline = None
            comparable = not (math.isnan(t) or math.isnan(last))
            if comparable and t >= last and deadline is None:
                deadline, armed = now + interval_us, now
            elif comparable and t < last and deadline is not None:
                deadline = None
            last = t
        if deadline is not None and fire_at_end:
            out.append((sid, armed, deadline))
    return sorted(out)


def to_us(ts):
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp() * 1_000_000)


def spark_alerts(spark, base):
    return sorted((r.id, to_us(r.armed_at), to_us(r.alert_at))
                  for r in R.rising_temperature_alert(spark, base).collect())


def model_alerts(spark, base):
    readings = R.readings(spark, base, ("arrived_at",)).collect()
    return model([(r.id, r.line_seq, to_us(r.arrived_at), r.temperature) for r in readings])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("rows_per_bucket", [None, 53])
def test_matches_row_by_row_model(spark, data_dir, scale, rows_per_bucket, monkeypatch):
    if rows_per_bucket:
        monkeypatch.setattr(prefix, "DEFAULT_ROWS_PER_BUCKET", rows_per_bucket)
    base = f"{data_dir}/{scale}"
    assert spark_alerts(spark, base) == model_alerts(spark, base)


# (name, rows as (seconds, temperature), expected alert times in seconds)
CASES = [
    ("silence", [(0, 5)], [10]),
    ("plateau", [(0, 5), (4, 5), (8, 5)], [10]),
    ("a fall cancels", [(0, 5), (4, 6), (8, 3)], []),
    ("re-arm after a fall", [(0, 5), (4, 3), (6, 4)], [16]),
    ("re-arm after an alert", [(0, 5), (12, 6), (15, 7)], [10, 22]),
    ("fall exactly at the deadline", [(0, 5), (10, 1)], [10]),
    ("first reading not positive", [(0, -5), (3, -4)], [13]),
]


@pytest.mark.parametrize("name,rows,expected", CASES, ids=[c[0] for c in CASES])
def test_timer_cases(spark, tmp_path, name, rows, expected):
    lines = [(i + 1, EPOCH + dt.timedelta(seconds=s), "s", i + 1, f"k,{s},{float(t)}")
             for i, (s, t) in enumerate(rows)]
    base = write_table(tmp_path, "reading_lines", lines)
    got = [(to_us(r.alert_at) - to_us(EPOCH)) // 1_000_000
           for r in R.rising_temperature_alert(spark, base).collect()]
    assert sorted(got) == expected


def test_fan_out_equals_single_jobs(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    both = R.alert_fan_out(spark, base).collect()
    jumps = sorted(r.line_seq for r in both if r.kind == "jump")
    assert jumps == sorted(r.line_seq for r in R.temperature_jump_alert(spark, base).collect())
    rising = sorted((r.id, to_us(r.alert_at)) for r in both if r.kind == "rising")
    assert rising == sorted((a[0], a[2]) for a in spark_alerts(spark, base))


def test_deadlines_cancelled_by_next_reading(spark, tmp_path):
    lines = [(1, EPOCH, "s", 1, "k,0,1.0"),
             (2, EPOCH + dt.timedelta(seconds=3), "s", 2, "k,3,1.0"),
             (3, EPOCH + dt.timedelta(seconds=8), "s", 3, "k,8,1.0"),
             (4, EPOCH + dt.timedelta(seconds=13), "s", 4, "k,13,1.0")]
    base = write_table(tmp_path, "reading_lines", lines)
    fired = {r.line_seq: r.fired for r in R.processing_time_timer_deadlines(spark, base).collect()}
    # 3 s < 5 s cancels; 5 s is not before the deadline; the last one fires at end
    assert fired == {1: False, 2: True, 3: True, 4: True}


def test_event_time_timers_fire_once_per_time(spark, tmp_path):
    lines = [(i + 1, EPOCH, "s", i + 1, v) for i, v in
             enumerate(["k,100,1.0", "k,100,2.0", "k,101,1.0", "j,100,1.0"])]
    base = write_table(tmp_path, "reading_lines", lines)
    got = sorted((r.id, to_us(r.fire_time) // 1_000_000)
                 for r in R.event_time_timer_fires(spark, base).collect())
    assert got == [("j", 110), ("k", 110), ("k", 111)]


def test_topic_replay_alerts_follow_the_rule(spark, data_dir):
    from pyspark.sql import functions as F

    from thermocline.plans import topic as topic_jobs
    from thermocline.sources.topic import message_reading
    base = f"{data_dir}/sf0.001"
    raw = spark.read.parquet(f"{base}/topic_records.parquet").where("topic = 'sensor'")
    parsed = (raw.withColumn("r", message_reading(F.col("value"))).where("r IS NOT NULL")
              .select("offset", "partition", "timestamp", "r.id", "r.temperature").collect())
    clock, rows = {}, []
    for seq, r in enumerate(sorted(parsed, key=lambda r: (r.offset, r.partition))):
        clock[r.id] = max(clock.get(r.id, 0), to_us(r.timestamp))  # it never runs back
        rows.append((r.id, seq, clock[r.id], r.temperature))
    for job in (topic_jobs.topic_rising_alert_replay, topic_jobs.topic_rising_alert_live):
        got = sorted((r.id, to_us(r.armed_at), to_us(r.alert_at)) for r in job(spark, base).collect())
        assert got == model(rows)
