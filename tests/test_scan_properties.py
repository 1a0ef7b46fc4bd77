"""Bucketed scans against a plain Python model on random rows: repeated
keys, ties, NaN and infinities, with buckets of a few rows."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from thermocline.operators import prefix
from thermocline.plans import readings as R
from tests.helpers import write_lines

TEMPS = st.sampled_from(["1.0", "1.0", "2.5", "-3.0", "40.0", "NaN", "Infinity", "-Infinity"])
ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), TEMPS), min_size=1, max_size=40)


def rank(t):
    return (1, 0.0) if math.isnan(t) else (0, t)


def model(rows):
    best, count, prev, hist = {}, {}, {}, {}
    out = []
    for seq, (k, t) in enumerate(rows, start=1):
        b = best.get(k)
        if b is None or rank(t) > rank(b[1]):
            best[k] = (seq, t)
        count[k] = count.get(k, 0) + 1
        p = prev.get(k)
        jump = p is not None and not math.isnan(abs(t - p)) and abs(t - p) >= 10
        out.append((seq, best[k][0], count[k], jump, tuple(hist.get(k, [])[-10:])))
        prev[k] = t
        hist.setdefault(k, []).append(t)
    return out


def same(a, b):
    return len(a) == len(b) and all(
        (math.isnan(x) and math.isnan(y)) or x == y for x, y in zip(a, b))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, bucket=st.sampled_from([1, 3, 7]))
def test_scans_match_model(spark, tmp_path_factory, rows, bucket):
    base = write_lines(tmp_path_factory.mktemp("prop"), [f"{k},1,{t}" for k, t in rows])
    old = prefix.DEFAULT_ROWS_PER_BUCKET
    prefix.DEFAULT_ROWS_PER_BUCKET = bucket
    try:
        best = {r.line_seq: r.best_seq for r in R.rolling_max_by_reading(spark, base).collect()}
        counts = {r.line_seq: r.n for r in R.keyed_running_count(spark, base).collect()}
        jumps = {r.line_seq for r in R.temperature_jump_alert(spark, base).collect()}
        hist = {r.line_seq: tuple(r.history) for r in R.keyed_recent_history(spark, base).collect()}
    finally:
        prefix.DEFAULT_ROWS_PER_BUCKET = old
    for seq, want_best, want_n, want_jump, want_hist in model([(k, float(t)) for k, t in rows]):
        assert best[seq] == want_best
        assert counts[seq] == want_n
        assert (seq in jumps) == want_jump
        assert same(hist[seq], want_hist)
