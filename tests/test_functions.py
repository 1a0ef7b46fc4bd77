"""Number printing, approximations, task hooks, map state and sinks."""

import decimal
import math
import os
import random
import struct

import pytest
from pyspark.sql import functions as F

from thermocline.functions.numbers import java_double_string
from thermocline.operators import words
from thermocline.operators.mapstate import final_maps
from thermocline.operators.udfs import TaskHooks, count_mean_aggregate, map_with_task_hooks
from thermocline.plans import readings as R
from thermocline.plans import text as T


def java_layout(x: float) -> str:
    """Shortest round-trip digits of ``x`` laid out as Java prints doubles."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    t = decimal.Decimal(repr(abs(x))).as_tuple()
    digits = "".join(map(str, t.digits))
    exp = t.exponent + len(digits) - 1 - (len(digits) - len(digits.lstrip("0")))
    digits = digits.strip("0") or "0"
    if 1e-3 <= abs(x) < 1e7:
        if exp >= 0:
            whole = digits[:exp + 1].ljust(exp + 1, "0")
            return f"{sign}{whole}.{digits[exp + 1:] or '0'}"
        return f"{sign}0.{'0' * (-exp - 1)}{digits}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp}"


def test_java_double_string(spark):
    rnd = random.Random(7)
    values = ([round(rnd.uniform(-60, 60), 1) for _ in range(300)]
              + [rnd.uniform(-1e6, 1e6) for _ in range(300)]
              + [struct.unpack("d", struct.pack("Q", rnd.getrandbits(62)))[0] for _ in range(300)]
              + [30.0, 1e7, 9999999.0, 0.001, 0.00099, 2.5e-4, 1e23, 5e-324, -0.0, 0.0,
                 float("nan"), float("inf"), float("-inf"), 0.1 + 0.2])
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, x double")
    got = {r.i: r.s for r in df.select("i", java_double_string(F.col("x")).alias("s")).collect()}
    bad = [(values[i], s, java_layout(values[i])) for i, s in got.items() if s != java_layout(values[i])]
    assert not bad, bad[:5]


def test_messages(spark, tmp_path):
    from tests.helpers import write_lines
    base = write_lines(tmp_path, ["kiln_a,1790000040,22.5", "x ,5,30", "y,-1,1e7"])
    got = sorted(r.message for r in R.format_reading_messages(spark, base).collect())
    assert got == ["SensorReading{id='kiln_a', timestamp=1790000040, temperature=22.5}",
                   "SensorReading{id='x ', timestamp=5, temperature=30.0}",
                   "SensorReading{id='y', timestamp=-1, temperature=1.0E7}"]


def test_quantiles_within_rank_error(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    est = {r.id: r for r in R.approx_temperature_quantiles(spark, base).collect()}
    values = {}
    for r in R.parse_readings(spark, base).collect():
        if not (math.isnan(r.temperature) or math.isinf(r.temperature)):
            values.setdefault(r.id, []).append(r.temperature)
    assert set(est) == set(values)
    for sid, vs in values.items():
        vs.sort()
        n = len(vs)
        assert est[sid].n == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in [(0.5, est[sid].p50), (0.95, est[sid].p95)]:
            want_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - want_rank) for k in ranks) <= slack


def test_distinct_words_within_two_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    exact = T.tokenize_words(spark, base).select("word").distinct().count()
    (row,) = T.approx_distinct_words(spark, base).collect()
    assert abs(row.distinct_words - exact) <= 0.02 * exact


def test_the_empty_word_counts_as_a_distinct_one(spark):
    lines = spark.createDataFrame([(1, ""), (2, "a  b")], "line_id long, value string")
    for part, distinct in ((lines.where("line_id = 1"), 1), (lines, 3)):
        assert words.approx_distinct(words.tokenize(part)).first().distinct_words == distinct


def test_word_sample_counts(spark, tmp_path):
    from tests.fixtures import WORD_SAMPLE
    from tests.helpers import write_table
    base = write_table(tmp_path, "word_lines",
                       [(i + 1, "f", i + 1, v) for i, v in enumerate(WORD_SAMPLE)])
    got = {r.word: r["count"] for r in T.batch_word_count(spark, base).collect()}
    assert got == {"red": 3, "owl": 4, "fox": 2, "blue": 1}
    rolling = T.rolling_word_count(spark, base, rows_per_bucket=3).collect()
    assert len(rolling) == 10
    assert sorted(r.n for r in rolling if r.word == "owl") == [1, 2, 3, 4]


def test_tokens_of_odd_lines(spark, tmp_path):
    from tests.helpers import write_table
    lines = ["", "   ", " a", "a  b", "x\tY, z\r", "é é"]
    base = write_table(tmp_path, "word_lines", [(i + 1, "f", i + 1, v) for i, v in enumerate(lines)])
    got = {}
    for r in T.tokenize_words(spark, base).collect():
        got.setdefault(r.line_id, []).append((r.pos, r.word))
    assert [w for _, w in sorted(got[1])] == [""]
    assert 2 not in got
    assert [w for _, w in sorted(got[3])] == ["", "a"]
    assert [w for _, w in sorted(got[4])] == ["a", "", "b"]
    assert [w for _, w in sorted(got[5])] == ["x\tY,", "z\r"]
    assert [w for _, w in sorted(got[6])] == ["é", "é"]


def test_map_state_log(spark):
    ops = spark.createDataFrame(
        [(1, "s", "put", "a", 1.0), (2, "s", "put", "b", 2.0), (3, "s", " CLEAR ", None, None),
         (4, "s", "put", "c", 3.0), (5, "s", "put", "d", 4.0), (6, "s", "remove", "c", None),
         (6, "s", "remove", "c", None), (7, "s", "purge", "d", None), (8, "s", "get", "d", None),
         (9, "t", "put", "k ", None), (10, "t", "remove", "k", None), (11, "u", "put", "x", 1.0),
         (12, "u", "clear", None, None)],
        "op_seq long, sensor string, op string, entry_key string, entry_value double")
    got = sorted((r.sensor, r.entry_key, r.entry_value) for r in final_maps(ops).collect())
    assert got == [("s", "d", 4.0), ("t", "k ", None)]


def test_task_hooks_run_once_per_task(spark, tmp_path):
    folder = str(tmp_path)

    class FileHooks(TaskHooks):
        """Records open/close calls as marker files (defined here so it is
        shipped to the Python workers with the test)."""

        def open(self, task_index):
            open(os.path.join(folder, f"open-{task_index}"), "a").close()

        def close(self, task_index, failed):
            open(os.path.join(folder, f"close-{task_index}-{failed}"), "a").close()

    df = spark.range(100).selectExpr("id AS line_seq", "CAST(id % 7 AS STRING) AS id").repartition(3)
    out = map_with_task_hooks(df, ["line_seq", "id"], FileHooks).collect()
    assert len(out) == 100
    indexes = {r.task_index for r in out}
    assert indexes <= {0, 1, 2}
    names = sorted(os.listdir(tmp_path))
    assert sorted(n for n in names if n.startswith("open")) == [f"open-{i}" for i in range(3)]
    assert sorted(n for n in names if n.startswith("close")) == [f"close-{i}-False" for i in range(3)]


def test_user_aggregate_matches_builtin(spark):
    df = spark.range(1000).selectExpr("CAST(id % 5 AS STRING) AS k", "CAST(id AS DOUBLE) AS v")
    got = {r.k: r.result for r in count_mean_aggregate(df, ["k"], "v").collect()}
    want = {r.k: r.m for r in df.groupBy("k").agg(F.avg("v").alias("m")).collect()}
    assert got == pytest.approx(want)
    with_nan = spark.createDataFrame([("a", 1.0), ("a", float("nan")), ("b", 2.0)], "k string, v double")
    got = {r.k: r.result for r in count_mean_aggregate(with_nan, ["k"], "v").collect()}
    assert math.isnan(got["a"]) and got["b"] == 2.0


def test_tokenize_helper_matches_module(spark):
    df = spark.createDataFrame([(1, "a b")], "line_id long, value string")
    assert [r.word for r in words.tokenize(df).collect()] == ["a", "b"]


def test_generated_sources(spark):
    from thermocline.sources.generated import (generated_readings, readings_from_rows,
                                               values_from_elements)
    rows = readings_from_rows(spark, [("kiln_a", 1790000040, 22.5), ("vent_3", 1790000060, 8.5)])
    assert rows.count() == 2 and rows.schema.simpleString().startswith("struct<id:string")
    assert [r.value for r in values_from_elements(spark, 5, 2, 9).collect()] == [5, 2, 9]
    gen = generated_readings(spark, ticks=2000, sensors=10, start_seconds=100)
    stats = gen.agg(F.count("*").alias("n"), F.countDistinct("id").alias("ids"),
                    F.avg("temperature").alias("m"), F.stddev("temperature").alias("s"),
                    F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1")).first()
    assert (stats.n, stats.ids, stats.t0, stats.t1) == (20000, 10, 100, 2099)
    assert abs(stats.m) < 0.05 and abs(stats.s - 1) < 0.05
    again = generated_readings(spark, ticks=2000, sensors=10, start_seconds=100).repartition(7)
    assert sorted(gen.collect()) == sorted(again.collect())


def test_messages_on_odd_tables(spark, data_dir):
    base = f"{data_dir}/odd"
    readings = {r.line_seq: r for r in R.parse_readings(spark, base).collect()}
    messages = {r.line_seq: r.message for r in R.format_reading_messages(spark, base).collect()}
    assert set(messages) == set(readings)
    for seq, r in readings.items():
        want = (f"SensorReading{{id='{r.id}', timestamp={r.timestamp}, "
                f"temperature={java_layout(r.temperature)}}}")
        assert messages[seq] == want
