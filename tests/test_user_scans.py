"""Running results of functions that have no inverse and don't commute."""

import random

import pytest

from thermocline.operators.prefix import plan_buckets
from thermocline.operators.user_scans import SlidingWindow, running_reduce, sliding_aggregate

ROWS = "k string, seq long, v string"


@pytest.fixture(scope="module")
def table(spark):
    rng = random.Random(2)
    # one key holds most rows
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), seq, rng.choice("xyz")) for seq in range(600)]
    return rows, spark.createDataFrame(rows, ROWS)


@pytest.mark.parametrize("rows_per_bucket", [7, 1000])
@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_last_values_in_order(table, rows_per_bucket, size):
    rows, df = table
    b = plan_buckets(df, ["k"], ["seq"], rows_per_bucket=rows_per_bucket)
    found = sliding_aggregate(b, "v", size, create=str, merge=str.__add__, result=lambda s: s, out="joined", kind="string")
    seen, want = {}, set()
    for k, seq, v in rows:
        seen[k] = seen.get(k, "") + v
        want.add((k, seq, v, seen[k][-size:]))
    assert {tuple(r) for r in found.collect()} == want


@pytest.mark.parametrize("rows_per_bucket", [7, 1000])
def test_reduce_in_order(table, rows_per_bucket):
    rows, df = table
    found = running_reduce(plan_buckets(df, ["k"], ["seq"], rows_per_bucket=rows_per_bucket), ["v"], lambda a, b: {"v": a["v"] + b["v"]})
    seen, want = {}, set()
    for k, seq, v in rows:
        seen[k] = seen.get(k, "") + v
        want.add((seq, seen[k]))
    assert {(r.seq, r.reduced.v) for r in found.collect()} == want


def test_few_merges():
    merges = 0

    def longest(a, b):
        nonlocal merges
        merges += 1
        return max(a, b)

    window, values = SlidingWindow(1000, longest), random.Random(1).choices(range(10**6), k=20_000)
    assert [window.add(v) for v in values] == [max(values[max(0, k - 999):k + 1]) for k in range(len(values))]
    assert merges <= 3 * len(values)


def test_partitions_grow_with_the_buckets(table):
    rows, df = table
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    b = plan_buckets(df, ["k"], ["seq"], rows_per_bucket=max(1, len(rows) // (3 * usual)))
    assert b.df.rdd.getNumPartitions() >= min(3 * usual, b.spec.buckets) > usual
