"""Running results kept stretch by stretch against a plain loop."""

import random

import pytest
from pyspark.sql import functions as F

from thermocline.streaming.running import RunningTable, highest, position, previous

COLUMNS = {"at": "bigint", "k": "string", "v": "double"}
KINDS = {
    "position": (position, lambda earlier, v: len(earlier) + 1),
    "highest": (lambda: highest(F.col("v"), "double"), lambda earlier, v: max([*earlier, v])),
    "previous": (lambda: previous("v", "double", ["at"]), lambda earlier, v: earlier[-1] if earlier else None),
}


def expected(rows, keyed, step):
    seen, found = {}, {}
    for at, k, v in sorted(rows):
        earlier = seen.setdefault(k if keyed else None, [])
        found[at] = step(earlier, v)
        earlier.append(v)
    return found


@pytest.mark.parametrize("keyed", [True, False])
@pytest.mark.parametrize("kind", KINDS)
def test_any_order_of_rows_gives_the_plain_result(spark, tmp_path, kind, keyed):
    make, step = KINDS[kind]
    pick = random.Random(5)
    # one key holds most rows, some stretches are empty, and some places are negative
    rows = [(at, pick.choice(["hot", "hot", "hot", "b", ""]), float(pick.randrange(9))) for at in pick.sample(range(-90, 900), 120)]

    def table():
        return RunningTable(str(tmp_path), COLUMNS, ["k"] if keyed else [], ["at"], make(), stretch_rows=9)

    assert table().read(spark, "r").count() == 0
    for batch_id, part in enumerate([rows[:60], [], rows[60:]]):
        for _ in range(2 if batch_id == 2 else 1):  # a batch that runs again changes nothing
            table().add(spark.createDataFrame(part, "at long, k string, v double"), batch_id)
    assert {r["at"]: r.r for r in table().read(spark, "r").collect()} == expected(rows, keyed, step)


def test_new_rows_only_touch_their_stretches(spark, tmp_path):
    table = RunningTable(str(tmp_path), {"at": "bigint"}, [], ["at"], position(), stretch_rows=100)
    far = 10 ** 12  # gaps in the order make no stretches
    written = []
    for batch_id, places in enumerate([range(1000), range(1000, 1010), [-1]]):
        table.add(spark.createDataFrame([(k * far,) for k in places], "at long"), batch_id)
        written.append([{int(p.name[5:]) for p in (tmp_path / name / f"version={batch_id}").glob("part=*")} for name in ("rows", "totals")])
    first, *later = written
    assert 5 <= len(first[0]) <= 12 and first[0] == first[1]
    assert later == [[{max(first[0])}] * 2, [{min(first[0])}] * 2]
    assert {r["at"]: r.n for r in table.read(spark, "n").collect()} == {k * far: k + 2 for k in range(-1, 1010)}
