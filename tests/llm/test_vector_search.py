import numpy as np
import pytest
from pyspark.sql import functions as F

from thermocline.llm import vector_search
from thermocline.llm.vector_search import nearest_by_inner_product

SCHEMA = "vec_id long, vector array<long>"


def expected(vectors, k, every):
    out = set()
    for i, v in vectors.items():
        if i % every == 0:
            best = sorted((-int(v @ w), j) for j, w in vectors.items() if j != i)[:k]
            out |= {(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("spread", [3, 400])
def test_results_equal_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_search, "DATA_BLOCK", 64)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 16)
    monkeypatch.setattr(vector_search, "SAMPLE", 50)
    rng = np.random.default_rng(spread)
    centres = rng.integers(-300, 300, (12, 8))
    vectors = {k: centres[k % 12] + rng.integers(-spread, spread, 8) for k in range(900)}
    vectors |= {k: vectors[7] for k in range(900, 1100)}  # many equal vectors
    table = spark.createDataFrame([(k, v.tolist()) for k, v in vectors.items()], SCHEMA)
    found = nearest_by_inner_product(table, F.col("vec_id") % 20 == 0)
    assert {tuple(r) for r in found.collect()} == expected(vectors, 5, 20)


def test_odd_vectors_and_small_tables(spark):
    rows = [(0, [1, 2]), (1, None), (2, [None, 1]), (None, [1, 1]), (3, [1 << 40, 1]), (4, [3]), (5, [])]
    found = nearest_by_inner_product(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 3, (1 << 40) + 2), (0, 2, 4, 3), (0, 3, 5, 0)]
    assert nearest_by_inner_product(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    assert nearest_by_inner_product(spark.createDataFrame([(1, [2])], SCHEMA), F.lit(True)).collect() == []
