import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpora import documents, sentence
from thermocline.llm.quality import chain_odds, fit_quality, quality_score


def test_chain_probabilities_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(4)
    first = np.array([0, 1, 5, 8])
    own, stay = rng.normal(size=8), 0.7
    forward, backward = chain_odds(own, first, stay)
    for a, b in zip(first[:-1], first[1:]):
        weights = {y: np.exp(sum(own[a + k] * v for k, v in enumerate(y)) + stay * sum(u == v for u, v in zip(y, y[1:])))
                   for y in product((0, 1), repeat=int(b - a))}
        for k in range(b - a):
            p = sum(w for y, w in weights.items() if y[k]) / sum(weights.values())
            assert np.isclose(1 / (1 + np.exp(-(forward + backward - own)[a + k])), p)


def test_bad_documents_are_told_from_good_ones(spark):
    rng = random.Random(6)

    def text(good):
        lines = [sentence(rng, rng.randint(3, 20)) + "." for _ in range(rng.randint(1, 12))]
        return "\n".join(lines if good else [x.upper().replace(" ", "$$ ") for x in lines])

    labels = [k % 3 > 0 for k in range(300)]
    docs = documents(spark, [text(good) for good in labels] + ["", None, "\n\n", "x" * 200_000])
    rated = spark.createDataFrame([(k, int(good)) for k, good in enumerate(labels[:200])] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = fit_quality(docs, rated)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality_score(F.col("text"), model).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 304
    assert scores[300] == scores[301]
    assert np.mean([(scores[k] >= 0.5) == labels[k] for k in range(200, 300)]) > 0.97


def test_without_both_labels_every_text_scores_alike(spark):
    docs = documents(spark, ["a", "b"])
    model = fit_quality(docs, spark.createDataFrame([(0, 1)], "doc_id long, quality int"))
    assert model is None
    assert [r.s for r in docs.select(quality_score(F.col("text"), model).alias("s")).collect()] == [0.5, 0.5]
    assert docs.where("false").select(quality_score(F.col("text"), model)).collect() == []
