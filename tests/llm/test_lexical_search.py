"""Reversed search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import documents, sentence
from thermocline.llm import jobs
from thermocline.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(FOLD))


def brute_force(items, docs, k=10):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c, c.total()) for i, c in counts if c]
    n_docs, length = len(counts), sum(n for *_, n in counts)
    holding = Counter(t for _, c, _ in counts for t in c)
    found = Counter()
    for item, text in set(items):
        scores = []
        for doc, c, n in counts:
            slower = 25 + 75 * n * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * slower))
                        for t in terms(text))
            if score > 0:
                scores.append((-score, doc is None, doc))
        found.update((item, rank, doc, -s) for rank, (s, _, doc) in enumerate(sorted(scores)[:k], 1))
    return found


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("index_bytes", [1 << 20, 400])
def test_equals_brute_force(spark, index_bytes):
    rng = random.Random(3)
    texts = [None, "", "?!", "One one ONE", "Ünïcode ünïcode _x_"] + [sentence(rng, rng.randint(1, 60)) for _ in range(120)] + ["ka " * 20000]
    texts += texts[:40]
    items = [(k, sentence(rng, rng.randint(1, 12))) for k in range(25)] + [(1, "one ünïcode"), (None, "ka lo"), (30, None), (31, "..."), (32, "mi " * 500)]
    docs = documents(spark, texts).withColumnsRenamed({"lang": "item", "source": "score"})
    found = best_documents(spark.createDataFrame(items + items[:3], "item_id long, text string"), docs, index_bytes=index_bytes)
    assert rows(found) == brute_force(items, list(enumerate(texts)))


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "ka")], "item_id long, text string")
    assert best_documents(items, documents(spark, ["ka"]).limit(0)).count() == 0
    assert best_documents(items.limit(0), documents(spark, ["ka"])).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job(spark, data_dir, scale):
    items, docs = ([tuple(r) for r in spark.read.parquet(f"{data_dir}/{scale}/{name}.parquet").select(id_, "text").collect()]
                   for name, id_ in (("benchmark", "item_id"), ("documents", "doc_id")))
    assert rows(jobs.documents_for_benchmark(spark, f"{data_dir}/{scale}")) == brute_force(items, docs)
