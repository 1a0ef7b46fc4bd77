import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpora import documents, sentence
from thermocline.llm import language_model
from thermocline.llm.language_model import ByteModel, LogCountFilter, _filter_of, score_documents


def test_filter_gives_counts_back_within_a_level():
    rng = np.random.default_rng(2)
    keys, counts = np.arange(5000) * 7, np.exp(rng.uniform(0, 20, 5000)).astype(np.int64) + 1
    found = LogCountFilter.of(keys, counts, 1 << 26).counts(np.append(keys, keys + 1))
    assert np.mean(np.abs(np.log2(found[:5000] / counts)) <= 0.3) > 0.98
    assert (found[5000:] == 0).mean() > 0.98


def test_byte_probabilities_sum_to_one():
    model = ByteModel(_filter_of(np.array([97 << 8 | 98, 97 << 16 | 98 << 8 | 99]), np.array([5, 9]), 1 << 20))
    model._learn(np.array([0, 97, 97 << 8 | 98]))
    assert np.allclose((10.0 ** model.table[[0, 97, 97 << 8 | 98]].astype(float)).sum(axis=1), 1, atol=1e-4)


def test_base_scores_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(language_model, "HEAD_WORDS", 5)  # most words take the join
    rng = random.Random(1)
    texts = [sentence(rng, n) for n in (1, 10, 300, 300, 300)] + ["A a\tA\x0ba\x1cb é É\u00a0x", "", None, "unseen words only", "z " * 5000]
    held = {3, 8}
    words = [[w.lower() for w in (t or "").encode().split()] + [None] for t in texts]
    counts = Counter(w for k, ws in enumerate(words) if k not in held for w in ws)
    total = sum(counts.values())
    rows = {r.doc_id: r for r in score_documents(documents(spark, texts), F.col("doc_id").isin(*held)).collect()}
    for k, ws in enumerate(words):
        r = rows[k]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (k in held, len(ws), sum(counts[w] > 0 for w in ws), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert rows[3].score / len(texts[3]) > rows[8].score / len(texts[8])  # text like the corpus is likelier


def test_scores_follow_from_the_counts_and_not_from_the_size_of_the_head(spark, monkeypatch):
    rng = random.Random(4)
    texts = [sentence(rng, rng.randint(1, 200)) for _ in range(60)]
    held = F.col("doc_id") == 59
    found = []
    for size in (0, 30, 1 << 17):
        monkeypatch.setattr(language_model, "HEAD_WORDS", size)
        found.append({r.doc_id: r.score for r in score_documents(documents(spark, texts), held, bits_per_entry=60).collect()})
    for other in found[1:]:
        assert all(math.isclose(score, other[doc], rel_tol=0.01) for doc, score in found[0].items())
    want = plain_scores(texts[:59], texts[:59])
    for doc in range(59):
        assert math.isclose(found[0][doc], want[doc], rel_tol=1e-6)


def plain_scores(learnt, texts):
    """Scores of texts of known words, from exact counts of their n-grams."""
    base = language_model.LEVEL_BASE
    corpus, tokens = ([[*t.split(), None] for t in part] for part in (learnt, texts))
    counts = [Counter(tuple(ts[k:k + n]) for ts in corpus for k in range(len(ts) - n + 1)) for n in (1, 2, 3)]
    quantised = [{gram: base ** (math.floor(math.log(n) / math.log(base) + 1e-9) + 0.5) for gram, n in found.items()} for found in counts]
    known = [1 - (sum(n == 1 for n in found.values()) + 1) / (found.total() + 2) for found in counts]
    once = sum(n == 1 for n in counts[0].values())
    total, ends = counts[0].total() + 2, len(learnt)
    share = (counts[0].total() - ends - once / 2) / total / sum(q for gram, q in quantised[0].items() if gram != (None,))

    def likely(gram):
        if len(gram) == 1:
            return (ends + 1) / total if gram == (None,) else quantised[0][gram] * share
        shorter, context = likely(gram[1:]), quantised[len(gram) - 2].get(gram[:-1])
        if not context:
            return shorter
        trust = known[len(gram) - 1] * context / (context + 1)
        return trust * quantised[len(gram) - 1].get(gram, 0) / context + (1 - trust) * shorter

    return [sum(math.log10(likely(tuple(ts[max(0, k - 2):k + 1]))) for k in range(len(ts))) for ts in tokens]


def test_order_of_words_counts_in_any_number_of_blocks_and_shards(spark, monkeypatch):
    rng = random.Random(7)
    texts = [sentence(rng, rng.randint(1, 200)) for _ in range(60)]
    shuffled = texts[3].split()
    rng.shuffle(shuffled)
    texts += [texts[3], " ".join(shuffled)]
    want, held = plain_scores(texts[:60], texts), F.col("doc_id") >= 60
    for block, shard in ((1 << 20, 1 << 20), (3000, 7000)):
        monkeypatch.setattr(language_model, "BLOCK_BYTES", block)
        monkeypatch.setattr(language_model, "SHARD_BYTES", shard)
        found = {r.doc_id: r.score for r in score_documents(documents(spark, texts), held, bits_per_entry=60).collect()}
        assert all(math.isclose(found[doc], want[doc], rel_tol=1e-6) for doc in range(62))
    assert found[60] > found[61] + 50


def test_nothing_to_learn_from_and_empty_tables(spark):
    docs = documents(spark, ["a b", ""])
    assert sorted((r.n_known, r.n_tokens, r.base_score) for r in score_documents(docs, F.lit(True)).collect()) == [(0, 1, 0.0), (0, 3, 0.0)]
    assert score_documents(docs.where("false"), F.lit(False)).collect() == []
