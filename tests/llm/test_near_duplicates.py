import random
import re

import pytest

from tests.llm.corpora import documents, sentence
from thermocline.llm import near_duplicates
from thermocline.llm.components import connected_components
from thermocline.llm.near_duplicates import least_matches, near_duplicate_classes


def shingle_set(text):
    words = re.findall(r"(?:[a-z0-9]|[^\x00-\x7f])+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    """(class, links to different texts) of each text."""
    sets = [shingle_set(t) for t in texts]
    root, links = list(range(len(texts))), [set() for _ in texts]

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                root[max(find(i), find(j))] = min(find(i), find(j))
                if a != b:
                    links[i].add(frozenset(b))
                    links[j].add(frozenset(a))
    return [(find(i), len(links[i])) for i in range(len(texts))]


def near_copies(rng, text, n):
    for _ in range(n):
        words = text.split()
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(len(words))] = sentence(rng, 1)
        yield " ".join(words)


def made_texts():
    rng = random.Random(5)
    texts = [sentence(rng, n) for n in (1, 3, 4, 5, 30, 200, 200, 500)]
    texts += list(near_copies(rng, texts[5], 12)) + list(near_copies(rng, texts[7], 5))
    texts += [texts[5].upper(), texts[1], texts[5] + "!", None, "", " \n", "?!", None]
    passage = sentence(rng, 60)  # a passage shared by documents that differ otherwise
    return texts + [sentence(rng, 80) + " " + passage for _ in range(4)]


@pytest.mark.parametrize("block", [1024, 4])
def test_classes_and_links_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    texts = made_texts()
    rows = near_duplicate_classes(documents(spark, texts)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == dict(enumerate(brute_force(texts)))
    assert len(rows) == len(texts)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = documents(spark, ["one two three four five six"] * 2)
    twice = near_duplicate_classes(docs.union(docs)).collect()
    assert sorted((r.doc_id, r.class_id, r.copy_of) for r in twice) == [(0, 0, 0), (0, 0, 0), (1, 0, 0), (1, 0, 0)]
    unnamed = near_duplicate_classes(docs.selectExpr("cast(null as long) doc_id", "text")).collect()
    assert [(r.doc_id, r.class_id) for r in unnamed] == [(None, None)] * 2
    assert near_duplicate_classes(docs.where("false")).collect() == []


def test_fewest_matches_grow_with_the_values_compared():
    needed = least_matches(0.8, 0.001)
    assert needed[0] == 0 and all(a < b for a, b in zip(needed, needed[1:])) and needed[-1] < 0.8 * near_duplicates.VALUES


def test_components_of_chains_stars_and_pairs(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(300, 200), (5, 5)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    expected = {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)} | {200: 200, 300: 200}
    assert found == expected
