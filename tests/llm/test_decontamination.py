import random
import re

import numpy as np
import pytest

from tests.llm.corpora import documents, sentence
from thermocline.llm import decontamination
from thermocline.llm.decontamination import best_alignment, find_contamination, without_passages


def edited(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(1, len(text) - 1)
        text = text[:at] + rng.choice(["", "q", text[at] + "w"]) + text[at + 1:]
    return text


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.fixture(scope="module")
def items():
    rng = random.Random(8)
    return [sentence(rng, n) for n in (12, 25, 40, 60)] + ["Ünïcödé " + sentence(rng, 20)]


def table(spark, items):
    return spark.createDataFrame(list(enumerate(items)), "item_id long, text string")


@pytest.mark.parametrize("index_bytes", [8 << 20, 300])
def test_whole_and_edited_passages_are_found_in_place(spark, monkeypatch, items, index_bytes):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)
    rng = random.Random(9)
    texts, planted = [], {}
    for k, item in enumerate(items * 3):
        budget = int(len(item.encode()) * 0.06)
        passage = edited(rng, item, [0, budget // 2, budget][k // len(items)])
        before = "é " + sentence(rng, rng.choice([0, 3, 200]))
        planted[k] = (k % len(items), len(before), len(before) + len(passage))
        texts.append(before + passage + sentence(rng, 30))
    texts += [items[2].upper().replace(" ", "\n"), items[0], items[0] + " " + items[0], None, "", sentence(rng, 3000), items[1][:len(items[1]) // 2]]
    rows = find_contamination(documents(spark, texts), table(spark, [*items, None, "", "short"])).collect()
    found = {(r.doc_id, r.item_id): r for r in rows}
    for doc, (item, start, end) in planted.items():
        r = found[doc, item]
        assert abs(r.start - start) <= r.edits + 1 and abs(r.end - end) <= r.edits + 1
        assert distance(items[item].encode(), texts[doc][r.start:r.end].encode()) <= 0.06 * len(items[item].encode()) + 2
    n = len(planted)
    assert {(n, 2), (n + 1, 0), (n + 2, 0)} == {key for key in found if key[0] >= n}
    assert sum(r.doc_id == n + 2 for r in rows) == 2


def test_short_items_are_found_between_word_boundaries(spark):
    rng = random.Random(3)
    short = ["ka", "ka lo", "Mi?", "2+2=4", "é", "lo ka mi"]
    texts = [" ".join(rng.choices(["ka", "lo", "mi?", "kalo", "é", "né", "2+2=4", "2+2=42", "x"], k=60)) for _ in range(30)] + [None, "", "KA\nLO"]
    found = {(r.doc_id, r.item_id, r.start, r.end) for r in find_contamination(documents(spark, texts), table(spark, short)).collect()}
    want = set()
    for doc, text in enumerate(texts):
        text = (text or "").replace("\n", " ").lower()
        for k, item in enumerate(short):
            bounded = (r"(?<!\w)" if item[0].isalnum() else "") + re.escape(item.lower()) + (r"(?!\w)" if item[-1].isalnum() else "")
            want |= {(doc, k, m.start(1), m.end(1)) for m in re.finditer(f"(?=({bounded}))", text)}
    assert found == want
    assert without_passages(documents(spark, texts), table(spark, short)).count() == len(texts)


def test_recall_against_all_alignments(spark, items):
    rng = random.Random(12)
    texts = [sentence(rng, 20) + edited(rng, rng.choice(items), rng.randint(0, 25)) + sentence(rng, 20) for _ in range(40)]
    found = {(r.doc_id, r.item_id) for r in find_contamination(documents(spark, texts), table(spark, items)).collect()}
    want = set()
    for doc, text in enumerate(texts):
        for k, item in enumerate(items):
            row = [0] * (len(text.encode()) + 1)  # a stretch may begin anywhere
            for i, x in enumerate(item.encode(), 1):
                before, row[0] = row[0], i
                for j, y in enumerate(text.encode(), 1):
                    before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
            if min(row) <= int(len(item.encode()) * 0.06):
                want.add((doc, k))
    assert found <= want and len(found) >= 0.95 * len(want) > 5


def test_alignment_equals_the_edit_distance_of_the_best_stretch():
    rng = np.random.default_rng(1)
    for _ in range(30):
        text = rng.integers(1, 4, 30).astype(np.uint8)
        item = np.delete(text[5:25], rng.integers(0, 20, 2))
        cost, _ = best_alignment(item, text)
        assert cost == min(distance(item.tolist(), text[a:b].tolist()) for a in range(13) for b in range(a, 31))


def test_empty_tables(spark, items):
    docs = documents(spark, items)
    assert find_contamination(docs.where("false"), table(spark, items)).collect() == []
    assert find_contamination(docs, table(spark, items).where("false")).collect() == []
