"""The trie against a plain one of nested dictionaries."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from thermocline.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn int, role string, text string"


def brute_force(conversations):
    """``conversations``: turns (role, text) by id."""
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
        ends[turns].append(conv)

    leaves, saved = Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
    return Counter((min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(children[node]), leaves[node], saved[node],
                    sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, found in members.items())


def made_up_conversations(rng, number, choices=3, longest=6):
    # chat turns made up for the test
    return {conv: tuple((rng.choice(["user", "assistant"]), rng.choice(["hi", "", "né", "ok then"][:choices])) for _ in range(rng.randint(0, longest)))
            for conv in rng.sample(range(-50, 10 * number), number)}


def table(spark, conversations):
    rows = [(c, k, *turn) for c, turns in conversations.items() for k, turn in enumerate(turns)]
    return spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


@pytest.mark.parametrize("stretch_chars", [1 << 25, 200])
@pytest.mark.parametrize("choices,longest", [(3, 6), (1, 25), (4, 3)])
def test_equals_plain_trie(spark, stretch_chars, choices, longest):
    conversations = made_up_conversations(random.Random(7), 400, choices, longest)
    # a third of all say the same
    conversations |= {c: (("user", "hi"), ("assistant", "")) for c in range(5000, 5200)}
    found = prefix_trie(*table(spark, conversations), stretch_chars=stretch_chars)
    assert Counter(tuple(r) for r in found.collect()) == brute_force(conversations)


def test_odd_rows(spark):
    # turns made up for the test
    turns = spark.createDataFrame([(1, None, None, None), (1, 0, "user", "b"), (1, 0, "user", "b"), (None, 0, "user", "b"), (2, 5, "", ""),
                                   (3, 1, "use", "rb"), (3, 0, "", "")], TURNS).selectExpr("*", "1 as depth", "2 as path")
    found = Counter(tuple(r) for r in prefix_trie(turns).collect())
    assert found == brute_force({1: (("", ""), ("user", "b"), ("user", "b")), 2: (("", ""),), 3: (("", ""), ("use", "rb"))})
    assert prefix_trie(turns.limit(0)).count() == 0
