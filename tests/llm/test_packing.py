import os
import zlib
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents
from thermocline.llm.packing import RANK_BITS, pack_documents, plan_packing
from thermocline.llm.tokens import encoder

TEXTS = ["", None, "word", " lead", "trail ", "two  blanks", "a\nb", "a \n b", "a\n\nb\n", "tab\tand hard space", "don't we'll",
         "naïve 漢字 emoji 👩‍👩‍👧 done", "mark <|endoftext|> inside", "x" * 5000, "long text " * 3000, "\x1c \x85", "1 234,5 !!"]


def filled(plan):
    """Contents of all sequences as (offset, length)."""
    found = {}
    for key, sequence, offset, n in plan.table().tolist():
        for k in range(n):
            found.setdefault(sequence + k, []).append((offset, key >> RANK_BITS))
    return found


def fewest(lengths, capacity):
    """Fewest sequences by trying all ways, for a handful of pieces."""
    best = {(): 0}
    for length in sorted(lengths, reverse=True):
        after = {}
        for loads, n in best.items():
            for k in range(len(loads) + 1):
                new = list(loads) + [0] * (k == len(loads))
                new[k] += length
                if new[k] <= capacity:
                    after[tuple(sorted(new))] = len(new)
        best = after
    return min(best.values())


@settings(deadline=None, max_examples=150)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8))
def test_plans_are_gapless_complete_and_near_the_optimum(lengths):
    plan = plan_packing(np.bincount(lengths, minlength=21), 20)
    sequences = filled(plan)
    assert Counter(length for s in sequences.values() for _, length in s) == Counter(lengths)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 20
    assert len(sequences) == plan.sequences <= fewest(lengths, 20) + 1


def test_pairs_that_fill_a_sequence_are_fixed_together():
    for a, b in combinations_with_replacement(range(1, 20), 2):
        if a + b == 20:
            assert plan_packing(np.bincount([a, b, a, b], minlength=21), 20).sequences == 2


def test_ids_equal_those_of_the_tokenizers_library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in filter(None, TEXTS):
        assert np.frombuffer(encoder().encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("copies", [1, 3])
def test_documents_come_back_from_their_sequences(spark, copies):
    docs = documents(spark, TEXTS * copies)
    rows = pack_documents(docs, keep_ids=True).collect()
    sequences, texts = {}, {}
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length <= 4 * 2048
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        texts.setdefault(r.doc_id, []).append((r.piece, r.start, bytes(r.ids)))
    for pieces in sequences.values():
        assert [o for o, _ in sorted(pieces)] == [0, *np.cumsum([n for _, n in sorted(pieces)])[:-1]]
    for k, text in enumerate(TEXTS * copies):
        pieces = sorted(texts[k])
        assert b"".join(p[2] for p in pieces) == encoder().encode(text or "") + b"\0" * 4
        assert [p[0] for p in pieces] == list(range(len(pieces))) and all(len(p[2]) == 4 * 2048 for p in pieces[1:])


def test_empty_table(spark):
    assert pack_documents(documents(spark, ["x"]).where("false")).collect() == []
