"""Token ids against the tokenizers library, and the way back."""

import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import documents, sentence
from thermocline.llm import jobs
from thermocline.llm.bpe import codec, cut_text, decoded_text, encode_documents

ALPHABETS = ["a", "ab", "abcé", "日本語", "thein gzx", "!?-'s ", "0123456789", " \n\t x", "अनुच्छेद", "🙂a"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def made_up_text(rng, longest):
    text = "".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(0, longest)))
    return rng.choice([text, text, text + "<|endoftext|>" + text])


def test_joined_pieces_equal_the_whole(library):
    rng, coder = random.Random(4), codec()
    for _ in range(1500):
        text = made_up_text(rng, 150)
        runs = groupby(cut_text(text, coder.encoder.special, rng.choice([4, 9, 32])), key=lambda piece: piece[0])
        ids = [coder.joined([coder.encode(piece) for _, piece in run]).tolist() for _, run in runs]
        assert sum(ids, []) == library.encode(text, add_special_tokens=False).ids, text


def test_every_row_is_encoded_and_decoded(spark, library):
    rng = random.Random(5)
    texts = [None, "", " ", "ab" * 3000, "\n" * 500 + "x", sentence(rng, 900)] + [made_up_text(rng, 2000) for _ in range(40)]
    docs = documents(spark, texts * 2).withColumnsRenamed({"lang": "ids", "source": "row"})
    ids = encode_documents(docs, long_text_bytes=700, piece_bytes=200)
    found = Counter((r.doc_id, bytes(r.ids), r.text) for r in ids.withColumn("text", decoded_text(ids.ids)).collect())
    assert found == Counter((k, np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes(), t or "")
                            for k, t in enumerate(texts * 2))
    assert encode_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_round_trip(spark, data_dir, library, scale):
    from hashlib import sha256
    rows = spark.read.parquet(f"{data_dir}/{scale}/documents.parquet").select("doc_id", "text").collect()
    want = set()
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        want.add((doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(decoded.encode()).hexdigest()))
    assert {tuple(r) for r in jobs.token_round_trip(spark, f"{data_dir}/{scale}").collect()} == want
