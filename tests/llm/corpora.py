"""Small invented documents for the tests of the corpus operators."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ka lo mi tu re san vor del pin qua zet bru".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def document_rows(texts) -> list[tuple]:
    return [(k, t, "xx", "made-up", len(t or "")) for k, t in enumerate(texts)]


def documents(spark, texts):
    """One document for each text, numbered from 0."""
    return spark.createDataFrame(document_rows(texts), DOCUMENTS)
