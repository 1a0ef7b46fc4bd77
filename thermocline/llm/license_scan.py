"""Licence statements in texts, by an index of rare words with their positions.

Each statement has a key phrase that must stand in the text word for word.  The
phrase's rarest word over the whole corpus is its anchor.  Only the places of
anchors in a text are looked up; the other words of the phrase are then checked
at their positions relative to the anchor, and last the rest of the statement,
for the share of it that is there.  All of it are column expressions.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Statement(NamedTuple):
    """``key`` is a part of ``text``; both are lower-case words and blanks."""
    label: str
    key: str
    text: str


#: Phrases that name a licence by themselves.
NAMES = (
    Statement("gpl", "gnu general public license", "gnu general public license"),
    Statement("apache", "apache license", "apache license"),
    Statement("cc-by", "cc by", "cc by"),
    Statement("mit", "mit license", "mit license"),
)
#: Other names of licences, and what their usual notices say.
STATEMENTS = NAMES + (
    Statement("agpl", "affero general public license", "gnu affero general public license"),
    Statement("lgpl", "lesser general public license", "gnu lesser general public license"),
    Statement("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    Statement("bsd", "redistribution and use in source and binary forms",
              "redistribution and use in source and binary forms with or without modification are permitted"),
    Statement("bsd", "bsd license", "released under the bsd license"),
    Statement("mit", "permission is hereby granted free of charge",
              "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Statement("isc", "permission to use copy modify and or distribute this software",
              "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Statement("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
    Statement("cc-by-nc", "cc by nc", "licensed under cc by nc"),
    Statement("cc-by-sa", "cc by sa", "licensed under cc by sa"),
    Statement("cc0", "cc0 1 0", "cc0 1 0 universal"),
    Statement("public-domain", "dedicated to the public domain", "dedicated to the public domain"),
)
#: ASCII characters that separate words once letters are in lower case.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """The words of a text in lower case with single blanks between them.  The
    Kelvin sign is kept from turning into the letter k."""
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")))
    return F.trim(F.regexp_replace(lower, GAP, " "))


def anchors(texts: DataFrame, statements: tuple[Statement, ...]) -> dict[str, str]:
    """The word of each key phrase that the fewest texts hold.  ``texts`` has
    the column ``plain``; there is one count for each word of the phrases."""
    words = sorted({w for s in statements for w in s.key.split()})
    held = F.array_intersect(F.array(*map(F.lit, words)), F.split("plain", " "))
    found = dict(texts.select(F.explode(held).alias("word")).groupBy("word").count().collect())
    return {s.key: min(s.key.split(), key=lambda w: (found.get(w, 0), w)) for s in statements}


def _places(statement: Statement, anchor: str) -> Column:
    """(label, key, start, share) of each place of a statement's key phrase."""
    key, text = statement.key.split(), statement.text.split()
    at = key.index(anchor)
    lead = next(k for k in range(len(text)) if text[k:k + len(key)] == key)

    def stands(i: Column) -> Column:
        order = [at, *(k for k in range(len(key)) if k != at)]
        return reduce(lambda a, b: a & b, [F.get("words", i + (k - at)) == key[k] for k in order])

    def place(i: Column) -> Column:
        there = [F.coalesce(F.when(i >= at + lead - k, F.get("words", i + (k - at - lead)) == word).cast("int"), F.lit(0))
                 for k, word in enumerate(text)]
        return F.struct(F.lit(statement.label).alias("label"), F.lit(statement.key).alias("key"),
                        (i - at).cast("long").alias("start"), (reduce(lambda a, b: a + b, there) / len(text)).alias("share"))

    return F.transform(F.filter("anchors", lambda i: (i >= at) & stands(i)), place)


def scan_licenses(docs: DataFrame, statements: tuple[Statement, ...] = STATEMENTS, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, n_words, places), each place with the
    label, the key phrase, the number of its first word from 0, and the share of
    the whole statement that stands around it.  Null texts count as empty and
    have no words; repeated statements have a place each."""
    texts = docs.select(F.col(id_column), plain_words(F.col(text_column)).alias("plain"))
    rarest = anchors(texts, statements)
    wanted = sorted(set(rarest.values()))
    may_match = reduce(lambda a, b: a | b, [F.contains("plain", F.lit(w)) for w in wanted])
    none = F.array().cast("array<string>")
    n_words = F.when(F.col("plain") == "", 0).otherwise(F.length("plain") - F.length(F.replace("plain", F.lit(" "), F.lit(""))) + 1)
    split = texts.select(id_column, n_words.cast("long").alias("n_words"),
                         F.when(may_match, F.split("plain", " ")).otherwise(none).alias("words"))
    numbers = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1)).otherwise(F.array().cast("array<int>"))
    found = split.select("*", F.filter(numbers, lambda i: F.get("words", i).isin(wanted)).alias("anchors"))
    return found.select(id_column, "n_words", F.concat(*[_places(s, rarest[s.key]) for s in statements]).alias("places"))
