"""Tokenising text lines and counting words.

Tokens are the pieces between single spaces (U+0020) with trailing empty
pieces dropped; nothing is normalised, so case, punctuation, tabs, carriage
returns and Unicode forms all tell words apart.  Counts are built-in
aggregates with map-side combining, so the commonest word (a tenth of all
tokens) is pre-summed in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocline.functions.text import split_dropping_trailing_empty
from thermocline.operators.prefix import Bucketed
from thermocline.operators.rolling import running_count


def tokenize(lines: DataFrame, id_col: str = "line_id", value: str = "value") -> DataFrame:
    """One row per token: line id, 1-based position, word."""
    tokens = split_dropping_trailing_empty(F.col(value), " ")
    return (lines.select(id_col, F.posexplode(tokens).alias("_p", "word"))
            .select(id_col, (F.col("_p") + 1).cast("int").alias("pos"), "word"))


def word_count(tokens: DataFrame) -> DataFrame:
    """Occurrences per distinct token."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def rolling_word_count(b: Bucketed) -> DataFrame:
    """Each occurrence with the word's count so far, in (line, position)
    order; the commonest words are split over order-range buckets."""
    return running_count(b, "n")


def approx_distinct(tokens: DataFrame, lg_config_k: int = 18) -> DataFrame:
    """HyperLogLog estimate of the number of distinct tokens.

    Each task builds a fixed-size sketch (2^``lg_config_k`` buckets, about
    256 KB at 18) that is merged after the shuffle, so memory does not grow
    with the input.  At 18 the relative standard error is about 0.2%, so a
    2% error bound holds with a margin of about ten standard errors.
    """
    # sketches pass over empty strings, so every word gets a letter in front
    sketch = F.hll_sketch_agg(F.concat(F.lit("w"), F.col("word")), lg_config_k)
    return tokens.agg(F.hll_sketch_estimate(sketch).alias("distinct_words"))
