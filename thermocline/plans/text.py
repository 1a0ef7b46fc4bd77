"""Jobs over plain-text lines (``word_lines``): tokens and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermocline.operators import words
from thermocline.operators import prefix
from thermocline.operators.prefix import plan_buckets
from thermocline.sources.tables import read_table


def word_lines(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base, "word_lines", columns or ["line_id", "value"])


def tokenize_words(spark: SparkSession, base: str) -> DataFrame:
    return words.tokenize(word_lines(spark, base))


def batch_word_count(spark: SparkSession, base: str) -> DataFrame:
    return words.word_count(words.tokenize(word_lines(spark, base)))


def rolling_word_count(spark: SparkSession, base: str,
                       rows_per_bucket: int | None = None) -> DataFrame:
    """Running count per word over all tokens in (line_id, pos) order."""
    tokens = words.tokenize(word_lines(spark, base))
    b = plan_buckets(tokens, ["word"], ["line_id", "pos"],
                     stats_source=word_lines(spark, base, ["line_id"]),
                     rows_per_bucket=rows_per_bucket or prefix.DEFAULT_ROWS_PER_BUCKET)
    return words.rolling_word_count(b).select("line_id", "pos", "word", "n")


def approx_distinct_words(spark: SparkSession, base: str) -> DataFrame:
    return words.approx_distinct(words.tokenize(word_lines(spark, base)))
