"""Column expressions for splitting lines the way the sensor jobs define it."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_dropping_trailing_empty(value: Column, delimiter: str) -> Column:
    """Split ``value`` at every ``delimiter`` and drop trailing empty tokens.

    The rule of the line formats handled here:
    - an empty string gives one empty token ``['']``;
    - a string made only of delimiters gives no tokens;
    - leading and doubled delimiters give empty tokens in place
      (``',a'`` -> ``['', 'a']``, ``'a,,b,,'`` -> ``['a', '', 'b']``).

    Stays a JVM expression: trailing delimiters are trimmed, then one split.
    """
    if len(delimiter) != 1:
        raise ValueError("delimiter must be one character")
    quoted = re.escape(delimiter)
    stripped = F.rtrim(value, F.lit(delimiter))
    empty = F.array().cast("array<string>")
    return (F.when(value.isNull(), F.lit(None).cast("array<string>"))
            .when(value == "", F.array(F.lit("")))
            .when(stripped == "", empty)
            .otherwise(F.split(stripped, quoted, -1)))


def first_field(value: Column, delimiter: str = ",") -> Column:
    """Text before the first delimiter, or the whole value when there is none."""
    return F.substring_index(value, delimiter, 1)
