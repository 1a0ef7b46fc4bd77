"""Strict number parsing and Java-style number printing as column expressions.

Spark's own casts are lenient in places the reading format is strict (they
trim any white space, accept ``5.`` for integers in some modes, ...), so each
parser first checks the exact text shape with a regex and only then casts.
Everything stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed around numeric fields: space, tab and carriage return.
NUMBER_PADDING = " \t\r"

# Smallest positive normal double; subnormals always take the exact path.
MIN_NORMAL_DOUBLE = 2.2250738585072014e-308

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Decimal with at most one point and an optional exponent, or the three
# special words the record format prints for non-finite doubles.
DOUBLE_PATTERN = (r"^(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
                  r"|NaN|Infinity|-Infinity)$")


def trim_padding(value: Column) -> Column:
    return F.btrim(value, F.lit(NUMBER_PADDING))


def parse_bigint(value: Column) -> Column:
    """Optionally signed ASCII integer fitting BIGINT, else null."""
    text = trim_padding(value)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(value: Column) -> Column:
    """Decimal / exponent number, NaN or signed Infinity, else null."""
    text = trim_padding(value)
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))


def _java_layout(digits: Column, exponent: Column, negative: Column,
                 plain: Column) -> Column:
    """Lay out significant ``digits`` (no leading/trailing zeros) with the
    decimal ``exponent`` of the first digit the way Java prints doubles."""
    sign = F.when(negative, F.lit("-")).otherwise(F.lit(""))
    # plain form, exponent >= 0: integer digits padded with zeros
    whole = F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, "0")
    frac_pos = F.substring(digits, exponent + 2, 10_000)
    plain_pos = F.concat(whole, F.lit("."),
                         F.when(frac_pos == "", F.lit("0")).otherwise(frac_pos))
    plain_neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    plain_text = F.when(exponent >= 0, plain_pos).otherwise(plain_neg)
    rest = F.substring(digits, 2, 10_000)
    sci_text = F.concat(F.substring(digits, 1, 1), F.lit("."),
                        F.when(rest == "", F.lit("0")).otherwise(rest),
                        F.lit("E"), exponent.cast("string"))
    return F.concat(sign, F.when(plain, plain_text).otherwise(sci_text))


def java_double_string(x: Column) -> Column:
    """Print a double as the shortest decimal that reads back as the same
    value, in Java's layout: plain with at least one fraction digit when
    ``1e-3 <= |x| < 1e7`` (``21.4``, ``30.0``), otherwise ``d.dddE<exp>``
    (``1.0E7``, ``2.5E-4``); ``NaN``, ``Infinity``, ``-Infinity``, ``0.0``,
    ``-0.0``.

    Spark's string cast already prints this way except for some values whose
    output has 16 or more significant digits, where it can print one digit too
    many.  Only those rows take the slower path: the fewest digits that read
    back exactly, laid out anew.
    """
    cast_text = x.cast("string")
    mantissa = F.regexp_replace(F.substring_index(cast_text, "E", 1), r"[-.]", "")
    significant = F.length(F.regexp_replace(
        F.regexp_replace(mantissa, r"^0+", ""), r"0+$", ""))
    # The first precision whose rendering, or that with its last digit one up or
    # down, reads back exactly: the rendering may round an already rounded value.
    # Evaluated only on the rare rows that take this branch.
    def digits_at(p: Column) -> Column:
        text = F.call_function("format_string", F.concat(F.lit("%."), p.cast("string"), F.lit("e")), absx)
        whole = F.replace(F.substring_index(text, "e", 1), F.lit("."), F.lit("")).cast("long")
        power = F.substring_index(text, "e", -1).cast("int") - p
        tried = F.transform(F.array(F.lit(0), F.lit(-1), F.lit(1)), lambda d: F.struct(
            (whole + d).cast("string").alias("digits"), power.alias("power")))
        return F.get(F.filter(tried, lambda t: F.concat(t.digits, F.lit("E"), t.power).try_cast("double") == absx), F.lit(0))

    absx = F.abs(x)
    found = F.aggregate(F.sequence(F.lit(0), F.lit(16)), F.lit(None).cast("struct<digits:string,power:int>"),
                        lambda acc, p: F.coalesce(acc, digits_at(p)))
    sci_digits = F.rtrim(found.digits, F.lit("0"))
    sci_exp = F.length(found.digits) - 1 + found.power
    shortest = _java_layout(sci_digits, sci_exp, x < 0,
                            (absx >= F.lit(1e-3)) & (absx < F.lit(1e7)))
    special = F.isnan(x) | (absx == F.lit(float("inf"))) | (x == 0)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(special | ((significant < 16) & (absx >= F.lit(MIN_NORMAL_DOUBLE))), cast_text)
            .otherwise(shortest))
