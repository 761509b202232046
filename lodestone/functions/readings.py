"""Column expressions that turn laboratory text readings into numbers.

Laboratories write a reading as a number (``12.5``), below detection (``<0.02``, ``< 5``), over range
(``>10000``, ``> 100``), or a null token. Every function here is a native Spark expression, so it runs
inside whole-stage code generation and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null tokens written by drill-hole exports (a single space, sample not received, no sample, empty).
DRILLHOLE_TOKENS = (" ", "SNR", "NS", "")
# Null tokens written in assay workbooks.
WORKBOOK_TOKENS = (" ", "MISSING", "IS", "TF", "DMGED", "empty", "CAVITY", "")
# Null tokens in delivered readings, compared after trimming.
READING_TOKENS = ("", "SNR", "NS", "IS", "MISSING", "N/A", "-")

# A plain decimal number: optional minus, digits, optionally a point and more digits.
PLAIN_NUMBER = r"-?[0-9]+(\.[0-9]+)?"
# A decimal number with at most one point and at least one digit, without sign or exponent.
LOOSE_NUMBER = r"([0-9]+\.?[0-9]*|\.[0-9]+)"
# A reading: an optional censoring sign, optional spaces, then a loose number.
CENSORED_READING = r"^([<>]?)\s*" + LOOSE_NUMBER + r"$"


def null_tokens(c: Column, tokens=DRILLHOLE_TOKENS) -> Column:
    """``c`` with exact (case-sensitive, untrimmed) token matches turned into null."""
    return F.when(~c.isin(*tokens), c)


def plain_number(c: Column) -> Column:
    """The trimmed text as a double if it is a plain decimal number, else null."""
    t = F.trim(c)
    return F.when(t.rlike("^" + PLAIN_NUMBER + "$"), t.cast("double"))


def is_plain_number(c: Column) -> Column:
    return F.trim(c).rlike("^" + PLAIN_NUMBER + "$")


def reading_qualifier(c: Column) -> Column:
    """``'<'``, ``'>'`` or null for a trimmed censored or plain reading; null for anything else."""
    t = F.trim(c)
    sign = F.regexp_extract(t, CENSORED_READING, 1)
    return F.when(t.rlike(CENSORED_READING) & (sign != ""), sign)


def is_reading(c: Column) -> Column:
    """True when the trimmed text is a number, optionally preceded by ``<`` or ``>`` and spaces."""
    return F.trim(c).rlike(CENSORED_READING)


def reading_value(c: Column, below_as_limit: bool = False) -> Column:
    """Numeric value of a trimmed reading: ``<x`` gives 0 (or ``x``), ``>x`` gives ``x``, a number itself.

    Tokens, empty text, null and any other text give null.
    """
    t = F.trim(c)
    number = F.regexp_extract(t, CENSORED_READING, 2)
    sign = F.regexp_extract(t, CENSORED_READING, 1)
    value = number.cast("double")
    below = value if below_as_limit else F.lit(0.0)
    return F.when(~t.rlike(CENSORED_READING), F.lit(None).cast("double")).when(sign == "<", below).otherwise(value)


def classify_reading(c: Column, tokens=READING_TOKENS) -> Column:
    """Struct ``(qualifier, value)`` of a delivered reading.

    Null or a token gives both null; ``<x`` gives ``('<', 0)``; ``>x`` gives ``('>', x)``; a number gives
    ``(null, x)``; other text gives ``('bad', null)``.
    """
    t = F.trim(c)
    missing = c.isNull() | t.isin(*tokens)
    sign = F.regexp_extract(t, CENSORED_READING, 1)
    number = F.regexp_extract(t, CENSORED_READING, 2).cast("double")
    ok = t.rlike(CENSORED_READING)
    qualifier = (
        F.when(missing, F.lit(None).cast("string"))
        .when(~ok, F.lit("bad"))
        .when(sign != "", sign)
    )
    value = (
        F.when(missing | ~ok, F.lit(None).cast("double"))
        .when(sign == "<", F.lit(0.0))
        .otherwise(number)
    )
    return F.struct(qualifier.alias("qualifier"), value.alias("value"))
