"""Typed coercion of dirty text columns with fixed fallbacks.

Every rule returns a value for every input and never raises, so a cleaning job
types a whole table without failing or dropping rows. Each rule comes as a pair:
``accepts_*`` tells whether the text is well formed for the type, ``to_*`` gives
the typed value with the fallback (``""`` for text, 0 for numbers).

All rules are native column expressions. ``try_cast`` alone is too permissive
(it trims spaces, reads ``inf`` and ``nan``), so each cast sits behind a pattern
that admits exactly the accepted forms.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktrail.functions.times import lenient_epoch_millis

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Java's String.trim: every character up to U+0020 counts as white space.
_EDGE_SPACE = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

# Decimal or hexadecimal floating-point text, or NaN / Infinity, each with an
# optional sign; decimal and hexadecimal forms may end in one of f, F, d, D.
FLOAT_PATTERN = (
    r"\A[+-]?(?:NaN|Infinity"
    r"|(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?)"
    r"|(?:0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))\z"
)


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


@lru_cache(maxsize=1)
def _decimal_digit_map() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit, and the ASCII digit it stands for.

    Built from the Unicode database (general category Nd) rather than listed.
    """
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        value = unicodedata.decimal(ch, None)
        if value is not None:
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


def ascii_digits(text: str | Column) -> Column:
    """The text with every Unicode decimal digit replaced by its ASCII digit."""
    src, dst = _decimal_digit_map()
    return F.translate(_c(text), src, dst)


def to_text(text: str | Column) -> Column:
    """Text, with NULL as the empty string."""
    return F.coalesce(_c(text), F.lit(""))


def accepts_integer(text: str | Column, sql_type: str = "int") -> Column:
    """True when the text is a sign and decimal digits whose value fits ``sql_type``."""
    digits = ascii_digits(text)
    return F.coalesce(digits.rlike(INTEGER_PATTERN) & digits.try_cast(sql_type).isNotNull(), F.lit(False))


def to_integer(text: str | Column, sql_type: str = "int") -> Column:
    """Integer value of the text, 0 when NULL, malformed or out of range for ``sql_type``."""
    digits = ascii_digits(text)
    value = F.when(digits.rlike(INTEGER_PATTERN), digits.try_cast(sql_type))
    return F.coalesce(value, F.lit(0).cast(sql_type))


def to_int(text: str | Column) -> Column:
    return to_integer(text, "int")


def to_long(text: str | Column) -> Column:
    return to_integer(text, "bigint")


def _trimmed(text: str | Column) -> Column:
    return F.regexp_replace(_c(text), _EDGE_SPACE, "")


def accepts_float(text: str | Column) -> Column:
    """True when the trimmed text is a floating-point literal of the accepted forms."""
    return F.coalesce(_trimmed(text).rlike(FLOAT_PATTERN), F.lit(False))


def to_float(text: str | Column) -> Column:
    """Nearest 32-bit float of the text; 0 when NULL or malformed. NaN and Infinity pass."""
    t = _trimmed(text)
    value = F.when(t.rlike(FLOAT_PATTERN), t.try_cast("float"))
    return F.coalesce(value, F.lit(0.0).cast("float"))


def to_epoch_millis(text: str | Column) -> Column:
    """Epoch milliseconds by the lenient log-time rule; 0 for NULL or unparseable text."""
    return lenient_epoch_millis(text)
