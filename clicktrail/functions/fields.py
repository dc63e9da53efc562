"""Positional fields of tab-separated lines.

Logs arrive as text lines of tab-separated fields with no quoting. Two split
rules are in use: most logs keep trailing empty fields, while the app log drops
them before its width is checked. Fields are always taken with ``get`` so that a
short line yields NULL instead of failing under ANSI mode, whatever order
Catalyst evaluates the width filter and the projection in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_tabs(line: str | Column) -> Column:
    """The line without its trailing tab characters (a byte-level trim, no regex)."""
    return F.rtrim(_col(line), F.lit(TAB))


def split_fields(line: str | Column, keep_trailing_empty: bool = True) -> Column:
    """Array of the line's fields.

    With ``keep_trailing_empty`` every tab splits, so ``"a\\t\\t"`` has three
    fields. Without it trailing empty fields are dropped first, so the same line
    has one.
    """
    text = _col(line) if keep_trailing_empty else strip_trailing_tabs(line)
    return F.split(text, TAB, -1)


def field_count(line: str | Column, keep_trailing_empty: bool = True) -> Column:
    """Number of fields of the line, as an int.

    When trailing empty fields are dropped, a line with no non-empty field has
    0 fields. A NULL line has NULL fields.
    """
    if keep_trailing_empty:
        return F.size(split_fields(line, True))
    text = strip_trailing_tabs(line)
    return F.when(text == "", F.lit(0)).otherwise(F.size(F.split(text, TAB, -1)))


def width_of(fields: str | Column, keep_trailing_empty: bool = True) -> Column:
    """Field count from an already split line (split by the same rule).

    With trailing empty fields dropped, a line with no non-empty field splits to
    ``[""]`` and has 0 fields.
    """
    parts = _col(fields)
    if keep_trailing_empty:
        return F.size(parts)
    return F.when((F.size(parts) == 1) & (F.get(parts, 0) == ""), F.lit(0)).otherwise(F.size(parts))


def field(fields: str | Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, NULL when the line is shorter."""
    return F.get(_col(fields), index)


def nonempty(*cols: str | Column) -> Column:
    """True where every given field is present and not the empty string."""
    cond = None
    for c in cols:
        test = F.coalesce(_col(c) != "", F.lit(False))
        cond = test if cond is None else cond & test
    return cond
