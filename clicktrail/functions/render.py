"""Rendering rows as output text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tab_line(*cols: str | Column) -> Column:
    """Columns joined by one tab with nothing escaped; NULL is written as an empty field.

    ``concat_ws`` would skip a NULL and shift every later field, so NULLs are
    replaced first.
    """
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in cols]
    return F.concat_ws("\t", *parts)


def click_line(
    visitor_id: str | Column,
    kind: str | Column,
    event_time: str | Column,
    to_url: str | Column,
    cur_url: str | Column,
    refer_url: str | Column,
    page_id: str | Column | None = None,
) -> Column:
    """A click as one printed line: parts joined by ``|`` with labelled URLs.

    ``page_id`` is a part only where it is not NULL, which gives the app form
    (with a page) and the web and mini-program forms (without). Empty fields stay
    empty parts, so ``||`` can occur.
    """

    def txt(c: str | Column) -> Column:
        return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))

    page = F.lit(None).cast("string") if page_id is None else (F.col(page_id) if isinstance(page_id, str) else page_id)
    return F.concat_ws(
        "|",
        txt(visitor_id),
        page,
        txt(kind),
        txt(event_time),
        F.concat(F.lit("to: "), txt(to_url)),
        F.concat(F.lit("cur: "), txt(cur_url)),
        F.concat(F.lit("refer: "), txt(refer_url)),
    )
