"""Positional layouts of the logs, and parsing lines into named columns.

A layout names the fields the jobs read (0-based positions), the minimum number
of fields a usable line has, and which split rule applies. Lines of the wrong
width are rejected, never padded.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.fields import field, field_count, split_fields, width_of


@dataclass(frozen=True)
class Layout:
    """Field positions of one log format."""

    name: str
    min_width: int
    fields: dict[str, int] = dc_field(default_factory=dict)
    keep_trailing_empty: bool = True
    exact_width: bool = False

    def accepts(self, n_fields: Column) -> Column:
        """Whether a line of ``n_fields`` fields is usable."""
        if self.exact_width:
            return n_fields == self.min_width
        return n_fields >= self.min_width


# Search-result visits: fields 0 guard token, 1 visitor, 2 query, 5 platform, 6 time, 8 dwell seconds, 9 bounce flag.
BOUNCE_LOG = Layout(
    "bounce_log",
    10,
    {"guard": 0, "visitor_id": 1, "query": 2, "platform": 5, "event_time": 6, "dwell": 8, "bounce": 9},
)

# App client events; the app log drops trailing empty fields before its width check.
APP_LOG = Layout(
    "app_log",
    59,
    {
        "event_time": 28,
        "cust_id": 30,
        "page_id": 31,
        "event_code": 32,
        "app_ip": 36,
        "link_url": 41,
        "click_content": 42,
        "refer_url": 44,
        "visitor_id": 46,
        "searchword": 57,
    },
    keep_trailing_empty=False,
)

# Ad click log. Two snapshots are compared on all of these but the slot and the cost.
AD_LOG = Layout(
    "ad_log",
    18,
    {"event_time": 0, "ip": 1, "slot": 2, "visitor_id": 3, "ad_id": 4, "rdm": 16, "cost": 17},
)

# Event-code dictionary lines: exactly a code and a name.
EVENT_DICTIONARY = Layout(
    "event_dictionary",
    2,
    {"event_code": 0, "event_name": 1},
    exact_width=True,
)


def require_width(df: DataFrame, layout: Layout, line: str = "line") -> DataFrame:
    """Lines of ``df`` whose width the layout accepts, other columns unchanged."""
    counted = with_field_count(df, layout, line, "_n_fields")
    return counted.where(layout.accepts(F.col("_n_fields"))).drop("_n_fields")


def with_field_count(df: DataFrame, layout: Layout, line: str = "line", name: str = "n_fields") -> DataFrame:
    """Adds the line's field count under ``layout``'s split rule.

    The count comes out of a generator, so filters on it don't split the line again.
    """
    counted = F.struct(field_count(F.col(line), layout.keep_trailing_empty).alias(name))
    return df.select("*", F.inline(F.array(counted)))


def parse_lines(
    df: DataFrame,
    layout: Layout,
    line: str = "line",
    keep: tuple[str, ...] = (),
    names: tuple[str, ...] | None = None,
) -> DataFrame:
    """Usable lines of ``df`` projected to the layout's named fields.

    ``names`` picks a subset of the layout's fields (all by default); ``keep``
    carries other input columns through. Lines of the wrong width are dropped.

    The line is split once, and the width and named fields are read from that
    one array through a generator. Predicates on the fields (including the
    not-null filters the optimizer infers from later joins) stay above the
    generator, so they test the extracted fields instead of splitting the line
    again for every field they mention.
    """
    wanted = names if names is not None else tuple(layout.fields)
    split = df.select(*keep, split_fields(F.col(line), layout.keep_trailing_empty).alias("_fields"))
    parts = F.col("_fields")
    width = width_of(parts, layout.keep_trailing_empty)
    row = F.struct(width.alias("_width"), *(field(parts, layout.fields[n]).alias(n) for n in wanted))
    named = split.select(*keep, F.inline(F.array(row)))
    return named.where(layout.accepts(F.col("_width"))).drop("_width")
