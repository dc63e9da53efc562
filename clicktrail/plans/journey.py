"""Bounce journey: what visitors did on the search pages around the moment they
left a search for a watched term.

Inputs are four line datasets: the bounce log, the watch list, the event-code
dictionary and the app log. The plan:

1. bounces   - usable bounce lines whose flag is exactly "1" and whose query is
               a watched term (exact text), as (query, visitor_id, event_time);
2. events    - app log events projected to eight named columns with the event
               name looked up in the dictionary, kept on search pages only;
3. kept      - events with some bounce of the same visitor within
               [bounce - before, bounce + after] (interval semi join);
4. context   - kept events without repeated rows;
5. timeline  - kept events (repeats kept) and the bounces shaped like events.

Times are compared as epoch milliseconds by the lenient rule, so unparseable
times (0) match each other. The bounce guard is field 0, not the visitor: an
empty visitor survives as a bounce and simply never matches an event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.functions.measures import rate
from clicktrail.functions.times import lenient_epoch_millis
from clicktrail.operators.aggregates import last_per_key
from clicktrail.operators.joins import anchor_event_pairs, in_list, lookup, near_anchor
from clicktrail.sources.layouts import APP_LOG, BOUNCE_LOG, EVENT_DICTIONARY, parse_lines
from clicktrail.sources.lines import read_ordered_lines

EVENT_COLUMNS = (
    "visitor_id",
    "event_time",
    "page_id",
    "event_code",
    "event_name",
    "link_url",
    "click_content",
    "refer_url",
)

MS_PER_MINUTE = 60_000
DEFAULT_BEFORE_MINUTES = 1
DEFAULT_AFTER_MINUTES = 2

# Search page, and the intermediate search page with the search event.
SEARCH_PAGE = "1038"
INTERMEDIATE_SEARCH_PAGE = "1020"
SEARCH_EVENT = "4002"
BOUNCE_FLAG = "1"
# event_code given to bounce rows in the merged timeline.
TIMELINE_BOUNCE_CODE = "1"


def window_ms(before_minutes: int | None, after_minutes: int | None) -> tuple[int, int]:
    """Validated window in milliseconds; both minutes are given or neither."""
    if (before_minutes is None) != (after_minutes is None):
        raise ValueError("give both window bounds or neither")
    if before_minutes is None:
        before_minutes, after_minutes = DEFAULT_BEFORE_MINUTES, DEFAULT_AFTER_MINUTES
    for m in (before_minutes, after_minutes):
        if not isinstance(m, int) or m < 0:
            raise ValueError(f"window minutes must be non-negative whole numbers, got {m!r}")
    return before_minutes * MS_PER_MINUTE, after_minutes * MS_PER_MINUTE


def guarded_bounce_lines(bounce_lines: DataFrame, line: str = "line") -> DataFrame:
    """Usable bounce lines (10 fields or more, non-empty guard field) as named columns."""
    parsed = parse_lines(bounce_lines, BOUNCE_LOG, line)
    return parsed.where(F.col("guard") != "")


def is_bounce(flag: str | Column = "bounce") -> Column:
    c = F.col(flag) if isinstance(flag, str) else flag
    return c == BOUNCE_FLAG


def watched_bounces(bounce_lines: DataFrame, watch_terms: DataFrame, term: str = "term", line: str = "line") -> DataFrame:
    """Bounces on watched terms: (query, visitor_id, event_time), repeats kept, unordered."""
    bounces = guarded_bounce_lines(bounce_lines, line).where(is_bounce("bounce"))
    watched = in_list(bounces, watch_terms, "query", term)
    return watched.select("query", "visitor_id", "event_time")


def order_bounces(bounces: DataFrame) -> DataFrame:
    """Bounces in output order: query, visitor, time text (all compared as strings)."""
    return bounces.orderBy("query", "visitor_id", "event_time")


def order_timeline(rows: DataFrame) -> DataFrame:
    """Event-shaped rows by visitor then time text; ties broken by the other columns."""
    return rows.orderBy("visitor_id", "event_time", *EVENT_COLUMNS[2:])


def order_context(rows: DataFrame) -> DataFrame:
    """Event-shaped rows by all eight columns, as the rendered lines sort."""
    return rows.orderBy(*EVENT_COLUMNS)


def read_event_dictionary(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The dictionary files at ``path`` resolved to one name per code, in file order."""
    return event_dictionary(read_ordered_lines(spark, path), ("file", "block", "line_no"))


def with_bounce_ms(bounces: DataFrame) -> DataFrame:
    return bounces.withColumn("bounce_ms", lenient_epoch_millis("event_time"))


def event_dictionary(dictionary_lines: DataFrame, order: tuple[str, ...] = ("file", "line_no"), line: str = "line") -> DataFrame:
    """One name per event code; the last line in ``order`` wins, even with an empty name.

    Only lines of exactly two fields count; code and name are not trimmed.
    """
    parsed = parse_lines(dictionary_lines, EVENT_DICTIONARY, line, keep=order)
    return last_per_key(parsed, "event_code", "event_name", order)


def named_app_events(app_lines: DataFrame, dictionary: DataFrame, line: str = "line") -> DataFrame:
    """App log events as the eight event columns; the name is ``""`` for unknown codes."""
    parsed = parse_lines(
        app_lines,
        APP_LOG,
        line,
        names=("visitor_id", "event_time", "page_id", "event_code", "link_url", "click_content", "refer_url"),
    )
    return lookup(parsed, dictionary, "event_code", "event_name", default="").select(*EVENT_COLUMNS)


def is_search_page(page_id: str | Column = "page_id", event_code: str | Column = "event_code") -> Column:
    """Page 1038, or page 1020 with event 4002."""
    p = F.col(page_id) if isinstance(page_id, str) else page_id
    e = F.col(event_code) if isinstance(event_code, str) else event_code
    return (p == SEARCH_PAGE) | ((p == INTERMEDIATE_SEARCH_PAGE) & (e == SEARCH_EVENT))


def search_page_events(named_events: DataFrame) -> DataFrame:
    """Named events of known visitors with a non-empty event name, on search pages."""
    return named_events.where((F.col("visitor_id") != "") & (F.col("event_name") != "") & is_search_page())


def dwell_by_query(bounce_lines: DataFrame, watch_terms: DataFrame, term: str = "term") -> DataFrame:
    """How long visitors stayed on the results of each watched query, bounced against kept searches.

    A percentile is the smallest dwell that at least that share of the lines don't exceed. Lines
    are counted per dwell first, so the ordering sees each distinct dwell once.
    """
    lines = in_list(guarded_bounce_lines(bounce_lines), watch_terms, "query", term)
    dwell = F.when(F.col("dwell").rlike(r"\A[0-9]{1,9}\z"), F.col("dwell").try_cast("bigint"))
    counts = lines.groupBy("query", is_bounce("bounce").alias("bounced"), dwell.alias("dwell")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("n_dwell", F.when(F.col("dwell").isNotNull(), F.col("n")).otherwise(0))
    group = Window.partitionBy("query", "bounced")
    counts = counts.withColumns({"up_to": F.sum("n_dwell").over(group.orderBy("dwell")), "all": F.sum("n_dwell").over(group)})
    percentiles = [
        F.min(F.when(100 * F.col("up_to") >= percent * F.col("all"), F.col("dwell"))).alias(f"p{percent}") for percent in (25, 50, 75, 90)
    ]
    return counts.groupBy("query", "bounced").agg(
        F.sum("n").alias("n_lines"),
        F.sum("n_dwell").alias("n_dwell"),
        F.try_divide(F.sum(F.col("dwell") * F.col("n")).cast("double"), F.sum("n_dwell").cast("double")).alias("avg_dwell"),
        F.min("dwell").alias("min_dwell"),
        *percentiles,
        F.max("dwell").alias("max_dwell"),
    )


def with_event_ms(events: DataFrame) -> DataFrame:
    return events.withColumn("event_ms", lenient_epoch_millis("event_time"))


def events_near_bounces(bounces: DataFrame, events: DataFrame, before_ms: int, after_ms: int) -> DataFrame:
    """Events with a bounce of the same visitor in [bounce - before, bounce + after]; repeats kept."""
    anchors = with_bounce_ms(bounces).select("visitor_id", "bounce_ms")
    kept = near_anchor(with_event_ms(events), anchors, "visitor_id", "event_ms", "bounce_ms", before_ms, after_ms)
    return kept.select(*EVENT_COLUMNS)


def context(kept_events: DataFrame) -> DataFrame:
    """Kept events without repeated rows (unordered)."""
    return kept_events.select(*EVENT_COLUMNS).distinct()


def bounces_as_events(bounces: DataFrame) -> DataFrame:
    """Bounce rows in the event shape: the query in page_id, event code "1", other fields empty."""
    empty = F.lit("")
    return bounces.select(
        "visitor_id",
        "event_time",
        F.col("query").alias("page_id"),
        F.lit(TIMELINE_BOUNCE_CODE).alias("event_code"),
        empty.alias("event_name"),
        empty.alias("link_url"),
        empty.alias("click_content"),
        empty.alias("refer_url"),
    )


def timeline(kept_events: DataFrame, bounces: DataFrame) -> DataFrame:
    """Kept events (repeats kept) and bounces, in one event-shaped table (unordered)."""
    return kept_events.select(*EVENT_COLUMNS).unionByName(bounces_as_events(bounces))


def bounce_event_pairs(bounces: DataFrame, events: DataFrame, before_ms: int, after_ms: int) -> DataFrame:
    """Every (bounce, event) pair of one visitor with the event in the bounce's window.

    Columns: query, visitor_id, bounce_time, bounce_ms, the event columns,
    event_ms and offset_ms = event_ms - bounce_ms.
    """
    anchors = with_bounce_ms(bounces).select(
        "visitor_id", "bounce_ms", F.col("query").alias("_query"), F.col("event_time").alias("_bounce_time")
    )
    pairs = anchor_event_pairs(
        with_event_ms(events), anchors, "visitor_id", "event_ms", "bounce_ms", before_ms, after_ms, ("_query", "_bounce_time")
    )
    return pairs.select(
        F.col("_query").alias("query"),
        "visitor_id",
        F.col("_bounce_time").alias("bounce_time"),
        F.col("_a_ms").alias("bounce_ms"),
        *[c for c in EVENT_COLUMNS if c != "visitor_id"],
        "event_ms",
        (F.col("event_ms") - F.col("_a_ms")).alias("offset_ms"),
    )


def distinct_bounces(bounces: DataFrame) -> DataFrame:
    """One row per distinct (query, visitor_id, bounce_time) with ``n_copies`` and ``bounce_ms``."""
    counted = bounces.groupBy("query", "visitor_id", F.col("event_time").alias("bounce_time")).agg(
        F.count(F.lit(1)).alias("n_copies")
    )
    return counted.withColumn("bounce_ms", lenient_epoch_millis("bounce_time"))


def events_by_time(events: DataFrame) -> DataFrame:
    """Events counted per (visitor_id, event_ms), with the first (time text, name) at that instant.

    Pre-aggregating before the interval join bounds what one visitor sends to a
    join group by the number of distinct instants, however many events a
    crawler logs per second.
    """
    return with_event_ms(events).groupBy("visitor_id", "event_ms").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min(F.struct("event_time", "event_name")).alias("first_at_ms"),
    )


def _per_bounce(
    bounces: DataFrame, events: DataFrame, before_ms: int, after_ms: int
) -> DataFrame:
    anchors = distinct_bounces(bounces).select(
        "visitor_id",
        "bounce_ms",
        F.col("query").alias("_query"),
        F.col("bounce_time").alias("_bounce_time"),
        F.col("n_copies").alias("_n_copies"),
    )
    return anchor_event_pairs(
        events_by_time(events),
        anchors,
        "visitor_id",
        "event_ms",
        "bounce_ms",
        before_ms,
        after_ms,
        ("_query", "_bounce_time", "_n_copies"),
        keep_unmatched_anchors=True,
    )


def _bounce_keys() -> tuple:
    return (F.col("_query").alias("query"), "visitor_id", F.col("_bounce_time").alias("bounce_time"))


def bounce_window_counts(bounces: DataFrame, events: DataFrame, before_ms: int, after_ms: int) -> DataFrame:
    """Per distinct bounce: copies, events in [b - before, b) and in [b, b + after]."""
    pairs = _per_bounce(bounces, events, before_ms, after_ms)
    n = F.coalesce(F.col("n_events"), F.lit(0))
    offset = F.col("event_ms") - F.col("_a_ms")
    return pairs.groupBy(*_bounce_keys()).agg(
        F.first("_n_copies").alias("n_copies"),
        F.sum(F.when(offset < 0, n).otherwise(0)).cast("bigint").alias("n_before"),
        F.sum(F.when(offset >= 0, n).otherwise(0)).cast("bigint").alias("n_after"),
    )


def first_event_after_bounce(bounces: DataFrame, events: DataFrame, after_ms: int) -> DataFrame:
    """Per distinct bounce: the earliest event in [b, b + after] and the number of candidates."""
    pairs = _per_bounce(bounces, events, 0, after_ms)
    first = F.min(F.when(F.col("n_events").isNotNull(), F.struct("event_ms", "first_at_ms")))
    out = pairs.groupBy(*_bounce_keys()).agg(
        first.alias("_first"),
        F.first("_a_ms").alias("_b_ms"),
        F.coalesce(F.sum("n_events"), F.lit(0)).cast("bigint").alias("n_candidates"),
    )
    return out.select(
        "query",
        "visitor_id",
        "bounce_time",
        F.col("_first.first_at_ms.event_time").alias("first_event_time"),
        F.col("_first.first_at_ms.event_name").alias("first_event_name"),
        (F.col("_first.event_ms") - F.col("_b_ms")).alias("ms_to_first"),
        "n_candidates",
    )


def last_event_before_bounce(bounces: DataFrame, events: DataFrame, before_ms: int) -> DataFrame:
    """Per distinct bounce: the latest event in [b - before, b] and the number of candidates.

    Among events at the same instant the smallest time text, then name, wins.
    """
    pairs = _per_bounce(bounces, events, before_ms, 0)
    # Largest instant first; within it the smallest (time text, name), hence the negated ms.
    last = F.min(
        F.when(F.col("n_events").isNotNull(), F.struct((-F.col("event_ms")).alias("neg_ms"), F.col("first_at_ms")))
    )
    out = pairs.groupBy(*_bounce_keys()).agg(
        last.alias("_last"),
        F.first("_a_ms").alias("_b_ms"),
        F.coalesce(F.sum("n_events"), F.lit(0)).cast("bigint").alias("n_candidates"),
    )
    return out.select(
        "query",
        "visitor_id",
        "bounce_time",
        F.col("_last.first_at_ms.event_time").alias("last_event_time"),
        F.col("_last.first_at_ms.event_name").alias("last_event_name"),
        (F.col("_b_ms") + F.col("_last.neg_ms")).alias("ms_before"),
        "n_candidates",
    )


def followup_share(bounces: DataFrame, events: DataFrame, before_ms: int, after_ms: int) -> DataFrame:
    """Per query: bounces, bounces followed by any event in the window, and their share."""
    pairs = _per_bounce(bounces, events, before_ms, after_ms)
    per_bounce = pairs.groupBy(*_bounce_keys()).agg(
        F.first("_n_copies").alias("n_copies"),
        F.max(F.col("n_events").isNotNull()).alias("followed"),
    )
    per_query = per_bounce.groupBy("query").agg(
        F.sum("n_copies").cast("bigint").alias("n_bounces"),
        F.sum(F.when(F.col("followed"), F.col("n_copies")).otherwise(0)).cast("bigint").alias("n_followed"),
    )
    return per_query.withColumn("followed_share", rate("n_followed", "n_bounces"))


def event_mix(bounces: DataFrame, events: DataFrame, before_ms: int, after_ms: int) -> DataFrame:
    """Per (query, event_name): number of (bounce, event) pairs in the window, and distinct visitors.

    Both sides are counted per instant first; the pair count of two counted rows
    is the product of their counts, so repeated rows never become repeated pairs.
    """
    b = with_bounce_ms(bounces).groupBy("visitor_id", "bounce_ms", F.col("query").alias("_query")).agg(
        F.count(F.lit(1)).alias("_n_b")
    )
    e = with_event_ms(events).groupBy("visitor_id", "event_ms", "event_name").agg(F.count(F.lit(1)).alias("_n_e"))
    pairs = anchor_event_pairs(e, b, "visitor_id", "event_ms", "bounce_ms", before_ms, after_ms, ("_query", "_n_b"))
    return pairs.groupBy(F.col("_query").alias("query"), "event_name").agg(
        F.sum(F.col("_n_b") * F.col("_n_e")).cast("bigint").alias("n_pairs"),
        F.count_distinct("visitor_id").alias("n_visitors"),
    )
