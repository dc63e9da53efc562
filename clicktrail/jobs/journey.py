"""Bounce-journey tables over a folder of input tables, and the whole journey job over text logs.

Each function of ``(spark, folder)`` reads the raw line tables it needs from
``folder`` and returns one result table. ``run_bounce_journey`` is the
production job: four text inputs in, three text outputs written side by side
under one run stamp.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.measures import rate
from clicktrail.functions.render import tab_line
from clicktrail.functions.text import normal_form
from clicktrail.functions.times import hour_start_text, lenient_epoch_millis
from clicktrail.operators.aggregates import distinct_keys, sorted_value_list, top_k
from clicktrail.operators.joins import has_match, in_list, lacks_match
from clicktrail.plans import bounce_shifts, mistypes, searchers
from clicktrail.plans import journey as J
from clicktrail.session import checkpointed, fresh_dir
from clicktrail.sources.layouts import BOUNCE_LOG, parse_lines
from clicktrail.sources.lines import read_lines, read_ordered_lines, read_watchlist, write_run
from clicktrail.sources.tables import APP_LINES, BOUNCE_LINES, EVENT_NAMES, WATCH_TERMS, read_table

# The journey's standard window: one minute before a bounce to two minutes after.
BEFORE_MS, AFTER_MS = J.window_ms(None, None)


def bounces_of(spark: SparkSession, folder: str) -> DataFrame:
    return J.watched_bounces(read_table(spark, folder, BOUNCE_LINES, "line"), read_table(spark, folder, WATCH_TERMS, "term"))


def dictionary_of(spark: SparkSession, folder: str) -> DataFrame:
    return J.event_dictionary(read_table(spark, folder, EVENT_NAMES, "file", "line_no", "line"))


def named_events_of(spark: SparkSession, folder: str) -> DataFrame:
    return J.named_app_events(read_table(spark, folder, APP_LINES, "line"), dictionary_of(spark, folder))


def search_events_of(spark: SparkSession, folder: str) -> DataFrame:
    return J.search_page_events(named_events_of(spark, folder))


def watched_bounces(spark: SparkSession, folder: str) -> DataFrame:
    """Bounces on watched terms, ordered by query, visitor and time text."""
    return J.order_bounces(bounces_of(spark, folder))


def kept_events(spark: SparkSession, folder: str, before_ms: int = BEFORE_MS, after_ms: int = AFTER_MS) -> DataFrame:
    return J.events_near_bounces(bounces_of(spark, folder), search_events_of(spark, folder), before_ms, after_ms)


def bounce_context(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct search-page events near watched bounces, ordered by all eight columns."""
    return J.order_context(J.context(kept_events(spark, folder)))


def bounce_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Kept events and bounces merged, ordered by visitor then time text.

    Sorting samples its input first. Both parts are stored before, so each log is parsed once.
    """
    bounces = checkpointed(bounces_of(spark, folder))
    kept = checkpointed(J.events_near_bounces(bounces, search_events_of(spark, folder), BEFORE_MS, AFTER_MS))
    return J.order_timeline(J.timeline(kept, bounces))


def bouncing_visitor_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct visitors with a watched bounce ('' counts as one)."""
    return distinct_keys(bounces_of(spark, folder), "visitor_id", "n_visitors")


def visitor_bounce_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per visitor, the sorted epoch milliseconds of all watched bounces, repeats kept."""
    ms = J.with_bounce_ms(bounces_of(spark, folder))
    lists = sorted_value_list(ms, "visitor_id", "bounce_ms", "bounce_times")
    return lists.select("visitor_id", "bounce_times", F.size("bounce_times").cast("bigint").alias("n_bounces"))


def events_of_bouncers(spark: SparkSession, folder: str) -> DataFrame:
    """Search-page events of visitors with any watched bounce, at any time."""
    return has_match(search_events_of(spark, folder), bounces_of(spark, folder), "visitor_id")


def bounce_event_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every watched bounce paired with each search-page event of its visitor in the window."""
    pairs = J.bounce_event_pairs(bounces_of(spark, folder), search_events_of(spark, folder), BEFORE_MS, AFTER_MS)
    return pairs.select(
        "query", "visitor_id", "bounce_time", "event_time", "page_id", "event_code", "event_name", "link_url", "offset_ms"
    )


def bouncers_without_events(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty bouncing visitors with no search-page event at all, with their bounce count."""
    per_visitor = bounces_of(spark, folder).where(F.col("visitor_id") != "").groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("n_bounces")
    )
    return lacks_match(per_visitor, search_events_of(spark, folder), "visitor_id")


def first_event_after_bounce(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct bounce, the first search-page event within two minutes after it."""
    return J.first_event_after_bounce(bounces_of(spark, folder), search_events_of(spark, folder), AFTER_MS)


def last_event_before_bounce(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct bounce, the last search-page event within one minute before it."""
    return J.last_event_before_bounce(bounces_of(spark, folder), search_events_of(spark, folder), BEFORE_MS)


def bounce_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct bounce, events in the minute before and the two minutes after."""
    return J.bounce_window_counts(bounces_of(spark, folder), search_events_of(spark, folder), BEFORE_MS, AFTER_MS)


def bounce_followup_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per watched query, the share of bounces with search-page activity in the window."""
    return J.followup_share(bounces_of(spark, folder), search_events_of(spark, folder), BEFORE_MS, AFTER_MS)


def context_event_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per watched query and event name, nearby (bounce, event) pairs and distinct visitors."""
    return J.event_mix(bounces_of(spark, folder), search_events_of(spark, folder), BEFORE_MS, AFTER_MS)


def top_context_links(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` link URLs seen most often among distinct context events."""
    ctx = J.context(kept_events(spark, folder)).where(F.col("link_url") != "")
    counts = ctx.groupBy("link_url").agg(F.count(F.lit(1)).alias("n_rows"))
    return top_k(counts, "n_rows", "link_url", k).select("rank", "link_url", "n_rows")


def hourly_bounces_by_term(spark: SparkSession, folder: str) -> DataFrame:
    """Watched bounces per query and UTC hour, with distinct visitors."""
    b = bounces_of(spark, folder).withColumn("hour_start", hour_start_text(lenient_epoch_millis("event_time")))
    return b.groupBy("query", "hour_start").agg(
        F.count(F.lit(1)).alias("n_bounces"), F.count_distinct("visitor_id").alias("n_visitors")
    )


def bounce_rate_by_query(spark: SparkSession, folder: str) -> DataFrame:
    """Bounce rate of every query in the bounce log, watched or not."""
    lines = J.guarded_bounce_lines(read_table(spark, folder, BOUNCE_LINES, "line"))
    per_query = lines.groupBy("query").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(J.is_bounce("bounce")).alias("n_bounces")
    )
    return per_query.withColumn("bounce_rate", rate("n_bounces", "n_lines"))


def bounce_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour of the search, usable bounce-log lines, bounces and the bounce rate.

    Shows when searches fail: a spike in one hour points at a broken result page or a
    crawler burst. Lines with unparseable times fall in '1970-01-01 00:00:00'.
    """
    lines = J.guarded_bounce_lines(read_table(spark, folder, BOUNCE_LINES, "line"))
    hourly = lines.groupBy(hour_start_text(lenient_epoch_millis("event_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(J.is_bounce("bounce")).alias("n_bounces")
    )
    return hourly.withColumn("bounce_rate", rate("n_bounces", "n_lines"))


def top_bouncing_visitors(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` non-empty visitors with the most bounces, and their share of all bounces.

    A crawler that bounces all day inflates every per-query bounce rate and widens the
    journey join for its visitor id; this report names such visitors.
    """
    bounces = J.guarded_bounce_lines(read_table(spark, folder, BOUNCE_LINES, "line")).where(J.is_bounce("bounce"))
    per_visitor = bounces.groupBy("visitor_id").agg(F.count(F.lit(1)).alias("n_bounces"))
    total = per_visitor.select(F.sum("n_bounces")).scalar()
    top = top_k(per_visitor, "n_bounces", "visitor_id", k, skip_key="")
    return top.select(
        "rank", "visitor_id", "n_bounces", (F.col("n_bounces").cast("double") / total.cast("double")).alias("share")
    )


def watchlist_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct watched term: searches, bounces and bouncing visitors, zeros for unseen terms."""
    terms = read_table(spark, folder, WATCH_TERMS, "term").distinct()
    lines = in_list(J.guarded_bounce_lines(read_table(spark, folder, BOUNCE_LINES, "line")), terms, "query", "term")
    bounced = J.is_bounce("bounce")
    per_query = lines.groupBy(F.col("query").alias("term")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(bounced).alias("n_bounces"),
        F.count_distinct(F.when(bounced, F.col("visitor_id"))).alias("n_visitors"),
    )
    zero = F.lit(0).cast("bigint")
    # Both sides hold at most one row per watched term; adaptive execution picks the join.
    return terms.join(per_query, "term", "left").select(
        "term",
        F.coalesce("n_lines", zero).alias("n_lines"),
        F.coalesce("n_bounces", zero).alias("n_bounces"),
        F.coalesce("n_visitors", zero).alias("n_visitors"),
    )


def bounce_dwell_by_query(spark: SparkSession, folder: str) -> DataFrame:
    """Dwell times on the results of watched queries, bounced against kept searches."""
    return J.dwell_by_query(read_table(spark, folder, BOUNCE_LINES, "line"), read_table(spark, folder, WATCH_TERMS, "term"))


def near_miss_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Bounced queries that miss every watched term exactly but match one after normalising
    case, width and white space.

    Bounces are counted per query first, so the normal form is computed once per
    distinct query and once per term, never per log line.
    """
    terms = read_table(spark, folder, WATCH_TERMS, "term").distinct()
    lines = J.guarded_bounce_lines(read_table(spark, folder, BOUNCE_LINES, "line")).where(J.is_bounce("bounce"))
    per_query = lines.groupBy("query").agg(F.count(F.lit(1)).alias("n_bounces"))
    misses = per_query.join(terms.select(F.col("term").alias("query")), "query", "left_anti")
    normal_terms = terms.select("term", F.coalesce(normal_form("term"), F.lit("")).alias("_nf"))
    # Never null, so no not-null filter is inferred that would run it below the aggregate.
    return misses.withColumn("_nf", F.coalesce(normal_form("query"), F.lit(""))).join(normal_terms, "_nf").select("query", "term", "n_bounces")


def mistyped_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Bounced queries that are one typing mistake away from a watched term."""
    return mistypes.mistyped_queries(read_table(spark, folder, BOUNCE_LINES, "line"), read_table(spark, folder, WATCH_TERMS, "term"))


def returning_searchers(spark: SparkSession, folder: str) -> DataFrame:
    """How many visitors of each first day come back later, by whether they bounced on it."""
    return searchers.returning_searchers(read_table(spark, folder, BOUNCE_LINES, "line"))


def query_rewrites(spark: SparkSession, folder: str) -> DataFrame:
    """What visitors searched for next after a bounced search."""
    return searchers.query_rewrites(read_table(spark, folder, BOUNCE_LINES, "line"))


def bounce_rate_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """The hour at which each query's bounce rate changed most clearly."""
    return bounce_shifts.bounce_rate_shifts(read_table(spark, folder, BOUNCE_LINES, "line"))


def approx_bouncing_visitors_by_query(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct bouncing visitors per watched query (HyperLogLog++, bounded memory)."""
    return bounces_of(spark, folder).groupBy("query").agg(
        F.approx_count_distinct("visitor_id", rsd).alias("n_visitors_approx")
    )


def parsed_bounce_log(lines: DataFrame) -> DataFrame:
    """Usable bounce lines as named text columns plus parsed time and bounce flag."""
    parsed = parse_lines(lines, BOUNCE_LOG)
    return parsed.select(
        "guard",
        "visitor_id",
        "query",
        "event_time",
        "bounce",
        lenient_epoch_millis("event_time").alias("event_ms"),
        J.is_bounce("bounce").alias("is_bounce"),
    )


def bounce_log_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed bounce log written as a Parquet table in the working folder, read back."""
    out = fresh_dir(spark, "bounce_log_parsed")
    parsed_bounce_log(read_table(spark, folder, BOUNCE_LINES, "line")).write.parquet(out)
    return spark.read.parquet(out)


@dataclass
class JourneyResult:
    """Outcome of :func:`run_bounce_journey`."""

    context: DataFrame
    bounces_path: str
    context_path: str
    timeline_path: str
    line_counts: dict[str, int]
    bouncing_visitors: int


def run_bounce_journey(
    spark: SparkSession,
    bounce_log: str,
    watchlist: str,
    event_dictionary: str,
    app_log: str,
    output_prefix: str,
    before_minutes: int | None = None,
    after_minutes: int | None = None,
    stamp: int | None = None,
    app_log_partitions: int = 0,
) -> JourneyResult:
    """The whole journey job over text logs.

    Writes bounces to ``prefix + stamp``, context to ``prefix + stamp + 'res'``
    and the timeline to ``prefix + stamp + 'merge'`` as tab-joined lines in their
    orders, and fails rather than overwrite an existing output. The stamp is the
    run's epoch milliseconds unless given. Returns the context (ordered), the
    input line counts and the number of distinct bouncing visitors.

    Bounces and kept events are each computed once and checkpointed in the
    working folder: every output reads them back instead of rescanning the logs,
    and a lost executor recomputes from the checkpoint, not from the raw logs.
    Every input is counted by an aggregate of its own, so the counts are right even
    when nothing matches. ``app_log_partitions`` spreads an app log that can't be
    split, such as one gzip file; 0 leaves it as it is read.
    """
    before_ms, after_ms = J.window_ms(before_minutes, after_minutes)
    stamp = int(time.time() * 1000) if stamp is None else stamp

    bounce_lines = read_lines(spark, bounce_log)
    app_lines = read_lines(spark, app_log, app_log_partitions)
    terms = read_watchlist(spark, watchlist)
    dictionary_lines = read_ordered_lines(spark, event_dictionary)
    dictionary = J.event_dictionary(dictionary_lines, ("file", "block", "line_no"))

    bounces = checkpointed(J.watched_bounces(bounce_lines, terms))
    events = J.search_page_events(J.named_app_events(app_lines, dictionary))
    kept = checkpointed(J.events_near_bounces(bounces, events, before_ms, after_ms))
    # Both written and returned, so it is sorted once; the checkpoint keeps the order.
    ctx = checkpointed(J.order_context(J.context(kept)))
    merged = J.order_timeline(J.timeline(kept, bounces))
    written = write_run(
        {
            "": J.order_bounces(bounces).select(tab_line("query", "visitor_id", "event_time")),
            "res": ctx.select(tab_line(*J.EVENT_COLUMNS)),
            "merge": merged.select(tab_line(*J.EVENT_COLUMNS)),
        },
        output_prefix,
        stamp,
    )

    counts = {
        "bounce_log": bounce_lines.count(),
        "watchlist": terms.count(),
        "event_dictionary": dictionary_lines.count(),
        "app_log": read_lines(spark, app_log).count(),
    }
    n_visitors = distinct_keys(bounces, "visitor_id", "n").first()[0]
    return JourneyResult(ctx, written[""], written["res"], written["merge"], counts, int(n_visitors))

