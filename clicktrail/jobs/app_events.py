"""App-log and dictionary tables over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.times import hour_start_text, lenient_epoch_millis
from clicktrail.jobs.journey import dictionary_of, named_events_of, search_events_of
from clicktrail.operators.aggregates import match_share, top_k
from clicktrail.plans import active_visitors as daily
from clicktrail.plans import event_chains, funnel
from clicktrail.plans import journey as J
from clicktrail.session import fresh_dir
from clicktrail.sources.layouts import APP_LOG, BOUNCE_LOG, EVENT_DICTIONARY, parse_lines
from clicktrail.sources.lines import write_lines
from clicktrail.sources.tables import APP_LINES, BOUNCE_LINES, EVENT_NAMES, read_table


def event_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """One name per event code, the last two-field line winning."""
    return dictionary_of(spark, folder)


def dictionary_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Codes defined with two or more distinct names, and the name that wins."""
    lines = parse_lines(read_table(spark, folder, EVENT_NAMES, "file", "line_no", "line"), EVENT_DICTIONARY, keep=("file", "line_no"))
    per_code = lines.groupBy("event_code").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("event_name").alias("n_names"),
        F.max_by("event_name", F.struct("file", "line_no")).alias("final_name"),
    )
    return per_code.where(F.col("n_names") >= 2)


def named_app_events(spark: SparkSession, folder: str) -> DataFrame:
    """App events as eight named columns with the resolved event name."""
    return named_events_of(spark, folder)


def search_page_events(spark: SparkSession, folder: str) -> DataFrame:
    """Named app events of known visitors on search pages."""
    return search_events_of(spark, folder)


def search_page_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour, app events and the share that are named search-page events."""
    named = named_events_of(spark, folder).withColumn("hour_start", hour_start_text(lenient_epoch_millis("event_time")))
    search = (F.col("visitor_id") != "") & (F.col("event_name") != "") & J.is_search_page()
    return match_share(named, search, by=("hour_start",), n="n_lines", n_match="n_search", share="search_share")


def page_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """App event volume per page, event code and event name, with distinct known visitors."""
    named = named_events_of(spark, folder)
    return named.groupBy("page_id", "event_code", "event_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(F.when(F.col("visitor_id") != "", F.col("visitor_id"))).alias("n_visitors"),
    )


def hot_visitors(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` visitors with the most app events, and their share of all usable lines."""
    lines = parse_lines(read_table(spark, folder, APP_LINES, "line"), APP_LOG, names=("visitor_id",))
    per_visitor = lines.groupBy("visitor_id").agg(F.count(F.lit(1)).alias("n_lines"))
    # The total (empty visitors included) comes from the same per-visitor counts, so
    # the log is scanned and shuffled once.
    total = per_visitor.select(F.sum("n_lines")).scalar()
    top = top_k(per_visitor, "n_lines", "visitor_id", k, skip_key="")
    return top.select("rank", "visitor_id", "n_lines", (F.col("n_lines").cast("double") / total.cast("double")).alias("share"))


def sampled_search_share(spark: SparkSession, folder: str, fraction: float = 0.05, seed: int | None = None) -> DataFrame:
    """Share of app events that are named search-page events, estimated from a Bernoulli sample."""
    sample = named_events_of(spark, folder).sample(withReplacement=False, fraction=fraction, seed=seed)
    search = (F.col("visitor_id") != "") & (F.col("event_name") != "") & J.is_search_page()
    return sample.agg(
        F.lit(fraction).cast("double").alias("sample_fraction"),
        F.count(F.lit(1)).alias("n_sampled"),
        F.coalesce(F.try_divide(F.count_if(search).cast("double"), F.count(F.lit(1)).cast("double")), F.lit(0.0)).alias(
            "share_estimate"
        ),
    )


def unknown_event_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Event codes used in the app log that the dictionary does not define."""
    lines = parse_lines(read_table(spark, folder, APP_LINES, "line"), APP_LOG, names=("page_id", "event_code"))
    per_code = lines.groupBy("event_code").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(J.is_search_page()).alias("n_search_lines")
    )
    defined = dictionary_of(spark, folder).select("event_code")
    return per_code.join(defined, "event_code", "left_anti")


def parsed_app_log(lines: DataFrame) -> DataFrame:
    """Usable app lines as all declared named fields plus parsed time."""
    parsed = parse_lines(lines, APP_LOG)
    return parsed.select(*APP_LOG.fields, lenient_epoch_millis("event_time").alias("event_ms"))


def app_log_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed app log written as a Parquet table in the working folder, read back."""
    out = fresh_dir(spark, "app_log_parsed")
    parsed_app_log(read_table(spark, folder, APP_LINES, "line")).write.parquet(out)
    return spark.read.parquet(out)


def search_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per search word, how many searches lead to a cart and then to an order within half an hour."""
    return funnel.search_funnel(read_table(spark, folder, APP_LINES, "line"), dictionary_of(spark, folder))


def frequent_event_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Chains of events that at least two visitors and one in a hundred go through."""
    return event_chains.frequent_chains(event_chains.session_events(read_table(spark, folder, APP_LINES, "line"), dictionary_of(spark, folder)))


def active_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors of each day, and of the 7 and 30 days that end with it, from stored daily summaries."""
    summaries = fresh_dir(spark, "daily-visitors")
    daily.add_lines(read_table(spark, folder, APP_LINES, "line"), summaries)
    return daily.active_visitors(daily.merged_summaries(spark, summaries))


def spread_log(spark: SparkSession, source: str, output: str, parts: int = 10) -> DataFrame:
    """Rewrites a log that can't be split, such as one gzip file, into ``parts`` even text files.

    Later jobs read those in parallel. Only line feeds end a line; every other character stays.
    An existing ``output`` fails the job. Returns the lines that the files hold.
    """
    write_lines(spark.read.text(source, lineSep="\n"), output, parts)
    return spark.read.text(output, lineSep="\n").withColumnRenamed("value", "line")


def lenient_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct log time text of both logs with its epoch milliseconds."""
    bounce_times = parse_lines(read_table(spark, folder, BOUNCE_LINES, "line"), BOUNCE_LOG, names=("event_time",))
    app_times = parse_lines(read_table(spark, folder, APP_LINES, "line"), APP_LOG, names=("event_time",))
    texts = bounce_times.unionByName(app_times).distinct()
    return texts.select("event_time", lenient_epoch_millis("event_time").alias("event_ms"))

