"""Input-quality tables over a folder of raw line tables: rejects, per-check counts, line counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.fields import field, field_count, split_fields, width_of
from clicktrail.functions.times import lenient_epoch_millis
from clicktrail.jobs.journey import dictionary_of
from clicktrail.operators.joins import lookup
from clicktrail.plans import quality as Q
from clicktrail.session import fresh_dir
from clicktrail.sources.layouts import AD_LOG, APP_LOG, BOUNCE_LOG, EVENT_DICTIONARY
from clicktrail.sources.tables import (
    AD_LOG_NEW,
    AD_LOG_OLD,
    APP_LINES,
    BOUNCE_LINES,
    EVENT_NAMES,
    WATCH_TERMS,
    read_table,
)

LINE_SOURCES = (
    (BOUNCE_LINES, BOUNCE_LOG),
    (APP_LINES, APP_LOG),
    (AD_LOG_OLD, AD_LOG),
    (AD_LOG_NEW, AD_LOG),
    (EVENT_NAMES, EVENT_DICTIONARY),
)


def rejected(spark: SparkSession, folder: str) -> DataFrame:
    sources = {name: (read_table(spark, folder, name, "line"), layout) for name, layout in LINE_SOURCES}
    return Q.rejected_lines(sources)


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line dropped for its width, written to a quarantine table and read back."""
    out = fresh_dir(spark, "rejected_lines")
    rejected(spark, folder).write.parquet(out)
    return spark.read.parquet(out)


def line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct line texts of every input table."""
    sources = {name: read_table(spark, folder, name, "line") for name, _ in LINE_SOURCES}
    sources[WATCH_TERMS] = read_table(spark, folder, WATCH_TERMS, "term").select(F.col("term").alias("line"))
    return Q.line_counts(sources)


def input_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per source and data-quality check, zeros included."""
    # Bounce log: width, then field checks over usable-width lines.
    b = read_table(spark, folder, BOUNCE_LINES, "line").select(split_fields("line").alias("f"))
    b_ok = F.size("f") >= BOUNCE_LOG.min_width
    flag = field("f", BOUNCE_LOG.fields["bounce"])
    bounce_checks = Q.check_counts(
        b,
        BOUNCE_LINES,
        {
            "lines": F.lit(True),
            "short": ~b_ok,
            "empty_guard": b_ok & (field("f", BOUNCE_LOG.fields["guard"]) == ""),
            "empty_visitor": b_ok & (field("f", BOUNCE_LOG.fields["visitor_id"]) == ""),
            "bad_time": b_ok & (lenient_epoch_millis(field("f", BOUNCE_LOG.fields["event_time"])) == 0),
            "odd_flag": b_ok & ~flag.isin("0", "1"),
        },
    )

    # App log: width after dropping trailing empty fields, then checks over usable lines.
    a = read_table(spark, folder, APP_LINES, "line").select(split_fields("line", keep_trailing_empty=False).alias("f"))
    a = a.select(
        width_of("f", keep_trailing_empty=False).alias("n"),
        field("f", APP_LOG.fields["visitor_id"]).alias("visitor_id"),
        field("f", APP_LOG.fields["event_time"]).alias("event_time"),
        field("f", APP_LOG.fields["event_code"]).alias("event_code"),
    )
    a = lookup(a, dictionary_of(spark, folder), "event_code", "event_name", default=None)
    a_ok = F.col("n") >= APP_LOG.min_width
    app_checks = Q.check_counts(
        a,
        APP_LINES,
        {
            "lines": F.lit(True),
            "short": ~a_ok,
            "empty_visitor": a_ok & (F.col("visitor_id") == ""),
            "bad_time": a_ok & (lenient_epoch_millis("event_time") == 0),
            "unknown_code": a_ok & F.col("event_name").isNull(),
        },
    )

    out = bounce_checks.unionByName(app_checks)
    for name in (AD_LOG_OLD, AD_LOG_NEW):
        ad = read_table(spark, folder, name, "line").select(field_count("line").alias("n"))
        out = out.unionByName(
            Q.check_counts(ad, name, {"lines": F.lit(True), "short": F.col("n") < AD_LOG.min_width})
        )
    return out
