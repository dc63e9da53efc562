"""Join-heavy queries on the plan paths of a large cluster.

With every broadcast refused (the size bound at zero and automatic broadcasts
off), lookups and interval joins run as shuffled sort-merge joins; with tiny
skew thresholds, adaptive execution splits join partitions. Either way the rows
must equal the independent statements.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicktrail.jobs import app_events, diff, journey

QUERIES = {
    "bounce_context": journey.bounce_context,
    "bounce_event_pairs": journey.bounce_event_pairs,
    "bounce_window_counts": journey.bounce_window_counts,
    "first_event_after_bounce": journey.first_event_after_bounce,
    "last_event_before_bounce": journey.last_event_before_bounce,
    "bounce_followup_share": journey.bounce_followup_share,
    "context_event_mix": journey.context_event_mix,
    "watchlist_coverage": journey.watchlist_coverage,
    "named_app_events": app_events.named_app_events,
    "unknown_event_codes": app_events.unknown_event_codes,
    "snapshot_old_only": diff.snapshot_old_only,
    "snapshot_diff_by_ad": diff.snapshot_diff_by_ad,
}

SETTINGS = {
    "no_broadcast": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    },
    "forced_skew_split": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
        # A partition is split along the tasks that wrote it, so those must stay several.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    },
}


@pytest.fixture(params=sorted(SETTINGS))
def large_cluster_plans(spark, request):
    saved = {k: spark.conf.get(k, None) for k in SETTINGS[request.param]}
    for k, v in SETTINGS[request.param].items():
        spark.conf.set(k, v)
    yield request.param
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_a_dominant_visitor_is_split(spark, scratch):
    """One made-up crawler writes nine tenths of the app log; its join partition is shared out."""
    settings = SETTINGS["forced_skew_split"] | {"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    saved = {k: spark.conf.get(k, None) for k in settings}
    visitor = F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).otherwise("crawler")
    fields = {28: F.col("id").cast("string"), 31: F.lit("1038"), 32: (F.col("id") % 45).cast("string"), 46: visitor, 58: F.lit("end")}
    app = spark.range(0, 20_000, 1, 8).select(F.concat_ws("\t", *(fields.get(i, F.lit("")) for i in range(59))).alias("line"))
    tables = {
        "app_lines": app,
        "bounce_lines": spark.range(0, 400, 1, 8).select(
            F.concat_ws("\t", F.lit("g"), F.when(F.col("id") == 0, "crawler").otherwise(F.col("id").cast("string")), F.lit("q\t\t\t\t\t\t\t1")).alias("line")
        ),
        "event_names": spark.createDataFrame([("f", i, f"{i}\tclick") for i in range(45)], "file string, line_no int, line string"),
        "watch_terms": spark.createDataFrame([("q",)], "term string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = journey.events_of_bouncers(spark, scratch)
        assert len(found.collect()) == 18_000 + 39
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
