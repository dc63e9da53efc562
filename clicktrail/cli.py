"""Command-line entry for the production jobs, for use with ``spark-submit``.

    spark-submit --py-files clicktrail.zip clicktrail/cli.py journey BOUNCE_LOG WATCHLIST EVENT_DICT APP_LOG OUT_PREFIX [BEFORE AFTER]
    spark-submit --py-files clicktrail.zip clicktrail/cli.py diff OLD_LOG NEW_LOG OLD_ONLY_OUT NEW_ONLY_OUT
    spark-submit --py-files clicktrail.zip clicktrail/cli.py clicks BROKERS TOPIC PARTITIONS OUT CHECKPOINTS [--platform app|pc|miniapp]
    spark-submit --py-files clicktrail.zip clicktrail/cli.py clean REPORT_PARQUET OUT

(or ``python -m clicktrail.cli ...`` against a configured session). The window
minutes of the journey are given both or not at all. The clicks job needs
Spark's Kafka connector (``--packages org.apache.spark:spark-sql-kafka-0-10_2.13:<spark version>``).
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _minutes(text: str) -> int:
    value = int(text)
    if value < 0:
        raise argparse.ArgumentTypeError("window minutes must not be negative")
    return value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clicktrail")
    sub = parser.add_subparsers(dest="job", required=True)

    j = sub.add_parser("journey", help="bounce journey over text logs")
    for name in ("bounce_log", "watchlist", "event_dictionary", "app_log", "output_prefix"):
        j.add_argument(name)
    j.add_argument("window", nargs="*", type=_minutes, help="minutes before and after a bounce (both or neither)")
    j.add_argument("--stamp", type=int, default=None, help="run stamp; epoch milliseconds by default")
    j.add_argument("--app-log-partitions", type=int, default=0, help="spread an app log that can't be split")

    d = sub.add_parser("diff", help="snapshot diff of two ad click logs")
    for name in ("old_log", "new_log", "old_only_out", "new_only_out"):
        d.add_argument(name)

    c = sub.add_parser("clicks", help="click-stream normaliser on a broker topic")
    for name in ("brokers", "topic", "partitions", "output", "checkpoints"):
        c.add_argument(name)
    c.add_argument("--platform", default=None, help="app, pc or miniapp; anything else means app")
    c.add_argument("--max-records", type=int, default=1_000_000, help="most messages in one batch")

    k = sub.add_parser("clean", help="type the raw per-query report")
    k.add_argument("report")
    k.add_argument("output")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    if args.job == "journey":
        from clicktrail.jobs.journey import run_bounce_journey

        if len(args.window) not in (0, 2):
            raise SystemExit("give both window bounds or neither")
        before, after = (args.window if args.window else (None, None))
        result = run_bounce_journey(
            spark, args.bounce_log, args.watchlist, args.event_dictionary, args.app_log,
            args.output_prefix, before, after, args.stamp, args.app_log_partitions,
        )
        print(json.dumps({
            "line_counts": result.line_counts,
            "bouncing_visitors": result.bouncing_visitors,
            "outputs": [result.bounces_path, result.context_path, result.timeline_path],
        }))
    elif args.job == "diff":
        from clicktrail.plans.diff import run_snapshot_diff

        result = run_snapshot_diff(spark, args.old_log, args.new_log, args.old_only_out, args.new_only_out)
        print(json.dumps(result.counts))
    elif args.job == "clicks":
        from clicktrail.streaming import clicks as S

        platform = S.platform_of(args.platform)
        messages = S.read_topic(spark, args.brokers, args.topic, args.partitions, max_records=args.max_records)
        paths = S.ClickPaths(args.output, args.checkpoints)
        S.run_click_stream(spark, messages, paths, platform, {"processingTime": "0 seconds"})
    elif args.job == "clean":
        from clicktrail.jobs.report import run_clean_table

        run_clean_table(spark.read.parquet(args.report), args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
