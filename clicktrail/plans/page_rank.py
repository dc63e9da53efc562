"""Page importance: where visitors end up who follow the usual steps through the shop.

A visitor follows the steps from page to page as often as others took them, and now and then, or
where no step leads on, starts again on any page. A page's importance is the share of time spent
on it. It is the fixed point of one linear step, which is repeated over the counted steps until
it settles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.session import checkpointed

FOLLOWED = 0.85
TOLERANCE = 1e-6
STEPS_A_JOB = 8


def page_steps(clicks: DataFrame) -> DataFrame:
    """Steps ``source`` to ``target`` with their number ``n``: each click gives up to two."""
    pairs = F.array(
        F.struct(F.col("refer_url").alias("source"), F.col("cur_url").alias("target")),
        F.struct(F.col("cur_url").alias("source"), F.col("to_url").alias("target")),
    )
    steps = clicks.select(F.inline(pairs)).where("source != '' and target != ''")
    return steps.groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))


def page_importance(clicks: DataFrame) -> DataFrame:
    """Per page its ``importance`` (all add up to 1), and the steps that end and start there.

    Starting again is equally likely on all pages. So it only scales the result, and can be left
    out until the end. From one on, the unscaled importance then only grows, and what
    is still to come shrinks at least by the share of followed steps each time. It is repeated
    until no page grows by more than ``TOLERANCE`` of its importance.
    """
    steps = checkpointed(page_steps(clicks))
    ends = steps.select("n", F.inline(F.array(
        F.struct(F.col("target").alias("url"), F.lit(1).alias("into"), F.lit(0).alias("out")),
        F.struct(F.col("source").alias("url"), F.lit(0).alias("into"), F.lit(1).alias("out")),
    )))
    pages = checkpointed(ends.groupBy("url").agg(F.sum(F.col("n") * F.col("into")).alias("n_in"), F.sum(F.col("n") * F.col("out")).alias("n_out")))
    shares = steps.join(pages.select(F.col("url").alias("source"), "n_out"), "source")
    shares = checkpointed(shares.select("source", "target", (F.col("n") / F.col("n_out") * FOLLOWED).alias("share")))

    both = ("now", "before")
    restart = pages.select("url", F.lit(1.0).alias("now"), F.lit(1.0).alias("before"))
    rank = restart.withColumn("before", F.lit(0.0))
    while True:
        for _ in range(STEPS_A_JOB):
            # Both columns take the same step, so the second stays one step behind the first.
            moved = shares.join(rank.withColumnRenamed("url", "source"), "source")
            moved = moved.select(F.col("target").alias("url"), *((F.col(name) * F.col("share")).alias(name) for name in both))
            rank = restart.unionByName(moved).groupBy("url").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        rank = checkpointed(rank)
        growth, total = rank.agg(F.max((F.col("now") - F.col("before")) / F.col("now")), F.sum("now")).first()
        if growth is None or growth <= TOLERANCE:
            break
    return pages.join(rank, "url").select("url", (F.col("now") / total).alias("importance"), "n_in", "n_out")
