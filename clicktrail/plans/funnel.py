"""Search funnel: how many searches lead to a cart, and on to an order, within a time limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.measures import rate
from clicktrail.functions.times import lenient_epoch_millis
from clicktrail.operators.joins import bucket, lookup
from clicktrail.plans.journey import SEARCH_EVENT
from clicktrail.sources.layouts import APP_LOG, parse_lines

CART_EVENT = "add_cart"
ORDER_EVENT = "order_submit"
LIMIT_MS = 1_800_000


def search_funnel(app_lines: DataFrame, dictionary: DataFrame, limit_ms: int = LIMIT_MS) -> DataFrame:
    """Per search word: searches, visitors, and searches that reached a cart and an order.

    A search reaches the cart if its visitor adds to the cart within ``limit_ms``, and an order if
    one follows such a cart within ``limit_ms`` of the search. The first cart decides, as it
    leaves most time for an order. Each visitor's time line is cut into pieces of ``limit_ms``,
    so a busy visitor spreads over many tasks.
    """
    events = parse_lines(app_lines, APP_LOG, names=("visitor_id", "event_time", "event_code", "searchword"))
    events = lookup(events, dictionary, "event_code", "event_name").withColumn("ms", lenient_epoch_millis("event_time"))
    is_search = (F.col("event_code") == SEARCH_EVENT) & (F.col("searchword") != "")
    # One event can play several parts, as the dictionary may give any name to the search code.
    parts = F.array_compact(
        F.array(
            F.when(is_search, F.struct(F.lit("search").alias("part"), F.col("searchword").alias("word"))),
            F.when(F.col("event_name") == CART_EVENT, F.struct(F.lit("cart").alias("part"), F.lit("").alias("word"))),
            F.when(F.col("event_name") == ORDER_EVENT, F.struct(F.lit("order").alias("part"), F.lit("").alias("word"))),
        )
    )
    steps = events.where((F.col("visitor_id") != "") & (F.col("ms") != 0)).select("visitor_id", "ms", F.inline(parts)).distinct()

    own = bucket(F.col("ms"), limit_ms)
    pieces = F.when(F.col("part") == "search", F.array(own)).otherwise(F.array(own - 1, own))
    steps = steps.withColumn("piece", F.explode(pieces))
    # From the latest time to the earliest, so the last value seen is the next one in time.
    ahead = Window.partitionBy("visitor_id", "piece").orderBy(F.col("ms").desc())
    order = F.last(F.when(F.col("part") == "order", F.col("ms")), ignorenulls=True).over(ahead)
    steps = steps.withColumn("next_order", order)
    cart = F.when(F.col("part") == "cart", F.struct(F.col("ms").alias("ms"), F.col("next_order").alias("order_ms")))
    steps = steps.withColumn("cart", F.last(cart, ignorenulls=True).over(ahead))

    last = F.col("ms") + limit_ms
    counts = steps.where("part = 'search'").groupBy(F.col("word").alias("searchword")).agg(
        F.count(F.lit(1)).alias("n_searches"),
        F.count_distinct("visitor_id").alias("n_visitors"),
        F.count_if(F.col("cart.ms") <= last).alias("n_carts"),
        F.count_if(F.col("cart.order_ms") <= last).alias("n_orders"),
    )
    return counts.withColumns({"cart_rate": rate("n_carts", "n_searches"), "order_rate": rate("n_orders", "n_searches")})
