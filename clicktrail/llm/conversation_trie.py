"""A prefix trie of conversations: what they share from their first turn on.

Every distinct beginning of a conversation is a node, named by the smallest conversation that
has it and by its depth. A conversation names all of its nodes from some depth on, so its own
turns are its path through the trie.

Totals of subtrees are rolled up in bands of a fixed height. Within a band, each node passes its
value on to its ancestors there, at most a band's height of them. The nodes at the top of the
bands form a smaller trie, which is rolled up in the same way, and their totals are then passed on
through the band above. So the work grows with the nodes, and the rounds with the
logarithm of the depth, even where one conversation is very long.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.tables import stored
from clicktrail.llm.turn_order import PIECE_BITS, in_order

BAND = 16


def _running(turns: DataFrame, aggregate: Callable[[Column], Column], joined: Callable[[Column, Column], Column], *names: str) -> DataFrame:
    """Replaces the columns by their aggregate from the conversation's first turn to each turn.

    ``joined`` puts the aggregates of two parts together. Only a conversation that goes on from
    one partition of the order to the next carries anything over. That is at most one for each
    partition, so what is carried can be broadcast.
    """
    own = Window.partitionBy("conv_id", "piece").orderBy("number")
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = turns.groupBy("conv_id", "piece").agg(*(aggregate(F.col(name)).alias(name) for name in names))
    carried = pieces.select("conv_id", "piece", *(aggregate(F.col(name)).over(earlier).alias(f"earlier_{name}") for name in names))
    carried = F.broadcast(carried.where(F.col(f"earlier_{names[0]}").isNotNull()))
    here = turns.withColumns({name: aggregate(F.col(name)).over(own) for name in names}).join(carried, ["conv_id", "piece"], "left")
    whole = {name: joined(F.col(name), F.coalesce(f"earlier_{name}", F.lit(0))) for name in names}
    return here.withColumns(whole).select(*turns.columns)


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` and node (``top``) of every turn, and of the root for every conversation.

    A beginning is known by a hash over its turns and their places, which can be put together
    from parts. ``n_convs`` counts the conversations with it; ``n_bytes`` is the length of its last text.
    """
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = stored(in_order(filled).select(
        "conv_id", "number", F.shiftright("number", PIECE_BITS).alias("piece"), F.lit(1).cast("long").alias("depth"),
        F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role").alias("b"), F.octet_length("text").cast("long").alias("n_bytes"),
    ), "ordered-turns")
    placed = stored(_running(ordered, F.sum, Column.__add__, "depth"), "placed-turns")
    placed = placed.withColumns({name: F.xxhash64("depth", name) for name in "ab"})
    begun = stored(_running(placed, F.bit_xor, Column.bitwiseXOR, "a", "b").drop("piece", "number"), "beginnings")
    nodes = begun.groupBy("depth", "a", "b").agg(F.min("conv_id").alias("top"), F.count(F.lit(1)).alias("n_convs"))
    below = begun.join(nodes, ["depth", "a", "b"]).select("conv_id", "depth", "top", "n_convs", "n_bytes")
    conversations = conversations.select("conv_id").distinct()
    first, n_convs = conversations.agg(F.min("conv_id"), F.count(F.lit(1))).first()
    zero = F.lit(0).cast("long")
    root = conversations.select(
        "conv_id", zero.alias("depth"), F.lit(first).cast("long").alias("top"), F.lit(n_convs).cast("long").alias("n_convs"), zero.alias("n_bytes")
    )
    return stored(root.unionByName(below), "paths")


def _rolled_up(paths: DataFrame, values: DataFrame, names: tuple[str, ...], band: int) -> DataFrame:
    """Sums of ``values`` (``conv_id``, ``depth``, ``names``) over the subtree of each node."""

    def per_node(rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.col("top").alias("conv_id"), "depth").agg(*(F.sum(name).alias(name) for name in names))

    number = F.floor(F.col("depth") / band)
    upwards = Window.partitionBy("conv_id", number).orderBy(F.desc("depth"))
    # Values lie only on turns that name a node. Null: nothing to pass on yet.
    lifted = paths.join(values, ["conv_id", "depth"], "left").withColumns({name: F.sum(name).over(upwards) for name in names})
    within = stored(per_node(lifted.where(F.col(names[0]).isNotNull())), "band-sums")
    if paths.where(F.col("depth") >= band).isEmpty():
        return within

    def tops(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("depth") % band == 0).withColumn("depth", number)

    totals = _rolled_up(tops(paths.select("conv_id", "depth", "top")), tops(within), names, band)
    deeper = totals.where("depth > 0").select("conv_id", (F.col("depth") - 1).alias("band"), *names)
    passed_on = per_node(paths.select("conv_id", "depth", "top", number.alias("band")).join(deeper, ["conv_id", "band"]))
    both = within.unionByName(passed_on).withColumnRenamed("conv_id", "top")
    return stored(per_node(both), "subtree-sums")


class Trie(NamedTuple):
    """``nodes``: a row for each distinct beginning, named by ``conv_id``, the smallest conversation
    with it, and ``depth``, its number of turns. ``parent_conv_id`` names the node above (null for the
    root), ``n_convs`` counts conversations with it, ``n_children`` nodes right below, ``n_leaves`` childless
    nodes in its subtree. ``saved_bytes`` is what storing each text of the subtree once would save.

    ``ends``: for each conversation (``member``) the node that is all of it.
    """

    nodes: DataFrame
    ends: DataFrame


def build(turns: DataFrame, conversations: DataFrame, band: int = BAND) -> Trie:
    """The trie of all turns (``conv_id``, ``turn``, ``role``, ``text``), ordered as ``in_order`` does.

    ``conversations`` names every ``conv_id``, those without turns included; they end at the root.
    A null role or text counts as empty. Other columns are ignored. Without conversations there
    are no nodes.
    """
    paths = _paths(turns, conversations)
    above = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("top").alias("parent_conv_id"))
    nodes = stored(paths.where("conv_id = top").drop("top").join(above, ["conv_id", "depth"], "left"), "nodes")
    below = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
    nodes = nodes.join(below.agg(F.count(F.lit(1)).alias("n_children")), ["conv_id", "depth"], "left").fillna(0, "n_children")
    saved = ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_bytes")
    own = stored(nodes.select("*", (F.col("n_children") == 0).cast("long").alias("n_leaves"), saved), "own-values")
    names = ("n_leaves", "saved_bytes")
    totals = _rolled_up(paths.select("conv_id", "depth", "top"), own.select("conv_id", "depth", *names), names, band)
    nodes = own.drop("n_bytes", *names).join(totals, ["conv_id", "depth"])
    ends = paths.groupBy(F.col("conv_id").alias("member")).agg(F.max_by("top", "depth").alias("conv_id"), F.max("depth").alias("depth"))
    return Trie(nodes, ends)
