"""Repairs the structure of conversations with the fewest changes.

A sound conversation has an optional system turn, then user and assistant in turn. The cheapest
way there is a shortest path over the turns: each is kept, given another role or deleted, and
empty turns can be inserted. The costs of the rest of a conversation, one for each role that may
have come last, are worked out from its end backwards.

Long conversations are cut into chunks, and all chunks start at once, most of them from guessed
costs. Only the differences between costs matter for the choice of edits. So passes over
neighbouring chunks repeat a chunk only while the costs that reach it differ from those it
started from by more than a constant. Then the edits are traced from the front.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktrail.llm.tables import stored
from clicktrail.llm.turn_order import in_order

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
CHUNK_BITS = 17  # at most 131,072 turns in a chunk

# A turn is one letter: the first of its role ("o" for others), or what stands at the same place
# for truncated, blank and repeated turns.
SOUND, CUT, BLANK, REPEATED = "suao", "SUAO", "1234", "5678"
INITIAL = str.maketrans(CUT + BLANK + REPEATED, SOUND * 3)

# What came last: nothing, system, user or assistant.
STATES = range(4)
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
NEXT = (2, 2, 3, 2)
ROLES = (None, "system", "user", "assistant")

Costs = tuple[int, int, int, int]
AT_END: Costs = (0, 2 * INSERT, INSERT, 0)
GUESS: Costs = (0, 0, 0, 0)


def _turn_edits(letter: str, state: int, after: Costs) -> list[tuple[int, str, int]]:
    """(cost to the end, edit, next state) of every edit of a turn."""
    edits = [(DELETE + after[state], "D", state)]
    if letter not in BLANK + REPEATED:
        left = TRUNCATED if letter in CUT else 0
        edits.append((REROLE + left + after[NEXT[state]], "R", NEXT[state]))
        kept = KEPT.get((state, letter.translate(INITIAL)))
        if kept:
            edits.append((left + after[kept], "K", kept))
    return edits


@lru_cache(maxsize=None)
def costs_before(letter: str, after: Costs) -> Costs:
    """Least costs before a turn, from those after it. The latter's least has to be 0."""
    own = [min(_turn_edits(letter, state, after))[0] for state in STATES]
    best = []
    for state in STATES:
        one = NEXT[state]
        best.append(min(own[state], INSERT + own[one], 2 * INSERT + own[NEXT[one]]))
    return tuple(best)


@lru_cache(maxsize=None)
def relative(costs: Costs) -> Costs:
    """Costs that differ by a constant are equal in this form."""
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(maxsize=None)
def next_edits(letter: str, state: int, after: Costs) -> tuple[str, int, int]:
    """The cheapest edits up to and with a turn, the least by their letters; their cost and the next state."""
    before = costs_before(letter, after)
    edits, cost = "", 0
    while True:
        best = [(edit, to, least - after[to]) for least, edit, to in _turn_edits(letter, state, after) if least == before[state]]
        if INSERT + before[NEXT[state]] == before[state]:
            best.append(("I", NEXT[state], INSERT))
        edit, state, paid = min(best)
        edits, cost = edits + edit, cost + paid
        if edit != "I":
            return edits, cost, state


@lru_cache(maxsize=100_000)
def costs_at_start(letters: str, after: Costs) -> Costs:
    for letter in reversed(letters):
        after = relative(costs_before(letter, after))
    return after


@lru_cache(maxsize=100_000)
def trace(letters: str, after: Costs, state: int, last: bool) -> tuple[str, int, int]:
    """Edits of a chunk entered in ``state``, their cost and the state behind it."""
    costs = [after]
    for letter in letters[:0:-1]:
        costs.append(relative(costs_before(letter, costs[-1])))
    audit, total = [], 0
    for letter in letters:
        edits, cost, state = next_edits(letter, state, costs.pop())
        audit.append(edits)
        total += cost
    if last:
        audit.append("I" * (AT_END[state] // INSERT))
        total += AT_END[state]
    return "".join(audit), total, state


def _letters(repeated: bool) -> Column:
    """A turn's letter, given whether an earlier turn equals it."""
    words = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    sound = F.when(F.substring(words, -1, 1).isin(".", "!", "?"), SOUND).otherwise(CUT)
    row = F.when(words == "", BLANK).otherwise(F.lit(REPEATED) if repeated else sound)
    initial = F.instr(F.lit("sua"), F.substring("role", 1, 1))
    return F.substring(row, F.when((initial == 0) | (F.col("role") == ""), 4).otherwise(initial), F.lit(1))


def _with_letters(turns: DataFrame) -> DataFrame:
    """The ordered turns as ``conv_id``, ``number`` and ``letter``."""
    own = turns.select(
        "conv_id", "number", F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role").alias("b"),
        _letters(False).alias("first"), _letters(True).alias("later"),
    )
    own = stored(own, "turn-letters")
    # Joined by the turns' own numbers, so that the copies of one turn don't meet in one task.
    firsts = own.groupBy("conv_id", "a", "b").agg(F.min("number").alias("number")).select("number", F.lit(True).alias("is_first"))
    return own.join(firsts, "number", "left").select("conv_id", "number", F.when(F.col("is_first"), F.col("first")).otherwise(F.col("later")).alias("letter"))


def _chunks(letters: DataFrame, chunk_bits: int) -> DataFrame:
    """Each chunk's first ``number`` and its ``letters``, its ``place`` in the conversation, and how many there are."""
    turns = F.array_sort(F.collect_list(F.struct("number", "letter")))
    cut = letters.groupBy("conv_id", F.shiftright("number", chunk_bits).alias("chunk")).agg(turns.alias("turns"))
    cut = cut.select("conv_id", F.get("turns", F.lit(0))["number"].alias("number"), F.array_join("turns.letter", "").alias("letters"))
    whole = Window.partitionBy("conv_id")
    return cut.withColumns({"place": F.row_number().over(whole.orderBy("number")) - 1, "n_chunks": F.count(F.lit(1)).over(whole)})


def _costs(costs: Costs) -> Column:
    return F.array(*map(F.lit, costs))


def _rerun(chunks: pd.DataFrame) -> pd.DataFrame:
    """Works through neighbouring chunks from the last to the first, as far as other costs reach them."""
    chunks = chunks.sort_values("place", ascending=False)
    after, before = [], []
    for letters, reached, old_after, old_before in zip(chunks["letters"], chunks["reached"], chunks["after"], chunks["before"], strict=True):
        now = before[-1] if before else tuple(reached.tolist())
        same = old_after is not None and tuple(old_after.tolist()) == now
        after.append(now)
        before.append(tuple(old_before.tolist()) if same else costs_at_start(letters, now))
    return chunks.drop(columns="reached").assign(after=after, before=before)


def _settled(chunks: DataFrame) -> DataFrame:
    """The chunks with the costs ``after`` them, up to a constant.

    Passes stop when the costs that reach each chunk from the next one are those that it used.
    Each pass joins twice as many neighbours, so even costs that never converge take a number
    of passes that grows with the logarithm of the chunks.
    """
    short = chunks.where("n_chunks = 1").withColumn("after", _costs(AT_END))
    unknown = F.lit(None).cast("array<int>")
    long = chunks.where("n_chunks > 1").withColumns({"after": unknown, "before": unknown})
    onwards = Window.partitionBy("conv_id").orderBy("place")
    guess = F.when(F.col("place") == F.col("n_chunks") - 1, _costs(AT_END)).otherwise(_costs(GUESS))
    neighbours = 1
    while True:
        long = long.withColumn("reached", F.coalesce(F.lead("before").over(onwards), guess))
        if long.where("after is null or after != reached").isEmpty():
            return short.unionByName(long.drop("before", "reached"))
        group = F.floor(F.col("place") / neighbours)
        columns = [field for field in long.schema.fields if field.name != "reached"]
        long = stored(long.groupBy("conv_id", group).applyInPandas(_rerun, StructType(columns)), "chunk-costs")
        neighbours *= 2


def _traced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of every chunk, for each state that its conversation may enter it in."""
    for batch in batches:
        columns = (batch[name].to_pylist() for name in ("letters", "after", "place", "n_chunks"))
        traces = []
        for letters, after, place, n_chunks in zip(*columns, strict=True):
            found = [trace(letters, tuple(after), state, place == n_chunks - 1) for state in (STATES if place else [0])]
            traces.append([{"audit": audit, "cost": cost, "state": state} for audit, cost, state in found])
        kept = ["conv_id", "number", "place", "letters"]
        yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), pa.array(traces, TRACES)], [*kept, "traces"])


TRACES = pa.list_(pa.struct([("audit", pa.string()), ("cost", pa.int64()), ("state", pa.int32())]))


def _stitched(chunks: DataFrame) -> DataFrame:
    """Per conversation the first ``numbers``, the ``letters`` and the ``edits`` of its chunks, and the ``cost`` of all edits."""
    key = chunks.schema["conv_id"].dataType.simpleString()
    traced = chunks.mapInArrow(_traced, f"conv_id {key}, number long, place int, letters string, traces array<struct<audit:string,cost:long,state:int>>")
    whole = traced.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "number", "letters", "traces"))).alias("chunks"))

    def enter(done: Column, chunk: Column) -> Column:
        """Takes the trace that begins in the state where the chunk before ended."""
        found = F.get(chunk["traces"], done["state"])
        edits = F.concat(done["edits"], F.array(found["audit"]))
        return F.struct(found["state"].alias("state"), (done["cost"] + found["cost"]).alias("cost"), edits.alias("edits"))

    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("cost"), F.array().cast("array<string>").alias("edits"))
    path = F.aggregate("chunks", start, enter)
    found = whole.select("conv_id", F.col("chunks.number").alias("numbers"), F.array_join("chunks.letters", "").alias("letters"), path.alias("path"))
    return found.select("conv_id", "numbers", "letters", "path.edits", "path.cost")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies the edits that precede the turns of each chunk to these turns."""
    conversation, state, place, edits, at = None, 0, 0, "", 0
    for batch in batches:
        rows = []
        for conv_id, chunk_edits, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "edits", "role", "text")), strict=True):
            if chunk_edits is not None:
                if conv_id != conversation:
                    conversation, state, place = conv_id, 0, 0
                edits, at = chunk_edits, 0
            else:
                edit = edits[at]
                at += 1
                if edit != "D":
                    state = KEPT[state, role[0]] if edit == "K" else NEXT[state]
                    rows.append((conv_id, place, role if edit == "K" else ROLES[state], text))
                    place += 1
            while edits[at : at + 1] == "I":
                state, at = NEXT[state], at + 1
                rows.append((conv_id, place, ROLES[state], ""))
                place += 1
        columns = zip(*rows, strict=True) if rows else [()] * 4
        types = (batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conv_id", "place", "role", "text"])


class Repair(NamedTuple):
    """``audits`` has a row for each conversation: counts of its faults, and the edits that mend it.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` turns count by
    their first fault only; ``illegal`` counts neighbours out of order. ``audit`` names the edits in
    order (Keep, Rerole, Delete, Insert), ``cost`` their total cost.

    ``turns`` has the repaired conversations as ``conv_id``, ``place``, ``role`` and ``text``. Those of a
    conversation follow each other in one partition.
    """

    audits: DataFrame
    turns: DataFrame


def repair(turns: DataFrame, chunk_bits: int = CHUNK_BITS) -> Repair:
    """Repairs all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A null role or text counts as empty. Turns without a number come first; those of equal number
    are ordered by role and text. Of equal turns the first stays. Other columns are ignored.
    """
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = stored(in_order(filled), "ordered-turns")
    mended = stored(_stitched(_settled(stored(_chunks(_with_letters(ordered), chunk_bits), "turn-chunks"))), "edits")

    def count(letters: str, column: Column = F.col("letters")) -> Column:
        return F.regexp_count(column, F.lit(letters)).cast("long")

    roles = F.translate("letters", CUT + BLANK + REPEATED, SOUND * 3)
    illegal = F.greatest(F.length("letters") - 1, F.lit(0)) - count("s(?=u)|u(?=a)|a(?=u)", roles)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    audits = ordered.groupBy("conv_id").agg(gaps.alias("gaps")).join(
        mended.select(
            "conv_id", count(f"[{BLANK}]").alias("blank"), count(f"[{REPEATED}]").alias("duplicate"), count(f"[{CUT}]").alias("truncated"),
            illegal.alias("illegal"), "cost", F.array_join("edits", "").alias("audit"),
        ),
        "conv_id",
    )
    chunk = F.explode(F.arrays_zip(F.col("numbers").alias("number"), F.col("edits").alias("edits")))
    edits = mended.select("conv_id", chunk.alias("c")).select("conv_id", "c.number", "c.edits")
    both = ordered.select("conv_id", "number", "role", "text").unionByName(edits, allowMissingColumns=True)
    # The edits of a chunk come before its first turn.
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", "number", F.col("edits").isNull())
    key = ordered.schema["conv_id"].dataType.simpleString()
    return Repair(audits, both.mapInArrow(_edited, f"conv_id {key}, place long, role string, text string"))
