"""Packs tokenised documents into fixed-length training sequences.

Only the number of pieces of each length matters for a packing, and there are at most
``max_tokens`` lengths. So the plan is made from that small histogram by exact-complement
hashing, for any number of documents at once: a sequence opens with the longest piece left,
and its gap is looked up among the lengths, the sums of two lengths and the sums of three.
An exact match is repeated as often as the counts allow. A gap without one takes the piece
that fits best, and the search goes on. Spark then numbers the pieces of each length and
gives each its place.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.tables import stored
from clicktrail.llm.text_arrays import mixed
from clicktrail.llm.word_encoder import encoder_for
from clicktrail.session import fresh_dir


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, max_tokens: int, keep_ids: bool = False) -> DataFrame:
    """One row per piece of each row of ``docs`` (``doc_id``, ``text``): its token ids, an end
    id after the last, cut every ``max_tokens`` ids. ``part`` and ``nth`` number the pieces of
    one length within a task. The ids themselves come along as 32-bit numbers if wanted.

    The tokenizer must treat white space as a boundary: each distinct word is encoded once.
    A null text is an empty one, whose only token is the end id.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(source.value)
        seen = [0] * (max_tokens + 1)
        part = TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * max_tokens)):
                    own = ids[start : start + 4 * max_tokens]
                    length = len(own) // 4
                    rows.append((doc_id, piece, start // 4, length, zlib.crc32(own), part, seen[length], own)[: len(names)])
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names
            ) if rows else pa.RecordBatch.from_arrays([pa.array([], t) for t in types], names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
    if keep_ids:
        names, types, schema = [*names, "ids"], [*types, pa.binary()], f"{schema}, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


class _Complements:
    """Which one, two or three of the lengths left add up to a gap exactly."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()

    def pair(self, gap: int, most: int) -> tuple[int, ...] | None:
        """The pair with the longest piece, of at most ``most`` tokens."""
        high = np.arange(min(most, gap - 1), (gap + 1) // 2 - 1, -1)
        fits = (self.left[high] > 0) & (self.left[gap - high] > np.where(2 * high == gap, 1, 0))
        at = int(fits.argmax()) if len(fits) else 0
        return (int(high[at]), gap - int(high[at])) if len(fits) and fits[at] else None

    def exact(self, gap: int) -> tuple[int, ...] | None:
        if self.left[gap] > 0:
            return (gap,)
        if found := self.pair(gap, gap):
            return found
        for first in np.flatnonzero(self.left[: gap - 1])[::-1].tolist():
            if 3 * first < gap:
                break
            self.left[first] -= 1
            found = self.pair(gap - first, first)
            self.left[first] += 1
            if found:
                return (first, *found)
        return None


def packing_plan(counts: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Slots (length, first, pieces, each, sequence, offset) for ``counts[length]`` pieces.

    Pieces first, first + 1, ... of that length go ``each`` at a time, end to end from
    ``offset``, to sequence, sequence + 1, ... The plan has a few slots per length, however
    many pieces there are.
    """
    index = _Complements(counts)
    left, used = index.left, np.zeros(capacity + 1, np.int64)
    slots, sequence = [], 0
    while left.any():
        pattern: list[int] = []
        gap = capacity
        while gap:
            longest = np.flatnonzero(left[: gap + 1])
            if not len(longest):
                break
            found = (index.exact(gap) if pattern else None) or (int(longest[-1]),)
            for length in found:
                left[length] -= 1
                gap -= length
            pattern += found
        lengths, each = np.unique(pattern, return_counts=True)
        left[lengths] += each
        repeats = int((left[lengths] // each).min())
        offset = 0
        for length, n in zip(lengths.tolist(), each.tolist(), strict=True):
            slots.append((length, int(used[length]), n * repeats, n, sequence, offset))
            used[length] += n * repeats
            left[length] -= n * repeats
            offset += n * length
        sequence += repeats
    return slots


def pack(docs: DataFrame, tokenizer_json: str, end_id: int = 1, max_tokens: int = 4096, keep_ids: bool = False) -> DataFrame:
    """Every piece of every row of ``docs`` with its ``sequence_id`` and ``offset``.

    Repeated rows are packed as often as they occur, rows without an id too. Each sequence
    is filled from offset 0 without gaps. An empty table gives an empty result.

    In the order of their ids, sequences of all lengths and sources are mixed.

    With ``keep_ids`` the token ids are kept in a table of their own, which is not shuffled.
    ``pieces`` names its folder, ``part`` and ``nth`` the piece, for :func:`token_sequences`.
    """
    path = fresh_dir(docs.sparkSession, "pieces")
    pieces = stored(token_pieces(docs, tokenizer_json, end_id, max_tokens, keep_ids), "pieces", path)
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    # At most max_tokens rows.
    counts = np.zeros(max_tokens + 1, np.int64)
    for row in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    slots = np.array(packing_plan(counts, max_tokens), np.int64).reshape(-1, 6)
    slots = slots[np.lexsort((slots[:, 1], slots[:, 0]))]
    # Lengths and ranks as one ascending key, to search all slots at once.
    widest = int(counts.max()) + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            slot = slots[np.searchsorted(slots[:, 0] * widest + slots[:, 1], length * widest + rank, "right") - 1]
            turn, seat = np.divmod(rank - slot[:, 1], slot[:, 3])
            # The plan numbers sequences by their longest piece; mixing the bits shuffles them.
            sequence = mixed((slot[:, 4] + turn).astype(np.uint64)).view(np.int64)
            columns = [*batch.columns[:7], pa.array(sequence), pa.array(slot[:, 5] + seat * length)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:7], "sequence_id", "offset"])

    ranked = pieces.join(firsts, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "part", "nth", (F.col("first") + F.col("nth")).alias("rank")
    )
    places = ranked.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long, sequence_id long, offset long"
    )
    return places.withColumn("pieces", F.lit(path)) if keep_ids else places.drop("part", "nth")


def token_sequences(places: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids`` of every sequence in the result of :func:`pack` with ``keep_ids``."""
    first = places.select("pieces").first()
    if first is None:
        return places.sparkSession.createDataFrame([], "sequence_id long, ids array<int>")
    pieces = places.sparkSession.read.parquet(first.pieces).select("length", "part", "nth", "ids")
    own = F.struct("offset", "ids")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(b"".join(own), np.int32) for own in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("sequence_id"), pa.array(ids, pa.list_(pa.int32()))], names=["sequence_id", "ids"])

    whole = places.join(pieces, ["length", "part", "nth"]).groupBy("sequence_id").agg(F.array_sort(F.collect_list(own))["ids"].alias("ids"))
    return whole.mapInArrow(joined, "sequence_id long, ids array<int>")
