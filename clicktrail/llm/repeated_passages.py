"""Removes passages that occur more than once anywhere in the corpus, byte for byte.

Two texts share a string of ``length`` bytes when they agree on ever longer strings, so the
search grows them step by step, and what is unique at one step is dropped before the next:

1. Every string of the full length contains an anchor, the ``GRAM`` bytes with the smallest
   hash in it. Equal strings have equal anchors, and there are few anchors per text.
2. The strings around one anchor make up its context. Where a whole context occurs twice, all
   of its strings do.
3. Only where an anchor has several contexts are the single strings compared.

Spark groups the ranks (hashes) of each step; a rank is only ever compared together with that
of the step before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.tables import stored
from clicktrail.llm.text_arrays import mixed, prefix_hashes, span_hashes, text_chunks

GRAM = 48
# Places of one anchor that a task may compare at once.
CROWD = 10_000


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row."""
    blocks = -(-len(values) // width)
    full = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    full[: len(values)] = values
    full = full.reshape(blocks, width)
    ahead = np.minimum.accumulate(full, axis=1).ravel()
    back = np.minimum.accumulate(full[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text number, first and last string start, rank of the anchor and rank of its context."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none
    prefix = prefix_hashes(data)
    at = np.arange(len(data) - GRAM + 1)
    ranks = span_hashes(prefix, at, at + GRAM)
    # The position in the low half makes the leftmost of equal hashes the smallest.
    placed = (ranks & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    chosen = (_sliding_minimum(placed, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    sizes = np.diff(offsets)
    counts = np.maximum(sizes - length + 1, 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    if not len(text):
        return none, none, none, none, none
    starts = np.arange(len(text)) + np.repeat(offsets[:-1] - np.append(0, np.cumsum(counts)[:-1]), counts)
    chosen = chosen[starts]
    new = np.flatnonzero(np.append(True, (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    anchor = chosen[new]
    context = mixed(span_hashes(prefix, first, last + length) + (anchor - first).astype(np.uint64))
    return text[new], first, last, ranks[anchor].view(np.int64), context.view(np.int64)


def _anchor_rows(docs: DataFrame, length: int, placed: bool) -> DataFrame:
    """A row per anchor: its rank and context, and with ``placed`` its text's ``mark`` and string starts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column("mark").to_numpy() if placed else None
            for begin, _, data, offsets in text_chunks(batch.column("text")):
                text, first, last, rank, context = anchors(data, offsets, length)
                columns = [pa.array(rank), pa.array(context)]
                if placed:
                    columns += [pa.array(marks[begin + text]), pa.array((first - offsets[text]).astype(np.int32)), pa.array((last - offsets[text]).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["rank", "context", "mark", "first", "last"] if placed else ["rank", "context"]
    kinds = ["long", "long", "long", "int", "int"][: len(names)]
    return docs.select("text", *(["mark"] if placed else [])).mapInArrow(scan, ", ".join(map(" ".join, zip(names, kinds, strict=True))))


def _strings(texts: DataFrame, length: int) -> DataFrame:
    """Each of a text's ``places`` with the hashes of all its ``strings``, packed."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, places = batch.column("mark").to_pylist(), batch.column("places")
            for begin, end, data, offsets in text_chunks(batch.column("text")):
                prefix = prefix_hashes(data)
                for k in range(end - begin):
                    own = places[begin + k].values
                    first, last = (own.field(name).to_numpy().astype(np.int64) for name in ("first", "last"))
                    counts = last - first + 1
                    ends = np.cumsum(counts)
                    starts = np.repeat(first - ends + counts, counts) + np.arange(ends[-1]) + offsets[k]
                    hashes = span_hashes(prefix, starts, starts + length)
                    packed = pa.array([hashes[b - n : b].tobytes() for b, n in zip(ends, counts, strict=True)], pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [own.field("rank"), pa.array(np.full(len(first), marks[begin + k])), own.field("first"), packed], names=["rank", "mark", "first", "strings"]
                    )

    return texts.select("mark", "places", "text").mapInArrow(scan, "rank long, mark long, first int, strings binary")


def _repeats_together(places: DataFrame, buckets: int) -> DataFrame:
    """Runs (``mark``, ``first``, ``last``) of strings that occur at several places, many anchors to a task."""

    def compare(group: pa.Table) -> pa.Table:
        packed = group.column("strings").to_pylist()
        counts = np.array([len(x) // 8 for x in packed])
        ranks = np.repeat(group.column("rank").to_numpy().view(np.uint64), counts)
        _, number, times = np.unique(mixed(np.frombuffer(b"".join(packed), np.uint64) + mixed(ranks)), return_inverse=True, return_counts=True)
        place = np.repeat(np.arange(len(counts)), counts)
        hit = np.flatnonzero(times[number] > 1)
        new = np.append(True, (np.diff(hit) > 1) | (np.diff(place[hit]) > 0))[: len(hit)]
        begin, end = hit[new], hit[np.append(np.flatnonzero(new)[1:], len(hit)) - 1] if len(hit) else hit
        shift = group.column("first").to_numpy() - np.cumsum(counts) + counts
        return pa.table({
            "mark": group.column("mark").to_numpy()[place[begin]], "first": (begin + shift[place[begin]]).astype(np.int32),
            "last": (end + shift[place[begin]]).astype(np.int32),
        })

    return places.groupBy(F.pmod("rank", F.lit(buckets))).applyInArrow(compare, "mark long, first int, last int")


def _repeats_apart(places: DataFrame) -> DataFrame:
    """The same for anchors with very many contexts: each string is a row, so no task holds them all."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rank, mark, first, strings in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                hashes = np.frombuffer(strings, np.int64)
                n = len(hashes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, rank)), pa.array(np.full(n, mark)), pa.array(np.arange(first, first + n, dtype=np.int32)), pa.array(hashes)],
                    names=["rank", "mark", "first", "string"],
                )

    strings = stored(places.mapInArrow(unpack, "rank long, mark long, first int, string long"), "single-strings")
    found = strings.groupBy("rank", "string").agg(F.count("*").alias("n")).where("n > 1").select("rank", "string")
    return strings.join(stored(found, "repeated-strings"), ["rank", "string"]).select("mark", "first", F.col("first").alias("last"))


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """``mark`` (the hash of a text) and ``spans`` of start positions of its repeated strings.

    ``docs`` has ``mark`` and ``text``. Copies of a text count as different places, but have
    their spans in one row. Texts without repeated strings have no row.
    """
    ranks = _anchor_rows(docs, length, placed=False).groupBy("rank")
    ranks = ranks.agg(F.count("*").alias("n"), (F.min("context") != F.max("context")).alias("varied")).where("n > 1")
    ranks = stored(ranks.select("rank", "varied", (F.col("n") > CROWD).alias("crowded")), "repeated-anchors")
    places = stored(_anchor_rows(docs, length, placed=True).join(ranks, "rank"), "anchor-places")
    place = F.min(F.struct("mark", "first", "last")).alias("place")
    contexts = stored(places.groupBy("rank", "context", "varied", "crowded").agg(F.count("*").alias("n"), place), "contexts")
    whole = places.join(contexts.where("n > 1").select("rank", "context"), ["rank", "context"]).select("mark", "first", "last").distinct()

    def single(crowded: bool) -> DataFrame:
        """Strings around anchors with several contexts; one place stands for all places of a context."""
        varied = contexts.where(F.col("varied") & (F.col("crowded") == crowded))
        varied = varied.groupBy("place.mark").agg(F.collect_list(F.struct("rank", "place.first", "place.last")).alias("places"))
        return _strings(docs.groupBy("mark").agg(F.first("text").alias("text")).join(varied, "mark"), length)

    spans = whole.unionByName(stored(_repeats_together(single(False), contexts.count() // 2_000 + 1), "repeated-runs"))
    if not ranks.where("crowded and varied").isEmpty():
        spans = spans.unionByName(_repeats_apart(single(True)))
    return spans.groupBy("mark").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) without the bytes that repeated strings cover.

    A string of ``length`` bytes is repeated when it also starts anywhere else in the corpus.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept``, the remaining bytes. A null text is empty; shorter texts stay whole.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("mark"))
    spans = stored(repeated_spans(docs.select("mark", "text"), length), "repeated-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, value, own in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("spans"), strict=True):
                data = value.as_buffer()
                if not own.is_valid:
                    rows.append((doc_id, len(data), 0, 0, data.to_pybytes()))
                    continue
                steps = np.zeros(len(data) + 1, np.int64)
                np.add.at(steps, own.values.field("first").to_numpy(), 1)
                np.add.at(steps, own.values.field("last").to_numpy() + length, -1)
                kept = np.cumsum(steps[:-1]) == 0
                runs = int((np.diff(np.append(True, kept).astype(np.int8)) < 0).sum())
                rows.append((doc_id, len(data), int((~kept).sum()), runs, np.frombuffer(data, np.uint8)[kept].tobytes()))
            columns = zip(*rows, strict=True) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    joined = docs.join(spans, "mark", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
