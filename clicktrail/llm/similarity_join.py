"""Exact similarity join of documents on their five-word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.

- Documents with equal sets share all answers, so each distinct set is joined once.
- Similar sets share a shingle among their rarest ones. Only those are indexed.
- Within a list, no pairs are formed. Every set meets the list's first set, the pivot, and its
  differences from the pivot give its overlaps with the others: they equal the pivot's known
  overlaps plus or minus the few shingles that differ.
- Sets that link to the pivot are connected already; only the others are compared further, in
  blocks of bounded size.
- A histogram of each set's hashes bounds its overlap with any other from above. Full sets are
  read only where these small summaries leave a link possible.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.components import connected_components
from clicktrail.llm.tables import stored
from clicktrail.llm.text_arrays import mixed, shingle_sets, text_chunks

SHINGLE_WORDS = 5
LOAD_BITS = 16
BLOCK_SETS = 2_000


def set_key(shingles: np.ndarray) -> int:
    """One number for a whole set, 0 for the empty one."""
    if not len(shingles):
        return 0
    places = np.arange(1, len(shingles) + 1, dtype=np.uint64)
    return int(mixed(np.array([np.bitwise_xor.reduce(mixed(shingles + mixed(places))) + np.uint64(len(shingles))]))[0].view(np.int64))


def summary(shingles: np.ndarray) -> bytes:
    """Number of hashes in each equal part of the hash range, for about four hashes a part."""
    parts = max(int(np.ceil(np.log2(max(len(shingles), 1) / 4))), 4)
    counts = np.bincount((shingles >> np.uint64(64 - parts)).astype(np.int64), minlength=1 << parts)
    return counts.astype(np.uint16).tobytes()


def _folded(counts: np.ndarray, parts: int) -> np.ndarray:
    return counts.reshape(*counts.shape[:-1], parts, -1).sum(axis=-1)


def maybe_similar(counts: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """Whether a set's summary leaves room for a link with each row of ``others``.

    Sets differ in at least as many shingles as their histograms do.
    """
    parts = min(len(counts), others.shape[1])
    difference = np.abs(_folded(counts, parts) - _folded(others, parts)).sum(axis=1)
    return difference * (100 + percent) <= (counts.sum() + others.sum(axis=1)) * (100 - percent)


def _keys_and_loads(docs: DataFrame) -> DataFrame:
    """A row per document (``doc_id``, ``n_shingles``, ``node``, ``summary``), and the shingle
    counts of each task by the top bits of the hash (``load_no``, ``n``).
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = np.zeros(1 << LOAD_BITS, np.int64)
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                sets = shingle_sets(data, offsets, SHINGLE_WORDS)
                np.add.at(loads, (np.concatenate(sets) >> np.uint64(64 - LOAD_BITS)).astype(np.int64), 1)
                none = pa.nulls(len(sets), pa.int64())
                sizes, keys = (pa.array([f(s) for s in sets], pa.int64()) for f in (len, set_key))
                ids = batch.column(0).slice(first, end - first)
                yield pa.RecordBatch.from_arrays([ids, sizes, keys, none, none, pa.array(map(summary, sets), pa.binary())], names=names)
        none = pa.nulls(len(loads), pa.int64())
        numbers = pa.array(np.arange(len(loads)))
        yield pa.RecordBatch.from_arrays([none, none, none, numbers, pa.array(loads), pa.nulls(len(loads), pa.binary())], names=names)

    names = ["doc_id", "n_shingles", "node", "load_no", "n", "summary"]
    return docs.mapInArrow(scan, "doc_id long, n_shingles long, node long, load_no long, n long, summary binary")


def _rare_shingles(docs: DataFrame, loads: np.ndarray, percent: int) -> DataFrame:
    """Index entries (``shingle``, ``node``) of each set's rarest shingles.

    Any order of the shingles is right as long as all sets share it. This one goes by the load
    of a shingle's hash range, so frequent passages come last and stay out of the index.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(loads)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(1)):
                shingles, nodes, counts = [np.zeros(0, np.uint64)], [], []
                for s in shingle_sets(data, offsets, SHINGLE_WORDS):
                    if len(s):
                        entries = len(s) - -(-percent * len(s) // 100) + 1
                        order = np.lexsort((s, shipped.value[(s >> np.uint64(64 - LOAD_BITS)).astype(np.int64)]))
                        shingles.append(s[order[:entries]])
                        nodes.append(set_key(s))
                        counts.append(entries)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(shingles).view(np.int64)), pa.array(np.repeat(np.array(nodes, np.int64), counts))],
                    names=["shingle", "node"],
                )

    return docs.mapInArrow(scan, "shingle long, node long")


def _sets(docs: DataFrame) -> DataFrame:
    """``node`` and its sorted ``shingles`` as bytes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column("text")):
                sets = shingle_sets(data, offsets, SHINGLE_WORDS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([set_key(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["node", "shingles"],
                )

    return docs.select("text").mapInArrow(scan, "node long, shingles binary")


def _near_pivots(pairs: DataFrame, percent: int) -> DataFrame:
    """``near``: whether the summaries leave room for a link of each set with its pivot."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("summary"), batch.column("pivot_summary"), strict=True)
            near = [bool(maybe_similar(_counts(own), _counts(pivot)[None], percent)[0]) for own, pivot in both]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(near, pa.bool_())], names=["pivot", "node", "summary", "near"])

    return pairs.select("pivot", "node", "summary", "pivot_summary").mapInArrow(compare, "pivot long, node long, summary binary, near boolean")


def _counts(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), np.uint16).astype(np.int64)


def _pivot_links(pairs: DataFrame, percent: int) -> DataFrame:
    """``linked``: whether each set is similar to its pivot."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for own, pivot in zip(batch.column("shingles"), batch.column("pivot_shingles"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (own, pivot))
                linked.append(_similar(_overlap(a, b), len(a), len(b), percent))
            yield pa.RecordBatch.from_arrays([batch.column("pivot"), batch.column("node"), pa.array(linked, pa.bool_())], names=["pivot", "node", "linked"])

    return pairs.select("pivot", "node", "shingles", "pivot_shingles").mapInArrow(compare, "pivot long, node long, linked boolean")


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    at = np.searchsorted(b, a)
    return int((b[np.minimum(at, len(b) - 1)] == a).sum())


def _similar(overlap, a, b, percent: int):
    return 100 * overlap >= percent * (a + b - overlap)


def links_beyond_pivot(pivot: np.ndarray, sets: list[np.ndarray], open_sets: list[int], percent: int) -> Iterator[tuple[int, int]]:
    """Links (i, j) of each set i in ``open_sets`` with the other ``sets``.

    The overlaps of the pivot with all sets are counted once. Those of a similar set follow
    from them by the lists of the shingles in which the two differ.
    """
    sizes = np.array([len(s) for s in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], np.repeat(np.arange(len(sets)), sizes)[order]

    def counts(some: np.ndarray) -> np.ndarray:
        first, end = np.searchsorted(shingles, some, "left"), np.searchsorted(shingles, some, "right")
        lengths = end - first
        at = np.repeat(first - np.append(0, np.cumsum(lengths)[:-1]), lengths) + np.arange(lengths.sum())
        return np.bincount(owners[at], minlength=len(sets))

    of_pivot = counts(pivot)
    for i in open_sets:
        own = sets[i]
        shared = np.isin(pivot, own, assume_unique=True)
        if 2 * shared.sum() > len(pivot):
            overlaps = of_pivot - counts(pivot[~shared]) + counts(np.setdiff1d(own, pivot, assume_unique=True))
        else:
            overlaps = counts(own)
        for j in np.flatnonzero(_similar(overlaps, sizes, len(own), percent)).tolist():
            if j != i:
                yield i, j


def _in_blocks(members: DataFrame, payload: str) -> DataFrame:
    """Deals the members of each pivot with ``open`` ones to tasks (``pivot``, ``block``).

    Members are laid out in rows and open ones also in columns. A block compares the open members
    of its column (``asks``) with those of its row (``shown``). A member that is both comes once.
    """
    groups = members.groupBy("pivot").agg(F.count("*").alias("all"), F.sum(F.col("open").cast("int")).alias("opened"))
    groups = stored(groups.where("opened > 0 and all > 1"), "open-groups")
    split = members.join(groups, "pivot").withColumns(
        {name: F.floor(F.col(count) / BLOCK_SETS) + 1 for name, count in (("rows", "all"), ("columns", "opened"))}
    )
    split = split.withColumns({"row": F.pmod(F.xxhash64("node"), "rows"), "column": F.pmod(F.xxhash64("node", F.lit("open")), "columns")})
    shown = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda column: F.col("row") * F.col("columns") + column)
    asking = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda row: row * F.col("columns") + F.col("column"))
    blocks = F.explode(F.when(F.col("open"), F.array_union(shown, asking)).otherwise(shown))
    dealt = split.select("*", blocks.alias("block"))
    is_shown = F.floor(F.col("block") / F.col("columns")) == F.col("row")
    asks = F.col("open") & (F.col("block") % F.col("columns") == F.col("column"))
    return dealt.select("pivot", "node", payload, "open", is_shown.alias("shown"), asks.alias("asks"), "block")


def _possible_partners(members: DataFrame, percent: int) -> DataFrame:
    """``pivot`` and ``node`` of every set whose summary leaves room for a link with an open one at that pivot."""

    def compare(group: pa.Table) -> pa.Table:
        nodes, asks = group.column("node").to_numpy(), group.column("asks").to_numpy()
        counts = [_counts(x) for x in group.column("summary")]
        found = np.zeros(len(nodes), bool)
        others = np.flatnonzero(group.column("shown").to_numpy())
        widths = np.array([len(counts[i]) for i in others])
        for width in np.unique(widths).tolist():
            same = others[widths == width]
            table = np.stack([counts[i] for i in same])
            for i in np.flatnonzero(asks).tolist():
                if width // 2 <= len(counts[i]) <= 2 * width:
                    near = same[maybe_similar(counts[i], table, percent) & (same != i)]
                    found[near] = True
                    found[i] |= len(near) > 0
        return group.select(["pivot", "node"]).filter(pa.array(found))

    return _in_blocks(members, "summary").groupBy("pivot", "block").applyInArrow(compare, "pivot long, node long").distinct()


def _class_of(classes: dict[int, int], node: int) -> int:
    while (above := classes.setdefault(node, node)) != node:
        classes[node] = node = classes[above]
    return node


def _further_links(members: DataFrame, percent: int) -> DataFrame:
    """Links among the sets that met at one pivot, where one or both are not linked to it."""

    def compare(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("shingles")]
        asks = np.flatnonzero(group.column("asks").to_numpy())
        found = []
        if len(asks) and len(sets) > 1:
            # A link inside one class adds nothing; sets linked to the pivot are one class already.
            classes: dict[int, int] = {}
            joined = nodes[~group.column("open").to_numpy()].tolist()
            classes |= dict.fromkeys(joined, joined[0]) if joined else {}
            for i, j in links_beyond_pivot(sets[int(asks[0])], sets, asks.tolist(), percent):
                a, b = (_class_of(classes, int(nodes[k])) for k in (i, j))
                if a != b:
                    classes[a] = b
                    found.append((int(nodes[i]), int(nodes[j])))
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return _in_blocks(members, "shingles").groupBy("pivot", "block").applyInArrow(compare, "a long, b long")


def similarity_links(docs: DataFrame, scanned: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between distinct sets that connect all sets which similarity connects."""
    loads = np.zeros(1 << LOAD_BITS, np.int64)
    # One row per hash range, a fixed number.
    for number, n in scanned.where("load_no is not null").groupBy("load_no").agg(F.sum("n")).collect():
        loads[number] = n
    entries = _rare_shingles(docs, loads, percent)
    pivots = entries.groupBy("shingle").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot != last")
    pivots = stored(pivots.select("shingle", "pivot"), "pivots")
    pairs = stored(entries.join(pivots, "shingle").where("node != pivot").select("node", "pivot").distinct(), "pivot-pairs")

    nodes = scanned.where("n_shingles > 0").groupBy("node").agg(F.first("summary").alias("summary"), F.min("doc_id").alias("doc_id"))
    nodes = stored(nodes, "distinct-sets")
    pivot_side = nodes.select(F.col("node").alias("pivot"), F.col("summary").alias("pivot_summary"))
    near = stored(_near_pivots(pairs.join(nodes, "node").join(pivot_side, "pivot"), percent), "near-pivots")
    partners = stored(_possible_partners(near.withColumn("open", ~F.col("near")), percent), "possible-partners")
    wanted = near.where("near").select(F.explode(F.array("node", "pivot")).alias("node")).union(partners.select("node")).distinct()
    wanted = stored(wanted.join(nodes, "node").select("node", "doc_id"), "sets-to-read")

    with_sets = docs.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))
    sets = stored(_sets(with_sets).dropDuplicates(["node"]), "shingle-sets")
    other = sets.select(F.col("node").alias("pivot"), F.col("shingles").alias("pivot_shingles"))
    linked = stored(_pivot_links(near.where("near").join(sets, "node").join(other, "pivot"), percent), "pivot-links")
    direct = linked.where("linked").select(F.col("pivot").alias("a"), F.col("node").alias("b"))
    # A set may meet many pivots. It is sent only to those where its summary leaves a link possible.
    members = near.where("near").select("pivot", "node").union(partners).distinct()
    members = members.join(linked, ["pivot", "node"], "left").join(sets, "node")
    members = members.withColumn("open", ~F.coalesce("linked", F.lit(False)))
    return direct.unionByName(_further_links(members, percent))


def similarity_classes(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with ``n_shingles`` and ``component_id``.

    The component is the smallest id reachable over links of at least ``percent`` similarity.
    Words are compared in lower case (A-Z). A text of fewer than five words is one shingle.
    Texts without words link to nothing, and their component is their own id. Rows without an
    id take part, and have no component if no row with an id is reachable.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scanned = stored(_keys_and_loads(docs), "shingle-keys")
    keys = scanned.where("n_shingles is not null").select("doc_id", "n_shingles", "node")
    classes = connected_components(similarity_links(docs, scanned, percent))
    # Copies of one set share its class.
    known = keys.where("n_shingles > 0").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    known = stored(known.select("doc_id", "n_shingles", "component"), "classes")
    smallest = stored(known.groupBy("component").agg(F.min("doc_id").alias("component_id")), "class-ids")
    empty = keys.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return known.join(smallest, "component").select("doc_id", "n_shingles", "component_id").unionByName(empty)
