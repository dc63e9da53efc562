"""Mixes the sources of a corpus to target weights.

Each source is a shuffled, endless stream of its documents, cut into blocks of equally many
words. A low-discrepancy sequence (multiples of the golden ratio) picks a source for every
slot of the mix in proportion to the targets. The r-th slot of a source takes its r-th block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.tables import stored

# Rows in one window, and slots that one task schedules at a time.
BUCKET_ROWS = 5_000
CHUNK_SLOTS = 1 << 16
GOLDEN = 0x9E3779B97F4A7C15


def source_targets(sizes: list[int], weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> list[float]:
    """Words each source should give: its weight's share of all words, at most ``most`` times its size.

    The excess of capped sources goes to the others by weight. ``weights`` repeat over the sources.
    """
    own = [weights[i % len(weights)] for i in range(len(sizes))]
    words, weight = float(sum(sizes)), sum(own)
    targets = [0.0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: most * sizes[i] / own[i]):
        targets[i] = min(float(most * sizes[i]), words * own[i] / weight)
        words, weight = words - targets[i], weight - own[i]
    return targets


def _schedule(spark, targets: np.ndarray, blocks: np.ndarray) -> DataFrame:
    """(source_no, block, slot) of every block that the targets ask for."""
    ends = np.cumsum(targets) / max(targets.sum(), 1)
    chunks = int(blocks.sum()) // CHUNK_SLOTS + 1

    def draw(chunk: int) -> np.ndarray:
        slots = np.arange(chunk * CHUNK_SLOTS, (chunk + 1) * CHUNK_SLOTS, dtype=np.uint64)
        points = (slots * np.uint64(GOLDEN)) / 2.0**64
        return np.minimum(np.searchsorted(ends, points, "right"), len(ends) - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.column(0).to_pylist():
                n = np.bincount(draw(chunk), minlength=len(ends))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(n), chunk)), pa.array(np.arange(len(n))), pa.array(n)], names=["chunk", "source_no", "n"]
                )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, before in zip(batch.column("chunk").to_pylist(), batch.column("before").to_pylist(), strict=True):
                source = draw(chunk)
                first = np.zeros(len(ends), np.int64)
                for x in before:
                    first[x["source_no"]] = x["before"]
                order = np.argsort(source, kind="stable")
                begins = np.searchsorted(source[order], np.arange(len(ends)))
                block = np.empty(CHUNK_SLOTS, np.int64)
                block[order] = np.arange(CHUNK_SLOTS) - begins[source[order]] + first[source[order]]
                used = np.flatnonzero(block < blocks[source])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(source[used]), pa.array(block[used]), pa.array(used + chunk * CHUNK_SLOTS)],
                    names=["source_no", "block", "slot"],
                )

    earlier = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = spark.range(chunks).mapInArrow(count, "chunk long, source_no long, n long")
    offsets = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    per_chunk = offsets.groupBy("chunk").agg(F.collect_list(F.struct("source_no", "before")).alias("before"))
    return per_chunk.mapInArrow(deal, "source_no long, block long, slot long")


def place_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> tuple[DataFrame, list[float]]:
    """Every row of ``docs`` (``doc_id``, ``text``, ``source``) with its place in its source's stream.

    ``at`` is the number of the source's words before it, in the order of the ids' hash. Also
    returns the targets by ``source_no``: sources count in the order of their names, without a
    name last. The driver holds one number per source.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit("[^ \\t-\\r]++")).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
    targets = source_targets([s.size for s in sources], weights, most)
    table = docs.sparkSession.createDataFrame(
        [(s.source, i, s.size, t) for i, (s, t) in enumerate(zip(sources, targets, strict=True))],
        "name string, source_no long, source_size long, target double",
    )
    buckets = sized.count() // BUCKET_ROWS + 1
    key = F.xxhash64("doc_id", F.lit("mix"))
    known = sized.join(table, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    known = known.withColumns({"key": key, "bucket": F.pmod(key, F.lit(buckets))})
    inside = Window.partitionBy("source_no", "bucket").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = known.groupBy("source_no", "bucket").agg(F.sum("size").alias("n"))
    firsts = firsts.select("source_no", "bucket", F.coalesce(F.sum("n").over(across), F.lit(0)).alias("first"))
    placed = known.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(firsts, ["source_no", "bucket"])
    columns = ["doc_id", "source", "source_no", "size", "source_size", "target", (F.col("first") + F.col("before")).alias("at")]
    return stored(placed.select(*columns), "places"), targets


def mix(placed: DataFrame, targets: list[float], block_words: int = 4096) -> DataFrame:
    """The mix as pieces of documents: ``slot`` (ascending), ``doc_id``, its ``size``, ``source_no``,
    ``at``, ``copy``, ``from_word`` and ``n_words``.

    Every source gives its target in whole words. A document larger than a block is spread
    over several slots; a source asked for more than it has starts again with ``copy`` 1.
    Documents without words give nothing.
    """
    words = np.array([int(t + 0.5) for t in targets], np.int64)
    blocks = -(-words // block_words)
    slots = _schedule(placed.sparkSession, np.array(targets), blocks) if len(targets) else None
    most, size = F.round("target").cast("long"), F.col("source_size")
    used = placed.where((F.col("size") > 0) & (F.col("at") < most)).withColumn("most", most)
    used = used.withColumn("copy", F.explode(F.sequence(F.lit(0), F.floor((F.col("most") - 1 - F.col("at")) / size).cast("int"))))
    used = used.withColumn("start", F.col("copy") * size + F.col("at"))
    used = used.withColumn("end", F.least(F.col("start") + F.col("size"), "most"))
    block = F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words)))
    used = used.withColumn("block", block)
    low = F.greatest("start", F.col("block") * block_words)
    pieces = used.select(
        "doc_id", "size", "source_no", "at", "copy", "block", (low - F.col("start")).alias("from_word"),
        (F.least("end", (F.col("block") + 1) * block_words) - low).alias("n_words"),
    )
    if slots is None:
        return pieces.withColumn("slot", F.col("block")).drop("block")
    # The sequence can leave a source a few slots short; those follow at the end.
    last = F.lit((int(blocks.sum()) // CHUNK_SLOTS + 1) * CHUNK_SLOTS)
    late = last + F.col("block") * len(targets) + F.col("source_no")
    joined = pieces.join(slots, ["source_no", "block"], "left").withColumn("slot", F.coalesce("slot", late))
    return joined.drop("block")


def words_taken(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """``placed`` with the words that the mix takes of each row, repeats counted, and the first ``slot`` that holds some.

    Rows that the mix doesn't take have no slot.
    """
    taken = pieces.groupBy("source_no", "at").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("slot"))
    worded = F.col("size") > 0
    with_words = placed.where(worded).join(taken, ["source_no", "at"], "left")
    without = placed.where(~worded).withColumns({"taken": F.lit(0).cast("long"), "slot": F.lit(None).cast("long")})
    return with_words.unionByName(without).withColumn("taken", F.coalesce("taken", F.lit(0)))


def whole_copies(pieces: DataFrame) -> DataFrame:
    """The copies of documents that the mix takes at least half of: ``doc_id``, ``copy``, ``at`` and the first ``slot``.

    With these taken as a whole and the others left out, every source stays within half a
    document of its target. ``doc_id`` has to be unique.
    """
    copies = pieces.groupBy("doc_id", "copy", "at", "size").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("slot"))
    return copies.where(F.col("taken") * 2 >= F.col("size")).select("doc_id", "copy", "at", "slot")
