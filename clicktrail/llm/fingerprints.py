"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

A sketch grows with its document, so sketches of very unequal documents still tell how much
of one lies in the other, and the sketch of a union is the union of the sketches. The fraction
is the whole range unless given: a text of ten words has only six shingles, and without some
of them its likeness to a text that shares much could be 0. Only built-in Spark expressions
are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.quality_rules import WORD, let

SHINGLE_WORDS = 5
HASH_RANGE = 1 << 32
KEEP = 1.0


def sketch(text: Column, keep: float = KEEP) -> Column:
    """Sorted distinct hashes of the text's runs of five words, cut at ``keep`` of the range.

    Where none is that small, the smallest one stands for the text. A text of fewer words is
    one shingle; a text without words has an empty sketch.
    """

    def hashes(words: Column) -> Column:
        runs = F.slice(words, 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.least(F.size(words), F.lit(1))))
        each = F.transform(runs, lambda w, i: F.shiftrightunsigned(F.xxhash64(w, *(F.get(words, i + k) for k in range(1, SHINGLE_WORDS))), 32))
        return let(each, lambda h: let(F.filter(h, lambda x: x < int(keep * HASH_RANGE)), lambda low: F.when(
            F.size(low) > 0, F.array_sort(F.array_distinct(low))).when(F.size(h) > 0, F.array(F.array_min(h))).otherwise(low)))

    return let(F.regexp_extract_all(text, F.lit(WORD), 0), hashes)


def merged(a: Column, b: Column, keep: float = KEEP) -> Column:
    """Sketch of two texts together."""
    both = F.array_sort(F.array_union(a, b))
    return let(both, lambda x: let(F.filter(x, lambda h: h < int(keep * HASH_RANGE)), lambda low: F.when(F.size(low) > 0, low).otherwise(F.slice(x, 1, 1))))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other has; 1 for two empty texts."""
    smaller = F.least(F.size(a), F.size(b))
    alike = F.when(smaller == 0, (F.size(a) == F.size(b)).cast("double"))
    return alike.otherwise(F.size(F.array_intersect(a, b)) / smaller)


def as_text(hashes: Column) -> Column:
    """Eight hex digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 8, "0")), "")


def id_ranges(docs: DataFrame, rows_per_range: int = 2_000) -> Column:
    """Number of the range of ids that ``doc_id`` lies in; ranges ascend and hold about equally many rows.

    At most 1,024 percentiles of the ids are cut evenly into more ranges as the table grows.
    """
    ranges = docs.count() // rows_per_range + 1
    cuts = min(ranges, 1024)
    each = -(-ranges // cuts)
    percents = F.array(*(F.lit(i / cuts) for i in range(cuts + 1)))
    bounds = docs.agg(F.percentile_approx("doc_id", percents, 10_000)).first()[0] or [0, 0]
    # Two short searches instead of one long one.
    rows = [bounds[i : i + 32] for i in range(0, len(bounds), 32)]
    doc_id = F.coalesce(F.col("doc_id"), F.lit(bounds[0]))

    def last_below(values: Column) -> Column:
        return F.greatest(F.size(F.filter(values, lambda x: x <= doc_id)) - 1, F.lit(0))

    table = F.array(*(F.array(*map(F.lit, row)) for row in rows))
    row = last_below(F.array(*(F.lit(row[0]) for row in rows)))
    cut = row * 32 + last_below(F.get(table, row))
    low, high = (F.get(F.array(*map(F.lit, bounds)), F.least(at, F.lit(cuts))) for at in (cut, cut + 1))
    inner = F.floor((doc_id - low) / F.greatest(high - low, F.lit(1)) * each)
    return cut.cast("long") * each + F.least(F.greatest(inner, F.lit(0)), F.lit(each - 1))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with the text of the next row by id as ``next_text``.

    Rows of one id follow the hash of their texts, and the first row follows the last. Each
    text is shuffled once, to its range of ids; only the first text of every range crosses over.
    """
    docs = docs.withColumns({"range": id_ranges(docs), "mark": F.xxhash64("text")})
    order = Window.partitionBy("range").orderBy("doc_id", "mark")
    firsts = docs.groupBy("range").agg(F.min_by("text", F.struct("doc_id", "mark")).alias("first_text"))
    numbers = docs.select("range").distinct()
    following = F.coalesce(F.lead("range").over(Window.orderBy("range")), F.min("range").over(Window.partitionBy()))
    crossing = numbers.select(F.col("range").alias("left"), following.alias("range")).join(firsts, "range")
    crossing = crossing.select(F.col("left").alias("range"), "first_text")
    inside = docs.withColumn("next_text", F.lead("text").over(order))
    return inside.join(crossing, "range").select("doc_id", "text", F.coalesce("next_text", "first_text").alias("next_text"))


def successor_likeness(docs: DataFrame) -> DataFrame:
    """Compares every text (``doc_id``, ``text``) with the next one and with a mix of the two.

    The edited text keeps a document's first half; its last half, rounded down, is replaced
    by as many first characters of the next document. Returns ``doc_id``, ``n_chars``, the
    ``edited_sha256``, both sketches and the two likenesses, a row for each row of ``docs``.
    Null texts are empty.
    """
    pairs = with_next_text(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.left("text", n - half), F.left("next_text", half))
    sketches = F.struct(
        sketch(F.col("text")).alias("own"), sketch(F.col("next_text")).alias("next"),
        let(edited, lambda e: F.struct(F.sha2(e, 256).alias("sha"), sketch(e).alias("sketch"))).alias("edited"),
    )

    def compared(x: Column) -> Column:
        own, changed = x["own"], x["edited"]["sketch"]
        return F.struct(
            x["edited"]["sha"].alias("edited_sha256"), own.alias("sketch"), changed.alias("edited_sketch"),
            containment(own, changed).alias("near_edited"), containment(own, x["next"]).alias("near_next"),
        )

    return pairs.select("doc_id", n.cast("long").alias("n_chars"), let(sketches, compared).alias("x")).select("doc_id", "n_chars", "x.*")
