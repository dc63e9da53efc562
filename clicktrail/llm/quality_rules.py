"""Quality rules: a table of thresholds compiled into one projection.

Everything is a built-in Spark expression over the text, so the rules run in the scan's own
stage, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = "[^ \\t-\\r]++"
# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "that", "is", "was", "for", "it", "with", "as", "on", "be", "at", "by", "are",
    "this", "le", "la", "les", "de", "des", "et", "en", "un", "une", "du", "que", "dans", "pour", "par", "sur", "avec",
    "au", "der", "die", "das", "und", "von", "zu", "mit", "den", "ein", "eine", "nicht", "für", "im", "el", "los", "y",
    "a", "se", "del", "las", "con", "su", "al", "es",
)


class Rule(NamedTuple):
    """A document passes when ``low`` <= ``ratio`` <= ``high``."""

    name: str
    ratio: str
    low: float
    high: float


RULES = (
    Rule("word_length", "word_chars / n_words", 2, 14),
    Rule("symbol_ratio", "n_symbols / n_words", 0, 0.1),
    Rule("stop_word_ratio", "n_stop_words / n_words", 0.02, 1),
    Rule("duplicate_line_ratio", "n_dup_lines / n_lines", 0, 0.3),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Number of words inside runs of three words that occur twice or more."""

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = let(
            ordered,
            lambda s: F.filter(
                s,
                lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)),
            ),
        )
        # Each window adds the words up to the next one, three at most.
        starts = F.array_sort(F.transform(repeats, lambda x: x["i"]))
        steps = let(starts, lambda p: F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))


def text_counts(text: Column) -> Column:
    """Struct of the counts that the rules and their ratios use; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t-\\r]"))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        )

    return let(F.regexp_extract_all(text, F.lit(WORD), 0), counts)


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Counts and verdict of every row of ``docs`` (``doc_id``, ``text``).

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more than
    ``max_repeated`` of them in repeated runs. ``failed_rules`` lists the broken rules of the
    rest, and ``kept`` is true when there are none. Null and empty texts have no words.
    """
    n = docs.select("doc_id", text_counts(F.col("text")).alias("n"))
    counts = n.select(
        "doc_id", "n.n_words", "n.word_chars", "n.n_symbols", F.col("n.lines.dup").cast("long").alias("n_dup_lines"),
        "n.n_repeat_words", "n.n_stop_words", F.col("n.lines.all").cast("long").alias("n_lines"),
    )
    base_failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    broken = [F.when(~F.expr(r.ratio).between(r.low, r.high), F.lit(r.name)) for r in rules]
    failed = F.when(base_failed, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*broken)))
    judged = counts.withColumns({"base_failed": base_failed, "failed_rules": failed})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
