"""Bounced queries that are one typing mistake away from a watched term.

Comparing every query with every term would not scale. Instead both sides are listed under the
texts that they become by one change, so that a plain join finds the pairs, and only those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.text import normal_form
from clicktrail.plans.journey import guarded_bounce_lines, is_bounce


def _without(text: Column, at: Column) -> Column:
    """``text`` without its character at ``at``, from 1."""
    return F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text)))


def _swapped(text: Column, at: Column) -> Column:
    """``text`` with the characters at ``at`` and after it swapped."""
    return F.concat(
        F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.lit(1)), F.substring(text, at, F.lit(1)), F.substring(text, at + 2, F.length(text))
    )


def _places(last: Column) -> Column:
    return F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _signs(text: Column, *, of_term: bool) -> Column:
    """Signs that a typed text and a term share exactly if one change turns the first into the second.

    A sign is a text and a place: 0 for what the typed text is, -1 for what the term is, else the
    place of a character that both have another of.
    """

    def sign(place: Column, value: Column) -> Column:
        return F.struct(place.cast("int").alias("place"), value.alias("text"))

    itself, other = (F.lit(-1), F.lit(0)) if of_term else (F.lit(0), F.lit(-1))
    length = F.length(text)
    signs = [
        F.array(sign(itself, text)),
        F.transform(_places(length), lambda at: sign(other, _without(text, at))),
        F.transform(_places(length), lambda at: sign(at, _without(text, at))),
    ]
    if of_term:
        signs.append(F.transform(_places(length - 1), lambda at: sign(other, _swapped(text, at))))
    return F.concat(*signs)


def one_change_apart(typed: DataFrame, terms: DataFrame) -> DataFrame:
    """Pairs (``typed``, ``term``) of which one insertion, deletion, replacement or swap of
    neighbours turns the first into the second. No ``typed`` may be a term itself.
    """
    # Only lengths near a term's can match, which spares long texts from being listed.
    lengths = terms.select(F.explode(F.sequence(F.length("term") - 1, F.length("term") + 1)).alias("length")).distinct()
    near = typed.join(lengths, F.length("typed") == F.col("length"), "left_semi")
    left = near.select("typed", F.explode(_signs(F.col("typed"), of_term=False)).alias("sign"))
    right = terms.select("term", F.explode(_signs(F.col("term"), of_term=True)).alias("sign"))
    return left.join(right, "sign").select("typed", "term").distinct()


def mistyped_queries(bounce_lines: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """Bounced queries that miss a watched term by one character, in normal form, with the term.

    The normal form is computed once for each distinct query. Lines are only counted for the
    queries that match.
    """
    lines = guarded_bounce_lines(bounce_lines).where(is_bounce("bounce")).select("query", "visitor_id")
    terms = watch_terms.select("term").distinct().select(F.coalesce(normal_form("term"), F.lit("")).alias("term")).where("term != ''").distinct()
    queries = lines.select("query").distinct().select("query", F.coalesce(normal_form("query"), F.lit("")).alias("typed")).where("typed != ''")
    missed = queries.join(terms, F.col("typed") == F.col("term"), "left_anti")
    pairs = one_change_apart(missed.select("typed").distinct(), terms)
    counted = lines.join(missed.join(pairs, "typed"), "query")
    return counted.groupBy("typed", "term").agg(F.count(F.lit(1)).alias("n_bounces"), F.count_distinct("visitor_id").alias("n_visitors"))
