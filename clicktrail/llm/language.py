"""Language identification as a mixture of languages per document.

Each language has a likelihood for every hashed four-byte window, learned from labelled
texts. A document's words are then explained by a mixture of languages: expectation
maximisation estimates the proportions, and another language joins the set only when it
raises the likelihood by more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.text_arrays import LOWER, padded, text_chunks, window_buckets

WIDTH = 4
BITS = 16
UNKNOWN = "und"

# Letters, and the bytes of letters outside ASCII; everything else separates words.
_LETTERS = np.full(256, 0x20, np.uint8)
for _first, _end in ((65, 91), (97, 123), (128, 256)):
    _LETTERS[_first:_end] = LOWER[_first:_end]


@dataclass(frozen=True)
class LanguageModel:
    """``scores[window bucket, language]`` is a log-likelihood."""

    languages: list[str]
    scores: np.ndarray


def _letter_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all positions, first and end position of each word, and each text's range of words."""
    letters, offsets = padded(_LETTERS[data], offsets, WIDTH)
    inside = letters != 0x20
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    # A word's windows begin with the space before it.
    return window_buckets(letters, WIDTH, BITS), edges[::2], edges[1::2] + 1, np.searchsorted(edges[::2] + 1, offsets)


def fit_languages(labelled: DataFrame, rows_per_language: int = 2_000) -> LanguageModel:
    """Learns from ``labelled`` (``doc_id``, ``text``, ``lang``).

    Of each language, about ``rows_per_language`` rows, chosen by the hash of their ids, are
    used with their whole texts. Rows without a text or language teach nothing.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("rows"))
    # One row per language: the model itself keeps far more for each.
    sample = labelled.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("doc_id"), F.col("rows")) < rows_per_language).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for first, end, data, offsets in text_chunks(batch.column("text")):
                buckets, starts, ends, ranges = _letter_windows(data, offsets)
                for k in range(end - first):
                    a, b = ranges[k], ranges[k + 1]
                    if b > a:
                        own = found.setdefault(langs[first + k], np.zeros(1 << BITS, np.int64))
                        own += np.bincount(buckets[starts[a] : ends[b - 1]], minlength=1 << BITS)
        for lang, counts in found.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at)), pa.array(at), pa.array(counts[at])], names=["lang", "bucket", "n"]
            )

    counts = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    # At most 2**BITS rows for each language.
    rows = counts.toArrow()
    names = rows.column("lang").to_pylist()
    languages = sorted(set(names))
    table = np.full((1 << BITS, len(languages)), 0.5)
    number = {lang: i for i, lang in enumerate(languages)}
    table[rows.column("bucket").to_numpy(), [number[x] for x in names]] += rows.column("n").to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def _mixture(likelihood: np.ndarray, counts: np.ndarray, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in each text, and the log-likelihood under them."""
    starts = np.append(0, np.cumsum(counts)[:-1])
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        parts = np.repeat(shares, counts, axis=0) * likelihood
        parts /= parts.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(parts, starts) / counts[:, None]
    total = (np.repeat(shares, counts, axis=0) * likelihood).sum(axis=1)
    return shares, np.add.reduceat(np.log(np.maximum(total, 1e-30)), starts)


def language_shares(likelihood: np.ndarray, counts: np.ndarray, rounds: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """Each text's language proportions: over the selected set, and over all languages.

    ``likelihood`` has a row per word, ``counts`` the number of words of each text (one or
    more). Languages are tried in the order of their share in the full mixture.
    """
    n, languages = len(counts), likelihood.shape[1]
    full, _ = _mixture(likelihood, counts, np.ones((n, languages), np.float32), rounds)
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    best, best_fit = _mixture(likelihood, counts, (rank < 1).astype(np.float32), 0)
    growing = np.arange(n)
    for size in range(2, languages + 1):
        own = np.isin(np.repeat(np.arange(n), counts), growing)
        shares, fit = _mixture(likelihood[own], counts[growing], (rank[growing] < size).astype(np.float32), rounds)
        fit -= (size - 1) * np.log(counts[growing] + 1)
        better = fit > best_fit[growing]
        growing = growing[better]
        if not len(growing):
            break
        best[growing], best_fit[growing] = shares[better], fit[better]
    return best, full


def _infer(
    known: LanguageModel, texts: pa.Array, lettered: np.ndarray
) -> tuple[list[str], np.ndarray, list[list[tuple[str, float]]], np.ndarray]:
    """Main language, its score, the selected set of every text, and the share of words that the set explains.

    A word is explained if a language of the set makes it likelier than windows drawn evenly would.
    """
    lang = [UNKNOWN] * len(texts)
    score, explained = np.zeros(len(texts)), np.zeros(len(texts))
    sets: list[list[tuple[str, float]]] = [[] for _ in lang]
    for first, end, data, offsets in text_chunks(texts):
        buckets, starts, ends, ranges = _letter_windows(data, offsets)
        counts = np.diff(ranges[: end - first + 1])
        rows = np.flatnonzero((counts > 0) & lettered[first:end])
        if not len(rows) or not known.languages:
            continue
        bounds = np.stack([starts, ends], axis=1).ravel()
        fit = np.add.reduceat(known.scores[buckets], bounds)[::2] / WIDTH
        own = np.repeat(np.isin(np.arange(end - first), rows), counts)
        fit, even = fit[own], (starts - ends)[own] * (BITS * np.log(2) / WIDTH)
        likelihood = np.exp(fit - fit.max(axis=1, keepdims=True))
        chosen, full = language_shares(likelihood, counts[rows])
        top = np.where(chosen > 0, full + 1, 0).argmax(axis=1)
        best = np.where(np.repeat(chosen > 0, counts[rows], axis=0), fit, -np.inf).max(axis=1)
        explained[rows + first] = np.add.reduceat(best > even, np.cumsum(counts[rows]) - counts[rows], dtype=np.int64) / counts[rows]
        for k, row in enumerate((rows + first).tolist()):
            lang[row] = known.languages[top[k]]
            score[row] = min(float(full[k, top[k]]), 1.0)
            sets[row] = [(known.languages[j], float(chosen[k, j])) for j in np.flatnonzero(chosen[k])]
    return lang, score, sets, explained


def _has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``languages`` (the selected set with its shares).

    One row per row of ``docs`` (``doc_id``, ``text``), repeated ids included. ``score`` is the
    share of ``lang_pred`` when every language may take part. A text that is null or has no
    letter is ``und`` with score 0 and no languages, as is every text if nothing was learned.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, score, sets, _ = _infer(shipped.value, batch.column("text"), batch.column("lettered").to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score), pa.array(sets, pa.map_(pa.string(), pa.float64()))],
                names=["doc_id", "lang_pred", "score", "languages"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text", _has_letter("text").alias("lettered")).mapInArrow(
        identify, "doc_id long, lang_pred string, score double, languages map<string,double>"
    )


def in_known_language(docs: DataFrame, model: LanguageModel, min_explained: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text is mostly in known languages.

    The languages selected for a text count together, so a text in several of them stays.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    flag = "lettered"
    while flag in docs.columns:
        flag += "_"

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, _, _, explained = _infer(shipped.value, batch.column("text"), batch.column(flag).to_numpy(zero_copy_only=False))
            yield batch.filter(pa.array((np.array(lang) != UNKNOWN) & (explained >= min_explained)))

    marked = docs.withColumn(flag, _has_letter("text"))
    return marked.mapInArrow(keep, marked.schema).drop(flag)
