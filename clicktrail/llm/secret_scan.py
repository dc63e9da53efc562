"""Finds secrets such as passwords, access keys and tokens in texts.

Three strict forms always count: a value assigned to a telling name, a cloud access key id and
a long hexadecimal number. Other secrets have no form of their own, but look random. So a window
slides over every long run of token characters, and its Shannon entropy is kept up to date by
the one character that leaves and the one that enters. What is random for its character class is
a secret, unless the allow list knows it as harmless.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

STRICT_KINDS = ("assign", "access", "hex")
KINDS = (*STRICT_KINDS, "entropy")
NAMES = re.compile("passw|secret|token|api_?key", re.ASCII | re.IGNORECASE)
ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile("AKIA[A-Z0-9]+")
# Whole runs, as the characters on both sides are others.
HEX_NUMBER = re.compile("(?<![0-9a-f])[0-9a-f]{24,}+")
CANDIDATE = re.compile("(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")


class CharacterClass(NamedTuple):
    """Strings of ``form`` are random where a window has at least ``bits`` of entropy."""

    form: re.Pattern
    bits: float


# The first class that fits a string holds. Random windows of 20 characters have about 2.9, 3.4,
# 3.9 and 4.1 bits in these classes, and 99 in 100 reach these limits; 4.3 is the most.
CLASSES = (
    CharacterClass(re.compile("[0-9]+"), 9.0),  # numbers are no secrets, however random
    CharacterClass(re.compile("[0-9a-f]+|[0-9A-F]+"), 3.0),
    CharacterClass(re.compile("[0-9a-z_-]+|[0-9A-Z_-]+"), 3.5),
    CharacterClass(re.compile(".+"), 3.6),
)
WINDOW = 20

# Strings that look random but give nothing away.
ALLOWED = (
    re.compile("[A-Za-z/_=+-]+"),  # words, names and paths
    re.compile("[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),  # universally unique ids
    re.compile("(?:sha(?:1|256|384|512)|md5)[-=_].+", re.IGNORECASE),  # checksums that name their method
    re.compile("(?:[A-Za-z]+[/_=+-]+|[A-Za-z]*[0-9]{1,8}[/_=+-]+)*(?:[A-Za-z]+|[A-Za-z]*[0-9]{1,8})?"),  # words and short numbers
    re.compile(".*(?:0123456789|abcdefghij|EXAMPLE|example|XXXX|xxxx).*", re.IGNORECASE),  # placeholders
)

# What a character that occurs n times in a window takes from its entropy.
_SHARE = [0.0, *(n * log2(n) / WINDOW for n in range(1, WINDOW + 1))]


def window_entropies(string: str) -> Iterator[float]:
    """Shannon entropy, in bits, of every window of a string of at least ``WINDOW`` characters."""
    counts = dict.fromkeys(string, 0)
    for character in string[:WINDOW]:
        counts[character] += 1
    entropy = log2(WINDOW) - sum(_SHARE[n] for n in counts.values())
    yield entropy
    for gone, new in zip(string, string[WINDOW:], strict=False):
        if gone != new:
            less, more = counts[gone], counts[new]
            entropy += _SHARE[less] - _SHARE[less - 1] + _SHARE[more] - _SHARE[more + 1]
            counts[gone], counts[new] = less - 1, more + 1
        yield entropy


def random_part(string: str) -> tuple[int, int] | None:
    """Where the random windows of a string begin and end; None without any."""
    bits = next(known.bits for known in CLASSES if known.form.fullmatch(string))
    found = [at for at, entropy in enumerate(window_entropies(string)) if entropy >= bits]
    return (found[0], found[-1] + WINDOW) if found else None


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the three strict forms, in order; the end is exclusive."""
    spans = []
    if NAMES.search(text):
        spans += [(m.start(), m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), m.end(), "access") for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), m.end(), "hex") for m in HEX_NUMBER.finditer(text)]
    return sorted(spans, key=_place)


def _place(span: tuple[int, int, str]) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


def random_spans(text: str, base: list[tuple[int, int, str]], allowed: frozenset[str] = frozenset()) -> list[tuple[int, int, str]]:
    """Random-looking strings outside the ``base`` spans and off the allow list."""
    spans = []
    reached, later = 0, iter(base)
    span = next(later, None)
    for match in CANDIDATE.finditer(text):
        # Base spans that begin before this string ends; the furthest of them may cover it.
        while span and span[0] < match.end():
            reached = max(reached, span[1])
            span = next(later, None)
        if reached > match.start() or match[0] in allowed or any(form.fullmatch(match[0]) for form in ALLOWED):
            continue
        part = random_part(match[0])
        if part:
            spans.append((match.start() + part[0], match.start() + part[1], "entropy"))
    return spans


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
SPANS = "array<struct<kind:string,start:long,end:long>>"


def find_secrets(docs: DataFrame, allowed: frozenset[str] = frozenset()) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ``doc_id``, ``base`` and ``spans``, a row for each row.

    ``base`` holds the strict forms, ``spans`` those and the random-looking strings, both in
    order. Places count code points, the end exclusive. A null or empty text has no spans.
    Strings in ``allowed`` are never reported for their randomness.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, every = [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                strict = base_spans(text)
                base.append(strict)
                every.append(sorted(strict + random_spans(text, strict, allowed), key=_place))
            columns = [_span_column(spans) for spans in (base, every)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "base", "spans"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {key}, base {SPANS}, spans {SPANS}")


def _span_column(rows: list[list[tuple[int, int, str]]]) -> pa.Array:
    return pa.array([[{"kind": kind, "start": start, "end": end} for start, end, kind in spans] for spans in rows], pa.list_(SPAN))
