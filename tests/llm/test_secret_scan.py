"""The secret scan against plain definitions. All secrets here are made up."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import pytest

from clicktrail.llm import queries, secret_scan

PATTERNS = {
    "assign": r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]+)",
    "hex": r"([0-9a-f]+)",
}
LEAST = {"assign": 6, "access": 20, "hex": 24}


def strict(text):
    spans = []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        spans += [(m.start(), number, m.end(), kind) for m in re.finditer(pattern, text) if len(m[1]) >= LEAST[kind]]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def made_text(rng):
    parts = ["password", "Secret", "api_key", "APIKEY", "toKen", '"', "'", " ", "  ", ":", "=", "é", "ſ", "K", "\n", "AKIA", "abcdef0123", "hunter2", "ABCDEFGH12345678", "."]
    return "".join(rng.choices(parts, k=rng.randint(0, 40)))


def test_strict_forms(spark):
    rng = random.Random(1)
    texts = {i: made_text(rng) for i in range(3_000)} | {5_000: None, 5_001: ""}
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in texts.items()], "doc_id long, text string, base string, spans int")
    for r in secret_scan.find_secrets(docs.repartition(3)).collect():
        assert [tuple(s) for s in r.base] == strict(texts[r.doc_id] or "")
        assert [s for s in r.spans if s.kind != "entropy"] == r.base
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def test_window_entropies():
    rng = random.Random(2)
    for alphabet in ("ab", string.hexdigits, string.printable):
        text = "".join(rng.choices(alphabet, k=300))
        windows = [Counter(text[at : at + 20]) for at in range(281)]
        expected = [-sum(n / 20 * math.log2(n / 20) for n in counts.values()) for counts in windows]
        assert list(secret_scan.window_entropies(text)) == pytest.approx(expected)


def test_random_strings_are_told_from_harmless_ones():
    rng = random.Random(3)
    found = 0
    for _ in range(500):
        secret = "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        found += bool(secret_scan.random_spans(f"key {secret}, ok", []))
    assert found >= 490
    harmless = [
        "3f2b8c1e-9d4a-4f6e-8b7a-1c2d3e4f5a6b", "src/main/java/com/shop/OrderControllerTest", "chapter-overview-0004_full_copy", "x" * 80,
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "sha256-q83vEjRWeJq83vEjRWeJq83vEjRWeJq83vEjRWeJ0", "31415926535897932384626433832795", "2026-05-11_12-30-59_backup-7",
    ]
    assert [text for text in harmless if secret_scan.random_spans(text, [])] == []
    secret = "q7Zk2LmX9pRt4VbN8sWd1YhC"
    assert secret_scan.random_spans(f"é {secret}.", []) == [(2, 26, "entropy")]
    assert secret_scan.random_spans(secret, [], frozenset([secret])) == []
    assert secret_scan.random_spans(f"token={secret}", [(0, 30, "assign")]) == []


def test_span_columns(spark, scratch):
    text = 'token = "abcdefgh" and q7Zk2LmX9pRt4VbN8sWd1YhC'
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    first, second = queries.secret_spans(spark, scratch).orderBy("doc_id").collect()
    assert (first.n_assign, first.n_access, first.n_hex, first.spans) == (1, 0, 0, "assign:0:17,entropy:23:47")
    assert (second.n_assign, second.spans) == (0, "")
    assert second.base_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
