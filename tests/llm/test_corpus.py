"""The corpus operators against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import json
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from clicktrail.llm import fingerprints, language, mixing, packing, personal_data, quality_model, quality_rules
from clicktrail.llm import repeated_passages, similarity_join, web_archive
from clicktrail.llm.queries import tokenizer_file

# Column names that the operators also use inside; they must not disturb them.
SCHEMA = "doc_id long, text string, source string, lang string, rank long, node long, size long, mark string, `range` int"


def sample(seed: int, n: int = 60) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(3_000)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 40, 90, 200]))) for _ in range(n)]
    near = texts[1].split()
    near[len(near) // 2] = "Changed"
    passage = " ".join(rng.choices(words, k=60))
    return [*texts, texts[1], " ".join(near), texts[0] + " " + passage, passage + "\n" + texts[2], "", " \t\n", "é" * 300, "ab " * 400, texts[5] * 30]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 4}" if i % 7 else None, None, 1, 2, 3, "x", 4) for i, t in enumerate(sample(1))]
    rows += [(1000, None, None, None, None, None, None, None, None), (1001, "tie", "s0", None, 1, 1, 1, "", 1), (1001, "tie", "s0", None, 1, 1, 1, "", 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_round_trip(docs, texts, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_file())
    rows = packing.pack(docs, tokenizer_file(), max_tokens=256).collect()
    expected = Counter()
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for at in range(0, len(ids), 256):
            expected[doc_id, at, len(ids[at : at + 256]), zlib.crc32(np.array(ids[at : at + 256], "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32) for r in rows) == expected
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= -(-sum(r.length for r in rows) // 256) + 1
    assert packing.pack(nothing, tokenizer_file()).count() == 0


def test_word_encoder_needs_no_shortcut(texts):
    from clicktrail.llm.word_encoder import WordEncoder

    config = json.loads(tokenizer_file())
    quick, plain = WordEncoder(tokenizer_file()), WordEncoder(tokenizer_file())
    plain.merge = None
    assert config and quick.merge
    for text in [t for _, t in texts] + ["It's Ünï-cödé №5, don't! ΣΑΣ ½ <|endoftext|> a b"]:
        assert quick.encode(text) == plain.encode(text)


def shingles(text: str) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_similar_documents(docs, texts, nothing):
    sets = [(i, shingles(t)) for i, t in texts]
    component = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    got = Counter(map(tuple, similarity_join.similarity_classes(docs).collect()))
    assert got == Counter((i, len(s), component[i]) for i, s in sets)
    assert similarity_join.similarity_classes(nothing).count() == 0


def test_links_found_beyond_the_pivot():
    rng = np.random.default_rng(3)
    base = np.unique(rng.integers(0, 2**63, 200, dtype=np.uint64))
    sets = [np.unique(np.append(rng.choice(base, 175 + i, replace=False), rng.integers(0, 2**63, i // 2, dtype=np.uint64))) for i in range(25)]
    found = {tuple(sorted(x)) for x in similarity_join.links_beyond_pivot(base, sets, list(range(25)), 80)}
    expected = {(i, j) for j in range(25) for i in range(j) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))}
    assert found == expected and 0 < len(expected) < 300


@pytest.mark.parametrize("block", [2_000, 7])
def test_sets_meet_once_in_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(similarity_join, "BLOCK_SETS", block)
    made = [(pivot, node, b"", node % 3 > 0) for pivot in (1, 2) for node in range(30)] + [(3, 1, b"", True), (4, 1, b"", False), (4, 2, b"", False)]
    members = spark.createDataFrame(made, "pivot long, node long, summary binary, open boolean")
    rows = similarity_join._in_blocks(members, "summary").collect()
    met = Counter((a.pivot, a.node, b.node) for a in rows if a.asks for b in rows if b.shown and (a.pivot, a.block) == (b.pivot, b.block))
    assert met == Counter((pivot, a, b) for pivot in (1, 2) for a in range(30) if a % 3 for b in range(30))
    assert max(Counter((r.pivot, r.block, r.node) for r in rows).values()) == 1


@pytest.mark.parametrize("crowd", [1, 10_000])
def test_repeated_passages(docs, texts, nothing, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    data = [(i, t.encode()) for i, t in texts]
    seen = Counter(d[k : k + 200] for _, d in data for k in range(len(d) - 199))
    expected = Counter()
    for i, d in data:
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - 199):
            if seen[d[k : k + 200]] > 1:
                gone[k : k + 200] = True
        runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        expected[i, len(d), int(gone.sum()), runs, np.frombuffer(d, np.uint8)[~gone].tobytes()] += 1
    got = repeated_passages.remove_repeats(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == expected
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_fingerprints(docs, texts, nothing):
    got = fingerprints.successor_likeness(docs).collect()
    assert len(got) == len(texts) and all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    ordered = sorted({i: t for i, t in texts}.items())
    following = dict(zip([i for i, _ in ordered], [t for _, t in ordered[1:] + ordered[:1]], strict=True))
    for r in got:
        text = dict(texts)[r.doc_id]
        if r.doc_id < 1001:  # the repeated row follows itself once
            edited = text[: len(text) - len(text) // 2] + following[r.doc_id][: len(text) // 2]
            assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert fingerprints.successor_likeness(nothing).count() == 0


def test_likeness_of_short_texts(spark):
    rng = random.Random(5)
    pairs = []
    for i in range(400):
        words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(10 + i % 71)]
        cut = rng.randint(len(words) // 2, len(words))
        pairs.append((" ".join(words), " ".join(words[:cut] + ["other"] * (len(words) - cut))))
    made = spark.createDataFrame(pairs, "a string, b string")
    got = made.select("a", "b", fingerprints.containment(fingerprints.sketch(made.a), fingerprints.sketch(made.b)).alias("near")).collect()
    for r in got:
        a, b = ({tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in (r.a.split(), r.b.split()))
        assert r.near == pytest.approx(len(a & b) / min(len(a), len(b)))


def test_personal_data(spark):
    # Made-up personal data, and look-alikes that must stay.
    lines = [
        "mail a.b@c.example.com, x@y.z@q.r! no@dot", "at 10.0.0.255 or 10.0.0.256 or 1.2.3.4.5.6.7.8", "card 4111 1111 1111 1111 not 4111 1111 1111 1112",
        "ring +1 (603) 555-8791 now +12 3", 'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" é', "plain words only", "", None, "9" * 50_000, "a" * 50_000 + "@",
    ]
    model = personal_data.fit_spans(spark, rows=1_500)
    made = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in personal_data.find_personal_data(made, model).collect()}
    assert found[0] == [("email", "a.b@c.example.com"), ("email", "x@y.z")]
    assert found[1] == [("ip", "10.0.0.255"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert found[2] == [("card", "4111 1111 1111 1111")]
    assert found[3] == [("phone", "+1 (603) 555-8791")]
    assert [kind for kind, _ in found[4]] == ["secret"]
    assert not any(found[i] for i in range(5, 10))
    clean = [r[0] for r in made.orderBy("doc_id").select(personal_data.redacted(made.text, model)).collect()]
    assert clean[3] == "ring [PHONE] now +12 3" and clean[5:] == lines[5:]


def test_rules(docs, texts, nothing):
    for r in quality_rules.apply_rules(docs).collect():
        text = dict(texts)[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {k + d for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (r.n_dup_lines, r.n_symbols) == (len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (r.base_failed and r.kept)
    assert quality_rules.apply_rules(nothing).count() == 0


def test_mix_meets_its_targets(docs, texts, nothing):
    placed, targets = mixing.place_documents(docs)
    rows = mixing.words_taken(placed, mixing.mix(placed, targets, block_words=64)).collect()
    assert len(rows) == len(texts)
    by_source = {}
    for r in rows:
        assert r.taken <= 3 * r.size and (r.slot is None) == (r.taken == 0)
        by_source.setdefault((r.source, r.target), []).append(r.taken)
    assert all(abs(sum(taken) - target) <= 1 for (_, target), taken in by_source.items())
    assert mixing.source_targets([10, 1000, 1000]) == pytest.approx([30, 792, 1188])
    assert mixing.place_documents(nothing)[1] == []


def test_archives_round_trip(spark, scratch):
    # Made-up pages; one payload looks like a record of its own.
    html = ["<p>a</p>", "<p>a</p>", "", None, "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n", "é\r\n\r\n" * 5_000, "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\n", h) for i, h in enumerate(html)] + [(None, None, "<p>a</p>")], "page_id long, url string, html string")
    web_archive.write_archives(pages.repartition(3), f"{scratch}/archives", "2026-01-01T00:00:00Z")
    got = web_archive.resolve_revisits(web_archive.read_archives(spark, f"{scratch}/archives")).collect()
    first = {0: 0, 1: 0, 6: 0, 2: 2, 3: 2, None: 0}
    assert len(got) == len(html) + 1
    for r in got:
        payload = ((html[r.page_id] if r.page_id is not None else "<p>a</p>") or "").encode()
        original = first.get(r.page_id, r.page_id)
        assert r.payload_bytes == len(payload)
        assert (r.record_type, r.refers_to) == (("response", None) if original == r.page_id else ("revisit", original))


def test_learned_models(spark):
    rng = random.Random(2)
    rows = []
    for i in range(240):
        lang, syllables = [("en", ["the", "ing", "wh"]), ("de", ["sch", "ung", "ß"])][i % 2]
        words = ["".join(rng.choices(syllables, k=3)) for _ in range(40)]
        good = i % 3 > 0
        rows.append((i, " ".join(words) if good else " ".join(w + "$$" for w in words), lang, int(good)))
    made = spark.createDataFrame([*rows, (900, None, "en", 1), (901, "12 !", None, None), (902, "", "de", 0)], "doc_id long, text string, lang string, quality int")
    known = language.fit_languages(made.where("doc_id % 4 != 2"))
    found = {r.doc_id: r for r in language.identify_languages(made, known).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows)
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert language.in_known_language(made, known).count() == len(rows)
    model = quality_model.fit_quality(made, made.where("doc_id % 5 != 1"))
    scores = {r.doc_id: r.score for r in quality_model.score_quality(made, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(good) for i, _, _, good in rows]) > 0.95
    assert all(0 <= s <= 1 for s in scores.values())
    empty = made.limit(0)
    assert language.identify_languages(made, language.fit_languages(empty)).where("lang_pred != 'und'").count() == 0
    assert quality_model.score_quality(empty, quality_model.fit_quality(empty, empty)).count() == 0


def test_texts_in_several_known_languages_stay(spark):
    rng = random.Random(7)
    syllables = {"en": ["the", "ing", "wh"], "de": ["sch", "ung", "ß"], "fr": ["eau", "que", "ç"], "pl": ["prz", "ów", "ł"]}

    def text(lang: str, n: int) -> str:
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))

    labelled = spark.createDataFrame([(i, text(lang, 40), lang) for i, lang in enumerate([*syllables] * 60)], "doc_id long, text string, lang string")
    known = language.fit_languages(labelled)
    mixed = [" ".join(text(lang, 120 // n) for lang in rng.sample([*syllables], n)) for n in [2, 3] * 20]
    # Made-up words of no known language, alone and as most of a text.
    strange = ["".join(rng.choices("bcdfjkmvxyz", k=7)) for _ in range(90)]
    rows = [*enumerate(mixed), (100, " ".join(strange)), (101, " ".join([text("en", 30), *strange])), (102, " ".join([text("en", 60), *strange[:30]]))]
    kept = language.in_known_language(spark.createDataFrame(rows, "doc_id long, text string"), known)
    assert sorted(r.doc_id for r in kept.collect()) == [*range(len(mixed)), 102]
