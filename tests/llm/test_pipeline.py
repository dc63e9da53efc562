"""The stages from raw documents to packed sequences, on small made-up texts with odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from clicktrail.llm import packing
from clicktrail.llm.mixing import source_targets
from clicktrail.llm.tables import stored

# The last columns bear names that the stages use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `row` int, doc string, size int, lettered string, _row int"
SYLLABLES = {"en": ["the", "ing", "wh"], "de": ["sch", "ung", "ö"]}


def made_texts() -> list[tuple[str, str]]:
    rng = random.Random(4)
    texts = []
    for i in range(60):
        lang = ("en", "de")[i % 2]
        texts.append((lang, " ".join("".join(rng.choices(SYLLABLES[lang], k=4)) for _ in range(rng.choice([8, 60, 120])))))
    return texts


def row(doc_id, text, lang, source):
    return (doc_id, text, lang, source, None if text is None else len(text), 1, "x", 2, "y", 3)


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_texts()
    rows = [row(i, text, lang, f"s{i % 3}") for i, (lang, text) in enumerate(texts)]
    near = texts[1][1] + " ung"
    odd = [
        row(100, texts[0][1], "en", "s1"), row(0, texts[0][1], "en", "s0"), row(101, near, None, None), row(None, texts[2][1] + " wh", None, "s0"),
        row(102, None, None, None), row(103, "", "en", "s0"), row(104, "12 !", "en", "s0"),
        row(105, texts[3][1] + " ung@sch.example ung", "de", "s2"), row(106, " ".join(t for _, t in texts[:20]) * 30, None, "s2"),
    ]
    return spark.createDataFrame(rows + odd, SCHEMA).repartition(3)


def test_stages_keep_columns_and_clean_documents(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = stored(stage(spark, docs, ""), name)
        results[name] = docs
        assert name == "packing" or docs.columns == before.columns
    ids = {name: Counter(r.doc_id for r in result.collect()) for name, result in results.items()}
    assert set(range(60)) <= set(ids["language"]) and not {102, 103, 104} & set(ids["language"])
    assert ids["language"][0] == 2
    # One of each group of copies stays.
    assert ids["near-copies"][0] + ids["near-copies"][100] == 1
    assert sum(ids["near-copies"].values()) < sum(ids["language"].values())
    assert ids["personal-data"] == ids["near-copies"]
    private = results["personal-data"].where("text like '%example%'")
    assert private.count() == 0 and results["personal-data"].where("text like '%[EMAIL]%'").count() == 1
    assert results["mix"].where("n_chars != length(text) or length(text) = 0").count() == 0
    assert results["mix"].where("`row` != 1 or doc != 'x' or size != 2 or lettered != 'y' or _row != 3").count() == 0
    pieces = results["packing"].where("piece = 0").count()
    assert pieces == results["mix"].count()


def test_mix_keeps_texts_whole(spark):
    # Many small sources, so that the targets of most end inside a document.
    rng = random.Random(6)
    texts = [" ".join(f"w{i}x{k}" for k in range(rng.randint(5, 200))) for i in range(60)]
    made = spark.createDataFrame([row(i, text, "en", f"s{i % 20:02}") for i, text in enumerate(texts)], SCHEMA)
    mixed = corpus_pipeline.mixed_sources(spark, made, "").collect()
    assert all(r.text == texts[r.doc_id] and r.n_chars == len(r.text) for r in mixed)
    sizes = [[len(text.split()) for text in texts[i::20]] for i in range(20)]
    for i, target in enumerate(source_targets([sum(own) for own in sizes])):
        taken = sum(len(r.text.split()) for r in mixed if r.source == f"s{i:02}")
        assert abs(taken - target) <= max(sizes[i])


def test_result_holds_whole_sequences(spark):
    from tokenizers import Tokenizer

    rng = random.Random(8)
    texts = {i: " ".join(rng.choices(["the", "wh", "ing"], k=(50, 400, 6_000)[i % 3])) for i in range(90)}
    made = spark.createDataFrame([row(i, text, "en", f"s{i % 3}") for i, text in texts.items()], SCHEMA)
    places = stored(corpus_pipeline.packed(spark, made, ""), "places")
    rows = places.collect()
    sequences = {r.sequence_id: r.ids for r in packing.token_sequences(places).collect()}
    assert sum(map(len, sequences.values())) == sum(r.length for r in rows)
    tokenizer = Tokenizer.from_str(corpus_pipeline.tokenizer_file())
    found = {i: [] for i in texts}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        found[r.doc_id] += sequences[r.sequence_id][r.offset : r.offset + r.length]
    assert found == {i: [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for i, text in texts.items()}


def test_every_stretch_of_sequences_meets_the_weights(spark):
    # Sources of very different lengths, with a sixth, a third and half of all words.
    texts = [(f"s{k}", " ".join([f"w{k}"] * size)) for k, size, n in [(0, 1_900, 60), (1, 300, 760), (2, 60, 5_700)] for _ in range(n)]
    made = spark.createDataFrame([row(i, text, "en", source) for i, (source, text) in enumerate(texts)], SCHEMA)
    rows = sorted(corpus_pipeline.packed(spark, made, "").collect(), key=lambda r: r.sequence_id)
    whole, quarter = Counter(), Counter()
    order = {number: k for k, number in enumerate(dict.fromkeys(r.sequence_id for r in rows))}
    for r in rows:
        source = texts[r.doc_id][0]
        whole[source] += r.length
        quarter[source] += r.length * (4 * order[r.sequence_id] < len(order))
    for source, length in whole.items():
        assert abs(quarter[source] / quarter.total() - length / whole.total()) < 0.12


def test_stages_accept_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), name)
        assert docs.count() == 0
