"""The operators applied to a folder of corpus tables: one function of (spark, folder) each."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import fingerprints, language, mixing, packing, personal_data, quality_model, quality_rules, repeated_passages, secret_scan, similarity_join, web_archive
from clicktrail.llm.tables import corpus_table
from clicktrail.session import fresh_dir


def held_out(folds: int, fold: int) -> Column:
    """A fixed fraction of the documents, by id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack(corpus_table(spark, folder, "documents"), tokenizer_file())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality of every document, learned from two thirds of the labels."""
    docs = corpus_table(spark, folder, "documents")
    labels = corpus_table(spark, folder, "labels").where(~held_out(3, 1))
    scores = quality_model.score_quality(docs, quality_model.fit_quality(docs, labels))
    return scores.select(
        "doc_id", F.coalesce(held_out(3, 1), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to deduplicated web archives and read back."""
    path = fresh_dir(spark, "archives")
    web_archive.write_archives(corpus_table(spark, folder, "pages"), path, "2026-05-11T00:00:00Z")
    return web_archive.resolve_revisits(web_archive.read_archives(spark, path))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes from every document, and where it begins in the mix."""
    placed, targets = mixing.place_documents(corpus_table(spark, folder, "documents"))
    taken = mixing.words_taken(placed, mixing.mix(placed, targets))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "slot")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.apply_rules(corpus_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learned from three quarters of the labelled ones."""
    docs = corpus_table(spark, folder, "documents")
    model = language.fit_languages(docs.where(~held_out(4, 2)))
    found = language.identify_languages(docs, model)
    return found.withColumn("held_out", F.coalesce(held_out(4, 2), F.lit(False))).select(
        "doc_id", "held_out", "lang_pred", "score", "languages"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in every document."""
    docs = corpus_table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_spans(spark))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_PATTERNS]
    base, spans = (personal_data.span_list(F.col(name)) for name in ("base", "spans"))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), spans.alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets in every document."""
    found = secret_scan.find_secrets(corpus_table(spark, folder, "documents"))
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in secret_scan.STRICT_KINDS]
    base, spans = (personal_data.span_list(F.col(name)) for name in ("base", "spans"))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), spans.alias("spans"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and their likeness."""
    found = fingerprints.successor_likeness(corpus_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("sketch")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_sketch")).alias("edited_fingerprint"), "near_edited", "near_next",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least 80% of their five-word shingles."""
    return similarity_join.similarity_classes(corpus_table(spark, folder, "documents"))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere too."""
    left = repeated_passages.remove_repeats(corpus_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
