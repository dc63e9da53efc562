"""From raw documents to packed training sequences.

The stages run one after the other; each result is kept as a table, which the next one reads.
All but the last return the columns of ``documents``. Rows are told apart by their place in
the stage's input, so repeated or missing ids do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import language, mixing, packing, personal_data, similarity_join
from clicktrail.llm.queries import tokenizer_file
from clicktrail.llm.tables import bounded_batches, corpus_table, numbered, stored


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters, or with less than half in known languages."""
    bounded_batches(spark)
    return language.in_known_language(docs, language.fit_languages(docs))


def _numbered(docs: DataFrame) -> DataFrame:
    """Each document as the struct ``doc``, which keeps its columns apart from others, and its number ``row``."""
    return numbered(docs.select(F.struct("*").alias("doc")), "row", "numbered-documents")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each class of at least 80% shingle similarity."""
    bounded_batches(spark)
    rows = _numbered(docs)
    classes = similarity_join.similarity_classes(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    # The later copies are far fewer than the documents that stay.
    copies = stored(classes.where("doc_id != component_id").select(F.col("doc_id").alias("row")), "later-copies")
    return rows.join(copies, "row", "left_anti").select("doc.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by its kind."""
    text = personal_data.redacted(F.col("text"), personal_data.fit_spans(spark))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes whole documents by the target weights of their sources: some not at all, some repeatedly.

    Packing orders the result: every stretch of its sequences holds the sources by their weights.
    """
    rows = _numbered(docs)
    placed, targets = mixing.place_documents(rows.select(F.col("row").alias("doc_id"), "doc.text", "doc.source"))
    copies = stored(mixing.whole_copies(mixing.mix(placed, targets)).withColumnRenamed("doc_id", "row"), "copies-taken")
    # The copies grow with the documents, so they are never broadcast.
    return rows.join(copies.hint("merge"), "row").select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in sequences of 4096 tokens, which ``packing.token_sequences`` puts together."""
    bounded_batches(spark)
    return packing.pack(docs, tokenizer_file(), keep_ids=True)


STAGES = [
    ("language", known_languages),
    ("near-copies", without_near_copies),
    ("personal-data", without_personal_data),
    ("mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
