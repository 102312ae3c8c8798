"""Prepare a corpus for training: language, toxicity, near duplicates, packing.

Each stage takes the documents that the one before kept.  Run it with
``run(spark, folder)``, where the folder holds ``documents.parquet`` (``doc_id``,
``text``, ``lang``, ``source`` and any others) and ``labels.parquet`` (``doc_id``,
``toxic``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekeep.llm.language import identify_languages
from tunekeep.llm.packing import pack_documents
from tunekeep.llm.similar_texts import similar_documents
from tunekeep.llm.toxicity import text_terms, toxicity_scores, train
from tunekeep.llm.word_tokens import tokenizer_file
from tunekeep.operators.staging import staged


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for those whose ``doc_id`` is rejected; rows without an id stay."""
    return docs.join(rejected.filter("doc_id is not null").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text shows no language: no letters, or letters in no usual order.

    Null and empty texts show none.  Repeated rows share their fate, as do rows of the same id.
    """
    texts = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"),
                        F.col("source").alias("host"), F.lit(None).cast("string").alias("suffix"))
    return without(docs, identify_languages(texts).filter("language is null").withColumnRenamed("id", "doc_id"))


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a toxicity score of one half or more.

    A null or empty text scores as the average one.  Rows of the same id go if one of them scores so.
    """
    terms = staged(text_terms(docs), "terms")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return without(docs, toxicity_scores(terms, train(terms, labels)).filter("score >= 0.5"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80% of its 5-word shingles.

    Repeated rows of the same id and text leave one.  Texts without words stay, as do rows without an id.
    """
    links = similar_documents(docs, size=5, percent=80)
    kept = without(docs, links.filter("doc_id != component_id"))
    # Longer than any column of the documents, so it replaces none.
    key = "_".join([*docs.columns, "text_key"])
    return kept.withColumn(key, F.xxhash64("text")).dropDuplicates(["doc_id", key]).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 4096; a null or empty text has its end token only."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
