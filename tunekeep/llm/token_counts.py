"""Exact token statistics of a corpus for every context limit, from one histogram of lengths."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunekeep.llm.word_tokens import tokenizer_file, word_encoder


def length_histogram(docs: DataFrame, tokenizer: str, text_column: str = "text") -> DataFrame:
    """``length`` (tokens of a document) and ``documents`` of that length.

    ``tokenizer`` is the text of a tokenizer file.  Every row counts, repeated
    ones too; a null or empty text has length 0.
    """
    def count(batches):
        encoder = word_encoder(tokenizer)
        lengths = Counter()
        for batch in batches:
            for at in range(0, len(batch), 256):
                lengths.update(len(x) // 4 for x in encoder.encode(batch.column(0)[at:at + 256].to_pylist()))
        yield pa.RecordBatch.from_arrays([pa.array(lengths.keys(), pa.int64()),
                                          pa.array(lengths.values(), pa.int64())], names=["length", "documents"])

    return (docs.select(text_column).mapInArrow(count, "length long, documents long")
            .groupBy("length").agg(F.sum("documents").alias("documents")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What a context limit of each occurring length keeps.

    ``documents`` have exactly ``length`` tokens; ``documents_longer`` and
    ``tokens_longer`` exceed it (suffix sums); ``truncated_tokens`` remain if
    every document is cut to the limit; ``quantile`` is the share of documents
    that fit whole.  For a limit x between two rows, take the row of the next
    smaller length: its truncated tokens + (x - length) * documents_longer.

    The histogram has one row per distinct length, so its size depends on the
    longest document only, not on the number of documents.
    """
    longer = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    tokens = F.col("length") * F.col("documents")
    suffix = histogram.select(
        "length", "documents",
        F.coalesce(F.sum("documents").over(longer), F.lit(0)).alias("documents_longer"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("tokens_longer"),
        F.sum("documents").over(everything).alias("total_documents"),
        F.sum(tokens).over(everything).alias("total_tokens"))
    return suffix.withColumns({
        "truncated_tokens": F.expr("total_tokens - tokens_longer + length * documents_longer"),
        "quantile": F.expr("1 - documents_longer / total_documents")})


def document_token_counts(spark, base_dir: str) -> DataFrame:
    """Token statistics of the ``documents`` table for every context limit."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return context_limits(length_histogram(docs, tokenizer_file("word_bpe_49k.json")))
