import os

import corpus_pipeline
from tests.conftest import DATA_ROOT
from tunekeep.llm.similar_texts import similar_documents


def test_each_stage_keeps_whole_documents(spark):
    folder = os.path.join(DATA_ROOT, "sf0.001")
    docs = source = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.schema == source.schema
        assert 0.5 * docs.count() <= kept.count() <= docs.count()
        assert kept.exceptAll(docs).count() == 0, name
        docs = kept
    assert similar_documents(docs, 5, 80).filter("n_links > 0").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_empty_documents(spark):
    folder = os.path.join(DATA_ROOT, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
