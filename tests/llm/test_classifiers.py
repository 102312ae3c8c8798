import os
import random

import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import DATA_ROOT
from tunekeep.llm.language import identify_languages
from tunekeep.llm.toxicity import maybe_labelled, text_terms, toxicity_scores, train

FILLER = [f"word{k}" for k in range(200)]


def made_up_texts(count, seed):
    """Neutral words; a text is toxic (1) where a made-up insult meets a made-up group."""
    draw, rows = random.Random(seed), []
    for k in range(count):
        insult, group = draw.random() < 0.5, draw.random() < 0.5
        words = draw.choices(FILLER, k=20) + ["blorp"] * insult + ["zanians"] * group
        draw.shuffle(words)
        rows.append((seed * 100_000 + k, " ".join(words), int(insult and group), "x"))
    return rows


def test_toxicity_of_texts_not_learnt_from(spark):
    schema = "doc_id long, text string, toxic int, terms string"
    learnt, held = (spark.createDataFrame(made_up_texts(n, seed), schema) for n, seed in ((3000, 1), (1000, 2)))
    model = train(text_terms(learnt), learnt.select("doc_id", "toxic"))
    scored = toxicity_scores(text_terms(held), model).join(held, "doc_id").collect()
    assert len(scored) == 1000
    assert sum((r.score >= 0.5) == r.toxic for r in scored) >= 980


def test_toxicity_of_labelled_documents(spark):
    """One in five labelled documents is held out."""
    folder = os.path.join(DATA_ROOT, "sf0.1")
    terms = text_terms(spark.read.parquet(f"{folder}/documents.parquet"))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").filter("toxic is not null")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = toxicity_scores(terms, train(terms, labels.filter(~held))).join(labels.filter(held), "doc_id").collect()
    bad, good = ([r.score for r in scored if r.toxic == side] for side in (1, 0))
    assert sum(s >= 0.5 for s in bad) >= 0.88 * len(bad) > 0
    assert sum(s >= 0.5 for s in good) <= 0.01 * len(good)
    assert sum((b > g) + 0.5 * (b == g) for b in bad for g in good) >= 0.98 * len(bad) * len(good)


def test_toxicity_of_odd_rows_and_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "x y"), (3, "y " * 100_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (99, 1)], "doc_id long, toxic int")
    terms = text_terms(docs)
    scores = [r.score for r in toxicity_scores(terms, train(terms, labels)).collect()]
    assert len(scores) == 5 and all(abs(s - 0.5) < 0.01 for s in scores)
    assert toxicity_scores(terms.limit(0), train(terms.limit(0), labels)).count() == 0


def test_terms_of_documents_without_a_label_are_left_out_early(spark):
    terms = spark.range(-50_000, 50_000).selectExpr("id as doc_id", "array(1) as terms")
    labels = spark.range(-50_000, 50_000, 10).selectExpr("id as doc_id", "1 as toxic")
    found = maybe_labelled(terms, labels)
    assert found.join(labels, "doc_id").count() == 10_000
    assert found.count() < 10_500


def test_languages_of_documents(spark):
    docs = spark.read.parquet(os.path.join(DATA_ROOT, "sf0.01", "documents.parquet"))
    texts = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("host"),
                        F.lit(None).cast("string").alias("suffix"), F.lit("x").alias("language"))
    found = identify_languages(texts).join(docs.select(F.col("doc_id").alias("id"), "lang", F.length("text").alias("n")), "id")
    found = found.filter("n > 200 and language is not null").collect()
    assert sum(r.text_language == r.lang for r in found) >= 0.97 * len(found) > 0


def test_evidence_beside_the_text(spark):
    """Made-up texts in two languages that share a word; that word alone follows its host."""
    draw = random.Random(5)
    north, south = ["skog", "fjell", "vann", "hytte", "radio"], ["playa", "monte", "agua", "casa", "radio"]
    rows = [(k, " ".join(draw.choices(words, k=30)), lang, f"{lang}.example", "example")
            for k, (words, lang) in enumerate([(north, "no"), (south, "es")] * 100)]
    rows += [(1000, "radio", None, "no.example", "example"), (1001, "radio", None, "es.example", "example"),
             (1002, None, "no", None, None), (1003, "12 34 !!", "es", "es.example", None),
             (1004, "A.", "no", None, None), (None, "agua " * 50, None, None, None)]
    texts = spark.createDataFrame(rows, "id long, text string, declared string, host string, suffix string")
    got = {r.id: r for r in identify_languages(texts).collect()}
    assert len(got) == len(rows)
    assert all(got[k].language == rows[k][2] for k in range(200))
    assert (got[1000].language, got[1001].language) == ("no", "es")
    assert got[1004].language == "no"
    assert got[1002].language is None and got[1003].language is None and got[None].language == "es"
    assert identify_languages(texts.limit(0)).count() == 0


def test_rare_languages(spark):
    """Made-up texts: 70 small languages beside a dominant one, and one declared by two texts only."""
    draw = random.Random(6)

    def text(first):
        return " ".join("".join(chr(first + draw.randrange(12)) for _ in range(4)) for _ in range(30))

    rows = [(k, text(0x61), "en") for k in range(120_000)]
    rows += [(200_000 + k, text(0x1000 + 64 * (k % 70)), f"q{k % 70:02}") for k in range(7_000)]
    rows += [(300_000 + k, text(0xAC00), "zz") for k in range(2)] + [(300_002, "12 34", "zz")]
    texts = spark.createDataFrame(pd.DataFrame(rows, columns=["id", "text", "declared"])).selectExpr(
        "*", "cast(null as string) host", "cast(null as string) suffix")
    got = {r.id: r.language for r in identify_languages(texts).filter("id >= 200000").collect()}
    assert got == {k: lang if k != 300_002 else None for k, _, lang in rows if k >= 200_000}
