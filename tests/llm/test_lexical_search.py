import math
import random
import re

from tunekeep.llm import lexical_search
from tunekeep.llm.lexical_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, items, k):
    bags = [(doc, terms(text)) for doc, text in docs]
    bags = [(doc, bag) for doc, bag in bags if bag]
    total, length = len(bags), sum(len(bag) for _, bag in bags)
    out = set()
    for item, text in items:
        scores = []
        for doc, bag in bags:
            m = 100 - 75 + (75 * len(bag) * total) // length
            score = 0
            for term in terms(text):
                df = sum(term in other for _, other in bags)
                tf = bag.count(term)
                score += math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_search_equals_scoring_every_document(spark, monkeypatch):
    # Small enough for several passes over the documents and several blocks of classes.
    monkeypatch.setattr(lexical_search, "ITEM_CHARACTERS", 300)
    monkeypatch.setattr(lexical_search, "AT_ONCE", 200)
    draw = random.Random(4)
    words = ["the", "The", "ÄRGER", "ärger", "naïve", "x1", "42", "İ", "don't", "a_b", "日本", "\x7fend", "rare"] + [f"w{k}" for k in range(30)]
    docs = [(k, draw.choice(" \n-").join(draw.choices(words, k=draw.randrange(1, 12)))) for k in range(120)]
    # Copies that tie, odd texts and a long one.
    docs += [(200 + k, docs[k % 3][1]) for k in range(40)] + [(300, None), (301, ""), (302, "?!"), (303, "rare " * 400_000)]
    items = [(k, " ".join(draw.choices(words, k=8))) for k in range(12)] + [(50, None), (51, "unseen"), (52, docs[0][1])]
    got = ranked_documents(spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, n int"),
                           spark.createDataFrame([(k, t, 1) for k, t in items], "item_id long, text string, rank int"), k=7).collect()
    assert {tuple(r) for r in got} == plain_search(docs[:-1] + [(303, docs[-1][1])], items, 7)
    assert len(got) == len(set(got))


def test_empty_tables_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (1, "a"), (1, "b")], "item_id long, text string")
    assert [(r.item_id, r.doc_id) for r in ranked_documents(docs, items).collect()] == [(1, 1)]
    assert ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_documents(docs, items.limit(0)).count() == 0
