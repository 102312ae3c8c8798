import random
import re

from tunekeep.llm import similar_texts
from tunekeep.llm.similar_texts import similar_documents

SCHEMA = "doc_id long, text string, id int, part string, n double"


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + size]) for k in range(max(len(words) - size, 0) + 1)} if words else set()


def brute_force(rows, size, percent):
    """Set size, links and component of each row of distinct ids."""
    sets = {doc_id: shingle_set(text, size) for doc_id, text in rows}
    linked = {a: {b for b in sets if b != a and sets[a] and
                  100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])} for a in sets}
    out = {}
    for start in sets:
        reached, ahead = {start}, [start]
        while ahead:
            fresh = linked[ahead.pop()] - reached
            reached |= fresh
            ahead.extend(fresh)
        out[start] = (len(sets[start]), len(linked[start]), min(reached))
    return out


def made_up_documents():
    """Texts with copies, near copies at every distance, short ones and odd ones."""
    draw = random.Random(4)
    vocabulary = [f"w{k}" for k in range(400)]
    texts = [None, "", " \n\t ", "one", "ONE", "one two", "Straße ÄRGER straße", "a b c d", "a b c d e"]
    for _ in range(12):
        base = draw.choices(vocabulary, k=draw.choice([30, 80, 200]))
        texts += [" ".join(base), " ".join(base).upper(), "\n".join(base)]
        for edits in range(1, 8):
            changed = list(base)
            for _ in range(edits):
                changed[draw.randrange(len(changed))] = draw.choice(vocabulary)
            texts.append(" ".join(changed))
    texts.append(" ".join(draw.choices(vocabulary, k=60_000)))
    draw.shuffle(texts)
    return [(7 * k + 3, text) for k, text in enumerate(texts)]


def test_links_equal_brute_force(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(*row, 1, "x", 0.5) for row in rows], SCHEMA)
    for size, percent in ((4, 85), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.n_links, r.component_id)
               for r in similar_documents(docs, size, percent).collect()}
        assert got == brute_force(rows, size, percent)


def test_repeated_ids_missing_ids_and_empty_tables(spark):
    same = "the very same words stand here twice"
    docs = spark.createDataFrame([(5, same), (5, same), (2, same), (None, same), (9, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in similar_documents(docs).collect()), key=str)
    assert got == [(2, 2), (5, 2), (5, 2), (9, 9), (None, None)]
    assert similar_documents(docs.limit(0)).count() == 0


def test_long_near_copies_in_one_block(spark, monkeypatch):
    """Made-up near copies that outgrow one block, wherever their ids place them."""
    monkeypatch.setattr(similar_texts, "BLOCK_SHINGLES", 1000)
    rows = []
    for k in range(8):
        words = [f"t{k}w{n}" for n in range(600)]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join([*words, "end"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.n_links for r in similar_documents(docs).collect()] == [1] * 16
