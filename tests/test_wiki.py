"""Wiki review: hand cases and the fold against a sequential replay of the edits."""

import json
import random

from tunekeep.config import SINGLEPAGE
from tunekeep.plans import curation
from tunekeep.sources.schemas import SHEET_ROWS, TRACKS

HEADER = list(SINGLEPAGE.columns)


def sheet(spark, reviews):
    """Sheet rows from (id, memo, url, content) reviews, trailing NULL cells dropped."""
    rows = [("singlepage", 0, HEADER)]
    for pos, (key, memo, url, content) in enumerate(reviews, start=1):
        cells = ["", "", "", "", "", "", key, memo, url, content]
        while cells and cells[-1] is None:
            cells.pop()
        rows.append(("singlepage", pos, cells))
    return spark.createDataFrame(rows, SHEET_ROWS)


def tracks(spark, docs):
    return spark.createDataFrame([(k, "t", "a", None, d, 1) for k, d in docs.items()], TRACKS)


def replay(doc, edits):
    """Apply eligible edits one by one, as the statements would."""
    if doc is not None:
        try:
            d = json.loads(doc)
        except ValueError:
            return doc
        if not isinstance(d, dict):
            return doc
    else:
        d = None
    for memo, url, content in edits:
        if d is not None:
            d.pop("wiki", None)
            if "wiki_url" in d:
                d["wiki_url"] = "not ok"
        if memo == "added":
            d = {} if d is None else d
            d["wiki"] = {"brief": content}
            d["wiki_url"] = url
    return None if d is None else json.dumps(d, sort_keys=True)


def canonical(text):
    """JSON objects in a canonical spelling; any other text as it is."""
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return text
    return json.dumps(value, sort_keys=True) if isinstance(value, dict) else text


def run(spark, docs, reviews):
    out = curation.wiki_update(sheet(spark, reviews), tracks(spark, docs), SINGLEPAGE, "id")
    return {r.id: (canonical(r.info), r.wiki_url, r.wiki_brief) for r in out.collect()}


def test_hand_cases(spark):
    docs = {"T1": None, "T2": '{"k":3,"wiki":{"x":1}}', "T3": '{"wiki":{"brief":"b"},"wiki_url":"u"}',
            "T4": '{"k":1}', "T5": None, "T6": None, "T7": '{"wiki_url":"u"}',
            "T8": '{"wiki_url":"u"}'}
    reviews = [("T1", "added", "u", 'it\'s "x"'), ("T2", "added", "u", "b"),
               ("T3", "not ok", "", ""), ("T4", "not ok", "u", "b"), ("T5", "not ok", "u", "b"),
               ("T6", "added", "u", "b"), ("T6", "not ok", "u", "b"),
               ("T7", "not ok", None, None), ("T8", "added", "v", None)]
    got = run(spark, docs, reviews)
    assert got["T1"] == (json.dumps({"wiki": {"brief": 'it\'s "x"'}, "wiki_url": "u"},
                                    sort_keys=True), "u", 'it\'s "x"')
    assert got["T2"][0] == json.dumps({"k": 3, "wiki": {"brief": "b"}, "wiki_url": "u"},
                                      sort_keys=True)
    assert got["T3"] == ('{"wiki_url": "not ok"}', "not ok", None)
    assert got["T4"][0] == '{"k": 1}'
    assert got["T5"] == (None, None, None)
    assert got["T6"] == ('{"wiki_url": "not ok"}', "not ok", None)
    assert "T7" not in got and "T8" not in got


def test_labels(spark):
    reviews = [("T1", "added", "u", "c"), ("T2", "not ok", None, None), ("T3", "Added", "u", "c"),
               ("T4", "added ", "u", "c"), ("T5", "added", "u", None), ("T6", None, "u", "c"),
               ("T7", "not ok", "", "")]
    out = {r.row_pos: (r.label, r.eligible)
           for r in curation.review_labels(sheet(spark, reviews), SINGLEPAGE).collect()}
    assert out == {1: ("wiki added", True), 2: ("remove wiki", False), 3: (None, False),
                   4: (None, False), 5: (None, False), 6: (None, False), 7: ("remove wiki", True)}


def test_fold_equals_sequential_replay(spark):
    rng = random.Random(7)
    starts = [None, "{}", '{"k":1}', '{"wiki_url":"old"}', '{"wiki":{"brief":"b","x":1}}',
              '{"k":2,"wiki":"text","wiki_url":"old"}', "[]", '{"wiki_url": null}', "{bad"]
    memos = ["added", "not ok", "ok", "Added", None]
    docs, reviews, per_key = {}, [], {}
    for i in range(300):
        key = f"T{i}"
        docs[key] = rng.choice(starts)
        for _ in range(rng.randint(1, 4)):
            memo = rng.choice(memos)
            url = rng.choice(["u1", "", None, "u2"])
            content = rng.choice(["c1", "", None, "c2 'q'"])
            reviews.append((key, memo, url, content))
    rng.shuffle(reviews)
    for key, memo, url, content in reviews:
        if memo in ("added", "not ok") and url is not None and content is not None:
            per_key.setdefault(key, []).append((memo, url, content))
    got = run(spark, docs, reviews)
    assert set(got) == set(per_key)
    for key, edits in per_key.items():
        want = canonical(replay(docs[key], edits))
        assert got[key][0] == want, (key, docs[key], edits)


def test_change_set_steps(spark):
    reviews = [("T1", "added", "u", "c"), ("T2", "not ok", "u", "c"), ("T3", "ok", "u", "c")]
    rows = [tuple(r) for r in curation.change_set(sheet(spark, reviews), SINGLEPAGE)
            .orderBy("row_pos", "step").collect()]
    assert rows == [(1, 1, "T1", "clear_wiki", None, None), (1, 2, "T1", "set_wiki", "u", "c"),
                    (2, 1, "T2", "clear_wiki", None, None)]


def test_updated_snapshot_changes_only_edited_rows(spark):
    docs = {"T1": None, "T2": '{"k":1}'}
    base = tracks(spark, docs)
    upd = curation.wiki_update(sheet(spark, [("T1", "added", "u", "c")]), base, SINGLEPAGE, "id")
    snap = {r.id: r.info for r in curation.updated_snapshot(base, upd, "id").collect()}
    assert json.loads(snap["T1"]) == {"wiki": {"brief": "c"}, "wiki_url": "u"}
    assert snap["T2"] == '{"k":1}'
