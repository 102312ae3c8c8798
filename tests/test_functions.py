"""Column helpers on hand-made values."""

import pytest
from pyspark.sql import functions as F

from tunekeep.functions import jsondoc, scoring, sqltext, urls

PREFIX = "https://tube.example/watch?v="


@pytest.mark.parametrize("filename, video_id", [
    ("youtube_AbCdEfGhIjK___x", "AbCdEfGhIjK"),
    ("youtube_CCCCCCCCCCC", "CCCCCCCCCCC"),
    ("youtube_____GGGGGGG___t", "____GGGGGGG"),
    ("youtube_FFF___FFFFF___t", "FFF"),
    ("youtube_DDDDDDDDDDD___é", "DDDDDDDDDDD"),
    ("yt_vid__DDDDDDDDDDD___ừ", "DDDDDDDDDDD"),
    ("youtube____BBBBBBBB", "___BBBBBBBB"),
    ("youtube_EEEEEEEEEEE ", "EEEEEEEEEEE "),
    ("short", ""),
    (None, None),
])
def test_watch_url_from_filename(spark, filename, video_id):
    row = spark.createDataFrame([(filename,)], "f string").select(
        urls.watch_url_from_filename(F.col("f")).alias("u")).first()
    assert row.u == (None if video_id is None else PREFIX + video_id)


def test_youtube_id_is_last_11_characters(spark):
    row = spark.createDataFrame([(PREFIX + "____GGGGGGG",)], "u string").select(
        urls.youtube_id_from_url(F.col("u")).alias("i")).first()
    assert row.i == "____GGGGGGG"


@pytest.mark.parametrize("url, ok", [
    (PREFIX + "AbCdEfGh-_9", True),
    (PREFIX + "AbCdEfGh-_9\n", False),
    (PREFIX + "AbCdEfGh-_", False),
    ("http://tube.example/watch?v=AbCdEfGh-_9", False),
    (PREFIX + "AbCdEfGh-_9&t=30s", False),
    (PREFIX + "AbCdEfGhé_9", False),
])
def test_canonical_watch_url(spark, url, ok):
    row = spark.createDataFrame([(url,)], "u string").select(
        urls.is_canonical_watch_url(F.col("u")).alias("ok")).first()
    assert row.ok is ok


@pytest.mark.parametrize("doc, url, brief, readable", [
    ('{"wiki_url": "u", "wiki": {"brief": "b"}}', "u", "b", True),
    ('{"wiki_url": null, "wiki": {"brief": null}}', None, None, True),
    ('{"wiki_url": "u", "wiki": "plain text"}', "u", None, True),
    ('{"wiki_url": "u", "wiki": {"br', None, None, False),
    ("[]", None, None, False),
    ("null", None, None, False),
    ('{"wiki_url": ["x"], "wiki": {"brief": "\\u00e9\\n"}}', '["x"]', "é\n", True),
    (None, None, None, None),
])
def test_strict_json_reading(spark, doc, url, brief, readable):
    row = spark.createDataFrame([(doc,)], "d string").select(
        jsondoc.text_at(F.col("d"), "$.wiki_url").alias("url"),
        jsondoc.text_at(F.col("d"), "$.wiki.brief").alias("brief"),
        jsondoc.is_object(F.col("d")).alias("readable")).first()
    assert (row.url, row.brief, row.readable) == (url, brief, readable)


@pytest.mark.parametrize("doc, count", [
    ('{"all": 5}', 5), ('{"all": "12"}', 12), ('{"all": "n/a"}', None), ('{"all": null}', None),
    ('{"web": 3}', None), ('"all"', None), ('{"all": -1}', None), ('{"all": 2.5}', None),
    ('{"all": 7', None), (None, None),
])
def test_play_count(spark, doc, count):
    row = spark.createDataFrame([(doc,)], "d string").select(
        scoring.play_count(F.col("d")).alias("c")).first()
    assert row.c == count


@pytest.mark.parametrize("fmt, score", [
    ("A3F09C1D7E2B4856B0C9D1E2F3A4B5C6", 10), ("5E7B1D9C3A2F4E6D8B0A1C3E5F7D9B2A", 9),
    ("C0FFEE12BADA55E5D00DCAFE42F0E1D7", 8), ("FFFF", 7), ("", 6), (None, 6),
])
def test_format_priority(spark, fmt, score):
    from tunekeep.config import PREFERRED_FORMAT_IDS
    row = spark.createDataFrame([(fmt,)], "f string").select(
        scoring.format_priority(F.col("f"), PREFERRED_FORMAT_IDS).alias("p")).first()
    assert row.p == score


def test_insert_if_absent(spark):
    docs = [('{"k": 1}', "t"), ('{"Title": null}', "t"), ("{}", None), (None, "t"),
            ("not json", "t")]
    out = spark.createDataFrame(docs, "d string, t string").select(
        jsondoc.insert_if_absent(F.col("d"), "Title", jsondoc.variant_text(F.col("t")))
        .alias("x")).collect()
    import json
    got = [None if r.x is None or r.x == "not json" else json.loads(r.x) for r in out]
    assert got == [{"k": 1, "Title": "t"}, {"Title": None}, {"Title": None}, None, None]
    assert out[4].x == "not json"


def test_fold_text(spark):
    # Made-up names for the test.
    rows = [("Đêm Mưa",), ("ÉTÉ ",), ("straße",), (None,), ("\uac00\uc694",),
            ("\u1100\u1161\u110b\u116d",)]
    out = [r.f for r in spark.createDataFrame(rows, "t string").select(
        scoring.fold_text(F.col("t")).alias("f")).collect()]
    assert out[:4] == ["đem mua", "ete ", "strasse", None]
    assert out[4] == out[5]  # the same two Hangul syllables, composed and as letters


def test_sql_literal_escapes_everything(spark):
    # Made-up sheet content with quotes, backslashes and line breaks.
    text = "it's \"x\" \\ path\nnext"
    row = spark.createDataFrame([(text,), (None,)], "t string").select(
        sqltext.literal(F.col("t")).alias("l")).collect()
    assert row[0].l == "'it\\'s \\\"x\\\" \\\\ path\\nnext'"
    assert row[1].l == "NULL"
