"""Review sheets and the reports built from them (made-up keys and names)."""

import datetime as dt

from tunekeep.config import ALBUMPAGE, SINGLEPAGE
from tunekeep.plans import curation
from tunekeep.sources.schemas import SHEET_ROWS
from tunekeep.sources.sheets import rejected_rows, sheet_table


def test_ragged_rows_pad_with_null(spark):
    rows = spark.createDataFrame([("s", 0, ["a", "b", "c"]), ("s", 1, ["1"]),
                                  ("s", 2, ["2", "", "x"]), ("s", 3, []),
                                  ("s", 4, ["1", "2", "3", "4"])], SHEET_ROWS)
    got = sorted(tuple(r) for r in sheet_table(rows, "s", ["a", "b", "c"]).collect())
    assert got == [(1, "1", None, None), (2, "2", "", "x"), (3, None, None, None)]
    rej = [tuple(r)[:4] for r in rejected_rows(rows).collect()]
    assert rej == [("s", 4, 4, 3)]


def single(*cells_rows):
    rows = [("singlepage", 0, list(SINGLEPAGE.columns))]
    rows += [("singlepage", i, list(c)) for i, c in enumerate(cells_rows, start=1)]
    return rows


def test_track_reports_keep_exact_keys(spark, make_catalog):
    base = make_catalog(
        sheet_rows=single(["T1"], ["T1"], [""], [], ["TrackId"], ["t1"], ["T1 "], ["T9"]),
        tracks=[("T1", "one", "x", "la\nla", '{"wiki_url":"u","wiki":{"brief":"b"}}', 0),
                ("T2", "two", "x", None, None, 1)])
    wiki = [tuple(r) for r in curation.track_wiki_report(spark, base).collect()]
    assert wiki == [("T1", "one", "x", "u", "b")]
    lyr = [tuple(r) for r in curation.track_lyrics_report(spark, base).collect()]
    assert lyr == [("T1", "one", "x", "la\nla")]
    unknown = sorted(tuple(r) for r in curation.sheet_unknown_keys(spark, base).collect())
    assert unknown == [("singlepage", 6, "t1"), ("singlepage", 7, "T1 "),
                       ("singlepage", 8, "T9")]


def image_row(artist, status, url):
    return ["", "", "", artist, status, url]


def test_image_tasks_and_failed_report(spark, make_catalog):
    action = "T4XK9QZB2M7WLC1RVN8JHD5PYE3AGS06"
    day = dt.datetime(2021, 3, 15, 10)
    base = make_catalog(
        sheet_rows=single(image_row("R1", "missing", "u"), image_row("R1", "missing", "u"),
                          image_row("R2", "ok", "u"), image_row("R3", "missing", ""),
                          image_row("R4", "Missing", "u"), image_row("Artist_UUID", "missing", "u")),
        artists=[("R1", "Artist One", "img1"), ("R2", "Artist Two", None)],
        crawlingtasks=[("K1", action, "R1", '{"url":"old"}', 99, "incomplete", day),
                       ("K2", action, "R1", None, 99, "incomplete", day - dt.timedelta(days=1)),
                       ("K3", action, "R1", None, 99, "complete", day),
                       ("K4", "other", "R1", None, 99, "incomplete", day),
                       ("K5", action, "R1", "{bad", 99, "incomplete",
                        dt.datetime(2021, 3, 15, 23, 59, 59, 999999))])
    tasks = curation.image_crawl_tasks_singlepage(spark, base).collect()
    assert [t.row_pos for t in sorted(tasks, key=lambda t: t.row_pos)] == [1, 2]
    assert len({t.id for t in tasks}) == 2
    report = sorted(tuple(r) for r in curation.failed_image_report_singlepage(spark, base)
                    .collect())
    assert report == [("K1", "Artist One", "R1", "old", "incomplete", "img1"),
                      ("K5", "Artist One", "R1", None, "incomplete", "img1")]
    empty = curation.failed_image_report_albumpage(spark, base).collect()
    assert [tuple(r) for r in empty] == [(None, "All artist images uploaded", None, None, None,
                                          None)]
    unknown = curation.image_requests_unknown_artists(spark, base).collect()
    assert unknown == []
    assert ALBUMPAGE.status_column == "A12"
