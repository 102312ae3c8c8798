"""Sinks: new destinations, snapshots, batch appends and ordered scripts."""

import pytest

from tunekeep.config import SINGLEPAGE, CurationParams
from tunekeep.plans import curation, scripts
from tunekeep.sinks.files import (append_batch, read_batch, read_batches, write_report,
                                  write_script, write_snapshot)
from tunekeep.sources.schemas import SHEET_ROWS


def test_report_fails_if_destination_exists(spark, sf_dir, tmp_path):
    report = curation.track_wiki_report(spark, sf_dir)
    dest = str(tmp_path / "track_wiki")
    write_report(report, dest)
    back = spark.read.option("header", True).option("escape", '"').option("multiLine", True) \
        .csv(dest)
    assert back.columns == report.columns and back.count() == report.count()
    with pytest.raises(Exception):
        write_report(report, dest)


def test_snapshot_never_overwrites_input(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "x int")
    src = str(tmp_path / "t")
    with pytest.raises(ValueError):
        write_snapshot(df, src, source_path=src)


def test_batch_append_replaces_only_its_batch(spark, tmp_path):
    schema = "x int"
    table = str(tmp_path / "table")
    append_batch(spark.createDataFrame([(1,), (2,)], schema), table, "r1")
    append_batch(spark.createDataFrame([(3,)], schema), table, "r2")
    append_batch(spark.createDataFrame([(1,), (2,)], schema), table, "r1")
    st = spark.createDataFrame([], schema).schema
    assert sorted(r.x for r in read_batches(spark, table, st).collect()) == [1, 2, 3]
    assert sorted(r.x for r in read_batches(spark, table, st, exclude_run="r1").collect()) == [3]
    assert sorted(r.x for r in read_batch(spark, table, st, "r1").collect()) == [1, 2]
    # A rerun without rows leaves none of its earlier ones.
    append_batch(spark.createDataFrame([], schema), table, "r1")
    append_batch(spark.createDataFrame([(4,)], schema), table, "2021-03-15 10:00/a=b%")
    assert sorted(r.x for r in read_batches(spark, table, st).collect()) == [3, 4]
    assert [r.x for r in read_batch(spark, table, st, "2021-03-15 10:00/a=b%").collect()] == [4]


def test_wiki_script_order(spark, tmp_path):
    # Made-up review rows with a quote and a line break in the content.
    rows = [("singlepage", 0, list(SINGLEPAGE.columns)),
            ("singlepage", 1, ["", "", "", "", "", "", "T1", "added", "u", "it's\nnew"]),
            ("singlepage", 2, ["", "", "", "", "", "", "T2", "not ok", "", ""])]
    changes = curation.change_set(spark.createDataFrame(rows, SHEET_ROWS), SINGLEPAGE)
    stmts = scripts.wiki_statements(changes, "tracks", "id")
    dest = str(tmp_path / "script")
    write_script(stmts, dest, ["row_pos", "step"])
    lines = [r.value for r in spark.read.text(dest).collect()]
    assert len(lines) == 3
    assert lines[0].startswith("UPDATE tracks SET info = JSON_REPLACE(JSON_REMOVE(info")
    assert "'it\\'s\\nnew'" in lines[1] and lines[1].endswith("WHERE id = 'T1';")
    assert lines[2].endswith("WHERE id = 'T2';")


def test_labelled_sheet_keeps_every_row(spark, sf_dir):
    from tunekeep.sources.catalog import Catalog
    rows = Catalog(spark, sf_dir).sheet_rows
    out = curation.labelled_sheet(rows, SINGLEPAGE)
    assert out.count() == rows.filter("sheet = 'singlepage'").count()


def test_task_batch_rerun_adds_nothing(spark, sf_dir, tmp_path):
    from tunekeep.plans import deliveries
    out = str(tmp_path / "queue")
    first = deliveries.delivered_task_batch(spark, sf_dir, out, CurationParams(run_id="monday")).count()
    again = deliveries.delivered_task_batch(spark, sf_dir, out, CurationParams(run_id="monday"))
    assert again.count() == first
    assert again.groupBy("id").count().filter("count > 1").count() == 0


def test_tracks_snapshot_changes_only_reviewed_documents(spark, sf_dir, tmp_path):
    from tunekeep.plans import deliveries
    from tunekeep.sources.catalog import Catalog
    snap = deliveries.delivered_tracks_snapshot(spark, sf_dir, out_dir=str(tmp_path / "s"))
    base = Catalog(spark, sf_dir).tracks
    edited = {r.id for r in curation.track_wiki_update(spark, sf_dir).collect()}
    changed = (snap.alias("n").join(base.alias("o"), "id")
               .filter("NOT (n.info <=> o.info) OR NOT (n.title <=> o.title)")
               .select("id").collect())
    assert {r.id for r in changed} <= edited
    assert snap.count() == base.count()
