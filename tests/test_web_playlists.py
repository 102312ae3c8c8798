"""Migrated playlists and image retries on small tables made up for the test."""

import datetime

from tunekeep.config import IMAGE_ACTION_ID, CurationParams, WATCH_URL_PREFIX
from tunekeep.plans import retries, web
from tunekeep.sources.catalog import Catalog, table_path
from tunekeep.sources.schemas import CRAWLINGTASKS, DATASOURCES, VIDEOS

URL = WATCH_URL_PREFIX


def row(schema, **values):
    return tuple(values.get(name) for name in schema.fieldNames())


def source(name, **values):
    return row(DATASOURCES, id=name, **{"valid": 1, **values})


def test_items_in_playing_order(spark, make_catalog):
    base = make_catalog(
        users=[(1, 1), (2, 0)], collections=[(10, "P", 1, 1), (11, "Q", 2, 1), (12, "R", 1, 0), (13, "S", None, 1)],
        collection_datasource=[("P", name, priority, None, "x") for name, priority in (("b", 2), ("a", 2), ("c", None), ("d", 1), ("gone", 1), ("off", 1))]
        + [(other, "a", 1, None, "x") for other in "QRS"],
        tracks=[("T", None, "Artist", None, None, 0)],
        datasources=[source("a", track_id="T"), source("b", info='{"legacy_title": "Old", "legacy_artist": 5}'),
                     source("c", info="broken {", track_id=""), source("d", track_id="unknown"), source("off", valid=0)])
    got = web.web_playlist_items(spark, base).collect()
    assert sorted((r.playlist_id, r.position, r.datasource_id, r.title, r.artist) for r in got) == [
        (10, 1, "d", None, None), (10, 2, "a", None, "Artist"), (10, 3, "b", "Old", None), (10, 4, "c", None, None)]


def test_why_a_playlist_is_not_ready(spark, make_catalog):
    day = datetime.datetime(2020, 1, 1)
    names = ["plays", "broken", "pending", "left", "unseen"]
    videos = [row(VIDEOS, id=k, filename=f"youtube_{name:x<11}___t", valid=int(name != "unseen")) for k, name in enumerate(names)]
    base = make_catalog(
        users=[(1, 1)], collections=[(10, "P", 1, 1), (11, "Q", 1, 1)], videos=videos,
        collection_video=[(10, k, 1, None, day if name == "pending" else None) for k, name in enumerate(names)] * 2,
        collection_datasource=[("P", "a", 1, None, f"{URL}{'plays':x<11}"), ("P", "gone", 1, None, f"{URL}{'plays':x<11}"),
                               ("P", "nan", 1, None, f"{URL}{'broken':x<11}")], datasources=[source("a")])
    assert sorted(tuple(r) for r in web.playlist_cutover_readiness(spark, base).collect()) == [
        (10, "P", 4, 1, 1, 1, 1, False), (11, "Q", 0, 0, 0, 0, 0, True)]


def test_repaired_links_stay_repaired(spark, make_catalog, tmp_path):
    """One playlist with three broken links that want one source, one that it has already, and one without any."""
    links = [("P", "x1", 5, "e1", "u"), ("P", "x2", None, "e2", "u"), ("P", "x3", 4, "e3", "u"), ("P", "nan", 1, None, "none"),
             ("P", "v", 1, None, "v"), ("P", "x4", 1, None, "v"), ("Q", "x1", None, None, "u"), ("Q", "x5", 1, None, None)]
    sources = [source("u2", source_uri="u", old_video_id=1), source("u3", source_uri="u", old_video_id=2),
               source("u1", source_uri="u", old_video_id=3, valid=0), source("v", source_uri="v", old_video_id=4), source("x1", valid=0)]
    base = make_catalog(collection_datasource=links, datasources=sources)
    broken = web.playlist_link_repair(spark, base, str(tmp_path / "new"))
    assert {(r.collection_id, r.datasource_id): (r.new_datasource_id, r.outcome) for r in broken.collect()} == {
        ("P", "x1"): ("u2", "covered"), ("P", "x2"): ("u2", "covered"), ("P", "x3"): ("u2", "repointed"), ("P", "nan"): (None, "unresolved"),
        ("P", "x4"): ("v", "covered"), ("Q", "x1"): ("u2", "repointed"), ("Q", "x5"): (None, "unresolved")}
    new = spark.read.parquet(table_path(str(tmp_path / "new"), "collection_datasource"))
    assert {(r.collection_id, r.datasource_id, r.priority, r.ext) for r in new.collect()} == {
        ("P", "u2", 4, "e3"), ("P", "nan", 1, None), ("P", "v", 1, None), ("Q", "u2", None, None), ("Q", "x5", 1, None)}
    again = web.broken_links(Catalog(spark, base, {"collection_datasource": new})).collect()
    assert {(r.datasource_id, r.outcome) for r in again} == {("nan", "unresolved"), ("x5", "unresolved")}
    assert spark.read.parquet(str(tmp_path / "new" / "unresolved_links.parquet")).count() == 2


def test_retries_are_queued_once(spark, make_catalog, tmp_path):
    def task(name, artist, day, status="incomplete", detail='{"url": "https://img.example/1"}'):
        return row(CRAWLINGTASKS, id=name, action_id=IMAGE_ACTION_ID, object_id=artist, task_detail=detail, status=status,
                   created_at=day and datetime.datetime(2021, 3, day))

    base = make_catalog(artists=[(name, name, None) for name in "ABCDE"], crawlingtasks=[
        task("1", "A", 10), task("2", "A", 9), task("3", "B", 10), task("4", "B", 12, "complete"), task("5", "C", 16), task("6", "D", 15),
        task("7", "D", 15), task("8", "E", 10, detail='{"url": 7}'), task("9", "unknown", 10), task("10", "A", None)])
    queue, params = str(tmp_path / "queue"), CurationParams(run_id="monday")
    for _ in range(2):
        got = retries.image_task_retry_queue(spark, base, out_dir=queue, params=params).collect()
        assert {(r.object_id, r.retried_task_id, r.url) for r in got} == {("A", "1", "https://img.example/1"), ("D", "6", "https://img.example/1")}
        added = spark.read.parquet(f"{queue}/crawlingtasks").collect()
        assert sorted(r.id for r in added) == sorted(r.id for r in got)
