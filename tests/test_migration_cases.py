"""Playlist migration on a hand-sized catalog (made-up ids and names)."""

import datetime as dt
import itertools
import json

from pyspark.sql import functions as F

from tunekeep.plans import migration as m
from tunekeep.sources.schemas import TABLES

P = "https://tube.example/watch?v="
A, C, D, E = "A" * 11, "C" * 11, "D" * 11, "E" * 11
B = "___BBBBBBBB"
F1 = "A3F09C1D7E2B4856B0C9D1E2F3A4B5C6"
F3 = "C0FFEE12BADA55E5D00DCAFE42F0E1D7"
DAY = dt.datetime(2020, 1, 1)
CUT = dt.datetime(2019, 6, 28)


def video(i, vid, valid=1, ext=None):
    return (i, f"youtube_{vid}___x", valid, f"title{i}", "artist", 200.0004, -9.5, 640, 360,
            ext, DAY)


def source(i, uri, track, valid, fmt, old=None):
    return (i, track, valid, None, DAY, fmt, "youtube", uri, 0, None, 1, "a", "cdn", "f",
            1000, -1.0, 1, 1, None, 0, None, old, uri[-11:] if uri else None, 0)


def catalog(make_catalog):
    return make_catalog(
        collections=[(1, "C1", 1, 1), (2, "C2", 1, 0), (3, "C3", None, 1)],
        videos=[video(1, A), video(2, B), video(3, C, ext='{"k": 1}'), video(4, D), video(5, A), video(6, E, 0)],
        collection_video=[(1, 1, 10, None, DAY), (1, 5, 2, '{"n":"ừ"}', DAY), (1, 2, 3, None, DAY),
                          (1, 3, 4, None, DAY), (1, 4, 5, None, DAY), (1, 6, 6, None, DAY),
                          (1, 3, 1, None, CUT), (2, 1, 1, None, DAY), (3, 4, 7, None, None),
                          (1, 99, 1, None, DAY)],
        collection_datasource=[("C1", "D9", 1, None, P + D)],
        tracks=[("T1", "one", "x", None, None, 1), ("T2", "two", "x", None, None, 1),
                ("T3", "three", "x", None, None, 1), ("T4", "four", "x", None, None, 1)],
        releases=[("one", "x", 1), ("one", "x", 1), ("two", "x", 1), ("three", "x", 1),
                  ("four", "x", 0)],
        trackcountlog=[("T1", '{"all": 10}'), ("T2", '{"all": 9}'), ("T4", '{"all": 99}'),
                       ("T1", '{"all": "n/a"}')],
        datasources=[source("D1", P + A, "T1", 1, "FX"), source("D2", P + A, "T1", 1, F3),
                     source("D3", P + A, "T2", 1, F1), source("D4", P + A, "T3", 1, F1),
                     source("D5", P + A, "T4", 1, F1), source("D6", P + A, "T1", 0, F1),
                     source("M2", P + B, "", 1, "", old=2)])


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_pending_items(spark, make_catalog):
    base = catalog(make_catalog)
    got = rows(m.pending_playlist_items(spark, base), "youtube_url", "video_id", "rank")
    assert got == sorted([(P + A, 5, 2), (P + B, 2, 3), (P + C, 3, 4), (P + A, 1, 10)])


def test_best_unmatched_and_links(spark, make_catalog):
    base = catalog(make_catalog)
    assert rows(m.best_source_per_url(spark, base), "youtube_url", "datasource_id") == \
        [(P + A, "D2")]
    assert set(rows(m.unmatched_urls(spark, base), "youtube_url")) == {(P + B,), (P + C,)}
    assert rows(m.links_from_migrated(spark, base), "youtube_url", "datasource_id", "rank") == \
        sorted([(P + B, "M2", 3), (P + C, None, 4)])
    best = m.links_from_best(spark, base).collect()
    assert [(r.youtube_url, r.datasource_id, r.rank, r.ext) for r in best] == \
        [(P + A, "D2", 2, '{"n":"ừ"}')]
    final = rows(m.playlist_links(spark, base), "source_uri", "datasource_id", "priority")
    assert final == sorted([(P + A, "D2", 2), (P + B, "M2", 3), (P + C, None, 4)])
    ranked = rows(m.ranked_source_candidates(spark, base), "datasource_id", "position")
    assert ranked == [("D1", 2), ("D2", 1), ("D3", 3), ("D4", 4)]


def test_backfill(spark, make_catalog):
    base = catalog(make_catalog)
    out = {r.video_id: r for r in m.backfill_datasources(spark, base).collect()}
    assert set(out) == {2, 3}
    assert out[2].already_migrated and out[2].id is None
    new = out[3]
    assert not new.already_migrated and len(new.id) == 32
    assert (new.source_uri, new.youtube_id, new.file_name) == (P + C, C, f"youtube_{C}___x.mp4")
    assert new.duration_ms == 200000 and new.is_migrate == 210315 and new.track_id == ""
    assert json.loads(new.info) == {"legacy_title": "title3", "legacy_artist": "artist"}
    assert json.loads(new.ext) == {"k": 1, "Title": "title3"}
    again = m.backfill_datasources(spark, base).filter(F.col("video_id") == 3).first()
    assert again.id == new.id


def test_owner_filter(spark, make_catalog):
    from tunekeep.config import MigrationParams
    base = catalog(make_catalog)
    none_owner = m.pending_playlist_items(spark, base, MigrationParams(owner_ids=(None,)))
    assert none_owner.count() == 0
    owner = m.pending_playlist_items(spark, base, MigrationParams(owner_ids=(1,)))
    assert owner.count() == 4


def test_join_with_a_hot_video_is_split(spark, make_catalog, tmp_path):
    """Half of all items hold one video; their join with the videos spans several tasks."""
    base = catalog(make_catalog)
    ids = ["".join(p) for p in itertools.product("abcdefgh", repeat=4)]
    videos = [video(i, f"{x}vwxyzab") for i, x in enumerate(ids)]
    items = [(1, i % len(ids) if i % 2 else 7, i, None, DAY) for i in range(40000)]
    for name, rows in (("videos", videos), ("collection_video", items)):
        (spark.createDataFrame(rows, TABLES[name]).repartition(8)
         .write.mode("overwrite").parquet(f"{base}/{name}.parquet"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.files.openCostInBytes": "64m",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        links = m.playlist_links(spark, base)
        assert links.count() > 0
        links.collect()
        plan = links._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    split = [line for line in plan.split("Initial Plan")[0].splitlines() if "skew=true" in line]
    assert any("[video_id" in line for line in split), plan
