"""Property tests: column logic against plain Python models, and invariants."""

import os
import sys
import unicodedata

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tunekeep.functions import scoring, urls
from tunekeep.operators.dedupe import asc_nulls_first, keep_first
from tunekeep.plans import migration

PREFIX = "https://tube.example/watch?v="


def model_url(filename):
    if filename is None:
        return None
    rest = filename[8:]
    cut = rest.find("___", 3) if rest.startswith("___") else rest.find("___")
    return PREFIX + (rest[:cut] if cut >= 0 else rest)


names = st.lists(st.one_of(st.none(), st.text(alphabet="_aBé9 -ừ", max_size=30)),
                 min_size=1, max_size=200)


@settings(max_examples=15, deadline=None)
@given(names)
def test_url_derivation_matches_model(spark, filenames):
    df = spark.createDataFrame([(f,) for f in filenames], "f string")
    got = [r.u for r in df.select(urls.watch_url_from_filename(F.col("f")).alias("u")).collect()]
    assert got == [model_url(f) for f in filenames]


rows = st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 3),
                          st.one_of(st.none(), st.sampled_from(["x", "y", ""])),
                          st.integers(0, 1000)), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_keep_first_matches_sort_then_first(spark, data):
    df = spark.createDataFrame(data, "k string, r int, e string, v int")
    got = sorted(tuple(r) for r in
                 keep_first(df, ["k"], [F.col("r"), *asc_nulls_first("e"), F.col("v")]).collect())
    frame = pd.DataFrame(data, columns=["k", "r", "e", "v"])
    frame["e_null"] = frame["e"].notna()
    first = (frame.sort_values(["k", "r", "e_null", "e", "v"], na_position="first")
             .drop_duplicates("k", keep="first"))
    want = sorted((r.k, r.r, None if pd.isna(r.e) else r.e, r.v) for r in first.itertuples())
    assert got == want


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_migration_invariants_on_odd_tables(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    plan = migration.MigrationPlan(migration.Catalog(spark, odd))
    pending = {r.youtube_url for r in plan.pending.select("youtube_url").distinct().collect()}
    best = {r.youtube_url for r in plan.best.collect()}
    left = {r.youtube_url for r in plan.unmatched.collect()}
    assert best | left == pending and not best & left
    links = plan.links()
    assert links.groupBy("collection_id", "source_uri").count().filter("count > 1").count() == 0
    assert links.count() == plan.pending.select("collection_uuid", "youtube_url").distinct().count()


def test_partitioning_changes_no_result(spark, sf_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = _rows(migration.playlist_links(spark, sf_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        seventeen = _rows(migration.playlist_links(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == seventeen


video_urls = st.fixed_dictionaries({v: st.sampled_from("uvw") for v in range(1, 5)})
items = st.lists(st.tuples(st.sampled_from("pq"), st.integers(1, 4),
                           st.one_of(st.none(), st.integers(0, 2)),
                           st.one_of(st.none(), st.sampled_from(["x", "y"]))),
                 min_size=1, max_size=40)
best_urls = st.dictionaries(st.sampled_from("uvw"), st.sampled_from(["B1", "B2"]))
migrated = st.lists(st.tuples(st.sampled_from(["D1", "D2", "D3"]), st.integers(1, 5)),
                    max_size=6)


def model_links(rows, urls, best, sources):
    """Attach every item's source first, then keep each pair's first item.

    The order puts NULL ranks first, as Spark sorts them, and breaks ties on
    the source; picking before attaching must give the same links.
    """
    def source_of(url, video):
        if url in best:
            return best[url]
        ids = [i for i, v in sources if v == video]
        return min(ids) if ids else None

    def key(item):
        _, _, video, rank, ext, src = item
        return (rank is not None, rank or 0, video, ext is not None, ext or "",
                src is not None, src or "")

    pairs = {}
    for c, v, r, e in rows:
        u = urls[v]
        pairs.setdefault((c, u), []).append((c, u, v, r, e, source_of(u, v)))
    return sorted(((*min(group, key=key), group[0][1] in best, len(group))
                   for group in pairs.values()), key=str)


@settings(max_examples=20, deadline=None)
@given(items, video_urls, best_urls, migrated)
def test_resolved_links_match_attach_then_pick(spark, rows, urls, best, sources):
    # Made-up playlists, URLs, videos and source ids.
    media = spark.createDataFrame(list(urls.items()), "video_id bigint, youtube_url string")
    best_df = spark.createDataFrame(list(best.items()), "youtube_url string, datasource_id string")
    ds = spark.createDataFrame(sources, "id string, old_video_id bigint")
    items_df = spark.createDataFrame(
        rows, "collection_uuid string, video_id bigint, rank int, ext string")
    pending = items_df.join(migration.with_sources(media, best_df, ds), "video_id")
    got = migration.resolved_links(pending, count_items=True).select(
        "collection_uuid", "youtube_url", "video_id", "rank", "ext", "datasource_id", "via_best",
        "n_items")
    assert sorted((tuple(r) for r in got.collect()), key=str) == model_links(rows, urls, best, sources)


def folded(text):
    kept = "".join(c for c in unicodedata.normalize("NFD", text)
                   if not unicodedata.category(c).startswith("M"))
    return kept.casefold()


def test_fold_text_of_every_character(spark):
    characters = [chr(c) for c in range(1, sys.maxunicode + 1)
                  if unicodedata.category(chr(c)) not in ("Cn", "Co", "Cs")]
    texts = ["".join(characters[i:i + 500]) for i in range(0, len(characters), 500)]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", scoring.fold_text("t").alias("f")).collect()
    assert [r.t for r in got if r.f != folded(r.t)] == []
