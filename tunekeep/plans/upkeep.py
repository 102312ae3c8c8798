"""Upkeep of the catalog: undo a backfill, give sources their tracks, draw up the next review sheets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekeep.config import ALBUMPAGE, SINGLEPAGE, MigrationParams, SheetLayout
from tunekeep.functions import jsondoc
from tunekeep.functions.scoring import fold_text
from tunekeep.functions.urls import watch_url_from_filename
from tunekeep.operators.ranking import positions
from tunekeep.operators.staging import staged
from tunekeep.plans.curation import wiki_status
from tunekeep.plans.merges import LINK_KEY
from tunekeep.plans.migration import track_counts
from tunekeep.session import fresh_work_dir
from tunekeep.sinks.runs import Run
from tunekeep.sources.catalog import Catalog

# The backfill batch that is undone if none is named.
BATCH = 190412


# ---------------------------------------------------------------- undoing a backfill

def legacy_items(cat: Catalog, links: DataFrame, params: MigrationParams | None = None) -> DataFrame:
    """Valid videos and their watch URLs in the legacy playlists that ``links`` belong to, one row for each item."""
    url = watch_url_from_filename(F.col("filename"), (params or MigrationParams()).watch_url_prefix)
    videos = cat.videos.filter(F.col("valid") == 1).select(F.col("id").alias("video_id"), url.alias("source_uri"))
    playlists = (cat.collections.select(F.col("uuid").alias("collection_id"), F.col("id").alias("playlist_id"))
                 .join(links.select("collection_id").distinct(), "collection_id", "left_semi"))
    return (cat.collection_video.select(F.col("collection_id").alias("playlist_id"), "video_id")
            .join(playlists, "playlist_id").join(videos, "video_id").select("collection_id", "video_id", "source_uri"))


def batch_links(cat: Catalog, batch: int, params: MigrationParams | None = None) -> DataFrame:
    """Playlist links to the sources of a backfill batch, and whether the legacy playlist still ``holds`` their item.

    The item is the video that the source was made from, or any with the link's watch URL.
    Both are looked up within the playlist, so the links and the videos of a popular URL are never paired out.
    """
    sources = cat.datasources.filter(F.col("is_migrate") == batch).select(F.col("id").alias("datasource_id"), "old_video_id")
    links = staged(cat.collection_datasource.select(*LINK_KEY, "source_uri").join(sources, "datasource_id"), "batch-links")
    items = staged(legacy_items(cat, links, params), "legacy-items")
    by_video = links.join(items.select("collection_id", F.col("video_id").alias("old_video_id")).distinct(),
                          ["collection_id", "old_video_id"], "left_semi")
    by_url = links.join(items.select("collection_id", "source_uri").distinct(), ["collection_id", "source_uri"], "left_semi")
    held = by_video.select(*LINK_KEY).union(by_url.select(*LINK_KEY)).distinct().withColumn("holds", F.lit(True))
    return links.join(held, LINK_KEY, "left").select(*LINK_KEY, F.coalesce("holds", F.lit(False)).alias("holds"))


def rolled_back_sources(datasources: DataFrame, links: DataFrame, batch: int) -> DataFrame:
    """For each source of the batch its links, those to keep, and whether the source can go."""
    counted = links.groupBy("datasource_id").agg(F.count("*").alias("links"), F.count_if(~F.col("holds")).alias("kept"))
    return (datasources.filter(F.col("is_migrate") == batch).select(F.col("id").alias("datasource_id"))
            .join(counted, "datasource_id", "left")
            .select("datasource_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("kept", F.lit(0)).alias("n_kept"))
            .withColumn("removed", F.col("n_kept") == 0))


def backfill_rollback(spark: SparkSession, base_dir: str, out_dir: str | None = None, batch: int = BATCH) -> DataFrame:
    """Undo a backfill batch in new versions of the sources and the link table; returns what became of each source.

    A link stays, and its source with it, where the legacy playlist no longer
    holds the item and would lose it.  Such links are also written as
    ``kept_links``.  Started again in the same folder, a stopped run goes on.
    """
    cat = Catalog(spark, base_dir)
    run = Run(spark, out_dir or fresh_work_dir(spark, "backfill-rollback"), f"rollback-{batch}")
    links = run.table("batch_links", lambda: batch_links(cat, batch))
    sources = run.table("rolled_back", lambda: rolled_back_sources(cat.datasources, links, batch))
    run.output("kept_links", lambda: links.filter("not holds").select(*LINK_KEY))
    run.output("collection_datasource", lambda: cat.collection_datasource.join(links.filter("holds"), LINK_KEY, "left_anti")
               .select(cat.collection_datasource.columns))
    gone = sources.filter("removed").select(F.col("datasource_id").alias("id"))
    run.output("datasources", lambda: cat.datasources.join(gone, "id", "left_anti").select(cat.datasources.columns))
    run.publish()
    return sources


# ---------------------------------------------------------------- tracks of sources

def name_key(text: Column, title: bool = False) -> Column:
    """A title or artist without case, accents, extra blanks and, in titles, remarks in brackets; NULL if nothing is left."""
    text = F.regexp_replace(text, r"\([^)]*\)", "") if title else text
    return F.nullif(F.trim(F.regexp_replace(fold_text(text), r"(?U)\s+", " ")), F.lit(""))


def assigned_tracks(datasources: DataFrame, tracks: DataFrame, trackcountlog: DataFrame, prefix: str) -> DataFrame:
    """The track that each valid source without one plays, told by sources of the same URL, or else by title and artist.

    Tracks are counted and ranked once for each URL and each name, so neither a
    URL with many sources nor a name with many tracks is paired out.
    """
    rank = F.struct(F.col("source_count").isNull().alias("unknown"), (-F.col("source_count")).alias("count"), F.col("track_id"))
    ranked = staged(tracks.filter(F.col("valid") == 1).select(F.col("id").alias("track_id"), "title", "artist")
                    .join(track_counts(trackcountlog), "track_id", "left")
                    .select("track_id", rank.alias("rank"), name_key(F.col("title"), True).alias("title"),
                            name_key(F.col("artist")).alias("artist")), "ranked-tracks")
    # Sources without a URL stand alone.
    media = F.struct("source_uri", F.when(F.col("source_uri").isNull(), F.col("id")).alias("alone"))
    sources = datasources.filter(F.col("valid") == 1).select("id", "track_id", "info", media.alias("media"))
    open_sources = sources.filter("track_id is null or track_id = ''").select("id", "media")
    by_url = (sources.select("media", "track_id").distinct().join(ranked.select("track_id", "rank"), "track_id")
              .groupBy("media").agg(F.count("*").alias("n"), F.min("rank").alias("rank")))
    named = ranked.filter("title is not null and artist is not null").groupBy("title", "artist").agg(
        F.count("*").alias("n"), F.min("rank").alias("rank"))
    by_title = (sources.select("media", name_key(jsondoc.string_at(F.col("info"), f"{prefix}_title"), True).alias("title"),
                               name_key(jsondoc.string_at(F.col("info"), f"{prefix}_artist")).alias("artist")).distinct()
                .join(named, ["title", "artist"]).groupBy("media").agg(F.sum("n").alias("n"), F.min("rank").alias("rank")))
    found = (by_url.withColumn("matched_by", F.lit("url"))
             .union(by_title.join(by_url, "media", "left_anti").withColumn("matched_by", F.lit("title"))))
    return (open_sources.join(staged(found, "tracks-of-media"), "media", "left")
            .select(F.col("id").alias("datasource_id"), F.col("rank.track_id").alias("track_id"), "matched_by",
                    F.coalesce("n", F.lit(0)).alias("n_candidates")))


def source_track_assignment(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            params: MigrationParams | None = None) -> DataFrame:
    """Fill in the tracks of sources without one, in a new version of the sources; returns what was found for each.

    Sources left without a track are also written as ``unmatched_sources``.
    """
    cat, p = Catalog(spark, base_dir), params or MigrationParams()
    run = Run(spark, out_dir or fresh_work_dir(spark, "source-tracks"), "source-tracks")
    found = run.table("assigned", lambda: assigned_tracks(cat.datasources, cat.tracks, cat.trackcountlog, p.info_key_prefix))
    run.output("unmatched_sources", lambda: found.filter("track_id is null").select("datasource_id"))
    new = found.filter("track_id is not null").select(F.col("datasource_id").alias("id"), F.col("track_id").alias("found"))
    run.output("datasources", lambda: cat.datasources.join(new, "id", "left").select(
        *[F.coalesce("found", c).alias(c) if c == "track_id" else F.col(c) for c in cat.datasources.columns]))
    run.publish()
    return found


# ---------------------------------------------------------------- next review sheets

def items_to_review(cat: Catalog) -> DataFrame:
    """Live tracks and albums whose info can be edited and has no wiki text, numbered as the sheets list them."""
    def without_wiki(table: DataFrame, key: str) -> DataFrame:
        status = wiki_status(table, key, ("title", "artist"))
        return (status.filter("coalesce(readable, true) and coalesce(wiki_brief, '') = ''")
                .select(F.col(key).alias("item_id"), "title", "artist"))

    counts = track_counts(cat.trackcountlog).withColumnRenamed("track_id", "item_id")
    tracks = without_wiki(cat.tracks.filter(F.col("valid") == 1), "id").join(counts, "item_id", "left")
    albums = without_wiki(cat.albums, "uuid").withColumn("source_count", F.lit(None).cast("long"))
    items = (tracks.withColumn("sheet", F.lit(SINGLEPAGE.sheet))
             .unionByName(albums.withColumn("sheet", F.lit(ALBUMPAGE.sheet))))
    no_image = F.coalesce("square_image_url", F.lit("")) == ""
    artists = (cat.artists.filter("name is not null").groupBy(F.col("name").alias("artist"))
               .agg(F.count("*").alias("n"), F.min("uuid").alias("artist_uuid"), F.max(no_image).alias("no_image")).filter("n = 1"))
    # Written, so that an artist with a large share of the items is split over tasks.
    named = items.join(staged(artists, "artists-by-name"), "artist", "left")
    return (positions(named, ["sheet"], [F.col("source_count").desc_nulls_last(), F.col("item_id").asc()], "row_pos")
            .select("sheet", F.col("row_pos").cast("long"), "item_id",
                    *[F.coalesce(c, F.lit("")).alias(c) for c in ("title", "artist", "artist_uuid")],
                    F.when(F.col("no_image"), "missing").otherwise("").alias("image_status")))


def as_sheet(items: DataFrame, layout: SheetLayout) -> DataFrame:
    """Raw rows of one review sheet with its header; the editors' cells at the end of a row are left out."""
    filled = {layout.key_column: "item_id", "Title": "title", "Artist": "artist", "Artist_UUID": "artist_uuid",
              layout.status_column: "image_status", layout.wiki_key_column: "item_id"}
    width = 1 + max(layout.columns.index(name) for name in filled)
    cells = F.array(*[F.col(filled[name]) if name in filled else F.lit("") for name in layout.columns[:width]])
    header = items.sparkSession.range(1).select(
        F.lit(layout.sheet).alias("sheet"), F.lit(0).cast("long").alias("row_pos"), F.lit(list(layout.columns)).alias("cells"))
    return header.union(items.filter(F.col("sheet") == layout.sheet).select("sheet", "row_pos", cells.alias("cells")))


def next_review_sheets(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Draw up the next two review sheets, most played tracks first; they are written as a new ``sheet_rows`` table."""
    run = Run(spark, out_dir or fresh_work_dir(spark, "next-sheets"), "next-sheets")
    items = run.table("items", lambda: items_to_review(Catalog(spark, base_dir)))
    run.output("sheet_rows", lambda: reduce(DataFrame.union, [as_sheet(items, layout) for layout in (SINGLEPAGE, ALBUMPAGE)]))
    run.publish()
    return items
