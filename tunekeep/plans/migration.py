"""Playlist migration: legacy playlist items onto the datasource model.

Flow (each step a lazy DataFrame; Spark reuses the shared shuffles):

1. ``pending_items``: valid items of valid playlists and videos added after
   the cutoff whose (playlist uuid, watch URL) is not linked yet.
2. ``best_sources``: per pending URL the valid source with a valid, released
   track, ranked by play count, then format priority, then id.
3. ``unmatched``: pending URLs without a best source.
4. ``with_sources`` gives every video the source its items link through: the
   best source of its URL, or else one migrated from the video;
   ``resolved_links`` keeps one link per pending (playlist, URL).
5. ``backfill``: a new datasource for every never-migrated video whose URL is
   unmatched, so the next link pass resolves every item.

Hot keys (a video in a tenth of all items, a URL with many sources) meet only
joins, which adaptive execution splits, and min-struct aggregates, which
combine map-side; nothing gathers a key's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekeep.config import MigrationParams
from tunekeep.functions import ids, jsondoc, scoring, urls
from tunekeep.operators.dedupe import asc_nulls_first, desc_nulls_last, keep_first
from tunekeep.operators.ranking import positions
from tunekeep.sources.catalog import Catalog
from tunekeep.sources.schemas import DATASOURCES

PENDING_COLUMNS = ["collection_uuid", "youtube_url", "video_id", "rank", "ext"]
LINK_COLUMNS = ["collection_uuid", "youtube_url", "video_id", "rank", "ext", "datasource_id"]


def _params(params: MigrationParams | None) -> MigrationParams:
    return params or MigrationParams()


# ---------------------------------------------------------------- step 1

def video_urls(videos: DataFrame, prefix: str) -> DataFrame:
    """Every video with its canonical watch URL and 11-character id."""
    url = urls.watch_url_from_filename(F.col("filename"), prefix)
    return videos.select(F.col("id").alias("video_id"), url.alias("youtube_url"),
                         urls.youtube_id_from_url(url).alias("youtube_id"))


def watch_media(videos: DataFrame, params: MigrationParams | None = None) -> DataFrame:
    """Valid videos that have a watch URL."""
    url = urls.watch_url_from_filename(F.col("filename"), _params(params).watch_url_prefix)
    return (videos.filter(F.col("valid") == 1)
            .select(F.col("id").alias("video_id"), url.alias("youtube_url"))
            .filter(F.col("youtube_url").isNotNull()))


def pending_items(collections: DataFrame, collection_video: DataFrame, media: DataFrame,
                  collection_datasource: DataFrame, params: MigrationParams | None = None
                  ) -> DataFrame:
    """Pending legacy items of ``media``, with the owner id carried for summaries.

    Further columns of ``media``, such as the source of each video, are kept.
    """
    p = _params(params)
    cutoff = F.lit(p.cutoff).cast("timestamp_ntz")
    playlists = collections.filter(F.col("valid") == 1)
    if p.owner_ids is not None:
        owners = [o for o in p.owner_ids if o is not None]
        keep = F.col("user_id").isin(owners) if owners else F.lit(False)
        if any(o is None for o in p.owner_ids):
            keep = keep | F.col("user_id").isNull()
        playlists = playlists.filter(keep)
    playlists = playlists.select(F.col("id").alias("collection_id"),
                                 F.col("uuid").alias("collection_uuid"), "user_id")
    items = (collection_video.filter(F.col("created_at") > cutoff)
             .select("collection_id", "video_id", "rank", "ext"))
    linked = (collection_datasource.filter(F.col("datasource_id").isNotNull())
              .select(F.col("collection_id").alias("collection_uuid"),
                      F.col("source_uri").alias("youtube_url")))
    joined = items.join(media, "video_id").join(playlists, "collection_id")
    return (joined.join(linked, ["collection_uuid", "youtube_url"], "left_anti")
            .select(*PENDING_COLUMNS, "user_id",
                    *[c for c in media.columns if c not in PENDING_COLUMNS]))


# ---------------------------------------------------------------- step 2

def released_tracks(tracks: DataFrame, releases: DataFrame, match: str = "exact") -> DataFrame:
    """Ids of valid tracks having a valid release of the same title and artist."""
    valid_tracks = tracks.filter(F.col("valid") == 1).select("id", "title", "artist")
    rel = releases.filter(F.col("valid") == 1).select(
        F.col("track_name").alias("title"), F.col("track_artist").alias("artist"))
    if match == "fold":
        valid_tracks = valid_tracks.select(
            "id", scoring.fold_text("title").alias("title"),
            scoring.fold_text("artist").alias("artist"))
        rel = rel.select(scoring.fold_text("title").alias("title"),
                         scoring.fold_text("artist").alias("artist"))
    return valid_tracks.join(rel, ["title", "artist"], "left_semi").select(
        F.col("id").alias("track_id"))


def track_counts(trackcountlog: DataFrame) -> DataFrame:
    """Highest readable play count per logged track (NULL when none is readable)."""
    return (trackcountlog
            .select("track_id", scoring.play_count(F.col("data_source_count")).alias("c"))
            .groupBy("track_id").agg(F.max("c").alias("source_count")))


def source_candidates(urls_df: DataFrame | None, datasources: DataFrame, tracks: DataFrame,
                      releases: DataFrame, trackcountlog: DataFrame,
                      params: MigrationParams | None = None) -> DataFrame:
    """Qualifying sources of the given URLs (all URLs for None), with count and priority."""
    p = _params(params)
    sources = (datasources
               .filter((F.col("valid") == 1) & F.col("track_id").isNotNull()
                       & (F.col("track_id") != ""))
               .select(F.col("source_uri").alias("youtube_url"),
                       F.col("id").alias("datasource_id"), "track_id", "format_id"))
    if urls_df is not None:
        sources = sources.join(urls_df.select("youtube_url"), "youtube_url", "left_semi")
    sources = sources.join(released_tracks(tracks, releases, p.release_match), "track_id",
                           "left_semi")
    return (sources.join(track_counts(trackcountlog), "track_id", "left")
            .select("youtube_url", "datasource_id", "track_id", "source_count",
                    scoring.format_priority(F.col("format_id"), p.preferred_format_ids)
                    .alias("format_priority")))


def candidate_order() -> list[Column]:
    """Count descending (NULL last), priority descending, id ascending."""
    return [*desc_nulls_last("source_count"), -F.col("format_priority"), F.col("datasource_id")]


def pending_urls(pending: DataFrame) -> DataFrame:
    return pending.select("youtube_url").distinct()


def best_per_url(candidates: DataFrame) -> DataFrame:
    """The first candidate of each URL: a min-struct aggregate, combined map-side."""
    best = keep_first(candidates.select("youtube_url", "source_count", "format_priority",
                                        "datasource_id"),
                      ["youtube_url"], candidate_order())
    return best.select("youtube_url", "datasource_id")


def best_sources_all(datasources: DataFrame, tracks: DataFrame, releases: DataFrame,
                     trackcountlog: DataFrame, params: MigrationParams | None = None) -> DataFrame:
    """The best source of every URL any qualifying datasource carries.

    A URL's best source depends on the catalog alone, so it is computed from
    the datasources side once; pending items then meet it in a single join
    instead of feeding a second pass over the largest table.
    """
    return best_per_url(source_candidates(None, datasources, tracks, releases, trackcountlog,
                                          params))


def best_sources(pending: DataFrame, datasources: DataFrame, tracks: DataFrame,
                 releases: DataFrame, trackcountlog: DataFrame,
                 params: MigrationParams | None = None) -> DataFrame:
    best = best_sources_all(datasources, tracks, releases, trackcountlog, params)
    return best.join(pending_urls(pending), "youtube_url", "left_semi")


def ranked_candidates(pending: DataFrame, datasources: DataFrame, tracks: DataFrame,
                      releases: DataFrame, trackcountlog: DataFrame,
                      params: MigrationParams | None = None) -> DataFrame:
    cands = source_candidates(pending_urls(pending), datasources, tracks, releases,
                              trackcountlog, params)
    order = [F.col("source_count").desc_nulls_last(), F.col("format_priority").desc(),
             F.col("datasource_id").asc()]
    return positions(cands, ["youtube_url"], order).select(
        "youtube_url", "datasource_id", "track_id", "source_count", "format_priority",
        "position")


# ---------------------------------------------------------------- step 3

def unmatched(pending: DataFrame, best: DataFrame) -> DataFrame:
    return pending_urls(pending).join(best.select("youtube_url"), "youtube_url", "left_anti")


# ---------------------------------------------------------------- step 4

def _item_order() -> list[Column]:
    """The order that picks a (playlist, URL) pair's item: rank, video, ext."""
    return [F.col("rank"), F.col("video_id"), *asc_nulls_first("ext")]


def migrated_sources(datasources: DataFrame) -> DataFrame:
    """(video_id, datasource_id) for every source migrated from a legacy video."""
    return (datasources.filter(F.col("old_video_id").isNotNull())
            .select(F.col("old_video_id").alias("video_id"), F.col("id").alias("datasource_id")))


def with_sources(media: DataFrame, best_all: DataFrame, datasources: DataFrame,
                 backfill_run: str | None = None) -> DataFrame:
    """``media`` with the source that items of each video link through.

    ``datasource_id`` is the URL's best source when it has one (``via_best``),
    otherwise the smallest source migrated from the video, otherwise NULL or,
    with ``backfill_run``, the source that this run's backfill adds for it.

    The source depends on the video alone, so it is looked up here, once per
    video, and playlist items need no lookup of their own.  The join on the
    URL comes last: media are then shuffled again for the join with the items,
    which adaptive execution can split on a hot video.
    """
    migrated = (migrated_sources(datasources).groupBy("video_id")
                .agg(F.min("datasource_id").alias("_migrated"))
                .withColumn("_has_migrated", F.lit(True)))
    best = best_all.select("youtube_url", F.col("datasource_id").alias("_best"),
                           F.lit(True).alias("_has_best"))
    source = F.coalesce("_best", "_migrated")
    if backfill_run is not None:
        absent = F.col("_has_migrated").isNull() & F.col("_has_best").isNull()
        source = F.when(absent, backfill_id(backfill_run)).otherwise(source)
    return (media.join(migrated, "video_id", "left").join(best, "youtube_url", "left")
            .select(*media.columns, source.alias("datasource_id"),
                    F.col("_best").isNotNull().alias("via_best")))


def with_best_sources(media: DataFrame, best_all: DataFrame) -> DataFrame:
    """The ``media`` whose URL has a best source, with that source."""
    best = best_all.filter(F.col("datasource_id").isNotNull())
    return (media.join(best.select("youtube_url", "datasource_id"), "youtube_url")
            .select(*media.columns, "datasource_id", F.lit(True).alias("via_best")))


def resolved_links(sourced: DataFrame, count_items: bool = False) -> DataFrame:
    """One link per (playlist, URL) of the pending items ``sourced``.

    The first item under (rank, video_id, ext) gives the link, with its
    video's source.  ``count_items`` adds ``n_items``, the pair's pending rows.
    """
    extra = {"n_items": F.count(F.lit(1))} if count_items else None
    return keep_first(sourced, ["collection_uuid", "youtube_url"], _item_order(), extra)


def final_links(resolved: DataFrame) -> DataFrame:
    """Resolved links as link-table rows.

    Migrated-source and best-source links never share a (playlist, URL) pair
    (one side holds the unmatched URLs, the other the matched ones), so the
    precedence union of the two is the single resolved set.
    """
    return resolved.select(F.col("collection_uuid").alias("collection_id"), "datasource_id",
                           F.col("rank").alias("priority"), "ext",
                           F.col("youtube_url").alias("source_uri"))


# ---------------------------------------------------------------- step 5

def backfill_id(run_id: str) -> Column:
    """Id of the source that a run's backfill adds for a video."""
    return ids.stable_id(run_id, "datasource", F.col("video_id"))


BACKFILL_COLUMNS = ["id", "track_id", "valid", "updated_at", "created_at", "format_id",
                    "source_name", "source_uri", "data_verified", "data_verified_at",
                    "is_video", "artist_name", "cdn", "file_name", "duration_ms",
                    "integrated_loudness", "width", "height", "info", "display_status",
                    "ext", "old_video_id", "youtube_id", "is_migrate"]


def backfill(pending: DataFrame, best_all: DataFrame, datasources: DataFrame,
             videos: DataFrame, params: MigrationParams | None = None) -> DataFrame:
    """One row per pending video with an unmatched URL: a new source or a flag."""
    p = _params(params)
    # One row per video first: a hot video or URL then meets the lookup once.
    vids = (pending.select("video_id", "youtube_url").distinct()
            .join(best_all.select("youtube_url"), "youtube_url", "left_anti"))
    migrated = (datasources.filter(F.col("old_video_id").isNotNull())
                .select(F.col("old_video_id").alias("video_id")).distinct()
                .withColumn("already_migrated", F.lit(True)))
    flagged = (vids.join(migrated, "video_id", "left")
               .withColumn("already_migrated", F.coalesce("already_migrated", F.lit(False))))
    v = videos.select(F.col("id").alias("video_id"), "filename", "title", "artist", "duration",
                      "integrated_loudness", "width", "height", "ext", "created_at")
    rows = flagged.join(v, "video_id", "left")
    new = ~F.col("already_migrated")

    def only_new(c: Column, dtype: str) -> Column:
        return F.when(new, c).cast(dtype)

    info = jsondoc.object_text({f"{p.info_key_prefix}_title": F.col("title"),
                                f"{p.info_key_prefix}_artist": F.col("artist")})
    ext = jsondoc.insert_if_absent(F.col("ext"), "Title", jsondoc.variant_text(F.col("title")))
    cols = {
        "id": backfill_id(p.run_id),
        "track_id": F.lit(""),
        "valid": F.lit(1),
        "updated_at": F.lit(None),
        "created_at": F.col("created_at"),
        "format_id": F.lit(""),
        "source_name": F.lit("youtube"),
        "source_uri": F.col("youtube_url"),
        "data_verified": F.lit(0),
        "data_verified_at": F.lit(None),
        "is_video": F.lit(1),
        "artist_name": F.col("artist"),
        "cdn": F.lit(p.cdn_host),
        "file_name": F.concat(F.col("filename"), F.lit(".mp4")),
        "duration_ms": F.round(F.col("duration") * 1000.0),
        "integrated_loudness": F.col("integrated_loudness"),
        "width": F.col("width"),
        "height": F.col("height"),
        "info": info,
        "display_status": F.lit(0),
        "ext": ext,
        "old_video_id": F.col("video_id"),
        "youtube_id": urls.youtube_id_from_url(F.col("youtube_url")),
        "is_migrate": F.lit(p.batch_tag),
    }
    types = {f.name: f.dataType.simpleString() for f in DATASOURCES.fields}
    return rows.select("video_id", "already_migrated",
                       *[only_new(cols[c], types[c]).alias(c) for c in BACKFILL_COLUMNS])


def backfill_rows(backfilled: DataFrame) -> DataFrame:
    """The new datasources rows of a backfill, in table layout."""
    return backfilled.filter(~F.col("already_migrated")).select(*BACKFILL_COLUMNS)


# ---------------------------------------------------------------- the plan

class MigrationPlan:
    """The shared intermediate results of one migration pass over a catalog."""

    def __init__(self, cat: Catalog, params: MigrationParams | None = None,
                 datasources: DataFrame | None = None,
                 collection_datasource: DataFrame | None = None,
                 materialize=None):
        """``materialize`` (e.g. ``DataFrame.checkpoint``) is for a run that also
        writes its backfill: it is applied to the best sources and the pending
        items, which every later step reads, and links may use the new sources."""
        self.p = _params(params)
        self.cat = cat
        self.datasources = datasources if datasources is not None else cat.datasources
        self.collection_datasource = (collection_datasource if collection_datasource is not None
                                      else cat.collection_datasource)
        self.media = watch_media(cat.videos, self.p)
        self.best_all = best_sources_all(self.datasources, cat.tracks, cat.releases,
                                         cat.trackcountlog, self.p)
        if materialize:
            self.best_all = materialize(self.best_all)
            self.sourced = materialize(self.items(with_sources(
                self.media, self.best_all, self.datasources, self.p.run_id)))
            self.pending = self.sourced.drop("datasource_id", "via_best")
        else:
            self.sourced = self.items(with_sources(self.media, self.best_all, self.datasources))
            self.pending = self.items(self.media)
        self.best = self.best_all.join(pending_urls(self.pending), "youtube_url", "left_semi")
        self.unmatched = unmatched(self.pending, self.best_all)

    def items(self, media: DataFrame) -> DataFrame:
        """Pending items of ``media``."""
        return pending_items(self.cat.collections, self.cat.collection_video, media,
                             self.collection_datasource, self.p)

    def ranked(self) -> DataFrame:
        return ranked_candidates(self.pending, self.datasources, self.cat.tracks,
                                 self.cat.releases, self.cat.trackcountlog, self.p)

    def resolved(self, count_items: bool = False) -> DataFrame:
        return resolved_links(self.sourced, count_items)

    def links_migrated(self) -> DataFrame:
        """Links of the URLs without a best source."""
        media = with_sources(self.media, self.best_all, self.datasources)
        return resolved_links(self.items(media.filter(~F.col("via_best"))))

    def links_best(self) -> DataFrame:
        """Links of the URLs with a best source."""
        return resolved_links(self.items(with_best_sources(self.media, self.best_all)))

    def backfill(self) -> DataFrame:
        return backfill(self.pending, self.best_all, self.datasources, self.cat.videos, self.p)

    def links(self) -> DataFrame:
        return final_links(self.resolved())


# ---------------------------------------------------------------- queries

def _plan(spark: SparkSession, base_dir: str, params: MigrationParams | None) -> MigrationPlan:
    return MigrationPlan(Catalog(spark, base_dir), params)


def pending_playlist_items(spark: SparkSession, base_dir: str,
                           params: MigrationParams | None = None) -> DataFrame:
    """Legacy playlist items not yet linked in the new model."""
    return _plan(spark, base_dir, params).pending.select(*PENDING_COLUMNS)


def best_source_per_url(spark: SparkSession, base_dir: str,
                        params: MigrationParams | None = None) -> DataFrame:
    """The best qualifying datasource of each pending watch URL."""
    return _plan(spark, base_dir, params).best


def best_source_per_url_ci(spark: SparkSession, base_dir: str,
                           params: MigrationParams | None = None) -> DataFrame:
    """Best source when releases match tracks ignoring case and accents."""
    p = _params(params)
    folded = MigrationParams(**{**p.__dict__, "release_match": "fold"})
    return _plan(spark, base_dir, folded).best


def unmatched_urls(spark: SparkSession, base_dir: str,
                   params: MigrationParams | None = None) -> DataFrame:
    """Pending watch URLs without a best datasource."""
    return _plan(spark, base_dir, params).unmatched


def ranked_source_candidates(spark: SparkSession, base_dir: str,
                             params: MigrationParams | None = None) -> DataFrame:
    """Every qualifying source of each pending URL with its rank."""
    return _plan(spark, base_dir, params).ranked()


def links_from_migrated(spark: SparkSession, base_dir: str,
                        params: MigrationParams | None = None) -> DataFrame:
    """Links of unmatched URLs through sources migrated from the item's video."""
    return _plan(spark, base_dir, params).links_migrated().select(*LINK_COLUMNS)


def links_from_best(spark: SparkSession, base_dir: str,
                    params: MigrationParams | None = None) -> DataFrame:
    """Links of pending items through their URL's best source."""
    return _plan(spark, base_dir, params).links_best().select(*LINK_COLUMNS)


def playlist_links(spark: SparkSession, base_dir: str,
                   params: MigrationParams | None = None) -> DataFrame:
    """Final new-model links for the pending items (before any backfill)."""
    return _plan(spark, base_dir, params).links()


def backfill_datasources(spark: SparkSession, base_dir: str,
                         params: MigrationParams | None = None) -> DataFrame:
    """New datasources for never-migrated videos with unmatched URLs, or a flag."""
    return _plan(spark, base_dir, params).backfill()


def unresolved_links(spark: SparkSession, base_dir: str,
                     params: MigrationParams | None = None) -> DataFrame:
    """Pending (playlist, URL) pairs no source resolves before backfill."""
    return (_plan(spark, base_dir, params).links_migrated()
            .filter(F.col("datasource_id").isNull())
            .select("collection_uuid", "youtube_url", "video_id", "rank"))
