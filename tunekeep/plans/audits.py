"""Catalog audits and migration reports.

Read-only checks a data team runs around the curation and migration jobs:
quarantines of unreadable or inconsistent rows, explanations of migration
decisions and planning summaries.  All are aggregates and joins; none lists a
group's members except where the report's output is that list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunekeep.config import IMAGE_ACTION_ID, WATCH_URL_PREFIX, MigrationParams
from tunekeep.functions import jsondoc, scoring, urls
from tunekeep.operators.dedupe import keep_first
from tunekeep.plans import merges
from tunekeep.plans import migration as mig
from tunekeep.sources.catalog import Catalog


# ---------------------------------------------------------------- legacy items and videos

def video_watch_urls(spark: SparkSession, base_dir: str,
                     prefix: str = WATCH_URL_PREFIX) -> DataFrame:
    """Canonical watch URL and video id of every legacy video."""
    return mig.video_urls(Catalog(spark, base_dir).videos, prefix)


def duplicate_video_urls(spark: SparkSession, base_dir: str,
                         prefix: str = WATCH_URL_PREFIX) -> DataFrame:
    """Watch URLs derived from more than one legacy video."""
    videos = Catalog(spark, base_dir).videos
    url = urls.watch_url_from_filename(F.col("filename"), prefix)
    v = videos.select(F.col("id").alias("video_id"), url.alias("youtube_url"), "valid")
    return (v.filter(F.col("youtube_url").isNotNull()).groupBy("youtube_url")
            .agg(F.count(F.lit(1)).alias("n_videos"),
                 F.count(F.when(F.col("valid") == 1, True)).alias("n_valid"),
                 F.sort_array(F.collect_list("video_id")).alias("video_ids"))
            .filter(F.col("n_videos") > 1))


def repeated_playlist_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Videos placed more than once in the same legacy playlist."""
    cv = Catalog(spark, base_dir).collection_video
    whole = cv.groupBy(*cv.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (whole.groupBy("collection_id", "video_id")
            .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
                 F.min("rank").alias("min_rank"), F.max("rank").alias("max_rank"))
            .filter(F.col("n_rows") > 1)
            .select("collection_id", "video_id", "n_rows",
                    (F.col("n_rows") - F.col("n_distinct")).alias("n_exact_repeats"),
                    "min_rank", "max_rank"))


def orphan_items(collection_video: DataFrame, collections: DataFrame,
                 videos: DataFrame) -> DataFrame:
    has_c = collections.select(F.col("id").alias("collection_id"), F.lit(True).alias("_c"))
    has_v = videos.select(F.col("id").alias("video_id"), F.lit(True).alias("_v"))
    rows = (collection_video.select("collection_id", "video_id", "rank", "created_at")
            .join(has_c, "collection_id", "left").join(has_v, "video_id", "left"))
    missing = (F.when(F.col("_c").isNull() & F.col("_v").isNull(), F.lit("both"))
               .when(F.col("_c").isNull(), F.lit("collection"))
               .when(F.col("_v").isNull(), F.lit("video")))
    return (rows.withColumn("missing", missing).filter(F.col("missing").isNotNull())
            .select("collection_id", "video_id", "rank", "created_at", "missing"))


def orphan_playlist_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy items pointing at a missing playlist or video."""
    cat = Catalog(spark, base_dir)
    return orphan_items(cat.collection_video, cat.collections, cat.videos)


def top_videos_by_playlists(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k legacy videos held by the most distinct playlists."""
    cv = Catalog(spark, base_dir).collection_video
    per_video = (cv.select("video_id", "collection_id").distinct()
                 .groupBy("video_id").agg(F.count(F.lit(1)).alias("n_playlists")))
    order = [F.col("n_playlists").desc(), F.col("video_id").asc()]
    top = per_video.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def video_migration_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether, and into which datasources, each legacy video was migrated."""
    cat = Catalog(spark, base_dir)
    per_video = (mig.migrated_sources(cat.datasources).groupBy("video_id")
                 .agg(F.count(F.lit(1)).alias("n_sources"),
                      F.sort_array(F.collect_list("datasource_id")).alias("source_ids")))
    rows = cat.videos.select(F.col("id").alias("video_id")).join(per_video, "video_id", "left")
    n = F.coalesce(F.col("n_sources"), F.lit(0)).cast("bigint")
    return rows.select("video_id", (n > 0).alias("migrated"), n.alias("n_sources"),
                       F.coalesce(F.col("source_ids"), F.array().cast("array<string>"))
                       .alias("source_ids"))


# ---------------------------------------------------------------- tracks and sources

def track_source_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per logged track: its log rows, its readable play count and whether it exists."""
    cat = Catalog(spark, base_dir)
    logs = (cat.trackcountlog
            .select("track_id", scoring.play_count(F.col("data_source_count")).alias("c"))
            .groupBy("track_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.max("c").alias("source_count")))
    known = cat.tracks.select(F.col("id").alias("track_id"), F.lit(True).alias("known_track"))
    return (logs.join(known, "track_id", "left")
            .select("track_id", "n_rows", "source_count",
                    F.coalesce("known_track", F.lit(False)).alias("known_track")))


def release_matches(tracks: DataFrame, releases: DataFrame) -> DataFrame:
    """Per track: matching release rows (exact title and artist) and a valid one."""
    per_pair = (releases.groupBy(F.col("track_name").alias("title"),
                                 F.col("track_artist").alias("artist"))
                .agg(F.count(F.lit(1)).alias("n_release_rows"),
                     F.bool_or(F.col("valid") == 1).alias("has_valid_release")))
    t = tracks.select(F.col("id").alias("track_id"), "valid", "title", "artist")
    return (t.join(per_pair, ["title", "artist"], "left")
            .select("track_id", "valid",
                    F.coalesce("n_release_rows", F.lit(0)).cast("bigint").alias("n_release_rows"),
                    F.coalesce("has_valid_release", F.lit(False)).alias("has_valid_release")))


def track_release_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each track has a valid release of the same title and artist."""
    cat = Catalog(spark, base_dir)
    return release_matches(cat.tracks, cat.releases)


def datasource_uri_check(spark: SparkSession, base_dir: str,
                         prefix: str = WATCH_URL_PREFIX) -> DataFrame:
    """Video datasources with a non-canonical watch URL or a stale stored video id."""
    ds = Catalog(spark, base_dir).datasources.filter(F.col("source_name") == "youtube")
    uri, yid = F.col("source_uri"), F.col("youtube_id")
    canonical = F.coalesce(urls.is_canonical_watch_url(uri, prefix), F.lit(False))
    problem = (F.when(~canonical, F.lit("bad_uri"))
               .when(yid.isNull() | (yid != urls.youtube_id_from_url(uri)), F.lit("id_mismatch")))
    return (ds.select("id", "source_uri", "youtube_id", problem.alias("problem"))
            .filter(F.col("problem").isNotNull()))


def existing_link_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first failing check of each existing playlist link."""
    cat = Catalog(spark, base_dir)
    cd = cat.collection_datasource
    playlists = cat.collections.select(F.col("uuid").alias("collection_id"),
                                       F.lit(True).alias("_pl"))
    sources = cat.datasources.select(F.col("id").alias("datasource_id"),
                                     F.col("source_uri").alias("_uri"), F.lit(True).alias("_ds"))
    rows = (cd.select("collection_id", "datasource_id", "source_uri")
            .join(playlists, "collection_id", "left").join(sources, "datasource_id", "left"))
    problem = (F.when(F.col("datasource_id").isin("nan", ""), F.lit("bad_source_id"))
               .when(F.col("_pl").isNull(), F.lit("unknown_playlist"))
               .when(F.col("_ds").isNull(), F.lit("unknown_source"))
               .when(~F.coalesce(F.col("source_uri") == F.col("_uri"), F.lit(False)),
                     F.lit("uri_mismatch")))
    return (rows.select("collection_id", "datasource_id", problem.alias("problem"))
            .filter(F.col("problem").isNotNull()))


# ---------------------------------------------------------------- migration decisions

def best_source_ties(spark: SparkSession, base_dir: str,
                     params: MigrationParams | None = None) -> DataFrame:
    """Pending URLs whose best source wins only on the id tie-break."""
    plan = mig.MigrationPlan(Catalog(spark, base_dir), params)
    cat = plan.cat
    cands = mig.source_candidates(None, plan.datasources, cat.tracks, cat.releases,
                                  cat.trackcountlog, plan.p)
    top = keep_first(cands.select("youtube_url", "source_count", "format_priority",
                                  "datasource_id"), ["youtube_url"], mig.candidate_order())
    top = top.select("youtube_url", F.col("source_count").alias("_c"),
                     F.col("format_priority").alias("_p"))
    tied = cands.join(top, "youtube_url").filter(
        F.col("source_count").eqNullSafe(F.col("_c")) & (F.col("format_priority") == F.col("_p")))
    ties = (tied.groupBy("youtube_url")
            .agg(F.count(F.lit(1)).alias("n_tied"), F.min("datasource_id").alias("chosen_id"),
                 F.sort_array(F.collect_list("datasource_id")).alias("tied_ids"))
            .filter(F.col("n_tied") >= 2))
    return ties.join(mig.pending_urls(plan.pending), "youtube_url", "left_semi")


def unmatched_url_reasons(spark: SparkSession, base_dir: str,
                          params: MigrationParams | None = None) -> DataFrame:
    """For each unmatched URL, the first rule at which its sources fail."""
    plan = mig.MigrationPlan(Catalog(spark, base_dir), params)
    cat = plan.cat
    tracks = (release_matches(cat.tracks.select("id", "title", "artist", "valid"),
                              cat.releases.filter(F.col("valid") == 1))
              .select("track_id", F.col("valid").alias("_tv"), "has_valid_release"))
    # Per-URL facts come from the datasources side alone; the unmatched URLs
    # (one pass over the pending items) meet them in a single join.
    ds = (plan.datasources.filter(F.col("source_uri").isNotNull())
          .select(F.col("source_uri").alias("youtube_url"), "valid", "track_id")
          .join(tracks, "track_id", "left"))
    valid = F.col("valid") == 1
    with_track = valid & F.col("track_id").isNotNull() & (F.col("track_id") != "")
    valid_track = with_track & (F.col("_tv") == 1)
    per_url = ds.groupBy("youtube_url").agg(
        F.count(F.lit(1)).alias("n_sources"),
        F.bool_or(valid).alias("_any_valid"),
        F.bool_or(with_track).alias("_any_track"),
        F.bool_or(valid_track).alias("_any_valid_track"))
    rows = plan.unmatched.join(per_url, "youtube_url", "left")
    reason = (F.when(F.col("n_sources").isNull(), F.lit("no_source"))
              .when(~F.coalesce(F.col("_any_valid"), F.lit(False)), F.lit("no_valid_source"))
              .when(~F.coalesce(F.col("_any_track"), F.lit(False)), F.lit("no_track_id"))
              .when(~F.coalesce(F.col("_any_valid_track"), F.lit(False)), F.lit("no_valid_track"))
              .otherwise(F.lit("no_valid_release")))
    return rows.select("youtube_url", reason.alias("reason"),
                       F.coalesce("n_sources", F.lit(0)).cast("bigint").alias("n_sources"))


def link_key_conflicts(spark: SparkSession, base_dir: str,
                       params: MigrationParams | None = None) -> DataFrame:
    """New links that would break the (collection_id, datasource_id) key."""
    plan = mig.MigrationPlan(Catalog(spark, base_dir), params)
    new = plan.links().filter(F.col("datasource_id").isNotNull()).select(
        "collection_id", "datasource_id", "source_uri")
    key = ["collection_id", "datasource_id"]
    existing = (plan.collection_datasource
                .groupBy(*key).agg(F.min("source_uri").alias("existing_source_uri"),
                                   F.lit(True).alias("_exists")))
    repeats = new.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    rows = new.join(existing, key, "left").join(repeats, key)
    reason = (F.when(F.col("_exists"), F.lit("exists"))
              .when(F.col("_n") > 1, F.lit("repeated")))
    return (rows.select(*key, "source_uri", reason.alias("reason"),
                        F.when(F.col("_exists"), F.col("existing_source_uri"))
                        .alias("existing_source_uri"))
            .filter(F.col("reason").isNotNull()))


def _link_status(plan: mig.MigrationPlan) -> DataFrame:
    """One row per pending (playlist, URL) pair: how it resolves and its item count."""
    r = plan.resolved(count_items=True)
    how = (F.when(F.col("via_best"), F.lit("best"))
           .when(F.col("datasource_id").isNull(), F.lit("unresolved"))
           .otherwise(F.lit("migrated")))
    return r.select("collection_uuid", "youtube_url", "user_id", "n_items", how.alias("how"))


def _counts(df: DataFrame, key: str) -> DataFrame:
    how = F.col("how")
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_pairs"),
        F.sum("n_items").alias("n_items"),
        F.count_distinct("collection_uuid").alias("n_playlists"),
        F.count(F.when(how == "best", True)).alias("n_best"),
        F.count(F.when(how == "migrated", True)).alias("n_migrated"),
        F.count(F.when(how == "unresolved", True)).alias("n_unresolved"))


def migration_summary_by_collection(spark: SparkSession, base_dir: str,
                                    params: MigrationParams | None = None) -> DataFrame:
    """Per playlist: pending items and how their URLs resolve."""
    plan = mig.MigrationPlan(Catalog(spark, base_dir), params)
    pairs = _counts(_link_status(plan), "collection_uuid")
    return pairs.select("collection_uuid", "n_items", F.col("_pairs").alias("n_urls"), "n_best",
                        "n_migrated", "n_unresolved")


def migration_summary_by_owner(spark: SparkSession, base_dir: str,
                               params: MigrationParams | None = None) -> DataFrame:
    """Per playlist owner: pending playlists and links and how they resolve."""
    plan = mig.MigrationPlan(Catalog(spark, base_dir), params)
    pairs = _counts(_link_status(plan), "user_id")
    return pairs.select("user_id", "n_playlists", F.col("_pairs").alias("n_links"), "n_best",
                        "n_migrated", "n_unresolved")


def priority_collisions(existing: DataFrame, added: DataFrame) -> DataFrame:
    """Playlists where a link added by the run shares its priority with another link.

    ``existing`` and ``added`` are link-table rows (``collection_id``,
    ``priority``).  Counts are taken per (playlist, priority) first, so a huge
    playlist is spread over many tasks, and only then per playlist.  A NULL
    priority holds no position and never collides; such links still count in
    ``n_links``.
    """
    rows = (existing.select("collection_id", "priority", F.lit(0).alias("_new"))
            .unionByName(added.select("collection_id", "priority", F.lit(1).alias("_new"))))
    slots = rows.groupBy("collection_id", "priority").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_new").alias("_n_new"))
    colliding = (F.col("priority").isNotNull() & (F.col("_n") > 1) & (F.col("_n_new") > 0))
    per_playlist = slots.groupBy("collection_id").agg(
        F.sum("_n").alias("n_links"),
        F.sum("_n_new").alias("n_new_links"),
        F.count("priority").alias("n_priorities"),
        F.count(F.when(colliding, True)).alias("n_colliding"),
        F.sum(F.when(colliding, F.col("_n"))).alias("n_colliding_links"),
        F.min(F.when(colliding, F.col("priority"))).alias("first_colliding"))
    return per_playlist.filter(F.col("n_colliding") > 0).select(
        "collection_id", "n_links", "n_new_links", "n_priorities", "n_colliding",
        "n_colliding_links", "first_colliding")


def playlist_priority_collisions(spark: SparkSession, base_dir: str,
                                params: MigrationParams | None = None) -> DataFrame:
    """Playlists whose links would repeat a priority once this run's links are added.

    Priorities order a playlist's links; the run copies each legacy item's
    rank, so two items at one rank, or a new link landing on an existing
    link's position, leave the order ambiguous.  The report lists those
    playlists so editors can renumber them before the new model serves them.
    """
    plan = mig.MigrationPlan(Catalog(spark, base_dir), params)
    added = merges.new_links(plan.links(), plan.collection_datasource)
    return priority_collisions(plan.collection_datasource, added)


# ---------------------------------------------------------------- crawl tasks

def task_detail_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """The JSON detail of every crawl task as columns."""
    t = Catalog(spark, base_dir).crawlingtasks
    d = F.col("task_detail")
    return t.select(F.col("id").alias("task_id"), "action_id", "status",
                    jsondoc.is_object(d).alias("readable"),
                    jsondoc.text_at(d, "$.url").alias("url"),
                    jsondoc.text_at(d, "$.object_type").alias("object_type"),
                    jsondoc.text_at(d, "$.when_exists").alias("when_exists"),
                    jsondoc.text_at(d, "$.PIC").alias("pic"))


def daily_status(tasks: DataFrame, action_id: str = IMAGE_ACTION_ID) -> DataFrame:
    return (tasks.filter(F.col("action_id") == action_id)
            .groupBy(F.to_date("created_at").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("n_tasks"),
                 F.count_distinct("object_id").alias("n_objects")))


def image_task_daily_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Image crawl tasks per creation day and status."""
    return daily_status(Catalog(spark, base_dir).crawlingtasks)


# ---------------------------------------------------------------- estimates

# log2 of the HLL sketch size: relative standard error about 0.6% once a group
# leaves the sketch's exact small-set mode.
SKETCH_LG_K = 14


def distinct_estimate(column: str) -> F.Column:
    """Distinct count estimated with a DataSketches HLL sketch.

    Small groups are counted from exact hash coupons (no register collisions),
    large ones with the HLL estimator; partial sketches merge map-side.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_LG_K)).cast("double")


def approx_pending_urls_per_owner(spark: SparkSession, base_dir: str,
                                  params: MigrationParams | None = None) -> DataFrame:
    """Estimated distinct pending watch URLs per playlist owner."""
    pending = mig.MigrationPlan(Catalog(spark, base_dir), params).pending
    return pending.groupBy("user_id").agg(distinct_estimate("youtube_url").alias("est_urls"),
                                          F.count(F.lit(1)).alias("n_items"))


def approx_playlist_reach_per_video(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct playlists per legacy video."""
    cv = Catalog(spark, base_dir).collection_video
    return cv.groupBy("video_id").agg(distinct_estimate("collection_id").alias("est_playlists"),
                                      F.count(F.lit(1)).alias("n_rows"))


def approx_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of duration per source name."""
    ds = Catalog(spark, base_dir).datasources
    q = F.percentile_approx("duration_ms", [0.5, 0.95], 10000)
    return (ds.groupBy("source_name")
            .agg(F.count("duration_ms").alias("n"), q.alias("_q"))
            .select("source_name", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p95")))


# ---------------------------------------------------------------- repairs

def stale_migrated_sources(spark: SparkSession, base_dir: str,
                           prefix: str = WATCH_URL_PREFIX) -> DataFrame:
    """Sources migrated from a legacy video that no longer agree with it.

    Link resolution through ``old_video_id`` trusts that the source still
    carries the video's watch URL.  ``missing_video``: the video is gone;
    ``url_changed``: the video's current URL differs from the source's (or
    either is NULL).
    """
    cat = Catalog(spark, base_dir)
    vids = mig.video_urls(cat.videos, prefix).select(
        F.col("video_id").alias("old_video_id"), F.col("youtube_url").alias("video_url"),
        F.lit(True).alias("_known"))
    rows = (cat.datasources.filter(F.col("old_video_id").isNotNull())
            .select("id", "old_video_id", "source_uri")
            .join(vids, "old_video_id", "left"))
    problem = (F.when(F.col("_known").isNull(), F.lit("missing_video"))
               .when(~F.coalesce(F.col("source_uri") == F.col("video_url"), F.lit(False)),
                     F.lit("url_changed")))
    return (rows.select("id", "old_video_id", "source_uri", "video_url",
                        problem.alias("problem"))
            .filter(F.col("problem").isNotNull()))
