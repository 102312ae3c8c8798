"""Playlists in the new model: what they play, whether they are complete, and the repair of their links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekeep.config import MigrationParams
from tunekeep.functions import jsondoc
from tunekeep.operators.ranking import positions
from tunekeep.operators.staging import staged
from tunekeep.plans import migration as mig
from tunekeep.plans.merges import LINK_KEY
from tunekeep.session import fresh_work_dir
from tunekeep.sinks.files import write_quarantine, write_snapshot
from tunekeep.sources.catalog import Catalog, table_path


def live_playlists(collections: DataFrame, users: DataFrame) -> DataFrame:
    """``playlist_id`` and ``collection_uuid`` of the valid playlists of valid owners."""
    owners = users.filter(F.col("valid") == 1).select(F.col("id").alias("user_id"))
    return (collections.filter(F.col("valid") == 1).join(owners, "user_id", "left_semi")
            .select(F.col("id").alias("playlist_id"), F.col("uuid").alias("collection_uuid")))


def valid_sources(datasources: DataFrame) -> DataFrame:
    """Ids of the sources that can be played."""
    return datasources.filter(F.col("valid") == 1).select(F.col("id").alias("datasource_id"))


# ---------------------------------------------------------------- what playlists play

def playable_items(cat: Catalog, params: MigrationParams | None = None) -> DataFrame:
    """Every playable item of every live playlist, numbered in playing order.

    Items are ordered over range partitions, so a playlist with a large share of
    all links spreads over many tasks.
    """
    prefix = (params or MigrationParams()).info_key_prefix
    sources = cat.datasources.filter(F.col("valid") == 1).select(
        F.col("id").alias("datasource_id"), "track_id", "source_uri", "duration_ms", "info")
    tracks = cat.tracks.select(F.col("id").alias("track_id"), "title", "artist", F.lit(True).alias("has_track"))
    # Titles are looked up once for each source, not for each of its links.
    named = sources.join(tracks, "track_id", "left").select(
        "datasource_id", "source_uri", "duration_ms",
        *[F.when(F.col("has_track"), F.col(name)).otherwise(jsondoc.string_at(F.col("info"), f"{prefix}_{name}")).alias(name)
          for name in ("title", "artist")])
    links = cat.collection_datasource.select(F.col("collection_id").alias("collection_uuid"), "datasource_id", "priority", "ext")
    items = links.join(live_playlists(cat.collections, cat.users), "collection_uuid").join(named, "datasource_id")
    order = [F.col("priority").asc_nulls_last(), F.col("datasource_id").asc()]
    return positions(items, ["playlist_id"], order).select(
        "playlist_id", "collection_uuid", "position", "datasource_id", "source_uri", "title", "artist", "duration_ms", "ext")


def web_playlist_items(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The playlists as the web shows them, written as a table and read back."""
    path = f"{out_dir or fresh_work_dir(spark, 'web-playlists')}/web_playlist_items.parquet"
    write_snapshot(playable_items(Catalog(spark, base_dir)), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- cutover

def cutover_readiness(cat: Catalog, params: MigrationParams | None = None) -> DataFrame:
    """For each live playlist, how many of its watch URLs the new model plays, and why it lacks the others."""
    p = params or MigrationParams()
    playlists = live_playlists(cat.collections, cat.users)
    late = F.coalesce(F.col("created_at") > F.lit(p.cutoff).cast("timestamp_ntz"), F.lit(False))
    held = (cat.collection_video.select("collection_id", "video_id", late.alias("late"))
            .join(mig.watch_media(cat.videos, p), "video_id")
            .groupBy("collection_id", "youtube_url").agg(F.max("late").alias("late")))
    linked = (cat.collection_datasource.select("collection_id", "source_uri", "datasource_id")
              .join(valid_sources(cat.datasources).withColumn("plays", F.lit(True)), "datasource_id", "left")
              .groupBy(F.col("collection_id").alias("collection_uuid"), F.col("source_uri").alias("youtube_url"))
              .agg(F.coalesce(F.max("plays"), F.lit(False)).alias("plays")))
    state = (F.when(F.col("plays"), "playable").when(F.col("plays").isNotNull(), "broken")
             .when(F.col("late"), "pending").otherwise("left_out"))
    counted = (held.withColumnRenamed("collection_id", "playlist_id").join(playlists, "playlist_id")
               .join(linked, ["collection_uuid", "youtube_url"], "left").withColumn("state", state)
               .groupBy("playlist_id").agg(F.count("*").alias("n_urls"), *[
                   F.count(F.when(F.col("state") == name, 1)).alias(f"n_{name}")
                   for name in ("playable", "broken", "pending", "left_out")]))
    numbers = [c for c in counted.columns if c != "playlist_id"]
    return (playlists.join(counted, "playlist_id", "left")
            .select("playlist_id", "collection_uuid", *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers])
            .withColumn("ready", F.col("n_playable") == F.col("n_urls")))


def playlist_cutover_readiness(spark: SparkSession, base_dir: str, params: MigrationParams | None = None) -> DataFrame:
    """Whether each live playlist can be switched to the new model, and what is missing."""
    return cutover_readiness(Catalog(spark, base_dir), params)


# ---------------------------------------------------------------- link repair

def replacements(cat: Catalog, params: MigrationParams | None = None) -> DataFrame:
    """The source that a link to each URL should have: the best one, or else the smallest valid migrated one."""
    best = mig.best_sources_all(cat.datasources, cat.tracks, cat.releases, cat.trackcountlog, params)
    migrated = (cat.datasources.filter((F.col("valid") == 1) & F.col("old_video_id").isNotNull())
                .groupBy(F.col("source_uri").alias("youtube_url")).agg(F.min("id").alias("migrated")))
    return (best.join(migrated, "youtube_url", "full").filter("youtube_url is not null")
            .select(F.col("youtube_url").alias("source_uri"), F.coalesce("datasource_id", "migrated").alias("new_datasource_id")))


def broken_links(cat: Catalog, params: MigrationParams | None = None) -> DataFrame:
    """Links without a valid source, the source that each should have, and what becomes of it.

    A playlist links a source once.  Of several broken links that want the same
    one, that with the lowest priority takes it; the others are covered by it,
    or all of them by a link that the playlist already has.
    """
    links = cat.collection_datasource
    broken = links.join(valid_sources(cat.datasources), "datasource_id", "left_anti").select(*LINK_KEY, "source_uri", "priority")
    # Written, so that a URL with a large share of the broken links is split over tasks.
    found = staged(broken.join(staged(replacements(cat, params), "replacements"), "source_uri", "left"), "broken-links")
    wanted = ["collection_id", "new_datasource_id"]
    first = F.min(F.struct(F.col("priority").isNull(), F.col("priority"), F.col("datasource_id"))).getField("datasource_id")
    taken = links.select("collection_id", F.col("datasource_id").alias("new_datasource_id"))
    winners = (found.filter("new_datasource_id is not null").groupBy(*wanted).agg(first.alias("datasource_id"))
               .join(taken, wanted, "left_anti").select(*LINK_KEY, F.lit(True).alias("wins")))
    outcome = (F.when(F.col("new_datasource_id").isNull(), "unresolved").when(F.col("wins"), "repointed").otherwise("covered"))
    return found.join(winners, LINK_KEY, "left").select(*LINK_KEY, "source_uri", "new_datasource_id", outcome.alias("outcome"))


def repaired_links(links: DataFrame, broken: DataFrame) -> DataFrame:
    """The link table with repointed links on their new source and without covered ones."""
    changes = broken.filter("outcome != 'unresolved'").select(*LINK_KEY, "new_datasource_id", "outcome")
    new = F.coalesce("new_datasource_id", "datasource_id").alias("datasource_id")
    return (links.join(changes, LINK_KEY, "left").filter("outcome is null or outcome = 'repointed'")
            .select(*[new if c == "datasource_id" else F.col(c) for c in links.columns]))


def playlist_link_repair(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair the links to missing sources in a new version of the link table; returns the broken links.

    Unresolved ones are also written to a table of their own, for review.
    """
    cat, dest = Catalog(spark, base_dir), out_dir or fresh_work_dir(spark, "link-repair")
    broken = staged(broken_links(cat), "link-outcomes")
    write_quarantine(broken.filter("outcome = 'unresolved'"), f"{dest}/unresolved_links.parquet")
    write_snapshot(repaired_links(cat.collection_datasource, broken), table_path(dest, "collection_datasource"),
                   source_path=table_path(base_dir, "collection_datasource"))
    return broken
