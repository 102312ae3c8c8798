"""Streaming jobs.

* ``pending_items_stream``: legacy playlist items stream in; stream-static
  joins and an anti-join against the link table emit pending items as they
  arrive.  Append-only, so the file sink gives exactly-once output.
* ``playlist_links_stream``: each pending item carries the source of its video
  (best or migrated, resolved once per run from the static catalog); a keyed min aggregate keeps the first item per (playlist, URL) and
  emits updates when a later item sorts first.
* ``image_task_status_stream``: crawl tasks stream in; per (day, status,
  object) counts are maintained, and the daily view sums them.

No watermark is used: the jobs must count arbitrarily late rows, so state
holds one entry per key for the life of the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, IntegerType, LongType, StringType, StructField,
                               StructType)

from tunekeep.config import IMAGE_ACTION_ID, MigrationParams
from tunekeep.plans import migration as mig
from tunekeep.session import fresh_work_dir
from tunekeep.sources.catalog import Catalog
from tunekeep.sources.schemas import COLLECTION_DATASOURCE
from tunekeep.streaming.common import latest_updates, run_append, run_updates, table_stream


# Files read per micro-batch: large enough to amortise a batch over a big
# folder, small enough to keep each batch's shuffle modest.
FILES_PER_BATCH = 16


def pending_stream(spark: SparkSession, base_dir: str,
                   params: MigrationParams | None = None,
                   files_per_batch: int = FILES_PER_BATCH,
                   media: DataFrame | None = None) -> DataFrame:
    """Pending items of ``media`` (every video with a watch URL for None), as they arrive."""
    cat = Catalog(spark, base_dir)
    items = table_stream(spark, base_dir, "collection_video", files_per_batch)
    return mig.pending_items(cat.collections, items,
                             media if media is not None else mig.watch_media(cat.videos, params),
                             cat.collection_datasource, params)


def pending_items_stream(spark: SparkSession, base_dir: str,
                         params: MigrationParams | None = None,
                         work_dir: str | None = None,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Pending playlist items maintained from a stream of legacy items."""
    work = work_dir or fresh_work_dir(spark, "pending-items-stream")
    out = f"{work}/out"
    items = pending_stream(spark, base_dir, params, files_per_batch)
    run_append(items.select(*mig.PENDING_COLUMNS), out, f"{work}/checkpoint")
    schema = StructType([StructField("collection_uuid", StringType()),
                         StructField("youtube_url", StringType()),
                         StructField("video_id", LongType()),
                         StructField("rank", IntegerType()),
                         StructField("ext", StringType())])
    return spark.read.schema(schema).parquet(out)


def sourced_media(spark: SparkSession, base_dir: str, params: MigrationParams | None,
                  path: str) -> DataFrame:
    """Every video with the source it links through, computed once and written to ``path``.

    It depends on the static catalog alone, so micro-batches read this table
    instead of ranking all sources again.
    """
    cat = Catalog(spark, base_dir)
    best = mig.best_sources_all(cat.datasources, cat.tracks, cat.releases, cat.trackcountlog, params)
    media = mig.with_sources(mig.watch_media(cat.videos, params), best, cat.datasources)
    media.write.parquet(path)
    return spark.read.schema(media.schema).parquet(path)


def playlist_links_stream(spark: SparkSession, base_dir: str,
                          params: MigrationParams | None = None,
                          work_dir: str | None = None,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Final playlist links maintained from a stream of legacy items."""
    work = work_dir or fresh_work_dir(spark, "playlist-links-stream")
    media = sourced_media(spark, base_dir, params, fresh_work_dir(spark, "sourced-media"))
    cands = pending_stream(spark, base_dir, params, files_per_batch, media)
    first = F.min(F.struct(F.col("rank"), F.col("video_id"), F.col("ext").isNotNull(),
                           F.col("ext"), F.col("datasource_id").isNotNull(),
                           F.col("datasource_id"))).alias("_first")
    links = (cands.groupBy("collection_uuid", "youtube_url").agg(first)
             .select(F.col("collection_uuid").alias("collection_id"),
                     F.col("_first.datasource_id").alias("datasource_id"),
                     F.col("_first.rank").alias("priority"), F.col("_first.ext").alias("ext"),
                     F.col("youtube_url").alias("source_uri")))
    keys = ["collection_id", "source_uri"]
    run_updates(links, f"{work}/updates", f"{work}/checkpoint", keys)
    return latest_updates(spark, f"{work}/updates", COLLECTION_DATASOURCE, keys)


DAILY_OBJECT_COUNTS = StructType([StructField("day", DateType()),
                                  StructField("status", StringType()),
                                  StructField("object_id", StringType()),
                                  StructField("n", LongType())])


def image_task_status_stream(spark: SparkSession, base_dir: str,
                             action_id: str = IMAGE_ACTION_ID,
                             work_dir: str | None = None,
                             files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Daily image-task counts by status maintained from a stream of tasks."""
    work = work_dir or fresh_work_dir(spark, "image-task-status-stream")
    tasks = table_stream(spark, base_dir, "crawlingtasks", files_per_batch)
    counts = (tasks.filter(F.col("action_id") == action_id)
              .groupBy(F.to_date("created_at").alias("day"), "status", "object_id")
              .agg(F.count(F.lit(1)).alias("n")))
    keys = ["day", "status", "object_id"]
    run_updates(counts, f"{work}/updates", f"{work}/checkpoint", keys)
    current = latest_updates(spark, f"{work}/updates", DAILY_OBJECT_COUNTS, keys)
    return current.groupBy("day", "status").agg(F.sum("n").alias("n_tasks"),
                                                 F.count("object_id").alias("n_objects"))
