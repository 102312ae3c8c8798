"""Deliveries: jobs that write their result and return what was written.

Each writes to a fresh folder under the shared work folder (or to a given
folder) and reads the written data back, so a run proves the sink end to end:
a report with a header row at a new destination, a labelled sheet snapshot,
an ordered change script, an appended task batch and a new catalog snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekeep.config import SINGLEPAGE, CurationParams, MigrationParams
from tunekeep.plans import curation, merges, scripts
from tunekeep.session import fresh_work_dir
from tunekeep.sinks.files import (append_batch, read_batches, write_report, write_script,
                                  write_snapshot)
from tunekeep.sources.catalog import Catalog, table_path
from tunekeep.sources.schemas import CRAWLINGTASKS, TRACKS


def _dest(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return out_dir or fresh_work_dir(spark, purpose)


def delivered_track_wiki_report(spark: SparkSession, base_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """The track wiki report written as CSV with a header row, read back."""
    report = curation.track_wiki_report(spark, base_dir)
    dest = f"{_dest(spark, out_dir, 'track-wiki-report')}/report.csv"
    write_report(report, dest)
    return (spark.read.schema(report.schema).option("header", True).option("escape", '"')
            .option("multiLine", True).csv(dest))


def delivered_labelled_sheet(spark: SparkSession, base_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """A new snapshot of the track sheet with the wiki label added, read back."""
    cat = Catalog(spark, base_dir)
    snap = curation.labelled_sheet(cat.sheet_rows, SINGLEPAGE)
    dest = f"{_dest(spark, out_dir, 'labelled-sheet')}/sheet_rows.parquet"
    write_snapshot(snap, dest, source_path=table_path(base_dir, "sheet_rows"))
    return spark.read.parquet(dest)


def delivered_link_script(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          params: MigrationParams | None = None) -> DataFrame:
    """The link insert script written as ordered text lines, read back."""
    stmts = scripts.link_insert_script(spark, base_dir, params)
    dest = f"{_dest(spark, out_dir, 'link-script')}/links.sql"
    write_script(stmts, dest, ["collection_id", "priority", "source_uri"])
    return spark.read.text(dest).select(F.col("value").alias("statement"))


def delivered_task_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         params: CurationParams | None = None) -> DataFrame:
    """The task queue after appending this run's image tasks as a batch, read back.

    Appending the same run again replaces its batch, so the queue is unchanged.
    A queue in ``out_dir`` may hold other runs' batches, so ``params`` must then
    name this run.
    """
    if out_dir and params is None:
        raise ValueError("appending to a queue needs params with a run id of its own")
    p = params or CurationParams()
    cat = Catalog(spark, base_dir)
    table = f"{_dest(spark, out_dir, 'task-queue')}/crawlingtasks"
    queue = cat.crawlingtasks.unionByName(read_batches(spark, table, CRAWLINGTASKS, p.run_id))
    added = merges.new_tasks(merges.sheet_tasks(cat.sheet_rows, p), queue)
    append_batch(added.select(*CRAWLINGTASKS.fieldNames()), table, p.run_id)
    return cat.crawlingtasks.unionByName(read_batches(spark, table, CRAWLINGTASKS))


def delivered_tracks_snapshot(spark: SparkSession, base_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """A new tracks table in which only the reviewed documents changed, read back."""
    cat = Catalog(spark, base_dir)
    updates = curation.wiki_update(cat.sheet_rows, cat.tracks, SINGLEPAGE, "id")
    snap = curation.updated_snapshot(cat.tracks, updates, "id")
    dest = f"{_dest(spark, out_dir, 'tracks-snapshot')}/tracks.parquet"
    write_snapshot(snap, dest, source_path=table_path(base_dir, "tracks"))
    return spark.read.schema(TRACKS).parquet(dest)
