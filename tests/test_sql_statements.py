"""Each job with a SQL statement of its result is compared with DuckDB.

At sf0.01, and on the odd tables: a small catalog with NULLs, repeated rows
and repeated keys.
"""

import os
import tempfile

import duckdb
import pytest

from tests.conftest import TABLES, duck_rows, spark_rows
from tunekeep.plans import audits, curation, deliveries, migration, retries, upkeep, web
from tunekeep.streaming import jobs as streams
from tunekeep.plans import curation_sql, migration_sql, upkeep_sql, web_sql

ORACLE_SQL = {**migration_sql.ORACLE_SQL, **curation_sql.ORACLE_SQL, **web_sql.ORACLE_SQL, **upkeep_sql.ORACLE_SQL}

JOBS = {
    "backfill_rollback": upkeep.backfill_rollback,
    "source_track_assignment": upkeep.source_track_assignment,
    "next_review_sheets": upkeep.next_review_sheets,
    "pending_playlist_items": migration.pending_playlist_items,
    "best_source_per_url": migration.best_source_per_url,
    "unmatched_urls": migration.unmatched_urls,
    "ranked_source_candidates": migration.ranked_source_candidates,
    "links_from_migrated": migration.links_from_migrated,
    "links_from_best": migration.links_from_best,
    "playlist_links": migration.playlist_links,
    "unresolved_links": migration.unresolved_links,
    "video_watch_urls": audits.video_watch_urls,
    "migration_summary_by_collection": audits.migration_summary_by_collection,
    "track_source_counts": audits.track_source_counts,
    "repeated_playlist_items": audits.repeated_playlist_items,
    "orphan_playlist_items": audits.orphan_playlist_items,
    "top_videos_by_playlists": audits.top_videos_by_playlists,
    "image_task_daily_status": audits.image_task_daily_status,
    "track_release_match": audits.track_release_match,
    "existing_link_audit": audits.existing_link_audit,
    "playlist_priority_collisions": audits.playlist_priority_collisions,
    "datasource_uri_check": audits.datasource_uri_check,
    "singlepage_sheet_rows": curation.singlepage_sheet_rows,
    "albumpage_sheet_rows": curation.albumpage_sheet_rows,
    "sheet_row_rejects": curation.sheet_row_rejects,
    "track_wiki_report": curation.track_wiki_report,
    "album_wiki_report": curation.album_wiki_report,
    "track_lyrics_report": curation.track_lyrics_report,
    "sheet_unknown_keys": curation.sheet_unknown_keys,
    "track_wiki_review_labels": curation.track_wiki_review_labels,
    "album_wiki_review_labels": curation.album_wiki_review_labels,
    "wiki_edit_net_effect": curation.wiki_edit_net_effect,
    "track_wiki_change_set": curation.track_wiki_change_set,
    "album_wiki_change_set": curation.album_wiki_change_set,
    "wiki_status_tracks": curation.wiki_status_tracks,
    "wiki_status_albums": curation.wiki_status_albums,
    "task_detail_fields": audits.task_detail_fields,
    "image_requests_unknown_artists": curation.image_requests_unknown_artists,
    "failed_image_report_singlepage": curation.failed_image_report_singlepage,
    "failed_image_report_albumpage": curation.failed_image_report_albumpage,
    "duplicate_video_urls": audits.duplicate_video_urls,
    "video_migration_status": audits.video_migration_status,
    "backfill_datasources": migration.backfill_datasources,
    "link_key_conflicts": audits.link_key_conflicts,
    "best_source_ties": audits.best_source_ties,
    "unmatched_url_reasons": audits.unmatched_url_reasons,
    "migration_summary_by_owner": audits.migration_summary_by_owner,
    "image_crawl_tasks_singlepage": curation.image_crawl_tasks_singlepage,
    "image_crawl_tasks_albumpage": curation.image_crawl_tasks_albumpage,
    "sink_report": deliveries.delivered_track_wiki_report,
    "sink_append": deliveries.delivered_task_batch,
    "stale_migrated_sources": audits.stale_migrated_sources,
    "best_source_per_url_ci": migration.best_source_per_url_ci,
    "sheet_conflicting_reviews": curation.sheet_conflicting_reviews,
    "web_playlist_items": web.web_playlist_items,
    "playlist_cutover_readiness": web.playlist_cutover_readiness,
    "playlist_link_repair": web.playlist_link_repair,
    "image_task_retry_queue": retries.image_task_retry_queue,
    "pending_items_stream": streams.pending_items_stream,
    "playlist_links_stream": streams.playlist_links_stream,
    "image_task_status_stream": streams.image_task_status_stream,
}

JSON_COLUMNS = {"backfill_datasources": ("info", "ext"),
                "image_crawl_tasks_singlepage": ("task_detail",),
                "image_crawl_tasks_albumpage": ("task_detail",),
                "sink_append": ("task_detail",)}


ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def odd_duck():
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{ODD}/{t}.parquet')")
    return con


def compare(spark, base_dir, con, name):
    df = JOBS[name](spark, base_dir)
    json_cols = JSON_COLUMNS.get(name, ())
    got = spark_rows(df, json_cols)
    want = duck_rows(con, ORACLE_SQL[name], df.columns, json_cols)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, sf_dir, duck, name):
    compare(spark, sf_dir, duck, name)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_on_odd_tables(spark, odd_duck, name):
    compare(spark, ODD, odd_duck, name)
