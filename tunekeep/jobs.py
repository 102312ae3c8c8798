"""Every job by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tunekeep.plans import (audits, curation, daily, deliveries, identity, merges, migration, retries,
                            scripts, upkeep, web)
from tunekeep.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    f.__name__: f for f in (
        migration.pending_playlist_items, migration.best_source_per_url,
        migration.best_source_per_url_ci, migration.unmatched_urls,
        migration.ranked_source_candidates, migration.links_from_migrated,
        migration.links_from_best, migration.playlist_links, migration.backfill_datasources,
        migration.unresolved_links,
        curation.album_wiki_report, curation.track_wiki_report, curation.track_lyrics_report,
        curation.image_crawl_tasks_singlepage, curation.image_crawl_tasks_albumpage,
        curation.failed_image_report_singlepage, curation.failed_image_report_albumpage,
        curation.singlepage_sheet_rows, curation.albumpage_sheet_rows,
        curation.sheet_unknown_keys, curation.sheet_row_rejects,
        curation.image_requests_unknown_artists, curation.track_wiki_update,
        curation.album_wiki_update, curation.track_wiki_review_labels,
        curation.album_wiki_review_labels, curation.wiki_edit_net_effect,
        curation.track_wiki_change_set, curation.album_wiki_change_set,
        curation.wiki_status_tracks, curation.wiki_status_albums,
        daily.daily_curation_run, retries.image_task_retry_queue, web.web_playlist_items,
        web.playlist_cutover_readiness, web.playlist_link_repair,
        upkeep.backfill_rollback, upkeep.source_track_assignment, upkeep.next_review_sheets,
        scripts.crawl_task_insert_script, scripts.track_wiki_change_script,
        scripts.album_wiki_change_script, scripts.backfill_insert_script,
        scripts.link_insert_script,
        merges.collection_datasource_merge, merges.datasources_merge, merges.crawlingtasks_merge,
        audits.track_source_counts, audits.repeated_playlist_items, audits.orphan_playlist_items,
        audits.duplicate_video_urls, audits.top_videos_by_playlists,
        audits.migration_summary_by_collection, audits.migration_summary_by_owner,
        audits.task_detail_fields, audits.image_task_daily_status, audits.video_watch_urls,
        audits.video_migration_status, audits.best_source_ties, audits.link_key_conflicts,
        audits.existing_link_audit, audits.datasource_uri_check, audits.track_release_match,
        audits.unmatched_url_reasons, audits.approx_pending_urls_per_owner,
        audits.approx_playlist_reach_per_video, audits.approx_duration_quantiles,
        identity.media_identity_groups, audits.stale_migrated_sources,
        curation.sheet_conflicting_reviews, audits.playlist_priority_collisions,
        deliveries.delivered_track_wiki_report, deliveries.delivered_labelled_sheet,
        deliveries.delivered_link_script, deliveries.delivered_task_batch,
        deliveries.delivered_tracks_snapshot,
        streams.pending_items_stream, streams.playlist_links_stream,
        streams.image_task_status_stream,
    )
}
