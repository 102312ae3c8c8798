"""DuckDB SQL stating what the jobs on migrated playlists, image retries and the daily curation return.

Written independently of the DataFrame jobs, over the catalog tables
registered as views under their table names, with default parameters.
"""

from __future__ import annotations

from tunekeep.plans.curation_sql import SHEET_CTES, readable, string_at
from tunekeep.plans.migration_sql import VIDEO_URL_CTE, candidate_ctes

_LIVE = """
live AS (
  SELECT id AS playlist_id, uuid AS collection_uuid FROM collections
  WHERE valid = 1 AND user_id IN (SELECT id FROM users WHERE valid = 1)
)"""

WEB_PLAYLIST_ITEMS_SQL = "WITH " + _LIVE + f"""
SELECT playlist_id, collection_uuid,
       CAST(row_number() OVER (PARTITION BY playlist_id
                               ORDER BY l.priority NULLS LAST, d.id) AS INTEGER) AS position,
       d.id AS datasource_id, d.source_uri,
       CASE WHEN t.id IS NOT NULL THEN t.title ELSE {string_at('d.info', 'legacy_title')} END AS title,
       CASE WHEN t.id IS NOT NULL THEN t.artist ELSE {string_at('d.info', 'legacy_artist')} END AS artist,
       d.duration_ms, l.ext
FROM live JOIN collection_datasource l ON l.collection_id = collection_uuid
JOIN datasources d ON d.id = l.datasource_id AND d.valid = 1
LEFT JOIN tracks t ON t.id = d.track_id"""

PLAYLIST_CUTOVER_READINESS_SQL = "WITH " + VIDEO_URL_CTE + "," + _LIVE + """,
held AS (
  SELECT p.playlist_id, p.collection_uuid, v.youtube_url,
         coalesce(bool_or(cv.created_at > TIMESTAMP '2019-06-28 00:00:00'), false) AS late
  FROM live p JOIN collection_video cv ON cv.collection_id = p.playlist_id
  JOIN video_urls v ON v.video_id = cv.video_id AND v.valid = 1 AND v.youtube_url IS NOT NULL
  GROUP BY 1, 2, 3
),
judged AS (
  SELECT h.*, EXISTS (SELECT 1 FROM collection_datasource l
                      WHERE l.collection_id = h.collection_uuid AND l.source_uri = h.youtube_url) AS linked,
         EXISTS (SELECT 1 FROM collection_datasource l JOIN datasources d ON d.id = l.datasource_id AND d.valid = 1
                 WHERE l.collection_id = h.collection_uuid AND l.source_uri = h.youtube_url) AS plays
  FROM held h
)
SELECT p.playlist_id, p.collection_uuid, count(youtube_url) AS n_urls, count(*) FILTER (plays) AS n_playable,
       count(*) FILTER (linked AND NOT plays) AS n_broken, count(*) FILTER (NOT linked AND late) AS n_pending,
       count(*) FILTER (NOT linked AND NOT late) AS n_left_out,
       count(*) FILTER (plays) = count(youtube_url) AS ready
FROM live p LEFT JOIN judged j ON j.playlist_id = p.playlist_id GROUP BY 1, 2"""

# The best sources are those of the links' own URLs instead of pending ones.
PLAYLIST_LINK_REPAIR_SQL = "WITH " + candidate_ctes("SELECT source_uri FROM collection_datasource") + """,
broken AS (
  SELECT l.*, coalesce(b.datasource_id, (SELECT min(d.id) FROM datasources d WHERE d.source_uri = l.source_uri
                                         AND d.valid = 1 AND d.old_video_id IS NOT NULL)) AS new_id
  FROM collection_datasource l LEFT JOIN best b ON b.youtube_url = l.source_uri
  WHERE NOT EXISTS (SELECT 1 FROM datasources d WHERE d.id = l.datasource_id AND d.valid = 1)
),
claims AS (
  SELECT *, row_number() OVER (PARTITION BY collection_id, new_id ORDER BY priority NULLS LAST, datasource_id) AS claim,
         EXISTS (SELECT 1 FROM collection_datasource o
                 WHERE o.collection_id = broken.collection_id AND o.datasource_id = broken.new_id) AS present
  FROM broken
)
SELECT collection_id, datasource_id, source_uri, new_id AS new_datasource_id,
       CASE WHEN new_id IS NULL THEN 'unresolved' WHEN present OR claim > 1 THEN 'covered' ELSE 'repointed' END AS outcome
FROM claims"""

IMAGE_TASK_RETRY_QUEUE_SQL = f"""
WITH newest AS (
  SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY created_at DESC, id) AS age
  FROM crawlingtasks
  WHERE action_id = 'T4XK9QZB2M7WLC1RVN8JHD5PYE3AGS06' AND created_at <= TIMESTAMP '2021-03-16 00:00:00'
    AND object_id IN (SELECT uuid FROM artists)
)
SELECT object_id, upper(md5(concat_ws(chr(31), 'curation', 'image-retry', id))) AS id, id AS retried_task_id,
       action_id, 99 AS priority, task_detail, {string_at('task_detail', 'url')} AS url
FROM newest
WHERE age = 1 AND status = 'incomplete' AND created_at <= TIMESTAMP '2021-03-15 00:00:00'
  AND {string_at('task_detail', 'url')} <> ''"""

DAILY_CURATION_RUN_SQL = "WITH " + SHEET_CTES + f""",
listed AS (
  SELECT 'singlepage' AS sheet, row_pos FROM sp WHERE "TrackId" IN (SELECT k FROM track_keys)
                                                      AND "TrackId" IN (SELECT id FROM tracks)
  UNION ALL
  SELECT 'albumpage', row_pos FROM ap WHERE albumuuid IN (SELECT k FROM album_keys) AND albumuuid IN (SELECT uuid FROM albums)
),
documents AS (SELECT 'singlepage' AS sheet, id AS key, info FROM tracks
              UNION ALL SELECT 'albumpage', uuid, info FROM albums),
edits AS (
  SELECT e.sheet, e.row_pos, CASE WHEN d.key IS NULL THEN 'unknown_key' WHEN NOT {readable('d.info')} THEN 'unreadable'
                                  ELSE 'applied' END AS wiki_edit
  FROM eligible e LEFT JOIN documents d ON d.sheet = e.sheet AND d.key = e.key
)
SELECT s.sheet, s.row_pos, r.row_pos IS NULL AS rejected,
       CASE WHEN r.row_pos IS NOT NULL THEN (s.sheet, s.row_pos) IN (SELECT (sheet, row_pos) FROM listed) END AS in_report,
       CASE WHEN r.memo = 'not ok' THEN 'remove wiki'
            WHEN r.memo = 'added' AND r.url IS NOT NULL AND r.content IS NOT NULL THEN 'wiki added' END AS wiki_label,
       e.wiki_edit,
       CASE WHEN r.row_pos IS NOT NULL THEN (s.sheet, s.row_pos) IN (SELECT (sheet, row_pos) FROM requests) END AS image_task
FROM sheet_data s LEFT JOIN reviews r ON r.sheet = s.sheet AND r.row_pos = s.row_pos
LEFT JOIN edits e ON e.sheet = s.sheet AND e.row_pos = s.row_pos"""

ORACLE_SQL = {
    "web_playlist_items": WEB_PLAYLIST_ITEMS_SQL,
    "playlist_cutover_readiness": PLAYLIST_CUTOVER_READINESS_SQL,
    "playlist_link_repair": PLAYLIST_LINK_REPAIR_SQL,
    "image_task_retry_queue": IMAGE_TASK_RETRY_QUEUE_SQL,
}
