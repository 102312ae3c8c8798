"""DuckDB SQL stating what the migration and audit jobs return.

Each constant computes the same result as the job of the same name, written
independently as plain SQL over the catalog tables (registered as views under
their table names) with default parameters.  Tests run both and compare.
"""

from __future__ import annotations

_PREFIX = "https://tube.example/watch?v="
_FORMATS = ("A3F09C1D7E2B4856B0C9D1E2F3A4B5C6", "5E7B1D9C3A2F4E6D8B0A1C3E5F7D9B2A",
            "C0FFEE12BADA55E5D00DCAFE42F0E1D7")

VIDEO_URL_CTE = f"""
video_urls AS (
  SELECT id AS video_id, valid,
         CASE WHEN r IS NULL THEN NULL
              WHEN starts_with(r, '___') THEN
                '{_PREFIX}' || CASE WHEN strpos(substr(r, 4), '___') > 0
                                    THEN substr(r, 1, strpos(substr(r, 4), '___') + 2) ELSE r END
              ELSE '{_PREFIX}' || CASE WHEN strpos(r, '___') > 0
                                       THEN substr(r, 1, strpos(r, '___') - 1) ELSE r END
         END AS youtube_url
  FROM (SELECT id, valid, substr(filename, 9) AS r FROM videos)
)"""

_PENDING = VIDEO_URL_CTE + """,
pending AS (
  SELECT c.uuid AS collection_uuid, m.youtube_url, cv.video_id, cv.rank, cv.ext, c.user_id
  FROM collection_video cv
  JOIN collections c ON c.id = cv.collection_id AND c.valid = 1
  JOIN video_urls m ON m.video_id = cv.video_id AND m.valid = 1
  WHERE cv.created_at > TIMESTAMP '2019-06-28 00:00:00' AND m.youtube_url IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM collection_datasource cd
                    WHERE cd.collection_id = c.uuid AND cd.source_uri = m.youtube_url
                      AND cd.datasource_id IS NOT NULL)
)"""

_COUNT_TEXT = ("json_extract_string(CASE WHEN json_type(CASE WHEN json_valid({d}) THEN {d} END)"
               " = 'OBJECT' THEN {d} END, '$.all')")

_EXACT_MATCH = "r.track_name = t.title AND r.track_artist = t.artist"
# Case- and accent-insensitive release match: marks stripped, then lower-cased.
_FOLDED_MATCH = ("lower(strip_accents(r.track_name)) = lower(strip_accents(t.title)) "
                 "AND lower(strip_accents(r.track_artist)) = lower(strip_accents(t.artist))")


def candidate_ctes(urls: str, release_match: str = _EXACT_MATCH) -> str:
    """The qualifying sources of the given URLs, their ranks, and the best one of each URL."""
    return f"""
counts AS (
  SELECT track_id,
         max(CASE WHEN regexp_full_match(t, '[0-9]+') THEN TRY_CAST(t AS BIGINT) END) AS source_count
  FROM (SELECT track_id, {_COUNT_TEXT.format(d='data_source_count')} AS t FROM trackcountlog)
  GROUP BY track_id
),
cands AS (
  SELECT d.source_uri AS youtube_url, d.id AS datasource_id, d.track_id, cn.source_count,
         CASE WHEN d.format_id = '{_FORMATS[0]}' THEN 10 WHEN d.format_id = '{_FORMATS[1]}' THEN 9
              WHEN d.format_id = '{_FORMATS[2]}' THEN 8 WHEN d.format_id <> '' THEN 7 ELSE 6
         END AS format_priority
  FROM datasources d
  JOIN tracks t ON t.id = d.track_id AND t.valid = 1
  LEFT JOIN counts cn ON cn.track_id = d.track_id
  WHERE d.valid = 1 AND d.track_id <> ''
    AND d.source_uri IN ({urls})
    AND EXISTS (SELECT 1 FROM releases r WHERE r.valid = 1 AND {release_match})
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY youtube_url ORDER BY source_count DESC NULLS LAST,
                                 format_priority DESC, datasource_id) AS position
  FROM cands
),
best AS (SELECT youtube_url, datasource_id FROM ranked WHERE position = 1)"""


def _candidates(release_match: str) -> str:
    return _PENDING + "," + candidate_ctes("SELECT youtube_url FROM pending", release_match) + """,
unmatched AS (SELECT DISTINCT youtube_url FROM pending
              WHERE youtube_url NOT IN (SELECT youtube_url FROM best)),
migrated AS (
  SELECT collection_uuid, youtube_url, video_id, rank, ext, datasource_id FROM (
    SELECT p.*, d.id AS datasource_id,
           row_number() OVER (PARTITION BY p.collection_uuid, p.youtube_url
                              ORDER BY p.rank, p.video_id, p.ext NULLS FIRST,
                                       d.id NULLS FIRST) AS rn
    FROM pending p LEFT JOIN datasources d ON d.old_video_id = p.video_id
    WHERE p.youtube_url IN (SELECT youtube_url FROM unmatched)) WHERE rn = 1
),
best_links AS (
  SELECT collection_uuid, youtube_url, video_id, rank, ext, datasource_id FROM (
    SELECT p.*, b.datasource_id,
           row_number() OVER (PARTITION BY p.collection_uuid, p.youtube_url
                              ORDER BY p.rank, p.video_id, p.ext NULLS FIRST) AS rn
    FROM pending p JOIN best b ON b.youtube_url = p.youtube_url) WHERE rn = 1
)"""


_CANDIDATES = _candidates(_EXACT_MATCH)

PENDING_PLAYLIST_ITEMS_SQL = ("WITH " + _PENDING +
                              " SELECT collection_uuid, youtube_url, video_id, rank, ext FROM pending")
BEST_SOURCE_PER_URL_SQL = "WITH " + _CANDIDATES + " SELECT * FROM best"
UNMATCHED_URLS_SQL = "WITH " + _CANDIDATES + " SELECT * FROM unmatched"
RANKED_SOURCE_CANDIDATES_SQL = ("WITH " + _CANDIDATES + " SELECT youtube_url, datasource_id, "
                                "track_id, source_count, format_priority, position FROM ranked")
LINKS_FROM_MIGRATED_SQL = "WITH " + _CANDIDATES + " SELECT * FROM migrated"
LINKS_FROM_BEST_SQL = "WITH " + _CANDIDATES + " SELECT * FROM best_links"
PLAYLIST_LINKS_SQL = ("WITH " + _CANDIDATES + """
SELECT collection_uuid AS collection_id, datasource_id, rank AS priority, ext,
       youtube_url AS source_uri
FROM (SELECT * FROM migrated UNION ALL SELECT * FROM best_links)""")
UNRESOLVED_LINKS_SQL = ("WITH " + _CANDIDATES + " SELECT collection_uuid, youtube_url, video_id, "
                        "rank FROM migrated WHERE datasource_id IS NULL")
VIDEO_WATCH_URLS_SQL = ("WITH " + VIDEO_URL_CTE + " SELECT video_id, youtube_url, "
                        "right(youtube_url, 11) AS youtube_id FROM video_urls")
MIGRATION_SUMMARY_BY_COLLECTION_SQL = "WITH " + _CANDIDATES + """,
pairs AS (SELECT collection_uuid, 'best' AS how FROM best_links
          UNION ALL
          SELECT collection_uuid, CASE WHEN datasource_id IS NULL THEN 'unresolved'
                                       ELSE 'migrated' END FROM migrated)
SELECT i.collection_uuid, i.n_items, p.n_urls, p.n_best, p.n_migrated, p.n_unresolved
FROM (SELECT collection_uuid, count(*) AS n_items FROM pending GROUP BY 1) i
JOIN (SELECT collection_uuid, count(*) AS n_urls, count(*) FILTER (how = 'best') AS n_best,
             count(*) FILTER (how = 'migrated') AS n_migrated,
             count(*) FILTER (how = 'unresolved') AS n_unresolved
      FROM pairs GROUP BY 1) p ON p.collection_uuid = i.collection_uuid"""

TRACK_SOURCE_COUNTS_SQL = f"""
SELECT l.track_id, count(*) AS n_rows,
       max(CASE WHEN regexp_full_match(l.t, '[0-9]+') THEN TRY_CAST(l.t AS BIGINT) END)
         AS source_count,
       bool_or(t.id IS NOT NULL) AS known_track
FROM (SELECT track_id, {_COUNT_TEXT.format(d='data_source_count')} AS t FROM trackcountlog) l
LEFT JOIN tracks t ON t.id = l.track_id
GROUP BY l.track_id"""

REPEATED_PLAYLIST_ITEMS_SQL = """
SELECT collection_id, video_id, sum(copies) AS n_rows, sum(copies) - count(*) AS n_exact_repeats,
       min(rank) AS min_rank, max(rank) AS max_rank
FROM (SELECT collection_id, video_id, rank, ext, created_at, count(*) AS copies
      FROM collection_video GROUP BY ALL)
GROUP BY collection_id, video_id HAVING sum(copies) > 1"""

ORPHAN_PLAYLIST_ITEMS_SQL = """
SELECT cv.collection_id, cv.video_id, cv.rank, cv.created_at,
       CASE WHEN c.id IS NULL AND v.id IS NULL THEN 'both'
            WHEN c.id IS NULL THEN 'collection' ELSE 'video' END AS missing
FROM collection_video cv
LEFT JOIN collections c ON c.id = cv.collection_id
LEFT JOIN videos v ON v.id = cv.video_id
WHERE c.id IS NULL OR v.id IS NULL"""

TOP_VIDEOS_BY_PLAYLISTS_SQL = """
SELECT video_id, n_playlists, row_number() OVER (ORDER BY n_playlists DESC, video_id) AS position
FROM (SELECT video_id, count(DISTINCT collection_id) AS n_playlists FROM collection_video
      GROUP BY video_id)
ORDER BY n_playlists DESC, video_id LIMIT 100"""

IMAGE_TASK_DAILY_STATUS_SQL = """
SELECT CAST(created_at AS DATE) AS day, status, count(*) AS n_tasks,
       count(DISTINCT object_id) AS n_objects
FROM crawlingtasks WHERE action_id = 'T4XK9QZB2M7WLC1RVN8JHD5PYE3AGS06'
GROUP BY 1, 2"""

TRACK_RELEASE_MATCH_SQL = """
SELECT t.id AS track_id, t.valid, count(r.track_name) AS n_release_rows,
       coalesce(bool_or(r.valid = 1), false) AS has_valid_release
FROM tracks t LEFT JOIN releases r ON r.track_name = t.title AND r.track_artist = t.artist
GROUP BY t.id, t.valid"""

EXISTING_LINK_AUDIT_SQL = """
SELECT cd.collection_id, cd.datasource_id,
       CASE WHEN cd.datasource_id IN ('nan', '') THEN 'bad_source_id'
            WHEN c.uuid IS NULL THEN 'unknown_playlist'
            WHEN d.id IS NULL THEN 'unknown_source'
            ELSE 'uri_mismatch' END AS problem
FROM collection_datasource cd
LEFT JOIN collections c ON c.uuid = cd.collection_id
LEFT JOIN datasources d ON d.id = cd.datasource_id
WHERE cd.datasource_id IN ('nan', '') OR c.uuid IS NULL OR d.id IS NULL
   OR cd.source_uri IS NULL OR d.source_uri IS NULL OR cd.source_uri <> d.source_uri"""

DATASOURCE_URI_CHECK_SQL = """
SELECT id, source_uri, youtube_id,
       CASE WHEN NOT coalesce(regexp_full_match(source_uri,
                 'https://tube\\.example/watch\\?v=[A-Za-z0-9_-]{11}'), false) THEN 'bad_uri'
            ELSE 'id_mismatch' END AS problem
FROM datasources
WHERE source_name = 'youtube'
  AND (NOT coalesce(regexp_full_match(source_uri,
                    'https://tube\\.example/watch\\?v=[A-Za-z0-9_-]{11}'), false)
       OR youtube_id IS NULL OR youtube_id <> right(source_uri, 11))"""

ORACLE_SQL = {
    "pending_playlist_items": PENDING_PLAYLIST_ITEMS_SQL,
    "best_source_per_url": BEST_SOURCE_PER_URL_SQL,
    "unmatched_urls": UNMATCHED_URLS_SQL,
    "ranked_source_candidates": RANKED_SOURCE_CANDIDATES_SQL,
    "links_from_migrated": LINKS_FROM_MIGRATED_SQL,
    "links_from_best": LINKS_FROM_BEST_SQL,
    "playlist_links": PLAYLIST_LINKS_SQL,
    "unresolved_links": UNRESOLVED_LINKS_SQL,
    "video_watch_urls": VIDEO_WATCH_URLS_SQL,
    "migration_summary_by_collection": MIGRATION_SUMMARY_BY_COLLECTION_SQL,
    "track_source_counts": TRACK_SOURCE_COUNTS_SQL,
    "repeated_playlist_items": REPEATED_PLAYLIST_ITEMS_SQL,
    "orphan_playlist_items": ORPHAN_PLAYLIST_ITEMS_SQL,
    "top_videos_by_playlists": TOP_VIDEOS_BY_PLAYLISTS_SQL,
    "image_task_daily_status": IMAGE_TASK_DAILY_STATUS_SQL,
    "track_release_match": TRACK_RELEASE_MATCH_SQL,
    "existing_link_audit": EXISTING_LINK_AUDIT_SQL,
    "datasource_uri_check": DATASOURCE_URI_CHECK_SQL,
}

_RUN_ID = "migration"
_SEP = "chr(31)"

DUPLICATE_VIDEO_URLS_SQL = "WITH " + VIDEO_URL_CTE + """
SELECT youtube_url, count(*) AS n_videos, count(*) FILTER (valid = 1) AS n_valid,
       list_sort(list(video_id)) AS video_ids
FROM video_urls WHERE youtube_url IS NOT NULL GROUP BY youtube_url HAVING count(*) > 1"""

VIDEO_MIGRATION_STATUS_SQL = """
SELECT v.id AS video_id, count(d.id) > 0 AS migrated, count(d.id) AS n_sources,
       coalesce(list_sort(list(d.id) FILTER (d.id IS NOT NULL)), []) AS source_ids
FROM videos v LEFT JOIN datasources d ON d.old_video_id = v.id
GROUP BY v.id"""

_BACKFILL = _CANDIDATES + f""",
backfill_videos AS (
  SELECT DISTINCT video_id, youtube_url FROM pending
  WHERE youtube_url IN (SELECT youtube_url FROM unmatched)
),
backfill AS (
  SELECT b.video_id, m.video_id IS NOT NULL AS already_migrated, b.youtube_url,
         v.filename, v.title, v.artist, v.duration, v.integrated_loudness, v.width, v.height,
         v.ext, v.created_at,
         CASE WHEN json_type(CASE WHEN json_valid(v.ext) THEN v.ext END) = 'OBJECT'
              THEN v.ext END AS ext_obj
  FROM backfill_videos b
  LEFT JOIN (SELECT DISTINCT old_video_id AS video_id FROM datasources
             WHERE old_video_id IS NOT NULL) m ON m.video_id = b.video_id
  LEFT JOIN videos v ON v.id = b.video_id
),
new_sources AS (
  SELECT video_id,
         upper(md5(concat_ws({_SEP}, '{_RUN_ID}', 'datasource', CAST(video_id AS VARCHAR))))
           AS id,
         '' AS track_id, 1 AS valid, CAST(NULL AS TIMESTAMP) AS updated_at, created_at,
         '' AS format_id, 'youtube' AS source_name, youtube_url AS source_uri,
         0 AS data_verified, CAST(NULL AS TIMESTAMP) AS data_verified_at, 1 AS is_video,
         artist AS artist_name, 'cdn.media.example' AS cdn, filename || '.mp4' AS file_name,
         CAST(round(duration * 1000) AS BIGINT) AS duration_ms, integrated_loudness, width,
         height, json_object('legacy_title', title, 'legacy_artist', artist) AS info,
         0 AS display_status,
         CASE WHEN ext_obj IS NULL OR json_exists(ext_obj, '$.Title') THEN ext
              WHEN json_keys(ext_obj) = [] THEN json_object('Title', title)::VARCHAR
              ELSE regexp_replace(json(ext_obj), '\\}}$', ',"Title":'
                                  || coalesce(to_json(title)::VARCHAR, 'null') || '}}')
         END AS ext,
         video_id AS old_video_id, right(youtube_url, 11) AS youtube_id, 210315 AS is_migrate
  FROM backfill WHERE NOT already_migrated
)"""

BACKFILL_DATASOURCES_SQL = "WITH " + _BACKFILL + """
SELECT b.video_id, b.already_migrated, n.* EXCLUDE (video_id)
FROM backfill b LEFT JOIN new_sources n ON n.video_id = b.video_id"""

DATASOURCES_MERGE_SQL = "WITH " + _BACKFILL + """
SELECT * FROM datasources
UNION ALL
SELECT * EXCLUDE (video_id) FROM new_sources WHERE id NOT IN (SELECT id FROM datasources)"""

_LINKS = """
links AS (
  SELECT collection_uuid AS collection_id, datasource_id, rank AS priority, ext,
         youtube_url AS source_uri
  FROM (SELECT * FROM migrated UNION ALL SELECT * FROM best_links)
),
new_links AS (
  SELECT collection_id, datasource_id, priority, ext, source_uri FROM (
    SELECT l.*, row_number() OVER (PARTITION BY l.collection_id, l.datasource_id
                                   ORDER BY l.source_uri, l.priority, l.ext NULLS FIRST) AS rn
    FROM links l
    WHERE l.datasource_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM collection_datasource cd
                      WHERE cd.collection_id = l.collection_id
                        AND cd.datasource_id = l.datasource_id)) WHERE rn = 1
)"""

COLLECTION_DATASOURCE_MERGE_SQL = "WITH " + _CANDIDATES + "," + _LINKS + """
SELECT * FROM collection_datasource UNION ALL SELECT * FROM new_links"""

PLAYLIST_MIGRATION_RUN_SQL = "WITH " + _BACKFILL + """,
all_sources AS (
  SELECT id, old_video_id FROM datasources
  UNION ALL
  SELECT id, old_video_id FROM new_sources WHERE id NOT IN (SELECT id FROM datasources)
),
run_migrated AS (
  SELECT collection_uuid, youtube_url, video_id, rank, ext, datasource_id FROM (
    SELECT p.*, d.id AS datasource_id,
           row_number() OVER (PARTITION BY p.collection_uuid, p.youtube_url
                              ORDER BY p.rank, p.video_id, p.ext NULLS FIRST,
                                       d.id NULLS FIRST) AS rn
    FROM pending p LEFT JOIN all_sources d ON d.old_video_id = p.video_id
    WHERE p.youtube_url IN (SELECT youtube_url FROM unmatched)) WHERE rn = 1
),
run_links AS (
  SELECT collection_uuid AS collection_id, datasource_id, rank AS priority, ext,
         youtube_url AS source_uri
  FROM (SELECT * FROM run_migrated UNION ALL SELECT * FROM best_links)
)
SELECT collection_id, datasource_id, priority, ext, source_uri FROM (
  SELECT l.*, row_number() OVER (PARTITION BY l.collection_id, l.datasource_id
                                 ORDER BY l.source_uri, l.priority, l.ext NULLS FIRST) AS rn
  FROM run_links l
  WHERE l.datasource_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM collection_datasource cd
                    WHERE cd.collection_id = l.collection_id
                      AND cd.datasource_id = l.datasource_id)) WHERE rn = 1"""

LINK_KEY_CONFLICTS_SQL = "WITH " + _CANDIDATES + "," + _LINKS + """
SELECT l.collection_id, l.datasource_id, l.source_uri,
       CASE WHEN e.collection_id IS NOT NULL THEN 'exists' ELSE 'repeated' END AS reason,
       e.source_uri AS existing_source_uri
FROM links l
LEFT JOIN (SELECT collection_id, datasource_id, min(source_uri) AS source_uri
           FROM collection_datasource GROUP BY 1, 2) e
  ON e.collection_id = l.collection_id AND e.datasource_id = l.datasource_id
WHERE l.datasource_id IS NOT NULL
  AND (e.collection_id IS NOT NULL
       OR (SELECT count(*) FROM links x WHERE x.collection_id = l.collection_id
                                          AND x.datasource_id = l.datasource_id) > 1)"""

BEST_SOURCE_TIES_SQL = "WITH " + _CANDIDATES + """,
top AS (SELECT youtube_url, source_count, format_priority FROM ranked WHERE position = 1),
tied AS (
  SELECT r.youtube_url, r.datasource_id FROM ranked r JOIN top t
    ON t.youtube_url = r.youtube_url AND r.source_count IS NOT DISTINCT FROM t.source_count
   AND r.format_priority = t.format_priority
)
SELECT youtube_url, count(*) AS n_tied, min(datasource_id) AS chosen_id,
       list_sort(list(datasource_id)) AS tied_ids
FROM tied GROUP BY youtube_url HAVING count(*) >= 2"""

UNMATCHED_URL_REASONS_SQL = "WITH " + _CANDIDATES + """,
src AS (
  SELECT d.source_uri AS youtube_url, d.valid, d.track_id, t.valid AS track_valid,
         EXISTS (SELECT 1 FROM releases r WHERE r.valid = 1 AND r.track_name = t.title
                                            AND r.track_artist = t.artist) AS released
  FROM datasources d LEFT JOIN tracks t ON t.id = d.track_id
)
SELECT u.youtube_url,
       CASE WHEN count(s.youtube_url) = 0 THEN 'no_source'
            WHEN NOT coalesce(bool_or(s.valid = 1), false) THEN 'no_valid_source'
            WHEN NOT coalesce(bool_or(s.valid = 1 AND s.track_id IS NOT NULL
                                      AND s.track_id <> ''), false) THEN 'no_track_id'
            WHEN NOT coalesce(bool_or(s.valid = 1 AND s.track_id IS NOT NULL AND s.track_id <> ''
                                      AND s.track_valid = 1), false) THEN 'no_valid_track'
            ELSE 'no_valid_release' END AS reason,
       count(s.youtube_url) AS n_sources
FROM unmatched u LEFT JOIN src s ON s.youtube_url = u.youtube_url
GROUP BY u.youtube_url"""

MIGRATION_SUMMARY_BY_OWNER_SQL = "WITH " + _CANDIDATES + """,
owners AS (SELECT DISTINCT collection_uuid, user_id FROM pending),
pairs AS (SELECT collection_uuid, 'best' AS how FROM best_links
          UNION ALL
          SELECT collection_uuid, CASE WHEN datasource_id IS NULL THEN 'unresolved'
                                       ELSE 'migrated' END FROM migrated)
SELECT o.user_id, count(DISTINCT p.collection_uuid) AS n_playlists, count(*) AS n_links,
       count(*) FILTER (how = 'best') AS n_best, count(*) FILTER (how = 'migrated') AS n_migrated,
       count(*) FILTER (how = 'unresolved') AS n_unresolved
FROM pairs p JOIN owners o ON o.collection_uuid = p.collection_uuid
GROUP BY o.user_id"""

ORACLE_SQL.update({
    "duplicate_video_urls": DUPLICATE_VIDEO_URLS_SQL,
    "video_migration_status": VIDEO_MIGRATION_STATUS_SQL,
    "backfill_datasources": BACKFILL_DATASOURCES_SQL,
    "link_key_conflicts": LINK_KEY_CONFLICTS_SQL,
    "best_source_ties": BEST_SOURCE_TIES_SQL,
    "unmatched_url_reasons": UNMATCHED_URL_REASONS_SQL,
    "migration_summary_by_owner": MIGRATION_SUMMARY_BY_OWNER_SQL,
    # The streaming jobs end with the same result as their batch jobs.
    "pending_items_stream": PENDING_PLAYLIST_ITEMS_SQL,
    "playlist_links_stream": PLAYLIST_LINKS_SQL,
    "image_task_status_stream": IMAGE_TASK_DAILY_STATUS_SQL,
})

STALE_MIGRATED_SOURCES_SQL = "WITH " + VIDEO_URL_CTE + """
SELECT d.id, d.old_video_id, d.source_uri, v.youtube_url AS video_url,
       CASE WHEN v.video_id IS NULL THEN 'missing_video' ELSE 'url_changed' END AS problem
FROM datasources d LEFT JOIN video_urls v ON v.video_id = d.old_video_id
WHERE d.old_video_id IS NOT NULL
  AND (v.video_id IS NULL OR d.source_uri IS NULL OR v.youtube_url IS NULL
       OR d.source_uri <> v.youtube_url)"""

ORACLE_SQL["stale_migrated_sources"] = STALE_MIGRATED_SOURCES_SQL

BEST_SOURCE_PER_URL_CI_SQL = "WITH " + _candidates(_FOLDED_MATCH) + " SELECT * FROM best"

ORACLE_SQL["best_source_per_url_ci"] = BEST_SOURCE_PER_URL_CI_SQL

# Playlists where a link added by the run shares a non-NULL priority with another link.
PLAYLIST_PRIORITY_COLLISIONS_SQL = "WITH " + _CANDIDATES + "," + _LINKS + """,
all_links AS (
  SELECT collection_id, priority, 0 AS is_new FROM collection_datasource
  UNION ALL SELECT collection_id, priority, 1 AS is_new FROM new_links
),
slots AS (
  SELECT collection_id, priority, count(*) AS n, sum(is_new) AS n_new,
         priority IS NOT NULL AND count(*) > 1 AND sum(is_new) > 0 AS colliding
  FROM all_links GROUP BY collection_id, priority
)
SELECT collection_id, sum(n) AS n_links, sum(n_new) AS n_new_links,
       count(priority) AS n_priorities, count(*) FILTER (WHERE colliding) AS n_colliding,
       sum(n) FILTER (WHERE colliding) AS n_colliding_links,
       min(priority) FILTER (WHERE colliding) AS first_colliding
FROM slots GROUP BY collection_id
HAVING count(*) FILTER (WHERE colliding) > 0"""

ORACLE_SQL["playlist_priority_collisions"] = PLAYLIST_PRIORITY_COLLISIONS_SQL
