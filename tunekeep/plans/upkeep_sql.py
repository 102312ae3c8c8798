"""DuckDB SQL stating what the upkeep jobs return.

Written independently of the DataFrame jobs, over the catalog tables
registered as views under their table names, with default parameters.
"""

from __future__ import annotations

from tunekeep.plans.curation_sql import readable, string_at, text_at
from tunekeep.plans.migration_sql import VIDEO_URL_CTE

BACKFILL_ROLLBACK_SQL = "WITH " + VIDEO_URL_CTE + """,
links AS (
  SELECT d.id, EXISTS (
    SELECT 1 FROM collections c JOIN collection_video i ON i.collection_id = c.id
    JOIN video_urls v ON v.video_id = i.video_id AND v.valid = 1
    WHERE c.uuid = l.collection_id AND (v.video_id = d.old_video_id OR v.youtube_url = l.source_uri)) AS held
  FROM collection_datasource l JOIN datasources d ON d.id = l.datasource_id AND d.is_migrate = 190412
)
SELECT d.id AS datasource_id, count(l.id) AS n_links, count(l.id) FILTER (NOT held) AS n_kept, n_kept = 0 AS removed
FROM datasources d LEFT JOIN links l ON l.id = d.id WHERE d.is_migrate = 190412 GROUP BY d.id"""

_COUNTS = f"""
counts AS (
  SELECT track_id AS id, max(CASE WHEN regexp_full_match({text_at('data_source_count', '$.all')}, '[0-9]+')
                                  THEN try_cast({text_at('data_source_count', '$.all')} AS BIGINT) END) AS source_count
  FROM trackcountlog GROUP BY track_id
)"""


def _name_key(text: str) -> str:
    return f"nullif(trim(regexp_replace(lower(strip_accents({text})), '[\\s\\p{{Z}}]+', ' ', 'g')), '')"


def _title_key(text: str) -> str:
    return _name_key(f"regexp_replace({text}, '\\([^)]*\\)', '', 'g')")


SOURCE_TRACK_ASSIGNMENT_SQL = "WITH " + _COUNTS + f""",
live AS (
  SELECT id, source_count, {_title_key('title')} AS title, {_name_key('artist')} AS artist
  FROM tracks LEFT JOIN counts USING (id) WHERE valid = 1
),
sources AS (
  SELECT id, track_id, source_uri, {_title_key(string_at('info', 'legacy_title'))} AS title,
         {_name_key(string_at('info', 'legacy_artist'))} AS artist
  FROM datasources WHERE valid = 1
),
peers AS (
  SELECT s.id, p.track_id, p.title, p.artist FROM sources s JOIN sources p ON p.id = s.id OR p.source_uri = s.source_uri
  WHERE coalesce(s.track_id, '') = ''
),
found AS (
  SELECT DISTINCT p.id, 'url' AS matched_by, t.id AS track_id, source_count FROM peers p JOIN live t ON t.id = p.track_id
  UNION ALL
  SELECT DISTINCT p.id, 'title', t.id, source_count FROM peers p JOIN live t ON t.title = p.title AND t.artist = p.artist
),
chosen AS (
  SELECT * FROM found WHERE matched_by = 'url' OR id NOT IN (SELECT id FROM found WHERE matched_by = 'url')
)
SELECT s.id AS datasource_id, first(c.track_id ORDER BY c.source_count DESC NULLS LAST, c.track_id) AS track_id,
       any_value(c.matched_by) AS matched_by, count(c.track_id) AS n_candidates
FROM sources s LEFT JOIN chosen c ON c.id = s.id WHERE coalesce(s.track_id, '') = '' GROUP BY s.id"""

_OPEN = f"coalesce({readable('info')}, true) AND coalesce({text_at('info', '$.wiki.brief')}, '') = ''"

NEXT_REVIEW_SHEETS_SQL = "WITH " + _COUNTS + f""",
items AS (
  SELECT 'singlepage' AS sheet, row_number() OVER (ORDER BY source_count DESC NULLS LAST, id) AS row_pos,
         id AS item_id, title, artist
  FROM tracks LEFT JOIN counts USING (id) WHERE valid = 1 AND {_OPEN}
  UNION ALL
  SELECT 'albumpage', row_number() OVER (ORDER BY uuid), uuid, title, artist FROM albums WHERE {_OPEN}
),
single AS (
  SELECT name, min(uuid) AS uuid, min(coalesce(square_image_url, '')) AS image FROM artists GROUP BY name HAVING count(*) = 1
)
SELECT sheet, row_pos, item_id, coalesce(title, '') AS title, coalesce(artist, '') AS artist,
       coalesce(a.uuid, '') AS artist_uuid, CASE WHEN a.image = '' THEN 'missing' ELSE '' END AS image_status
FROM items LEFT JOIN single a ON a.name = artist"""

ORACLE_SQL = {
    "backfill_rollback": BACKFILL_ROLLBACK_SQL,
    "source_track_assignment": SOURCE_TRACK_ASSIGNMENT_SQL,
    "next_review_sheets": NEXT_REVIEW_SHEETS_SQL,
}
