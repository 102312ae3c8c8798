"""DuckDB SQL stating what the review-sheet and catalog-status jobs return.

Written independently of the DataFrame jobs, over the catalog tables
registered as views under their table names, with default parameters.
"""

from __future__ import annotations

from tunekeep.config import ALBUMPAGE, SINGLEPAGE

_ACTION = "T4XK9QZB2M7WLC1RVN8JHD5PYE3AGS06"


def _object(doc: str) -> str:
    """The document when it is a JSON object, else NULL (never parsed when invalid)."""
    valid = f"CASE WHEN json_valid({doc}) THEN {doc} END"
    return f"(CASE WHEN json_type({valid}) = 'OBJECT' THEN {doc} END)"


def text_at(doc: str, path: str) -> str:
    return f"json_extract_string({_object(doc)}, '{path}')"


def readable(doc: str) -> str:
    valid = f"CASE WHEN json_valid({doc}) THEN {doc} END"
    return (f"CASE WHEN {doc} IS NULL THEN NULL "
            f"ELSE coalesce(json_type({valid}) = 'OBJECT', false) END")


def string_at(doc: str, key: str) -> str:
    """The string at a top-level key, NULL for a value of another type."""
    value = f"json_extract({_object(doc)}, '$.{key}')"
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({_object(doc)}, '$.{key}') END"


def _columns(layout) -> str:
    return ", ".join(f'cells[list_position(header, \'{c}\')] AS "{c}"' for c in layout.columns)


SHEET_CTES = f"""
sheet_data AS (
  SELECT r.sheet, r.row_pos, r.cells, h.cells AS header
  FROM sheet_rows r LEFT JOIN sheet_rows h ON h.sheet = r.sheet AND h.row_pos = 0
  WHERE r.row_pos > 0
),
readable AS (SELECT * FROM sheet_data WHERE len(cells) <= coalesce(len(header), 0)),
sp AS (SELECT row_pos, {_columns(SINGLEPAGE)} FROM readable WHERE sheet = 'singlepage'),
ap AS (SELECT row_pos, {_columns(ALBUMPAGE)} FROM readable WHERE sheet = 'albumpage'),
track_keys AS (SELECT DISTINCT "TrackId" AS k FROM sp
               WHERE "TrackId" IS NOT NULL AND "TrackId" NOT IN ('', 'TrackId')),
album_keys AS (SELECT DISTINCT albumuuid AS k FROM ap
               WHERE albumuuid IS NOT NULL AND albumuuid NOT IN ('', 'Album_UUID')),
reviews AS (
  SELECT 'singlepage' AS sheet, row_pos, id AS key, memo, url_to_add AS url,
         content_to_add AS content FROM sp
  UNION ALL
  SELECT 'albumpage', row_pos, uuid, memo, url_to_add, content_to_add FROM ap
),
eligible AS (SELECT * FROM reviews WHERE memo IN ('added', 'not ok') AND url IS NOT NULL
                                       AND content IS NOT NULL),
requests AS (
  SELECT 'singlepage' AS sheet, row_pos, "Artist_UUID" AS artist_uuid, image_url FROM sp
  WHERE "Artist_UUID" IS NOT NULL AND "Artist_UUID" NOT IN ('', 'Artist_UUID')
    AND s12 = 'missing' AND image_url IS NOT NULL AND image_url <> ''
  UNION ALL
  SELECT 'albumpage', row_pos, "Artist_UUID", image_url FROM ap
  WHERE "Artist_UUID" IS NOT NULL AND "Artist_UUID" NOT IN ('', 'Artist_UUID')
    AND "A12" = 'missing' AND image_url IS NOT NULL AND image_url <> ''
)"""

SINGLEPAGE_SHEET_ROWS_SQL = "WITH " + SHEET_CTES + " SELECT * FROM sp"
ALBUMPAGE_SHEET_ROWS_SQL = "WITH " + SHEET_CTES + " SELECT * FROM ap"

SHEET_ROW_REJECTS_SQL = """
SELECT r.sheet, r.row_pos, CAST(len(r.cells) AS INTEGER) AS n_cells,
       CAST(coalesce(len(h.cells), 0) AS INTEGER) AS n_header
FROM sheet_rows r LEFT JOIN sheet_rows h ON h.sheet = r.sheet AND h.row_pos = 0
WHERE r.row_pos > 0 AND len(r.cells) > coalesce(len(h.cells), 0)"""

TRACK_WIKI_REPORT_SQL = "WITH " + SHEET_CTES + f"""
SELECT id AS trackid, title, artist, {text_at('info', '$.wiki_url')} AS wiki_url,
       {text_at('info', '$.wiki.brief')} AS wiki_content
FROM tracks WHERE id IN (SELECT k FROM track_keys)"""

ALBUM_WIKI_REPORT_SQL = "WITH " + SHEET_CTES + f"""
SELECT uuid, title, artist, {text_at('info', '$.wiki_url')} AS wiki_url,
       {text_at('info', '$.wiki.brief')} AS wiki_content
FROM albums WHERE uuid IN (SELECT k FROM album_keys)"""

TRACK_LYRICS_REPORT_SQL = "WITH " + SHEET_CTES + """
SELECT id AS trackid, title, artist, lyrics FROM tracks WHERE id IN (SELECT k FROM track_keys)"""

SHEET_UNKNOWN_KEYS_SQL = "WITH " + SHEET_CTES + """
SELECT 'singlepage' AS sheet, row_pos, "TrackId" AS key_value FROM sp
WHERE "TrackId" IS NOT NULL AND "TrackId" NOT IN ('', 'TrackId')
  AND "TrackId" NOT IN (SELECT id FROM tracks)
UNION ALL
SELECT 'albumpage', row_pos, albumuuid FROM ap
WHERE albumuuid IS NOT NULL AND albumuuid NOT IN ('', 'Album_UUID')
  AND albumuuid NOT IN (SELECT uuid FROM albums)"""


def _labels(sheet: str) -> str:
    return "WITH " + SHEET_CTES + f"""
SELECT row_pos,
       CASE WHEN memo = 'not ok' THEN 'remove wiki'
            WHEN memo = 'added' AND content IS NOT NULL AND url IS NOT NULL THEN 'wiki added'
       END AS label,
       coalesce(memo IN ('added', 'not ok') AND url IS NOT NULL AND content IS NOT NULL, false)
         AS eligible
FROM reviews WHERE sheet = '{sheet}'"""


TRACK_WIKI_REVIEW_LABELS_SQL = _labels("singlepage")
ALBUM_WIKI_REVIEW_LABELS_SQL = _labels("albumpage")

WIKI_EDIT_NET_EFFECT_SQL = "WITH " + SHEET_CTES + """
SELECT sheet, key AS key_value, count(*) AS n_edits, min(row_pos) AS first_row_pos,
       max(row_pos) AS last_row_pos, arg_max(memo, row_pos) AS last_memo,
       arg_max(url, row_pos) AS last_url, arg_max(content, row_pos) AS last_content,
       bool_or(memo = 'added') AS any_added
FROM eligible WHERE key IS NOT NULL GROUP BY sheet, key"""


def _change_set(sheet: str) -> str:
    return "WITH " + SHEET_CTES + f"""
SELECT row_pos, 1 AS step, key AS target_id, 'clear_wiki' AS op, NULL AS url, NULL AS brief
FROM eligible WHERE sheet = '{sheet}'
UNION ALL
SELECT row_pos, 2, key, 'set_wiki', url, content FROM eligible
WHERE sheet = '{sheet}' AND memo = 'added'"""


TRACK_WIKI_CHANGE_SET_SQL = _change_set("singlepage")
ALBUM_WIKI_CHANGE_SET_SQL = _change_set("albumpage")


def _wiki_status(table: str, key: str, keep: str) -> str:
    return f"""
SELECT {key}{keep}, {readable('info')} AS readable,
       {text_at('info', '$.wiki_url')} AS wiki_url,
       {text_at('info', '$.wiki.brief')} AS wiki_brief,
       len(list_filter(json_keys({_object('info')}),
                       lambda k: k NOT IN ('wiki', 'wiki_url'))) > 0 AS has_other_keys
FROM {table}"""


WIKI_STATUS_TRACKS_SQL = _wiki_status("tracks", "id", ", valid")
WIKI_STATUS_ALBUMS_SQL = _wiki_status("albums", "uuid", "")

TASK_DETAIL_FIELDS_SQL = f"""
SELECT id AS task_id, action_id, status, {readable('task_detail')} AS readable,
       {text_at('task_detail', '$.url')} AS url,
       {text_at('task_detail', '$.object_type')} AS object_type,
       {text_at('task_detail', '$.when_exists')} AS when_exists,
       {text_at('task_detail', '$.PIC')} AS pic
FROM crawlingtasks"""

IMAGE_REQUESTS_UNKNOWN_ARTISTS_SQL = "WITH " + SHEET_CTES + """
SELECT sheet, row_pos, artist_uuid, image_url FROM requests
WHERE artist_uuid NOT IN (SELECT uuid FROM artists)"""


def _failed(sheet: str) -> str:
    return "WITH " + SHEET_CTES + f""",
report AS (
  SELECT t.id AS task_id, a.name AS artist_name, a.uuid AS artist_uuid,
         {text_at('t.task_detail', '$.url')} AS old_image_url, t.status AS task_status,
         a.square_image_url AS artist_image_url
  FROM crawlingtasks t JOIN artists a ON a.uuid = t.object_id
  WHERE t.action_id = '{_ACTION}' AND t.status = 'incomplete'
    AND t.created_at >= TIMESTAMP '2021-03-15 00:00:00'
    AND t.created_at < TIMESTAMP '2021-03-16 00:00:00'
    AND t.object_id IN (SELECT artist_uuid FROM requests WHERE sheet = '{sheet}')
)
SELECT * FROM report
UNION ALL
SELECT NULL, 'All artist images uploaded', NULL, NULL, NULL, NULL
WHERE NOT EXISTS (SELECT 1 FROM report)"""


FAILED_IMAGE_REPORT_SINGLEPAGE_SQL = _failed("singlepage")
FAILED_IMAGE_REPORT_ALBUMPAGE_SQL = _failed("albumpage")

ORACLE_SQL = {
    "singlepage_sheet_rows": SINGLEPAGE_SHEET_ROWS_SQL,
    "albumpage_sheet_rows": ALBUMPAGE_SHEET_ROWS_SQL,
    "sheet_row_rejects": SHEET_ROW_REJECTS_SQL,
    "track_wiki_report": TRACK_WIKI_REPORT_SQL,
    "album_wiki_report": ALBUM_WIKI_REPORT_SQL,
    "track_lyrics_report": TRACK_LYRICS_REPORT_SQL,
    "sheet_unknown_keys": SHEET_UNKNOWN_KEYS_SQL,
    "track_wiki_review_labels": TRACK_WIKI_REVIEW_LABELS_SQL,
    "album_wiki_review_labels": ALBUM_WIKI_REVIEW_LABELS_SQL,
    "wiki_edit_net_effect": WIKI_EDIT_NET_EFFECT_SQL,
    "track_wiki_change_set": TRACK_WIKI_CHANGE_SET_SQL,
    "album_wiki_change_set": ALBUM_WIKI_CHANGE_SET_SQL,
    "wiki_status_tracks": WIKI_STATUS_TRACKS_SQL,
    "wiki_status_albums": WIKI_STATUS_ALBUMS_SQL,
    "task_detail_fields": TASK_DETAIL_FIELDS_SQL,
    "image_requests_unknown_artists": IMAGE_REQUESTS_UNKNOWN_ARTISTS_SQL,
    "failed_image_report_singlepage": FAILED_IMAGE_REPORT_SINGLEPAGE_SQL,
    "failed_image_report_albumpage": FAILED_IMAGE_REPORT_ALBUMPAGE_SQL,
}


def _tasks(sheet: str) -> str:
    return f"""
  SELECT row_pos,
         upper(md5(concat_ws(chr(31), 'curation', 'image-task/{sheet}',
                             CAST(row_pos AS VARCHAR), artist_uuid, image_url))) AS id,
         '{_ACTION}' AS action_id, artist_uuid AS object_id, 99 AS priority,
         json_object('url', image_url, 'object_type', 'artist', 'when_exists', 'replace',
                     'PIC', 'catalog_team')::VARCHAR AS task_detail,
         image_url AS url
  FROM requests WHERE sheet = '{sheet}'"""


IMAGE_CRAWL_TASKS_SINGLEPAGE_SQL = "WITH " + SHEET_CTES + _tasks("singlepage")
IMAGE_CRAWL_TASKS_ALBUMPAGE_SQL = "WITH " + SHEET_CTES + _tasks("albumpage")

CRAWLINGTASKS_MERGE_SQL = "WITH " + SHEET_CTES + f""",
tasks AS ({_tasks("singlepage")} UNION ALL {_tasks("albumpage")})
SELECT * FROM crawlingtasks
UNION ALL
SELECT id, action_id, object_id, task_detail, priority, NULL AS status,
       CAST(NULL AS TIMESTAMP) AS created_at
FROM tasks WHERE id NOT IN (SELECT id FROM crawlingtasks)"""

# Written and read back, the report and the task queue are the jobs' results.
ORACLE_SQL.update({
    "sink_report": TRACK_WIKI_REPORT_SQL,
    "sink_append": CRAWLINGTASKS_MERGE_SQL,
    "image_crawl_tasks_singlepage": IMAGE_CRAWL_TASKS_SINGLEPAGE_SQL,
    "image_crawl_tasks_albumpage": IMAGE_CRAWL_TASKS_ALBUMPAGE_SQL,
})

SHEET_CONFLICTING_REVIEWS_SQL = "WITH " + SHEET_CTES + """
SELECT sheet, key AS key_value, count(*) FILTER (memo = 'added') AS n_added,
       count(*) FILTER (memo = 'not ok') AS n_not_ok, arg_max(memo, row_pos) AS final_memo
FROM eligible WHERE key IS NOT NULL GROUP BY sheet, key
HAVING count(*) FILTER (memo = 'added') > 0 AND count(*) FILTER (memo = 'not ok') > 0"""

ORACLE_SQL["sheet_conflicting_reviews"] = SHEET_CONFLICTING_REVIEWS_SQL
