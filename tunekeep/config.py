"""Job parameters.

Values that callers commonly change (run id, cutoff, report date, owners) are
fields with defaults; constants that must match the catalog's conventions are
named module-level values.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Canonical watch-URL prefix of video datasources.
WATCH_URL_PREFIX = "https://tube.example/watch?v="

# Format ids preferred by the source ranking, best first (scores 10, 9, 8).
PREFERRED_FORMAT_IDS = (
    "A3F09C1D7E2B4856B0C9D1E2F3A4B5C6",
    "5E7B1D9C3A2F4E6D8B0A1C3E5F7D9B2A",
    "C0FFEE12BADA55E5D00DCAFE42F0E1D7",
)

# Action code of artist-image crawl tasks in the task queue.
IMAGE_ACTION_ID = "T4XK9QZB2M7WLC1RVN8JHD5PYE3AGS06"


@dataclass(frozen=True)
class MigrationParams:
    """Parameters of the playlist migration jobs."""

    run_id: str = "migration"
    cutoff: str = "2019-06-28 00:00:00"
    owner_ids: tuple[int | None, ...] | None = None  # None: every owner, NULL included
    preferred_format_ids: tuple[str, ...] = PREFERRED_FORMAT_IDS
    watch_url_prefix: str = WATCH_URL_PREFIX
    cdn_host: str = "cdn.media.example"
    batch_tag: int = 210315
    info_key_prefix: str = "legacy"
    release_match: str = "exact"  # or "fold": case- and accent-insensitive


@dataclass(frozen=True)
class CurationParams:
    """Parameters of the review-sheet curation jobs."""

    run_id: str = "curation"
    as_of: str = "2021-03-15"
    image_action_id: str = IMAGE_ACTION_ID
    task_owner: str = "catalog_team"
    task_priority: int = 99
    success_message: str = "All artist images uploaded"


@dataclass(frozen=True)
class SheetLayout:
    """Where a review sheet keeps its columns (names as in its header row)."""

    sheet: str
    key_column: str          # catalog key listed for reports
    key_header_token: str    # header text pasted into the key column
    status_column: str       # image status column
    wiki_key_column: str     # key of the wiki review columns
    catalog: str             # catalog table the keys point at
    columns: tuple[str, ...] = field(default_factory=tuple)


SINGLEPAGE = SheetLayout(
    sheet="singlepage",
    key_column="TrackId",
    key_header_token="TrackId",
    status_column="s12",
    wiki_key_column="id",
    catalog="tracks",
    columns=("TrackId", "Title", "Artist", "Artist_UUID", "s12", "image_url",
             "id", "memo", "url_to_add", "content_to_add"),
)

ALBUMPAGE = SheetLayout(
    sheet="albumpage",
    key_column="albumuuid",
    key_header_token="Album_UUID",
    status_column="A12",
    wiki_key_column="uuid",
    catalog="albums",
    columns=("albumuuid", "Title", "Artist", "Artist_UUID", "A12", "image_url",
             "uuid", "memo", "url_to_add", "content_to_add"),
)
