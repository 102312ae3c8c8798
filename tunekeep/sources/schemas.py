"""Explicit schemas of the catalog tables.

Every job reads its inputs with these types instead of trusting the files, so a
file written with a drifting type fails at the scan, not in a join.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, TS = StringType(), IntegerType(), LongType(), DoubleType(), TimestampNTZType()

VIDEOS = _schema(("id", L), ("filename", S), ("valid", I), ("title", S), ("artist", S),
                 ("duration", D), ("integrated_loudness", D), ("width", I), ("height", I),
                 ("ext", S), ("created_at", TS))

COLLECTIONS = _schema(("id", L), ("uuid", S), ("user_id", L), ("valid", I))

USERS = _schema(("id", L), ("valid", I))

COLLECTION_VIDEO = _schema(("collection_id", L), ("video_id", L), ("rank", I), ("ext", S),
                           ("created_at", TS))

DATASOURCES = _schema(("id", S), ("track_id", S), ("valid", I), ("updated_at", TS),
                      ("created_at", TS), ("format_id", S), ("source_name", S),
                      ("source_uri", S), ("data_verified", I), ("data_verified_at", TS),
                      ("is_video", I), ("artist_name", S), ("cdn", S), ("file_name", S),
                      ("duration_ms", L), ("integrated_loudness", D), ("width", I),
                      ("height", I), ("info", S), ("display_status", I), ("ext", S),
                      ("old_video_id", L), ("youtube_id", S), ("is_migrate", I))

COLLECTION_DATASOURCE = _schema(("collection_id", S), ("datasource_id", S), ("priority", I),
                                ("ext", S), ("source_uri", S))

TRACKS = _schema(("id", S), ("title", S), ("artist", S), ("lyrics", S), ("info", S),
                 ("valid", I))

ALBUMS = _schema(("uuid", S), ("title", S), ("artist", S), ("info", S))

ARTISTS = _schema(("uuid", S), ("name", S), ("square_image_url", S))

RELEASES = _schema(("track_name", S), ("track_artist", S), ("valid", I))

TRACKCOUNTLOG = _schema(("track_id", S), ("data_source_count", S))

CRAWLINGTASKS = _schema(("id", S), ("action_id", S), ("object_id", S), ("task_detail", S),
                        ("priority", I), ("status", S), ("created_at", TS))

SHEET_ROWS = _schema(("sheet", S), ("row_pos", L), ("cells", ArrayType(S, True)))

TABLES: dict[str, StructType] = {
    "videos": VIDEOS,
    "collections": COLLECTIONS,
    "users": USERS,
    "collection_video": COLLECTION_VIDEO,
    "datasources": DATASOURCES,
    "collection_datasource": COLLECTION_DATASOURCE,
    "tracks": TRACKS,
    "albums": ALBUMS,
    "artists": ARTISTS,
    "releases": RELEASES,
    "trackcountlog": TRACKCOUNTLOG,
    "crawlingtasks": CRAWLINGTASKS,
    "sheet_rows": SHEET_ROWS,
}
