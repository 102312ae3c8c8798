"""Watch URLs and video ids derived from legacy file names.

Legacy file names look like ``youtube_<video id>___<title slug>``.  The first
eight characters are a fixed prefix; the video id is the text up to the first
``___``, or up to the second one when the id itself starts with ``___``.
Positions count Unicode characters.  Everything stays in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunekeep.config import WATCH_URL_PREFIX

_SEP = "___"


def video_id_from_filename(filename: Column) -> Column:
    """The id part of a legacy file name (NULL for a NULL name)."""
    rest = F.substring(filename, 9, 2147483647)
    # Non-overlapping search: the second separator is looked for after the first.
    return _cut(rest, F.locate(_SEP, rest, 1), F.locate(_SEP, rest, 4))


def _cut(rest: Column, first: Column, second: Column) -> Column:
    head_to = F.when(rest.startswith(_SEP), second).otherwise(first)
    return F.when(head_to > 0, rest.substr(F.lit(1), head_to - 1)).otherwise(rest)


def watch_url_from_filename(filename: Column, prefix: str = WATCH_URL_PREFIX) -> Column:
    """Canonical watch URL of a legacy video; NULL when the file name is NULL."""
    return F.concat(F.lit(prefix), video_id_from_filename(filename))


def youtube_id_from_url(url: Column) -> Column:
    """The last 11 characters of a watch URL."""
    return F.right(url, F.lit(11))


def is_canonical_watch_url(url: Column, prefix: str = WATCH_URL_PREFIX) -> Column:
    """Prefix followed by exactly 11 URL-safe ASCII characters."""
    pattern = "^" + prefix.replace(".", "\\.").replace("?", "\\?") + "[A-Za-z0-9_-]{11}\\z"
    return url.rlike(pattern)
