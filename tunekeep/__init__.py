"""tunekeep: catalog curation and playlist migration jobs on Spark DataFrames.

The package turns human review sheets into catalog reports, crawl-task batches
and ordered JSON edits, and moves legacy playlists onto the datasource model:
canonical watch URLs, best-source choice, backfill of missing sources and
deduplicated, rerunnable links.  Every job is a lazy DataFrame plan; I/O lives
in ``tunekeep.sources`` and ``tunekeep.sinks``.
"""

__all__ = ["config", "session"]
