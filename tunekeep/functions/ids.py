"""Stable identifiers for rows a job creates.

New ids are the upper-case MD5 of the run id, a namespace and the row's
natural key: 32 hex characters like the catalog's own ids, and identical when
the same run is retried, so a retried append can be recognised and skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_id(run_id: str, namespace: str, *key: Column) -> Column:
    parts = [F.lit(run_id), F.lit(namespace)] + [k.cast("string") for k in key]
    return F.upper(F.md5(F.concat_ws("\u001f", *parts)))
