"""Joins on keys of which one may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dealt_anew(side: DataFrame, *keys: str) -> DataFrame:
    """A side of a join that was just aggregated on the join's ``keys``, shuffled once more.

    Adaptive execution splits a hot key only where both sides of a join come
    straight from a shuffle made for it.  An aggregate on the same keys keeps
    its own shuffle, and the hot key's rows on the other side would all go to
    one task.  The aggregate has one row for each key, so this shuffle is small.
    """
    return side.repartition(F.xxhash64(*keys))
