"""Set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunekeep.operators.dedupe import keep_first


def union_with_precedence(frames: Sequence[DataFrame], keys: Sequence[str],
                          disjoint: bool = False) -> DataFrame:
    """Union by column name; on equal keys the earlier frame's row wins.

    When the caller knows the inputs share no key, ``disjoint=True`` skips the
    deduplicating shuffle.
    """
    tagged = [f.withColumn("_branch", F.lit(i)) for i, f in enumerate(frames)]
    out = tagged[0]
    for f in tagged[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    if not disjoint:
        rest = [c for c in out.columns if c not in keys and c != "_branch"]
        out = keep_first(out, keys, [F.col("_branch")] + [F.col(c) for c in rest])
    return out.drop("_branch")
