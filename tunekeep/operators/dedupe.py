"""Keep one row per key by an explicit total order.

Implemented as ``groupBy(key).agg(min(struct(order..., payload...)))``: the
aggregate is combined map-side before the shuffle, so a key holding a third of
all rows costs one partial row per task instead of one giant sort group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc_nulls_first(name: str) -> list[Column]:
    """Order fields sorting NULL before any value, then by value."""
    return [F.col(name).isNotNull(), F.col(name)]


def desc_nulls_last(name: str) -> list[Column]:
    """Descending for numeric columns, NULL last."""
    return [F.col(name).isNull(), -F.col(name)]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
               extra: dict[str, Column] | None = None) -> DataFrame:
    """The first row of each key group under ``order`` (a list of sort fields).

    ``order`` must make the choice total; ties are broken by the remaining
    columns, so the result is deterministic either way.  ``extra`` adds
    aggregates over the whole group (e.g. its row count) in the same pass.
    """
    payload = [c for c in df.columns if c not in keys]
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(c).alias(f"_p_{c}") for c in payload]
    aggs = [F.min(F.struct(*fields)).alias("_best")]
    aggs += [agg.alias(name) for name, agg in (extra or {}).items()]
    best = df.groupBy(*keys).agg(*aggs)
    return best.select(*keys, *[F.col(f"_best._p_{c}").alias(c) for c in payload],
                       *(extra or {}).keys())
