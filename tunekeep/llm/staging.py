"""Blocks of large groups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunekeep.operators.staging import staged


def in_block_pairs(rows: DataFrame, group: str, row_id: str, weight: str, limit: int) -> DataFrame:
    """Deal every group to tasks of bounded size that together see each pair of its rows once.

    A group is cut into blocks of about ``limit`` total ``weight``; each pair of
    blocks, and each block with itself, is one task.  Adds ``block`` (the row's
    own), ``low`` and ``high`` (the task's blocks).

    The list of groups that need several blocks is written first: Spark then
    knows its size, and while that is small it does not shuffle ``rows`` to look
    the groups up.
    """
    large = staged(rows.groupBy(group).agg(F.ceil(F.sum(weight) / F.lit(limit)).cast("int").alias("blocks"))
                   .filter("blocks > 1"), "large-groups")
    return (rows.join(large, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("block", F.pmod(F.xxhash64(row_id), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other"))
            .withColumn("high", F.greatest("block", "other"))
            .drop("blocks", "other"))


def whole_groups(batches, key: str):
    """Tables of one or more whole groups from the batches of a partition that is sorted by ``key``."""
    waiting, last = [], None
    for batch in batches:
        keys = batch.column(key).to_numpy()
        if not len(keys):
            continue
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        cut = int(changes[-1]) if len(changes) else 0
        if cut or (waiting and last != keys[0]):
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        waiting.append(batch.slice(cut))
        last = keys[-1]
    if waiting:
        yield pa.Table.from_batches(waiting)
