"""Ranks within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunekeep.session import ensure_checkpoint_dir


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
              name: str = "position", parts: int | None = None) -> DataFrame:
    """Number the rows of each group 1, 2, ... under a total order.

    A plain window would sort a whole group in one task.  Instead the rows are
    range-partitioned on (key, order), so a huge group spans many partitions;
    each partition numbers its rows locally, and the counts of the earlier
    partitions of the same group (at most one row per partition) give the
    offset.  The range-partitioned rows are checkpointed so that a recomputed
    task sees exactly the same partition boundaries.
    """
    spark = df.sparkSession
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    ranged = (df.repartitionByRange(n, *[F.col(k).asc() for k in keys], *order)
              .withColumn("_pid", F.spark_partition_id())).checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", *keys).orderBy(*order)))
    counts = ranged.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *keys,
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(offsets, ["_pid", *keys])
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("int"))
            .drop("_pid", "_local", "_off"))
