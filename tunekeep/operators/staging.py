"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tunekeep.session import fresh_work_dir


def staged(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared work folder and read them back.

    Later steps then survive lost executors without computing ``rows`` again.
    The table read back has no partitioning of its own, so a join with it
    shuffles both sides or broadcasts the smaller; adaptive execution can then
    split a hot key, which it cannot where one side was just aggregated on it.
    """
    path = fresh_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
