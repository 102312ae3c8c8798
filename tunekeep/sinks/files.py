"""File sinks.

* Reports go to a new named destination and fail if it exists.
* Snapshots are full new table versions; the input path is never rewritten.
* Appends add one batch folder per run id (``batch=<run id>``): rewriting the
  same batch replaces exactly that batch, so a retried or restarted run
  leaves the table as one clean run would.
* Scripts are ordered SQL text, one statement per line.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BATCH_COLUMN = "batch"


def write_report(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """A report with a header row at a new destination; fails if it exists."""
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    else:
        writer.format(fmt).save(path)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Rows set aside for review, as a new Parquet table."""
    df.write.mode("errorifexists").parquet(path)


def write_snapshot(df: DataFrame, path: str, source_path: str | None = None) -> None:
    """A new version of a table; refuses to overwrite the table it was read from."""
    if source_path is not None and path.rstrip("/") == source_path.rstrip("/"):
        raise ValueError("a snapshot must not overwrite its input")
    df.write.mode("errorifexists").parquet(path)


def write_script(statements: DataFrame, path: str, order: Sequence[str],
                 column: str = "statement") -> None:
    """Ordered statements as text; the sort spreads over range partitions."""
    statements.orderBy(*order).select(column).write.mode("errorifexists").text(path)


def append_batch(df: DataFrame, table_dir: str, run_id: str) -> None:
    """Write ``df`` as the batch of ``run_id``, replacing only that batch, also with no rows."""
    df.write.mode("overwrite").parquet(f"{table_dir}/{BATCH_COLUMN}={quote(run_id, safe='')}")


def read_batches(spark: SparkSession, table_dir: str, schema: StructType,
                 exclude_run: str | None = None) -> DataFrame:
    """Rows appended to ``table_dir``, optionally without one run's batch."""
    full = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, StringType(), True)])
    try:
        df = spark.read.schema(full).parquet(table_dir)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise
    if exclude_run is not None:
        df = df.filter(F.col(BATCH_COLUMN) != exclude_run)
    return df.drop(BATCH_COLUMN)


def read_batch(spark: SparkSession, table_dir: str, schema: StructType, run_id: str) -> DataFrame:
    full = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, StringType(), True)])
    try:
        df = spark.read.schema(full).parquet(table_dir)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise
    return df.filter(F.col(BATCH_COLUMN) == run_id).drop(BATCH_COLUMN)
