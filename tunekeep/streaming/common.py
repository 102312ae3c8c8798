"""Stream plumbing shared by the streaming jobs.

Sources are Parquet folders read as file streams with an explicit schema.
Sinks are restart-safe: append-only results go to the file sink (exactly-once
through its commit log); keyed, updating results go through ``foreachBatch``
into one folder per micro-batch id, so a replayed batch overwrites itself.
Once enough micro-batches have gathered, their current rows are folded into a
base table, and readers take that and the micro-batches after it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tunekeep.operators.dedupe import keep_first
from tunekeep.sources.schemas import TABLES

# Micro-batches that gather beside the base table before they are folded into it.
COMPACT_AFTER = 10
BASES = "upto long, path string"


def table_stream(spark: SparkSession, base_dir: str, name: str,
                 files_per_batch: int = 1) -> DataFrame:
    """A catalog table's files as a stream, in file order.

    The pattern makes Spark list a table stored as one file and one stored as
    a folder of part files alike.
    """
    schema: StructType = TABLES[name]
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{base_dir}/{name}.parque[t]"))


def run_append(df: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Run an append-only stream to the file sink until its input is drained."""
    q = (df.writeStream.format("parquet").option("path", out_dir)
         .option("checkpointLocation", checkpoint_dir).outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def run_updates(df: DataFrame, out_dir: str, checkpoint_dir: str, keys: list[str],
                compact_after: int = COMPACT_AFTER) -> None:
    """Run an updating aggregate, keeping every micro-batch's updated rows; then compact them if due."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}"))

    q = (df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
         .outputMode("update").trigger(availableNow=True).start())
    q.awaitTermination()
    compact_updates(df.sparkSession, out_dir, df.schema, keys, compact_after)


def _table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, empty where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def current_updates(spark: SparkSession, out_dir: str, schema: StructType, keys: list[str]
                     ) -> tuple[DataFrame, DataFrame]:
    """The current row of every key with its ``batch_id``, and the rows of micro-batches after the base table."""
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType(), True)])
    # One record for each compaction.
    base = _table(spark, f"{out_dir}-bases", BASES).orderBy(F.desc("upto")).first()
    recent = _table(spark, out_dir, full)
    if base is None:
        return keep_first(recent, keys, [-F.col("batch_id")]), recent
    recent = recent.filter(F.col("batch_id") > base.upto)
    rows = recent.unionByName(spark.read.schema(full).parquet(f"{out_dir}-base/{base.path}"))
    return keep_first(rows, keys, [-F.col("batch_id")]), recent


def compact_updates(spark: SparkSession, out_dir: str, schema: StructType, keys: list[str], compact_after: int) -> None:
    """Fold the micro-batches into a new base table if at least ``compact_after`` lie beside the last one.

    Call it between runs of the stream, when every micro-batch is complete.  The
    base is written at a new path and recorded afterwards, so a compaction that
    stops leaves readers with what they had.  Nothing is removed.
    """
    current, recent = current_updates(spark, out_dir, schema, keys)
    number, upto = recent.agg(F.count_distinct("batch_id"), F.max("batch_id")).first()
    if number and number >= compact_after:
        path = uuid.uuid4().hex
        current.write.parquet(f"{out_dir}-base/{path}")
        spark.createDataFrame([(upto, path)], BASES).coalesce(1).write.mode("append").parquet(f"{out_dir}-bases")


def latest_updates(spark: SparkSession, out_dir: str, schema: StructType,
                   keys: list[str]) -> DataFrame:
    """The current row of every key: its update from the latest micro-batch."""
    return current_updates(spark, out_dir, schema, keys)[0].select(*schema.fieldNames())
