"""Image crawl tasks that failed, queued again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekeep.config import CurationParams
from tunekeep.functions import ids, jsondoc
from tunekeep.operators.dedupe import keep_first
from tunekeep.plans.merges import new_tasks
from tunekeep.session import fresh_work_dir
from tunekeep.sinks.files import append_batch, read_batches
from tunekeep.sources.catalog import Catalog
from tunekeep.sources.schemas import CRAWLINGTASKS

# End of the first day after the default report day.
AS_OF = "2021-03-16 00:00:00"


def image_retries(crawlingtasks: DataFrame, artists: DataFrame, as_of: str = AS_OF,
                  params: CurationParams | None = None) -> DataFrame:
    """A new task for each artist whose newest image task is still incomplete a day after its creation.

    Only the newest task counts, so that a retry never replaces a later image.
    """
    p = params or CurationParams()
    now = F.lit(as_of).cast("timestamp_ntz")
    tasks = (crawlingtasks.filter((F.col("action_id") == p.image_action_id) & (F.col("created_at") <= now))
             .join(artists.select(F.col("uuid").alias("object_id")), "object_id", "left_semi")
             .select("object_id", "id", "action_id", "task_detail", "status", "created_at"))
    age = F.timestamp_diff("MICROSECOND", F.col("created_at"), now)
    newest = keep_first(tasks, ["object_id"], [age, F.col("id")])
    url = jsondoc.string_at(F.col("task_detail"), "url")
    return (newest.filter((F.col("status") == "incomplete") & (F.col("created_at") <= now - F.expr("interval 24 hours")))
            .withColumn("url", url).filter("url != ''")
            .select("object_id", ids.stable_id(p.run_id, "image-retry", F.col("id")).alias("id"),
                    F.col("id").alias("retried_task_id"), "action_id",
                    F.lit(p.task_priority).cast("int").alias("priority"), "task_detail", "url"))


def image_task_retry_queue(spark: SparkSession, base_dir: str, as_of: str = AS_OF, out_dir: str | None = None,
                           params: CurationParams | None = None) -> DataFrame:
    """Append the retries of failed image tasks to the task queue; returns them.

    The queue is the catalog's with the batches in ``out_dir``.  Repeating a run
    replaces its batch with the same tasks.
    """
    p = params or CurationParams()
    cat = Catalog(spark, base_dir)
    table = f"{out_dir or fresh_work_dir(spark, 'retry-queue')}/crawlingtasks"
    queue = cat.crawlingtasks.unionByName(read_batches(spark, table, CRAWLINGTASKS, p.run_id))
    retries = image_retries(queue, cat.artists, as_of, p)
    append_batch(new_tasks(retries, queue).select(*CRAWLINGTASKS.fieldNames()), table, p.run_id)
    return retries
