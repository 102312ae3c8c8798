"""Streams equal their batch jobs; the migration run restarts and reruns cleanly."""

import tempfile

from tests.conftest import DATA_ROOT, TABLES, spark_rows
from tunekeep.plans import audits, migration
from tunekeep.streaming import jobs


def test_pending_stream_equals_batch(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="pending-stream-")
    assert spark_rows(jobs.pending_items_stream(spark, sf_dir, work_dir=work)) == \
        spark_rows(migration.pending_playlist_items(spark, sf_dir))
    # Restarting from the same checkpoint adds nothing.
    assert spark_rows(jobs.pending_items_stream(spark, sf_dir, work_dir=work)) == \
        spark_rows(migration.pending_playlist_items(spark, sf_dir))


def test_links_stream_equals_batch(spark, sf_dir):
    got = jobs.playlist_links_stream(spark, sf_dir)
    assert spark_rows(got) == spark_rows(migration.playlist_links(spark, sf_dir))


def test_daily_status_stream_equals_batch(spark, sf_dir):
    got = jobs.image_task_status_stream(spark, sf_dir)
    want = audits.image_task_daily_status(spark, sf_dir)
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    for name in TABLES:
        (spark.read.parquet(f"{DATA_ROOT}/sf0.001/{name}.parquet").repartition(3)
         .write.parquet(f"{tmp_path}/{name}.parquet"))
    folder, work = str(tmp_path), str(tmp_path / "work")
    want = spark_rows(migration.pending_playlist_items(spark, folder))
    got = jobs.pending_items_stream(spark, folder, work_dir=work, files_per_batch=2)
    assert want and spark_rows(got) == want
    status = audits.image_task_daily_status(spark, folder)
    got = jobs.image_task_status_stream(spark, folder, files_per_batch=2)
    assert spark_rows(got.select(*status.columns)) == spark_rows(status) != []
