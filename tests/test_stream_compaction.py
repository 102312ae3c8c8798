"""Results of updating streams, folded into a base table."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tunekeep.streaming.common import current_updates, latest_updates, run_updates

SCHEMA = StructType([StructField("k", StringType()), StructField("n", LongType())])


def test_base_and_later_batches_give_the_current_rows(spark, tmp_path, monkeypatch):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    total = {}

    def arrive(*rows):
        for row in rows:
            spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("append").parquet(source)
            total[row[0]] = total.get(row[0], 0) + row[1]

    def run():
        sums = (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
                .groupBy("k").agg(F.sum("n").alias("n")))
        run_updates(sums, out, str(tmp_path / "checkpoint"), ["k"], compact_after=3)

    def current():
        """Rows read from micro-batches beside the base table."""
        rows = latest_updates(spark, out, SCHEMA, ["k"])
        assert {r.k: r.n for r in rows.collect()} == total
        return current_updates(spark, out, SCHEMA, ["k"])[1].count()

    assert current() == 0
    arrive(("a", 1), (None, 2))
    run()
    assert current() > 0
    arrive(("a", 4))

    write = DataFrameWriter.parquet

    def stopped(self, path, *rest, **options):
        if path.endswith("-bases"):
            raise InterruptedError
        return write(self, path, *rest, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopped)
    with pytest.raises(InterruptedError):
        run()
    monkeypatch.undo()
    # The base was written but not recorded.
    assert current() > 0
    run()
    assert current() == 0
    arrive(("b", 7), ("a", 1))
    run()
    assert current() > 0
